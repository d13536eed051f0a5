"""Forecasts of where taxis will be needed and how long trips will take."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.operators import analytics
from tripflow.plans.replays import ARRIVALS
from tripflow.schemas import PICKUP, RIDE_COLUMNS
from tripflow.sources.tables import RIDES, read_table

FIRST_DAY = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
WEEKS = 3
SLOTS = 7 * 48  # half hours in a week
LEARNED_BATCHES = 6  # arrival batches that trip times are learned from; the later ones are estimated
BANDS = 4  # bands of distance between a length and its double
TRUST = 3.0  # weeks of a zone's own counts that weigh as much as the pattern of all zones


def forecast_pickups(rides: DataFrame, first_day: dt.datetime = FIRST_DAY, weeks: int = WEEKS) -> DataFrame:
    """Expected pickups per zone and half hour of the week after ``weeks`` weeks from ``first_day``.

    A zone is expected to follow the weekly pattern of all zones at its own level, corrected by
    what it had in the same half hours of the weeks before: the mean of a Poisson rate whose prior
    is that pattern. Returns window, pu_location_id, trip_pickup_count (the real count of that
    week, 0 if none) and forecast, for every zone with a pickup in the weeks learned from.
    """
    split, end = first_day + dt.timedelta(weeks=weeks), first_day + dt.timedelta(weeks=weeks + 1)
    counts = analytics.pickup_counts(rides.where(F.col("pu_location_id").isNotNull() & (F.col(PICKUP) >= first_day) & (F.col(PICKUP) < end)))
    slot = F.pmod(F.floor(F.unix_seconds("window.start") / 1800), F.lit(SLOTS)).alias("slot")
    past = counts.where(F.col("window.start") < split).select("pu_location_id", slot, "trip_pickup_count")
    by_slot = past.groupBy("pu_location_id", "slot").agg(F.sum("trip_pickup_count").alias("own"))
    zones = past.groupBy("pu_location_id").agg(F.sum("trip_pickup_count").alias("level"))
    # One row for each half hour of a week, whatever the number of rides.
    pattern = past.groupBy("slot").agg(F.sum("trip_pickup_count").alias("all")).select(
        "slot", (F.col("all") / F.sum("all").over(Window.partitionBy(F.lit(1)))).alias("share")
    )
    starts = F.explode(F.sequence(F.lit(split), F.lit(end - dt.timedelta(minutes=30)), F.expr("interval 30 minutes")))
    ahead = zones.select("*", starts.alias("start")).select(
        F.struct("start", (F.col("start") + F.expr("interval 30 minutes")).alias("end")).alias("window"), "pu_location_id", "level"
    )
    expected = F.col("level") / weeks * F.coalesce("share", F.lit(0.0))
    real = counts.where(F.col("window.start") >= split)
    return (
        ahead.select("*", slot).join(F.broadcast(pattern), "slot", "left").join(by_slot, ["pu_location_id", "slot"], "left")
        .join(real, ["window", "pu_location_id"], "left")
        .select(
            "window", "pu_location_id", F.coalesce("trip_pickup_count", F.lit(0).cast("long")).alias("trip_pickup_count"),
            ((TRUST * expected + F.coalesce("own", F.lit(0))) / (TRUST + weeks)).alias("forecast"),
        )
    )


def pickup_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next week's pickups per zone and half hour, beside what they turned out to be."""
    return forecast_pickups(read_table(spark, data_dir, RIDES))


def estimate_trip_times(past: DataFrame, trips: DataFrame) -> DataFrame:
    """``trips`` with ``estimate_in_sec``: how long a trip of this distance usually took in ``past``.

    The median duration of the past rides in the same narrow band of distance; where the band has
    none, the median of all. Medians ignore the few meters with faulty clocks, and rides that end
    before they start are not learned from. Without any past rides the estimate is 0. Unknown and
    negative distances count as 0.
    """
    length = F.greatest(F.coalesce("trip_distance", F.lit(0.0)).cast("double"), F.lit(0.0))
    # NaN and infinite distances share the last band, so there are never more than some hundred.
    band = F.least(F.floor(F.log2(length + 0.1) * BANDS), F.lit(100)).alias("band")
    timed = analytics.with_duration(past).where(F.col(analytics.DURATION) >= 0)
    usual = timed.groupBy(band).agg(F.median(analytics.DURATION).alias("usual"))
    overall = timed.agg(F.median(analytics.DURATION)).scalar()
    return (
        trips.select("*", band).join(F.broadcast(usual), "band", "left")
        .withColumn("estimate_in_sec", F.coalesce("usual", overall, F.lit(0.0))).drop("band", "usual")
    )


def trip_time_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected and real duration of each complete ride of the last arrival batches."""
    rides = read_table(spark, data_dir, ARRIVALS).dropna(subset=RIDE_COLUMNS)
    early = F.col("batch") <= LEARNED_BATCHES
    return analytics.with_duration(estimate_trip_times(rides.where(early), rides.where(~early))).select(
        "arrival_id", analytics.DURATION, "estimate_in_sec"
    )
