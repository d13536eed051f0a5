"""The pickup forecast against repeating last week, and what it may learn from."""

from __future__ import annotations

from pyspark.sql import functions as F

from tripflow.operators import analytics
from tripflow.plans import forecasts, reports


def test_forecast_beats_last_week(spark, sf_mid):
    ahead = forecasts.pickup_forecast(spark, sf_mid).cache()
    assert ahead.where("forecast is null or forecast < 0").count() == 0
    assert ahead.count() == ahead.select("window", "pu_location_id").distinct().count()
    week = F.expr("interval 7 days")
    before = reports.pickup_counts(spark, sf_mid).select(
        (F.col("window.start") + week).alias("start"), "pu_location_id", F.col("trip_pickup_count").alias("before")
    )
    rows = ahead.withColumn("start", F.col("window.start")).join(before, ["start", "pu_location_id"], "left").fillna(0, ["before"])
    error, repeated = rows.agg(
        F.avg(F.pow(F.col("forecast") - F.col("trip_pickup_count"), 2)), F.avg(F.pow(F.col("before") - F.col("trip_pickup_count"), 2))
    ).first()
    print("share of the error of repeating last week:", error / repeated)
    assert error <= 0.75 * repeated


def test_forecast_ignores_the_week_ahead(spark, sf_small):
    rides = reports.rides(spark, sf_small)
    past = rides.where("tpep_pickup_datetime >= '2025-03-01' and tpep_pickup_datetime < '2025-03-22'")
    columns = ["window", "pu_location_id", "forecast"]
    assert forecasts.forecast_pickups(rides).select(columns).exceptAll(forecasts.forecast_pickups(past).select(columns)).count() == 0


def test_trip_times_beat_the_median_of_all(spark, sf_mid):
    rows = forecasts.trip_time_estimate(spark, sf_mid).cache()
    assert rows.where("estimate_in_sec is null or estimate_in_sec < 0").count() == 0
    rides = spark.read.parquet(f"{sf_mid}/ride_arrivals.parquet").dropna()
    assert rows.count() == rides.where("batch > 6").count()
    usual = analytics.with_duration(rides.where("batch <= 6")).agg(F.median("trip_duration_in_sec")).first()[0]
    error = lambda guess: F.median(F.abs(F.col("trip_duration_in_sec") - guess))
    own, plain = rows.agg(error(F.col("estimate_in_sec")), error(F.lit(usual))).first()
    assert own <= 0.85 * plain


def test_trip_times_use_only_what_is_known_at_pickup(spark, sf_small):
    rides = spark.read.parquet(f"{sf_small}/ride_arrivals.parquet").dropna()
    past, ahead = rides.where("batch <= 6"), rides.where("batch > 6")
    other = ahead.withColumns({"tpep_dropoff_datetime": F.col("tpep_pickup_datetime"), "total_amount": F.lit(0.0)})
    estimates = lambda trips: sorted(forecasts.estimate_trip_times(past, trips).select("arrival_id", "estimate_in_sec").collect())
    assert estimates(ahead) == estimates(other)
    assert {r.estimate_in_sec for r in forecasts.estimate_trip_times(past.limit(0), ahead).collect()} == {0.0}
