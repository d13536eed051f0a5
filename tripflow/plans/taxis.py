"""What the taxis of each zone are doing: trips under way, waits for the next ride, busy spells."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.time import elapsed_seconds
from tripflow.operators.running import with_running
from tripflow.plans.streams import complete_result
from tripflow.schemas import DROPOFF, PICKUP
from tripflow.sources.tables import RIDES, read_table, stream_table

GAP_SECONDS = 300  # without a pickup, after which a busy spell is over

TRIPS_UNDER_WAY_SQL = """
WITH trips AS (SELECT * FROM trip_records WHERE tpep_dropoff_datetime > tpep_pickup_datetime),
changes AS (
  SELECT pu_location_id, ceil(epoch_us(tpep_pickup_datetime) / 60000000.0) AS m, 1 AS change FROM trips
  UNION ALL SELECT pu_location_id, ceil(epoch_us(tpep_dropoff_datetime) / 60000000.0), -1 FROM trips),
net AS (SELECT pu_location_id, m, sum(change) AS change FROM changes GROUP BY ALL HAVING sum(change) <> 0)
SELECT pu_location_id, to_timestamp(m * 60) AS minute,
       CAST(sum(change) OVER (PARTITION BY pu_location_id ORDER BY m) AS BIGINT) AS trips_under_way
FROM net
"""

BUSY_SPELLS_SQL = """
WITH ordered AS (
  SELECT pu_location_id, tpep_pickup_datetime AS t,
         lag(tpep_pickup_datetime) OVER (PARTITION BY pu_location_id ORDER BY tpep_pickup_datetime) AS before
  FROM trip_records WHERE tpep_pickup_datetime IS NOT NULL),
numbered AS (
  SELECT *, sum(CASE WHEN t <= before + INTERVAL 5 MINUTE THEN 0 ELSE 1 END)
              OVER (PARTITION BY pu_location_id ORDER BY t, before NULLS FIRST ROWS UNBOUNDED PRECEDING) AS spell
  FROM ordered)
SELECT pu_location_id, min(t) AS spell_start, max(t) AS spell_end, count(*) AS trip_pickup_count
FROM numbered GROUP BY pu_location_id, spell
"""


def count_under_way(rides: DataFrame) -> DataFrame:
    """How many trips of each pickup zone are under way, at each minute at which that number changes.

    A trip is under way at the whole minutes from its pickup to before its drop-off, however long it is.
    """
    minute = lambda time: F.timestamp_seconds(F.ceil(F.unix_micros(time) / 60_000_000) * 60)
    change = lambda time, by: F.struct(minute(time).alias("minute"), F.lit(by).cast("long").alias("change"))
    changes = rides.where(F.col(DROPOFF) > F.col(PICKUP)).select(
        "pu_location_id", F.inline(F.array(change(PICKUP, 1), change(DROPOFF, -1)))
    ).groupBy("pu_location_id", "minute").agg(F.sum("change").alias("change")).where("change <> 0")
    running = with_running(changes, "pu_location_id", "minute", [], "change", span=86_400)
    return running.select("pu_location_id", "minute", F.col("total").alias("trips_under_way"))


def match_waits(rides: DataFrame) -> DataFrame:
    """Each drop-off with the pickup in its zone that takes the taxi, the longest waiting taxi first.

    Taxis leave a zone's queue in the order in which they came, so the n-th drop-off belongs to the n-th
    pickup that finds a taxi. A pickup finds none when drop-offs less pickups fall to a new low. At the
    same instant pickups come before drop-offs.
    """
    event = lambda zone, time, change: F.struct(F.col(zone).alias("location_id"), F.col(time).alias("at"), F.lit(change).cast("long").alias("change"))
    events = rides.select(F.inline(F.array(event("do_location_id", DROPOFF, 1), event("pu_location_id", PICKUP, -1))))
    events = with_running(events.where("location_id is not null and at is not null"), "location_id", "at", ["change"], "change")
    freed = F.col("change") > 0
    number = F.when(freed, (F.col("place") + F.col("total")) / 2).otherwise((F.col("place") - F.col("total")) / 2 + F.col("lowest")).cast("long")
    matched = (
        events.where(freed | (F.col("total") >= F.col("lowest"))).groupBy("location_id", number.alias("number"))
        .agg(F.max(F.when(freed, F.col("at"))).alias("free_at"), F.max(F.when(~freed, F.col("at"))).alias("taken_at"))
    )
    return matched.where("free_at is not null").select("location_id", "free_at", "taken_at", elapsed_seconds("free_at", "taken_at").alias("wait_in_sec"))


def find_spells(rides: DataFrame, gap: int = GAP_SECONDS) -> DataFrame:
    """Runs of pickups of a zone that follow one another within ``gap`` seconds, from a table or a stream.

    A stream is to run in complete mode; a late ride can then still join two spells.
    """
    # A session ends a moment after the gap, so that a pickup just then still belongs to it.
    session = F.session_window(PICKUP, f"{gap * 1_000_000 + 1} microseconds")
    return rides.where(F.col(PICKUP).isNotNull()).groupBy("pu_location_id", session.alias("spell")).agg(
        F.min(PICKUP).alias("spell_start"), F.max(PICKUP).alias("spell_end"), F.count("*").alias("trip_pickup_count")
    ).drop("spell")


def trips_under_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many taxis are occupied at every minute, by the zone where their trips began."""
    return count_under_way(read_table(spark, data_dir, RIDES))


def taxi_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long taxis wait for their next ride after each drop-off."""
    return match_waits(read_table(spark, data_dir, RIDES))


def busy_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The busy spells of each zone, from stored rides."""
    return find_spells(read_table(spark, data_dir, RIDES))


def stream_busy_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The busy spells of each zone, kept current as rides arrive."""
    return complete_result(spark, stream_table(spark, data_dir, RIDES), find_spells, "busy-spells")
