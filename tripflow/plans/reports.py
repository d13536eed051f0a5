"""Batch reports over the decoded ride table, ``trip_records``.

Each function takes a session and the folder that holds the tables and returns a lazy
DataFrame. Each ``*_SQL`` constant states the same result in DuckDB SQL over the same tables
(registered as views under their table names); the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripflow.operators import analytics
from tripflow.schemas import RIDE_COLUMNS
from tripflow.sources.tables import RIDES, read_table

SLIDE = "15 minutes"


def rides(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, RIDES)


def trip_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ride with its duration in whole seconds of elapsed time."""
    return analytics.with_duration(rides(spark, data_dir))


def route_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time mean duration, mean total amount and ride count per route."""
    return analytics.route_stats(rides(spark, data_dir))


def pickup_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups per pickup zone in 30-minute windows of pickup time."""
    return analytics.pickup_counts(rides(spark, data_dir))


def dropoff_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop-offs per drop-off zone in 30-minute windows of drop-off time."""
    return analytics.dropoff_counts(rides(spark, data_dir))


def route_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship result: route statistics per 30-minute drop-off window."""
    return analytics.route_window_stats(rides(spark, data_dir))


def pickup_counts_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups per zone in 30-minute windows starting every 15 minutes."""
    return analytics.pickup_counts(rides(spark, data_dir), slide=SLIDE)


def dropoff_counts_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop-offs per zone in 30-minute windows starting every 15 minutes."""
    return analytics.dropoff_counts(rides(spark, data_dir), slide=SLIDE)


def route_window_stats_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route statistics in 30-minute drop-off windows starting every 15 minutes."""
    return analytics.route_window_stats(rides(spark, data_dir), slide=SLIDE)


# DuckDB: duration in whole seconds, truncated toward zero.
_DURATION_SQL = (
    "CAST(trunc((epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 1000000.0)"
    " AS BIGINT)"
)

# DuckDB: Spark's round(double, 2) rounds half up on the double's shortest decimal form.
def _round_cents_sql(expr: str) -> str:
    return f"CAST(CAST(round(CAST(CAST({expr} AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS FLOAT)"


def _tumbling_sql(col: str, seconds: int) -> str:
    return f"to_timestamp(floor(epoch_us({col}) / {seconds * 1_000_000}.0) * {seconds})"


COMPLETE_RIDES_SQL = "SELECT * FROM trip_records WHERE " + " AND ".join(f"{c} IS NOT NULL" for c in RIDE_COLUMNS)

TRIP_DURATION_SQL = f"SELECT *, {_DURATION_SQL} AS trip_duration_in_sec FROM trip_records"

ROUTE_STATS_SQL = f"""
SELECT pu_location_id, do_location_id,
       CAST(avg({_DURATION_SQL}) AS FLOAT) AS avg_trip_duration_in_sec,
       CAST(avg(CAST(total_amount AS DOUBLE)) AS FLOAT) AS avg_total_amount,
       count(*) AS trip_count
FROM trip_records
GROUP BY pu_location_id, do_location_id
"""

PICKUP_COUNTS_SQL = f"""
SELECT struct_pack("start" := ws, "end" := ws + INTERVAL 30 MINUTE) AS window,
       pu_location_id, count(*) AS trip_pickup_count
FROM (SELECT {_tumbling_sql('tpep_pickup_datetime', 1800)} AS ws, pu_location_id
      FROM trip_records WHERE tpep_pickup_datetime IS NOT NULL)
GROUP BY ws, pu_location_id
"""

DROPOFF_COUNTS_SQL = f"""
SELECT struct_pack("start" := ws, "end" := ws + INTERVAL 30 MINUTE) AS window,
       do_location_id, count(*) AS trip_dropoff_count
FROM (SELECT {_tumbling_sql('tpep_dropoff_datetime', 1800)} AS ws, do_location_id
      FROM trip_records WHERE tpep_dropoff_datetime IS NOT NULL)
GROUP BY ws, do_location_id
"""

def route_window_stats_sql(source: str) -> str:
    """DuckDB: the flagship result over any relation with the ride columns."""
    return f"""
SELECT struct_pack("start" := ws, "end" := ws + INTERVAL 30 MINUTE) AS window,
       pu_location_id, do_location_id,
       CAST(avg(d) AS FLOAT) AS avg_window_trip_duration_in_sec,
       {_round_cents_sql('avg(CAST(total_amount AS DOUBLE))')} AS avg_window_total_amount,
       count(*) AS window_trip_count
FROM (SELECT {_tumbling_sql('tpep_dropoff_datetime', 1800)} AS ws, pu_location_id, do_location_id,
             {_DURATION_SQL} AS d, total_amount
      FROM {source} WHERE tpep_dropoff_datetime IS NOT NULL)
GROUP BY ws, pu_location_id, do_location_id
"""


ROUTE_WINDOW_STATS_SQL = route_window_stats_sql("trip_records")

# Sliding windows of 30 minutes every 15: a time t lies in the windows starting at its
# 15-minute floor and 15 minutes before that.
def _sliding_sql(col: str) -> str:
    return f"{_tumbling_sql(col, 900)} - INTERVAL 15 MINUTE * k.i"


PICKUP_COUNTS_SLIDING_SQL = f"""
SELECT struct_pack("start" := ws, "end" := ws + INTERVAL 30 MINUTE) AS window,
       pu_location_id, count(*) AS trip_pickup_count
FROM (SELECT {_sliding_sql('tpep_pickup_datetime')} AS ws, pu_location_id
      FROM trip_records, (VALUES (0), (1)) k(i) WHERE tpep_pickup_datetime IS NOT NULL)
GROUP BY ws, pu_location_id
"""

DROPOFF_COUNTS_SLIDING_SQL = f"""
SELECT struct_pack("start" := ws, "end" := ws + INTERVAL 30 MINUTE) AS window,
       do_location_id, count(*) AS trip_dropoff_count
FROM (SELECT {_sliding_sql('tpep_dropoff_datetime')} AS ws, do_location_id
      FROM trip_records, (VALUES (0), (1)) k(i) WHERE tpep_dropoff_datetime IS NOT NULL)
GROUP BY ws, do_location_id
"""

ROUTE_WINDOW_STATS_SLIDING_SQL = f"""
SELECT struct_pack("start" := ws, "end" := ws + INTERVAL 30 MINUTE) AS window,
       pu_location_id, do_location_id,
       CAST(avg(d) AS FLOAT) AS avg_window_trip_duration_in_sec,
       {_round_cents_sql('avg(CAST(total_amount AS DOUBLE))')} AS avg_window_total_amount,
       count(*) AS window_trip_count
FROM (SELECT {_sliding_sql('tpep_dropoff_datetime')} AS ws, pu_location_id, do_location_id,
             {_DURATION_SQL} AS d, total_amount
      FROM trip_records, (VALUES (0), (1)) k(i) WHERE tpep_dropoff_datetime IS NOT NULL)
GROUP BY ws, pu_location_id, do_location_id
"""
