"""Where rides go: the busiest routes and the balance of taxis in each zone, by half hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.operators import analytics
from tripflow.sources.tables import RIDES, read_table

BUSIEST_ROUTES_SQL = """
WITH counted AS (
  SELECT time_bucket(INTERVAL 30 MINUTE, tpep_dropoff_datetime, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS ws,
         pu_location_id, do_location_id, count(*) AS window_trip_count
  FROM trip_records
  WHERE tpep_dropoff_datetime IS NOT NULL AND pu_location_id IS NOT NULL AND do_location_id IS NOT NULL
  GROUP BY ALL)
SELECT struct_pack("start" := ws, "end" := ws + INTERVAL 30 MINUTE) AS window,
       CAST(row_number() OVER (PARTITION BY ws ORDER BY window_trip_count DESC, pu_location_id, do_location_id) AS INTEGER) AS rank,
       pu_location_id, do_location_id, window_trip_count
FROM counted QUALIFY rank <= 10
"""


def busiest_routes(spark: SparkSession, data_dir: str, routes: int = 10) -> DataFrame:
    """The routes with the most rides in each half hour of drop-off time, ranked from 1.

    Ties go to the smaller pickup zone, then the smaller drop-off zone. Rides without a drop-off
    time or a zone are left out.
    """
    rides = read_table(spark, data_dir, RIDES).where("pu_location_id is not null and do_location_id is not null")
    counted = (
        rides.where("tpep_dropoff_datetime is not null")
        .groupBy(F.window("tpep_dropoff_datetime", analytics.DEFAULT_WINDOW).alias("window"), "pu_location_id", "do_location_id")
        .agg(F.count("*").alias("window_trip_count"))
    )
    order = Window.partitionBy("window").orderBy(F.desc("window_trip_count"), "pu_location_id", "do_location_id")
    return counted.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= routes).select(
        "window", "rank", "pu_location_id", "do_location_id", "window_trip_count"
    )


def zone_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop-offs against pickups of each zone and half hour, and their balance up to then.

    A zone and half hour with neither has no row; rides without a zone form a zone of their own.
    """
    rides = read_table(spark, data_dir, RIDES)
    picked = analytics.pickup_counts(rides).select(
        "window", F.col("pu_location_id").alias("location_id"), "trip_pickup_count", F.lit(0).cast("long").alias("trip_dropoff_count")
    )
    dropped = analytics.dropoff_counts(rides).select(
        "window", F.col("do_location_id").alias("location_id"), F.lit(0).cast("long").alias("trip_pickup_count"), "trip_dropoff_count"
    )
    net = F.col("trip_dropoff_count") - F.col("trip_pickup_count")
    so_far = Window.partitionBy("location_id").orderBy("window").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        picked.union(dropped).groupBy("window", "location_id")
        .agg(F.sum("trip_pickup_count").alias("trip_pickup_count"), F.sum("trip_dropoff_count").alias("trip_dropoff_count"))
        .withColumn("net_dropoffs", net).withColumn("net_to_date", F.sum("net_dropoffs").over(so_far))
    )
