"""Ride analytics: trip duration, all-time route statistics and event-time window counts.

Every operator is a pure ``DataFrame -> DataFrame`` function over ride rows and works the same
on a batch DataFrame and on a streaming one. The aggregations use only ``count`` and ``avg``,
which Spark splits into a partial aggregate before the shuffle and a final one after it, so a
hot zone or route adds only one partial row per input partition to the exchange.

Windowed operators set an event-time watermark on the column they window by. In complete output
mode (the default of the streaming jobs) the watermark evicts nothing and late rides still count;
in update or append mode it bounds the state and drops rides that arrive too late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions.time import elapsed_seconds, event_window
from tripflow.schemas import DROPOFF, PICKUP

DURATION = "trip_duration_in_sec"
DEFAULT_WINDOW = "30 minutes"
DEFAULT_LATENESS = "60 seconds"


def with_duration(rides: DataFrame) -> DataFrame:
    """Add ``trip_duration_in_sec``: drop-off minus pickup in whole seconds of elapsed time."""
    return rides.withColumn(DURATION, elapsed_seconds(PICKUP, DROPOFF))


def _watermarked(rides: DataFrame, time_col: str, lateness: str | None) -> DataFrame:
    if lateness is None or not rides.isStreaming:
        return rides
    return rides.withWatermark(time_col, lateness)


def route_stats(rides: DataFrame, lateness: str | None = DEFAULT_LATENESS) -> DataFrame:
    """All-time statistics per (pickup zone, drop-off zone).

    Columns: pu_location_id, do_location_id, avg_trip_duration_in_sec (float),
    avg_total_amount (float, not rounded), trip_count. Means skip nulls and are narrowed to
    float last; rows with null zones form their own route.
    """
    return (
        with_duration(_watermarked(rides, DROPOFF, lateness))
        .groupBy("pu_location_id", "do_location_id")
        .agg(
            F.avg(DURATION).cast("float").alias("avg_trip_duration_in_sec"),
            F.avg("total_amount").cast("float").alias("avg_total_amount"),
            F.count(F.lit(1)).alias("trip_count"),
        )
    )


def pickup_counts(
    rides: DataFrame,
    size: str = DEFAULT_WINDOW,
    slide: str | None = None,
    lateness: str | None = DEFAULT_LATENESS,
) -> DataFrame:
    """Pickups per pickup zone in windows of pickup time: window, pu_location_id, trip_pickup_count."""
    return (
        _watermarked(rides, PICKUP, lateness)
        .groupBy(event_window(PICKUP, size, slide).alias("window"), F.col("pu_location_id"))
        .agg(F.count(F.lit(1)).alias("trip_pickup_count"))
    )


def dropoff_counts(
    rides: DataFrame,
    size: str = DEFAULT_WINDOW,
    slide: str | None = None,
    lateness: str | None = DEFAULT_LATENESS,
) -> DataFrame:
    """Drop-offs per drop-off zone in windows of drop-off time: window, do_location_id, trip_dropoff_count."""
    return (
        _watermarked(rides, DROPOFF, lateness)
        .groupBy(event_window(DROPOFF, size, slide).alias("window"), F.col("do_location_id"))
        .agg(F.count(F.lit(1)).alias("trip_dropoff_count"))
    )


def route_window_stats(
    rides: DataFrame,
    size: str = DEFAULT_WINDOW,
    slide: str | None = None,
    lateness: str | None = DEFAULT_LATENESS,
) -> DataFrame:
    """Route statistics per window of drop-off time.

    Columns: window, pu_location_id, do_location_id, avg_window_trip_duration_in_sec (float),
    avg_window_total_amount (float; the double mean rounded half up to cents on its shortest
    decimal form, then narrowed), window_trip_count.
    """
    return (
        with_duration(_watermarked(rides, DROPOFF, lateness))
        .groupBy(
            event_window(DROPOFF, size, slide).alias("window"),
            F.col("pu_location_id"),
            F.col("do_location_id"),
        )
        .agg(
            F.avg(DURATION).cast("float").alias("avg_window_trip_duration_in_sec"),
            F.round(F.avg("total_amount"), 2).cast("float").alias("avg_window_total_amount"),
            F.count(F.lit(1)).alias("window_trip_count"),
        )
    )
