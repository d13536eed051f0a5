"""Rides replayed in the batches in which they arrived, one trigger for each batch.

A watermark depends on which rides share a trigger. Replaying fixed batches makes the rides that it
drops the same in every run, so that lateness settings can be compared.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators import analytics
from tripflow.schemas import DROPOFF, RIDE_COLUMNS
from tripflow.session import run_dir
from tripflow.streaming import runner
from tripflow.streaming.late import LateRideReporter
from tripflow.streaming.sinks import EpochTable

ARRIVALS = "ride_arrivals"

STREAM_WINDOW_UPDATE_REPLAY_SQL = """
WITH rides AS (SELECT * FROM ride_arrivals WHERE tpep_dropoff_datetime <= arrived_at),
latest AS (SELECT batch, max(tpep_dropoff_datetime) AS top FROM rides GROUP BY batch),
marks AS (SELECT b.batch, max(l.top) - INTERVAL 60 SECOND AS mark FROM latest b LEFT JOIN latest l ON l.batch < b.batch GROUP BY b.batch),
placed AS (
  SELECT *, time_bucket(INTERVAL 30 MINUTE, tpep_dropoff_datetime, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS ws
  FROM rides JOIN marks USING (batch))
SELECT struct_pack("start" := ws, "end" := ws + INTERVAL 30 MINUTE) AS window, do_location_id, count(*) AS trip_dropoff_count
FROM placed WHERE mark IS NULL OR ws + INTERVAL 30 MINUTE > mark GROUP BY ws, do_location_id
"""

STREAM_LATE_RIDES_REPLAY_SQL = STREAM_WINDOW_UPDATE_REPLAY_SQL.split("SELECT struct_pack")[0] + """
SELECT struct_pack("start" := ws, "end" := ws + INTERVAL 30 MINUTE) AS window, count(*) AS late_rides,
       min(tpep_dropoff_datetime) AS earliest_event, max(tpep_dropoff_datetime) AS latest_event, max(mark) AS watermark
FROM placed WHERE ws + INTERVAL 30 MINUTE <= mark GROUP BY ws
"""


def sound_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrived rides with a drop-off that isn't later than their arrival, as a faulty clock gives."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{ARRIVALS}.parquet").where(F.col(DROPOFF) <= F.col("arrived_at")).select("batch", *RIDE_COLUMNS)


def replay(arrivals: DataFrame, folder: str, start: Callable[[DataFrame], object]) -> None:
    """Stream ``arrivals`` (batch and any other columns) with one trigger for each value of ``batch``, ascending.

    Each batch lands whole in ``folder`` before ``start`` runs its query over what is new there. The
    query goes on from its checkpoint every time, as after a restart.
    """
    spark = arrivals.sparkSession
    rides = arrivals
    for (batch,) in rides.select("batch").distinct().orderBy("batch").collect():
        rides.where(F.col("batch") == batch).drop("batch").write.parquet(f"{folder}/batch-{batch}")
        source = spark.readStream.schema(rides.drop("batch").schema).parquet(f"{folder}/batch-*")
        runner.await_all(spark, [start(source)])


def stream_window_update_replay(spark: SparkSession, data_dir: str, lateness: str = "60 seconds") -> DataFrame:
    """Drop-offs per zone and half hour in update mode, without the rides that came too late."""
    run = run_dir(spark, "window-update-replay")
    table = EpochTable(spark, f"{run}/changes")
    replay(
        sound_arrivals(spark, data_dir), f"{run}/arrived",
        lambda rides: runner.to_table(analytics.dropoff_counts(rides, lateness=lateness), table, f"{run}/checkpoint", "update"),
    )
    return table.latest_per_key(["window", "do_location_id"])


def stream_late_rides_replay(spark: SparkSession, data_dir: str, lateness: str = "60 seconds") -> DataFrame:
    """Per half hour of drop-off, the rides that came too late for ``stream_window_update_replay``."""
    run = run_dir(spark, "late-rides-replay")
    reporter = LateRideReporter(spark, f"{run}/report", DROPOFF, analytics.DEFAULT_WINDOW, None, lateness, lag_batches=0)
    replay(sound_arrivals(spark, data_dir), f"{run}/arrived", lambda rides: runner.start(rides, reporter, f"{run}/checkpoint"))
    return reporter.report()
