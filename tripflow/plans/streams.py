"""Structured Streaming jobs over the ride tables.

Each job reads its input as a stream from the earliest file, runs with ``availableNow`` (process
what is there, then stop) into exactly-once epoch tables under a new folder of the shared work
folder, and returns the final table as a DataFrame. The same jobs run continuously with a
processing-time trigger by passing ``available_now=False`` to the building blocks.

Aggregates keep their state in the checkpoint. In complete mode every trigger re-emits the whole
result table and the 60-second watermark drops nothing, so late rides always count.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.operators import analytics, messages, ride_lines
from tripflow.plans.publishing import register_result_schemas, result_messages
from tripflow.plans.topic_reports import value_schemas
from tripflow.schemas import (
    DROPOFF,
    DROPOFF_COUNTS_TOPIC,
    ENVELOPE_COLUMNS,
    PICKUP_COUNTS_TOPIC,
    POSITION_COLUMNS,
    RIDE_COLUMNS,
    ROUTE_STATS_TOPIC,
    ROUTE_WINDOW_STATS_TOPIC,
)
from tripflow.session import run_dir
from tripflow.sources.tables import LINES, MESSAGES, RIDES, stream_parquet, stream_table, table_path
from tripflow.sources.topics import TopicTable
from tripflow.streaming import runner
from tripflow.streaming.late import LateRideReporter
from tripflow.streaming.sinks import EpochTable

SLIDE = "15 minutes"
Aggregate = Callable[[DataFrame], DataFrame]


# Complete, update and append aggregates ---------------------------------------------------------


def complete_result(spark: SparkSession, source: DataFrame, aggregate: Aggregate, name: str,
                    checkpoint: str | None = None, out: str | None = None) -> DataFrame:
    """Run ``aggregate`` over a stream in complete mode; return the last emitted table."""
    run = run_dir(spark, name) if out is None else out
    table = EpochTable(spark, f"{run}/result")
    runner.run_to_end(spark, aggregate(source), table, checkpoint or f"{run}/checkpoint", "complete")
    return table.latest()


def _rides_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, RIDES)


def stream_route_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time route statistics kept current in complete mode."""
    return complete_result(spark, _rides_stream(spark, data_dir), analytics.route_stats, "stream-route-stats")


def stream_pickup_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """30-minute pickup counts per zone kept current in complete mode."""
    return complete_result(spark, _rides_stream(spark, data_dir), analytics.pickup_counts, "stream-pickup-counts")


def stream_dropoff_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """30-minute drop-off counts per zone kept current in complete mode."""
    return complete_result(spark, _rides_stream(spark, data_dir), analytics.dropoff_counts, "stream-dropoff-counts")


def stream_route_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship route window statistics kept current in complete mode."""
    return complete_result(spark, _rides_stream(spark, data_dir), analytics.route_window_stats, "stream-route-window-stats")


def stream_pickup_counts_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup counts in 30-minute windows every 15 minutes, complete mode."""
    return complete_result(spark, _rides_stream(spark, data_dir),
                           lambda r: analytics.pickup_counts(r, slide=SLIDE), "stream-pickup-sliding")


def stream_dropoff_counts_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop-off counts in 30-minute windows every 15 minutes, complete mode."""
    return complete_result(spark, _rides_stream(spark, data_dir),
                           lambda r: analytics.dropoff_counts(r, slide=SLIDE), "stream-dropoff-sliding")


def stream_route_window_stats_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route statistics in 30-minute drop-off windows every 15 minutes, complete mode."""
    return complete_result(spark, _rides_stream(spark, data_dir),
                           lambda r: analytics.route_window_stats(r, slide=SLIDE), "stream-route-window-sliding")


def updated_result(spark: SparkSession, source: DataFrame, aggregate: Aggregate, keys: list[str], name: str) -> DataFrame:
    """Run ``aggregate`` in update mode; return each key's last emitted row."""
    run = run_dir(spark, name)
    table = EpochTable(spark, f"{run}/changes")
    runner.run_to_end(spark, aggregate(source), table, f"{run}/checkpoint", "update")
    return table.latest_per_key(keys)


def stream_route_stats_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route statistics in update mode: each trigger emits only the routes that changed."""
    return updated_result(spark, _rides_stream(spark, data_dir), analytics.route_stats,
                          ["pu_location_id", "do_location_id"], "stream-route-stats-update")


def window_update(spark: SparkSession, source: DataFrame, lateness: str = "60 seconds") -> DataFrame:
    """Drop-off counts in update mode with a watermark on drop-off time; late rides dropped."""
    return updated_result(spark, source, lambda r: analytics.dropoff_counts(r, lateness=lateness),
                          ["window", "do_location_id"], "stream-window-update")


def window_append(spark: SparkSession, source: DataFrame, lateness: str = "60 seconds") -> DataFrame:
    """Route window statistics in append mode: each window once, after the watermark passes it."""
    run = run_dir(spark, "stream-window-append")
    table = EpochTable(spark, f"{run}/closed")
    agg = analytics.route_window_stats(source, lateness=lateness)
    runner.run_to_end(spark, agg, table, f"{run}/checkpoint", "append")
    return table.all()


def late_rides(spark: SparkSession, source: DataFrame, lateness: str = "60 seconds",
               size: str = analytics.DEFAULT_WINDOW, slide: str | None = None) -> DataFrame:
    """Per drop-off window, the rides a watermarked windowed aggregation drops as late."""
    run = run_dir(spark, "stream-late-rides")
    reporter = LateRideReporter(spark, f"{run}/report", DROPOFF, size, slide, lateness)
    runner.await_all(spark, [runner.start(source, reporter, f"{run}/checkpoint")])
    return reporter.report()


def resumed_result(spark: SparkSession, source_path: str, schema: T.StructType, aggregate: Aggregate,
                   first_batches: int = 1) -> DataFrame:
    """Run a complete-mode aggregate for ``first_batches`` triggers, stop, and restart it from
    its checkpoint until the input is consumed; return the last emitted table."""
    run = run_dir(spark, "stream-resume")
    table = EpochTable(spark, f"{run}/result")
    checkpoint = f"{run}/checkpoint"
    first = runner.to_table(aggregate(stream_parquet(spark, source_path, schema, max_files_per_trigger=1)), table,
                            checkpoint, "complete", available_now=False, processing_time="0 seconds")
    runner.run_batches(first, first_batches, done=lambda: len(table.epochs()) >= first_batches)
    second = runner.to_table(aggregate(stream_parquet(spark, source_path, schema, max_files_per_trigger=1)), table,
                             checkpoint, "complete")
    runner.await_all(spark, [second])
    return table.latest()


def stream_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship streaming query, stopped after its first trigger and resumed to the end."""
    return resumed_result(spark, table_path(data_dir, RIDES), stream_table(spark, data_dir, RIDES).schema,
                          analytics.route_window_stats)


# Raw streams, landing and ingest ------------------------------------------------------------


def appended(spark: SparkSession, stream: DataFrame, name: str) -> DataFrame:
    """Run an append-mode stream to the end; return every row it emitted."""
    run = run_dir(spark, name)
    table = EpochTable(spark, f"{run}/rows")
    runner.run_to_end(spark, stream, table, f"{run}/checkpoint", "append")
    return table.all()


def _messages_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, MESSAGES)


def ride_topic_stream_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ride topic read as a stream from the earliest offset, envelope columns unchanged."""
    return appended(spark, _messages_stream(spark, data_dir), "ride-topic-stream").select(*ENVELOPE_COLUMNS)


def stream_raw_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded rides in append mode as they arrive; undecodable messages give null rows."""
    decoded = messages.decode_values(_messages_stream(spark, data_dir), value_schemas(spark, data_dir))
    return appended(spark, decoded, "stream-raw-rides").select(*RIDE_COLUMNS)


class Landing:
    """``foreachBatch`` function landing decoded rides and quarantining bad messages."""

    def __init__(self, spark: SparkSession, root: str, values: dict[int, str]):
        self.values = values
        self.rides = EpochTable(spark, f"{root}/rides")
        self.quarantine = EpochTable(spark, f"{root}/quarantine")

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        # Decoded once and kept for both writes.
        status = messages.with_decode_status(batch, self.values).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            valid = F.col("status") == messages.VALID
            self.quarantine.write(
                status.where(~valid).select(*POSITION_COLUMNS, F.col("status").alias("reason"), "schema_id"), epoch
            )
            self.rides.write(status.where(valid).select(*POSITION_COLUMNS, "timestamp", *RIDE_COLUMNS), epoch)
        finally:
            status.unpersist()


def land_topic(spark: SparkSession, source: DataFrame, values: dict[int, str], root: str,
               available_now: bool = True) -> Landing:
    """Stream a ride topic into a landed ride table and a quarantine under ``root``."""
    landing = Landing(spark, root, values)
    runner.await_all(spark, [runner.start(source, landing, f"{root}/checkpoint", available_now=available_now)])
    return landing


def ride_topic_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ride topic landed as decoded rides with their positions; bad messages quarantined."""
    root = run_dir(spark, "ride-topic-landing")
    landing = land_topic(spark, _messages_stream(spark, data_dir), value_schemas(spark, data_dir), root)
    return landing.rides.all()


class LineIngest:
    """``foreachBatch`` function typing CSV lines into a ride table and a quarantine."""

    def __init__(self, spark: SparkSession, root: str):
        self.rides = EpochTable(spark, f"{root}/rides")
        self.quarantine = EpochTable(spark, f"{root}/quarantine")

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        # Typed once and kept for both writes.
        classified = ride_lines.classify_lines(batch).drop("line").persist(StorageLevel.MEMORY_AND_DISK)
        try:
            self.quarantine.write(ride_lines.rejected_lines(classified), epoch)
            self.rides.write(ride_lines.valid_rides(classified), epoch)
        finally:
            classified.unpersist()


def ingest_lines(spark: SparkSession, source: DataFrame, root: str) -> LineIngest:
    """Stream CSV lines into a typed ride table and a quarantine under ``root``."""
    ingest = LineIngest(spark, root)
    runner.await_all(spark, [runner.start(source, ingest, f"{root}/checkpoint")])
    return ingest


def ride_csv_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """CSV lines ingested as a file stream into typed rides; invalid lines quarantined."""
    root = run_dir(spark, "ride-csv-stream")
    return ingest_lines(spark, stream_table(spark, data_dir, LINES), root).rides.all()


# Result topics ----------------------------------------------------------------------------------


class ResultPublisher:
    """``foreachBatch`` function framing each complete snapshot and appending it to a topic."""

    def __init__(self, topic: TopicTable, schema_id: int, key_columns: list[str] | None = None, key_schema_id: int | None = None):
        self.topic = topic
        self.schema_id = schema_id
        self.key_columns = key_columns
        self.key_schema_id = key_schema_id

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        framed = result_messages(batch, self.topic.topic, self.key_columns, self.key_schema_id, self.schema_id)
        self.topic.append(framed, epoch)

    def last_trigger(self) -> DataFrame:
        """The messages of the last finished trigger: the current result table."""
        return self.topic.latest().select("topic", "key", "value")


def publish_result(spark: SparkSession, rides: DataFrame, aggregate: Aggregate, topic_name: str, root: str,
                   available_now: bool = True) -> ResultPublisher:
    """Stream ``aggregate(rides)`` in complete mode to a result topic table as framed Avro."""
    result = aggregate(rides)
    ids = register_result_schemas(spark, f"{root}/_registry", {topic_name: result})
    publisher = ResultPublisher(TopicTable(spark, root, topic_name), ids[topic_name])
    query = runner.start(result, publisher, f"{root}/_checkpoints/{topic_name}", "complete", available_now=available_now)
    runner.await_all(spark, [query])
    return publisher


def _publish(spark: SparkSession, data_dir: str, aggregate: Aggregate, topic_name: str) -> DataFrame:
    root = run_dir(spark, f"publish-{topic_name}")
    return publish_result(spark, _rides_stream(spark, data_dir), aggregate, topic_name, root).last_trigger()


def route_window_stats_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship results streamed in complete mode to trip_stats_window."""
    return _publish(spark, data_dir, analytics.route_window_stats, ROUTE_WINDOW_STATS_TOPIC)


def route_stats_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time route statistics streamed in complete mode to trip_stats."""
    return _publish(spark, data_dir, analytics.route_stats, ROUTE_STATS_TOPIC)


def pickup_counts_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windowed pickup counts streamed in complete mode to trip_pick_up_count_window."""
    return _publish(spark, data_dir, analytics.pickup_counts, PICKUP_COUNTS_TOPIC)


def dropoff_counts_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windowed drop-off counts streamed in complete mode to trip_drop_off_count_window."""
    return _publish(spark, data_dir, analytics.dropoff_counts, DROPOFF_COUNTS_TOPIC)


# DuckDB: the ride topic as it is; a stream read from the earliest offset returns every message.
RIDE_TOPIC_STREAM_READ_SQL = "SELECT key, value, topic, partition, \"offset\", timestamp, timestampType FROM ride_messages"
