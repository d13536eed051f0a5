"""Producer-side jobs: frame rides and results as Avro messages and write them to topics.

Result schemas are derived from the result DataFrames' columns (``avro_schema_for``) and
registered under ``{topic}-value`` before anything is framed with them. The registry gives out the
ids; the first schema of a topic gets the one below, if no other schema has it.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.functions.avro import avro_schema_for
from tripflow.operators import analytics, messages, registry, ride_lines
from tripflow.schemas import (
    DROPOFF_COUNTS_TOPIC,
    PICKUP_COUNTS_TOPIC,
    RIDE_COLUMNS,
    RIDE_TOPIC,
    ROUTE_STATS_TOPIC,
    ROUTE_WINDOW_STATS_TOPIC,
    key_subject,
    value_subject,
)
from tripflow.session import run_dir, work_root
from tripflow.sources import fs
from tripflow.sources.tables import LINES, REGISTRY, RIDES, read_table, spread
from tripflow.sources.topics import TopicTable
from tripflow.streaming.sinks import EpochTable

RIDE_VALUE_SCHEMA_ID = 12
RIDE_TOPIC_PARTITIONS = 6
RESULT_NAMESPACE = "tripflow.results"
# Ids of the first result schemas, by topic.
RESULT_SCHEMA_IDS = {
    ROUTE_WINDOW_STATS_TOPIC: 21,
    ROUTE_STATS_TOPIC: 22,
    PICKUP_COUNTS_TOPIC: 23,
    DROPOFF_COUNTS_TOPIC: 24,
}


def _registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, REGISTRY)


def schema_by_id(registry_df: DataFrame, schema_id: int) -> str:
    rows = registry_df.where(F.col("schema_id") == schema_id).select("schema").limit(2).collect()
    if len(rows) != 1:
        raise KeyError(f"schema id {schema_id} is not registered once")
    return rows[0].schema


def encode_keys(rides: DataFrame, key_schema_id: int, key_schema: str) -> DataFrame:
    """Add ``key``: the framed Avro ride key built from ``vendor_id``."""
    return messages.encode_values(rides, key_schema_id, key_schema, ["vendor_id"], out="key")


def complete_rides(rides: DataFrame) -> DataFrame:
    """Rides with all 18 fields present: the ones a ride value can carry."""
    cond = F.lit(True)
    for c in RIDE_COLUMNS:
        cond = cond & F.col(c).isNotNull()
    return rides.where(cond)


def ride_key_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """The framed message key of every ride with a vendor id, under the latest key schema."""
    key_id, key_schema = registry.latest_schema(_registry(spark, data_dir), key_subject(RIDE_TOPIC))
    rides = spread(read_table(spark, data_dir, RIDES)).where(F.col("vendor_id").isNotNull()).select("vendor_id")
    return encode_keys(rides, key_id, key_schema)


def ride_value_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every complete ride with its framed Avro value under ride value schema 12."""
    schema = schema_by_id(_registry(spark, data_dir), RIDE_VALUE_SCHEMA_ID)
    rides = complete_rides(spread(read_table(spark, data_dir, RIDES)))
    return messages.encode_values(rides, RIDE_VALUE_SCHEMA_ID, schema, RIDE_COLUMNS)


def ride_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete rides encoded as framed values and decoded back with the same schema."""
    schema = schema_by_id(_registry(spark, data_dir), RIDE_VALUE_SCHEMA_ID)
    framed = ride_value_encode(spark, data_dir).select("value")
    return messages.decode_values(framed, {RIDE_VALUE_SCHEMA_ID: schema})


def result_schema(result: DataFrame, topic: str) -> str:
    """The Avro schema of a result, derived from its columns, as a record named after the topic."""
    return avro_schema_for(result.schema, topic, RESULT_NAMESPACE)


def encode_result(result: DataFrame, topic: str, schema_id: int | None = None) -> DataFrame:
    """Add ``value``: each result row framed as Avro under the topic's result schema id."""
    schema_id = RESULT_SCHEMA_IDS[topic] if schema_id is None else schema_id
    return messages.encode_values(result, schema_id, result_schema(result, topic), list(result.columns))


def result_key_schema(result: DataFrame, topic: str, key_columns: list[str]) -> str:
    """The Avro schema of a result's message key: the key columns as a record."""
    fields = T.StructType([result.schema[c] for c in key_columns])
    return avro_schema_for(fields, f"{topic}_key", RESULT_NAMESPACE)


def result_messages(result: DataFrame, topic: str, key_columns: list[str] | None = None,
                    key_schema_id: int | None = None, schema_id: int | None = None) -> DataFrame:
    """``key`` and ``value`` messages of a result. Unkeyed by default; with ``key_columns``
    each message is keyed by its result key (framed under ``key_schema_id``), so that a
    compacted topic keeps only the newest version of each row. ``schema_id`` is the id that the
    registry gave to the result's schema."""
    framed = encode_result(result, topic, schema_id)
    if not key_columns:
        return framed.select(F.lit(None).cast("binary").alias("key"), "value")
    if key_schema_id is None:
        raise ValueError("keyed results need a key schema id")
    key_schema = result_key_schema(result, topic, key_columns)
    keyed = messages.encode_values(framed, key_schema_id, key_schema, key_columns, out="key")
    return keyed.select("key", "value")


def decode_result(values: DataFrame, schema_id: int, schema: str, columns: T.StructType) -> DataFrame:
    """Result rows back from framed values; null values are skipped, undecodable ones dropped."""
    good, _ = messages.decode_values(values.where(F.col("value").isNotNull()), {schema_id: schema}, columns, on_error="reject")
    return good


def route_window_stats_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship result rows with their framed Avro values under result schema id 21."""
    result = analytics.route_window_stats(read_table(spark, data_dir, RIDES))
    return encode_result(result, ROUTE_WINDOW_STATS_TOPIC)


def result_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship result rows encoded and decoded back under the same derived schema."""
    result = analytics.route_window_stats(read_table(spark, data_dir, RIDES))
    topic = ROUTE_WINDOW_STATS_TOPIC
    values = encode_result(result, topic).select("value")
    return decode_result(values, RESULT_SCHEMA_IDS[topic], result_schema(result, topic), result.schema)


def register_result_schemas(spark: SparkSession, registry_path: str, results: dict[str, DataFrame],
                            known: DataFrame | None = None) -> dict[str, int]:
    """Register each result's derived schema in the registry table at ``registry_path``; the ids by topic."""
    return {
        topic: registry.register(spark, registry_path, value_subject(topic), result_schema(result, topic), known,
                                 RESULT_SCHEMA_IDS.get(topic, 1))
        for topic, result in results.items()
    }


def publish_rides(
    spark: SparkSession,
    lines: DataFrame,
    registry_df: DataFrame,
    topic: TopicTable,
    quarantine_path: str | None = None,
    on_error: str = "fail",
    load: int | None = None,
    source_tz: str = "UTC",
) -> dict[int, int]:
    """The producer job: validate lines, key and frame each ride, append them to the topic.

    ``source_tz`` is the zone the exported times were written in.

    The lines are typed once into a staging table next to the topic; validation, quarantine and
    publishing read it. Every line is checked before anything is written. Under ``fail`` one
    invalid line stops the load and nothing is written; under ``reject`` invalid lines go to
    ``quarantine_path`` with their reason. A numbered ``load`` that was published before adds
    nothing. Returns the messages that the load wrote to each partition.
    """
    if on_error not in ride_lines.ON_ERROR:
        raise ValueError(f"on_error must be one of {ride_lines.ON_ERROR}")
    if on_error == "reject" and quarantine_path is None:
        raise ValueError("the reject policy needs a quarantine path")
    key_id, key_schema = registry.latest_schema(registry_df, key_subject(RIDE_TOPIC))
    value_schema = schema_by_id(registry_df, RIDE_VALUE_SCHEMA_ID)
    staging = f"{topic.path}/_staging/{uuid.uuid4().hex[:12]}"
    # The raw text is not needed after typing; junk lines can be long.
    ride_lines.classify_lines(lines, source_tz).drop("line").write.parquet(staging)
    try:
        classified = spark.read.parquet(staging)
        if on_error == "fail":
            failed = ride_lines.validate_files(classified).where(~F.col("passed")).limit(20).collect()
            if failed:
                names = ", ".join(f"{r.file_name} ({r.invalid_lines} invalid)" for r in failed)
                raise ride_lines.InvalidLinesError(f"invalid lines in: {names}")
        else:
            load = time.time_ns() // 1_000 if load is None else load
            EpochTable(spark, quarantine_path).write(ride_lines.rejected_lines(classified), load)
        rides = ride_lines.valid_rides(classified)
        framed = encode_keys(
            messages.encode_values(rides, RIDE_VALUE_SCHEMA_ID, value_schema, RIDE_COLUMNS), key_id, key_schema
        )
        return topic.counts(topic.append(framed, load))
    finally:
        fs.remove_own(spark, staging)


def ride_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the exported CSV lines to a new ride topic table and return its messages."""
    out = run_dir(spark, "ride-publish")
    topic = TopicTable(spark, out, RIDE_TOPIC, partitions=RIDE_TOPIC_PARTITIONS)
    publish_rides(
        spark, spread(read_table(spark, data_dir, LINES)), _registry(spark, data_dir), topic,
        quarantine_path=f"{out}/quarantine", on_error="reject",
    )
    return topic.all()


def results_of(rides: DataFrame) -> dict[str, DataFrame]:
    """The four published results over decoded rides, by topic."""
    return {
        ROUTE_STATS_TOPIC: analytics.route_stats(rides),
        PICKUP_COUNTS_TOPIC: analytics.pickup_counts(rides),
        DROPOFF_COUNTS_TOPIC: analytics.dropoff_counts(rides),
        ROUTE_WINDOW_STATS_TOPIC: analytics.route_window_stats(rides),
    }


def backfill(spark: SparkSession, msgs: DataFrame, values: dict[int, str], root: str) -> dict[str, int]:
    """Decode the whole ride topic and send the four results to their topics under ``root`` anew.

    Decoded rides are landed once as Parquet and the four results read that table, so the
    topic is decoded once. The last load of a result topic is the whole current result
    (``TopicTable.latest``) and replaces that of any earlier backfill. Returns the messages written
    per topic.
    """
    landing = f"{root}/_landing/decoded-{uuid.uuid4().hex[:12]}"
    try:
        messages.decode_values(msgs, values).write.parquet(landing)
        results = results_of(spark.read.parquet(landing))
        ids = register_result_schemas(spark, f"{root}/_registry", results)
        written = {}
        for name, result in results.items():
            topic = TopicTable(spark, root, name)
            written[name] = sum(topic.counts(topic.append(result_messages(result, name, schema_id=ids[name]))).values())
        return written
    finally:
        fs.remove_own(spark, landing)


def ride_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the four result topics from the ride topic; one row per topic with its count."""
    from tripflow.plans.topic_reports import topic_to_decode, value_schemas

    root = f"{work_root(spark)}/backfill-topics"
    written = backfill(spark, topic_to_decode(spark, data_dir), value_schemas(spark, data_dir), root)
    return spark.createDataFrame(sorted(written.items()), "topic string, messages long")
