"""Batch jobs over the ride topic table and the schema registry table.

The ride topic holds framed Avro messages (``ride_messages``); ``schema_versions`` is the
registry that their schema ids name. Value schemas are bound from the registry when the job is
built, as the streaming job does at start-up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.operators import analytics, messages, registry
from tripflow.schemas import POSITION_COLUMNS, RIDE_COLUMNS, RIDE_SCHEMA, RIDE_TOPIC, key_subject, value_subject
from tripflow.sources.tables import MESSAGES, REGISTRY, read_table, spread

KEY_READER = T.StructType([T.StructField("vendor_id", T.IntegerType(), True)])


def topic(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, MESSAGES)


def topic_to_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic for the Avro codec, spread over every core when it has few splits."""
    return spread(topic(spark, data_dir))


def value_schemas(spark: SparkSession, data_dir: str) -> dict[int, str]:
    return registry.bind_schemas(read_table(spark, data_dir, REGISTRY), value_subject(RIDE_TOPIC))


def key_schemas(spark: SparkSession, data_dir: str) -> dict[int, str]:
    return registry.bind_schemas(read_table(spark, data_dir, REGISTRY), key_subject(RIDE_TOPIC))


def frame_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each message's marker byte, schema id and Avro body, by position."""
    return messages.split_frames(topic(spark, data_dir)).select(
        *POSITION_COLUMNS, "magic", "schema_id", "body"
    )


def ride_topic_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One ride row per message; undecodable messages give a row of nulls."""
    return messages.decode_values(topic_to_decode(spark, data_dir), value_schemas(spark, data_dir))


def ride_topic_decode_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The messages that cannot be decoded, with the first failing check as the reason."""
    _, rejects = messages.decode_values(
        topic_to_decode(spark, data_dir), value_schemas(spark, data_dir), on_error="reject", keep=POSITION_COLUMNS
    )
    return rejects


def consume_rides(msgs: DataFrame, values: dict[int, str], keys: dict[int, str]) -> DataFrame:
    """Keyed, typed rides of the valid messages, with their position and timestamp."""
    good, _ = messages.decode_values(
        msgs, values, on_error="reject", keep=POSITION_COLUMNS + ["timestamp", "key"]
    )
    key_status = messages.with_decode_status(
        good.withColumnRenamed("vendor_id", "_ride_vendor_id"), keys, KEY_READER, column="key"
    )
    return key_status.select(
        *POSITION_COLUMNS,
        "timestamp",
        F.when(F.col("status") == messages.VALID, F.col("vendor_id")).alias("key_vendor_id"),
        F.col("_ride_vendor_id").alias("vendor_id"),
        *[c for c in RIDE_COLUMNS if c != "vendor_id"],
    )


def ride_topic_consume(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ride topic as a table of keyed, typed rides; null and undecodable values skipped."""
    return consume_rides(topic_to_decode(spark, data_dir), value_schemas(spark, data_dir), key_schemas(spark, data_dir))


def ride_topic_decode_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message counts per schema id and decode outcome."""
    return messages.decode_audit(topic_to_decode(spark, data_dir), value_schemas(spark, data_dir))


# The ride columns the route aggregations read. Catalyst cannot prune fields out of a UDF's
# result, so the decoder is asked for these alone; every field is still read to validate.
ROUTE_COLUMNS = ["tpep_pickup_datetime", "tpep_dropoff_datetime", "pu_location_id", "do_location_id", "total_amount"]


def decoded_rides(spark: SparkSession, data_dir: str, valid_only: bool, columns: list[str] | None = None) -> DataFrame:
    msgs = topic_to_decode(spark, data_dir)
    values = value_schemas(spark, data_dir)
    reader = RIDE_SCHEMA if columns is None else T.StructType([RIDE_SCHEMA[c] for c in columns])
    if valid_only:
        good, _ = messages.decode_values(msgs, values, reader, on_error="reject")
        return good
    return messages.decode_values(msgs, values, reader)


def topic_route_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship route window statistics straight from the ride topic, valid messages only."""
    return analytics.route_window_stats(decoded_rides(spark, data_dir, valid_only=True, columns=ROUTE_COLUMNS))


def topic_route_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time route statistics from the ride topic; undecodable messages form the null route."""
    return analytics.route_stats(decoded_rides(spark, data_dir, valid_only=False, columns=ROUTE_COLUMNS))


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: message count, offset range, null values and null keys."""
    return messages.delivery_audit(topic(spark, data_dir))


def schema_latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each registry subject bound to its latest version."""
    return registry.latest_versions(read_table(spark, data_dir, REGISTRY))


FRAME_SPLIT_SQL = """
SELECT topic, "partition", "offset",
       CASE WHEN octet_length(value) >= 1 THEN CAST('0x' || substr(hex(value), 1, 2) AS INTEGER) END AS magic,
       CASE WHEN octet_length(value) >= 5 THEN CAST('0x' || substr(hex(value), 3, 8) AS BIGINT) END AS schema_id,
       CASE WHEN octet_length(value) >= 5 THEN unhex(substr(hex(value), 11)) END AS body
FROM ride_messages
"""

DELIVERY_AUDIT_SQL = """
SELECT topic, "partition", count(*) AS messages, min("offset") AS min_offset, max("offset") AS max_offset,
       count(*) FILTER (WHERE value IS NULL) AS null_values, count(*) FILTER (WHERE key IS NULL) AS null_keys
FROM ride_messages GROUP BY topic, "partition"
"""

SCHEMA_LATEST_VERSION_SQL = """
SELECT subject, arg_max(schema_id, version) AS schema_id, max(version) AS version,
       arg_max(schema, version) AS schema
FROM schema_versions GROUP BY subject
"""


LATENESS_ACCURACY = 10_000


def arrival_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late valid rides reach the topic, per vendor and meter-held flag.

    Lateness is the message time minus the drop-off time in whole seconds. The quantiles come
    from Spark's mergeable quantile sketch, so no group is gathered in one task. Rides stamped
    more than a day after their message are counted apart: their clocks are wrong, and one of
    them is enough to move an event-time watermark past all real rides.
    """
    rides = consume_rides(topic_to_decode(spark, data_dir), value_schemas(spark, data_dir), key_schemas(spark, data_dir))
    late = (F.unix_micros("timestamp") - F.unix_micros("tpep_dropoff_datetime")) / F.lit(1_000_000)
    rides = rides.withColumn("_late", F.floor(late).cast("long"))
    q = F.percentile_approx("_late", [0.5, 0.99], LATENESS_ACCURACY)
    return (
        rides.groupBy("vendor_id", "store_and_fwd_flag")
        .agg(
            F.count(F.lit(1)).alias("rides"),
            q.alias("_q"),
            F.max("_late").alias("max_lateness_sec"),
            F.count_if(F.col("_late") < -86_400).alias("future_rides"),
        )
        .select(
            "vendor_id", "store_and_fwd_flag", "rides",
            F.col("_q")[0].alias("p50_lateness_sec"), F.col("_q")[1].alias("p99_lateness_sec"),
            "max_lateness_sec", "future_rides",
        )
    )
