"""Upkeep of the ride topic: remove resent messages, move it to a newer schema, report its revenue."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.operators import messages, registry
from tripflow.plans.topic_reports import topic, topic_to_decode, value_schemas
from tripflow.schemas import DROPOFF, ENVELOPE_COLUMNS, RIDE_SCHEMA, RIDE_TOPIC, value_subject
from tripflow.session import run_dir
from tripflow.sources.tables import REGISTRY, read_table

RESEND_SECONDS = 30  # a producer gives up on a message after this time without an answer

DEDUPLICATED_TOPIC_SQL = """
WITH placed AS (
  SELECT *, lag(timestamp) OVER same AS before FROM ride_messages
  WINDOW same AS (PARTITION BY topic, key, value ORDER BY timestamp, "partition", "offset")),
chained AS (
  SELECT *, count(*) FILTER (WHERE value IS NULL OR before IS NULL OR timestamp - before > INTERVAL 30 SECOND)
    OVER (PARTITION BY topic, key, value ORDER BY timestamp, "partition", "offset" ROWS UNBOUNDED PRECEDING) AS chain
  FROM placed)
SELECT key, value, topic, "partition", "offset", timestamp, timestampType,
       count(*) OVER (PARTITION BY topic, key, value, chain) AS copies
FROM chained
QUALIFY row_number() OVER (PARTITION BY topic, key, value, chain ORDER BY timestamp, "partition", "offset") = 1
"""


def without_resends(msgs: DataFrame, seconds: int = RESEND_SECONDS) -> DataFrame:
    """The first delivery of each message, with ``copies``: how often it was delivered.

    A message with the topic, key and value of an earlier one is a resend if it comes at most
    ``seconds`` after the last delivery. Messages without a value name no ride and all stay.
    """
    same = ["topic", "key", "value"]
    delivered = Window.partitionBy(*same).orderBy("timestamp", "partition", "offset")
    gap = F.unix_micros("timestamp") - F.unix_micros(F.lag("timestamp").over(delivered))
    first = F.min(F.struct("timestamp", "partition", "offset", "timestampType")).alias("first")
    kept = (
        msgs.where("value is not null")
        .withColumn("starts", F.coalesce(gap > seconds * 1_000_000, F.lit(True)).cast("long"))
        .withColumn("chain", F.sum("starts").over(delivered.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .groupBy(*same, "chain").agg(first, F.count("*").alias("copies"))
        .select(*same, "first.*", "copies")
    )
    empty = msgs.where("value is null").withColumn("copies", F.lit(1).cast("long"))
    return kept.unionByName(empty).select(*ENVELOPE_COLUMNS, "copies")


def ride_topic_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ride topic without the messages that its producers sent again."""
    return without_resends(topic(spark, data_dir))


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides, money and tips for each UTC day of drop-off and payment type; resent rides count once."""
    columns = [DROPOFF, "payment_type", "total_amount", "tip_amount"]
    rides, _ = messages.decode_values(
        ride_topic_dedup(spark, data_dir), value_schemas(spark, data_dir), T.StructType([RIDE_SCHEMA[c] for c in columns]), on_error="reject"
    )
    day = F.date_from_unix_date(F.floor(F.unix_seconds(DROPOFF) / 86_400).cast("int"))
    return rides.groupBy(day.alias("day"), "payment_type").agg(
        F.count("*").alias("rides"), F.sum("total_amount").alias("total_amount"), F.sum("tip_amount").alias("tip_amount")
    )


def _columns_of(schema: str) -> T.StructType:
    """The columns that hold a record of ``schema``, whose fields beyond a ride's are optional numbers or texts."""
    kinds = {"int": "int", "long": "bigint", "float": "float", "double": "double", "string": "string", "boolean": "boolean"}
    columns = T.StructType()
    for field in json.loads(schema)["fields"]:
        name, kind = field["name"], field["type"]
        if name in RIDE_SCHEMA.names:
            columns.add(RIDE_SCHEMA[name])
        elif isinstance(kind, list) and kind[0] == "null" and len(kind) == 2 and kind[1] in kinds and field.get("default", 0) is None:
            columns.add(name, kinds[kind[1]])
        else:
            raise ValueError(f"field {name} has no null default, so older rides cannot be given one")
    return columns


def upgrade_topic(msgs: DataFrame, values: dict[int, str], target: int, path: str) -> tuple[DataFrame, DataFrame]:
    """Write ``msgs`` under ``path`` with every ride encoded by the schema ``target``.

    Returns the upgraded topic, and the quarantine of messages that cannot be decoded, with the
    reason. Null values stay null, and values of the target schema stay as they are. Fields that a
    ride's own schema lacks become null. Each message is decoded once and written once.
    """
    columns = _columns_of(values[target])
    read = messages.with_decode_status(msgs, values, columns)
    encoded = messages.encode_values(read, target, values[target], columns.names, out="upgraded")
    whole = F.col("status").isin(messages.VALID, "null_value")
    value = F.when(F.col("schema_id") == target, F.col("value")).when(F.col("status") == messages.VALID, F.col("upgraded"))
    encoded.select(
        *[c for c in ENVELOPE_COLUMNS if c != "value"], F.when(whole, value).otherwise(F.col("value")).alias("value"),
        "schema_id", F.col("status").alias("reason"), F.when(whole, "topic").otherwise("quarantine").alias("part"),
    ).write.partitionBy("part").parquet(path)
    written = msgs.sparkSession.read.parquet(path)
    return (
        written.where("part = 'topic'").select(*ENVELOPE_COLUMNS),
        written.where("part = 'quarantine'").select(*ENVELOPE_COLUMNS, "reason", "schema_id"),
    )


def ride_topic_upgrade(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ride topic rewritten under the latest ride value schema, for readers that know only that one."""
    latest, _ = registry.latest_schema(read_table(spark, data_dir, REGISTRY), value_subject(RIDE_TOPIC))
    path = f"{run_dir(spark, 'ride-topic-upgrade')}/messages"
    upgraded, _ = upgrade_topic(topic_to_decode(spark, data_dir), value_schemas(spark, data_dir), latest, path)
    return upgraded
