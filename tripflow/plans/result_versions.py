"""Result topics that live through changes of their schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.time import event_window
from tripflow.operators import analytics, messages, registry
from tripflow.plans.publishing import register_result_schemas, result_messages
from tripflow.schemas import DROPOFF, REGISTRY_SCHEMA, ROUTE_WINDOW_STATS_TOPIC, value_subject
from tripflow.session import run_dir
from tripflow.sources.tables import REGISTRY, RIDES, read_table
from tripflow.sources.topics import TopicTable


def publish_version(spark: SparkSession, result: DataFrame, topic: TopicTable, registry_path: str, known: DataFrame, load: int) -> int:
    """Append ``result`` to its topic under the schema of its columns, which is registered if it is new; returns its id."""
    schema_id = register_result_schemas(spark, registry_path, {topic.topic: result}, known)[topic.topic]
    topic.append(result_messages(result, topic.topic, schema_id=schema_id), load)
    return schema_id


def read_versions(topic: TopicTable, registered: DataFrame, newest: DataFrame) -> DataFrame:
    """Every message of a result topic, decoded by the schema that it names, in the columns of ``newest``.

    Adds ``version`` and ``schema_id``. Columns that a message's schema lacks are null.
    """
    own = registered.where(F.col("subject") == value_subject(topic.topic))
    read = messages.with_decode_status(topic.all(), registry.bind_schemas(own, value_subject(topic.topic)), newest.schema)
    versions = F.broadcast(own.select(F.col("schema_id").cast("int").alias("schema_id"), "version"))
    return read.where(F.col("status") == messages.VALID).join(versions, "schema_id").select(
        "version", F.col("schema_id").cast("long").alias("schema_id"), *newest.columns
    )


def with_greatest_amount(rides: DataFrame) -> DataFrame:
    """Route statistics per half hour of drop-off, with the greatest amount of each group as a last column."""
    keys = ["window", "pu_location_id", "do_location_id"]
    greatest = rides.where(F.col(DROPOFF).isNotNull()).groupBy(event_window(DROPOFF, analytics.DEFAULT_WINDOW).alias("window"), *keys[1:]).agg(
        F.max("total_amount").alias("max_window_total_amount")
    )
    stats, greatest = analytics.route_window_stats(rides).alias("s"), greatest.alias("g")
    same = [F.col(f"s.{k}").eqNullSafe(F.col(f"g.{k}")) for k in keys]
    return stats.join(greatest, same).select("s.*", "max_window_total_amount")


def result_schema_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship result published before and after it gains a column, and read back in all versions."""
    root = run_dir(spark, "result-schema-change")
    rides, known = read_table(spark, data_dir, RIDES), read_table(spark, data_dir, REGISTRY)
    topic = TopicTable(spark, root, ROUTE_WINDOW_STATS_TOPIC)
    newest = with_greatest_amount(rides)
    publish_version(spark, analytics.route_window_stats(rides), topic, f"{root}/_registry", known, 0)
    publish_version(spark, newest, topic, f"{root}/_registry", known, 1)
    return read_versions(topic, known.union(spark.read.schema(REGISTRY_SCHEMA).parquet(f"{root}/_registry")), newest)
