"""The whole streaming job: decode the ride topic once, run five queries, publish the flagship.

The topic is decoded once, by a query that appends decoded rides to a Parquet table through
Spark's file sink (exactly-once through its metadata log). The five queries stream from that
table, so the Avro codec runs once per message however many queries there are:

    raw rides            append    console
    route_stats          complete  console
    pickup_counts        complete  console
    dropoff_counts       complete  console
    route_window_stats   complete  framed Avro to the trip_stats_window topic (checkpointed)

With ``available_now`` the decode runs to the end of the topic and then the five queries do; in
continuous mode all six run every ``processing_time`` and the job stops when any one stops.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tripflow.operators import analytics, messages
from tripflow.plans.publishing import decode_result, register_result_schemas, result_schema
from tripflow.plans.streams import ResultPublisher
from tripflow.plans.topic_reports import value_schemas
from tripflow.schemas import POSITION_COLUMNS, RIDE_SCHEMA, ROUTE_WINDOW_STATS_TOPIC
from tripflow.session import run_dir
from tripflow.sources.tables import MESSAGES, stream_parquet, stream_table
from tripflow.sources.topics import TopicTable
from tripflow.streaming import runner
from tripflow.streaming.sinks import to_console


@dataclass
class Pipeline:
    root: str
    queries: dict[str, StreamingQuery]
    publisher: ResultPublisher

    def flagship(self, spark: SparkSession) -> DataFrame:
        """The decoded final snapshot of the trip_stats_window topic."""
        topic = ROUTE_WINDOW_STATS_TOPIC
        schema = result_schema(_flagship_shape(spark), topic)
        return decode_result(self.publisher.last_trigger(), self.publisher.schema_id, schema,
                             _flagship_shape(spark).schema)


def _flagship_shape(spark: SparkSession) -> DataFrame:
    return analytics.route_window_stats(spark.createDataFrame([], RIDE_SCHEMA))


def _decode_stream(spark: SparkSession, source: DataFrame, values: dict[int, str], root: str,
                   available_now: bool, processing_time: str) -> StreamingQuery:
    decoded = messages.decode_values(source, values, keep=POSITION_COLUMNS)
    writer = (
        decoded.writeStream.format("parquet")
        .option("path", f"{root}/decoded")
        .option("checkpointLocation", f"{root}/_checkpoints/decode")
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def start_pipeline(
    spark: SparkSession,
    source: DataFrame,
    values: dict[int, str],
    root: str,
    available_now: bool = True,
    processing_time: str = "1 second",
    window: str = analytics.DEFAULT_WINDOW,
    show_rows: int = 20,
) -> Pipeline:
    """Start the job over a ride topic stream; value schemas are bound once, here."""
    jvm = spark.sparkContext._jvm
    decoded_dir = jvm.org.apache.hadoop.fs.Path(f"{root}/decoded")
    decoded_dir.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(decoded_dir)
    decode = _decode_stream(spark, source, values, root, available_now, processing_time)
    if available_now:
        runner.await_all(spark, [decode])
    decoded_schema = messages.decode_values(spark.createDataFrame([], source.schema), values, keep=POSITION_COLUMNS).schema
    rides = stream_parquet(spark, f"{root}/decoded", decoded_schema).drop(*POSITION_COLUMNS)
    flagship = analytics.route_window_stats(rides, size=window)
    ids = register_result_schemas(spark, f"{root}/_registry", {ROUTE_WINDOW_STATS_TOPIC: flagship})
    publisher = ResultPublisher(TopicTable(spark, root, ROUTE_WINDOW_STATS_TOPIC), ids[ROUTE_WINDOW_STATS_TOPIC])

    def console(name: str, df: DataFrame, mode: str) -> StreamingQuery:
        return to_console(df, mode, available_now=available_now, processing_time=processing_time, rows=show_rows,
                          checkpoint=f"{root}/_checkpoints/{name}")

    queries = {
        "raw_rides": console("raw_rides", rides, "append"),
        "route_stats": console("route_stats", analytics.route_stats(rides), "complete"),
        "pickup_counts": console("pickup_counts", analytics.pickup_counts(rides, size=window), "complete"),
        "dropoff_counts": console("dropoff_counts", analytics.dropoff_counts(rides, size=window), "complete"),
        "route_window_stats": runner.start(flagship, publisher, f"{root}/_checkpoints/{ROUTE_WINDOW_STATS_TOPIC}",
                                           "complete", available_now=available_now, processing_time=processing_time),
    }
    if not available_now:
        queries["decode"] = decode
    return Pipeline(root, queries, publisher)


def run_pipeline(spark: SparkSession, source: DataFrame, values: dict[int, str], root: str, **kw) -> Pipeline:
    """Start the job and wait: to the end of the input with ``available_now`` (the default),
    else until any query stops."""
    pipeline = start_pipeline(spark, source, values, root, **kw)
    if kw.get("available_now", True):
        runner.await_all(spark, list(pipeline.queries.values()))
    else:
        runner.await_any(spark, list(pipeline.queries.values()))
    return pipeline


def ride_stream_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming job over the ride topic; return the flagship topic's final snapshot."""
    root = run_dir(spark, "ride-stream-analytics")
    pipeline = run_pipeline(spark, stream_table(spark, data_dir, MESSAGES), value_schemas(spark, data_dir), root)
    return pipeline.flagship(spark)
