"""Topics: Kafka's, and topic tables, which keep the same messages as Parquet.

A topic table lies under ``{root}/{topic}`` and has the envelope columns ``key, value, topic, partition,
offset, timestamp, timestampType``. Each append is one ordinary Spark write to a folder of its own,
named by the number of the load or micro-batch, so that an append that is run again adds nothing.
Partition and offset are plain columns:

* a keyed message goes to partition ``pmod(xxhash64(key), partitions)``, one without a key to that of
  its Spark task;
* offsets follow from a message's task and row. They are unique, ascend within each task and from one
  append to the next, and leave gaps.

A topic that is named ``kafka://host:port/topic`` is read from and written to Kafka, which needs the
spark-sql-kafka connector on the classpath.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.schemas import ENVELOPE_COLUMNS, ENVELOPE_SCHEMA
from tripflow.sources.tables import stream_path
from tripflow.streaming.sinks import EpochTable

_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in its low 33 bits
TASKS = 1 << 20  # more than one write has
KAFKA = "kafka://"


class TopicTable(EpochTable):
    """One topic kept as Parquet under ``{root}/{topic}``; its epochs are the appends."""

    def __init__(self, spark: SparkSession, root: str, topic: str, partitions: int = 1):
        if partitions < 1:
            raise ValueError("a topic needs at least one partition")
        super().__init__(spark, f"{root.rstrip('/')}/{topic}", ENVELOPE_SCHEMA)
        self.topic = topic
        self.partitions = partitions

    def append(self, messages: DataFrame, load: int | None = None) -> int:
        """Append ``messages`` (columns ``key`` and ``value``; others are ignored) as load number ``load``.

        A load that was appended before is not written again. Without a number, the time gives a new
        one. Returns the number.
        """
        load = time.time_ns() // 1_000 if load is None else load
        if self.finished(load):
            return load
        place = F.monotonically_increasing_id()
        task, row = F.shiftright("_place", _ROW_BITS), F.col("_place").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
        spread = F.when(F.col("key").isNull(), task).otherwise(F.xxhash64("key"))
        self.write(
            messages.select("key", "value").withColumn("_place", place).select(
                "key", "value", F.lit(self.topic).alias("topic"), F.pmod(spread, F.lit(self.partitions)).cast("int").alias("partition"),
                (F.lit(self._end(load)) + row * TASKS + task).alias("offset"),
                F.timestamp_millis(F.unix_millis(F.current_timestamp())).alias("timestamp"), F.lit(0).alias("timestampType"),
            ), load,
        )
        return load

    def _end(self, load: int) -> int:
        """The offset after all earlier loads. Only the last of them with a message is read."""
        before = [load - 1] if self.finished(load - 1) else []
        for earlier in before + [e for e in reversed(self.epochs()) if e < load - len(before)]:
            last = self.read(earlier).agg(F.max("offset")).first()[0]
            if last is not None:
                return last + 1
        return 0

    def counts(self, load: int) -> dict[int, int]:
        """The messages that a load wrote to each partition."""
        return {r["partition"]: r["count"] for r in self.read(load).groupBy("partition").count().collect()}

    def stream(self, max_files_per_trigger: int | None = None) -> DataFrame:
        """The topic as a stream from its earliest append, following new ones."""
        return stream_topic_table(self.spark, self.path, max_files_per_trigger)


def kafka_address(path: str) -> tuple[str, str]:
    """The servers and the topic that ``kafka://servers/topic`` names."""
    servers, _, topic = path.removeprefix(KAFKA).rstrip("/").partition("/")
    if not servers or not topic:
        raise ValueError(f"{path} does not name servers and a topic")
    return servers, topic


def open_topic(spark: SparkSession, path: str, streaming: bool) -> DataFrame:
    """The messages of a topic: ``kafka://servers/topic``, a topic table or other Parquet files of the envelope."""
    if path.startswith(KAFKA):
        return read_kafka(spark, *kafka_address(path), streaming=streaming)
    return stream_topic_table(spark, path) if streaming else read_topic_table(spark, path)


def read_topic_table(spark: SparkSession, path: str) -> DataFrame:
    """A topic table written by other producers: one Parquet file or folder of the envelope."""
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(path).select(*ENVELOPE_COLUMNS)


def stream_topic_table(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A topic table read as a stream from its earliest file, with the envelope schema."""
    reader = spark.readStream.schema(ENVELOPE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(spark, path)).select(*ENVELOPE_COLUMNS)


def read_kafka(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
    min_partitions: int | None = None,
    streaming: bool = True,
) -> DataFrame:
    """Subscribe to a Kafka topic (needs the spark-sql-kafka connector on the classpath)."""
    reader = spark.readStream if streaming else spark.read
    reader = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger and streaming:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    if min_partitions:
        reader = reader.option("minPartitions", str(min_partitions))
    return reader.load().select(*ENVELOPE_COLUMNS)


def write_kafka(messages: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Batch write of ``key`` and ``value`` to a Kafka topic (needs the Kafka connector)."""
    messages.select("key", "value").write.format("kafka").option(
        "kafka.bootstrap.servers", bootstrap_servers
    ).option("topic", topic).save()


def stream_to_kafka(messages: DataFrame, bootstrap_servers: str, topic: str, checkpoint: str,
                    output_mode: str = "complete", processing_time: str = "1 second"):
    """Stream ``key`` and ``value`` to a Kafka topic, checkpointed (needs the Kafka connector)."""
    return (
        messages.select("key", "value").writeStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic)
        .option("checkpointLocation", checkpoint).outputMode(output_mode)
        .trigger(processingTime=processing_time).start()
    )
