"""Batch and streaming reads of the Parquet tables that the jobs start from.

A table is addressed by a folder and a table name, ``{folder}/{name}.parquet``; the path may be
one Parquet file or a folder of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tripflow.schemas import ENVELOPE_SCHEMA, REGISTRY_SCHEMA, RIDE_SCHEMA

RIDES = "trip_records"
MESSAGES = "ride_messages"
LINES = "ride_lines"
REGISTRY = "schema_versions"

LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType(), True),
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.IntegerType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)

SCHEMAS = {RIDES: RIDE_SCHEMA, MESSAGES: ENVELOPE_SCHEMA, LINES: LINE_SCHEMA, REGISTRY: REGISTRY_SCHEMA}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of a named table; columns are selected in their published order."""
    df = spark.read.parquet(table_path(folder, name))
    schema = SCHEMAS.get(name)
    return df.select(*[f.name for f in schema.fields]) if schema is not None else df


def spread(df: DataFrame) -> DataFrame:
    """Spread CPU-heavy per-row work over every core when the scan yields fewer splits.

    Large inputs come in many splits and are left as they are, with no shuffle; a table of one
    or a few row groups would otherwise be parsed by one task.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts.

    The file source needs a folder or a glob; a single file becomes a glob that matches only
    itself, so a one-file table can be replayed as a stream too.
    """
    if _is_file(spark, path):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def stream_table(
    spark: SparkSession,
    folder: str,
    name: str,
    schema: T.StructType | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming read of a named table with a fixed schema, from its earliest file."""
    schema = schema or SCHEMAS[name]
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(spark, table_path(folder, name)))


def stream_parquet(
    spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Streaming read of any Parquet folder or file with a fixed schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(spark, path))
