"""Loading ride files of any size, and one history of the rides of all sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.operators import messages, ride_lines
from tripflow.schemas import POSITION_COLUMNS, RIDE_COLUMNS, RIDE_FIELDS
from tripflow.sources.csv_files import read_pieces


def load_rides_file(spark: SparkSession, path: str, out: str, source_tz: str = "UTC") -> DataFrame:
    """Typed rides of the CSV file at ``path`` with their ``line_number``; the header is line 1.

    Spark reads a large file in pieces, none of which knows how many lines come before it. The lines are
    typed once, into a table under ``out`` that keeps the order within each piece; running sums over the
    pieces' line counts then give the numbers. Invalid lines go to ``{out}/quarantine`` with number
    and reason. Every line is one record. A folder is read file by file.
    """
    lines = read_pieces(spark, path).withColumns({"line_id": F.col("place"), "file_name": F.col("path"), "line_no": F.lit(2)})  # the header is not known yet
    ride_lines.classify_lines(lines, source_tz).select("path", "piece", "place", "kind", "reason", "field", *RIDE_COLUMNS).write.parquet(f"{out}/typed")
    typed = spark.read.parquet(f"{out}/typed")
    pieces = typed.groupBy("path", "piece").agg(F.count("*").alias("lines"), F.min("place").alias("first"))  # one row for each piece
    before = F.coalesce(F.sum("lines").over(Window.partitionBy("path").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    pieces = pieces.select("path", "piece", (before - F.col("first") + 1).alias("shift"))
    numbered = typed.join(F.broadcast(pieces), ["path", "piece"]).withColumn("line_number", F.col("place") + F.col("shift")).where("line_number > 1 and kind = 'data'")
    numbered.where("reason is not null").select("path", "line_number", "reason", "field").write.parquet(f"{out}/quarantine")
    return numbered.where("reason is null").select("line_number", *RIDE_COLUMNS)


def merge_history(lines: DataFrame, msgs: DataFrame, values: dict[int, str], out: str) -> DataFrame:
    """One row for each ride of the CSV ``lines`` and the topic's ``msgs``, however often it was exported or sent.

    Rides are the same if all their fields are; nulls are equal, and so are NaNs, and -0 and 0. ``csv_lines``
    and ``messages`` count a ride's records. The history is written to ``{out}/history``, and what cannot
    be read, with the reason, to ``{out}/invalid_lines`` and ``{out}/invalid_messages``.
    """
    spark = lines.sparkSession
    ride_lines.classify_lines(lines).drop("line").write.parquet(f"{out}/lines")
    typed = spark.read.parquet(f"{out}/lines")
    ride_lines.rejected_lines(typed).write.parquet(f"{out}/invalid_lines")
    messages.with_decode_status(msgs, values).select(*POSITION_COLUMNS, "status", "schema_id", *RIDE_COLUMNS).write.parquet(f"{out}/messages")
    read = spark.read.parquet(f"{out}/messages")
    read.where(F.col("status") != messages.VALID).select(*POSITION_COLUMNS, F.col("status").alias("reason"), "schema_id").write.parquet(f"{out}/invalid_messages")

    count = lambda a, b: [F.lit(a).cast("long").alias("csv_lines"), F.lit(b).cast("long").alias("messages")]
    rides = ride_lines.valid_rides(typed).select(*RIDE_COLUMNS, *count(1, 0)).union(
        read.where(F.col("status") == messages.VALID).select(*RIDE_COLUMNS, *count(0, 1))
    )
    zero = {n: F.when(F.col(n) == 0, F.lit(0).cast("float")).otherwise(F.col(n)) for n, t in RIDE_FIELDS if isinstance(t, T.FloatType)}
    rides.withColumns(zero).groupBy(*RIDE_COLUMNS).agg(F.sum("csv_lines").alias("csv_lines"), F.sum("messages").alias("messages")).write.parquet(f"{out}/history")
    return spark.read.parquet(f"{out}/history")
