"""Exported ride CSV files read as a line table: line_id, file_name, line_no, line.

Line numbers need each file's lines in order, so each export file is read whole by one task
(files are bounded exports of a few thousand lines) and split into numbered lines there. Many
files spread over many tasks; nothing goes through the driver. Files too large for that are read with
``read_pieces``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_export_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of every CSV file under ``path``, header lines included, numbered from 1.

    A final line break ends the last line rather than starting an empty one. ``line_id`` is a
    64-bit hash of the file path and line number: the same line gets the same id in every read
    and every stream restart.
    """
    return _numbered(spark.read.text(path, wholetext=True))


def read_pieces(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the text files under ``path``, which Spark may read in pieces: line, path, piece, place.

    ``piece`` is where the line's piece of the file begins. ``place`` ascends by one from line to line
    of a piece.
    """
    return spark.read.text(path).select(
        F.col("value").alias("line"), F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("piece"),
        F.monotonically_increasing_id().alias("place"),
    )


def stream_export_lines(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New CSV export files under ``path`` as a stream of numbered lines."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _numbered(reader.text(path, wholetext=True))


def _numbered(files: DataFrame) -> DataFrame:
    texts = files.select(
        F.col("_metadata.file_path").alias("path"),
        F.regexp_replace("value", r"\r?\n$", "").alias("text"),
    )
    lines = texts.select("path", F.posexplode(F.split("text", r"\r?\n")).alias("pos", "line"))
    line_no = (F.col("pos") + 1).cast("int")
    return lines.select(
        F.xxhash64("path", line_no).alias("line_id"),
        F.regexp_extract("path", r"([^/]+)$", 1).alias("file_name"),
        line_no.alias("line_no"),
        "line",
    )
