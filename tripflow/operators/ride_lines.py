"""Typing exported ride CSV lines into rides, with quarantine and per-file validation.

Input is a line table: ``line_id, file_name, line_no, line``, where line 1 of each file is its
header. Each data line holds the 18 ride fields by position; extra fields are ignored. A line is
invalid when it has fewer than 18 fields or a field breaks its type's rule, and the first
failing field in position order names the reason. Everything is one narrow projection, so
typing never shuffles; only the per-file validation aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.functions.csv_fields import is_blank, parse_float, parse_int, parse_time, split_fields
from tripflow.schemas import RIDE_FIELDS

ON_ERROR = ("fail", "reject")
_REASON = {T.IntegerType: "bad_integer", T.FloatType: "bad_float", T.TimestampType: "bad_time"}


class InvalidLinesError(ValueError):
    """Raised under the ``fail`` policy when any data line is invalid."""


def _parse(field: Column, dtype: T.DataType, zone: str) -> Column:
    if isinstance(dtype, T.IntegerType):
        return parse_int(field)
    if isinstance(dtype, T.FloatType):
        return parse_float(field)
    if isinstance(dtype, T.TimestampType):
        return parse_time(field, zone)
    return field


def classify_lines(lines: DataFrame, source_tz: str = "UTC") -> DataFrame:
    """Every line with ``kind`` (header, blank or data), ``reason``, ``field`` and the typed ride.

    ``reason`` is null for a valid data line; otherwise too_few_fields (``field`` null) or
    bad_integer, bad_float or bad_time with ``field`` the ride column that failed.
    """
    kind = F.when(F.col("line_no") == 1, F.lit("header")).when(is_blank(F.col("line")), F.lit("blank"))
    df = lines.withColumn("kind", F.coalesce(kind, F.lit("data")))
    df = df.withColumn("_f", F.when(F.col("kind") == "data", split_fields(F.col("line"))))
    typed = {name: _parse(F.get(F.col("_f"), i), dtype, source_tz) for i, (name, dtype) in enumerate(RIDE_FIELDS)}
    df = df.withColumns(typed)
    # First failing field in position order: a field is bad when its text is present but its
    # typed value is null (the flag is free text and never fails).
    failure = None
    for name, dtype in RIDE_FIELDS:
        if isinstance(dtype, T.StringType):
            continue
        cond = F.col(name).isNull()
        pair = F.struct(F.lit(_REASON[type(dtype)]).alias("reason"), F.lit(name).alias("field"))
        failure = F.when(cond, pair) if failure is None else failure.when(cond, pair)
    df = df.withColumn("_v", _verdict(failure))
    # The row leaves through a one-row generator. Filters on the verdict then stay above it:
    # pushed below, they would inline the split and every parse into the filter condition and
    # evaluate them again wherever the verdict is used.
    keep = [c for c in df.columns if c not in ("_f", "_v")]
    row = F.struct(*[F.col(c) for c in keep], F.col("_v.reason").alias("reason"), F.col("_v.field").alias("field"))
    return df.select(F.inline(F.array(row)))


def _verdict(field_failure: Column) -> Column:
    """Non-data lines have no verdict, short lines are too_few_fields, else the field failure."""
    return F.when(F.col("kind") != "data", F.lit(None)).when(
        F.size("_f") < len(RIDE_FIELDS),
        F.struct(F.lit("too_few_fields").alias("reason"), F.lit(None).cast("string").alias("field")),
    ).otherwise(field_failure)


def valid_rides(classified: DataFrame) -> DataFrame:
    """``line_id`` and the 18 typed fields of the valid data lines."""
    return classified.where((F.col("kind") == "data") & F.col("reason").isNull()).select(
        "line_id", *[n for n, _ in RIDE_FIELDS]
    )


def rejected_lines(classified: DataFrame) -> DataFrame:
    """The invalid data lines: line_id, file_name, line_no, reason, field."""
    return classified.where((F.col("kind") == "data") & F.col("reason").isNotNull()).select(
        "line_id", "file_name", "line_no", "reason", "field"
    )


def validate_files(classified: DataFrame) -> DataFrame:
    """Per file: all lines, blank, valid and invalid lines, and whether it may be published."""
    data = F.col("kind") == "data"
    return (
        classified.groupBy("file_name")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(F.col("kind") == "blank").alias("blank_lines"),
            F.count_if(data & F.col("reason").isNull()).alias("valid_lines"),
            F.count_if(data & F.col("reason").isNotNull()).alias("invalid_lines"),
        )
        .withColumn("passed", F.col("invalid_lines") == 0)
    )


def type_lines(
    lines: DataFrame, on_error: str = "fail", source_tz: str = "UTC"
) -> DataFrame | tuple[DataFrame, DataFrame]:
    """Typed rides of the valid data lines.

    ``fail`` (default): checks every line first and raises :class:`InvalidLinesError` if any is
    invalid, naming the files that failed. ``reject``: returns ``(rides, rejects)``.
    """
    if on_error not in ON_ERROR:
        raise ValueError(f"on_error must be one of {ON_ERROR}")
    if on_error == "fail" and lines.isStreaming:
        raise ValueError("the fail policy checks every line first; streams use the reject policy")
    classified = classify_lines(lines, source_tz)
    if on_error == "reject":
        return valid_rides(classified), rejected_lines(classified)
    failed = validate_files(classified).where(~F.col("passed")).select("file_name", "invalid_lines").limit(20).collect()
    if failed:
        names = ", ".join(f"{r.file_name} ({r.invalid_lines} invalid)" for r in failed)
        raise InvalidLinesError(f"invalid lines in: {names}")
    return valid_rides(classified)
