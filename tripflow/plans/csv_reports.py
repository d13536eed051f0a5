"""Batch jobs over the exported ride CSV lines, ``ride_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tripflow.operators import analytics, ride_lines
from tripflow.plans.reports import route_window_stats_sql
from tripflow.schemas import RIDE_FIELDS
from tripflow.sources.tables import LINES, read_table, spread


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, LINES))


def classified(spark: SparkSession, data_dir: str) -> DataFrame:
    return ride_lines.classify_lines(lines(spark, data_dir))


def ride_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rides of every valid data line, keyed by line_id; invalid lines are quarantined."""
    rides, _ = ride_lines.type_lines(lines(spark, data_dir), on_error="reject")
    return rides


def ride_csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine: invalid data lines with the first reason found."""
    _, rejects = ride_lines.type_lines(lines(spark, data_dir), on_error="reject")
    return rejects


def ride_csv_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export file: line counts by kind and whether the file may be published."""
    return ride_lines.validate_files(classified(spark, data_dir))


def csv_route_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship route window statistics computed straight from the CSV lines."""
    return analytics.route_window_stats(ride_csv_ingest(spark, data_dir))


def _typed_field_sql(i: int, dtype: T.DataType) -> str:
    f = f"f[{i + 1}]"
    if isinstance(dtype, T.IntegerType):
        return f"TRY_CAST(NULLIF(regexp_extract({f}, '^\\s*([+-]?[0-9]+)\\s*$', 1), '') AS INTEGER)"
    if isinstance(dtype, T.FloatType):
        number = "[+-]?(?:[0-9]+(?:\\.[0-9]*)?|\\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
        return f"TRY_CAST(NULLIF(regexp_extract({f}, '^\\s*({number})\\s*$', 1), '') AS FLOAT)"
    if isinstance(dtype, T.TimestampType):
        p = f"regexp_extract_all({f}, '[0-9]+')"
        pattern = "^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}$"
        return (
            f"CASE WHEN regexp_matches({f}, '{pattern}') AND CAST({p}[4] AS INTEGER) <= 23"
            f" AND CAST({p}[5] AS INTEGER) <= 59 AND CAST({p}[6] AS INTEGER) <= 59"
            f" THEN TRY_CAST(printf('%04d-%02d-%02d %02d:%02d:%02d+00', CAST({p}[1] AS INTEGER), CAST({p}[2] AS INTEGER),"
            f" CAST({p}[3] AS INTEGER), CAST({p}[4] AS INTEGER), CAST({p}[5] AS INTEGER), CAST({p}[6] AS INTEGER))"
            f" AS TIMESTAMPTZ) END"
        )
    return f


def _classified_sql() -> str:
    typed = ",\n       ".join(f"{_typed_field_sql(i, t)} AS {n}" for i, (n, t) in enumerate(RIDE_FIELDS))
    checks = " ".join(
        f"WHEN {n} IS NULL THEN {{'reason': '{_SQL_REASON[type(t).__name__]}', 'field': '{n}'}}"
        for n, t in RIDE_FIELDS
        if not isinstance(t, T.StringType)
    )
    return f"""
WITH split AS (
  SELECT line_id, file_name, line_no, line,
         CASE WHEN line_no = 1 THEN 'header' WHEN regexp_matches(line, '^\\s*$') THEN 'blank' ELSE 'data' END AS kind,
         list_transform(string_split(line, ','),
                        lambda x: CASE WHEN length(x) >= 2 AND x[1] = '"' AND x[-1] = '"'
                                  THEN replace(x[2:-2], '""', '"') ELSE x END) AS f
  FROM ride_lines),
typed AS (
  SELECT line_id, file_name, line_no, kind, len(f) AS nf,
       {typed}
  FROM split),
classified AS (
  SELECT *, CASE WHEN kind <> 'data' THEN NULL
                 WHEN nf < 18 THEN {{'reason': 'too_few_fields', 'field': NULL}}
                 {checks} END AS v
  FROM typed)
"""


_SQL_REASON = {"IntegerType": "bad_integer", "FloatType": "bad_float", "TimestampType": "bad_time"}
_RIDE_LIST = ", ".join(n for n, _ in RIDE_FIELDS)

RIDE_CSV_INGEST_SQL = _classified_sql() + f"SELECT line_id, {_RIDE_LIST} FROM classified WHERE kind = 'data' AND v IS NULL"

RIDE_CSV_REJECTS_SQL = _classified_sql() + (
    "SELECT line_id, file_name, line_no, v.reason AS reason, v.field AS field FROM classified"
    " WHERE kind = 'data' AND v IS NOT NULL"
)

RIDE_CSV_VALIDATE_SQL = _classified_sql() + """
SELECT file_name, count(*) AS lines,
       count(*) FILTER (WHERE kind = 'blank') AS blank_lines,
       count(*) FILTER (WHERE kind = 'data' AND v IS NULL) AS valid_lines,
       count(*) FILTER (WHERE kind = 'data' AND v IS NOT NULL) AS invalid_lines,
       count(*) FILTER (WHERE kind = 'data' AND v IS NOT NULL) = 0 AS passed
FROM classified GROUP BY file_name
"""

CSV_ROUTE_WINDOW_STATS_SQL = _classified_sql() + ", ingested AS (SELECT * FROM classified WHERE kind = 'data' AND v IS NULL)" + \
    route_window_stats_sql("ingested")
