"""Running totals over time that no single task has to compute for a whole key.

Each key's time is cut into spans. Totals run within a span, where all tasks work at once; the few
numbers that sum a span up then run over the spans, and are added to its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_running(events: DataFrame, key: str, time: str, order: list[str], change: str, span: int = 3_600) -> DataFrame:
    """Add what ``change`` sums up to within each ``key``, in the order of ``time`` and then ``order``.

    Adds ``total``, the sum up to and including the row; ``lowest``, the least total before the row and
    at most 0; and ``place``, the row's number from 1. A null key is a key like any other. ``span`` is
    in seconds.
    """
    events = events.withColumn("_span", F.floor(F.unix_seconds(time) / span))
    up_to = Window.partitionBy(key, "_span").orderBy(time, *order).rowsBetween(Window.unboundedPreceding, 0)
    before = up_to.rowsBetween(Window.unboundedPreceding, -1)
    within = events.withColumns({"_total": F.sum(change).over(up_to), "_place": F.row_number().over(up_to)}).withColumn(
        "_lowest", F.min("_total").over(before)
    )
    spans = within.groupBy(F.col(key).alias("_key"), F.col("_span").alias("_of")).agg(
        F.sum(change).alias("_moved"), F.min("_total").alias("_dip"), F.count("*").alias("_rows")
    )
    earlier = Window.partitionBy("_key").orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)
    first = lambda column: F.coalesce(column.over(earlier), F.lit(0))
    spans = spans.withColumns({"_base": first(F.sum("_moved")), "_past": first(F.sum("_rows"))})
    spans = spans.withColumn("_low", F.least(F.lit(0), F.min(F.col("_base") + F.col("_dip")).over(earlier))).drop("_moved", "_dip", "_rows")
    joined = within.join(spans, F.col(key).eqNullSafe(F.col("_key")) & (F.col("_span") == F.col("_of")))
    return joined.withColumns({
        "total": F.col("_base") + F.col("_total"),
        "lowest": F.least(F.col("_low"), F.col("_base") + F.col("_lowest")),  # least skips nulls
        "place": F.col("_past") + F.col("_place"),
    }).drop("_span", "_total", "_place", "_lowest", *spans.columns)
