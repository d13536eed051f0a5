"""Event-time column expressions: elapsed trip duration and epoch-aligned windows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def elapsed_seconds(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end``, truncated toward zero.

    Uses the instants' microsecond counts, so the session time zone and its clock changes have
    no effect (timestamp subtraction would use wall-clock time). Null when either side is null;
    zero and negative durations are kept.
    """
    diff = F.unix_micros(_col(end)) - F.unix_micros(_col(start))
    # ``div`` is integral division truncating toward zero, like Java's long division.
    return F.call_function("div", diff, F.lit(MICROS_PER_SECOND).cast("long"))


def event_window(time_col: str, size: str, slide: str | None = None) -> Column:
    """Epoch-aligned event-time window ``struct<start, end>``, half-open ``[start, end)``.

    Tumbling when ``slide`` is None; otherwise windows of ``size`` starting every ``slide``.
    Rows with a null time fall in no window.
    """
    if slide is None or slide == size:
        return F.window(time_col, size)
    return F.window(time_col, size, slide)
