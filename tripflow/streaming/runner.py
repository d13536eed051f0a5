"""Starting streaming queries into table sinks and running them to the end of their input."""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tripflow.streaming.sinks import EpochTable

BatchFn = Callable[[DataFrame, int], None]


def start(
    df: DataFrame,
    batch_fn: BatchFn,
    checkpoint: str,
    output_mode: str = "append",
    available_now: bool = True,
    processing_time: str = "1 second",
    name: str | None = None,
) -> StreamingQuery:
    """Start ``df`` with ``foreachBatch(batch_fn)``, checkpointed at ``checkpoint``.

    ``available_now`` processes what is there and stops (backfills, tests); otherwise the query
    runs every ``processing_time`` until stopped. Offsets and aggregate state live in the
    checkpoint, so a restart resumes where the last committed batch ended.
    """
    writer = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(batch_fn)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def to_table(df: DataFrame, table: EpochTable, checkpoint: str, output_mode: str = "append", **kw) -> StreamingQuery:
    """Start ``df`` writing each micro-batch into ``table`` exactly once."""
    return start(df, lambda batch, epoch: table.write(batch, epoch), checkpoint, output_mode, **kw)


def await_all(spark: SparkSession, queries: list[StreamingQuery]) -> None:
    """Wait until every query has stopped; if one fails, stop the others and raise its error."""
    _await(spark, queries, lambda: any(q.isActive for q in queries))


def await_any(spark: SparkSession, queries: list[StreamingQuery]) -> None:
    """Wait until any query stops, then stop the rest; raise if the one that stopped failed."""
    _await(spark, queries, lambda: all(q.isActive for q in queries))


def _await(spark: SparkSession, queries: list[StreamingQuery], waiting: Callable[[], bool]) -> None:
    try:
        while waiting():
            for q in queries:
                q.awaitTermination(0.1)  # raises the error of a failed query
        for q in queries:
            if not q.isActive:
                q.awaitTermination()
    finally:
        for q in queries:
            if q.isActive:
                q.stop()
        spark.streams.resetTerminated()


def run_to_end(spark: SparkSession, df: DataFrame, table: EpochTable, checkpoint: str, output_mode: str = "append") -> None:
    """Process all available input of ``df`` into ``table`` and return when done."""
    await_all(spark, [to_table(df, table, checkpoint, output_mode)])


def run_batches(query: StreamingQuery, batches: int, done: Callable[[], bool], timeout: float = 600.0) -> None:
    """Let a running query work until ``done()`` says ``batches`` batches are committed, then stop it.

    Raises TimeoutError if that takes more than ``timeout`` seconds.
    """
    deadline = time.monotonic() + timeout
    while query.isActive and not done():
        if time.monotonic() > deadline:
            query.stop()
            raise TimeoutError(f"{batches} batches were not committed in {timeout} seconds")
        time.sleep(0.2)
    query.stop()
    if query.exception() is not None:
        raise query.exception()
