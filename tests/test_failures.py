"""Crashes, rival writers and hostile input: nothing may be lost, repeated or stop a job."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tripflow.functions.csv_fields import split_fields
from tripflow.sources.topics import TopicTable
from tripflow.streaming import runner


def _messages(spark, *values):
    return spark.createDataFrame([(None, bytearray(v.encode())) for v in values], "key binary, value binary")


def _read(topic):
    rows = topic.all().collect()
    assert len({(r["partition"], r["offset"]) for r in rows}) == len(rows)
    return sorted(bytes(r["value"]).decode() for r in rows)


def test_an_interrupted_append_is_written_anew(spark, scratch):
    topic = TopicTable(spark, scratch, "t")
    topic.append(_messages(spark, "a", "b"), 0)
    topic.append(_messages(spark, "half"), 1)
    os.remove(f"{topic.folder(1)}/_SUCCESS")  # as after a crash
    assert _read(topic) == ["a", "b"]
    topic.append(_messages(spark, "c", "d"), 1)
    assert _read(topic) == ["a", "b", "c", "d"]
    topic.append(_messages(spark, "c", "d"), 1)
    assert _read(topic) == ["a", "b", "c", "d"]


def test_publishers_without_numbers_lose_nothing(spark, scratch):
    topic, rival = TopicTable(spark, scratch, "t", partitions=3), TopicTable(spark, scratch, "t", partitions=3)
    topic.append(_messages(spark, "a", "b"))
    rival.append(_messages(spark, "x"))
    topic.append(_messages(spark, "a", "b"))
    assert _read(topic) == ["a", "a", "b", "b", "x"]


def test_empty_appends_do_not_restart_the_offsets(spark, scratch):
    topic = TopicTable(spark, scratch, "t")
    topic.append(_messages(spark, "a", "b"), 0)
    topic.append(_messages(spark, "a").limit(0), 1)
    topic.append(_messages(spark, "c"), 2)
    assert _read(topic) == ["a", "b", "c"]
    assert topic.read(2).first().offset > topic.read(0).agg(F.max("offset")).first()[0]


@pytest.mark.parametrize("field", ["x" * 20_000, '""' * 10_000])
def test_long_quoted_fields(spark, field):
    rows = spark.createDataFrame([(f'1,"{field}",2',), (f'1,"{field}',)], "line string").select(split_fields(F.col("line")).alias("f")).collect()
    assert rows[0]["f"] == ["1", field.replace('""', '"'), "2"]
    assert rows[1]["f"] == ["1", f'"{field}']


def test_a_failed_query_stops_the_others_and_leaves_the_session_usable(spark, scratch):
    def stream():
        return spark.readStream.format("rate").load()

    def fail(batch, epoch):
        raise RuntimeError("made to fail")

    healthy = runner.start(stream(), lambda batch, epoch: None, f"{scratch}/a", available_now=False)
    failing = runner.start(stream(), fail, f"{scratch}/b", available_now=False)
    with pytest.raises(StreamingQueryException):
        runner.await_any(spark, [healthy, failing])
    assert not healthy.isActive
    runner.await_all(spark, [runner.start(stream(), lambda batch, epoch: None, f"{scratch}/c")])
