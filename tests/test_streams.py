"""Streaming jobs: late data per output mode, restart from a checkpoint, stream equals batch."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tripflow.operators import analytics
from tripflow.plans import pipeline, reports, streams, topic_reports
from tripflow.schemas import ENVELOPE_SCHEMA, RIDE_SCHEMA
from tripflow.sources.tables import stream_parquet
from tripflow.streaming import runner
from tripflow.streaming.late import LateRideReporter
from tripflow.streaming.sinks import EpochTable

UTC = dt.timezone.utc


def _ride(minute_of_day: int, pu: int = 1, do: int = 2):
    """A made-up ride that ends at the given minute of 2024-01-01 and lasted ten minutes."""
    end = dt.datetime(2024, 1, 1, tzinfo=UTC) + dt.timedelta(minutes=minute_of_day)
    return (1, end - dt.timedelta(minutes=10), end, 1, 1.0, 1, "N", pu, do, 1, 5.0, 0.0, 0.5, 0.0, 0.0, 0.3, 5.8, 0.0)


def _land_files(spark, folder, batches):
    """Write one Parquet file per batch, with increasing modification times."""
    for i, rows in enumerate(batches):
        path = f"{folder}/b{i:03d}"
        spark.createDataFrame(rows, RIDE_SCHEMA).coalesce(1).write.parquet(path)
        for name in os.listdir(path):
            if name.endswith(".parquet"):
                t = 1_700_000_000 + i * 10
                os.utime(f"{path}/{name}", (t, t))
    return f"{folder}/b*"


# Rides ending 10:05, 12:05, 12:06 and then, late, 10:06.
LATE_BATCHES = [[_ride(605)], [_ride(725)], [_ride(726)], [_ride(606)]]


def _counts(df):
    return sorted((r.window.start.astimezone(UTC).strftime("%H:%M") if r.window.start.tzinfo else r.window.start.strftime("%H:%M"),
                   r.trip_dropoff_count) for r in df.collect())


def test_late_ride_per_output_mode(spark, scratch):
    src = _land_files(spark, f"{scratch}/in", LATE_BATCHES)
    def stream():
        return stream_parquet(spark, src, RIDE_SCHEMA, max_files_per_trigger=1)

    complete = EpochTable(spark, f"{scratch}/complete")
    runner.run_to_end(spark, analytics.dropoff_counts(stream(), lateness="1 minute"), complete, f"{scratch}/c1", "complete")
    assert _counts(complete.latest()) == [("10:00", 2), ("12:00", 2)]
    update = EpochTable(spark, f"{scratch}/update")
    runner.run_to_end(spark, analytics.dropoff_counts(stream(), lateness="1 minute"), update, f"{scratch}/c2", "update")
    assert sorted(_counts(update.all())) == [("10:00", 1), ("12:00", 1), ("12:00", 2)]
    assert _counts(update.latest_per_key(["window", "do_location_id"])) == [("10:00", 1), ("12:00", 2)]
    append = EpochTable(spark, f"{scratch}/append")
    runner.run_to_end(spark, analytics.dropoff_counts(stream(), lateness="1 minute"), append, f"{scratch}/c3", "append")
    assert _counts(append.all()) == [("10:00", 1)]
    reporter = LateRideReporter(spark, f"{scratch}/late", "tpep_dropoff_datetime", "30 minutes", None, "1 minute")
    runner.await_all(spark, [runner.start(stream(), reporter, f"{scratch}/c4")])
    report = reporter.report().collect()
    assert [(r.window.start.strftime("%H:%M"), r.late_rides) for r in report] == [("10:00", 1)]


def test_restart_neither_loses_nor_repeats(spark, scratch):
    rides = [[_ride(600 + 7 * i + j, pu=i % 3) for j in range(3)] for i in range(6)]
    src = _land_files(spark, f"{scratch}/in", rides[:4])
    table = EpochTable(spark, f"{scratch}/out")
    ckpt = f"{scratch}/ckpt"
    def agg():
        return analytics.route_window_stats(stream_parquet(spark, src, RIDE_SCHEMA, max_files_per_trigger=1))

    runner.run_to_end(spark, agg(), table, ckpt, "complete")
    for i, batch in enumerate(rides[4:], start=4):
        path = f"{scratch}/in/b{i:03d}"
        spark.createDataFrame(batch, RIDE_SCHEMA).coalesce(1).write.parquet(path)
    runner.run_to_end(spark, agg(), table, ckpt, "complete")
    everything = analytics.route_window_stats(spark.createDataFrame([r for b in rides for r in b], RIDE_SCHEMA))
    got = table.latest()
    assert got.exceptAll(everything).count() == 0 and everything.exceptAll(got).count() == 0
    assert got.agg(F.sum("window_trip_count")).first()[0] == 18


@pytest.mark.parametrize("name,batch", [
    ("stream_route_stats", reports.route_stats),
    ("stream_pickup_counts_sliding", reports.pickup_counts_sliding),
    ("stream_route_window_stats", reports.route_window_stats),
    ("stream_route_stats_update", reports.route_stats),
])
def test_stream_equals_batch(spark, sf_small, name, batch):
    got, want = getattr(streams, name)(spark, sf_small), batch(spark, sf_small)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_pipeline_publishes_the_flagship(spark, sf_small):
    got = pipeline.ride_stream_analytics(spark, sf_small)
    want = topic_reports.topic_route_window_stats(spark, sf_small)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_landing_and_raw_rides(spark, sf_small):
    landed = streams.ride_topic_landing(spark, sf_small)
    consumed = topic_reports.ride_topic_consume(spark, sf_small).drop("key_vendor_id")
    assert landed.exceptAll(consumed).count() == 0 and consumed.exceptAll(landed).count() == 0
    raw = streams.stream_raw_rides(spark, sf_small)
    decoded = topic_reports.ride_topic_decode(spark, sf_small)
    assert raw.exceptAll(decoded).count() == 0 and decoded.exceptAll(raw).count() == 0


def test_reported_late_rides_are_what_spark_drops(spark, scratch):
    import random

    rng = random.Random(7)
    # Made-up rides over one day, arriving in six batches; one in ten arrives hours late.
    rides = []
    for i in range(600):
        minute = 60 + i * 2 + rng.randint(-5, 5)
        if rng.random() < 0.1:
            minute -= rng.randint(60, 300)
        rides.append(_ride(max(minute, 0), pu=rng.randint(1, 3), do=rng.randint(1, 4)))
    batches = [rides[k * 100:(k + 1) * 100] for k in range(6)]
    src = _land_files(spark, f"{scratch}/in", batches)

    def stream():
        return stream_parquet(spark, src, RIDE_SCHEMA, max_files_per_trigger=1)

    update = EpochTable(spark, f"{scratch}/update")
    runner.run_to_end(spark, analytics.dropoff_counts(stream(), lateness="1 minute"), update, f"{scratch}/c1", "update")
    kept = {(r.window.start, r.do_location_id): r.trip_dropoff_count
            for r in update.latest_per_key(["window", "do_location_id"]).collect()}
    reporter = LateRideReporter(spark, f"{scratch}/late", "tpep_dropoff_datetime", "30 minutes", None, "1 minute")
    runner.await_all(spark, [runner.start(stream(), reporter, f"{scratch}/c2")])
    late = {(r.window.start, r.do_location_id): r.n for r in
            reporter.late_rides().groupBy("window", "do_location_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    everything = analytics.dropoff_counts(spark.createDataFrame(rides, RIDE_SCHEMA)).collect()
    assert sum(late.values()) > 0
    for r in everything:
        key = (r.window.start, r.do_location_id)
        assert r.trip_dropoff_count - late.get(key, 0) == kept.get(key, 0), key


def test_pipeline_runs_continuously_until_stopped(spark, sf_small, scratch):
    import time

    src = stream_parquet(spark, f"{sf_small}/ride_messages.parquet", ENVELOPE_SCHEMA)
    values = topic_reports.value_schemas(spark, sf_small)
    run = pipeline.start_pipeline(spark, src, values, f"{scratch}/live", available_now=False,
                                  processing_time="1 second", show_rows=1)
    want = topic_reports.topic_route_window_stats(spark, sf_small)
    expected = want.count()
    deadline = time.monotonic() + 180
    got = None
    try:
        while time.monotonic() < deadline:
            if run.publisher.topic.epochs():
                got = run.flagship(spark)
                if got.count() == expected:
                    break
            time.sleep(1)
    finally:
        for q in run.queries.values():
            q.stop()
    assert got is not None and got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_landing_resumes_without_loss_or_repeats(spark, sf_small, scratch):
    import pyarrow.parquet as pq

    # The topic split into four files, landed one file per trigger, stopped and restarted.
    msgs = pq.read_table(f"{sf_small}/ride_messages.parquet")
    step = (msgs.num_rows + 3) // 4
    for i in range(4):
        os.makedirs(f"{scratch}/topic/f{i}")
        pq.write_table(msgs.slice(i * step, step), f"{scratch}/topic/f{i}/part.parquet")
        t = 1_700_000_000 + i * 10
        os.utime(f"{scratch}/topic/f{i}/part.parquet", (t, t))
    values = topic_reports.value_schemas(spark, sf_small)
    root = f"{scratch}/landing"

    def source():
        return stream_parquet(spark, f"{scratch}/topic/f*", ENVELOPE_SCHEMA, max_files_per_trigger=1)

    landing = streams.Landing(spark, root, values)
    first = runner.start(source(), landing, f"{root}/checkpoint", available_now=False, processing_time="0 seconds")
    runner.run_batches(first, 1, done=lambda: len(landing.rides.epochs()) >= 1)
    assert 1 <= len(landing.rides.epochs()) < 4
    runner.await_all(spark, [runner.start(source(), streams.Landing(spark, root, values), f"{root}/checkpoint")])
    landed = streams.Landing(spark, root, values).rides.all()
    consumed = topic_reports.ride_topic_consume(spark, sf_small).drop("key_vendor_id")
    assert landed.count() == consumed.count()
    assert landed.exceptAll(consumed).count() == 0 and consumed.exceptAll(landed).count() == 0
