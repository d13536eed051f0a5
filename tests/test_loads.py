"""Files in pieces, merged histories, changing schemas, refreshed statistics, central zones and quiet routes."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, duckdb_result
from tripflow.operators import analytics, registry, ride_lines
from tripflow.plans import alerts, centrality, file_loads, publishing, refresh, result_versions, topic_reports
from tripflow.schemas import REGISTRY_SCHEMA, RIDE_COLUMNS, RIDE_SCHEMA, ROUTE_WINDOW_STATS_TOPIC
from tripflow.sources.tables import LINES, RIDES, read_table
from tripflow.sources.topics import TopicTable, kafka_address
from tripflow.streaming import runner
from tripflow.streaming.sinks import EpochTable


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("size", ["128m", "3000"])
def test_line_numbers_do_not_depend_on_the_pieces(spark, sf_small, scratch, size):
    lines = [r.line.replace("\n", " ").replace("\r", " ") for r in read_table(spark, sf_small, LINES).where("line_no > 1").orderBy("line_id").collect()]
    lines[5] = '1,"2025-03-01 00:00:00'  # made up: a quote that is never closed
    with open(f"{scratch}/rides.csv", "w", newline="") as file:
        file.write("".join(line + "\n" for line in ["VendorID,and,so,on", *lines]))
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    try:
        assert (spark.read.text(f"{scratch}/rides.csv").rdd.getNumPartitions() > 10) == (size == "3000")
        rides = file_loads.load_rides_file(spark, f"{scratch}/rides.csv", f"{scratch}/out")
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    table = spark.createDataFrame([(i, "f", i, line) for i, line in enumerate(lines, 2)], "line_id long, file_name string, line_no int, line string")
    expected, rejects = ride_lines.type_lines(table, on_error="reject")
    assert _same(rides, expected.withColumnRenamed("line_id", "line_number"))
    quarantined = spark.read.parquet(f"{scratch}/out/quarantine")
    assert _same(quarantined.select("line_number", "reason", "field"), rejects.select("line_id", "reason", "field"))


def test_history_holds_each_ride_once(spark, odd_dir, scratch):
    msgs, values = topic_reports.topic_to_decode(spark, odd_dir), topic_reports.value_schemas(spark, odd_dir)
    lines = read_table(spark, odd_dir, LINES)
    history = file_loads.merge_history(lines, msgs.union(publishing.ride_publish(spark, odd_dir)), values, scratch)
    exported = ride_lines.type_lines(lines, on_error="reject")[0].count()
    sent = topic_reports.ride_topic_decode_audit(spark, odd_dir).where("status = 'valid'").agg(F.sum("messages")).first()[0]
    totals = history.agg(F.count("*"), F.sum("csv_lines"), F.sum("messages"), F.min(F.col("messages") - F.col("csv_lines"))).first()
    assert totals[1:] == (exported, exported + sent, 0) and history.select(*RIDE_COLUMNS).distinct().count() == totals[0]
    assert spark.read.parquet(f"{scratch}/invalid_lines").count() > 0 and spark.read.parquet(f"{scratch}/invalid_messages").count() > 0


def test_a_changed_schema_gets_its_own_id(spark, sf_small, scratch):
    rides, known = read_table(spark, sf_small, RIDES), spark.read.parquet(f"{sf_small}/schema_versions.parquet")
    old, new = analytics.route_window_stats(rides), result_versions.with_greatest_amount(rides)
    topic, path = TopicTable(spark, scratch, ROUTE_WINDOW_STATS_TOPIC), f"{scratch}/registry"
    ids = [result_versions.publish_version(spark, r, topic, path, known, load) for load, r in enumerate([old, new, old, new])]
    assert ids[0] != ids[1] and ids[:2] == ids[2:] and not set(ids) & {r.schema_id for r in known.collect()}
    registered = spark.read.schema(REGISTRY_SCHEMA).parquet(path)
    assert sorted((r.schema_id, r.version) for r in registered.collect()) == sorted(zip(ids[:2], (1, 2)))
    read = result_versions.read_versions(topic, registered, new)
    for version, expected in ((1, old.withColumn("max_window_total_amount", F.lit(None).cast("float"))), (2, new)):
        assert _same(read.where(F.col("version") == version).drop("version", "schema_id"), expected.union(expected))
    assert registry.register(spark, path, "other-value", "{}", known, ids[0]) == max(ids) + 1


def test_refreshed_statistics_equal_a_full_run(spark, sf_small, scratch):
    rides = read_table(spark, sf_small, RIDES)
    table = refresh.RouteStatsTable(spark, f"{scratch}/stats")
    loaded = rides.limit(0)
    for part in range(3):
        new = rides.where(F.pmod(F.xxhash64(*RIDE_COLUMNS), F.lit(3)) == part)
        new.write.parquet(f"{scratch}/in/part-{part}")
        loaded = loaded.union(new)
        for _ in range(2):  # the second load finds nothing new
            table.load(f"{scratch}/in/part-*")
            assert_same(table.current().toArrow(), analytics.route_stats(loaded).toArrow())
    assert len(table.versions.epochs()) == 3
    table._merge(new, table.versions.epochs()[-1])  # a load that is run again after a failure
    assert_same(table.current().toArrow(), analytics.route_stats(rides).toArrow())


def test_central_zones_equal_a_matrix_computation(spark, scratch):
    rng = np.random.default_rng(6)
    flows = rng.integers(0, 8, 400).tolist(), (rng.integers(0, 10, 400) ** 2 % 11).tolist()
    rides = spark.createDataFrame([*zip(*flows), (None, 1), (1, None)], "pu_location_id int, do_location_id int")
    zones = sorted({*flows[0], *flows[1]})
    share = np.zeros((len(zones), len(zones)))
    for a, b in zip(*flows):
        share[zones.index(a), zones.index(b)] += 1
    share = np.where(share.sum(axis=1, keepdims=True) > 0, share / np.maximum(share.sum(axis=1, keepdims=True), 1), 1 / len(zones))
    expected = np.linalg.solve(np.eye(len(zones)) - 0.85 * share.T, np.full(len(zones), 0.15 / len(zones)))
    found = {r.location_id: r.score for r in centrality.central_zones(rides, scratch).collect()}
    assert sorted(found) == zones and np.allclose([found[z] for z in zones], expected, rtol=1e-4)


def test_silences_are_reported_once_wherever_the_stream_is_cut(spark, scratch):
    at = lambda hours, ms=0: dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc) + dt.timedelta(hours=hours, milliseconds=ms)
    # Made-up arrivals: a silence of just a day is none, one of a millisecond more is.
    rows = [(at(0), 1, 2), (at(24), 1, 2), (at(24), 1, 2), (at(48, 1), 1, 2), (at(5), 3, 4), (at(30), None, 4), (at(60), 3, 4), (at(72, 1), 9, 9), (at(72, 2), None, None)]
    rows.sort(key=lambda r: r[0])
    expected = {(1, 2, at(24), 3), (3, 4, at(5), 1), (1, 2, at(48, 1), 1)}
    schema = "arrived_at timestamp, pu_location_id int, do_location_id int"
    for cuts in ([], [2, 4, 8]):
        out = f"{scratch}/{len(cuts)}"
        table = EpochTable(spark, f"{out}/silences")
        for i, (a, b) in enumerate(zip([0, *cuts], [*cuts, len(rows)])):
            spark.createDataFrame(rows[a:b], schema).coalesce(1).write.parquet(f"{out}/in/part-{i}")
            arrivals = spark.readStream.schema(schema).parquet(f"{out}/in/part-*")
            runner.await_all(spark, [runner.to_table(alerts.silent_routes(arrivals), table, f"{out}/checkpoint")])  # goes on as after a restart
        found = [(r.pu_location_id, r.do_location_id, r.last_arrival.astimezone(dt.timezone.utc), r.rides) for r in table.all().collect()]
        assert len(found) == 3 and set(found) == expected


def test_quiet_routes_match_the_statement(spark, sf_small):
    assert_same(alerts.quiet_routes(spark, sf_small).toArrow(), duckdb_result(sf_small, alerts.QUIET_ROUTES_SQL))


def test_kafka_topics_are_named_by_servers_and_topic():
    assert kafka_address("kafka://a:9092,b:9092/taxi_rides") == ("a:9092,b:9092", "taxi_rides")
    with pytest.raises(ValueError):
        kafka_address("kafka://a:9092")
