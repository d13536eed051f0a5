"""Encoding, round trips, the producer job and the backfill."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tripflow.operators import ride_lines
from tripflow.plans import publishing as pub
from tripflow.plans import reports, topic_reports
from tripflow.schemas import RIDE_COLUMNS
from tripflow.sources.tables import LINES, REGISTRY, read_table
from tripflow.sources.topics import TopicTable


def test_keys_are_framed_vendor_ids(spark, sf_mid):
    rows = pub.ride_key_encode(spark, sf_mid).distinct().collect()
    for r in rows:
        z = (r.vendor_id << 1) ^ (r.vendor_id >> 31)
        assert r.key == bytes([0, 0, 0, 0, 11, z])  # vendor ids are small
    assert pub.ride_key_encode(spark, sf_mid).count() == reports.rides(spark, sf_mid).where("vendor_id is not null").count()


def test_values_carry_schema_12_and_round_trip(spark, data_root):
    for folder in (f"{data_root}/sf0.01", f"{data_root}/odd"):
        enc = pub.ride_value_encode(spark, folder)
        assert enc.where(F.substring("value", 1, 5) != F.lit(bytes([0, 0, 0, 0, 12]))).count() == 0
        src = pub.complete_rides(reports.rides(spark, folder))
        back = pub.ride_roundtrip(spark, folder)
        assert back.columns == RIDE_COLUMNS
        assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0


def test_result_round_trip_is_exact(spark, data_root):
    for folder in (f"{data_root}/sf0.01", f"{data_root}/odd"):
        a4 = reports.route_window_stats(spark, folder)
        back = pub.result_roundtrip(spark, folder)
        assert back.exceptAll(a4).count() == 0 and a4.exceptAll(back).count() == 0
        enc = pub.route_window_stats_encode(spark, folder)
        assert enc.where(F.substring("value", 1, 5) != F.lit(bytes([0, 0, 0, 0, 21]))).count() == 0


def test_publish_writes_every_valid_line_once(spark, sf_mid, scratch):
    topic = TopicTable(spark, scratch, "taxi_rides", partitions=6)
    lines = read_table(spark, sf_mid, LINES)
    written = pub.publish_rides(spark, lines, read_table(spark, sf_mid, REGISTRY), topic,
                               quarantine_path=f"{scratch}/quarantine", on_error="reject", load=0)
    valid = ride_lines.type_lines(lines, on_error="reject")[0].count()
    out = topic.all()
    assert out.count() == valid == sum(written.values())
    assert out.select("partition", "offset").distinct().count() == valid
    again = pub.publish_rides(spark, lines, read_table(spark, sf_mid, REGISTRY), topic,
                              quarantine_path=f"{scratch}/quarantine", on_error="reject", load=0)
    assert again == written and topic.all().count() == valid
    decoded = topic_reports.consume_rides(out, topic_reports.value_schemas(spark, sf_mid),
                                          topic_reports.key_schemas(spark, sf_mid))
    assert decoded.count() == valid
    assert decoded.where("key_vendor_id is null or key_vendor_id != vendor_id").count() == 0


def test_publish_fail_policy_writes_nothing(spark, sf_mid, scratch):
    topic = TopicTable(spark, scratch, "taxi_rides", partitions=6)
    with pytest.raises(ride_lines.InvalidLinesError):
        pub.publish_rides(spark, read_table(spark, sf_mid, LINES), read_table(spark, sf_mid, REGISTRY), topic)
    assert topic.all().count() == 0


def test_backfill_replaces_and_counts(spark, sf_mid, scratch):
    msgs = topic_reports.topic(spark, sf_mid)
    values = topic_reports.value_schemas(spark, sf_mid)
    first = pub.backfill(spark, msgs, values, scratch)
    second = pub.backfill(spark, msgs, values, scratch)
    assert first == second
    assert first["trip_stats"] == topic_reports.topic_route_stats(spark, sf_mid).count()
    table = TopicTable(spark, scratch, "trip_stats_window")
    assert table.latest().count() == first["trip_stats_window"]


def test_keyed_result_messages(spark, sf_small):
    from tripflow.functions.avro import parse_schema
    from tripflow.operators import messages
    result = reports.route_stats(spark, sf_small)
    msgs = pub.result_messages(result, "trip_stats", ["pu_location_id", "do_location_id"], key_schema_id=31)
    keys = pub.result_key_schema(result, "trip_stats", ["pu_location_id", "do_location_id"])
    assert parse_schema(keys).kind == "record"
    back = messages.decode_values(msgs, {31: keys}, result.select("pu_location_id", "do_location_id").schema,
                                  column="key")
    want = result.select("pu_location_id", "do_location_id")
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0


def test_csv_to_topic_to_stream_end_to_end(spark, sf_small, scratch):
    from tripflow.operators import analytics
    from tripflow.plans import pipeline

    topic = TopicTable(spark, scratch, "taxi_rides", partitions=6)
    lines = read_table(spark, sf_small, LINES)
    registry_df = read_table(spark, sf_small, REGISTRY)
    pub.publish_rides(spark, lines.where("line_no <= 200"), registry_df, topic,
                      quarantine_path=f"{scratch}/quarantine", on_error="reject", load=0)
    pub.publish_rides(spark, lines.where("line_no > 200"), registry_df, topic,
                      quarantine_path=f"{scratch}/quarantine", on_error="reject", load=1)
    values = topic_reports.value_schemas(spark, sf_small)
    run = pipeline.run_pipeline(spark, topic.stream(max_files_per_trigger=2), values, f"{scratch}/stream", show_rows=1)
    got = run.flagship(spark)
    want = analytics.route_window_stats(ride_lines.type_lines(lines, on_error="reject")[0])
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_command_line_jobs(spark, sf_small, scratch, capsys):
    from tripflow.__main__ import main

    main(["report", "delivery_audit", sf_small, "--out", f"{scratch}/audit"])
    assert spark.read.parquet(f"{scratch}/audit").count() == topic_reports.delivery_audit(spark, sf_small).count()
    main(["publish", f"{sf_small}/ride_lines.parquet", f"{sf_small}/schema_versions.parquet", f"{scratch}/topics",
          "--on-error", "reject"])
    valid = ride_lines.type_lines(read_table(spark, sf_small, LINES), on_error="reject")[0].count()
    assert f'"messages": {valid}' in capsys.readouterr().out
    main(["backfill", f"{scratch}/topics/taxi_rides", f"{sf_small}/schema_versions.parquet", f"{scratch}/results"])
    assert TopicTable(spark, f"{scratch}/results", "trip_stats_window").latest().count() > 0
