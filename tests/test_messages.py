"""Topic decoding against a plain per-message decoder written for the test, and DuckDB."""

from __future__ import annotations

import datetime as dt
import json
import struct

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same, duckdb_result
from tripflow.plans import topic_reports as tr
from tripflow.schemas import RIDE_COLUMNS

UTC = dt.timezone.utc


class Bad(Exception):
    pass


def _varint(b: bytes, i: int, limit: int) -> tuple[int, int]:
    out = shift = 0
    for k in range(limit):
        if i >= len(b):
            raise Bad()
        x = b[i]
        i += 1
        out |= (x & 0x7F) << shift
        shift += 7
        if not x & 0x80:
            return out, i
    raise Bad()


def _zz(u: int, bits: int) -> int:
    u &= (1 << bits) - 1
    v = (u >> 1) ^ -(u & 1)
    return v


def _value(b: bytes, i: int, t):
    if isinstance(t, list):
        idx, i = _varint(b, i, 10)
        idx = _zz(idx, 64)
        if not 0 <= idx < len(t):
            raise Bad()
        return _value(b, i, t[idx])
    if isinstance(t, dict):
        v, i = _value(b, i, t["type"])
        if t.get("logicalType") == "timestamp-millis":
            v = dt.datetime(1970, 1, 1, tzinfo=UTC) + dt.timedelta(milliseconds=v)
        return v, i
    if t == "null":
        return None, i
    if t == "int":
        u, i = _varint(b, i, 5)
        return _zz(u, 32), i
    if t == "long":
        u, i = _varint(b, i, 10)
        return _zz(u, 64), i
    if t == "float":
        if i + 4 > len(b):
            raise Bad()
        return struct.unpack("<f", b[i : i + 4])[0], i + 4
    if t == "string":
        n, i = _varint(b, i, 10)
        n = _zz(n, 64)
        if n < 0 or i + n > len(b):
            raise Bad()
        return b[i : i + n].decode("utf-8"), i + n
    raise AssertionError(t)


def plain_decode(value, schemas: dict[int, dict]):
    """(status, schema_id, row or None) for one message value."""
    if value is None:
        return "null_value", None, None
    if len(value) < 5:
        return "too_short", None, None
    sid = int.from_bytes(value[1:5], "big")
    if value[0] != 0:
        return "bad_magic", sid, None
    if sid not in schemas:
        return "unknown_schema", sid, None
    body, i, row = value[5:], 0, {}
    try:
        for f in schemas[sid]["fields"]:
            row[f["name"]], i = _value(body, i, f["type"])
        if i != len(body):
            raise Bad()
    except (Bad, UnicodeDecodeError):
        return "bad_body", sid, None
    return "valid", sid, tuple(row[c] for c in RIDE_COLUMNS)


def _schemas(data_dir, subject):
    reg = pq.read_table(f"{data_dir}/schema_versions.parquet").to_pylist()
    return {r["schema_id"]: json.loads(r["schema"]) for r in reg if r["subject"] == subject}


def _norm(row):
    out = []
    for v in row:
        if isinstance(v, dt.datetime):
            v = v.replace(tzinfo=UTC) if v.tzinfo is None else v.astimezone(UTC)
        elif isinstance(v, float):
            v = struct.unpack("<f", struct.pack("<f", v))[0]
        out.append(v)
    return tuple(out)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def _expected(folder):
    values = _schemas(folder, "taxi_rides-value")
    msgs = pq.read_table(f"{folder}/ride_messages.parquet").to_pylist()
    return msgs, [plain_decode(m["value"], values) for m in msgs]


def test_decode_matches_plain_decoder(spark, folder):
    msgs, expected = _expected(folder)
    want = sorted((_norm(r) if r else (None,) * 18 for _, _, r in expected), key=repr)
    got = sorted((_norm(tuple(r)) for r in tr.ride_topic_decode(spark, folder).collect()), key=repr)
    assert got == want


def test_rejects_and_audit_match_plain_decoder(spark, folder):
    msgs, expected = _expected(folder)
    want = sorted(((m["topic"], m["partition"], m["offset"], s, sid)
                   for m, (s, sid, _) in zip(msgs, expected) if s != "valid"), key=repr)
    got = sorted((tuple(r) for r in tr.ride_topic_decode_rejects(spark, folder).collect()), key=repr)
    assert got == want
    counts = {}
    for s, sid, _ in expected:
        counts[(sid, s)] = counts.get((sid, s), 0) + 1
    audit = {(r.schema_id, r.status): r.messages for r in tr.ride_topic_decode_audit(spark, folder).collect()}
    assert audit == counts


def test_consume_keys_match_plain_decoder(spark, folder):
    msgs, expected = _expected(folder)
    keys = _schemas(folder, "taxi_rides-key")
    want = {(m["topic"], m["partition"], m["offset"]) for m, (s, _, _) in zip(msgs, expected) if s == "valid"}
    got = tr.ride_topic_consume(spark, folder).collect()
    assert {(r.topic, r.partition, r.offset) for r in got} == want and len(got) == len(want)
    # Key bodies hold one int; check it against a direct read of the key bytes.
    by_pos = {(m["topic"], m["partition"], m["offset"]): m["key"] for m in msgs}
    for r in got:
        k = by_pos[(r.topic, r.partition, r.offset)]
        expect = None
        if k is not None and len(k) >= 5 and k[0] == 0 and int.from_bytes(k[1:5], "big") in keys:
            try:
                u, i = _varint(k[5:], 0, 5)
                expect = _zz(u, 32) if i == len(k) - 5 else None
            except Bad:
                expect = None
        assert r.key_vendor_id == expect


SQL = [
    ("frame_split", tr.frame_split, tr.FRAME_SPLIT_SQL),
    ("delivery_audit", tr.delivery_audit, tr.DELIVERY_AUDIT_SQL),
    ("schema_latest_version", tr.schema_latest_version, tr.SCHEMA_LATEST_VERSION_SQL),
]


@pytest.mark.parametrize("name,job,sql", SQL, ids=[s[0] for s in SQL])
def test_topic_reports_match_duckdb(spark, folder, name, job, sql):
    assert_same(job(spark, folder).toArrow(), duckdb_result(folder, sql))


def test_arrival_lateness_against_a_direct_count(spark, sf_mid):
    got = {(r.vendor_id, r.store_and_fwd_flag): r for r in tr.arrival_lateness(spark, sf_mid).collect()}
    rides = tr.ride_topic_consume(spark, sf_mid).select("vendor_id", "store_and_fwd_flag", "timestamp",
                                                         "tpep_dropoff_datetime").toPandas()
    late = ((rides.timestamp - rides.tpep_dropoff_datetime).dt.total_seconds()).apply(lambda s: int(s // 1))
    rides = rides.assign(late=late)
    for key, grp in rides.groupby(["vendor_id", "store_and_fwd_flag"]):
        row = got[key]
        assert row.rides == len(grp) and row.max_lateness_sec == grp.late.max()
        assert row.future_rides == int((grp.late < -86_400).sum())
        ordered = sorted(grp.late)
        rank = ordered.index(row.p50_lateness_sec)
        assert abs(rank - len(ordered) / 2) <= len(ordered) / 1000 + 1 or ordered[len(ordered) // 2] == row.p50_lateness_sec


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_each_body_is_decoded_once(spark, sf_small):
    assert _plan(tr.ride_topic_decode(spark, sf_small)).count("ArrowEvalPython") == 1
    assert _plan(tr.topic_route_window_stats(spark, sf_small)).count("ArrowEvalPython") == 1
    scan = [line for line in _plan(tr.topic_route_window_stats(spark, sf_small)).splitlines() if "FileScan" in line]
    assert scan and "ReadSchema: struct<value:binary>" in scan[0]


def _frames(spark):
    """Made-up messages: a valid ride, a truncated one, one with bytes left over, a bad marker,
    an unknown schema id, a bare header, a short value and a null value."""
    from tests.test_avro_codec import RIDE_1_BODY

    body = bytes.fromhex(RIDE_1_BODY)
    head = bytes([0, 0, 0, 0, 12])
    values = [head + body, head + body[:-2], head + body + b"\x00", bytes([1, 0, 0, 0, 12]) + body,
              bytes([0, 0, 0, 0, 77]) + body, head, b"\x00\x00", None]
    return spark.createDataFrame([("t", 0, i, v) for i, v in enumerate(values)],
                                 "topic string, partition int, offset long, value binary")


def test_every_on_error_policy_for_frames(spark, sf_small):
    from tripflow.operators import messages

    schemas = tr.value_schemas(spark, sf_small)
    frames = _frames(spark)
    rows = messages.decode_values(frames, schemas).collect()
    assert len(rows) == 8 and rows[0].total_amount == 10.0 and rows[0].vendor_id == 1
    assert all(all(v is None for v in r) for r in rows[1:])
    good, bad = messages.decode_values(frames, schemas, on_error="reject", keep=["offset"])
    assert [r.offset for r in good.collect()] == [0]
    reasons = {r.offset: r.reason for r in bad.collect()}
    assert reasons == {1: "bad_body", 2: "bad_body", 3: "bad_magic", 4: "unknown_schema", 5: "bad_body",
                       6: "too_short", 7: "null_value"}
    with pytest.raises(messages.DecodeError):
        messages.decode_values(frames, schemas, on_error="fail")
    assert messages.decode_values(frames.where("offset = 0"), schemas, on_error="fail").count() == 1


def test_topic_aggregates_equal_aggregates_of_the_decoded_rides(spark, folder):
    from tripflow.operators import analytics

    decoded = tr.ride_topic_decode(spark, folder)
    for got, want in [(tr.topic_route_window_stats(spark, folder), analytics.route_window_stats(decoded)),
                      (tr.topic_route_stats(spark, folder), analytics.route_stats(decoded))]:
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    total = tr.topic_route_stats(spark, folder).agg({"trip_count": "sum"}).first()[0]
    assert total == tr.topic(spark, folder).count()


def test_fail_policy_refuses_streams(spark, sf_small):
    from tripflow.operators import messages
    from tripflow.sources.tables import stream_table

    with pytest.raises(ValueError):
        messages.decode_values(stream_table(spark, sf_small, "ride_messages"), tr.value_schemas(spark, sf_small),
                               on_error="fail")
