"""The Avro codec against bytes written by the Java Avro library, and round trips."""

from __future__ import annotations

import datetime as dt
import json
import math
import struct

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tripflow.functions import avro

UTC = dt.timezone.utc


def _one(schema, value, typ):
    node = avro.parse_schema({"type": "record", "name": "r", "fields": [{"name": "x", "type": schema}]})
    rec = pa.StructArray.from_arrays([pa.array([value], type=typ)], names=["x"])
    return avro.encode_batch(rec, node)[0].as_py().hex()


@pytest.mark.parametrize(
    "schema,value,typ,expected",
    [
        ("int", 0, pa.int32(), "00"),
        ("int", -1, pa.int32(), "01"),
        ("int", 64, pa.int32(), "8001"),
        ("int", 2**31 - 1, pa.int32(), "feffffff0f"),
        ("int", -(2**31), pa.int32(), "ffffffff0f"),
        ("string", "", pa.string(), "00"),
        ("string", "é", pa.string(), "04c3a9"),
        ("double", 1.5, pa.float64(), "000000000000f83f"),
        ("boolean", True, pa.bool_(), "01"),
        (["int", "null"], 3, pa.int32(), "0006"),
        (["int", "null"], None, pa.int32(), "02"),
        ({"type": "array", "items": ["int", "null"]}, [1, None], pa.list_(pa.int32()), "0400020200"),
    ],
)
def test_scalar_bytes(schema, value, typ, expected):
    assert _one(schema, value, typ) == expected


RIDE_SCHEMA = {
    "type": "record", "name": "TaxiRide",
    "fields": [{"name": n, "type": t} for n, t in [
        ("vendor_id", "int"), ("tpep_pickup_datetime", {"type": "long", "logicalType": "timestamp-millis"}),
        ("tpep_dropoff_datetime", {"type": "long", "logicalType": "timestamp-millis"}),
        ("passenger_count", "int"), ("trip_distance", "float"), ("rate_code_id", "int"),
        ("store_and_fwd_flag", "string"), ("pu_location_id", "int"), ("do_location_id", "int"),
        ("payment_type", "int"), ("fare_amount", "float"), ("extra", "float"), ("mta_tax", "float"),
        ("tip_amount", "float"), ("tolls_amount", "float"), ("improvement_surcharge", "float"),
        ("total_amount", "float"), ("congestion_surcharge", "float")]],
}
# Golden ride 1 of the test rides, and its body as the Java Avro library writes it.
RIDE_1 = [1, dt.datetime(2024, 1, 1, 10, 0, tzinfo=UTC), dt.datetime(2024, 1, 1, 10, 10, tzinfo=UTC), 1, 1.5, 1, "N",
          10, 20, 1, 8.0, 0.5, 0.5, 0.75, 0.0, 0.25, 10.0, 0.0]
RIDE_1_BODY = "028094bac7986380b383c89863020000c03f02024e142802000000410000003f0000003f0000403f000000000000803e0000204100000000"


def _ride_types():
    node = avro.parse_schema(RIDE_SCHEMA)
    return node, [avro._arrow_type(c) for _, c in node.fields]


def test_ride_body_bytes():
    node, types = _ride_types()
    rec = pa.StructArray.from_arrays([pa.array([v], type=t) for v, t in zip(RIDE_1, types)],
                                     names=[n for n, _ in node.fields])
    assert avro.encode_batch(rec, node)[0].as_py().hex() == RIDE_1_BODY


def test_ride_body_decodes_and_rejects_damage():
    node, _ = _ride_types()
    body = bytes.fromhex(RIDE_1_BODY)
    bodies = pa.array([body, body[:-1], body + b"\x00", None, b""], pa.binary())
    cols, good = avro.decode_batch(bodies, pa.array([12] * 5, pa.int64()), {12: node}, [n for n, _ in node.fields])
    assert good.tolist() == [True, False, False, False, False]
    assert cols["tpep_dropoff_datetime"][0].as_py() == RIDE_1[2]
    assert cols["store_and_fwd_flag"][0].as_py() == "N"
    assert cols["total_amount"][0].as_py() == 10.0


def test_window_result_bytes():
    schema = json.loads(avro.avro_schema_for(
        __import__("pyspark.sql.types", fromlist=["x"]).StructType.fromJson({"type": "struct", "fields": [
            {"name": "window", "type": {"type": "struct", "fields": [
                {"name": "start", "type": "timestamp", "nullable": True, "metadata": {}},
                {"name": "end", "type": "timestamp", "nullable": True, "metadata": {}}]}, "nullable": True, "metadata": {}},
            {"name": "pu_location_id", "type": "integer", "nullable": True, "metadata": {}},
            {"name": "do_location_id", "type": "integer", "nullable": True, "metadata": {}},
            {"name": "avg_window_trip_duration_in_sec", "type": "float", "nullable": True, "metadata": {}},
            {"name": "avg_window_total_amount", "type": "float", "nullable": True, "metadata": {}},
            {"name": "window_trip_count", "type": "long", "nullable": True, "metadata": {}}]}),
        "trip_stats_window", "org.example.rides"))
    node = avro.parse_schema(schema)
    w = pa.StructArray.from_arrays(
        [pa.array([dt.datetime(2024, 1, 1, 10, 0, tzinfo=UTC)], pa.timestamp("us", tz="UTC")),
         pa.array([dt.datetime(2024, 1, 1, 10, 30, tzinfo=UTC)], pa.timestamp("us", tz="UTC"))], names=["start", "end"])
    rec = pa.StructArray.from_arrays(
        [w, pa.array([10], pa.int32()), pa.array([20], pa.int32()), pa.array([899.5], pa.float32()),
         pa.array([15.13], pa.float32()), pa.array([2], pa.int64())],
        names=[f["name"] for f in schema["fields"]])
    body = avro.encode_batch(rec, node)[0].as_py()
    assert body.hex() == "008094bac7986380f195c99863001400280000e06044007b1472410004"
    cols, good = avro.decode_batch(pa.array([body]), pa.array([21]), {21: node}, [f["name"] for f in schema["fields"]])
    assert good.tolist() == [True]
    assert cols["window"][0].as_py() == {"start": dt.datetime(2024, 1, 1, 10, 0, tzinfo=UTC),
                                         "end": dt.datetime(2024, 1, 1, 10, 30, tzinfo=UTC)}


_f32 = st.floats(width=32, allow_nan=True)
_i32 = st.integers(-(2**31), 2**31 - 1)
_ts = st.integers(-(2**42), 2**42).map(lambda ms: ms * 1000)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(_i32, _ts, st.one_of(st.none(), _f32), st.text(max_size=8), st.one_of(st.none(), st.integers(-(2**63), 2**63 - 1)),
                          st.one_of(st.none(), st.lists(st.one_of(st.none(), _i32), max_size=4))), max_size=30))
def test_round_trip_is_identity(rows):
    schema = {"type": "record", "name": "r", "fields": [
        {"name": "a", "type": "int"}, {"name": "t", "type": {"type": "long", "logicalType": "timestamp-micros"}},
        {"name": "f", "type": ["null", "float"]}, {"name": "s", "type": "string"}, {"name": "l", "type": ["long", "null"]},
        {"name": "arr", "type": [{"type": "array", "items": ["int", "null"]}, "null"]}]}
    node = avro.parse_schema(schema)
    cols = list(zip(*rows)) if rows else [[]] * 6
    types = [pa.int32(), pa.timestamp("us", tz="UTC"), pa.float32(), pa.string(), pa.int64(), pa.list_(pa.int32())]
    arrays = [pa.array(list(c), type=t) if t != types[1] else pa.array(list(c), pa.int64()).cast(t) for c, t in zip(cols, types)]
    rec = pa.StructArray.from_arrays(arrays, names=["a", "t", "f", "s", "l", "arr"])
    bodies = avro.encode_batch(rec, node)
    back, good = avro.decode_batch(bodies, pa.array([1] * len(rows), pa.int64()), {1: node}, ["a", "t", "f", "s", "l", "arr"])
    assert good.all()
    for name, arr in zip(["a", "t", "f", "s", "l", "arr"], arrays):
        got = back[name]
        if name == "f":
            a = np.asarray(arr.to_numpy(zero_copy_only=False), dtype="float32")
            b = np.asarray(got.to_numpy(zero_copy_only=False), dtype="float32")
            assert a.tobytes() == b.tobytes() or all(
                (x is None and y is None) or struct.pack("<f", x) == struct.pack("<f", y) or (math.isnan(x) and math.isnan(y))
                for x, y in zip(arr.to_pylist(), got.to_pylist()))
        else:
            assert got.cast(arr.type).to_pylist() == arr.to_pylist()


@settings(max_examples=60, deadline=None)
@given(st.lists(st.binary(max_size=120), min_size=1, max_size=8))
def test_any_bytes_decode_or_are_marked_bad(bodies):
    node = avro.parse_schema({"type": "record", "name": "r", "fields": [
        {"name": "a", "type": ["null", "string"]}, {"name": "b", "type": {"type": "array", "items": "int"}},
        {"name": "c", "type": {"type": "long", "logicalType": "timestamp-millis"}}]})
    impossible = bytes.fromhex("02feffffffffffffffff01")  # a string of nearly 2^63 bytes, made up for the test
    messages = pa.array([impossible, *bodies], pa.binary())
    values, good = avro.decode_batch(messages, pa.array([1] * len(messages), pa.int32()), {1: node}, ["a", "b", "c"])
    assert {len(v) for v in values.values()} == {len(good)} == {len(messages)}
    assert not good[0]
