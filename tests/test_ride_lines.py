"""CSV line typing against a plain line-by-line parser written for the test."""

from __future__ import annotations

import csv
import os
import datetime as dt
import re
import struct

import pyarrow.parquet as pq
import pytest

from tripflow.operators import ride_lines
from tripflow.plans import csv_reports
from tripflow.schemas import RIDE_FIELDS
from tripflow.sources.tables import LINE_SCHEMA

INT = re.compile(r"^\s*([+-]?[0-9]+)\s*$")
FLOAT = re.compile(r"^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$")
TIME = re.compile(r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$")
KINDS = [type(t).__name__ for _, t in RIDE_FIELDS]


def _f32(x: float) -> float:
    return struct.unpack("<f", struct.pack("<f", x))[0]


def plain_line(line: str):
    """(reason, field, typed values) of one data line."""
    fields = next(csv.reader([line], quotechar='"', strict=False)) if line else [""]
    if len(fields) < 18:
        return "too_few_fields", None, None
    out = []
    for (name, _), kind, text in zip(RIDE_FIELDS, KINDS, fields):
        if kind == "IntegerType":
            m = INT.match(text)
            if not m or not -(2**31) <= int(m.group(1)) < 2**31:
                return "bad_integer", name, None
            out.append(int(m.group(1)))
        elif kind == "FloatType":
            m = FLOAT.match(text)
            if not m:
                return "bad_float", name, None
            out.append(_f32(float(m.group(1))))
        elif kind == "TimestampType":
            m = TIME.match(text)
            try:
                out.append(dt.datetime(*map(int, m.groups()), tzinfo=dt.timezone.utc) if m else None)
            except ValueError:
                out.append(None)
            if out[-1] is None:
                return "bad_time", name, None
        else:
            out.append(text)
    return None, None, tuple(out)


def _expected(folder):
    rows = pq.read_table(f"{folder}/ride_lines.parquet").to_pylist()
    good, bad = {}, {}
    for r in rows:
        if r["line_no"] == 1 or re.match(r"^\s*$", r["line"]):
            continue
        reason, field, values = plain_line(r["line"])
        if reason:
            bad[r["line_id"]] = (r["file_name"], r["line_no"], reason, field)
        else:
            good[r["line_id"]] = values
    return rows, good, bad


def _norm(values):
    return tuple(v.replace(tzinfo=dt.timezone.utc) if isinstance(v, dt.datetime) and v.tzinfo is None else v
                 for v in values)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_ingest_and_rejects_match_plain_parser(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    _, good, bad = _expected(folder)
    got = {r.line_id: _norm(tuple(r)[1:]) for r in csv_reports.ride_csv_ingest(spark, folder).collect()}
    assert got.keys() == good.keys()
    assert all(got[k] == good[k] for k in good)
    rej = {r.line_id: (r.file_name, r.line_no, r.reason, r.field) for r in csv_reports.ride_csv_rejects(spark, folder).collect()}
    assert rej == bad


def test_validate_counts_add_up(spark, sf_mid):
    rows, good, bad = _expected(sf_mid)
    v = csv_reports.ride_csv_validate(spark, sf_mid).collect()
    assert sum(r.valid_lines for r in v) == len(good) and sum(r.invalid_lines for r in v) == len(bad)
    assert all(r.lines == 1 + r.blank_lines + r.valid_lines + r.invalid_lines for r in v)
    assert all(r.passed == (r.invalid_lines == 0) for r in v)


# Made-up lines for the odd cases the export can contain.
ODD_LINES = [
    (1, "a.csv", 1, "﻿VendorID,header"),
    (2, "a.csv", 2, '1,2025-3-7 9:5:0,2025-03-07 09:20:00,1, 2.5 ,1,"N",132,10,1,16.76,0,0.5,1.23,0,1,21.99,2.5,extra'),
    (3, "a.csv", 3, "1,2025-03-07 09:00:00,2025-03-07 09:20:00,1,2.5,1,,132,10,1,1e1,0,0.5,1.23,0,1,21.99,2.5"),
    (4, "a.csv", 4, "   "),
    (5, "a.csv", 5, "1,2025-02-30 09:00:00,2025-03-07 09:20:00,1,2.5,1,N,132,10,1,1,0,0.5,1.23,0,1,21.99,2.5"),
    (6, "a.csv", 6, "1,2025-03-07 09:00:00,2025-03-07 09:20:00,1.0,2.5,1,N,132,10,1,1,0,0.5,1.23,0,1,21.99,2.5"),
    (7, "a.csv", 7, '1,2025-03-07 09:00:00,2025-03-07 09:20:00,1,2.5,1,"Y,N",132,10,1,1,0,0.5,1.23,0,1,21.99,2.5'),
    (8, "a.csv", 8, "1,2025-03-07 09:00:00"),
    (9, "a.csv", 9, "3000000000,2025-03-07 09:00:00,2025-03-07 09:20:00,1,2.5,1,N,132,10,1,1,0,0.5,1.23,0,1,21.99,2.5"),
]


def test_odd_lines(spark):
    lines = spark.createDataFrame(ODD_LINES, LINE_SCHEMA)
    rides, rejects = ride_lines.type_lines(lines, on_error="reject")
    got = {r.line_id: r for r in rides.collect()}
    assert sorted(got) == [2, 3, 7]
    assert got[2].tpep_pickup_datetime.strftime("%H:%M:%S") == "09:05:00"
    assert got[2].trip_distance == pytest.approx(2.5) and got[2].store_and_fwd_flag == "N"
    assert got[3].store_and_fwd_flag == "" and got[3].fare_amount == 10.0
    assert got[7].store_and_fwd_flag == "Y,N"
    rej = {r.line_id: (r.reason, r.field) for r in rejects.collect()}
    assert rej == {5: ("bad_time", "tpep_pickup_datetime"), 6: ("bad_integer", "passenger_count"),
                   8: ("too_few_fields", None), 9: ("bad_integer", "vendor_id")}
    with pytest.raises(ride_lines.InvalidLinesError):
        ride_lines.type_lines(lines, on_error="fail")
    assert ride_lines.type_lines(lines.where("line_id in (1, 2, 3, 4, 7)")).count() == 3


def test_export_files_read_back_as_lines(spark, sf_small, scratch):
    from tripflow.sources.csv_files import read_export_lines

    rows = pq.read_table(f"{sf_small}/ride_lines.parquet").to_pylist()
    by_file = {}
    for r in rows:
        by_file.setdefault(r["file_name"], []).append(r)
    for name, lines in by_file.items():
        with open(f"{scratch}/{name}", "w", encoding="utf-8", newline="") as fh:
            fh.write("\r\n".join(r["line"] for r in sorted(lines, key=lambda r: r["line_no"])) + "\r\n")
    got = sorted((r.file_name, r.line_no, r.line) for r in read_export_lines(spark, scratch).collect())
    assert got == sorted((r["file_name"], r["line_no"], r["line"]) for r in rows)
    typed, _ = ride_lines.type_lines(read_export_lines(spark, scratch), on_error="reject")
    assert typed.count() == csv_reports.ride_csv_ingest(spark, sf_small).count()


def test_each_line_is_split_once(spark, sf_small):
    from tripflow.functions.csv_fields import FIELD_PATTERN

    for df in (csv_reports.ride_csv_ingest(spark, sf_small), csv_reports.ride_csv_rejects(spark, sf_small)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert plan.count(FIELD_PATTERN) == 1


def test_export_files_stream_as_lines(spark, sf_small, scratch):
    from tripflow.sources.csv_files import read_export_lines, stream_export_lines
    from tripflow.streaming import runner
    from tripflow.streaming.sinks import EpochTable

    rows = pq.read_table(f"{sf_small}/ride_lines.parquet").to_pylist()
    os.makedirs(f"{scratch}/in")
    with open(f"{scratch}/in/a.csv", "w", encoding="utf-8") as fh:
        fh.write("\n".join(r["line"] for r in sorted(rows, key=lambda r: r["line_no"])) + "\n")
    table = EpochTable(spark, f"{scratch}/out")
    runner.run_to_end(spark, stream_export_lines(spark, f"{scratch}/in"), table, f"{scratch}/ckpt")
    got = sorted((r.line_no, r.line) for r in table.all().collect())
    assert got == sorted((r.line_no, r.line) for r in read_export_lines(spark, f"{scratch}/in").collect())
    assert len(got) == len(rows)


def test_fail_policy_needs_the_whole_input(spark, sf_small):
    from tripflow.sources.tables import stream_table

    with pytest.raises(ValueError):
        ride_lines.type_lines(stream_table(spark, sf_small, "ride_lines"), on_error="fail")
