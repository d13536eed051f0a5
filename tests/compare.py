"""Order-insensitive comparison of Spark and DuckDB results."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pyarrow as pa

TABLES = ["trip_records", "ride_messages", "ride_lines", "schema_versions", "ride_arrivals"]


def _canon(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", round(v.timestamp() * 1_000_000))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("bin", bytes(v).hex())
    if isinstance(v, dict):
        return tuple((k, _canon(x)) for k, x in v.items())
    if isinstance(v, list):
        return tuple(_canon(x) for x in v)
    return v


def canonical_rows(table: pa.Table) -> list[tuple]:
    rows = [tuple(_canon(r[c]) for c in table.column_names) for r in table.to_pylist()]
    return sorted(rows, key=lambda r: tuple(_sort_key(x) for x in r))


def _sort_key(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        return (1, "") if math.isnan(v) else (2, "")
    return (3, repr(v))


def _same(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=rel)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same(actual: pa.Table, expected: pa.Table, rel: float = 1e-6) -> None:
    assert actual.column_names == expected.column_names, (actual.column_names, expected.column_names)
    a, e = canonical_rows(actual), canonical_rows(expected)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    bad = [(x, y) for x, y in zip(a, e) if not _same(x, y, rel)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"


def duckdb_result(data_dir: str, sql: str) -> pa.Table:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.sql(sql).to_arrow_table()
