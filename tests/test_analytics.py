"""Aggregations: golden rides with known answers, and DuckDB statements over the test tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, duckdb_result
from tripflow.operators import analytics
from tripflow.plans import reports
from tripflow.schemas import RIDE_SCHEMA

# Seven made-up rides covering window boundaries, zero and negative durations, a rounding tie
# (rides 1 and 2 average 15.125) and a ride across midnight.
GOLDEN = """\
1,2024-01-01 10:00:00,2024-01-01 10:10:00,1,1.5,1,N,10,20,1,8,0.5,0.5,0.75,0,0.25,10,0
2,2024-01-01 10:05:00,2024-01-01 10:24:59,2,3.25,1,N,10,20,1,17,0,0.5,0,0,0.25,20.25,2.5
1,2024-01-01 10:20:00,2024-01-01 10:30:00,1,2,1,Y,10,20,2,11.75,0,0.5,0,0,0.25,12.5,0
2,2024-01-01 10:30:00,2024-01-01 10:45:00,3,.75,1,N,10,30,2,7.25,0,0.5,0,0,0.25,8,0
1,2024-01-01 10:40:00,2024-01-01 10:40:00,0,0,1,N,20,20,3,0,0,0,0,0,0,0,0
2,2024-01-01 10:55:00,2024-01-01 10:50:00,1,1,1,N,20,10,4,-4.75,0,-0.5,0,0,-0.25,-5.5,0
1,2024-01-01 23:50:00,2024-01-02 00:20:00,4,9,2,N,30,10,1,30,0.5,0.5,3,5.75,0.25,40,0
"""


def _golden(spark):
    rows = []
    for line in GOLDEN.splitlines():
        f = line.split(",")
        ts = lambda s: dt.datetime.strptime(s, "%Y-%m-%d %H:%M:%S").replace(tzinfo=dt.timezone.utc)
        rows.append(
            (int(f[0]), ts(f[1]), ts(f[2]), int(f[3]), float(f[4]), int(f[5]), f[6], int(f[7]), int(f[8]),
             int(f[9]), *[float(x) for x in f[10:18]])
        )
    return spark.createDataFrame(rows, RIDE_SCHEMA)


def _hm(ts):
    return ts.astimezone(dt.timezone.utc).strftime("%H:%M")


def test_golden_route_stats(spark):
    got = {(r[0], r[1]): tuple(r[2:]) for r in analytics.route_stats(_golden(spark)).collect()}
    assert got[(10, 20)][2] == 3 and got[(10, 20)][1] == pytest.approx(14.25)
    assert got[(10, 20)][0] == pytest.approx(799.6667, rel=1e-6)
    assert got[(20, 10)] == (-300.0, -5.5, 1)
    assert got[(20, 20)] == (0.0, 0.0, 1)
    assert got[(30, 10)] == (1800.0, 40.0, 1)


def test_golden_windows(spark):
    rides = _golden(spark)
    a2 = sorted((_hm(r.window.start), r.pu_location_id, r.trip_pickup_count)
                for r in analytics.pickup_counts(rides).collect())
    assert a2 == [("10:00", 10, 3), ("10:30", 10, 1), ("10:30", 20, 2), ("23:30", 30, 1)]
    a3 = sorted((_hm(r.window.start), r.do_location_id, r.trip_dropoff_count)
                for r in analytics.dropoff_counts(rides).collect())
    assert a3 == [("00:00", 10, 1), ("10:00", 20, 2), ("10:30", 10, 1), ("10:30", 20, 2), ("10:30", 30, 1)]
    a4 = {(_hm(r.window.start), r.pu_location_id, r.do_location_id): (r[3], r[4], r[5])
          for r in analytics.route_window_stats(rides).collect()}
    assert a4[("10:00", 10, 20)] == (899.5, pytest.approx(15.13), 2)
    assert a4[("10:30", 20, 10)] == (-300.0, -5.5, 1)
    assert len(a4) == 6
    w3 = sorted((_hm(r.window.start), r.pu_location_id, r.trip_pickup_count)
                for r in analytics.pickup_counts(rides, slide="15 minutes").collect())
    assert w3 == [("09:45", 10, 2), ("10:00", 10, 3), ("10:15", 10, 2), ("10:15", 20, 1), ("10:30", 10, 1),
                  ("10:30", 20, 2), ("10:45", 20, 1), ("23:30", 30, 1), ("23:45", 30, 1)]


def test_duration_is_elapsed_time_in_any_zone(spark):
    rides = _golden(spark)
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = [r.trip_duration_in_sec for r in analytics.with_duration(rides).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [600, 1199, 600, 900, 0, -300, 1800]


def test_rounding_is_half_up_on_shortest_decimal(spark):
    df = spark.createDataFrame([(1.005,), (15.125,), (-2.675,)], "x double")
    got = [r[0] for r in df.select(F.round("x", 2)).collect()]
    assert got == [1.01, 15.13, -2.68]


DUCKDB_STATEMENTS = [
    ("trip_duration", reports.trip_duration, reports.TRIP_DURATION_SQL),
    ("route_stats", reports.route_stats, reports.ROUTE_STATS_SQL),
    ("pickup_counts", reports.pickup_counts, reports.PICKUP_COUNTS_SQL),
    ("dropoff_counts", reports.dropoff_counts, reports.DROPOFF_COUNTS_SQL),
    ("route_window_stats", reports.route_window_stats, reports.ROUTE_WINDOW_STATS_SQL),
    ("pickup_counts_sliding", reports.pickup_counts_sliding, reports.PICKUP_COUNTS_SLIDING_SQL),
    ("dropoff_counts_sliding", reports.dropoff_counts_sliding, reports.DROPOFF_COUNTS_SLIDING_SQL),
    ("route_window_stats_sliding", reports.route_window_stats_sliding, reports.ROUTE_WINDOW_STATS_SLIDING_SQL),
]


@pytest.mark.parametrize("name,job,sql", DUCKDB_STATEMENTS, ids=[o[0] for o in DUCKDB_STATEMENTS])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reports_match_duckdb(spark, data_root, folder, name, job, sql):
    data_dir = f"{data_root}/{folder}"
    assert_same(job(spark, data_dir).toArrow(), duckdb_result(data_dir, sql))


def test_aggregates_have_one_exchange_and_no_python(spark, sf_small):
    plan = reports.route_window_stats(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert "Python" not in plan and "ArrowEval" not in plan
