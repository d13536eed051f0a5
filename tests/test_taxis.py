"""Trips under way, waits and busy spells against plain versions, on rides made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict, deque

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, duckdb_result
from tripflow.plans import taxis

START = dt.datetime(2025, 3, 1, 22, 0, tzinfo=dt.timezone.utc)


def _rides(spark, count, zones, seed, seconds=20_000):
    rng = random.Random(seed)
    moment = lambda: None if rng.random() < 0.03 else START + dt.timedelta(seconds=rng.randrange(seconds))
    rows = [(moment(), moment(), rng.choice([*zones, None]), rng.choice([*zones, None])) for _ in range(count)]
    rows += rows[:20]
    schema = "tpep_pickup_datetime timestamp, tpep_dropoff_datetime timestamp, pu_location_id int, do_location_id int"
    return rows, spark.createDataFrame(rows, schema)


@pytest.mark.parametrize("seed,zones,seconds", [(1, [1], 20_000), (2, [1, 2, 3], 20_000), (3, [1, 2], 300)])
def test_waits_match_a_plain_queue(spark, seed, zones, seconds):
    rows, rides = _rides(spark, 800, zones, seed, seconds)
    events = [(p, 0, pu) for p, _, pu, _ in rows if p and pu] + [(d, 1, do) for _, d, _, do in rows if d and do]
    queues, expected = defaultdict(deque), []
    for at, freed, zone in sorted(events):
        if freed:
            queues[zone].append(at)
        elif queues[zone]:
            free = queues[zone].popleft()
            expected.append((zone, free, at, int((at - free).total_seconds())))
    expected += [(zone, free, None, None) for zone, queue in queues.items() for free in queue]
    order = lambda r: tuple(str(x) for x in r)
    utc = lambda t: t and t.astimezone(dt.timezone.utc)
    found = [(r.location_id, utc(r.free_at), utc(r.taken_at), r.wait_in_sec) for r in taxis.match_waits(rides).collect()]
    assert sorted(found, key=order) == sorted(expected, key=order)


def test_trips_under_way_match_a_plain_count(spark):
    rows, rides = _rides(spark, 300, [1, 2], 4)
    found = {(r.pu_location_id, int(r.minute.timestamp()) // 60): r.trips_under_way for r in taxis.count_under_way(rides).collect()}
    first = int(START.timestamp()) // 60
    for zone in (1, 2, None):
        before = 0
        for minute in range(first - 2, first + 340):
            at = dt.datetime.fromtimestamp(minute * 60, dt.timezone.utc)
            now = sum(1 for p, d, pu, _ in rows if pu == zone and p and d and p <= at < d)
            assert found.get((zone, minute), before) == now
            assert ((zone, minute) in found) == (now != before)
            before = now


def test_spells_are_the_same_from_table_and_stream(spark, sf_small, odd_dir):
    for folder in (sf_small, odd_dir):
        expected = duckdb_result(folder, taxis.BUSY_SPELLS_SQL)
        assert_same(taxis.busy_spells(spark, folder).toArrow(), expected)
        assert_same(taxis.stream_busy_spells(spark, folder).toArrow(), expected)
        assert_same(taxis.trips_under_way(spark, folder).toArrow(), duckdb_result(folder, taxis.TRIPS_UNDER_WAY_SQL))


def test_a_pickup_just_at_the_gap_belongs_to_the_spell(spark):
    at = lambda seconds: START + dt.timedelta(seconds=seconds)
    rides = spark.createDataFrame([(at(0), 1), (at(300), 1), (at(601), 1), (None, 1)], "tpep_pickup_datetime timestamp, pu_location_id int")
    assert sorted(r.trip_pickup_count for r in taxis.find_spells(rides).collect()) == [1, 2]
    assert taxis.find_spells(rides.where(F.lit(False))).count() == 0
