"""Streams over fixed arrival batches against a batch statement of the same watermarks."""

from __future__ import annotations

import pytest

from tests.compare import assert_same, duckdb_result
from tripflow.plans import replays


@pytest.mark.parametrize("name", ["stream_window_update_replay", "stream_late_rides_replay"])
def test_replay_matches_sql(spark, sf_small, name):
    got = getattr(replays, name)(spark, sf_small).toArrow()
    assert got.num_rows > 0
    assert_same(got, duckdb_result(sf_small, getattr(replays, f"{name.upper()}_SQL")))
