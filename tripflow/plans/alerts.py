"""Live alerts over the stream of arriving rides."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tripflow.plans.replays import ARRIVALS, replay
from tripflow.session import run_dir, ship_package
from tripflow.streaming import runner
from tripflow.streaming.sinks import EpochTable

QUIET_MS = 24 * 3_600 * 1_000


def _follow(quiet: int):
    def follow(route: tuple, arrivals: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        """The silences of a route that have become certain; the state is its last arrival and its rides since the last silence."""
        if pd.isna(route[0]) or pd.isna(route[1]):
            return
        last, rides = state.get if state.exists else (None, 0)
        if state.hasTimedOut:
            ends, counts = np.array([last]), np.array([rides])
            state.remove()
        else:
            times = np.sort(np.concatenate([a["arrived_ms"].to_numpy(np.int64) for a in arrivals]))
            if last is not None:
                times = np.concatenate([[last], times])
            rides = max(rides, 1) + np.arange(len(times))  # the stored ones and the last of them, or the first new one
            at = np.flatnonzero(np.diff(times) > quiet)
            ends, counts = times[at], np.diff(rides[at], prepend=0)
            state.update((int(times[-1]), int(rides[-1] - (rides[at[-1]] if len(at) else 0))))
            # The watermark stays a millisecond behind, so that rides of that very millisecond still count.
            state.setTimeoutTimestamp(int(times[-1]) + quiet - 1)
        if len(ends):
            yield pd.DataFrame({"pu_location_id": int(route[0]), "do_location_id": int(route[1]), "last_ms": ends, "rides": counts})

    return follow


def silent_routes(arrivals: DataFrame, quiet_ms: int = QUIET_MS) -> DataFrame:
    """The silences in a stream of ``arrivals`` (arrived_at, pu_location_id, do_location_id), ascending by trigger.

    A route falls silent if it has no ride for more than ``quiet_ms`` after its last one. Each silence is
    given out once, as soon as the stream has passed its end, and tells how many rides came since the
    silence before. Rides without a zone only move the clock.
    """
    ship_package()
    timed = arrivals.withWatermark("arrived_at", "1 millisecond").selectExpr(
        "pu_location_id", "do_location_id", "arrived_at", "unix_millis(arrived_at) as arrived_ms"
    )
    silences = timed.groupBy("pu_location_id", "do_location_id").applyInPandasWithState(
        _follow(quiet_ms), "pu_location_id int, do_location_id int, last_ms long, rides long", "last_arrival long, rides long", "append",
        GroupStateTimeout.EventTimeTimeout,
    )
    return silences.selectExpr(
        "pu_location_id", "do_location_id", "timestamp_millis(last_ms) as last_arrival", f"timestamp_millis(last_ms + {quiet_ms}) as quiet_at", "rides"
    )


QUIET_ROUTES_SQL = """
WITH following AS (
  SELECT *, lead(arrived_at) OVER route AS next, row_number() OVER route AS n, (SELECT max(arrived_at) FROM ride_arrivals) AS latest
  FROM ride_arrivals WHERE pu_location_id IS NOT NULL AND do_location_id IS NOT NULL
  WINDOW route AS (PARTITION BY pu_location_id, do_location_id ORDER BY arrived_at, arrival_id))
SELECT pu_location_id, do_location_id, arrived_at AS last_arrival, arrived_at + INTERVAL 24 HOUR AS quiet_at,
       n - coalesce(lag(n) OVER (PARTITION BY pu_location_id, do_location_id ORDER BY n), 0) AS rides
FROM following WHERE coalesce(next, latest) > arrived_at + INTERVAL 24 HOUR
"""


def quiet_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The routes that fell quiet for more than a day, over the arrival batches replayed one by one."""
    run = run_dir(spark, "quiet-routes")
    table = EpochTable(spark, f"{run}/silences")
    arrivals = spark.read.parquet(f"{data_dir.rstrip('/')}/{ARRIVALS}.parquet").select("batch", "arrived_at", "pu_location_id", "do_location_id")
    replay(arrivals, f"{run}/arrived", lambda rides: runner.to_table(silent_routes(rides), table, f"{run}/checkpoint"))
    return table.all()
