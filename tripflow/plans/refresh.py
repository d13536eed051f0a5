"""Route statistics that are kept current by reading each new ride file once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators import analytics
from tripflow.schemas import RIDE_SCHEMA
from tripflow.sources.tables import stream_parquet
from tripflow.streaming import runner
from tripflow.streaming.sinks import EpochTable

ROUTE = ["pu_location_id", "do_location_id"]
SUMS = ["duration_sum", "durations", "amount_sum", "amounts", "trip_count"]


class RouteStatsTable:
    """Route statistics stored under ``root`` as sums that merge, one version for each load."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.versions = EpochTable(spark, f"{root}/versions")

    def load(self, folder: str) -> None:
        """Bring the statistics up to date with the ride files in ``folder`` (or that a pattern matches).

        The checkpoint knows the files of earlier loads. A load that is run again after a failure
        finds its version finished, or merges the same files into the version before it.
        """
        new = stream_parquet(self.spark, folder, RIDE_SCHEMA)
        runner.await_all(self.spark, [runner.start(new, self._merge, f"{self.root}/checkpoint")])

    def _merge(self, rides: DataFrame, load: int) -> None:
        sums = analytics.with_duration(rides).groupBy(*ROUTE).agg(
            F.sum(analytics.DURATION).alias("duration_sum"), F.count(analytics.DURATION).alias("durations"),
            F.sum(F.col("total_amount").cast("double")).alias("amount_sum"), F.count("total_amount").alias("amounts"), F.count("*").alias("trip_count"),
        )
        earlier = [version for version in self.versions.epochs() if version < load]
        if earlier:
            sums = sums.union(self.versions.read(earlier[-1])).groupBy(*ROUTE).agg(*[F.sum(c).alias(c) for c in SUMS])
        self.versions.write(sums, load)

    def current(self) -> DataFrame:
        """The statistics over all rides loaded so far, with the columns of ``analytics.route_stats``."""
        mean = lambda total, count: F.try_divide(total, count).cast("float")
        return self.versions.latest().select(
            *ROUTE, mean("duration_sum", "durations").alias("avg_trip_duration_in_sec"), mean("amount_sum", "amounts").alias("avg_total_amount"), "trip_count"
        )
