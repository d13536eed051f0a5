"""Central zones: those that many rides reach from other central zones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.session import run_dir
from tripflow.sources.tables import RIDES, read_table

STEPS = 5  # of the iteration in one job


def central_zones(rides: DataFrame, path: str, damping: float = 0.85, error: float = 1e-5) -> DataFrame:
    """Score the zones of ``rides`` by the share of an endless journey that is spent in each: location_id, score.

    The journey goes on from a zone as its rides do. With probability 1 - ``damping``, and from a zone
    without pickups always, it goes on anywhere. Scores sum to 1; their relative error is at most about
    ``error``. Every few steps the scores are written under ``path``. Rides without a zone are left out.
    """
    spark = rides.sparkSession
    flows = rides.select(F.col("pu_location_id").alias("origin"), F.col("do_location_id").alias("location_id")).dropna()
    flows.groupBy("origin", "location_id").agg(F.count("*").alias("rides")).write.parquet(f"{path}/flows")
    flows = spark.read.parquet(f"{path}/flows")
    leaving = flows.groupBy("origin").agg(F.sum("rides").alias("all"))
    shares = flows.join(leaving, "origin").select("origin", "location_id", (damping * F.col("rides") / F.col("all")).alias("share"))
    zones = flows.select("location_id").union(flows.select("origin")).distinct()

    # Journeys that go on anywhere reach all zones alike, so they only scale the scores: it is enough
    # to solve score = 1 + the shares of the scores, and to divide by the sum at the end.
    zones.withColumn("score", F.lit(1 / (1 - damping))).write.parquet(f"{path}/step=0")
    step, moved = 0, float("inf")
    while moved * damping**STEPS / (1 - damping**STEPS) > error:
        before = scores = spark.read.parquet(f"{path}/step={step}")
        for _ in range(STEPS):
            reached = scores.withColumnRenamed("location_id", "origin").join(shares, "origin").select("location_id", (F.col("score") * F.col("share")).alias("score"))
            scores = zones.withColumn("score", F.lit(1.0)).union(reached).groupBy("location_id").agg(F.sum("score").alias("score"))
        step += STEPS
        scores.write.parquet(f"{path}/step={step}")
        after = spark.read.parquet(f"{path}/step={step}")
        change = after.join(before.withColumnRenamed("score", "old"), "location_id").agg(F.sum(F.abs(F.col("score") - F.col("old"))))
        moved = change.first()[0] or 0.0
    scores = spark.read.parquet(f"{path}/step={step}")
    total = scores.agg(F.sum("score")).first()[0] or 1.0
    return scores.select("location_id", (F.col("score") / total).alias("score"))


def zone_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zones by their place in the flow of rides."""
    return central_zones(read_table(spark, data_dir, RIDES), run_dir(spark, "zone-centrality"))
