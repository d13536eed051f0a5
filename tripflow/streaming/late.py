"""Report the rides that a watermarked windowed aggregation drops as late.

Spark counts rows dropped by the watermark but does not say which they are. This reporter
applies Spark's rule to each micro-batch of the raw ride stream. The watermark after a batch is
the greatest event time seen so far minus the allowed lateness; a stateful aggregation judges
late input against the watermark of the batch before, so that a ride in batch N is dropped from
its window when the window ends at or before (greatest event time of batches before N - 1)
minus the lateness. Given the same trigger boundaries as the aggregation (for example one file
per trigger), the report names exactly the rides the aggregation drops. The running greatest
event time is kept with each batch, so a restart recovers it.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.time import event_window
from tripflow.streaming.sinks import EpochTable


def _seconds(interval: str) -> int:
    amount, unit = interval.split()
    scale = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}
    return int(float(amount) * scale[unit.rstrip("s")])


class LateRideReporter:
    """``foreachBatch`` function writing the late rides of each batch to an epoch table."""

    def __init__(self, spark: SparkSession, path: str, time_col: str, size: str, slide: str | None, lateness: str,
                 lag_batches: int = 1):
        self.lag_batches = lag_batches
        self.spark = spark
        self.path = path.rstrip("/")
        self.time_col = time_col
        self.size, self.slide = size, slide
        self.lateness_s = _seconds(lateness)
        self.rows = EpochTable(spark, f"{self.path}/late")
        self.tops = EpochTable(spark, f"{self.path}/latest_event")

    def _max_before(self, epoch: int) -> int | None:
        """Greatest event time of all batches before ``epoch``; each batch keeps the maximum so far."""
        earlier = [e for e in self.tops.epochs() if e < epoch]
        return self.tops.read(earlier[-1]).first()["running_max_us"] if earlier else None

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        if self.tops.finished(epoch):
            return
        staged = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            running = self._max_before(epoch)
            judged = self._max_before(epoch - self.lag_batches) if self.lag_batches else running
            watermark = None if judged is None else judged - self.lateness_s * 1_000_000
            windowed = staged.where(F.col(self.time_col).isNotNull()).withColumn(
                "window", event_window(self.time_col, self.size, self.slide)
            )
            if watermark is None:
                late = windowed.where(F.lit(False))
            else:
                late = windowed.where(F.unix_micros(F.col("window.end")) <= F.lit(watermark))
            self.rows.write(late.withColumn("batch_watermark", F.timestamp_micros(F.lit(watermark).cast("long"))), epoch)
            top = staged.agg(F.max(F.unix_micros(F.col(self.time_col)))).first()[0]
            if running is not None and (top is None or running > top):
                top = running
            self.tops.write(self.spark.createDataFrame([(top,)], "running_max_us long"), epoch)
        finally:
            staged.unpersist()

    def late_rides(self) -> DataFrame:
        """Every ride dropped as late, with the window it missed and the watermark then."""
        return self.rows.all()

    def report(self) -> DataFrame:
        """Per window: the rides dropped as late and how far behind the watermark the latest was."""
        late = self.late_rides()
        return late.groupBy("window").agg(
            F.count(F.lit(1)).alias("late_rides"),
            F.min(F.col(self.time_col)).alias("earliest_event"),
            F.max(F.col(self.time_col)).alias("latest_event"),
            F.max("batch_watermark").alias("watermark"),
        )
