"""Table sinks for ``foreachBatch`` and the console sink.

Spark's Parquet sink cannot take complete or update output, so streaming results are written by
``foreachBatch``, each micro-batch to a folder named by its number. Spark's writer commits the folder.
A batch that runs again after a failure finds it finished, or writes it anew, so the table holds
every batch once. Complete mode reads the latest batch, update mode the latest row per key, and
append mode all batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.sources import fs


class EpochTable:
    """Micro-batch outputs kept as Parquet under ``{path}/epoch=N``."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def folder(self, epoch: int) -> str:
        return f"{self.path}/epoch={epoch}"

    def finished(self, epoch: int) -> bool:
        return fs.exists(self.spark, f"{self.folder(epoch)}/_SUCCESS")

    def epochs(self) -> list[int]:
        """The finished epochs, in order. Only the last ones can be unfinished."""
        names = fs.list_names(self.spark, self.path)
        found = sorted(int(n.removeprefix("epoch=")) for n in names if n.startswith("epoch="))
        while found and not self.finished(found[-1]):
            found.pop()
        return found

    def write(self, batch: DataFrame, epoch: int) -> bool:
        """Write one micro-batch unless its epoch is finished; True if written now."""
        if self.schema is None:
            self.schema = batch.schema
        if self.finished(epoch):
            return False
        batch.write.mode("overwrite").parquet(self.folder(epoch))
        return True

    def read(self, epoch: int) -> DataFrame:
        """The rows of one finished epoch."""
        reader = self.spark.read if self.schema is None else self.spark.read.schema(self.schema)
        return reader.parquet(self.folder(epoch))

    def _empty(self) -> DataFrame:
        if self.schema is None:
            raise ValueError(f"no finished batch in {self.path} and no schema given")
        return self.spark.createDataFrame([], self.schema)

    def latest(self) -> DataFrame:
        """The last finished batch: the whole result table of a complete-mode query."""
        epochs = self.epochs()
        return self.read(epochs[-1]) if epochs else self._empty()

    def all(self, with_epoch: bool = False) -> DataFrame:
        """Every finished batch, optionally with its ``epoch``."""
        epochs = self.epochs()
        if not epochs:
            df = self._empty().withColumn("epoch", F.lit(None).cast("long"))
        else:
            reader = self.spark.read if self.schema is None else self.spark.read.schema(self.schema)
            df = reader.parquet(self.path).where(F.col("epoch") <= epochs[-1]).withColumn("epoch", F.col("epoch").cast("long"))
        return df if with_epoch else df.drop("epoch")

    def latest_per_key(self, keys: Sequence[str]) -> DataFrame:
        """For update-mode output: each key's row from the last batch that emitted it."""
        df = self.all(with_epoch=True)
        values = [c for c in df.columns if c not in keys and c != "epoch"]
        last = F.max_by(F.struct(*values), "epoch")
        return df.groupBy(*keys).agg(last.alias("_v")).select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def to_console(df: DataFrame, output_mode: str = "complete", processing_time: str = "1 second", rows: int = 20,
               available_now: bool = False, name: str | None = None, checkpoint: str | None = None):
    """Show the first ``rows`` rows of each micro-batch on standard output, cells untruncated.

    Spark's console sink sends every row of a batch to the driver before printing a few of
    them; this shows the same rows but only those reach the driver, whatever the batch size.
    """

    def show(batch: DataFrame, epoch: int) -> None:
        print(f"-------------------------------------------\nBatch: {epoch}\n-------------------------------------------")
        if output_mode == "append":
            batch.write.format("noop").mode("overwrite").save()  # every row is computed, not only those shown
            batch.show(rows, truncate=False)
            return
        # A stateful batch must be computed in full to commit its state: count it once from a
        # cached copy, then show a few rows of that copy.
        staged = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            staged.count()
            staged.show(rows, truncate=False)
        finally:
            staged.unpersist()

    writer = df.writeStream.outputMode(output_mode).foreachBatch(show)
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()
