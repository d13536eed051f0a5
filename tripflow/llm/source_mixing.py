"""Mixing sources to target weights by Poisson replication.

Each document is repeated a random number of times whose mean is its source's repetition rate. The
number follows from a hash of its id by inverting the Poisson distribution, so a repeated run
draws the same mixture. The copies are then spread over the whole output at random.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.common import saved, table

SOURCES = 100_000  # sources whose rates are sent to every task; more are joined


def uniform(*columns: Column | str, seed: int) -> Column:
    """A number from 0 up to 1 that is fixed by the columns."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / float(1 << 53)


def poisson_steps(rate: Column) -> Column:
    """The probabilities of at most 0, 1, 2, ... events, until more are out of the question."""
    last = F.ceil(rate + 10 * F.sqrt(rate) + 20).cast("int")
    start = F.struct((-rate).alias("log"), F.array(F.exp(-rate)).alias("steps"))

    def more(state: Column, k: Column) -> Column:
        log = state["log"] + F.log(rate) - F.log(k)
        return F.struct(log.alias("log"), F.concat(state["steps"], F.array(F.element_at(state["steps"], -1) + F.exp(log))).alias("steps"))

    return F.when(rate > 0, F.aggregate(F.sequence(F.lit(1), last), start, more, lambda state: state["steps"])).otherwise(F.array(F.lit(1.0)))


def repetition_rates(docs: DataFrame, weights: DataFrame | None = None, evenness: float = 0.5) -> DataFrame:
    """How often each source's documents are to be repeated: source, rate.

    ``weights`` (source, weight) gives the wanted shares of all characters; sources without one
    are left out. Without ``weights``, shares follow the sizes to the power 1 - ``evenness``: 0
    leaves the sources as they are and 1 makes them equal. The mixture is as large as the input.
    """
    sizes = docs.groupBy("source").agg(F.sum(F.greatest(F.length(F.coalesce("text", F.lit(""))), F.lit(1))).alias("size"))
    if weights is None:
        wanted = sizes.withColumn("weight", F.pow("size", F.lit(1 - evenness)))
    else:
        named = weights.select(F.col("source").alias("of"), "weight").where("weight > 0")
        wanted = sizes.join(named, F.col("source").eqNullSafe(F.col("of"))).drop("of")
    wanted = saved(wanted)
    total = sizes.agg(F.sum("size")).first()[0] if weights is not None else wanted.agg(F.sum("size")).first()[0]
    weight = wanted.agg(F.sum("weight")).first()[0]
    return wanted.select("source", (F.col("weight") * float(total or 0) / (F.col("size") * float(weight or 1))).alias("rate"))


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, evenness: float = 0.5, seed: int = 17) -> DataFrame:
    """``docs`` (doc_id, text, source and any others) replicated to the target weights and shuffled.

    Returns the columns of ``docs`` and copy, the number of the copy from 1, in place of any such
    column of its own. See ``repetition_rates`` for the weights. A null source is a source like
    any other, null and empty texts count as one character, and rows with equal doc_id get equally
    many copies.
    """
    rates = repetition_rates(docs, weights, evenness).select(F.col("source").alias("of"), poisson_steps(F.col("rate")).alias("steps"))
    rates = F.broadcast(rates) if rates.count() <= SOURCES else rates
    rows = docs.select(F.struct("*").alias("doc"), "doc_id", "source")
    chance = uniform("doc_id", seed=seed)
    copies = F.size(F.filter("steps", lambda step: step <= chance))
    kept = [F.col("doc").getField(c).alias(c) for c in docs.columns if c != "copy"]
    return (
        rows.join(rates, F.col("source").eqNullSafe(F.col("of")))
        .select("doc", "doc_id", copies.alias("copies")).where("copies > 0")
        .select("doc", "doc_id", F.explode(F.sequence(F.lit(1), "copies")).alias("number"))
        .withColumn("place", F.xxhash64(F.lit(seed + 1), "doc_id", "number"))
        .repartition("place").sortWithinPartitions("place")
        .select(*kept, F.col("number").alias("copy"))
    )


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, with the sources' shares drawn half way to equal ones."""
    return mix_sources(table(spark, folder, "documents", "doc_id", "text", "lang", "source"))
