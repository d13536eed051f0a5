"""What several operators share: checkpoints in the shared folder, folds, link components."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.session import work_root


def table(spark: SparkSession, folder: str, name: str, *columns: str) -> DataFrame:
    """The named columns of ``{folder}/{name}.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet").select(*columns)


def shared_path(spark: SparkSession, name: str) -> str:
    """A new path under the folder that ``spark.checkpoint.dir`` names, as Spark addresses it."""
    root = spark.conf.get("spark.checkpoint.dir", None) or work_root(spark)
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared folder, so that a lost executor loses nothing."""
    context = df.sparkSession.sparkContext
    if context._jsc.sc().getCheckpointDir().isEmpty():
        context.setCheckpointDir(df.sparkSession.conf.get("spark.checkpoint.dir", None) or work_root(df.sparkSession))
    return df.checkpoint(eager=True)


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the ids that no classifier learns from."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def labelled_sample(labels: DataFrame, column: str, size: int) -> DataFrame:
    """About ``size`` of the ids that have a 0 or 1 in ``column`` and aren't held out: doc_id, ``column``.

    All of them if there are fewer. Small enough to send to every task, so that texts are picked
    where they are read. An id with several labels counts as 1 if any of them is.
    """
    known = labels.select("doc_id", F.col(column).cast("int").alias(column)).where(F.col(column).isin(0, 1) & ~held_out(F.col("doc_id")))
    share = min(1.0, size / max(known.count(), 1))
    chosen = known.where(F.pmod(F.xxhash64("doc_id", F.lit(29)), F.lit(1 << 30)) < share * (1 << 30))
    return F.broadcast(chosen.groupBy("doc_id").agg(F.max(column).alias(column)))


def components(links: DataFrame) -> DataFrame:
    """The connected components of undirected ``links`` (a, b): node, component.

    ``component`` is the smallest node reachable. Nodes without links are absent. Alternates
    the large-star and small-star steps, each of which hangs nodes below a smaller neighbour,
    until every node hangs below the smallest of its component. Partial aggregates reduce hubs;
    their links then meet one row in a join, which adaptive execution splits where a hub is large.
    """
    edges = saved(
        links.where("a <> b").select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("u")).distinct()
    )
    before = None
    while True:
        after = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v") % 1_000_000_007)).first()
        if after == before or not after[0]:
            return edges.select(F.col("v").alias("node"), F.col("u").alias("component")).union(
                edges.select("u", "u").distinct()
            )
        before = after
        both = edges.union(edges.select(F.col("u").alias("v"), F.col("v").alias("u")))
        least = both.groupBy("v").agg(F.least(F.min("u"), F.col("v")).alias("m"))
        larger = edges.select(F.col("u").alias("v"), F.col("v").alias("w"))
        edges = larger.join(least, "v").select(F.col("w").alias("v"), F.col("m").alias("u")).distinct()
        least = edges.groupBy("v").agg(F.min("u").alias("m"))
        edges = saved(
            edges.join(least, "v").select(F.explode(F.array("v", "u")).alias("v"), F.col("m").alias("u"))
            .where("u <> v").distinct()
        )


def in_blocks(members: DataFrame, key: str, blocks: DataFrame) -> DataFrame:
    """Deal the members (``doc``) of each ``key`` to the pairs of its ``blocks``: any two meet in one."""
    own = F.pmod(F.xxhash64("doc"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other")
    return members.join(blocks, key).withColumn("own", own).select("*", other).withColumns(
        {"low": F.least("own", "other"), "high": F.greatest("own", "other")}
    ).drop("blocks", "other")


def meeting(listed: DataFrame, block: int) -> DataFrame:
    """Members (``doc``) of every ``value`` that several have, in blocks of about ``block`` rows.

    Values with the same members bring the same documents together, so one of them is enough. Two
    independent hashes over the members tell lists apart.
    """
    lists = (
        listed.groupBy("value").agg(F.count("*").alias("n"), F.sum(F.xxhash64("doc") % (1 << 40)).alias("members"), F.bit_xor(F.xxhash64("doc", F.lit(1))).alias("mixed"))
        .where("n > 1").groupBy("n", "members", "mixed").agg(F.min("value").alias("value"))
        .select("value", F.ceil(F.col("n") / block).alias("blocks"))
    )
    return in_blocks(listed, "value", lists).select("value", "low", "high", "doc")


def whole_groups(batches: Iterator[pa.RecordBatch], *keys: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rows sorted by ``keys`` in tables that hold whole groups of equal keys, and where the groups start.

    A table holds at least a batch, however small its groups are, and never more than a batch and a group.
    """

    def cut(rows: pa.Table) -> np.ndarray:
        changes = np.zeros(len(rows), bool)
        changes[:1] = True
        for key in keys:
            values = rows[key].to_numpy()
            changes[1:] |= values[1:] != values[:-1]
        return np.flatnonzero(changes)

    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        if rest and all(rest[-1].column(k)[-1] == batch.column(k)[-1] for k in keys):
            rest.append(batch)
            continue
        rows = pa.Table.from_batches([*rest, batch])
        starts = cut(rows)
        if len(starts) > 1:
            yield rows.slice(0, starts[-1]), starts[:-1]
        rest = rows.slice(starts[-1]).to_batches()
    if rest:
        yield pa.Table.from_batches(rest), np.zeros(1, np.int64)


def spanning_links(ids: np.ndarray, linked: Callable[[int, np.ndarray], np.ndarray]) -> pa.Table:
    """Links (a, b) that connect ``ids`` just as all their links would.

    ``linked(i, others)`` tells which of the positions ``others`` link with position i. Each is
    compared with those not yet reached, so a group of copies costs one comparison each.
    """
    a, b, rest = [ids[:0]], [ids[:0]], np.arange(len(ids))
    while len(rest):
        reached, rest = [int(rest[0])], rest[1:]
        while reached and len(rest):
            i = reached.pop()
            hit = linked(i, rest)
            found = rest[hit]
            a.append(np.full(len(found), ids[i]))
            b.append(ids[found])
            reached += found.tolist()
            rest = rest[~hit]
    return pa.table({"a": np.concatenate(a), "b": np.concatenate(b)})
