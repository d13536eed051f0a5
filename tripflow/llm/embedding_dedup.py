"""Near-duplicate embeddings by cross-polytope hashing.

Fast Hadamard transforms with random signs rotate each vector; its hash is the axis nearest to it.
Several such hashes name a bucket, more of them the more vectors there are, so that few vectors meet
by chance. Each vector also visits the buckets it only just missed. Vectors that meet are compared
exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.common import components, in_blocks, meeting, saved, spanning_links, table, whole_groups
from tripflow.llm.vectors import matrix, unit, usable

TABLES = 5  # at least
MISSED = 1 / 5_000  # of the pairs just at the wanted cosine that share no bucket
TRIALS = 4_000  # made-up pairs that tell how often one table brings such a pair together
ROOM = 250  # buckets of a table for each vector
PROBES = 8  # buckets visited in each table besides the vector's own, at most
BLOCK = 4_000  # vectors compared in one task
SMALL = 8  # vectors of a bucket that are compared together with other buckets


def hadamard(x: np.ndarray) -> np.ndarray:
    """The fast Walsh-Hadamard transform of each row; the row length is a power of two."""
    rows, width = x.shape
    half = 1
    while half < width:
        pairs = x.reshape(rows, -1, 2, half)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(rows, width)
        half *= 2
    return x / np.float32(np.sqrt(width))


def hashes_for(length: int, count: int) -> int:
    """How many hashes name a bucket, so that each of ``count`` vectors has ROOM buckets."""
    return max(1, math.ceil(math.log(ROOM * max(count, 1)) / math.log(2 * _width(length))))


def _width(length: int) -> int:
    return 1 << max(2, (length - 1).bit_length())


@lru_cache
def tables_for(length: int, cosine: float, hashes: int) -> int:
    """How many tables vectors of ``length`` need so that only MISSED of the pairs at ``cosine`` share no bucket."""
    rng = np.random.default_rng(length)
    x, y = unit(rng.normal(size=(TRIALS, length))), rng.normal(size=(TRIALS, length))
    y -= (x * y).sum(axis=1, keepdims=True) * x
    y /= np.maximum(np.linalg.norm(y, axis=1, keepdims=True), 1e-9)
    y = cosine * x + np.sqrt(max(0.0, 1 - cosine**2)) * y
    met = (buckets(x, 1, hashes)[:, :, None] == buckets(y, 1, hashes)[:, None]).any(axis=(1, 2)).mean()
    met = np.clip(met, 1 / TRIALS, 1 - 1 / TRIALS)
    return max(TABLES, int(np.ceil(np.log(MISSED) / np.log(1 - met))))


def buckets(x: np.ndarray, tables: int, hashes: int, seed: int = 11) -> np.ndarray:
    """The buckets of each row of unit vectors: a row of numbers, the same count for each table."""
    width = _width(x.shape[1])
    rng = np.random.default_rng(seed + x.shape[1])
    x = np.pad(x.astype(np.float32), ((0, 0), (0, width - x.shape[1])))
    found = []
    for t in range(tables):
        axes, losses = [], []
        for _ in range(hashes):
            turned = x
            for _ in range(3):
                turned = hadamard(turned * rng.choice(np.float32([-1, 1]), width))
            size = np.abs(turned)
            best = np.argsort(-size, axis=1, kind="stable")[:, :4]
            axes.append(2 * best + (np.take_along_axis(turned, best, axis=1) < 0))
            size = np.take_along_axis(size, best, axis=1)
            losses.append(size[:, :1] - size[:, 1:])
        weight = np.array([pow(2 * width + 1, k, 1 << 61) for k in range(hashes)])  # may wrap around, as a hash may
        own = rng.integers(1 << 62) + sum(w * a[:, 0] for w, a in zip(weight, axes))
        near = own[:, None] + np.concatenate([w * (a[:, 1:] - a[:, :1]) for w, a in zip(weight, axes)], axis=1)
        order = np.argsort(np.concatenate(losses, axis=1), axis=1, kind="stable")[:, :PROBES]
        found.append(np.concatenate([own[:, None], np.take_along_axis(near, order, axis=1)], axis=1))
    return np.concatenate(found, axis=1)


def _hashed(cosine: float, count: int):
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column("embedding").value_lengths().to_numpy()
            for length in np.unique(lengths).tolist():
                rows, hashes = batch.filter(pa.array(lengths == length)), hashes_for(length, count)
                for at in range(0, len(rows), 1_000):
                    part = rows.slice(at, 1_000)
                    values = buckets(unit(matrix(part.column("embedding"))), tables_for(length, cosine, hashes), hashes)
                    ids = np.repeat(part.column("doc").to_numpy(), values.shape[1])
                    yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(values.ravel())], ["doc", "value"])

    return hashed


def _equal_lengths(group: pa.Table) -> Iterator[tuple[pa.Table, np.ndarray]]:
    lengths = group["embedding"].combine_chunks().value_lengths().to_numpy()
    for length in np.unique(lengths):
        rows = group.filter(pa.array(lengths == length))
        yield rows, unit(matrix(rows["embedding"]))


def _connected(cosine: float):
    """Links that connect the vectors of each bucket, from rows sorted by bucket."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for met, starts in whole_groups(batches, "value", "low", "high"):
            size = np.diff(np.append(starts, len(met)))
            group = np.repeat(np.arange(len(size)), size)
            small = size[group] <= SMALL
            for rows, x in _equal_lengths(met.select(["doc", "embedding"]).append_column("group", pa.array(group)).filter(pa.array(small))):
                ids, own = rows["doc"].to_numpy(), rows["group"].to_numpy()
                for step in range(1, SMALL):
                    a = np.flatnonzero(own[step:] == own[:-step])
                    a = a[np.einsum("ij,ij->i", x[a], x[a + step]) >= cosine]
                    yield pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[a + step])], ["a", "b"])
            for i in np.flatnonzero(size > SMALL):
                for rows, x in _equal_lengths(met.slice(starts[i], size[i])):
                    yield from spanning_links(rows["doc"].to_numpy(), lambda i, others: x[others] @ x[i] >= cosine).to_batches()

    return find


def _counted(cosine: float):
    """Links of each vector with those of the other block, or within the only block."""

    def count(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        low, high = key[1].as_py(), key[2].as_py()
        found = []
        for rows, x in _equal_lengths(group):
            copies, own = rows["copies"].to_numpy(), rows["own"].to_numpy()
            for mine, other in {(low, high), (high, low)}:
                a, b = np.flatnonzero(own == mine), np.flatnonzero(own == other)
                links = np.zeros(len(a), np.int64)
                for at in range(0, len(a), 512):
                    near = x[a[at : at + 512]] @ x[b].T >= cosine
                    if mine == other:
                        near[np.arange(len(near)), np.arange(at, at + len(near))] = False
                    links[at : at + 512] = near @ copies[b]
                found.append(pa.table({"doc": rows["doc"].to_numpy()[a], "links": links}))
        return pa.concat_tables(found)

    return count


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.9) -> DataFrame:
    """Link the vectors (vec_id, embedding) whose cosine is at least ``cosine``.

    Returns for each row vec_id, n_links (other vectors linked directly), component_id (smallest
    vec_id reachable by links, its own included) and kept (whether it is that vector). Cosines are
    in double precision, and vectors of different lengths do not link. Vectors that are null,
    empty, zero or hold null or non-finite components link with nothing. Equal vectors are hashed
    and compared once; each of a repeated vec_id counts as a vector.
    """
    kind = vectors.schema["vec_id"].dataType.simpleString()
    texts = saved(
        vectors.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull())
        .groupBy("embedding").agg(F.min("vec_id").alias("doc"), F.count("*").alias("copies"))
    )
    listed = texts.select("doc", "embedding").mapInArrow(_hashed(cosine, texts.count()), f"doc {kind}, value long").distinct()
    bucket = ["value", "low", "high"]
    met = meeting(listed, BLOCK).join(texts.drop("copies"), "doc").repartition(*bucket).sortWithinPartitions(*bucket)
    groups = saved(components(met.mapInArrow(_connected(cosine), f"a {kind}, b {kind}")))

    members = groups.select(F.col("node").alias("doc"), F.col("component").alias("cluster"))
    blocks = members.groupBy("cluster").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    links = (
        in_blocks(members, "cluster", blocks).join(texts, "doc").groupBy("cluster", "low", "high")
        .applyInArrow(_counted(cosine), f"doc {kind}, links long").groupBy("doc").agg(F.sum("links").alias("links"))
    )
    known = texts.join(groups.withColumnRenamed("node", "doc"), "doc", "left").join(links, "doc", "left").select(
        "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "doc").alias("component_id")
    )
    component = F.coalesce("component_id", "vec_id")
    return vectors.select("vec_id", "embedding").join(known, "embedding", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept")
    )


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all embeddings, whatever their labels."""
    return near_duplicate_vectors(table(spark, folder, "embeddings", "vec_id", "embedding"))
