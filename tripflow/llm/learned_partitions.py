"""Approximate nearest neighbours by learned partitions.

A bounded sample of the vectors gives a neighbour graph. The graph is cut into parts of equal
size that keep neighbours together, and a small classifier learns in which parts the neighbours
of a vector lie. Every vector is filed under its most probable part; a query looks through
several of the most probable parts and ranks what it finds by the exact inner product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.llm.common import saved, table
from tripflow.llm.vectors import matrix, usable

SAMPLE = 8_192  # vectors that the index is fitted on
PARTS = 32  # at least; larger tables have more
BLOCK = 4_000  # vectors of a part, and queries, compared in one task


@dataclass
class Partitions:
    """A classifier from vectors to parts: one hidden layer. ``probes`` parts hold most neighbours."""

    scale: float
    layers: list[np.ndarray]
    probes: int

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        return _forward(self.layers, x * self.scale)[1]

    def ranked(self, x: np.ndarray, count: int) -> np.ndarray:
        """The ``count`` most probable parts of each row, most probable first."""
        return np.argsort(-self.probabilities(x), axis=1, kind="stable")[:, :count]


def _forward(layers: list[np.ndarray], x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    w, b, v, c = layers
    hidden = np.maximum(x @ w + b, 0)
    z = hidden @ v + c
    e = np.exp(z - z.max(axis=1, keepdims=True))
    return hidden, e / e.sum(axis=1, keepdims=True)


def neighbours(queries: np.ndarray, rows: np.ndarray, count: int, own: np.ndarray | None = None) -> np.ndarray:
    """Positions of the ``count`` rows with the largest inner product with each query, without ``own``."""
    found = []
    for at in range(0, len(queries), 1024):
        products = queries[at : at + 1024] @ rows.T
        if own is not None:
            products[np.arange(len(products)), own[at : at + 1024]] = -np.inf
        found.append(np.argpartition(-products, min(count, len(rows) - 1), axis=1)[:, :count])
    return np.concatenate(found)


def balanced_parts(x: np.ndarray, graph: np.ndarray, parts: int) -> np.ndarray:
    """Cut a neighbour graph into ``parts`` (a power of two) equal parts with few cut links.

    Each piece is halved along its widest direction; then pairs of nodes that have more
    neighbours on the other side change places as long as that saves links.
    """
    part = np.zeros(len(x), np.int64)
    sources = np.repeat(np.arange(len(x)), graph.shape[1])
    targets = graph.ravel()
    for _ in range(parts.bit_length() - 1):
        side = np.zeros(len(x), bool)
        for p in range(part.max() + 1):
            own = np.flatnonzero(part == p)
            if len(own):
                centred = x[own] - x[own].mean(axis=0)
                widest = np.linalg.svd(centred.T @ centred)[0][:, 0]
                side[own[np.argsort(centred @ widest, kind="stable")[len(own) // 2 :]]] = True
        inside = part[sources] == part[targets]
        a, b = sources[inside], targets[inside]
        for _ in range(30):
            across = np.where(side[a] != side[b], 1.0, -1.0)
            gain = np.bincount(a, across, len(x)) + np.bincount(b, across, len(x))
            moved = 0
            for p in range(part.max() + 1):
                own = part == p
                left, right = np.flatnonzero(own & ~side), np.flatnonzero(own & side)
                left, right = left[np.argsort(-gain[left])], right[np.argsort(-gain[right])]
                n = min(len(left), len(right))
                n = int((gain[left[:n]] + gain[right[:n]] > 2).sum() * 0.5 + 0.5)
                side[left[:n]], side[right[:n]] = True, False
                moved += n
            if not moved:
                break
        part = 2 * part + side
    return part


def fit_partitions(x: np.ndarray, parts: int = PARTS, recall: float = 0.97, wanted: int = 20, seed: int = 7) -> Partitions:
    """Learn the parts of the sample ``x`` and how many of them to look through.

    A tenth of the sample is kept out of the graph and serves as queries: ``probes`` is the
    smallest number of parts in which they find ``recall`` of their true neighbours.
    """
    rng = np.random.default_rng(seed)
    scale = 1 / max(np.sqrt((x**2).mean()), 1e-300)
    order = rng.permutation(len(x))
    held, rows = x[order[: len(x) // 10]], x[order[len(x) // 10 :]]
    graph = neighbours(rows, rows, min(wanted, len(rows) - 1), np.arange(len(rows)))
    part = balanced_parts(rows, graph, parts)
    near = np.concatenate([part[graph], part[:, None]], axis=1)
    target = np.zeros((len(rows), parts))
    np.add.at(target, (np.arange(len(rows))[:, None], near), 1 / near.shape[1])
    sizes = ((x.shape[1], 128), (128,), (128, parts), (parts,))
    layers = [rng.normal(0, (2 / s[0]) ** 0.5, s) if len(s) == 2 else np.zeros(s) for s in sizes]
    first, second = [np.zeros(s) for s in sizes], [np.zeros(s) for s in sizes]
    step, steps = 0, 40 * (len(rows) // 256 + 1)
    while step < steps:
        pick = rng.integers(0, len(rows), 256)
        inputs = rows[pick] * scale
        hidden, p = _forward(layers, inputs)
        d = (p - target[pick]) / len(pick)
        back = (d @ layers[2].T) * (hidden > 0)
        step += 1
        for i, g in enumerate((inputs.T @ back, back.sum(axis=0), hidden.T @ d, d.sum(axis=0))):
            first[i] += 0.1 * (g - first[i])
            second[i] += 0.001 * (g * g - second[i])
            rate = 0.003 * (1 - step / steps)
            layers[i] -= rate * first[i] / (1 - 0.9**step) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
    model = Partitions(scale, layers, parts)
    if len(held):
        true = model.ranked(rows, 1)[:, 0][neighbours(held, rows, wanted)]
        place = np.argsort(model.ranked(held, parts), axis=1)  # of each part in a query's ranking
        needed = np.take_along_axis(place, true, axis=1)
        model.probes = int(np.searchsorted(np.bincount(needed.ravel(), minlength=parts).cumsum() / needed.size, recall)) + 1
    return model


def _filed(model: Partitions, length: int, count: int):
    """Adds ``part``: each row once for each of its ``count`` most probable parts.

    Vectors that don't have the ``length`` of the model lie in a part for their own length.
    """

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.list_value_length(batch.column("embedding")).to_numpy(zero_copy_only=False)
            known, others = np.flatnonzero(sizes == length), np.flatnonzero(sizes != length)
            parts = np.empty(0, np.int64)
            if len(known):
                parts = model.ranked(matrix(batch.column("embedding").take(pa.array(known))), count).ravel()
            rows = batch.take(pa.array(np.concatenate([np.repeat(known, count), others])))
            yield rows.append_column("part", pa.array(np.concatenate([parts, -sizes[others]]).astype(np.int32)))

    return file


def _best(count: int):
    def rank(queries: pa.Table, rows: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, ...]] = []
        if len(queries) and len(rows):
            q, x = matrix(queries["embedding"]), matrix(rows["embedding"])
            ids = rows["ids"].combine_chunks()
            ends, ids = ids.offsets.to_numpy() - ids.offsets[0].as_py(), ids.flatten().to_numpy()
            for at, query in enumerate(queries["query_id"].to_numpy()):
                products = x @ q[at]
                # One more than wanted, as the query itself may be among them; ties all stay.
                least = np.partition(products, -min(count + 1, len(x)))[-min(count + 1, len(x))]
                near = np.flatnonzero(products >= least)
                scores = np.repeat((x[near] * q[at]).sum(axis=1), ends[near + 1] - ends[near])
                own = np.concatenate([ids[ends[i] : ends[i + 1]] for i in near])
                order = np.lexsort((own, -scores))
                order = order[own[order] != query][:count]
                found.append((np.full(len(order), query), own[order], scores[order]))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.empty(0, np.int64)] * 2 + [np.empty(0)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    return rank


def nearest(vectors: DataFrame, queries: DataFrame, count: int = 20, parts: int | None = None, recall: float = 0.95) -> DataFrame:
    """The ``count`` vectors with the largest inner product with each query that the index finds.

    Both tables hold vec_id (long) and embedding. Returns query_id, rank (from 1), vec_id and
    score, the inner product in double precision; ties go to the smaller vec_id, and a query never
    finds its own id. Vectors that are null, empty, zero or hold null or non-finite components take
    no part. Vectors are compared with those of their own length: the most common length has the
    learned parts, each other one a part of its own. Equal vectors are compared once, and only those
    of their ids that can be among the nearest are kept. A query looks through as many parts as a
    held-back part of the fitting sample needs to find ``recall`` of its neighbours. The number of
    ``parts`` grows with the square root of the table unless given, as far as the sample fills them.
    """
    vectors, queries = (df.where(usable(F.col("embedding"))).select(F.col("vec_id").cast("long"), "embedding").distinct() for df in (vectors, queries))
    same = Window.partitionBy("embedding").orderBy("vec_id")
    rows = saved(
        vectors.withColumn("n", F.row_number().over(same)).where(F.col("n") <= count + 1)
        .groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    )
    total = rows.count()
    parts = parts or max(PARTS, 1 << int(total**0.5 / 8).bit_length())
    # Rows are picked where they lie, a few more than wanted, so that the sort meets no more than these.
    picked = F.pmod(F.xxhash64(F.col("ids")[0], F.lit(3)), F.lit(1 << 30)) <= (1 << 30) * min(1.0, 1.2 * SAMPLE / max(total, 1))
    first = F.xxhash64(F.col("ids")[0])
    sample = rows.where(picked).orderBy(first, F.col("ids")[0]).select("embedding").limit(SAMPLE).toArrow()["embedding"].to_pylist()
    lengths = [len(v) for v in sample]
    length = max(sorted(set(lengths)), key=lengths.count, default=1)
    sample = np.array([v for v in sample if len(v) == length], float).reshape(-1, length)
    while parts > max(1, len(sample) // 64):
        parts //= 2
    model = fit_partitions(sample, parts, recall, count) if parts > 1 else Partitions(1.0, [np.zeros((length, 1)), np.zeros(1), np.zeros((1, 1)), np.zeros(1)], 1)

    vector = dict(rows.dtypes)["embedding"]
    filed = rows.mapInArrow(_filed(model, length, 1), f"embedding {vector}, ids array<long>, part int")
    asked = queries.select(F.col("vec_id").alias("query_id"), "embedding").mapInArrow(
        _filed(model, length, model.probes), f"query_id long, embedding {dict(queries.dtypes)['embedding']}, part int"
    )
    # A row for each part: into how many blocks its vectors and its queries are split.
    blocks = lambda df, name: df.groupBy("part").agg(F.ceil(F.count("*") / BLOCK).alias(name))
    sizes = F.broadcast(saved(blocks(filed, "row_blocks").join(blocks(asked, "query_blocks"), "part")))
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))
    filed = filed.join(sizes, "part").select(
        "part", "embedding", "ids", F.pmod(F.xxhash64(F.col("ids")[0]), F.col("row_blocks")).alias("row_block"), every("query_blocks").alias("query_block")
    )
    asked = asked.join(sizes, "part").select(
        "part", "embedding", "query_id", F.pmod(F.xxhash64("query_id"), F.col("query_blocks")).alias("query_block"), every("row_blocks").alias("row_block")
    )
    keys = ["part", "row_block", "query_block"]
    found = asked.groupBy(*keys).cogroup(filed.groupBy(*keys)).applyInArrow(_best(count), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding among all others."""
    vectors = table(spark, folder, "embeddings", "vec_id", "embedding")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))
