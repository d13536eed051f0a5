"""Hard negatives of an anchor: rows of other labels that score nearly as high as its positives.

Scores are inner products. One more component gives all rows the same norm; then the nearest row is the
one with the largest product, and a cover tree can find it: the distance to a node's centre and its
covering radius bound the products of all rows below. Rows are dealt to blocks, each with a tree of its
own. A descent leaves out the nodes whose bounds lie outside the wanted window of scores, and looks
through the leaves, those with the best bounds first, unless none of their rows can be among the best.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.llm.common import saved
from tripflow.llm.vectors import matrix

BLOCKS = 16  # at least, for each length of vectors
BLOCK_ROWS = 32_768  # rows of a tree, about
BLOCK_ANCHORS = 2_048  # anchors that search a tree in one task, about
LEAF = 128  # rows that a leaf holds at most, unless they are equal
FIRST = 4  # leaves that a query looks through in the order of their bounds
CHILDREN = 32  # of a node, at most, and no more than its rows need


@dataclass
class CoverTree:
    """Rows in the order of the leaves; nodes in levels, with the bounds of their rows and their parents."""

    order: np.ndarray
    centres: np.ndarray
    radius: np.ndarray
    parent: np.ndarray
    levels: list[np.ndarray]
    leaves: np.ndarray
    start: np.ndarray
    end: np.ndarray
    norm: float

    def bounds(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The lowest and highest product that each query can have with a row below each node."""
        squares = (queries**2).sum(axis=1)[:, None] + self.norm**2
        distance = np.sqrt(np.maximum(squares - 2 * queries @ self.centres[:, :-1].T, 0))
        slack = 1e-6 * squares  # rounding must not hide a row
        far, near = distance + self.radius, np.maximum(distance - self.radius, 0)
        return (squares - far**2) / 2 - slack, (squares - near**2) / 2 + slack


def cover_tree(x: np.ndarray, leaf: int = LEAF) -> CoverTree:
    """A tree over the rows of ``x``. The children of a node cover its rows with half its radius, if CHILDREN can."""
    norms = (x**2).sum(axis=1)
    norm = float(np.sqrt(norms.max(initial=0.0)))
    x = np.concatenate([x, np.sqrt(np.maximum(norm**2 - norms, 0))[:, None]], axis=1)
    away = lambda rows, centre: np.sqrt(((x[rows] - x[centre]) ** 2).sum(axis=1))
    centres, radius, parent, start, end, order, leaves, levels = [0], [0.0], [-1], [0], [0], [], [], []
    level = [(0, np.arange(len(x)), away(np.arange(len(x)), 0))]
    done: dict[int, np.ndarray] = {}
    while level:
        levels.append(np.array([node for node, *_ in level]))
        below = []
        for node, rows, distance in level:
            radius[node] = float(distance.max(initial=0.0))
            if len(rows) <= leaf or radius[node] == 0:
                done[node] = rows
                continue
            # Each row goes to the nearest centre; new centres are taken where no other covers.
            owner, nearest, chosen = np.zeros(len(rows), np.int64), distance.copy(), [centres[node]]
            while nearest.max() > radius[node] / 2 and len(chosen) < min(CHILDREN, 1 + 2 * len(rows) // leaf):
                chosen.append(int(rows[nearest.argmax()]))
                new = away(rows, chosen[-1])
                owner[new < nearest] = len(chosen) - 1
                nearest = np.minimum(nearest, new)
            for i, centre in enumerate(chosen):
                own = owner == i
                centres.append(centre), radius.append(0.0), parent.append(node), start.append(0), end.append(0)
                below.append((len(centres) - 1, rows[own], nearest[own]))
        level = below
    at = 0
    for node, rows in done.items():
        start[node], end[node] = at, at + len(rows)
        at += len(rows)
        leaves.append(node)
        order.append(rows)
    return CoverTree(
        np.concatenate(order), x[centres], np.array(radius), np.array(parent), levels, np.array(leaves), np.array(start), np.array(end), norm
    )


def search(
    tree: CoverTree, x: np.ndarray, ids: np.ndarray, labels: np.ndarray, queries: np.ndarray, own: np.ndarray, kinds: np.ndarray,
    low: np.ndarray, high: np.ndarray, count: int, alike: bool,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``count`` best rows of the tree for each query whose product lies from ``low`` to ``high``.

    ``x``, ``ids`` and ``labels`` are the rows of the tree in its order. Only rows of the query's kind
    count if ``alike``, else only others; never the query's ``own`` id. Ties go to the smaller id.
    Returns the positions of the queries, the ids and the products found.
    """
    least, most = tree.bounds(queries)
    inside = (most >= low[:, None]) & (least <= high[:, None])
    for nodes in tree.levels[1:]:
        inside[:, nodes] &= inside[:, tree.parent[nodes]]
    bound = np.where(inside, np.minimum(most, high[:, None]), -np.inf)[:, tree.leaves]
    best = np.full((len(queries), count), -np.inf)
    found = np.full((len(queries), count), np.iinfo(np.int64).max)

    def look(leaf: int, asking: np.ndarray) -> None:
        """Let the queries ``asking`` look through a leaf, once."""
        rows = slice(tree.start[tree.leaves[leaf]], tree.end[tree.leaves[leaf]])
        bound[asking, leaf] = -np.inf
        scores = queries[asking] @ x[rows].T
        fits = (scores >= np.maximum(low[asking], best[asking, -1])[:, None]) & (scores <= high[asking][:, None])
        fits &= ((labels[rows] == kinds[asking][:, None]) == alike) & (ids[rows] != own[asking][:, None])
        hit = np.flatnonzero(fits.any(axis=1))
        if len(hit):
            scores = np.concatenate([best[asking[hit]], np.where(fits[hit], scores[hit], -np.inf)], axis=1)
            names = np.concatenate([found[asking[hit]], np.broadcast_to(ids[rows], fits[hit].shape)], axis=1)
            order = np.lexsort((names, -scores), axis=1)[:, :count]
            best[asking[hit]], found[asking[hit]] = np.take_along_axis(scores, order, axis=1), np.take_along_axis(names, order, axis=1)

    # Each query goes to its most promising leaves first. What it finds there rules out most others,
    # and the rest is visited leaf by leaf, by all queries that it still matters to.
    for turn in np.argsort(-bound, axis=1, kind="stable")[:, :FIRST].T:
        by_leaf = np.argsort(turn, kind="stable")
        for part in np.split(by_leaf, np.flatnonzero(np.diff(turn[by_leaf])) + 1):
            asking = part[(bound[part, turn[part[0]]] > -np.inf) & (bound[part, turn[part[0]]] >= best[part, -1])]
            if len(asking):
                look(turn[part[0]], asking)
    for leaf in range(len(tree.leaves)):
        asking = np.flatnonzero((bound[:, leaf] > -np.inf) & (bound[:, leaf] >= best[:, -1]))
        if len(asking):
            look(leaf, asking)
    query, place = np.nonzero(best > -np.inf)
    return query, found[query, place], best[query, place]


def _searched(count: int, alike: bool):
    def find(asked: pa.Table, rows: pa.Table) -> pa.Table:
        query, ids, scores = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        if len(asked) and len(rows):
            x, queries = matrix(rows["vector"]), matrix(asked["vector"])
            tree = cover_tree(x)
            query, ids, scores = search(
                tree, x[tree.order], rows["vec_id"].to_numpy()[tree.order], rows["kind"].to_numpy()[tree.order], queries,
                asked["anchor_id"].to_numpy(), asked["kind"].to_numpy(), asked["low"].to_numpy(), asked["high"].to_numpy(), count, alike,
            )
        return pa.table({
            "anchor_id": asked["anchor_id"].to_numpy()[query], "positive_id": asked["positive_id"].to_numpy()[query], "vec_id": ids, "score": scores.astype(np.int64),
        })

    return find


def whole_numbers(vector: Column, scale: int = 256) -> Column:
    """The components times ``scale``, rounded down, so that products are exact; null if one is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double")))


def _best_in_blocks(rows: DataFrame, asked: DataFrame, count: int, alike: bool) -> DataFrame:
    """For each row of ``asked`` the ``count`` best of ``rows`` within its window: anchor_id, positive_id, rank, vec_id, score."""
    row_blocks = max(BLOCKS, rows.count() // BLOCK_ROWS + 1)
    ask_blocks = asked.count() // BLOCK_ANCHORS + 1
    block = lambda column, blocks: F.pmod(F.xxhash64(column), F.lit(blocks)).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    keys = ["length", "row_block", "ask_block"]
    rows = rows.select("*", F.size("vector").alias("length"), block("vec_id", row_blocks).alias("row_block"), every(ask_blocks).alias("ask_block"))
    asked = asked.select("*", F.size("vector").alias("length"), block("anchor_id", ask_blocks).alias("ask_block"), every(row_blocks).alias("row_block"))
    found = asked.groupBy(*keys).cogroup(rows.groupBy(*keys)).applyInArrow(
        _searched(count, alike), "anchor_id long, positive_id long, vec_id long, score long"
    )
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(
    vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95
) -> DataFrame:
    """Mine ``vectors`` (vec_id, label, embedding) for negatives of the rows where ``anchors`` is true.

    An anchor's positives are the ``positives`` other rows of its label with the highest scores. For
    each of them, its negatives are the ``negatives`` rows of other labels that score highest among those
    with ``least`` to ``most`` percent of the positive's score. Scores are inner products of the
    components times 256, rounded down. Ties go to the smaller vec_id.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score; a
    positive without negatives has no row. Rows take no part if their id, label or vector is null or a
    component is null or not finite. Of rows with the same vec_id one counts, that with the smallest
    label and vector. Vectors of different lengths are never compared.
    """
    rows = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.xxhash64(F.col("label").cast("string")).alias("kind"), F.col("label").isNotNull().alias("known"),
        whole_numbers(F.col("embedding")).alias("vector"), F.coalesce(anchors, F.lit(False)).alias("is_anchor"),
    ).where("known and vec_id is not null and vector is not null").drop("known")
    rows = saved(rows.groupBy("vec_id").agg(F.min(F.struct("kind", "vector", "is_anchor")).alias("row")).select("vec_id", "row.*"))
    # Under new names, so that both sides of a search can be told apart.
    asked = rows.where("is_anchor").select(F.col("vec_id").alias("anchor_id"), F.col("kind").alias("kind"), F.col("vector").alias("vector"))
    candidates = rows.drop("is_anchor")

    window = lambda low, high: [low.cast("double").alias("low"), high.cast("double").alias("high")]
    anywhere = asked.select("*", F.lit(-1).cast("long").alias("positive_id"), *window(F.lit(float("-inf")), F.lit(float("inf"))))
    near = saved(_best_in_blocks(candidates, anywhere, positives, True).select(
        "anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")
    ))
    score = F.col("positive_score")
    windows = asked.join(near, "anchor_id").select(
        *asked.columns, "positive_id", *window(F.ceil(score * least / 100), F.floor(score * most / 100))
    )
    found = _best_in_blocks(candidates, windows, negatives, False)
    return found.join(near, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
