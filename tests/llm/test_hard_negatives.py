from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripflow.llm import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, score int"


def plain_negatives(rows, every, positives=5, negatives=3):
    """All pairs, for comparison. ``rows``: id, label, whole numbers."""
    found = []
    for anchor, label, x in rows:
        if anchor % every:
            continue
        scored = sorted((-int(x @ y), i, other) for i, other, y in rows if i != anchor and len(x) == len(y))
        for p, positive, _ in [s for s in scored if s[2] == label][:positives]:
            fits = [(s, i) for s, i, other in scored if other != label and 50 * -p <= 100 * -s <= 95 * -p][:negatives]
            found += [(anchor, positive, rank, i, -p, -s) for rank, (s, i) in enumerate(fits, 1)]
    return sorted(found)


@pytest.mark.parametrize("blocks", [1, 16])
def test_negatives_match_all_pairs(spark, monkeypatch, blocks):
    monkeypatch.setattr(hard_negatives, "BLOCKS", blocks)
    rng = np.random.default_rng(8)
    x = (rng.normal(size=(12, 8))[rng.integers(0, 12, 700)] + rng.normal(size=(700, 8)) * 0.4).astype(np.float32)
    x[100:300] = x[100]  # equal vectors, among them anchors: ties go to the smaller id
    x[310] = 0
    labels = rng.integers(0, 4, 700).tolist()
    rows = [(i, labels[i], x[i].tolist(), 1) for i in range(700)]
    odd = [(700, 1, None, 1), (750, None, x[0].tolist(), 1), (800, 1, [float("nan")] * 8, 1), (850, 1, [None] * 8, 1), (900, 1, [], 1), (950, 2, [1.0, 2.0], 1), (951, 2, [3.0, 1.0], 1), (952, 3, [2.5, 1.0], 1)]
    vectors = spark.createDataFrame([*rows, *odd, rows[3], rows[50]], SCHEMA)
    found = hard_negatives.hard_negatives(vectors, F.col("vec_id") % 50 == 0).collect()
    usable = [(i, label, np.floor(np.array(v, float) * 256)) for i, label, v, _ in [*rows, *odd[5:]]]
    assert sorted(map(tuple, found)) == plain_negatives(usable, 50)
    assert hard_negatives.hard_negatives(vectors.limit(0), F.col("vec_id") % 50 == 0).count() == 0


def test_bounds_hold_and_leave_nodes_out():
    rng = np.random.default_rng(9)
    x = (rng.normal(size=(30, 6))[rng.integers(0, 30, 2_000)] * 5 + rng.normal(size=(2_000, 6)) * 0.1)
    tree = hard_negatives.cover_tree(x)
    assert sorted(tree.order.tolist()) == list(range(2_000))
    low, high = tree.bounds(x[:50])
    for node in tree.leaves:
        products = x[:50] @ x[tree.order[tree.start[node] : tree.end[node]]].T
        assert (products >= low[:, node][:, None]).all() and (products <= high[:, node][:, None]).all()
    best = (x[:50] @ x.T).max(axis=1)
    assert (high[:, tree.leaves] >= best[:, None]).mean() < 0.3
