"""Vectors of several lengths in one table, on rows made up for the test."""

from __future__ import annotations

import numpy as np

from tripflow.llm import learned_partitions


def test_vectors_meet_those_of_their_own_length(spark, monkeypatch):
    monkeypatch.setattr(learned_partitions, "BLOCK", 40)  # several blocks in each part
    rng = np.random.default_rng(3)
    x = [rng.normal(size=8 if i % 3 else 5 + i % 2) for i in range(600)]
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found: dict[int, list[int]] = {}
    for r in learned_partitions.nearest(vectors, vectors.where("vec_id % 7 = 0"), 5).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    hits = []
    for q in range(0, 600, 7):
        scores = {i: float(v @ x[q]) for i, v in enumerate(x) if len(v) == len(x[q]) and i != q}
        best = sorted(scores, key=lambda i: (-scores[i], i))[:5]
        assert set(found[q]) <= set(scores) and len(found[q]) == 5
        if len(x[q]) != 8:
            assert found[q] == best
        hits.append(len(set(found[q]) & set(best)) / 5)
    assert np.mean(hits) >= 0.9
