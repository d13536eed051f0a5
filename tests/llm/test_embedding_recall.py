from __future__ import annotations

import numpy as np

from tripflow.llm import embedding_dedup


def test_isolated_pairs_of_long_vectors_are_linked(spark):
    rng = np.random.default_rng(4)
    x, y = rng.normal(size=(2, 1_500, 384))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    y -= (x * y).sum(axis=1, keepdims=True) * x
    y = 0.901 * x + np.sqrt(1 - 0.901**2) * y / np.linalg.norm(y, axis=1, keepdims=True)
    vectors = spark.createDataFrame(list(enumerate(np.concatenate([x, y]).tolist())), "vec_id long, embedding array<float>")
    assert embedding_dedup.near_duplicate_vectors(vectors).where("n_links = 0").count() <= 2 * 3
