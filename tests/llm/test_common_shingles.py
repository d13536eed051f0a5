"""Near copies among documents that share long passages, on rows made up for the test."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tripflow.llm import minhash_dedup


@pytest.mark.parametrize("shared", [30, 100, 250])
def test_pairs_meet_in_spite_of_common_passages(spark, monkeypatch, shared):
    """Each pair differs in a few words; all documents hold a passage of ``shared`` words."""
    monkeypatch.setattr(minhash_dedup, "COMMON", 20)
    rng = random.Random(shared)
    passage = [f"p{i}" for i in range(shared)]
    texts = []
    for pair in range(100):
        words = [f"d{pair}w{i}" for i in range(200)] + passage
        texts.append(list(words))
        at = rng.randrange(190)
        words[at : at + 8] = [f"n{pair}x{i}" for i in range(8)]
        texts.append(words)
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    rows = minhash_dedup.near_duplicates(docs).orderBy("doc_id").collect()
    assert [r.component_id for r in rows] == [i - i % 2 for i in range(len(texts))]


def test_estimates_of_whole_sets_are_exact():
    rng = random.Random(3)
    width = minhash_dedup.SKETCH
    pairs = [[set(rng.sample(range(60), rng.randint(1, 30))) for _ in range(2)] for _ in range(200)]
    a, b = (np.array([sorted(p[k]) + [minhash_dedup.NONE] * (width - len(p[k])) for p in pairs], np.uint64) for k in (0, 1))
    expected = [len(x & y) / len(x | y) for x, y in pairs]
    assert np.allclose(minhash_dedup.union_estimate(a, b), expected)
