"""Groups of near copies that are compared in several blocks, on rows made up for the test."""

from __future__ import annotations

import random

import pytest

from tripflow.llm import minhash_dedup


@pytest.mark.parametrize("changed", [2, 9])
def test_groups_of_many_blocks_match_all_pairs(spark, monkeypatch, changed):
    """With few changes all copies link with one; with more, chains of copies drift apart."""
    monkeypatch.setattr(minhash_dedup, "BLOCK_SHINGLES", 1_500)
    rng = random.Random(changed)
    texts = []
    for group in range(3):
        words = [f"g{group}w{i}" for i in range(200)]
        for copy in range(60):
            texts.append(list(words))
            at = rng.randrange(200 - changed)
            words[at : at + changed] = [f"new{group}x{copy}x{i}" for i in range(changed)]
    sets = [{tuple(t[i : i + 5]) for i in range(196)} for t in texts]
    least = list(range(len(sets)))
    links = [(a, b) for a in least for b in range(a) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    for _ in least:
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    assert [r.component_id for r in minhash_dedup.near_duplicates(docs).orderBy("doc_id").collect()] == least
