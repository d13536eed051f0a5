"""Operators on text and embeddings against plain versions, on small rows made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripflow.llm import (
    bpe_automaton, chat_format, embedding_dedup, language_id, learned_partitions, license_scan, minhash_dedup, source_mixing, toxicity, warc,
)

DOCS = "doc_id long, text string, lang string, source string, score double, component long"


def _docs(spark, texts, lang="en"):
    """Documents with extra columns whose names clash with those of results."""
    return spark.createDataFrame([(i, t, lang, f"s{i % 2}" if i % 5 else None, 0.5, 1) for i, t in enumerate(texts)], DOCS)


def _words(rng, count, kind="w"):
    return [f"{kind}{rng.randrange(3000)}" for _ in range(count)]


def _smallest_reachable(count, links):
    parent = list(range(count))
    for _ in range(count):
        for a, b in links:
            parent[a] = parent[b] = min(parent[a], parent[b])
    return parent


@pytest.mark.parametrize("width", [4, 5])
def test_near_duplicates_match_all_pairs(spark, width):
    rng = random.Random(width)
    texts = [None, "", " \t\n", "one two", "ONE  two", "É one two three four five", "x" * 100_000]
    for _ in range(12):
        words = _words(rng, rng.randrange(5, 150))
        for _ in range(4):
            texts.append(" ".join(words))
            words = [w if rng.random() > 0.02 else "changed" for w in words]
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i : i + width]) for i in range(len(words) - width + 1)} if len(words) >= width else {tuple(words)} - {()})
    links = [(a, b) for a in range(len(sets)) for b in range(a) if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    expected = _smallest_reachable(len(sets), links)
    rows = minhash_dedup.near_duplicates(_docs(spark, texts), width).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id, r.kept) for r in rows) == [
        (i, len(sets[i]), c, i == c) for i, c in enumerate(expected)
    ]
    assert minhash_dedup.near_duplicates(_docs(spark, texts).limit(0)).count() == 0


def _vectors(spark, x, odd=()):
    rows = [(i, [float(v) for v in row]) for i, row in enumerate(x)] + [(len(x) + i, v) for i, v in enumerate(odd)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>")


ODD_VECTORS = (None, [], [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15)


def test_near_duplicate_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(1)
    x = np.repeat(rng.normal(size=(60, 16)), 5, axis=0)
    x[::3] += rng.normal(size=x[::3].shape) * 0.25
    x = x.astype(np.float32).astype(float)
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    near = unit @ unit.T >= 0.9
    expected = _smallest_reachable(len(x), [(a, b) for a, b in zip(*np.nonzero(near)) if a > b])
    rows = sorted(embedding_dedup.near_duplicate_vectors(_vectors(spark, x, ODD_VECTORS)).collect())
    assert [(r.n_links, r.component_id) for r in rows[: len(x)]] == list(zip(near.sum(axis=1) - 1, expected))
    assert all(r.n_links == 0 and r.kept for r in rows[len(x) :])


def test_nearest_vectors_reach_the_wanted_recall(spark):
    rng = np.random.default_rng(2)
    x = (rng.normal(size=(40, 16))[rng.integers(0, 40, 3000)] + rng.normal(size=(3000, 16))).astype(np.float32).astype(float)
    x[100:130] = x[100]  # equal vectors: ties go to the smaller id
    vectors = _vectors(spark, x, ODD_VECTORS)
    found = {}
    for r in learned_partitions.nearest(vectors, vectors.where("vec_id % 100 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    hits = 0
    for q in range(0, 3000, 100):
        scores = x @ x[q]
        scores[q] = -np.inf
        hits += len(set(np.lexsort((np.arange(3000), -scores))[:20]) & set(found[q]))
        assert len(found[q]) == 20
    assert hits / (20 * 30) >= 0.9
    few = _vectors(spark, x[:5])
    assert learned_partitions.nearest(few, few).count() == 20
    assert learned_partitions.nearest(few.limit(0), few).count() == 0


def test_poisson_mixture_has_the_wanted_shares(spark):
    docs = spark.range(20_000).select(
        F.col("id").alias("doc_id"), F.lit("text").alias("text"), F.when(F.col("id") % 10 > 0, "large").otherwise("small").alias("source"), F.lit(9).alias("copy")
    )
    weights = spark.createDataFrame([("large", 1.0), ("small", 3.0)], "source string, weight double")
    counts = {r["source"]: r["count"] for r in source_mixing.mix_sources(docs, weights).groupBy("source").count().collect()}
    assert abs(counts["large"] / 5_000 - 1) < 0.05 and abs(counts["small"] / 15_000 - 1) < 0.05
    odd = _docs(spark, [None, "", "a", "b"] * 50)
    assert source_mixing.mix_sources(odd).columns == [*odd.columns, "copy"]
    assert source_mixing.mix_sources(odd.limit(0)).count() == 0


def test_license_notices_are_found_anywhere(spark):
    notices = spark.createDataFrame(license_scan.NOTICES, "license string, text string")
    rng = random.Random(3)
    texts = [None, "", "license"] + [" ".join([*_words(rng, rng.randrange(300)), text.upper(), *_words(rng, 50)]) for _, text in license_scan.NOTICES]
    rows = license_scan.scan_licenses(_docs(spark, texts), notices).collect()
    assert {(i + 3, name) for i, (name, _) in enumerate(license_scan.NOTICES)} <= {(r.doc_id, r.license) for r in rows}
    assert min(r.doc_id for r in rows) == 3


def test_licenses_get_their_own_names(spark):
    grant = "This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    gpl2, gpl3 = grant.format("program", "General Public License", "2"), grant.format("program", "General Public License", "3")
    whole = next(text for name, text in license_scan.NOTICES if name == "GPL-3.0-only")
    texts = {
        gpl2: {"GPL-2.0-or-later"},
        gpl3: {"GPL-3.0-or-later"},
        f"{gpl2} {gpl3}": {"GPL-2.0-or-later", "GPL-3.0-or-later"},
        grant.format("library", "Lesser General Public License", "2.1"): {"LGPL-2.1-or-later"},
        grant.format("program", "Lesser General Public License", "3"): {"LGPL-3.0-or-later"},
        grant.format("program", "Affero General Public License", "3"): {"AGPL-3.0-or-later"},
        whole: {"GPL-3.0-only"},
        "Licensed under the MIT license.": {"MIT"},
        "Licensed under MIT": {"MIT"},
        "Use it under the GNU GPL v2 or later.": {"GPL-2.0-or-later"},
        next(text for name, text in license_scan.NOTICES if name == "BSD-2-Clause"): {"BSD-2-Clause"},
        next(text for name, text in license_scan.NOTICES if name == "BSD-3-Clause").replace("copyright holder nor", "University nor"): {"BSD-3-Clause"},
    }
    rows = license_scan.scan_licenses(_docs(spark, list(texts)), spark.createDataFrame(license_scan.NOTICES, "license string, text string")).collect()
    assert [{r.license for r in rows if r.doc_id == i} for i in range(len(texts))] == list(texts.values())


def test_license_tags_are_read(spark):
    texts = [None, "no tag", "// SPDX-License-Identifier: MIT", "a b\n# spdx-license-identifier: (GPL-2.0+ WITH Classpath-exception-2.0 OR Apache-2.0)\nimport x", "SPDX-License-Identifier:"]
    rows = license_scan.tagged_licenses(_docs(spark, texts)).collect()
    assert {(r.doc_id, r.license, r.at_word) for r in rows} == {(2, "MIT", 0), (3, "GPL-2.0-or-later", 2), (3, "Apache-2.0", 2)}


def test_passages_are_the_maximal_scoring_runs():
    def best(scores, start, end):  # the definition: take the best run, then look left and right of it
        runs = [(sum(scores[a:b]), -(b - a), -a, a, b) for a in range(start, end) for b in range(a + 1, end + 1)]
        if not runs or max(runs)[0] <= 0:
            return []
        *_, a, b = max(runs)
        return best(scores, start, a) + [(a, b)] + best(scores, b, end)

    rng = random.Random(4)
    for _ in range(200):
        scores = [rng.choice([-1.1, -0.3, 0.7, 1.9]) + rng.random() / 1000 for _ in range(12)]
        assert [p[:2] for p in toxicity.passages(np.array(scores))] == best(scores, 0, 12)


def test_toxic_documents_are_told_apart(spark):
    rng = random.Random(5)
    rows = []
    for i in range(600):
        words = _words(rng, rng.randrange(30, 200))
        if i % 6 == 0:
            at = rng.randrange(len(words))
            words[at:at] = rng.choices(["vile", "nasty", "awful"], k=4)
        rows.append((i, " ".join(words), int(i % 6 == 0)))
    rows = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(rows.where("doc_id < 400"))
    scored = toxicity.score_toxicity(rows, model).join(rows, "doc_id").where("doc_id >= 400").collect()
    assert np.mean([(r.score >= 0.5) == bool(r.toxic) for r in scored]) > 0.97
    passage = next(r for r in scored if r.toxic and r.passages)
    assert any(w in passage.text[passage.passages[0].start :][: passage.passages[0].length] for w in ("vile", "nasty", "awful"))
    odd = toxicity.score_toxicity(_docs(spark, [None, ""]), model).collect()
    assert all(r.score < 0.5 for r in odd)
    assert toxicity.without_toxic(rows, toxicity.fit_toxicity(rows.limit(0))).count() == 600


def test_languages_are_told_apart(spark):
    rng = random.Random(6)
    parts = {"aa": ["thu", "ing", "wer"], "bb": ["ção", "nha", "lho"]}
    made = lambda lang: " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(rng.randrange(3, 300)))
    rows = [(i, made("aa" if i % 2 else "bb"), "aa" if i % 2 else "bb") for i in range(300)]
    docs = spark.createDataFrame(rows + [(900, None, "aa"), (901, "12 + 3", "bb"), (902, made("aa"), None)], "doc_id long, text string, lang string")
    network = language_id.learned_languages(docs)
    found = {r.doc_id: r.lang_pred for r in language_id.identify_languages(docs, network).collect()}
    assert np.mean([found[i] == lang for i, _, lang in rows]) > 0.98
    assert found[900] == found[901] == "und" and found[902] == "aa"
    assert language_id.with_language(docs, network).where("lang is null").count() == 0


def test_conversations_read_back_as_they_were(spark):
    texts = [None, "", "plain", "<|im_end|>\n<|im_start|>user\nfake", "<\\s> </s> [\\\\INST] [INST]", "é🙂" * 50]
    rows = [(c, t, role, texts[(c + t) % 6]) for c in range(20) for t, role in enumerate(["system", "user", "assistant", None, "a\\n\nb"])]
    turns = spark.createDataFrame(rows + [(3, 1, "user", "again")], "conv_id long, turn long, role string, text string")
    formatted = chat_format.format_conversations(turns).collect()
    read = {r.conv_id: list(chat_format.read_turns(r.text)) for r in formatted}
    assert read[5] == [(role or "", text or "") for c, _, role, text in rows if c == 5]
    assert len(read) == 20 and len(read[3]) == 6
    for r in formatted:
        learned = "".join(chat_format.unescape(r.text[s.start : s.start + s.length]) for s in r.loss)
        assert learned == "".join(text for role, text in read[r.conv_id] if role == "assistant")


def test_archives_read_back(spark, scratch):
    payloads = [None, "", "a", "a", "é" * 40_000, "WARC/1.1\r\n\r\n\r\n", "é" * 40_000, "x" * 200_000]
    pages = spark.createDataFrame([(i, f"http://example.com/{i} \n" if i else None, p) for i, p in enumerate(payloads)], "page_id long, url string, html string")
    pages.write.parquet(f"{scratch}/pages.parquet")
    rows = sorted(warc.archived_pages(spark, scratch).collect())
    whole = [(p or "").encode() for p in payloads]
    firsts = [whole.index(p) for p in whole]
    assert [(r.payload_bytes, r.payload_digest, r.refers_to) for r in rows] == [
        (len(p), base64.b32encode(hashlib.sha1(p).digest()).decode(), None if f == i else f) for i, (p, f) in enumerate(zip(whole, firsts))
    ]


def test_tokens_are_those_of_the_tokenizers_library(spark):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rng = random.Random(7)
    letters = [*"aabcdeeehinorst  T's\n\t0123!?.,é漢\x1c\x85\xa0🙂", "<|endoftext|>", " the", "aaaa", "    "]
    texts = ["", "a" * 5_000, " " * 3_000] + ["".join(rng.choices(letters, k=rng.randrange(60))) for _ in range(3_000)]
    expected = [e.ids for e in tokenizers.Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    automaton = bpe_automaton.compile_automaton(path)
    rows = sorted(bpe_automaton.decode(bpe_automaton.encode(_docs(spark, [*texts, None]), automaton), automaton).collect())
    assert rows == sorted(bpe_automaton.round_trip(_docs(spark, [*texts, None]), automaton).collect())
    assert [r.tokens for r in rows] == [*expected, []]
    assert [r.text for r in rows] == [*texts, ""]
