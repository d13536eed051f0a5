from __future__ import annotations

import collections
import random
import re

from tripflow.llm import rule_forest

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words, by their definitions."""
    text = text or ""
    words, seen, repeated = WORD.findall(text), set(), 0
    for line in text.split("\n"):
        repeated += bool(WORD.search(line)) and line in seen
        seen.add(line)
    windows = collections.Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    inside = {j for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(inside)


def test_rules_count_as_defined_and_odd_texts_go(spark):
    rng = random.Random(12)
    word = lambda: "".join(rng.choices("aeioustn", k=rng.randrange(2, 9)))
    rows = []
    for i in range(900):
        words = [word() for _ in range(rng.randrange(1, 300))]
        if i % 12 == 0:  # made-up junk: symbols after every word, or capitals only
            words = [w + "&&*" for w in words] if i % 24 else [w.upper() + "!!" for w in words]
        if i % 10 == 1:
            words += words[: rng.randrange(30)]
        rows.append((i, "".join(w + rng.choice([" ", " ", "\t", "\n", "\n\n"]) for w in words), int(i % 12 > 0)))
    odd = [None, "", " \n\n \n", "é" * 100_000, "a b c d e f g h " * 30_000, "Line one\nline one\nLine one\nLine one \n", "x\x1cy\x85z"]
    docs = spark.createDataFrame([(i, t, 0.5) for i, t, _ in rows] + [(1_000 + i, t, 0.5) for i, t in enumerate(odd)], "doc_id long, text string, oddity double")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows] + [(5, None), (7, 1)], "doc_id long, quality int")
    forest = rule_forest.learned_forest(docs, labels)
    found = {r.doc_id: r for r in rule_forest.judge_quality(docs, forest).collect()}
    texts = {i: t for i, t, _ in rows} | {1_000 + i: t for i, t in enumerate(odd)}
    for i, text in texts.items():
        n, *others = plain_counts(text)
        assert tuple(found[i][c] for c in rule_forest.COUNTS) == (n, *others)
        assert found[i].base_failed == (n < 20 or 100 * others[-1] > 30 * n)
    judged = [(found[i].kept, q) for i, _, q in rows if not found[i].base_failed]
    assert sum(kept for kept, q in judged if q) / sum(q for _, q in judged) > 0.98
    assert sum(kept for kept, q in judged if not q) / sum(1 - q for _, q in judged) < 0.15


def test_nothing_to_learn_from_keeps_what_the_rules_pass(spark):
    docs = spark.createDataFrame([(1, " ".join(map(str, range(50)))), (2, "short")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    forest = rule_forest.learned_forest(docs, labels)
    assert {r.doc_id: r.kept for r in rule_forest.judge_quality(docs, forest).collect()} == {1: True, 2: False}
    assert rule_forest.judge_quality(docs.limit(0), forest).count() == 0
