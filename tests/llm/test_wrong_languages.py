from __future__ import annotations

import random

from tripflow.llm import language_id


def test_wrong_languages_are_corrected(spark):
    rng = random.Random(7)
    parts = {"aa": ["thu", "ing", "wer"], "bb": ["ção", "nha", "lho"]}
    made = lambda lang: " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(100))
    right = [(i, made(lang), lang) for i, lang in enumerate(["aa", "bb"] * 150)]
    schema = "doc_id long, text string, lang string"
    network = language_id.learned_languages(spark.createDataFrame(right, schema))
    # Texts with a deliberately wrong language, and one that is not learned.
    docs = spark.createDataFrame([(0, made("aa"), "bb"), (1, made("bb"), "aa"), (2, made("aa"), "aa"), (3, made("aa"), "cc"), (4, "12 + 3", "aa")], schema)
    assert {r.doc_id: r.lang for r in language_id.with_language(docs, network).collect()} == {0: "aa", 1: "bb", 2: "aa", 3: "cc"}
