from __future__ import annotations

from tripflow.llm import language_id


def test_every_language_is_learned(spark):
    rows = [(i, f"text {i}", f"l{i % 250}") for i in range(1_000)]
    _, languages = language_id.training_windows(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert len(set(languages)) == 250
