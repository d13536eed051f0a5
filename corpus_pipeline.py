"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage takes all documents that the one before kept. Their result is written to the shared
folder before the next stage starts, so that a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm import bpe_automaton, language_id, minhash_dedup, source_mixing, toxicity
from tripflow.llm.common import shared_path, table


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognizable language; fill in the language where none is given."""
    return language_id.with_language(docs, language_id.learned_languages(docs))


def not_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not."""
    labels = table(spark, sf_dir, "labels", "doc_id", "toxic")
    return toxicity.without_toxic(docs, toxicity.fit_toxicity(toxicity.training_rows(docs, labels)))


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    groups = minhash_dedup.near_duplicates(docs)
    return docs.join(groups.where(~F.col("kept")).select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents so that the sources reach their target weights."""
    return source_mixing.mix_sources(docs).select(*docs.columns)


def tokenized(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document, and the text that they decode to."""
    automaton = bpe_automaton.compile_automaton(bpe_automaton.byte_bpe_file())
    return bpe_automaton.round_trip(docs, automaton)


STAGES = [
    ("language identification", known_language),
    ("toxicity", not_toxic),
    ("near-duplicates", one_of_each),
    ("source mixing", mixed),
    ("tokenization", tokenized),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = shared_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
