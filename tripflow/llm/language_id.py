"""Language identification by a convolutional network over bytes.

Texts are cut into windows of fixed length. Filters that span two to four bytes run over a window,
each keeps its strongest response, and a softmax turns these into languages. A text gets the mean
over all its windows, weighted by their bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.common import held_out, table
from tripflow.llm.shingles import slices, text_bytes

WINDOW = 512  # bytes
WIDTHS = (2, 3, 4)  # bytes that a filter spans
FILTERS = 16  # of each width
EMBEDDED = 8  # numbers that stand for a byte
SAMPLE = 4_000  # windows that the network learns from, about as many of each language
EACH = 100  # windows of each language, where SAMPLE holds fewer and the language has them
LANGUAGES = 10_000  # at most, the most frequent; about 8,000 languages have a code of their own
UNDETERMINED = "und"
SURE = 0.9  # share from which a predicted language overrules the given one

_MASK = np.repeat(np.arange(max(WIDTHS))[:, None] < np.repeat(WIDTHS, FILTERS), EMBEDDED, axis=0).astype(np.float32)


@dataclass
class ByteNetwork:
    languages: list[str]
    embedding: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def responses(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What the filters see at each place, and what they answer there."""
        seen = self.embedding[windows]
        places = windows.shape[1] - max(WIDTHS) + 1
        seen = np.concatenate([seen[:, k : k + places] for k in range(max(WIDTHS))], axis=2)
        return seen, seen @ self.filters

    def probabilities(self, strongest: np.ndarray) -> np.ndarray:
        z = np.maximum(strongest + self.bias, 0) @ self.weights + self.offsets
        e = np.exp(z - z.max(axis=1, keepdims=True))
        return e / e.sum(axis=1, keepdims=True)

    def predict(self, windows: np.ndarray) -> np.ndarray:
        """The probability of each language for each row of bytes."""
        parts = [self.probabilities(self.responses(windows[at : at + 64])[1].max(axis=1)) for at in range(0, len(windows), 64)]
        return np.concatenate(parts) if parts else np.empty((0, len(self.languages)))

    def identify(self, texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        """The language of each text and its share, over all windows of the text."""
        data, bounds = text_bytes(texts)
        total = np.zeros((len(texts), len(self.languages)))
        windows, row, size = cut(data, bounds)
        np.add.at(total, row, self.predict(windows) * size[:, None])
        shares = total / np.maximum(np.diff(bounds), 1)[:, None]
        return pa.array([self.languages[i] for i in shares.argmax(axis=1)], pa.string()), pa.array(shares.max(axis=1))


def cut(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All windows of the texts, padded with zeros, the row each belongs to and its bytes."""
    count = -(-np.diff(bounds) // WINDOW)
    row = np.repeat(np.arange(len(count)), count)
    start = bounds[row] + WINDOW * (np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count))
    size = np.minimum(WINDOW, bounds[row + 1] - start)
    at = start[:, None] + np.arange(WINDOW)
    inside = np.arange(WINDOW) < size[:, None]
    return np.where(inside, data[np.minimum(at, len(data) - 1)], 0).astype(np.uint8), row, size


def fit_languages(texts: list[str], languages: list[str], seed: int = 5, passes: int = 12) -> ByteNetwork:
    """Train the network on texts, of which it sees the first WINDOW bytes, and their languages."""
    rng = np.random.default_rng(seed)
    names = sorted(set(languages))
    right = np.searchsorted(names, languages)
    windows = np.zeros((len(texts), WINDOW), np.uint8)
    for i, text in enumerate(texts):
        start = text.encode()[:WINDOW]
        windows[i, : len(start)] = np.frombuffer(start, np.uint8)
    total = FILTERS * len(WIDTHS)
    network = ByteNetwork(
        names, rng.normal(0, 0.5, (256, EMBEDDED)).astype(np.float32), (rng.normal(0, 0.2, _MASK.shape) * _MASK).astype(np.float32),
        np.zeros(total, np.float32), rng.normal(0, 0.1, (total, len(names))).astype(np.float32), np.zeros(len(names), np.float32),
    )
    learned = [network.embedding, network.filters, network.bias, network.weights, network.offsets]
    first, second = [np.zeros_like(p) for p in learned], [np.zeros_like(p) for p in learned]
    step, steps = 0, max(300, passes * len(texts) // 64)
    while step < steps:
        pick = rng.integers(0, len(texts), 64)
        batch = windows[pick]
        seen, answers = network.responses(batch)
        place = answers.argmax(axis=1)
        strongest = np.take_along_axis(answers, place[:, None], axis=1)[:, 0]
        hidden = np.maximum(strongest + network.bias, 0)
        d = network.probabilities(strongest)
        d[np.arange(len(pick)), right[pick]] -= 1
        d /= len(pick)
        back = (d @ network.weights.T) * (hidden > 0)
        at = seen[np.arange(len(pick))[:, None], place]  # rows, filters, what each saw where it answered most
        saw = np.einsum("nf,nfk->kf", back, at) * _MASK
        to_bytes = (back[:, :, None] * network.filters.T).reshape(-1, EMBEDDED)
        bytes_there = batch[np.arange(len(pick))[:, None, None], place[:, :, None] + np.arange(max(WIDTHS))].ravel()
        embedded = np.zeros_like(network.embedding)
        np.add.at(embedded, bytes_there, to_bytes)
        step += 1
        for i, g in enumerate((embedded, saw, back.sum(axis=0), hidden.T @ d, d.sum(axis=0))):
            first[i] += 0.1 * (g - first[i])
            second[i] += 0.001 * (g * g - second[i])
            learned[i] -= 0.01 * (1 - step / steps) * first[i] / (1 - 0.9**step) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
    return network


def training_windows(docs: DataFrame) -> tuple[list[str], list[str]]:
    """A sample of ``docs`` (doc_id, text, lang): one stretch from anywhere in each text, and its language.

    Every language that occurs is in it. Its size follows the number of languages, not of documents,
    and each task sends only its share.
    """
    docs = docs.where("text rlike '\\\\p{L}' and lang is not null").select("doc_id", "text", "lang")
    counts = docs.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(LANGUAGES).collect()
    if not counts:
        return [], []
    sizes, wanted = np.array([r["count"] for r in counts]), max(SAMPLE, EACH * len(counts))
    low, high = 0.0, float(sizes.max())
    for _ in range(60):  # the number of windows of each language that gives as many as wanted
        each = (low + high) / 2
        low, high = (each, high) if np.minimum(sizes, each).sum() < wanted else (low, each)
    counts = docs.sparkSession.createDataFrame(counts, "lang string, count long")
    chance = lambda seed: F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 30)) / (1 << 30)
    start = 1 + F.floor(chance(1) * F.greatest(F.length("text") - WINDOW, F.lit(0)))
    rows = docs.join(F.broadcast(counts), "lang").withColumn("place", chance(2) * F.col("count")).where(F.col("place") < high)
    rows = rows.select("place", "lang", F.substring("text", start.cast("int"), F.lit(WINDOW)).alias("text")).toArrow().sort_by([("place", "ascending"), ("text", "ascending")])
    return rows["text"].to_pylist(), rows["lang"].to_pylist()


def _predicted(network: ByteNetwork):
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = network.identify(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("known"), *found], ["doc_id", "known", "lang_pred", "score"])

    return predict


def identify_languages(docs: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, lang_pred and score.

    ``score`` is the share of the predicted language, 0 to 1. Texts that are null or have no letter
    are ``und`` with score 0, and so is every text if there was nothing to learn from.
    """
    unknown = docs.select("doc_id", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    if network is None:
        return unknown
    kind = docs.schema["doc_id"].dataType.simpleString()
    found = docs.select("doc_id", "text", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("known"))
    found = found.mapInArrow(_predicted(network), f"doc_id {kind}, known boolean, lang_pred string, score double")
    return found.select(
        "doc_id", F.when(F.col("known"), F.col("lang_pred")).otherwise(UNDETERMINED).alias("lang_pred"), F.when(F.col("known"), F.col("score")).otherwise(0.0).alias("score")
    )


def with_language(docs: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """The rows of ``docs`` (text, lang and any others) with a letter, and their language.

    The predicted language replaces a null lang, and a wrong one where the network is sure. A lang
    that the network has not learned stays.
    """
    docs = docs.where(F.col("text").rlike(r"\p{L}"))
    if network is None:
        return docs

    @F.arrow_udf("struct<name: string, share: double>")
    def identify(texts: pa.Array) -> pa.Array:
        parts = [network.identify(batch.column("text")) for batch in slices(iter([pa.RecordBatch.from_arrays([texts], ["text"])]))]
        names, shares = (pa.concat_arrays(p) for p in zip(*parts)) if parts else (pa.array([], pa.string()), pa.array([], pa.float64()))
        return pa.StructArray.from_arrays([names, shares], ["name", "share"])

    other = [c for c in docs.columns if c != "lang"]
    found = docs.select(F.struct(*other).alias("doc"), "lang", identify.asNondeterministic()("text").alias("found"))  # asked once a row
    sure = (F.col("found.share") >= SURE) & F.col("lang").isin(network.languages)
    lang = F.when(F.col("lang").isNull() | sure, F.col("found.name")).otherwise(F.col("lang")).alias("lang")
    return found.select(*[lang if c == "lang" else F.col("doc").getField(c).alias(c) for c in docs.columns])


def learned_languages(docs: DataFrame) -> ByteNetwork | None:
    """A network trained on the documents (doc_id, text, lang) that are not held out."""
    texts, languages = training_windows(docs.where(~held_out(F.col("doc_id"))))
    return fit_languages(texts, languages) if texts else None


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of all documents, learned from those that are not held out."""
    docs = table(spark, folder, "documents", "doc_id", "text", "lang")
    return identify_languages(docs, learned_languages(docs)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score"
    )
