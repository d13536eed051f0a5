"""Toxic documents by their maximum-scoring passages.

Each word scores the log-odds of toxic against other documents, under a Dirichlet prior that
follows the whole corpus. A linear-time scan finds every passage whose score no extension
improves. Extreme-value statistics tell how surprising such a score is in clean text of that
length, and what goes beyond chance adds up to the document's probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.common import held_out, labelled_sample, saved, table
from tripflow.llm.shingles import NO_LETTER, slices, text_bytes, word_hashes

BUCKETS = 1 << 18  # words are counted by hash, so that the model's size does not follow the vocabulary
PRIOR = 0.01  # weight of the prior, as a share of all counted words
GAP = 0.25  # what a neutral word costs a passage
MISSING = 20.0  # nats below chance of a document without any passage
LABELLED = 200_000  # labelled documents, at most some more, whose words are counted
SAMPLE = 20_000  # of these, as many calibrate the scores


@dataclass
class Toxicity:
    """Word scores by bucket; ``rate`` and ``scale`` of chance passages; ``slope`` and ``offset`` of the probability."""

    words: np.ndarray
    rate: float = 1.0
    scale: float = 1.0
    slope: float = 1.0
    offset: float = 0.0

    def excess(self, scores: np.ndarray, length: float) -> np.ndarray:
        """By how much passages of a document of ``length`` words beat chance, in nats."""
        return self.rate * scores - np.log(self.scale * max(length, 1.0))

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(np.clip(-self.slope * evidence - self.offset, -700, 700)))


def evidence(excess: np.ndarray) -> float:
    """What the passages of a document say together: all those beyond chance, else the best one."""
    beyond = excess[excess > 0].sum()
    return float(np.log1p(beyond) if beyond else -np.log1p(-excess.max(initial=-MISSING)))


def passages(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """Every maximal scoring run (start, end, score) of ``scores``, in linear time.

    No part of such a run that starts or ends elsewhere scores as much, and none can be extended
    for more. Words that don't score are only summed; the scan goes over the runs that do.
    """
    total = np.concatenate([[0.0], np.cumsum(scores)])
    gain = np.concatenate([[False], scores > 0, [False]])
    starts, ends = np.flatnonzero(~gain[:-1] & gain[1:]), np.flatnonzero(gain[:-1] & ~gain[1:])
    found: list[tuple[int, int, float, float, int]] = []  # start, end, sum before, sum after, previous with a lower sum before
    for start, end in zip(starts.tolist(), ends.tolist()):
        low, high = total[start], total[end]
        while True:
            at = len(found) - 1
            while at >= 0 and found[at][2] >= low:
                at = found[at][4]
            if at < 0 or found[at][3] >= high:
                found.append((start, end, low, high, at))
                break
            start, low = found[at][0], found[at][2]
            del found[at:]
    return [(start, end, high - low) for start, end, low, high, _ in found]


def word_scores(toxic: np.ndarray, clean: np.ndarray) -> np.ndarray:
    """Log-odds of each word's counts, drawn towards nothing by two standard errors, less GAP."""
    prior = PRIOR * (toxic + clean + 0.01)
    one, two = toxic + prior, clean + prior
    odds = np.log(one / (one.sum() - one)) - np.log(two / (two.sum() - two))
    return np.sign(odds) * np.maximum(0, np.abs(odds) - 2 * np.sqrt(1 / one + 1 / two)) - GAP


def _buckets(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    data, bounds = text_bytes(batch.column("text"))
    words, starts, ends, offsets = word_hashes(data, bounds, NO_LETTER)
    return (words >> np.uint64(46)).astype(np.int64), offsets, data, bounds, starts, ends


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and other documents of the partition each word occurs."""
    count = np.zeros((2, BUCKETS), np.int64)
    for batch in slices(batches):
        words, offsets, *_ = _buckets(batch)
        toxic = batch.column("toxic").to_numpy(zero_copy_only=False)
        for i, (a, b) in enumerate(zip(offsets[:-1], offsets[1:])):
            count[int(toxic[i]), np.unique(words[a:b])] += 1
    seen = np.flatnonzero(count.any(axis=0))
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(count[1, seen]), pa.array(count[0, seen])], ["word", "toxic", "clean"])


def _measured(model: Toxicity):
    """Length, best passage and evidence of labelled documents, as they are scored later."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, offsets, *_ = _buckets(batch)
            scores = model.words[words]
            found = [np.array([p[2] for p in passages(scores[a:b])]) for a, b in zip(offsets[:-1], offsets[1:])]
            best = [float(f.max(initial=0.0)) for f in found]
            sums = [evidence(model.excess(f, n)) for f, n in zip(found, np.diff(offsets))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("toxic"), pa.array(np.diff(offsets)), pa.array(best, pa.float64()), pa.array(sums, pa.float64())], ["toxic", "length", "best", "evidence"]
            )

    return measure


def fit_toxicity(labelled: DataFrame) -> Toxicity:
    """Learn from ``labelled`` (doc_id, text, toxic: 0 or 1). Words are counted over all its rows.

    The texts that calibrate the scores are kept in the shared folder, as they are read twice. Rows whose text or label is null are left out. Without toxic or without other documents, the
    model finds nothing toxic.
    """
    labelled = labelled.select("doc_id", "text", "toxic").where("text is not null and toxic in (0, 1)")
    counts = labelled.mapInArrow(_counted, "word long, toxic long, clean long").groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"), F.count("*")
    ).toArrow()
    toxic, clean = np.zeros(BUCKETS), np.zeros(BUCKETS)
    toxic[counts["word"].to_numpy()], clean[counts["word"].to_numpy()] = counts["toxic"].to_numpy(), counts["clean"].to_numpy()
    if not toxic.any() or not clean.any():
        return Toxicity(np.full(BUCKETS, -GAP), slope=0.0, offset=-10.0)
    model = Toxicity(word_scores(toxic, clean))

    # The growth rate of chance scores: the one at which a clean word's expected factor is 1.
    low, high = 0.0, 1.0
    factor = lambda rate: float(clean @ np.exp(np.minimum(rate * model.words, 700))) / clean.sum()
    while factor(high) < 1 and high < 64:
        high *= 2
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if factor(middle) < 1 else (low, middle)
    model.rate = high

    share = min(1.0, SAMPLE / max(labelled.select("doc_id").count(), 1))
    rows = saved(labelled.where(F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(1_000_000)) < share * 1_000_000))
    measured = lambda: rows.mapInArrow(_measured(model), "toxic int, length long, best double, evidence double")
    most = np.array([(r["length"], r["best"]) for r in measured().where("toxic = 0").select("length", "best").toArrow().to_pylist()]).reshape(-1, 2)
    if len(most):
        model.scale = len(most) / max(float((most[:, 0] * np.exp(-model.rate * most[:, 1])).sum()), 1e-9)
    found = measured().select("evidence", "toxic").toArrow()  # again, as evidence depends on the scale
    model.slope, model.offset = _logistic(found["evidence"].to_numpy(), found["toxic"].to_numpy().astype(float))
    return model


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the probability of ``y`` by ``x``, lightly held towards 0."""
    a = np.stack([x, np.ones(len(x))], axis=1)
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a @ w, -30, 30)))
        w += np.linalg.solve((a * (p * (1 - p))[:, None]).T @ a + 0.1 * np.eye(2), a.T @ (y - p) - 0.1 * w)
    return float(max(w[0], 0.0)), float(w[1])


def _scored(model: Toxicity):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, offsets, data, bounds, starts, ends = _buckets(batch)
            scores = model.words[words]
            sums, found = [], []
            for row, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
                runs = passages(scores[a:b])
                excess = model.excess(np.array([r[2] for r in runs]), b - a)
                sums.append(evidence(excess))
                characters = lambda x, y: int(((data[x:y] & 0xC0) != 0x80).sum())
                found.append([
                    {"start": characters(bounds[row], starts[a + r[0]]), "length": characters(starts[a + r[0]], ends[a + r[1] - 1]), "excess": float(e)}
                    for r, e in zip(runs, excess) if e > 0
                ])
            kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("excess", pa.float64())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(model.probability(np.array(sums)), pa.float64()), pa.array(found, kind)], ["doc_id", "score", "passages"]
            )

    return score


def score_toxicity(docs: DataFrame, model: Toxicity) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, score and passages.

    ``score`` is the probability that the document is toxic; null and empty texts get that of a
    document without toxic passages. ``passages`` are those beyond chance, in order: start
    (characters before it), length and excess, the nats by which it beats chance.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        _scored(model), f"doc_id {kind}, score double, passages array<struct<start: long, length: long, excess: double>>"
    )


def without_toxic(docs: DataFrame, model: Toxicity, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` (text and any other columns) whose score is below ``least``.

    Null and empty texts hold no toxic passage and stay.
    """

    @F.arrow_udf("double")
    def toxic(texts: pa.Array) -> pa.Array:
        found = []
        for batch in slices(iter([pa.RecordBatch.from_arrays([texts], ["text"])])):
            words, offsets, *_ = _buckets(batch)
            scores = model.words[words]
            found += [evidence(model.excess(np.array([p[2] for p in passages(scores[a:b])]), b - a)) for a, b in zip(offsets[:-1], offsets[1:])]
        return pa.array(model.probability(np.array(found, float)), pa.float64())

    return docs.where(toxic("text") < least)


def training_rows(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts that a model may learn from, with their labels: about LABELLED of them, or all if there are fewer."""
    return docs.select("doc_id", "text").join(labelled_sample(labels, "toxic", LABELLED), "doc_id")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents, learned from the labels of those that are not held out."""
    docs = table(spark, folder, "documents", "doc_id", "text")
    model = fit_toxicity(training_rows(docs, table(spark, folder, "labels", "doc_id", "toxic")))
    return score_toxicity(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
