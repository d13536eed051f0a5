"""Odd documents by an isolation forest over the statistics of quality rules.

Rules measure each text: its words, symbols, capitals and punctuation, repeated lines and passages. Trees of random splits part a sample of these rows; a text that few splits set apart from
all others is odd. Labelled rows tell how odd a document may be before it is dropped.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.common import labelled_sample, table
from tripflow.llm.shingles import AS_WRITTEN, SPACE, joined, mix, slices, text_bytes, word_hashes

LABELLED = 50_000  # labelled documents, at most some more, that the forest is fitted on
TREES = 200
LEAVES = 256  # rows that a tree sets apart
USUAL = 100  # words of usual text that are added to each text, so that short ones are not odd by chance
WINDOW = 8  # words of a passage that counts as repeated
LOSS = 50  # how much worse it is to drop a share of the good documents than to keep that share of the others
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_BYTES = np.arange(256)
_FIRST = (_BYTES & 0xC0) != 0x80  # the first byte of a character
_CAPITAL = (_BYTES >= 65) & (_BYTES <= 90)
_LETTER = _CAPITAL | ((_BYTES >= 97) & (_BYTES <= 122)) | (_FIRST & (_BYTES >= 128))
_KINDS = {
    "word_chars": _FIRST & ~SPACE,
    "n_symbols": np.isin(_BYTES, list(b"#*$%&|<>")),
    "capitals": _CAPITAL,
    "letters": _LETTER,
    "lines": _BYTES == 10,
}


def rule_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """What the rules count in each text, null ones being empty.

    n_words; word_chars, the characters in words; n_symbols, those of ``#*$%&|<>``; capitals, letters
    and lines; n_dup_lines, lines with a word that repeat an earlier line; n_repeat_words, words in
    passages of WINDOW words that the text holds more than once; doubled, words that repeat the last.
    """
    data, bounds = text_bytes(texts)
    found = {name: _per_row(kind[data], bounds) for name, kind in _KINDS.items()}
    words, _, _, offsets = word_hashes(data, bounds, value=AS_WRITTEN)
    found["n_words"] = np.diff(offsets)
    row = np.repeat(np.arange(len(texts)), np.diff(offsets))
    doubled = row[1:] == row[:-1]
    found["doubled"] = _per_row(np.concatenate([[False], doubled & (words[1:] == words[:-1])])[: len(words)], offsets)

    # A passage is named by its row and its words, so that one sort finds the repeats of all rows.
    runs = joined(words, WINDOW)
    starts = np.flatnonzero(row[: len(runs)] == row[WINDOW - 1 :]) if len(runs) else np.empty(0, np.int64)
    names = mix(runs[starts] + mix(row[starts].astype(np.uint64)))
    order = np.argsort(names, kind="stable")
    same = names[order][1:] == names[order][:-1]
    opened = np.zeros(len(words) + WINDOW, np.int64)
    opened[starts[order[1:][same]] + WINDOW] = 1
    opened[starts[order[:-1][same]] + WINDOW] = 1
    opened = np.cumsum(opened)
    found["n_repeat_words"] = _per_row(opened[WINDOW:] > opened[:-WINDOW], offsets)

    found["n_dup_lines"] = np.zeros(len(texts), np.int64)
    whole = data.tobytes()
    for i in np.flatnonzero(found["lines"]).tolist():
        lines = [line for line in whole[bounds[i] : bounds[i + 1]].split(b"\n") if line.strip()]
        found["n_dup_lines"][i] = len(lines) - len(set(lines))
    return found


def _per_row(marks: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(marks)])
    return total[bounds[1:]] - total[bounds[:-1]]


def features(found: dict[str, np.ndarray]) -> np.ndarray:
    """Rows of word length and of the shares of symbols, capitals, other signs and doubled words."""
    words, letters, chars = found["n_words"] + USUAL, found["letters"] + 5 * USUAL, found["word_chars"] + 5 * USUAL
    return np.stack([
        chars / words, found["n_symbols"] / words, found["capitals"] / letters,
        (found["word_chars"] - found["letters"]) / chars, found["doubled"] / words,
    ], axis=1)


def base_failed(found: dict[str, np.ndarray]) -> np.ndarray:
    """Texts that no forest need judge: under 20 words, or over 30 percent of them in repeated passages."""
    return (found["n_words"] < 20) | (100 * found["n_repeat_words"] > 30 * found["n_words"])


def _path(rows: np.ndarray) -> np.ndarray:
    """The mean path length that sets one of ``rows`` rows apart."""
    rows = np.maximum(rows, 1).astype(float)
    harmonic = np.log(np.maximum(rows - 1, 1)) + np.euler_gamma
    return np.where(rows > 2, 2 * harmonic - 2 * (rows - 1) / rows, rows - 1)


@dataclass
class Forest:
    """Trees as rows of nodes, the children of node i at 2i + 1 and 2i + 2; ``most`` is the greatest oddity that is kept."""

    column: np.ndarray
    split: np.ndarray
    length: np.ndarray  # of the path that ends in a node
    typical: float
    most: float = 1.0

    def oddity(self, x: np.ndarray) -> np.ndarray:
        """From 0 to 1: the shorter the paths that set a row apart, the higher."""
        trees = np.arange(len(self.column))
        node = np.zeros((len(x), len(trees)), np.int64)
        for _ in range(int(np.log2(self.column.shape[1] + 1)) - 1):
            column = self.column[trees, node]
            right = np.take_along_axis(x, np.maximum(column, 0), axis=1) >= self.split[trees, node]
            node = np.where(column < 0, node, 2 * node + 1 + right)
        return 2 ** (-self.length[trees, node].mean(axis=1) / self.typical)


def fit_forest(x: np.ndarray, trees: int = TREES, leaves: int = LEAVES, seed: int = 3) -> Forest:
    """Trees of random splits, each over ``leaves`` random rows of ``x``."""
    rng = np.random.default_rng(seed)
    leaves = min(leaves, len(x))
    depth = max(1, int(np.ceil(np.log2(max(leaves, 2)))))
    shape = (trees, (1 << (depth + 1)) - 1)
    forest = Forest(np.full(shape, -1), np.zeros(shape), np.zeros(shape), max(float(_path(np.array(leaves))), 1.0))
    for t in range(trees):
        parts = {0: x[rng.choice(len(x), leaves, replace=False)]}
        while parts:
            node, rows = parts.popitem()
            level = (node + 1).bit_length() - 1
            low, high = rows.min(axis=0), rows.max(axis=0)
            wide = np.flatnonzero(high > low)
            if level == depth or not len(wide):
                forest.length[t, node] = level + _path(np.array(len(rows)))
                continue
            column = rng.choice(wide)
            split = low[column] + (high[column] - low[column]) * (1 - rng.random())  # above the lowest, so that both sides have rows
            right = rows[:, column] >= split
            forest.column[t, node], forest.split[t, node] = column, split
            parts[2 * node + 1], parts[2 * node + 2] = rows[~right], rows[right]
    return forest


def threshold(oddity: np.ndarray, good: np.ndarray) -> float:
    """The greatest oddity to keep: the one that weighs good rows lost against others kept best."""
    if not len(oddity):
        return 1.0
    levels = np.unique(oddity)
    shares = [np.searchsorted(np.sort(oddity[rows]), levels, "right") / max(rows.sum(), 1) for rows in (good, ~good)]
    cost = LOSS * (1 - shares[0]) + shares[1] if good.any() else -levels
    return float(levels[len(levels) - 1 - np.argmin(cost[::-1])])


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        found = rule_statistics(batch.column("text"))
        x = features(found)
        yield pa.RecordBatch.from_arrays(
            [batch.column("quality"), pa.array(base_failed(found)), pa.FixedSizeListArray.from_arrays(x.ravel(), x.shape[1]).cast(pa.list_(pa.float64()))],
            ["quality", "failed", "features"],
        )


def learned_forest(docs: DataFrame, labels: DataFrame) -> Forest | None:
    """A forest fitted on a sample of ``docs`` (doc_id, text) that ``labels`` (doc_id, quality: 0 or 1) names.

    Nothing is learned from held-out rows. None without any row to learn from.
    """
    texts = docs.select("doc_id", "text").join(labelled_sample(labels, "quality", LABELLED), "doc_id")
    rows = texts.select("text", "quality").mapInArrow(_measured, "quality int, failed boolean, features array<double>").where("not failed").toArrow()
    if not len(rows):
        return None
    x = np.array(rows["features"].to_pylist())
    order = np.lexsort(x.T)  # so that the forest does not depend on how the rows were dealt
    x, good = x[order], rows["quality"].to_numpy()[order] == 1
    forest = fit_forest(x)
    forest.most = threshold(forest.oddity(x), good)
    return forest


def _judged(forest: Forest | None):
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = rule_statistics(batch.column("text"))
            failed = base_failed(found)
            oddity = forest.oddity(features(found)) if forest else np.zeros(len(batch))
            kept = ~failed & (oddity <= (forest.most if forest else 1.0))
            columns = [batch.column("doc_id"), *[pa.array(found[c], pa.int64()) for c in COUNTS], pa.array(failed), pa.array(oddity), pa.array(kept)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", *COUNTS, "base_failed", "oddity", "kept"])

    return judge


def judge_quality(docs: DataFrame, forest: Forest | None) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, the counts of the rules, base_failed, oddity and kept.

    A word is a run of characters other than ASCII white space. ``base_failed`` marks texts of under
    20 words, null and empty ones included, or mostly of repeated passages. ``kept`` is true for the
    others unless their oddity is beyond the forest's threshold; without a forest it is true for all
    of them. Repeated rows are judged one by one and other columns are ignored.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    counts = ", ".join(f"{c} long" for c in COUNTS)
    return docs.select("doc_id", "text").mapInArrow(_judged(forest), f"doc_id {kind}, {counts}, base_failed boolean, oddity double, kept boolean")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The rule statistics of all documents and which of them to keep, learned from their quality labels."""
    docs = table(spark, folder, "documents", "doc_id", "text")
    return judge_quality(docs, learned_forest(docs, table(spark, folder, "labels", "doc_id", "quality")))
