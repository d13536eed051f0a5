"""Byte-pair encoding and decoding by a tokenization automaton.

The automaton reads tokens: a path spells a text with exactly the tokens that merging would give.
It starts as one state that takes any byte, and each merge (a, b) changes it by one gadget: after
a now stands a copy of the state that stood there, without its arc for b, and wherever a and b could
follow each other there is an arc for their union. Only the removed arcs are kept, so the automaton
is as large as the list of merges.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.common import table
from tripflow.llm.shingles import slices

# How byte-level vocabularies split a text into words.
WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
REMEMBERED = 150_000  # recent words whose tokens a worker keeps, and as many older ones


@dataclass
class Known:
    """What a worker has encoded: the tokens of recent and older words, and the transitions taken."""

    words: dict[str, bytes] = field(default_factory=dict)
    older: dict[str, bytes] = field(default_factory=dict)
    arcs: dict[int, int] = field(default_factory=dict)

    def remember(self, word: str, ids: bytes) -> bytes:
        if len(self.words) >= REMEMBERED:
            self.words, self.older = {}, self.words
        if len(self.arcs) >= 2 * REMEMBERED:
            self.arcs.clear()
        if len(word) <= 64:
            self.words[word] = ids
        return ids


_known: dict[str, Known] = {}  # by vocabulary, across a worker's tasks


def byte_letters() -> dict[str, int]:
    """The printable letter that byte-level vocabularies write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


@dataclass
class Automaton:
    """States are named for the token just read; -1 is the start.

    A new token stands in the state of its last part at that time, so a state's arcs follow from
    which were ``removed``, and in which turn, after the token and after its last parts before it.
    """

    name: str
    tokens: dict[bytes, int]
    special: dict[str, int]
    labels: dict[int, bytes]
    left: dict[int, int] = field(default_factory=dict)
    right: dict[int, int] = field(default_factory=dict)
    made: dict[int, int] = field(default_factory=dict)
    removed: dict[int, int] = field(default_factory=dict)
    starts: dict[bytes, int] = field(default_factory=dict)  # tokens, and -1 for what only begins one
    shorter: dict[int, int] = field(default_factory=dict)  # the longest token that begins a token

    def merge(self, a: int, b: int, union: int) -> None:
        """Add the gadget for the next merge."""
        if not self.has_arc(a, b):
            del self.tokens[self.labels[union]]  # an earlier merge always takes b apart
            return
        turn = len(self.removed) + 1
        self.left[union], self.right[union], self.made[union] = a, b, turn
        self.removed[a << 32 | b] = turn

    def has_arc(self, state: int, token: int) -> bool:
        """Whether ``token`` may follow in ``state``.

        A token got its arc when it was made, if its first part had one then; so neither it nor a
        first part may have been removed before the next larger one was made.
        """
        removed, made, left = self.removed, self.made, self.left
        until = len(removed) + 1
        while state >= 0:
            part, last = token, until
            while part >= 0:
                turn = removed.get(state << 32 | part)
                if turn is not None and turn < until and turn <= last:
                    return False
                last, part = made.get(part, 0), left.get(part, -1)
            until, state = made.get(state, 0), self.right.get(state, -1)
        return True

    def encode_word(self, word: bytes, arcs: dict[int, int]) -> list[int]:
        """The one path that spells ``word``.

        ``arcs`` is the table of transitions met so far: for a state and the longest token that the
        text goes on with, the longest token that may follow there and begins that one.
        """
        starts, shorter, labels, size = self.starts, self.shorter, self.labels, len(word)
        at, state, path, dead = 0, -1, [], None
        while at < size:
            token, end = -1, at + 1  # the longest token that the text goes on with
            while end <= size:
                known = starts.get(word[at:end])
                if known is None:
                    break
                if known >= 0:
                    token = known
                end += 1
            while True:
                while token < 0:  # nothing may follow here: take back the token before
                    dead = dead or set()
                    dead.add((at, state))
                    at, state, token = path.pop()
                    token = shorter[token]
                key = state << 32 | token
                arc = arcs.get(key)
                if arc is None:
                    arc = token
                    while arc >= 0 and not self.has_arc(state, arc):
                        arc = shorter[arc]
                    arcs[key] = arc
                if arc >= 0 and not (dead and (at + len(labels[arc]), arc) in dead):
                    break
                token = shorter[arc] if arc >= 0 else -1
            path.append((at, state, arc))
            at += len(labels[arc])
            state = arc
        return [token for _, _, token in path]

    def encode(self, text: str) -> np.ndarray:
        """The token ids of a text; strings of special tokens become these."""
        known = _known.setdefault(self.name, Known())
        found = []
        for part in regex.split(f"({'|'.join(map(regex.escape, self.special))})", text) if any(s in text for s in self.special) else [text]:
            if part in self.special:
                found.append(np.int32(self.special[part]).tobytes())
                continue
            words = WORDS.findall(part)
            ids = list(map(known.words.get, words))
            if None in ids:
                for i, word in enumerate(words):
                    if ids[i] is None:
                        ids[i] = known.words.get(word) or known.remember(word, known.older.get(word) or self._ids(word, known.arcs))
            found += ids
        return np.frombuffer(b"".join(found), np.int32)

    def _ids(self, word: str, arcs: dict[int, int]) -> bytes:
        return np.array(self.encode_word(word.encode(), arcs), np.int32).tobytes()


def spelled(labels: dict[int, bytes], ids: list[int]) -> str:
    """The text that the labels of arcs spell; bytes that are no UTF-8 are replaced."""
    return b"".join(map(labels.__getitem__, ids)).decode("utf-8", "replace")


def compile_automaton(path: str) -> Automaton:
    """Read a byte-level vocabulary with its merges (a tokenizer's JSON file)."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    letters = byte_letters()
    vocabulary = content["model"]["vocab"]
    written = {name: bytes(letters[c] for c in name) for name in vocabulary}
    special = {t["content"]: t["id"] for t in content.get("added_tokens", [])}
    tokens = {written[name]: i for name, i in vocabulary.items() if name not in special}
    automaton = Automaton(
        os.path.abspath(path), tokens, special, {i: label for label, i in tokens.items()} | {i: s.encode() for s, i in special.items()}
    )
    reached = {i for label, i in tokens.items() if len(label) == 1}
    for pair in content["model"]["merges"]:
        a, b = pair.split(" ") if isinstance(pair, str) else pair
        if vocabulary[a] in reached and vocabulary[b] in reached:
            automaton.merge(vocabulary[a], vocabulary[b], vocabulary[a + b])
            reached.add(vocabulary[a + b])
    automaton.starts = {label[:end]: -1 for label in automaton.tokens for end in range(1, len(label))} | automaton.tokens
    for label, token in automaton.tokens.items():
        begins = (automaton.tokens.get(label[:end]) for end in range(len(label) - 1, 0, -1))
        automaton.shorter[token] = next((i for i in begins if i is not None), -1)
    return automaton


def _encoded(automaton: Automaton):
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            ids = [automaton.encode(text.as_py() or "") for text in batch.column("text")]
            ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, np.int32), *ids]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists], ["doc_id", "tokens"])

    return encoded


def _decoded(labels: dict[int, bytes]):
    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, 200) for b in batches for at in range(0, len(b), 200)):
            texts = [spelled(labels, ids.values.to_numpy().tolist()) if ids.is_valid else None for ids in batch.column("tokens")]
            yield batch.append_column("text", pa.array(texts, pa.string()))

    return decoded


def encode(docs: DataFrame, automaton: Automaton) -> DataFrame:
    """``docs`` (doc_id, text) as doc_id and tokens (array of ids). Null texts count as empty."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(_encoded(automaton), f"doc_id {kind}, tokens array<int>")


def decode(encoded: DataFrame, automaton: Automaton) -> DataFrame:
    """Add ``text``, spelled by ``tokens``, to doc_id and tokens; null tokens give a null text."""
    kind = encoded.schema["doc_id"].dataType.simpleString()
    labels = automaton.labels  # all that decoding tasks need to hold
    return encoded.select("doc_id", "tokens").mapInArrow(_decoded(labels), f"doc_id {kind}, tokens array<int>, text string")


def round_trip(docs: DataFrame, automaton: Automaton) -> DataFrame:
    """What ``decode`` gives for ``encode(docs)``, with one Python worker for each task instead of two."""
    encoded, decoded = _encoded(automaton), _decoded(automaton.labels)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(lambda batches: decoded(encoded(batches)), f"doc_id {kind}, tokens array<int>, text string")


def byte_bpe_file() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_digests(encoded: DataFrame) -> DataFrame:
    """Count and digest of each row's tokens, and the digest of its decoded text."""
    ids = F.array_join(F.col("tokens").cast("array<string>"), ",")
    return encoded.select(
        "doc_id", F.size("tokens").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256")
    )


def document_tokens(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """All documents encoded and decoded again: how many tokens, and digests of both."""
    automaton = compile_automaton(vocabulary or byte_bpe_file())
    return token_digests(round_trip(table(spark, folder, "documents", "doc_id", "text"), automaton))
