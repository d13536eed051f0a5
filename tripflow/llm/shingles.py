"""Hashed word shingles of whole Arrow batches of texts.

A word is a run of bytes other than the ASCII white space characters, with A-Z in lower case.
Its hash is a polynomial over its bytes, taken from one running sum over the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_SPAN = 1 << 18  # bytes handled at a time, so that memory does not grow with the text; workers keep some of what they once took
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count + 1, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


_BYTES = np.arange(256)
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES)
SPACE = (_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13))
NO_LETTER = (_LOWER < 97) | ((_LOWER > 122) & (_LOWER < 128))  # letters beyond ASCII take bytes from 128
_VALUE = mix((_LOWER + 1).astype(np.uint64))
AS_WRITTEN = mix((_BYTES + 1).astype(np.uint64))
_UP, _DOWN = _powers(_BASE, _SPAN), _powers(_INVERSE, _SPAN)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array and the offsets of its rows in them; nulls are empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return whole[bounds[0] : bounds[-1]], bounds - bounds[0]


def slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The batches in slices of about _SPAN bytes of text, which bounds what a task holds."""
    for batch in batches:
        _, bounds = text_bytes(batch.column(column))
        at = 0
        while at < len(batch):
            to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + _SPAN, "right")) - 1)
            yield batch.slice(at, to - at)
            at = to
    pa.default_memory_pool().release_unused()  # a worker may idle for long after its task


def word_hashes(
    data: np.ndarray, bounds: np.ndarray, between: np.ndarray = SPACE, value: np.ndarray = _VALUE
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The hash, start and end of every word, in order, and the offsets of the rows in them.

    ``between`` tells for each byte value whether it separates words, ``value`` what it adds to a
    hash: AS_WRITTEN keeps capitals apart.
    """
    inside = ~between[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = bounds[(bounds > 0) & (bounds < len(data))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    hashes = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + _SPAN, "right")))
        begin, size = starts[at], int(ends[to - 1] - starts[at])
        up, down = (_UP, _DOWN) if size <= _SPAN else (_powers(_BASE, size), _powers(_INVERSE, size))
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(value[data[begin : begin + size]] * up[:size], out=sums[1:])
        a, b = starts[at:to] - begin, ends[at:to] - begin
        hashes[at:to] = mix((sums[b] - sums[a]) * down[a] + (b - a).astype(np.uint64))
        at = to
    return hashes, starts, ends, np.searchsorted(starts, bounds)


def joined(words: np.ndarray, width: int) -> np.ndarray:
    """The hash of each run of ``width`` words."""
    out = np.full(max(0, len(words) - width + 1), width, np.uint64)
    for k in range(width):
        out = mix(out * np.uint64(_BASE) + words[k : k + len(out)])
    return out


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """For each text its distinct shingles of ``width`` words, as ascending hashes.

    A text of fewer words gives one shingle, the whole of it; one without words gives none.
    """
    words, _, _, bounds = word_hashes(*text_bytes(texts))
    runs = joined(words, width)
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a >= width:
            yield np.unique(runs[a : b - width + 1])
        else:
            yield joined(words[a:b], b - a) if b > a else np.empty(0, np.uint64)
