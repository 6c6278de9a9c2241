"""Words of whole texts as numpy arrays, for tasks that receive Arrow batches.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.  All of these are single bytes in UTF-8, so
words are found, lower-cased (A-Z) and hashed on the encoded bytes without one
Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD_BREAKS = b" \t\n\x0b\x0c\r"
BLOCK_BYTES = 1 << 20

_IS_WORD = np.ones(256, bool)
_IS_WORD[list(WORD_BREAKS)] = False
_BYTE_CODES = np.random.default_rng(20).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED_CODES = _BYTE_CODES.copy()
_FOLDED_CODES[65:91] = _BYTE_CODES[97:123]
_BASE = 0x9E3779B97F4A7C15 | 5
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits, one to one."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below ``n``; longer tables replace shorter ones."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        steps = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
        steps[0] = 1
        table = _powers[base] = np.multiply.accumulate(steps)
    return table[:n]


def text_slices(batch: pa.RecordBatch, column: str = "text", block_bytes: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``block_bytes`` of text; a longer text stands alone, whole."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
    ends = np.cumsum(np.asarray(sizes, np.int64))
    at = 0
    while at < len(ends):
        done = ends[at - 1] if at else 0
        upto = max(at + 1, int(np.searchsorted(ends, done + block_bytes, "right")))
        yield batch.slice(at, upto - at)
        at = upto


class SpanHashes:
    """64-bit hashes of any spans of some bytes; ``fold`` takes A-Z as a-z."""

    def __init__(self, data: np.ndarray, fold: bool = False):
        codes = _FOLDED_CODES if fold else _BYTE_CODES
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(codes[data] * powers(_BASE, len(data)), out=self.sums[1:])
        self.shift = powers(_INVERSE, len(data) + 1)

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.shift[start])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and where each begins; null texts are empty."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    at = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset: texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    body = texts.buffers()[2]
    data = np.frombuffer(body, np.uint8)[at[0]: at[-1]] if at[-1] > at[0] else np.zeros(0, np.uint8)
    return data, at - at[0]


@dataclass
class Words:
    """Words of several texts; those of text i are ``first[i]:first[i + 1]``."""

    data: np.ndarray     # bytes of all texts
    text_at: np.ndarray  # where each text starts in data, and the end
    start: np.ndarray    # where each word starts in data
    end: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every lower-cased word."""
        return SpanHashes(self.data, fold=True)(self.start, self.end)


def split_words(texts: pa.Array) -> Words:
    """Find the words of every text; null texts have none."""
    data, at = text_bytes(texts)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = _IS_WORD[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[at] = True
    start = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
    return Words(data, at, start, end, np.searchsorted(start, at))


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of the ``width`` words from each position on; the last positions take zeros for missing words."""
    padded = np.concatenate([hashes, np.zeros(width - 1, np.uint64)])
    total = np.zeros(len(hashes), np.uint64)
    for k in range(width):
        total = total * np.uint64(_BASE) + padded[k: k + len(hashes)]
    return mix(total)


def binary_column(values: np.ndarray, first: np.ndarray) -> pa.Array:
    """Rows ``values[first[i]:first[i + 1]]`` as one binary value each."""
    ends = (first * values.itemsize).astype(np.int64)
    whole = np.ascontiguousarray(values)
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(first) - 1, [None, pa.py_buffer(ends), pa.py_buffer(whole)]) \
        .cast(pa.binary())
