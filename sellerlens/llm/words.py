"""Words, lines and word windows of many texts at once, as numpy arrays.

A word is a maximal run of characters other than the six ASCII white-space
characters (tab, line feed, vertical tab, form feed, carriage return, space).
Texts stay UTF-8 bytes: the separators are single bytes, so no text is decoded
and no Python loop runs over words. Hashes are 64-bit polynomials over a
prefix sum, so the hash of any stretch of bytes or words costs two look-ups.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text handled at once: several 8-byte arrays of this length are alive together.
CHUNK_BYTES = 1 << 18

_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_CODE = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C13
_powers: dict[int, np.ndarray] = {}


class Texts(NamedTuple):
    """Some consecutive rows of a text column: their bytes joined, and where each begins."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


class Words(NamedTuple):
    """Words of ``Texts``: byte offsets, hashes, and for each text the index of its first word."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


def text_chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[Texts]:
    """Split a text column into runs of rows of about ``limit`` bytes; a longer text stands alone. NULL is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    i = 0
    while i < len(column):
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + limit, "right")) - 1)
        yield Texts(i, data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i])
        i = j


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(base: int, n: int) -> np.ndarray:
    if base not in _powers or len(_powers[base]) < n:
        steps = np.full(max(n, CHUNK_BYTES + 1), base, np.uint64)
        steps[0] = 1
        made = np.cumprod(steps, dtype=np.uint64)
        if n > 8 * CHUNK_BYTES:
            return made
        _powers[base] = made
    return _powers[base]


def stretch_hashes(codes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of ``codes[start:end]`` for every pair; equal stretches have equal hashes wherever they lie."""
    n = len(codes) + 1
    sums = np.zeros(n, np.uint64)
    np.cumsum(codes * _power(_BASE, n)[:n - 1], dtype=np.uint64, out=sums[1:])
    back = _power(pow(_BASE, -1, 2**64), n)
    return mixed((sums[end] - sums[start]) * back[start] + (end - start).astype(np.uint64))


def words_of(texts: Texts, lower: bool = False, marks: bytes = b"") -> Words:
    """Find and hash the words; ``lower`` maps A-Z to a-z first. One of ``marks`` after a letter a-z begins another word."""
    data, bounds = texts.data, texts.bounds
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = ~_SPACE[data]
    first = inside[:-1].copy()
    first[1:] &= ~inside[:-2]
    last = inside[:-1] & ~inside[1:]
    cuts = bounds[(bounds > 0) & (bounds < len(data))]
    first[cuts] = inside[cuts]
    last[cuts - 1] = inside[cuts - 1]
    if marks:
        letter = (_LOWER[data] >= 97) & (_LOWER[data] <= 122)
        cuts = np.flatnonzero(letter[:-1] & np.isin(np.arange(256), list(marks))[data[1:]]) + 1
        first[cuts] = last[cuts - 1] = True
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    codes = _BYTE_CODE[_LOWER[data] if lower else data]
    return Words(start, end, stretch_hashes(codes, start, end), np.searchsorted(start, bounds))


def word_windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every window of ``size`` consecutive words that lies within one text."""
    ends = np.repeat(words.bounds[1:], words.counts())
    start = np.flatnonzero(np.arange(len(ends)) + size <= ends)
    return start, stretch_hashes(words.hash, start, start + size)


def line_hashes(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end, hash and row of every line; lines are split at line feeds only."""
    data, bounds = texts.data, texts.bounds
    feeds = np.flatnonzero(data == 10)
    start = np.concatenate([bounds[:-1], feeds + 1])
    end = np.concatenate([bounds[1:], feeds])
    row = np.concatenate([np.arange(len(texts)), np.searchsorted(bounds, feeds, "right") - 1])
    order = np.lexsort((start, row))
    start, row = start[order], row[order]
    end = np.sort(end) if len(end) else end
    return start, end, stretch_hashes(_BYTE_CODE[data], start, end), row


def keys_in_row(row: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """One key per (row, hash), so that equal hashes of different rows differ."""
    return mixed(hashes ^ mixed(row.astype(np.uint64) + np.uint64(0x5851F42D4C957F2D)))
