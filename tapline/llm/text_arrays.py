"""Words and shingles of many texts at once, as numpy arrays over their UTF-8 bytes.

A word is a run of bytes other than space, tab, newline, vertical tab, form
feed and carriage return.  Nulls count as empty texts.  Texts are handled in
slices of about ``SLICE_BYTES``, so the arrays stay small however large an
Arrow batch is; a longer text forms a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

IN_WORD = np.ones(256, bool)
IN_WORD[[9, 10, 11, 12, 13, 32]] = False

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = np.uint64(0x9E3779B97F4A7C15)


def text_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """The column in consecutive slices of about ``SLICE_BYTES`` of text each."""
    texts = texts.fill_null("")
    ends = np.cumsum(np.diff(_offsets(texts)))
    first = 0
    while first < len(texts):
        done = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, done + SLICE_BYTES, side="right")))
        yield texts.slice(first, last - first)
        first = last


def _offsets(texts: pa.Array) -> np.ndarray:
    if not len(texts):
        return np.zeros(1, np.int64)
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    return np.frombuffer(texts.buffers()[1], kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a column without nulls, and where each text starts (one more at the end)."""
    offsets = _offsets(texts)
    data = texts.buffers()[2] if len(texts) else None
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data is not None and data.size else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def sum_by_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between consecutive offsets."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[offsets[1:]] - total[offsets[:-1]]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over 64 bits (a one-to-one mapping)."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


@dataclass
class Words:
    """The words of several texts in order: hash, start and end byte, and the text each lies in."""

    hash: np.ndarray
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    offsets: np.ndarray  # of each text's words in these arrays

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of every run of ``size`` words of one text, and the index of its first word."""
        n = len(self.hash) - size + 1
        if n <= 0:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        first = np.flatnonzero(self.text[:n] == self.text[size - 1:])
        value = np.zeros(len(first), np.uint64)
        for k in range(size):
            value = value * _BASE + self.hash[first + k]
        return mix(value), first


def find_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Find and hash the words of the texts that lie in ``data`` between ``offsets``."""
    n = len(data)
    inside = IN_WORD[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    seams = offsets[1:-1]
    seams = seams[(seams > 0) & (seams < n)]
    opens[seams] = inside[seams]
    closes[seams - 1] = inside[seams - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    bounds = np.searchsorted(start, offsets)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
    if not len(start):
        return Words(np.zeros(0, np.uint64), start, end, text, bounds)
    # A word's hash sums each byte times a power that depends on its place in the word.
    length = end - start
    powers = np.multiply.accumulate(np.full(int(length.max()), _BASE))
    place = np.arange(int(length.sum())) - np.repeat(np.cumsum(length) - length, length)
    letters = (data[inside].astype(np.uint64) + np.uint64(1)) * powers[place]
    return Words(mix(np.add.reduceat(letters, np.cumsum(length) - length)), start, end, text, bounds)
