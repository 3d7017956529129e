"""Texts of an Arrow batch as one byte array, and hashes over it.

The Python steps of this package run on Arrow batches.  They lay the UTF-8 bytes
of many texts end to end and hash them with array operations, a few megabytes at
a time, so memory stays bounded however many rows a batch has.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_LETTERS = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)


def blocks(batches: Iterable[pa.RecordBatch], text: str = "text") -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut batches into runs of rows with about ``BLOCK_BYTES`` of text.

    Yields the rows, their bytes end to end, and where each text begins in them
    (with the end of the last one).  Null texts count as empty; a longer text
    forms a block of its own.
    """
    for batch in batches:
        column = pc.fill_null(batch.column(text).cast(pa.large_binary()), b"")
        if not len(column):
            continue
        _, offsets, data = column.buffers()
        at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
        data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        first = 0
        while first < len(column):
            last = max(first + 1, int(np.searchsorted(at, at[first] + BLOCK_BYTES, "right")) - 1)
            yield batch.slice(first, last - first), data[at[first] : at[last]], at[first : last + 1] - at[first]
            first = last


_SOLID = ~np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def word_spans(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the words of texts laid end to end begin and end, split at ASCII white
    space, and the number of each text's first word (with that of the end)."""
    solid = _SOLID[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[at] = True
    starts = np.flatnonzero(solid & (cut[:-1] | ~np.concatenate(([False], solid[:-1]))))
    stops = np.flatnonzero(solid & (cut[1:] | ~np.concatenate((solid[1:], [False])))) + 1
    return starts, stops, np.searchsorted(starts, at)


def mixed(h: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values over the whole range."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def _power(base: int, n: int) -> np.ndarray:
    """The first powers of ``base``.  They are quicker made anew than shipped: whatever
    this module keeps travels with every function that hashes."""
    factors = np.full(n, base, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors)


class SpanHashes:
    """64-bit hashes of any spans of a byte array, each from two prefix sums."""

    def __init__(self, data: np.ndarray) -> None:
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_LETTERS[data] * _power(_BASE, len(data)), out=self.sums[1:])
        self.shift = _power(_BASE_INVERSE, len(data) + 1)

    def of(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return mixed((self.sums[stop] - self.sums[start]) * self.shift[start] + (stop - start).astype(np.uint64))

    def grams(self, size: int) -> np.ndarray:
        """Hashes of the spans of ``size`` bytes from every position on."""
        n = max(0, len(self.sums) - size)
        return mixed((self.sums[size : size + n] - self.sums[:n]) * self.shift[:n])
