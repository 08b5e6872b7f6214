"""Arrow text columns as flat NumPy arrays, shared by the corpus operators.

A word is a run of bytes other than the six ASCII white-space characters
(space, tab, line feed, vertical tab, form feed, carriage return).  Words are
found and hashed for a whole batch at once, never in a loop over documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                limit: int = 1 << 23) -> Iterator[pa.RecordBatch]:
    """Cuts record batches so that none holds more than ``limit`` bytes of
    text, unless a single row is longer."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and where each text starts (one
    more entry marks the end).  A null text is empty."""
    joined = pc.fill_null(column, "").cast(pa.large_binary())
    offsets = np.frombuffer(joined.buffers()[1], np.int64)[joined.offset:joined.offset + len(joined) + 1]
    raw = joined.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def mix(values: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit hash of 64-bit values."""
    h = values ^ (values >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    if count:
        out[0] = 1
    return np.multiply.accumulate(out)


@dataclass
class Words:
    """Words of a batch: hash, byte range and the number of words per text."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # index of each text's first word, and the total


def words_of(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> Words:
    """Finds and hashes the words of all texts; no word spans two texts."""
    n = len(data)
    inside = np.zeros(n + 1, bool)
    inside[:n] = ~SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    cuts = offsets[1:-1]
    begins[cuts] |= inside[cuts]
    stops = np.zeros(n + 1, bool)
    stops[1:] = inside[:-1] & (~inside[1:] | begins[1:])
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops)
    codes = (LOWER[data] if lower else data).astype(np.uint64) + np.uint64(1)
    codes *= _powers(_BASE, n)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(codes, out=sums[1:])
    del codes
    shift = _powers(_BASE_INVERSE, n + 1)[starts]
    hashes = mix((sums[ends] - sums[starts]) * shift + (ends - starts).astype(np.uint64))
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets))


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices ``starts[i] .. starts[i] + lengths[i] - 1`` for every i, end to end."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))
