"""Packs token sequences into fixed windows by non-negative least squares.

Documents are cut into pieces of at most one window.  All that matters about
a piece is its length, so the packing is solved on the histogram of lengths,
which has at most ``window`` entries whatever the size of the corpus:

1. enumerate shallow combinations of lengths that fill a window exactly
   (k pieces of one length and one of another, or three lengths);
2. solve how often to repeat each, as non-negative least squares against the
   histogram, and round;
3. pack what is left end to end, cutting a piece where a window is full.

Only the last window can have padding.  The k-th piece of a length takes the
k-th place the plan has for that length, so pieces find their places by
arithmetic.  No task or process sees more than its own share of the pieces.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kelpie.llm.text import ragged, text_slices
from kelpie.llm.word_tokens import WordTokenizer
from kelpie.session import materialize

COMMON = 8
SWEEPS = 30


def combinations(histogram: dict[int, int], window: int) -> list[tuple[int, int, int, int]]:
    """Ways to fill a window, as (k, a, b, c): k pieces of length a, one of b
    and one of c (0: none).  c is one of the most common lengths."""
    have = set(histogram)
    found = [(k, a, window - k * a, 0) for a in sorted(have) for k in range(1, window // a + 1)
             if window == k * a or window - k * a in have and (k > 1 or 2 * a <= window)]
    for c in sorted(have, key=lambda n: (-histogram[n], n))[:COMMON]:
        found += [(1, a, window - c - a, c) for a in sorted(have)
                  if 2 * a <= window - c and window - c - a in have]
    return found


def repeat_counts(histogram: dict[int, int], window: int) -> list[tuple[tuple[int, ...], int]]:
    """Length combinations and how often to use each, never more pieces than
    there are.  Coordinate descent solves the least-squares problem."""
    left = {**dict.fromkeys(range(window + 1), 0.0), **{n: float(c) for n, c in histogram.items()}}
    left[0] = 0.0
    ways = combinations(histogram, window)
    used = [0.0] * len(ways)
    norms = [sum(n * n for n in {a: k + (a == b) + (a == c), b: 1 + (b == c) + k * (a == b), c: 1 + (b == c) + k * (a == c)}.values())
             for k, a, b, c in ways]
    for _ in range(SWEEPS):
        moved = 0.0
        for i, (k, a, b, c) in enumerate(ways):
            step = max(-used[i], (k * left[a] + left[b] + left[c]) / norms[i])
            if abs(step) > 1e-3:
                used[i] += step
                left[a] -= k * step
                left[b] -= step
                left[c] -= step
                left[0] = 0.0
                moved += abs(step)
        if moved < 1:
            break
    free, plan = dict(histogram), []
    for i in sorted(range(len(ways)), key=lambda i: -used[i]):
        k, a, b, c = ways[i]
        lengths = tuple(n for n in (*[a] * k, b, c) if n)
        times = min(round(used[i]), *(free[n] // lengths.count(n) for n in set(lengths)))
        if times > 0:
            plan.append((lengths, times))
            for n in lengths:
                free[n] -= times
    return plan


@dataclass
class Places:
    """Where the k-th piece of each length goes."""

    window: int
    keys: np.ndarray  # length << 40 | first k of a run of places
    sequence: np.ndarray
    offset: np.ndarray
    planned: np.ndarray  # by length: pieces placed by combinations
    rest: np.ndarray  # by length: where the others start, end to end
    rest_sequence: int

    @classmethod
    def solve(cls, histogram: dict[int, int], window: int) -> Places:
        planned, runs, sequence = np.zeros(window + 1, np.int64), [], 0
        for lengths, times in repeat_counts(histogram, window):
            offset = 0
            for n in lengths:
                runs.append((n << 40 | int(planned[n]), sequence, offset))
                planned[n] += times
                offset += n
            sequence += times
        counts = np.zeros(window + 1, np.int64)
        counts[list(histogram)] = list(histogram.values())
        tokens = (counts - planned)[::-1] * np.arange(window + 1)[::-1]  # longest first
        rest = (np.cumsum(tokens) - tokens)[::-1]
        keys, at, offsets = np.array(sorted(runs) or [(0, 0, 0)], np.int64).T
        return cls(window, keys, at, offsets, planned, rest, sequence)

    def of(self, length: np.ndarray, k: np.ndarray) -> tuple[np.ndarray, ...]:
        """For pieces of these lengths, each the k-th of its length: row,
        start in the piece, length, sequence and offset of every part.  A
        piece has two parts where a window's end cuts it."""
        run = np.maximum(np.searchsorted(self.keys, length << 40 | k, side="right") - 1, 0)
        whole = k < self.planned[length]
        position = self.rest[length] + (k - self.planned[length]) * length
        sequence = np.where(whole, self.sequence[run] + k - (self.keys[run] & ((1 << 40) - 1)),
                            self.rest_sequence + position // self.window)
        offset = np.where(whole, self.offset[run], position % self.window)
        first = np.minimum(length, self.window - offset)
        cut = np.flatnonzero(first < length)
        row = np.arange(len(length))
        return (np.concatenate([row, cut]), np.concatenate([0 * row, first[cut]]),
                np.concatenate([first, (length - first)[cut]]),
                np.concatenate([sequence, sequence[cut] + 1]), np.concatenate([offset, 0 * cut]))


def token_pieces(docs: DataFrame, tokenizer: str, window: int, end_id: int) -> DataFrame:
    """Token ids of every document and one end id, cut at every full window.

    ``part`` and ``nth`` number the pieces of each length within a task.  A
    null text is empty and has only the end id.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part, seen = WordTokenizer(tokenizer), TaskContext.get().partitionId(), np.zeros(window + 1, np.int64)
        for batch in text_slices(batches):
            ids, counts = words.encode_column(batch.column("text"))
            with_end = counts + 1
            ids = np.insert(ids, np.cumsum(counts), end_id)
            pieces = -(-with_end // window)
            doc = np.repeat(np.arange(len(counts)), pieces)
            start = ragged(0 * pieces, pieces) * window
            length = np.minimum(window, with_end[doc] - start)
            order = np.argsort(length, kind="stable")
            ordered = length[order]
            nth = np.empty(len(length), np.int64)
            nth[order] = seen[ordered] + np.arange(len(length)) - np.searchsorted(ordered, ordered)
            seen += np.bincount(length, minlength=window + 1)
            yield pa.record_batch({
                "doc_id": batch.column("doc_id").take(pa.array(doc)), "start": start, "length": length,
                "doc_tokens": with_end[doc], "part": np.full(len(doc), part, np.int32), "nth": nth,
                "ids": pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(length)]).astype(np.int32), ids)})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        encode, f"doc_id {id_type}, start long, length long, doc_tokens long, part int, nth long, ids array<int>")


def pack_documents(docs: DataFrame, tokenizer: str, window: int = 2048, end_id: int = 1) -> DataFrame:
    """Packs all documents (doc_id, text) into sequences of ``window`` tokens.

    Returns one row per piece: doc_id, start (ids of the document before it),
    length, doc_tokens, ids, sequence_id and offset in the sequence.  Every id
    is in exactly one piece, also of empty and null texts and repeated rows;
    the offsets of a sequence have no gaps.  An empty table gives no rows.
    """
    pieces = materialize(token_pieces(docs, tokenizer, window, end_id), "pieces")
    counts = pieces.groupBy("part", "length").agg(F.count(F.lit(1)).alias("n"))
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = Places.solve(histogram, window)

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    first = counts.select("part", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, first, nth = (batch.column(c).to_numpy() for c in ("length", "first", "nth"))
            row, cut, size, sequence, offset = places.of(length, first + nth)
            kept = batch.select(["part", "length", "nth"]).take(pa.array(row))
            yield pa.record_batch([*kept.columns, *map(pa.array, (cut, size, sequence, offset))],
                                  names=["part", "length", "nth", "cut", "size", "sequence_id", "offset"])

    placed = (pieces.select("part", "length", "nth").join(first, ["part", "length"])
              .mapInArrow(place, "part int, length long, nth long, cut long, size long, sequence_id long, offset long"))
    return pieces.join(placed.hint("shuffle_hash"), ["part", "length", "nth"]).select(
        "doc_id", (F.col("start") + F.col("cut")).alias("start"), F.col("size").alias("length"), "doc_tokens",
        F.slice("ids", (F.col("cut") + 1).cast("int"), F.col("size").cast("int")).alias("ids"),
        "sequence_id", "offset")
