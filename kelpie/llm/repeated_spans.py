"""Removes passages of ``window`` words or more that also occur elsewhere.

Two equal windows have the same anchor: the word group with the smallest hash
in the window.  Consecutive windows with one anchor form a stretch, so only
stretches of one anchor can share a window, and the corpus falls apart into
small reference shards, one per anchor:

* a stretch that occurs twice or more is repeated as a whole;
* for the other stretches of an anchor, a suffix automaton of all of them
  gives at each word the longest passage that occurs at least twice.  Spans of
  ``window`` words or more are repeated.

An anchor inside a very common passage has as many stretches as the passage
has surroundings.  Such a shard is not held in one task: its windows are
counted one by one instead, which spreads over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kelpie.llm.text import Words, flat_bytes, mix, ragged, text_slices, words_of
from kelpie.session import materialize

GROUP = 8
SHARD_LIMIT = 2_048  # stretches, about 100,000 words and 100 MB as an automaton
SPREAD = 512
_STEP = 0x9E3779B97F4A7C15


class PassageHash:
    """Hashes of any run of words, in constant time each."""

    def __init__(self, hashes: np.ndarray):
        powers = np.multiply.accumulate(np.full(len(hashes) + 1, _STEP, np.uint64))
        self.back = np.multiply.accumulate(np.full(len(hashes) + 1, pow(_STEP, -1, 1 << 64), np.uint64))
        self.sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(hashes * powers[:-1], out=self.sums[1:])

    def of(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return mix((self.sums[stop] - self.sums[start]) * self.back[start] + (stop - start).astype(np.uint64))


def smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Index of the first smallest of each ``width`` values in a row."""
    best, size = np.arange(len(values)), 1
    while size < width:
        step = min(size, width - size)
        left, right = best[:-step], best[step:]
        best = np.where(values[right] < values[left], right, left)
        size += step
    return best


def stretches(words: Words, window: int) -> tuple[np.ndarray, ...]:
    """Text, first word in the text, length, anchor and content hash of every
    run of windows that share an anchor."""
    group = min(GROUP, window)
    count = len(words.hashes)
    if count < window:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
    passage = PassageHash(words.hashes)
    at = np.arange(count - group + 1)
    groups = passage.of(at, at + group)
    anchor = smallest(groups, window - group + 1)
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    start = np.flatnonzero(text[:count - window + 1] == text[window - 1:])
    anchor = anchor[start]
    new = np.ones(len(start), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (start[1:] != start[:-1] + 1)
    begin = np.flatnonzero(new)
    first, stop = start[begin], start[np.append(begin[1:], len(start)) - 1] + window if len(start) else start
    return (text[first], first - words.first[text[first]], stop - first, groups[anchor[begin]], passage.of(first, stop))


def covered(starts: np.ndarray, window: int) -> list[int]:
    """Joined spans [from, to, from, to, ...] of windows, given in order."""
    if not len(starts):
        return []
    gaps = np.flatnonzero(np.diff(starts) > window)
    spans = np.stack([starts[np.append(0, gaps + 1)], starts[np.append(gaps, len(starts) - 1)] + window], axis=1)
    return spans.ravel().tolist()


class SuffixAutomaton:
    """Suffix automaton of several word sequences, with the number of places
    at which the strings of each state end."""

    def __init__(self):
        self.next, self.link, self.length, self.ends = [{}], [-1], [0], [0]

    def _state(self, length: int, following: dict, link: int) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        self.ends.append(0)
        return len(self.length) - 1

    def _split(self, p: int, word: int, q: int) -> int:
        clone = self._state(self.length[p] + 1, dict(self.next[q]), self.link[q])
        while p >= 0 and self.next[p].get(word) == q:
            self.next[p][word] = clone
            p = self.link[p]
        self.link[q] = clone
        return clone

    def add(self, words: list[int], times: int) -> list[int]:
        """Adds a sequence; returns the state after each of its words."""
        last, path = 0, []
        for word in words:
            q = self.next[last].get(word)
            if q is not None:
                last = q if self.length[q] == self.length[last] + 1 else self._split(last, word, q)
            else:
                new, p = self._state(self.length[last] + 1, {}, 0), last
                while p >= 0 and word not in self.next[p]:
                    self.next[p][word] = new
                    p = self.link[p]
                if p >= 0:
                    q = self.next[p][word]
                    self.link[new] = q if self.length[q] == self.length[p] + 1 else self._split(p, word, q)
                last = new
            self.ends[last] += times
            path.append(last)
        return path

    def repeated_lengths(self) -> list[int]:
        """For each state, the longest of its suffixes that ends at two places or more."""
        order = sorted(range(1, len(self.length)), key=self.length.__getitem__)
        for state in reversed(order):
            self.ends[self.link[state]] += self.ends[state]
        longest = [0] * len(self.length)
        for state in order:
            longest[state] = self.length[state] if self.ends[state] > 1 else longest[self.link[state]]
        return longest


def match_shard(sequences: list[list[int]], times: list[int], window: int) -> list[list[int]]:
    """The spans of each sequence that occur at least twice in the shard."""
    automaton = SuffixAutomaton()
    paths = [automaton.add(words, n) for words, n in zip(sequences, times)]
    longest = automaton.repeated_lengths()
    return [covered(np.array([i + 1 - window for i, state in enumerate(path) if longest[state] >= window]), window)
            for path in paths]


def repeated_spans(docs: DataFrame, window: int) -> DataFrame:
    """``row`` and ``spans``: word ranges [from, to, ...] of each document that
    has passages to remove, in any order.  ``docs`` has row, any value that
    only equal texts share, and text."""
    row_type = docs.schema["row"].dataType.simpleString()
    texts = docs.select("row", "text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            text, start, length, anchor, content = stretches(words_of(*flat_bytes(batch.column("text"))), window)
            yield pa.record_batch({"row": batch.column("row").take(pa.array(text)), "start": start.astype(np.int32),
                                   "length": length.astype(np.int32), "anchor": anchor.view(np.int64), "content": content.view(np.int64)})

    places = materialize(texts.mapInArrow(
        cut, f"row {row_type}, start int, length int, anchor long, content long"), "stretches")
    kinds = places.groupBy("anchor", "content").agg(
        F.count(F.lit(1)).alias("times"), F.min(F.struct("row", "start", "length")).alias("place"))
    anchors = kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds"), F.max("times").alias("most"))
    kinds = materialize(kinds.join(anchors.where("kinds > 1 or most > 1"), "anchor").drop("most"), "kinds")

    # The words of the stretches that share their anchor with others
    wanted = kinds.where("kinds > 1").groupBy(F.col("place.row").alias("row")).agg(
        F.collect_list(F.struct("place.start", "place.length", "anchor", "content", "times", "kinds")).alias("wanted"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words = words_of(*flat_bytes(batch.column("text")))
            lists = batch.column("wanted")
            rows = lists.flatten()
            text = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
            start, length = (rows.field(c).to_numpy().astype(np.int64) for c in ("start", "length"))
            hashes = words.hashes[ragged(words.first[text] + start, length)].view(np.int64)
            ends = np.concatenate([[0], np.cumsum(length)]).astype(np.int32)
            yield pa.record_batch([*(rows.field(c) for c in ("anchor", "content", "times", "kinds")),
                                   pa.ListArray.from_arrays(ends, hashes)], names=["anchor", "content", "times", "kinds", "words"])

    shared = materialize(texts.dropDuplicates(["row"]).join(wanted.hint("shuffle_hash"), "row").select("text", "wanted").mapInArrow(
        read, "anchor long, content long, times long, kinds long, words array<long>"), "shared")
    spans_schema = "anchor long, content long, spans array<int>"

    def match(table: pa.Table) -> pa.Table:
        table = table.sort_by("anchor")
        anchor = table["anchor"].to_numpy()
        cuts = np.concatenate([[0], np.flatnonzero(np.diff(anchor)) + 1, [len(anchor)]])
        words, times, spans = table["words"], table["times"].to_pylist(), []
        for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            spans += match_shard(words.slice(a, b - a).to_pylist(), times[a:b], window)
        return pa.table({"anchor": table["anchor"], "content": table["content"], "spans": pa.array(spans, pa.list_(pa.int32()))})

    shards = F.pmod(F.xxhash64("anchor"), F.lit(SPREAD))
    matched = shared.where(F.col("kinds") <= SHARD_LIMIT).groupBy(shards).applyInArrow(match, spans_schema)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("words").value_lengths().to_numpy().astype(np.int64)
            hashes = PassageHash(batch.column("words").flatten().to_numpy().view(np.uint64))
            row = np.repeat(np.arange(len(sizes)), sizes - window + 1)
            start = ragged(0 * sizes, sizes - window + 1)
            at = (np.cumsum(sizes) - sizes)[row] + start
            kept = batch.select(["anchor", "content", "times"]).take(pa.array(row))
            yield pa.record_batch([*kept.columns, pa.array(start.astype(np.int32)), pa.array(hashes.of(at, at + window).view(np.int64))],
                                  names=["anchor", "content", "times", "start", "hash"])

    windows = materialize(shared.where(F.col("kinds") > SHARD_LIMIT).mapInArrow(
        split, "anchor long, content long, times long, start int, hash long"), "windows")
    twice = windows.groupBy("anchor", "hash").agg(F.sum("times").alias("n")).where("n > 1").select("anchor", "hash")
    counted = windows.join(twice, ["anchor", "hash"]).groupBy("anchor", "content").agg(
        F.flatten(F.collect_list(F.array("start", F.col("start") + window))).alias("spans"))
    whole = kinds.where("times > 1").select("anchor", "content", F.array(F.lit(0), F.col("place.length")).alias("spans"))
    partial = matched.unionByName(counted).where(F.size("spans") > 0).join(
        kinds.where("times > 1").select("anchor", "content"), ["anchor", "content"], "left_anti")
    found = places.join(whole.unionByName(partial), ["anchor", "content"])
    return found.groupBy("row").agg(F.flatten(F.collect_list(
        F.transform("spans", lambda x: x + F.col("start")))).alias("spans"))


def kept_text(text: str | None, spans: list[int] | None, spacing: bool) -> tuple[bytes, int, int]:
    """The text without its spans of words, the words before and those removed."""
    raw = (text or "").encode()
    if not spans:
        words = raw.split()
        return raw if spacing else b" ".join(words), len(words), 0
    words = words_of(np.frombuffer(raw, np.uint8), np.array([0, len(raw)]))
    count = len(words.starts)
    edges = np.zeros(count + 1, np.int64)
    np.add.at(edges, spans[::2], 1)
    np.add.at(edges, spans[1::2], -1)
    keep = np.flatnonzero(np.cumsum(edges[:-1]) == 0)
    ends = np.append(words.starts[1:], len(raw)) if spacing else words.ends
    parts = [raw[a:b] for a, b in zip(words.starts[keep].tolist(), ends[keep].tolist())]
    return (b"" if spacing else b" ").join(parts), count, count - len(keep)


def remove_repeated_spans(docs: DataFrame, window: int = 50, spacing: bool = True) -> DataFrame:
    """Removes every word of ``docs`` (doc_id, text, any other columns) that
    lies in a passage of ``window`` words which also starts anywhere else, in
    the same document or another.

    Passages are judged on the input: all copies go.  Keeps all columns, with
    the other words as text, and adds n_words and n_removed.  Without
    ``spacing``, the words are joined by one space.  Null and empty texts become
    empty.  Every row counts as a document: one that is there twice as two
    copies, different texts under one doc_id or none each for themselves.
    Columns named n_words or n_removed are replaced.
    """
    others = [c for c in docs.columns if c not in ("n_words", "n_removed")]
    docs = docs.select(*others)
    keyed = docs.withColumn("_row", F.struct("doc_id", F.xxhash64("text").alias("text")))
    spans = repeated_spans(keyed.select(F.col("_row").alias("row"), "text"), window).toDF("_row", "_spans")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            texts, total, removed = zip(*(kept_text(t, spans, spacing) for t, spans in zip(
                batch.column("text").to_pylist(), batch.column("_spans").to_pylist())))
            columns = [pa.array(texts, pa.binary()).cast(pa.string()) if c == "text" else batch.column(c) for c in others]
            yield pa.record_batch([*columns, pa.array(total, pa.int64()), pa.array(removed, pa.int64())],
                                  names=[*others, "n_words", "n_removed"])

    schema = docs.schema.add("n_words", "long").add("n_removed", "long")
    return keyed.join(spans.hint("shuffle_hash"), "_row", "left").drop("_row").mapInArrow(remove, schema)
