"""Reversible line deduplication with an index that grows and shrinks.

The index holds three tables:

* ``references``: which document holds which line key, each pair once;
* ``counts``: the exact number of documents and the smallest doc_id per key;
* ``filters``: one cuckoo filter per shard of keys.

Documents can be inserted and deleted at any time.  An insertion only adds
rows: the filters tell which keys of a batch are surely new, so that only the
others are looked up among the stored counts, and a key met again gets a
further row with its new total.  Only filters of shards with new keys are
written again.  A deletion takes fingerprints out; lines come back once the
other documents that held them are gone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kelpie.llm.text import text_slices
from kelpie.session import materialize

SPACES = b" \t\n\r\x0b\x0c"
SHARDS = 64  # at least; more once a shard would hold over SHARD_KEYS keys
SHARD_KEYS = 1 << 20
SLOTS = 4
KICKS = 500


class CuckooFilter:
    """Approximate set of 64-bit hashes that supports deletion.

    Each 16-bit fingerprint lies in one of two buckets of four slots; the
    other bucket follows from the fingerprint.  There are no false negatives.
    """

    def __init__(self, table: np.ndarray):
        self.table = table

    @classmethod
    def empty(cls, expected: int) -> CuckooFilter:
        buckets = 1 << max(3, int(np.ceil(np.log2(max(1, expected) / (SLOTS * 0.8)))))
        return cls(np.zeros((buckets, SLOTS), np.uint16))

    @classmethod
    def load(cls, data: bytes) -> CuckooFilter:
        return cls(np.frombuffer(data, np.uint16).reshape(-1, SLOTS).copy())

    def dump(self) -> bytes:
        return self.table.tobytes()

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        marks = ((hashes >> np.uint64(48)) | np.uint64(1)).astype(np.uint16)
        return marks, (hashes & np.uint64(len(self.table) - 1)).astype(np.int64)

    def _other(self, marks: np.ndarray, buckets: np.ndarray) -> np.ndarray:
        return buckets ^ ((marks.astype(np.int64) * 0x5BD1E995) & (len(self.table) - 1))

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        marks, first = self._places(hashes)
        second = self._other(marks, first)
        return ((self.table[first] == marks[:, None]) | (self.table[second] == marks[:, None])).any(axis=1)

    def insert(self, hashes: np.ndarray) -> bool:
        """Adds distinct hashes; false if the filter is too full for them."""
        marks, buckets = self._places(hashes)
        draw = np.random.default_rng(0)
        for kick in range(KICKS):
            _, one = np.unique(buckets, return_index=True)  # one per bucket at a time
            free = self.table[buckets[one]] == 0
            fits = free.any(axis=1)
            put = one[fits]
            self.table[buckets[put], free[fits].argmax(axis=1)] = marks[put]
            stuck = one[~fits]
            slot = draw.integers(0, SLOTS, len(stuck))
            if kick:  # both buckets are full: push another fingerprint out
                self.table[buckets[stuck], slot], marks[stuck] = marks[stuck], self.table[buckets[stuck], slot].copy()
            buckets[stuck] = self._other(marks[stuck], buckets[stuck])
            left = np.ones(len(marks), bool)
            left[put] = False
            marks, buckets = marks[left], buckets[left]
            if not len(marks):
                return True
        return False

    def delete(self, hashes: np.ndarray) -> None:
        """Takes out distinct hashes that were inserted before."""
        for mark, first in zip(*self._places(hashes)):
            for bucket in (first, self._other(mark, first)):
                slots = np.flatnonzero(self.table[bucket] == mark)
                if len(slots):
                    self.table[bucket, slots[0]] = 0
                    break


def line_key(line: bytes, least: int) -> bytes | None:
    """Digest of a line without white space at its ends and with A-Z in lower
    case; none if that has fewer than ``least`` characters."""
    key = line.strip(SPACES).lower()
    if len(key) < least or len(key) < 4 * least and len(key.decode()) < least:
        return None
    return xxhash.xxh3_128_digest(key)


def line_references(docs: DataFrame, least: int) -> DataFrame:
    """Each (key, doc_id) once."""
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found = [list({line_key(line, least) for line in (t or "").encode().split(b"\n")} - {None})
                     for t in batch.column("text").to_pylist()]
            rows = np.repeat(np.arange(len(found)), [len(k) for k in found])
            yield pa.record_batch([pa.array([k for ks in found for k in ks], pa.binary()),
                                   batch.column("doc_id").take(pa.array(rows))], names=["key", "doc_id"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return (docs.where("doc_id is not null").select("doc_id", "text")
            .mapInArrow(keys, f"key binary, doc_id {id_type}").distinct())


def _shard(shards: int) -> Column:
    return F.pmod(F.xxhash64("key"), F.lit(shards)).cast("int")


def _count(references: DataFrame) -> DataFrame:
    return references.groupBy("key").agg(F.count(F.lit(1)).alias("documents"), F.min("doc_id").alias("keeper"))


def _hashes(table: pa.Table) -> np.ndarray:
    return np.array([int.from_bytes(k[:8], "little") for k in table["key"].to_pylist()], np.uint64)


def _may_hold(left: pa.Table, right: pa.Table) -> pa.Table:
    """The keys of a batch that the shard's filter may hold; all of them if the
    filter was too small."""
    keys = left.select(["key"])
    if not right.num_rows or not left.num_rows:
        return keys.slice(0, 0)
    stored = right["filter"][0].as_py()
    return keys.filter(pa.array(CuckooFilter.load(stored).contains(_hashes(left)))) if stored else keys


def _enter(capacity: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Puts new keys into the filter of their shard, a new one if it has none."""
    def enter(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows:
            return pa.table({"shard": pa.array([], pa.int32()), "filter": pa.array([], pa.binary())})
        stored = right["filter"][0].as_py() if right.num_rows else CuckooFilter.empty(capacity).dump()
        changed = CuckooFilter.load(stored) if stored else None
        fits = changed is not None and changed.insert(np.unique(_hashes(left)))
        return pa.table({"shard": left["shard"][:1], "filter": pa.array([changed.dump() if fits else None], pa.binary())})

    return enter


def _take_out(left: pa.Table, right: pa.Table) -> pa.Table:
    stored = right["filter"][0].as_py() if left.num_rows and right.num_rows else None
    if not stored:
        return right.select(["shard", "filter"]).slice(0, 0)
    changed = CuckooFilter.load(stored)
    changed.delete(np.unique(_hashes(left)))
    return pa.table({"shard": right["shard"][:1], "filter": pa.array([changed.dump()], pa.binary())})


@dataclass(frozen=True)
class LineIndex:
    """A version of the index; every change gives a new one.

    ``counts`` may hold several rows of a key, one for each insertion that met
    it; the highest number of documents is the present one.
    """

    references: DataFrame
    counts: DataFrame
    filters: DataFrame
    least: int
    shards: int = SHARDS
    capacity: int = 0  # keys that each filter has room for

    @classmethod
    def empty(cls, spark: SparkSession, id_type: str = "bigint", least: int = 10) -> LineIndex:
        return cls(spark.createDataFrame([], f"key binary, doc_id {id_type}"),
                   spark.createDataFrame([], f"key binary, documents long, keeper {id_type}"),
                   spark.createDataFrame([], "shard int, filter binary"), least)

    def _with_filters_changed(self, keys: DataFrame, change: Callable[[pa.Table, pa.Table], pa.Table]) -> DataFrame:
        """Applies a change to the filters of the shards that ``keys`` lie in."""
        dealt = keys.select("key", _shard(self.shards).alias("shard"))
        changed = materialize(dealt.groupBy("shard").cogroup(self.filters.groupBy("shard"))
                              .applyInArrow(change, "shard int, filter binary"), "filters")
        return self.filters.join(F.broadcast(changed.select("shard")), "shard", "left_anti").unionByName(changed)

    def _with_room(self, keys: int) -> LineIndex:
        """Builds larger filters, over more shards, once ``keys`` more would not fit."""
        needed = self.counts.count() + keys
        if needed <= self.shards * self.capacity:
            return self
        shards = max(self.shards, -(-2 * needed // SHARD_KEYS))
        larger = replace(self, shards=shards, capacity=-(-2 * needed // shards), filters=self.filters.limit(0))
        stored = self.counts.select("key").distinct()
        return replace(larger, filters=larger._with_filters_changed(stored, _enter(larger.capacity)))

    def may_hold(self, keys: DataFrame) -> DataFrame:
        """Those of the distinct ``keys`` that need a look at the stored counts."""
        dealt = keys.select("key", _shard(self.shards).alias("shard"))
        return (dealt.groupBy("shard").cogroup(self.filters.groupBy("shard")).applyInArrow(_may_hold, "key binary"))

    def insert(self, docs: DataFrame) -> LineIndex:
        """Adds documents (doc_id, text) that the index does not hold yet."""
        added = materialize(line_references(docs, self.least), "references")
        batch = materialize(_count(added), "batch")
        index = self._with_room(batch.count())
        before = (index.counts.join(index.may_hold(batch), "key").groupBy("key")
                  .agg(F.max("documents").alias("_documents"), F.min("keeper").alias("_keeper")))
        met = materialize(batch.join(before, "key", "left").select(
            "key", (F.col("documents") + F.coalesce("_documents", F.lit(0))).alias("documents"),
            F.least("keeper", "_keeper").alias("keeper"), F.col("_documents").isNull().alias("new")), "counts")
        return replace(index, references=self.references.unionByName(added),
                       counts=self.counts.unionByName(met.drop("new")),
                       filters=index._with_filters_changed(met.where("new"), _enter(index.capacity)))

    def delete(self, docs: DataFrame) -> LineIndex:
        """Takes documents out by doc_id and restores what only they repeated."""
        ids = docs.select("doc_id").distinct()
        gone = materialize(self.references.join(ids, "doc_id", "left_semi").select("key").distinct(), "gone")
        references = materialize(self.references.join(ids, "doc_id", "left_anti"), "references")
        again = materialize(_count(references.join(gone, "key", "left_semi")), "counted-again")
        counts = materialize(self.counts.join(gone, "key", "left_anti").unionByName(again), "counts")
        dropped = gone.join(again, "key", "left_anti")
        return replace(self, references=references, counts=counts,
                       filters=self._with_filters_changed(dropped, _take_out))

    def clean(self, docs: DataFrame) -> DataFrame:
        """Drops from ``docs`` the lines that a document of the index with a
        smaller doc_id holds too; see ``remove_repeated_lines``."""
        others = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
        docs = docs.select(*others)
        least = self.least
        shared = self.counts.where("documents > 1").groupBy("key").agg(F.min("keeper").alias("keeper"))
        drops = (self.references.join(shared, "key").where("doc_id != keeper")
                 .groupBy("doc_id").agg(F.collect_list("key").alias("_drops")))

        def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in text_slices(batches):
                texts, total, dropped = [], [], []
                for text, drops in zip(batch.column("text").to_pylist(), batch.column("_drops").to_pylist()):
                    lines = kept = (text or "").encode().split(b"\n")
                    if drops:
                        gone = set(drops)
                        kept = [line for line in lines if line_key(line, least) not in gone]
                    texts.append(b"\n".join(kept))
                    total.append(len(lines))
                    dropped.append(len(lines) - len(kept))
                columns = [pa.array(texts, pa.binary()).cast(pa.string()) if c == "text" else batch.column(c) for c in others]
                yield pa.record_batch([*columns, pa.array(total, pa.int64()), pa.array(dropped, pa.int64())],
                                      names=[*others, "n_lines", "n_dropped"])

        schema = docs.schema.add("n_lines", "long").add("n_dropped", "long")
        return docs.join(drops.hint("shuffle_hash"), "doc_id", "left").mapInArrow(rewrite, schema)


def remove_repeated_lines(docs: DataFrame, least: int = 10, batches: int = 2) -> DataFrame:
    """Keeps each line of ``least`` characters or more in one document only,
    the one with the smallest doc_id; there, all its copies stay.

    Lines are compared without white space at their ends and without regard to
    the case of A-Z.  Returns all columns of ``docs`` with the shorter text,
    n_lines (before) and n_dropped.  A null or empty text is one empty line.
    Repeated rows are one document; a row without doc_id keeps all lines.  An
    empty table gives an empty one.

    The documents enter the index in ``batches``, which bounds the keys that
    are compared at a time and does not change the result.
    """
    index = LineIndex.empty(docs.sparkSession, docs.schema["doc_id"].dataType.simpleString(), least)
    for batch in range(batches):
        index = index.insert(docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(batches)) == batch))
    return index.clean(docs)
