"""Near-duplicate groups by SuperMinHash, banding and union-find.

A document's set of shingles (runs of words) is sketched by SuperMinHash: every
element visits the places of the signature in its own order and offers its
rank there, so that the places are correlated and estimate with less variance
than independent minima.  Once every place is taken, later ranks cannot win
and the document is done, for long texts after one or two ranks.

Documents with equal sets are one class.  Classes that agree in a band of the
signature meet in a bucket, where all are compared with its smallest member.
Members that are then still apart are compared with each other, so a link
that runs past the smallest member is not lost either.  Every link is
confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kelpie.llm.components import components
from kelpie.llm.text import flat_bytes, mix, text_slices, words_of
from kelpie.session import materialize

PLACES = 256
ROWS = 6
BANDS = PLACES // ROWS
BLOCK = 512
SPREAD = 512


def shingle_sets(batch: pa.RecordBatch, size: int) -> list[np.ndarray]:
    """Sorted hashes of the distinct runs of ``size`` words of every text; a
    shorter text is one run, a text without words has none."""
    words = words_of(*flat_bytes(batch.column("text")), lower=True)
    h = words.hashes
    runs = h.copy()
    for k in range(1, min(size, len(h))):
        runs[:len(h) - k] = mix(runs[:len(h) - k] * np.uint64(3) + h[k:])
    sets = []
    for first, stop in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if 0 < stop - first < size:
            one = np.uint64(xxhash.xxh3_64_intdigest(h[first:stop].tobytes()))
            sets.append(np.array([one], np.uint64))
        else:
            sets.append(np.unique(runs[first:max(first, stop - size + 1)]))
    return sets


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """SuperMinHash signatures, one row per set.  An element's order of the
    places is an arithmetic sequence modulo their number."""
    values = np.concatenate([np.zeros(0, np.uint64), *sets])
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets]) * PLACES
    place, step = (values & np.uint64(PLACES - 1)).astype(np.int64), (values >> np.uint64(8)).astype(np.int64) | 1
    out = np.full(len(sets) * PLACES, 1 << 62, np.int64)
    for rank in range(PLACES):
        offer = (mix(values + np.uint64(rank * 0x632BE59BD9B4E019 & (1 << 64) - 1)) >> np.uint64(16)).astype(np.int64)
        np.minimum.at(out, row + (place & PLACES - 1), offer + (rank << 48))
        open_ = out.reshape(-1, PLACES).max(axis=1) == 1 << 62
        left = open_[row // PLACES]
        if not left.any():
            break
        values, row, place, step = values[left], row[left], place[left] + step[left], step[left]
    return out.reshape(-1, PLACES)


def sketch(docs: DataFrame, size: int) -> DataFrame:
    """doc_id, n_shingles, a digest of the set and the hashes of its bands."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sets = shingle_sets(batch, size)
            rows = signatures(sets).view(np.uint64)[:, :ROWS * BANDS].reshape(-1, BANDS, ROWS)
            keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), rows.shape[:2])
            for k in range(ROWS):
                keys = mix(keys * np.uint64(3) + rows[:, :, k])
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "n_shingles": pa.array(map(len, sets), pa.int64()),
                "digest": pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                "bands": pa.ListArray.from_arrays(np.arange(len(sets) + 1, dtype=np.int32) * BANDS, keys.ravel().view(np.int64))})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        work, f"doc_id {id_type}, n_shingles long, digest binary, bands array<long>")


def full_sets(ids: DataFrame, docs: DataFrame, size: int) -> DataFrame:
    """(doc_id, set) with the whole sorted set of each document in ``ids``."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sets = shingle_sets(batch, size)
            ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "set": pa.ListArray.from_arrays(
                ends, np.concatenate([np.zeros(0, np.uint64), *sets]).view(np.int64))})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return materialize(docs.select("doc_id", "text").join(ids, "doc_id", "left_semi").dropDuplicates(["doc_id"])
                       .mapInArrow(work, f"doc_id {id_type}, set array<long>"), "sets")


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Of the pairs (a, b), those whose full sets are similar enough."""
    both = (pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("set").alias("set_a")), "a")
            .join(sets.select(F.col("doc_id").alias("b"), F.col("set").alias("set_b")), "b"))
    shared = F.size(F.array_intersect("set_a", "set_b"))
    union = F.size("set_a") + F.size("set_b") - shared
    return materialize(both.where(100 * shared >= percent * union).select("a", "b"), "confirmed")


def block_pairs(apart: DataFrame) -> DataFrame:
    """Cells of two blocks each, in which a bucket's members meet.

    ``apart`` has bucket, rep, component, main (the bucket's largest component),
    members (their number) and outside (how many are not in main).  Both kinds
    of members are cut into blocks of about ``BLOCK``.  Each block of outside
    members meets itself, the others and those of the main component, which need
    not meet each other.  Returns cell, rep, component, left and right: the
    sides of the cell on which the member stands, both if a block meets itself.
    """
    is_outside = F.col("component") != F.col("main")
    outer = F.ceil(F.col("outside") / BLOCK).cast("int")
    inner = F.ceil((F.col("members") - F.col("outside")) / BLOCK).cast("int")
    place = F.xxhash64("rep")
    own = F.when(is_outside, F.pmod(place, outer)).otherwise(outer + F.pmod(place, inner)).cast("int")
    others = F.sequence(F.lit(0), F.when(is_outside, outer + inner).otherwise(outer) - 1)
    met = apart.select("bucket", "rep", "component", own.alias("own"), F.explode(others).alias("other"))
    return met.select(F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias("cell"), "rep", "component",
                      (F.col("own") <= F.col("other")).alias("left"), (F.col("own") >= F.col("other")).alias("right"))


def links_across(apart: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between members of a bucket that are in different components.

    ``apart`` is that of ``block_pairs``.  In each cell, one link for each
    member and component comes back, however many there are.
    """
    id_type = sets.schema["doc_id"].dataType.simpleString()
    cells = materialize(block_pairs(apart), "cells")
    # A task's share holds about two blocks, however many cells there are
    spread = max(SPREAD, cells.count() // (2 * BLOCK))
    rows = cells.join(sets.withColumnRenamed("doc_id", "rep"), "rep")

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("cell").combine_chunks()
        cell, rep, component, left, right = (
            table[c].to_numpy() for c in ("cell", "rep", "component", "left", "right"))
        sizes = pc.list_value_length(table["set"]).to_numpy().astype(np.int64)
        values, ends = table["set"].combine_chunks().flatten().to_numpy(), np.concatenate([[0], np.cumsum(sizes)])
        cuts = np.concatenate([[0], np.flatnonzero(np.diff(cell)) + 1, [len(cell)]]).tolist()
        found = []
        for a, b in zip(cuts[:-1], cuts[1:]):
            distinct, ids = np.unique(values[ends[a]:ends[b]], return_inverse=True)
            begins = ends[a:b] - ends[a]
            for x in np.flatnonzero(left[a:b]).tolist():
                mine = np.zeros(len(distinct), np.int64)
                mine[ids[begins[x]:begins[x] + sizes[a + x]]] = 1
                shared = np.add.reduceat(mine[ids], begins)
                close = 100 * shared >= percent * (sizes[a:b] + sizes[a + x] - shared)
                other = np.flatnonzero(close & right[a:b] & (component[a:b] != component[a + x]))
                _, one = np.unique(component[a:b][other], return_index=True)
                found += [(rep[a + x], rep[a + y]) for y in other[one]]
        first, second = zip(*found) if found else ((), ())
        return pa.table({"a": pa.array(first, table["rep"].type), "b": pa.array(second, table["rep"].type)})

    return materialize(rows.groupBy(F.pmod("cell", F.lit(spread))).applyInArrow(
        compare, f"a {id_type}, b {id_type}").distinct(), "across")


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Groups documents (doc_id, text) that are linked by similar word runs.

    Two documents are linked if their sets of runs of ``size`` words share at
    least ``percent`` hundredths of their union (A-Z in lower case).  Returns
    per row doc_id, n_shingles and component_id, the smallest doc_id that can
    be reached over links.  Texts without words, null ones too, are linked
    with nothing; a repeated doc_id is the same document.
    """
    known = materialize(sketch(docs, size), "sketches")
    classes = materialize(known.where("n_shingles > 0").groupBy("digest").agg(
        F.min("doc_id").alias("rep"), F.first("bands").alias("bands")), "classes")
    members = classes.select("rep", F.explode("bands").alias("bucket"))
    buckets = members.groupBy("bucket").agg(F.min("rep").alias("first"), F.count(F.lit(1)).alias("members")).where("members > 1")
    met = materialize(members.join(buckets.drop("members"), "bucket"), "met")
    with_first = met.where("rep != first").select(F.col("first").alias("a"), F.col("rep").alias("b")).distinct()
    sets = full_sets(met.select(F.col("rep").alias("doc_id")).distinct(), docs, size)
    links = confirmed(with_first, sets, percent)

    # Buckets whose members are not all in one component yet
    near = components(links).withColumnRenamed("node", "rep")
    placed = met.join(near, "rep", "left").withColumn("component", F.coalesce("component", "rep"))
    shares = placed.groupBy("bucket", "component").agg(F.count(F.lit(1)).alias("n"))
    split = shares.groupBy("bucket").agg(F.count(F.lit(1)).alias("parts"), F.max_by("component", F.struct("n", "component")).alias("main"),
                                         F.sum("n").alias("members"), (F.sum("n") - F.max("n")).alias("outside")
                                         ).where("parts > 1 and members > 2")
    apart = materialize(placed.join(split, "bucket").where("rep != first").select(
        "bucket", "rep", "component", "main", "members", "outside"), "apart")
    more = links_across(apart, sets, percent)
    if not more.isEmpty():
        near = components(links.unionByName(more)).withColumnRenamed("node", "rep")

    named = classes.select("digest", "rep").join(near, "rep", "left").select(
        "digest", F.coalesce("component", "rep").alias("component"))
    return known.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("digest")).alias("digest")).join(
        named, "digest", "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
