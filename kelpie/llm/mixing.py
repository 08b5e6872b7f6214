"""Mixes the sources of a corpus to target weights by balanced sampling.

How often a source is taken is a whole number of times plus a fraction.  The
fraction is an inclusion probability, which the cube method turns into a
choice of documents: it moves the probabilities of a pool of documents in a
direction that changes neither the expected words nor the expected number of
documents, until one of them is 0 or 1.  Every block of documents so leaves at
most two open ones.  These go on to new blocks, until two for each source are
left, which are drawn at random.
"""

from __future__ import annotations

import random
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kelpie.llm.text import SPACE, flat_bytes, text_slices
from kelpie.operators.scan import assign_ids
from kelpie.session import materialize

BLOCK = 5_000
POOL = 256


def word_counts(docs: DataFrame) -> DataFrame:
    """doc_id, source and size, the number of words, of each text (null: 0)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            data, offsets = flat_bytes(batch.column("text"))
            begins = ~np.append(SPACE[data], True)
            inside = begins.copy()
            begins[1:] &= ~inside[:-1]
            begins[offsets] = inside[offsets]
            before = np.append(0, np.cumsum(begins))
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "source": batch.column("source"),
                                   "size": np.diff(before[offsets])})

    kept = docs.select("doc_id", "source", "text")
    return kept.mapInArrow(count, kept.drop("text").schema.add("size", "long"))


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = 3) -> DataFrame:
    """source, source_size, n_docs and target of each source of ``sizes``.

    The sources in code point order, null last, get the ``weights`` in turn and
    share all words by them.  No target exceeds ``most`` times its source's
    size; what is over goes to the others by weight.
    """
    sources = materialize(sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("n_docs")).withColumn(
        "unnamed", F.col("source").isNull()), "sources")
    place = (F.col("position") - 1) % len(weights) + 1
    sources = materialize(assign_ids(sources, ["unnamed", "source"], "position").withColumn(
        "weight", F.element_at(F.array(*map(F.lit, map(float, weights))), place.cast("int"))), "sources")
    total = sources.agg(F.coalesce(F.sum("source_size"), F.lit(0))).first()[0]
    cap, share, before = F.col("source_size") * float(most), 0.0, None
    while share != before:  # rises until no further source is full
        full = cap < F.col("weight") * share
        taken, open_weight = sources.agg(F.sum(F.when(full, cap)), F.sum(F.when(~full, F.col("weight")))).first()
        before, share = share, (total - (taken or 0.0)) / open_weight if open_weight else share
    return sources.select("source", "source_size", "n_docs", F.least(cap, F.col("weight") * share).alias("target"))


def free_direction(sizes: np.ndarray) -> np.ndarray:
    """A direction in which chances can move without changing the expected
    words and documents: the one closest to moving the largest document alone.
    For two documents it keeps the words only, for one it keeps nothing."""
    if len(sizes) < 3:
        return np.array([sizes[1], -sizes[0]]) if len(sizes) == 2 and sizes.any() else np.array([1.0, -1.0])[:len(sizes)]
    apart = sizes - sizes.mean()
    spread = apart @ apart
    bound = 1 / len(sizes) + (apart ** 2 / spread if spread else 0.0 * apart)  # 1: cannot move at all
    chosen = np.where(bound < 1 - 1e-6, sizes, -1).argmax()
    direction = -1 / len(sizes) - (apart * (apart[chosen] / spread) if spread else 0.0 * apart)
    direction[chosen] += 1
    return direction


def move(chances: np.ndarray, direction: np.ndarray, draw: random.Random) -> np.ndarray:
    """Moves chances along a line or back until one of them is 0 or 1, with
    the odds that keep each one's expected value."""
    room = np.where(direction > 0, 1 - chances, chances), np.where(direction > 0, chances, 1 - chances)
    with np.errstate(divide="ignore"):
        ahead, back = (r / np.abs(direction) for r in room)
    forth = draw.random() * (ahead.min() + back.min()) < back.min()
    limits, way = (ahead, direction) if forth else (back, -direction)
    moved = np.where(limits == limits.min(), way > 0, chances + limits.min() * way)
    return np.where(moved < 1e-12, 0.0, np.where(moved > 1 - 1e-12, 1.0, moved))


class Pool:
    """Documents whose chances are still open, with one draw for all moves."""

    def __init__(self, seed: str):
        self.draw, self.rows = random.Random(seed), []
        self.sizes, self.chances = np.zeros(POOL), np.zeros(POOL)

    def add(self, row: list, size: int, chance: float) -> None:
        self.sizes[len(self.rows)], self.chances[len(self.rows)] = size, chance
        self.rows.append(row)

    def step(self) -> list[tuple[list, float]]:
        """Moves the chances once and takes out the settled documents."""
        n = len(self.rows)
        chances = self.chances[:n] = move(self.chances[:n], free_direction(self.sizes[:n]), self.draw)
        settled = []
        for i in np.flatnonzero((chances == 0) | (chances == 1))[::-1]:
            settled.append((self.rows[i], float(chances[i])))
            end = self.rows.pop()
            if i < len(self.rows):
                self.rows[i], self.sizes[i], self.chances[i] = end, self.sizes[len(self.rows)], self.chances[len(self.rows)]
        return settled


def settle(rows: DataFrame, seed: int) -> DataFrame:
    """Sets ``chance`` to 0 or 1 for all rows of each (source, block) but two
    at most, and for these too where ``last`` is set.

    Long documents are settled first, so that the open ones are short.  Rows
    stream past; a task holds one pool of open ones and those of one batch.
    """
    size, chance, source, block, last = map(rows.columns.index, ("size", "chance", "source", "block", "last"))

    def flight(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, pool, done, schema = None, Pool(""), [], None

        def finish() -> None:
            while pool.rows and (pool.rows[0][last] or len(pool.rows) > 2):
                done.extend(pool.step())
            done.extend(zip(pool.rows, pool.chances.tolist()))

        def settled() -> pa.RecordBatch:
            columns = [list(c) for c in zip(*(r for r, _ in done))]
            columns[chance] = [c for _, c in done]
            done.clear()
            return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

        for batch in batches:
            schema = batch.schema
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if group != (row[source], row[block]):
                    finish()
                    group = row[source], row[block]
                    pool = Pool(f"{seed} {group}")
                pool.add(row, row[size], row[chance])
                if len(pool.rows) == POOL:
                    done.extend(pool.step())
            if done:
                yield settled()
        finish()
        if done:
            yield settled()

    spread = rows.repartition("source", "block").sortWithinPartitions(
        "source", "block", F.desc("size"), F.xxhash64("doc_id", F.lit(seed)), "doc_id")
    return spread.mapInArrow(flight, rows.schema)


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: int = 3, seed: int = 1,
                block: int = BLOCK) -> DataFrame:
    """How many words of each document of ``docs`` (doc_id, source, text) a mix
    takes in which the sources' words come near their targets.

    Returns doc_id, source, size, source_size, target and taken, one row per
    input row; ``taken`` is a whole multiple of ``size``, at most ``most``
    times.  Null texts have no words, null sources are one source.  Equal
    ``seed`` and rows give equal results.  Rows that share a doc_id are sampled
    each for itself, in one block.
    """
    sizes = materialize(word_counts(docs), "sizes")
    targets = source_targets(sizes, weights, most).withColumnRenamed("source", "of")
    rate = F.coalesce(F.try_divide(F.col("target"), F.col("source_size")), F.lit(0.0))
    rows = (sizes.join(targets, F.col("source").eqNullSafe(F.col("of"))).drop("of")
            .withColumn("times", F.floor(rate)).withColumn("chance", rate - F.col("times")))
    kept = [F.col(c) for c in rows.columns if c != "n_docs"]
    settled = rows.where("chance = 0").select(*kept)
    left = rows.where("chance > 0")
    level = 0
    while True:
        blocks = F.ceil(F.col("n_docs") / block)
        found = materialize(settle(left.select("*", F.pmod(F.xxhash64("doc_id", F.lit(seed + level)), blocks).alias("block"),
                                               (blocks == 1).alias("last")), seed + level), "settled")
        settled = settled.unionByName(found.where("chance in (0, 1)").select(*kept))
        left = found.where("chance not in (0, 1)").drop("block", "last")
        if left.isEmpty():
            break
        counts = left.groupBy(F.col("source").alias("of")).agg(F.count("*").alias("n_docs"))
        left = left.drop("n_docs").join(counts, F.col("source").eqNullSafe(F.col("of"))).drop("of")
        level += 1
    return settled.select("doc_id", "source", "size", "source_size", "target",
                          (F.col("size") * (F.col("times") + F.col("chance")).cast("long")).alias("taken"))
