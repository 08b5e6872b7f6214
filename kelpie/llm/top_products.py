"""Exact search for the largest inner products, by vector length.

Candidates are ordered by length and cut into buckets of similar length.  A
query's k-th best product so far, divided by both lengths, is the cosine that
a vector of the bucket must reach.  Above 1 the whole bucket is passed over.
A high cosine leaves a narrow range for the query's largest coordinate, which
a sorted list of the bucket finds at once (coordinate pruning); a low one only
rules out vectors that are too short (length pruning).  What is left is
verified with full products, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kelpie.session import materialize, scratch_dir

BUCKET = 2_048
QUERY_BLOCK = 8_192
NARROW = 0.6


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """List column as rows; short vectors end in zeros."""
    sizes = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy()
    return out


class Best:
    """The k best (score, id) of every query so far, ties to smaller ids."""

    def __init__(self, queries: np.ndarray, ids: np.ndarray, k: int, floor: np.ndarray | None = None):
        self.queries, self.ids, self.k = queries, ids, k
        self.lengths = np.linalg.norm(queries, axis=1)
        self.main = np.abs(queries).argmax(axis=1) if queries.shape[1] else np.zeros(len(ids), int)
        self.floor = np.full(len(ids), -np.inf) if floor is None else floor.copy()
        self.found = [(np.zeros(0), np.zeros(0, np.int64)) for _ in ids]

    def search(self, vectors: np.ndarray, ids: np.ndarray) -> None:
        """Looks through one bucket of one vector or more.  It is sorted here,
        since a task may read several files one after the other."""
        lengths = np.linalg.norm(vectors, axis=1)
        order = np.argsort(-lengths, kind="stable")
        vectors, ids, lengths = vectors[order], ids[order], lengths[order]
        longest = lengths[0]
        lists: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for q in range(len(self.ids)):
            reach = self.lengths[q] * longest
            floor = self.floor[q] - 1e-9 * abs(self.floor[q])
            if reach < floor:
                continue
            cosine = floor / reach if reach > 0 else -1.0
            if cosine >= NARROW:
                c = self.main[q]
                if c not in lists:
                    unit = vectors[:, c] / np.maximum(lengths, 1e-300)
                    order = np.argsort(unit)
                    lists[c] = order, unit[order]
                order, unit = lists[c]
                own = self.queries[q, c] / self.lengths[q]
                spread = np.sqrt(max(0.0, (1 - cosine ** 2) * (1 - own ** 2))) + 1e-9
                # Farther from the query's own coordinate than the cosine allows
                low = -1.0 if -own >= cosine else own * cosine - spread
                high = 1.0 if own >= cosine else own * cosine + spread
                left = order[np.searchsorted(unit, low - 1e-9):np.searchsorted(unit, high + 1e-9, side="right")]
            elif floor > 0:
                left = slice(0, np.searchsorted(-lengths, -floor / self.lengths[q] * (1 - 1e-9), side="right"))
            else:
                left = slice(None)
            self._keep(q, vectors[left] @ self.queries[q], ids[left])

    def _keep(self, q: int, scores: np.ndarray, ids: np.ndarray) -> None:
        good = (scores >= self.floor[q]) & (ids != self.ids[q])
        if not good.any():
            return
        scores, ids = np.concatenate([self.found[q][0], scores[good]]), np.concatenate([self.found[q][1], ids[good]])
        order = np.lexsort((ids, -scores))[:self.k]
        self.found[q] = scores[order], ids[order]
        if len(order) == self.k:
            self.floor[q] = max(self.floor[q], scores[order[-1]])


def largest_products(vectors: DataFrame, is_query, k: int) -> DataFrame:
    """The k largest inner products of each query with all other rows.

    ``vectors`` has vec_id and vector (array<double> of whole numbers whose
    products stay below 2^53); rows for which ``is_query`` holds are the
    queries.  Returns query_id, rank (from 1), vec_id and score; ties go to
    the smaller vec_id.  Null vectors and those with null or non-finite
    components take no part.  Rows that share a vec_id count once, with the
    first of their vectors in order.  Fewer than k other rows give fewer results.
    """
    spark = vectors.sparkSession
    finite = "forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('Infinity'))"
    rows = vectors.where(f"vector is not null and {finite}").groupBy("vec_id").agg(F.min("vector").alias("vector"))
    rows = rows.withColumn("is_query", is_query)
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    ordered = materialize(rows.withColumn("length", length).repartitionByRange(F.desc("length"), "vec_id")
                          .sortWithinPartitions(F.desc("length"), "vec_id"), "vectors")
    width, count = ordered.agg(F.coalesce(F.max(F.size("vector")), F.lit(0)), F.count_if("is_query")).first()
    longest = ordered.orderBy(F.desc("length"), "vec_id").limit(BUCKET).select("vec_id", "vector").toArrow().combine_chunks()

    def columns(table) -> tuple[np.ndarray, np.ndarray]:
        vector = table.column("vector")
        vector = vector.combine_chunks() if isinstance(vector, pa.ChunkedArray) else vector
        return matrix(vector, width), table.column("vec_id").to_numpy()

    out = scratch_dir(spark, "products")
    schema = "query_id long, vec_id long, score long"
    blocks = max(1, -(-count // QUERY_BLOCK))
    for block in range(blocks):
        own = ordered.where(F.col("is_query") & (F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block))
        queries, query_ids = columns(own.select("vec_id", "vector").toArrow())
        first = Best(queries, query_ids, k)
        if len(longest):
            first.search(*columns(longest))
        shared = spark.sparkContext.broadcast((queries, query_ids, first.floor))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            best = Best(*shared.value[:2], k, shared.value[2])
            for batch in batches:
                for at in range(0, batch.num_rows, BUCKET):
                    best.search(*columns(batch.slice(at, BUCKET)))
            yield pa.record_batch({
                "query_id": np.repeat(best.ids, [len(ids) for _, ids in best.found]),
                "vec_id": np.concatenate([np.zeros(0, np.int64), *(ids for _, ids in best.found)]),
                "score": np.concatenate([np.zeros(0), *(s for s, _ in best.found)]).astype(np.int64)})

        found = ordered.select("vec_id", "vector").mapInArrow(search, schema)
        top = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("lost"), "vec_id"))), 1, k)
        (found.groupBy("query_id").agg(top.alias("top")).select("query_id", F.posexplode("top"))
         .select("query_id", (F.col("pos") + 1).alias("rank"), "col.vec_id", (-F.col("col.lost")).alias("score"))
         .write.mode("append").parquet(out))
    return spark.read.schema("query_id long, rank int, vec_id long, score long").parquet(out)
