"""Whitens integer vectors onto their leading principal components.

Sums and products are taken over whole numbers, after subtracting the rounded
mean, so they are exact and the same however the rows are spread.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kelpie.llm.spectrum import leading_eigenpairs
from kelpie.session import materialize

EXACT = 2 ** 53  # whole numbers up to here are exact as doubles


def matrix_of(batch: pa.RecordBatch) -> np.ndarray:
    """The batch's vectors, all of one length, as rows."""
    return batch.column("vector").flatten().to_numpy().reshape(batch.num_rows, -1)


def exact_products(rows: np.ndarray) -> np.ndarray:
    """rows' x rows over whole numbers, exact for entries of any size."""
    peak = int(np.abs(rows).max(initial=1)) or 1
    block = EXACT // peak ** 2
    if not block:
        return rows.astype(object).T @ rows.astype(object)
    parts = (rows[i:i + block].astype(float) for i in range(0, len(rows), block))
    return sum((p.T @ p).astype(np.int64).astype(object) for p in parts)


def exact_sum(vectors: DataFrame, measure: Callable[[np.ndarray], np.ndarray]) -> list[int]:
    """Entrywise sum of what ``measure`` finds in each batch.  Every task
    sends one value per entry."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            found = measure(matrix_of(batch)).ravel()
            total = found if total is None else total + found
        if total is not None:
            yield pa.record_batch({"entry": pa.array(range(len(total)), pa.int32()),
                                   "value": pa.array(map(Decimal, total.tolist()), pa.decimal128(38, 0))})

    parts = vectors.mapInArrow(partial, "entry int, value decimal(38, 0)")
    sums = parts.groupBy("entry").agg(F.sum("value").cast("decimal(38, 0)").alias("value")).orderBy("entry")
    return [int(r.value) for r in sums.collect()]


def whiten(rows: DataFrame, components: int = 16) -> DataFrame:
    """Projects the vectors of ``rows`` (id, vector array<long>) on the unit
    eigenvectors of their covariance, scaled to variance 1.

    The covariance is that of the distinct vectors, so copies don't count.
    Rows with a null or empty vector, or a null in it, take no part; neither do
    those whose vector is not as long as most.  Returns for each other row
    and component, numbered from 1 by falling variance: id, component, n (the
    distinct vectors), deviation (n^2 times the squared distance from the mean,
    exact; null beyond 64 bits), whitened, explained (the component's share of
    all variance) and identity_error (how far the whitened vectors' covariance
    is from the identity).  Directions without variance are left out.
    """
    usable = rows.select("id", "vector").where("size(vector) > 0 and not exists(vector, x -> x is null)")
    lengths = usable.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    schema = T.StructType([usable.schema["id"]]).add("component", "integer").add("n", "long").add("deviation", "long")
    schema = schema.add("whitened", "double").add("explained", "double").add("identity_error", "double")
    if lengths is None:
        return rows.sparkSession.createDataFrame([], schema)
    usable = usable.where(F.size("vector") == lengths["size"])
    distinct = materialize(usable.select("vector").distinct(), "vectors")
    n = distinct.count()
    sums = exact_sum(distinct, lambda x: x.astype(object).sum(axis=0))
    middle = np.array([(2 * s + n) // (2 * n) for s in sums])
    rest = np.array([s - n * int(m) for s, m in zip(sums, middle)], object)

    products = np.array(exact_sum(distinct, lambda x: exact_products(x - middle)), object).reshape(len(sums), -1)
    scaled = n * products - np.outer(rest, rest)
    covariance = np.array([[int(v) / n ** 2 for v in row] for row in scaled])
    variances, vectors = leading_eigenpairs(covariance, components)
    real = variances > 1e-12 * max(variances[0], 1e-290)
    scale, explained = vectors[:, real] / np.sqrt(variances[real]), variances[real] / np.trace(covariance)
    shift = (rest / n).astype(float)

    def project(x: np.ndarray) -> np.ndarray:
        return (x - middle - shift) @ scale

    error = _identity_error(distinct, project, n, scale.shape[1])

    def distances(x: np.ndarray) -> pa.Array:
        centred, off = x - middle, int(max(map(abs, rest)))
        if (n * int(np.abs(centred).max(initial=0)) + off) ** 2 * x.shape[1] < 2 ** 63:
            return pa.array(((n * centred - rest.astype(np.int64)) ** 2).sum(axis=1))
        exact = ((n * centred.astype(object) - rest) ** 2).sum(axis=1)
        return pa.array([v if v < 2 ** 63 else None for v in exact], pa.int64())

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, k = matrix_of(batch), scale.shape[1]
            at = pa.array(np.repeat(np.arange(len(x)), k))
            yield pa.record_batch([
                batch.column("id").take(at), np.tile(np.arange(1, k + 1, dtype=np.int32), len(x)), np.full(len(x) * k, n),
                distances(x).take(at), project(x).ravel(), np.tile(explained, len(x)), np.full(len(x) * k, error)],
                names=schema.names)

    return usable.mapInArrow(apply, schema)


def _identity_error(distinct: DataFrame, project: Callable[[np.ndarray], np.ndarray], n: int, k: int) -> float:
    """Largest entry of the projected vectors' covariance minus the identity."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k + 1, k))
        for batch in batches:
            w = project(matrix_of(batch))
            total += np.vstack([w.T @ w, w.sum(axis=0)])
        yield pa.record_batch({"entry": np.arange(total.size, dtype=np.int32), "value": total.ravel()})

    sums = distinct.mapInArrow(partial, "entry int, value double").groupBy("entry").agg(F.sum("value")).orderBy("entry")
    found = np.array([r[1] for r in sums.collect()]).reshape(k + 1, k) / n
    return float(np.abs(found[:k] - np.outer(found[k], found[k]) - np.eye(k)).max(initial=0))
