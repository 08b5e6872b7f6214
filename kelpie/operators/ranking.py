"""Top-k and ranking operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """First ``k`` rows of each group in ``order``, numbered 1..k.

    Filtering directly on ``row_number`` lets Spark plan a partial
    ``WindowGroupLimit`` before the shuffle, so each map task sends at most
    ``k`` rows per group and a hot group costs no more than any other.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def leaderboard(df: DataFrame, rating: str, order: Sequence[Column], k: int = 10) -> DataFrame:
    """Top ``k`` rows by ``order`` after dropping null and zero ratings."""
    rated = df.where(F.col(rating).isNotNull() & (F.col(rating) != 0))
    return rated.orderBy(*order).limit(k)


def rank_by_points(df: DataFrame, key: str, points: str, rank_col: str = "rank") -> DataFrame:
    """Competition rank within ``key``: 1 + rows of the key with strictly
    more points.

    Computed from a histogram of (key, points), which is small however many
    rows a key holds, then joined back: no window over a whole key.
    """
    hist = df.groupBy(key, points).agg(F.count(F.lit(1)).alias("_n"))
    above = Window.partitionBy(key).orderBy(F.col(points).desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    ranks = hist.select(key, points,
                        (F.coalesce(F.sum("_n").over(above), F.lit(0)) + 1).cast("int").alias(rank_col))
    return df.join(ranks, [key, points])
