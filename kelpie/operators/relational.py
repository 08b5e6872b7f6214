"""Relational building blocks: projection, filters, distinct values, group
means, extreme rows, unions, sorts and global row numbers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kelpie.operators.scan import assign_ids


def project(df: DataFrame, keep: Sequence[str] | None = None, drop: Sequence[str] = (),
            rename: dict[str, str] | None = None, literals: dict[str, object] | None = None) -> DataFrame:
    """Select, drop, rename and add constant columns."""
    out = df.select(*keep) if keep else df
    out = out.drop(*drop)
    for old, new in (rename or {}).items():
        out = out.withColumnRenamed(old, new)
    for name, value in (literals or {}).items():
        out = out.withColumn(name, F.lit(value))
    return out


def filter_rows(df: DataFrame, predicate: Column | str) -> DataFrame:
    """Rows satisfying a predicate (pushed to the scan where possible)."""
    return df.where(predicate)


def distinct_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct combinations of ``cols``; nulls compare equal."""
    return df.select(*cols).distinct()


def group_mean(df: DataFrame, keys: Sequence[str], col: str, name: str = "mean") -> DataFrame:
    """Mean of ``col`` per group (partial aggregation before the shuffle)."""
    return df.groupBy(*keys).agg(F.avg(col).alias(name))


def column_extrema(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row with the minimum and maximum of each column."""
    aggs = []
    for c in cols:
        aggs += [F.min(c).alias(f"min_{c}"), F.max(c).alias(f"max_{c}")]
    return df.agg(*aggs)


def extreme_rows(df: DataFrame, col: str) -> DataFrame:
    """All rows whose ``col`` equals its global minimum or maximum, ties kept.

    The two bounds are scalar subqueries, so no cross join is planned.
    """
    lo = df.select(F.min(col)).scalar()
    hi = df.select(F.max(col)).scalar()
    return df.where((F.col(col) == lo) | (F.col(col) == hi))


def union_all(*dfs: DataFrame) -> DataFrame:
    """Concatenation by column name; duplicates kept."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return out


def union_distinct(*dfs: DataFrame) -> DataFrame:
    """SQL ``UNION``: concatenation with duplicates removed."""
    return union_all(*dfs).distinct()


def sort_rows(df: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Total sort on several keys with mixed directions."""
    return df.orderBy(*keys)


def head(df: DataFrame, n: int, order: Sequence[Column | str]) -> DataFrame:
    """First ``n`` rows in ``order`` (a top-k, not a full sort)."""
    return df.orderBy(*order).limit(n)


def number_rows(df: DataFrame, order: Sequence[str | Column], name: str,
                prepare: dict[str, Column] | None = None) -> DataFrame:
    """Global 1-based position in ascending ``order``.

    ``prepare`` adds helper sort columns (for descending or null-last keys);
    they are dropped afterwards.  The numbering is a range-partitioned scan,
    never a single-partition window.
    """
    prepared = df
    for col_name, expr in (prepare or {}).items():
        prepared = prepared.withColumn(col_name, expr)
    order_names = [o if isinstance(o, str) else None for o in order]
    extra = {}
    for i, o in enumerate(order):
        if order_names[i] is None:
            extra[f"_order_{i}"] = o
            order_names[i] = f"_order_{i}"
    for col_name, expr in extra.items():
        prepared = prepared.withColumn(col_name, expr)
    numbered = assign_ids(prepared, order_names, name)
    return numbered.drop(*(prepare or {}).keys(), *extra.keys())
