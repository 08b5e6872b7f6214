"""Profiling and feature preparation over feature tables.

Statistics are single aggregations over all columns at once; the few
numbers they yield are brought to the driver and applied as literals, so the
scaled or filtered table is produced in one more narrow pass with no join.
Splits, shuffles and draws use seeded hashes of the row key, so they do not
depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kelpie.functions.random import seeded_uniform
from kelpie.operators.scan import assign_ids
from kelpie.session import materialize


def _is_float(df: DataFrame, col: str) -> bool:
    return isinstance(df.schema[col].dataType, (T.DoubleType, T.FloatType))


def present(df: DataFrame, col: str) -> Column:
    """The value, or null when it is null or NaN."""
    c = F.col(col)
    return F.when(~F.isnan(c), c) if _is_float(df, col) else c


def missing_profile(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Missing count and percent per column (null, or NaN for floating
    columns), plus a '*' row with the grand total over all cells."""
    cols = list(cols or df.columns)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in cols:
        miss = F.col(c).isNull() | F.isnan(c) if _is_float(df, c) else F.col(c).isNull()
        aggs.append(F.count_if(miss).alias(c))
    counts = df.agg(*aggs)
    rows = counts.select("_rows", F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("long").alias("missing"))
        for c in cols])))
    per_col = rows.select("column_name", "missing",
                          (F.col("missing") * 100.0 / F.col("_rows")).alias("percent"))
    total = rows.groupBy().agg(F.sum("missing").cast("long").alias("missing"),
                               F.first("_rows").alias("_rows"))
    total = total.select(F.lit("*").alias("column_name"), "missing",
                         (F.col("missing") * 100.0 / (F.col("_rows") * len(cols))).alias("percent"))
    return per_col.unionByName(total)


def column_stats(df: DataFrame, cols: Sequence[str], *, sample_sd: bool = True) -> dict[str, dict]:
    """Mean, deviation, min, max and count of present values per column.

    One aggregation job; the result is one row of ``5 * len(cols)`` numbers.
    """
    aggs = []
    for c in cols:
        v = present(df, c)
        aggs += [F.avg(v).alias(f"{c}__mean"),
                 (F.stddev_samp(v) if sample_sd else F.stddev_pop(v)).alias(f"{c}__sd"),
                 F.min(v).alias(f"{c}__min"), F.max(v).alias(f"{c}__max"),
                 F.count(v).alias(f"{c}__n")]
    row = df.agg(*aggs).first().asDict()
    return {c: {k: row[f"{c}__{k}"] for k in ("mean", "sd", "min", "max", "n")} for c in cols}


def outlier_profile(df: DataFrame, cols: Sequence[str], k: float = 3.0) -> DataFrame:
    """Share of all rows strictly outside mean +- k sample deviations.

    The share is rounded half-to-even to three decimals.  A column with
    fewer than two values has a null deviation and no outliers.
    """
    stats = column_stats(df, cols)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in cols:
        m, s = stats[c]["mean"], stats[c]["sd"]
        if s is None or m is None:
            aggs.append(F.lit(0).cast("long").alias(c))
        else:
            v = present(df, c)
            aggs.append(F.count_if((v < m - k * s) | (v > m + k * s)).alias(c))
    counts = df.agg(*aggs)
    return counts.select(F.inline(F.array(*[F.struct(
        F.lit(c).alias("column_name"),
        F.lit(stats[c]["mean"]).cast("double").alias("mean"),
        F.lit(stats[c]["sd"]).cast("double").alias("stddev"),
        F.col(f"`{c}`").cast("long").alias("outliers"),
        F.bround(F.col(f"`{c}`") / F.col("_rows"), 3).alias("share")) for c in cols])))


def class_balance(df: DataFrame, label: str) -> DataFrame:
    """Row count and percent of each label value."""
    counts = df.groupBy(F.col(label).alias("label")).agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy())
    return counts.select("label", "rows", (F.col("rows") * 100.0 / total).alias("percent"))


def minmax_bounds(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple]:
    """Min and max of the present values of each column (one aggregation)."""
    aggs = []
    for c in cols:
        v = present(df, c)
        aggs += [F.min(v).alias(f"{c}__min"), F.max(v).alias(f"{c}__max")]
    row = df.agg(*aggs).first().asDict()
    return {c: (row[f"{c}__min"], row[f"{c}__max"]) for c in cols}


def minmax_apply(df: DataFrame, bounds: dict[str, tuple]) -> DataFrame:
    """``(x - min) / (max - min)`` with fitted bounds; null for missing
    values and constant columns.  Values outside the fitted range fall
    outside [0, 1]."""
    out = df
    for c, (lo, hi) in bounds.items():
        v = present(df, c).cast("double")
        if lo is None or hi is None or hi == lo:
            out = out.withColumn(c, F.lit(None).cast("double"))
        else:
            out = out.withColumn(c, (v - float(lo)) / float(hi - lo))
    return out


def minmax_scale(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Fits min-max bounds on ``df`` and applies them to it."""
    return minmax_apply(df, minmax_bounds(df, cols))


def split_exact(df: DataFrame, key: str, parts: Sequence[tuple[str, int]], seed: int,
                name: str = "split", rest: str = "train") -> DataFrame:
    """Exact-size seeded split: the first ``size`` rows of a seeded
    permutation go to the first part, and so on; the rest to ``rest``.

    The permutation orders rows by a hash of the seed and the key, so it is
    independent of partitioning and storage order.
    """
    ordered = df.withColumn("_u", seeded_uniform(seed, key))
    numbered = assign_ids(ordered, ["_u", key], "_pos")
    label = F.lit(rest)
    for part, size in reversed(list(_cumulative(parts))):
        label = F.when(F.col("_pos") <= size, F.lit(part)).otherwise(label)
    return numbered.withColumn(name, label).drop("_u", "_pos")


def _cumulative(parts: Sequence[tuple[str, int]]):
    total = 0
    for part, size in parts:
        total += size
        yield part, total


def split_random(df: DataFrame, key: str, weights: Sequence[tuple[str, float]], seed: int,
                 name: str = "split") -> DataFrame:
    """Approximate split: a row goes to a part by a seeded draw from its key
    alone, so the split is stable under repartitioning."""
    u = seeded_uniform(seed, key)
    label = F.lit(weights[-1][0])
    bound = 0.0
    bounds = []
    for part, w in weights:
        bound += w
        bounds.append((part, bound))
    for part, b in reversed(bounds[:-1]):
        label = F.when(u < b, F.lit(part)).otherwise(label)
    return df.withColumn(name, label)


def shuffle_batches(df: DataFrame, key: str, size: int, seed: int, epoch: int) -> DataFrame:
    """Seeded permutation of whole rows cut into batches of ``size``.

    Adds ``batch`` (0-based) and ``slot`` (0..size-1); the last batch may be
    short.  Different epochs give different permutations.
    """
    ordered = df.withColumn("_u", seeded_uniform(seed, F.lit(epoch), key))
    numbered = assign_ids(ordered, ["_u", key], "_pos", start=-1)
    return (numbered.withColumn("batch", F.floor(F.col("_pos") / size).cast("long"))
            .withColumn("slot", (F.col("_pos") % size).cast("int")).drop("_u", "_pos"))


def oversample(df: DataFrame, key: str, label: str, seed: int, copy_col: str = "copy") -> DataFrame:
    """Balances two label classes by drawing minority rows with replacement
    until both have exactly the majority's count.

    Originals get ``copy`` 0; draws are numbered 1, 2, ...  The draws are a
    distributed ``range`` joined to the minority rows by a seeded index, so
    neither the draws nor the minority pass through one task.
    """
    spark = df.sparkSession
    counts = {r[0]: r[1] for r in df.groupBy(label).count().collect()}
    out = df.withColumn(copy_col, F.lit(0))
    if len(counts) != 2:
        raise ValueError(f"{label} has {len(counts)} classes; oversampling balances two")
    (minority, m), (_, big) = sorted(counts.items(), key=lambda kv: (kv[1], kv[0]))
    draws = big - m
    if draws == 0:
        return out
    pool = assign_ids(df.where(F.col(label) == minority), [key], "_idx", start=-1)
    picks = spark.range(1, draws + 1).select(
        F.col("id").cast("int").alias(copy_col),
        F.floor(seeded_uniform(seed, F.col("id")) * m).cast("long").alias("_idx"))
    drawn = pool.join(picks, "_idx").drop("_idx")
    return out.unionByName(drawn.select(*out.columns))


def index_labels(df: DataFrame, col: str) -> DataFrame:
    """Each distinct text value with its row count and an index by falling
    frequency, ties by value; null gets no index."""
    counts = (df.select(F.col(col).cast("string").alias("value"))
              .where(F.col("value").isNotNull())
              .groupBy("value").agg(F.count(F.lit(1)).alias("rows")))
    counts = materialize(counts.withColumn("_falling", -F.col("rows")), "label-counts")
    numbered = assign_ids(counts, ["_falling", "value"], "label_index", start=-1)
    return numbered.select("value", "rows", F.col("label_index").cast("int"))


def index_categoricals(df: DataFrame, cols: Sequence[str], max_categories: int = 4) -> DataFrame:
    """Columns with at most ``max_categories`` distinct present values are
    categorical; their values get indices 0, 1, ... in ascending order.

    Distinct (column, value) pairs are found with a distributed aggregation,
    so a continuous column with many values never reaches one task.
    """
    pairs = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), present(df, c).cast("double").alias("value"))
        for c in cols]))).where(F.col("value").isNotNull()).distinct()
    counts = pairs.groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_values"))
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    counts = names.join(counts, "column_name", "left").select(
        "column_name", F.coalesce("distinct_values", F.lit(0)).cast("long").alias("distinct_values"))
    cat = counts.where(F.col("distinct_values") <= max_categories)
    small = pairs.join(cat, "column_name")
    w = Window.partitionBy("column_name").orderBy("value")
    indexed = small.select("column_name", "distinct_values", F.lit(True).alias("categorical"), "value",
                           (F.row_number().over(w) - 1).cast("int").alias("category_index"))
    others = counts.where(F.col("distinct_values") > max_categories).select(
        "column_name", "distinct_values", F.lit(False).alias("categorical"),
        F.lit(None).cast("double").alias("value"), F.lit(None).cast("int").alias("category_index"))
    return indexed.unionByName(others)
