"""Ordered scans that stay parallel when one key holds a large share of rows.

A window partitioned by a key sends every row of that key to one task.  The
scan here cuts the rows, sorted by ``(keys, order)``, into ranges of bounded
size, so a hot key is split across many tasks.  Each range computes its part
of the scan with an ordinary window.  Only keys that lie in several ranges need
running values from the ranges before; a range has at most two of them, its
first and its last, so these values fit a broadcast.  A table of a single range
needs the window alone.

The ranges are written once and read back, so re-running any task after an
executor loss yields the same positions.  The order must be total within a
key: add a unique tiebreaker column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kelpie.session import materialize

_RANGE, _KEY = "_scan_range", "_scan_key"
ROWS_PER_RANGE = 1 << 18


def _carried(spread: DataFrame, totals: Sequence[Column], running: Sequence[Column]) -> DataFrame:
    """What earlier ranges hold of each key that continues in a range: at most
    two rows a range."""
    ends = spread.groupBy(_RANGE).agg(F.min(_KEY).alias("_first"), F.max(_KEY).alias("_last"))
    at_ends = spread.join(F.broadcast(ends), _RANGE).where(F.col(_KEY).isin(F.col("_first"), F.col("_last")))
    return at_ends.groupBy(_RANGE, _KEY).agg(*totals).select(_RANGE, _KEY, *running)


def ordered_scan(df: DataFrame, keys: Sequence[str], order: Sequence[str], *,
                 number: str | None = None,
                 sums: dict[str, Column] | None = None,
                 maxes: dict[str, Column] | None = None,
                 lasts: dict[str, Column] | None = None,
                 exclusive: bool = False,
                 rows_per_range: int | None = None) -> DataFrame:
    """Running values over rows of each key in ascending ``order``.

    ``number`` names a 1-based position column.  ``sums`` and ``maxes`` map an
    output name to the expression accumulated; ``lasts`` keeps the last
    non-null value seen (structs allowed).  With ``exclusive`` the running
    values cover strictly earlier rows only (sums then start at 0, maxes and
    lasts at null); the position is always inclusive.  An empty ``keys`` gives
    one scan over the whole table.  No task sorts many more rows of a key than
    ``rows_per_range``.
    """
    sums, maxes, lasts = dict(sums or {}), dict(maxes or {}), dict(lasts or {})
    if number:
        sums[number] = F.lit(1).cast("long")
    keys, order = list(keys), list(order)
    names = [*sums, *maxes, *lasts]
    rows = df.select("*", *[expr.alias(f"_v_{name}") for name, expr in {**sums, **maxes, **lasts}.items()])
    ranges = -(-df.count() // (rows_per_range or ROWS_PER_RANGE))
    if ranges > 1:
        rows = materialize(
            rows.repartitionByRange(ranges, *keys, *order)
            .withColumn(_RANGE, F.spark_partition_id())
            .withColumn(_KEY, F.struct(F.lit(0).alias("_all"), *keys)), "ranges")

    part = Window.partitionBy(*keys, *([_RANGE] if ranges > 1 else [])).orderBy(*order)

    def scanned(name: str) -> Column:
        last = -1 if exclusive and name != number else Window.currentRow
        value, frame = F.col(f"_v_{name}"), part.rowsBetween(Window.unboundedPreceding, last)
        if name in sums:
            return F.coalesce(F.sum(value).over(frame), F.lit(0))
        return (F.max(value) if name in maxes else F.last(value, ignorenulls=True)).over(frame)

    out = rows.select("*", *[scanned(name).alias(f"_s_{name}") for name in names])
    if ranges > 1:
        known = F.struct(*order)
        before = Window.partitionBy(_KEY).orderBy(_RANGE).rowsBetween(Window.unboundedPreceding, -1)
        totals = [(F.sum if name in sums else F.max)(f"_v_{name}").alias(f"_t_{name}") for name in [*sums, *maxes]]
        totals += [F.max_by(f"_v_{name}", F.when(F.col(f"_v_{name}").isNotNull(), known)).alias(f"_t_{name}")
                   for name in lasts]
        running = [(F.sum if name in sums else F.max)(f"_t_{name}").over(before).alias(f"_c_{name}")
                   for name in [*sums, *maxes]]
        running += [F.last(f"_t_{name}", ignorenulls=True).over(before).alias(f"_c_{name}") for name in lasts]
        out = out.join(F.broadcast(_carried(rows, totals, running)), [_RANGE, _KEY], "left")

    def joined(name: str) -> Column:
        here = F.col(f"_s_{name}")
        if ranges > 1:
            earlier = F.col(f"_c_{name}")
            here = (here + F.coalesce(earlier, F.lit(0)) if name in sums else
                    F.greatest(here, earlier) if name in maxes else F.coalesce(here, earlier))
        return here.alias(name)

    given = [name for name in names if name != number]
    return out.select(*df.columns, *[joined(name) for name in ([number] if number else []) + given])


def assign_ids(df: DataFrame, order: Sequence[str], name: str = "id", start: int | Column = 0,
               keys: Sequence[str] = ()) -> DataFrame:
    """Dense ids ``start + 1, start + 2, ...`` in ``order`` (within ``keys``).

    No task sorts more than a range of rows, so the numbering scales with the
    cluster.  ``start`` may be a literal or a column (e.g. a per-key offset).
    """
    numbered = ordered_scan(df, keys, order, number=name)
    start_col = start if isinstance(start, Column) else F.lit(start)
    return numbered.withColumn(name, (F.col(name) + start_col).cast("long"))
