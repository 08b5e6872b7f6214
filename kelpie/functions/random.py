"""Seeded pseudo-random draws that depend only on a row's key and a seed.

``rand()`` depends on how rows are partitioned; these do not, so a split or
a sample is the same however the input is laid out and after any retry.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_53 = float(1 << 53)


def seeded_hash(seed: int, *cols: Column | str) -> Column:
    """64-bit hash of the seed and the given columns."""
    return F.xxhash64(F.lit(int(seed)), *[F.col(c) if isinstance(c, str) else c for c in cols])


def seeded_uniform(seed: int, *cols: Column | str) -> Column:
    """Uniform draw in [0, 1) from the top 53 bits of ``seeded_hash``."""
    return F.shiftrightunsigned(seeded_hash(seed, *cols), 11).cast("double") / _TWO_53
