"""Row comparison helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
import math


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    def part(x):
        if isinstance(x, float):
            x = round(x, 4)
        return (x is None, str(type(x)), x if not isinstance(x, tuple) else str(x))
    return tuple(part(x) for x in row)


def normalized(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def _close(u, w) -> bool:
    if isinstance(u, float) and isinstance(w, float):
        return math.isclose(u, w, rel_tol=1e-6, abs_tol=1e-6)
    if isinstance(u, tuple) and isinstance(w, tuple):
        return len(u) == len(w) and all(_close(a, b) for a, b in zip(u, w))
    return u == w


def assert_same_rows(spark_rows, other_rows):
    a, b = normalized(spark_rows), normalized(other_rows)
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    for x, y in zip(a, b):
        assert len(x) == len(y)
        for u, w in zip(x, y):
            assert _close(u, w), (x, y)
