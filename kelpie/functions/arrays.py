"""Array expressions: softmax, log-softmax, argmax and channel scaling.

They run as Spark higher-order functions on each row's array, with the
maximum subtracted before exponentiation so large scores cannot overflow.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once per row, not per element."""
    return F.get(F.transform(F.array(value), body), 0)


def _exp_sum(a: Column, m: Column) -> Column:
    return F.aggregate(a, F.lit(0.0), lambda acc, x: acc + F.exp(x - m))


def log_sum_exp(a: Column | str) -> Column:
    """ln(sum(exp(a))) computed as max + ln(sum(exp(a - max)))."""
    a = _c(a)
    return _bound(F.array_max(a), lambda m: m + F.log(_exp_sum(a, m)))


def log_softmax(a: Column | str) -> Column:
    a = _c(a)
    return _bound(log_sum_exp(a), lambda lse: F.transform(a, lambda x: x - lse))


def softmax(a: Column | str) -> Column:
    a = _c(a)
    return _bound(F.array_max(a), lambda m: _bound(
        _exp_sum(a, m), lambda total: F.transform(a, lambda x: F.exp(x - m) / total)))


def argmax(a: Column | str) -> Column:
    """0-based index of the largest element; the first one on ties."""
    a = _c(a)
    return (F.array_position(a, F.array_max(a)) - 1).cast("int")


def dot(a: Column | str, b: Column | str) -> Column:
    return F.aggregate(F.zip_with(_c(a), _c(b), lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x)


def normalize_channels(pixels: Column | str, mean: float = 0.5, std: float = 0.5) -> Column:
    """Pixel bytes to [0, 1], then ``(x - mean) / std`` for every value."""
    return F.transform(_c(pixels), lambda x: (x.cast("double") / 255.0 - mean) / std)


def normalize_image(pixels: Column | str, means: tuple[float, ...] = (0.5, 0.5, 0.5),
                    stds: tuple[float, ...] = (0.5, 0.5, 0.5), channel_size: int = 32 * 32) -> Column:
    """Channel-major image bytes (3 x 32 x 32 by default) to [0, 1], then
    ``(x - mean_c) / std_c`` with each channel's own mean and deviation."""
    mean_arr = F.array(*[F.lit(float(m)) for m in means])
    std_arr = F.array(*[F.lit(float(s)) for s in stds])
    return F.transform(_c(pixels), lambda x, i: (
        (x.cast("double") / 255.0 - F.get(mean_arr, F.floor(i / channel_size).cast("int")))
        / F.get(std_arr, F.floor(i / channel_size).cast("int"))))
