"""Numeric helpers: salary brackets and single-precision comparison."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bracket_truncated(value: Column | str, width: int) -> Column:
    """Bracket by cutting toward zero: ``int(value / width) * width`` (int).

    10000 -> 0 and 30000 -> 20000 for width 20000; NULL stays NULL.
    """
    return ((_col(value) / F.lit(width)).cast("int") * F.lit(width)).cast("int")


def bracket_rounded(value: Column | str, width: int) -> Column:
    """Bracket by rounding halves up: ``floor(value / width + 0.5) * width`` (bigint).

    10000 -> 20000 and 30000 -> 40000 for width 20000; halves always go up,
    also for negative values (unlike HALF_UP rounding of ``F.round``).
    """
    return (F.floor(_col(value) / F.lit(width) + F.lit(0.5)) * F.lit(width)).cast("bigint")


def as_float_greater(text: Column | str, threshold: float) -> Column:
    """``text`` read as a 32-bit float is greater than ``threshold``;
    NULL (not satisfied) when the text is not a number."""
    return _col(text).try_cast("float") > F.lit(threshold).cast("float")
