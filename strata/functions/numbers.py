"""Exact rounding of rates and means.

Rates are rounded half up from the exact fraction, using integer arithmetic only:
``round_half_up(100 * p / n, 1) == (2000 * p + n) div (2 * n) / 10``.  A double
division followed by ``round`` can land on the wrong side of a ``.x5`` boundary.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _int_div(num: Column, den: Column) -> Column:
    # Exact floor division of non-negative longs; the quotient is small, so the
    # final division of two exactly representable values is exact too.
    return (num - F.pmod(num, den)) / den


def pct_half_up(part: Column, whole: Column, digits: int = 1) -> Column:
    """``100 * part / whole`` rounded half up to ``digits`` decimals; NULL when ``whole`` is 0."""
    scale = 10**digits
    p = part.cast("long")
    n = whole.cast("long")
    num = p * F.lit(2 * 100 * scale) + n
    return F.when(n > 0, _int_div(num, n * 2) / F.lit(float(scale)))


def mean_half_up(total: Column, count: Column, digits: int = 2) -> Column:
    """``total / count`` rounded half away from zero to ``digits`` decimals; NULL when ``count`` is 0."""
    scale = 10**digits
    s = total.cast("long")
    n = count.cast("long")
    mag = _int_div(F.abs(s) * F.lit(2 * scale) + n, n * 2)
    return F.when(n > 0, F.signum(s) * mag / F.lit(float(scale)))


def share_pct(part: Column, whole: Column) -> Column:
    """``100 * part / whole`` unrounded, as a double; NULL when ``whole`` is 0."""
    return F.when(whole > 0, F.lit(100.0) * part / whole)
