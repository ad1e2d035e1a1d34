"""Exact half-up rounding of ratios and scaled values.

Rounding a double at a tie (0.285 -> 0.28 or 0.29) depends on its binary form, and a
decimal division that is rounded first to 6 places and then to 2 can round twice.  Here
the ratio is formed in integers: for digits d and factor f,

    round(f * num / den, d) = sign(n) * floor((2|n| + den) / (2 den)) / 10^d,  n = f * 10^d * num

which is exact for any integer num and positive integer den and rounds halves away from
zero (half up for non-negative values).  All arithmetic runs on decimal(38, 0) columns,
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHOLE = "decimal(38,0)"


def _as_column(value) -> Column:
    return value if isinstance(value, Column) else F.lit(value)


def ratio_half_up(num, den, digits: int, factor: int = 1, precision: int = 38) -> Column:
    """``factor * num / den`` rounded half away from zero to ``digits`` places.

    Returns ``decimal(precision, digits)``; null when ``num`` is null or ``den`` is null or 0.
    """
    n = _as_column(num).cast(_WHOLE) * F.lit(factor * 10**digits).cast(_WHOLE)
    d = _as_column(den).cast(_WHOLE)
    top = F.abs(n) * 2 + d
    bottom = d * 2
    whole = (top - top % bottom) / bottom
    signed = F.when(n < 0, -whole).otherwise(whole)
    scaled = signed.cast(_WHOLE) / F.lit(10**digits).cast(_WHOLE)
    return F.when(d != 0, scaled.cast(f"decimal({precision},{digits})"))


def pct_half_up(num, den, digits: int) -> Column:
    """Percentage ``100 * num / den`` rounded half up, as ``decimal(10, digits)``."""
    return ratio_half_up(num, den, digits, factor=100, precision=10)


def scaled_half_up(value, divisor: int, digits: int) -> Column:
    """``value / divisor`` (e.g. rupees to lakh or crore) rounded half up, ``decimal(38, digits)``."""
    return ratio_half_up(value, F.lit(divisor), digits)


def mean_half_up(total, count, digits: int = 0) -> Column:
    """Mean ``total / count`` rounded half away from zero, ``decimal(38, digits)``; null when count is 0."""
    return ratio_half_up(total, count, digits)
