"""Exact numeric helpers.

Ratios are computed in integer arithmetic on ``DECIMAL(38,0)`` so "round half up" is exact
(29 of 200 at two places is 0.15, never 0.14 from a binary float, and no false tie from an
intermediate rounding).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(16, 2)
RATE = DecimalType(38, 4)
WHOLE = DecimalType(38, 0)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _as_units(c: Column, scale: int) -> Column:
    """An exact number with ``scale`` decimals as an integral decimal(38,0)."""
    if scale == 0:
        return c.cast(WHOLE)
    return (c.cast(DecimalType(38, scale)) * F.lit(10 ** scale)).cast(WHOLE)


def ratio_half_up(numerator, denominator, places: int, scale: int = 0, factor: int = 1,
                  result_type: DecimalType | None = None) -> Column:
    """``factor * numerator / denominator`` rounded half up to ``places`` decimals.

    Both operands are exact and non-negative: integers, or decimals with ``scale`` decimals.
    A zero or null denominator gives null. The quotient is formed as
    ``floor((2·f·n·10^p + d) / 2d)`` with the remainder subtracted first, so the division is exact.
    """
    den = _as_units(_col(denominator), scale)
    den = F.when(den != 0, den)
    a = _as_units(_col(numerator), scale) * F.lit(2 * factor * 10 ** places) + den
    b = den * F.lit(2)
    whole = ((a - F.pmod(a, b)) / b).cast(WHOLE)
    return (whole / F.lit(10 ** places)).cast(result_type or DecimalType(38, places))


def truncated_mean(total, count, divisor: int = 1) -> Column:
    """``total / (count * divisor)`` truncated toward zero, exact on integers."""
    t = _col(total).cast(WHOLE)
    d = _col(count).cast(WHOLE) * F.lit(divisor)
    d = F.when(d != 0, d)
    magnitude = (F.abs(t) - F.pmod(F.abs(t), d)) / d
    return (F.signum(t).cast(WHOLE) * magnitude).cast("bigint")


def sum_money(c) -> Column:
    """Sum of ``DECIMAL(16,2)`` amounts, kept at the money type."""
    return F.sum(_col(c)).cast(MONEY)


def money_or_zero(c) -> Column:
    return F.coalesce(_col(c), F.lit(0).cast(MONEY))
