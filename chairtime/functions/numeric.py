"""Exact percentage and rounding helpers.

Ratios are computed in decimal arithmetic so that exact ties (15 minutes of
8 hours is 3.125 %) round half away from zero, the way the dashboards show
them, instead of depending on binary floating point.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(10,2)"
TOTAL = "decimal(20,2)"


def _dec(c: Column) -> Column:
    return c.cast("decimal(20,0)")


def nonzero(c: Column) -> Column:
    """The value, or NULL when it is 0 (so a division yields NULL, not an error)."""
    return F.when(c != 0, c)


def ratio_pct(numerator: Column, denominator: Column, scale: int = 2) -> Column:
    """``numerator / denominator * 100`` rounded half away from zero.

    Integer inputs; NULL when the denominator is 0 or NULL.
    """
    q = (_dec(numerator) * F.lit(100).cast("decimal(3,0)")) / _dec(nonzero(denominator))
    return F.when(denominator > 0, F.round(q, scale)).cast(TOTAL)


def exact_ratio(numerator: Column, denominator: Column, scale: int = 2) -> Column:
    """``numerator / denominator`` on decimals, rounded half away from zero."""
    q = numerator.cast("decimal(30,4)") / nonzero(denominator).cast("decimal(20,0)")
    return F.when(denominator != 0, F.round(q, scale)).cast(TOTAL)


def money_total(c: Column) -> Column:
    return c.cast(TOTAL)


def shortest_decimal_text(c: Column) -> Column:
    """Decimal as text without trailing zeros or point: 42.00 -> '42', 9.50 -> '9.5'."""
    s = c.cast("string")
    trimmed = F.when(s.contains("."), F.regexp_replace(s, "0+$", "")).otherwise(s)
    return F.regexp_replace(trimmed, r"\.$", "")
