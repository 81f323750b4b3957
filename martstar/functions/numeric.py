"""Numeric expressions: half-even rounding, exact money sums and safe ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money is summed as a fixed-point decimal so that totals do not depend on how
# rows are split across partitions. 28 digits with 2 decimals hold amounts below
# 1e26, and Spark widens their sum to decimal(38,2).
MONEY_TYPE = "decimal(28,2)"


def round_half_even(col: Column, places: int = 2) -> Column:
    """Scale by 10**places, round half to even in double arithmetic, unscale.

    This is how a pandas/NumPy ``round(2)`` behaves: 0.125 -> 0.12,
    1.015 -> 1.01, 0.545 -> 0.55. Adding 0.0 turns -0.0 into 0.0.
    """
    scale = float(10**places)
    return F.rint(col * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def as_money(col: Column) -> Column:
    """A 2-place double as an exact decimal; non-finite values become NULL."""
    return col.try_cast(MONEY_TYPE)


def money_sum(col: Column) -> Column:
    """Exact sum of 2-place values as double; NULL when no value is present."""
    return F.sum(as_money(col)).cast("double")


def money_sum0(col: Column) -> Column:
    """Exact sum of 2-place values as double; 0 when no value is present."""
    return F.coalesce(F.sum(as_money(col)), F.lit(0).cast(MONEY_TYPE)).cast("double")


def money_mean(col: Column) -> Column:
    """Mean of the present 2-place values from their exact sum; NULL if none."""
    return F.try_divide(F.sum(as_money(col)).cast("double"), F.count(col).cast("double"))


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as double; NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def percent(numerator: Column, denominator: Column) -> Column:
    """(numerator / denominator) * 100; NULL when the denominator is 0."""
    return ratio(numerator, denominator) * F.lit(100.0)


def percent_or_zero(numerator: Column, denominator: Column) -> Column:
    """(numerator / denominator) * 100; 0 when the denominator is 0."""
    return F.coalesce(percent(numerator, denominator), F.lit(0.0))
