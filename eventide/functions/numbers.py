"""Exact means and rounding.

Means of whole-second durations are computed from the integer sum and count
and divided once, so the result does not depend on summation order. Rounding
is half away from zero and done in integer arithmetic, so a mean of exactly
x.5 minutes always rounds up in magnitude.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def total_micros(micros: Column) -> Column:
    """Aggregate: exact sum of microseconds, null when there are none.

    The sum is a decimal, since a long overflows after some 5,000 times of today.
    """
    return F.sum(micros.cast("decimal(19,0)"))


def exact_mean(total: Column, count: Column, scale: int = 1) -> Column:
    """``total / (count * scale)`` as a double; null when count is 0."""
    return F.when(count > 0, total.cast("double") / (count * F.lit(scale)).cast("double"))


def rounded_mean(total: Column, count: Column, scale: int = 1) -> Column:
    """``round(total / (count * scale))`` half away from zero, as a double.

    Uses ``floor((2|total| + d) / 2d)`` with ``d = count * scale`` on longs,
    then restores the sign.
    """
    d = count.cast("long") * F.lit(scale)
    numerator = F.abs(total).cast("long") * 2 + d
    # integer floor division: subtract the remainder, then divide an exact multiple
    magnitude = ((numerator - F.pmod(numerator, d * 2)) / (d * 2)).cast("long")
    return F.when(count > 0, (F.signum(total) * magnitude).cast("double"))


def mean_minutes(seconds: str | Column) -> Column:
    """Aggregate: exact mean of a seconds column, in minutes."""
    col = F.col(seconds) if isinstance(seconds, str) else seconds
    return exact_mean(F.sum(col), F.count(col), 60)


def rounded_mean_minutes(seconds: str | Column) -> Column:
    """Aggregate: mean of a seconds column in whole minutes, half away from zero."""
    col = F.col(seconds) if isinstance(seconds, str) else seconds
    return rounded_mean(F.sum(col), F.count(col), 60)


def rounded_mean_of(values: str | Column) -> Column:
    """Aggregate: mean of a whole-number column rounded half away from zero; nulls ignored."""
    col = F.col(values) if isinstance(values, str) else values
    return rounded_mean(F.sum(col), F.count(col), 1)
