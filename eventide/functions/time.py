"""Time parts of timestamps. The session zone is UTC (see ``eventide.session``)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark numbers days of the week from Sunday = 1 to Saturday = 7.
WEEKDAYS = (2, 3, 4, 5, 6)
WEEKEND = (1, 7)

# Morning runs through hour 12 (so up to 12:59); afternoon is hours 13 to 23.
LAST_MORNING_HOUR = 12


def hour_of(ts: str | Column) -> Column:
    """Hour of day 0-23 as an int."""
    return F.hour(ts).cast("int")


def is_weekday(ts: str | Column) -> Column:
    return F.dayofweek(ts).between(2, 6)


def is_weekend(ts: str | Column) -> Column:
    return F.dayofweek(ts).isin(*WEEKEND)


def day_filter(ts: str | Column, days: str) -> Column:
    """``all``, ``weekday`` (Monday to Friday) or ``weekend`` (Saturday, Sunday)."""
    if days == "all":
        return F.lit(True)
    if days == "weekday":
        return is_weekday(ts)
    if days == "weekend":
        return is_weekend(ts)
    raise ValueError(f"unknown day type {days!r}")


def day_half(ts: str | Column) -> Column:
    """``Morning`` for start hours 0-12 (up to 12:59), ``Afternoon`` for 13-23."""
    return F.when(hour_of(ts) <= LAST_MORNING_HOUR, F.lit("Morning")).otherwise(F.lit("Afternoon"))


def timestamp_text(ts: str | Column) -> Column:
    """UTC text 'YYYY-MM-DD HH:MM:SS', with a fraction only when it is nonzero."""
    return F.col(ts).cast("string") if isinstance(ts, str) else ts.cast("string")
