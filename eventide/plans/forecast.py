"""Forecast departures per station, day and hour.

A station's usual number of departures in an hour is its mean over all earlier
weekdays or weekend days. The forecast moves from there towards two other means:
that of the last weeks, and that of the same day of the week. How far it moves
is fitted on the last four weeks before the forecast, over all stations.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.time import WEEKDAYS, WEEKEND, hour_of
from eventide.plans.trips import unique_trips

HELD_OUT_DAYS = 28
RECENT_DAYS = 56
DAYS_AHEAD = 7


def hourly_departures(trips: DataFrame) -> DataFrame:
    """(station_id, day, hr, n) for every hour in which trips start at a station."""
    starts = unique_trips(trips, "start_station_id", "start_date")
    return (starts.groupBy(F.col("start_station_id").alias("station_id"), F.to_date("start_date").alias("day"),
                           hour_of("start_date").alias("hr")).agg(F.count(F.lit(1)).alias("n")))


def _day_of_week(day: dt.date) -> int:
    """As Spark numbers them: Sunday is 1."""
    return day.isoweekday() % 7 + 1


def mean_departures(counts: DataFrame, past: Sequence[dt.date], ahead: Sequence[dt.date]) -> DataFrame:
    """(station_id, day, hr, usual, recent, same_day) for every hour of the days ``ahead``, from ``past`` days only.

    Every station with an earlier departure has all 24 hours. Days without a departure count as zero.
    """
    recent = past[-RECENT_DAYS:]
    before = counts.filter(F.col("day") <= past[-1])
    sums = (before.groupBy("station_id", "hr", F.dayofweek("day").alias("dow"))
            .agg(F.sum("n").alias("n"), F.sum(F.when(F.col("day") >= recent[0], F.col("n")).otherwise(0)).alias("recent"))
            .groupBy("station_id", "hr").agg(F.map_from_entries(F.collect_list(F.struct("dow", F.struct("n", "recent")))).alias("by_dow")))
    days = []
    for day in ahead:
        dow = _day_of_week(day)
        kind = WEEKEND if dow in WEEKEND else WEEKDAYS
        days.append(F.struct(F.lit(day).alias("day"), F.lit(dow).alias("dow"), F.array(*map(F.lit, kind)).alias("kind"), *(
            F.lit(sum(_day_of_week(d) in wanted for d in among)).alias(name)
            for name, among, wanted in (("n_days", past, kind), ("n_recent", recent, kind), ("n_same", past, (dow,))))))
    hours = before.select("station_id").distinct().withColumn("hr", F.explode(F.sequence(F.lit(0), F.lit(23))))
    each = hours.join(sums, ["station_id", "hr"], "left").withColumn("d", F.explode(F.array(*days)))
    total = lambda dows, name: F.aggregate(dows, F.lit(0).cast("long"), lambda so_far, dow: so_far + F.coalesce(
        F.col("by_dow")[dow][name], F.lit(0)))
    mean = lambda value, days: F.when(days > 0, value / days).otherwise(0.0)
    return each.select("station_id", "d.day", "hr", mean(total(F.col("d.kind"), "n"), F.col("d.n_days")).alias("usual"),
                       mean(total(F.col("d.kind"), "recent"), F.col("d.n_recent")).alias("recent"),
                       mean(total(F.array("d.dow"), "n"), F.col("d.n_same")).alias("same_day"))


def with_actual(forecast: DataFrame, counts: DataFrame) -> DataFrame:
    return forecast.join(counts, ["station_id", "day", "hr"], "left").withColumn("actual", F.coalesce("n", F.lit(0))).drop("n")


def fit_moves(counts: DataFrame, past: Sequence[dt.date]) -> tuple[float, float]:
    """How far to move from the usual mean to the recent one and to that of the same day, by least squares on the last of ``past``."""
    if len(past) <= HELD_OUT_DAYS:
        return 0.0, 0.0
    tried = with_actual(mean_departures(counts, past[:-HELD_OUT_DAYS], past[-HELD_OUT_DAYS:]), counts)
    a, b, y = (F.col(c) - F.col("usual") for c in ("recent", "same_day", "actual"))
    aa, ab, bb, ay, by = tried.agg(*(F.sum(x) for x in (a * a, a * b, b * b, a * y, b * y))).first()
    divisor = aa * bb - ab * ab
    moves = ((ay * bb - by * ab) / divisor, (by * aa - ay * ab) / divisor) if divisor > 1e-9 * aa * bb else (ay / aa if aa else 0.0, 0.0)
    return tuple(min(max(move, 0.0), 1.0) for move in moves)


def forecast_departures(counts: DataFrame, past: Sequence[dt.date], ahead: Sequence[dt.date]) -> DataFrame:
    """(station_id, day, hr, predicted) for every hour of the days ``ahead``, learnt from ``past`` days only."""
    recent, same_day = fit_moves(counts, past)
    usual = F.col("usual")
    moved = usual + recent * (F.col("recent") - usual) + same_day * (F.col("same_day") - usual)
    return mean_departures(counts, past, ahead).select("station_id", "day", "hr", F.greatest(moved, F.lit(0.0)).alias("predicted"))
