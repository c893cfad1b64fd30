"""Dock readings: availability per station and hour of day, beside departures.

Readings that share (station_id, time) are exact copies, so de-duplicating on
that key plus the measured column equals de-duplicating whole rows. The
availability side and the departure side are both aggregated to (station,
hour) before they meet, so the join works on at most stations x 24 rows per
side whatever the size of the inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.numbers import exact_mean, rounded_mean_of
from eventide.functions.time import hour_of
from eventide.operators.relational import top_k
from eventide.plans.trips import unique_trips


def unique_readings(status: DataFrame, *cols: str) -> DataFrame:
    return status.select("station_id", "time", *cols).distinct()


def hourly_availability(status: DataFrame, measure: str, alias: str) -> DataFrame:
    """Per (station_id, hr): mean of ``measure`` over every day, whole number, nulls ignored."""
    return (unique_readings(status, measure)
            .groupBy("station_id", hour_of("time").alias("hr"))
            .agg(rounded_mean_of(measure).alias(alias)))


def hourly_departures(trips: DataFrame) -> DataFrame:
    return (unique_trips(trips, "start_station_id", "start_date")
            .groupBy("start_station_id", hour_of("start_date").alias("hr"))
            .agg(F.count(F.lit(1)).alias("popHr")))


def availability_beside_departures(trips: DataFrame, status: DataFrame, measure: str, alias: str,
                                   k: int | None) -> DataFrame:
    available = hourly_availability(status, measure, alias)
    departures = hourly_departures(trips)
    joined = departures.join(available, (departures.start_station_id == available.station_id)
                             & (departures.hr == available.hr), "inner")
    shaped = joined.select(alias, departures.hr, "popHr", "start_station_id")
    if k is None:
        return shaped
    return top_k(shaped, k, F.desc("popHr"), F.asc("start_station_id"), F.asc("hr"))


def dock_availability(trips: DataFrame, status: DataFrame, k: int | None = None) -> DataFrame:
    """Mean docks available per station and hour, beside that hour's departures."""
    return availability_beside_departures(trips, status, "docks_available", "docks", k)


def bike_availability(trips: DataFrame, status: DataFrame, k: int | None = 10) -> DataFrame:
    """Mean bikes available per station and hour, beside that hour's departures."""
    return availability_beside_departures(trips, status, "bikes_available", "bikes", k)


def status_overview(status: DataFrame) -> DataFrame:
    """Readings, stations reporting, first and last reading."""
    return (unique_readings(status)
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.count_distinct("station_id").alias("stations"),
                 F.min("time").alias("first_reading"),
                 F.max("time").alias("last_reading")))


def status_hourly_profile(status: DataFrame) -> DataFrame:
    """Per (station, hour of day): readings and unrounded mean bikes and docks."""
    return (unique_readings(status, "bikes_available", "docks_available")
            .groupBy("station_id", hour_of("time").alias("hr"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 exact_mean(F.sum("bikes_available"), F.count("bikes_available")).alias("mean_bikes"),
                 exact_mean(F.sum("docks_available"), F.count("docks_available")).alias("mean_docks")))


def station_capacity_pressure(trips: DataFrame, status: DataFrame) -> DataFrame:
    """Per station and hour of day: how often it was seen empty or full, beside departures.

    empty_share is the share of readings (with a bike count) showing no bikes;
    full_share the share showing no free docks. Departures in that station and
    hour are joined after both sides are aggregated to (station, hour); hours
    with readings but no departures show 0.
    """
    readings = (unique_readings(status, "bikes_available", "docks_available")
                .groupBy("station_id", hour_of("time").alias("hr"))
                .agg(F.count(F.lit(1)).alias("readings"),
                     F.try_divide(F.count(F.when(F.col("bikes_available") == 0, 1)).cast("double"),
                                  F.count("bikes_available")).alias("empty_share"),
                     F.try_divide(F.count(F.when(F.col("docks_available") == 0, 1)).cast("double"),
                                  F.count("docks_available")).alias("full_share")))
    departures = hourly_departures(trips).withColumnRenamed("start_station_id", "station_id")
    return (readings.join(departures, ["station_id", "hr"], "left")
            .select("station_id", "hr", "readings", "empty_share", "full_share",
                    F.coalesce("popHr", F.lit(0)).alias("departures")))
