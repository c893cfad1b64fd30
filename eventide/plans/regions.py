"""Region reports: trips placed in the region of their start station.

The register of stations (``station_info``) is small and fixed; it is
broadcast after a size check, so placing trips in regions never shuffles
the trip table. A hot start station therefore cannot skew the lookup, and
the aggregations after it combine map-side before their shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators.relational import fits_broadcast, rank_within, top_k
from eventide.plans.trips import unique_trips

TRIP_COLUMNS = ("trip_id", "duration_sec", "start_date", "end_date", "start_station_id",
                "end_station_id", "bike_number", "subscriber_type")


def _register(station_info: DataFrame, prefix: str, small: bool | None = None) -> DataFrame:
    """Station register columns renamed with ``prefix``; broadcast when its size check passes."""
    renamed = station_info.select(
        F.col("station_id").alias(f"{prefix}_id"),
        F.col("region_id").alias(f"{prefix}_region_id"),
        F.col("short_name").alias(f"{prefix}_short_name"))
    small = fits_broadcast(station_info) if small is None else small
    return F.broadcast(renamed) if small else renamed


def with_regions(trips: DataFrame, station_info: DataFrame) -> DataFrame:
    """De-duplicated trips with region and short name of both end stations (nulls if unknown)."""
    t = trips.select(*TRIP_COLUMNS).distinct()
    small = fits_broadcast(station_info)
    start = _register(station_info, "start", small)
    end = _register(station_info, "end", small)
    return (t.join(start, t.start_station_id == start.start_id, "left")
            .join(end, t.end_station_id == end.end_id, "left")
            .select(*TRIP_COLUMNS, "start_region_id", "start_short_name", "end_region_id", "end_short_name"))


def trips_in_regions(trips: DataFrame, station_info: DataFrame, *cols: str) -> DataFrame:
    """Unique trips whose start station is in the register, with its region and short name."""
    t = unique_trips(trips, "start_station_id", *cols)
    reg = _register(station_info, "reg")
    return (t.join(reg, t.start_station_id == reg.reg_id, "inner")
            .withColumnRenamed("reg_region_id", "region_id")
            .withColumnRenamed("reg_short_name", "short_name")
            .drop("reg_id"))


def region_counts(trips: DataFrame, station_info: DataFrame) -> DataFrame:
    return (trips_in_regions(trips, station_info)
            .groupBy("region_id").agg(F.count(F.lit(1)).alias("num_rides")))


def top_regions(trips: DataFrame, station_info: DataFrame, k: int = 3) -> DataFrame:
    """The k regions with the most trips."""
    return top_k(region_counts(trips, station_info), k, F.desc("num_rides"), F.asc("region_id"))


def top_routes_per_region(trips: DataFrame, station_info: DataFrame, k: int = 5) -> DataFrame:
    """The k busiest station pairs in each region, ranked from 1."""
    counted = (trips_in_regions(trips, station_info, "end_station_id")
               .filter(F.col("end_station_id").isNotNull())
               .groupBy("region_id", "start_station_id", "end_station_id")
               .agg(F.count(F.lit(1)).alias("num_rides")))
    return rank_within(counted, ["region_id"],
                       [F.desc("num_rides"), F.asc("start_station_id"), F.asc("end_station_id")], k)


def station_trips_per_region(trips: DataFrame, station_info: DataFrame) -> DataFrame:
    """Trips per (region, short station name); a null short name is one group per region."""
    return (trips_in_regions(trips, station_info)
            .groupBy("region_id", "short_name").agg(F.count(F.lit(1)).alias("num_trips")))


def top_bikes_in_top_regions(trips: DataFrame, station_info: DataFrame, regions: int = 3,
                             k: int = 10) -> DataFrame:
    """The k most-used bikes in each of the ``regions`` busiest regions.

    Trips are counted once per (region, bike); region totals are the sums of
    those counts, so the trip table is scanned and de-duplicated only once.
    """
    counted = (trips_in_regions(trips, station_info, "bike_number")
               .groupBy("region_id", "bike_number").agg(F.count(F.lit(1)).alias("num_rides")))
    leaders = (top_k(counted.groupBy("region_id").agg(F.sum("num_rides").alias("n")), regions,
                     F.desc("n"), F.asc("region_id"))
               .select("region_id"))
    # at most `regions` rows by construction
    kept = counted.join(F.broadcast(leaders), "region_id", "left_semi")
    return rank_within(kept, ["region_id"], [F.desc("num_rides"), F.asc("bike_number")], k)
