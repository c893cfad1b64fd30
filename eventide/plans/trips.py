"""Bike-share trip analytics.

Every report counts a trip once even when the table repeats its row: rows
that share a ``trip_id`` are exact copies, so de-duplicating on ``trip_id``
together with the handful of columns a report needs is the same as
de-duplicating whole rows, and only those columns are shuffled. Reports that
count distinct start times need no de-duplication at all.

Station names come from the station list, which is small and fixed in size;
it is joined only after the trip side has been aggregated, and broadcast
only after its size has been checked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.numbers import mean_minutes, rounded_mean_minutes
from eventide.functions.time import day_filter, day_half, hour_of, is_weekday
from eventide.operators.relational import bounded_broadcast, rank_within, top_k

ONE_WAY = "one_way"
ROUND_TRIP = "round_trip"

# Commuting windows: start hours of the morning and evening rush.
MORNING_HOURS = (7, 8, 9)
EVENING_HOURS = (16, 17, 18)


# ---------------------------------------------------------------- basics

def unique_trips(trips: DataFrame, *cols: str, shuffle_by: Sequence[str] = ()) -> DataFrame:
    """One row per trip with the given columns (``trip_id`` always included).

    With ``shuffle_by``, rows are shuffled by these of the columns, then sorted
    by them and by the other ``cols`` in their order. A window that follows and
    partitions and orders its rows the same way needs no other shuffle or sort.
    """
    wanted = ["trip_id"] + [c for c in cols if c != "trip_id"]
    if not shuffle_by:
        return trips.select(*wanted).distinct()
    keys = list(dict.fromkeys([*shuffle_by, *cols, "trip_id"]))
    shuffled = trips.select(*wanted).repartition(*shuffle_by)
    return rank_within(shuffled, keys, [F.col("trip_id")], 1).select(*wanted)


def is_one_way(start: str = "start_station_id", end: str = "end_station_id") -> Column:
    """Both stations known and different."""
    return F.col(start).isNotNull() & F.col(end).isNotNull() & (F.col(start) != F.col(end))


def is_round_trip(start: str = "start_station_id", end: str = "end_station_id") -> Column:
    """Start equals a known end station."""
    return F.col(end).isNotNull() & (F.col(start) == F.col(end))


def is_route(start: str = "start_station_id", end: str = "end_station_id") -> Column:
    return F.col(start).isNotNull() & F.col(end).isNotNull()


def trip_shape() -> Column:
    return (F.when(is_one_way(), F.lit(ONE_WAY))
            .when(is_round_trip(), F.lit(ROUND_TRIP)))


def station_names(stations: DataFrame) -> DataFrame:
    """Distinct (station_id, name) pairs; a renamed station keeps both names."""
    return stations.select("station_id", "name").distinct()


# ---------------------------------------------------------------- headline figures

def trip_overview(trips: DataFrame) -> DataFrame:
    """Rides, distinct bikes, first start and last end."""
    return (unique_trips(trips, "bike_number", "start_date", "end_date")
            .agg(F.count(F.lit(1)).alias("total_rides"),
                 F.count_distinct("bike_number").alias("total_bikes"),
                 F.min("start_date").alias("st_time"),
                 F.max("end_date").alias("end_time")))


def longest_trips(trips: DataFrame, k: int = 1) -> DataFrame:
    """The k longest trips by recorded seconds; ties by trip id."""
    ranked = top_k(unique_trips(trips, "duration_sec", "start_date", "end_date"), k,
                   F.desc_nulls_last("duration_sec"), F.asc_nulls_last("trip_id"))
    return ranked.select(F.col("start_date").alias("st_time"), F.col("end_date").alias("end_time"),
                         "trip_id", (F.col("duration_sec") / F.lit(3600.0)).alias("hours"))


def day_half_counts(trips: DataFrame) -> DataFrame:
    """Trips starting in the morning (hours 0-12) and the afternoon (13-23)."""
    half = day_half("start_date")
    return (unique_trips(trips, "start_date")
            .agg(F.count(F.when(half == "Morning", 1)).alias("Morning"),
                 F.count(F.when(half == "Afternoon", 1)).alias("Afternoon")))


def popular_hours(trips: DataFrame, days: str = "all", k: int | None = None) -> DataFrame:
    """Start hours ranked by distinct start times (several trips in one minute count once).

    Distinct start times do not change when a trip row repeats, so no
    trip de-duplication is needed; the distinct count is planned as a
    partial aggregation on (hour, start_date) before the shuffle.
    """
    counted = (trips.filter(day_filter("start_date", days))
               .groupBy(hour_of("start_date").alias("hr"))
               .agg(F.count_distinct("start_date").alias("popularTime")))
    if k is None:
        return counted
    return top_k(counted, k, F.desc_nulls_last("popularTime"), F.asc_nulls_last("hr"))


def rides_per_hour(trips: DataFrame) -> DataFrame:
    """Rides that start in each hour of the day, in all, on weekdays and at weekends; every ride counts."""
    weekday = is_weekday("start_date")
    return (unique_trips(trips.filter(F.col("start_date").isNotNull()), "start_date")
            .groupBy(hour_of("start_date").alias("hr"))
            .agg(F.count(F.lit(1)).alias("rides"), F.count(F.when(weekday, 1)).alias("weekday_rides"),
                 F.count(F.when(~weekday, 1)).alias("weekend_rides")))


# ---------------------------------------------------------------- durations

def trip_durations(trips: DataFrame, shape: str) -> DataFrame:
    """Minutes of every one-way or every round trip."""
    keep = is_one_way() if shape == ONE_WAY else is_round_trip()
    return (unique_trips(trips.filter(keep), "duration_sec")
            .select("trip_id", (F.col("duration_sec") / F.lit(60.0)).alias("time")))


def mean_duration_by_shape(trips: DataFrame) -> DataFrame:
    """Mean minutes of one-way and of round trips, outliers kept, in one scan."""
    t = unique_trips(trips, "duration_sec", "start_station_id", "end_station_id")
    return t.agg(mean_minutes(F.when(is_one_way(), F.col("duration_sec"))).alias("avg_OneWay"),
                 mean_minutes(F.when(is_round_trip(), F.col("duration_sec"))).alias("avg_RoundTrip"))


def duration_by_rider_type(trips: DataFrame) -> DataFrame:
    """Mean whole minutes per subscriber type; a null type is its own group."""
    return (unique_trips(trips, "subscriber_type", "duration_sec")
            .groupBy("subscriber_type")
            .agg(rounded_mean_minutes("duration_sec").alias("minutes")))


def rider_type_hourly(trips: DataFrame) -> DataFrame:
    """Trips per rider type, day type (weekday or weekend) and start hour, with mean minutes.

    Shows when casual riders and subscribers ride, the basis for timing
    offers to each group.
    """
    day_type = F.when(is_weekday("start_date"), F.lit("weekday")).otherwise(F.lit("weekend"))
    return (unique_trips(trips, "subscriber_type", "start_date", "duration_sec")
            .groupBy("subscriber_type", day_type.alias("day_type"), hour_of("start_date").alias("hr"))
            .agg(F.count(F.lit(1)).alias("trips"), mean_minutes("duration_sec").alias("mean_minutes")))


def rebalancing_flows(trips: DataFrame) -> DataFrame:
    """Per station and UTC day: departures, arrivals and the net outflow (departures - arrivals).

    Each trip yields a departure event at its start station and day and, when
    the end station is known, an arrival event at its end station and day;
    both kinds are counted in one aggregation, so no join is needed.
    """
    t = unique_trips(trips, "start_station_id", "end_station_id", "start_date", "end_date")
    moves = F.array(
        F.struct(F.col("start_station_id").alias("station_id"), F.to_date("start_date").alias("day"),
                 F.lit(1).alias("departed"), F.lit(0).alias("arrived")),
        F.struct(F.col("end_station_id").alias("station_id"), F.to_date("end_date").alias("day"),
                 F.lit(0).alias("departed"), F.lit(1).alias("arrived")))
    events = t.select(F.explode(moves).alias("m")).select("m.*").filter(F.col("station_id").isNotNull())
    return (events.groupBy("station_id", "day")
            .agg(F.sum("departed").cast("long").alias("departures"),
                 F.sum("arrived").cast("long").alias("arrivals"))
            .withColumn("net_outflow", F.col("departures") - F.col("arrivals")))


# ---------------------------------------------------------------- stations and routes

def _station_top(trips: DataFrame, stations: DataFrame, station_col: str, k: int | None) -> DataFrame:
    counted = (unique_trips(trips.filter(F.col(station_col).isNotNull()), station_col)
               .groupBy(F.col(station_col).alias("st"))
               .agg(F.count(F.lit(1)).alias("num_rides")))
    # the limit comes before the name lookup: an unknown station shortens the list
    best = top_k(counted, k, F.desc_nulls_last("num_rides"), F.asc_nulls_last("st"))
    names = bounded_broadcast(station_names(stations), bound_by=stations)
    return (best.join(names, best.st == names.station_id, "inner")
            .select("name", "st", "num_rides"))


def popular_start_stations(trips: DataFrame, stations: DataFrame, k: int | None = 3) -> DataFrame:
    """The k busiest start stations, named from the station list."""
    return _station_top(trips, stations, "start_station_id", k)


def popular_end_stations(trips: DataFrame, stations: DataFrame, k: int | None = 3) -> DataFrame:
    """The k busiest destinations, named from the station list."""
    return _station_top(trips, stations, "end_station_id", k)


def route_counts(trips: DataFrame) -> DataFrame:
    """Rides per (s_st, e_st) route, round trips included."""
    return (unique_trips(trips.filter(is_route()), "start_station_id", "end_station_id")
            .groupBy(F.col("start_station_id").alias("s_st"), F.col("end_station_id").alias("e_st"))
            .agg(F.count(F.lit(1)).alias("num_rides")))


def popular_routes(trips: DataFrame, stations: DataFrame, k: int | None = 20) -> DataFrame:
    """The k busiest routes with both station names (left lookups: unknown ids keep their row)."""
    best = top_k(route_counts(trips), k, F.desc_nulls_last("num_rides"), F.asc_nulls_last("s_st"),
                 F.asc_nulls_last("e_st"))
    names = bounded_broadcast(station_names(stations), bound_by=stations)
    start_names = names.select(F.col("station_id").alias("s_id"), F.col("name").alias("start_station_name"))
    end_names = names.select(F.col("station_id").alias("e_id"), F.col("name").alias("end_station_name"))
    return (best.join(start_names, best.s_st == start_names.s_id, "left")
            .join(end_names, best.e_st == end_names.e_id, "left")
            .select("start_station_name", "end_station_name", "s_st", "e_st", "num_rides"))


def route_durations(trips: DataFrame, k: int = 10, min_seconds: int = 120) -> DataFrame:
    """Busiest routes over trips longer than two minutes, with mean whole minutes."""
    kept = trips.filter((F.col("duration_sec") > min_seconds) & is_route())
    counted = (unique_trips(kept, "start_station_id", "end_station_id", "duration_sec")
               .groupBy(F.col("start_station_id").alias("s_st"), F.col("end_station_id").alias("e_st"))
               .agg(F.count(F.lit(1)).alias("num_rides"),
                    rounded_mean_minutes("duration_sec").alias("minutes")))
    return top_k(counted, k, F.desc_nulls_last("num_rides"), F.asc_nulls_last("s_st"), F.asc_nulls_last("e_st"))


def popular_route_hours(trips: DataFrame, k: int = 30) -> DataFrame:
    """Busiest weekday (hour, route) groups by distinct start times."""
    counted = (trips.filter(is_weekday("start_date") & is_route())
               .groupBy(hour_of("start_date").alias("hr"), "start_station_id", "end_station_id")
               .agg(F.count_distinct("start_date").alias("num_rides")))
    best = top_k(counted, k, F.desc_nulls_last("num_rides"), F.asc_nulls_last("hr"),
                 F.asc_nulls_last("start_station_id"), F.asc_nulls_last("end_station_id"))
    return best.select("hr", "num_rides", "start_station_id", "end_station_id")


def popular_round_trips(trips: DataFrame, k: int = 5) -> DataFrame:
    """Stations with the most round trips, grouped by the name written on the trip."""
    counted = (unique_trips(trips.filter(is_round_trip()), "start_station_id", "start_station_name",
                            "duration_sec")
               .groupBy(F.col("start_station_id").alias("station"), F.col("start_station_name").alias("name"))
               .agg(F.count(F.lit(1)).alias("num_rides"),
                    rounded_mean_minutes("duration_sec").alias("time")))
    best = top_k(counted, k, F.desc_nulls_last("num_rides"), F.asc_nulls_last("station"), F.asc_nulls_last("name"))
    return best.select("station", "num_rides", "time", "name")


def tourist_trips(trips: DataFrame, min_minutes: int = 60) -> DataFrame:
    """Round trips by casual riders lasting over ``min_minutes``, per station."""
    kept = trips.filter(is_round_trip() & (F.col("subscriber_type") == "Customer")
                        & (F.col("duration_sec") > min_minutes * 60))
    return (unique_trips(kept, "start_station_id", "duration_sec")
            .groupBy(F.col("start_station_id").alias("station"))
            .agg(F.count(F.lit(1)).alias("num_rides"),
                 rounded_mean_minutes("duration_sec").alias("minutes")))


# ---------------------------------------------------------------- route pairs
#
# A route A->B and its reverse B->A share one unordered station pair
# {low, high}. Counting per pair, split by direction, puts both directions in
# the same group, so pairing a route with its reverse needs no self-join:
# one aggregation, then two output rows per pair.

def _pair_counts(trips: DataFrame, keep: Column, **conditions: Column) -> DataFrame:
    """Per unordered station pair: each condition counted in each direction (``<name>_fwd`` low->high)."""
    kept = trips.filter(is_one_way() & keep)
    t = unique_trips(kept, "start_station_id", "end_station_id", "start_date")
    low = F.least("start_station_id", "end_station_id")
    high = F.greatest("start_station_id", "end_station_id")
    forward = F.col("start_station_id") == low
    aggs = []
    for name, cond in conditions.items():
        aggs.append(F.count(F.when(cond & forward, 1)).alias(f"{name}_fwd"))
        aggs.append(F.count(F.when(cond & ~forward, 1)).alias(f"{name}_rev"))
    return t.groupBy(low.alias("low"), high.alias("high")).agg(*aggs)


def _both_directions(pairs: DataFrame, out_cols: dict[str, tuple[str, str]]) -> DataFrame:
    """Two rows per pair: low->high takes the first source column of each output, high->low the second."""
    rows = F.array(
        F.struct(F.col("low").alias("start_station_id"), F.col("high").alias("end_station_id"),
                 *[F.col(a).alias(out) for out, (a, _) in out_cols.items()]),
        F.struct(F.col("high").alias("start_station_id"), F.col("low").alias("end_station_id"),
                 *[F.col(b).alias(out) for out, (_, b) in out_cols.items()]))
    return pairs.select(F.explode(rows).alias("r")).select("r.*")


def commuter_routes(trips: DataFrame, morning: tuple[int, ...] = MORNING_HOURS,
                    evening: tuple[int, ...] = EVENING_HOURS, max_minutes: int = 30,
                    k: int = 5) -> DataFrame:
    """Routes ridden A to B in the morning and B to A in the evening, on weekdays.

    Short one-way weekday trips are counted once per unordered station pair,
    by direction and rush period; A->B's morning rides and B->A's evening
    rides then sit in the same row. The work is one scan, one de-duplication
    and one aggregation whose output is bounded by the number of station
    pairs.
    """
    hr = hour_of("start_date")
    pairs = _pair_counts(trips, is_weekday("start_date") & (F.col("duration_sec") < max_minutes * 60),
                         am=hr.isin(*morning), pm=hr.isin(*evening))
    routes = _both_directions(pairs, {"morning_rides": ("am_fwd", "am_rev"),
                                      "evening_rides": ("pm_rev", "pm_fwd")})
    paired = (routes.filter((F.col("morning_rides") > 0) & (F.col("evening_rides") > 0))
              .withColumn("total_rides", F.col("morning_rides") + F.col("evening_rides")))
    return top_k(paired, k, F.desc_nulls_last("total_rides"), F.asc_nulls_last("start_station_id"),
                 F.asc_nulls_last("end_station_id"))


def reverse_route_pairs(trips: DataFrame) -> DataFrame:
    """Every one-way route ridden in both directions, with the count each way."""
    pairs = _pair_counts(trips, F.lit(True), rides=F.lit(True))
    routes = _both_directions(pairs, {"forward_rides": ("rides_fwd", "rides_rev"),
                                      "reverse_rides": ("rides_rev", "rides_fwd")})
    return routes.filter((F.col("forward_rides") > 0) & (F.col("reverse_rides") > 0))


# ---------------------------------------------------------------- data quality

QUALITY_CHECKS = ("repeated_rows", "null_end_station", "unknown_start_station", "end_before_start",
                  "duration_mismatch", "over_800_minutes", "null_subscriber_type")


def trip_quality_audit(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Rows failing each basic check; all seven checks are always reported.

    Copies are rows with the same trip id and the same hash of all columns, so
    that names and times needn't be shuffled. Grouping by these gives each
    distinct row with its number of copies, so one aggregation yields both the
    repeat count and the checks over distinct rows. Two different rows could
    only be taken for copies if they share their trip id, which the table
    rules out, and then with a chance of one in 2^64.
    """
    elapsed = F.col("end_date").cast("long") - F.col("start_date").cast("long")
    checks = {"null_end_station": F.col("end_station_id").isNull(),
              "end_before_start": F.col("end_date") < F.col("start_date"),
              "duration_mismatch": F.abs(elapsed - F.col("duration_sec")) >= 60,
              "over_800_minutes": F.col("duration_sec") >= 48000,
              "null_subscriber_type": F.col("subscriber_type").isNull()}
    # the hash skips nulls, so it also takes in which columns are null
    contents = F.xxhash64(*trips.columns, *[F.isnull(c) for c in trips.columns])
    checked = trips.select("trip_id", "start_station_id", contents.alias("contents"),
                           *[failed.alias(name) for name, failed in checks.items()])
    copies = checked.groupBy(*checked.columns).agg(F.count(F.lit(1)).alias("copies"))
    known_ids = stations.select(F.col("station_id").alias("known_id")).distinct()
    known = bounded_broadcast(known_ids, bound_by=stations)
    flagged = copies.join(known, copies.start_station_id == known.known_id, "left")
    counts = flagged.agg(F.sum(F.col("copies") - 1).alias("repeated_rows"),
                         F.count_if(F.col("known_id").isNull()).alias("unknown_start_station"),
                         *[F.count_if(name).alias(name) for name in checks])
    return (counts.unpivot([], list(QUALITY_CHECKS), "check_name", "failing")
            .select("check_name", F.coalesce(F.col("failing").cast("long"), F.lit(0)).alias("failing")))


def station_name_conflicts(stations: DataFrame) -> DataFrame:
    """Station ids with more than one distinct name in the station list."""
    return (station_names(stations).groupBy("station_id")
            .agg(F.sort_array(F.collect_list("name")).alias("names"))
            .withColumn("name_count", F.size("names").cast("long"))
            .filter(F.col("name_count") > 1))


# ---------------------------------------------------------------- bikes standing at stations

def station_dwell_times(trips: DataFrame) -> DataFrame:
    """Per station, how long bikes stand there between an arrival and their next departure.

    A bike that next departs from another station was moved, which makes no
    stay. A fleet is small, so one bike's trips are ordered day by day; only
    the last trip of each active day looks for its next one in a later day.
    """
    dated = (trips.filter(F.col("bike_number").isNotNull() & F.col("start_date").isNotNull())
             .withColumn("day", F.to_date("start_date")))
    # the last three only settle the order of different rows with the same id and start
    order = ["start_date", "trip_id", "end_date", "start_station_id", "end_station_id"]
    rides = unique_trips(dated, "bike_number", "day", *order, shuffle_by=["bike_number", "day"])
    departure = F.struct("start_date", "start_station_id")
    per_day = Window.partitionBy("bike_number", "day").orderBy(*order)
    arrivals = rides.select("bike_number", "day", "end_date", "end_station_id",
                            F.lead(departure).over(per_day).alias("next"),
                            F.first(departure).over(per_day).alias("first"))
    last_of_day = arrivals.filter(F.col("next").isNull()).withColumn(
        "next", F.lead("first").over(Window.partitionBy("bike_number").orderBy("day")))
    stays = (arrivals.unionByName(last_of_day)
             .filter((F.col("next.start_station_id") == F.col("end_station_id"))
                     & (F.col("next.start_date") >= F.col("end_date")))
             .select(F.col("end_station_id").alias("station_id"),
                     ((F.unix_micros("next.start_date") - F.unix_micros("end_date")) / F.lit(60e6)).alias("minutes")))
    return stays.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("stays"), F.avg("minutes").alias("mean_minutes"),
        F.median("minutes").alias("median_minutes"), F.max("minutes").alias("longest_minutes"))
