"""Trip analytics jobs over ``trips`` and ``stations``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from eventide.plans import forecast
from eventide.plans import trips as plans
from eventide.session import prepare, run_folder
from eventide.sources.landing import land, write_parquet
from eventide.sources.tables import STATIONS, TRIPS, read_table


def _trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, tables_dir, TRIPS)


def trip_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rides, distinct bikes, first start and last end of the trip table."""
    return plans.trip_overview(_trips(spark, tables_dir))


def longest_trips(spark: SparkSession, tables_dir: str, k: int = 1) -> DataFrame:
    """The k longest trips by recorded seconds (ties by trip id), with start, end and hours."""
    return plans.longest_trips(_trips(spark, tables_dir), k)


def day_half_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips starting in the morning (hours 0-12) and in the afternoon (13-23)."""
    return plans.day_half_counts(_trips(spark, tables_dir))


def popular_hours(spark: SparkSession, tables_dir: str, k: int | None = None) -> DataFrame:
    """Start hours ranked by distinct start times, all days."""
    return plans.popular_hours(_trips(spark, tables_dir), "all", k)


def popular_hours_weekday(spark: SparkSession, tables_dir: str, k: int | None = None) -> DataFrame:
    """Start hours ranked by distinct start times, Monday to Friday."""
    return plans.popular_hours(_trips(spark, tables_dir), "weekday", k)


def popular_hours_weekend(spark: SparkSession, tables_dir: str, k: int | None = None) -> DataFrame:
    """Start hours ranked by distinct start times, Saturday and Sunday."""
    return plans.popular_hours(_trips(spark, tables_dir), "weekend", k)


def one_way_trip_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes of every one-way trip."""
    return plans.trip_durations(_trips(spark, tables_dir), plans.ONE_WAY)


def round_trip_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes of every round trip."""
    return plans.trip_durations(_trips(spark, tables_dir), plans.ROUND_TRIP)


def mean_duration_by_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean minutes of one-way trips and of round trips."""
    return plans.mean_duration_by_shape(_trips(spark, tables_dir))


def popular_start_stations(spark: SparkSession, tables_dir: str, k: int | None = 3) -> DataFrame:
    """The k busiest start stations, named from the station list."""
    return plans.popular_start_stations(_trips(spark, tables_dir),
                                        read_table(spark, tables_dir, STATIONS), k)


def popular_end_stations(spark: SparkSession, tables_dir: str, k: int | None = 3) -> DataFrame:
    """The k busiest destinations, named from the station list."""
    return plans.popular_end_stations(_trips(spark, tables_dir),
                                      read_table(spark, tables_dir, STATIONS), k)


def popular_routes(spark: SparkSession, tables_dir: str, k: int | None = 20) -> DataFrame:
    """The k busiest routes, round trips included, with both station names."""
    return plans.popular_routes(_trips(spark, tables_dir), read_table(spark, tables_dir, STATIONS), k)


def route_durations(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k busiest routes over trips longer than two minutes, with mean whole minutes."""
    return plans.route_durations(_trips(spark, tables_dir), k)


def popular_route_hours(spark: SparkSession, tables_dir: str, k: int = 30) -> DataFrame:
    """The k busiest weekday (hour, route) groups by distinct start times."""
    return plans.popular_route_hours(_trips(spark, tables_dir), k)


def duration_by_rider_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean whole minutes per rider type."""
    return plans.duration_by_rider_type(_trips(spark, tables_dir))


def popular_round_trips(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Stations with the most round trips, by the name written on the trip, with mean minutes."""
    return plans.popular_round_trips(_trips(spark, tables_dir), k)


def commuter_routes(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Top commuter pairs: short weekday rides A to B in the morning met by B to A in the evening."""
    return plans.commuter_routes(_trips(spark, tables_dir), k=k)


def reverse_route_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every one-way route ridden in both directions, with the count each way."""
    return plans.reverse_route_pairs(_trips(spark, tables_dir))


def tourist_trips(spark: SparkSession, tables_dir: str, min_minutes: int = 60) -> DataFrame:
    """Stations where casual riders take round trips over an hour, with count and mean minutes."""
    return plans.tourist_trips(_trips(spark, tables_dir), min_minutes)


def station_name_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station ids carrying more than one name in the station list."""
    prepare(spark)
    return plans.station_name_conflicts(read_table(spark, tables_dir, STATIONS))


def trip_quality_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows failing each of seven basic checks on the trip table."""
    return plans.trip_quality_audit(_trips(spark, tables_dir), read_table(spark, tables_dir, STATIONS))


def repeated_trip_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip ids that occur in more than one row, with their row count."""
    from eventide.operators.relational import repeated_keys
    return repeated_keys(_trips(spark, tables_dir), ["trip_id"], "copies")


def rider_type_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and mean minutes per rider type, weekday or weekend, and start hour."""
    return plans.rider_type_hourly(_trips(spark, tables_dir))


def rebalancing_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departures, arrivals and net outflow per station and UTC day."""
    return plans.rebalancing_flows(_trips(spark, tables_dir))


def rides_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rides per start hour, counting every ride, with weekdays and weekends apart."""
    return plans.rides_per_hour(_trips(spark, tables_dir))


def station_dwell_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long bikes stand at each station before they leave again."""
    return plans.station_dwell_times(_trips(spark, tables_dir))


def station_demand_forecast(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Departures per station, day and hour as forecast and as they were, over the last 28 days.

    Also lands a forecast of the seven days after the last one, as ``next_days`` under ``root``.
    """
    root = root or run_folder(spark, "demand_forecast")
    counts = land(forecast.hourly_departures(_trips(spark, tables_dir)), f"{root}/departures")
    # One value for each day of the calendar.
    days = [row.day for row in counts.select("day").distinct().orderBy("day").collect()]
    if days:
        following = [days[-1] + dt.timedelta(i + 1) for i in range(forecast.DAYS_AHEAD)]
        write_parquet(forecast.forecast_departures(counts, days, following), f"{root}/next_days")
    past, held_out = days[:-forecast.HELD_OUT_DAYS], days[-forecast.HELD_OUT_DAYS:]
    if not past:
        return spark.createDataFrame([], "station_id long, day date, hr int, actual long, predicted double")
    predicted = forecast.forecast_departures(counts, past, held_out)
    return forecast.with_actual(predicted, counts).select("station_id", "day", "hr", "actual", "predicted")


# ---------------------------------------------------------------- DuckDB statements of the same results
# Over views named like the tables. Hours and weekdays are taken in UTC; means
# are the integer sum divided once; whole minutes round half away from zero.

_T = "WITH t AS (SELECT DISTINCT * FROM trips)"
_HR = "CAST(hour(start_date AT TIME ZONE 'UTC') AS INTEGER)"
_WEEKDAY = "isodow(start_date AT TIME ZONE 'UTC') BETWEEN 1 AND 5"
_WEEKEND = "isodow(start_date AT TIME ZONE 'UTC') IN (6, 7)"
_ROUND_MIN = ("CAST(sign(sum(duration_sec)) * ((2 * abs(sum(duration_sec)) + 60 * count(duration_sec))"
              " // (120 * count(duration_sec))) AS DOUBLE)")
_ONE_WAY = "start_station_id IS NOT NULL AND end_station_id IS NOT NULL AND start_station_id <> end_station_id"
_ROUND = "end_station_id IS NOT NULL AND start_station_id = end_station_id"
_ROUTE = "start_station_id IS NOT NULL AND end_station_id IS NOT NULL"

TRIP_OVERVIEW_SQL = f"""{_T}
SELECT count(*) AS total_rides, count(DISTINCT bike_number) AS total_bikes,
       min(start_date) AS st_time, max(end_date) AS end_time FROM t"""

LONGEST_TRIPS_SQL = f"""{_T}
SELECT start_date AS st_time, end_date AS end_time, trip_id, duration_sec / 3600.0 AS hours
FROM t ORDER BY duration_sec DESC, trip_id LIMIT 1"""

DAY_HALF_COUNTS_SQL = f"""{_T}
SELECT count(*) FILTER (WHERE {_HR} <= 12) AS Morning, count(*) FILTER (WHERE {_HR} > 12) AS Afternoon FROM t"""

POPULAR_HOURS_SQL = f"""SELECT {_HR} AS hr, count(DISTINCT start_date) AS popularTime FROM trips GROUP BY 1"""
POPULAR_HOURS_WEEKDAY_SQL = f"""SELECT {_HR} AS hr, count(DISTINCT start_date) AS popularTime
FROM trips WHERE {_WEEKDAY} GROUP BY 1"""
POPULAR_HOURS_WEEKEND_SQL = f"""SELECT {_HR} AS hr, count(DISTINCT start_date) AS popularTime
FROM trips WHERE {_WEEKEND} GROUP BY 1"""

ONE_WAY_TRIP_DURATIONS_SQL = f"""{_T} SELECT trip_id, duration_sec / 60.0 AS time FROM t WHERE {_ONE_WAY}"""
ROUND_TRIP_DURATIONS_SQL = f"""{_T} SELECT trip_id, duration_sec / 60.0 AS time FROM t WHERE {_ROUND}"""

MEAN_DURATION_BY_SHAPE_SQL = f"""{_T}
SELECT sum(duration_sec) FILTER (WHERE {_ONE_WAY})::DOUBLE / (count(*) FILTER (WHERE {_ONE_WAY}) * 60) AS avg_OneWay,
       sum(duration_sec) FILTER (WHERE {_ROUND})::DOUBLE / (count(*) FILTER (WHERE {_ROUND}) * 60) AS avg_RoundTrip
FROM t"""

_STATION_TOP = """{t},
c AS (SELECT {col} AS st, count(*) AS num_rides FROM t WHERE {col} IS NOT NULL GROUP BY 1
      ORDER BY num_rides DESC, st LIMIT 3),
n AS (SELECT DISTINCT station_id, name FROM stations)
SELECT n.name, c.st, c.num_rides FROM c JOIN n ON c.st = n.station_id"""
POPULAR_START_STATIONS_SQL = _STATION_TOP.format(t=_T, col="start_station_id")
POPULAR_END_STATIONS_SQL = _STATION_TOP.format(t=_T, col="end_station_id")

POPULAR_ROUTES_SQL = f"""{_T},
r AS (SELECT start_station_id AS s_st, end_station_id AS e_st, count(*) AS num_rides FROM t
      WHERE {_ROUTE} GROUP BY 1, 2 ORDER BY num_rides DESC, s_st, e_st LIMIT 20),
n AS (SELECT DISTINCT station_id, name FROM stations)
SELECT a.name AS start_station_name, b.name AS end_station_name, r.s_st, r.e_st, r.num_rides
FROM r LEFT JOIN n a ON r.s_st = a.station_id LEFT JOIN n b ON r.e_st = b.station_id"""

ROUTE_DURATIONS_SQL = f"""{_T}
SELECT start_station_id AS s_st, end_station_id AS e_st, count(*) AS num_rides, {_ROUND_MIN} AS minutes
FROM t WHERE duration_sec > 120 AND {_ROUTE} GROUP BY 1, 2 ORDER BY num_rides DESC, s_st, e_st LIMIT 10"""

POPULAR_ROUTE_HOURS_SQL = f"""SELECT {_HR} AS hr, count(DISTINCT start_date) AS num_rides, start_station_id, end_station_id
FROM trips WHERE {_WEEKDAY} AND {_ROUTE} GROUP BY 1, 3, 4
ORDER BY num_rides DESC, hr, start_station_id, end_station_id LIMIT 30"""

DURATION_BY_RIDER_TYPE_SQL = f"""{_T} SELECT subscriber_type, {_ROUND_MIN} AS minutes FROM t GROUP BY 1"""

POPULAR_ROUND_TRIPS_SQL = f"""{_T}
SELECT start_station_id AS station, count(*) AS num_rides, {_ROUND_MIN} AS time, start_station_name AS name
FROM t WHERE {_ROUND} GROUP BY 1, 4 ORDER BY num_rides DESC, station, name LIMIT 5"""

TOURIST_TRIPS_SQL = f"""{_T}
SELECT start_station_id AS station, count(*) AS num_rides, {_ROUND_MIN} AS minutes
FROM t WHERE {_ROUND} AND subscriber_type = 'Customer' AND duration_sec > 3600 GROUP BY 1"""

COMMUTER_ROUTES_SQL = f"""{_T},
c AS (SELECT start_station_id AS s, end_station_id AS e,
             count(*) FILTER (WHERE {_HR} IN (7, 8, 9)) AS m,
             count(*) FILTER (WHERE {_HR} IN (16, 17, 18)) AS ev
      FROM t WHERE {_ONE_WAY} AND {_WEEKDAY} AND duration_sec < 1800 GROUP BY 1, 2)
SELECT a.s AS start_station_id, a.e AS end_station_id, a.m AS morning_rides, b.ev AS evening_rides,
       a.m + b.ev AS total_rides
FROM c a JOIN c b ON a.s = b.e AND a.e = b.s
WHERE a.m > 0 AND b.ev > 0
ORDER BY total_rides DESC, start_station_id, end_station_id LIMIT 5"""

REVERSE_ROUTE_PAIRS_SQL = f"""{_T},
c AS (SELECT start_station_id AS s, end_station_id AS e, count(*) AS n FROM t WHERE {_ONE_WAY} GROUP BY 1, 2)
SELECT a.s AS start_station_id, a.e AS end_station_id, a.n AS forward_rides, b.n AS reverse_rides
FROM c a JOIN c b ON a.s = b.e AND a.e = b.s"""

STATION_NAME_CONFLICTS_SQL = """SELECT station_id, list_sort(list(DISTINCT name)) AS names,
       count(DISTINCT name) AS name_count
FROM stations GROUP BY station_id HAVING count(DISTINCT name) > 1"""

TRIP_QUALITY_AUDIT_SQL = f"""{_T},
k AS (SELECT DISTINCT station_id FROM stations),
a AS (SELECT
  (SELECT count(*) FROM trips) - (SELECT count(*) FROM t) AS repeated_rows,
  count(*) FILTER (WHERE end_station_id IS NULL) AS null_end_station,
  count(*) FILTER (WHERE start_station_id NOT IN (SELECT station_id FROM k)) AS unknown_start_station,
  count(*) FILTER (WHERE end_date < start_date) AS end_before_start,
  count(*) FILTER (WHERE abs(epoch(end_date) - epoch(start_date) - duration_sec) >= 60) AS duration_mismatch,
  count(*) FILTER (WHERE duration_sec >= 48000) AS over_800_minutes,
  count(*) FILTER (WHERE subscriber_type IS NULL) AS null_subscriber_type
  FROM t)
SELECT check_name, CAST(failing AS BIGINT) AS failing FROM a
UNPIVOT (failing FOR check_name IN (repeated_rows, null_end_station, unknown_start_station, end_before_start,
                                    duration_mismatch, over_800_minutes, null_subscriber_type))"""

REPEATED_TRIP_IDS_SQL = """SELECT trip_id, count(*) AS copies FROM trips GROUP BY trip_id HAVING count(*) > 1"""


RIDER_TYPE_HOURLY_SQL = f"""{_T}
SELECT subscriber_type, CASE WHEN {_WEEKDAY} THEN 'weekday' ELSE 'weekend' END AS day_type, {_HR} AS hr,
       count(*) AS trips, sum(duration_sec)::DOUBLE / (count(duration_sec) * 60) AS mean_minutes
FROM t GROUP BY 1, 2, 3"""

REBALANCING_FLOWS_SQL = f"""{_T},
m AS (SELECT start_station_id AS station_id, CAST(start_date AT TIME ZONE 'UTC' AS DATE) AS day, 1 AS o, 0 AS i FROM t
      UNION ALL
      SELECT end_station_id, CAST(end_date AT TIME ZONE 'UTC' AS DATE), 0, 1 FROM t WHERE end_station_id IS NOT NULL)
SELECT station_id, day, CAST(sum(o) AS BIGINT) AS departures, CAST(sum(i) AS BIGINT) AS arrivals,
       CAST(sum(o) - sum(i) AS BIGINT) AS net_outflow
FROM m GROUP BY 1, 2"""

RIDES_PER_HOUR_SQL = f"""{_T}
SELECT {_HR} AS hr, count(*) AS rides, count(*) FILTER (WHERE {_WEEKDAY}) AS weekday_rides,
       count(*) FILTER (WHERE NOT {_WEEKDAY}) AS weekend_rides
FROM t WHERE start_date IS NOT NULL GROUP BY 1"""

STATION_DWELL_TIMES_SQL = f"""{_T},
n AS (SELECT *, lead(start_date) OVER w AS next_start, lead(start_station_id) OVER w AS next_station FROM t
      WHERE bike_number IS NOT NULL WINDOW w AS (PARTITION BY bike_number ORDER BY start_date, trip_id)),
s AS (SELECT end_station_id AS station_id, (epoch_us(next_start) - epoch_us(end_date)) / 60e6 AS minutes FROM n
      WHERE next_station = end_station_id AND next_start >= end_date)
SELECT station_id, count(*) AS stays, avg(minutes) AS mean_minutes, median(minutes) AS median_minutes,
       max(minutes) AS longest_minutes FROM s GROUP BY 1"""
