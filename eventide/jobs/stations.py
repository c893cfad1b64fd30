"""Dock-reading, region and distribution jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.plans import profiles, regions, status
from eventide.session import prepare, run_folder
from eventide.sources.landing import land
from eventide.sources.tables import STATION_INFO, STATION_STATUS, TRIPS, read_table


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, tables_dir, name)


def dock_availability(spark: SparkSession, tables_dir: str, k: int | None = None) -> DataFrame:
    """Mean docks available per station and hour of day, beside that hour's departures."""
    return status.dock_availability(_read(spark, tables_dir, TRIPS), _read(spark, tables_dir, STATION_STATUS), k)


def bike_availability(spark: SparkSession, tables_dir: str, k: int | None = 10) -> DataFrame:
    """Mean bikes available per station and hour of day, beside that hour's departures (top k)."""
    return status.bike_availability(_read(spark, tables_dir, TRIPS), _read(spark, tables_dir, STATION_STATUS), k)


def status_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings, stations reporting, first and last reading of the dock readings."""
    return status.status_overview(_read(spark, tables_dir, STATION_STATUS))


def status_hourly_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings and unrounded mean bikes and docks per station and hour of day."""
    return status.status_hourly_profile(_read(spark, tables_dir, STATION_STATUS))


def trips_with_regions(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Land the region-annotated trip table and return it as read back from Parquet."""
    table = regions.with_regions(_read(spark, tables_dir, TRIPS), _read(spark, tables_dir, STATION_INFO))
    return land(table, output or run_folder(spark, "trips_with_regions"))


def top_routes_per_region(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The k busiest station pairs within each region, ranked from 1."""
    return regions.top_routes_per_region(_read(spark, tables_dir, TRIPS), _read(spark, tables_dir, STATION_INFO), k)


def top_regions(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The k regions with the most trips."""
    return regions.top_regions(_read(spark, tables_dir, TRIPS), _read(spark, tables_dir, STATION_INFO), k)


def station_trips_per_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per region and short station name."""
    return regions.station_trips_per_region(_read(spark, tables_dir, TRIPS), _read(spark, tables_dir, STATION_INFO))


def top_bikes_in_top_regions(spark: SparkSession, tables_dir: str, regions_: int = 3, k: int = 10) -> DataFrame:
    """The most-used bikes in each of the busiest regions."""
    return regions.top_bikes_in_top_regions(_read(spark, tables_dir, TRIPS),
                                            _read(spark, tables_dir, STATION_INFO), regions_, k)


def duration_histogram(spark: SparkSession, tables_dir: str, width: float = 1.0) -> DataFrame:
    """Histogram of trip minutes per shape below the plot cuts, with densities."""
    return profiles.duration_histogram(_read(spark, tables_dir, TRIPS), width)


def duration_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaussian kernel density of trip minutes per shape on a 201-point grid."""
    return profiles.duration_density(_read(spark, tables_dir, TRIPS))


def approx_duration_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles and 95th percentile of trip minutes per shape."""
    return profiles.approx_duration_percentiles(_read(spark, tables_dir, TRIPS))


def availability_box_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-plot numbers per station over its 24 hourly mean bikes and docks."""
    return profiles.availability_box_summary(_read(spark, tables_dir, STATION_STATUS))


def route_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Origin by destination matrix of ride counts for the route heat map."""
    return profiles.route_matrix(_read(spark, tables_dir, TRIPS))


def station_capacity_pressure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shares of empty and full readings per station and hour, beside departures."""
    return status.station_capacity_pressure(_read(spark, tables_dir, TRIPS), _read(spark, tables_dir, STATION_STATUS))


# ---------------------------------------------------------------- DuckDB statements of the same results

_T = "WITH t AS (SELECT DISTINCT * FROM trips)"
_R = "r AS (SELECT DISTINCT station_id, time, bikes_available, docks_available FROM station_status)"
_HR = "CAST(hour({0} AT TIME ZONE 'UTC') AS INTEGER)"
_RMEAN = "CAST(sign(sum({0})) * ((2 * abs(sum({0})) + count({0})) // (2 * count({0}))) AS DOUBLE)"

_AVAIL = """{t}, {r},
a AS (SELECT station_id, {hr_time} AS hr, {rmean} AS {alias} FROM r GROUP BY 1, 2),
d AS (SELECT start_station_id, {hr_start} AS hr, count(*) AS popHr FROM t GROUP BY 1, 2)
SELECT a.{alias}, d.hr, d.popHr, d.start_station_id FROM d JOIN a ON d.start_station_id = a.station_id AND d.hr = a.hr"""

DOCK_AVAILABILITY_SQL = _AVAIL.format(t=_T, r=_R, hr_time=_HR.format("time"), hr_start=_HR.format("start_date"),
                                      rmean=_RMEAN.format("docks_available"), alias="docks")
BIKE_AVAILABILITY_SQL = _AVAIL.format(t=_T, r=_R, hr_time=_HR.format("time"), hr_start=_HR.format("start_date"),
                                      rmean=_RMEAN.format("bikes_available"), alias="bikes") + \
    "\nORDER BY d.popHr DESC, d.start_station_id, d.hr LIMIT 10"

STATUS_OVERVIEW_SQL = f"""WITH {_R}
SELECT count(*) AS readings, count(DISTINCT station_id) AS stations, min(time) AS first_reading,
       max(time) AS last_reading FROM r"""

STATUS_HOURLY_PROFILE_SQL = f"""WITH {_R}
SELECT station_id, {_HR.format('time')} AS hr, count(*) AS readings,
       sum(bikes_available)::DOUBLE / count(bikes_available) AS mean_bikes,
       sum(docks_available)::DOUBLE / count(docks_available) AS mean_docks
FROM r GROUP BY 1, 2"""

TRIPS_WITH_REGIONS_SQL = """WITH t AS (SELECT DISTINCT trip_id, duration_sec, start_date, end_date, start_station_id,
                        end_station_id, bike_number, subscriber_type FROM trips)
SELECT t.*, a.region_id AS start_region_id, a.short_name AS start_short_name,
       b.region_id AS end_region_id, b.short_name AS end_short_name
FROM t LEFT JOIN station_info a ON t.start_station_id = a.station_id
LEFT JOIN station_info b ON t.end_station_id = b.station_id"""

_PLACED = f"""{_T},
p AS (SELECT t.*, s.region_id, s.short_name FROM t JOIN station_info s ON t.start_station_id = s.station_id)"""

TOP_ROUTES_PER_REGION_SQL = f"""{_PLACED},
c AS (SELECT region_id, start_station_id, end_station_id, count(*) AS num_rides FROM p
      WHERE end_station_id IS NOT NULL GROUP BY 1, 2, 3),
k AS (SELECT *, CAST(row_number() OVER (PARTITION BY region_id
             ORDER BY num_rides DESC, start_station_id, end_station_id) AS INTEGER) AS rank FROM c)
SELECT * FROM k WHERE rank <= 5"""

TOP_REGIONS_SQL = f"""{_PLACED}
SELECT region_id, count(*) AS num_rides FROM p GROUP BY 1 ORDER BY num_rides DESC, region_id LIMIT 3"""

STATION_TRIPS_PER_REGION_SQL = f"""{_PLACED}
SELECT region_id, short_name, count(*) AS num_trips FROM p GROUP BY 1, 2"""

TOP_BIKES_IN_TOP_REGIONS_SQL = f"""{_PLACED},
g AS (SELECT region_id FROM p GROUP BY 1 ORDER BY count(*) DESC, region_id LIMIT 3),
c AS (SELECT region_id, bike_number, count(*) AS num_rides FROM p WHERE region_id IN (SELECT region_id FROM g)
      GROUP BY 1, 2),
k AS (SELECT *, CAST(row_number() OVER (PARTITION BY region_id ORDER BY num_rides DESC, bike_number) AS INTEGER)
      AS rank FROM c)
SELECT * FROM k WHERE rank <= 10"""

_SHAPED = f"""{_T}, s AS (
  SELECT CASE WHEN start_station_id IS NOT NULL AND end_station_id IS NOT NULL
                   AND start_station_id <> end_station_id THEN 'one_way'
              WHEN end_station_id IS NOT NULL AND start_station_id = end_station_id THEN 'round_trip' END AS shape,
         duration_sec / 60.0 AS minutes FROM t),
k AS (SELECT * FROM s WHERE (shape = 'one_way' AND minutes < 100) OR (shape = 'round_trip' AND minutes < 800))"""

DURATION_HISTOGRAM_SQL = f"""{_SHAPED},
b AS (SELECT shape, CAST(floor(minutes) AS DOUBLE) AS bin_start, count(*) AS trips FROM k GROUP BY 1, 2)
SELECT shape, bin_start, trips, trips / sum(trips) OVER (PARTITION BY shape) AS density FROM b"""

DURATION_DENSITY_SQL = f"""{_SHAPED},
st AS (SELECT shape, count(*) AS n, stddev_samp(minutes) * pow(count(*), -0.2) AS h,
              CASE WHEN shape = 'one_way' THEN 100.0 ELSE 800.0 END AS upper
       FROM k GROUP BY shape HAVING count(*) >= 2 AND stddev_samp(minutes) > 0),
g AS (SELECT st.*, i, upper * i / 200.0 AS x FROM st, range(0, 201) AS r(i))
SELECT g.shape, g.x, sum(exp(-pow(g.x - k.minutes, 2) / (2 * g.h * g.h))) / (g.n * g.h * sqrt(2 * pi())) AS density
FROM g JOIN k ON g.shape = k.shape GROUP BY g.shape, g.x, g.n, g.h"""

AVAILABILITY_BOX_SUMMARY_SQL = f"""WITH {_R},
h AS (SELECT station_id, {_HR.format('time')} AS hr, {_RMEAN.format('bikes_available')} AS bikes,
             {_RMEAN.format('docks_available')} AS docks FROM r GROUP BY 1, 2),
l AS (SELECT 'bikes' AS measure, station_id, bikes AS value FROM h WHERE bikes IS NOT NULL
      UNION ALL SELECT 'docks', station_id, docks FROM h WHERE docks IS NOT NULL),
q AS (SELECT measure, station_id, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
             quantile_cont(value, 0.75) AS q3 FROM l GROUP BY 1, 2)
SELECT q.measure, q.station_id, q.q1, q.median, q.q3,
       CAST(min(value) FILTER (WHERE value >= q1 - 1.5 * (q3 - q1)) AS DOUBLE) AS lower_whisker,
       CAST(max(value) FILTER (WHERE value <= q3 + 1.5 * (q3 - q1)) AS DOUBLE) AS upper_whisker,
       count(*) FILTER (WHERE value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1)) AS outliers
FROM q JOIN l USING (measure, station_id) GROUP BY 1, 2, 3, 4, 5"""


STATION_CAPACITY_PRESSURE_SQL = f"""{_T}, {_R},
a AS (SELECT station_id, {_HR.format('time')} AS hr, count(*) AS readings,
             count(*) FILTER (WHERE bikes_available = 0) / count(bikes_available) AS empty_share,
             count(*) FILTER (WHERE docks_available = 0) / count(docks_available) AS full_share
      FROM r GROUP BY 1, 2),
d AS (SELECT start_station_id AS station_id, {_HR.format('start_date')} AS hr, count(*) AS popHr FROM t GROUP BY 1, 2)
SELECT a.station_id, a.hr, a.readings, a.empty_share, a.full_share, coalesce(d.popHr, 0) AS departures
FROM a LEFT JOIN d USING (station_id, hr)"""
