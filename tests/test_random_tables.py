"""Differential checks on random small trip tables: Spark jobs against their DuckDB statements.

The tables are generated for the test: few stations so routes, ties and
repeats are common, with null end stations, repeated rows, minute-aligned
starts and durations straddling the report bounds.
"""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from eventide.jobs import stations as station_jobs
from eventide.jobs import trips as jobs
from tests.oracle import assert_same

BASE = dt.datetime(2023, 1, 2, tzinfo=dt.timezone.utc)

trip_rows = st.lists(
    st.tuples(
        st.integers(0, 13 * 24 * 60 - 1),                              # start minute over two weeks
        st.sampled_from([60, 119, 120, 121, 900, 1799, 1800, 3599, 3600, 3601, 3690, 48000, 50000]),
        st.integers(1, 5),                                             # start station
        st.one_of(st.none(), st.integers(1, 5)),                       # end station
        st.sampled_from(["Subscriber", "Customer", None]),
        st.integers(1, 4),                                             # bike
        st.integers(0, 2),                                             # extra copies
    ),
    min_size=1, max_size=60)


def _write(folder, rows):
    trips = {k: [] for k in ("trip_id", "duration_sec", "start_date", "start_station_name", "start_station_id",
                             "end_date", "end_station_name", "end_station_id", "bike_number", "zip_code",
                             "subscriber_type")}
    for i, (minute, dur, s, e, sub, bike, copies) in enumerate(rows):
        start = BASE + dt.timedelta(minutes=minute)
        for _ in range(copies + 1):
            for k, v in zip(trips, (i, dur, start, f"S{s}", s, start + dt.timedelta(seconds=dur),
                                    None if e is None else f"S{e}", e, bike, None, sub)):
                trips[k].append(v)
    schema = pa.schema([("trip_id", pa.int64()), ("duration_sec", pa.int64()),
                        ("start_date", pa.timestamp("us", tz="UTC")), ("start_station_name", pa.string()),
                        ("start_station_id", pa.int64()), ("end_date", pa.timestamp("us", tz="UTC")),
                        ("end_station_name", pa.string()), ("end_station_id", pa.int64()),
                        ("bike_number", pa.int64()), ("zip_code", pa.string()), ("subscriber_type", pa.string())])
    pq.write_table(pa.table(trips, schema=schema), os.path.join(folder, "trips.parquet"))
    stations = pa.table({"station_id": [1, 1, 2, 3, 4], "name": ["One", "One ", "Two", "Three", "Four"]})
    pq.write_table(stations, os.path.join(folder, "stations.parquet"))
    info = pa.table({"station_id": [1, 2, 3, 5], "name": ["One", "Two", "Three", "Five"],
                     "short_name": ["A", None, "C", "E"], "region_id": [10, 10, 20, 30]})
    pq.write_table(info, os.path.join(folder, "station_info.parquet"))


CASES = [
    (jobs.popular_hours_weekday, jobs.POPULAR_HOURS_WEEKDAY_SQL),
    (jobs.mean_duration_by_shape, jobs.MEAN_DURATION_BY_SHAPE_SQL),
    (jobs.popular_start_stations, jobs.POPULAR_START_STATIONS_SQL),
    (jobs.popular_routes, jobs.POPULAR_ROUTES_SQL),
    (jobs.route_durations, jobs.ROUTE_DURATIONS_SQL),
    (jobs.popular_round_trips, jobs.POPULAR_ROUND_TRIPS_SQL),
    (jobs.tourist_trips, jobs.TOURIST_TRIPS_SQL),
    (jobs.commuter_routes, jobs.COMMUTER_ROUTES_SQL),
    (jobs.reverse_route_pairs, jobs.REVERSE_ROUTE_PAIRS_SQL),
    (jobs.trip_quality_audit, jobs.TRIP_QUALITY_AUDIT_SQL),
    (jobs.station_dwell_times, jobs.STATION_DWELL_TIMES_SQL),
    (station_jobs.top_routes_per_region, station_jobs.TOP_ROUTES_PER_REGION_SQL),
    (station_jobs.top_bikes_in_top_regions, station_jobs.TOP_BIKES_IN_TOP_REGIONS_SQL),
    (station_jobs.duration_histogram, station_jobs.DURATION_HISTOGRAM_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_random_trip_tables_agree_with_sql(spark, tmp_path_factory, job, sql):
    @settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
    @given(trip_rows)
    def check(rows):
        folder = str(tmp_path_factory.mktemp("trips"))
        _write(folder, rows)
        assert_same(job(spark, folder), folder, sql)

    check()
