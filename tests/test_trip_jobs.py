import pytest

from eventide.jobs import trips as jobs
from tests.oracle import assert_same

CASES = [
    ("trip_overview", jobs.trip_overview, jobs.TRIP_OVERVIEW_SQL),
    ("longest_trips", jobs.longest_trips, jobs.LONGEST_TRIPS_SQL),
    ("day_half_counts", jobs.day_half_counts, jobs.DAY_HALF_COUNTS_SQL),
    ("popular_hours", jobs.popular_hours, jobs.POPULAR_HOURS_SQL),
    ("popular_hours_weekday", jobs.popular_hours_weekday, jobs.POPULAR_HOURS_WEEKDAY_SQL),
    ("popular_hours_weekend", jobs.popular_hours_weekend, jobs.POPULAR_HOURS_WEEKEND_SQL),
    ("one_way_trip_durations", jobs.one_way_trip_durations, jobs.ONE_WAY_TRIP_DURATIONS_SQL),
    ("round_trip_durations", jobs.round_trip_durations, jobs.ROUND_TRIP_DURATIONS_SQL),
    ("mean_duration_by_shape", jobs.mean_duration_by_shape, jobs.MEAN_DURATION_BY_SHAPE_SQL),
    ("popular_start_stations", jobs.popular_start_stations, jobs.POPULAR_START_STATIONS_SQL),
    ("popular_end_stations", jobs.popular_end_stations, jobs.POPULAR_END_STATIONS_SQL),
    ("popular_routes", jobs.popular_routes, jobs.POPULAR_ROUTES_SQL),
    ("route_durations", jobs.route_durations, jobs.ROUTE_DURATIONS_SQL),
    ("popular_route_hours", jobs.popular_route_hours, jobs.POPULAR_ROUTE_HOURS_SQL),
    ("duration_by_rider_type", jobs.duration_by_rider_type, jobs.DURATION_BY_RIDER_TYPE_SQL),
    ("popular_round_trips", jobs.popular_round_trips, jobs.POPULAR_ROUND_TRIPS_SQL),
    ("tourist_trips", jobs.tourist_trips, jobs.TOURIST_TRIPS_SQL),
    ("commuter_routes", jobs.commuter_routes, jobs.COMMUTER_ROUTES_SQL),
    ("reverse_route_pairs", jobs.reverse_route_pairs, jobs.REVERSE_ROUTE_PAIRS_SQL),
    ("station_name_conflicts", jobs.station_name_conflicts, jobs.STATION_NAME_CONFLICTS_SQL),
    ("trip_quality_audit", jobs.trip_quality_audit, jobs.TRIP_QUALITY_AUDIT_SQL),
    ("repeated_trip_ids", jobs.repeated_trip_ids, jobs.REPEATED_TRIP_IDS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_trip_job_matches_sql(spark, request, folder, name, job, sql):
    tables_dir = request.getfixturevalue(folder)
    assert_same(job(spark, tables_dir), tables_dir, sql)
