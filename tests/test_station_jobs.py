import pytest

from eventide.jobs import stations as jobs
from tests.oracle import assert_same

CASES = [
    ("dock_availability", jobs.dock_availability, jobs.DOCK_AVAILABILITY_SQL),
    ("bike_availability", jobs.bike_availability, jobs.BIKE_AVAILABILITY_SQL),
    ("status_overview", jobs.status_overview, jobs.STATUS_OVERVIEW_SQL),
    ("status_hourly_profile", jobs.status_hourly_profile, jobs.STATUS_HOURLY_PROFILE_SQL),
    ("trips_with_regions", jobs.trips_with_regions, jobs.TRIPS_WITH_REGIONS_SQL),
    ("top_routes_per_region", jobs.top_routes_per_region, jobs.TOP_ROUTES_PER_REGION_SQL),
    ("top_regions", jobs.top_regions, jobs.TOP_REGIONS_SQL),
    ("station_trips_per_region", jobs.station_trips_per_region, jobs.STATION_TRIPS_PER_REGION_SQL),
    ("top_bikes_in_top_regions", jobs.top_bikes_in_top_regions, jobs.TOP_BIKES_IN_TOP_REGIONS_SQL),
    ("duration_histogram", jobs.duration_histogram, jobs.DURATION_HISTOGRAM_SQL),
    ("duration_density", jobs.duration_density, jobs.DURATION_DENSITY_SQL),
    ("availability_box_summary", jobs.availability_box_summary, jobs.AVAILABILITY_BOX_SUMMARY_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_station_job_matches_sql(spark, request, folder, name, job, sql):
    tables_dir = request.getfixturevalue(folder)
    assert_same(job(spark, tables_dir), tables_dir, sql)
