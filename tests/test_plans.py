"""Physical-plan checks: pruned reads, pushed filters, no Python evaluation, no cartesian joins."""

import contextlib
import io
import re

import pytest

from eventide.jobs import assessments, games, stations, trips


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


JOBS = [trips.trip_overview, trips.longest_trips, trips.day_half_counts, trips.popular_hours,
        trips.one_way_trip_durations, trips.mean_duration_by_shape, trips.popular_start_stations,
        trips.popular_routes, trips.route_durations, trips.popular_route_hours, trips.commuter_routes,
        trips.reverse_route_pairs, trips.tourist_trips, trips.repeated_trip_ids, stations.dock_availability,
        stations.status_hourly_profile, stations.top_routes_per_region, stations.top_bikes_in_top_regions,
        stations.duration_histogram, stations.duration_density, stations.availability_box_summary,
        assessments.exam_popularity, assessments.question_accuracy, assessments.exam_catalog,
        games.host_event_counts, games.event_routing_audit, games.describe_event_columns, games.host_sessions,
        games.guild_memberships, games.item_trade_gaps]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plan_is_jvm_only_and_join_safe(spark, sf0001, job):
    plan = plan_of(job(spark, sf0001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def _read_schemas(plan: str) -> list[str]:
    return re.findall(r"ReadSchema: (struct<.*>)", plan)


def test_trip_reports_read_only_the_columns_they_use(spark, sf0001):
    plan = plan_of(trips.commuter_routes(spark, sf0001))
    schemas = _read_schemas(plan)
    assert schemas and all("zip_code" not in s and "bike_number" not in s and "name" not in s for s in schemas)
    assert "LessThan(duration_sec,1800)" in plan


def test_station_lookup_is_broadcast_after_the_size_check(spark, sf0001):
    plan = plan_of(trips.popular_start_stations(spark, sf0001))
    assert "BroadcastHashJoin" in plan


def test_host_filter_reaches_the_parse_once(spark, sf0001):
    plan = plan_of(games.events_for_host(spark, sf0001))
    assert plan.count("from_json") == 1
    assert _read_schemas(plan) == ["struct<value:binary,timestamp:timestamp>"]


def test_ordered_event_reports_shuffle_no_bodies(spark, sf0001):
    for report in (games.guild_memberships, games.item_trade_gaps):
        plan = plan_of(report(spark, sf0001))
        # once for the events and once for their summary per minute, which run as one reused shuffle
        assert plan.count("from_json") == 2
        exchanged = [part.split("Arguments")[0] for part in plan.split("\n\n") if ") Exchange" in part]
        assert exchanged and not any("value#" in part or "_text#" in part for part in exchanged)


def test_dwell_times_read_and_shuffle_trips_once(spark, sf0001):
    stays = trips.station_dwell_times(spark, sf0001)
    stays.collect()
    ran = stays._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert ran.count("FileScan") == 1
    # by bike and day; by bike, for the last trip of each day; by station
    assert len(re.findall(r"[+:]- Exchange", ran)) == 3


def test_quality_audit_shuffles_no_names_or_times(spark, sf0001):
    plan = plan_of(trips.trip_quality_audit(spark, sf0001))
    exchanged = [part.split("Arguments")[0] for part in plan.split("\n\n") if ") Exchange" in part]
    assert any("trip_id#" in part for part in exchanged)
    assert not any(re.search("_name#|_date#|zip_code#|bike_number#", part) for part in exchanged)


def test_topic_range_is_pushed_to_the_scan(spark, sf0001):
    plan = plan_of(assessments.read_assessment_range(spark, sf0001, 10, 20))
    assert "GreaterThanOrEqual(offset,10)" in plan and "LessThan(offset,20)" in plan


def test_bounded_broadcast_falls_back_to_a_shuffle_join_above_its_bound(spark):
    from eventide.operators.relational import bounded_broadcast
    big = spark.range(1000).withColumnRenamed("id", "k")
    small = spark.range(5).withColumnRenamed("id", "k")
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        hinted = plan_of(big.join(bounded_broadcast(small, max_rows=10), "k"))
        refused = plan_of(big.join(bounded_broadcast(small, max_rows=3), "k"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert "BroadcastHashJoin" in hinted
    assert "BroadcastHashJoin" not in refused and "SortMergeJoin" in refused
