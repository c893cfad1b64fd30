import pytest

from eventide.jobs import assessments, games, stations, trips
from tests.oracle import assert_same

CASES = [
    ("rider_type_hourly", trips.rider_type_hourly, trips.RIDER_TYPE_HOURLY_SQL),
    ("rebalancing_flows", trips.rebalancing_flows, trips.REBALANCING_FLOWS_SQL),
    ("exam_pass_rates", assessments.exam_pass_rates, assessments.EXAM_PASS_RATES_SQL),
    ("host_item_balance", games.host_item_balance, games.HOST_ITEM_BALANCE_SQL),
    ("host_sessions", games.host_sessions, games.HOST_SESSIONS_SQL),
    ("guild_memberships", games.guild_memberships, games.GUILD_MEMBERSHIPS_SQL),
    ("item_trade_gaps", games.item_trade_gaps, games.ITEM_TRADE_GAPS_SQL),
    ("station_capacity_pressure", stations.station_capacity_pressure, stations.STATION_CAPACITY_PRESSURE_SQL),
    ("question_difficulty_by_position", assessments.question_difficulty_by_position,
     assessments.QUESTION_DIFFICULTY_BY_POSITION_SQL),
    ("rides_per_hour", trips.rides_per_hour, trips.RIDES_PER_HOUR_SQL),
    ("station_dwell_times", trips.station_dwell_times, trips.STATION_DWELL_TIMES_SQL),
    ("attempts_per_exam_taker", assessments.attempts_per_exam_taker, assessments.ATTEMPTS_PER_EXAM_TAKER_SQL),
    ("exam_retake_improvement", assessments.exam_retake_improvement, assessments.EXAM_RETAKE_IMPROVEMENT_SQL),
    ("question_discrimination", assessments.question_discrimination, assessments.QUESTION_DISCRIMINATION_SQL),
    ("parse_event_fields", games.parse_event_fields, games.PARSE_EVENT_FIELDS_SQL),
    ("stream_hourly_activity", games.stream_hourly_activity, games.STREAM_HOURLY_ACTIVITY_SQL),
    ("host_retention", games.host_retention, games.HOST_RETENTION_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_added_job_matches_sql(spark, request, folder, name, job, sql):
    tables_dir = request.getfixturevalue(folder)
    assert_same(job(spark, tables_dir), tables_dir, sql)
