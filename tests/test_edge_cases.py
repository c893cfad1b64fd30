"""Small hand-built tables exercising boundaries, ties, nulls, repeats and bad input."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from eventide.plans import assessments, games, requests, status, trips

TRIP_SCHEMA = ("trip_id bigint, duration_sec bigint, start_date timestamp, start_station_name string, "
               "start_station_id bigint, end_date timestamp, end_station_name string, end_station_id bigint, "
               "bike_number bigint, zip_code string, subscriber_type string")
UTC = dt.timezone.utc


def trip(i, start, dur, s, e, sub="Subscriber", name=None, bike=1):
    end = start + dt.timedelta(seconds=dur)
    return (i, dur, start, name or f"S{s}", s, end, None if e is None else f"S{e}", e, bike, None, sub)


def at(day, hour, minute=0):
    # 2023-01-02 is a Monday
    return dt.datetime(2023, 1, 2 + day, hour, minute, tzinfo=UTC)


@pytest.fixture()
def trip_rows(spark):
    rows = [
        trip(1, at(0, 12, 59), 600, 1, 2),            # Monday 12:59, morning
        trip(2, at(0, 13, 0), 600, 1, 2),             # Monday 13:00, afternoon
        trip(3, at(4, 8, 0), 120, 2, 1),              # Friday, exactly 2 minutes
        trip(4, at(5, 8, 0), 1800, 1, 2),             # Saturday, exactly 30 minutes
        trip(5, at(6, 17, 0), 3600, 2, 2, "Customer"),  # Sunday round trip of exactly an hour
        trip(6, at(0, 8, 0), 1799, 1, 2),             # Monday morning commute
        trip(7, at(0, 8, 0), 1500, 1, 2),             # same minute as trip 6
        trip(8, at(0, 17, 0), 900, 2, 1),             # Monday evening return
        trip(9, at(1, 9, 0), 90, 3, None),            # null end station
        trip(10, at(1, 10, 0), 3601, 4, 4, "Customer"),  # tourist trip
        trip(11, at(1, 10, 5), 3690, 4, 4, "Customer"),  # tourist trip, mean ends in .5 minutes
    ]
    rows.append(rows[5])                               # an exact repeat of trip 6
    return spark.createDataFrame(rows, TRIP_SCHEMA)


def test_day_halves_split_at_one_pm(trip_rows):
    row = trips.day_half_counts(trip_rows).first()
    assert (row.Morning, row.Afternoon) == (8, 3)


def test_weekday_hours_count_distinct_start_minutes(trip_rows):
    got = {r.hr: r.popularTime for r in trips.popular_hours(trip_rows, "weekday").collect()}
    assert got[8] == 2          # trips 6 and 7 share a minute; trip 3 is Friday 08:00
    assert 17 not in got or got[17] == 1
    weekend = {r.hr for r in trips.popular_hours(trip_rows, "weekend").collect()}
    assert weekend == {8, 17}


def test_commuter_pairs_use_strict_bounds(trip_rows):
    got = [tuple(r) for r in trips.commuter_routes(trip_rows).collect()]
    # 1->2 in the morning (trips 6 and 7, the repeat counted once) meets 2->1 in the evening (trip 8);
    # trip 4 is on a Saturday and trip 3 is at 08:00 so 2->1 has no evening partner in reverse
    assert (1, 2, 2, 1, 3) in got
    assert all(r[0] != r[1] for r in got)


def test_reverse_pairs_are_symmetric(trip_rows):
    got = {(r.start_station_id, r.end_station_id): (r.forward_rides, r.reverse_rides)
           for r in trips.reverse_route_pairs(trip_rows).collect()}
    assert got[(1, 2)] == (5, 2)
    assert got[(2, 1)] == (2, 5)


def test_rounding_is_half_away_from_zero(trip_rows):
    got = {r.station: (r.num_rides, r.minutes) for r in trips.tourist_trips(trip_rows).collect()}
    # (3601 + 3690) / 2 = 3645.5 s = 60.758 min -> 61; trip 5 lasts exactly 3600 s and is excluded
    assert got == {4: (2, 61.0)}


def test_route_durations_keep_only_trips_over_two_minutes(trip_rows):
    got = {(r.s_st, r.e_st): r.num_rides for r in trips.route_durations(trip_rows).collect()}
    assert (2, 1) in got and got[(2, 1)] == 1   # trip 3 (exactly 120 s) is excluded, trip 8 kept


def test_one_way_durations_skip_null_stations_and_repeats(trip_rows):
    got = trips.trip_durations(trip_rows, trips.ONE_WAY).collect()
    ids = sorted(r.trip_id for r in got)
    assert ids == [1, 2, 3, 4, 6, 7, 8]


def test_unknown_station_shortens_top_list_and_renamed_station_repeats(spark, trip_rows):
    stations = spark.createDataFrame([(1, "One"), (1, "One renamed"), (3, "Three")], "station_id bigint, name string")
    got = sorted(tuple(r) for r in trips.popular_start_stations(trip_rows, stations, k=2).collect())
    # top two start ids are 1 (5 trips) and 2 (3 trips); 2 is unknown so only station 1 remains, twice
    assert got == [("One", 1, 5), ("One renamed", 1, 5)]


def test_mean_over_no_trips_is_null(spark):
    empty = spark.createDataFrame([], TRIP_SCHEMA)
    row = trips.mean_duration_by_shape(empty).first()
    assert row.avg_OneWay is None and row.avg_RoundTrip is None


def test_quality_audit_reports_every_check(spark, trip_rows):
    stations = spark.createDataFrame([(1, "One"), (2, "Two")], "station_id bigint, name string")
    got = {r.check_name: r.failing for r in trips.trip_quality_audit(trip_rows, stations).collect()}
    assert got["repeated_rows"] == 1
    assert got["null_end_station"] == 1
    assert got["unknown_start_station"] == 3      # stations 3 and 4
    assert got["over_800_minutes"] == 0
    assert len(got) == 7


def test_quality_audit_tells_copies_from_other_rows_with_the_same_id(spark):
    start, end = at(0, 8), at(0, 8, 10)
    rows = [
        (1, 600, start, "S1", 1, end, "S2", 2, 1, "A", None),
        (1, 600, start, "S1", 1, end, "S2", 2, 1, None, "A"),      # the same values in other columns
        (1, 600, start, "S1 ", 1, end, "S2", 2, 1, None, "A"),     # another name
        (1, 600, start, "S1", 1, end, None, None, 2, None, "A"),
        (1, 600, start, "S1", 1, end, None, 2, None, None, "A"),
        (None, None, None, None, None, None, None, None, None, None, None),
        (2, 48000, end, "S9", 9, start, "S2", 2, 1, "A", "A"),
    ]
    table = spark.createDataFrame([*rows, *rows, rows[0]], TRIP_SCHEMA)
    stations = spark.createDataFrame([(1, "One"), (1, "Uno"), (2, "Two")], "station_id bigint, name string")
    got = {r.check_name: r.failing for r in trips.trip_quality_audit(table, stations).collect()}
    assert got == {"repeated_rows": 8, "null_end_station": 2, "unknown_start_station": 2, "end_before_start": 1,
                   "duration_mismatch": 1, "over_800_minutes": 1, "null_subscriber_type": 2}


def test_dwell_times_with_copies_repeated_ids_and_nulls(spark):
    rows = [
        trip(1, at(0, 8), 600, 1, 2),                  # stays at 2 for 50 minutes
        trip(2, at(0, 9), 600, 2, 3),                  # stays at 3 until two days later
        trip(2, at(2, 9, 10), 600, 3, 3),              # another row with that id is another ride
        trip(3, at(2, 9, 20), 600, 3, None),           # left at once, then to an unknown station
        trip(4, at(3, 8), 600, 3, 1),                  # stays at 1 for 10 minutes
        trip(5, at(3, 8, 20), 600, 1, 2),              # the bike is moved from 2 to 1
        trip(6, at(3, 9), 600, 1, 1),                  # its last ride
        trip(7, at(0, 8), 600, 1, 2, bike=None),
        trip(8, at(0, 9), 600, 2, 2, bike=None),
    ]
    undated = (9, 600, None, "S1", 1, at(0, 7), "S1", 1, 1, None, None)
    table = spark.createDataFrame([*rows, *rows, rows[0], undated], TRIP_SCHEMA)
    got = {r.station_id: tuple(r)[1:] for r in trips.station_dwell_times(table).collect()}
    assert got == {1: (1, 10.0, 10.0, 10.0), 2: (1, 50.0, 50.0, 50.0), 3: (2, 1440.0, 1440.0, 2880.0)}


def test_availability_mean_ignores_nulls(spark):
    readings = spark.createDataFrame(
        [(1, None, 5, at(0, 8)), (1, 3, 5, at(1, 8)), (1, 4, 5, at(2, 8)), (1, 4, 5, at(2, 8)),
         (2, None, 7, at(0, 9))],
        "station_id bigint, bikes_available bigint, docks_available bigint, time timestamp")
    got = {(r.station_id, r.hr): (r.readings, r.mean_bikes) for r in status.status_hourly_profile(readings).collect()}
    assert got == {(1, 8): (3, 3.5), (2, 9): (1, None)}
    hourly = {(r.station_id, r.hr): r.bikes for r in
              status.hourly_availability(readings, "bikes_available", "bikes").collect()}
    assert hourly == {(1, 8): 4.0, (2, 9): None}


# ---------------------------------------------------------------- assessment bodies

def _messages(spark, bodies):
    rows = [(None, None if b is None else b.encode("utf-8"), "t", 0, i, dt.datetime(2021, 1, 1, tzinfo=UTC), 0)
            for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset bigint, "
                                       "timestamp timestamp, timestampType int")


def _attempt(user, exam="Exam A", started="2021-04-03T01:50:24.560Z", questions=None, **extra):
    body = {"user_exam_id": user, "base_exam_id": "b1", "exam_name": exam, "started_at": started,
            "sequences": {"attempt": 1, "questions": questions if questions is not None else
                          [{"number": 1, "question_id": "q1", "correct": True}]}}
    body.update(extra)
    return json.dumps(body)


def test_attempt_parsing_dedup_and_rejects(spark):
    # invented attempt bodies for the test
    bodies = [
        _attempt("u1"),
        _attempt("u1"),                                            # exact repeat
        json.dumps(json.loads(_attempt("u1")), sort_keys=True),     # same object, other key order
        _attempt("u1", questions=[{"number": 1, "question_id": "q1", "correct": False}]),  # differs inside
        _attempt("u2", exam=None, started="not a date", questions=[]),
        _attempt("u3", client_version="1.2"),                      # key seen in one body only
        '{"user_exam_id": "u4", "exam_name": "Exam',               # cut off
        '[1, 2]',                                                  # not an object
        None,                                                      # null body
    ]
    messages = _messages(spark, bodies)
    parsed = assessments.parse_attempts(messages)
    assert "client_version" in parsed.columns
    unique = assessments.unique_attempts(parsed)
    assert unique.count() == 4
    audit = assessments.duplicate_audit(parsed).first()
    assert (audit.total_rows, audit.distinct_rows) == (6, 4)
    assert audit.complete_distinct_rows == 1   # only u3 carries every key seen in any body
    rejected = {r.offset: r.reason for r in assessments.rejected_messages(
        messages, assessments.infer_attempt_schema(messages)).collect()}
    assert rejected == {6: "not a JSON object", 7: "not a JSON object", 8: "null value"}
    repeated = [tuple(r) for r in assessments.repeated_exam_takers(unique).collect()]
    assert repeated == [("b1", "u1", 2)]
    days = [tuple(r) for r in assessments.busiest_start_dates(unique).collect()]
    assert days == [(dt.date(2021, 4, 3), 3)]
    questions = assessments.unnest_questions(unique).filter(F.col("user_exam_id") == "u2").collect()
    assert [(q.position, q.number) for q in questions] == [(None, None)]
    assert assessments.exam_attempt_count(unique, "Exam B").first().attempts == 0


# ---------------------------------------------------------------- game events

def test_event_parsing_never_fails_and_routes_exactly(spark):
    # invented event bodies for the test
    bodies = [
        json.dumps({"event_type": "purchase_sword", "Host": "user1.example.com", "Accept": "*/*"}),
        json.dumps({"event_type": "purchase_sword", "host": "user2.example.com"}),   # lower-case host key
        json.dumps({"event_type": "Purchase_Sword", "Host": "h"}),                   # case differs: unknown
        json.dumps({"event_type": "default", "Host": "h"}),
        json.dumps({"Host": "h"}),                                                   # no type
        '{"event_type": "join_guild", "Host": "h"',                                  # cut off
        "[]",
        None,
    ]
    messages = _messages(spark, bodies)
    audit = {r.outcome: r.messages for r in games.event_routing_audit(messages).collect()}
    assert audit == {"sword_purchases": 2, "knife_purchases": 0, "guilds_joined": 0, "sword_sold": 0,
                     "knife_sold": 0, "guild_left": 0, "default": 1, "unknown_type": 1, "missing_type": 1,
                     "malformed": 3}
    rows = games.extract_event_type(messages).collect()
    assert sorted((r.host or "") for r in rows) == ["", "user1.example.com"]
    assert rows[0].timestamp == "2021-01-01 00:00:00"
    kept = games.filter_event_messages(messages).select("offset").collect()
    assert sorted(r.offset for r in kept) == [0, 1]
    profile = {r.column_name: tuple(r)[1:] for r in games.describe_event_columns(
        messages.filter("offset > 100")).collect()}
    assert profile["host"] == (0, 0, None, None) and len(profile) == 6


def test_request_headers_are_normalised_and_last_repeat_wins(spark):
    # an invented request log for the test
    headers = [{"name": "host", "value": "a.example.com"}, {"name": "ACCEPT", "value": "x"},
               {"name": "Accept", "value": "y"}, {"name": "event_type", "value": "spoof"},
               {"name": "x_forwarded-for", "value": "10.0.0.1"}]
    rows = [(1, dt.datetime(2021, 1, 1, tzinfo=UTC), "GET", "/purchase_a_sword?x=1", "10.0.0.2", headers),
            (2, dt.datetime(2021, 1, 1, tzinfo=UTC), "POST", "/purchase_a_sword", "10.0.0.2", headers),
            (3, dt.datetime(2021, 1, 1, tzinfo=UTC), "GET", "/purchase_a_sword/", "10.0.0.2", headers),
            (4, dt.datetime(2021, 1, 1, tzinfo=UTC), "HEAD", "/", "10.0.0.2", [])]
    log = spark.createDataFrame(rows, "request_id bigint, ts timestamp, method string, path string, "
                                      "remote_addr string, headers array<struct<name:string,value:string>>")
    got = {r.request_id: r for r in requests.requests_to_events(log).collect()}
    assert sorted(got) == [1, 4]
    payload = json.loads(got[1].payload)
    assert payload == {"event_type": "purchase_sword", "description": "very good sword", "Host": "a.example.com",
                       "Accept": "y", "Event-Type": "spoof", "X-Forwarded-For": "10.0.0.1"}
    assert got[1].host == "a.example.com"
    assert json.loads(got[4].payload) == {"event_type": "default"} and got[4].description is None


def test_query_views_names_frames_for_sql(spark, trip_rows):
    from eventide.sources.catalog import query_views
    got = query_views(spark, "WITH x AS (SELECT DISTINCT trip_id FROM t) SELECT count(*) AS n FROM x", t=trip_rows)
    assert got.first().n == 11


def test_capacity_pressure_with_only_null_bike_counts(spark, trip_rows):
    readings = spark.createDataFrame(
        [(1, None, 0, at(0, 8)), (1, None, 3, at(1, 8)), (9, 0, 2, at(0, 3))],
        "station_id bigint, bikes_available bigint, docks_available bigint, time timestamp")
    got = {(r.station_id, r.hr): (r.readings, r.empty_share, r.full_share, r.departures)
           for r in status.station_capacity_pressure(trip_rows, readings).collect()}
    assert got == {(1, 8): (2, None, 0.5, 3), (9, 3): (1, 1.0, 0.0, 0)}


def test_density_skips_a_shape_with_one_trip(spark):
    from eventide.plans import profiles
    rows = [trip(1, at(0, 8), 600, 1, 1), trip(2, at(0, 9), 700, 1, 2), trip(3, at(0, 9), 900, 2, 1)]
    got = profiles.duration_density(spark.createDataFrame(rows, TRIP_SCHEMA))
    assert {r.shape for r in got.collect()} == {"one_way"}
    assert got.count() == 201


def test_topic_without_attempts_gives_empty_reports(spark, tmp_path):
    # only malformed and null bodies, made up for the test
    messages = _messages(spark, ['{"cut": ', None, "[1]"])
    attempts = assessments.attempts_from_messages(messages)
    assert attempts.count() == 0
    assert assessments.exam_popularity(attempts).count() == 0
    assert assessments.duplicate_audit(assessments.parse_attempts(messages)).first().total_rows == 0
    landed = assessments.land_attempts(messages, str(tmp_path / "landed"))
    assert landed.count() == 0 and "exam_name" in landed.columns
