"""Every job agrees on which message bodies hold one JSON object. The bodies are made up for the tests."""
import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from eventide.functions.json import json_value
from eventide.plans import assessments, games, profiles
from eventide.sources.topics import ENVELOPE_SCHEMA

GOOD = [b'{"event_type":"join_guild"}', b' {"event_type":"join_guild"}\n', b'{"event_type":"join_guild","x":{"y":[1,null]}}',
        '{"event_type":"join_guild","é":"ü"}'.encode(), b'{"event_type":"sell_knife","event_type":"join_guild"}']
BAD = [None, b"", b" ", b"null", b"1", b'"x"', b"[]", b'[{"event_type":"join_guild"}]', b'{"event_type":"join_guild"',
       b'{"event_type":"join_guild"} x', b'{"event_type":"join_guild"}{}', b'{"event_type":"join_guild"},{}',
       b'{"event_type":"join_guild"}]', b"{'event_type':'join_guild'}", b'{"event_type":"join_guild","x":NaN}',
       b'{"event_type":"join_guild","x":"\xff"}', b"{event_type:1}", b'{"event_type":"join_guild",}']


def topic(spark, bodies):
    return spark.createDataFrame([(None, body, "t", 0, i, dt.datetime(2022, 1, 1), 0) for i, body in enumerate(bodies)],
                                 ENVELOPE_SCHEMA)


def attempt(**fields):
    return json.dumps({"exam_name": "e", "base_exam_id": "b", "user_exam_id": "u", **fields}).encode()


@pytest.mark.parametrize("bodies, objects", [(GOOD, len(GOOD)), (BAD, 0)], ids=["good", "bad"])
def test_all_jobs_judge_bodies_alike(spark, bodies, objects):
    messages = topic(spark, bodies)
    audit = {r.outcome: r.messages for r in games.event_routing_audit(messages).collect()}
    assert (audit["guild_left"], audit["guilds_joined"], audit["malformed"]) == (0, objects, len(bodies) - objects)
    assert games.routed_events(messages).count() == objects
    assert assessments.parse_attempts(messages).count() == objects
    values = messages.select(F.schema_of_variant(json_value(F.col("value").cast("string"))).alias("kind"))
    assert values.filter("kind like 'OBJECT%'").count() == objects


def test_odd_attempts_leave_reports_alone(spark):
    questions = {"sequences": {"questions": [{"question_id": "q", "correct": None, "number": 1}]}}
    messages = topic(spark, [attempt(), attempt(Exam_Name="other"), attempt(sequences="text"), attempt(sequences={"questions": []}),
                             attempt(**questions)])
    attempts = assessments.attempts_from_messages(messages)
    assert "Exam_Name_2" in attempts.columns
    assert [tuple(r) for r in assessments.exam_popularity(attempts).collect()] == [("e", attempts.count())]
    unnested = assessments.unnest_questions(attempts)
    assert dict(unnested.dtypes)["correct"] == "boolean"
    assert unnested.filter("question_id is not null").count() == 1
    assert assessments.exam_pass_rates(attempts).count() == 1


def test_attempts_without_any_question(spark):
    attempts = assessments.attempts_from_messages(topic(spark, [attempt(), attempt(x=1)]))
    assert assessments.unnest_questions(attempts).count() == 2
    assert assessments.question_accuracy(attempts).count() == 0


def test_matrix_has_a_column_for_every_destination(spark):
    trips = spark.range(2001).selectExpr("id trip_id", "1L start_station_id", "id end_station_id")
    row = profiles.route_matrix(trips).collect()
    assert len(row) == 1 and len(row[0]) == 2002 and sum(row[0][1:]) == 2001


def test_attempts_that_differ_only_in_a_type_or_an_unfit_value(spark):
    forms = [attempt(max_attempts="1"), attempt(max_attempts=1), attempt(sequences={"attempt": "x"}), attempt(sequences={"attempt": "y"}),
             attempt(max_attempts="1", note=None), json.dumps(dict(reversed(json.loads(attempt(max_attempts="1")).items()))).encode()]
    messages = topic(spark, forms)
    assert assessments.attempts_from_messages(messages).count() == 4
    audit = assessments.duplicate_audit(assessments.parse_attempts(messages)).first()
    assert (audit.total_rows, audit.distinct_rows) == (6, 4)


def test_a_caller_chooses_messages_by_its_own_function(spark):
    bodies = [b'{"event_type":"join_guild","Host":"a1"}', b'{"event_type":"sell_knife","Host":"b1"}', b'{"event_type":"join_guild"}', b"{", None]
    starts_with_a = F.udf(lambda host: host is not None and host.startswith("a"), "boolean")
    kept = games.filter_event_messages(topic(spark, bodies), predicate=starts_with_a("doc.Host"))
    assert [r.offset for r in kept.collect()] == [0] and "doc" not in kept.columns
    assert [r.offset for r in games.filter_event_messages(topic(spark, bodies), F.col("doc.Host").isNull()).collect()] == [2, 3, 4]
