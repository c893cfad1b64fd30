"""A growing table of attempts, on made-up messages."""
import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from eventide.plans import assessments, attempt_table
from eventide.plans.attempt_table import read_attempt_table, refresh_attempts
from eventide.sources.landing import write_parquet
from eventide.sources.topics import ENVELOPE_SCHEMA


def attempt(user, **fields):
    return json.dumps({"user_exam_id": user, "exam_name": "e", "base_exam_id": "b", **fields}).encode()


def messages(spark, *rows):
    return spark.createDataFrame([(None, body, "t", partition, offset, dt.datetime(2022, 1, 1), 0) for partition, offset, body in rows],
                                 ENVELOPE_SCHEMA)


FIRST = [(0, 0, attempt("u1")), (0, 1, attempt("u1")), (0, 2, b"{"), (1, 0, attempt("u2", note=None)), (1, 0, attempt("u2", note=None))]
SECOND = [(0, 3, attempt("u2")), (0, 4, attempt("u3", note={"new": 1}, sequences={"attempt": 1, "place": "x"})), (1, 1, None),
          (2, 0, attempt("u4", note=5))]


def rows(spark, root):
    return sorted((r.attempt.user_exam_id, r.refresh) for r in read_attempt_table(spark, root).collect())


def test_refreshes_add_what_is_new(spark, tmp_path):
    root = str(tmp_path / "table")
    assert read_attempt_table(spark, root) is None
    assert not refresh_attempts(messages(spark), root)
    assert refresh_attempts(messages(spark, *FIRST), root)
    assert rows(spark, root) == [("u1", 1), ("u2", 1)]
    every = messages(spark, *FIRST, *SECOND)
    assert refresh_attempts(every, root) and not refresh_attempts(every, root)
    assert rows(spark, root) == [("u1", 1), ("u2", 1), ("u3", 2), ("u4", 2)]
    attempts = read_attempt_table(spark, root).select("attempt.*")
    assert attempts.count() == assessments.attempts_from_messages(every).count()
    assert {r.note for r in attempts.collect()} == {None, '{"new":1}', "5"}
    assert attempts.filter("sequences.place = 'x'").count() == 1
    assert assessments.exam_popularity(attempts).first().exam_count == 4
    rejected = spark.read.parquet(f"{root}/refresh-*/rejected").collect()
    assert sorted(map(tuple, rejected)) == [(0, 2), (1, 1)]


def test_only_new_messages_are_parsed(spark, tmp_path):
    root = str(tmp_path / "table")
    refresh_attempts(messages(spark, *FIRST), root)
    refresh_attempts(messages(spark, *FIRST, *SECOND), root)
    read = spark.read.parquet(f"{root}/refresh-2-*/messages")
    assert sorted((r.partition, r.offset) for r in read.collect()) == [(p, o) for p, o, _ in SECOND]


def test_a_refresh_that_broke_off_is_repeated(spark, tmp_path, monkeypatch):
    root = str(tmp_path / "table")
    refresh_attempts(messages(spark, *FIRST), root)

    def break_off(df, path, *mode):
        if path.endswith("/log"):
            raise OSError("made up for this test")
        return write_parquet(df, path, *mode)

    monkeypatch.setattr(attempt_table, "write_parquet", break_off)
    with pytest.raises(OSError):
        refresh_attempts(messages(spark, *FIRST, *SECOND), root)
    assert rows(spark, root) == [("u1", 1), ("u2", 1)]
    monkeypatch.undo()
    refresh_attempts(messages(spark, *FIRST, *SECOND), root)
    assert rows(spark, root) == [("u1", 1), ("u2", 1), ("u3", 2), ("u4", 2)]
    assert read_attempt_table(spark, root).groupBy("_identity").count().filter(F.col("count") > 1).count() == 0
