"""What makes JSON documents equal, and numbers given back as written. All documents are made up."""
import json
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from eventide.functions.json import exact_json, exact_json_value, exact_scalar, json_identity
from eventide.jobs import assessments

STRINGS = ["a", "b", ":null,", "x,", "{", 'q"', "\\", ":null}", "é", "", "[", "null"]


def without_nulls(value):
    if isinstance(value, dict):
        return {k: without_nulls(v) for k, v in value.items() if v is not None}
    return [without_nulls(v) for v in value] if isinstance(value, list) else value


def made_up(pick, depth):
    kind = pick.random()
    if kind < 0.35 or depth == 0:
        return pick.choice([None, None, 1, "1", 1.5, True, *STRINGS])
    if kind < 0.8:
        return {pick.choice(STRINGS): made_up(pick, depth - 1) for _ in range(pick.randrange(4))}
    return [made_up(pick, depth - 1) for _ in range(pick.randrange(3))]


def test_documents_are_equal_in_every_field_or_differ(spark):
    pick = random.Random(1)
    docs = [{pick.choice(STRINGS): made_up(pick, 3) for _ in range(pick.randrange(4))} for _ in range(3000)]
    rows = [(json.dumps(doc, ensure_ascii=pick.random() < 0.5), json.dumps(without_nulls(doc), sort_keys=True)) for doc in docs]
    named = spark.createDataFrame(rows, "text string, plain string").select("plain", json_identity(F.col("text")).alias("identity"))
    counts = [named.select(*columns).distinct().count() for columns in (("plain",), ("identity",), ("plain", "identity"))]
    assert counts[0] == counts[1] == counts[2] > 1000


def test_numbers_stay_as_written(spark):
    body = '[{"b" : 1.0,\n "a": {"z":1e3} , "s":"12 \\" : 1.0"}, 1.0, "1.0", [ -2.50 ], 1E3, 12345678901234567890123, null, true]'
    df = spark.createDataFrame([(body,), ("[01]",), ("[1-2]",), ("[1.]",)], "body string").select(
        exact_json_value(F.col("body")).alias("doc"))
    elements = df.filter("doc is not null").select(F.explode(F.variant_get("doc", "$", "array<variant>")).alias("v"))
    rows = elements.select(exact_json(F.col("v")).alias("json"), exact_scalar(F.col("v")).alias("scalar")).collect()
    numbers = ["1.0", '"1.0"', "[-2.50]", "1E3", "12345678901234567890123", "null", "true"]
    assert [r.json for r in rows] == ['{"a":{"z":1e3},"b":1.0,"s":"12 \\" : 1.0"}', *numbers]
    assert [r.scalar for r in rows] == [None, "1.0", "1.0", None, "1E3", "12345678901234567890123", "null", "true"]


def loaded(text):
    try:
        return json.loads(text)
    except (ValueError, TypeError):
        return None


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_merged_attempts_match_brute_force(spark, request, tmp_path, folder):
    tables_dir = request.getfixturevalue(folder)
    read = lambda name, *columns: pq.read_table(f"{tables_dir}/{name}.parquet", columns=list(columns)).to_pylist()
    sent = [(r["topic"], r["partition"], r["offset"], loaded(r["value"])) for name in ("assessment_messages", "retake_messages")
            for r in read(name, "topic", "partition", "offset", "value")]
    bodies = [(r["export_id"], loaded(r["body"])) for r in read("attempt_exports", "export_id", "body")]
    expected = {}
    for attempt, way in [(s[3], 0) for s in sent] + [(a, 1) for _, body in bodies if isinstance(body, list) for a in body]:
        if isinstance(attempt, dict):
            expected.setdefault(json.dumps(without_nulls(attempt), sort_keys=True), [attempt, 0, 0])[1 + way] += 1
    fields = ("base_exam_id", "user_exam_id", "exam_name", "started_at")
    got = assessments.merge_attempt_sources(spark, tables_dir, str(tmp_path / "merged")).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(((*map(a.get, fields), m, e) for a, m, e in expected.values()), key=repr)
    rejected = spark.read.parquet(str(tmp_path / "merged/rejected_messages")).collect()
    assert sorted(map(tuple, rejected)) == sorted(s[:3] for s in sent if not isinstance(s[3], dict))
    rejected = spark.read.parquet(str(tmp_path / "merged/rejected_exports")).collect()
    assert sorted(r.export_id for r in rejected) == sorted(i for i, body in bodies if not isinstance(body, list))
