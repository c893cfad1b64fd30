"""All credentials below are made up for these tests."""
import hashlib
import random
import re

from pyspark.sql import functions as F

from eventide.llm.secrets import OPAQUE as OPAQUE_RUN
from eventide.llm.secrets import document_secrets, find_spans, scan_secrets, span_text

OPAQUE = "q7Xw9LmZ2pRt5VbN8cKd"


def spans_of(text):
    return [span[:3] for span in find_spans(text)]


def test_base_kinds():
    key = "AKIA" + "A1B2" * 4
    assert spans_of(f"é {key}") == [("access", 2, 22)]
    assert spans_of(key[:-1]) == []
    assert spans_of("PassWord = 'abc.12'") == [("assign", 0, 18)]
    assert spans_of("api_key:abcde") == []
    assert spans_of("0" * 23 + " " + "f" * 24) == [("hex", 24, 48)]
    assert spans_of("secret=" + "a" * 24) == [("assign", 0, 31), ("hex", 7, 31)]


def test_a_short_value_uses_up_its_text():
    assert spans_of("password: token: abcdef") == []


def test_owners_decide(spark):
    rows = [(1, "a", f"see {OPAQUE}"), (2, "a", f"{OPAQUE}"), (3, "b", "x" + OPAQUE), (4, "a", "token=shared99"),
            (5, "b", "token=shared99"), (6, "c", "token=shared99"), (7, None, None), (None, "c", ""),
            (8, "b", "x" + OPAQUE), (9, "d", "z" + OPAQUE), (10, "e", "z" + OPAQUE)]
    df = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("spans", F.lit(1))
    got = {r.doc_id: r for r in scan_secrets(df).select("*", span_text(F.col("spans")).alias("t")).collect()}
    assert len(got) == len(rows)
    assert got[1].t == "owned:4:24" and got[1].spans[0].repositories == 2 and got[1].spans[0].live
    assert got[3].t == "owned:0:21"
    assert got[9].t == got[10].t == ""
    assert got[4].t == "assign:0:14" and got[4].spans[0].owners == 3 and not got[4].spans[0].live
    assert got[7].spans == [] and got[None].spans == []


def test_no_rows(spark):
    assert scan_secrets(spark.createDataFrame([], "doc_id long, source string, text string")).count() == 0


def test_many_spans_in_a_long_text():
    value = hashlib.sha256(b"made up").hexdigest()
    text = ("word " * 50 + value + " ") * 500
    assert spans_of(text) == [("hex", 250 + i * 315, 314 + i * 315) for i in range(500)]


def test_long_runs_stand_clear_of_all_other_spans():
    """Made-up text in which spans of all kinds touch and overlap."""
    pick = random.Random(2)
    parts = [OPAQUE, "token=" + OPAQUE, "0123456789abcdef" * 2, "AKIA" + "Z9" * 9, "secret: a", " ", "\n", "x", "é"]
    for _ in range(200):
        text = "".join(pick.choices(parts, k=12))
        spans = find_spans(text)
        base = [s for s in spans if s[0] != "owned"]
        free = [m for m in OPAQUE_RUN.finditer(text) if not any(a < m.end() and m.start() < b for _, a, b, _ in base)
                and re.search("[A-Z]", m[0]) and re.search("[a-z]", m[0]) and re.search("[0-9]", m[0])]
        assert [(s[1], s[2]) for s in spans if s[0] == "owned"] == [m.span() for m in free]


def test_report_of_documents(spark, tmp_path):
    key = "AKIA" + "A1B2" * 4
    spark.createDataFrame([(1, "a", f"é {key} PASSWORD=abcdef {'0a' * 12}"), (2, "b", None)],
                          "doc_id long, source string, text string").write.parquet(str(tmp_path / "documents.parquet"))
    rows = {r.doc_id: r for r in document_secrets(spark, str(tmp_path)).collect()}
    spans = "access:2:22,assign:23:38,hex:39:63"
    assert (rows[1].n_assign, rows[1].n_access, rows[1].n_hex, rows[1].spans) == (1, 1, 1, spans)
    assert rows[1].base_sha256 == hashlib.sha256(spans.encode()).hexdigest()
    assert (rows[2].spans, rows[2].base_sha256) == ("", hashlib.sha256(b"").hexdigest())
