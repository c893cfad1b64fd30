"""Held-out accuracy on made-up text, and rows that are odd."""
import pickle
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from eventide.llm.labels import labelled_texts
from eventide.llm.quality import document_quality, fit_quality, score_quality
from eventide.llm.toxicity import ToxicityModel, document_toxicity, drop_toxic, fit_toxicity, score_toxicity
from eventide.llm.words import letter_runs


def made_up(spark, mark):
    """(docs, labels): texts of random syllables; ``mark`` changes those of one class."""
    pick = random.Random(6)
    syllables = ["".join(pick.choices("bcdfglmnprst", k=1) + pick.choices("aeiou", k=1)) for _ in range(40)]
    word = lambda: "".join(pick.choices(syllables, k=pick.randrange(1, 4)))
    rows = []
    for i in range(600):
        words = [word() for _ in range(pick.randrange(30, 200))]
        rows.append((i, " ".join(mark(words, pick) if i % 3 == 0 else words), int(i % 3 == 0)))
    odd = [(1000, None, 1), (1001, "", 0), (None, "x", 1), (1002, "?", None), (5, "again", 1), (1003, "a" * 100_000, 0)]
    docs = spark.createDataFrame([(i, text) for i, text, _ in rows + odd], "doc_id long, text string")
    return docs, spark.createDataFrame([(i, label) for i, _, label in rows + odd], "doc_id long, label int")


def accuracy(scored, labels, score, threshold=0.5):
    held = scored.join(labels, "doc_id").filter("doc_id < 600 and doc_id % 5 = 0 and doc_id != 5")
    return held.agg(F.avg(((F.col(score) >= threshold) == (F.col("label") == 1)).cast("double"))).first()[0]


def with_insults(words, pick):
    return [pick.choice(["zwox", "kyrrp", "zwoxen"]) if pick.random() < 0.06 else w for w in words]


def shouted(words, pick):
    return [w.upper() + "!!" for w in words]


def test_toxicity(spark):
    docs, labels = made_up(spark, with_insults)
    model = fit_toxicity(docs, labels, F.col("doc_id") % 5 != 0, label_col="label")
    texts = pa.array(["some zwox text", "", "pure text"])
    assert (pickle.loads(pickle.dumps(model)).evidence(texts) == model.evidence(texts)).all()
    scored = score_toxicity(docs.withColumn("toxicity", F.lit("clash")), model)
    assert scored.filter("toxicity between 0 and 1").count() == docs.count()
    assert accuracy(scored, labels, "toxicity") >= 0.95
    kept = drop_toxic(docs, labels.withColumnRenamed("label", "toxic"), F.lit(True))
    assert kept.columns == docs.columns and 380 <= kept.count() <= 430


def test_toxicity_of_a_script_with_many_letters():
    """Every run of these made-up texts was seen in one class only, so even short parts show their class."""
    random = np.random.default_rng(4)
    texts = ["".join(map(chr, random.integers(0x4E00, 0x9F00, 500_000))) for _ in range(2)]
    found, text_of = letter_runs(pa.array(texts))
    runs, at = np.unique(found, return_inverse=True)
    pairs, spread = np.unique(runs & np.uint64(2**32 - 1), return_counts=True)
    counts = [np.bincount(at[text_of == c], minlength=len(runs)).astype(float) for c in (0, 1)]
    model = ToxicityModel.fit(runs, counts, pairs, spread / len(runs))
    ordinary, toxic = (model.evidence(pa.array([text[i:i + 6] for i in range(0, 60_000, 6)])) for text in texts)
    assert ordinary.max() < 0 < toxic.min()


def test_quality(spark):
    docs, labels = made_up(spark, shouted)
    weights = fit_quality(docs, labels, F.col("doc_id") % 5 != 0, label_col="label")
    scored = score_quality(docs, weights)
    assert scored.filter("quality between 0 and 1").count() == docs.count()
    assert accuracy(scored, labels, "quality") >= 0.97


def test_without_labels(spark):
    docs, labels = made_up(spark, shouted)
    none = labels.limit(0)
    assert score_quality(docs, fit_quality(docs, none, F.lit(True), label_col="label")).filter("quality != 0.5").count() == 0
    assert score_toxicity(docs, fit_toxicity(docs, none, F.lit(True), label_col="label")).filter("toxicity > 0.01").count() == 0
    assert score_toxicity(docs.limit(0), fit_toxicity(docs.limit(0), labels, F.lit(True), label_col="label")).count() == 0


@pytest.mark.parametrize("bound", [50, 10_000])
def test_samples_are_bounded_and_unambiguous(spark, bound):
    docs, labels = made_up(spark, shouted)
    sample = labelled_texts(docs, labels, "label", F.lit(True), rows_per_class=bound)
    counts = {r.label: r["count"] for r in sample.groupBy("label").count().collect()}
    assert sample.filter("key = 5").count() == 0
    assert all(0 < n <= 2 * bound for n in counts.values()) and (bound == 50 or counts[0] > 390)


def test_letter_runs_are_those_of_each_text():
    """Also with NUL characters, and with letters beyond U+FFFF, which are two in UTF-16."""
    texts = ["ab\0cd", None, "\0", "Ab--cD", "", "\U00020000\U00010000x", "\0\0abcd"]
    expected = []
    for i, text in enumerate(texts):
        letters = (" ".join(re.findall(r"[^\W_]+", text or "")).lower() + " ").encode("utf-16-le")
        expected += [(i, letters[at:at + 8]) for at in range(0, len(letters) - 6, 2)]
    runs, text_of = letter_runs(pa.array(texts))
    in_order = [b"".join((int(run) >> shift & 0xFFFF).to_bytes(2, "little") for shift in (48, 32, 16, 0)) for run in runs]
    assert list(zip(text_of, in_order)) == expected


def test_reports_name_the_held_out_fold(spark, tmp_path):
    docs, labels = made_up(spark, with_insults)
    docs.dropna(subset="doc_id").write.parquet(str(tmp_path / "documents.parquet"))
    labels.withColumn("toxic", F.col("label")).withColumnRenamed("label", "quality").write.parquet(str(tmp_path / "labels.parquet"))
    for report, parts, fold, limit in ((document_toxicity, 5, 0, 0.5), (document_quality, 4, 2, 0.7)):
        rows = report(spark, str(tmp_path)).collect()
        assert len(rows) == docs.count() - 1
        assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % parts == fold) for r in rows)
        assert all(r.predicted == int(r.score >= limit) for r in rows)
