import pytest

from eventide.jobs import assessments as jobs
from tests.oracle import assert_same, duck_rows, spark_rows

CASES = [
    ("land_assessments", jobs.land_assessments, jobs.LAND_ASSESSMENTS_SQL),
    ("read_assessment_range", jobs.read_assessment_range, jobs.READ_ASSESSMENT_RANGE_SQL),
    ("assessment_duplicate_audit", jobs.assessment_duplicate_audit, jobs.ASSESSMENT_DUPLICATE_AUDIT_SQL),
    ("exam_attempt_count", jobs.exam_attempt_count, jobs.EXAM_ATTEMPT_COUNT_SQL),
    ("exam_popularity", jobs.exam_popularity, jobs.EXAM_POPULARITY_SQL),
    ("least_taken_exams", jobs.least_taken_exams, jobs.LEAST_TAKEN_EXAMS_SQL),
    ("attempt_time_span", jobs.attempt_time_span, jobs.ATTEMPT_TIME_SPAN_SQL),
    ("busiest_start_dates", jobs.busiest_start_dates, jobs.BUSIEST_START_DATES_SQL),
    ("distinct_exam_takers", jobs.distinct_exam_takers, jobs.DISTINCT_EXAM_TAKERS_SQL),
    ("attempts_per_taker", jobs.attempts_per_taker, jobs.ATTEMPTS_PER_TAKER_SQL),
    ("repeated_exam_takers", jobs.repeated_exam_takers, jobs.REPEATED_EXAM_TAKERS_SQL),
    ("unnest_questions", jobs.unnest_questions, jobs.UNNEST_QUESTIONS_SQL),
    ("question_accuracy", jobs.question_accuracy, jobs.QUESTION_ACCURACY_SQL),
    ("exam_catalog", jobs.exam_catalog, jobs.EXAM_CATALOG_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_assessment_job_matches_sql(spark, request, folder, name, job, sql):
    tables_dir = request.getfixturevalue(folder)
    assert_same(job(spark, tables_dir), tables_dir, sql)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_approx_distinct_takers_within_two_percent(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    estimate = jobs.approx_distinct_takers(spark, tables_dir).first()["takers_estimate"]
    exact = duck_rows(tables_dir, jobs.DISTINCT_EXAM_TAKERS_SQL)[0][0]
    assert abs(estimate - exact) <= 0.02 * exact


def test_inferred_schema_paths(spark, sf001):
    got = dict(spark_rows(jobs.infer_assessment_schema(spark, sf001)))
    assert got["sequences"] == "struct"
    assert got["sequences.questions"] == "array"
    assert got["sequences.questions[].correct"] == "boolean"
    assert got["sequences.questions[].number"] == "bigint"
    assert got["sequences.counts.total"] == "bigint"
    assert got["started_at"] == "string"
    assert got["max_attempts"] == "string"
