"""Assessment jobs over the ``assessment_messages`` topic and the ``attempt_exports`` files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.plans import assessments as plans
from eventide.plans import exports as export_plans
from eventide.plans.merging import merge_attempts
from eventide.session import prepare, run_folder
from eventide.sources.landing import land
from eventide.sources.tables import ASSESSMENT_MESSAGES, ATTEMPT_EXPORTS, RETAKE_MESSAGES, read_table, table_path
from eventide.sources.topics import Topic, publish, read_topic

ASSESSMENT_TOPIC = "assessment-attempts"
RETAKE_TOPIC = "assessment-retakes"


def assessment_topic(tables_dir: str) -> Topic:
    return Topic(ASSESSMENT_TOPIC, path=table_path(tables_dir, ASSESSMENT_MESSAGES))


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return read_topic(spark, assessment_topic(tables_dir))


def _attempts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plans.attempts_from_messages(_messages(spark, tables_dir), plans.report_schema())


def land_assessments(spark: SparkSession, tables_dir: str, root: str | None = None,
                     overwrite: bool = False) -> DataFrame:
    """Land message text, parsed attempts, rejected messages and de-duplicated attempts."""
    return plans.land_attempts(_messages(spark, tables_dir), root or run_folder(spark, "assessments"), overwrite)


def read_assessment_range(spark: SparkSession, tables_dir: str, start_offset: int | None = None,
                          end_offset: int | None = None) -> DataFrame:
    """Topic envelopes with start_offset <= offset < end_offset in every partition."""
    prepare(spark)
    return read_topic(spark, assessment_topic(tables_dir), start_offset, end_offset)


def infer_assessment_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every field path of the attempt payloads with its merged type."""
    return plans.attempt_field_types(_messages(spark, tables_dir))


def assessment_duplicate_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attempts counted three ways: all, distinct complete and distinct."""
    return plans.duplicate_audit(plans.parse_attempts(_messages(spark, tables_dir)))


def exam_attempt_count(spark: SparkSession, tables_dir: str, exam_name: str | None = None) -> DataFrame:
    """Attempts at ``exam_name``; without a name, at the most taken exam (found in the same query)."""
    attempts = _attempts(spark, tables_dir)
    if exam_name is None:
        return plans.exam_popularity(attempts, 1).select(
            "exam_name", F.col("exam_count").alias("attempts"))
    return plans.exam_attempt_count(attempts, exam_name)


def exam_popularity(spark: SparkSession, tables_dir: str, k: int = 1) -> DataFrame:
    """The k most taken exams."""
    return plans.exam_popularity(_attempts(spark, tables_dir), k)


def least_taken_exams(spark: SparkSession, tables_dir: str, k: int = 1) -> DataFrame:
    """The k least taken exams."""
    return plans.exam_popularity(_attempts(spark, tables_dir), k, ascending=True)


def attempt_time_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest and latest attempt start, compared as text."""
    return plans.attempt_time_span(_attempts(spark, tables_dir))


def busiest_start_dates(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The k calendar dates with the most attempt starts."""
    return plans.busiest_start_dates(_attempts(spark, tables_dir), k)


def _takers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """user_exam_id of every well-formed attempt object; no schema inference is needed for it."""
    return plans.parse_attempts(_messages(spark, tables_dir), plans.TAKER_SCHEMA)


def distinct_exam_takers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of distinct user_exam_id values."""
    return plans.distinct_exam_takers(_takers(spark, tables_dir))


def approx_distinct_takers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct user_exam_id values, for very large topics."""
    return plans.approx_distinct_takers(_takers(spark, tables_dir))


def attempts_per_taker(spark: SparkSession, tables_dir: str) -> DataFrame:
    """De-duplicated attempts per user_exam_id."""
    return plans.attempts_per_taker(_attempts(spark, tables_dir))


def repeated_exam_takers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(exam, taker) pairs with more than one distinct attempt."""
    return plans.repeated_exam_takers(_attempts(spark, tables_dir))


def unnest_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per question of each de-duplicated attempt."""
    return plans.unnest_questions(_attempts(spark, tables_dir))


def question_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Appearances, answers and correct share per exam and question."""
    return plans.question_accuracy(_attempts(spark, tables_dir))


def exam_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct exam id and name pairs with attempts and names per id."""
    return plans.exam_catalog(_attempts(spark, tables_dir))


def publish_attempt_exports(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Split export files into one message per attempt, publish them, and list rejected files."""
    prepare(spark)
    root = root or run_folder(spark, "attempt_exports")
    exports = read_table(spark, tables_dir, ATTEMPT_EXPORTS)
    elements = land(export_plans.export_elements(exports), f"{root}/elements")
    land(export_plans.rejected_exports(exports), f"{root}/rejected")
    publish(elements, Topic("assessment-attempts", path=f"{root}/topic"), elements["value"])
    return elements


def top_export_json_values(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k most frequent scalar field values of attempts inside export files."""
    prepare(spark)
    return export_plans.top_export_json_values(read_table(spark, tables_dir, ATTEMPT_EXPORTS), k)


def explode_assessment_json(spark: SparkSession, tables_dir: str, depth: int = 1) -> DataFrame:
    """Nested JSON values of assessment payloads at a chosen depth, with their paths."""
    prepare(spark)
    return export_plans.explode_json(read_topic(spark, assessment_topic(tables_dir)), depth)


def exam_pass_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per exam: attempts, perfect attempts and their share, mean share of questions passed."""
    return plans.exam_pass_rates(_attempts(spark, tables_dir))


def question_difficulty_by_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answers and correct share per exam and question position."""
    return plans.question_difficulty_by_position(_attempts(spark, tables_dir))


def _all_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The messages of both topics: exams taken once and exams that may be taken again."""
    retakes = Topic(RETAKE_TOPIC, path=table_path(tables_dir, RETAKE_MESSAGES))
    return _messages(spark, tables_dir).unionByName(read_topic(spark, retakes))


def _all_attempts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plans.attempts_from_messages(_all_messages(spark, tables_dir), plans.report_schema())


def merge_attempt_sources(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Different attempts of both topics and the export files, with how often each came as a message or in a file."""
    return merge_attempts(_all_messages(spark, tables_dir), read_table(spark, tables_dir, ATTEMPT_EXPORTS),
                          root or run_folder(spark, "merged_attempts"))


def attempts_per_exam_taker(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct attempts of each taker at each exam, over both topics."""
    return plans.attempts_per_exam_taker(_all_attempts(spark, tables_dir))


def exam_retake_improvement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per exam, the change in the share of questions passed from first to last attempt."""
    return plans.exam_retake_improvement(_all_attempts(spark, tables_dir))


def question_discrimination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per question, how those who got it right and wrong did on the rest of the exam."""
    return plans.question_discrimination(_attempts(spark, tables_dir))


# ---------------------------------------------------------------- DuckDB statements of the same results
# Attempts are bodies that are valid JSON objects, read into the attempt
# structure; de-duplicated attempts are the distinct structures.

ATTEMPT_STRUCTURE = ('{"base_exam_id":"VARCHAR","certification":"VARCHAR","client_version":"VARCHAR",'
                     '"exam_name":"VARCHAR","keen_created_at":"VARCHAR","keen_id":"VARCHAR",'
                     '"keen_timestamp":"VARCHAR","max_attempts":"VARCHAR","sequences":{"attempt":"BIGINT",'
                     '"counts":{"failed":"BIGINT","passed":"BIGINT","perfect":"BOOLEAN","skipped":"BIGINT",'
                     '"total":"BIGINT"},"id":"VARCHAR","questions":[{"correct":"BOOLEAN","number":"BIGINT",'
                     '"question_id":"VARCHAR"}]},"started_at":"VARCHAR","user_exam_id":"VARCHAR"}')

_ATTEMPTS = f"""WITH m AS (SELECT decode(value) AS p FROM assessment_messages WHERE value IS NOT NULL),
o AS (SELECT p FROM m WHERE (CASE WHEN json_valid(p) THEN json_type(p) END) = 'OBJECT'),
a AS (SELECT unnest(json_transform(p, '{ATTEMPT_STRUCTURE}')) FROM o),
u AS (SELECT DISTINCT * FROM a)"""

LAND_ASSESSMENTS_SQL = f"{_ATTEMPTS} SELECT * FROM u"

READ_ASSESSMENT_RANGE_SQL = "SELECT * FROM assessment_messages"

ASSESSMENT_DUPLICATE_AUDIT_SQL = f"""{_ATTEMPTS}
SELECT (SELECT count(*) FROM a) AS total_rows,
       count(*) FILTER (WHERE base_exam_id IS NOT NULL AND certification IS NOT NULL AND client_version IS NOT NULL
                        AND exam_name IS NOT NULL AND keen_created_at IS NOT NULL AND keen_id IS NOT NULL
                        AND keen_timestamp IS NOT NULL AND max_attempts IS NOT NULL AND sequences IS NOT NULL
                        AND started_at IS NOT NULL AND user_exam_id IS NOT NULL) AS complete_distinct_rows,
       count(*) AS distinct_rows FROM u"""

EXAM_ATTEMPT_COUNT_SQL = f"""{_ATTEMPTS},
best AS (SELECT exam_name FROM u WHERE exam_name IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, exam_name LIMIT 1)
SELECT (SELECT exam_name FROM best) AS exam_name,
       count(*) FILTER (WHERE exam_name = (SELECT exam_name FROM best)) AS attempts FROM u"""

EXAM_POPULARITY_SQL = f"""{_ATTEMPTS}
SELECT exam_name, count(*) AS exam_count FROM u WHERE exam_name IS NOT NULL GROUP BY 1
ORDER BY exam_count DESC, exam_name LIMIT 1"""

LEAST_TAKEN_EXAMS_SQL = f"""{_ATTEMPTS}
SELECT exam_name, count(*) AS exam_count FROM u WHERE exam_name IS NOT NULL GROUP BY 1
ORDER BY exam_count, exam_name LIMIT 1"""

ATTEMPT_TIME_SPAN_SQL = f"{_ATTEMPTS} SELECT min(started_at) AS earliest, max(started_at) AS latest FROM u"

BUSIEST_START_DATES_SQL = f"""{_ATTEMPTS},
d AS (SELECT CAST(try_strptime(substr(started_at, 1, 10), '%Y-%m-%d') AS DATE) AS start_day FROM u
      WHERE regexp_matches(started_at, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}'))
SELECT start_day, count(*) AS start_count FROM d WHERE start_day IS NOT NULL GROUP BY 1
ORDER BY start_count DESC, start_day LIMIT 5"""

DISTINCT_EXAM_TAKERS_SQL = f"{_ATTEMPTS} SELECT count(DISTINCT user_exam_id) AS takers FROM u"

ATTEMPTS_PER_TAKER_SQL = f"{_ATTEMPTS} SELECT user_exam_id AS user, count(*) AS num_exams FROM u GROUP BY 1"

REPEATED_EXAM_TAKERS_SQL = f"""{_ATTEMPTS}
SELECT base_exam_id, user_exam_id, count(*) AS attempts FROM u
WHERE base_exam_id IS NOT NULL AND user_exam_id IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1"""

UNNEST_QUESTIONS_SQL = f"""{_ATTEMPTS},
q AS (SELECT user_exam_id, base_exam_id, sequences.questions AS qs FROM u)
SELECT user_exam_id, base_exam_id, CAST(i - 1 AS INTEGER) AS position, qs[i].number AS number,
       qs[i].question_id AS question_id, qs[i].correct AS correct
FROM q, range(1, len(qs) + 1) AS r(i) WHERE len(qs) > 0
UNION ALL
SELECT user_exam_id, base_exam_id, NULL, NULL, NULL, NULL FROM q WHERE qs IS NULL OR len(qs) = 0"""

QUESTION_ACCURACY_SQL = f"""{_ATTEMPTS},
q AS (SELECT base_exam_id, unnest(sequences.questions) AS e FROM u WHERE base_exam_id IS NOT NULL)
SELECT base_exam_id, e.question_id AS question_id, count(*) AS appearances, count(e.correct) AS answered,
       count(*) FILTER (WHERE e.correct) AS correct_answers,
       CASE WHEN count(e.correct) > 0 THEN (count(*) FILTER (WHERE e.correct))::DOUBLE / count(e.correct) END
         AS correct_share
FROM q WHERE e.question_id IS NOT NULL GROUP BY 1, 2"""

EXAM_CATALOG_SQL = f"""{_ATTEMPTS},
p AS (SELECT base_exam_id, exam_name, count(*) AS attempts FROM u GROUP BY 1, 2)
SELECT p.*, count(DISTINCT exam_name) OVER (PARTITION BY base_exam_id) AS names_for_id FROM p"""


EXAM_PASS_RATES_SQL = f"""{_ATTEMPTS}
SELECT exam_name, count(*) AS attempts, count(*) FILTER (WHERE sequences.counts.perfect) AS perfect_attempts,
       avg(CASE WHEN sequences.counts.total > 0 THEN sequences.counts.passed::DOUBLE / sequences.counts.total END)
         AS mean_passed_share,
       (count(*) FILTER (WHERE sequences.counts.perfect))::DOUBLE / count(*) AS perfect_share
FROM u WHERE exam_name IS NOT NULL GROUP BY 1"""


QUESTION_DIFFICULTY_BY_POSITION_SQL = f"""{_ATTEMPTS},
q AS (SELECT base_exam_id, sequences.questions AS qs FROM u WHERE base_exam_id IS NOT NULL),
e AS (SELECT base_exam_id, CAST(i - 1 AS INTEGER) AS position, qs[i] AS el FROM q, range(1, len(qs) + 1) AS r(i))
SELECT base_exam_id, position, count(*) AS appearances, count(el.correct) AS answered,
       count(*) FILTER (WHERE el.correct) AS correct_answers,
       CASE WHEN count(el.correct) > 0 THEN (count(*) FILTER (WHERE el.correct))::DOUBLE / count(el.correct) END
         AS correct_share
FROM e GROUP BY 1, 2"""

TOP_EXPORT_JSON_VALUES_SQL = """WITH a AS (SELECT body FROM attempt_exports
                                      WHERE (CASE WHEN json_valid(body) THEN json_type(body) END) = 'ARRAY'),
e AS (SELECT unnest(json_extract(body, '$[*]')) AS el FROM a),
f AS (SELECT j.value AS v, j.type AS t FROM e, json_each(e.el) AS j WHERE json_type(e.el) = 'OBJECT'),
s AS (SELECT CASE WHEN t = 'VARCHAR' THEN v ->> '$' ELSE CAST(v AS VARCHAR) END AS value FROM f
      WHERE t NOT IN ('OBJECT', 'ARRAY'))
SELECT value, count(*) AS occurrences FROM s GROUP BY 1 ORDER BY occurrences DESC, value LIMIT 10"""

_ALL_ATTEMPTS = _ATTEMPTS.replace(
    "FROM assessment_messages WHERE value IS NOT NULL",
    "FROM (SELECT value FROM assessment_messages UNION ALL SELECT value FROM retake_messages) WHERE value IS NOT NULL")

ATTEMPTS_PER_EXAM_TAKER_SQL = f"""{_ALL_ATTEMPTS}
SELECT base_exam_id AS exam, user_exam_id AS user, count(*) AS num_exams FROM u GROUP BY 1, 2"""

EXAM_RETAKE_IMPROVEMENT_SQL = f"""{_ALL_ATTEMPTS},
s AS (SELECT base_exam_id, user_exam_id, started_at, sequences.counts.passed / sequences.counts.total AS share FROM u
      WHERE base_exam_id IS NOT NULL AND user_exam_id IS NOT NULL AND sequences.counts.total > 0
        AND sequences.counts.passed IS NOT NULL
        AND regexp_full_match(started_at, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9:]{{8}}\\.[0-9]{{3}}Z')
        AND try_strptime(started_at, '%Y-%m-%dT%H:%M:%S.%gZ') IS NOT NULL),
t AS (SELECT base_exam_id, first(share ORDER BY started_at, share) AS a, last(share ORDER BY started_at, share) AS b
      FROM s GROUP BY base_exam_id, user_exam_id HAVING count(*) > 1)
SELECT base_exam_id, count(*) AS takers, avg(a) AS mean_first_share, avg(b) AS mean_last_share,
       round(avg(b - a), 9) AS mean_change FROM t GROUP BY 1"""

QUESTION_DISCRIMINATION_SQL = f"""{_ATTEMPTS},
q AS (SELECT base_exam_id, sequences.questions AS qs, unnest(sequences.questions) AS q FROM u
      WHERE base_exam_id IS NOT NULL AND len(sequences.questions) >= 2),
r AS (SELECT base_exam_id, q.question_id AS question_id, q.correct AS correct,
             (len(list_filter(qs, lambda x: x.correct)) - q.correct::INT) / (len(qs) - 1) AS rest
      FROM q WHERE q.question_id IS NOT NULL AND q.correct IS NOT NULL)
SELECT base_exam_id, question_id, count(*) FILTER (WHERE correct) AS right_answers,
       count(*) FILTER (WHERE NOT correct) AS wrong_answers, avg(rest) FILTER (WHERE correct) AS rest_when_right,
       avg(rest) FILTER (WHERE NOT correct) AS rest_when_wrong FROM r GROUP BY 1, 2"""
