"""Assessment attempts: from topic messages to landed tables and reports.

A message body is one attempt as a JSON object. Attempts are parsed with a
schema inferred over all bodies (or a schema passed in), malformed or
non-object bodies are set aside, and attempts are de-duplicated as whole
objects: two attempts are the same when every field, nested ones included,
is equal, and an absent key equals null. That is judged by the messages
themselves (``json_identity``), so attempts that only look alike as columns
stay apart, and a report shuffles no columns that it doesn't use. Reports take
the de-duplicated attempts, which a pipeline lands once (``land_attempts``)
and reads many times.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from eventide.functions.json import (IDENTITY, as_text, field_types, infer_object_schema, json_identity, malformed_objects,
                                     merge_types, parse_objects)
from eventide.operators.relational import top_k
from eventide.sources.landing import land

MESSAGE_KEYS = ("partition", "offset")

# Enough schema to count takers: any JSON value under this key is kept as text.
TAKER_SCHEMA = StructType([StructField("user_exam_id", StringType())])

# The fields every report relies on, with their types, whatever a topic's payloads hold.
ATTEMPT_FIELDS = (
    "base_exam_id string, certification string, client_version string, exam_name string, "
    "keen_created_at string, keen_id string, keen_timestamp string, max_attempts string, "
    "sequences struct<attempt:bigint,counts:struct<failed:bigint,passed:bigint,perfect:boolean,skipped:bigint,"
    "total:bigint>,id:string,questions:array<struct<correct:boolean,number:bigint,question_id:string>>>, "
    "started_at string, user_exam_id string")
REPORT_FIELDS = {"base_exam_id", "exam_name", "user_exam_id", "started_at", "sequences"}


def attempt_schema(found: StructType) -> StructType:
    """A column for every key that occurs, declared types where there are any, and all that reports need.

    A topic without attempts has the declared fields.
    """
    declared = StructType.fromDDL(ATTEMPT_FIELDS)
    merged = merge_types(declared, found)
    wanted = {f.name for f in found.fields or declared.fields} | REPORT_FIELDS
    return StructType([f for f in merged.fields if f.name in wanted])


def report_schema() -> StructType:
    """The columns that reports use. Which attempts differ doesn't depend on columns, so no schema has to be inferred."""
    return StructType([f for f in StructType.fromDDL(ATTEMPT_FIELDS).fields if f.name in REPORT_FIELDS])


def decode_messages(messages: DataFrame) -> DataFrame:
    """Message position, time and body as text."""
    return messages.select("partition", "offset", "timestamp", as_text("value").alias("payload"))


def infer_attempt_schema(messages: DataFrame) -> StructType:
    """One schema covering every attempt object, with declared types for the fields that reports use."""
    return attempt_schema(infer_object_schema(decode_messages(messages), "payload"))


def attempt_field_types(messages: DataFrame) -> DataFrame:
    """(path, data_type) of every field of any attempt object; no rows when the topic holds no attempt."""
    return field_types(decode_messages(messages), "payload")


def parse_attempts(messages: DataFrame, schema: StructType | None = None, keep_position: bool = False) -> DataFrame:
    """One row per parseable message (repeats kept): what it says (``_identity``), and a column per top-level key."""
    decoded = decode_messages(messages)
    schema = schema if schema is not None else attempt_schema(infer_object_schema(decoded, "payload"))
    parsed = parse_objects(decoded, "payload", schema, "attempt")
    position = [*MESSAGE_KEYS, "timestamp"] if keep_position else []
    return parsed.select(*position, json_identity(F.col("payload")).alias(IDENTITY), "attempt.*")


def rejected_messages(messages: DataFrame, schema: StructType) -> DataFrame:
    """Messages whose body is null, not JSON, cut off or not an object."""
    return _rejections(decode_messages(messages), schema)


def _rejections(decoded: DataFrame, schema: StructType) -> DataFrame:
    return (malformed_objects(decoded, "payload", schema)
            .select(*MESSAGE_KEYS, F.when(F.col("payload").isNull(), "null value")
                    .otherwise("not a JSON object").alias("reason")))


def unique_attempts(attempts: DataFrame) -> DataFrame:
    """One row for each different attempt in the result of ``parse_attempts``."""
    return attempts.dropDuplicates([IDENTITY]).drop(IDENTITY)


def attempts_from_messages(messages: DataFrame, schema: StructType | None = None) -> DataFrame:
    return unique_attempts(parse_attempts(messages, schema))


@dataclass(frozen=True)
class LandedAttempts:
    raw: str
    parsed: str
    rejected: str
    attempts: str


def land_attempts(messages: DataFrame, root: str, overwrite: bool = False) -> DataFrame:
    """Land message text, parsed attempts, rejected messages and de-duplicated attempts.

    Each layer is read back from storage before the next is built, so the
    schema inference, the parse and the de-duplication each start from a
    committed table rather than recomputing the topic read. Existing output
    is refused unless ``overwrite`` is set.
    """
    paths = LandedAttempts(f"{root}/raw", f"{root}/parsed", f"{root}/rejected", f"{root}/attempts")
    raw = land(decode_messages(messages), paths.raw, overwrite)
    schema = attempt_schema(infer_object_schema(raw, "payload"))
    parsed = land(parse_objects(raw, "payload", schema, "attempt")
                  .select(*MESSAGE_KEYS, "timestamp", json_identity(F.col("payload")).alias(IDENTITY), "attempt.*"),
                  paths.parsed, overwrite)
    land(_rejections(raw, schema), paths.rejected, overwrite)
    return land(unique_attempts(parsed.drop(*MESSAGE_KEYS, "timestamp")), paths.attempts, overwrite)


# ---------------------------------------------------------------- reports on de-duplicated attempts

def duplicate_audit(attempts: DataFrame) -> DataFrame:
    """All attempts, distinct complete attempts (no top-level null) and distinct attempts.

    ``attempts`` are parsed attempts with repeats. Each distinct attempt is
    grouped with its copy count, so one aggregation answers all three counts.
    """
    complete = F.lit(True)
    for c in attempts.columns:
        complete = complete & F.col(c).isNotNull()
    grouped = attempts.groupBy(IDENTITY).agg(F.count(F.lit(1)).alias("copies"), F.max(complete).alias("complete"))
    return grouped.agg(F.coalesce(F.sum("copies"), F.lit(0)).cast("long").alias("total_rows"),
                       F.count(F.when(F.col("complete"), 1)).alias("complete_distinct_rows"),
                       F.count(F.lit(1)).alias("distinct_rows"))


def exam_attempt_count(attempts: DataFrame, exam_name: str) -> DataFrame:
    """Attempts at one exam, matched exactly; an unknown name gives 0."""
    return attempts.agg(F.count(F.when(F.col("exam_name") == F.lit(exam_name), 1)).alias("attempts")).select(
        F.lit(exam_name).alias("exam_name"), "attempts")


def exam_popularity(attempts: DataFrame, k: int = 1, ascending: bool = False) -> DataFrame:
    """Most (or least) taken exams; ties by name in code-point order."""
    counted = (attempts.filter(F.col("exam_name").isNotNull()).groupBy("exam_name")
               .agg(F.count(F.lit(1)).alias("exam_count")))
    order = F.asc("exam_count") if ascending else F.desc("exam_count")
    return top_k(counted, k, order, F.asc("exam_name"))


def attempt_time_span(attempts: DataFrame) -> DataFrame:
    """Smallest and largest ``started_at`` compared as text."""
    return attempts.agg(F.min("started_at").alias("earliest"), F.max("started_at").alias("latest"))


def start_day(started_at: str = "started_at") -> F.Column:
    """The calendar date written in the first ten characters, or null."""
    text = F.col(started_at)
    return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}"),
                  F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd"))


def busiest_start_dates(attempts: DataFrame, k: int = 5) -> DataFrame:
    counted = (attempts.select(start_day().alias("start_day")).filter(F.col("start_day").isNotNull())
               .groupBy("start_day").agg(F.count(F.lit(1)).alias("start_count")))
    return top_k(counted, k, F.desc("start_count"), F.asc("start_day"))


def distinct_exam_takers(attempts: DataFrame) -> DataFrame:
    return attempts.agg(F.count_distinct("user_exam_id").alias("takers"))


def approx_distinct_takers(attempts: DataFrame, rsd: float = 0.008) -> DataFrame:
    """HyperLogLog++ estimate of distinct takers; repeats cannot change a sketch."""
    return attempts.agg(F.approx_count_distinct("user_exam_id", rsd).alias("takers_estimate"))


def attempts_per_taker(attempts: DataFrame) -> DataFrame:
    return (attempts.groupBy(F.col("user_exam_id").alias("user"))
            .agg(F.count(F.lit(1)).alias("num_exams")))


def repeated_exam_takers(attempts: DataFrame) -> DataFrame:
    """(exam, taker) pairs with more than one distinct attempt."""
    return (attempts.filter(F.col("base_exam_id").isNotNull() & F.col("user_exam_id").isNotNull())
            .groupBy("base_exam_id", "user_exam_id").agg(F.count(F.lit(1)).alias("attempts"))
            .filter(F.col("attempts") > 1))


def unnest_questions(attempts: DataFrame) -> DataFrame:
    """One row per question of each attempt; an attempt without questions gives one null row."""
    return (attempts.select("user_exam_id", "base_exam_id",
                            F.posexplode_outer("sequences.questions").alias("position", "q"))
            .select("user_exam_id", "base_exam_id", "position", F.col("q.number").alias("number"),
                    F.col("q.question_id").alias("question_id"), F.col("q.correct").alias("correct")))


def question_accuracy(attempts: DataFrame) -> DataFrame:
    """Per (exam, question): appearances, answered, correct answers and the correct share."""
    questions = (attempts.filter(F.col("base_exam_id").isNotNull())
                 .select("base_exam_id", F.explode("sequences.questions").alias("q"))
                 .filter(F.col("q.question_id").isNotNull()))
    counted = questions.groupBy("base_exam_id", F.col("q.question_id").alias("question_id")).agg(
        F.count(F.lit(1)).alias("appearances"),
        F.count("q.correct").alias("answered"),
        F.count(F.when(F.col("q.correct"), 1)).alias("correct_answers"))
    return counted.withColumn("correct_share", F.when(
        F.col("answered") > 0, F.col("correct_answers").cast("double") / F.col("answered")))


def exam_catalog(attempts: DataFrame) -> DataFrame:
    """Distinct (exam id, name) pairs with attempts and the number of names used for the id."""
    pairs = attempts.groupBy("base_exam_id", "exam_name").agg(F.count(F.lit(1)).alias("attempts"))
    names = F.size(F.collect_set("exam_name").over(Window.partitionBy("base_exam_id"))).cast("long")
    return pairs.withColumn("names_for_id", names)


def exam_pass_rates(attempts: DataFrame) -> DataFrame:
    """Per exam name: attempts, attempts with a perfect score, their share, and the mean share of
    questions passed (over attempts whose counts report a positive total)."""
    counts = F.col("sequences.counts")
    passed_share = F.when(counts["total"] > 0, counts["passed"].cast("double") / counts["total"])
    return (attempts.filter(F.col("exam_name").isNotNull()).groupBy("exam_name")
            .agg(F.count(F.lit(1)).alias("attempts"),
                 F.count(F.when(counts["perfect"], 1)).alias("perfect_attempts"),
                 F.avg(passed_share).alias("mean_passed_share"))
            .withColumn("perfect_share", F.col("perfect_attempts").cast("double") / F.col("attempts")))


def question_difficulty_by_position(attempts: DataFrame) -> DataFrame:
    """Per exam id and question position (0-based): appearances, answered, correct, correct share.

    Shows whether questions late in an attempt are skipped or failed more often.
    """
    questions = (attempts.filter(F.col("base_exam_id").isNotNull())
                 .select("base_exam_id", F.posexplode("sequences.questions").alias("position", "q")))
    counted = questions.groupBy("base_exam_id", "position").agg(
        F.count(F.lit(1)).alias("appearances"), F.count("q.correct").alias("answered"),
        F.count(F.when(F.col("q.correct"), 1)).alias("correct_answers"))
    return counted.withColumn("correct_share", F.when(
        F.col("answered") > 0, F.col("correct_answers").cast("double") / F.col("answered")))


def attempts_per_exam_taker(attempts: DataFrame) -> DataFrame:
    """Attempts of each taker at each exam, single ones included; an unknown id is a value of its own."""
    return (attempts.groupBy(F.col("base_exam_id").alias("exam"), F.col("user_exam_id").alias("user"))
            .agg(F.count(F.lit(1)).alias("num_exams")))


def exam_retake_improvement(attempts: DataFrame) -> DataFrame:
    """Per exam, how the share of questions passed changes from a taker's first attempt to the last.

    Only takers with several attempts that have a real start time and a
    positive question count take part, and each weighs the same. Of attempts
    that start together, the one with the lower share comes first.
    """
    counts = F.col("sequences.counts")
    written = F.col("started_at").rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z$")
    start = F.when(written, F.try_to_timestamp("started_at", F.lit("yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")))
    scored = attempts.filter(F.col("base_exam_id").isNotNull() & F.col("user_exam_id").isNotNull()
                             & counts["passed"].isNotNull() & (counts["total"] > 0)).select(
        "base_exam_id", "user_exam_id",
        F.struct(start.alias("start"), (counts["passed"] / counts["total"]).alias("share")).alias("attempt"))
    takers = (scored.filter(F.col("attempt.start").isNotNull()).groupBy("base_exam_id", "user_exam_id")
              .agg(F.count(F.lit(1)).alias("n"), F.min("attempt").alias("first"), F.max("attempt").alias("last"))
              .filter("n > 1"))
    return takers.groupBy("base_exam_id").agg(
        F.count(F.lit(1)).alias("takers"), F.avg("first.share").alias("mean_first_share"),
        F.avg("last.share").alias("mean_last_share"),
        F.round(F.avg(F.col("last.share") - F.col("first.share")), 9).alias("mean_change"))


def question_discrimination(attempts: DataFrame) -> DataFrame:
    """Per exam and question, how those who got it right and those who got it wrong did on the rest.

    A sound question is mostly answered right by those who do well elsewhere.
    Skipped questions count as not right in the rest of an attempt.
    """
    questions = F.col("sequences.questions")
    answers = (attempts.filter(F.col("base_exam_id").isNotNull() & (F.size(questions) >= 2))
               .select("base_exam_id", (F.size(questions) - 1).alias("others"),
                       F.size(F.filter(questions, lambda q: q["correct"])).alias("right"), F.explode(questions).alias("q"))
               .filter(F.col("q.question_id").isNotNull() & F.col("q.correct").isNotNull()))
    rest = (F.col("right") - F.col("q.correct").cast("int")) / F.col("others")
    right, wrong = F.col("q.correct"), ~F.col("q.correct")
    return answers.groupBy("base_exam_id", F.col("q.question_id").alias("question_id")).agg(
        F.count(F.when(right, 1)).alias("right_answers"), F.count(F.when(wrong, 1)).alias("wrong_answers"),
        F.avg(F.when(right, rest)).alias("rest_when_right"), F.avg(F.when(wrong, rest)).alias("rest_when_wrong"))
