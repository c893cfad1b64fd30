"""Attempts of several sources in one table.

Attempts come as messages of several topics and as elements of export files.
The same attempt may come from all of them, in different forms.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.json import as_text, infer_object_schema, json_identity, looks_like_object, parse_objects
from eventide.plans.assessments import attempt_schema
from eventide.plans.exports import export_elements, rejected_exports
from eventide.sources.landing import land


def distinct_payloads(messages: DataFrame, exports: DataFrame) -> DataFrame:
    """(payload, messages, exported): one of the forms of each different attempt, and how often it came either way."""
    sent = messages.select(as_text("value").alias("payload"), F.lit(1).alias("sent"))
    elements = export_elements(exports).select(F.col("value").alias("payload"), F.lit(0).alias("sent"))
    each = sent.unionByName(elements).filter(looks_like_object(F.col("payload"))).select(
        json_identity(F.col("payload")).alias("identity"), "payload", "sent").filter("identity is not null")
    return each.groupBy("identity").agg(
        F.min("payload").alias("payload"), F.sum("sent").alias("messages"), F.sum(1 - F.col("sent")).alias("exported")).drop("identity")


def merge_attempts(messages: DataFrame, exports: DataFrame, root: str) -> DataFrame:
    """Land the different attempts of topics and export files under ``root``, and return where each came from.

    ``attempts`` holds each whole attempt with its ``messages`` and ``exported``
    counts. ``rejected_messages`` and ``rejected_exports`` list what holds none.
    """
    payloads = land(distinct_payloads(messages, exports), f"{root}/payloads")
    parsed = parse_objects(payloads, "payload", attempt_schema(infer_object_schema(payloads, "payload")), "attempt")
    attempts = land(parsed.select("attempt", "messages", "exported"), f"{root}/attempts")
    text = as_text("value")
    is_attempt = F.coalesce(looks_like_object(text) & json_identity(text).isNotNull(), F.lit(False))
    land(messages.filter(~is_attempt).select("topic", "partition", "offset"), f"{root}/rejected_messages")
    land(rejected_exports(exports), f"{root}/rejected_exports")
    return attempts.select(*(f"attempt.{c}" for c in ("base_exam_id", "user_exam_id", "exam_name", "started_at")),
                           "messages", "exported")
