"""Attempt export files and nested JSON listings.

An export file body is normally one JSON array of attempts. Bodies are
parsed in the JVM as VARIANT values; arrays and objects are unpacked with
``explode`` so every element becomes its own row and the work spreads over
the cluster by file and element.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.json import as_text, children, exact_json, exact_json_value, exact_scalar, json_value
from eventide.operators.relational import top_k


def _is_array_body(body: Column, doc: Column) -> Column:
    return body.rlike(r"^\s*\[") & doc.isNotNull()


def export_elements(exports: DataFrame) -> DataFrame:
    """One row per element of each export whose body is a JSON array: position and compact JSON, numbers as written."""
    doc = exact_json_value(F.col("body"))
    arrays = exports.select("export_id", "body", doc.alias("doc")).filter(_is_array_body(F.col("body"), F.col("doc")))
    return (arrays.select("export_id", F.posexplode(F.try_variant_get("doc", "$", "array<variant>"))
                          .alias("position", "element"))
            .select("export_id", F.col("position").cast("int").alias("position"),
                    exact_json(F.col("element")).alias("value")))


def rejected_exports(exports: DataFrame) -> DataFrame:
    """Exports whose body is not valid JSON, is cut off, or is not an array."""
    doc = json_value(F.col("body"))
    return exports.filter(~F.coalesce(_is_array_body(F.col("body"), doc), F.lit(False))).select("export_id")


def top_export_json_values(exports: DataFrame, k: int = 10) -> DataFrame:
    """Most frequent scalar field values of the attempts inside export files."""
    doc = exact_json_value(F.col("body"))
    elements = (exports.select("body", doc.alias("doc")).filter(_is_array_body(F.col("body"), F.col("doc")))
                .select(F.explode(F.try_variant_get("doc", "$", "array<variant>")).alias("element")))
    fields = (elements.select(F.explode(F.try_variant_get("element", "$", "map<string,variant>")).alias("k", "v"))
              .select(exact_scalar(F.col("v")).alias("value")).filter(F.col("value").isNotNull()))
    counted = fields.groupBy("value").agg(F.count(F.lit(1)).alias("occurrences"))
    return top_k(counted, k, F.desc("occurrences"), F.asc("value"))


def explode_json(messages: DataFrame, depth: int = 1) -> DataFrame:
    """Values ``depth`` levels down in each message body, with their key/index path.

    Each level unpacks every object (by key) and array (by 0-based index)
    reached so far; scalars reached early stop there and give no rows.
    """
    if depth < 1:
        raise ValueError("depth starts at 1")
    frontier = messages.select("partition", "offset", F.lit(None).cast("string").alias("path"),
                               json_value(as_text("value")).alias("v")).filter(F.col("v").isNotNull())
    for _ in range(depth):
        frontier = (frontier.select("partition", "offset", "path", F.explode(children(F.col("v"))).alias("e"))
                    .select("partition", "offset", F.concat_ws(".", "path", "e.key").alias("path"),
                            F.col("e.value").alias("v")))
    return frontier.select("partition", "offset", "path", F.to_json("v").alias("value"))
