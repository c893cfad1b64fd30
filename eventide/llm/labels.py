"""Bounded samples of labelled documents, on which the classifiers are fitted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.frames import settled

# A classifier sees about this many labelled documents of each class at most.
ROWS_PER_CLASS = 10_000
_PARTS = 1_000_000


def labelled_texts(docs: DataFrame, labels: DataFrame, label_col: str, trainable: Column,
                   key_col: str = "doc_id", text_col: str = "text",
                   rows_per_class: int = ROWS_PER_CLASS) -> DataFrame:
    """(key, text, label 0 or 1) of about ``rows_per_class`` documents of each class, stored.

    Only labels for which ``trainable`` holds are used. Keys without a label
    or with both labels are left out. The choice depends on the key alone, so
    it is the same in every run. The labels sent to all tasks are bounded by
    the sample, and the texts of ``docs`` are not shuffled.
    """
    clear = (labels.filter(trainable & F.col(key_col).isNotNull() & F.col(label_col).isin(0, 1))
             .groupBy(F.col(key_col).alias("key"))
             .agg(F.min(label_col).alias("label"), F.max(label_col).alias("other"))
             .filter("label = other").select("key", "label"))
    sizes = {row.label: row["count"] for row in clear.groupBy("label").count().collect()}
    share = F.lit(0.0)
    for label, size in sizes.items():
        share = F.when(F.col("label") == label, min(1.0, rows_per_class / size)).otherwise(share)
    chosen = clear.filter(F.pmod(F.xxhash64("key"), F.lit(_PARTS)) < share * _PARTS)
    texts = docs.select(F.col(key_col).alias("key"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return settled(texts.join(F.broadcast(chosen), "key"))
