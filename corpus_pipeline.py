"""Prepare a document table for training a language model, stage by stage.

Toxic documents, near duplicates and documents that hold benchmark items are
left out, live credentials are masked, and what remains is encoded. Each stage
works on all that its predecessor kept.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.contamination import drop_contaminated
from eventide.llm.minhash import drop_near_duplicates
from eventide.llm.pieces import PieceModel, encode_texts, tokenizer_file
from eventide.llm.secrets import redact_secrets
from eventide.llm.toxicity import drop_toxic
from eventide.session import run_folder
from eventide.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity models, fitted on all labels, don't reject."""
    return drop_toxic(docs, read_table(spark, sf_dir, "labels"), F.lit(True))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def without_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with live credentials masked and ``n_chars`` brought up to date."""
    redacted = redact_secrets(docs)
    return redacted.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else redacted


def as_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The piece ids of each document."""
    encoded = encode_texts(docs, PieceModel.load(tokenizer_file()))
    return encoded.select("doc_id", "lang", "source", "pieces", F.size("pieces").alias("n_pieces"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", without_toxic),
    ("near duplicates", without_copies),
    ("benchmark decontamination", without_benchmarks),
    ("secret scan", without_credentials),
    ("piece encoding", as_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``, storing what each of them returns."""
    folder = run_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
