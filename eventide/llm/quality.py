"""Text quality from logistic regression on hashed word n-grams.

The model is trained with follow-the-regularised-leader updates, which keep
most weights at zero. A text's score is the sparse dot product of its n-gram
shares with the weights.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.frames import remainder, small_batches
from eventide.llm.labels import ROWS_PER_CLASS, labelled_texts
from eventide.llm.words import WORD, Words, mix, pieces, split_words
from eventide.sources.tables import read_table

THRESHOLD = 0.7
WEIGHT_BITS = 20
# The sample is split by key into this many shards, trained in parallel and averaged.
SHARDS = 8
EPOCHS = 4
LEARNING_RATE, SMOOTHING, L1, L2 = 0.5, 0.1, 0.02, 0.1
# Shares of a text are small numbers; this brings them to the scale of the penalties.
SCALE = 10.0


def _looks(words: Words) -> np.ndarray:
    """How each token looks: marks as they are; words by length, capitals and whether they repeat the last word."""
    size = np.minimum(words.sizes, 12).astype(np.uint64)
    capitals = np.where(words.capitals == 0, 0, np.where(words.capitals == words.sizes, 2, 1)).astype(np.uint64)
    repeats = np.append(False, words.hashes[1:] == words.hashes[:-1]).astype(np.uint64)[:len(size)]
    return np.where(words.kinds == WORD, size * np.uint64(8) + capitals * np.uint64(2) + repeats, words.hashes)


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Weight index and text of every n-gram, and the number of n-grams of each text.

    The n-grams are single words and pairs, and runs of one to three looks.
    """
    words = split_words(texts, marks=True)
    text_of, looks = words.text_of, _looks(words)
    slots, texts_of = [], []
    for kind, (tokens, size) in enumerate([(words.hashes, 1), (words.hashes, 2), (looks, 1), (looks, 2), (looks, 3)]):
        n = max(len(tokens) - size + 1, 0)
        gram = np.full(n, kind + 1, np.uint64)
        for i in range(size):
            gram = mix(gram + tokens[i:i + n])
        inside = text_of[:n] == text_of[size - 1:size - 1 + n]
        slots.append((gram[inside] >> np.uint64(64 - WEIGHT_BITS)).astype(np.int32))
        texts_of.append(text_of[:n][inside])
    texts_of = np.concatenate(texts_of)
    return np.concatenate(slots), texts_of, np.bincount(texts_of, minlength=len(texts))


class Leader:
    """Follow-the-regularised-leader state of a sparse logistic regression; index 0 of ``rest`` is the intercept."""

    def __init__(self, size: int):
        self.z, self.n = np.zeros(size + 1), np.zeros(size + 1)

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z = self.z[at]
        return np.where(np.abs(z) <= L1, 0, (np.sign(z) * L1 - z) / ((SMOOTHING + np.sqrt(self.n[at])) / LEARNING_RATE + L2))

    def learn(self, at: np.ndarray, values: np.ndarray, label: int, importance: float) -> None:
        weights = self.weights(at)
        slope = (1 / (1 + np.exp(-np.clip(weights @ values, -30, 30))) - label) * importance * values
        self.z[at] += slope - (np.sqrt(self.n[at] + slope**2) - np.sqrt(self.n[at])) / LEARNING_RATE * weights
        self.n[at] += slope**2


def _train(rows: pd.DataFrame) -> pd.DataFrame:
    """The weights that one shard's (key, text, label) rows give; classes weigh the same in total."""
    rows = rows.sort_values(["key", "text"], ignore_index=True)
    labels = rows["label"].to_numpy()
    importance = len(rows) / 2 / np.maximum(np.bincount(labels, minlength=2), 1)
    examples = []
    for start, piece in pieces(pa.array(rows["text"], pa.string())):
        slots, text_of, counts = features(piece)
        order = np.argsort(text_of, kind="stable")
        for i, own in enumerate(np.split(slots[order], np.cumsum(counts)[:-1])):
            at, n = np.unique(own, return_counts=True)
            examples.append((np.append(at, 1 << WEIGHT_BITS), np.append(n * (SCALE / max(len(own), 1)), 1.0),
                             labels[start + i]))
    leader = Leader(1 << WEIGHT_BITS)
    order = np.random.default_rng(0)
    for _ in range(EPOCHS):
        for i in order.permutation(len(examples)):
            at, values, label = examples[i]
            leader.learn(at, values, label, importance[label])
    weights = leader.weights()
    kept = np.flatnonzero(weights)
    return pd.DataFrame({"slot": kept, "weight": weights[kept]})


def fit_quality(docs: DataFrame, labels: DataFrame, trainable: Column, text_col: str = "text",
                key_col: str = "doc_id", label_col: str = "quality",
                rows_per_class: int = ROWS_PER_CLASS) -> np.ndarray:
    """Weights (the last one is the intercept) fitted on a bounded sample of the ``trainable`` labels.

    Without labelled texts all weights are 0, so every score is one half.
    """
    sample = labelled_texts(docs, labels, label_col, trainable, key_col, text_col, rows_per_class)
    shard = F.pmod(F.xxhash64("key"), F.lit(SHARDS)).alias("shard")
    trained = (sample.select(F.col("key").cast("string"), "text", F.col("label").cast("int"), shard).groupBy("shard")
               .applyInPandas(lambda rows: _train(rows), "slot int, weight double"))
    found = trained.groupBy("slot").agg((F.sum("weight") / SHARDS).alias("weight")).toArrow()
    weights = np.zeros((1 << WEIGHT_BITS) + 1)
    weights[found["slot"].to_numpy()] = found["weight"].to_numpy()
    return weights


def quality_of(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """The probability that each text is of good quality; an empty or null one gets the intercept's."""
    out = np.zeros(len(texts))
    for start, piece in pieces(texts):
        slots, text_of, counts = features(piece)
        out[start:start + len(piece)] = (np.bincount(text_of, weights[slots], minlength=len(piece)) * SCALE
                                         / np.maximum(counts, 1))
    return 1 / (1 + np.exp(-np.clip(out + weights[-1], -30, 30)))


def score_quality(docs: DataFrame, weights: np.ndarray, text_col: str = "text",
                  score_col: str = "quality") -> DataFrame:
    """``docs`` with the quality of each whole text between 0 and 1.

    A column of ``docs`` named ``score_col`` is replaced. Rows stay as they are, repeated ones included.
    """
    small_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(weights)
    score = F.arrow_udf(lambda texts: pa.array(quality_of(texts, shared.value)), "double")
    return docs.withColumn(score_col, score(F.col(text_col)))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of each document, learnt from three of four folds of the labels."""
    held_out = remainder(F.col("doc_id"), 4) == 2
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    weights = fit_quality(docs, read_table(spark, tables_dir, "labels"), ~held_out)
    return score_quality(docs, weights).select(
        "doc_id", held_out.alias("held_out"), F.col("quality").alias("score"),
        (F.col("quality") >= THRESHOLD).cast("int").alias("predicted"))
