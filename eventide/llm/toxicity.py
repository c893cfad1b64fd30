"""Toxicity scores from two Kneser-Ney language models, one of toxic and one of ordinary text.

Both models predict each letter from the three before it. Counts of letter
runs differ by class; where a class has seen little, it backs off to shorter
runs and at last to counts that both classes share, which are gathered from
every document. So a rare expression moves the score only as far as the
labelled texts tell the classes apart. Letters rather than words let the
models know inflected and compound forms, in any language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.frames import free_name, remainder, settled, small_batches
from eventide.llm.labels import ROWS_PER_CLASS, labelled_texts
from eventide.llm.words import letter_runs, pieces
from eventide.sources.tables import read_table

THRESHOLD = 0.5
DISCOUNT = 0.75
# The log-likelihood ratio is divided by the text's length to this power: a few
# toxic words count for less in a long text, but they don't vanish in it.
LENGTH_POWER = 0.7
# Letters added to every length, so that a very short text needs clear evidence.
EXTRA_LENGTH = 100

_LETTER = np.uint64(16)
_SUFFIX = np.uint64(2**48 - 1)
_PAIR = np.uint64(2**32 - 1)


@dataclass
class Ratios:
    """Log ratios by letter run, as sorted runs and their values."""

    runs: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, runs: np.ndarray, values: np.ndarray) -> Ratios:
        order = np.argsort(runs)
        return cls(runs[order], values[order].astype(np.float32))

    def find(self, runs: np.ndarray, missing: float) -> np.ndarray:
        """The value of each run, or ``missing`` where it has none."""
        if not len(self.runs):
            return np.full(len(runs), missing, np.float32)
        at = np.minimum(np.searchsorted(self.runs, runs), len(self.runs) - 1)
        return np.where(self.runs[at] == runs, self.values[at], np.float32(missing))


def _discounted(counts: np.ndarray, context: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each run its discounted share of its context, and for each context what is left to back off with."""
    contexts, at = np.unique(context, return_inverse=True)
    total = np.bincount(at, counts)
    kinds = np.bincount(at, counts > 0)
    left = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1.0)
    return np.maximum(counts - DISCOUNT, 0) / np.maximum(total, 1)[at], contexts, left


@dataclass
class ToxicityModel:
    """Log ratios of the toxic to the ordinary model, by letter run and by backed-off context."""

    runs: Ratios
    contexts: Ratios
    short_runs: Ratios
    short_contexts: Ratios
    slope: float = 1.0
    intercept: float = 0.0

    @classmethod
    def fit(cls, runs: np.ndarray, counts: np.ndarray, pairs: np.ndarray, shared: np.ndarray) -> ToxicityModel:
        """From runs of four letters with ordinary and toxic counts, and the share of each letter pair in its first letter."""
        short, at = np.unique(runs & _SUFFIX, return_inverse=True)
        order = np.argsort(pairs)
        base = shared[order][np.searchsorted(pairs[order], short & _PAIR)]
        likely, backed, short_likely, short_backed = [], [], [], []
        for count in counts:
            # The shorter runs count the different letters before them, not their occurrences.
            seen, short_contexts, left = _discounted(np.bincount(at, count > 0), short >> _LETTER)
            short_likely.append(seen + left[np.searchsorted(short_contexts, short >> _LETTER)] * base)
            short_backed.append(left)
            seen, contexts, left = _discounted(count, runs >> _LETTER)
            likely.append(seen + left[np.searchsorted(contexts, runs >> _LETTER)] * short_likely[-1][at])
            backed.append(left)
        ratio = lambda pair: np.log(pair[1] / pair[0])
        return cls(Ratios.of(runs, ratio(likely)), Ratios.of(contexts, ratio(backed)),
                   Ratios.of(short, ratio(short_likely)), Ratios.of(short_contexts, ratio(short_backed)))

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """The length-normalised log-likelihood ratio of each text; 0 for texts of under four letters."""
        out = np.zeros(len(texts))
        for start, piece in pieces(texts):
            runs, text_of = letter_runs(piece)
            found = self.runs.find(runs, np.nan)
            new = np.isnan(found)
            rest = runs[new] & _SUFFIX
            short = self.short_runs.find(rest, np.nan)
            unseen = np.isnan(short)
            short[unseen] = self.short_contexts.find(rest[unseen] >> _LETTER, 0)
            found[new] = self.contexts.find(runs[new] >> _LETTER, 0) + short
            length = np.bincount(text_of, minlength=len(piece))
            out[start:start + len(piece)] = (np.bincount(text_of, found, minlength=len(piece))
                                             / (length + EXTRA_LENGTH) ** LENGTH_POWER)
        return out

    def score(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.evidence(texts) + self.intercept, -30, 30)))

    def calibrate(self, evidence: np.ndarray, toxic: np.ndarray) -> None:
        """Fit the logistic curve that turns evidence into a probability (a few Newton steps)."""
        scale = evidence.std() or 1.0
        x = np.stack([evidence / scale, np.ones(len(evidence))], 1)
        weights = np.zeros(2)
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
            slope = x.T @ (p - toxic) + 1e-2 * weights
            weights -= np.clip(np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2), slope), -2, 2)
        self.slope, self.intercept = weights[0] / scale, weights[1]


def _count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(run, class, n) for (text, class) rows: the letter runs of each batch, counted."""
    for batch in batches:
        classes = batch.column(1).to_numpy(zero_copy_only=False)
        for start, piece in pieces(batch.column(0)):
            runs, text_of = letter_runs(piece)
            for label in np.unique(classes[start:start + len(piece)]):
                found, n = np.unique(runs[classes[start + text_of] == label], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.view(np.int64)), pa.array(np.full(len(found), label, np.int32)), pa.array(n)],
                    names=["run", "label", "n"])


def _runs_of(df: DataFrame, label: Column) -> DataFrame:
    return df.select("text", label.cast("int").alias("label")).mapInArrow(_count_runs, "run long, label int, n long")


def fit_toxicity(docs: DataFrame, labels: DataFrame, trainable: Column, text_col: str = "text",
                 key_col: str = "doc_id", label_col: str = "toxic",
                 rows_per_class: int = ROWS_PER_CLASS) -> ToxicityModel:
    """Fit the class models on labelled texts and their shared counts on all of ``docs``.

    Four fifths of the sampled texts give the counts; the rest calibrate the
    score. Without labelled texts of both classes every score is 0.
    """
    small_batches(docs.sparkSession)
    sample = labelled_texts(docs, labels, label_col, trainable, key_col, text_col, rows_per_class)
    calibrates = F.pmod(F.xxhash64("key", F.lit("calibrates")), F.lit(5)) == 0
    counted = settled(_runs_of(sample.filter(~calibrates), F.col("label")).groupBy("run").agg(
        *(F.coalesce(F.sum(F.when(F.col("label") == c, F.col("n"))), F.lit(0)).alias(f"n{c}") for c in (0, 1))))
    pair = F.col("run").bitwiseAND(int(_PAIR)).alias("pair")
    corpus = _runs_of(docs.select(F.col(text_col).alias("text")), F.lit(0)).select("run").distinct()
    # Pairs that no labelled text has weigh the same in both classes, so they only count for the totals.
    spread = settled(corpus.groupBy(pair).count()).withColumn("first", F.shiftright("pair", 16))
    shared = (spread.join(counted.select(pair).distinct(), "pair", "left_semi")
              .join(spread.groupBy("first").agg(F.sum("count").alias("total")), "first")
              .select("pair", (F.col("count") / F.col("total")).alias("share")).toArrow())
    table = counted.toArrow()
    counts = [table[f"n{c}"].to_numpy().astype(float) for c in (0, 1)]
    if not all(c.sum() for c in counts):
        empty = Ratios(np.zeros(0, np.uint64), np.zeros(0, np.float32))
        return ToxicityModel(empty, empty, empty, empty, 0.0, -30.0)
    model = ToxicityModel.fit(table["run"].to_numpy().view(np.uint64), counts,
                              shared["pair"].to_numpy().view(np.uint64), shared["share"].to_numpy())

    tables = docs.sparkSession.sparkContext.broadcast(model)
    evidence = F.arrow_udf(lambda texts: pa.array(tables.value.evidence(texts)), "double")
    held = sample.filter(calibrates).select(evidence("text").alias("evidence"), "label").toArrow()
    if held.num_rows:
        model.calibrate(held["evidence"].to_numpy(), held["label"].to_numpy())
    tables.destroy()
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text",
                   score_col: str = "toxicity") -> DataFrame:
    """``docs`` with the probability that each whole text is toxic; null counts as empty text.

    A column of ``docs`` named ``score_col`` is replaced. Rows stay as they are, repeated ones included.
    """
    small_batches(docs.sparkSession)
    tables = docs.sparkSession.sparkContext.broadcast(model)
    score = F.arrow_udf(lambda texts: pa.array(tables.value.score(texts)), "double")
    return docs.withColumn(score_col, score(F.col(text_col)))


def drop_toxic(docs: DataFrame, labels: DataFrame, trainable: Column, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score below ``threshold``, with their columns unchanged. A null text scores as an empty one."""
    score = free_name(docs, "toxicity")
    return score_toxicity(docs, fit_toxicity(docs, labels, trainable), score_col=score).filter(
        F.col(score) < threshold).drop(score)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of each document, learnt from four of five folds of the labels."""
    held_out = remainder(F.col("doc_id"), 5) == 0
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = fit_toxicity(docs, read_table(spark, tables_dir, "labels"), ~held_out)
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"))
