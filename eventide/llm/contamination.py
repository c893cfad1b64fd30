"""Find test items of benchmarks in training text with BM25 and an exact overlap check.

The test items are the indexed side, since they are few; every passage of every
training text is a query. As in block-max WAND, items are grouped in blocks,
and for each word the best weight it has in a block is known. A passage whose
best possible weights can't reach what any item of a block needs is done with
that block. Only items that score high enough are compared run by run.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.frames import free_name, small_batches
from eventide.llm.words import Words, distinct, pieces, shingles, split_words, spread
from eventide.sources.tables import read_table

OVERLAP = 0.8
WORDS = 5
K1, B = 1.2, 0.75
ITEMS_PER_BLOCK = 16
# Passages advance by at least so many words, so that short items don't cut texts into very many.
LEAST_STRIDE = 32
# Larger benchmarks are searched by several indexes, one after the other.
ITEMS_PER_INDEX = 100_000

_FOUND = "array<struct<item: bigint, score: double, question_overlap: double, answer_overlap: double>>"
_FOUND_TYPE = pa.list_(pa.struct([("item", pa.int64()), ("score", pa.float64()), ("question_overlap", pa.float64()),
                                  ("answer_overlap", pa.float64())]))


def _runs(text: str | None) -> tuple[int, np.ndarray] | None:
    """The length and the distinct hashes of a text's word runs; a text of fewer than ``WORDS`` words is one run."""
    words = split_words(pa.array([text or ""]))
    size = min(WORDS, len(words.hashes))
    return (size, np.unique(shingles(words, size)[0])) if size else None


@dataclass
class ItemIndex:
    """Word to item weights, their maxima per block and overall, and the word runs of each item."""

    ids: list[int | None]
    terms: np.ndarray
    first: np.ndarray
    items: np.ndarray
    weights: np.ndarray
    block_first: np.ndarray
    blocks: np.ndarray
    block_weights: np.ndarray
    best: np.ndarray
    needs: np.ndarray
    block_needs: np.ndarray
    stride: int
    questions: list[tuple[int, np.ndarray]]
    answers: list[tuple[int, np.ndarray] | None]

    @classmethod
    def build(cls, ids: list[int | None], questions: list[str], answers: list[str | None]) -> ItemIndex:
        """Index questions of at least one word; BM25 weights treat each item as a document."""
        words = split_words(pa.array(questions, pa.string()))
        lengths = words.counts
        pairs, counts = np.unique(np.stack([words.hashes, words.text_of.astype(np.uint64)]), axis=1, return_counts=True)
        items = pairs[1].astype(np.int64)
        terms, term_of = np.unique(pairs[0], return_inverse=True)
        having = np.bincount(term_of)
        rarity = np.log1p((len(ids) - having + 0.5) / (having + 0.5))
        weights = rarity[term_of] * counts * (K1 + 1) / (counts + K1 * (1 - B + B * lengths[items] / lengths.mean()))
        questions = [_runs(q) for q in questions]
        needs = cls._needs(items, weights, np.array([len(runs) for _, runs in questions]))

        in_block = items // ITEMS_PER_BLOCK
        starts = np.flatnonzero(np.diff(term_of * (in_block.max() + 1) + in_block, prepend=-1))
        first_of = lambda owners: np.searchsorted(owners, np.arange(len(terms) + 1))
        return cls(ids, terms, first_of(term_of), items, weights,
                   first_of(term_of[starts]), in_block[starts], np.maximum.reduceat(weights, starts),
                   np.maximum.reduceat(weights, first_of(term_of)[:-1]), needs,
                   np.minimum.reduceat(needs, np.arange(0, len(ids), ITEMS_PER_BLOCK)), max(int(lengths.max()), LEAST_STRIDE),
                   questions, [_runs(a) for a in answers])

    @staticmethod
    def _needs(items: np.ndarray, weights: np.ndarray, runs: np.ndarray) -> np.ndarray:
        """The least score of a passage that holds ``OVERLAP`` of an item's word runs.

        Each word that the passage lacks costs it at least one run, so it lacks
        no more words than runs. At worst these are the item's heaviest.
        """
        order = np.lexsort((-weights, items))
        owner = items[order]
        place = np.arange(len(owner)) - np.searchsorted(owner, owner)
        sure = place >= np.floor((1 - OVERLAP) * runs + 1e-9)[owner]
        return np.bincount(owner, weights[order] * sure, minlength=len(runs)) * (1 - 1e-9)

    def candidates(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(text, first word, item, score) of every passage and item that reach the item's needed score.

        Passages are at least twice as long as the longest item and overlap by half, so each item fits in one.
        """
        at = np.minimum(np.searchsorted(self.terms, words.hashes), len(self.terms) - 1)
        known = np.flatnonzero(self.terms[at] == words.hashes)
        term, text = at[known], words.text_of[known]
        steps = words.counts // self.stride + 1
        base = np.concatenate([[0], np.cumsum(steps)])
        step = base[text] + (known - words.first[text]) // self.stride

        # Bounds add up the two halves of a passage, so a word in both only raises them and no passage is lost.
        bound = np.bincount(step, self.best[term], minlength=base[-1] + 1)
        open_passage = np.append(bound[:-1] + bound[1:] >= self.needs.min(), False)
        near = open_passage[step] | open_passage[step - 1]
        step, term = np.divmod(distinct(step[near] * len(self.terms) + term[near]), len(self.terms))
        blocks = len(self.block_needs)
        place, source = spread(self.block_first, term)
        reach = np.bincount(step[source] * blocks + self.blocks[place], self.block_weights[place],
                            minlength=(base[-1] + 1) * blocks).reshape(-1, blocks)
        open_cell = np.append(reach[:-1] + reach[1:] >= self.block_needs, np.zeros((1, blocks), bool), axis=0)

        # What is left is scored item by item, each word of a passage once.
        open_passage = open_cell.any(1)
        starts = np.isin(step, base)
        second = open_passage[step - 1] & ~starts
        passage, term = np.divmod(distinct(np.concatenate([
            step[open_passage[step]] * len(self.terms) + term[open_passage[step]],
            (step[second] - 1) * len(self.terms) + term[second]])), len(self.terms))
        place, source = spread(self.first, term)
        item = self.items[place]
        inside = open_cell[passage[source], item // ITEMS_PER_BLOCK]
        place, source, item = place[inside], source[inside], item[inside]
        found, found_of = np.unique(passage[source] * len(self.ids) + item, return_inverse=True)
        score = np.bincount(found_of, self.weights[place], minlength=len(found))
        enough = score >= self.needs[found % len(self.ids)]
        passage, item = found[enough] // len(self.ids), found[enough] % len(self.ids)
        text = np.searchsorted(base, passage, "right") - 1
        return text, words.first[text] + (passage - base[text]) * self.stride, item, score[enough]

    def search(self, texts: pa.Array) -> list[list[tuple[int, float, float, float | None]]]:
        """For each text its items as (id, score, question overlap, answer overlap), from the best passage of each."""
        out: list[dict[int, tuple]] = [{} for _ in range(len(texts))]
        for start, piece in pieces(texts):
            words = split_words(piece)
            for text, begin, item, score in zip(*self.candidates(words), strict=True):
                end = min(begin + 2 * self.stride, words.first[text + 1])
                share = self._overlap(self.questions[item], words.hashes[begin:end])
                if share < OVERLAP:
                    continue
                answer = self.answers[item]
                answered = None if answer is None else self._overlap(answer, words.hashes[words.first[text]:words.first[text + 1]])
                if answered is None or answered >= OVERLAP:
                    row = (self.ids[item], float(score), share, answered)
                    out[start + text][item] = max(row, out[start + text].get(item, row), key=lambda r: r[1:3])
        return [[found[i] for i in sorted(found)] for found in out]

    @staticmethod
    def _overlap(own: tuple[int, np.ndarray], hashes: np.ndarray) -> float:
        size, runs = own
        first = np.array([0, len(hashes)])
        none = np.zeros(len(hashes), np.int64)
        return float(np.isin(runs, shingles(Words(hashes, first, none, none, none), size)[0]).mean())


def _indexes(items: DataFrame, id_col: str, question_col: str, answer_col: str | None, unnamed: bool) -> list[ItemIndex]:
    """Indexes over all searchable items, each of a bounded number of them; with ``unnamed``, also over items without an id."""
    answer = F.col(answer_col) if answer_col else F.lit(None)
    usable = items.select(F.col(id_col).cast("long").alias("id"), F.col(question_col).alias("question"),
                          answer.cast("string").alias("answer")).filter(
        F.col("question").isNotNull() & (F.col("id").isNotNull() | F.lit(unnamed))).distinct()
    parts = max(1, -(-usable.count() // ITEMS_PER_INDEX))
    out = []
    for part in range(parts):
        rows = usable.filter(F.pmod(F.xxhash64("id", "question"), F.lit(parts)) == part).orderBy("id", "question").toArrow()
        rows = rows.filter(pa.array(split_words(rows["question"].combine_chunks()).counts > 0))
        if rows.num_rows:
            out.append(ItemIndex.build(*(rows[c].to_pylist() for c in ("id", "question", "answer"))))
    return out


def _matches(docs: DataFrame, text_col: str, items: DataFrame, id_col: str, question_col: str,
             answer_col: str | None, unnamed: bool) -> Column:
    small_batches(docs.sparkSession)
    found = []
    for index in _indexes(items, id_col, question_col, answer_col, unnamed):
        shared = docs.sparkSession.sparkContext.broadcast(index)
        search = F.arrow_udf(lambda texts, shared=shared: pa.array(shared.value.search(texts), _FOUND_TYPE), _FOUND)
        found.append(search(F.col(text_col)))
    return F.concat(*found) if found else F.array().cast(_FOUND)


def contaminated(docs: DataFrame, items: DataFrame, key_col: str = "doc_id", text_col: str = "text",
                 id_col: str = "item_id", question_col: str = "text", answer_col: str | None = None,
                 unnamed: bool = False) -> DataFrame:
    """(key, item, score, question_overlap, answer_overlap) for every text that holds a test item.

    A text holds an item if a passage has at least ``OVERLAP`` of the
    question's five-word runs and, where the item has an answer, the text has
    as much of the answer's. Case, punctuation and white space don't count.
    A question of under five words must be there as a whole. Items without an
    id are only reported with ``unnamed``, with a null item. Null texts hold
    nothing; repeated rows give repeated results.
    """
    matches = _matches(docs, text_col, items, id_col, question_col, answer_col, unnamed)
    return (docs.select(F.col(key_col), matches.alias("matches")).select(key_col, F.inline("matches"))
            .withColumnRenamed("item", id_col))


def drop_contaminated(docs: DataFrame, items: DataFrame, text_col: str = "text", id_col: str = "item_id",
                      question_col: str = "text", answer_col: str | None = None) -> DataFrame:
    """The rows of ``docs`` whose text holds no test item, with or without an id, with their columns unchanged."""
    matches = free_name(docs, "matches")
    return docs.withColumn(matches, _matches(docs, text_col, items, id_col, question_col, answer_col, True)).filter(
        F.size(matches) == 0).drop(matches)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and how much of it is there."""
    return contaminated(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"), unnamed=True)
