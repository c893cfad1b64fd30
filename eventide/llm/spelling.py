"""Group spelling variants: words that are one letter apart, joined to the form that most texts use.

Comparing all words takes too long, and all words that a word could be misspelt
as are too many. So letters are first reduced to a few symbols. Each word's
reduced spelling is changed by one edit in every way, and the results are
looked up among the reduced spellings of all words. What is found is compared
letter by letter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.frames import settled, small_batches, stored
from eventide.llm.words import mix

LETTERS = r"[A-Za-zÀ-ÿ]+"
LEAST_LENGTH = 6
LEAST_COUNT = 5
# A word is a variant of a near one that occurs at least so many times as often.
TIMES = 5
SYMBOLS = 8
# Letters worked on at once; a longer word is on its own.
LETTERS_AT_ONCE = 200_000
_POWER = np.uint64(0x2545F4914F6CDD1D)
_INVERSE = np.uint64(pow(0x2545F4914F6CDD1D, -1, 2**64))

_EDITS = "id long, key long, edited boolean, rest long, rest_squares long"
_HOMES = "near long, key long, sum long, squares long"


def text_words(docs: DataFrame, key_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(key, word) for every run of letters in the whole texts, with A-Z in lower case; none for a null text."""
    runs = F.explode(F.regexp_extract_all(text_col, F.lit(LETTERS), F.lit(0)))
    return docs.select(F.col(key_col), runs.alias("word")).withColumn(
        "word", F.translate("word", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(ids, lengths, letters end to end) of a bounded number of letters at a time, from (id, word)."""
    for batch in batches:
        ids, words = batch.column(0).to_numpy(), batch.column(1)
        lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
        starts = np.flatnonzero(np.diff(np.cumsum(lengths) // LETTERS_AT_ONCE, prepend=-1))
        for start, stop in zip(starts, np.append(starts[1:], len(ids)), strict=True):
            letters = np.frombuffer("".join(words[start:stop].to_pylist()).encode("utf-32-le"), np.uint32)
            yield ids[start:stop], lengths[start:stop], letters.astype(np.int64)


class _Reduced:
    """The reduced spellings of some words, with sums that give the hash of any edited one in one step."""

    def __init__(self, lengths: np.ndarray, letters: np.ndarray):
        self.first = np.cumsum(lengths) - lengths
        self.owner = np.repeat(np.arange(len(lengths)), lengths)
        self.letters = letters
        self.symbols = (letters % SYMBOLS + 1).astype(np.uint64)
        powers = np.full(int(lengths.max(initial=0)) + 1, _POWER)
        powers[0] = 1
        self.power = np.cumprod(powers, dtype=np.uint64)[np.arange(len(letters)) - self.first[self.owner]]
        self.until = np.append(np.uint64(0), np.cumsum(self.symbols * self.power, dtype=np.uint64))
        self.whole = self.until[self.first + lengths] - self.until[self.first]
        self.sum = np.add.reduceat(letters, self.first) if len(letters) else letters
        self.squares = np.add.reduceat(letters**2, self.first) if len(letters) else letters

    def edits(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(word, hash, changed letter's place or -1) of each word as it is, without one letter, and with one symbol raised.

        Of two words that are one edit apart, the longer one, or else the one with the lower symbol, finds the other.
        """
        yield np.arange(len(self.whole)), self.whole, np.full(len(self.whole), -1)
        places = np.arange(len(self.letters))
        before = self.until[:-1] - self.until[self.first[self.owner]]
        own = self.symbols * self.power
        yield self.owner, before + (self.whole[self.owner] - before - own) * _INVERSE, places
        for symbol in range(2, SYMBOLS + 1):
            at = places[self.symbols < symbol]
            yield self.owner[at], self.whole[self.owner[at]] + (np.uint64(symbol) - self.symbols[at]) * self.power[at], at


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each edited spelling with the sum of the letters that stay, and of their squares."""
    for ids, lengths, letters in _slices(batches):
        words = _Reduced(lengths, letters)
        for word, key, place in words.edits():
            changed = np.where(place >= 0, letters[place], 0)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[word]), pa.array(mix(key).view(np.int64)), pa.array(place >= 0), pa.array(words.sum[word] - changed),
                 pa.array(words.squares[word] - changed**2)], names=["id", "key", "edited", "rest", "rest_squares"])


def _homes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, lengths, letters in _slices(batches):
        words = _Reduced(lengths, letters)
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids), pa.array(mix(words.whole).view(np.int64)), pa.array(words.sum), pa.array(words.squares)],
            names=["near", "key", "sum", "squares"])


def near_words(words: DataFrame) -> DataFrame:
    """(id_a, word_a, n_a, id_b, word_b, n_b) for each two words that differ by one inserted, deleted or replaced letter.

    ``words`` has an ``id``, a ``word`` and an ``n`` in each row, no word twice.
    """
    small_batches(words.sparkSession)
    named = words.select("id", "word")
    edited, homes = named.mapInArrow(_edited, _EDITS), named.mapInArrow(_homes, _HOMES)
    # Sums of letters and of their squares sort out most words that only look alike when reduced. What the other word
    # has besides the letters that stay is one letter or none. Where the changed letter isn't known, one takes another's place.
    more, squares = F.col("sum") - F.col("rest"), F.col("squares") - F.col("rest_squares")
    likely = F.when(F.col("edited"), more * more == squares).when(more != 0, squares % more == 0)
    pairs = edited.join(homes, "key").filter((F.col("id") != F.col("near")) & likely).select(
        F.least("id", "near").alias("id_a"), F.greatest("id", "near").alias("id_b")).distinct()
    for side in ("a", "b"):
        pairs = pairs.join(words.select(*(F.col(c).alias(f"{c}_{side}") for c in ("id", "word", "n"))), f"id_{side}")
    return pairs.filter(F.levenshtein("word_a", "word_b", 1) == 1)


def _last_forms(forms: DataFrame) -> DataFrame:
    """(id, last) for rows of (id, form_id): where following the forms ends. Each step doubles the way that is known."""
    steps, going = settled(forms.select("id", F.col("form_id").alias("last"))), True
    while going:
        further = steps.select(F.col("id").alias("last"), F.col("last").alias("further"))
        moved = settled(steps.join(further, "last", "left").select("id", F.coalesce("further", "last").alias("last"),
                                                                    F.col("further").isNotNull().alias("moved")))
        steps, going = moved.drop("moved"), not moved.filter("moved").isEmpty()
    return steps


def spelling_variants(words: DataFrame, word_col: str = "word", least_length: int = LEAST_LENGTH,
                      least_count: int = LEAST_COUNT, times: int = TIMES) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every distinct word that is long and common enough.

    ``words`` has a row for each occurrence. ``n`` counts these, and ``n_near``
    the other such words that are one letter apart. ``form`` is the most common
    of those (of equal ones the first in code-point order), if it occurs at
    least ``times`` as often as the word; else it is null, as is ``form_n``,
    its count. ``root`` is where following the forms ends, or the word itself.
    Null words are left out. Other columns are not read.
    """
    if times <= 1:
        raise ValueError("a form must be more common than its variants")
    known = (words.filter(F.char_length(word_col) >= least_length).groupBy(F.col(word_col).alias("word"))
             .agg(F.count("*").alias("n")).filter(F.col("n") >= least_count))
    known = stored(known.withColumn("id", F.monotonically_increasing_id()), "words")
    ways = F.array(*(F.struct(F.col(f"id_{a}").alias("id"), F.struct(
        (-F.col(f"n_{b}")).alias("rare"), F.col(f"word_{b}").alias("word"), F.col(f"id_{b}").alias("id")).alias("near"))
        for a, b in ("ab", "ba")))
    near = near_words(known).select(F.inline(ways)).groupBy("id").agg(F.count("*").alias("n_near"), F.min("near").alias("best"))
    found = stored(known.join(near, "id", "left").withColumn("is_variant", -F.col("best.rare") >= times * F.col("n")), "near-words")
    variant = lambda c: F.when(F.col("is_variant"), c)
    last = _last_forms(found.filter("is_variant").select("id", F.col("best.id").alias("form_id")))
    roots = last.join(known.select(F.col("id").alias("last"), F.col("word").alias("root")), "last").select("id", "root")
    return found.join(roots, "id", "left").select(
        "word", variant(F.col("best.word")).alias("form"), F.coalesce("root", "word").alias("root"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), variant(-F.col("best.rare")).alias("form_n"))
