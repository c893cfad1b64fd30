"""Split many texts into words at once and hash each word, with whole-array operations.

A word is a maximal run of letters and digits of any script, in lower case.
Its 64-bit hash depends on nothing but its letters, so hashes agree between
tasks, runs and machines.
"""

from __future__ import annotations

import functools
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Characters worked on at once; one longer text is a piece of its own, read in blocks.
PIECE_CHARS = 500_000

SPACE, WORD, MARK = 0, 1, 2
_STEP = np.uint64(0x9E3779B97F4A7C15)
_POWER = 0x2545F4914F6CDD1D
_INVERSE = pow(_POWER, -1, 2**64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit integers over all bits (a one-to-one map)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def distinct(x: np.ndarray) -> np.ndarray:
    """The sorted distinct values; for integers much faster than ``np.unique``."""
    x = np.sort(x)
    return x[np.append(True, x[1:] != x[:-1])[:len(x)]]


def spread(first: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For lists stored end to end, each entry's place for all lists in ``rows``, and which of ``rows`` it is for."""
    counts = first[rows + 1] - first[rows]
    source = np.repeat(np.arange(len(rows)), counts)
    return np.arange(len(source)) - np.repeat(np.cumsum(counts) - counts, counts) + first[rows][source], source


@functools.cache
def _characters() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each code point: space, word or mark; the number of its lower case; whether it is a capital."""
    kind = np.zeros(sys.maxunicode + 1, np.uint8)
    lower = np.arange(sys.maxunicode + 1, dtype=np.uint64)
    capital = np.zeros(sys.maxunicode + 1, bool)
    for i in range(sys.maxunicode + 1):
        c = chr(i)
        kind[i] = WORD if c.isalnum() else SPACE if c.isspace() or i < 32 else MARK
        small = c.lower()
        if small != c:
            lower[i], capital[i] = ord(small[0]), True
    return kind, mix((lower + np.uint64(1)) * _STEP), capital


@functools.cache
def _small_letters() -> np.ndarray:
    """The lower case of each letter or digit, and a blank for all other characters."""
    return np.array([ord(chr(i).lower()[0]) if chr(i).isalnum() else 32 for i in range(sys.maxunicode + 1)], np.uint32)


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """``_POWER`` and its inverse to the power of 0 to ``size``. Only tables of the usual size are kept."""
    if size <= 2 * PIECE_CHARS:
        return _usual_powers()
    factors = np.ones(size + 1, np.uint64)
    tables = []
    for base in (_POWER, _INVERSE):
        factors[1:] = base
        tables.append(np.cumprod(factors, dtype=np.uint64))
    return tuple(tables)


@functools.cache
def _usual_powers() -> tuple[np.ndarray, np.ndarray]:
    factors = np.arange(2 * PIECE_CHARS + 1)
    return tuple(np.cumprod(np.where(factors, np.uint64(base), np.uint64(1)), dtype=np.uint64) for base in (_POWER, _INVERSE))


@dataclass
class Words:
    """The words of ``texts`` texts in order. ``first[i]:first[i + 1]`` are those of text ``i``."""

    hashes: np.ndarray
    first: np.ndarray
    kinds: np.ndarray
    sizes: np.ndarray
    capitals: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def pieces(texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """Consecutive slices of ``texts`` of about ``PIECE_CHARS`` characters, each with the index of its first text."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + PIECE_CHARS, "right")))
        yield start, texts.slice(start, stop - start)
        start = stop


def _blocks(codes: np.ndarray, kind_of: np.ndarray) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of about ``PIECE_CHARS`` characters that end before a blank, so that no word is cut."""
    start = 0
    while start < len(codes):
        stop = start + PIECE_CHARS
        while stop < len(codes):
            blank = np.flatnonzero(kind_of[codes[stop:stop + 1000]] == SPACE)
            if len(blank):
                stop += int(blank[0])
                break
            stop += 1000
        yield start, min(stop, len(codes))
        start = stop


def split_words(texts: pa.Array, marks: bool = False) -> Words:
    """The words of each text (none for null); with ``marks``, also each run of other visible characters."""
    kind_of, letter_of, is_capital = _characters()
    lengths = pc.fill_null(pc.utf8_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    all_codes = np.frombuffer(("\0".join(pc.fill_null(texts, "").to_pylist()) + "\0").encode("utf-32-le"), np.uint32)
    found = []
    for begin, end in _blocks(all_codes, kind_of):
        codes = all_codes[begin:end]
        kinds = kind_of[codes]
        if not marks:
            kinds = np.where(kinds == WORD, kinds, SPACE).astype(np.uint8)
        change = np.flatnonzero(np.diff(kinds, prepend=np.uint8(SPACE)))
        runs = kinds[change]
        stops = np.append(change[1:], len(codes))[runs != SPACE]
        starts, runs = change[runs != SPACE], runs[runs != SPACE]
        power, inverse = _powers(len(codes))
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(letter_of[codes] * power[:len(codes)], dtype=np.uint64)])
        capitals = np.concatenate([[0], np.cumsum(is_capital[codes])]) if marks else np.zeros(len(codes) + 1, np.int64)
        found.append((mix((total[stops] - total[starts]) * inverse[starts]), starts + begin, runs, stops - starts,
                      capitals[stops] - capitals[starts]))
    if not found:
        found.append((np.zeros(0, np.uint64), *(np.zeros(0, np.int64) for _ in range(4))))
    hashes, starts, runs, sizes, capitals = map(np.concatenate, zip(*found, strict=True))
    first = np.concatenate([[0], np.searchsorted(starts, np.cumsum(lengths + 1))])
    return Words(hashes, first, runs, sizes, capitals)


def shingles(words: Words, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words and the text of each; a shorter text is one run of all its words."""
    hashes, text_of, counts = words.hashes, words.text_of, words.counts
    runs = np.zeros(len(hashes), np.uint64)
    for i in range(size):
        inside = len(hashes) - i
        # A run that would leave its text is only kept where the text is short, and then takes no word of the next.
        same = text_of[i:] == text_of[:max(inside, 0)]
        runs[:max(inside, 0)] += np.where(same, mix(hashes[i:] + np.uint64(i)), np.uint64(0))
    place = np.arange(len(hashes)) - words.first[text_of]
    keep = (place + size <= counts[text_of]) | (place == 0)
    return mix(runs[keep]), text_of[keep]


def letter_runs(texts: pa.Array, size: int = 4) -> tuple[np.ndarray, np.ndarray]:
    """Each run of ``size`` (up to 4) letters within a text, packed 16 bits a letter, and its text.

    Whatever stands between words counts as one blank. A letter beyond U+FFFF counts as two, the halves it has in UTF-16.
    """
    lengths = pc.fill_null(pc.utf8_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    joined = "\0".join(pc.fill_null(texts, "").to_pylist()) + "\0"
    letters = _small_letters()[np.frombuffer(joined.encode("utf-32-le"), np.uint32)]
    ends = np.zeros(len(letters), bool)
    ends[np.cumsum(lengths + 1) - 1] = True
    keep = (letters != 32) | np.append(True, letters[:-1] != 32) | ends
    text_of = (np.cumsum(ends) - ends)[keep]
    letters = letters[keep]
    high = letters > 0xFFFF
    if high.any():
        halves = np.where(high, 0xD800 + ((letters - 0x10000) >> 10), letters)
        place = np.repeat(np.arange(len(letters)), 1 + high)
        second = np.append(False, place[1:] == place[:-1])
        letters, text_of = np.where(second, 0xDC00 + (letters[place] & 0x3FF), halves[place]), text_of[place]
    letters = letters.astype(np.uint64)
    runs = np.zeros(max(len(letters) - size + 1, 0), np.uint64)
    for i in range(size):
        runs = (runs << np.uint64(16)) | letters[i:i + len(runs)]
    same = text_of[:len(runs)] == text_of[size - 1:size - 1 + len(runs)]
    return runs[same], text_of[:len(runs)][same]
