"""Encode text with a SentencePiece model and decode it again, many words at once.

Texts are read in slices of bounded size, and each worker remembers the words
it has met, so that common ones are encoded once. New words move on together:
hashes of their substrings are looked up in the sorted keys of the model's
pieces, and array maxima choose among them. A unigram model is solved by the
Viterbi algorithm, with back pointers. A byte-pair model has no best sum of
scores: its encoding is defined by joining the best neighbours first, so that
is done instead.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.frames import small_batches
from eventide.llm.words import mix, spread
from eventide.sources.tables import read_table

SPACE = "▁"
# Characters encoded at once, and words remembered from one slice to the next.
SLICE_CHARS = 250_000
KNOWN_WORDS = 200_000
_POWER = 0x2545F4914F6CDD1D
_LEADING_BITS = 18
_SHIFT = np.uint64(64 - _LEADING_BITS)
_NORMAL, _UNKNOWN, _CONTROL, _USER, _BYTE = 1, 2, 3, 4, 6
_UNIGRAM, _BPE = 1, 2
# What an unknown character costs more than the least likely piece.
_UNKNOWN_PENALTY = 10.0


class _Text:
    """Characters with prefix sums, so that the hash of any substring takes one step."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        powers = [np.ones(len(codes) + 1, np.uint64), np.ones(len(codes) + 1, np.uint64)]
        for power, base in zip(powers, (_POWER, pow(_POWER, -1, 2**64)), strict=True):
            power[1:] = base
            np.cumprod(power, out=power)
        self.inverse = powers[1]
        letters = mix(codes + np.uint64(1)) * powers[0][:-1]
        self.total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(letters, dtype=np.uint64)])

    def hashes(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return (self.total[stop] - self.total[start]) * self.inverse[start]


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)


@dataclass
class _KnownWords:
    """Hashes of words in order, and where the ids of each begin and how many there are."""

    keys: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))
    begins: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    sizes: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    ids: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int32))

    def missing(self, keys: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.keys, keys)
        return np.append(self.keys, np.uint64(0))[at] != keys if len(self.keys) else np.ones(len(keys), bool)

    def add(self, keys: np.ndarray, ids: np.ndarray, first: np.ndarray) -> _KnownWords:
        keys = np.concatenate([self.keys, keys])
        order = np.argsort(keys, kind="stable")
        return _KnownWords(keys[order], np.concatenate([self.begins, first[:-1] + len(self.ids)])[order],
                           np.concatenate([self.sizes, np.diff(first)])[order], np.concatenate([self.ids, ids.astype(np.int32)]))

    def ids_of(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``keys`` one after the other, and how many each has."""
        at = np.searchsorted(self.keys, keys)
        sizes = self.sizes[at]
        begins = self.begins[at] - (np.cumsum(sizes) - sizes)
        return self.ids[np.arange(sizes.sum()) + np.repeat(begins, sizes)], sizes


@dataclass
class PieceModel:
    """The pieces of a model: sorted hashes with ids and scores, and the bytes that each id stands for."""

    keys: np.ndarray
    # The first key for each value of the leading bits, and the most keys that one value has.
    begins: np.ndarray
    most: int
    ids: np.ndarray
    scores: np.ndarray
    # Whether a key's score is its own: only then may all its places be joined at once.
    alone: np.ndarray
    neighbours: np.ndarray
    spans_words: bool
    longest: int
    unigram: bool
    prefix: bool
    unknown: int
    byte_ids: np.ndarray
    data: np.ndarray
    first: np.ndarray
    met: _KnownWords = field(default_factory=_KnownWords)

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Read a ``.model`` file of kind unigram or BPE that changes no characters before encoding."""
        from sentencepiece import sentencepiece_model_pb2

        with open(path, "rb") as file:
            model = sentencepiece_model_pb2.ModelProto.FromString(file.read())
        spec, kind = model.normalizer_spec, model.trainer_spec.model_type
        if kind not in (_UNIGRAM, _BPE) or spec.precompiled_charsmap or spec.remove_extra_whitespaces:
            raise ValueError("only unigram and BPE models that leave characters as they are can be used")
        usable = [i for i, p in enumerate(model.pieces) if p.type in (_NORMAL, _USER)]
        names = [model.pieces[i].piece for i in usable]
        joined = _Text(_codes("".join(names)))
        ends = np.cumsum([len(name) for name in names])
        starts = ends - [len(name) for name in names]
        keys = joined.hashes(starts, ends)
        order = np.argsort(keys)
        scores = np.array([model.pieces[i].score for i in usable], np.float64)[order]
        _, at, n = np.unique(scores, return_inverse=True, return_counts=True)
        within = np.ones(max(len(joined.codes) - 1, 0), bool)
        within[ends[:-1] - 1] = False
        byte_ids = np.full(256, -1)
        data = []
        for i, piece in enumerate(model.pieces):
            if piece.type == _BYTE:
                byte_ids[int(piece.piece[3:5], 16)] = i
                data.append(bytes([int(piece.piece[3:5], 16)]))
            else:
                data.append(piece.piece.replace(SPACE, " ").encode() if piece.type in (_NORMAL, _USER) else b"")
        neighbours = np.unique((joined.codes[:-1] << np.uint64(32) | joined.codes[1:])[within])
        left, right = neighbours >> np.uint64(32), neighbours & np.uint64(0xFFFFFFFF)
        leading = (keys[order] >> _SHIFT).astype(np.int64)
        begins = np.minimum(np.searchsorted(leading, np.arange(1 << _LEADING_BITS)), len(keys) - 1)
        return cls(keys[order], begins, int(np.bincount(leading).max()), np.array(usable)[order], scores, (n == 1)[at], neighbours,
                   bool(((left != ord(SPACE)) & (right == ord(SPACE))).any()), max(map(len, names)),
                   kind == _UNIGRAM, spec.add_dummy_prefix,
                   next(i for i, p in enumerate(model.pieces) if p.type == _UNKNOWN),
                   byte_ids if (byte_ids >= 0).all() else np.zeros(0, int), np.frombuffer(b"".join(data), np.uint8),
                   np.cumsum([0, *map(len, data)]))

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The place of each hash among the sorted keys, or -1: the leading bits tell where to begin."""
        at = self.begins[hashes >> _SHIFT]
        found = np.where(self.keys[at] == hashes, at, -1)
        for step in range(1, self.most):
            open_ = np.flatnonzero(found < 0)
            further = np.minimum(at[open_] + step, len(self.keys) - 1)
            found[open_] = np.where(self.keys[further] == hashes[open_], further, -1)
        return found

    def _known(self, pairs: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.neighbours, pairs), len(self.neighbours) - 1)
        return self.neighbours[at] == pairs if len(self.neighbours) else np.zeros(len(pairs), bool)

    def _parts(self, text: str) -> Iterator[str]:
        """The text in parts of bounded size. It is cut where a word ends or, if characters have bytes to stand for
        them, between two that no piece joins; without such a place it stays whole."""
        start = 0
        while len(text) - start > SLICE_CHARS:
            stop = start + SLICE_CHARS
            while stop < len(text):
                codes = _codes(text[stop - 1:stop + 1000])
                apart = (codes[1:] == ord(SPACE)) & (codes[:-1] != ord(SPACE)) & (not self.spans_words)
                if len(self.byte_ids):
                    apart |= ~self._known(codes[:-1] << np.uint64(32) | codes[1:])
                if apart.any():
                    stop += int(apart.argmax())
                    break
                stop += 1000
            yield text[start:stop]
            start = min(stop, len(text))
        if start < len(text):
            yield text[start:]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids, and where those of each text start; none for an empty or null text."""
        out, counts = [np.zeros(0, np.int32)], np.zeros(len(texts), np.int64)
        parts, owners, size = [], [], 0

        def encode_parts() -> None:
            ids, sizes = self._encode_parts(parts)
            out.append(ids)
            np.add.at(counts, owners, sizes)

        for i, text in enumerate(texts):
            text = text.as_py()
            for part in self._parts((SPACE * self.prefix + text).replace(" ", SPACE)) if text else ():
                parts.append(part)
                owners.append(i)
                size += len(part)
                if size >= SLICE_CHARS:
                    encode_parts()
                    parts, owners, size = [], [], 0
        if parts:
            encode_parts()
        return np.concatenate(out), np.append(0, np.cumsum(counts))

    def _encode_parts(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids, and how many each of the texts has; none of them is empty."""
        ends = np.cumsum([len(part) for part in parts])
        text = _Text(_codes("".join(parts)))
        # No piece goes on past a word into the next blank, so words are independent of each other.
        space = text.codes == ord(SPACE)
        cut = space & ~np.append(False, space[:-1])
        if self.spans_words:
            cut[:] = False
        cut[np.append(0, ends[:-1])] = True
        starts = np.flatnonzero(cut)
        stops = np.append(starts[1:], len(text.codes))
        words = text.hashes(starts, stops)
        keys, sample = np.unique(words, return_index=True)
        new = self.met.missing(keys)
        if new.any():
            if len(self.met.keys) + new.sum() > KNOWN_WORDS:
                self.met, new = _KnownWords(), np.ones(len(keys), bool)
            self.met = self.met.add(keys[new], *self._encode_words(text, starts[sample[new]], stops[sample[new]]))
        ids, sizes = self.met.ids_of(words)
        return ids, np.add.reduceat(sizes, np.searchsorted(starts, np.append(0, ends[:-1])))

    def _encode_words(self, source: _Text, starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the words in ``source``, and where those of each word start."""
        lengths = stops - starts
        word = np.repeat(np.arange(len(starts)), lengths)
        place = np.arange(len(word)) - np.repeat(np.cumsum(lengths) - lengths, lengths) + starts[word]
        text = _Text(source.codes[place])
        # Where no piece has two characters side by side, nothing can join them.
        joined = (text.codes[:-1] << np.uint64(32)) | text.codes[1:]
        unit = np.append(0, np.cumsum((word[1:] != word[:-1]) | ~self._known(joined)))
        begin = self._best_path(text, unit) if self.unigram else self._join_best(text, unit)
        end = np.append(begin[1:], len(text.codes))
        found = self.find(text.hashes(begin, end))
        ids, counts = np.where(found >= 0, self.ids[found], self.unknown), np.ones(len(begin), np.int64)
        owner = word[begin]
        if not len(self.byte_ids):
            # Unknown characters side by side count as one.
            keep = np.append(True, (found[1:] >= 0) | (found[:-1] >= 0) | (owner[1:] != owner[:-1]))
            ids, owner = ids[keep], owner[keep]
        if len(self.byte_ids) and (found < 0).any():
            # A character without a piece is written as its bytes.
            data = [chr(int(text.codes[i])).encode("utf-8", "surrogatepass") for i in begin[found < 0]]
            counts[found < 0] = [len(b) for b in data]
            ids, owner, known = np.repeat(ids, counts), np.repeat(owner, counts), np.repeat(found >= 0, counts)
            ids[~known] = self.byte_ids[np.frombuffer(b"".join(data), np.uint8)]
        return ids, np.searchsorted(owner, np.arange(len(starts) + 1))

    def _join_best(self, text: _Text, unit: np.ndarray) -> np.ndarray:
        """Where the pieces begin after joining, in every unit, the best neighbours again and again."""
        begin, done = np.arange(len(unit)), []
        unit_stop = np.cumsum(np.bincount(unit))
        while len(begin):
            # Each unit's characters stay together, so its last piece ends where the next unit's text begins.
            own = unit[begin]
            pair = np.flatnonzero(own[1:] == own[:-1])
            last = unit_stop[own[pair]]
            following = np.minimum(pair + 2, len(begin) - 1)
            stop = np.where((pair + 2 < len(begin)) & (own[following] == own[pair]), begin[following], last)
            found = self.find(text.hashes(begin[pair], stop))
            pair, found = pair[found >= 0], found[found >= 0]
            going = np.zeros(len(unit_stop), bool)
            going[own[pair]] = True
            active = going[own]
            done.append(begin[~active])
            if not len(pair):
                break
            groups = np.flatnonzero(np.diff(own[pair], prepend=-1))
            best = np.repeat(np.maximum.reduceat(self.scores[found], groups), np.diff(np.append(groups, len(pair))))
            hit = self.scores[found] == best
            pair, found = pair[hit], found[hit]
            # Of equal neighbours the first joins; overlapping ones take turns, and so may all if they are one piece.
            fresh = np.append(True, np.diff(pair) > 1)
            turn = np.arange(len(pair)) - np.maximum.accumulate(np.where(fresh, np.arange(len(pair)), 0))
            leading = np.append(True, own[pair][1:] != own[pair][:-1])
            joins = leading | (self.alone[found] & (turn % 2 == 0))
            keep = active.copy()
            keep[pair[joins] + 1] = False
            begin = begin[keep]
        return np.sort(np.concatenate([*done, np.zeros(0, np.int64)])).astype(np.int64)

    def _best_path(self, text: _Text, unit: np.ndarray) -> np.ndarray:
        """Where the pieces of the highest sum of scores begin, by Viterbi over all units at once."""
        first = np.flatnonzero(np.diff(unit, prepend=-1))
        size = np.diff(np.append(first, len(unit)))
        unknown = self.scores.min() - _UNKNOWN_PENALTY
        # One unit's end is the next one's start: there the back pointer is the former's and the sum is the latter's.
        total, back = np.zeros(len(unit) + 1), np.ones(len(unit) + 1, np.int64)
        for step in range(1, int(size.max(initial=0)) + 1):
            stop, inside = first[size >= step] + step, size[size >= step] > step
            top, length = np.full(len(stop), -np.inf), np.ones(len(stop), np.int64)
            for width in range(1, min(step, self.longest) + 1):
                found = self.find(text.hashes(stop - width, stop))
                score = np.where(found >= 0, self.scores[found], unknown if width == 1 else -np.inf) + total[stop - width]
                better = score > top
                top[better], length[better] = score[better], width
            back[stop] = length
            total[stop[inside]] = top[inside]
        begins, at = [], first + size
        while len(at):
            at = at - back[at]
            begins.append(at)
            at, first = at[at > first], first[at > first]
        return np.sort(np.concatenate([*begins, np.zeros(0, np.int64)]))

    def decode(self, ids: np.ndarray, first: np.ndarray) -> list[str]:
        """The text of each list of ids; broken UTF-8 becomes replacement characters."""
        place, _ = spread(self.first, ids)
        data = self.data[place].tobytes()
        ends = np.append(0, np.cumsum(self.first[ids + 1] - self.first[ids]))[first]
        texts = [data[a:b].decode("utf-8", "replace") for a, b in zip(ends[:-1], ends[1:], strict=True)]
        return [text.removeprefix(" ") if self.prefix else text for text in texts]


def encode_texts(docs: DataFrame, model: PieceModel, text_col: str = "text", pieces_col: str = "pieces") -> DataFrame:
    """``docs`` with the piece ids of each whole text, none for an empty or null one.

    A column of ``docs`` named ``pieces_col`` is replaced. Rows stay as they are, repeated ones included.
    """
    small_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def encode(texts: pa.Array) -> pa.Array:
        ids, first = shared.value.encode(texts)
        return pa.ListArray.from_arrays(first.astype(np.int32), ids)

    return docs.withColumn(pieces_col, F.arrow_udf(encode, "array<int>")(F.col(text_col)))


def decode_pieces(df: DataFrame, model: PieceModel, pieces_col: str = "pieces", text_col: str = "decoded") -> DataFrame:
    """``df`` with the text that each list of piece ids stands for; a null list gives an empty text.

    A column of ``df`` named ``text_col`` is replaced.
    """
    small_batches(df.sparkSession)
    shared = df.sparkSession.sparkContext.broadcast(model)

    def decode(lists: pa.Array) -> pa.Array:
        counts = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
        ids = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
        return pa.array(shared.value.decode(ids, np.append(0, np.cumsum(counts))), pa.string())

    return df.withColumn(text_col, F.arrow_udf(decode, "string")(F.col(pieces_col)))


def tokenizer_file(name: str = "piece_bpe_32k.model") -> str:
    """A model file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_pieces(spark: SparkSession, tables_dir: str, model_file: str | None = None) -> DataFrame:
    """The pieces of each document, their number, and whether decoding them gives the text back exactly."""
    model = PieceModel.load(model_file or tokenizer_file())
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    decoded = decode_pieces(encode_texts(docs, model), model)
    return decoded.select("doc_id", "pieces", F.size("pieces").alias("n_pieces"),
                          (F.coalesce("text", F.lit("")) == F.col("decoded")).alias("restored"))
