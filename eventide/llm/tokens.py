"""Count the tokens that a SentencePiece model gives for texts, without keeping the tokens.

Texts go to the encoder in batches of about equal bytes. A long text is cut where no piece
of the model can reach across, so that its parts together have as many tokens as the whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.frames import small_batches
from eventide.llm.pieces import SPACE, tokenizer_file
from eventide.sources.tables import read_table

# Parts of a text are at least so many characters long, and a batch has about so many bytes.
PART_CHARS = 100_000
BATCH_BYTES = 500_000
TOKEN_LIMIT = 4096


class TokenCounter:
    """A SentencePiece model with the places where a text may be cut."""

    def __init__(self, model_data: bytes):
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        model = sentencepiece_model_pb2.ModelProto.FromString(model_data)
        spec = model.normalizer_spec
        # Where a model changes characters before encoding, no place is known to be safe.
        self.can_cut = not (spec.precompiled_charsmap or spec.remove_extra_whitespaces
                            or model.trainer_spec.treat_whitespace_as_suffix)
        names = [piece.piece.replace(SPACE, " ") for piece in model.pieces]
        self.known = {name for name in names if len(name) == 1}
        self.joined = {name[i:i + 2] for name in names for i in range(len(name) - 1)}
        # The blank that the model puts before a text must not come before its later parts.
        self.prefix = " " if self.can_cut and spec.add_dummy_prefix else ""
        if self.prefix:
            spec.add_dummy_prefix = False
        self.encoder = SentencePieceProcessor(model_proto=model.SerializeToString())

    def parts(self, text: str) -> Iterator[str]:
        """The text in parts whose tokens are those of the whole. It is cut before a character that the model
        knows and that no piece holds right after the one before it; without such a place it stays whole."""
        if self.can_cut and text:
            text = self.prefix + text.replace(SPACE, " ")
            while len(text) > PART_CHARS:
                stop = next((i for i in range(PART_CHARS, len(text))
                             if text[i] in self.known and text[i - 1:i + 1] not in self.joined), len(text))
                yield text[:stop]
                text = text[stop:]
        yield text

    def counts(self, texts: pa.Array) -> np.ndarray:
        """The number of tokens of each text, 0 for null."""
        out = np.zeros(len(texts), np.int64)
        batch: list[bytes] = []
        owners: list[int] = []
        size = 0

        def encode() -> None:
            np.add.at(out, owners, [len(ids) for ids in self.encoder.encode(batch, num_threads=1)])

        for i, text in enumerate(texts):
            for part in self.parts(text.as_py() or ""):
                batch.append(part.encode())
                owners.append(i)
                size += len(batch[-1])
                if size >= BATCH_BYTES:
                    encode()
                    batch, owners, size = [], [], 0
        if batch:
            encode()
        return out


def count_tokens(docs: DataFrame, model_file: str, text_col: str = "text", count_col: str = "n_tokens") -> DataFrame:
    """``docs`` with the number of tokens of each whole text, 0 for a null or empty one.

    Begin and end tokens are not counted, and nothing is cut off. A column of
    ``docs`` named ``count_col`` is replaced. Rows stay as they are, repeated
    ones included. The driver reads the model file and sends it to the tasks.
    """
    small_batches(docs.sparkSession)
    with open(model_file, "rb") as file:
        data = docs.sparkSession.sparkContext.broadcast(file.read())
    counters: list[TokenCounter] = []

    def count(texts: pa.Array) -> pa.Array:
        if not counters:
            counters.append(TokenCounter(data.value))
        return pa.array(counters[0].counts(texts))

    return docs.withColumn(count_col, F.arrow_udf(count, "long")(F.col(text_col)))


def document_tokens(spark: SparkSession, tables_dir: str, model_file: str | None = None) -> DataFrame:
    """Bytes and tokens of each document, and whether it has more than ``TOKEN_LIMIT`` tokens."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return count_tokens(docs, model_file or tokenizer_file()).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))
