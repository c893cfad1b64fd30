import random

import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from eventide.llm import tokens
from eventide.llm.pieces import tokenizer_file
from eventide.llm.tokens import TokenCounter, count_tokens

ODD = [None, "", " ", "  two  blanks ", "a\nb\n\n\tc", "▁a ▁▁b ▁", "</s><s> <unk>", "日本語のテキスト、漢字。", "naïve Ω≈ç 👩‍👩‍👧", "\x00a\x00",
       "x" * 5000, "word " * 3000]


def library_counts(texts):
    encoder = SentencePieceProcessor(model_file=tokenizer_file())
    return [len(encoder.encode(text or "")) for text in texts]


def test_counts_are_those_of_the_library(spark):
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(ODD + ODD[:4])], "doc_id int, text string, n_tokens string")
    got = count_tokens(df, tokenizer_file()).orderBy("doc_id")
    assert got.columns == df.columns
    assert [r.n_tokens for r in got.collect()] == library_counts(ODD + ODD[:4])
    assert count_tokens(df.limit(0), tokenizer_file()).collect() == []


def test_long_texts_are_cut_where_it_changes_nothing(monkeypatch):
    monkeypatch.setattr(tokens, "PART_CHARS", 7)
    monkeypatch.setattr(tokens, "BATCH_BYTES", 50)
    with open(tokenizer_file(), "rb") as file:
        counter = TokenCounter(file.read())
    pick = random.Random(5)
    texts = ["".join(pick.choices("aeinst  ▁\n\t.,-é語\x00Ω0", k=pick.randrange(200))) for _ in range(400)] + ODD
    assert counter.counts(pa.array(texts, pa.string())).tolist() == library_counts(texts)
    assert len(list(counter.parts("some words in a row"))) > 1
