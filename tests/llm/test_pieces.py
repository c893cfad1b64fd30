import random
import subprocess
import sys

import pyarrow as pa
import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2

from eventide.llm import pieces
from eventide.llm.pieces import PieceModel, decode_pieces, encode_texts, tokenizer_file

ODD = ["Hello  world\n é 漢字 \t end", "", " ", "  ", "     a      ", "a" * 50, "the the the", "\0x", " " * 37 + "foo",
       "漢字仮名交じり文" * 50, "====-----====  def f():\n        return  1\n", "🙂🙂 ok", "<s>hi</s>", "x" * 5000 + " y" * 5000]


def unigram_file(path, byte_fallback):
    """A small made-up unigram model."""
    pick = random.Random(4)
    model = sentencepiece_model_pb2.ModelProto()
    model.trainer_spec.model_type = 1
    model.trainer_spec.byte_fallback = byte_fallback
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.remove_extra_whitespaces = False
    for piece, kind in (("<unk>", 2), ("<s>", 3), ("</s>", 3)):
        model.pieces.add(piece=piece, score=0, type=kind)
    for i in range(256 * byte_fallback):
        model.pieces.add(piece=f"<0x{i:02X}>", score=0, type=6)
    names = {"▁", *"abcd"} | {"▁" * pick.randrange(2) + "".join(pick.choices("abcd", k=pick.randrange(1, 5))) for _ in range(90)}
    for name in sorted(names):
        model.pieces.add(piece=name, score=-pick.uniform(1, 9), type=1)
    path.write_bytes(model.SerializeToString())
    return str(path)


def encoded(model, texts):
    ids, first = model.encode(pa.array(texts, pa.string()))
    return [ids[a:b].tolist() for a, b in zip(first, first[1:])]


@pytest.mark.parametrize("byte_fallback", [False, True])
def test_unigram_pieces_agree_with_the_library(tmp_path, byte_fallback):
    path = unigram_file(tmp_path / "made_up.model", byte_fallback)
    pick = random.Random(5)
    texts = ["".join(pick.choices("abcd  é", k=pick.randrange(60))) for _ in range(300)]
    assert encoded(PieceModel.load(path), texts) == sentencepiece.SentencePieceProcessor(model_file=path).encode(texts)


def test_byte_pair_pieces_agree_with_the_library():
    library = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file())
    assert encoded(PieceModel.load(tokenizer_file()), ODD) == library.encode(ODD)


def test_round_trip(spark):
    model = PieceModel.load(tokenizer_file())
    df = spark.createDataFrame([(i, text, "clash") for i, text in enumerate([*ODD, None])], "id int, text string, pieces string")
    rows = decode_pieces(encode_texts(df, model), model).orderBy("id").collect()
    assert [r.decoded for r in rows] == [*ODD, ""]
    assert rows[-1].pieces == rows[1].pieces == []
    assert encode_texts(df.limit(0), model).count() == 0


def test_memory_for_a_very_long_text():
    """Ten million characters take less than 150 MB beside the text itself, and the ids are the library's."""
    code = (
        "import random, resource, sys, pyarrow as pa\n"
        "from sentencepiece import SentencePieceProcessor\n"
        "from eventide.llm.pieces import PieceModel, tokenizer_file\n"
        "peak = lambda: resource.getrusage(resource.RUSAGE_SELF).ru_maxrss / 1024\n"
        "model, pick = PieceModel.load(tokenizer_file()), random.Random(3)\n"
        "words = [''.join(pick.choices('abcdefghijklmnopqrstuvwxyz', k=pick.randrange(1, 12))) for _ in range(20_000)]\n"
        "text = ' '.join(pick.choices(words, k=1_450_000))\n"
        "texts, before = pa.array([text]), peak()\n"
        "ids = model.encode(texts)[0]\n"
        "grown = peak() - before\n"
        "assert len(text) > 9_500_000 and grown < 150, grown\n"
        "assert ids[:100_000].tolist() == SentencePieceProcessor(model_file=tokenizer_file()).encode(text[:1_000_000])[:100_000]\n")
    subprocess.run([sys.executable, "-c", code], check=True)


def test_cuts_of_long_texts_change_no_ids(monkeypatch):
    monkeypatch.setattr(pieces, "SLICE_CHARS", 7)
    monkeypatch.setattr(pieces, "KNOWN_WORDS", 20)
    library = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file())
    assert encoded(PieceModel.load(tokenizer_file()), ODD) == library.encode(ODD)
