"""The stages of the corpus pipeline on a small made-up corpus, credentials included."""
import random

import pytest

import corpus_pipeline
from eventide.llm.pieces import PieceModel, decode_pieces, tokenizer_file


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    pick = random.Random(9)
    word = lambda: "".join(pick.choices("bcdfglmnprst", k=1) + pick.choices("aeiou", k=1)) * pick.randrange(1, 4)
    text = lambda: [word() for _ in range(80)]
    rows = [(i, " ".join(w if i % 4 or pick.random() > 0.08 else "zwoxkyrrp" for w in text())) for i in range(300)]
    clean = {i: body for i, body in rows if i % 4}
    item = " ".join(text()[:30])
    odd = [(1000, clean[1]), (1001, clean[1].upper()), (1002, clean[2] + " more"), (1003, f"{clean[3]} {item}"),
           (1004, " ".join(clean[5].split()[::-1]) + " AKIA" + "Q7" * 8), (1005, None), (None, ""), (1006, "")]
    docs = [(i, body, "en", f"src{i or 0}", len(body or "")) for i, body in rows + odd]
    write = lambda name, data, schema: spark.createDataFrame(data, schema).write.parquet(f"{folder}/{name}.parquet")
    write("documents", docs, "doc_id long, text string, lang string, source string, n_chars long")
    write("labels", [(i, 1, int(i % 4 == 0)) for i, _ in rows], "doc_id long, quality int, toxic int")
    write("benchmark", [(1, item)], "item_id long, text string")
    return folder, clean


def test_stages_keep_columns_and_clean_documents(spark, corpus):
    folder, clean = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns = docs.columns
    kept = []
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, folder).write.parquet(f"{folder}/stage{i}")
        docs = spark.read.parquet(f"{folder}/stage{i}")
        assert docs.columns == columns
        kept.append({r.doc_id: r for r in docs.collect()})
    untoxic, single, uncontaminated, masked = kept
    assert sum(i in untoxic for i in clean) >= 0.97 * len(clean)
    assert sum(i in untoxic for i in range(0, 300, 4)) <= 4
    assert 1003 in single and 1003 not in uncontaminated and len(uncontaminated) == len(single) - 1
    assert len({1, 1000, 1001} & set(single)) == len({2, 1002} & set(single)) == 1
    assert set(masked) == set(uncontaminated)
    assert masked[1004].text.endswith("[secret]") and masked[1004].n_chars == len(masked[1004].text)
    assert masked[1005].text is None


def test_run_encodes_what_is_left(spark, corpus):
    folder, clean = corpus
    encoded = corpus_pipeline.run(spark, folder)
    rows = {r.doc_id: r for r in decode_pieces(encoded, PieceModel.load(tokenizer_file())).collect()}
    assert sum(i in rows and rows[i].decoded == text for i, text in clean.items()) >= 0.95 * len(clean)


def test_stages_accept_no_documents(spark, corpus):
    folder, _ = corpus
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, spark.read.parquet(f"{folder}/documents.parquet").limit(0), folder).count() == 0
