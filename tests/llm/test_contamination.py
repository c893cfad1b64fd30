import random
import re

from pyspark.sql import functions as F

from eventide.llm.contamination import OVERLAP, contaminated, drop_contaminated


def runs_of(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def made_up(pick):
    """Items of skewed made-up words, and texts that hold all, most, half or none of an item."""
    words = [f"w{int(60 * pick.random() ** 2)}" for _ in range(4000)]
    take = lambda n: [pick.choice(words) for _ in range(n)]
    items = [take(pick.randrange(5, 60)) for _ in range(150)]
    texts = []
    for i, item in enumerate(items):
        part = item[:len(item) // 2] if i % 4 == 0 else item
        part = [pick.choice(words) if i % 4 == 1 and j == len(part) // 2 else w for j, w in enumerate(part)]
        texts.append(take(pick.randrange(0, 300)) + part + take(pick.randrange(0, 300)) if i % 4 < 3 else take(200))
    return [(i, " ".join(item)) for i, item in enumerate(items)], [(i, ", ".join(text).title()) for i, text in enumerate(texts)]


def test_finds_what_comparing_all_pairs_finds(spark):
    items, texts = made_up(random.Random(8))
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    tests = spark.createDataFrame(items, "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in contaminated(docs, tests).collect()}
    true = {(d, i) for d, text in texts for i, item in items
            if len(runs_of(item) & runs_of(text)) >= OVERLAP * len(runs_of(item))}
    assert len(true) > 40 and got == true
    clean = drop_contaminated(docs, tests)
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} == {d for d, _ in texts} - {d for d, _ in true}


def test_answers_and_odd_rows(spark):
    docs = spark.createDataFrame([(1, "so what is the capital of france today? Paris, of course"), (2, "what is the capital of france today"),
                                  (3, None), (None, ""), (1, "so what is the capital of france today? Paris, of course")],
                                 "doc_id long, text string").withColumn("matches", F.lit(0))
    items = spark.createDataFrame([(7, "What is the capital of France today?", "paris of course"), (8, "too short", None),
                                   (9, None, "x"), (None, "what is the capital of france today", None)],
                                  "item_id long, question string, answer string")
    found = contaminated(docs, items, question_col="question", answer_col="answer")
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(1, 7), (1, 7)]
    assert contaminated(docs, items, question_col="question").count() == 3
    assert drop_contaminated(docs, items.limit(0), question_col="question").count() == 5
    assert contaminated(docs.limit(0), items, question_col="question").count() == 0


def test_short_questions_and_items_without_an_id(spark):
    docs = spark.createDataFrame([(1, "Quiz night. Who painted Guernica? It was Pablo Picasso."), (2, "who painted guernica, they asked"),
                                  (3, "Guernica was painted by who knows"), (4, "in the end the longest river of all is the Nile"),
                                  (5, "nothing of that kind")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "Who painted Guernica?", "Pablo Picasso"), (None, "the longest river of all is", None), (8, "?", None)],
                                  "item_id long, text string, answer string")
    pairs = lambda found: {(r.doc_id, r.item_id) for r in found.collect()}
    assert pairs(contaminated(docs, items, answer_col="answer")) == {(1, 7)}
    assert pairs(contaminated(docs, items, unnamed=True)) == {(1, 7), (2, 7), (4, None)}
    assert {r.doc_id for r in drop_contaminated(docs, items, answer_col="answer").collect()} == {2, 3, 5}


def test_items_that_differ_in_their_heaviest_word(spark):
    """Each word run may be missing, also the one with the only rare word of its item."""
    start = "which of these answers best completes the sentence that begins with the word"
    items = spark.createDataFrame([(i, f"{start} w{i}") for i in range(200)], "item_id long, text string")
    docs = spark.createDataFrame([(1, f"so {start} nothing"), (2, "which of these answers best completes it")], "doc_id long, text string")
    found = contaminated(docs, items).collect()
    assert {r.doc_id for r in found} == {1} and sorted(r.item_id for r in found) == list(range(200))


def test_very_long_text(spark):
    """Blocks of a long text are searched as one text."""
    items = spark.createDataFrame([(1, "one two three four five six seven eight nine ten")], "item_id long, text string")
    text = " ".join(["filler word"] * 120_000 + ["one two three four five six seven eight nine ten"] + ["more filler"] * 20)
    docs = spark.createDataFrame([(1, text), (2, text[:1_300_000])], "doc_id long, text string")
    assert [r.doc_id for r in contaminated(docs, items).collect()] == [1]
