import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from eventide.llm.minhash import COORDINATES, drop_near_duplicates, elements, near_duplicates, signatures
from eventide.llm.words import shingles, split_words


def runs_of(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return Counter(tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))) if words else Counter()


def similarity(a, b):
    return sum((a & b).values()) / max(sum((a | b).values()), 1)


def brute_force(rows):
    """Group of each row: smallest key reachable by pairs of at least 0.8."""
    runs = [runs_of(text) for _, text in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if runs[i] and runs[j] and similarity(runs[i], runs[j]) >= 0.8 and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    smallest = {g: min(key for (key, _), other in zip(rows, group) if other == g and key is not None) for g in group
                if any(key is not None for (key, _), other in zip(rows, group) if other == g)}
    return sorted(((key, smallest.get(g, key)) for (key, _), g in zip(rows, group)), key=repr)


def edited(words, share, pick):
    return " ".join(pick.choice("xyz") + str(pick.random()) if pick.random() < share else w for w in words)


def made_up_texts(pick):
    word = lambda: "".join(pick.choice("abcdefgh") for _ in range(4))
    passage = [word() for _ in range(120)]
    texts = [edited(passage, share, pick) for share in (0.0, 0.01, 0.02, 0.03, 0.05, 0.1) for _ in range(12)]
    texts += [" ".join(passage + [word() for _ in range(n)]) for n in (5, 20, 40, 60, 200) for _ in range(6)]
    texts += [" ".join(word() for _ in range(pick.randrange(1, 80))) for _ in range(60)]
    return texts + texts[:20] + [texts[0].upper() + "!"]


def test_groups_agree_with_comparing_all_pairs(spark):
    rows = list(enumerate(made_up_texts(random.Random(1))))
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, got), key=repr) == brute_force(rows)


def test_odd_texts(spark):
    rows = [(1, None), (2, ""), (3, "?!"), (4, "one"), (5, "One."), (6, "one two three four"), (7, "one two three four"),
            (None, "one"), (8, "a " * 3000), (9, "a " * 2900), (10, "a " * 100), (4, "one")]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(
        [(1, 1), (2, 2), (3, 3), (4, 4), (4, 4), (5, 4), (None, 4), (6, 6), (7, 6), (8, 8), (9, 8), (10, 10)], key=repr)
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_one_row_of_each_group_stays(spark):
    rows = [(1, "a b c d e f", 5), (1, "a b c d e f", 5), (2, "A b c, d e f", 6), (3, "g h i j k l", 7), (4, None, 8), (5, None, 9)]
    df = spark.createDataFrame(rows, "doc_id long, text string, row_number int")
    left = drop_near_duplicates(df)
    assert left.columns == df.columns
    assert sorted(r.row_number for r in left.collect())[1:] == [7, 8, 9] and left.count() == 4


def test_signatures_estimate_weighted_similarity():
    pick = random.Random(2)
    base = [str(pick.randrange(60)) for _ in range(400)]
    a, b = " ".join(base), " ".join(base[:300] + [str(pick.randrange(60)) for _ in range(100)])
    many = []
    for salt in range(20):
        texts = pa.array([re.sub(r"(\d+)", rf"s{salt}x\1", t) for t in (a, b)])
        many.append(signatures(*elements(*shingles(split_words(texts))), 2))
    agree = np.mean([(s[0] == s[1]).mean() for s in many])
    true = similarity(runs_of(a), runs_of(b))
    assert abs(agree - true) < 4 * (true * (1 - true) / (20 * COORDINATES)) ** 0.5
