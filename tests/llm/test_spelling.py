import random
from collections import Counter

import pytest

from eventide.llm.spelling import spelling_variants, text_words


def one_apart(a, b):
    if len(a) < len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(b))
    return a != b and (a[same + 1:] == b[same:] if len(a) == len(b) + 1 else len(a) == len(b) and a[same + 1:] == b[same + 1:])


def brute_force(words, least_length, least_count, times):
    known = {w: n for w, n in Counter(w for w in words if w is not None).items() if len(w) >= least_length and n >= least_count}
    near = {w: [v for v in known if one_apart(w, v)] for w in known}
    best = {w: min(near[w], key=lambda v: (-known[v], v), default=None) for w in known}
    form = {w: v if v and known[v] >= times * known[w] else None for w, v in best.items()}
    rows = []
    for w in known:
        root = w
        while form[root]:
            root = form[root]
        rows.append((w, form[w], root, known[w], len(near[w]), form[w] and known[form[w]]))
    return sorted(rows)


def test_variants_agree_with_comparing_all_words(spark):
    pick = random.Random(3)
    words = []
    for stem in ("abcabd", "sassafras", "éèàÿabc", "mississippi", "aaaaaaaa", "x" * 3000 + "y"):
        for n in range(60):
            at, letter = pick.randrange(len(stem)), pick.choice("abcdsmèÿz")
            word = stem[:at] + pick.choice(["", letter, letter + stem[at]]) + stem[at + 1:]
            words += [word] * pick.choice([1, 2, 3, 20, 150, 900])
    words += [None, "", "abc", "ABCABD"] * 5 + ["kerosene"] * 300 + ["kerosine"] * 40 + ["kerosins"] * 6
    df = spark.createDataFrame([(w, i) for i, w in enumerate(words)], "word string, n int").repartition(5)
    got = sorted(map(tuple, spelling_variants(df).collect()))
    want = brute_force(words, 6, 5, 5)
    assert got == want
    assert ("kerosins", "kerosine", "kerosene", 6, 1, 40) in got


def test_words_of_texts(spark):
    docs = spark.createDataFrame([(1, "Don't STOP Ärger\x00x9y"), (None, "a"), (2, None), (3, "")], "doc_id long, text string")
    assert sorted(map(tuple, text_words(docs).collect()), key=repr) == sorted(
        [(1, w) for w in ("don", "t", "stop", "Ärger", "x", "y")] + [(None, "a")], key=repr)


def test_no_words(spark):
    empty = spark.createDataFrame([], "word string")
    assert spelling_variants(empty).collect() == []
    with pytest.raises(ValueError):
        spelling_variants(empty, times=1)
