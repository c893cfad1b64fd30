import hashlib
import math
import random
import re
import zlib

import pytest

from eventide.llm.importance import resample

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute_force(docs, target, longest, buckets, percent, least_words, seed):
    def features(text):
        words = WORD.findall((text or "").translate(LOWER))
        return words, [zlib.crc32(" ".join(words[i:i + n]).encode()) % buckets
                       for n in range(1, longest + 1) for i in range(len(words) - n + 1)]

    own, wanted = [0] * buckets, [0] * buckets
    for counts, texts in ((own, [text for _, text in docs]), (wanted, target)):
        for text in texts:
            for bucket in features(text)[1]:
                counts[bucket] += 1
    gain = [math.floor(1000 * math.log((t + 1) * (sum(own) + buckets) / ((s + 1) * (sum(wanted) + buckets))))
            for s, t in zip(own, wanted)]
    rows = []
    for key, text in docs:
        words, found = features(text)
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()[:8], 16)
        rows.append([key, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), len(words)])
    enough = sorted((r for r in rows if r[4] >= least_words), key=lambda r: (-r[3], r[0] is None, r[0]))
    rank = {id(r): i + 1 for i, r in enumerate(enough[:len(enough) * percent // 100])}
    return sorted(((*r[:4], rank.get(id(r))) for r in rows), key=repr)


@pytest.mark.parametrize("longest", [1, 3])
def test_draws_agree_with_counting_every_text(spark, longest):
    pick = random.Random(longest)
    word = lambda: pick.choice(["Déjà", "of", "THE", "x9", "語", "a"]) + pick.choice("abc")
    line = lambda: pick.choice([" ", ", ", "\x00"]).join(word() for _ in range(pick.randrange(7)))
    shared = [line() for _ in range(5)]
    docs = [(i, "\n".join(pick.choice([line(), pick.choice(shared)]) for _ in range(pick.randrange(12)))) for i in range(300)]
    docs += [(1000, None), (1001, ""), (1002, "\n\n"), (None, docs[7][1]), (1003, "one " * 20_000), (5, docs[5][1])]
    target = ["the of the x9a", None, shared[0] + "\n" + shared[1], "unseen words"]
    df = spark.createDataFrame([(*row, "x") for row in docs], "doc_id long, text string, rank string").repartition(7)
    got = resample(df, spark.createDataFrame([(t,) for t in target], "text string"), longest=longest, buckets=500, percent=30, least_words=8)
    assert sorted(map(tuple, got.collect()), key=repr) == brute_force(docs, target, longest, 500, 30, 8, "2024")


def test_no_documents_or_no_target(spark):
    docs = spark.createDataFrame([(1, "one two")], "doc_id long, text string")
    assert resample(docs.limit(0), docs).collect() == []
    assert [tuple(r)[:2] for r in resample(docs, docs.limit(0), percent=100, least_words=1).collect()] == [(1, 2)]
