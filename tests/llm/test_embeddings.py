import numpy as np

from eventide.llm import embeddings
from eventide.llm.embeddings import near_duplicate_vectors


def brute_force(rows, cosine=0.95):
    usable = [i for i, (key, v) in enumerate(rows) if key is not None and v and None not in v
              and np.isfinite(v).all() and np.any(v)]
    links = {i: set() for i in range(len(rows))}
    for i in usable:
        for j in usable:
            a, b = np.array(rows[i][1], float), np.array(rows[j][1], float)
            if i != j and len(a) == len(b) and a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= cosine:
                links[i].add(j)
    component = {}
    for i in range(len(rows)):
        reached, new = {i}, [i]
        while new:
            new = [k for j in new for k in links[j] if k not in reached and not reached.add(k)]
        component[i] = min((rows[j][0] for j in reached), key=lambda k: (k is None, k))
    return sorted(((rows[i][0], len(links[i]), component[i]) for i in range(len(rows))), key=repr)


def check(spark, rows):
    got = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    assert all(r.kept == (r.vec_id == r.component_id) for r in got)
    assert sorted(((r.vec_id, r.n_links, r.component_id) for r in got), key=repr) == brute_force(rows)


def test_finds_nearly_all_links_and_no_others(spark):
    random = np.random.default_rng(3)
    centres = random.normal(size=(40, 16))
    rows = [(int(i), (centres[i % 40] + random.normal(size=16) * (0.05 + 0.3 * (i % 3 == 0))).astype(np.float32).tolist())
            for i in random.permutation(600)]
    rows += [(1000 + i, rows[0][1]) for i in range(30)]
    got = {r.vec_id: r for r in near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()}
    true = {key: (links, component) for key, links, component in brute_force(rows)}
    assert all(got[key].n_links <= links for key, (links, _) in true.items())
    assert sum(r.n_links for r in got.values()) >= 0.98 * sum(links for links, _ in true.values())
    assert sum(got[key].component_id == component for key, (_, component) in true.items()) >= 0.98 * len(true)


def test_finds_links_of_vectors_that_vary_in_few_directions(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "ROWS_PER_CELL", 4)
    random = np.random.default_rng(5)
    vectors, shifts = random.normal(size=(2, 1000, 12))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    shifts -= (shifts * vectors).sum(1, keepdims=True) * vectors
    shifts /= np.linalg.norm(shifts, axis=1, keepdims=True)
    near = 0.955 * vectors + np.sqrt(1 - 0.955**2) * shifts
    rows = np.concatenate([vectors, near]) @ np.linalg.qr(random.normal(size=(256, 12)))[0].T
    true = (rows @ rows.T >= 0.95).sum() - len(rows)
    df = spark.createDataFrame([(i, row) for i, row in enumerate(rows.tolist())], "vec_id long, embedding array<double>")
    assert 0.95 * true <= near_duplicate_vectors(df).agg({"n_links": "sum"}).first()[0] <= true


def test_odd_vectors(spark):
    rows = [(1, [1.0, 0.0]), (2, [2.0, 0.0]), (3, None), (4, []), (5, [0.0, 0.0]), (6, [None, 1.0]), (7, [float("nan"), 1.0]),
            (8, [float("inf"), 1.0]), (9, [1.0, 0.0, 0.0]), (10, [1.0, 0.01, 0.0]), (11, [1e30, 0.0]), (12, [-1.0, 0.0]),
            (2, [2.0, 0.0])]
    check(spark, rows)


def test_nothing_to_link(spark):
    check(spark, [(1, None), (2, [0.0])])
    assert near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_different_vectors_with_one_key(spark):
    check(spark, [(1, [1.0, 0.0]), (2, [1.0, 0.01]), (1, [0.0, 1.0]), (3, [0.01, 1.0]), (4, [0.0, 1.0])])
