import numpy as np
from pyspark.sql import functions as F

from salecast.llm import neighbours
from salecast.llm.neighbours import chi_square_reach, nearest

SCHEMA = "vec_id long, embedding array<float>, score string, cell int"


def exact(rows, is_query, k=5):
    ids = np.array([i for i, _ in rows])
    v = np.array([x for _, x in rows], np.float32).astype(float)
    out = {}
    for i, q in zip(ids, v):
        if is_query(i):
            cosine = (v * q).sum(axis=1) / np.sqrt((v * v).sum(axis=1) * (q * q).sum())
            order = [j for j in np.lexsort((ids, -cosine)) if ids[j] != i][:k]
            out[int(i)] = [(int(ids[j]), cosine[j]) for j in order]
    return out


def found(spark, rows):
    got = {}
    for r in nearest(spark.createDataFrame(rows, SCHEMA), F.col("id") % 20 == 0).collect():
        got.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    return {q: [own[i] for i in range(1, len(own) + 1)] for q, own in got.items()}


def test_finds_nearly_all_neighbours(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CELL_VECTORS", 400)
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((12, 32))
    vectors = centres[rng.integers(0, 12, 3000)] + 0.6 * rng.standard_normal((3000, 32))
    vectors[500:900] = vectors[500]  # a crowd of copies
    plain = [(i, [float(np.float32(x)) for x in v]) for i, v in enumerate(vectors)]
    odd = [(100_000, None), (100_020, [0.0] * 32), (100_040, [float("nan")] * 32),
           (100_060, [None] + [1.0] * 31), (100_080, [float("inf")] * 32), (100_100, []), (100_120, [1.0]), (100_140, [1.0] * 33)]
    got = found(spark, [(*r, "clash", 1) for r in plain + odd])
    want = exact(plain, lambda i: i % 20 == 0)
    assert set(got) == set(want)
    hits = 0
    for query, near in want.items():
        assert len(got[query]) == 5
        scores = [s for _, s in got[query]]
        assert scores == sorted(scores, reverse=True)
        hits += len({i for i, _ in near} & {i for i, _ in got[query]})
    assert hits >= 0.95 * 5 * len(want)
    assert [i for i, _ in got[880]] == [500, 501, 502, 503, 504]
    assert [i for i, _ in got[500]] == [501, 502, 503, 504, 505]


def test_few_vectors(spark):
    rows = [(0, [1.0, 0.0], "", 0), (1, [1.0, 1.0], "", 0), (2, [2.0, 0.0], "", 0)]
    got = found(spark, rows)
    assert [i for i, _ in got[0]] == [2, 1] and abs(got[0][1][1] - 0.5 ** 0.5) < 1e-15
    assert found(spark, rows[:1]) == {} and found(spark, []) == {}


def test_chi_square_reach():
    values = (np.random.default_rng(1).standard_normal((200_000, 8)) ** 2).sum(axis=1)
    assert abs((values < chi_square_reach(0.9)).mean() - 0.9) < 0.005
