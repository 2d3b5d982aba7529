"""Vector search against brute force, on random vectors made by the test."""

import math

import numpy as np

from tallyhall.llm import vector_search
from tallyhall.llm.vector_search import nearest_vectors


def brute_force(vectors, k=10):
    out = {}
    for q, v in vectors.items():
        if q % 10 == 0:
            near = sorted((math.dist(v, w), i) for i, w in vectors.items() if i != q)[:k]
            out[q] = near
    return out


def rows_of(found):
    out = {}
    for x in found.orderBy("query_id", "rank").collect():
        out.setdefault(x.query_id, []).append((x.score, x.id))
    return out


def test_recall_and_exact_scores(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "FOREST_VECTORS", 700)
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 60)
    r = np.random.default_rng(1)
    vectors = {i: r.normal(size=16).tolist() for i in range(1500)}
    vectors |= {i: vectors[3] for i in range(2000, 2300)}
    table = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>")
    got, want = rows_of(nearest_vectors(table, "vec_id % 10 = 0")), brute_force(vectors)
    assert got.keys() == want.keys() and all(len(x) == 10 for x in got.values())
    hits = sum(len({i for _, i in got[q]} & {i for _, i in want[q]}) for q in want)
    assert hits >= 0.95 * 10 * len(want)
    assert all(abs(s - math.dist(vectors[q], vectors[i])) < 1e-12 for q in got for s, i in got[q])
    assert [i for _, i in got[2000]] == [3, *range(2001, 2010)]


def test_odd_vectors_take_no_part(spark):
    rows = [(0, [1.0, 0.0]), (1, [0.0, 0.0]), (2, None), (3, [1.0, None]), (4, [float("nan"), 1.0]), (5, [2.0, 0.0]), (6, [1.0, 2.0, 3.0])]
    rows += [(7, [float("inf"), 1.0]), (8, []), (None, [1.0, 1.0]), (9, [0.0, 1.0]), (9, [0.0, 1.0]), (10, [0.0, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").selectExpr("*", "1 as length", "'x' as id")
    assert rows_of(nearest_vectors(table, "vec_id % 10 = 0")) == {0: [(1.0, 5), (math.sqrt(2), 9)]}
    assert nearest_vectors(table.limit(0), "vec_id % 10 = 0").count() == 0
