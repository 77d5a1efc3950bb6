"""Exact vector search against sorting all products."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F
from tripflow.llm import vector_search


def plain(rows: list[tuple[int, list[int]]], k: int) -> dict[int, list[tuple[int, int]]]:
    """(id, score) of the best matches of every third id."""
    out = {}
    for i, v in rows:
        if i % 3 == 0:
            scores = [(-sum(a * b for a, b in zip(v, w)), j) for j, w in rows if j != i and len(v) == len(w)]
            out[i] = [(j, -s) for s, j in sorted(scores)[:k]]
    return out


def found(vectors, k: int) -> dict[int, list[tuple[int, int]]]:
    out: dict[int, list[tuple[int, int]]] = {}
    for r in vector_search.nearest(vectors, F.col("id") % 3 == 0, k).orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r["rank"] == len(out[r.query_id])
    return out


def test_best_matches_of_every_query(spark, monkeypatch):
    rng = random.Random(5)
    rows = [(i, [rng.randint(-40, 40) for _ in range(40)]) for i in range(400)]
    rows += [(1000 + i, rows[7][1]) for i in range(90)]  # equal vectors
    rows += [(2000 + i, [rng.randint(-9, 9) * 10**6 for _ in range(40)]) for i in range(9)]  # products beyond 32 bits
    rows += [(3000 + i, [i, 1 << 40, 3]) for i in range(5)] + [(3300, []), (3301, [])]
    vectors = spark.createDataFrame(rows, "id long, vector array<long>").repartition(4)
    want = plain([(i, [max(-1753413056, min(1753413056, x)) for x in v] if len(v) == 3 else v) for i, v in rows], 7)
    assert found(vectors, 7) == want


def test_bounds_leave_out_no_match():
    """Queries near groups of candidates, so that most others are left out early."""
    rng = np.random.default_rng(2)
    centres = rng.integers(-60, 60, (20, 64))
    table = (centres[rng.integers(0, 20, 6000)] + rng.integers(-3, 4, (6000, 64))).T
    ids = rng.permutation(6000)
    ranking = vector_search.Ranking(ids[:50], table[:, :50], 10)
    for at in range(0, 6000, 1500):
        ranking.search(ids[at : at + 1500], table[:, at : at + 1500])
    rows = ranking.rows().to_pylist()
    for q in range(50):
        scores = table[:, q] @ table
        best = [i for i in np.lexsort((ids, -scores)) if i != q][:10]
        assert [(r["vec_id"], r["score"]) for r in rows if r["query_id"] == ids[q]] == [(ids[i], scores[i]) for i in best]


def test_odd_vectors_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.5]), (3, None), (6, [nan, 1.0]), (9, [1.0, inf]), (12, [None, 1.0]), (1, [0.51, -0.01]), (2, [0.0, 0.0]), (15, [2.0, 1.0, 1.0]), (None, [1.0, 1.0])]
    vectors = spark.createDataFrame([(i, v, 5, 1) for i, v in rows], "vec_id long, embedding array<double>, score int, id int")
    numbers = vector_search.whole_numbers(vectors)
    assert found(numbers, 5) == {0: [(1, 64 * 32 + 32 * -1), (2, 0)]}
    assert found(numbers.limit(0), 5) == {}
