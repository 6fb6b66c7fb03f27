"""Nearest vectors against the inner products of all pairs."""

from __future__ import annotations

import numpy as np

from carelake.llm import neighbours
from carelake.llm.neighbours import nearest


def table(spark, rows):
    return spark.createDataFrame([(k, v, "x") for k, v in enumerate(rows)], "vec_id long, embedding array<float>, score string").repartition(3)


def brute(rows, ids, k):
    out = {}
    for q in ids:
        scores = [(-float(np.dot(rows[q], r)), i) for i, r in rows.items() if i != q]
        out[q] = [i for _, i in sorted(scores)[:k]]
    return out


def test_recall_over_several_shards_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_ROWS", 700)
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 40)
    rng = np.random.default_rng(4)
    rows = rng.standard_normal((2000, 48)) * rng.uniform(0.5, 1.5, (2000, 1))
    vectors = table(spark, rows.tolist())
    found = nearest(vectors, vectors.where("vec_id % 20 = 0"), k=10).collect()
    exact = brute({k: r.astype(np.float32).astype(float) for k, r in enumerate(rows)}, range(0, 2000, 20), 10)
    hits = sum(r.vec_id in exact[r.query_id] for r in found)
    assert len(found) == 1000 and hits >= 950
    assert all(r.query_id != r.vec_id for r in found)


def test_few_rows_are_exact_with_ties_copies_and_unusable_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [[1.0, 0.0], [1.0, 0.0], [1.0, 0.0], [0.0, 1.0], None, [], [0.0, 0.0], [nan, 1.0], [inf, 1.0], [None, 1.0], [2.0, 0.0], [-1.0, 0.0], [1.0, 0.0, 0.0]]
    vectors = table(spark, rows)
    found = nearest(vectors, vectors, k=3).orderBy("query_id", "rank").collect()
    usable = {k: np.array(rows[k]) for k in (0, 1, 2, 3, 10, 11)}
    expected = brute(usable, usable, 3)
    assert {q: [r.vec_id for r in found if r.query_id == q] for q in expected} == expected
    assert {r.query_id for r in found} == set(expected)
    assert [(r.vec_id, r.score) for r in found if r.query_id == 0] == [(10, 2.0), (1, 1.0), (2, 1.0)]


def test_no_vectors(spark):
    none = table(spark, [[1.0]]).limit(0)
    assert nearest(none, none).count() == 0
