"""Neighbours against all cosines by brute force."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tidemart.llm.neighbours import nearest

SCHEMA = "vec_id long, embedding array<float>, label int, query int, score string"


def brute(vectors, queries, k=5):
    ids = sorted(vectors)
    table = np.array([vectors[i] for i in ids], np.float64)
    table /= np.linalg.norm(table, axis=1, keepdims=True)
    out = {}
    for q in queries:
        scores = (table * table[ids.index(q)]).sum(axis=1)
        out[q] = [(i, s) for s, i in sorted((-round(s, 12), i) for s, i in zip(scores, ids, strict=True) if i != q)][:k]
    return out


def test_recall_scores_and_copies(spark):
    rng = np.random.default_rng(0)
    centres = rng.standard_normal((8, 32)) * 1.5
    vectors = {i: (centres[i % 8] + rng.standard_normal(32)).astype(np.float32).tolist() for i in range(3000)}
    for i in range(40, 90):
        vectors[i] = vectors[40]
    bad = [None, [0.0] * 32, [None] + [1.0] * 31, [float("nan")] + [1.0] * 31, [float("inf")] + [1.0] * 31, [1.0] * 7, []]
    rows = [(i, v, 1, None, None) for i, v in vectors.items()] + [(5000 + 50 * i, v, 1, None, None) for i, v in enumerate(bad)]
    df = spark.createDataFrame(rows + rows[:5] + [(None, [1.0] * 32, 1, None, None)], SCHEMA)
    got = {}
    for r in nearest(df, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(got[r.query_id])
    expected = brute(vectors, range(0, 3000, 50))
    assert set(got) == set(expected)
    assert {len(found) for found in got.values()} == {5}
    hits = sum(len({i for i, _ in got[q]} & {i for i, _ in expected[q]}) for q in expected)
    assert hits >= 0.9 * 5 * len(expected)
    assert [i for i, _ in got[50]] == [40, 41, 42, 43, 44]
    for q, found in got.items():
        for i, score in found:
            a, b = np.array(vectors[q], np.float64), np.array(vectors[i], np.float64)
            assert abs(score - a @ b / np.sqrt((a @ a) * (b @ b))) < 1e-12


def test_few_vectors(spark):
    rows = [(0, [1.0, 0.0], 1, 1, None), (1, [2.0, 0.0], 1, 1, None), (2, [0.0, 1.0], 1, 1, None)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = nearest(df, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in got] == [(1, 1.0), (2, 0.0)]
    assert nearest(df.limit(0), F.col("vec_id") == 0).count() == 0
