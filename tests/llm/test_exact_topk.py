"""Highest inner products against all of them by brute force."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemart.llm.exact_topk import top_inner_products

SCHEMA = "vec_id long, embedding array<float>, query int, score string"


def brute(vectors, queries, k=5):
    whole = {i: [math.floor(256 * float(x)) for x in v] for i, v in vectors.items()}
    return {q: sorted((-max(-2**63, min(2**63 - 1, sum(a * b for a, b in zip(whole[q], v, strict=True)))), i)
                      for i, v in whole.items() if i != q)[:k] for q in queries}


def found(df, **how):
    out = {}
    for r in top_inner_products(df, F.col("vec_id") % 50 == 0, **how).orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((-r.score, r.vec_id))
        assert r.rank == len(out[r.query_id])
    return out


@pytest.mark.parametrize("how", [{}, {"block_rows": 100, "pivot_rows": 60}])
def test_equals_brute_force(spark, how):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((9, 12)) * 6
    vectors = {i: (centres[i % 9] * (1 + i % 4) + rng.standard_normal(12)).astype(np.float32).tolist() for i in range(1500)}
    for i in range(30, 400):
        vectors[i] = vectors[30]
    vectors[450] = [0.0] * 12
    bad = [None, [None] + [1.0] * 11, [float("nan")] + [1.0] * 11, [float("-inf")] + [1.0] * 11, [1.0] * 7, []]
    rows = [(i, v, 1, None) for i, v in vectors.items()] + [(5000 + 50 * i, v, 1, None) for i, v in enumerate(bad)]
    df = spark.createDataFrame(rows + rows[:5] + [(None, [1.0] * 12, 1, None)], SCHEMA)
    assert found(df, **how) == brute(vectors, range(0, 1500, 50))


def test_few_and_huge_vectors(spark):
    vectors = {0: [1e30, 1.0], 1: [-1e30, 2.0], 2: [3e9, 1.0], 3: [1.0, -1.0]}
    df = spark.createDataFrame([(i, v, 1, None) for i, v in vectors.items()], SCHEMA)
    vectors = {i: np.float32(v).tolist() for i, v in vectors.items()}
    assert found(df) == brute(vectors, [0])
    assert found(df.limit(0)) == {} and found(df.where("vec_id > 0")) == {}
    assert found(df.where("vec_id = 0")) == {}
