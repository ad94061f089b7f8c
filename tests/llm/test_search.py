from __future__ import annotations

import math

import numpy as np
from contrail.llm import search
from pyspark.sql import functions as F

SCHEMA = "vec_id long, embedding array<float>, score double, copy int"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, 0.0, 1) for i, v in vectors], SCHEMA)


def expected(vectors, k):
    usable = [(i, np.floor(np.array(v, np.float32).astype(float) * 64)) for i, v in vectors if i is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    rows = []
    for q, (query_id, query) in enumerate(usable):
        if query_id % 20 == 0:
            partners = sorted((-int(query @ v), i) for n, (i, v) in enumerate(usable) if n != q)[:k]
            rows += [(query_id, rank, i, -score) for rank, (score, i) in enumerate(partners, 1)]
    return sorted(rows)


def test_equals_brute_force_in_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(search, "CANDIDATE_BLOCK", 100)
    monkeypatch.setattr(search, "QUERY_BLOCK", 8)
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(5, 16))
    vectors = [(i, (centres[i % 5] + draw.normal(size=16) * 0.3).tolist()) for i in range(500)]
    vectors += [(20, vectors[20][1]), (20, vectors[20][1]), (501, vectors[0][1]), (502, None), (503, [None] * 16), (504, [math.nan] * 16), (None, [1.0] * 16)]
    found = search.top_k(table(spark, vectors), F.col("vec_id") % 20 == 0, k=7)
    assert sorted(map(tuple, found.collect())) == expected(vectors, 7)


def test_few_or_no_vectors(spark):
    vectors = [(0, [0.5, 0.25]), (1, [0.5, 0.25]), (2, [-1.0, 0.0])]
    found = search.top_k(table(spark, vectors), F.col("vec_id") % 20 == 0)
    assert sorted(map(tuple, found.collect())) == expected(vectors, 20)
    assert search.top_k(table(spark, []), F.col("vec_id") % 20 == 0).count() == 0


def test_queries_stay_away_from_cells_that_cannot_hold_their_partners(spark, monkeypatch):
    monkeypatch.setattr(search, "CANDIDATE_BLOCK", 100)
    travelled = []
    route = search.visits
    monkeypatch.setattr(search, "visits", lambda *sides: travelled.append(route(*sides)) or travelled[-1])
    draw = np.random.default_rng(5)
    centres = np.eye(10, 32) * 3
    vectors = [(i, (centres[i % 10] + draw.normal(size=32) * 0.05).tolist()) for i in range(2000)]
    found = search.top_k(table(spark, vectors), F.col("vec_id") % 20 == 0, k=5)
    assert sorted(map(tuple, found.collect())) == expected(vectors, 5)
    assert travelled[0].count() < 100 * 20 / 4
