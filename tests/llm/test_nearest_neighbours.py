"""Nearest vectors against an exhaustive search."""

from __future__ import annotations

import numpy as np

from ridemart.llm.nearest_neighbours import nearest

SCHEMA = "vec_id bigint, embedding array<float>, score double"


def exhaustive(rows, every, k):
    usable = {i: np.array(v, dtype=np.float32).astype(float) for i, v, _ in rows if v and None not in v and np.isfinite(v).all() and any(v)}
    out = {}
    for q in (i for i in usable if i % every == 0):
        near = sorted((float(np.sqrt(((usable[q] - v) ** 2).sum())), i) for i, v in usable.items() if i != q)[:k]
        out[q] = [(i, round(d, 9)) for d, i in near]
    return out


def test_recall_and_ranks(spark):
    draw = np.random.default_rng(1)
    centres = draw.normal(size=(20, 32))
    rows = [(i, (centres[i % 20] + draw.normal(size=32) / 3).tolist(), 1.0) for i in range(3000)]
    rows += [(3000, None, 1.0), (3100, [0.0] * 32, 1.0), (3200, [float("nan")] * 32, 1.0), (3300, [None] * 32, 1.0)]
    rows += [(4000 + i, rows[100][1], 1.0) for i in range(15)]  # ties
    got: dict = {}
    for r in nearest(spark.createDataFrame(rows, SCHEMA)).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, round(r.score, 9)))
    expected = exhaustive(rows, 100, 10)
    assert got.keys() == expected.keys()
    assert all(len(found) == 10 for found in got.values())
    assert got[100] == expected[100]
    assert sum(len({*got[q]} & {*expected[q]}) for q in expected) >= 0.99 * 10 * len(expected)


def test_few_and_no_vectors(spark):
    few = nearest(spark.createDataFrame([(0, [1.0, 2.0], 0.0), (1, [1.0, 3.0], 0.0), (2, [1.0, 1.0], 0.0)], SCHEMA)).orderBy("rank").collect()
    assert [(r.query_id, r["rank"], r.vec_id, r.score) for r in few] == [(0, 1, 1, 1.0), (0, 2, 2, 1.0)]
    assert nearest(spark.createDataFrame([], SCHEMA)).count() == 0
