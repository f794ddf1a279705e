"""Nearest neighbours against comparing every query with every vector."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from trustscore.llm import nearest


def compared_with_all(rows, k):
    """query id -> its k nearest (score, id) by brute force."""
    ids = np.array([i for i, _ in rows])
    x = np.array([v for _, v in rows], float)
    out = {}
    for i, v in zip(ids, x):
        if i % 20 == 0:
            out[i] = sorted(((-float(s), int(j)) for j, s in zip(ids, x @ v) if j != i))[:k]
    return out


def test_recall_with_clusters_copies_and_odd_lengths(spark):
    rng = np.random.default_rng(2)
    centers = rng.normal(size=(30, 16))
    x = centers[rng.integers(0, 30, 6000)] + 0.6 * rng.normal(size=(6000, 16))
    x *= rng.uniform(0.5, 1.5, (6000, 1))
    x[:2000] = x[0]  # a third of the rows are equal
    rows = [(i, v.astype("float32").tolist()) for i, v in enumerate(x)]
    odd = [(90_000, None), (90_020, [0.0] * 16), (90_040, [float("nan")] * 16), (90_060, [1.0, None] * 8),
           (90_080, [float("inf")] * 16), (90_100, [1.0]), (None, [1.0] * 16)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").repartition(6)
    found = {}
    for r in nearest.search(df, F.col("id") % 20 == 0, block=500).collect():
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    want = compared_with_all(rows, 20)
    assert set(found) == set(want)
    hits = 0
    for q, best in want.items():
        got = sorted(found[q])
        assert [g[0] for g in got] == list(range(1, 21))
        exact = {j: float(np.array(rows[q][1]) @ np.array(rows[j][1])) for _, j, _ in got}
        assert all(abs(exact[j] - s) < 1e-9 for _, j, s in got)
        hits += len({j for _, j in best} & set(exact))
    assert hits / (20 * len(want)) >= 0.9


def test_small_and_empty_tables(spark):
    rows = [(i, [float(i + 1), 1.0]) for i in range(7)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = nearest.search(df, F.col("id") % 20 == 0).orderBy("rank").collect()
    assert [(r.rank, r.vec_id) for r in got] == [(k, 7 - k) for k in range(1, 7)]
    assert nearest.search(df.limit(0), F.col("id") % 20 == 0).count() == 0


def test_repeated_ids_are_one_candidate(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(400, 8))
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    rows += [(i, (x[i] * rng.uniform(0.9, 1.1)).tolist()) for i in range(1, 400, 3) for _ in range(30)]
    best = {}
    for i, v in rows:
        for q, own in rows:
            if q % 20 == 0 and q != i:
                best[q, i] = max(best.get((q, i), -np.inf), float(np.dot(own, v)))
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(4)
    found = {}
    for r in nearest.search(df, F.col("id") % 20 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    assert found == {q: [i for _, i in sorted((-s, i) for (p, i), s in best.items() if p == q)[:20]] for q in range(0, 400, 20)}
    narrow = nearest.search(df, F.col("id") % 20 == 0, list_size=16, read_ratio=1.0).groupBy("query_id").count().collect()
    assert {r[1] for r in narrow} == {20} and len(narrow) == 20
