"""Whitening against plain arithmetic on all vectors."""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pytest
from pyspark.errors import PySparkException

from trustscore.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, x string, `row` int"


def test_scatter_counts_what_multiplication_gives():
    rng = np.random.default_rng(4)
    x = rng.integers(-50, 5000, (777, 9))
    x[:, 3] = 7
    x[:, 4] = rng.integers(-2**40, 2**40, 777)
    sums, products = whitening.scatter(x)
    exact = x.astype(object)
    assert sums.tolist() == exact.sum(axis=0).tolist()
    assert products.tolist() == (exact.T @ exact).tolist()


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(5)
    x = rng.normal(size=(900, 12)) @ rng.normal(size=(12, 12))
    x[:300] = x[0]  # a third of the rows are equal
    made = [(i, v.astype("float32").tolist()) for i, v in enumerate(x)]
    return [*made, made[5], (None, made[7][1])]


def test_whitened_rows(spark, rows):
    odd = [(-1, None), (-2, []), (-3, [1.0]), (-4, [1.0, None] * 6), (-5, [float("nan")] * 12), (-6, [float("inf")] * 12)]
    df = spark.createDataFrame([(*r, "clash", 1) for r in rows + odd], SCHEMA).repartition(5)
    model = whitening.fit(df, most=8)
    got = whitening.whiten(df, model).select("row.vec_id", "row.x", "whitened", "deviation").collect()

    whole = {tuple(math.floor(64 * float(c)) + 1_000_000 for c in v) for _, v in rows}
    n, sums = len(whole), [sum(c) for c in zip(*whole)]
    assert (model.n, list(model.sums)) == (n, sums)
    mean = np.array([float(Fraction(s, n)) for s in sums])
    centred = np.array(sorted(whole)) - mean
    covariance = centred.T @ centred / n
    assert np.allclose(np.sort(np.linalg.eigvalsh(covariance))[::-1][:8], model.variances)
    assert np.allclose(covariance @ model.components, model.components * model.variances, atol=1e-6 * model.variances[0])
    assert model.identity_error < 1e-9

    assert sorted(map(str, (r.vec_id for r in got))) == sorted(str(i) for i, _ in rows)
    vector = dict(rows)
    for r in got:
        x = [math.floor(64 * float(c)) + 1_000_000 for c in vector[r.vec_id]]
        assert int(r.deviation) == sum((n * a - s) ** 2 for a, s in zip(x, sums))
        assert np.allclose(r.whitened, (np.array(x) - mean) @ model.components / np.sqrt(model.variances), atol=1e-6)
    once = np.array([r.whitened for r in {tuple(r.whitened): r for r in got}.values()])
    assert np.abs(once.T @ once / n - np.eye(8)).max() < 1e-4


def test_tables_without_variance(spark):
    df = spark.createDataFrame([(1, [0.5, 1.0], "a", 1), (2, [0.5, 1.0], None, None)], SCHEMA)
    model = whitening.fit(df)
    assert (model.n, len(model.variances)) == (1, 0)
    assert [(r.whitened, int(r.deviation)) for r in whitening.whiten(df, model).collect()] == [([], 0)] * 2
    empty = df.limit(0)
    assert whitening.whiten(empty, whitening.fit(empty)).collect() == []


def test_entries_beyond_exact_sums_raise(spark):
    df = spark.createDataFrame([(1, [1e30, 1.0], "a", 1)], SCHEMA)
    with pytest.raises(PySparkException, match="too large"):
        whitening.fit(df)
