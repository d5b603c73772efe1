"""Whitened vectors against an eigendecomposition of the covariance matrix."""

from __future__ import annotations

import numpy as np
import pytest

from ridemart.llm import whitening

SCHEMA = "vec_id bigint, embedding array<double>, vector string, component int, n int"


def table(spark, rows):
    """The vectors with extra columns whose names clash with those of the result."""
    return spark.createDataFrame([(i, None if row is None else [None if x is None else float(x) for x in row], "x", 7, 7) for i, row in enumerate(rows)], SCHEMA)


def expected(matrix, count):
    """Whitened columns (up to their sign) and explained shares."""
    values, vectors = np.linalg.eigh(np.cov(matrix.T, bias=True))
    return (matrix - matrix.mean(axis=0)) @ vectors[:, ::-1][:, :count] / np.sqrt(values[::-1][:count]), values[::-1][:count] / values.sum()


def test_components_equal_an_eigendecomposition(spark, monkeypatch):
    monkeypatch.setattr(whitening, "FAN_IN", 3)
    chosen = np.random.default_rng(1)
    matrix = np.floor(chosen.normal(size=(700, 12)) * np.arange(1, 13) * 50) + 100_000
    odd = [None, [], [1.0] * 5, [None] + [1.0] * 11, [float("nan")] * 12, [float("inf")] * 12]
    vectors = table(spark, [*matrix, *odd]).repartition(11)
    fitted = whitening.fit_whitening(vectors)
    rows = whitening.whiten(vectors, fitted).orderBy("vec_id", "component").collect()
    assert [(r.vec_id, r.component, r.n) for r in rows] == [(i, k, 700) for i in range(700) for k in range(1, 9)]
    got, (columns, shares) = np.array([r.whitened for r in rows]).reshape(700, 8), expected(matrix, 8)
    assert np.allclose(got * np.sign((got * columns).sum(axis=0)), columns, atol=1e-9)
    assert np.allclose([r.explained for r in rows[:8]], shares, rtol=1e-12)
    assert rows[0].identity_error == pytest.approx(0, abs=1e-10)
    whole = [[int(x) for x in row] for row in matrix]
    sums = [sum(column) for column in zip(*whole, strict=True)]
    assert [r.deviation for r in rows[::8]] == [sum((700 * x - s) ** 2 for x, s in zip(row, sums, strict=True)) for row in whole]


def test_equal_and_repeated_vectors(spark):
    axes = np.vstack([np.eye(4), -np.eye(4), np.eye(4), -np.eye(4)]) * 3
    vectors = table(spark, axes)
    rows = whitening.whiten(vectors, whitening.fit_whitening(vectors)).collect()
    whitened = np.zeros((16, 4))
    for r in rows:
        whitened[r.vec_id, r.component - 1] = r.whitened
    assert np.allclose(np.cov(whitened.T, bias=True), np.eye(4), atol=1e-12)
    assert np.allclose([r.explained for r in rows], 0.25)


@pytest.mark.parametrize("rows", [[], [None], [[1.0, 2.0]] * 5])
def test_tables_without_variance(spark, rows):
    vectors = table(spark, rows)
    assert whitening.whiten(vectors, whitening.fit_whitening(vectors)).collect() == []


@pytest.mark.parametrize("scales", [np.logspace(0, -8, 20), np.repeat([5.0, 3, 1], [5, 3, 12]), np.ones(20)])
def test_singular_values_and_directions(scales):
    rotation = np.linalg.qr(np.random.default_rng(2).normal(size=(20, 20)))[0]
    matrix = np.diag(scales) @ rotation
    diagonal, above, _ = whitening.bidiagonal(matrix)
    assert np.allclose(whitening.squared_singular_values(diagonal, above)[:8], scales[:8] ** 2, rtol=1e-12)
    values, vectors = whitening.principal_directions(matrix, 8)
    assert np.allclose(matrix.T @ (matrix @ vectors), vectors * values, atol=1e-13)
    assert np.allclose(vectors.T @ vectors, np.eye(8), atol=1e-11)
