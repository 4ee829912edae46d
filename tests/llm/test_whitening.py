"""Whitening against a plain eigendecomposition, on small built vectors."""

import numpy as np
import pytest

from tasteflow.llm import whitening

SCHEMA = "vec_id long, embedding array<double>, component string"


def _spectrum(values, seed=1):
    axes = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(values), len(values))))[0]
    return axes @ np.diag(values) @ axes.T


@pytest.mark.parametrize("values", [range(1, 31), [9.0] * 6 + [1.0] * 30, [5.0, 3.0] + [0.0] * 20, [2.0], [1.0] * 12, [1, 1 - 1e-9, *[0.5] * 20]])
def test_leading_components_are_the_greatest_eigenpairs(values):
    matrix = _spectrum(np.array(values, float))
    found, axes = whitening.leading_components(matrix, 4)
    assert found == pytest.approx(sorted(values, reverse=True)[:4], abs=1e-12)
    assert np.abs(matrix @ axes - axes * found).max() < 1e-12 and np.abs(axes.T @ axes - np.eye(len(found))).max() < 1e-12


def test_inertia_counts_negative_eigenvalues_despite_zero_diagonals():
    assert whitening.negative_eigenvalues(np.array([[0.0, 1.0], [1.0, 0.0]])) == 1
    assert whitening.negative_eigenvalues(_spectrum(np.array([-3.0, -2.0, 1.0, 4.0, 5.0]))) == 2
    assert whitening.negative_eigenvalues(np.zeros((3, 3))) == 0


def test_whitened_vectors_equal_a_plain_projection(spark):
    vectors = (np.random.default_rng(3).normal(size=(120, 6)) * [5, 4, 3, 2, 1, 1]).round(3)
    rows = [(i, v, "x") for i, v in enumerate(vectors.tolist())] + [(i, vectors[0].tolist(), None) for i in (200, 200, 201)]
    odd = [(300, None, None), (301, [None] * 6, None), (302, [float("nan")] * 6, None), (303, [float("inf")] + [0.0] * 5, None)]
    found = whitening.whiten(spark.createDataFrame(rows + odd, SCHEMA)).toPandas()
    whole = np.floor(vectors * 256).astype(int)
    sums, n = whole.sum(axis=0), len(whole)
    values, axes = np.linalg.eigh(np.cov(whole.T, bias=True))
    assert len(found) == 4 * len(rows) and (found.n == n).all() and found.identity_error.max() < 1e-9
    for row in found[found.vec_id < 120].itertuples():
        expected = (whole[row.vec_id] - sums / n) @ axes[:, -row.component] / np.sqrt(values[-row.component])
        assert abs(row.whitened) == pytest.approx(abs(expected), abs=1e-9)
        assert row.deviation == ((n * whole[row.vec_id] - sums) ** 2).sum() and row.explained == pytest.approx(values[-row.component] / values.sum())


def test_vectors_without_variance_and_empty_tables(spark):
    equal = whitening.whiten(spark.createDataFrame([(1, [0.5, 0.5], None), (2, [0.5, 0.5], None)], SCHEMA)).collect()
    assert [(r.n, r.deviation, r.whitened, r.explained) for r in equal] == [(1, 0, None, 0.0)] * 4
    assert whitening.whiten(spark.createDataFrame([(1, None, None)], SCHEMA)).count() == 0
