"""Whitened vectors against numpy's own decomposition."""

import numpy as np
import pytest

from campuscard.llm.whitening import fit_whitening, pivoted_cholesky, rotated, whiten

SCHEMA = "vec_id long, embedding array<double>, whitened string"


def frame(spark, vectors):
    return spark.createDataFrame([(i, v if v is None else [None if x is None else float(x) for x in v], "old")
                                  for i, v in enumerate(vectors)], SCHEMA)


def test_factor_gives_eigenvalues_and_components_even_of_very_uneven_matrices():
    rnd = np.random.default_rng(2)
    turn, _ = np.linalg.qr(rnd.normal(size=(12, 12)))
    values = np.array([1e8, 1e6, 1e6, 900, 30, 30, 1, 1e-2, 1e-3, 0, 0, 0])
    matrix = turn * values @ turn.T
    factor = pivoted_cholesky(matrix)
    assert np.allclose(factor @ factor.T, matrix, atol=1e-6)
    columns = rotated(factor)
    found = (columns ** 2).sum(axis=0)
    assert np.allclose(found[:7], values[:7], rtol=1e-6)
    for i in (0, 3, 6):
        assert abs(abs(columns[:, i] @ turn[:, i]) / np.sqrt(found[i]) - 1) < 1e-6


def test_whitened_vectors_have_unit_covariance_and_match_numpy(spark):
    rnd = np.random.default_rng(3)
    x = rnd.normal(size=(800, 6)) @ rnd.normal(size=(6, 6)) * [1, 5, 1, 1, 20, 1] + 10_000
    x[5:50] = x[0]
    bad = [None, [None] * 6, [float("nan")] * 6, [1, 2, 3, 4, 5, float("inf")]]
    fit = fit_whitening(frame(spark, [*x, *bad]), most=4)
    values = np.linalg.eigvalsh(np.cov(x.T, bias=True))[::-1]
    assert fit.count == 800 and np.allclose(fit.variances, values[:4], rtol=1e-9)
    assert fit.total_variance == pytest.approx(values.sum()) and fit.identity_error < 1e-9
    result = whiten(frame(spark, [*x, *bad]), fit)
    assert result.columns == ["vec_id", "embedding", "whitened"]
    found = result.toPandas().sort_values("vec_id")
    assert found["vec_id"].tolist() == list(range(800))
    assert np.allclose(np.cov(np.stack(found["whitened"]).T, bias=True), np.eye(4), atol=1e-9)
    assert np.allclose(np.stack(found["whitened"]), (x - x.mean(axis=0)) @ fit.components / np.sqrt(values[:4]))


@pytest.mark.parametrize("vectors", [[], [None], [[]], [[1, 2]], [[3, 4]] * 5])
def test_tables_without_variance_have_no_components(spark, vectors):
    df = frame(spark, vectors)
    fit = fit_whitening(df)
    assert len(fit.variances) == 0 and fit.identity_error == 0
    assert [r["whitened"] for r in whiten(df, fit).collect()] == [[]] * sum(v is not None for v in vectors)


def test_shorter_vectors_end_in_zeros(spark):
    short, full = [[1, 2, 3], [4], [], [2, 2]], [[1, 2, 3], [4, 0, 0], [0, 0, 0], [2, 2, 0]]
    assert np.allclose(fit_whitening(frame(spark, short)).variances, fit_whitening(frame(spark, full)).variances)
