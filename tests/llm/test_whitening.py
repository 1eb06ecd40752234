"""Whitened vectors against a direct eigendecomposition of the covariance matrix."""

import numpy as np
import pytest

from postpulse.llm.whitening import principal_axes, whiten

SCHEMA = "vec_id long, vector array<long>, component string"


def expected(vectors, count):
    """Deviations, coordinates and shares by the textbook formulas, over distinct vectors."""
    x, distinct = np.array(vectors), np.unique(np.array(vectors), axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    centred = distinct - sums / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1], axes[:, ::-1]
    white = (x - sums / n) @ axes[:, :count] / np.sqrt(values[:count])
    return n, ((n * x - sums) ** 2).sum(axis=1), white, values[:count] / values.sum()


def test_whitening_equals_direct_computation(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(300, 6)) * [50, 30, 20, 10, 5, 2]).astype(int) + 1_000_000
    vectors[200:] = vectors[0]  # a third of all rows are copies
    odd = [(1000, None, None), (1001, [], None), (1002, [1, None, 3, 4, 5, 6], None), (1003, [1, 2], None),
           (1004, [1 << 40] * 6, None)]
    rows = [(i, v.tolist(), "other") for i, v in enumerate(vectors)] + odd
    table = spark.createDataFrame(rows, SCHEMA).repartition(20)
    out = whiten(table, 4).toPandas().sort_values(["vec_id", "component"])
    n, deviation, white, explained = expected(vectors, 4)
    assert out["vec_id"].nunique() == 300 and set(out["n"]) == {n}
    assert (out["deviation"].to_numpy().reshape(-1, 4) == deviation[:, None]).all()
    found = out["whitened"].to_numpy().reshape(-1, 4)
    np.testing.assert_allclose(found * np.sign((found * white).sum(axis=0)), white, atol=1e-9)
    np.testing.assert_allclose(out["explained"][:4], explained, rtol=1e-10)
    assert out["identity_error"].max() < 1e-9


@pytest.mark.parametrize("rows", [[], [(1, None, None)], [(1, [5, 5], None), (2, [5, 5], None)]])
def test_no_components_without_variance(spark, rows):
    assert whiten(spark.createDataFrame(rows, SCHEMA)).count() == 0


def test_directions_without_variance_are_left_out(spark):
    out = whiten(spark.createDataFrame([(i, [i, 7, 2 * i], None) for i in range(5)], SCHEMA)).collect()
    assert {row["component"] for row in out} == {1}
    assert sum(row["whitened"] ** 2 for row in out) == pytest.approx(5)


@pytest.mark.parametrize("matrix", [
    np.eye(12), np.diag([2.0, 0, 2, 1, 1]), np.diag(np.arange(20.0)), np.tril(np.ones((9, 9))),
    np.linalg.qr(np.random.default_rng(0).normal(size=(30, 30)))[0] * np.repeat([5, 5, 5 + 1e-9, 1, 1e-5], 6),
    np.random.default_rng(1).normal(size=(25, 25)) * np.logspace(0, -8, 25)])
def test_axes_are_orthonormal_singular_vectors(matrix):
    values, axes = principal_axes(matrix, len(matrix))
    np.testing.assert_allclose(axes.T @ axes, np.eye(len(values)), atol=1e-12)
    np.testing.assert_allclose(matrix.T @ (matrix @ axes), axes * values, atol=1e-12 * values[0])
    np.testing.assert_allclose(values, np.linalg.svd(matrix, compute_uv=False)[:len(values)] ** 2, atol=1e-12 * values[0])
