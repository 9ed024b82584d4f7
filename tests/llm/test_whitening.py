"""Whitened vectors against NumPy, and eigenvectors of matrices whose eigenvalues nearly coincide."""

from __future__ import annotations

import numpy as np
import pytest

from opskpi.llm.whitening import eigenvectors, whitened_vectors

SCHEMA = "vec_id long, embedding array<float>, n string, component string"


def _expected(x: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, list[int]]:
    x = np.floor(64 * x.astype("f8")).astype("i8") + 1_000_000
    d = len(x) * x - x.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov((d / len(x)).T, bias=True))
    values, vectors = values[::-1], vectors[:, ::-1]
    return (d / len(x)) @ vectors[:, :k] / np.sqrt(values[:k]), values[:k] / values.sum(), (d * d).sum(axis=1).tolist()


def test_equals_numpy_for_each_length_of_vector(spark):
    rng = np.random.default_rng(3)
    wide = (rng.normal(size=(300, 40)) @ rng.normal(size=(40, 40))).astype("f4")
    short = rng.normal(size=(50, 3)).astype("f4")
    odd = [None, [], [None] * 40, [float("nan")] * 40, [1.0] * 39 + [float("inf")]]
    rows = [(i, v, "a", "b") for i, v in enumerate([*wide.tolist(), *short.tolist(), *odd])]
    found = whitened_vectors(spark.createDataFrame(rows, SCHEMA).repartition(5)).toPandas()
    assert found["vec_id"].max() == 349 and len(found) == 300 * 32 + 50 * 3
    for first, x in ((0, wide), (300, short)):
        part = found[found["vec_id"].between(first, first + len(x) - 1)]
        got = part.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
        white, explained, deviation = _expected(x, got.shape[1])
        np.testing.assert_allclose(got * np.sign((got * white).sum(axis=0)), white, atol=1e-8)
        one = part.sort_values(["vec_id", "component"]).groupby("vec_id")
        assert one["deviation"].first().tolist() == deviation and set(part["n"]) == {len(x)}
        np.testing.assert_allclose(part[part["vec_id"] == first].sort_values("component")["explained"], explained, rtol=1e-9)
        assert part["identity_error"].nunique() == 1 and part["identity_error"].max() < 1e-10


def test_vectors_that_do_not_vary_repeated_rows_and_no_rows(spark):
    same = spark.createDataFrame([(1, [0.5, 0.25], None, None)] * 3, SCHEMA)
    found = whitened_vectors(same).collect()
    assert len(found) == 6 and all(r.n == 3 and r.deviation == 0 and r.whitened is None for r in found)
    line = spark.createDataFrame([(i, [float(i), 1.0], None, None) for i in range(4)], SCHEMA)
    found = whitened_vectors(line).collect()
    assert sum(r.whitened is None for r in found) == 4 and sum(r.whitened ** 2 for r in found if r.component == 1) == pytest.approx(4)
    assert whitened_vectors(same.limit(0)).count() == 0


@pytest.mark.parametrize("gap", [0.0, 1e-15, 1e-12, 1e-9, 1e-5])
def test_close_eigenvalues_are_told_apart(gap):
    rng = np.random.default_rng(8)
    q = np.linalg.qr(rng.normal(size=(20, 20)))[0].astype(np.longdouble)
    q = q @ (1.5 * np.eye(20) - 0.5 * q.T @ q)  # orthogonal beyond double precision
    values = np.concatenate([5 + gap * np.arange(6), 2 + gap * np.arange(6), np.arange(8) / 8]).astype(np.longdouble)
    a = (q * values) @ q.T
    found, x = eigenvectors(a)
    assert (np.diff(found) <= 1e-15).all()
    np.testing.assert_allclose(found, np.sort(values)[::-1].astype("f8"), atol=1e-14)
    np.testing.assert_allclose(x.T @ x, np.eye(20), atol=1e-14)
    assert np.abs(a @ x - x * found).max() < 1e-14
    if gap >= 1e-12:
        right = np.abs((q[:, np.argsort(-values)].T @ x).diagonal())
        assert (1 - right).max() < 1e-9
