import math

import numpy as np
import pytest

from claimsight.llm import jobs
from claimsight.llm.whitening import Whitening, eigenvectors, polar_factor


@pytest.mark.parametrize("values", [
    [5, 1], [3, 3, 3], [0, 0, 0, 7], [1, 1, 2, 2, 2, 9], [1e-9, 1e-3, 1, 1e4], np.geomspace(1, 1e-12, 40), np.linspace(1, 2, 64), [-3, -1, 0, 2]])
def test_eigenvectors(values):
    values = np.array(values, float)
    basis = np.linalg.qr(np.random.default_rng(1).normal(size=(len(values),) * 2))[0]
    matrix = basis * values @ basis.T
    matrix = (matrix + matrix.T) / 2
    found = eigenvectors(matrix)
    assert np.abs(found.T @ found - np.eye(len(values))).max() < 1e-13
    turned = found.T @ matrix @ found
    assert np.abs(turned - np.diag(np.diag(turned))).max() < 1e-13 * np.abs(values).max()
    assert np.allclose(np.sort(np.diag(turned)), np.sort(values), atol=1e-13 * np.abs(values).max())


def test_polar_factor_has_the_signs_of_the_eigenvalues():
    basis = np.linalg.qr(np.random.default_rng(2).normal(size=(5, 5)))[0]
    found = polar_factor(basis * [4, 1e-6, -1e-9, -2, 3] @ basis.T)
    assert np.abs(found - basis * [1, 1, -1, -1, 1] @ basis.T).max() < 1e-6


def test_whole_table(spark, sf_dir):
    rows = spark.read.parquet(f"{sf_dir}/embeddings.parquet").collect()
    usable = {r.vec_id: [math.floor(64 * c) + 1_000_000 for c in r.embedding] for r in rows if r.embedding}
    n, sums = len(usable), [sum(column) for column in zip(*usable.values())]
    x = np.array(list(usable.values()))
    values, vectors = np.linalg.eigh(np.cov((x - x.mean(axis=0)).T, bias=True))
    expected = (x - x.mean(axis=0)) @ vectors[:, :-33:-1] / np.sqrt(values[:-33:-1])
    found = jobs.whitened_embeddings(spark, sf_dir).orderBy("component", "vec_id").collect()
    assert len(found) == 32 * n
    for component in range(32):
        part = found[component * n:(component + 1) * n]
        white = np.array([r.whitened for r in part])
        own = expected[np.argsort(list(usable)), component]
        assert min(np.abs(white - own).max(), np.abs(white + own).max()) < 1e-8
        assert {r.component for r in part} == {component + 1}
        assert math.isclose(part[0].explained, values[-1 - component] / values.sum(), rel_tol=1e-9)
    for r in found[:n]:
        assert r.deviation == sum((n * v - s) ** 2 for v, s in zip(usable[r.vec_id], sums)) and r.n == n
    assert found[0].identity_error < 1e-9


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 2.0, 5.0]), (2, [3.0, 1.0, 5.0]), (3, [0.5, 0.5, 5.0]), (3, [0.5, 0.5, 5.0]), (None, [0.0, 9.0, 5.0]),
            (5, None), (6, []), (7, [1.0, None, 2.0]), (8, [nan, 0.0, 0.0]), (9, [0.0, inf, 0.0]), (10, [1.0]), (11, [1e300, 0.0, 0.0])]
    table = spark.createDataFrame([(*r, "other") for r in rows], "vec_id long, vector array<double>, whitened string")
    model = Whitening.fit(table)
    assert (model.count, model.weights.shape) == (5, (3, 2)) and model.identity_error < 1e-12
    found = model.apply(table).collect()
    assert sorted(r.vec_id or 0 for r in found) == [0, 1, 2, 3, 3] and {len(r.whitened) for r in found} == {2}


def test_tables_without_spread(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0])] * 3, "vec_id long, vector array<float>")
    assert [r.whitened for r in Whitening.fit(table).apply(table).collect()] == [[]] * 3
    empty = table.limit(0)
    assert Whitening.fit(empty).apply(empty).collect() == []


def test_large_deviations_are_exact(spark):
    table = spark.createDataFrame([(1, [2.0**40]), (2, [0.0]), (3, [1.0])], "vec_id long, vector array<double>")
    found = {r.vec_id: int(r.deviation) for r in Whitening.fit(table).apply(table).collect()}
    assert found[1] == (3 * 2**46 - 2**46 - 64) ** 2
