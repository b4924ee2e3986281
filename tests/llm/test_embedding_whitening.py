"""Whitening against exact fractions and a plain covariance, on small invented vectors."""

from fractions import Fraction

import numpy as np
import pytest

from tillbook.llm import embedding_whitening as whitening

SCHEMA = "vec_id bigint, embedding array<double>, n string"


def test_cross_products_are_exact():
    levels = np.random.default_rng(3).integers(-10 ** 9, 10 ** 9, (130, 5))
    levels[:, 2] = 7
    exact = levels.astype(object)
    assert (whitening.cross_products(levels) == exact.T @ exact).all()


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(8)
    mixed = rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) + 500
    out = [(k, [float(x) for x in v], "clash") for k, v in enumerate(mixed)]
    out += [out[5], out[5], (None, out[7][1], None), (900, out[8][1][:4], None)]
    bad = [None, [None] * 6, [1.0, None, 2.0, 3.0, 4.0, 5.0], [float("nan")] * 6, [float("inf")] + [0.0] * 5]
    return out, [(1000 + k, v, None) for k, v in enumerate(bad)]


def test_whitened_rows(spark, rows):
    good, bad = rows
    got = whitening.whiten(spark.createDataFrame(good + bad, SCHEMA).repartition(5), components=4).collect()
    levels = [[int(np.floor(64 * x)) for x in v + [0.0] * (6 - len(v))] for _, v, _ in good]
    n, sums = len(levels), [sum(c) for c in zip(*levels)]
    x = np.array([[float(Fraction(a * n - s, n)) for a, s in zip(v, sums)] for v in levels])
    variance = np.linalg.eigvalsh(x.T @ x / n)[::-1]
    assert len(got) == 4 * n and {r.n for r in got} == {n}
    assert {r.vec_id for r in got} == {r[0] for r in good}
    deviation = {(r[0], sum((a * n - s) ** 2 for a, s in zip(v, sums))) for r, v in zip(good, levels)}
    assert {(r.vec_id, int(r.deviation)) for r in got} == deviation
    by_component = [np.array([r.whitened for r in got if r.component == k]) for k in range(1, 5)]
    np.testing.assert_allclose(np.cov(by_component, bias=True), np.eye(4), atol=1e-9)
    for k in range(4):
        assert {round(r.explained / (variance[k] / variance.sum()), 9) for r in got if r.component == k + 1} == {1.0}
    assert max(r.identity_error for r in got) < 1e-9
    # Each coordinate is the projection on an eigenvector: projecting back explains the vectors' variance along it.
    one = {r.vec_id: r.whitened for r in got if r.component == 1 and r.vec_id is not None}
    w, u = np.linalg.eigh(x.T @ x / n)
    expected = x @ u[:, -1] / np.sqrt(w[-1])
    sign = np.sign(expected[0] * one[0])
    np.testing.assert_allclose([one[k] for k in range(300)], sign * expected[:300], atol=1e-9)


def test_large_levels_stay_exact(spark):
    rows = [(k, [float(k % 3) * 2 ** 33, float(k)], None) for k in range(20)]
    got = {r.vec_id: int(r.deviation) for r in whitening.whiten(spark.createDataFrame(rows, SCHEMA)).collect()}
    levels = [[int(64 * x) for x in v] for _, v, _ in rows]
    sums = [sum(c) for c in zip(*levels)]
    assert got == {k: sum((20 * a - s) ** 2 for a, s in zip(v, sums)) for k, v in enumerate(levels)}


@pytest.mark.parametrize("rows", [[], [(1, None, None)], [(1, [], None)], [(1, [0.5, 2.0], None)], [(1, [0.5], None), (2, [0.5], None)]])
def test_no_variance_has_no_components(spark, rows):
    assert whitening.whiten(spark.createDataFrame(rows, SCHEMA)).collect() == []
