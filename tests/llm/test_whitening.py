"""Whitened vectors against an eigenvalue solution in full precision. All vectors are made up for the tests."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pytest

from rhythmwin.llm import whitening
from rhythmwin.llm.whitening import eigenvectors, quantised, whitened


def rotated(values, seed=0):
    """A symmetric matrix with these eigenvalues, and its eigenvectors."""
    q = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(values), len(values))))[0]
    return q * values @ q.T, q


@pytest.mark.parametrize(
    "values",
    [np.arange(40, 0, -1.0), 1 + np.arange(40, 0, -1) * 1e-9, np.r_[[5.0] * 3, [5 - 1e-7, 5 - 2e-7], np.ones(20), np.zeros(5)], np.array([3.0]), np.zeros(4)],
    ids=["apart", "one cluster", "repeated", "one", "none"],
)
def test_eigenvectors_are_refined(values):
    matrix, _ = rotated(values)
    found, x = eigenvectors((matrix + matrix.T) / 2)
    assert np.allclose(found, np.sort(values)[::-1], rtol=0, atol=1e-13)
    assert np.abs(x.T @ x - np.eye(len(x))).max() < 1e-15 * len(x)
    assert np.abs(matrix @ x - x * found).max() < 4e-15 * max(1, abs(values).max())


def test_close_eigenvalues_are_told_apart():
    values = np.r_[2.0, 2 - 1e-8, 2 - 3e-8, np.linspace(1, 0.1, 20)]
    matrix, q = rotated(values, 3)
    x = eigenvectors((matrix + matrix.T) / 2)[1]
    assert np.abs(np.abs((x * q).sum(0)) - 1).max() < 1e-12


def brute(rows, components):
    """Exact sums and deviations, and eigenvectors of the exact covariance."""
    fit = sorted({x for _, x in rows})
    n, sums = len(fit), [sum(c) for c in zip(*fit, strict=True)]
    centred = [[Fraction(c) - Fraction(s, n) for c, s in zip(x, sums, strict=True)] for x in fit]
    c = np.array(centred, float)
    value, vector = np.linalg.eigh(c.T @ c / n)
    value, vector = value[::-1][:components], vector[:, ::-1][:, :components]
    out = {}
    for i, x in rows:
        white = np.array([float(Fraction(a) - Fraction(s, n)) for a, s in zip(x, sums, strict=True)]) @ vector / np.sqrt(value)
        out[i] = (n, sum((n * a - s) ** 2 for a, s in zip(x, sums, strict=True)), white, value / np.trace(c.T @ c / n))
    return out


@pytest.mark.parametrize("scale", [1, 1 << 22])
def test_matches_exact_sums(spark, scale):
    rng = np.random.default_rng(7)
    data = (rng.normal(size=(300, 6)) * [90, 70, 50, 30, 20, 10] + 1000).astype(int) * scale
    rows = [(i, tuple(x)) for i, x in enumerate(data.tolist())]
    rows += [(1000 + i, rows[3][1]) for i in range(200)]
    odd = [(5000, None), (5001, []), (5002, [1, 2]), (5003, [1, 2, 3, 4, 5, None])]
    table = spark.createDataFrame([(i, list(x) if x else x, 1.0) for i, x in rows + odd], "vec_id long, x array<long>, whitened double")
    want = brute(rows, 4)
    found = whitened(table).toPandas()
    assert len(found) == 4 * len(rows) and found["identity_error"].max() < 1e-12
    signs = {}
    for r in found.itertuples():
        n, deviation, white, share = want[r.vec_id]
        c = r.component - 1
        assert (r.n, int(r.deviation)) == (n, deviation) and abs(r.explained - share[c]) < 1e-12
        sign = signs.setdefault(c, np.sign(white[c] * r.whitened))
        assert abs(r.whitened * sign - white[c]) < 1e-9


def test_components_without_variance_and_empty_tables(spark):
    line = spark.createDataFrame([(i, [i, 2 * i, 7]) for i in range(9)], "vec_id long, x array<long>")
    assert {r.component for r in whitened(line).collect()} == {1}
    assert whitened(line.limit(1)).count() == 0
    assert whitened(line.limit(0)).count() == 0


def test_quantised(spark):
    rows = [([0.5, -0.001, 0.0],), (None,), ([1.0, None, 2.0],), ([float("nan")],), ([float("-inf")],), ([],)]
    found = spark.createDataFrame(rows, "v array<float>").select(quantised(whitening.F.col("v")).alias("x")).collect()
    assert [r.x for r in found] == [[128, -1, 0], None, None, None, None, []]
