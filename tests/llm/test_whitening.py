"""Whitening against numpy's eigenvalues, and its exact parts against direct sums. All vectors are made up."""

from __future__ import annotations

import numpy as np
import pytest

from usagemart.llm import whitening


def table(spark, vectors):
    df = spark.createDataFrame(list(enumerate(vectors)), "vec_id bigint, embedding array<float>")
    return df.selectExpr("*", "'a' as x", "1 as n", "2 as component")


def test_equals_numpy(spark):
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6))).astype("f4").tolist()
    odd = [None, [], [1.0] * 5, [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] + [0.0] * 5, [0.0] * 5 + [float("inf")], [1e30] * 6]
    rows = whitening.whiten(table(spark, vectors + vectors[:50] + odd)).collect()
    x = np.floor(256 * np.array(vectors, dtype="f8")).astype(int)
    n, values, basis = len(x), *np.linalg.eigh(np.cov(x.T, bias=True))
    assert sorted({r.vec_id for r in rows}) == list(range(350)) and len(rows) == 4 * 350
    for k in range(1, 5):
        got = {r.vec_id: r for r in rows if r.component == k}
        want = (x - x.mean(axis=0)) @ basis[:, -k] / np.sqrt(values[-k])
        have = np.array([got[i].whitened for i in range(n)])
        assert np.allclose(have * np.sign(have @ want), want, atol=1e-9)
        assert got[0].explained == pytest.approx(values[-k] / values.sum(), rel=1e-12)
        assert got[300].whitened == got[0].whitened and got[0].n == n
    assert {r.deviation for r in rows if r.vec_id == 7} == {sum(int(v) ** 2 for v in n * x[7] - x.sum(axis=0))}
    assert rows[0].identity_error < 1e-12


def test_equal_and_close_roots(spark):
    matrix = [[2, 0, 0, 0], [0, 2, 0, 0], [0, 0, 0, 0], [0, 0, 0, 10 ** 20 + 1]]
    poly = whitening.characteristic_polynomial(spark, matrix)
    assert poly == [0, -4 * (10 ** 20 + 1), 4 + 4 * (10 ** 20 + 1), -4 - (10 ** 20 + 1), 1]
    assert whitening.largest_roots(poly, 4) == [(10 ** 20 + 1) << 64, 2 << 64, 2 << 64, 0]
    both = whitening.null_space(matrix, 2 << 64, 2)
    assert np.allclose(both.T @ both, np.eye(2), atol=1e-15) and np.allclose(both[2:], 0, atol=1e-15)
    close = [[10 ** 15, 0, 0], [0, 10 ** 15 + 1, 0], [0, 0, 5]]
    roots = whitening.largest_roots(whitening.characteristic_polynomial(spark, close), 2)
    assert roots == [(10 ** 15 + 1) << 64, 10 ** 15 << 64]
    assert np.allclose(np.abs(whitening.null_space(close, roots[1], 1).T), [[1, 0, 0]], atol=1e-15)


def test_few_directions(spark):
    line = whitening.whiten(table(spark, [[float(i), 2.0 * i, 0.0] for i in range(5)])).collect()
    assert len(line) == 5 and {(r.component, r.explained) for r in line} == {(1, 1.0)}
    assert whitening.whiten(table(spark, [[1.0, 2.0]] * 4)).collect() == []
    assert whitening.whiten(table(spark, [None, []])).collect() == []
    large = whitening.whiten(table(spark, [[1e15, 0.0], [-1e15, 0.0], [0.0, 1e15]])).collect()
    assert len(large) == 6 and all(r.deviation is None and r.identity_error < 1e-9 for r in large)
