"""Spectrum slicing against numpy's eigenvalues, and whitening against its definition."""

from __future__ import annotations

import numpy as np
import pytest

from riskline.llm.whitening import count_above, leading_components, whitened_components

SCHEMA = "vec_id long, embedding array<float>, x int"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, 0) for i, v in enumerate(vectors)], SCHEMA).repartition(5)


def matrices():
    rng = np.random.default_rng(1)
    turn = np.linalg.qr(rng.normal(size=(24, 24)))[0]
    yield "random", np.cov(rng.normal(size=(24, 100)))
    yield "close", turn @ np.diag(1 + np.arange(24) * 1e-7) @ turn.T
    yield "equal", turn @ np.diag([5.0] * 6 + [1.0] * 18) @ turn.T
    yield "low rank", turn @ np.diag([3.0, 2.0, 1.0] + [0.0] * 21) @ turn.T
    yield "identity", np.eye(24)
    yield "zero", np.zeros((24, 24))


@pytest.mark.parametrize(("name", "symmetric"), list(matrices()))
def test_components(name, symmetric):
    symmetric = (symmetric + symmetric.T) / 2
    truth = np.linalg.eigvalsh(symmetric)[::-1]
    values, vectors = leading_components(symmetric, 16)
    assert len(values) == min(16, (truth > 1e-10).sum())
    assert np.allclose(values, truth[: len(values)], atol=1e-12)
    assert np.allclose(vectors @ vectors.T, np.eye(len(values)), atol=1e-12)
    assert np.allclose(symmetric @ vectors.T, vectors.T * values, atol=1e-12)


def test_counts_of_an_indefinite_matrix():
    assert count_above(np.array([[0.0, 1.0], [1.0, 0.0]]), 0.0) == 1
    rng = np.random.default_rng(2)
    for _ in range(50):
        half = rng.normal(size=(9, 9)) * (rng.random((9, 9)) < 0.4)
        symmetric = half + half.T - np.diag(half.diagonal())
        shift = rng.normal() * 0.5
        assert count_above(symmetric, shift) == (np.linalg.eigvalsh(symmetric) > shift).sum()


def test_whitening_by_its_definition(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(400, 20)) * np.linspace(1, 3, 20)).astype(np.float32)
    vectors[100:230] = vectors[5]
    rows = whitened_components(table(spark, vectors.tolist())).collect()
    assert len(rows) == 400 * 16
    x = np.floor(64 * vectors.astype(float)).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    result = np.zeros((400, 16))
    for r in rows:
        assert r.n == n
        assert r.deviation == int(((n * x[r.vec_id] - sums) ** 2).sum())
        assert r.explained == pytest.approx(values[-r.component] / values.sum(), rel=1e-9)
        assert r.identity_error < 1e-9
        result[r.vec_id, r.component - 1] = r.whitened
    for k in range(16):
        own = (x - sums / n) @ axes[:, -1 - k] / np.sqrt(values[-1 - k])
        assert min(np.abs(own - result[:, k]).max(), np.abs(own + result[:, k]).max()) < 1e-7


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    vectors = [[1.0, 2.0], None, [nan, 1.0], [1.0, inf], [1.0, None], [], [0.0, 0.0], [1.0, 2.0], [3.0, 1.0], [1e30, 0.0]]
    rows = whitened_components(table(spark, vectors)).collect()
    assert sorted((r.vec_id, r.component) for r in rows) == [(i, c) for i in (0, 6, 7, 8) for c in (1, 2)]
    assert {r.n for r in rows} == {3}


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]] * 3])
def test_nothing_to_fit(spark, vectors):
    assert whitened_components(table(spark, vectors)).collect() == []
