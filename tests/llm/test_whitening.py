"""Whitened embeddings against numpy, and exact eigenvalues of small matrices."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tidepool.llm import exact, whitening

VECTORS = "vec_id long, embedding array<float>, n int"


def test_polynomial(spark):
    # (x - 1)(x - 2)^2 and the zero matrix
    turned = np.array([[2, 0, 0], [0, 2, 0], [0, 0, 1]], object)
    assert exact.characteristic_polynomial(spark, turned) == [-4, 8, -5, 1]
    assert exact.characteristic_polynomial(spark, turned * 0) == [0, 0, 0, 1]


def test_primes():
    found = exact.primes_below(50)
    assert [next(found) for _ in range(13)] == [47, 43, 41, 37, 31, 29, 23, 19, 17, 13, 11, 7, 5]


def test_equal_and_close_eigenvalues(spark):
    draw = np.random.default_rng(5)
    basis = draw.integers(-9, 9, (6, 6)).astype(object)
    matrix = basis.T @ np.diag([7, 7, 3, 0, 0, 0]) @ basis * 10**20
    values, vectors, places = exact.eigenpairs(spark, matrix, 32)
    assert len(values) == 3
    assert np.allclose(vectors @ vectors.T, np.eye(3), atol=1e-15)
    for value, vector in zip(values, vectors):
        assert np.allclose(matrix.astype(float) @ vector / 1e20, value / 2**places / 1e20 * vector, atol=1e-10)
    close = np.diag([10**15 + 1, 10**15, 10**15, 1]).astype(object)
    values, vectors, places = exact.eigenpairs(spark, close, 3)
    assert [math.ceil(value / 2**places) for value in values] == [10**15 + 1, 10**15, 10**15]
    assert np.abs(vectors[0]).tolist() == pytest.approx([1, 0, 0, 0], abs=1e-20)


def test_whitened(spark):
    draw = np.random.default_rng(4)
    vectors = (draw.normal(0.3, 0.2, (300, 7)) * np.linspace(1, 0.2, 7)).astype(np.float32)
    rows = [(n, vector.tolist(), 1) for n, vector in enumerate(vectors)]
    odd = [(900, None, 1), (901, [1.0] * 6 + [None], 1), (902, [math.nan] * 7, 1), (903, [math.inf] * 7, 1)]
    frame = spark.createDataFrame([*rows, *rows[:1], *odd], VECTORS).repartition(5)
    found = {row.vec_id: row for row in whitening.whitened(frame, components=5).collect()}
    assert set(found) == set(range(300))
    steps = np.floor(64 * np.vstack([vectors, vectors[:1]]).astype(float)).astype(int)
    away = len(steps) * steps - steps.sum(axis=0)
    assert [int(found[n].deviation) for n in range(300)] == (away ** 2).sum(axis=1)[:300].tolist()
    centred = steps - steps.mean(axis=0)
    values, components = np.linalg.eigh(centred.T @ centred / len(steps))
    want = centred @ components[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])
    got = np.array([found[n].whitened for n in [*range(300), 0]])
    assert np.allclose(np.abs(got), np.abs(want), atol=1e-9)
    assert found[0].explained == pytest.approx((values[::-1][:5] / values.sum()).tolist())
    assert found[0].n == 301 and found[0].identity_error < 1e-10
    assert np.allclose(got.T @ got / 301, np.eye(5), atol=1e-9)


def test_vectors_without_variance(spark):
    def lengths(*vectors):
        frame = spark.createDataFrame([(n, vector, 0) for n, vector in enumerate(vectors)], VECTORS)
        return [len(row.whitened) for row in whitening.whitened(frame).collect()]

    assert lengths([1.0, 2.0], [1.0, 2.0]) == [0, 0]
    assert lengths([1.0, 2.0], [3.0, 2.0], [5.0]) == [2, 2, 2]
    assert lengths([], []) == [0, 0]
    assert lengths(None) == lengths() == []
    assert lengths([3e12, 0.0], [-3e12, 1.0]) == [1, 1]
