"""Whitened vectors against numpy's own eigenvectors. All vectors are made up for the tests."""

from __future__ import annotations

import math

import numpy as np
import pytest

from mailscope.llm.whitening import leading_eigenvectors, whitened_vectors

SCHEMA = "vec_id bigint, embedding array<float>, v string, component string"


def frame(spark, vectors, ids=None):
    ids = range(len(vectors)) if ids is None else ids
    rows = [(i, None if v is None else [None if c is None else float(c) for c in v], "x", "y")
            for i, v in zip(ids, vectors)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("spectrum", [
    [9, 5, 5, 5, 5 - 1e-12, 3, 1, 0, 0], [1] * 9, [1, 0, 0, 0, 0, 0, 0, 0, 0], [3, 2], [4], [0, 0, 0],
])
def test_eigenvectors_also_of_repeated_eigenvalues(spectrum):
    turn, _ = np.linalg.qr(np.random.default_rng(2).standard_normal((len(spectrum),) * 2))
    matrix = (turn * np.array(spectrum, float)) @ turn.T
    values, vectors = leading_eigenvectors(matrix, 8)
    assert np.allclose(values, spectrum[:8], atol=1e-13 * 9)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-13 * 9)
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-13)


def test_whitening_matches_numpy(spark):
    rng = np.random.default_rng(5)
    vectors = (rng.standard_normal((900, 12)) @ np.diag(np.linspace(0.02, 0.3, 12))).astype(np.float32)
    vectors[500:] = vectors[500]  # a large group of equal vectors
    odd = [None, [], [None] * 12, [math.nan] * 12, [math.inf] + [0.0] * 11, [1e30] * 12]
    got = whitened_vectors(frame(spark, [*vectors, *odd]), 8).collect()

    x = np.floor(1024 * vectors.astype(np.float64)).astype(np.int64) + 100_000
    n, sums = len(x), x.sum(axis=0)
    y = x - sums / n
    values, axes = np.linalg.eigh(y.T @ y / n)
    values, axes = values[::-1], axes[:, ::-1]
    want = y @ axes / np.sqrt(values)
    assert len(got) == 8 * n and {r.n for r in got} == {n}
    deviation = ((n * x - sums) ** 2).sum(axis=1)
    assert all(r.deviation == deviation[r.vec_id] for r in got)
    result = np.zeros((n, 8))
    for r in got:
        result[r.vec_id, r.component - 1] = r.whitened
    signs = np.sign((result * want[:, :8]).sum(axis=0))
    assert np.allclose(result * signs, want[:, :8], atol=1e-8)
    shares = dict((r.component, r.explained) for r in got)
    assert np.allclose([shares[k + 1] for k in range(8)], values[:8] / values.sum(), rtol=1e-9)
    (error,) = {r.identity_error for r in got}
    assert error < 1e-8 and abs(np.abs(np.cov(result.T, bias=True) - np.eye(8)).max() - error) < 1e-9


def test_few_dimensions_repeated_rows_and_two_widths(spark):
    got = whitened_vectors(frame(spark, [[1, 0], [1, 0], [0, 0], [0, 0], [5], [7]], [1, 1, 2, None, 3, 4])).collect()
    rows = sorted((str(r.vec_id), r.component, r.n, abs(round(r.whitened, 9))) for r in got)
    assert rows == [("1", 1, 4, 1.0), ("1", 1, 4, 1.0), ("2", 1, 4, 1.0), ("3", 1, 2, 1.0), ("4", 1, 2, 1.0),
                    ("None", 1, 4, 1.0)]


@pytest.mark.parametrize("vectors", [[], [None], [[1, 2]], [[1, 2], [1, 2]]])
def test_no_variance_gives_no_rows(spark, vectors):
    found = whitened_vectors(frame(spark, vectors))
    assert found.count() == 0 and found.columns[:2] == ["vec_id", "component"]


def test_deviations_stay_exact_beyond_plain_arithmetic(spark):
    big = [[2.0**35, 0.0], [-(2.0**35), 1.0], [0.5, 0.25]]
    got = {r.vec_id: r.deviation for r in whitened_vectors(frame(spark, big)).collect()}
    x = [[math.floor(1024 * c) + 100_000 for c in v] for v in big]
    want = [sum((3 * v[j] - sum(w[j] for w in x)) ** 2 for j in range(2)) for v in x]
    assert got == {i: d if d < 2**63 else None for i, d in enumerate(want)}
