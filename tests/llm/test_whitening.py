import math

import numpy as np
import pytest

from loanscope.llm.feast import Spectrum, largest_eigenpairs
from loanscope.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, n int, component string"


def random_covariance(values, seed=1):
    frame, _ = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values), len(values))))
    return frame * values @ frame.T


@pytest.mark.parametrize(
    "values",
    [
        np.geomspace(1e-3, 1e3, 40),
        np.r_[np.linspace(1, 1.01, 50), 5, 5, 5, 70],
        np.ones(12),
        np.r_[np.zeros(10), 3, 2],
        np.array([4.0]),
    ],
)
def test_largest_eigenpairs(values):
    matrix = random_covariance(values)
    found, vectors = largest_eigenpairs(matrix, 8)
    expected = np.sort(values[values > 0])[::-1][:8]
    assert np.allclose(found, expected, rtol=1e-12)
    assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-12)
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-12 * values.max()


def test_inertia_counts_eigenvalues():
    values = np.r_[np.geomspace(0.01, 9, 20), 2, 2]
    spectrum = Spectrum(random_covariance(values))
    for shift in (0, 0.5, 1.99, 2.01, 8.9, 10):
        assert spectrum.above(shift) == (values > shift).sum()


def test_whitened_vectors_equal_those_of_a_full_decomposition(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(0, 0.2, (300, 12)) @ rng.normal(0, 1, (12, 12)) + 3).astype(np.float32)
    vectors[7] = vectors[8]
    rows = [(i, v.tolist(), 1, "") for i, v in enumerate(vectors)]
    odd = [None, [], [None] * 12, [math.nan] * 12, [-math.inf] * 12, [0.0] * 5]
    rows += [(1000 + i, v, 1, "") for i, v in enumerate(odd)]
    found = whiten(spark.createDataFrame(rows, SCHEMA)).orderBy("vec_id", "component").collect()
    assert [(r.vec_id, r.component) for r in found] == [(i, c) for i in range(300) for c in range(1, 9)]

    x = np.floor(1024 * vectors.astype(float)).astype(np.int64) + 100_000
    total = x.sum(axis=0)
    centred = x - total / 300
    values, directions = np.linalg.eigh(centred.T @ centred / 300)
    values, directions = values[::-1][:8], directions[:, ::-1][:, :8]
    expected = centred @ directions / np.sqrt(values)
    got = np.array([r.whitened for r in found]).reshape(300, 8)
    assert np.allclose(np.abs((got * expected).sum(axis=0)), 300, rtol=1e-9)
    assert np.allclose(np.abs(got), np.abs(expected), atol=1e-8)
    assert [r.deviation for r in found[::8]] == ((300 * x - total) ** 2).sum(axis=1).tolist()
    assert np.allclose([r.explained for r in found[:8]], values / np.trace(centred.T @ centred / 300))
    assert {r.n for r in found} == {300} and found[0].identity_error < 1e-9


def test_vectors_without_spread(spark):
    assert whiten(spark.createDataFrame([], SCHEMA)).count() == 0
    same = [(i, [0.5, 0.25], 1, "") for i in range(3)]
    assert whiten(spark.createDataFrame(same, SCHEMA)).count() == 0
    line = same + [(None, [1.5, 2.25], 1, "")]
    assert {(r.vec_id, r.component) for r in whiten(spark.createDataFrame(line, SCHEMA)).collect()} == {
        (0, 1), (1, 1), (2, 1), (None, 1)
    }
