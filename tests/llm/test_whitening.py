"""Principal components against NumPy's own, and exact deviations."""

from __future__ import annotations

import numpy as np
import pytest

from decoupling.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, n long, component string"


@pytest.mark.parametrize("size, wanted", [(8, 3), (64, 32), (300, 5)])
def test_eigenvectors_match_a_full_decomposition(size, wanted):
    rng = np.random.default_rng(1)
    rows = rng.normal(size=(2 * size, size)) * np.linspace(3, 1, size)
    matrix = rows.T @ rows / len(rows)
    values, vectors = whitening.leading_eigenvectors(lambda block: matrix @ block, size, wanted)
    true_values, true_vectors = (part[..., ::-1][..., :wanted] for part in np.linalg.eigh(matrix))
    assert np.allclose(values, true_values, rtol=1e-12)
    assert np.allclose(np.abs((vectors * true_vectors).sum(axis=0)), 1, atol=1e-10)
    assert np.linalg.norm(matrix @ vectors - vectors * values, axis=0).max() <= whitening.TOLERANCE * values[0]


def _expected(vectors, k):
    x = np.floor(64 * np.array(vectors, np.float32).astype(float)).astype(np.int64) + 1_000_000
    n, total = len(x), x.sum(axis=0)
    centred = x - total / n
    covariance = centred.T @ centred / n
    values, components = np.linalg.eigh(covariance)
    values, components = values[::-1][:k], components[:, ::-1][:, :k]
    return ((n * x - total) ** 2).sum(axis=1), centred @ components / np.sqrt(values), values / np.trace(covariance)


def test_whitened_rows(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(200, 6)) * [5, 4, 3, 2, 1.5, 1]).round(3).tolist()
    vectors[7] = vectors[3]  # a copy under another id
    odd = [None, [], [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("inf")] * 6, [1.0, 2.0], [1e30] * 6]
    rows = [(i, v, 5, "x") for i, v in enumerate(vectors)] + [(1000 + i, v, None, None) for i, v in enumerate(odd)]
    found = whitening.whitened_vectors(spark.createDataFrame(rows, SCHEMA).repartition(5), 4).collect()
    deviation, whitened, explained = _expected(vectors, 4)
    assert len(found) == 200 * 4
    by_place = {(r.vec_id, r.component): r for r in found}
    signs = [np.sign(by_place[0, k + 1].whitened * whitened[0, k]) for k in range(4)]
    for (i, k), row in by_place.items():
        assert (row.n, row.deviation) == (200, deviation[i])
        assert row.whitened == pytest.approx(signs[k - 1] * whitened[i, k - 1], abs=1e-8)
        assert row.explained == pytest.approx(explained[k - 1], rel=1e-10)
        assert row.identity_error < 1e-9


def test_vectors_without_variance_have_no_rows(spark):
    frame = lambda vectors: spark.createDataFrame([(i, v, 1, "x") for i, v in enumerate(vectors)], SCHEMA)
    assert whitening.whitened_vectors(frame([[1.0, 2.0]] * 3)).count() == 0
    assert whitening.whitened_vectors(frame([])).count() == 0
    line = whitening.whitened_vectors(frame([[0.0, 0.0], [1.0, 1.0], [2.0, 2.0]])).collect()
    assert {r.component for r in line} == {1} and len(line) == 3


def test_deviations_beyond_64_bits_are_null(spark):
    rows = [(0, [0.0, 1.0], 1, "x"), (1, [5e9, 0.0], 1, "x"), (2, [0.0, 0.0], 1, "x")]
    assert {r.deviation for r in whitening.whitened_vectors(spark.createDataFrame(rows, SCHEMA)).collect()} == {None}
