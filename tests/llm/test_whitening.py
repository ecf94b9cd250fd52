"""Whitening against numpy's eigenvectors, and the qd solver on matrices with equal and vanishing singular values."""

import numpy as np
import pytest

from syncscope.llm.bidiagonal import bidiagonalise, right_singular_vectors, squared_singular_values
from syncscope.llm.whitening import Whitening, whiten

SCHEMA = "vec_id long, embedding array<float>, component string"


@pytest.mark.parametrize("name", ["plain", "graded", "short", "doubled", "diagonal", "zero", "gap", "one"])
def test_singular_values_and_vectors(name):
    draw = np.random.default_rng(3)
    m = {"plain": draw.normal(size=(90, 30)), "graded": draw.normal(size=(90, 30)) * np.logspace(0, -7, 30),
         "short": draw.normal(size=(9, 30)), "doubled": np.repeat(draw.normal(size=(90, 15)), 2, axis=1),
         "diagonal": np.diag([3.0, 3, 3, 2, 2, 1, 0, 0]), "zero": np.zeros((5, 5)),
         "gap": np.hstack([draw.normal(size=(90, 5)), np.zeros((90, 3)), draw.normal(size=(90, 5))]), "one": draw.normal(size=(9, 1))}[name]
    r = np.zeros((m.shape[1], m.shape[1]))
    triangle = np.linalg.qr(m, mode="r")
    r[:len(triangle)] = triangle
    a, b, right = bidiagonalise(r)
    squares = squared_singular_values(a, b)
    expected = np.linalg.svd(r, compute_uv=False)
    assert np.allclose(np.sqrt(squares), expected, rtol=1e-9, atol=1e-13 * expected[0])
    kept = squares[squares > 1e-20 * max(squares[0], 1e-300)]
    vectors = right_singular_vectors(a, b, kept) @ right.T
    assert np.allclose(vectors @ vectors.T, np.eye(len(kept)), atol=1e-12)
    assert np.allclose(r.T @ (r @ vectors.T), vectors.T * kept, atol=1e-12 * max(squares[0], 1e-300))


def test_whitening_matches_eigenvectors_of_the_covariance(spark):
    draw = np.random.default_rng(1)
    vectors = (draw.normal(size=(400, 12)) * np.linspace(2, 0.1, 12) @ draw.normal(size=(12, 12)) + 5).astype(np.float32)
    rows = [(i, v.tolist(), "k") for i, v in enumerate(vectors)] + [(1000 + i, vectors[0].tolist(), "k") for i in range(300)]
    odd = [None, [], [1.0, 2.0], [None] + [1.0] * 11, [float("nan")] + [1.0] * 11, [float("-inf")] + [1.0] * 11]
    rows += [(2000 + i, v, "k") for i, v in enumerate(odd)] + [(None, vectors[3].tolist(), "k")]
    got = whiten(spark, spark.createDataFrame(rows, SCHEMA), "vec_id", "embedding").collect()
    x = np.floor(vectors.astype(float) * 256).astype(int)
    n, sums = len(x), x.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    assert len(got) == 4 * 701 and {r.vec_id for r in got} == set(range(400)) | set(range(1000, 1300)) | {None}
    for component in range(1, 5):
        e, direction = values[-component], directions[:, -component]
        rows = {r.vec_id: r for r in got if r.component == component}
        expected = (x - sums / n) @ direction / e ** 0.5
        found = np.array([rows[i].whitened for i in range(n)])
        assert np.allclose(found * np.sign(found[0]), expected * np.sign(expected[0]), atol=1e-9)
        assert rows[1000].whitened == pytest.approx(rows[0].whitened) and rows[0].n == n
        assert rows[0].explained == pytest.approx(e / values.sum()) and rows[0].identity_error < 1e-9
        assert all(rows[i].deviation == ((n * x[i] - sums) ** 2).sum() for i in range(n))


def test_tables_without_variation_have_no_components(spark):
    for rows in ([], [(1, [1.0, 2.0], "k")] * 3, [(1, None, "k")]):
        got = whiten(spark, spark.createDataFrame(rows, SCHEMA), "vec_id", "embedding")
        assert got.count() == 0 and got.columns[:2] == ["vec_id", "component"]
    few = whiten(spark, spark.createDataFrame([(1, [1.0, 2.0, 0.0], "k"), (2, [1.0, 4.0, 0.0], "k")], SCHEMA), "vec_id", "embedding").collect()
    assert sorted((r.vec_id, r.component, abs(round(r.whitened, 9)), r.explained) for r in few) == [(1, 1, 1.0, 1.0), (2, 1, 1.0, 1.0)]


def test_deviations_stay_exact_or_become_null():
    model = Whitening(3, [10, -7], np.zeros((0, 2)), np.zeros(0), 0.0)
    big = 10 ** 9
    assert model.deviations(np.array([[4, 5]])) == [(12 - 10) ** 2 + (15 + 7) ** 2]
    assert model.deviations(np.array([[0, -2], [big - 5, 0]])) == [101, (3 * (big - 5) - 10) ** 2 + 49]
    assert model.deviations(np.array([[0, 2 ** 39]])) == [None]
