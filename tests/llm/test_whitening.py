"""Whitening against numpy's singular value decomposition."""

import math

import numpy as np
import pytest

from indicio.llm import whitening

RANDOM = np.random.default_rng(3)
MATRICES = {
    "plain": RANDOM.standard_normal((200, 24)),
    "equal values": np.linalg.qr(RANDOM.standard_normal((20, 20)))[0],
    "diagonal": np.diag([3.0, 3.0, 3.0, 1.0, 1.0]),
    "dependent": RANDOM.standard_normal((50, 3)) @ RANDOM.standard_normal((3, 10)),
    "graded": RANDOM.standard_normal((90, 8)) * 10.0 ** -np.arange(8),
    "one column": RANDOM.standard_normal((5, 1)),
}


@pytest.mark.parametrize("name", MATRICES)
def test_values_and_directions_are_those_of_the_matrix(name):
    matrix = MATRICES[name]
    factor = np.linalg.qr(matrix, "r")
    diagonal, above, v = whitening.bidiagonal(factor)
    values = whitening.squared_singular_values(diagonal, above)
    expected = np.linalg.svd(matrix, compute_uv=False) ** 2
    count = int((expected > expected[0] * 1e-20).sum())
    assert np.allclose(values[:count], expected[:count], rtol=1e-10)
    found = v @ whitening.right_directions(diagonal, above, values[:count])
    assert np.allclose(found.T @ found, np.eye(count), atol=1e-11)
    assert np.allclose(matrix.T @ (matrix @ found), found * values[:count], atol=1e-12 * values[0])


def rows_of(spark, vectors, kind):
    return spark.createDataFrame(list(enumerate(vectors)), f"id long, v array<{kind}>").repartition(5)


def test_whole_numbers_far_from_zero_become_uncorrelated(spark, monkeypatch):
    monkeypatch.setattr(whitening, "MERGED_AT_ONCE", 2)  # several levels of the tree
    vectors = (RANDOM.standard_normal((300, 6)) * [9, 9, 5, 3, 2, 1]).round().astype(int) + 10**9
    rows = rows_of(spark, [*vectors.tolist(), None, [1, 2, None, 4, 5, 6]], "long")
    model = whitening.fit(rows, 4)
    assert model.rows == 300 and model.sums.tolist() == vectors.sum(axis=0).tolist()
    assert whitening.identity_error(rows, model) < 1e-10
    white = {r.id: r.whitened for r in whitening.whiten(rows, model).collect()}
    expected = np.linalg.svd(vectors - vectors.mean(axis=0), full_matrices=False)[0][:, :4] * math.sqrt(300)
    assert np.allclose(np.abs([white[i] for i in range(300)]), np.abs(expected), atol=1e-9)


def test_odd_vectors_are_left_out_and_constant_ones_have_no_component(spark):
    rows = rows_of(spark, [[1.0, 2.0], [1.0, 2.0], None, [], [math.nan, 1.0], [math.inf, 1.0], [None, 1.0]], "double")
    model = whitening.fit(rows, 2)
    assert model.rows == 2 and model.directions.shape == (2, 0) and whitening.identity_error(rows, model) == 0
    assert [r.whitened for r in whitening.whiten(rows, model).collect()] == [[], []]
    assert whitening.fit(rows.limit(0), 2) is None
    with pytest.raises(ValueError):
        whitening.fit(rows_of(spark, [[1.0], [1.0, 2.0]], "double"), 2)
