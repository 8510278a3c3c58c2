import numpy as np
import pytest

from starkit.llm.whitening import (characteristic_polynomial, fit_whitening, identity_error, largest_roots,
                                   polynomial_modulo, roots_above, whiten)


def frame(spark, vectors):
    return spark.createDataFrame([(i, v) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>").repartition(3)


def test_polynomial_of_known_matrices(spark):
    matrix = np.array([[2, 1, 0], [1, 2, 0], [0, 0, 7]], object)  # eigenvalues 1, 3 and 7
    assert characteristic_polynomial(spark, matrix) == [-21, 31, -11, 1]
    assert polynomial_modulo(np.array([[5]], object), 101) == [96, 1]
    assert polynomial_modulo(np.zeros((4, 4), object), 101) == [0, 0, 0, 0, 1]


def test_roots_count_as_often_as_they_occur():
    polynomial = [0, -18, 21, -8, 1]  # x (x - 2) (x - 3) ** 2
    assert [roots_above(polynomial, t) for t in (-1, 0, 1, 2, 3)] == [4, 3, 3, 2, 0]
    assert largest_roots([int(c) for c in np.poly([20, 30, 30, 0])[::-1]], 8) == [29, 29, 19]


@pytest.mark.parametrize("size", [2, 5, 12])
def test_equals_direct_computation(spark, size):
    rng = np.random.default_rng(size)
    data = rng.normal(size=(200, size)) @ rng.normal(size=(size, size)) + 3
    vectors = frame(spark, data.tolist())
    model = fit_whitening(vectors)
    x = np.floor(1024 * data).astype(np.int64) + 100_000
    centred = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(x))
    kept = min(8, size)
    assert np.allclose(model.variances, values[::-1][:kept], rtol=1e-9)
    assert np.allclose(np.abs((model.components * axes.T[::-1][:kept]).sum(axis=1)), 1, atol=1e-12)
    found = {r.vec_id: r for r in whiten(vectors, model).collect()}
    expected = centred @ model.components.T / np.sqrt(values[::-1][:kept])
    assert np.allclose([found[i].whitened for i in range(200)], expected, atol=1e-9)
    sums = x.sum(axis=0)
    assert [found[i].deviation for i in range(200)] == [sum((200 * int(a) - int(b)) ** 2 for a, b in zip(row, sums)) for row in x]
    assert identity_error(whiten(vectors, model), model) < 1e-9


def test_equal_and_missing_variances(spark):
    corners = [[a, b, 5.0, a] for a in (-1.0, 1.0) for b in (-1.0, 1.0)]
    model = fit_whitening(frame(spark, corners))
    assert len(model.components) == 2 and np.allclose(model.shares, [2 / 3, 1 / 3])
    square = fit_whitening(frame(spark, [row[:2] for row in corners]))
    assert np.allclose(square.variances, 1024 ** 2) and np.allclose(square.components @ square.components.T, np.eye(2))


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [None, [1.0, None], [nan, 1.0], [inf, 1.0], [1.0], [], [1.0, 2.0], [1.0, 2.0], [3.0, -2.0], [1e300, 1.0]]
    vectors = frame(spark, rows).selectExpr("*", "'x' AS deviation", "1 AS Whitened_")
    model = fit_whitening(vectors)
    assert model.n == 4 and len(model.components) == 2
    assert {r.vec_id for r in whiten(vectors, model).collect()} == {6, 7, 8, 9}
    for few in (vectors.where("vec_id < 0"), vectors.where("vec_id = 6")):
        alone = fit_whitening(few)
        assert len(alone.components) == 0 and identity_error(whiten(few, alone), alone) == 0
        assert whiten(few, alone).count() == alone.n
