import numpy as np
import pytest

from airshed.llm.whitening import eigenvalues_below, fit, identity_error, leading_components, whiten


def table(spark, vectors, first=0):
    return spark.createDataFrame([(first + i, v, "x") for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, n string")


def test_equals_a_full_decomposition(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(0, 0.1, (700, 12)) * np.linspace(3, 0.2, 12) @ np.linalg.qr(rng.normal(size=(12, 12)))[0] + 5
    odd = [None, [0.1, None], [float("nan")] * 12, [float("inf")] * 12]
    data = table(spark, vectors.tolist()).union(table(spark, odd, 900)).repartition(5)
    fitted = fit(data, 8)
    found = {(r.vec_id, r.component): r for r in whiten(data, fitted).collect()}
    assert len(found) == 700 * 8

    x = np.floor(1024 * vectors).astype(np.int64) + 100_000
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    expected = (x - x.mean(axis=0)) @ axes / np.sqrt(values)
    for c in range(8):
        column = np.array([found[i, c + 1].whitened for i in range(700)])
        sign = np.sign(column @ expected[:, c])
        assert np.abs(column - sign * expected[:, c]).max() < 1e-9
        assert found[3, c + 1].explained == pytest.approx(values[c] / values.sum(), rel=1e-10)
    sums = [int(s) for s in x.sum(axis=0)]
    assert all(found[i, 1].deviation == sum((700 * int(a) - s) ** 2 for a, s in zip(x[i], sums, strict=True)) for i in range(700))
    assert identity_error(data, fitted) < 1e-10


def test_counts_and_equal_eigenvalues():
    rng = np.random.default_rng(5)
    turn = np.linalg.qr(rng.normal(size=(9, 9)))[0]
    known = np.array([7, 7, 7, 3, 3 - 1e-9, 1, 0.5, 0, 0])
    matrix = turn @ np.diag(known) @ turn.T
    matrix = (matrix + matrix.T) / 2
    assert [eigenvalues_below(matrix, s) for s in (-1, 0.2, 0.7, 2, 3 - 5e-10, 5, 8)] == [0, 2, 3, 4, 5, 6, 9]
    assert eigenvalues_below(np.array([[0.0, 1.0], [1.0, 0.0]]), 0) == 1
    values, axes = leading_components(matrix, 9)
    assert np.allclose(values, known[:7], atol=1e-10)
    assert np.allclose(axes.T @ axes, np.eye(7), atol=1e-9) and np.allclose(matrix @ axes, axes * values, atol=1e-9)


def test_large_entries_stay_exact(spark):
    vectors = [[3e9, 1.0], [-3e9, 2.0], [1.0]]
    data = table(spark, vectors)
    fitted = fit(data, 2, scale=1)
    rows = whiten(data, fitted).collect()
    assert {r.deviation for r in rows if r.vec_id == 0} == {None} and identity_error(data, fitted) < 1e-6
    assert {r.deviation for r in rows if r.vec_id == 2} == {13}  # (3 * 1 - 1)^2 + (3 * 0 - 3)^2


@pytest.mark.parametrize("vectors", [[], [[0.5, 0.25]], [[0.5, 0.25]] * 4, [[]], [None]])
def test_nothing_varies(spark, vectors):
    data = table(spark, vectors)
    assert fit(data) is None
    assert whiten(data, None).collect() == []
