import math

import numpy as np
import pytest

from fleetlens.llm import whitening as W

VECTORS = "vec_id long, embedding array<float>"


@pytest.mark.parametrize("matrix", [
    np.random.default_rng(1).normal(size=(40, 40)),
    np.random.default_rng(2).normal(size=(30, 30)) @ np.diag(10.0 ** -np.arange(30)),
    np.eye(12), np.zeros((5, 5)), np.array([[3.0]]), np.diag([2.0, 2.0, 1.0, 0.0]),
    np.kron(np.eye(3), np.random.default_rng(3).normal(size=(6, 6))),
    np.tile(np.random.default_rng(4).normal(size=(16, 1)), 16),
])
def test_directions_of_small_matrices(matrix):
    values, directions = W.principal_directions(np.linalg.qr(matrix, mode="r"))
    want = np.linalg.svd(matrix, compute_uv=False) ** 2
    np.testing.assert_allclose(values, want, rtol=1e-9, atol=1e-13 * max(want[0], 1))
    kept = values > 1e-14 * max(want[0], 1)
    own = directions[kept]
    np.testing.assert_allclose(own @ own.T, np.eye(kept.sum()), atol=1e-8)
    np.testing.assert_allclose(np.linalg.norm(own @ matrix.T, axis=1), np.sqrt(values[kept]), rtol=1e-6, atol=1e-7 * math.sqrt(max(want[0], 1)))


def test_report_equals_plain_decomposition(spark):
    rng = np.random.default_rng(7)
    data = (rng.normal(size=(700, 40)) @ rng.normal(size=(40, 40)) / 9).astype(np.float32)
    rows = [(k, v.tolist()) for k, v in enumerate(data)] + [(3, data[3].tolist()), (None, data[4].tolist())]
    odd = [(900, None), (901, [None] * 40), (902, [math.nan] * 40), (903, [math.inf] + [0.0] * 39), (904, [0.5]), (905, [])]
    got = W.describe_whitening(spark.createDataFrame(rows + odd, VECTORS).repartition(5)).collect()
    x = np.floor(64 * np.array([r[1] for r in rows])).astype(np.int64) + 1_000_000
    n, sums = len(x), x.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    values, vectors = values[::-1], vectors[:, ::-1]
    white = (x - sums / n) @ vectors / np.sqrt(values)
    assert len(got) == n * W.COMPONENTS and {r.n for r in got} == {n}
    for r in got:
        if r.vec_id in (10, 699):
            assert r.deviation == sum(int(v) ** 2 for v in n * x[r.vec_id] - sums)
            assert abs(r.whitened) == pytest.approx(abs(white[r.vec_id, r.component - 1]), abs=1e-6)
            assert r.explained == pytest.approx(values[r.component - 1] / values.sum(), rel=1e-9)
    assert got[0].identity_error < 1e-9


def test_few_and_flat_vectors(spark):
    assert W.describe_whitening(spark.createDataFrame([], VECTORS)).count() == 0
    assert W.describe_whitening(spark.createDataFrame([(1, [1.0, 2.0])] * 3, VECTORS)).count() == 0
    flat = W.describe_whitening(spark.createDataFrame([(1, [1.0, 2.0, 0.0]), (2, [3.0, 2.0, 0.0]), (3, [5.0, 2.0, 0.0])], VECTORS)).collect()
    assert sorted(round(abs(r.whitened), 6) for r in flat) == [0, 1.224745, 1.224745] and {r.explained for r in flat} == {1.0}


def test_deviation_beyond_a_long_is_null():
    assert W._deviations(np.array([[1 << 33, 1], [2, 3]])).to_pylist() == [None, 13]
