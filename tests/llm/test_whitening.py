import math

import numpy as np
import pytest

from rollcall.llm.spectrum import count_above, leading, tridiagonal
from rollcall.llm.whitening import whiten

RANDOM = np.random.default_rng(3)
SCHEMA = "vec_id long, embedding array<float>, n string, component string"


def test_leading_values_of_hard_matrices():
    turned = np.linalg.qr(RANDOM.standard_normal((12, 12)))[0]
    thin = RANDOM.standard_normal((20, 3))
    for matrix in (
        np.cov(RANDOM.standard_normal((40, 90))), np.eye(6), np.diag([5, 5 * (1 + 1e-12), 5, 1, 0.0]), thin @ thin.T, np.array([[2.0]]),
        turned @ np.diag([9, 9, 9, 4, 4, 1, 1, 1, 1, 0.5, 1e-3, 0]) @ turned.T,
    ):
        matrix = (matrix + matrix.T) / 2
        values, vectors = leading(matrix, 8)
        true = np.linalg.eigvalsh(matrix)[::-1]
        assert len(values) == min(8, (true > 1e-10 * true.sum()).sum())
        np.testing.assert_allclose(values, true[: len(values)], atol=1e-12 * true.sum())
        np.testing.assert_allclose(vectors @ vectors.T, np.eye(len(values)), atol=1e-12)
        np.testing.assert_allclose(matrix @ vectors.T, vectors.T * values, atol=1e-12 * true.sum())
        for shift in (true[0] + 1, true.mean() + 1e-6, -1.0):
            assert count_above(tridiagonal(matrix), shift) == (true > shift).sum()
    assert len(leading(np.zeros((3, 3)), 2)[0]) == 0


def test_whitened_rows(spark):
    vectors = (RANDOM.standard_normal((700, 12)) * np.linspace(0.1, 2, 12) + 40).astype(np.float32)
    rows = [(i, v.tolist(), "x", "y") for i, v in enumerate(vectors)]
    # Made-up rows that cannot be used, and one that is there twice.
    odd = [(900, None, "x", "y"), (901, [None] + [1.0] * 11, "x", "y"), (902, [math.nan] * 12, "x", "y"), (903, [math.inf] * 12, "x", "y"), (904, [], "x", "y")]
    got = whiten(spark.createDataFrame(rows + odd + [(0, rows[0][1], "x", "y")], SCHEMA).repartition(5), 4).toPandas()
    x = np.floor(1024 * np.vstack([vectors, vectors[:1]]).astype(float)).astype(np.int64) + 100_000
    n, total = len(x), x.sum(axis=0)
    around = x - total / n
    values, directions = np.linalg.eigh(around.T @ around / n)
    values, directions = values[::-1], directions[:, ::-1]
    assert len(got) == n * 4 and set(got.n) == {n} and got.identity_error.max() < 1e-9
    for row in got.itertuples():
        i, k = row.vec_id, row.component - 1
        assert row.deviation == ((n * x[i] - total) ** 2).sum()
        assert abs(row.whitened) == pytest.approx(abs(around[i] @ directions[:, k]) / values[k] ** 0.5, abs=1e-8)
        assert row.explained == pytest.approx(values[k] / values.sum(), rel=1e-9)


def test_no_vectors_and_equal_vectors(spark):
    assert whiten(spark.createDataFrame([], SCHEMA)).collect() == []
    assert whiten(spark.createDataFrame([(1, [1.0, 2.0], "", "")] * 3, SCHEMA)).collect() == []
    with pytest.raises(ValueError, match="lengths"):
        whiten(spark.createDataFrame([(1, [1.0, 2.0], "", ""), (2, [1.0], "", "")], SCHEMA).coalesce(1).repartition(2, "vec_id")).collect()
