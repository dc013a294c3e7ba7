"""Whitening against numpy's own eigenvectors, on vectors made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from lakewatch.llm import queries, whitening


def test_inertia_counts_eigenvalues():
    rng = np.random.default_rng(1)
    for size in (1, 2, 9, 40):
        half = rng.normal(size=(size, size))
        matrix = half + half.T
        values = np.linalg.eigvalsh(matrix)
        for shift in rng.normal(size=20) * 3:
            assert whitening.eigenvalues_above(matrix, shift) == (values > shift).sum()


@pytest.mark.parametrize("values", [
    np.arange(1.0, 31), np.r_[np.full(5, 7.0), np.full(25, 1.0)], 0.7 ** np.arange(40.0), 0.1 ** np.arange(12.0),
    np.r_[1e6, np.ones(3), np.zeros(8)], np.ones(6), np.array([3.0])])
def test_leading_eigenpairs(values):
    rng = np.random.default_rng(2)
    turn = np.linalg.qr(rng.normal(size=(len(values), len(values))))[0]
    matrix = (turn * values) @ turn.T
    matrix = (matrix + matrix.T) / 2
    got, vectors = whitening.leading_eigenpairs(matrix, 8)
    expected = np.sort(values[values > 0])[::-1][:8]
    assert np.allclose(got, expected, rtol=1e-9)
    assert np.allclose(vectors.T @ vectors, np.eye(len(got)), atol=1e-12)
    assert np.abs(matrix @ vectors - vectors * got).max() < 1e-13 * values.max() * len(values)


def vectors_table(spark, tmp_path, rows):
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, whitened int").write.parquet(
        str(tmp_path / "embeddings.parquet"))
    return str(tmp_path)


def test_whitened_rows_equal_numpy(spark, tmp_path):
    rng = np.random.default_rng(3)
    base = (rng.normal(size=(300, 20)) @ rng.normal(size=(20, 20))).astype(np.float32)
    rows = [(n, v.tolist(), 1) for n, v in enumerate(base)]
    odd = [(900, None, 1), (901, [*base[0].tolist()[:-1], None], 1),
           (902, [float("nan")] * 20, 1), (903, [float("-inf")] * 20, 1)]
    rows += [rows[0]] * 50 + [(None, base[1].tolist(), None)] + odd
    got = queries.whitened_embeddings(spark, vectors_table(spark, tmp_path, rows)).collect()
    assert len(got) == 351 * 16
    x = np.floor(base.astype(float) * 64).astype(int) + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, vectors = values[::-1], vectors[:, ::-1]
    expected = (x - sums / n) @ vectors / np.sqrt(values)
    signs = {}
    for row in got:
        assert row.n == n and row.identity_error < 1e-9
        if row.vec_id is None:
            continue
        value = expected[row.vec_id, row.component - 1]
        sign = signs.setdefault(row.component, np.sign(value * row.whitened))
        assert abs(row.whitened * sign - value) < 1e-7
        assert row.deviation == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[row.vec_id], sums))
        assert abs(row.explained - values[row.component - 1] / values.sum()) < 1e-9


def test_tables_without_variance_or_rows(spark, tmp_path):
    same = [(n, [0.5, 0.25], 1) for n in range(4)]
    assert queries.whitened_embeddings(spark, vectors_table(spark, tmp_path / "a", same)).count() == 0
    assert queries.whitened_embeddings(spark, vectors_table(spark, tmp_path / "b", [])).count() == 0
    line = [(n, [n / 64, -n / 32], 1) for n in range(4)]
    got = queries.whitened_embeddings(spark, vectors_table(spark, tmp_path / "c", line)).collect()
    assert {r.component for r in got} == {1} and all(abs(r.explained - 1) < 1e-12 for r in got)
    mixed = spark.createDataFrame([([1.0],), ([1.0, 2.0],)], "embedding array<double>")
    with pytest.raises(ValueError, match="entries"):
        whitening.fit_whitening(mixed)


def test_deviations_beyond_a_long_are_null():
    model = whitening.Whitening(1 << 30, np.zeros(2, np.int64), 1.0, np.ones(1), np.ones((2, 1)))
    assert whitening._deviations(np.array([[1, 0], [4, 3]]), model) == [1 << 60, None]
