"""Whitened embeddings against a direct solution on small rows."""

import numpy as np
import pytest

from creditlake.llm import whitening


def _direct(vectors):
    x = np.unique(np.floor(64 * np.array(vectors)), axis=0)
    centred = x - x.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(x))
    return x, values[::-1], directions[:, ::-1]


def test_whitening_matches_a_direct_solution(spark, tmp_path):
    random = np.random.default_rng(3)
    vectors = (random.standard_normal((120, 20)) * np.linspace(3, 0.2, 20)).tolist()
    odd = [None, [], [None] * 20, [float("nan")] + [0.0] * 19, [float("-inf")] + [0.0] * 19]
    rows = [(i, v, "x") for i, v in enumerate(vectors + vectors[:40] + odd)]
    spark.createDataFrame(rows, "vec_id long, embedding array<double>, n string").write.parquet(str(tmp_path / "embeddings.parquet"))
    found = whitening.whitened_embeddings(spark, str(tmp_path)).toPandas()
    x, values, directions = _direct(vectors)
    assert len(found) == 160 * 16 and set(found.n) == {len(x)}
    assert found.identity_error.max() < 1e-12
    assert np.allclose(found.groupby("component").explained.first(), values[:16] / values.sum(), rtol=1e-12)
    table = found.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    whole = np.floor(64 * np.array(vectors + vectors[:40]))
    expected = (whole - x.mean(axis=0)) @ directions[:, :16] / np.sqrt(values[:16])
    assert np.allclose(table * np.sign((table * expected).sum(axis=0)), expected, atol=1e-9)
    exact = [sum((len(x) * int(a) - int(s)) ** 2 for a, s in zip(row, x.sum(axis=0))) for row in whole]
    assert found.groupby("vec_id").deviation.first().tolist() == exact


@pytest.mark.parametrize("rows", [[], [[1.0, 2.0]] * 3, [None]])
def test_vectors_without_variance_have_no_components(spark, rows):
    table = spark.createDataFrame([(i, v) for i, v in enumerate(rows)], "id long, v array<float>")
    assert whitening.whiten(table, "id", "v").count() == 0


def test_deviation_is_null_where_a_long_cannot_hold_it(spark):
    table = spark.createDataFrame([(1, [0.0, 0.0]), (2, [1e9, 0.0])], "id long, v array<double>")
    assert [(r.component, r.deviation) for r in whitening.whiten(table, "id", "v").collect()] == [(1, None)] * 2


@pytest.mark.parametrize("size, k", [(300, 16), (40, 16), (6, 6)])
def test_eigenvectors_reach_double_precision(size, k):
    random = np.random.default_rng(1).standard_normal((size, 2 * size))
    matrix = random @ random.T / size
    values, vectors = whitening.leading_eigenvectors(lambda columns: matrix @ columns, size, k)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:k], rtol=1e-12)
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-12 * values[0]
