"""Whitening against numpy's eigenvectors, spectra under updates, odd rows."""

import math

import numpy as np
import pytest

from courtline.llm.eigen import Spectrum, rank_one
from courtline.llm.whitening import whiten, whitened_embeddings, whole_entries


@pytest.mark.parametrize("size", [1, 2, 5, 40])
def test_rank_one_change(size):
    rng = np.random.default_rng(size)
    for _ in range(100):
        d, z, rho = np.sort(rng.normal(size=size) * 10 ** rng.uniform(-3, 3)), rng.normal(size=size) * 10 ** rng.uniform(-3, 1, size=size), 10 ** rng.uniform(-3, 3)
        matrix = np.diag(d) + rho * np.outer(z, z)
        values, vectors = rank_one(d, z, rho)
        assert np.abs(values - np.linalg.eigvalsh(matrix)).max() < 1e-12 * np.abs(matrix).max()
        assert np.abs(vectors.T @ vectors - np.eye(size)).max() < 1e-9
        assert np.abs(matrix @ vectors - vectors * values).max() < 1e-10 * np.abs(matrix).max()


def test_spectra_of_repeated_and_flat_vectors():
    rng = np.random.default_rng(3)
    x = np.repeat(rng.integers(-3, 4, size=(60, 9)).astype(float), 3, axis=0)
    x[:, 7] = x[:, 2]  # two equal dimensions and a constant one
    x[:, 8] = 5
    one, other = Spectrum(9), Spectrum(9)
    for k, row in enumerate(x):
        (one if k % 3 else other).add(row)
    one.merge(other)
    one.merge(Spectrum(9))
    scatter = np.cov(x.T, bias=True) * len(x)
    assert one.n == len(x) and np.allclose(one.mean, x.mean(axis=0))
    assert np.allclose(one.vectors * one.values @ one.vectors.T, scatter, atol=1e-9 * scatter.max())


def check(rows, x):
    """Compare rows with a plain computation over the whole-number vectors ``x`` (by id)."""
    table = np.array(list(x.values()), object)
    n, sums = len(table), table.sum(axis=0)
    apart = n * table - sums
    centred = apart.astype(float) / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1], vectors[:, ::-1]
    found = {}
    for r in rows:
        found.setdefault(r.vec_id, {})[r.component] = r
    k = len(next(iter(found.values())))
    assert set(found) == set(x) and all(set(own) == set(range(1, k + 1)) for own in found.values())
    told = np.array([[found[i][c].whitened for c in range(1, k + 1)] for i in x])
    expected = centred @ vectors[:, :k] / np.sqrt(values[:k])
    assert np.abs(told * np.sign((told * expected).sum(axis=0)) - expected).max() < 1e-8
    for place, i in enumerate(x):
        assert {(r.n, r.deviation) for r in found[i].values()} == {(n, int((apart[place] ** 2).sum()))}
    assert np.allclose([found[next(iter(x))][c].explained for c in range(1, k + 1)], values[:k] / values.sum(), rtol=1e-9)
    assert all(r.identity_error < 1e-9 for r in rows)
    return k


def test_embeddings(spark, tiny):
    vectors = {r.vec_id: [math.floor(64 * c) + 1_000_000 for c in r.embedding] for r in spark.read.parquet(f"{tiny}/embeddings.parquet").collect()}
    assert check(whitened_embeddings(spark, tiny).collect(), vectors) == 32


def test_odd_rows(spark):
    rng = np.random.default_rng(5)
    x = {k: [int(v) for v in rng.integers(-50, 50, size=5)] for k in range(90)}
    x |= {k: x[0] for k in range(90, 120)}
    rows = [(k, v, 0.5) for k, v in x.items()] + [(200, None, 0.0), (201, [], 0.0), (202, [1, 2], 0.0)]
    table = spark.createDataFrame(rows, "vec_id long, x array<long>, whitened double").repartition(13)
    assert check(whiten(table).collect(), x) == 5
    assert whiten(table.where("vec_id = 3")).count() == 0
    assert whiten(table.where("vec_id = 0 or vec_id >= 90 and vec_id < 120")).count() == 0
    assert whiten(table.where("false")).count() == 0


def test_unusable_entries_are_null(spark):
    rows = [([0.5, -0.01],), ([1.0, None],), ([math.inf],), ([math.nan],), (None,)]
    found = [r[0] for r in spark.createDataFrame(rows, "embedding array<float>").select(whole_entries()).collect()]
    assert found == [[1_000_032, 999_999], None, None, None, None]
