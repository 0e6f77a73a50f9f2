"""Whitening of embeddings along the principal axes of their covariance.

Each partition keeps the eigendecomposition of its own scatter up to date, vector by vector
(see ``eigen``).  The partitions' spectra are merged in groups, by the same rank-one updates.  A
pass over all vectors then projects them on the axes found and sums up what is left
between these (Rayleigh-Ritz), which gives the axes to double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.eigen import EPS, Spectrum
from courtline.llm.shared import settle
from courtline.sources.tables import read_table

#: Spectra merged in one task.
TOGETHER = 8
SPECTRUM = "n long, mean array<double>, values array<double>, vectors array<double>"
WHITENED = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def whole_entries(vector: str = "embedding", scale: int = 64, shift: int = 1_000_000) -> Column:
    """floor(scale * c) + shift of each entry c; null where the vector is, or where an entry is null or not finite."""
    finite = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))
    return F.when(F.forall(vector, lambda c: finite(c.cast("double"))), F.transform(vector, lambda c: F.floor(c.cast("double") * scale) + shift))


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("x").flatten().to_numpy().reshape(batch.num_rows, -1)


def _sums(rows: DataFrame) -> tuple[int, np.ndarray]:
    """Number of vectors and exact sum of each dimension."""

    def add(batches):
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_pydict({"place": np.arange(len(batch.column("x")[0])), "n": pa.repeat(batch.num_rows, len(batch.column("x")[0])), "total": _matrix(batch).sum(axis=0)})

    found = rows.mapInArrow(add, "place long, n long, total long").groupBy("place").agg(F.sum("n"), F.sum("total")).orderBy("place").collect()
    return found[0][1], np.array([x[2] for x in found], "i8")


def principal_axes(rows: DataFrame, n: int, sums: np.ndarray) -> np.ndarray:
    """Eigenvectors (columns, largest eigenvalue first) of the covariance, by merged rank-one updates."""
    size, origin = len(sums), sums // n

    def pack(spectrum: Spectrum) -> pa.RecordBatch:
        parts = [spectrum.mean], [spectrum.values], [spectrum.vectors.reshape(-1)]
        return pa.RecordBatch.from_arrays([pa.array([spectrum.n], pa.int64()), *(pa.array(x, pa.list_(pa.float64())) for x in parts)], ["n", "mean", "values", "vectors"])

    def fit(batches: Iterator[pa.RecordBatch]):
        spectrum = Spectrum(size)
        for batch in batches:
            for x in (_matrix(batch) - origin).astype(float) if batch.num_rows else ():
                spectrum.add(x)
        if spectrum.n:
            yield pack(spectrum)

    def merge(batches: Iterator[pa.RecordBatch]):
        whole = Spectrum(size)
        for batch in batches:
            for row in batch.to_pylist():
                part = Spectrum(size)
                part.n, part.mean, part.values, part.vectors = row["n"], np.array(row["mean"]), np.array(row["values"]), np.array(row["vectors"]).reshape(size, size)
                whole.merge(part)
        if whole.n:
            yield pack(whole)

    level = settle(rows.mapInArrow(fit, SPECTRUM), "spectra")
    while (left := level.count()) > 1:
        level = settle(level.repartition(-(-left // TOGETHER)).mapInArrow(merge, SPECTRUM), "spectra")
    return np.array(level.first().vectors).reshape(size, size)[:, ::-1]


def projected_covariance(rows: DataFrame, n: int, sums: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Covariance of the centred vectors' projections on ``axes``."""

    def add(batches):
        total = np.zeros((axes.shape[1],) * 2)
        for batch in batches:
            if batch.num_rows:
                told = (n * _matrix(batch) - sums) / n @ axes
                total += told.T @ told
        yield pa.RecordBatch.from_pydict({"cell": np.arange(total.size), "value": total.reshape(-1)})

    cells = rows.mapInArrow(add, "cell long, value double").groupBy("cell").agg(F.sum("value")).orderBy("cell").collect()
    return np.array([x[1] for x in cells]).reshape((axes.shape[1],) * 2) / n


def whiten(vectors: DataFrame, components: int = 32) -> DataFrame:
    """Project vectors (``vec_id``, ``x``: array of long) on their first principal components, each scaled to variance 1.

    Returns for each vector and component: ``n`` (vectors in all), ``deviation`` (sum over dimensions
    of (n*x - sum)^2), ``whitened``, ``explained`` (share of the variance) and ``identity_error`` (largest
    difference of the result's covariance from the identity).  Null and empty vectors, and those
    with another length than most (of equally many, the longest), are left out; repeated rows count as often as they
    come.  Components without variance are left out too, so equal vectors, one vector or
    none give no rows.  The driver holds a matrix of the vectors' length squared.
    """
    rows = settle(vectors.selectExpr("cast(vec_id as long) vec_id", "x").where("size(x) > 0"), "whole-vectors")
    length = rows.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    if length is None:
        return rows.sparkSession.createDataFrame([], WHITENED)
    rows = rows.where(F.size("x") == length[0])
    n, sums = _sums(rows)
    axes = principal_axes(rows, n, sums)
    found, turn = np.linalg.eigh(projected_covariance(rows, n, sums, axes))
    axes = (axes @ turn)[:, ::-1]
    axes, _ = np.linalg.qr(axes)
    covariance = projected_covariance(rows, n, sums, axes)
    variance = np.diag(covariance)
    explained = variance / variance.sum() if variance.sum() else variance
    k = min(components, int((variance > 16 * len(sums) * EPS * variance.max()).sum()))
    scale = np.sqrt(variance[:k])
    error = float(np.abs(covariance[:k, :k] / np.outer(scale, scale) - np.eye(k)).max(initial=0))

    def project(batches):
        for batch in batches:
            if not (batch.num_rows and k):
                continue
            apart = n * _matrix(batch) - sums
            exact = apart if float(np.abs(apart).max()) ** 2 * len(sums) < 2**62 else apart.astype(object)
            told = apart / n @ axes[:, :k] / scale
            row = np.repeat(np.arange(batch.num_rows), k)
            columns = [batch.column("vec_id").take(pa.array(row)), pa.array(np.tile(np.arange(1, k + 1, dtype="i4"), batch.num_rows)), pa.repeat(n, len(row)),
                       pa.array((exact * exact).sum(axis=1)[row], pa.int64()), pa.array(told.reshape(-1)), pa.array(np.tile(explained[:k], batch.num_rows)), pa.repeat(error, len(row))]
            yield pa.RecordBatch.from_arrays(columns, [x.split()[0] for x in WHITENED.split(", ")])

    return rows.mapInArrow(project, WHITENED)


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All embeddings, in 64ths, whitened along their first 32 principal components."""
    return whiten(read_table(spark, sf_dir, "embeddings").select("vec_id", whole_entries().alias("x")))
