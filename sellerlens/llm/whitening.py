"""Whitening of embeddings by shifted CholeskyQR.

Centred rows are made orthogonal in a few passes over the data. Each pass adds up
the Gram matrix of the rows as they stand, and its Cholesky factor R turns them by
a triangular solve in the next pass, so no transformed rows are stored. A small
shift keeps the first factorisations sound where directions are nearly or quite
dependent. The product of the factors stands for all rows: its singular values and
vectors are theirs, without the squared condition number of a covariance matrix.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlens.llm.storage import stored

COMPONENTS = 4
# Vectors are compared and fitted as whole multiples of 1 / SCALE.
SCALE = 256
# Passes stop when the rows are orthogonal to this precision.
ORTHOGONAL, MOST_PASSES = 1e-13, 6
# Added to the Gram matrix's diagonal, as a share of its largest value.
LEAST_SHIFT = 1e-12
# Singular values below this share of the largest are rounding noise of dependent directions.
NOISE = 1e-12
_ROWS = 4096


class Whitening(NamedTuple):
    """``count`` distinct vectors with ``sums``; ``components`` in columns, by falling ``variances``, of ``total`` variance."""

    count: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (self.count * x - self.sums) / self.count

    def apply(self, x: np.ndarray) -> np.ndarray:
        """Projections of unit variance; NaN for components without variance."""
        spread = np.where(self.variances > 0, np.sqrt(self.variances), np.nan)
        return self.centred(x) @ self.components / spread

    def deviations(self, x: np.ndarray) -> list[int]:
        """Exact sum of squares of ``count * x - sums`` for each row."""
        away = self.count * x - self.sums
        if len(away) and away.shape[1] * float(np.abs(away).max()) ** 2 >= 2.0**62:
            away = away.astype(object)
        return (away * away).sum(1).tolist()


def whole_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id`` and ``x``: every usable vector in whole multiples of 1 / ``scale``, rounded down.

    Left out are NULL and empty vectors, those with NULL, non-finite or huge components
    (``scale`` times them has to fit 52 bits), and those whose length isn't the commonest.
    """
    scaled = F.transform("embedding", lambda c: c.cast("double") * scale)
    good = vectors.select("vec_id", scaled.alias("x")).where(
        (F.size("x") > 0) & F.forall("x", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < 2.0**52)))
    good = good.select("vec_id", F.transform("x", lambda c: F.floor(c).cast("long")).alias("x"))
    common = good.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return good.where(F.size("x") == (common["size"] if common else 0))


def _rows_of(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _summed(points: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """Add up ``part`` of all rows of ``x``: in each task, then in about the square root of as many, then here."""
    schema = f"total array<{kind}>"

    def add_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for at in range(0, len(batch), _ROWS):
                new = part(_rows_of(batch.column("x").slice(at, _ROWS)))
                total = new if total is None else total + new
        if total is not None:
            yield pa.RecordBatch.from_pydict({"total": [total.ravel().tolist()]})

    def add_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = [_rows_of(batch.column("total")).sum(0) for batch in batches if len(batch)]
        if totals:
            yield pa.RecordBatch.from_pydict({"total": [np.sum(totals, 0).tolist()]})

    few = math.isqrt(points.rdd.getNumPartitions()) + 1
    totals = points.select("x").mapInArrow(add_rows, schema).repartition(few).mapInArrow(add_totals, schema).collect()
    return np.sum([row["total"] for row in totals], 0)


def fit_whitening(points: DataFrame, size: int, components: int = COMPONENTS) -> Whitening:
    """Principal directions of the rows of ``x``, each of which counts once; ``size`` is their length."""
    count, *sums = _summed(points, lambda x: np.concatenate([[len(x)], x.sum(0)]), "long").tolist()
    sums, factors = np.array(sums), []

    def gram(x: np.ndarray) -> np.ndarray:
        turned = ((count * x - sums) / count).T
        for factor in factors:
            turned = np.linalg.solve(factor.T, turned)
        return turned @ turned.T

    for _ in range(MOST_PASSES):
        found = _summed(points, gram).reshape(size, size)
        values, axes = np.linalg.eigh(found)
        # Orthogonal rows have the values 1 and, in dependent directions, 0.
        if not values[-1] or np.minimum(np.abs(values), np.abs(values - 1)).max() <= ORTHOGONAL * size:
            break
        shift = max(11 * size * (size + 1) * np.finfo(float).eps, LEAST_SHIFT) * values[-1]
        factors.append(np.linalg.cholesky(found + shift * np.eye(size)).T)
    # What the last pass still found is taken in as a symmetric root, which also holds for dependent directions.
    product = axes * np.sqrt(np.maximum(values, 0)) @ axes.T
    for factor in reversed(factors):
        product = product @ factor
    _, singular, directions = np.linalg.svd(product)
    singular[singular <= NOISE * singular.max()] = 0
    variances = singular**2 / count
    return Whitening(count, sums, directions[:components].T, variances[:components], float(variances.sum()))


def whitened_vectors(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Each usable vector's place on the first principal components, scaled to unit variance.

    One row per vector and ``component`` (from 1, by falling variance), with
    ``n`` (distinct vectors, each of which shapes the fit once), ``deviation`` (exact
    sum of squares of n times the vector less the sum of all), ``whitened``,
    ``explained`` (share of the variance) and ``identity_error`` (how far the
    covariance of ``whitened`` over the distinct vectors is from the identity).
    ``vectors`` has ``vec_id`` and ``embedding``; see ``whole_vectors`` for those left
    out. Repeated rows are all returned. Components without variance have a NULL
    ``whitened``, and no share if nothing varies. Without usable vectors there are no rows.
    """
    schema = ("vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double")
    good = stored(whole_vectors(vectors))
    points = stored(good.select("x").distinct())
    one = points.first()
    if one is None:
        return vectors.sparkSession.createDataFrame([], schema)
    fit = fit_whitening(points, len(one["x"]), components)
    kept = len(fit.variances)

    def moments(x: np.ndarray) -> np.ndarray:
        rows = np.column_stack([np.ones(len(x)), fit.apply(x)])
        return rows.T @ rows

    sums = _summed(points, moments).reshape(kept + 1, kept + 1) / fit.count
    away = np.abs(sums[1:, 1:] - np.outer(sums[0, 1:], sums[0, 1:]) - np.eye(kept))
    error = None if np.isnan(away).all() else float(np.nanmax(away))
    explained = (fit.variances / fit.total).tolist() if fit.total else [None] * kept

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), _ROWS):
                part = batch.slice(at, _ROWS)
                x = _rows_of(part.column("x"))
                row = np.repeat(np.arange(len(x)), kept)
                yield pa.RecordBatch.from_arrays([
                    part.column("vec_id").take(pa.array(row)), pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(len(row), fit.count)), pa.array(fit.deviations(x), pa.decimal128(38, 0)).take(pa.array(row)),
                    pa.array(fit.apply(x).ravel(), from_pandas=True), pa.array(explained * len(x), pa.float64()),
                    pa.array([error] * len(row), pa.float64())],
                    names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return good.mapInArrow(project, schema)


def whitening_job(spark: SparkSession, root: str) -> DataFrame:
    """Whiten all embeddings. A deviation beyond the range of a long integer becomes NULL."""
    found = whitened_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
    return found.withColumn("deviation", F.expr("try_cast(deviation as long)"))
