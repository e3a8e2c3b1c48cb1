"""Whiten vectors: centre them, turn them to their principal directions and scale each to unit variance.

Spark sums the vectors and their centred products; what remains is one matrix
of the vectors' own dimensions, whatever the number of rows.  It is factored by
Cholesky's method, always going on with the largest remaining variance, and the
columns of that triangular factor are then rotated against each other until
all are at right angles (one-sided Jacobi).  Their squared lengths are the
variances along the components, their directions the components themselves.
Small variances come out as precisely as large ones, because the matrix is never
squared or reduced to another form.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from campuscard.session import ship_package

EPSILON = np.finfo(float).eps


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """``factor`` with ``factor @ factor.T`` equal to a symmetric matrix without negative eigenvalues.

    Its columns are as many as the matrix has independent ones; with its rows
    in the order in which they were chosen, it is triangular.
    """
    left, size = matrix.astype(float).copy(), len(matrix)
    columns, least = [], size * EPSILON * max(float(np.diag(matrix).max(initial=0.0)), 0.0)
    open_rows = np.ones(size, dtype=bool)
    while open_rows.any():
        pivot = int(np.argmax(np.where(open_rows, np.diag(left), -np.inf)))
        if left[pivot, pivot] <= least:
            break
        column = np.where(open_rows, left[:, pivot] / np.sqrt(left[pivot, pivot]), 0.0)
        columns.append(column)
        left -= np.outer(column, column)
        open_rows[pivot] = False
    return np.array(columns).reshape(-1, size).T


def rotated(factor: np.ndarray, most: int = 60) -> np.ndarray:
    """The factor with its columns rotated in pairs until all are at right angles, longest first."""
    columns = factor.T.copy()
    for _ in range(most):
        worst = 0.0
        for i in range(len(columns) - 1):
            for j in range(i + 1, len(columns)):
                a, b, both = columns[i] @ columns[i], columns[j] @ columns[j], columns[i] @ columns[j]
                if abs(both) <= EPSILON * np.sqrt(a * b):
                    continue
                worst = max(worst, abs(both) / np.sqrt(a * b))
                slope = (b - a) / (2 * both)
                tangent = (1.0 if slope >= 0 else -1.0) / (abs(slope) + np.hypot(1.0, slope))
                cosine = 1 / np.hypot(1.0, tangent)
                columns[i], columns[j] = (cosine * (columns[i] - tangent * columns[j]),
                                          cosine * (columns[j] + tangent * columns[i]))
        if worst <= 1e-15 * len(factor):
            break
    return columns[np.argsort(-(columns ** 2).sum(axis=1), kind="stable")].T


@dataclass
class Whitening:
    """``count`` vectors had these ``sums``; ``components`` has one unit column per variance, largest first."""

    count: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float = 0.0

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.sums / max(1, self.count)) @ self.components / np.sqrt(self.variances)


def usable(vectors: DataFrame, vector_col: str) -> DataFrame:
    """Rows whose vector is not null and holds finite numbers only."""
    bad = F.exists(vector_col, lambda x: x.isNull() | F.isnan(x.cast("double")) | (F.abs(x.cast("double")) == float("inf")))
    return vectors.where(F.col(vector_col).isNotNull() & ~bad)


def _matrices(column: pa.Array, size: int) -> np.ndarray:
    """Vectors as rows of a matrix; shorter ones end in zeros."""
    lengths = pc.list_value_length(column).to_numpy(zero_copy_only=False)
    matrix = np.zeros((len(column), size))
    matrix[np.arange(size) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return matrix


def _sums(rows: DataFrame, size: int, of: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum over all rows of what ``of`` gives for a matrix of them; tasks add up first, then Spark."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            part = of(_matrices(batch.column(0), size)).ravel()
            total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["at", "value"])

    found = rows.mapInArrow(add, "at long, value double").groupBy("at").agg(F.sum("value").alias("value")).toPandas()
    return found.sort_values("at")["value"].to_numpy()


def fit_whitening(vectors: DataFrame, vector_col: str = "embedding", most: int | None = None) -> Whitening:
    """Learn from all usable vectors; keep the ``most`` strongest components (all, if null).

    Null vectors and those with null or non-finite numbers take no part.
    Vectors shorter than the longest count as ending in zeros.  Directions
    without variance are no components, so a single vector, equal vectors or an
    empty table have none.  Repeated rows count each time.
    """
    ship_package(vectors.sparkSession)
    rows = usable(vectors, vector_col).select(F.col(vector_col).cast("array<double>").alias("vector"))
    count, size = rows.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    if not count or not size:
        return Whitening(count, np.zeros(size or 0), np.zeros((size or 0, 0)), np.zeros(0), 0.0)
    sums = _sums(rows, size, lambda x: x.sum(axis=0))
    mean = sums / count

    def products(x: np.ndarray) -> np.ndarray:
        return (x - mean).T @ (x - mean)

    covariance = _sums(rows, size, products).reshape(size, size) / count
    columns = rotated(pivoted_cholesky(covariance))
    variances = (columns ** 2).sum(axis=0)
    kept = np.flatnonzero(variances > size * EPSILON * variances.max(initial=0.0))[:most]
    found = Whitening(count, sums, columns[:, kept] / np.sqrt(variances[kept]), variances[kept],
                      float(np.trace(covariance)))
    if len(kept):
        moments = _sums(rows, size, lambda x: np.vstack([found.apply(x).sum(axis=0), found.apply(x).T @ found.apply(x)]))
        moments = moments.reshape(-1, len(kept)) / count
        found.identity_error = float(np.abs(moments[1:] - np.outer(moments[0], moments[0]) - np.eye(len(kept))).max())
    return found


def whiten(vectors: DataFrame, fit: Whitening, vector_col: str = "embedding", result_col: str = "whitened") -> DataFrame:
    """The usable rows of ``vectors`` with their ``whitened`` vector, one number per component.

    Other columns stay; one named like the result is replaced.
    """
    ship_package(vectors.sparkSession)
    kept = [f for f in vectors.schema.fields if f.name != result_col]
    names = [f.name for f in kept]
    size, width = len(fit.sums), len(fit.variances)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = fit.apply(_matrices(batch.column("vector of numbers"), size))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in names), pa.ListArray.from_arrays(
                    pa.array(np.arange(len(batch) + 1) * width, pa.int32()), pa.array(found.ravel()))],
                names=[*names, result_col])

    rows = usable(vectors, vector_col).select(
        *names, F.col(vector_col).cast("array<double>").alias("vector of numbers"))
    return rows.mapInArrow(run, T.StructType([*kept, T.StructField(result_col, T.ArrayType(T.DoubleType()))]))
