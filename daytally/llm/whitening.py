"""Embedding vectors on their principal components, each scaled to variance one.

Entries are taken as integers on a fixed grid, so counts and sums are exact.  Spark adds
up the sums and the centred products of all vectors; what reaches the driver has the
size of one vector or of one matrix of its dimensions, whatever the number of rows.
There the covariance matrix becomes tridiagonal by Householder reflections, counts of
sign changes enclose its largest eigenvalues, and inverse iteration finds their vectors.
The components then go to all tasks, which project their own rows.

Vectors that are null, hold a null or non-finite entry, or have another length than
most vectors, are left out.  Repeated rows count as often as they occur.  Without a
vector the result is empty.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COMPONENTS = 8
#: An entry c is stored as floor(SCALE * c) + SHIFT.
SCALE, SHIFT = 1024, 100_000
#: Entries beyond this are taken as this, so that sums stay within 64 bits.
LARGEST = 2**31
#: Vectors multiplied at once.
CHUNK = 8192
#: Shares of the total variance up to this are rounding errors, not components.
NO_VARIANCE = 1e-13
EPSILON = np.finfo(np.float64).eps


def grid_vectors(column: pa.Array, dims: int) -> tuple[np.ndarray, np.ndarray]:
    """(rows that hold a usable vector, those vectors as integers, one per row)."""
    rows = np.flatnonzero(column.value_lengths().fill_null(-1).to_numpy(zero_copy_only=False) == dims)
    flat = column.take(pa.array(rows)).flatten().cast(pa.float64())
    values = flat.to_numpy(zero_copy_only=False).reshape(-1, dims)
    whole = np.isfinite(values).all(axis=1)
    on_grid = np.clip(np.floor(SCALE * values[whole]), -LARGEST, LARGEST).astype(np.int64) + SHIFT
    return rows[whole], on_grid


def _totals(vectors: DataFrame, column: str, dims: int, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of ``measure`` over all vectors.  It maps an array of vectors to one flat
    array; each task adds up its own and sends one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            _, found = grid_vectors(batch.column(0), dims)
            for low in range(0, len(found), CHUNK):
                part = measure(found[low : low + CHUNK])
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["at", "value"])

    parts = vectors.select(column).mapInArrow(run, f"at long, value {kind}")
    rows = parts.groupBy("at").agg(F.sum("value").alias("value")).collect()
    return np.array([r["value"] for r in sorted(rows, key=lambda r: r["at"])])


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """(diagonal, entries beside it, reflections) of a symmetric matrix.  Reflection k
    leaves the first k + 1 places as they are."""
    work = matrix.astype(np.float64)
    reflections = []
    for k in range(len(work) - 2):
        mirror = work[k + 1 :, k].copy()
        mirror[0] += np.copysign(np.linalg.norm(mirror), mirror[0])
        size = np.linalg.norm(mirror)
        if size > 0:
            mirror /= size
            work[k + 1 :, k:] -= 2 * np.outer(mirror, mirror @ work[k + 1 :, k:])
            work[k:, k + 1 :] -= 2 * np.outer(work[k:, k + 1 :] @ mirror, mirror)
        reflections.append(mirror)
    return np.diag(work).copy(), np.diag(work, -1).copy(), reflections


def count_below(diagonal: np.ndarray, beside: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """How many eigenvalues lie below each limit: the negative pivots of the shifted
    tridiagonal matrix (Sturm's count)."""
    tiny = np.finfo(np.float64).tiny / EPSILON
    pivot = diagonal[0] - limits
    below = (pivot < 0).astype(int)
    for entry, square in zip(diagonal[1:], beside**2, strict=True):
        pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
        pivot = entry - limits - square / pivot
        below += pivot < 0
    return below


def largest_eigenvalues(diagonal: np.ndarray, beside: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues, falling, by halving intervals down to the last bit."""
    reach = np.abs(np.concatenate([[0], beside])) + np.abs(np.concatenate([beside, [0]]))
    low, high = np.full(count, (diagonal - reach).min()), np.full(count, (diagonal + reach).max())
    wanted = len(diagonal) - np.arange(count)  # eigenvalues up to and with the one sought
    while True:
        middle = (low + high) / 2
        if ((middle <= low) | (middle >= high)).all():
            return middle
        above = count_below(diagonal, beside, middle) >= wanted
        low, high = np.where(above, low, middle), np.where(above, middle, high)


def principal_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """(eigenvalues, unit eigenvectors as columns) of the ``count`` largest eigenvalues."""
    diagonal, beside, reflections = tridiagonal(matrix)
    values = largest_eigenvalues(diagonal, beside, count)
    full = np.diag(diagonal) + np.diag(beside, 1) + np.diag(beside, -1)
    norm = np.abs(full).sum(axis=0).max() or 1.0
    start = np.random.default_rng(0)
    vectors = np.zeros((len(diagonal), count))
    cluster = 0
    for k, value in enumerate(values):
        # Vectors of eigenvalues this close are not orthogonal by themselves.
        if k and values[k - 1] - value > 1e-3 * norm:
            cluster = k
        near = vectors[:, cluster:k]
        shifted = full - (value + 2 * EPSILON * norm * (1 + k - cluster)) * np.eye(len(full))
        vector = start.standard_normal(len(full))
        for _ in range(5):
            vector = np.linalg.solve(shifted, vector / np.linalg.norm(vector))
            for _ in range(2):
                vector -= near @ (near.T @ vector)
        vectors[:, k] = vector / np.linalg.norm(vector)
    for k in reversed(range(len(reflections))):
        vectors[k + 1 :] -= 2 * np.outer(reflections[k], reflections[k] @ vectors[k + 1 :])
    return values, vectors


def squared_deviations(scaled: np.ndarray) -> list[Decimal]:
    """The exact sum of squares of each row of integers, however large."""
    high, low = scaled >> 26, scaled & (2**26 - 1)
    parts = [(high * high).sum(axis=1), (high * low).sum(axis=1), (low * low).sum(axis=1)]
    return [Decimal((a << 52) + (b << 27) + c) for a, b, c in zip(*(p.tolist() for p in parts), strict=True)]


def whiten(vectors: DataFrame, id_col: str = "vec_id", column: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """One row per usable vector and component: the id, ``component`` (from 1, by falling
    variance), ``n`` (usable vectors), ``deviation`` (n squared times the squared distance
    from the mean, exact), ``whitened``, ``explained`` (the component's share of all
    variance) and ``identity_error`` (the largest entry in which the covariance of the
    whitened values differs from the identity matrix).

    There are as many components as asked for, or as dimensions if those are fewer.  A
    component without variance has a null ``whitened`` value and no part in the error.
    """
    id_type = vectors.schema[id_col].dataType.simpleString()
    schema = (f"`{id_col}` {id_type}, component int, n long, deviation decimal(38,0), whitened double, "
              "explained double, identity_error double")
    spark = vectors.sparkSession
    lengths = vectors.where(F.size(column) > 0).groupBy(F.size(column).alias("dims")).count()
    most = lengths.orderBy(F.desc("count"), F.desc("dims")).first()
    if most is None:
        return spark.createDataFrame([], schema)
    dims = most["dims"]
    sums = _totals(vectors, column, dims, lambda x: np.concatenate([[len(x)], x.sum(axis=0)]), "long")
    if not len(sums) or not sums[0]:
        return spark.createDataFrame([], schema)
    n, sums = int(sums[0]), sums[1:]
    mean = sums / n

    def products(x: np.ndarray) -> np.ndarray:
        centred = x - mean
        return (centred.T @ centred).ravel()

    covariance = _totals(vectors, column, dims, products, "double").reshape(dims, dims) / n
    covariance = (covariance + covariance.T) / 2
    count = min(components, dims)
    values, axes = principal_components(covariance, count)
    total = float(np.trace(covariance))
    varied = values > NO_VARIANCE * total
    scaled_axes = axes / np.sqrt(np.where(varied, values, np.inf))

    def whitened_moments(x: np.ndarray) -> np.ndarray:
        found = (x - mean) @ scaled_axes
        return np.concatenate([found.sum(axis=0), (found.T @ found).ravel()])

    moments = _totals(vectors, column, dims, whitened_moments, "double") / n
    left = moments[:count]
    difference = moments[count:].reshape(count, count) - np.outer(left, left) - np.eye(count)
    error = float(np.abs(difference[np.ix_(varied, varied)]).max()) if varied.any() else None
    explained = [float(v) / total if total else 0.0 for v in values]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = grid_vectors(batch.column(1), dims)
            for low in range(0, len(rows), CHUNK):
                part = found[low : low + CHUNK]
                ids = batch.column(0).take(pa.array(np.repeat(rows[low : low + CHUNK], count)))
                deviation = pa.array(squared_deviations(n * part - sums), pa.decimal128(38, 0))
                white = ((part - mean) @ scaled_axes).ravel()
                size = len(white)
                yield pa.RecordBatch.from_arrays([
                    ids, pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(part))),
                    pa.array(np.full(size, n)), deviation.take(pa.array(np.repeat(np.arange(len(part)), count))),
                    pa.array(white, mask=np.tile(~varied, len(part))), pa.array(np.tile(explained, len(part))),
                    pa.array([error] * size, pa.float64()),
                ], [id_col, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.select(id_col, column).mapInArrow(project, schema)
