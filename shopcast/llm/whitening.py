"""Whitening embeddings: their leading principal components, each scaled to variance one.

The covariance is summed over centred vectors in the tasks. A matrix of the embedding's width, whatever the number of
rows, then goes to the driver: Householder reflections make it tridiagonal, Sturm counts bisect its largest eigenvalues
and inverse iteration finds their vectors, kept orthogonal where eigenvalues lie close. The projection runs in the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopcast.llm.vectors import in_steps, matrix, sound_vectors
from shopcast.session import materialize
from shopcast.sources.tables import table

COMPONENTS = 4
CLOSE = 1e-3  # eigenvalues nearer than this share of the largest are made orthogonal to each other
TINY = np.finfo(float).eps


def tridiagonal(a: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(diagonal, subdiagonal, Q) with a = Q T Q' for symmetric ``a``, by Householder reflections."""
    a, n = a.copy(), len(a)
    q = np.eye(n)
    for i in range(n - 2):
        u = a[i + 1 :, i].copy()
        length = np.linalg.norm(u)
        if np.linalg.norm(u[1:]) == 0:
            continue
        u[0] += np.copysign(length, u[0])
        u /= np.linalg.norm(u)
        a[i + 1 :] -= 2 * np.outer(u, u @ a[i + 1 :])
        a[:, i + 1 :] -= 2 * np.outer(a[:, i + 1 :] @ u, u)
        q[:, i + 1 :] -= 2 * np.outer(q[:, i + 1 :] @ u, u)
    return np.diag(a).copy(), np.diag(a, -1).copy(), q


def above(diagonal: np.ndarray, beside: np.ndarray, x: float) -> int:
    """How many eigenvalues are larger than ``x``, from the signs of a Sturm sequence."""
    count, pivot, least = 0, 1.0, TINY * (np.abs(diagonal).max() + 2 * np.abs(beside).max(initial=0)) + np.finfo(float).tiny
    for d, b in zip(diagonal.tolist(), [0.0, *beside.tolist()]):
        pivot = d - x - b * b / pivot
        if abs(pivot) < least:
            pivot = -least
        count += pivot > 0
    return count


def leading(diagonal: np.ndarray, beside: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` largest eigenvalues by falling size, bisected until no double lies between the bounds."""
    reach = np.abs(np.pad(beside, (1, 0))) + np.abs(np.pad(beside, (0, 1)))
    out = []
    for i in range(k):
        low, high = float((diagonal - reach).min()), float((diagonal + reach).max())
        low, high = low - TINY * abs(low), high + TINY * abs(high)
        while low < (middle := low + (high - low) / 2) < high:
            low, high = (middle, high) if above(diagonal, beside, middle) > i else (low, middle)
        out.append(high)
    return np.array(out)


def solved(diagonal: np.ndarray, beside: np.ndarray, right: np.ndarray, least: float) -> np.ndarray:
    """The solution of a tridiagonal system, by elimination with row exchanges; pivots are ``least`` at least."""
    n, x = len(diagonal), right.tolist()
    d, up, low, over = diagonal.tolist(), [*beside.tolist(), 0.0], beside.tolist(), [0.0] * n
    for i in range(n - 1):
        if abs(low[i]) > abs(d[i]):
            d[i], low[i] = low[i], d[i]
            up[i], d[i + 1] = d[i + 1], up[i]
            over[i], up[i + 1] = up[i + 1], 0.0
            x[i], x[i + 1] = x[i + 1], x[i]
        d[i] = d[i] if abs(d[i]) > least else least
        share = low[i] / d[i]
        d[i + 1] -= share * up[i]
        up[i + 1] -= share * over[i]
        x[i + 1] -= share * x[i]
    for i in range(n - 1, -1, -1):
        rest = x[i] - (up[i] * x[i + 1] if i + 1 < n else 0) - (over[i] * x[i + 2] if i + 2 < n else 0)
        x[i] = rest / (d[i] if abs(d[i]) > least else least)
    return np.array(x)


def principal(covariance: np.ndarray, k: int = COMPONENTS) -> tuple[np.ndarray, np.ndarray]:
    """The leading eigenvalues and, as columns, their unit eigenvectors; only those clearly above zero."""
    n = len(covariance)
    scale = float(np.abs(covariance).max(initial=0))
    if not scale:
        return np.zeros(0), np.zeros((n, 0))
    diagonal, beside, q = tridiagonal(covariance / scale)
    values = leading(diagonal, beside, min(k, n))
    values = values[values > 10 * n * TINY * values[0]]
    start, found = np.random.default_rng(0), []
    for i, value in enumerate(values):
        near = [v for v, other in zip(found, values) if abs(other - value) < CLOSE * values[0]]
        v = start.standard_normal(n)
        for _ in range(5):
            v = solved(diagonal - value, beside, v / np.linalg.norm(v), TINY * values[0])
            for _ in range(2):
                for other in near:
                    v -= (v @ other) / (other @ other) * other
        found.append(v / np.linalg.norm(v))
    return values * scale, q @ np.array(found).T


def summed_matrices(rows: DataFrame, of: dict[int, np.ndarray], projected: dict[int, np.ndarray] | None = None) -> dict[int, np.ndarray]:
    """For each vector length the sum of x x' over the vectors less ``of``, projected if wanted.

    Each task sends a matrix for each length, which is added up by matrix row before the driver gets it.
    """

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for size, part in ((s, p) for batch in batches for s, p in by_length(batch)):
            x = matrix(part.column(0)) - of[size]
            x = x if projected is None else x @ projected[size]
            totals[size] = totals.get(size, 0) + x.T @ x
        for size, total in totals.items():
            n = len(total)
            yield pa.RecordBatch.from_arrays([pa.array([size] * n, pa.int32()), pa.array(range(n), pa.int32()), pa.array(list(total), pa.list_(pa.float64()))], ["size", "row", "line"])

    parts = rows.select("v").mapInArrow(products, "size int, row int, line array<double>").select("size", "row", F.posexplode("line").alias("column", "part"))
    width = {size: len(mean) if projected is None else projected[size].shape[1] for size, mean in of.items()}
    out = {size: np.zeros((n, n)) for size, n in width.items()}
    for r in parts.groupBy("size", "row", "column").agg(F.sum("part").alias("total")).collect():
        out[r.size][r.row, r.column] = r.total
    return out


def by_length(batch: pa.RecordBatch, column: int = 0) -> Iterator[tuple[int, pa.RecordBatch]]:
    """The rows of a batch by the length of their vector."""
    lengths = np.diff(batch.column(column).offsets.to_numpy())
    for size in np.unique(lengths).tolist():
        yield size, batch if (lengths == size).all() else batch.filter(pa.array(lengths == size))


def squared_deviation(x: np.ndarray, n: int, sums: np.ndarray) -> pa.Array:
    """(n x - sums) squared and summed, exactly; missing where it needs more than 63 bits."""
    largest = n * int(np.abs(x).max(initial=0)) + int(np.abs(sums).max(initial=0))
    if largest**2 * len(sums) < 1 << 63:
        away = n * x - sums
        return pa.array(np.einsum("ij,ij->i", away, away))
    away = n * x.astype(object) - sums.astype(object)
    return pa.array([d if d < 1 << 63 else None for d in (away * away).sum(1).tolist()], pa.int64())


def whiten(rows: DataFrame, components: int = COMPONENTS, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(vec_id, component, n, deviation, whitened, explained, identity_error), a row for each vector and component.

    Vectors are taken in steps of 1/256. Mean and covariance are those of the ``n`` different vectors, so copies don't
    weigh more. ``deviation`` is the exact squared distance of n times the vector from the sum of all (missing beyond
    63 bits), ``whitened`` the coordinate on the component in standard deviations, ``explained`` the component's share
    of the variance, and ``identity_error`` how far the covariance of the whitened vectors is from the identity.

    Missing vectors and those with a missing or non-finite component are left out. Vectors of another length have a
    space of their own. Directions without variance give no component, so equal vectors alone give no rows.
    """
    vectors = sound_vectors(rows, id_col, vector_col).select("vec_id", in_steps(F.col("v")).alias("v"))
    different = materialize(vectors.select("v").distinct(), "different-vectors")
    counts = {r[0]: r[1] for r in different.groupBy(F.size("v")).count().collect()}
    totals = {size: np.zeros(size, np.int64) for size in counts}

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for size, part in ((s, p) for batch in batches for s, p in by_length(batch)):
            sums[size] = sums.get(size, 0) + matrix(part.column(0)).sum(0)
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array(list(sums.values()), pa.list_(pa.int64()))], ["size", "sums"])

    sums = different.mapInArrow(added, "size int, sums array<long>").select("size", F.posexplode("sums").alias("dimension", "part"))
    for r in sums.groupBy("size", "dimension").agg(F.sum("part").alias("total")).collect():  # a number for each dimension
        totals[r.size][r.dimension] = r.total
    means = {size: total / counts[size] for size, total in totals.items()}
    spaces, explained = {}, {}
    for size, total in summed_matrices(different, means).items():
        covariance = total / counts[size]
        values, axes = principal((covariance + covariance.T) / 2, components)
        spaces[size], explained[size] = axes / np.sqrt(values), values / max(np.trace(covariance), np.finfo(float).tiny)
    errors = {size: float(np.abs(total / counts[size] - np.eye(len(total))).max(initial=0)) for size, total in summed_matrices(different, means, spaces).items()}

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for size, part in ((s, p) for batch in batches for s, p in by_length(batch, 1)):
            x, k = matrix(part.column(1)), spaces[size].shape[1]
            rows, n = np.repeat(np.arange(len(x)), k), len(x)
            yield pa.RecordBatch.from_arrays([
                part.column(0).take(pa.array(rows)),
                pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), n)),
                pa.array(np.full(n * k, counts[size], np.int64)),
                squared_deviation(x, counts[size], totals[size]).take(pa.array(rows)),
                pa.array(((x - means[size]) @ spaces[size]).ravel()),
                pa.array(np.tile(explained[size], n)),
                pa.array(np.full(n * k, errors[size])),
            ], ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    id_type = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.mapInArrow(projected, f"vec_id {id_type}, component int, n long, deviation long, whitened double, explained double, identity_error double")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Per embedding and leading component: its whitened coordinate, with how well the whitening fits."""
    return whiten(table(spark, folder, "embeddings"))
