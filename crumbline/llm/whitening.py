"""Whitening of embeddings: uncorrelated components of unit variance, the strongest first.

The covariance of all vectors is summed up in Spark. It has one row and column for each dimension, and
only this small matrix is decomposed on the driver: Householder reflections make it tridiagonal,
counts of Sturm sequence signs bracket its leading eigenvalues, and inverse iteration gives their
vectors. All vectors are then projected where they lie.

Rows without a vector, or with a null or non-finite entry, have no part in this. All vectors must have
one length; where lengths differ, the most frequent one counts (the smaller of equals) and vectors of
another length are left out as well. Repeated rows count as often as they occur.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

BLOCK_ROWS = 4_096
# Eigenvalues closer than this share of the largest one get their vectors orthogonalised.
CLUSTER = 1e-3
EPSILON = np.finfo(float).eps


@dataclass
class Whitening:
    """What was learned from ``count`` vectors: entry totals, and for each component its unit
    vector (a column of ``components``), its variance and its share of the whole variance.
    ``identity_error`` is the largest difference between the covariance of the whitened vectors
    and the identity."""

    count: int
    totals: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def apply(self, block: np.ndarray) -> np.ndarray:
        """Whitened vectors, one a row."""
        return centred(block, self.count, self.totals) @ (self.components / np.sqrt(self.variances))


def usable(vectors: DataFrame, vector: str = "embedding") -> DataFrame:
    """Rows whose vector is complete and finite and has the usual length."""
    finite = vectors.where(F.col(vector).isNotNull() & F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))))
    lengths = finite.groupBy(F.size(vector).alias("length")).count()
    usual = lengths.orderBy(F.desc("count"), "length").first()
    return finite.where(F.size(vector) == (usual["length"] if usual else 0))


def centred(block: np.ndarray, count: int, totals: np.ndarray) -> np.ndarray:
    """Vectors less their mean. For whole numbers only the last step, the division, rounds."""
    return (count * block - totals) / count


def _blocks(batches: Iterator[pa.RecordBatch], vector: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Batches of bounded size with their vectors as a matrix."""
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_ROWS):
            part = batch.slice(start, BLOCK_ROWS)
            values = part.column(vector).flatten().to_numpy(zero_copy_only=False)
            yield part, values.astype(float).reshape(part.num_rows, -1)


def _summed(vectors: DataFrame, vector: str, measure: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``measure(block)``, a matrix, over all blocks of vectors.

    Every task adds up its own blocks and sends one matrix.
    """
    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for _, block in _blocks(batches, vector):
            total = measure(block) if total is None else total + measure(block)
        for row, values in enumerate([] if total is None else total):
            yield pa.RecordBatch.from_arrays(
                [pa.array([row], pa.int32()), pa.array([values], pa.list_(pa.float64()))], ["row", "value"])

    cells = vectors.select(vector).mapInArrow(part, "row int, value array<double>").select(
        "row", F.posexplode("value").alias("column", "value"))
    found = cells.groupBy("row", "column").agg(F.sum("value").alias("value")).orderBy("row", "column").toArrow()
    rows = found["row"].to_numpy().max(initial=-1) + 1
    return found["value"].to_numpy().reshape(rows, -1) if rows else np.zeros((0, 0))


def fit(vectors: DataFrame, most: int = 32, vector: str = "embedding") -> Whitening | None:
    """Learn the ``most`` strongest components from all ``vectors``, which must be usable.

    Directions without variance give no component. Without vectors or variance there is no result.
    """
    first = _summed(vectors, vector, lambda x: np.append(x.sum(axis=0), len(x))[None])
    if first.size < 2:
        return None
    totals, count = first[0, :-1], int(first[0, -1])

    def products(block: np.ndarray) -> np.ndarray:
        block = centred(block, count, totals)
        return block.T @ block

    covariance = _summed(vectors, vector, products) / count
    variances, components = leading_eigenpairs(covariance, most)
    if not len(variances):
        return None
    found = Whitening(count, totals, components, variances, variances / np.trace(covariance))

    def whitened_products(block: np.ndarray) -> np.ndarray:
        block = found.apply(block)
        return block.T @ block

    # Whitened vectors have mean 0, as they are projections of centred ones.
    check = _summed(vectors, vector, whitened_products) / count
    found.identity_error = float(np.abs(check - np.eye(len(check))).max())
    return found


def whiten(vectors: DataFrame, model: Whitening, vector: str = "embedding") -> DataFrame:
    """Replace each vector, which must be usable, by ``whitened``, one number for each component."""
    rest = vectors.drop(vector)
    size = len(model.variances)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, block in _blocks(batches, vector):
            places = np.arange(batch.num_rows + 1, dtype=np.int32) * size
            yield batch.drop_columns([vector]).append_column(
                "whitened", pa.ListArray.from_arrays(places, model.apply(block).ravel()))

    return vectors.select(*rest.columns, vector).mapInArrow(project, rest.schema.add("whitened", ArrayType(DoubleType())))


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and side diagonal of T, and the orthogonal Q with Q T Q' = ``matrix``, a symmetric one."""
    rest, basis = matrix.copy(), np.eye(len(matrix))
    for k in range(len(matrix) - 2):
        mirror = rest[k + 1:, k].copy()
        mirror[0] += np.copysign(np.linalg.norm(mirror), mirror[0])
        if not (length := np.linalg.norm(mirror)):
            continue
        mirror /= length
        rest[k + 1:] -= 2 * np.outer(mirror, mirror @ rest[k + 1:])
        rest[:, k + 1:] -= 2 * np.outer(rest[:, k + 1:] @ mirror, mirror)
        basis[:, k + 1:] -= 2 * np.outer(basis[:, k + 1:] @ mirror, mirror)
    return np.diag(rest).copy(), np.diag(rest, -1).copy(), basis


def count_below(diagonal: np.ndarray, side: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many eigenvalues of a tridiagonal matrix lie below each bound: the number of negative
    terms of its Sturm sequence there."""
    tiny = EPSILON ** 2 * max(np.abs(diagonal).max(), np.abs(side).max(initial=0), 1e-300)
    below, term = np.zeros(len(bounds), dtype=int), np.ones(len(bounds))
    for entry, before in zip(diagonal, np.append(0, side)):
        term = entry - bounds - before ** 2 / term
        term = np.where(np.abs(term) < tiny, -tiny, term)
        below += term < 0
    return below


def leading_eigenpairs(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The up to ``most`` largest eigenvalues of a covariance matrix, falling, and their unit vectors
    as columns. Values that rounding alone can explain are left out."""
    size = len(matrix)
    scale = np.abs(matrix).max(initial=0)
    if not scale:
        return np.zeros(0), np.zeros((size, 0))
    diagonal, side, basis = tridiagonal(matrix / scale)
    # Every eigenvalue lies within a row's reach around its diagonal entry.
    reach = np.append(np.abs(side), 0) + np.append(0, np.abs(side))
    ranks = size - 1 - np.arange(min(most, size))
    low, high = np.full(len(ranks), (diagonal - reach).min()), np.full(len(ranks), (diagonal + reach).max())
    while np.any(high - low > 2 * EPSILON * np.maximum(np.abs(low), np.abs(high)) + EPSILON ** 2):
        middle = (low + high) / 2
        if np.all((middle == low) | (middle == high)):
            break
        under = count_below(diagonal, side, middle) <= ranks
        low, high = np.where(under, middle, low), np.where(under, high, middle)
    values = (low + high) / 2
    values = values[values > size * EPSILON * values[:1]]

    whole = np.diag(diagonal) + np.diag(side, 1) + np.diag(side, -1)
    vectors, chance = np.zeros((size, len(values))), np.random.default_rng(0)
    start = 0
    for k, value in enumerate(values):
        if k and values[k - 1] - value > CLUSTER * values[0]:
            start = k
        near = vectors[:, start:k]
        # Slightly off the eigenvalue the system can be solved, and its solution points along the vector.
        shifted = whole - (value + 4 * EPSILON * values[0] * (k - start + 1)) * np.eye(size)
        vector = chance.standard_normal(size)
        for _ in range(4):
            vector = np.linalg.solve(shifted, vector / np.linalg.norm(vector))
            for _ in range(2):
                vector -= near @ (near.T @ vector)
        vectors[:, k] = vector / np.linalg.norm(vector)
    vectors = basis @ vectors
    # One sign for each vector, whatever the rounding: its largest entry is positive.
    vectors *= np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(len(values))])
    return values * scale, vectors
