"""Whitening of embeddings: uncorrelated components of equal spread, strongest first.

Vectors are put on a grid, so that their sums are exact and the same in any order. Spark adds up
their covariance. Its eigenvectors come from spectral divide and conquer: the polar factor of
the shifted covariance has the signs of its eigenvalues, which gives projectors on the
directions of larger and of smaller spread, and both halves are split again. All vectors are
then projected in one scan.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Partial sums are added up in so many tasks; the driver adds up theirs.
FOLDS = 16
EPS = np.finfo(float).eps


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix, by dynamically weighted Halley iteration with QR."""
    size = len(a)
    x = a / np.linalg.norm(a)
    low = EPS / size  # no singular value of x that matters is smaller
    for _ in range(20):
        low2 = low * low
        d = np.cbrt(4 * (1 - low2) / low2**2)
        w = np.sqrt(1 + d)
        p = w + np.sqrt(8 - 4 * d + 8 * (2 - low2) / (low2 * w)) / 2
        q = (p - 1) ** 2 / 4
        r = p + q - 1
        both = np.linalg.qr(np.vstack([np.sqrt(r) * x, np.eye(size)]))[0]
        new = q / r * x + (p - q / r) / np.sqrt(r) * both[:size] @ both[size:].T
        moved, x = np.linalg.norm(new - x), (new + new.T) / 2
        low = min(1.0, low * (p + q * low2) / (1 + r * low2))
        if moved < np.cbrt(EPS) and low == 1 or moved < size * EPS:
            break
    return x


def eigenvectors(a: np.ndarray, small: float | None = None) -> np.ndarray:
    """Orthonormal eigenvectors of a symmetric matrix, as columns in no order."""
    size = len(a)
    small = small or size * EPS * np.linalg.norm(a)
    diagonal = np.diag(a)
    if size == 1 or np.linalg.norm(a - np.diag(diagonal)) <= small:
        return np.eye(size)
    # The mean of the diagonal lies between the outer eigenvalues; the median mostly splits more evenly.
    for shift in (np.median(diagonal), diagonal.mean(), diagonal.mean() + small, diagonal.mean() - small):
        upper = (polar_factor(a - shift * np.eye(size)) + np.eye(size)) / 2
        count = round(float(np.trace(upper)))
        if 0 < count < size and np.linalg.norm(upper @ upper - upper) < 1e-8:
            break
    else:
        return np.eye(size)  # the eigenvalues are equal to within rounding
    strongest = np.argsort(-np.linalg.norm(upper, axis=0))[:count]
    basis = np.linalg.qr(upper[:, strongest])[0]
    basis = np.linalg.qr(upper @ basis, "complete")[0]
    halves = basis[:, :count], basis[:, count:]
    return np.hstack([half @ eigenvectors(half.T @ a @ half, small) for half in halves])


def _matrix(vectors: pa.Array, length: int, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """The rows whose vector is usable, and these vectors in whole steps."""
    rows = np.flatnonzero(pc.list_value_length(vectors).fill_null(-1).to_numpy(zero_copy_only=False) == length)
    values = vectors.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).astype(float)
    values = np.floor(values.reshape(len(rows), length) * steps)
    usable = (np.abs(values) < 2.0**52).all(axis=1)  # false for NaN too
    return rows[usable], values[usable]


def _total(vectors: DataFrame, measure: Callable[[pa.Array], np.ndarray], kind: type, size: int) -> np.ndarray:
    """The sum of what `measure` returns for all batches of vectors."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _row(sum((measure(batch["vector"]) for batch in batches), np.zeros(size, kind)))

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (np.frombuffer(part.as_py(), kind) for batch in batches for part in batch["total"])
        yield _row(sum(parts, np.zeros(size, kind)))

    def _row(total: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["total"])

    rows = vectors.select("vector").mapInArrow(partial, "total binary").repartition(FOLDS).mapInArrow(fold, "total binary")
    return sum((np.frombuffer(row.total, kind) for row in rows.collect()), np.zeros(size, kind))


class Whitening(NamedTuple):
    """What whitening needs to know of a table of vectors; its size depends on their length only."""

    length: int
    steps: int  # to a unit
    count: int
    sums: np.ndarray
    spreads: np.ndarray  # variance along each component
    variance: float  # total
    weights: np.ndarray  # one column per component
    identity_error: float

    @classmethod
    def fit(cls, vectors: DataFrame, steps: int = 64, most: int = 32) -> Whitening:
        """Learn up to `most` components from `vector` of all rows.

        Entries are rounded down to 1/`steps`. Vectors that are null, hold null or non-finite
        entries, or have another length than most are left out. Directions without spread
        are no components, so a table without two different vectors has none.
        """
        lengths = vectors.filter("size(vector) > 0").groupBy(F.size("vector").alias("length")).count()
        common = lengths.orderBy(F.desc("count"), "length").first()
        length = common.length if common else 0

        def counted(column: pa.Array) -> np.ndarray:
            found = _matrix(column, length, steps)[1].astype(np.int64)
            return np.append(found.sum(axis=0), len(found))

        total = _total(vectors, counted, np.int64, length + 1) if length else np.zeros(1, np.int64)
        sums, count = total[:-1], int(total[-1])
        if count == 0:
            return cls(length, steps, 0, sums, np.zeros(0), 0.0, np.zeros((length, 0)), 0.0)

        def covariance(weights: np.ndarray) -> np.ndarray:
            size = weights.shape[1]

            def products(column: pa.Array) -> np.ndarray:
                found = (_matrix(column, length, steps)[1] - sums / count) @ weights
                return (found.T @ found).ravel()

            return _total(vectors, products, float, size * size).reshape(size, size) / count

        spread = covariance(np.eye(length))
        directions = eigenvectors(spread)
        values = np.einsum("ij,ij->j", directions, spread @ directions)
        order = [k for k in np.argsort(-values)[:most] if values[k] > length * EPS * values.max()]
        weights = directions[:, order] / np.sqrt(values[order])
        error = np.abs(covariance(weights) - np.eye(len(order))).max() if order else 0.0
        return cls(length, steps, count, sums, values[order], float(np.trace(spread)), weights, float(error))

    def apply(self, vectors: DataFrame) -> DataFrame:
        """(vec_id, deviation, whitened): each usable vector's whitened components.

        `deviation` is the squared distance from the mean, in steps and times the squared
        number of vectors, which makes it a whole number.
        """
        length, steps, count, sums, weights = self.length, self.steps, self.count, self.sums, self.weights

        def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows, found = _matrix(batch["vector"], length, steps)
                away = found.astype(np.int64) * count - sums
                if float(np.abs(away).max(initial=0)) ** 2 * length >= 2.0**62:
                    away = away.astype(object)
                white = (found - sums / max(count, 1)) @ weights
                offsets = np.arange(len(rows) + 1, dtype=np.int32) * white.shape[1]
                yield pa.RecordBatch.from_arrays([
                    batch["vec_id"].take(pa.array(rows)),
                    pa.array((away * away).sum(axis=1).tolist(), pa.decimal128(38)),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(white.ravel())),
                ], ["vec_id", "deviation", "whitened"])

        kind = vectors.schema["vec_id"].dataType.simpleString()
        usable = vectors.select("vec_id", "vector").filter(F.size("vector") == max(length, 1))
        return usable.mapInArrow(whiten, f"vec_id {kind}, deviation decimal(38,0), whitened array<double>")
