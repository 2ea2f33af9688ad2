"""Embedding whitening from exact variances alone.

The covariance of two dimensions follows from three variances, since
``var(a + b) = var(a) + var(b) + 2 cov(a, b)``. Tasks therefore only add up squares of
centred whole numbers, for every dimension and for the sum of every two dimensions.
These totals are exact, so they don't depend on the order or number of tasks, and what
reaches Spark's driver is one number per pair of dimensions, however many rows there are.
The assembled covariance matrix is then decomposed into its main components.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwright.session import materialize

#: Cells of the largest array a task makes while it squares a block of rows.
BLOCK_CELLS = 1 << 20
_LONG = np.iinfo(np.int64)


@dataclass
class Fit:
    """What whitening learned from distinct vectors.

    ``sums`` are exact per dimension. Rows of ``components`` are unit vectors by
    falling ``variances``; components without any variance are left out.
    """

    n: int
    sums: list[int]
    total_variance: float
    variances: np.ndarray
    components: np.ndarray
    identity_error: float = 0.0

    def project(self, rows: np.ndarray) -> np.ndarray:
        """Centred rows along each component, scaled to a variance of one."""
        # Whole parts of the means are taken off first: what is left is small, so nothing is rounded away.
        whole = np.array([s // self.n for s in self.sums], np.float64)
        rest = np.array([(s % self.n) / self.n for s in self.sums])
        return ((rows - whole) - rest) @ (self.components / np.sqrt(self.variances)[:, None]).T


def whiten(vectors: DataFrame, components: int = 4) -> DataFrame:
    """Whitened coordinates of every vector on the components with the largest variance.

    ``vectors`` has ``vec_id`` and ``vector``, an array of whole numbers. Returns a row
    per input row and component: ``vec_id``, ``component`` from 1, ``n`` distinct vectors
    fitted, ``deviation`` (squared distance from the mean, times ``n`` squared),
    ``whitened``, ``explained`` share of the total variance, and ``identity_error``, the
    largest entry by which the covariance of the whitened coordinates differs from the
    identity.

    Repeated vectors count once in the fit and are all returned. Null vectors, those
    holding nulls, and those that aren't of the commonest length (the longest, if several
    are) take no part. Components without variance have no rows, so equal vectors,
    a single one or an empty table give none. Deviations beyond 64 bits are cut to the
    largest long.
    """
    vector = F.col("vector").cast("array<bigint>")
    whole = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector")).filter(
        F.col("vector").isNotNull() & ~F.exists("vector", F.isnull)
    )
    lengths = whole.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    width = lengths["width"] if lengths else 0
    whole = whole.filter(F.size("vector") == width)
    fit = fit_components(whole.select("vector"), width, components)
    share = (fit.variances / fit.total_variance).tolist() if len(fit.variances) else []

    def coordinates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches if share else ():
            rows = _whole_matrix(batch.column("vector"), width)
            k = len(share)
            yield pa.record_batch(
                [
                    batch.column("vec_id").take(pa.array(np.repeat(np.arange(len(rows)), k))),
                    np.tile(np.arange(1, k + 1, dtype=np.int32), len(rows)),
                    np.full(k * len(rows), fit.n),
                    np.repeat(_deviations(rows, fit), k),
                    fit.project(rows).ravel(),
                    np.tile(share, len(rows)),
                    np.full(k * len(rows), fit.identity_error),
                ],
                names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return whole.mapInArrow(
        coordinates,
        "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double",
    )


def fit_components(vectors: DataFrame, width: int, components: int) -> Fit:
    """Fit on the distinct vectors of length ``width``."""
    distinct = materialize(vectors.distinct())
    n, sums = _totals(distinct, width, _sums, width)
    if n == 0 or width == 0:
        return Fit(n, sums, 0.0, np.zeros(0), np.zeros((0, width)))
    middle = [s // n for s in sums]
    pairs = [(i, j) for i in range(width) for j in range(i, width)]
    _, squares = _totals(distinct, width, lambda rows: _pair_squares(rows, middle), len(pairs))

    # Squares were centred on whole numbers. With the remainders r of the means, n * n * var = n * squares - r * r.
    rest = [s - n * m for s, m in zip(sums, middle)]
    scaled = {
        (i, j): n * total - (rest[i] if i == j else rest[i] + rest[j]) ** 2 for (i, j), total in zip(pairs, squares)
    }
    covariance = np.zeros((width, width))
    for i, j in pairs:
        twice = 2 * scaled[i, j] if i == j else scaled[i, j] - scaled[i, i] - scaled[j, j]
        covariance[i, j] = covariance[j, i] = twice / (2 * n * n)
    variances, vectors_by_column = np.linalg.eigh(covariance)
    order = np.argsort(-variances)[:components]
    order = order[variances[order] > variances.max() * width * np.finfo(float).eps]
    fit = Fit(n, sums, float(np.trace(covariance)), variances[order], vectors_by_column[:, order].T)
    fit.identity_error = _identity_error(distinct, width, fit)
    return fit


def _totals(vectors: DataFrame, width: int, measure, size: int) -> tuple[int, list[int]]:
    """Number of rows, and exact totals of ``measure`` over blocks of them.

    Every task hands on one row of decimal texts, added up again per group of tasks, so
    the totals may grow beyond 64 bits.
    """

    def task_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, totals = 0, [0] * size
        for batch in batches:
            rows = _whole_matrix(batch.column("vector"), width)
            n += len(rows)
            totals = [a + int(b) for a, b in zip(totals, measure(rows))]
        if n:
            yield _as_texts([n, *totals])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = None
        for batch in batches:
            for texts in batch.column("totals").to_pylist():
                totals = [a + int(b) for a, b in zip(totals or [0] * len(texts), texts)]
        if totals:
            yield _as_texts(totals)

    parts = vectors.select("vector").mapInArrow(task_totals, _TEXTS).repartition(16).mapInArrow(add, _TEXTS).collect()
    n, *totals = [sum(map(int, column)) for column in zip(*(part["totals"] for part in parts))] or [0] * (size + 1)
    return n, totals


_TEXTS = "totals array<string>"


def _as_texts(totals: list[int]) -> pa.RecordBatch:
    return pa.record_batch([pa.array([list(map(str, totals))], pa.list_(pa.string()))], names=["totals"])


def _whole_matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(column), width)


def _exact(rows: np.ndarray, bound: int) -> np.ndarray:
    """Python's unbounded integers where 64 bits might not hold a result up to ``bound``."""
    return rows if bound <= _LONG.max else rows.astype(object)


def _largest(rows: np.ndarray) -> int:
    return max(abs(int(rows.max(initial=0))), abs(int(rows.min(initial=0))))


def _sums(rows: np.ndarray) -> np.ndarray:
    return _exact(rows, _largest(rows) * max(1, len(rows))).sum(axis=0)


def _pair_squares(rows: np.ndarray, middle: list[int]) -> list[int]:
    """Sums of squares of each centred dimension, and of its sum with each later one."""
    bound = _largest(rows) + max(map(abs, middle))
    exact = _exact(rows, 4 * bound**2 * max(1, len(rows)))
    centred = (exact - np.array(middle, exact.dtype)).T.copy()
    width, n = centred.shape
    totals = np.zeros((width, width), exact.dtype)
    step = max(1, BLOCK_CELLS // width)
    for start in range(0, n, step):
        block = centred[:, start : start + step]
        for i in range(width):
            both = block[i] + block[i:]
            both[0] = block[i]
            totals[i, i:] += (both * both).sum(axis=1)
    return [totals[i, j] for i in range(width) for j in range(i, width)]


def _deviations(rows: np.ndarray, fit: Fit) -> np.ndarray:
    """Squared distances of ``n`` times each row from the sums."""
    bound = fit.n * _largest(rows) + max(map(abs, fit.sums))
    exact = _exact(rows, bound**2 * rows.shape[1])
    away = exact * fit.n - np.array(fit.sums, exact.dtype)
    return np.minimum((away * away).sum(axis=1), _LONG.max).astype(np.int64)


def _identity_error(vectors: DataFrame, width: int, fit: Fit) -> float:
    """Measure the covariance of the whitened coordinates in one more pass."""
    k = len(fit.variances)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, k))
        for batch in batches:
            rows = fit.project(_whole_matrix(batch.column("vector"), width))
            total += rows.T @ rows
        yield pa.record_batch([np.arange(k * k), total.ravel()], names=["cell", "total"])

    cells = vectors.mapInArrow(products, "cell long, total double").groupBy("cell").agg(F.sum("total").alias("total"))
    covariance = np.zeros(k * k)
    for row in cells.collect():
        covariance[row["cell"]] = row["total"] / fit.n
    return float(np.abs(covariance.reshape(k, k) - np.eye(k)).max(initial=0.0))
