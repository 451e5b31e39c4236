"""Embeddings turned into uncorrelated components of variance one.

The covariance matrix comes from variances alone: half of what the variance of
the sum of two dimensions has over their own variances is their covariance
(polarisation).  So each task adds up squares, of every centred dimension and of
every sum of two, and nothing else.  Entries are fixed-point integers and the sums
are exact, whatever the order in which tasks end; a constant offset of all entries
costs no digit.  The matrix has as many rows as an embedding has dimensions, so
the driver finds its eigenvectors.

Results for unusual rows: an embedding that is null, empty or holds a null or an
entry that is not finite (or from ``LARGEST`` on) gives no row, and neither does
one with fewer or more dimensions than most have.  Repeated rows count as often as they occur.  A
component without variance has null ``whitened`` values.  An empty table gives an
empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Entries are counted in steps of 1 / ``STEPS``, from ``-OFFSET`` on.
STEPS, OFFSET = 1024, 100_000
LARGEST = 2.0 ** 40
#: Rows taken up at once, which bounds the memory of a step.
ROWS = 4096


@dataclass(frozen=True)
class Whitening:
    """Components fitted on ``count`` vectors: the exact sums of each dimension,
    the covariance's trace, eigenvalues, and eigenvectors as rows."""

    count: int
    sums: tuple[int, ...]
    trace: float
    values: np.ndarray
    vectors: np.ndarray

    def project(self, entries: np.ndarray) -> np.ndarray:
        """Fixed-point vectors (rows) as components of variance one."""
        middle = [round(Fraction(s, self.count)) for s in self.sums]
        rest = np.array([float(Fraction(s, self.count) - m) for s, m in zip(self.sums, middle)])
        with np.errstate(divide="ignore", invalid="ignore"):
            return ((entries - np.array(middle)) - rest) @ (self.vectors.T / np.sqrt(self.values))


def _usable(vector: Column) -> Column:
    """Whether all entries are there, finite and not absurdly large."""
    return (F.size(vector) > 0) & F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < LARGEST, F.lit(False)))


def fixed_point(rows: DataFrame, vector: str = "embedding") -> DataFrame:
    """``rows`` with usable vectors of the usual length, the entries as whole
    numbers of steps."""
    usable = rows.where(_usable(F.col(vector)))
    usual = usable.groupBy(F.size(vector).alias("size")).count().agg(F.max_by("size", F.struct("count", "size"))).first()[0]
    # Spark may do this before it drops a vector with entries too large for it
    entry = lambda c: F.try_add(F.floor(c.cast("double") * STEPS).cast("long"), F.lit(OFFSET))
    return usable.where(F.size(vector) == usual).withColumn(vector, F.transform(vector, entry))


def _matrices(batches: Iterator[pa.RecordBatch], column: int = 0) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for rows in (batch.slice(k, ROWS) for k in range(0, batch.num_rows, ROWS)):
            yield rows, rows.column(column).flatten().to_numpy().reshape(rows.num_rows, -1)


def _sum_of_squares(entries: np.ndarray) -> list[int]:
    """The exact sum of squares of each column of whole numbers."""
    largest = int(max(entries.max(), -entries.min()))
    if largest ** 2 * len(entries) < 2 ** 53:
        own = entries.astype(np.float64)  # exact so far, and much faster
        return np.einsum("ij,ij->j", own, own).astype(np.int64).tolist()
    own = entries.astype(object)
    return (own * own).sum(axis=0).tolist()


def _pair_squares(rows: DataFrame, middle: np.ndarray) -> dict[tuple[int, int], int]:
    """For each pair i <= j of dimensions the exact sum of (x_i + x_j)**2 over
    all vectors, and of x_i**2 where i = j, each x less its ``middle``."""
    def square(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(middle)
        totals = [[0] * (size - i) for i in range(size)]
        for _, entries in _matrices(batches):
            own = entries - middle
            for i in range(size):
                both = own[:, i:] + own[:, i:i + 1]
                both[:, 0] = own[:, i]
                totals[i] = [a + b for a, b in zip(totals[i], _sum_of_squares(both))]
        pairs = [(i, i + k, total) for i, row in enumerate(totals) for k, total in enumerate(row) if total]
        i, j, total = zip(*pairs) if pairs else ((), (), ())
        yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(total, pa.decimal128(38, 0))], ["i", "j", "total"])

    sums = rows.mapInArrow(square, "i int, j int, total decimal(38,0)").groupBy("i", "j").agg(F.sum("total").alias("total"))
    return {(r["i"], r["j"]): int(r["total"]) for r in sums.collect()}


def fit(rows: DataFrame, vector: str = "embedding") -> Whitening | None:
    """The components of fixed-point vectors by falling variance; None if there
    are no vectors."""
    sums = rows.select(F.posexplode(vector).alias("place", "x")).groupBy("place").agg(
        F.sum(F.col("x").cast("decimal(38,0)")).alias("total"), F.count("x").alias("count")).orderBy("place").collect()
    if not sums:
        return None
    count, totals = sums[0]["count"], [int(r["total"]) for r in sums]
    middle = [round(Fraction(s, count)) for s in totals]
    squares = _pair_squares(rows.select(vector), np.array(middle))
    left = [s - count * m for s, m in zip(totals, middle)]  # what the centred entries still add up to
    size = len(totals)
    own = [count * squares.get((i, i), 0) - left[i] ** 2 for i in range(size)]
    matrix = np.empty((size, size))
    for i in range(size):
        matrix[i, i] = own[i] / count ** 2
        for j in range(i + 1, size):
            both = count * squares.get((i, j), 0) - (left[i] + left[j]) ** 2
            matrix[i, j] = matrix[j, i] = (both - own[i] - own[j]) / (2 * count ** 2)
    values, vectors = np.linalg.eigh(matrix)
    values = np.where(values > 1e-12 * max(values[-1], 0), values, 0.0)[::-1]
    return Whitening(count, tuple(totals), sum(own) / count ** 2, values, np.ascontiguousarray(vectors.T[::-1]))


def _identity_error(rows: DataFrame, model: Whitening, components: int) -> float | None:
    """How far the covariance of the whitened vectors is from the identity, over
    the components with variance: measured on the vectors, not on the matrix."""
    alive = int((model.values[:components] > 0).sum())
    if not alive:
        return None

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((alive + 1, alive))
        for _, entries in _matrices(batches):
            own = model.project(entries)[:, :alive]
            total += np.vstack([own.sum(axis=0), own.T @ own])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "total"])

    sums = rows.mapInArrow(gather, "place long, total double").groupBy("place").agg(F.sum("total").alias("total")).orderBy("place").collect()
    mean, *products = np.array([r["total"] for r in sums]).reshape(alive + 1, alive) / model.count
    return float(np.abs(np.array(products) - np.outer(mean, mean) - np.eye(alive)).max())


def _deviations(entries: np.ndarray, model: Whitening) -> pa.Array:
    """For each vector the sum of (count * x - sum)**2 over its dimensions,
    exactly; null where that exceeds a long."""
    largest = int(max(abs(int(entries.max())), abs(int(entries.min())))) * model.count + max(map(abs, model.sums))
    safe = largest ** 2 * entries.shape[1] < 2 ** 63
    own = entries * model.count - np.array(model.sums) if safe else entries.astype(object) * model.count - np.array(model.sums, dtype=object)
    total = (own * own).sum(axis=1)
    return pa.array([int(t) if t < 2 ** 63 else None for t in total.tolist()], pa.int64())


def whiten(rows: DataFrame, components: int = 8, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """A row for each usable vector and component: the key, ``component`` from 1
    by falling variance, the number ``n`` of vectors, the vector's ``deviation``
    from their mean, its ``whitened`` value, the component's share of all variance
    (``explained``), and ``identity_error``, which measures the whole result."""
    rows = fixed_point(rows.select(F.col(key).alias("key"), F.col(vector).alias("vector")), "vector")
    key_type = rows.schema["key"].dataType.simpleString()
    schema = f"`{key}` {key_type}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    model = fit(rows, "vector")
    if model is None:
        return rows.sparkSession.createDataFrame([], schema)
    used = min(components, len(model.sums))
    error = _identity_error(rows.select("vector"), model, used)
    explained = model.values[:used] / model.trace if model.trace else np.zeros(used)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, entries in _matrices(batches, 1):
            count = batch.num_rows
            again = pa.array(np.repeat(np.arange(count), used))
            values = model.project(entries)[:, :used].ravel()
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(again), pa.array(np.tile(np.arange(1, used + 1), count), pa.int32()),
                pa.array(np.full(count * used, model.count)), _deviations(entries, model).take(again),
                pa.array(values, mask=~np.isfinite(values)), pa.array(np.tile(explained, count)),
                pa.array([error] * (count * used), pa.float64())],
                [key, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.select("key", "vector").mapInArrow(apply, schema)
