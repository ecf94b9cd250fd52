"""Whiten embeddings: directions of largest variance, scaled so that the projections are uncorrelated with variance 1.

1. Entries become whole numbers, 1/SCALE each, so that their sums are exact in any order. Of equal
   vectors one takes part in the fit; else a text with many copies would turn the directions.
2. Every task reduces its centred rows to a triangular matrix by blockwise QR; these are reduced
   together in small groups of tasks until one is left. It has the size of the dimensions,
   whatever the number of rows. The covariance matrix, which would square rounding errors, is never built.
3. :mod:`syncscope.llm.bidiagonal` finds its singular values and the directions.

Vectors that are null or empty, or hold null, NaN or infinite entries, take no part, nor do those of
another length than most. Entries beyond 2^31 count as that. Ids may be null or repeat. There are as many
components as vary at all, at most ``components``: none for an empty table or a single vector.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from syncscope.llm.bidiagonal import bidiagonalise, right_singular_vectors, squared_singular_values
from syncscope.llm.shared import read_table, stored

SCALE = 256
LARGEST = float(2 ** 31 * SCALE)
BLOCK_ROWS = 2000
TASKS_TOGETHER = 16
NEGLIGIBLE = 1e-13  # of the largest variance: what rounding leaves of a direction that doesn't vary
LONG_MAX = 2 ** 63 - 1


@dataclass
class Whitening:
    """Fitted on n vectors: directions (one row each), their variances, and the sums that give the centre.

    identity_error is how far the covariance of the whitened vectors is from the identity matrix.
    """
    n: int
    sums: list[int]
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float = 0.0

    def centred(self, x: np.ndarray) -> np.ndarray:
        """Rows less the mean, whose whole part is taken off exactly."""
        whole, rest = zip(*(divmod(s, self.n) for s in self.sums))
        return (x - np.array(whole, np.int64)).astype(float) - np.array(rest, float) / self.n

    def whitened(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.directions.T / np.sqrt(self.variances)

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """For each row the sum of (n * x - sum)^2, exact; None beyond the range of a long."""
        whole, rest = zip(*(divmod(s, self.n) for s in self.sums))
        away = x - np.array(whole, np.int64)
        if x.size and (float(np.abs(away).max()) + 1) * self.n < (LONG_MAX / x.shape[1]) ** 0.5:
            return ((away * self.n - np.array(rest, np.int64)) ** 2).sum(axis=1).tolist()
        exact = [sum((int(a) * self.n - r) ** 2 for a, r in zip(row, rest)) for row in away]
        return [value if value <= LONG_MAX else None for value in exact]


def whole_numbers(vector: Column) -> Column:
    """The vector in whole units of 1/SCALE, or null if it can't take part."""
    usable = F.forall(vector, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < float("inf")), F.lit(False)))
    return F.when(usable & (F.size(vector) > 0), F.transform(vector, lambda c: F.floor(
        F.greatest(F.least(c.cast("double") * SCALE, F.lit(LARGEST)), F.lit(-LARGEST)))))


def _rows(batch: pa.RecordBatch, column: str = "x"):
    """Blocks of a column of equally long arrays, as matrices."""
    for start in range(0, batch.num_rows, BLOCK_ROWS):
        part = batch.slice(start, BLOCK_ROWS)
        yield part, part.column(column).flatten().to_numpy(zero_copy_only=False).reshape(part.num_rows, -1)


def _added(parts: DataFrame, column: str) -> list:
    """Sums of equally long arrays, place by place; as many numbers as one array holds."""
    sums = parts.select(F.posexplode(column).alias("place", "v")).groupBy("place").agg(F.sum("v").alias("v"))
    return [row.v for row in sums.orderBy("place").collect()]


def _sums(points: DataFrame) -> tuple[int, list[int]]:
    """How many rows there are, and the sum of every dimension, exact for up to 2^31 rows a task."""
    def add(batches):
        total = None
        for batch in batches:
            for _, x in _rows(batch):
                part = np.concatenate([[len(x)], (x >> 32).sum(axis=0), (x & 0xFFFFFFFF).sum(axis=0)])
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tolist()], pa.list_(pa.int64()))], ["s"])

    found = _added(points.mapInArrow(add, "s array<bigint>").select(F.col("s").cast("array<decimal(38,0)>").alias("s")), "s")
    if not found:
        return 0, []
    n, d = int(found[0]), len(found) // 2
    return n, [(int(high) << 32) + int(low) for high, low in zip(found[1:d + 1], found[d + 1:])]


def _triangle(rows: np.ndarray, so_far: np.ndarray | None) -> np.ndarray:
    return np.linalg.qr(rows if so_far is None else np.vstack([so_far, rows]), mode="r")


def _reduced(points: DataFrame, model: Whitening) -> np.ndarray:
    """A triangular matrix with the same singular values and right singular vectors as all centred rows."""
    d = len(model.sums)

    def reduce_with(matrices):
        def run(batches):
            r = None
            for batch in batches:
                for rows in matrices(batch):
                    r = _triangle(rows, r)
            if r is not None:
                yield pa.RecordBatch.from_arrays([pa.array([r.tobytes()], pa.binary())], ["r"])
        return run

    reduced = points.mapInArrow(reduce_with(lambda batch: (model.centred(x) for _, x in _rows(batch))), "r binary")
    tasks = points.rdd.getNumPartitions()
    while tasks > 1:
        tasks = -(-tasks // TASKS_TOGETHER)
        reduced = reduced.repartition(tasks).mapInArrow(reduce_with(
            lambda batch: (np.frombuffer(r.as_py()).reshape(-1, d) for r in batch.column("r"))), "r binary")
    out = np.zeros((d, d))
    for row in reduced.collect():  # one row
        r = np.frombuffer(row.r).reshape(-1, d)
        out[:len(r)] = r
    return out


def _identity_error(points: DataFrame, model: Whitening) -> float:
    """Largest difference between the covariance of the whitened rows and the identity matrix."""
    k = len(model.variances)

    def multiply(batches):
        total = np.zeros(k + k * k)
        for batch in batches:
            for _, x in _rows(batch):
                w = model.whitened(x)
                total += np.concatenate([w.sum(axis=0), (w.T @ w).ravel()])
        yield pa.RecordBatch.from_arrays([pa.array([total.tolist()], pa.list_(pa.float64()))], ["s"])

    found = np.array(_added(points.mapInArrow(multiply, "s array<double>"), "s")) / model.n
    mean, products = found[:k], found[k:].reshape(k, k)
    return float(np.abs(products - np.outer(mean, mean) - np.eye(k)).max())


def fit_whitening(spark: SparkSession, points: DataFrame, components: int) -> Whitening | None:
    """The whitening of the distinct vectors in ``points`` (x: whole numbers of equal length); None if nothing varies."""
    points = stored(spark, points.select("x").distinct(), "whitening-points")
    n, sums = _sums(points)
    if n < 2:
        return None
    model = Whitening(n, sums, np.zeros((0, len(sums))), np.zeros(0), 0.0)
    diagonal, beside, right = bidiagonalise(_reduced(points, model))
    squares = squared_singular_values(diagonal, beside)
    kept = squares[squares > NEGLIGIBLE * squares[0]][:components]
    if not len(kept):
        return None
    model.directions = right_singular_vectors(diagonal, beside, kept) @ right.T
    model.variances, model.total_variance = kept / n, float(squares.sum()) / n
    model.identity_error = _identity_error(points, model)
    return model


def whiten(spark: SparkSession, vectors: DataFrame, id_column: str, vector_column: str, components: int = 4) -> DataFrame:
    """One row per usable vector and component, by falling variance.

    Columns: the id, component (from 1), whitened; explained, the component's share of all variance; n, the number
    of vectors fitted; deviation, n^2 times the vector's squared distance from the centre; identity_error.
    """
    schema = f"id {vectors.schema[id_column].dataType.simpleString()}, component int, n bigint, deviation bigint, " \
             "whitened double, explained double, identity_error double"
    points = vectors.select(F.col(id_column).alias("id"), whole_numbers(F.col(vector_column)).alias("x")).where("x is not null")
    usual = points.groupBy(F.size("x").alias("d")).agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), F.desc("d")).first()
    points = points.where(F.size("x") == (usual.d if usual else 0))
    model = fit_whitening(spark, points, components)
    if model is None:
        return spark.createDataFrame([], schema).withColumnRenamed("id", id_column)
    shared, explained = spark.sparkContext.broadcast(model), model.variances / model.total_variance
    k = len(explained)

    def project(batches):
        fitted = shared.value
        for batch in batches:
            for part, x in _rows(batch):
                rows = np.repeat(np.arange(len(x)), k)
                yield pa.RecordBatch.from_arrays([
                    part.column("id").take(pa.array(rows)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(len(rows), fitted.n)), pa.array(fitted.deviations(x), pa.int64()).take(pa.array(rows)),
                    pa.array(fitted.whitened(x).ravel()), pa.array(np.tile(explained, len(x))),
                    pa.array(np.full(len(rows), fitted.identity_error))],
                    ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return points.mapInArrow(project, schema).withColumnRenamed("id", id_column)


def whitened_embeddings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four strongest components of every embedding."""
    return whiten(spark, read_table(spark, tables_dir, "embeddings"), "vec_id", "embedding")
