"""Whitened embeddings: principal components of unit variance, accurate to double precision."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.vectors import as_matrix, grid_vectors
from cohortkit.session import new_work_dir

DIMENSIONS = 64
COMPONENTS = 16

# Added to every component of the stored vectors.
OFFSET = 1_000_000

# Whole numbers up to this are exact in a double.
EXACT = 1 << 53

# Components with a smaller share of the variance are rounding errors, not directions.
LEAST_SHARE = 1e-15


def _groups(values: np.ndarray, apart: float) -> list[np.ndarray]:
    """Positions of eigenvalues that lie closer together than ``apart``, two or more each."""
    order = np.argsort(values)
    cuts = np.flatnonzero(np.diff(values[order]) > apart) + 1
    return [group for group in np.split(order, cuts) if len(group) > 1]


def eigenpairs(matrix: np.ndarray, rounds: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors (columns) of a symmetric matrix.

    The eigenvectors are found in single precision and then corrected in extended precision
    by matrix products only, after Ogita and Aishima: each round roughly doubles the number
    of right digits. Where eigenvalues lie too close together for the correction, the matrix
    is projected on their common space, shifted to their mean and solved there, which
    magnifies the gaps between them. The largest entry of each vector is positive.
    """
    size = len(matrix)
    scale = np.abs(matrix).max()
    if not scale:
        return np.zeros(size), np.eye(size)
    scaled = matrix.astype(np.longdouble) / scale
    one = np.eye(size, dtype=np.longdouble)
    vectors = np.linalg.eigh(scaled.astype(np.float32))[1].astype(np.longdouble)
    length = np.linalg.norm(scaled.astype(float))

    def measured() -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
        skew = one - vectors.T @ vectors
        image = vectors.T @ scaled @ vectors
        values = np.diag(image) / (1 - np.diag(skew))
        error = (np.linalg.norm((image - np.diag(values)).astype(float))
                 + length * np.linalg.norm(skew.astype(float)))
        return skew, image, values, 2 * error

    for _ in range(rounds):
        _, _, values, error = measured()
        for group in _groups(values, 100 * error):
            basis = vectors[:, group]
            part = basis.T @ (scaled @ basis - values[group].mean() * basis)
            most = np.abs(part).max()
            if most > length * np.finfo(np.longdouble).eps * size:
                vectors[:, group] = basis @ np.linalg.eigh((part / most).astype(float))[1]
        skew, image, values, error = measured()
        gaps = values[None] - values[:, None]
        near = np.abs(gaps) <= error
        change = np.where(near, skew / 2, (image + values[None] * skew) / np.where(near, 1, gaps))
        vectors = vectors + vectors @ change
        if np.abs(change).max() < np.finfo(np.longdouble).eps * size:
            break
    values = measured()[2]
    order = np.argsort(-values)
    vectors = vectors[:, order] / np.sqrt((vectors[:, order] ** 2).sum(axis=0))
    largest = vectors[np.abs(vectors).argmax(axis=0), np.arange(size)]
    return (values[order] * scale).astype(float), (vectors * np.sign(largest)).astype(float)


def _summed(rows: DataFrame, products: Callable[[np.ndarray], np.ndarray], size: int,
            kind: str, dimensions: int) -> list[list]:
    """The sum over all vectors ``x`` of a square matrix that ``products`` makes of a batch.

    Each task adds up its own batches, so ``size`` short rows per task are shuffled.
    """
    numbers = pa.list_(pa.decimal128(38, 0) if kind.startswith("decimal") else pa.float64())

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            own = products(as_matrix(batch.column(0), dimensions))
            total = own if total is None else total + own
        if total is not None:
            lines = total.tolist()
            if kind.startswith("decimal"):
                lines = [[Decimal(int(x)) for x in line] for line in lines]
            yield pa.record_batch([pa.array(range(size), pa.int32()), pa.array(lines, numbers)],
                                  ["line", "numbers"])

    found = (rows.select("x").mapInArrow(add, f"line int, numbers array<{kind}>")
             .groupBy("line").agg(*[F.sum(F.get("numbers", F.lit(k))) for k in range(size)]).collect())
    return [list(row[1:]) for row in sorted(found, key=lambda row: row[0])]


def _covariance(fit: DataFrame, count: int, sums: list[int], centre: np.ndarray) -> np.ndarray:
    """The covariance of the whole-numbered vectors in ``fit``, each entry rounded once.

    Vectors are first moved by the whole number next to the mean. Products of what is left
    are summed exactly; the remaining shift is below one and comes off at the end.
    """
    size = len(sums)

    def products(x: np.ndarray) -> np.ndarray:
        moved = x - centre
        fits = len(moved) * int(np.abs(moved).max(initial=0)) ** 2 < EXACT
        moved = moved.astype(float if fits else object)
        return (moved.T @ moved).astype(object)

    total = _summed(fit, products, size, "decimal(38,0)", size)
    rest = [s - count * int(c) for s, c in zip(sums, centre)]
    covariance = np.zeros((size, size), np.longdouble)
    for i in range(size):
        for j in range(i + 1):
            exact = Fraction(count * int(total[i][j]) - rest[i] * rest[j], count * count)
            near = float(exact)
            covariance[i, j] = covariance[j, i] = np.longdouble(near) + float(exact - Fraction(near))
    return covariance


def whiten_vectors(vectors: DataFrame, dimensions: int = DIMENSIONS,
                   components: int = COMPONENTS) -> DataFrame:
    """Projects whole-numbered vectors on their principal components, scaled to unit variance.

    ``vectors`` has ``vec_id`` and ``x``, lists of ``dimensions`` whole numbers. Means and
    covariance are those of the distinct vectors, so copies don't count, however many there
    are; only sums of products leave the tasks. All rows are returned, copies and null ids
    too. Components are numbered from 1 by falling variance. Those without variance are left
    out, so a table whose vectors are all equal, or an empty one, gives no rows.

    Returns one row per vector and component: ``vec_id, component, n`` (distinct vectors),
    ``deviation`` (the squared length of n times the vector less the sum of all; null where
    it fits no long), ``whitened``, ``explained`` (the component's share of the variance) and
    ``identity_error`` (how far the covariance of all whitened vectors is from the identity).
    """
    spark = vectors.sparkSession
    schema = ("vec_id long, component int, n long, deviation long, whitened double, "
              "explained double, identity_error double")
    table = new_work_dir(spark, "distinct-vectors")
    vectors.select("x").distinct().write.parquet(table)
    fit = spark.read.parquet(table)
    count, *sums = fit.agg(F.count("*"), *[F.sum(F.get("x", F.lit(k)).cast("decimal(38,0)"))
                                           for k in range(dimensions)]).first()
    if not count:
        return spark.createDataFrame([], schema)
    sums = [int(s) for s in sums]
    centre = np.array([round(Fraction(s, count)) for s in sums], np.int64)
    shift = np.array([float(Fraction(s, count) - int(c)) for s, c in zip(sums, centre)])
    values, directions = eigenpairs(_covariance(fit, count, sums, centre))
    share = values / values.sum() if values.any() else values
    kept = min(components, int((share > LEAST_SHARE).sum()))
    if not kept:
        return spark.createDataFrame([], schema)
    weights = directions[:, :kept] / np.sqrt(values[:kept])

    def whitened(x: np.ndarray) -> np.ndarray:
        return (x - centre - shift) @ weights

    def deviations(x: np.ndarray) -> list[int | None]:
        """Exact in 64 bits where the sum surely fits, else in numbers of any length."""
        largest = count * (int(np.abs(x - centre).max(initial=0)) + 1)
        safe = dimensions * largest ** 2 < 1 << 63
        rest = np.array([s - count * int(c) for s, c in zip(sums, centre)], np.int64 if safe else object)
        apart = count * (x - centre).astype(np.int64 if safe else object) - rest
        return [d if d < 1 << 63 else None for d in (apart * apart).sum(axis=1).tolist()]

    def squares(x: np.ndarray) -> np.ndarray:
        own = whitened(x)
        return own.T @ own

    spread = np.array(_summed(fit, squares, kept, "double", dimensions)) / count
    error = float(np.abs(spread - np.eye(kept)).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = as_matrix(batch.column("x"), dimensions)
            rows = np.repeat(np.arange(len(x)), kept)
            yield pa.record_batch(
                [batch.column("vec_id").take(pa.array(rows)),
                 pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), len(x))),
                 pa.array(np.full(len(rows), count)),
                 pa.array(deviations(x), pa.int64()).take(pa.array(rows)),
                 pa.array(whitened(x).ravel()), pa.array(np.tile(share[:kept], len(x))),
                 pa.array(np.full(len(rows), error))],
                [field.split()[0] for field in schema.split(", ")])

    return vectors.select("vec_id", "x").mapInArrow(project, schema)


def whitened_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The first 16 whitened components of all embeddings."""
    grid = grid_vectors(spark.read.parquet(f"{tables}/embeddings.parquet"), DIMENSIONS)
    return whiten_vectors(grid.withColumn("x", F.transform("x", lambda c: c + OFFSET)))
