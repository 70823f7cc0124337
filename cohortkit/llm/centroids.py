"""Clusters of embedding vectors around centroids, in whole numbers and with exact distances."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.vectors import as_matrix, grid_vectors
from cohortkit.session import new_work_dir

CENTROIDS = 16
ROUNDS = 3
DIMENSIONS = 64


class Bisectors:
    """Finds each point's nearest centroid by a tournament over the planes between centroids.

    The points nearer to centroid j than to centroid i lie on one side of a plane. Its normal
    and threshold are whole numbers, made once per pair. A point meets the centroids in turn:
    one product and one comparison eliminate either the best so far or its rival, so k
    centroids take k - 1 tests and no distance. A point on the plane stays with the smaller
    number. The pairs' normals take k * k * d numbers, so this is for up to some hundred
    centroids.
    """

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        squares = (centroids * centroids).sum(axis=1)
        self.normals = 2 * (centroids[None] - centroids[:, None])
        self.thresholds = squares[None] - squares[:, None]

    def nearest(self, points: np.ndarray) -> np.ndarray:
        """The number of the nearest centroid of each row of ``points``."""
        best = np.zeros(len(points), np.int64)
        for rival in range(1, len(self.centroids)):
            side = np.einsum("nd,nd->n", points, self.normals[best, rival])
            best[side > self.thresholds[best, rival]] = rival
        return best

    def distances(self, points: np.ndarray, chosen: np.ndarray) -> np.ndarray:
        """The squared distance of each point to its chosen centroid."""
        apart = points - self.centroids[chosen]
        return np.einsum("nd,nd->n", apart, apart)


def _seeds(points: DataFrame, count: int) -> np.ndarray:
    """The vectors whose ids have the least hashes, in the order of the hashes."""
    order = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256)
    found = points.orderBy(order.asc_nulls_last(), "x").limit(count).collect()
    return np.array([row.x for row in found], np.int64)


def _moved(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Centroids at the rounded-down mean of their points; those without points stay."""
    planes, (count, dimensions) = Bisectors(centroids), centroids.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes, totals = np.zeros(count, np.int64), np.zeros((count, dimensions), np.int64)
        for batch in batches:
            held = as_matrix(batch.column(0), dimensions)
            chosen = planes.nearest(held)
            for cluster in np.unique(chosen):
                own = held[chosen == cluster]
                sizes[cluster] += len(own)
                totals[cluster] += own.sum(axis=0)
        yield pa.record_batch([pa.array(np.arange(count)), pa.array(sizes), pa.array(totals.tolist())],
                              ["cluster", "size", "totals"])

    rows = (points.select("x").mapInArrow(sums, "cluster long, size long, totals array<long>")
            .groupBy("cluster").agg(F.sum("size"), *[F.sum(F.get("totals", F.lit(k)))
                                                     for k in range(dimensions)]).collect())
    moved = centroids.copy()
    for cluster, size, *totals in rows:
        if size:
            moved[cluster] = [total // size for total in totals]
    return moved


def cluster_vectors(vectors: DataFrame, centroids: int = CENTROIDS, rounds: int = ROUNDS,
                    dimensions: int = DIMENSIONS) -> DataFrame:
    """Groups the vectors of ``vec_id, embedding`` around ``centroids`` means.

    Components become whole numbers (``grid_vectors`` says which vectors are left out), so
    ties and means are exact and the result doesn't depend on how rows are dealt out. The
    first centroids are the vectors whose ids have the least hashes; fewer vectors give fewer
    centroids. Each round assigns all vectors to their nearest centroid and moves the
    centroids to the means. Only sums per task and centroid are shuffled, so a vector that
    many rows share costs no more than others. Repeated rows count each time, a null id is
    kept, an empty table gives an empty result.

    Returns ``vec_id, cluster, distance`` (squared), ``cluster_inertia`` and ``inertia``
    (distances summed over the cluster and over all; null where a sum fits no long), and
    ``centroid``, the cluster's centre.
    """
    spark = vectors.sparkSession
    table = new_work_dir(spark, "grid-vectors")
    grid_vectors(vectors, dimensions).write.parquet(table)
    points = spark.read.parquet(table)
    centres = _seeds(points, centroids).reshape(-1, dimensions)
    for _ in range(rounds if len(centres) else 0):
        centres = _moved(points, centres)
    planes = Bisectors(centres)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = as_matrix(batch.column("x"), dimensions)
            chosen = planes.nearest(held)
            yield pa.record_batch([batch.column("vec_id"), pa.array(chosen.astype(np.int32)),
                                   pa.array(planes.distances(held, chosen))],
                                  ["vec_id", "cluster", "distance"])

    assigned = points.mapInArrow(assign, "vec_id long, cluster int, distance long")
    sums = dict(map(tuple, assigned.groupBy("cluster").agg(F.try_sum("distance")).collect()))
    whole = None if None in sums.values() or sum(sums.values()) >= 1 << 63 else sum(sums.values())
    # One row per centroid.
    clusters = spark.createDataFrame(
        [(k, total, whole, centres[k].tolist()) for k, total in sums.items()],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return (assigned.join(F.broadcast(clusters), "cluster")
            .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid"))


def clustered_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """All embeddings in 16 clusters, with a hash of each cluster's centre."""
    found = cluster_vectors(spark.read.parquet(f"{tables}/embeddings.parquet"))
    return found.withColumn("centroid_sha256", F.sha2(F.array_join("centroid", ","), 256)).drop("centroid")
