"""Clusters of embedding vectors around centroids, pruned by Ptolemy's inequality.

Vectors are rounded to whole numbers, so that every distance and every mean is
exact and reruns agree bit by bit. The distances of a vector to a few fixed
pivots are computed once and kept beside it. For any two pivots p and s,
Ptolemy's inequality bounds the distance between a vector v and a centroid c
from below:

    d(v, c) >= |d(v, p) * d(c, s) - d(v, s) * d(c, p)| / d(p, s)

Only centroids whose bound does not exceed the best distance found so far are
compared with the vector itself. The bound is rounded down by more than the
error of its arithmetic, so that it never rules out the nearest centroid.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finlake.llm.tables import cut_lineage, read_table

DIMENSIONS = 64
#: A component x becomes floor(SCALE * x).
SCALE = 64
#: Larger components could overflow a squared distance; such vectors are left out.
MAX_COMPONENT = 1 << 27
CENTROIDS, ROUNDS, SEED = 16, 3, 1
#: The first starting centroids are the pivots, taken in all pairs.
PIVOTS = 6

#: Many times the relative error of a product of two rounded square roots.
_SLACK = 1e-13


def squared_distances(points: np.ndarray, to: np.ndarray) -> np.ndarray:
    apart = points - to
    return np.einsum("ij,ij->i", apart, apart)


def pivot_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The distance of each point (row) to each pivot (column)."""
    return np.sqrt(np.stack([squared_distances(points, pivot) for pivot in pivots], axis=1).astype(np.float64))


def lower_bounds(cached: np.ndarray, of_centroids: np.ndarray, of_pivots: np.ndarray) -> np.ndarray:
    """For each point and centroid, a number that their distance is never below.

    All three arguments hold distances to the pivots: those of the points, of
    the centroids and of the pivots themselves. Equal pivots say nothing.
    """
    bounds = np.zeros((len(cached), len(of_centroids)))
    for p in range(len(of_pivots)):
        for s in range(p):
            if of_pivots[p, s] > 0:
                one, other = np.outer(cached[:, p], of_centroids[:, s]), np.outer(cached[:, s], of_centroids[:, p])
                np.maximum(bounds, (np.abs(one - other) - _SLACK * (one + other)) / of_pivots[p, s], out=bounds)
    return bounds * (1 - _SLACK)


def nearest_centroids(points: np.ndarray, cached: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Each point's nearest centroid (of equally near ones the first), its squared distance, and how many distances that took."""
    bounds = lower_bounds(cached, pivot_distances(centroids, pivots), pivot_distances(pivots, pivots))
    nearest = bounds.argmin(axis=1)
    least = squared_distances(points, centroids[nearest])
    compared = len(points)
    squares = bounds * bounds * (1 - _SLACK)
    first = nearest.copy()
    for number, centroid in enumerate(centroids):
        left = np.flatnonzero((squares[:, number] <= least) & (first != number))
        distances = squared_distances(points[left], centroid)
        closer = (distances < least[left]) | ((distances == least[left]) & (number < nearest[left]))
        nearest[left[closer]], least[left[closer]] = number, distances[closer]
        compared += len(left)
    return nearest, least, compared


def _points(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.int32).reshape(-1, DIMENSIONS).astype(np.int64)


def _with_pivots(pivots: np.ndarray) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = batch["components"].flatten().to_numpy().reshape(-1, DIMENSIONS)
            packed = [[row.tobytes() for row in rows] for rows in (points.astype(np.int32), pivot_distances(points, pivots))]
            yield pa.RecordBatch.from_arrays([batch["vec_id"], *(pa.array(p, pa.binary()) for p in packed)], ["vec_id", "point", "to_pivots"])

    return keep


def _assigned(batch: pa.RecordBatch, centroids: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    points = _points(batch["point"])
    cached = np.frombuffer(b"".join(batch["to_pivots"].to_pylist()), dtype=np.float64).reshape(-1, len(pivots))
    return points, *nearest_centroids(points, cached, centroids, pivots)[:2]


def _cluster_sums(centroids: np.ndarray, pivots: np.ndarray) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """One row per task and cluster: its vectors, counted and summed."""

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
        for batch in batches:
            points, nearest, _ = _assigned(batch, centroids, pivots)
            counts += np.bincount(nearest, minlength=len(centroids))
            np.add.at(sums, nearest, points)
        yield pa.RecordBatch.from_arrays([pa.array(range(len(centroids)), pa.int32()), pa.array(counts), pa.array(list(sums), pa.list_(pa.int64()))], ["cluster", "vectors", "sums"])

    return add_up


def _assignments(centroids: np.ndarray, pivots: np.ndarray) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, nearest, least = _assigned(batch, centroids, pivots)
            yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(nearest, pa.int32()), pa.array(least)], ["vec_id", "cluster", "distance"])

    return assign


def _moved(kept: DataFrame, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Each centroid at the mean of its vectors, rounded down; one without vectors stays.

    The driver gets one row per centroid and component, however many vectors there are.
    """
    partial = kept.mapInArrow(_cluster_sums(centroids, pivots), "cluster int, vectors bigint, sums array<bigint>")
    each = partial.where("vectors > 0").select("cluster", "vectors", F.posexplode("sums").alias("place", "part"))
    total = each.groupBy("cluster", "place").agg(F.sum(F.col("part").cast("decimal(38,0)")).alias("total"), F.sum("vectors").alias("vectors"))
    moved = centroids.copy()
    for row in total.collect():
        moved[row.cluster, row.place] = int(row.total) // row.vectors
    return moved


def whole_components(vectors: DataFrame) -> DataFrame:
    """(vec_id, components) of the vectors that are complete, with each component as floor(SCALE * x)."""
    component = lambda x: F.floor(x.cast("double") * SCALE)
    fits = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double") * SCALE) < MAX_COMPONENT)
    complete = vectors.where((F.size("embedding") == DIMENSIONS) & F.forall("embedding", fits))
    return complete.select("vec_id", F.transform("embedding", component).alias("components"))


def cluster_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256) for each complete vector.

    vectors has vec_id and embedding, an array of numbers; other columns are
    not used. The CENTROIDS vectors whose hashed vec_id is smallest are the
    starting centroids; after ROUNDS rounds of assigning and averaging, each
    vector gets its nearest centroid, the squared distance to it, that
    distance summed over the cluster and over all vectors, and a hash of the
    centroid's components. Of equally near centroids the first counts.

    Left out are vectors of another length than DIMENSIONS, null ones, and
    those with a null, infinite or NaN component or one of 2 million and more.
    Repeated rows each count and each get a row; a null vec_id is a vector as
    any other. With fewer vectors than centroids, each starts one.
    """
    spark, whole = vectors.sparkSession, whole_components(vectors)
    order = F.sha2(F.concat(F.lit(f"{SEED}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    start = whole.orderBy(order, "components").limit(CENTROIDS).collect()
    result = "vec_id bigint, cluster int, distance bigint, cluster_inertia bigint, inertia bigint, centroid_sha256 string"
    if not start:
        return spark.createDataFrame([], result)
    centroids = np.array([row.components for row in start], dtype=np.int64)
    pivots = centroids[:PIVOTS]
    kept = cut_lineage(whole.mapInArrow(_with_pivots(pivots), "vec_id bigint, point binary, to_pivots binary"))
    for _ in range(ROUNDS):
        centroids = _moved(kept, centroids, pivots)

    assigned = cut_lineage(kept.mapInArrow(_assignments(centroids, pivots), "vec_id bigint, cluster int, distance bigint"))
    inertia = {row.cluster: row.inertia for row in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    named = [(number, total, sum(inertia.values()), hashlib.sha256(",".join(map(str, centroids[number].tolist())).encode()).hexdigest()) for number, total in inertia.items()]
    clusters = spark.createDataFrame(named, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return assigned.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every complete vector of `embeddings` with its cluster."""
    return cluster_vectors(read_table(spark, folder, "embeddings"))
