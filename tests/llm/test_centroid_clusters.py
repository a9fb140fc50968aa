"""Vector clusters against plain exact clustering, on vectors made up for the test."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from finlake.llm import centroid_clusters as clusters

COLUMNS = "vec_id bigint, embedding array<float>, cluster string, distance string"


def _vectors(count: int) -> list[tuple]:
    rng = random.Random(5)
    centres = [[rng.gauss(0, 1) for _ in range(64)] for _ in range(5)]
    rows = [(i, [x + rng.gauss(0, 0.2) for x in rng.choice(centres)], "old", "old") for i in range(count)]
    rows += [rows[7], rows[7], (3, rows[9][1], "old", "old"), (None, rows[11][1], "old", "old")]  # repeated rows and ids
    odd = [None, [], [0.5] * 63, [0.5] * 65, [0.5] * 63 + [None], [math.nan] + [0.5] * 63, [math.inf] * 64, [3e30] * 64]
    return rows + [(1000 + i, vector, "old", "old") for i, vector in enumerate(odd)]


def _expected(rows: list[tuple]) -> list[tuple]:
    whole = [(i, [math.floor(64 * x) for x in v]) for i, v, *_ in rows if i is None or i < 1000]
    order = sorted(whole, key=lambda r: (hashlib.sha256(f"1:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1]))
    centroids, points = np.array([v for _, v in order[:16]]), np.array([v for _, v in whole])
    for last in (False, False, False, True):
        distances = ((points[:, None] - centroids[None]) ** 2).sum(axis=2)
        nearest, least = distances.argmin(axis=1), distances.min(axis=1)
        if not last:
            centroids = np.array([points[nearest == k].sum(axis=0) // max(1, (nearest == k).sum()) if (nearest == k).any() else c for k, c in enumerate(centroids)])
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    return [(i, int(k), int(d), int(least[nearest == k].sum()), int(least.sum()), digest[k]) for (i, _), k, d in zip(whole, nearest, least, strict=True)]


@pytest.mark.parametrize("count", [5, 300])
def test_clusters_equal_plain_ones(spark, count):
    rows = [(i, None if v is None else [None if x is None else float(np.float32(x)) for x in v], *rest) for i, v, *rest in _vectors(max(count, 12))]
    found = clusters.cluster_vectors(spark.createDataFrame(rows, COLUMNS)).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, _expected(rows)))


def test_no_vectors_no_clusters(spark):
    assert clusters.cluster_vectors(spark.createDataFrame([], COLUMNS)).collect() == []
    assert clusters.cluster_vectors(spark.createDataFrame([(1, [0.5], None, None)], COLUMNS)).collect() == []


@pytest.mark.parametrize("size", [3, 1000, clusters.MAX_COMPONENT - 1])
def test_bounds_never_exceed_distances_and_save_comparisons(size):
    rng = np.random.default_rng(2)
    centroids = rng.integers(-size, size + 1, (16, 64))
    points = centroids[rng.integers(0, 16, 500)] + rng.integers(-(size // 50), size // 50 + 1, (500, 64))
    pivots = np.concatenate([centroids[:5], centroids[:1]])  # equal pivots must do no harm
    cached = clusters.pivot_distances(points, pivots)
    bounds = clusters.lower_bounds(cached, clusters.pivot_distances(centroids, pivots), clusters.pivot_distances(pivots, pivots))
    exact = ((points[:, None].astype(object) - centroids[None].astype(object)) ** 2).sum(axis=2)
    assert all(int(bound) ** 2 <= distance for bound, distance in zip(bounds.ravel(), exact.ravel(), strict=True))
    nearest, least, compared = clusters.nearest_centroids(points, cached, centroids, pivots)
    assert nearest.tolist() == exact.argmin(axis=1).tolist() and least.tolist() == exact.min(axis=1).tolist()
    assert compared < 0.7 * exact.size
