"""Clustering with pivots against plain k-means in whole numbers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from faqforge.llm.pivot_clusters import LARGEST, choose_pivots, cluster_vectors, lower_bounds, nearest

SCHEMA = "vec_id bigint, embedding array<float>, cluster string, vector int"


def _clusters(rows, k, rounds):
    """(id, cluster, distance, inertia) when the vectors with the least ids start as centroids."""
    kept = [(i, np.array([int(np.floor(np.clip(16 * float(x), -LARGEST, LARGEST))) for x in v])) for i, v, *_ in rows
            if v is not None and len(v) == 3 and all(x is not None and np.isfinite(x) for x in v)]
    vectors = np.array([v for _, v in kept])
    first = sorted(range(len(kept)), key=lambda j: (kept[j][0] is None, kept[j][0] or 0, kept[j][1].tolist()))[:k]
    centroids = vectors[first]
    for turn in range(rounds + 1):
        distance = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
        cluster = distance.argmin(axis=1)
        if turn < rounds:
            centroids = np.array([vectors[cluster == c].sum(axis=0) // (cluster == c).sum() if (cluster == c).any() else centroids[c]
                                  for c in range(len(centroids))])
    least = distance.min(axis=1)
    return sorted(((i, int(c), int(d), int(least.sum()), centroids[c].tolist()) for (i, _), c, d in zip(kept, cluster, least, strict=True)), key=str)


def test_clusters_equal_plain_search(spark):
    rng = np.random.default_rng(4)
    rows = [(i, [float(np.float32(x)) for x in rng.normal(size=3) + 4 * (i % 5)], None, None) for i in range(400)]
    # Copies, ties, a missing id, huge values, and vectors that can't be used.
    rows += [rows[0]] * 40 + [(None, [0.0, 0.0, 0.0], None, 1), (900, [3e38, -3e38, 0.0], None, 1), (901, None, None, 1), (902, [1.0], "x", 1),
                              (903, [float("nan"), 0.0, 0.0], "x", 1), (904, [float("inf"), 0.0, 0.0], "x", 1), (905, [None, 0.0, 0.0], "x", 1)]
    found = cluster_vectors(spark.createDataFrame(rows, SCHEMA).repartition(4), clusters=8, rounds=4, dimensions=3, scale=16, start=F.col("vec_id"))
    got = sorted(((r.vec_id, r.cluster, r.distance, r.inertia, r.centroid) for r in found.collect()), key=str)
    assert got == _clusters(rows, 8, 4)


def test_fewer_vectors_than_clusters_or_none(spark):
    rows = [(1, [1.0, 1.0, 1.0], None, None), (2, [1.0, 1.0, 1.0], None, None)]
    found = cluster_vectors(spark.createDataFrame(rows, SCHEMA), dimensions=3)
    assert {(r.vec_id, r.cluster, r.distance) for r in found.collect()} == {(1, 0, 0), (2, 0, 0)}
    assert cluster_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_bounds_hold_and_rule_out_far_centroids():
    rng = np.random.default_rng(1)
    centers = rng.integers(-900, 900, (12, 8))
    vectors = np.concatenate([c + rng.integers(-20, 20, (50, 8)) for c in centers])
    pivots = choose_pivots(centers)
    distances = lambda a, b: np.sqrt(((a[:, None] - b) ** 2).sum(axis=2))
    bound = lower_bounds(distances(vectors, pivots), distances(centers, pivots), distances(pivots, pivots))
    exact = distances(vectors, centers)
    assert (bound <= exact).all()
    assert (bound > exact.min(axis=1)[:, None]).mean() > 0.5
    cluster, squared = nearest(vectors, distances(vectors, pivots), centers, pivots)
    assert (cluster == exact.argmin(axis=1)).all() and np.allclose(squared, exact.min(axis=1) ** 2)
