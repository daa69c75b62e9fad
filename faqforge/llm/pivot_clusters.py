"""Clusters of vectors around centroids, with most distances ruled out by Ptolemy's inequality.

For any vector x, centroid c and pivots p and q, Ptolemy's inequality gives

    |xc| |pq| >= | |xp| |cq| - |xq| |cp| |

so the distances to a few fixed pivots, computed once, bound the distance to any
centroid from below.  A centroid is compared exactly only where that bound doesn't
exceed the distance to the nearest one known so far.  Vectors and centroids are
integers, so results don't depend on how Spark divides the work.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faqforge.llm.hidden_markov import list_values
from faqforge.plans.store import StageStore

# More pivots give closer bounds and cost more to combine: n of them make n * (n - 1) / 2 pairs.
PIVOTS = 6
# Components beyond this count as this, so that squared distances fit in 64 bits.
LARGEST = 2**26
# Rounding moves a bound by far less than this part of the distances that it comes from.
SLACK = 1e-9
ROWS_AT_ONCE = 4096


def _distances(vectors: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Rounded distance of each vector to each point."""
    return np.stack([np.sqrt(((vectors - p).astype(float) ** 2).sum(axis=1)) for p in points], axis=1)


def choose_pivots(points: np.ndarray, most: int = PIVOTS) -> np.ndarray:
    """Up to ``most`` distinct ``points``: the first, then always the one farthest from those chosen."""
    chosen = [0]
    while len(chosen) < most:
        gap = _distances(points, points[chosen]).min(axis=1)
        if not gap.max() > 0:
            break
        chosen.append(int(gap.argmax()))
    return points[chosen]


def lower_bounds(to_pivots: np.ndarray, centroid_to_pivots: np.ndarray, between: np.ndarray) -> np.ndarray:
    """Largest Ptolemaic lower bound of each vector's distance to each centroid, rounded down."""
    bound = np.zeros((len(to_pivots), len(centroid_to_pivots)))
    for p, q in combinations(range(len(between)), 2):
        one = np.outer(to_pivots[:, p], centroid_to_pivots[:, q])
        other = np.outer(to_pivots[:, q], centroid_to_pivots[:, p])
        np.maximum(bound, (np.abs(one - other) - SLACK * (one + other)) / between[p, q], out=bound)
    return bound * (1 - SLACK)


def nearest(vectors: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest centroid of each vector (the first of several) and its exact squared distance."""
    bound = lower_bounds(to_pivots, _distances(centroids, pivots), _distances(pivots, pivots)) ** 2
    best = bound.argmin(axis=1)
    least = ((vectors - centroids[best]) ** 2).sum(axis=1)
    for number, centroid in enumerate(centroids):
        open_rows = np.flatnonzero((bound[:, number] <= least) & (best != number))
        found = ((vectors[open_rows] - centroid) ** 2).sum(axis=1)
        closer = (found < least[open_rows]) | (found == least[open_rows]) & (number < best[open_rows])
        best[open_rows[closer]], least[open_rows[closer]] = number, found[closer]
    return best, least


def whole_vectors(vectors: DataFrame, dimensions: int, scale: int) -> DataFrame:
    """``vec_id`` and ``vector`` (floor of ``scale`` times each component) of the rows that can be clustered."""
    numbers = F.col("embedding").cast("array<double>")
    usable = (F.size(numbers) == dimensions) & F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(numbers, lambda x: F.floor(F.greatest(F.lit(-float(LARGEST)), F.least(F.lit(float(LARGEST)), x * scale))))
    return vectors.filter(F.coalesce(usable, F.lit(False))).select("vec_id", whole.alias("vector"))


def cluster_vectors(vectors: DataFrame, clusters: int = 40, rounds: int = 5, dimensions: int = 64, scale: int = 256,
                    start: Column | None = None) -> DataFrame:
    """Cluster ``vectors`` (``vec_id``, ``embedding``) around ``clusters`` centroids in ``rounds`` rounds.

    Vectors without exactly ``dimensions`` components, or with a null, infinite or undefined one, are left out.  Components
    become the whole number below ``scale`` times their value.  The centroids start as the vectors that come first by
    ``start`` (by default a hash of the id), ties by vector; there are fewer when there are fewer vectors.  In a round every
    vector goes to its nearest centroid, the first of several, and each centroid moves to the mean of its vectors, rounded
    down; one without vectors stays.  Returns per vector its ``cluster``, ``distance`` (squared), ``cluster_inertia`` and
    ``inertia`` (distances summed over the cluster and over all) and ``centroid``.  Repeated rows count as often as they occur.
    """
    store = StageStore(vectors.sparkSession)
    whole = whole_vectors(vectors, dimensions, scale)
    order = F.xxhash64("vec_id") if start is None else start
    first = whole.orderBy(F.asc_nulls_last(order), "vector").limit(clusters).collect()
    centroids = np.array([r.vector for r in first], np.int64).reshape(-1, dimensions)
    pivots = choose_pivots(centroids) if len(centroids) else centroids

    def batches_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                yield part, list_values(part.column("vector"))[0].reshape(-1, dimensions)

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, values in batches_of(batches):
            yield part.append_column("to_pivots", pa.FixedSizeListArray.from_arrays(
                _distances(values, pivots).ravel(), len(pivots)).cast(pa.list_(pa.float64())))

    id_type = whole.schema["vec_id"].dataType.simpleString()
    cached = store.materialize(
        whole.mapInArrow(measured, f"vec_id {id_type}, vector array<bigint>, to_pivots array<double>"), "pivot_distances")

    def assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
        for part, values in batches_of(batches):
            to_pivots = list_values(part.column("to_pivots"))[0].reshape(len(values), -1)
            yield part, values, *nearest(values, to_pivots, centroids, pivots)

    for _ in range(rounds if first else 0):
        def summed(batches: Iterator[pa.RecordBatch], centroids: np.ndarray = centroids) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((len(centroids), dimensions + 1), np.int64)
            for _, values, cluster, _ in assigned(batches, centroids):
                order = np.argsort(cluster, kind="stable")
                there, begin, n = np.unique(cluster[order], return_index=True, return_counts=True)
                sums[there] += np.column_stack([n, np.add.reduceat(values[order], begin)])
            cluster, at = sums.nonzero()
            yield pa.RecordBatch.from_arrays([pa.array(cluster), pa.array(at), pa.array(sums[cluster, at])], ["cluster", "at", "total"])

        parts = cached.mapInArrow(summed, "cluster bigint, at bigint, total bigint")
        found = parts.groupBy("cluster", "at").agg(F.sum("total").alias("total")).toPandas()
        sums = np.zeros((len(centroids), dimensions + 1), np.int64)
        sums[found["cluster"], found["at"]] = found["total"]
        size = sums[:, :1]
        centroids = np.where(size > 0, sums[:, 1:] // np.maximum(size, 1), centroids)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, _, cluster, distance in assigned(batches, centroids):
            yield pa.RecordBatch.from_arrays([part.column("vec_id"), pa.array(cluster.astype(np.int32)), pa.array(distance)],
                                             ["vec_id", "cluster", "distance"])

    final = store.materialize(cached.mapInArrow(placed, f"vec_id {id_type}, cluster int, distance bigint"), "clusters")
    # One row per centroid.
    per_cluster = {r.cluster: r.s for r in final.groupBy("cluster").agg(F.sum("distance").alias("s")).collect()}
    table = vectors.sparkSession.createDataFrame(
        [(c, s, sum(per_cluster.values()), centroids[c].tolist()) for c, s in per_cluster.items()],
        "cluster int, cluster_inertia bigint, inertia bigint, centroid array<bigint>")
    return final.join(F.broadcast(table), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
