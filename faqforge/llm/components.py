"""Connected components of a distributed graph, without collecting any part of it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faqforge.plans.store import StageStore


def connected_components(links: DataFrame, store: StageStore) -> DataFrame:
    """Rows (``node``, ``root``) for every node of ``links`` (``a``, ``b``) that isn't the least of its component.

    Alternates two steps until nothing changes: each node hands its larger
    neighbours to its least neighbour, then its smaller ones.  Components turn
    into stars in a number of rounds that grows with the logarithm of their
    size.  Every round is stored, so a lost executor repeats one round at most.
    """

    def least(edges: DataFrame) -> DataFrame:
        """Edges (a, b) with the least of ``a`` and its neighbours."""
        return edges.join(edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m")), "a")

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    edges = store.materialize(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct(), "links-0")
    before, now, step = None, state(edges), 0
    while now != before:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = least(both).filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        # Here every edge goes from a larger to a smaller node.
        smaller = least(larger)
        edges = smaller.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
            smaller.select("a", F.col("m").alias("b"))).filter("a <> b").distinct()
        step += 1
        edges = store.materialize(edges, f"links-{step}")
        before, now = now, state(edges)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
