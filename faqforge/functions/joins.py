"""Joins of large frames to per-key tables, safe when one key holds a large share of rows.

A plain shuffle join on ``feed_id`` sends every row of a feed to one task, so
a feed holding a third of the rows makes one task do a third of the work.
The per-feed side is tiny next to the rows it annotates, so it is broadcast
when its measured row count is within a bound.  Past the bound the small
side is replicated into salt buckets and each big row takes a bucket from a
hash of other columns, which splits a hot key over that many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest per-key table sent to every task; a few short columns per row keep this near 10 MB.
BROADCAST_MAX_ROWS = 200_000
# Tasks a single hot key is spread over when the per-key table is too large to broadcast.
SALT_BUCKETS = 64


def join_per_key(big: DataFrame, small: DataFrame, key: str | list[str], how: str = "inner",
                 salt_by: list[str] | None = None, small_rows: int | None = None,
                 max_rows: int = BROADCAST_MAX_ROWS, buckets: int = SALT_BUCKETS) -> DataFrame:
    """Join ``big`` to ``small``, which has at most one row per ``key``; ``how`` is inner or left.

    ``small_rows`` is the row count of ``small`` when the caller already knows
    it; otherwise it is counted.  ``salt_by`` names columns of ``big`` whose
    hash picks the salt bucket (default: all of them).
    """
    keys = [key] if isinstance(key, str) else list(key)
    if how not in ("inner", "left"):
        raise ValueError(f"unsupported join type {how!r}")
    n = small.count() if small_rows is None else small_rows
    if n <= max_rows:
        return big.join(F.broadcast(small), keys, how)
    salt_cols = salt_by or [c for c in big.columns if c not in keys]
    salted_small = small.select("*", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))).alias("_salt"))
    salted_big = big.select("*", F.pmod(F.xxhash64(*salt_cols), F.lit(buckets)).cast("int").alias("_salt"))
    # Spark's size estimate misses the copies and would send them all through the driver, so the join is a shuffled one.
    return salted_big.join(salted_small.hint("merge"), [*keys, "_salt"], how).drop("_salt")


def left_join_by_id(df: DataFrame, other: DataFrame, keys: list[str], id_col: str = "source_id") -> DataFrame:
    """Left join on ``keys`` for rows whose ``id_col`` is non-empty; rows with an empty id bypass it.

    Rows without an id can never match, and they all share one join key per
    feed, so a feed full of id-less items would put them in a single task.
    They skip the shuffle and get nulls for ``other``'s columns instead.
    """
    blank = F.coalesce(F.col(id_col), F.lit("")) == ""
    extra = [f for f in other.schema.fields if f.name not in keys]
    matched = df.filter(~blank).join(other, keys, "left")
    skipped = df.filter(blank).select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in extra])
    return matched.unionByName(skipped)
