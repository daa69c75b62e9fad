"""Running totals that stay parallel when one group holds a large share of rows.

A plain ``sum() over (partition by g order by o)`` puts each group in one task.
Here the ordered rows are cut into fixed-size blocks of the order column: each
block is summed in parallel, block offsets are a running sum over one row per
block, and rows inside a block add their own running sum.  No task ever sees
more than ``block`` rows of a group, plus one row per block of it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def blocked_running_sum(
    df: DataFrame,
    group_cols: list[str],
    order_col: str,
    sums: dict[str, F.Column],
    block: int = 4096,
) -> DataFrame:
    """Add one column per entry of ``sums``: the inclusive running sum of that
    expression over rows ordered by ``order_col`` within ``group_cols``.

    ``order_col`` must be an integer unique within each group.
    """
    blk = "_blk"
    staged = df.withColumn(blk, F.floor(F.col(order_col) / F.lit(block)))
    for name, expr in sums.items():
        staged = staged.withColumn(f"_v_{name}", expr)
    block_totals = staged.groupBy(*group_cols, blk).agg(
        *[F.sum(f"_v_{name}").alias(f"_bt_{name}") for name in sums]
    )
    before = Window.partitionBy(*group_cols).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    offsets = block_totals.select(
        *group_cols,
        blk,
        *[F.coalesce(F.sum(f"_bt_{name}").over(before), F.lit(0)).alias(f"_off_{name}") for name in sums],
    )
    within = Window.partitionBy(*group_cols, blk).orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    inner = staged
    for name in sums:
        inner = inner.withColumn(f"_in_{name}", F.sum(f"_v_{name}").over(within))
    out = inner.join(offsets, [*group_cols, blk])
    for name in sums:
        out = out.withColumn(name, (F.col(f"_off_{name}") + F.col(f"_in_{name}")).cast("bigint"))
    drop = [blk] + [f"_{p}_{name}" for name in sums for p in ("v", "off", "in")]
    return out.drop(*drop)


def running_sum_in_order(df: DataFrame, order: list[F.Column], sums: dict[str, F.Column],
                         materialize: Callable[[DataFrame, str], DataFrame] | None = None) -> DataFrame:
    """Add one column per entry of ``sums``: its inclusive running sum over all of ``df`` in a total order.

    Rows are range-partitioned and sorted, and each partition starts from the
    sums of the earlier ones, so no task sees more than its own range.
    ``materialize`` stores the sorted rows once, so that both reads agree.
    """
    placed = df.select("*", *[v.alias(f"_v_{n}") for n, v in sums.items()]).orderBy(*order)
    placed = placed.select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_idx"))
    if materialize is not None:
        placed = materialize(placed, "sorted")
    parts = placed.groupBy("_part").agg(*[F.sum(f"_v_{n}").alias(f"_p_{n}") for n in sums])
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("_part", *[F.coalesce(F.sum(f"_p_{n}").over(before), F.lit(0)).alias(f"_o_{n}") for n in sums])
    within = Window.partitionBy("_part").orderBy("_idx").rowsBetween(Window.unboundedPreceding, 0)
    return placed.join(F.broadcast(offsets), "_part").select(
        *df.columns, *[(F.col(f"_o_{n}") + F.sum(f"_v_{n}").over(within)).cast("bigint").alias(n) for n in sums])


# Most rows that one task ranks.
TOP_ROWS = 100_000


def first_in_order(df: DataFrame, order: list[F.Column], k: int | None,
                   materialize: Callable[[DataFrame, str], DataFrame] | None = None) -> DataFrame:
    """The first ``k`` rows of ``df`` in a total order, or all, with their ``rank`` from 1.

    Up to ``TOP_ROWS`` of them are found without a full sort: each task keeps its own first ``k``.
    """
    if k is not None and k <= TOP_ROWS:
        return df.orderBy(*order).limit(k).withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("bigint"))
    ranked = running_sum_in_order(df, order, {"rank": F.lit(1)}, materialize)
    return ranked if k is None else ranked.filter(F.col("rank") <= k)


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the default parallelism when it arrives in fewer partitions.

    Raw logs stored as a few large files (or one file with one row group) are
    read by few tasks; the per-row HTML and JSON work that follows would run
    on those few cores.  Inputs already split into enough partitions are left
    as they are, so large inputs pay no extra shuffle.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def with_totals(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Attach the columns of ``totals``, a global aggregate of exactly one row, to every row of ``df``.

    ``totals`` must come from ``agg`` without grouping keys, so its size is
    one row whatever the input; broadcasting it costs one row per task and
    ``df`` is never shuffled.
    """
    return df.join(F.broadcast(totals), how="inner")
