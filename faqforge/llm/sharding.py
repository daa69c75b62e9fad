"""Sharding by weighted rendezvous hashing.

Every record scores each shard by a hash of its key and the shard's number and
goes to the best score.  A record's shard depends on nothing else, so adding a
shard moves only the records that the new shard wins, about its share of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faqforge.plans.store import StageStore

# Rows that one task numbers; shards are numbered in blocks of about this many rows.
BLOCK_ROWS = 100_000


def rendezvous(key: Column, weights: Sequence[float]) -> Column:
    """Number of the shard that ``key`` belongs to; shards get keys in proportion to ``weights``."""

    def cost(shard: int, weight: float) -> Column:
        # A uniform number in (0, 1) from the upper 53 bits; -log(u) / weight is smallest with odds of weight.
        bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11)
        return -F.log((bits + F.lit(0.5)) / F.lit(float(2**53))) / F.lit(float(weight))

    costs = [F.struct(cost(i, w).alias("cost"), F.lit(i).alias("shard")) for i, w in enumerate(weights)]
    return F.array_min(F.array(*costs))["shard"]


def _key() -> Column:
    """Hash of a row's id, or of its text where it has none."""
    return F.when(F.col("doc_id").isNotNull(), F.xxhash64("doc_id")).otherwise(F.xxhash64("text"))


def with_shard(docs: DataFrame, weights: Sequence[float] = (1.0,) * 8) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) with the number of each row's shard in column ``shard``, replacing any such column.

    Nothing is shuffled.  Rows without an id are placed by their text, so they spread too.
    """
    return docs.withColumn("shard", rendezvous(_key(), weights))


def assign_shards(docs: DataFrame, weights: Sequence[float] = (1.0,) * 8, added_weight: float = 1.0) -> DataFrame:
    """Shard and place of every row of ``docs`` (``doc_id``, ``text``).

    ``slot`` numbers the rows of a shard from 0 without gaps.  ``grown_shard``
    is the shard after one more, of weight ``added_weight``, has been added.
    ``size`` is the text's UTF-8 length plus 1.  Rows without an id are placed
    by their text, so they spread too; a null text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id", (F.octet_length(text) + F.lit(1)).cast("long").alias("size"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        _key().alias("_key"))
    rows = rows.select("doc_id", "size", "text_crc32", rendezvous(F.col("_key"), weights).alias("shard"),
                       rendezvous(F.col("_key"), [*weights, added_weight]).alias("grown_shard"), "_key")
    # Stored with a number for each row, so blocks are even whatever the keys are and hold no ties.
    placed = StageStore(docs.sparkSession).materialize(
        rows.drop("_key").withColumn("_row", F.monotonically_increasing_id()), "placed")

    blocks = placed.count() // BLOCK_ROWS + 1
    placed = placed.withColumn("_block", F.pmod(F.xxhash64("_row"), F.lit(blocks)))
    in_block = Window.partitionBy("shard", "_block").orderBy("_row")
    numbered = placed.withColumn("_n", F.row_number().over(in_block))
    sizes = placed.groupBy("shard", "_block").agg(F.count("*").alias("_rows"))
    earlier = Window.partitionBy("shard").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", "_block", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start"))
    return numbered.join(starts, ["shard", "_block"]).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard",
        (F.col("_start") + F.col("_n") - 1).cast("long").alias("slot"), "grown_shard")
