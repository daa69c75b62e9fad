"""Mapping list items onto FAQ record columns, and first-wins deduplication."""

from __future__ import annotations

from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faqforge.functions.joins import BROADCAST_MAX_ROWS
from faqforge.functions.jsonx import member, truthy, vtype

# Record columns and the item keys that may supply them, first truthy wins.
ALIASES = {
    "source_id": ["id", "idx", "faq_id", "seq"],
    "category": ["category", "category_name"],
    "title": ["title", "subject", "question"],
    "question": ["question", "title", "subject"],
    "answer": ["answer", "contents", "content"],
    "created_at": ["created_at", "regist_date"],
    "updated_at": ["updated_at", "modify_date"],
}

RECORD_COLUMNS = [
    "source_id",
    "category",
    "title",
    "question",
    "answer",
    "created_at",
    "updated_at",
    "raw_json",
]
KEYS = ["feed_id", "page", "pos"]


def _alias_keys() -> list[str]:
    keys: list[str] = []
    for aliases in ALIASES.values():
        keys += [k for k in aliases if k not in keys]
    return keys


def _pick(item_s: F.Column, aliases: list[str]) -> tuple[F.Column, F.Column, F.Column]:
    """(value, alias, json type) of the first truthy alias, else ('', '', null).

    Reads the per-key flags ``_t_<key>`` and types ``_k_<key>`` staged earlier.
    """
    value = F.lit("")
    alias = F.lit("")
    kind = F.lit(None).cast("string")
    for key in reversed(aliases):
        hit = F.col(f"_t_{key}")
        value = F.when(hit, item_s[key]).otherwise(value)
        alias = F.when(hit, F.lit(key)).otherwise(alias)
        kind = F.when(hit, F.col(f"_k_{key}")).otherwise(kind)
    return value, alias, kind


@lru_cache(maxsize=1)
def _alias_columns(context: SparkContext) -> tuple[list[Column], list[Column]]:
    """Flags and types of every alias key, and the columns picked by them; put together once, as they are many."""
    flags = []
    for key in _alias_keys():
        v = member(F.col("_v"), key)
        flags += [truthy(v).alias(f"_t_{key}"), vtype(v).alias(f"_k_{key}")]
    cols = []
    for name, aliases in ALIASES.items():
        value, alias, kind = _pick(F.col("_s"), aliases)
        cols.append(value.alias(name))
        cols.append(alias.alias(f"alias_{name}"))
        if name == "source_id":
            cols.append(kind.alias("id_type"))
    return flags, cols


def normalize_with_aliases(items: DataFrame, *carried: str) -> DataFrame:
    """Normalized records plus, per column, the alias that supplied it.

    Adds ``alias_<column>`` for each mapped column and ``id_type`` (the JSON
    type of the id value) next to the record columns.  Truthiness of every
    alias key is computed once, in its own projection, and shared by the
    value, alias and type picks.  Columns named in ``carried`` are kept as they are.
    """
    item_v = F.col("item_value") if "item_value" in items.columns else F.try_parse_json("item_json")
    staged = items.select(
        *KEYS, *carried, "item_json", item_v.alias("_v"), F.from_json("item_json", "map<string,string>").alias("_s")
    )
    flags, cols = _alias_columns(items.sparkSession.sparkContext)
    staged = staged.select(*KEYS, *carried, "item_json", "_s", *flags)
    return staged.select(*KEYS, *carried, *cols, F.col("item_json").alias("raw_json"))


def with_record_key(records: DataFrame) -> DataFrame:
    """Add ``record_key``: the id when non-empty, else a SHA-256 of the item JSON."""
    key = F.when(F.col("source_id") != "", F.concat(F.lit("i:"), F.col("source_id"))).otherwise(
        F.concat(F.lit("j:"), F.sha2(F.col("raw_json"), 256))
    )
    return records.withColumn("record_key", key)


def first_listings_of_wide(records: DataFrame) -> DataFrame:
    """``first_listings`` of stored records with their texts, which stay where they are.

    Only keys and places are shuffled.  The keys that are listed more than once are few, so they are sent to every
    task; above a fixed number of them, all records are shuffled instead.
    """
    repeated = records.groupBy("feed_id", "record_key").agg(
        F.min(F.struct("page", "pos")).alias("_first"), F.count(F.lit(1)).alias("_listings")).filter("_listings > 1").drop("_listings")
    if repeated.limit(BROADCAST_MAX_ROWS + 1).count() > BROADCAST_MAX_ROWS:
        return first_listings(records)
    found = records.join(F.broadcast(repeated), ["feed_id", "record_key"], "left")
    return found.filter(F.col("_first").isNull() | (F.struct("page", "pos") == F.col("_first"))).select(*records.columns)


def first_listings(records: DataFrame) -> DataFrame:
    """Keep the least (page, pos) listing of each (feed_id, record_key).

    One shuffle on the dedup key; the row-number filter lets Spark keep one row
    per key in each map task before the exchange, so a hot key is reduced
    map-side instead of landing whole in one task.
    """
    keyed = records if "record_key" in records.columns else with_record_key(records)
    first = Window.partitionBy("feed_id", "record_key").orderBy("page", "pos")
    return keyed.withColumn("_rn", F.row_number().over(first)).filter(F.col("_rn") == 1).drop("_rn")
