"""Pipeline from raw documents to a sharded training corpus.

Rejects poor text, keeps one document of each near-duplicate group, removes
documents that hold benchmark items, mixes the sources and deals the result
into shards.  Each stage is written as Parquet and read back by the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faqforge.llm.compression_quality import fit_compression_model, score_quality
from faqforge.llm.decontamination import find_benchmark_leaks
from faqforge.llm.queries import KEEP_SCORE, held_out
from faqforge.llm.sharding import with_shard
from faqforge.llm.simhash import near_duplicates
from faqforge.llm.source_mixing import mix_sources
from faqforge.plans.store import StageStore
from faqforge.sources.tables import read_table

# Columns that stages add for themselves; no document column is expected to begin like this.
OWN = "_stage_"


def keep_good_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the compression classifier accepts, learned from the labelled ones among them."""
    labels = read_table(spark, tables_dir, "labels").filter(~held_out(4, 2))
    scored = score_quality(docs, fit_compression_model(docs.select("doc_id", "text"), labels), f"{OWN}score")
    return scored.filter(F.col(f"{OWN}score") >= KEEP_SCORE).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates; rows are numbered first, so repeated or missing ids don't matter."""
    row = f"{OWN}row"
    numbered = StageStore(spark).materialize(docs.withColumn(row, F.monotonically_increasing_id()), "numbered")
    groups = near_duplicates(numbered.select(F.col(row).alias("doc_id"), "text"))
    kept = groups.filter("doc_id = component_id").select(F.col("doc_id").alias(row))
    return numbered.join(kept, row, "left_semi").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item; texts are told apart by hash, so missing ids don't matter."""
    key = F.xxhash64("text")
    leaks = find_benchmark_leaks(docs.select(key.alias("doc_id"), "text"), read_table(spark, tables_dir, "benchmark"))
    leaked = leaks.select(F.col("doc_id").alias(f"{OWN}key")).distinct()
    return docs.join(leaked, key == F.col(f"{OWN}key"), "left_anti").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document at least once, and those of small sources again until the sources have their target weights."""
    return mix_sources(docs, prefix=OWN).select(*docs.columns)


def shard(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with the shard each belongs to."""
    return with_shard(docs)


STAGES = [
    ("quality", keep_good_text),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    store = StageStore(spark)
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = store.materialize(stage(spark, docs, tables_dir), name)
    return docs
