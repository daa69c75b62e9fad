"""Queries that apply the corpus operators to the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faqforge.llm.compression_quality import fit_compression_model, score_quality
from faqforge.llm.decontamination import find_benchmark_leaks
from faqforge.llm.language_model import score_language
from faqforge.llm.licence_scan import scan_licences
from faqforge.llm.pivot_clusters import cluster_vectors
from faqforge.llm.quality_rules import apply_quality_rules
from faqforge.llm.sequence_packing import encode_documents, pack_sequences
from faqforge.llm.sharding import assign_shards
from faqforge.llm.simhash import near_duplicates
from faqforge.llm.source_mixing import mix_sources
from faqforge.llm.token_counts import count_tokens
from faqforge.llm.url_filters import filter_urls
from faqforge.sources.tables import read_table


KEEP_SCORE = 0.7


def vocabulary() -> str:
    """Path of the vocabulary file that queries use when none is named, in ``$TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def held_out(folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold kept out of training, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(False))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compression score of every document, learned from labelled documents outside the held-out quarter."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    training = read_table(spark, tables_dir, "labels").filter(~held_out(4, 2))
    scored = score_quality(docs, fit_compression_model(docs, training))
    return scored.select("doc_id", held_out(4, 2).alias("held_out"), F.col("quality_score").alias("score"),
                         (F.col("quality_score") >= KEEP_SCORE).cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))


def language_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document, learned from documents outside the held-out fifth."""
    scored = score_language(read_table(spark, tables_dir, "documents"), ~held_out(5, 1))
    return scored.select("doc_id", held_out(5, 1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item."""
    return find_benchmark_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading of every document in a mixture that repeats no source more than twice."""
    mixed = mix_sources(read_table(spark, tables_dir, "documents").select("doc_id", "source", "text"))
    return mixed.select("doc_id", "source", F.col("mix_tokens").alias("n_tokens"), F.col("mix_pass").alias("pass"),
                        F.col("mix_block").alias("block"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path and verdict of every page URL."""
    return filter_urls(read_table(spark, tables_dir, "pages"))


def rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    return apply_quality_rules(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed_rules")


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences stated in every document."""
    return scan_licences(read_table(spark, tables_dir, "documents"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document over eight equal shards, and its shard among nine."""
    return assign_shards(read_table(spark, tables_dir, "documents"))


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Token count of every document; ``tokenizer`` defaults to a vocabulary in ``$TOKENIZER_DIR``."""
    return count_tokens(read_table(spark, tables_dir, "documents"), tokenizer or vocabulary())


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Place of every piece of every document in sequences of up to 4096 tokens, with a checksum of its ids."""
    pieces = encode_documents(read_table(spark, tables_dir, "documents"), tokenizer or vocabulary())
    return pack_sequences(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster of every usable embedding, with the checksum of its centroid, so that two runs can be compared."""
    start = F.sha2(F.concat(F.lit("2:"), F.col("vec_id").cast("string")), 256)
    found = cluster_vectors(read_table(spark, tables_dir, "embeddings"), start=start)
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia",
                        F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256"))
