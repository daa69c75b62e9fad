"""Named queries over a folder of raw tables: each takes ``(spark, tables_dir)``.

Every query reads ``feeds``, ``list_pages``, ``detail_pages`` and, for the
rewrite side, ``model_replies`` from ``tables_dir`` and returns a DataFrame.
Queries over the same folder in one session share one collection run and one
rewrite run (see ``faqforge.plans.runs``).  Jobs that publish datasets write
below ``out_dir``, by default a folder for these tables under ``outputs`` in
the session's shared work folder.  Returned datasets are read from the run's
own stage tables, so publishing again does not disturb them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faqforge.functions.text import html_to_text as clean_html
from faqforge.operators import envelopes, records, review
from faqforge.operators.crawl import page_yield as yield_per_page
from faqforge.operators.detail import ingest_detail_pages as ingest_details
from faqforge.functions.windows import spread, with_totals
from faqforge.plans import reports, updates
from faqforge.plans.collect import A_COLUMNS
from faqforge.plans.runs import collection_for, earlier_collection_for, rewrite_for
from faqforge.plans.store import StageStore, work_root
from faqforge.sources import list_pages as lp
from faqforge.sources import model_replies as mr
from faqforge.sources.tables import Tables

DEFAULT_SEARCH_TERM = "니다"
# Earlier collection that updates start from, in UTC.
DEFAULT_SINCE = "2026-03-04 00:00:00"


def output_dir(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> str:
    """``out_dir``, or the folder that belongs to the tables of ``tables_dir``."""
    own = hashlib.sha256(tables_dir.rstrip("/").encode()).hexdigest()[:16]
    return (out_dir or f"{work_root(spark)}/outputs/{own}").rstrip("/")


# ---- datasets and publishing ---------------------------------------------------------------


def collection_changes(spark: SparkSession, tables_dir: str, since: str = DEFAULT_SINCE) -> DataFrame:
    """Records added, removed or changed since an earlier time."""
    return updates.collection_changes(earlier_collection_for(spark, tables_dir, since), collection_for(spark, tables_dir))


def publish_faq(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The FAQ to show customers: rewritten text, or the cleaned original where the rewrite was held."""
    return reports.publish_faq(rewrite_for(spark, tables_dir))


class _StoredB:
    """A stored B, shaped like a rewrite run for the reports that only read B."""

    def __init__(self, b: DataFrame):
        self.b = b


# ---- ingestion -----------------------------------------------------------------------------


def scan_list_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One result per feed and page from the list fetch log."""
    return collection_for(spark, tables_dir).scan.drop("value")


def ingest_list_pages(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Verdict per list fetch row; quarantined rows go to a side table with body and error."""
    verdicts = lp.ingest_list_pages(Tables(spark, tables_dir).list_pages)
    store = collection_for(spark, tables_dir).store
    quarantined = F.col("verdict") == "quarantined"
    verdicts = store.materialize(verdicts.withColumns({c: F.when(quarantined, F.col(c)) for c in ("body", "error")}), "list_verdicts")
    verdicts.filter(quarantined).write.mode("overwrite").parquet(
        f"{output_dir(spark, tables_dir, out_dir)}/list_pages_quarantine"
    )
    return verdicts.select("feed_id", "page", "fetched_at", "verdict", "cause")


def ingest_detail_pages(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One usable HTML per feed and id; ids that never fetched go to a side table."""
    store = collection_for(spark, tables_dir).store
    details = store.materialize(ingest_details(Tables(spark, tables_dir).detail_pages), "detail_ingest")
    details.filter(~F.col("fetched")).write.mode("overwrite").parquet(
        f"{output_dir(spark, tables_dir, out_dir)}/detail_pages_quarantine"
    )
    return details


def ingest_model_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One final logged reply per record key, flagged when no A row has that key."""
    c = collection_for(spark, tables_dir)
    return mr.ingest_model_replies(Tables(spark, tables_dir).model_replies, c.a)


def fetch_detail_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detail page result (HTML or failure) for every collected id."""
    c = collection_for(spark, tables_dir)
    html = ingest_details(Tables(spark, tables_dir).detail_pages).select("feed_id", "source_id", "html")
    return c.fetch_results.join(html, ["feed_id", "source_id"], "left").select(
        "feed_id", "source_id", "detail_url", "fetched", F.when(F.col("fetched"), F.col("html")).alias("html"), "error"
    )


def batch_inference(spark: SparkSession, tables_dir: str, max_retries: int = 2) -> DataFrame:
    """Final logged call outcome for every A row that needs a model call."""
    return rewrite_for(spark, tables_dir, max_retries=max_retries).finals


def resume_crawl(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.resume_crawl(collection_for(spark, tables_dir))


def resume_rewrite(spark: SparkSession, tables_dir: str, max_retries: int = 2) -> DataFrame:
    return reports.resume_rewrite(rewrite_for(spark, tables_dir, max_retries=max_retries))


def crawl_waves(spark: SparkSession, tables_dir: str, wave: int = 5) -> DataFrame:
    return reports.crawl_waves(collection_for(spark, tables_dir), wave)


# ---- collection operators ------------------------------------------------------------------


def unwrap_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return collection_for(spark, tables_dir).elements.drop("is_object", "value")


def keep_object_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return envelopes.keep_object_items(collection_for(spark, tables_dir).elements)


def normalize_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return collection_for(spark, tables_dir).normalized.select(*records.KEYS, *records.RECORD_COLUMNS)


def dedup_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    return collection_for(spark, tables_dir).deduped.select(*A_COLUMNS)


def enrich_with_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    return collection_for(spark, tables_dir).a


def html_to_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fetched detail page cleaned to text."""
    pages = Tables(spark, tables_dir).detail_pages.filter(F.col("html").isNotNull())
    return spread(pages).select(
        "feed_id", "source_id", "fetched_at", clean_html(F.col("html")).alias("text")
    )


def extract_page_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = collection_for(spark, tables_dir)
    fetched = c.fetch_results.filter(F.col("fetched")).select("feed_id", "source_id")
    return fetched.join(c.details, ["feed_id", "source_id"]).select(
        "feed_id", "source_id", F.col("d_category").alias("category"), F.col("d_title").alias("title"),
        F.col("d_answer").alias("answer"),
    )


def page_yield(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = collection_for(spark, tables_dir)
    return yield_per_page(c.pages, c.walk, c.walk_rows)


def crawl_cutoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    return collection_for(spark, tables_dir).kept_pages


def plan_detail_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return collection_for(spark, tables_dir).urls


def attach_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return collection_for(spark, tables_dir).enriched.select(*records.KEYS, "raw_json", F.col("wrapped").alias("lineage"))


def collect_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.collect_metrics(collection_for(spark, tables_dir))


# ---- rewrite operators ---------------------------------------------------------------------


def unwrap_completions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rewrite_for(spark, tables_dir).completions


def parse_model_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rewrite_for(spark, tables_dir).parsed


def validate_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rewrite_for(spark, tables_dir).validated


def apply_fallback(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rewrite_for(spark, tables_dir).payloads


def transform_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.transform_metrics(rewrite_for(spark, tables_dir))


def progress_checkpoints(spark: SparkSession, tables_dir: str, step: int = 50) -> DataFrame:
    return reports.progress_checkpoints(rewrite_for(spark, tables_dir), step)


def reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.reason_counts(rewrite_for(spark, tables_dir))


# ---- review ----------------------------------------------------------------------------------


def review_search(spark: SparkSession, tables_dir: str, term: str = DEFAULT_SEARCH_TERM) -> DataFrame:
    return review.review_search(rewrite_for(spark, tables_dir).b, term)


def review_sort(spark: SparkSession, tables_dir: str, column: str = "original_title", direction: str = "asc",
                k: int | None = None) -> DataFrame:
    r = rewrite_for(spark, tables_dir)
    return review.review_sort(r.b, column, direction, k, r.store.materialize if r.store else None)


def review_held(spark: SparkSession, tables_dir: str) -> DataFrame:
    return review.review_held(rewrite_for(spark, tables_dir).b)


# ---- reports ---------------------------------------------------------------------------------


def category_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.category_summary(collection_for(spark, tables_dir))


def detail_coverage_by_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.detail_coverage_by_feed(collection_for(spark, tables_dir))


def answer_source_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.answer_source_breakdown(collection_for(spark, tables_dir))


def empty_answer_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.empty_answer_records(collection_for(spark, tables_dir))


def raw_json_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.raw_json_lineage(collection_for(spark, tables_dir))


def feed_crawl_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.feed_crawl_report(collection_for(spark, tables_dir))


def failed_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.failed_feeds(collection_for(spark, tables_dir))


def pages_past_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.pages_past_stop(collection_for(spark, tables_dir))


def refetch_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.refetch_summary(collection_for(spark, tables_dir))


def duplicate_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.duplicate_records(collection_for(spark, tables_dir))


def id_type_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.id_type_collisions(collection_for(spark, tables_dir))


def idless_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.idless_records(collection_for(spark, tables_dir))


def alias_key_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.alias_key_usage(collection_for(spark, tables_dir))


def totals_vs_collected(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.totals_vs_collected(collection_for(spark, tables_dir))


def detail_fetch_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.detail_fetch_failures(collection_for(spark, tables_dir))


def detail_title_overrides(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.detail_title_overrides(collection_for(spark, tables_dir))


def detail_category_overrides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collected records whose category came from the detail page and differs from the listing."""
    return reports.detail_category_overrides(collection_for(spark, tables_dir))


def approx_distinct_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_distinct_ids(collection_for(spark, tables_dir))


def approx_answer_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_answer_length_quantiles(collection_for(spark, tables_dir))


def retry_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.retry_outcomes(rewrite_for(spark, tables_dir))


def backoff_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.backoff_gaps(Tables(spark, tables_dir).model_replies)


def failures_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.failures_by_hour(Tables(spark, tables_dir).model_replies)


def feed_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.feed_summary(rewrite_for(spark, tables_dir))


def held_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.held_by_category(rewrite_for(spark, tables_dir))


def top_feeds_by_held(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return reports.top_feeds_by_held(rewrite_for(spark, tables_dir), k)


def unchanged_rewrites(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.unchanged_rewrites(rewrite_for(spark, tables_dir))


def question_rewrites(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.question_rewrites(rewrite_for(spark, tables_dir))


def rewrite_length_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.rewrite_length_change(rewrite_for(spark, tables_dir))


def rewrite_number_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ok rows whose rewrite lost or invented a number."""
    return reports.rewrite_number_check(rewrite_for(spark, tables_dir))


def model_token_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed, model calls, tokens paid and tokens wasted."""
    return reports.model_token_usage(rewrite_for(spark, tables_dir))


def stale_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collected ids whose detail page is older than their latest listing."""
    return reports.stale_details(collection_for(spark, tables_dir))


def answer_change_by_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed, the share of ok rows the model changed and their mean length ratio."""
    return reports.answer_change_by_feed(rewrite_for(spark, tables_dir))


def held_reasons_by_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed, the held reasons of B with their share of the feed's rows."""
    return reports.held_reasons_by_feed(rewrite_for(spark, tables_dir))
