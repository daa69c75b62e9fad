"""Collection: feeds, list pages and detail pages to dataset A.

    list pages -> latest fetch per page -> unwrap -> objects -> normalize
      -> first listing per key -> stop rules per feed -> kept pages
      -> left join detail results -> A

``Collection`` builds each stage once as a lazy DataFrame so that reports can
reuse them; nothing runs until an action.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faqforge.operators import crawl, detail, envelopes, records
from faqforge.operators.records import KEYS, RECORD_COLUMNS
from faqforge.plans.store import StageStore
from faqforge.sources.list_pages import scan_with_values
from faqforge.sources.tables import Tables

A_COLUMNS = [*KEYS, *RECORD_COLUMNS]


class Collection:
    """All stages of one collection run over a set of raw tables."""

    def __init__(self, feeds: DataFrame, list_pages: DataFrame | None, detail_pages: DataFrame | None,
                 profile: detail.MarkupProfile = detail.FAQ_PROFILE, store: StageStore | None = None):
        self.feeds = feeds
        self.list_pages = list_pages
        self.detail_pages = detail_pages
        self.profile = profile
        self.store = store

    def _stage(self, df: DataFrame, name: str) -> DataFrame:
        """Write a stage read by several later stages and read it back.

        Without a store the stage stays a lazy frame (for small inputs).
        """
        return self.store.materialize(df, name) if self.store else df

    @classmethod
    def from_tables(cls, tables: Tables, store: StageStore | None = None) -> "Collection":
        return cls(tables.feeds, tables.list_pages, tables.detail_pages, store=store)

    @classmethod
    def from_parsed(cls, feeds: DataFrame, envelopes: DataFrame, records: DataFrame, details: DataFrame,
                    store: StageStore | None = None) -> "Collection":
        """A run over results parsed earlier: one row per page, keyed records, and one detail result per id."""
        run = cls(feeds, None, None, store=store)
        run.envelopes, run.normalized, run.details = envelopes, records, details
        return run

    def with_details(self, detail_pages: DataFrame) -> "Collection":
        """The same crawl with other detail pages; what was made of the list pages is kept."""
        run = Collection(self.feeds, self.list_pages, detail_pages, self.profile, self.store)
        run.envelopes, run.normalized, run.pages, run.walk = self.envelopes, self.normalized, self.pages, self.walk
        return run

    @cached_property
    def scan(self) -> DataFrame:
        return scan_with_values(self.list_pages)

    @cached_property
    def elements(self) -> DataFrame:
        return envelopes.explode_elements(envelopes.page_envelopes(self.scan))

    @cached_property
    def parsed(self) -> DataFrame:
        """Pages and their records from one pass over the bodies, so that no item is stored before it is a record.

        The first row of each page has the page's columns in ``of_page``; rows that are no record have a false or null ``is_object``.
        """
        elements = envelopes.explode_elements(envelopes.page_envelopes(self.scan), with_pages=True)
        items = elements.select(*KEYS, "of_page", "is_object", *[
            F.when(F.col("is_object"), F.col(c)).alias(name) for c, name in (("element", "item_json"), ("value", "item_value"))])
        return self._stage(records.with_record_key(records.normalize_with_aliases(items, "of_page", "is_object")), "parsed")

    @cached_property
    def envelopes(self) -> DataFrame:
        """One row per stored page: fetches, outcome, number of items and paging totals."""
        return self.parsed.filter(F.col("of_page").isNotNull()).select("feed_id", "page", "of_page.*")

    @cached_property
    def normalized(self) -> DataFrame:
        """Records of every usable page, with alias provenance and the dedup key."""
        return self.parsed.filter("is_object").drop("of_page", "is_object")

    @cached_property
    def firsts(self) -> DataFrame:
        """First listing per dedup key over all usable pages.

        Kept pages form a prefix of each feed, so a key's first listing over all
        pages is its first listing over the kept pages whenever it is kept.
        """
        return (records.first_listings_of_wide if self.store else records.first_listings)(self.normalized)

    @cached_property
    def pages(self) -> DataFrame:
        return self._stage(crawl.page_table(self.envelopes, self.firsts), "pages")

    @cached_property
    def walk(self) -> DataFrame:
        return self._stage(crawl.crawl_walk(self.pages, self.feeds), "walk")

    @cached_property
    def walk_rows(self) -> int:
        """Row count of the stored walk (one per feed), which sizes the joins to it."""
        return self.walk.count()

    @cached_property
    def kept_pages(self) -> DataFrame:
        return crawl.crawl_cutoff(self.pages, self.walk, self.walk_rows)

    def on_kept_pages(self, df: DataFrame) -> DataFrame:
        return crawl.on_kept_pages(df, self.walk, self.walk_rows)

    @cached_property
    def kept_records(self) -> DataFrame:
        """Normalized records on kept pages, duplicates included."""
        return self.on_kept_pages(self.normalized)

    @cached_property
    def deduped(self) -> DataFrame:
        return self.on_kept_pages(self.firsts)

    @cached_property
    def details(self) -> DataFrame:
        return self._stage(detail.detail_results(self.detail_pages, self.profile), "details")

    @cached_property
    def urls(self) -> DataFrame:
        return detail.plan_detail_urls(self.deduped, self.feeds)

    @cached_property
    def enriched(self) -> DataFrame:
        """A with report columns (wrapped, from_detail, listed_question, ...)."""
        return self._stage(detail.enrich_with_detail(self.deduped, self.details, self.feeds), "enriched")

    @cached_property
    def texts(self) -> DataFrame:
        """A's texts with their ``record_key``, for jobs that need no JSON and so shouldn't move or store it."""
        texts = detail.enrich_with_detail(self.deduped, self.details, self.feeds)
        return self._stage(texts.select(*KEYS, "record_key", "source_id", "category", "title", "question", "answer"), "texts")

    @cached_property
    def a(self) -> DataFrame:
        """Dataset A: one normalized, deduplicated, detail-enriched record per item."""
        return self.enriched.select(*A_COLUMNS)

    @cached_property
    def fetch_results(self) -> DataFrame:
        """Detail result for every collected id: fetched flag, URL and failure."""
        ids = detail.plan_detail_urls(self.deduped, self.feeds, "left")
        return ids.join(self.details, ["feed_id", "source_id"], "left").select(
            "feed_id",
            "source_id",
            "detail_url",
            F.coalesce("fetched", F.lit(False)).alias("fetched"),
            F.when(F.col("fetched").isNull(), F.lit("not_fetched"))
            .when(~F.col("fetched"), F.col("last_error"))
            .alias("error"),
            "d_answer",
            "html_empty",
        )
