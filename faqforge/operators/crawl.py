"""Crawl stop rules: which list pages a sequential crawl would have kept.

The rules only look backwards, so they can be evaluated for every stored page
at once and the crawl's end found with per-feed minimums instead of a
page-by-page loop.  Walking pages 1, 2, ... of a feed, the first rule that
fires ends the crawl:

1. ``max_pages``: the page number exceeds the feed's page limit (not kept);
2. ``no_more_pages``: no fetch row exists for the page (not kept);
3. ``failed_page``: the page's latest fetch is not usable; the feed is failed
   and keeps nothing;
4. ``empty_page``: the item list is empty (not kept);
5. ``no_new_records``: the page adds no new dedup key (kept);
6. ``total_pages``: the page's integer total_pages is reached (kept);
7. ``total_count``: the integer total_count is reached by the unique records
   so far (kept).

A short page does not stop the crawl.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faqforge.functions.joins import join_per_key
from faqforge.functions.windows import blocked_running_sum

KEPT_RULES = ("no_new_records", "total_pages", "total_count")


def page_table(envelopes: DataFrame, firsts: DataFrame) -> DataFrame:
    """One row per stored (feed_id, page) with what the stop rules need.

    ``envelopes`` has one row per stored page (usable or not); ``firsts`` holds
    the first listing of every dedup key over all usable pages, and
    ``new_records`` counts those first listed on the page.  Running sums give
    ``unique_so_far`` and ``pages_so_far`` (stored pages numbered 1..page).
    """
    new_per_page = firsts.groupBy("feed_id", "page").agg(F.count(F.lit(1)).alias("new_records"))
    pages = (
        envelopes.select("feed_id", "page", "ok", "n_elements", "total_pages", "total_count")
        .join(new_per_page, ["feed_id", "page"], "left")
        .withColumn("new_records", F.coalesce("new_records", F.lit(0)).cast("bigint"))
    )
    return blocked_running_sum(
        pages,
        ["feed_id"],
        "page",
        {
            "unique_so_far": F.col("new_records"),
            "pages_so_far": F.when(F.col("page") >= 1, F.lit(1)).otherwise(F.lit(0)),
        },
    )


def crawl_walk(pages: DataFrame, feeds: DataFrame) -> DataFrame:
    """Per feed: how and where its crawl ended.

    Columns: feed_id, stop_rule, stop_page, kept_pages (last kept page number),
    failed, finished.  Feeds come from ``feeds`` and from the stored pages; a
    feed missing from ``feeds`` has no page limit.  The first missing page is
    one past the last page p whose pages 1..p are all stored.
    """
    tp, tc, n = F.col("total_pages"), F.col("total_count"), F.col("n_elements")
    rule = (
        F.when(~F.col("ok"), "failed_page")
        .when(n == 0, "empty_page")
        .when(F.col("new_records") == 0, "no_new_records")
        .when(tp.isNotNull() & (F.col("page") >= tp), "total_pages")
        .when(tc.isNotNull() & (F.col("unique_so_far") >= tc), "total_count")
    )
    complete = (F.col("page") >= 1) & (F.col("pages_so_far") == F.col("page"))
    per_feed = pages.groupBy("feed_id").agg(
        F.min(F.when(rule.isNotNull(), F.col("page"))).alias("event_page"),
        F.min_by(rule, F.when(rule.isNotNull(), F.col("page"))).alias("event_rule"),
        F.max(F.when(complete, F.col("page"))).alias("_complete"),
    )
    walk = per_feed.join(feeds.select("feed_id", "max_pages"), "feed_id", "full")
    gap_page = F.coalesce(F.col("_complete"), F.lit(0)) + 1
    limit_page = F.when(F.col("max_pages").isNotNull(), F.greatest(F.col("max_pages") + 1, F.lit(1)))
    stop_page = F.least(limit_page, gap_page, F.col("event_page"))
    stop_rule = (
        F.when(stop_page == limit_page, "max_pages")
        .when(stop_page == gap_page, "no_more_pages")
        .otherwise(F.col("event_rule"))
    )
    walk = walk.select("feed_id", stop_page.cast("int").alias("stop_page"), stop_rule.alias("stop_rule"))
    kept = (
        F.when(F.col("stop_rule") == "failed_page", 0)
        .when(F.col("stop_rule").isin(*KEPT_RULES), F.col("stop_page"))
        .otherwise(F.col("stop_page") - 1)
    )
    return walk.select(
        "feed_id",
        "stop_rule",
        "stop_page",
        kept.cast("int").alias("kept_pages"),
        (F.col("stop_rule") == "failed_page").alias("failed"),
        (~F.col("stop_rule").isin("no_more_pages", "failed_page")).alias("finished"),
    )


def on_kept_pages(df: DataFrame, walk: DataFrame, walk_rows: int | None = None) -> DataFrame:
    """Rows of ``df`` on pages kept by the walk (failed feeds keep nothing).

    ``walk`` has one row per feed; it is broadcast when its measured size
    allows, else joined with salt on the page so a hot feed spans many tasks.
    """
    live = walk.filter(~F.col("failed")).select("feed_id", F.col("kept_pages").alias("_last"))
    joined = join_per_key(df, live, "feed_id", small_rows=walk_rows, salt_by=["page"])
    return joined.filter(F.col("page") <= F.col("_last")).drop("_last")


def crawl_cutoff(pages: DataFrame, walk: DataFrame, walk_rows: int | None = None) -> DataFrame:
    """Kept pages: one row per page up to each non-failed feed's last kept page."""
    return on_kept_pages(pages.select("feed_id", "page"), walk, walk_rows)


def page_yield(pages: DataFrame, walk: DataFrame, walk_rows: int | None = None) -> DataFrame:
    """New and cumulative unique records on every kept page of non-failed feeds."""
    return on_kept_pages(pages, walk, walk_rows).select(
        "feed_id", "page", "new_records", F.col("unique_so_far").alias("cumulative")
    )
