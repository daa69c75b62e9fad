"""Reports over a collection run and its rewrite: coverage, crawl health, retries and review aids."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faqforge.functions.jsonx import is_integer, strict_parse
from faqforge.functions.text import collapse_ws, html_to_text, is_blank, numbers, ustrip
from faqforge.functions.joins import join_per_key, left_join_by_id
from faqforge.functions.windows import first_in_order, running_sum_in_order, with_totals
from faqforge.operators.records import ALIASES, KEYS
from faqforge.operators.rewrite import HELD, OK
from faqforge.plans.collect import Collection
from faqforge.plans.rewrite import Rewrite
from faqforge.sources.list_pages import _body_check
from faqforge.sources.model_replies import REPLY_KEYS, distinct_attempts, retryable

NUMERIC_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def _count_if(cond: F.Column) -> F.Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")


# ---- collection --------------------------------------------------------------------------


def category_summary(c: Collection) -> DataFrame:
    """Per category of A: FAQs, answers from a detail page, rows with no answer to rewrite."""
    return c.enriched.groupBy("category").agg(
        F.count(F.lit(1)).alias("faqs"),
        _count_if(F.col("from_detail")).alias("from_detail"),
        _count_if(is_blank(F.col("answer"))).alias("no_answer"),
    )


def detail_coverage_by_feed(c: Collection) -> DataFrame:
    """Per feed with A rows: ids, fetched detail pages, answers from them and empty pages."""
    return c.enriched.groupBy("feed_id").agg(
        _count_if(F.col("source_id") != "").alias("with_id"),
        _count_if(F.col("wrapped")).alias("fetched"),
        _count_if(F.col("from_detail")).alias("answer_from_detail"),
        _count_if(F.col("wrapped") & F.col("html_empty")).alias("empty_pages"),
    )


def answer_source(c: Collection) -> F.Column:
    return (
        F.when(F.col("from_detail"), "detail")
        .when(is_blank(F.col("answer")), "none")
        .otherwise("list")
    )


def answer_source_breakdown(c: Collection) -> DataFrame:
    """Per feed and source (detail, list or none) of the collected answers."""
    return c.enriched.groupBy("feed_id", answer_source(c).alias("source")).agg(F.count(F.lit(1)).alias("rows"))


def stale_details(c: Collection) -> DataFrame:
    """Collected ids whose detail page was fetched before the list page that last listed them.

    ``listed_at`` is the latest fetch time of a kept list page that lists the
    id; ``detail_fetched_at`` is the time of the detail fetch whose fields A
    used.  A detail page older than a later listing may be outdated.  Rows
    are keyed by (feed_id, source_id); ids with no successful detail fetch
    are absent.
    """
    page_times = c.envelopes.select("feed_id", "page", "fetched_at")
    listings = c.kept_records.filter(F.col("source_id") != "").select("feed_id", "page", "source_id")
    listed = listings.join(page_times, ["feed_id", "page"]).groupBy("feed_id", "source_id").agg(
        F.max("fetched_at").alias("listed_at"), F.count(F.lit(1)).alias("listings")
    )
    fetched = c.details.filter(F.col("fetched")).select("feed_id", "source_id", "detail_fetched_at")
    lag = F.unix_micros(F.col("listed_at").cast("timestamp")) - F.unix_micros(F.col("detail_fetched_at").cast("timestamp"))
    return (
        listed.join(fetched, ["feed_id", "source_id"])
        .filter(F.col("detail_fetched_at") < F.col("listed_at"))
        .select("feed_id", "source_id", "listed_at", "detail_fetched_at",
                (lag / F.lit(1e6)).alias("lag_seconds"), F.col("listings").cast("bigint"))
    )


def empty_answer_records(c: Collection) -> DataFrame:
    """A rows with no answer to rewrite, and why the detail page did not help."""
    reason = (
        F.when(F.col("source_id") == "", "no_id")
        .when(~F.col("fetched"), "failed")
        .otherwise("no_answer_on_page")
    )
    return c.enriched.filter(is_blank(F.col("answer"))).select(*KEYS, "source_id", "title", reason.alias("detail"))


def raw_json_lineage(c: Collection) -> DataFrame:
    """A's raw_json read back: whether it is a lineage object, its URL, flag and list item."""
    raw = F.col("raw_json")
    keys = F.json_object_keys(raw)
    wrapped = F.coalesce(keys == F.array(F.lit("list_item"), F.lit("detail_url"), F.lit("detail_answer_collected")), F.lit(False))
    return c.a.select(
        *KEYS,
        wrapped.alias("wrapped"),
        F.when(wrapped, F.get_json_object(raw, "$.detail_url")).alias("detail_url"),
        F.when(wrapped, F.get_json_object(raw, "$.detail_answer_collected") == "true").alias("detail_answer_collected"),
        F.when(wrapped, F.get_json_object(raw, "$.list_item")).otherwise(raw).alias("list_item"),
    )


def feed_crawl_report(c: Collection) -> DataFrame:
    """Per feed: the rule that ended its crawl, where, pages kept and records collected."""
    records = c.a.groupBy("feed_id").agg(F.count(F.lit(1)).alias("records"))
    return c.walk.join(records, "feed_id", "left").select(
        "feed_id",
        "stop_rule",
        "stop_page",
        "kept_pages",
        F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
        "finished",
    )


def failed_feeds(c: Collection) -> DataFrame:
    """Feeds whose crawl hit a page that never fetched, with that page's failure."""
    failed = c.walk.filter(F.col("failed")).select("feed_id", F.col("stop_page").alias("page"))
    return failed.join(c.envelopes.select("feed_id", "page", "failure", "fetches"), ["feed_id", "page"], "left")


def pages_past_stop(c: Collection) -> DataFrame:
    """Stored pages beyond the last kept page of feeds that stopped by a rule."""
    done = c.walk.filter(F.col("finished")).select("feed_id", "kept_pages")
    return (
        join_per_key(c.envelopes.select("feed_id", "page", "fetches", "ok"), done, "feed_id", salt_by=["page"])
        .filter(F.col("page") > F.col("kept_pages"))
        .select("feed_id", "page", "fetches", "ok")
    )


def refetch_summary(c: Collection) -> DataFrame:
    """Per feed: pages, pages fetched more than once, extra fetch rows and recovered pages."""
    ok, _ = _body_check(F.col("body"), F.col("error"))
    rows = c.list_pages.select("feed_id", "page", "fetched_at", ok.alias("_ok"))
    per_page = rows.groupBy("feed_id", "page").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.max("fetched_at").alias("_last"),
        F.max_by("_ok", "fetched_at").alias("_latest_ok"),
        F.min(F.when(~F.col("_ok"), F.col("fetched_at"))).alias("_first_fail"),
    )
    recovered = F.col("_latest_ok") & F.col("_first_fail").isNotNull() & (F.col("_first_fail") < F.col("_last"))
    return per_page.groupBy("feed_id").agg(
        F.count(F.lit(1)).alias("pages"),
        _count_if(F.col("_rows") > 1).alias("refetched_pages"),
        (F.sum("_rows") - F.count(F.lit(1))).cast("bigint").alias("extra_fetches"),
        _count_if(recovered).alias("recovered_pages"),
    )


def duplicate_records(c: Collection) -> DataFrame:
    """Every dropped duplicate listing with the position of the listing that survived.

    Only records listed more than once are joined back to their listings, so
    an id listed on every page needn't gather its listings in one task.
    """
    keys = ["feed_id", "record_key"]
    listings = c.kept_records.select(*KEYS, "record_key", "source_id")
    repeated = listings.groupBy(*keys).agg(F.min(F.struct("page", "pos")).alias("_first"), F.count(F.lit(1)).alias("_n"))
    survivors = repeated.filter("_n > 1").select(*keys, F.col("_first.page").alias("kept_page"), F.col("_first.pos").alias("kept_pos"))
    return (
        join_per_key(listings, survivors, keys, salt_by=["page", "pos"])
        .filter((F.col("page") != F.col("kept_page")) | (F.col("pos") != F.col("kept_pos")))
        .select(*KEYS, "kept_page", "kept_pos", (F.col("source_id") != "").alias("by_id"))
    )


def id_type_collisions(c: Collection) -> DataFrame:
    """Ids listed both as a JSON number and as a JSON string within one feed."""
    numeric = F.col("id_type").isin(*NUMERIC_TYPES) | F.col("id_type").startswith("DECIMAL")
    return (
        c.kept_records.filter(F.col("source_id") != "")
        .groupBy("feed_id", "source_id")
        .agg(
            _count_if(numeric).alias("_num"),
            _count_if(F.col("id_type") == "STRING").alias("_str"),
            F.count(F.lit(1)).alias("listings"),
        )
        .filter((F.col("_num") > 0) & (F.col("_str") > 0))
        .select("feed_id", "source_id", "listings")
    )


def idless_records(c: Collection) -> DataFrame:
    """A rows with no id, with how many kept listings share their raw JSON."""
    listings = (
        c.kept_records.filter(F.col("source_id") == "")
        .groupBy("feed_id", "record_key")
        .agg(F.count(F.lit(1)).alias("listings"))
    )
    return (
        c.deduped.filter(F.col("source_id") == "")
        .join(listings, ["feed_id", "record_key"])
        .select(*KEYS, "title", "listings")
    )


def alias_key_usage(c: Collection) -> DataFrame:
    """Per feed, record column and alias key: how many kept items took the column from it."""
    pairs = F.array(*[F.struct(F.lit(col).alias("column"), F.col(f"alias_{col}").alias("alias")) for col in ALIASES])
    return (
        c.kept_records.select("feed_id", F.explode(pairs).alias("p"))
        .groupBy("feed_id", F.col("p.column").alias("column"), F.col("p.alias").alias("alias"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def totals_vs_collected(c: Collection) -> DataFrame:
    """Totals reported on page 1 against the pages kept and unique records collected."""
    first = c.envelopes.filter(F.col("ok") & (F.col("page") == 1)).filter(
        F.col("total_pages_raw").isNotNull() | F.col("total_count_raw").isNotNull()
    )
    unique = c.deduped.groupBy("feed_id").agg(F.count(F.lit(1)).alias("unique_records"))
    walk = c.walk.select("feed_id", F.when(F.col("failed"), 0).otherwise(F.col("kept_pages")).alias("pages_kept"))
    return (
        first.join(walk, "feed_id", "left")
        .join(unique, "feed_id", "left")
        .select(
            "feed_id",
            F.to_json("total_pages_raw").alias("reported_pages"),
            F.to_json("total_count_raw").alias("reported_count"),
            F.coalesce("pages_kept", F.lit(0)).cast("bigint").alias("pages_kept"),
            F.coalesce("unique_records", F.lit(0)).cast("bigint").alias("unique_records"),
            (F.col("total_pages").isNotNull() | F.col("total_count").isNotNull()).alias("totals_used"),
        )
    )


def detail_fetch_failures(c: Collection) -> DataFrame:
    """Per feed and error text: how many collected ids have no usable detail page."""
    return (
        c.fetch_results.filter(~F.col("fetched"))
        .groupBy("feed_id", "error")
        .agg(F.countDistinct("source_id").alias("ids"))
    )


def detail_title_overrides(c: Collection) -> DataFrame:
    """A rows whose question was replaced by a differing detail page title."""
    return c.enriched.filter(
        F.col("wrapped") & (F.col("d_title") != "") & (F.col("d_title") != F.col("listed_question"))
    ).select(*KEYS, "listed_question", "question")


def detail_category_overrides(c: Collection) -> DataFrame:
    """A rows whose listed category was replaced by a different category from the detail page.

    Many such rows in one feed mean the list endpoint and the site disagree
    about the category names, so category reports over A mix both schemes.
    """
    return c.enriched.filter(F.col("category") != F.col("listed_category")).select(
        *KEYS, "source_id", "listed_category", "category"
    )


def collect_metrics(c: Collection) -> DataFrame:
    """One row: records kept, answers filled and detail failures, counted before dedup."""
    # Listings are counted per id before the join, so an id listed on every page is one row in it.
    listed = c.kept_records.groupBy("feed_id", "source_id").agg(
        F.count(F.lit(1)).alias("rows"), _count_if(~is_blank(F.col("answer"))).alias("answered")
    )
    rows = left_join_by_id(
        listed, c.details.select("feed_id", "source_id", "fetched", "d_answer"), ["feed_id", "source_id"]
    )
    has_id = F.col("source_id") != ""
    failed = has_id & ~F.coalesce(F.col("fetched"), F.lit(False))
    from_page = F.when(is_blank(F.col("d_answer")), 0).otherwise(F.col("rows"))
    filled = F.when(F.coalesce("d_answer", F.lit("")) != "", from_page).otherwise(F.col("answered"))
    per_run = rows.agg(
        F.sum(F.when(failed, F.col("rows"))).alias("detail_failed"),
        F.sum(F.when(~failed, filled)).alias("detail_filled"),
    )
    collected = c.a.agg(F.count(F.lit(1)).alias("collected"))
    return with_totals(collected, per_run).select(
        F.col("collected").cast("bigint"),
        F.coalesce("detail_filled", F.lit(0)).cast("bigint").alias("detail_filled"),
        F.coalesce("detail_failed", F.lit(0)).cast("bigint").alias("detail_failed"),
    )


def approx_distinct_ids(c: Collection, rsd: float = 0.01, exact_below: int = 2000) -> DataFrame:
    """Approximate distinct ids listed per feed over all usable pages.

    A HyperLogLog sketch per feed gives the estimate; feeds whose estimate is
    small are recounted exactly, so small feeds are always exact.
    """
    ids = c.normalized.filter(F.col("source_id") != "").select("feed_id", "source_id")
    approx = ids.groupBy("feed_id").agg(F.approx_count_distinct("source_id", rsd).alias("_est"))
    small = approx.filter(F.col("_est") < exact_below).select("feed_id")
    exact = join_per_key(ids, small, "feed_id", salt_by=["source_id"]).groupBy("feed_id").agg(
        F.countDistinct("source_id").alias("_exact")
    )
    feeds = c.normalized.select("feed_id").distinct()
    return (
        feeds.join(approx, "feed_id", "left")
        .join(exact, "feed_id", "left")
        .select("feed_id", F.coalesce("_exact", "_est", F.lit(0)).cast("double").alias("approx_ids"))
    )


def approx_answer_length_quantiles(c: Collection, accuracy: int = 10000) -> DataFrame:
    """Per category: rows with an answer and approximate median and 95th percentile of its length."""
    rows = c.a.filter(~is_blank(F.col("answer"))).select("category", F.length("answer").alias("n"))
    return rows.groupBy("category").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("n", 0.5, accuracy).cast("bigint").alias("p50"),
        F.percentile_approx("n", 0.95, accuracy).cast("bigint").alias("p95"),
    )


# ---- rewrite -----------------------------------------------------------------------------


def retry_outcomes(r: Rewrite) -> DataFrame:
    """Histogram of model calls by attempts used and final outcome."""
    outcome = F.when(F.col("content").isNotNull(), F.lit("content")).otherwise(F.col("call_reason"))
    return (
        r.rows.filter(F.col("to_model"))
        .groupBy("attempts", outcome.alias("outcome"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


# Cross-check in DuckDB SQL over the raw model_replies table.
BACKOFF_GAPS_SQL = """
WITH d AS (
  SELECT DISTINCT ON (feed_id, page, pos, attempt) feed_id, page, pos, attempt, requested_at
  FROM model_replies
)
SELECT c.feed_id, c.page, c.pos, c.attempt,
       (epoch_us(c.requested_at) - epoch_us(p.requested_at)) / 1e6 AS gap_seconds,
       least(8.0, 1.5 * (c.attempt - 1)) AS required_seconds,
       (epoch_us(c.requested_at) - epoch_us(p.requested_at)) / 1e6 < least(8.0, 1.5 * (c.attempt - 1)) AS too_soon
FROM d c JOIN d p
  ON c.feed_id = p.feed_id AND c.page = p.page AND c.pos = p.pos AND p.attempt = c.attempt - 1
WHERE c.attempt >= 2
"""


def backoff_gaps(model_replies: DataFrame) -> DataFrame:
    """Gap before each retry against the linear backoff min(8, 1.5 x previous attempt)."""
    rows = distinct_attempts(model_replies).select(*REPLY_KEYS, "attempt", "requested_at")
    prev = rows.select(*REPLY_KEYS, (F.col("attempt") + 1).alias("attempt"), F.col("requested_at").alias("_prev_at"))
    gap = F.timestamp_diff("MICROSECOND", F.col("_prev_at"), F.col("requested_at"))
    required = F.least(F.lit(8.0), F.lit(1.5) * (F.col("attempt") - 1))
    return (
        rows.filter(F.col("attempt") >= 2)
        .join(prev, [*REPLY_KEYS, "attempt"])
        .select(
            *REPLY_KEYS,
            F.col("attempt").cast("int").alias("attempt"),
            (gap / F.lit(1e6)).alias("gap_seconds"),
            required.cast("double").alias("required_seconds"),
        )
        .withColumn("too_soon", F.col("gap_seconds") < F.col("required_seconds"))
    )


# Cross-check in DuckDB SQL over the raw model_replies table.
FAILURES_BY_HOUR_SQL = """
WITH d AS (SELECT DISTINCT ON (feed_id, page, pos, attempt) * FROM model_replies)
SELECT date_trunc('hour', requested_at) AS hour,
       count(*) AS attempts,
       count(*) FILTER (WHERE http_status = 429) AS rate_limited,
       count(*) FILTER (WHERE http_status BETWEEN 500 AND 599) AS server_errors,
       count(*) FILTER (WHERE error IS NOT NULL) AS transport_errors,
       count(*) FILTER (WHERE http_status IS NOT NULL AND http_status <> 200 AND http_status <> 429
                        AND NOT (http_status BETWEEN 500 AND 599)) AS other_errors
FROM d
GROUP BY 1
"""


def failures_by_hour(model_replies: DataFrame) -> DataFrame:
    """Attempts and failures per UTC hour."""
    rows = distinct_attempts(model_replies)
    status = F.col("http_status")
    return rows.groupBy(F.date_trunc("hour", "requested_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("attempts"),
        _count_if(status == 429).alias("rate_limited"),
        _count_if((status >= 500) & (status <= 599)).alias("server_errors"),
        _count_if(F.col("error").isNotNull()).alias("transport_errors"),
        _count_if(status.isNotNull() & (status != 200) & (status != 429) & ~((status >= 500) & (status <= 599))).alias(
            "other_errors"
        ),
    )


def feed_summary(r: Rewrite) -> DataFrame:
    """Per feed: records collected, answers missing, rows rewritten, held and API failures."""
    b = r.b
    return b.groupBy("feed_id").agg(
        F.count(F.lit(1)).alias("records"),
        _count_if(is_blank(F.col("original_answer"))).alias("no_answer"),
        _count_if(F.col("status") == OK).alias("ok"),
        _count_if(F.col("status") == HELD).alias("held"),
        _count_if(F.col("reason").startswith("api_")).alias("api_failures"),
    )


def held_by_category(r: Rewrite) -> DataFrame:
    """Per A category: rows, ok and held counts and the held share."""
    return r.rows.groupBy("category").agg(
        F.count(F.lit(1)).alias("rows"),
        _count_if(F.col("f_status") == OK).alias("ok"),
        _count_if(F.col("f_status") == HELD).alias("held"),
    ).withColumn("held_share", F.col("held") / F.col("rows"))


def top_feeds_by_held(r: Rewrite, k: int = 10) -> DataFrame:
    """The k feeds with the most held rows, ties by feed_id."""
    per_feed = r.b.groupBy("feed_id").agg(
        _count_if(F.col("status") == HELD).alias("held"), F.count(F.lit(1)).alias("rows")
    )
    order = [F.col("held").desc(), F.col("feed_id").asc()]
    ranked = first_in_order(per_feed, order, k, r.store.materialize if r.store else None)
    return ranked.select(F.col("rank").cast("int").alias("rank"), "feed_id", "held", "rows")


def _ok_with_a(r: Rewrite) -> DataFrame:
    """Ok rows with A's columns and the model's question and answer, from the one joined rewrite row."""
    return r.rows.filter(F.col("f_status") == OK).select(
        *KEYS, "source_id", "category", "question", "answer",
        F.col("f_question").alias("new_question"), F.col("f_answer").alias("new_answer"),
    )


def unchanged_rewrites(r: Rewrite) -> DataFrame:
    """Ok rows whose rewritten answer equals the original once both are cleaned."""
    rows = _ok_with_a(r)
    same = collapse_ws(html_to_text(F.col("new_answer"))) == collapse_ws(html_to_text(F.col("answer")))
    return rows.filter(same).select(*KEYS, "source_id")


def question_rewrites(r: Rewrite) -> DataFrame:
    """Ok rows where the model changed the question."""
    rows = _ok_with_a(r)
    return rows.filter(ustrip(F.col("new_question")) != ustrip(F.col("question"))).select(
        *KEYS, F.col("question").alias("original_question"), "new_question"
    )


def rewrite_length_change(r: Rewrite) -> DataFrame:
    """Per category: mean length of cleaned original and of rewritten answers on ok rows."""
    rows = _ok_with_a(r).select(
        "category",
        F.length(html_to_text(F.col("answer"))).alias("_orig"),
        F.length("new_answer").alias("_new"),
    )
    out = rows.groupBy("category").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("_orig").alias("avg_original_chars"),
        F.avg("_new").alias("avg_rewritten_chars"),
    )
    return out.withColumn(
        "ratio",
        F.when(F.col("avg_original_chars") != 0, F.col("avg_rewritten_chars") / F.col("avg_original_chars")),
    )


def answer_change_by_feed(r: Rewrite) -> DataFrame:
    """Per feed: how many ok rows the model changed, and how much longer or shorter it made them.

    An answer counts as changed when its cleaned, white-space-collapsed text
    differs from the cleaned original (the ``unchanged_rewrites`` test).
    ``mean_length_ratio`` averages cleaned rewritten length over cleaned
    original length, over rows whose cleaned original is not empty.  Feeds
    whose rows were all held are absent.
    """
    rows = _ok_with_a(r).select(
        "feed_id",
        collapse_ws(html_to_text(F.col("answer"))).alias("_orig"),
        collapse_ws(html_to_text(F.col("new_answer"))).alias("_new"),
    )
    ratio = F.when(F.length("_orig") > 0, F.length("_new") / F.length("_orig"))
    out = rows.groupBy("feed_id").agg(
        F.count(F.lit(1)).alias("ok_rows"),
        _count_if(F.col("_new") != F.col("_orig")).alias("changed"),
        F.avg(ratio).alias("mean_length_ratio"),
    )
    return out.select(
        "feed_id",
        F.col("ok_rows").cast("bigint"),
        F.coalesce("changed", F.lit(0)).cast("bigint").alias("changed"),
        (F.coalesce("changed", F.lit(0)) / F.col("ok_rows")).alias("changed_share"),
        "mean_length_ratio",
    )


def transform_metrics(r: Rewrite) -> DataFrame:
    """One row over B: total, ok and held rows."""
    return r.b.agg(
        F.count(F.lit(1)).alias("total"),
        _count_if(F.col("status") == OK).alias("ok"),
        _count_if(F.col("status") == HELD).alias("held"),
    ).select(F.col("total").cast("bigint"), F.coalesce("ok", F.lit(0)).cast("bigint").alias("ok"),
             F.coalesce("held", F.lit(0)).cast("bigint").alias("held"))


def reason_counts(r: Rewrite) -> DataFrame:
    """Distribution of held reasons over B, with each reason's share of all rows."""
    total = r.b.agg(F.count(F.lit(1)).alias("_total"))
    held = r.b.filter((F.col("status") == HELD) & (F.col("reason") != ""))
    return (
        with_totals(held.groupBy("reason").agg(F.count(F.lit(1)).alias("rows")), total)
        .select("reason", "rows", (F.col("rows") / F.col("_total")).alias("share"))
    )


def held_reasons_by_feed(r: Rewrite) -> DataFrame:
    """Per feed and held reason: rows, and their share of the feed's rows in B.

    Tells a feed with a prompt or format problem (``invalid_response_format``)
    from one hit by API failures or empty sources.  Feeds with no held row are
    absent.  One pass over B aggregates by feed, status and reason; the feed
    totals are a window over those few aggregated rows per feed.
    """
    per = r.b.groupBy("feed_id", "status", "reason").agg(F.count(F.lit(1)).alias("rows"))
    per = per.withColumn("_feed_rows", F.sum("rows").over(Window.partitionBy("feed_id")))
    return per.filter(F.col("status") == HELD).select(
        "feed_id", "reason", F.col("rows").cast("bigint"), (F.col("rows") / F.col("_feed_rows")).alias("share")
    )


def progress_checkpoints(r: Rewrite, step: int = 50) -> DataFrame:
    """Running ok and held counts at every ``step``-th row of B and at its last row.

    Rows are numbered in (feed_id, page, pos) order.
    """
    if step <= 0:
        return r.b.sparkSession.createDataFrame(
            [], "row_number bigint, total bigint, ok_so_far bigint, held_so_far bigint"
        )
    sums = {"row_number": F.lit(1), "ok_so_far": (F.col("status") == OK).cast("int"),
            "held_so_far": (F.col("status") == HELD).cast("int")}
    # Pages are put in order and summed first, so B itself is only sorted within its pages.
    pages = r.b.groupBy("feed_id", "page").agg(*[F.sum(value).alias(f"_{name}") for name, value in sums.items()])
    upto = running_sum_in_order(pages, [F.col("feed_id"), F.col("page")], {name: F.col(f"_{name}") for name in sums},
                                r.store.materialize if r.store else None)
    before = upto.select("feed_id", "page", *[(F.col(name) - F.col(f"_{name}")).alias(f"_{name}") for name in sums])
    within = Window.partitionBy("feed_id", "page").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    rows = r.b.select("feed_id", "page", *[F.sum(value).over(within).alias(name) for name, value in sums.items()]).join(
        before, ["feed_id", "page"]).select(*[(F.col(name) + F.col(f"_{name}")).alias(name) for name in sums])
    return (
        with_totals(rows, r.b.agg(F.count(F.lit(1)).alias("total")))
        .filter((F.col("row_number") % step == 0) | (F.col("row_number") == F.col("total")))
        .select("row_number", "total", "ok_so_far", "held_so_far")
    )


def publish_faq(r: Rewrite) -> DataFrame:
    """The FAQ that customers read: the rewritten text, or the cleaned original where the rewrite was held.

    An empty original question falls back to the title.  Records without an
    answer to show are left out, and a held row's own answer is never shown.
    """
    columns = [*KEYS, "source_id", "category"]
    rewritten = r.rows.filter(F.col("f_status") == OK).select(
        *columns, F.col("f_question").alias("question"), F.col("f_answer").alias("answer"), F.lit("rewritten").alias("origin"))
    held = r.rows.filter(F.col("f_status") != OK).select(
        *columns, *[html_to_text(F.col(c)).alias(f"_{c}") for c in ("title", "question", "answer")])
    return rewritten.unionByName(held.filter(F.col("_answer") != "").select(
        *columns, F.when(F.col("_question") != "", F.col("_question")).otherwise(F.col("_title")).alias("question"),
        F.col("_answer").alias("answer"), F.lit("original").alias("origin")))


def rewrite_number_check(r: Rewrite) -> DataFrame:
    """Ok rows whose rewrite lost a number of the original answer, or holds one that no original text has."""
    rows = r.b.filter(F.col("status") == OK).select(
        *KEYS, "source_id", numbers("transformed_text").alias("_new"),
        *[html_to_text(F.col(f"original_{c}")).alias(f"_{c}") for c in ("title", "question", "answer")])
    rows = rows.select(*KEYS, "source_id", "_new", *[numbers(c).alias(c) for c in ("_title", "_question", "_answer")])
    known = F.concat("_title", "_question", "_answer")
    return rows.select(
        *KEYS, "source_id", F.array_except("_answer", "_new").alias("lost"), F.array_except("_new", known).alias("added")
    ).filter((F.size("lost") > 0) | (F.size("added") > 0))


def model_token_usage(r: Rewrite) -> DataFrame:
    """Per feed in the call log: attempts, tokens paid, and tokens of attempts that gave no usable rewrite.

    Replies that state no token count, or none that is a whole number, count as 0.
    """
    body = distinct_attempts(r.model_replies).select(*REPLY_KEYS, "attempt", strict_parse("body").alias("_v"))

    def tokens(name: str) -> F.Column:
        count = F.try_variant_get("_v", f"$.usage.{name}", "variant")
        value = F.when(is_integer(count), F.try_variant_get(count, "$", "bigint"))
        return F.greatest(F.coalesce(value, F.lit(0)), F.lit(0)).alias(name)

    used = body.select(*REPLY_KEYS, F.col("attempt").cast("int").alias("attempts"), tokens("prompt_tokens"), tokens("completion_tokens"))
    useful = r.rows.filter(F.col("f_status") == OK).select(*REPLY_KEYS, "attempts", F.lit(True).alias("_useful"))
    both = F.col("prompt_tokens") + F.col("completion_tokens")
    return used.join(useful, [*REPLY_KEYS, "attempts"], "left").groupBy("feed_id").agg(
        F.count(F.lit(1)).alias("calls"),
        F.sum("prompt_tokens").alias("prompt_tokens"),
        F.sum("completion_tokens").alias("completion_tokens"),
        F.sum(F.when(F.col("_useful").isNull(), both).otherwise(0)).alias("wasted_tokens"),
    )


def resume_rewrite(r: Rewrite) -> DataFrame:
    """A rows that need a model call and lack a final logged reply, with the next attempt number."""
    allowed = max(1, r.max_retries + 1)
    attempts = distinct_attempts(r.model_replies)
    last = attempts.groupBy(*REPLY_KEYS).agg(
        F.max("attempt").alias("_top"),
        F.max_by(F.struct("http_status", "error"), "attempt").alias("_r"),
    )
    status = F.col("_r.http_status")
    pending = F.col("_top").isNull() | ((F.col("_top") < allowed) & retryable(status, F.col("_r.error")))
    return (
        r.to_model.select(*REPLY_KEYS)
        .join(last, REPLY_KEYS, "left")
        .filter(pending)
        .select(*REPLY_KEYS, (F.coalesce(F.col("_top"), F.lit(0)) + 1).cast("int").alias("next_attempt"))
    )


def resume_crawl(c: Collection) -> DataFrame:
    """Unfinished feeds (their stored pages simply end) and the next list page to fetch."""
    return c.walk.filter(F.col("stop_rule") == "no_more_pages").select(
        "feed_id", F.col("stop_page").alias("next_page"), F.col("kept_pages").cast("int").alias("kept_pages")
    )


def crawl_waves(c: Collection, wave: int) -> DataFrame:
    """Waves of ``wave`` pages each feed needs until its crawl is decided, and the fetches wasted.

    A feed is decided by the last page that has a row and was looked at: its
    stop page, except for ``no_more_pages`` and ``max_pages`` where that is the
    last kept page.  The count is a closed form per feed, so no wave loop runs.
    """
    if wave < 1:
        raise ValueError("wave size must be >= 1")
    decided = F.when(F.col("stop_rule").isin("no_more_pages", "max_pages"), F.col("kept_pages")).otherwise(F.col("stop_page"))
    used = F.when(F.col("failed"), 0).otherwise(F.col("kept_pages"))
    waves = F.ceil(decided / F.lit(wave)).cast("int")
    return c.walk.select("feed_id", waves.alias("waves"), used.cast("int").alias("used")).select(
        "feed_id",
        "waves",
        (F.col("waves") * wave).cast("int").alias("requested"),
        "used",
        (F.col("waves") * wave - F.col("used")).cast("int").alias("wasted"),
    )
