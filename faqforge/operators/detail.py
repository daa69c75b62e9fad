"""Detail pages: field extraction, URL planning, enrichment and lineage.

Fields are extracted from each fetched page before any shuffle, so only the
three short captures travel to the join, never the page HTML.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faqforge.functions.joins import join_per_key, left_join_by_id
from faqforge.functions.jsonx import json_string
from faqforge.functions.text import WS, decode_entities_all, strip_markup, tidy_lines
from faqforge.functions.windows import spread


@dataclass(frozen=True)
class MarkupProfile:
    """Regex captures for one site layout; group 1 of each pattern is the value.

    ``scope`` narrows the page first (no match means the whole page); the
    other three are searched inside it, first match wins.
    """

    scope: str | None
    category: str
    title: str
    answer: str


# Default FAQ layout: patterns match ignoring case, with dot matching newline.
FAQ_PROFILE = MarkupProfile(
    scope=rf'(?isu)<div[{WS}]+class="customer_view"[{WS}]*>(.*?)<!--[{WS}]*//FAQ 보기[{WS}]*-->',
    category=rf'(?isu)<p[{WS}]+class="gray">[{WS}]*(.*?)[{WS}]*</p>',
    title=rf"(?isu)<dt\b[^>]*>.*?<h3>[{WS}]*(.*?)[{WS}]*</h3>",
    answer=rf'(?isu)<div[{WS}]+class="faq_contents"[{WS}]*>(.*?)</div>[{WS}]*</dd>',
)


def _view(html: F.Column, profile: MarkupProfile) -> F.Column:
    if not profile.scope:
        return html
    return F.when(html.rlike(profile.scope), F.regexp_extract(html, profile.scope, 1)).otherwise(html)


def raw_captures(view: F.Column, profile: MarkupProfile = FAQ_PROFILE) -> F.Column:
    """Array of the category, title and answer captures in a page's scope, with markup removed, not yet decoded."""
    return F.array(*[strip_markup(F.regexp_extract(view, p, 1)) for p in (profile.category, profile.title, profile.answer)])


def extract_fields(df: DataFrame, html_col: str, when: F.Column, profile: MarkupProfile = FAQ_PROFILE) -> DataFrame:
    """Add struct ``fields`` (category, title, answer) for rows where ``when`` holds.

    The page's scope, captures, entity decoding (one Python call per row at most)
    and line tidying run in separate projections, so each is evaluated once.
    """
    keep = [c for c in df.columns]
    staged = df.select(*keep, F.when(when, _view(F.col(html_col), profile)).alias("_view"))
    staged = staged.select(*keep, F.when(F.col("_view").isNotNull(), raw_captures(F.col("_view"), profile)).alias("_raw"))
    staged = staged.select(*keep, decode_entities_all(F.col("_raw")).alias("_dec"))
    fields = F.struct(*[tidy_lines(F.col("_dec")[i]).alias(n) for i, n in enumerate(("category", "title", "answer"))])
    return staged.select(*keep, F.when(F.col("_dec").isNotNull(), fields).alias("fields"))


def _success(df: DataFrame) -> F.Column:
    return F.col("error").isNull() & F.col("html").isNotNull()


def detail_results(detail_pages: DataFrame, profile: MarkupProfile = FAQ_PROFILE) -> DataFrame:
    """One row per (feed_id, source_id) with the fetch outcome and extracted fields.

    ``fetched`` is true when any fetch succeeded; fields, ``html_empty`` and the
    fetch time come from the latest successful fetch.  ``last_error`` is the
    latest row's error when nothing succeeded.  Extraction runs per fetch row
    before the aggregation, so page HTML is never shuffled.
    """
    ok = _success(detail_pages)
    rows = spread(detail_pages).select(
        "feed_id", "source_id", "fetched_at", "error", "html", ok.alias("_ok")
    )
    rows = extract_fields(rows, "html", F.col("_ok"), profile)
    staged = rows.select(
        "feed_id",
        "source_id",
        "fetched_at",
        "error",
        "_ok",
        F.when(F.col("_ok"), F.struct(F.col("fields").alias("f"), (F.col("html") == "").alias("empty"))).alias("_res"),
    )
    agg = staged.groupBy("feed_id", "source_id").agg(
        F.max("_ok").alias("fetched"),
        F.count(F.lit(1)).alias("fetches"),
        F.max_by("_res", F.when(F.col("_ok"), F.col("fetched_at"))).alias("_res"),
        F.max_by("error", "fetched_at").alias("_last_error"),
        F.max(F.when(F.col("_ok"), F.col("fetched_at"))).alias("detail_fetched_at"),
    )
    return agg.select(
        "feed_id",
        "source_id",
        "fetched",
        "fetches",
        "detail_fetched_at",
        F.col("_res.f.category").alias("d_category"),
        F.col("_res.f.title").alias("d_title"),
        F.col("_res.f.answer").alias("d_answer"),
        F.col("_res.empty").alias("html_empty"),
        F.when(~F.col("fetched"), F.col("_last_error")).alias("last_error"),
    )


# Cross-check in DuckDB SQL over the raw detail_pages table.
INGEST_DETAIL_PAGES_SQL = """
WITH g AS (
  SELECT feed_id, source_id,
         bool_or(error IS NULL AND html IS NOT NULL) AS fetched,
         count(*) AS fetches,
         arg_max(html, fetched_at) FILTER (WHERE error IS NULL AND html IS NOT NULL) AS good_html,
         arg_max_null(error, fetched_at) AS latest_error
  FROM detail_pages
  GROUP BY feed_id, source_id
)
SELECT feed_id, source_id, fetched, fetches,
       CASE WHEN fetched THEN good_html END AS html,
       CASE WHEN NOT fetched THEN latest_error END AS last_error
FROM g
"""


def ingest_detail_pages(detail_pages: DataFrame) -> DataFrame:
    """One row per (feed_id, source_id): fetched flag, fetch count, latest good HTML, last error."""
    ok = _success(detail_pages)
    agg = detail_pages.groupBy("feed_id", "source_id").agg(
        F.max(ok).alias("fetched"),
        F.count(F.lit(1)).alias("fetches"),
        F.max_by("html", F.when(ok, F.col("fetched_at"))).alias("html"),
        F.max_by("error", "fetched_at").alias("_last_error"),
    )
    return agg.select(
        "feed_id",
        "source_id",
        "fetched",
        "fetches",
        F.when(F.col("fetched"), F.col("html")).alias("html"),
        F.when(~F.col("fetched"), F.col("_last_error")).alias("last_error"),
    )


def fill_template(template: F.Column, source_id: F.Column) -> F.Column:
    """Detail URL from a template: {source_id}, {seq} and {id} all take the id.

    When the template names any other placeholder, only {source_id} is filled
    and other braces stay literal.  No URL encoding.
    """
    foreign = template.rlike(r"\{(?!(?:source_id|seq|id)\})[A-Za-z_][A-Za-z0-9_]*\}")
    only_id = F.replace(template, F.lit("{source_id}"), source_id)
    all_three = F.replace(F.replace(only_id, F.lit("{seq}"), source_id), F.lit("{id}"), source_id)
    return F.when(foreign, only_id).otherwise(all_three)


def plan_detail_urls(ids: DataFrame, feeds: DataFrame, how: str = "inner") -> DataFrame:
    """Detail URL for each distinct (feed_id, source_id) with a non-empty id.

    Feeds absent from ``feeds`` give no rows, or with ``how="left"`` rows without a URL.  The feeds table is broadcast
    when its measured size allows, else joined with salt on the id.
    """
    distinct_ids = ids.filter(F.col("source_id") != "").select("feed_id", "source_id").distinct()
    templates = feeds.select("feed_id", "detail_url_template")
    return join_per_key(distinct_ids, templates, "feed_id", how, salt_by=["source_id"]).select(
        "feed_id",
        "source_id",
        fill_template(F.col("detail_url_template"), F.col("source_id")).alias("detail_url"),
    )


def lineage_json(item_json: F.Column, detail_url: F.Column, answer_collected: F.Column) -> F.Column:
    """The lineage object {list_item, detail_url, detail_answer_collected} as JSON text."""
    return F.concat(
        F.lit('{"list_item":'),
        item_json,
        F.lit(',"detail_url":'),
        json_string(detail_url),
        F.lit(',"detail_answer_collected":'),
        F.when(answer_collected, F.lit("true")).otherwise(F.lit("false")),
        F.lit("}"),
    )


def enrich_with_detail(records: DataFrame, details: DataFrame, feeds: DataFrame) -> DataFrame:
    """Left-join records to detail results; non-empty detail fields win.

    A row with an empty id or a failed fetch is unchanged.  Otherwise a
    non-empty detail category replaces category, a non-empty detail title
    replaces title and question, a non-empty detail answer replaces answer, and
    raw_json becomes the lineage object even when nothing was extracted.
    Adds ``wrapped``, ``from_detail``, the listed question and category, ``d_title`` and
    ``html_empty`` for reports, and keeps the records' ``record_key``.
    """
    templates = feeds.select("feed_id", "detail_url_template")
    joined = (
        left_join_by_id(join_per_key(records, templates, "feed_id", "left", salt_by=["page", "pos"]),
                        details, ["feed_id", "source_id"])
        .withColumn(
            "detail_url",
            F.when(F.col("source_id") != "", fill_template(F.col("detail_url_template"), F.col("source_id"))),
        )
    )
    wrapped = (F.col("source_id") != "") & F.coalesce(F.col("fetched"), F.lit(False))

    def pick(detail: str, listed: str) -> F.Column:
        return F.when(wrapped & (F.col(detail) != ""), F.col(detail)).otherwise(F.col(listed))

    from_detail = wrapped & (F.col("d_answer") != "")
    return joined.select(
        "feed_id",
        "page",
        "pos",
        "source_id",
        pick("d_category", "category").alias("category"),
        pick("d_title", "title").alias("title"),
        pick("d_title", "question").alias("question"),
        pick("d_answer", "answer").alias("answer"),
        "created_at",
        "updated_at",
        F.when(wrapped, lineage_json(F.col("raw_json"), F.col("detail_url"), from_detail))
        .otherwise(F.col("raw_json"))
        .alias("raw_json"),
        wrapped.alias("wrapped"),
        from_detail.alias("from_detail"),
        F.col("question").alias("listed_question"),
        F.col("category").alias("listed_category"),
        F.coalesce(F.col("d_title"), F.lit("")).alias("d_title"),
        F.coalesce(F.col("fetched"), F.lit(False)).alias("fetched"),
        F.coalesce(F.col("html_empty"), F.lit(False)).alias("html_empty"),
        "detail_url",
        "record_key",
    )
