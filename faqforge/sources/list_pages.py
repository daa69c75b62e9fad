"""The list fetch log: one result per feed and page, and its validation verdicts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faqforge.functions.joins import BROADCAST_MAX_ROWS
from faqforge.functions.jsonx import is_array, is_object, strict_parse, stripped_json


# List pages whose JSON one task parses; parsed, they take many times their size.
PAGES_PER_TASK = 500


def _body_check(body: F.Column, error: F.Column, v: F.Column | None = None) -> tuple[F.Column, F.Column]:
    """(ok, failure) of one fetch: usable when no error and the body is one array or object."""
    if v is None:
        v = strict_parse(stripped_json(body))
    container = is_array(v) | is_object(v)
    ok = error.isNull() & body.isNotNull() & F.coalesce(container, F.lit(False))
    failure = (
        F.when(ok, F.lit(None).cast("string"))
        .when(error.isNotNull(), error)
        .when(v.isNull(), F.lit("invalid_json"))
        .otherwise(F.lit("scalar_json"))
    )
    return ok, failure


def newest_fetches(list_pages: DataFrame) -> DataFrame:
    """Rows of the newest fetch of each page, with ``fetches``, the number of rows that the page has.

    Which fetch is the newest is found without reading any body.  Pages fetched more than once are few, so they
    are sent to every task, and older bodies are left out where they are read.  Above a fixed number of such
    pages all rows are kept with a null ``fetches``, and the caller's aggregation sorts them out.
    """
    repeated = list_pages.groupBy("feed_id", "page").agg(F.count("*").alias("fetches"), F.max("fetched_at").alias("_newest")).filter("fetches > 1")
    if repeated.limit(BROADCAST_MAX_ROWS + 1).count() > BROADCAST_MAX_ROWS:
        return list_pages.withColumn("fetches", F.lit(None).cast("long"))
    found = list_pages.join(F.broadcast(repeated), ["feed_id", "page"], "left")
    newest = found.filter(F.col("_newest").isNull() | (F.col("fetched_at") == F.col("_newest")))
    return newest.withColumn("fetches", F.coalesce("fetches", F.lit(1))).drop("_newest")


def scan_with_values(list_pages: DataFrame) -> DataFrame:
    """One row per (feed_id, page): the latest fetch is the page's result.

    ``fetches`` counts every row, repeats included.  ``ok`` is true when the
    latest fetch has no error and its body, after strip, is exactly one JSON
    array or object; ``body`` and ``value``, the parsed body as a variant, are
    kept only for ok results, and ``failure`` names the error, ``invalid_json``
    or ``scalar_json`` otherwise.

    The fetch rows are hash-partitioned on (feed_id, page) into the session's
    shuffle partition count, or more for many pages; the aggregation reuses that partitioning, and
    because the count is explicit the adaptive planner keeps it instead of
    merging small partitions, so the JSON work after it stays spread out.
    """
    parts = max(int(list_pages.sparkSession.conf.get("spark.sql.shuffle.partitions")),
                list_pages.sparkSession.sparkContext.defaultParallelism, list_pages.count() // PAGES_PER_TASK)
    latest = newest_fetches(list_pages).repartition(parts, "feed_id", "page").groupBy("feed_id", "page").agg(
        F.coalesce(F.max("fetches"), F.count(F.lit(1))).alias("fetches"),
        F.max_by(F.struct("fetched_at", "body", "error"), "fetched_at").alias("_r"),
    )
    parsed = latest.select(
        "*", F.when(F.col("_r.error").isNull(), strict_parse(stripped_json("_r.body"))).alias("_v")
    )
    ok, failure = _body_check(F.col("_r.body"), F.col("_r.error"), F.col("_v"))
    return parsed.select(
        "feed_id",
        F.col("page").cast("int").alias("page"),
        "fetches",
        F.col("_r.fetched_at").alias("fetched_at"),
        ok.alias("ok"),
        F.when(ok, F.col("_r.body")).alias("body"),
        failure.alias("failure"),
        F.when(ok, F.col("_v")).alias("value"),
    )


def ingest_list_pages(list_pages: DataFrame) -> DataFrame:
    """A verdict for every fetch row: duplicate, superseded, used or quarantined.

    Rows identical to an earlier-counted one are ``duplicate``; older fetches
    of a page are ``superseded``; the newest fetch is ``used`` when usable and
    ``quarantined`` (with cause fetch_error, invalid_json or scalar_json)
    otherwise.  The body and error stay on the frame for the quarantine table.
    """
    key = ["feed_id", "page", "fetched_at"]
    copies = Window.partitionBy(*key).orderBy(F.lit(1))
    latest = Window.partitionBy("feed_id", "page")
    df = list_pages.select("feed_id", F.col("page").cast("int").alias("page"), "fetched_at", "body", "error")
    # In this order both windows share one shuffle of the bodies.
    df = df.withColumn("_newest", F.max("fetched_at").over(latest)).withColumn("_copy", F.row_number().over(copies))
    older = (F.col("_copy") > 1) | (F.col("fetched_at") < F.col("_newest"))
    # Each body that counts is parsed once.
    df = df.withColumn("_v", F.when(~older & F.col("error").isNull(), strict_parse(stripped_json("body"))))
    ok, failure = _body_check(F.col("body"), F.col("error"), F.col("_v"))
    cause = F.when(F.col("error").isNotNull(), "fetch_error").otherwise(failure)
    verdict = (
        F.when(F.col("_copy") > 1, "duplicate")
        .when(F.col("fetched_at") < F.col("_newest"), "superseded")
        .when(ok, "used")
        .otherwise("quarantined")
    )
    return df.select(
        "feed_id",
        "page",
        "fetched_at",
        verdict.alias("verdict"),
        F.when(verdict == "quarantined", cause).alias("cause"),
        "body",
        "error",
    )
