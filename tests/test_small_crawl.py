"""Every phase on one small crawl, with expected rows worked out by hand.

All rows are made up for the test.  Feed ``shop`` ends with an empty page,
``bank`` at its page limit, ``down`` never answers, and ``new`` isn't registered.
"""

from __future__ import annotations

import json
from datetime import timedelta

import pytest

from faqforge.plans import queries as q
from helpers import REPLY_SCHEMA, T0, chat_body, detail_pages, feeds, list_pages

PAGE = '<dl><dt><h3></h3></dt><dd><div class="faq_contents"><p>From&nbsp;the page</p></div></dd></dl>'
OK = {"question": "q", "answer": "Nicely said", "status": "ok", "reason": ""}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("crawl"))
    url = "https://shop.test/f/{source_id}"
    replies = [
        ("shop", 1, 0, 1, 429, None), ("shop", 1, 0, 2, 200, chat_body(json.dumps(OK))), ("shop", 2, 1, 1, 401, None),
        ("bank", 1, 0, 1, 200, chat_body("Sure: " + json.dumps(OK))), ("new", 1, 0, 1, 200, chat_body("no JSON")),
    ]
    tables = {
        "feeds": feeds(spark, [("shop", url, None), ("bank", url, 1), ("down", url, None)]),
        "list_pages": list_pages(spark, [
            ("shop", 1, [{"id": 1, "category": "c1", "title": "b", "answer": "listed"}, {"id": 2, "title": "d", "answer": " "}]),
            ("shop", 2, [{"id": "2", "title": "d", "answer": " "}, {"id": 3, "title": "a", "answer": "three"}]),
            ("shop", 3, []), ("bank", 1, [{"title": "c", "answer": "no id"}]), ("down", 1, None, "Timeout"),
            ("new", 1, [{"id": 9, "title": "e", "answer": "nine"}])]),
        "detail_pages": detail_pages(spark, [("shop", "1", PAGE, None), ("shop", "2", None, "HTTP 404"), ("new", "9", "", None)]),
        "model_replies": spark.createDataFrame(
            [(f, p, i, n, T0 + timedelta(seconds=10 * n), s, b, None) for f, p, i, n, s, b in replies], REPLY_SCHEMA),
    }
    for name, table in tables.items():
        table.write.parquet(f"{path}/{name}.parquet")
    return path


def rows(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_detail_results_include_unregistered_feeds(spark, folder):
    found = {(r.feed_id, r.source_id): (r.detail_url, r.fetched, r.html) for r in q.fetch_detail_pages(spark, folder).collect()}
    assert found == {
        ("shop", "1"): ("https://shop.test/f/1", True, PAGE), ("shop", "2"): ("https://shop.test/f/2", False, None),
        ("shop", "3"): ("https://shop.test/f/3", False, None), ("new", "9"): (None, True, "")}


def test_crawl_counters(spark, folder):
    assert rows(q.page_yield(spark, folder), "feed_id", "page", "new_records", "cumulative") == [
        ("bank", 1, 1, 1), ("new", 1, 1, 1), ("shop", 1, 2, 2), ("shop", 2, 1, 3)]
    assert rows(q.collect_metrics(spark, folder), "collected", "detail_filled", "detail_failed") == [(5, 3, 3)]


def test_reply_times_span_all_attempts(spark, folder):
    reply = q.ingest_model_replies(spark, folder).filter("feed_id = 'shop' AND page = 1").first()
    assert (reply.attempts, reply.http_status, reply.last_at - reply.first_at) == (2, 200, timedelta(seconds=10))


def test_feed_reports(spark, folder):
    assert rows(q.held_reasons_by_feed(spark, folder), "feed_id", "reason", "rows", "share") == [
        ("new", "invalid_response_format", 1, 1.0), ("shop", "answer_empty", 1, 1 / 3), ("shop", "api_status_401", 1, 1 / 3)]
    assert rows(q.answer_change_by_feed(spark, folder), "feed_id", "ok_rows", "changed", "mean_length_ratio") == [
        ("bank", 1, 1, 11 / 5), ("shop", 1, 1, 11 / 13)]
    assert rows(q.stale_details(spark, folder), "feed_id", "source_id", "listings", "lag_seconds") == [
        ("new", "9", 1, 1.0), ("shop", "1", 1, 1.0)]
    assert rows(q.detail_category_overrides(spark, folder), "feed_id") == []
