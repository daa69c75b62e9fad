"""Builders of small raw tables for tests."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

from faqforge.plans.collect import Collection

T0 = datetime(2026, 3, 2, 0, 0, 0)
LIST_SCHEMA = "feed_id string, page int, fetched_at timestamp_ntz, http_status int, body string, error string"
DETAIL_SCHEMA = ("feed_id string, source_id string, detail_url string, fetched_at timestamp_ntz, "
                 "http_status int, html string, error string")
FEEDS_SCHEMA = ("feed_id string, base_url string, detail_url_template string, per_page int, max_pages int, "
                "registered_at timestamp_ntz")
REPLY_SCHEMA = ("feed_id string, page int, pos int, attempt int, requested_at timestamp_ntz, http_status int, "
                "body string, error string")


def feeds(spark, rows):
    """rows: (feed_id, template, max_pages)."""
    return spark.createDataFrame(
        [(f, f"https://{f}.test/list", t, 10, m, T0) for f, t, m in rows], FEEDS_SCHEMA
    )


def list_pages(spark, rows):
    """rows: (feed_id, page, body) or (feed_id, page, body, error, seconds)."""
    out = []
    for r in rows:
        feed, page, body = r[:3]
        error = r[3] if len(r) > 3 else None
        secs = r[4] if len(r) > 4 else page
        text = body if isinstance(body, str) or body is None else json.dumps(body, ensure_ascii=False)
        out.append((feed, page, T0 + timedelta(seconds=secs), None if error else 200, text, error))
    return spark.createDataFrame(out, LIST_SCHEMA)


def detail_pages(spark, rows):
    """rows: (feed_id, source_id, html, error)."""
    return spark.createDataFrame(
        [(f, s, f"https://{f}.test/{s}", T0, None if e else 200, h, e) for f, s, h, e in rows], DETAIL_SCHEMA
    )


def collection(spark, feed_rows, page_rows, detail_rows=()):
    details = detail_pages(spark, list(detail_rows)) if detail_rows else spark.createDataFrame([], DETAIL_SCHEMA)
    return Collection(feeds(spark, feed_rows), list_pages(spark, page_rows), details)


def chat_body(content):
    """A chat completion reply body carrying ``content`` (made up for the tests)."""
    return json.dumps({"choices": [{"index": 0, "message": {"role": "assistant", "content": content}}]})
