"""Steps and reports over one small crawl, with expected rows worked out by hand.

All rows are made up for the test.  Feed ``shop`` lists two records twice and
ends with an empty page, ``bank`` is still open, ``gone`` never answers and
``idle`` has no page yet.
"""

from __future__ import annotations

import json
from datetime import timedelta

import pytest

from faqforge.plans import queries as q
from helpers import REPLY_SCHEMA, T0, chat_body, detail_pages, feeds, list_pages

PAGE = '<dl><dt><h3>New t1</h3></dt><dd><div class="faq_contents"><p>From the page</p></div></dd></dl>'
NO_ID = {"title": "t3", "answer": "x"}


def reply(question, answer, status="ok", reason=""):
    return chat_body(json.dumps({"question": question, "answer": answer, "status": status, "reason": reason}))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("reports"))
    url = "https://shop.test/f/{source_id}"
    first = {"category": "c1", "title": "t1", "answer": "one"}
    replies = [("bank", 1, 0, 200, reply("b", "seven")), ("shop", 1, 0, 200, reply("Other", "Nice")), ("shop", 1, 1, 503, None),
               ("shop", 1, 2, 200, reply("t3", "", "insufficient_source", "too short"))]
    tables = {
        "feeds": feeds(spark, [(f, url, None) for f in ("shop", "bank", "gone", "idle")]),
        "list_pages": list_pages(spark, [
            ("shop", 1, None, "HTTP 500", 0),
            ("shop", 1, {"total_pages": "3", "items": [{"id": 1, **first}, {"id": 2, "subject": "t2", "contents": "two"}, NO_ID]}),
            ("shop", 2, [{"id": "1", **first}, NO_ID, {"id": 4, "title": "t4", "answer": ""}]), ("shop", 3, []),
            ("shop", 4, None, "Timeout"), ("bank", 1, [{"id": 7, "category": "c2", "title": "b", "answer": "seven"}]),
            ("gone", 1, None, "Timeout")]),
        "detail_pages": detail_pages(spark, [("shop", "1", PAGE, None), ("shop", "2", "", None), ("shop", "4", None, "HTTP 404")]),
        "model_replies": spark.createDataFrame([(f, p, i, 1, T0 + timedelta(days=1), s, b, None) for f, p, i, s, b in replies], REPLY_SCHEMA),
    }
    for name, table in tables.items():
        table.write.parquet(f"{path}/{name}.parquet")
    return path


EXPECTED = {
    q.feed_crawl_report: [("bank", "no_more_pages", 2, 1, 1, False), ("gone", "failed_page", 1, 0, 0, False),
                          ("idle", "no_more_pages", 1, 0, 0, False), ("shop", "empty_page", 3, 2, 4, True)],
    q.crawl_cutoff: [("bank", 1), ("shop", 1), ("shop", 2)],
    q.resume_crawl: [("bank", 2, 1), ("idle", 1, 0)],
    q.pages_past_stop: [("shop", 3, 1, True), ("shop", 4, 1, False)],
    q.refetch_summary: [("bank", 1, 0, 0, 0), ("gone", 1, 0, 0, 0), ("shop", 4, 1, 1, 1)],
    q.totals_vs_collected: [("shop", '"3"', None, 2, 4, False)],
    q.duplicate_records: [("shop", 2, 0, 1, 0, True), ("shop", 2, 1, 1, 2, False)],
    q.id_type_collisions: [("shop", "1", 2)],
    q.idless_records: [("shop", 1, 2, "t3", 2)],
    q.approx_distinct_ids: [("bank", 1.0), ("shop", 3.0)],
    q.approx_answer_length_quantiles: [("", 2, 1, 3), ("c1", 1, 13, 13), ("c2", 1, 5, 5)],
    q.detail_coverage_by_feed: [("bank", 1, 0, 0, 0), ("shop", 3, 2, 1, 1)],
    q.answer_source_breakdown: [("bank", "list", 1), ("shop", "detail", 1), ("shop", "list", 2), ("shop", "none", 1)],
    q.empty_answer_records: [("shop", 2, 2, "4", "t4", "failed")],
    q.detail_fetch_failures: [("bank", "not_fetched", 1), ("shop", "HTTP 404", 1)],
    q.detail_title_overrides: [("shop", 1, 0, "t1", "New t1")],
    q.resume_rewrite: [("shop", 1, 1, 2)],
    q.feed_summary: [("bank", 1, 0, 1, 0, 0), ("shop", 4, 1, 1, 3, 1)],
    q.held_by_category: [("", 3, 0, 3, 1.0), ("c1", 1, 1, 0, 0.0), ("c2", 1, 1, 0, 0.0)],
    q.top_feeds_by_held: [(1, "shop", 3, 4), (2, "bank", 0, 1)],
    q.reason_counts: [("answer_empty", 1, 0.2), ("api_status_503", 1, 0.2), ("too short", 1, 0.2)],
    q.unchanged_rewrites: [("bank", 1, 0, "7")],
    q.question_rewrites: [("shop", 1, 0, "New t1", "Other")],
    q.rewrite_length_change: [("c1", 1, 13.0, 4.0, 4 / 13), ("c2", 1, 5.0, 5.0, 1.0)],
}


@pytest.mark.parametrize("report", EXPECTED, ids=lambda report: report.__name__)
def test_report(spark, folder, report):
    assert sorted(map(tuple, report(spark, folder).collect())) == EXPECTED[report]


def test_alias_usage(spark, folder):
    used = {tuple(r)[:3]: r["rows"] for r in q.alias_key_usage(spark, folder).filter("feed_id = 'shop'").collect()}
    assert {k[1:]: n for k, n in used.items() if k[1] in ("source_id", "answer", "question")} == {
        ("source_id", "id"): 4, ("source_id", ""): 2, ("answer", "answer"): 4, ("answer", "contents"): 1, ("answer", ""): 1,
        ("question", "title"): 5, ("question", "subject"): 1}


def test_lineage_read_back(spark, folder):
    found = {(r.page, r.pos): (r.wrapped, r.detail_url, r.detail_answer_collected, json.loads(r.list_item).get("id"))
             for r in q.raw_json_lineage(spark, folder).filter("feed_id = 'shop'").collect()}
    assert found == {(1, 0): (True, "https://shop.test/f/1", True, 1), (1, 1): (True, "https://shop.test/f/2", False, 2),
                     (1, 2): (False, None, None, None), (2, 2): (False, None, None, 4)}


# Every listing, and those left after deduplication.
LISTED = [("bank", 1, 0, "7"), ("shop", 1, 0, "1"), ("shop", 1, 1, "2"), ("shop", 1, 2, ""), ("shop", 2, 0, "1"), ("shop", 2, 1, ""),
          ("shop", 2, 2, "4")]
COLLECTED = [r for r in LISTED if r[:3] not in (("shop", 2, 0), ("shop", 2, 1))]


def test_waves(spark, folder):
    assert sorted(map(tuple, q.crawl_waves(spark, folder, wave=2).collect())) == [
        ("bank", 1, 2, 1, 1), ("gone", 1, 2, 0, 2), ("idle", 0, 0, 0, 0), ("shop", 2, 4, 2, 2)]


def test_reply_contents(spark, folder):
    by_key = lambda df: {(r.feed_id, r.page, r.pos): r for r in df.collect()}
    contents = by_key(q.unwrap_completions(spark, folder))
    assert json.loads(contents["shop", 1, 0].content)["answer"] == "Nice"
    assert (contents["shop", 1, 1].content, contents["shop", 1, 1].reason) == (None, "api_status_503")
    assert json.loads(by_key(q.parse_model_json(spark, folder))["bank", 1, 0].payload)["answer"] == "seven"
    checked = by_key(q.validate_payloads(spark, folder))["shop", 1, 2]
    assert (checked.valid, checked.status, checked.reason) == (True, "insufficient_source", "too short")
