"""Steps of a collection stay small for each task when the crawl is large."""

from __future__ import annotations

import helpers
from faqforge.operators import records
from faqforge.sources import list_pages as lp


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_many_pages_are_parsed_by_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(lp, "PAGES_PER_TASK", 1)
    pages = helpers.list_pages(spark, [("f", page, [{"id": page}]) for page in range(1, 41)])
    assert lp.scan_with_values(pages).rdd.getNumPartitions() == 40


def test_verdicts_shuffle_bodies_once(spark):
    pages = helpers.list_pages(spark, [("f", 1, [], None, 1), ("f", 1, "no JSON", None, 2), ("f", 1, "no JSON", None, 2), ("f", 2, "7")])
    verdicts = lp.ingest_list_pages(pages)
    assert plan(verdicts).count("Exchange hashpartitioning") == 1
    assert sorted((r.page, r.verdict, r.cause or "") for r in verdicts.collect()) == [
        (1, "duplicate", ""), (1, "quarantined", "invalid_json"), (1, "superseded", ""), (2, "quarantined", "scalar_json")]


def test_first_listings_leave_texts_in_place(spark):
    rows = [("f", 1, 0, "i:1", "a"), ("f", 1, 1, "i:1", "b"), ("f", 2, 0, "i:1", "c"), ("f", 2, 1, "i:2", "d"), ("g", 3, 0, "i:1", "e")]
    listed = spark.createDataFrame(rows, "feed_id string, page int, pos int, record_key string, raw_json string")
    firsts = records.first_listings_of_wide(listed)
    assert "Window" not in plan(firsts)
    assert sorted(r.raw_json for r in firsts.collect()) == sorted(r.raw_json for r in records.first_listings(listed).collect()) == ["a", "d", "e"]
