"""Updates after a new crawl, publishing and checks of the rewrites, on a small crawl worked out by hand.

All rows are made up for the test.  The second crawl, a day later, changes FAQ
2, adds FAQ 4 and no longer lists FAQ 3.
"""

from __future__ import annotations

import json
from datetime import timedelta

import pytest

from faqforge.functions.text import numbers
from faqforge.plans import queries as q
from faqforge.plans.store import StageStore
from helpers import DETAIL_SCHEMA, REPLY_SCHEMA, T0, feeds, list_pages

DAY = 24 * 3600
SINCE, BEFORE, AFTER = "2026-03-02 12:00:00", "2026-03-01 00:00:00", "2026-03-09 00:00:00"


def item(number, answer):
    return {"id": number, "category": "c", "title": f"t{number}", "question": f"q{number}", "answer": answer}


def reply(answer, status="ok", prompt=10, completion=5):
    content = json.dumps({"question": "Q", "answer": answer, "status": status, "reason": ""})
    return json.dumps({"choices": [{"message": {"content": content}}],
                       "usage": {"prompt_tokens": prompt, "completion_tokens": completion}})


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("updates"))
    kept = item(1, "It costs 3,000 won, or 2.5%.")
    replies = [(0, 1, 429, json.dumps({"usage": {"prompt_tokens": 7, "completion_tokens": "9"}})),
               (0, 2, 200, reply("It costs 3000 won within 14 days.")), (1, 1, 200, reply("fine")),
               (2, 1, 200, reply("", "insufficient_source")), (2, 1, 200, reply("", "insufficient_source"))]
    tables = {
        "feeds": feeds(spark, [("f", "https://f.test/{id}", 1)]),
        "list_pages": list_pages(spark, [
            ("f", 1, [kept, item(2, "old"), item(3, "gone")], None, 1),
            ("f", 1, [kept, item(2, "new"), item(4, "<b>A&amp;B</b>"), item(5, "<br>")], None, DAY)]),
        "detail_pages": spark.createDataFrame([], DETAIL_SCHEMA),
        "model_replies": spark.createDataFrame(
            [("f", 1, pos, n, T0 + timedelta(seconds=5 * n), s, b, None) for pos, n, s, b in replies], REPLY_SCHEMA),
    }
    for name, table in tables.items():
        table.write.parquet(f"{path}/{name}.parquet")
    return path


def rows(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_changes_between_collections(spark, folder):
    assert rows(q.collection_changes(spark, folder, SINCE), "source_id", "change", "changed_columns", "answer") == [
        ("2", "changed", ["answer"], "new"), ("3", "removed", [], "gone"), ("4", "added", [], "<b>A&amp;B</b>"),
        ("5", "added", [], "<br>")]
    assert rows(q.collection_changes(spark, folder, AFTER), "source_id") == []
    assert {r[0] for r in rows(q.collection_changes(spark, folder, BEFORE), "change")} == {"added"}


@pytest.fixture
def stored(monkeypatch):
    """Columns of the stage tables that a test stores, by name."""
    found, extend = {}, StageStore.extend

    def noted(self, df, name, *args, **options):
        found[name.rpartition("-")[0]] = set(df.columns)
        return extend(self, df, name, *args, **options)

    monkeypatch.setattr(StageStore, "extend", noted)
    return found


def test_published_text(spark, folder):
    assert rows(q.publish_faq(spark, folder), "source_id", "question", "answer", "origin") == [
        ("1", "Q", "It costs 3000 won within 14 days.", "rewritten"), ("2", "Q", "fine", "rewritten"), ("4", "q4", "A&B", "original")]


def test_numbers_lost_and_added(spark, folder):
    assert rows(q.rewrite_number_check(spark, folder), "source_id", "lost", "added") == [("1", ["2.5"], ["14"])]


@pytest.mark.parametrize("text, found", [
    ("3,000원, 2.5%.", ["2.5", "3000"]), ("02 2 02", ["02", "2"]), ("1..2 3.,4 ,5 6.", ["1", "2", "3", "4", "5", "6"]), ("", []), (None, [])])
def test_numbers_in_text(spark, text, found):
    assert spark.createDataFrame([(text,)], "t string").select(numbers("t")).first()[0] == found


def test_token_usage(spark, folder):
    usage = q.model_token_usage(spark, folder)
    assert rows(usage, "feed_id", "calls", "prompt_tokens", "completion_tokens", "wasted_tokens") == [("f", 4, 37, 15, 22)]
