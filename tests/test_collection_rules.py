"""Envelopes, aliases, dedup, detail enrichment and stop rules on small made-up feeds."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from helpers import collection

TPL = "https://x.test/f/{source_id}"


def ids_of(c):
    return sorted((r.page, r.pos, r.source_id) for r in c.a.collect())


@pytest.mark.parametrize(
    "body,expected",
    [
        ('[{"id":1},3,null,"{}"]', ["1"]),
        ('{"list":[{"id":1}],"data":[{"id":2}]}', ["2"]),
        ('{"items":[],"data":[{"id":1}]}', []),
        ('{"data":{"items":[],"list":[{"id":1}]}}', ["1"]),
        ('{"data":{"items":[]},"faq":[{"id":1}]}', ["1"]),
        ('{"data":{"items":"x","list":[{"id":1}]}}', []),
        ('{"z":[{"id":1}],"a":[{"id":2}]}', ["1"]),
    ],
)
def test_envelopes(spark, body, expected):
    c = collection(spark, [("f", TPL, 1)], [("f", 1, body)])
    assert [r.source_id for r in c.a.collect()] == expected


def test_scalar_root_fails_the_feed(spark):
    c = collection(spark, [("f", TPL, None), ("g", TPL, None)], [("f", 1, "42"), ("g", 1, '[{"id":5}]')])
    walk = {r.feed_id: r.stop_rule for r in c.walk.collect()}
    assert walk == {"f": "failed_page", "g": "no_more_pages"}
    assert [r.source_id for r in c.a.collect()] == ["5"]
    assert c.scan.filter("feed_id = 'f'").first().failure == "scalar_json"


def test_aliases(spark):
    items = [{"id": 0, "seq": 9}, {"id": "0", "seq": 9}, {"subject": "s", "question": "q"}, {"answer": " ", "contents": "x"},
             {"idx": True, "category_name": 5, "title": {"b": 1, "a": 2}}]
    c = collection(spark, [("f", TPL, None)], [("f", 1, items)])
    rows = sorted(c.normalized.collect(), key=lambda r: r.pos)
    assert [r.source_id for r in rows] == ["9", "0", "", "", "true"]
    assert (rows[2].title, rows[2].question) == ("s", "q")
    assert rows[3].answer == " "
    assert rows[4].category == "5" and rows[4].title == '{"b":1,"a":2}'
    assert json.loads(rows[4].raw_json) == items[4]


def test_dedup_by_id_text_and_by_raw_json(spark):
    pages = [("f", 1, [{"id": 7}, {"seq": "7"}, {"a": 1, "b": 2}, {"b": 2, "a": 1}, {"a": 1, "b": 2}])]
    c = collection(spark, [("f", TPL, None)], pages)
    assert ids_of(c) == [(1, 0, "7"), (1, 2, ""), (1, 3, "")]


@pytest.mark.parametrize(
    "pages,max_pages,expected",
    [
        ([[1, 2], [3], [4]], 2, ["1", "2", "3"]),
        ([[1]], 0, []),
        ([[1], [], [2]], None, ["1"]),
        ([[1, 2], [2, 1], [3]], None, ["1", "2"]),
    ],
)
def test_stop_rules(spark, pages, max_pages, expected):
    rows = [("f", n + 1, [{"id": i} for i in ids]) for n, ids in enumerate(pages)]
    c = collection(spark, [("f", TPL, max_pages)], rows)
    assert sorted((r.source_id for r in c.a.collect()), key=int) == expected


@pytest.mark.parametrize(
    "bodies,expected",
    [
        ([{"items": [{"id": 1}], "total_pages": 2}, {"items": [{"id": 2}], "total_pages": 2}, {"items": [{"id": 3}]}], ["1", "2"]),
        ([{"items": [{"id": 1}], "total_pages": "2"}, {"items": [{"id": 2}]}, {"items": [{"id": 3}]}, {"items": []}], ["1", "2", "3"]),
        ([{"items": [{"id": 1}, {"id": 2}], "total_count": 3}, {"items": [{"id": 3}, {"id": 4}], "total_count": 3},
          {"items": [{"id": 5}]}], ["1", "2", "3", "4"]),
        ([{"items": [{"id": 1}], "total_pages": True}, {"items": [{"id": 2}]}], ["1", "2"]),
    ],
)
def test_totals(spark, bodies, expected):
    rows = [("f", n + 1, b) for n, b in enumerate(bodies)]
    c = collection(spark, [("f", TPL, None)], rows)
    assert sorted((r.source_id for r in c.a.collect()), key=int) == expected


def test_latest_fetch_wins_and_failed_page(spark):
    rows = [("f", 1, [{"id": 1}], None, 1), ("f", 1, None, "HTTPError: 503", 0),
            ("g", 1, [{"id": 1}]), ("g", 2, None, "URLError: timed out", 5), ("g", 3, [{"id": 3}])]
    c = collection(spark, [("f", TPL, None), ("g", TPL, None)], rows)
    walk = {r.feed_id: (r.stop_rule, r.stop_page) for r in c.walk.collect()}
    assert walk == {"f": ("no_more_pages", 2), "g": ("failed_page", 2)}
    assert [r.feed_id for r in c.a.collect()] == ["f"]


PAGE = """<p class="gray">outside</p>
<div class="customer_view"><dl>
  <dt><p class="gray">배송</p><h3>언제 도착하나요?</h3></dt>
  <dd><div class="faq_contents"><div>보통 2일</div>주말&nbsp;제외</div></dd>
</dl></div><!-- //FAQ 보기 -->"""


@pytest.mark.parametrize(
    "page,error,expected",
    [
        (PAGE, None, ("배송", "언제 도착하나요?", "언제 도착하나요?", "보통 2일\n주말 제외", True)),
        (PAGE.replace("<!-- //FAQ 보기 -->", ""), None, ("outside", "언제 도착하나요?", "언제 도착하나요?", "보통 2일\n주말 제외", True)),
        (PAGE.replace("<h3>", '<h3 id="t">'), None, ("배송", "t", "q", "보통 2일\n주말 제외", True)),
        ("", None, ("c", "t", "q", "a", True)),
        (None, "HTTPError: 404", ("c", "t", "q", "a", False)),
    ],
)
def test_detail_enrichment(spark, page, error, expected):
    item = {"id": 7, "category": "c", "title": "t", "question": "q", "answer": "a"}
    c = collection(spark, [("f", TPL, None)], [("f", 1, [item])], [("f", "7", page, error)])
    row = c.a.first()
    assert (row.category, row.title, row.question, row.answer) == expected[:4]
    raw = json.loads(row.raw_json)
    if expected[4]:
        assert raw["list_item"] == item and raw["detail_url"] == "https://x.test/f/7"
        assert raw["detail_answer_collected"] is (page is not None and "faq_contents" in page)
    else:
        assert raw == item


@pytest.mark.parametrize(
    "template,url",
    [("/f/{seq}?i={id}", "/f/7?i=7"), ("/{lang}/{source_id}/{id}", "/{lang}/7/{id}"), ("/v?id={source_id}", "/v?id=7")],
)
def test_detail_urls(spark, template, url):
    c = collection(spark, [("f", template, None)], [("f", 1, [{"id": 7}])])
    assert c.urls.first().detail_url == url


def test_no_id_is_never_enriched(spark):
    c = collection(spark, [("f", TPL, None)], [("f", 1, [{"title": "t", "answer": "a"}])], [("f", "", PAGE, None)])
    row = c.enriched.first()
    assert row.wrapped is False and row.answer == "a"
    assert c.enriched.filter(F.col("from_detail")).count() == 0
