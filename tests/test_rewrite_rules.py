"""Reply unwrapping, payload parsing, validation and fallbacks on small made-up replies."""

from __future__ import annotations

import json
import re

import pytest
from pyspark.sql import functions as F

from faqforge import FALLBACK_ANSWER
from faqforge.plans.rewrite import Rewrite
from helpers import REPLY_SCHEMA, T0, chat_body

A_SCHEMA = ("feed_id string, page int, pos int, source_id string, category string, title string, question string, "
            "answer string, created_at string, updated_at string, raw_json string")


def a_frame(spark, rows):
    """rows: (pos, question, title, answer)."""
    return spark.createDataFrame(
        [("f", 1, pos, str(pos), "c", t, q, ans, "", "", "{}") for pos, q, t, ans in rows], A_SCHEMA
    )


def replies(spark, rows):
    """rows: (pos, attempt, status, body, error)."""
    return spark.createDataFrame([("f", 1, p, a, T0, s, b, e) for p, a, s, b, e in rows], REPLY_SCHEMA)


def run(spark, a_rows, reply_rows):
    r = Rewrite(a_frame(spark, a_rows), replies(spark, reply_rows), "m", "n")
    return {row.pos: row for row in r.payloads.collect()}, r


CONTENTS = [
    ('{"status":" ok ","answer":" a "}', ("ok", "a", "q", "")),
    ('Sure: {"status":"ok","answer":"a"} Bye', ("ok", "a", "q", "")),
    ('```json\n{"status":"ok","answer":"a","question":"nq"}\n```', ("ok", "a", "nq", "")),
    ('[{"status":"ok","answer":"a"}]', ("insufficient_source", FALLBACK_ANSWER, "q", "invalid_response_format")),
    ('{"status":"ok","answer":"a"}{"b":2}', ("insufficient_source", FALLBACK_ANSWER, "q", "invalid_response_format")),
    ("{'status':'ok','answer':'a'}", ("insufficient_source", FALLBACK_ANSWER, "q", "invalid_response_format")),
    ('{"status":"OK","answer":"a"}', ("insufficient_source", FALLBACK_ANSWER, "q", "invalid_response_format")),
    ('{"status":"ok","answer":0}', ("insufficient_source", FALLBACK_ANSWER, "q", "invalid_response_format")),
    ('{"status":"insufficient_source"}', ("insufficient_source", FALLBACK_ANSWER, "q", "insufficient_source")),
    ('{"status":"insufficient_source","answer":"a","reason":"r"}', ("insufficient_source", "a", "q", "r")),
    ('{"status":"ok","answer":5}', ("ok", "5", "q", "")),
]


@pytest.mark.parametrize("content,expected", CONTENTS)
def test_model_content(spark, content, expected):
    got, _ = run(spark, [(0, "q", "t", "answer")], [(0, 1, 200, chat_body(content), None)])
    row = got[0]
    assert (row.status, row.answer, row.question, row.reason or "") == expected


@pytest.mark.parametrize(
    "attempts,reason",
    [
        ([(429, "x", None), (503, "x", None), (200, chat_body('{"status":"ok","answer":"a"}'), None)], None),
        ([(500, "x", None), (500, "x", None), (None, None, "Timeout")], "api_error:Timeout"),
        ([(201, "{}", None)], "api_status_201"),
        ([(200, "<html>", None)], "api_error:InvalidJSONResponse"),
        ([(200, "{}", None)], "api_error:EmptyResponse"),
        ([(200, '{"choices":[]}', None)], "api_error:EmptyResponse"),
        ([(200, chat_body("   "), None)], "api_error:EmptyResponse"),
        ([(200, json.dumps({"choices": [{"message": {"content": 7}}]}), None)], "api_error:EmptyResponse"),
        ([(429, "x", None), (429, "x", None), (429, "x", None), (200, chat_body('{"status":"ok","answer":"a"}'), None)],
         "api_status_429"),
        ([], "api_error:NoReply"),
    ],
)
def test_transport_outcomes(spark, attempts, reason):
    rows = [(0, n + 1, s, b, e) for n, (s, b, e) in enumerate(attempts)]
    got, r = run(spark, [(0, "q", "t", "answer")], rows)
    assert (got[0].reason if got[0].status != "ok" else None) == reason


def test_blank_answer_skips_the_model_and_keeps_model_settings(spark):
    got, r = run(spark, [(0, "", "t", " 　"), (1, "q", "t", "<p> </p>")],
                 [(1, 1, 200, chat_body('{"status":"ok","answer":"a"}'), None)])
    assert (got[0].status, got[0].reason, got[0].question) == ("insufficient_source", "answer_empty", "t")
    assert got[1].status == "ok"
    b = {row.pos: row for row in r.b.collect()}
    assert b[0].model == "m" and b[0].prompt_instruction == "n"
    assert b[0].transformed_text == f"질문: t\n답변: {FALLBACK_ANSWER}"
    assert r.to_model.count() == 1


def test_repeated_reply_rows_count_once(spark):
    body = chat_body('{"status":"ok","answer":"a"}')
    got, r = run(spark, [(0, "q", "t", "x")], [(0, 1, 503, None, None), (0, 1, 503, None, None), (0, 2, 200, body, None)])
    assert got[0].status == "ok"
    assert r.finals.first().attempts == 2


def test_rewrite_is_compiled(spark):
    """Java never compiles a method of more than 8,000 bytes, which makes each row several times slower."""
    rewritten = Rewrite(a_frame(spark, []), replies(spark, []), "m", "n").b
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        code = spark._jvm.PythonSQLUtils.explainString(rewritten.select("*")._jdf.queryExecution(), "codegen")
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code))) <= 8_000
