"""HTML cleaning, strip and strict JSON parsing as column expressions."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F

from faqforge.functions.jsonx import strict_parse, truthy
from faqforge.functions.text import html_to_text, is_blank, ustrip
from faqforge.operators import envelopes
from faqforge.sources.list_pages import scan_with_values

CASES = [
    ("<p>배송&nbsp; 안내</p><p> </p>끝", "배송 안내\n끝"),
    ('a<SCRIPT>x="</p>"</script>b', "ab"),
    ('a<br />b<br class="x">c', "a\nbc"),
    ("<tr><td>a</td><td>b</td></tr>", "ab"),
    ("&lt;b&gt; &amp;lt; &apos;", "<b> &lt; '"),
    ("1 < 2 and 3 > 2", "1 2"),
    ("a\rb\t\tc", "ab c"),
    ("&#x3000;a&#x3000;", "a"),
    ("<style>p{}</style><DIV>x</DIV>y", "x\ny"),
    ("", ""),
]


@pytest.mark.parametrize("html,text", CASES)
def test_html_to_text(spark, html, text):
    got = spark.createDataFrame([(html,)], "h string").select(html_to_text(F.col("h")).alias("t")).first().t
    assert got == text


def test_strip_matches_python(spark):
    samples = ["　a ", " \t\n x \x1c", "  y ", "z", "", "\x85"]
    got = [r.s for r in spark.createDataFrame([(s,) for s in samples], "v string").select(ustrip("v").alias("s")).collect()]
    assert got == [s.strip() for s in samples]
    blank = [r.b for r in spark.createDataFrame([(s,) for s in samples], "v string").select(is_blank("v").alias("b")).collect()]
    assert blank == [not s.strip() for s in samples]


def test_strip_takes_no_longer_for_wide_gaps_inside_a_text(spark):
    """Trying to strip at every inner space would take minutes here."""
    gap = 400_000
    wide = spark.range(1).select(F.concat(F.lit(" a"), F.repeat(F.lit(" "), gap), F.lit("b ")).alias("v"))
    start = time.monotonic()
    assert wide.select(F.length(ustrip("v")).alias("n")).first().n == gap + 2
    assert time.monotonic() - start < 20


@pytest.mark.parametrize(
    "text,ok",
    [('{"a":1}', True), ("[1,2]", True), ('{"a":1}{"b":2}', False), ('{"a":1}] x', False), ("{'a':1}", False),
     ('{"a":NaN}', False), ("42", True), ('{"a":1}}', False), ("[1,2", False), ('{"a":1,"a":2}', False)],
)
def test_strict_parse(spark, text, ok):
    got = spark.createDataFrame([(text,)], "t string").select(strict_parse(F.col("t")).isNotNull().alias("ok")).first().ok
    assert got is ok


def test_truthiness(spark):
    values = ['{"v":0}', '{"v":0.0}', '{"v":""}', '{"v":[]}', '{"v":{}}', '{"v":null}', '{"v":false}', "{}",
              '{"v":"0"}', '{"v":" "}', '{"v":1}', '{"v":[0]}', '{"v":true}', '{"v":{"a":null}}']
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r.b for r in df.select(truthy(F.try_variant_get(F.try_parse_json("t"), "$.v", "variant")).alias("b")).collect()]
    assert got == [False] * 8 + [True] * 6
