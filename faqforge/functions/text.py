"""Text expressions: Python-compatible strip, blank tests and HTML-to-text cleaning.

All work is done with built-in Spark expressions except HTML entity decoding,
which Spark lacks; that single step runs through an Arrow-batched pandas UDF
around the standard library decoder, and only for values holding an ``&``.
"""

from __future__ import annotations

import html

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

# The 29 characters Python's str.strip() removes, as a Java regex class body.
WS = (
    r"\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
)
WS_CHARACTERS = "".join(filter(str.isspace, map(chr, range(0x3001))))

# Markup rules of the HTML-to-text cleaner, applied in this order.
SCRIPT_STYLE = r"(?isu)<(script|style)\b[^>]*>.*?</\1>"
LINE_BREAK = rf"(?iu)<br[{WS}]*/?>"
BLOCK_CLOSE = r"(?iu)</(p|li|div|h[1-6]|tr|section|article)>"
ANY_TAG = r"<[^>]+>"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ustrip(c: Column | str) -> Column:
    """Strip leading and trailing white space exactly as Python's str.strip().

    Only the ends are looked at; a regular expression would be tried at every white space of a long text.
    """
    return F.trim(_col(c), F.lit(WS_CHARACTERS))


def is_blank(c: Column | str) -> Column:
    """True when the value is null or only white space in Python's sense."""
    return F.coalesce(_col(c).rlike(rf"^[{WS}]*$"), F.lit(True))


def _unescape_series(s: pd.Series) -> pd.Series:
    return s.map(lambda v: html.unescape(v) if isinstance(v, str) else v)


def _unescape_arrays(s: pd.Series) -> pd.Series:
    def one(values):
        if values is None:
            return None
        return [html.unescape(v) if isinstance(v, str) else v for v in values]

    return s.map(one)


html_unescape_udf = F.pandas_udf(_unescape_series, StringType())
html_unescape_array_udf = F.pandas_udf(_unescape_arrays, ArrayType(StringType()))


# Character references decoded on the JVM; each ends in ';', so none is a
# prefix of another and one pass of replacements (``&amp;`` last) decodes once.
SIMPLE_ENTITIES = [("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&apos;", "'"), ("&#39;", "'"),
                   ("&nbsp;", "\u00a0"), ("&amp;", "&")]
OTHER_REFERENCE = r"&(?!(?:lt|gt|quot|apos|#39|nbsp|amp);)"


def _fast_decode(c: Column) -> Column:
    for ref, char in SIMPLE_ENTITIES:
        c = F.replace(c, F.lit(ref), F.lit(char))
    return c


def decode_entities(c: Column | str) -> Column:
    """Decode HTML5 character references once, like Python's html.unescape.

    Text whose only references are the common ones above is decoded with
    built-in replacements; any other ``&`` sends the value to Python's decoder.
    """
    c = _col(c)
    other = F.coalesce(c.rlike(OTHER_REFERENCE), F.lit(False))
    return F.when(other, html_unescape_udf(F.when(other, c))).otherwise(_fast_decode(c))


def decode_entities_all(values: Column) -> Column:
    """``decode_entities`` over an array of strings, with one Python call per row at most."""
    other = F.exists(values, lambda v: F.coalesce(v.rlike(OTHER_REFERENCE), F.lit(False)))
    return F.when(other, html_unescape_array_udf(F.when(other, values))).otherwise(F.transform(values, _fast_decode))


def strip_markup(c: Column | str) -> Column:
    """First half of the cleaning: drop script/style, mark line breaks, remove tags."""
    s = F.regexp_replace(_col(c), SCRIPT_STYLE, "")
    s = F.regexp_replace(s, LINE_BREAK, "\n")
    s = F.regexp_replace(s, BLOCK_CLOSE, "\n")
    return F.regexp_replace(s, ANY_TAG, "")


def tidy_lines(c: Column | str) -> Column:
    """Second half of the cleaning, after entity decoding: spaces, CR and blank lines."""
    s = F.replace(F.replace(_col(c), F.lit("\u00a0"), F.lit(" ")), F.lit("\r"), F.lit(""))
    lines = F.transform(
        F.split(s, "\n", -1), lambda line: ustrip(F.regexp_replace(line, "[ \t]+", " "))
    )
    return F.array_join(F.filter(lines, lambda line: line != ""), "\n")


def html_to_text(c: Column | str) -> Column:
    """Clean an HTML fragment into non-empty, space-collapsed lines joined by LF.

    Order matters: script and style blocks go first, line-breaking tags become
    newlines, every other tag is dropped, entities are decoded once, no-break
    spaces become spaces and carriage returns vanish; then every line has runs
    of spaces and tabs collapsed and is stripped, and empty lines are dropped.
    """
    return tidy_lines(decode_entities(strip_markup(c)))


def collapse_ws(c: Column | str) -> Column:
    """Collapse every run of Python white space to one space and strip the ends."""
    return ustrip(F.regexp_replace(_col(c), rf"[{WS}]+", " "))


def numbers(c: Column | str) -> Column:
    """Distinct numbers in a text, in code point order; none for null.

    A number is a run of the digits 0-9 in which single commas and full stops
    may stand between two digits.  Its commas are dropped, so ``3,000`` is 3000.
    """
    loose = r"(?<![0-9])[.,]|[.,](?![0-9])"
    text = F.replace(F.regexp_replace(F.coalesce(_col(c), F.lit("")), loose, " "), F.lit(","))
    return F.array_sort(F.array_distinct(F.regexp_extract_all(text, F.lit("[0-9][0-9.]*"), 0)))
