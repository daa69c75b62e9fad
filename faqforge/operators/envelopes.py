"""Finding the item array inside list bodies of varying shape."""

from __future__ import annotations

from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faqforge.functions.jsonx import is_array, is_integer, is_object, stripped_json, truthy, vtype

# Members tried, in this order, for the item array of an object envelope.
CANDIDATE_KEYS = ["items", "data", "results", "faq", "faqs", "list"]


def _item_array(v: F.Column, mv: F.Column, ms: F.Column) -> F.Column:
    """Struct(text, value) of the item array of one usable body, or null.

    ``v`` is the parsed body, ``mv`` and ``ms`` its top-level members as
    variants and as JSON text, both in document order; ``_ti_<key>`` and
    ``_n_<key>`` are staged columns with the nested choice of each candidate.  A root array is the
    list.  Otherwise the first candidate member that is an array wins (even
    when empty); a candidate that is an object offers its ``items`` when
    truthy, else its ``list``, accepted only if an array; failing all that,
    the first array-valued top-level member in document order.
    """
    def pair(text: F.Column, value: F.Column) -> F.Column:
        return F.struct(text.alias("text"), value.alias("value"))

    chain = F.when(is_array(v), pair(F.lit(None).cast("string"), v))
    for key in CANDIDATE_KEYS:
        value = mv[key]
        take_items = F.col(f"_ti_{key}")
        nested = F.col(f"_n_{key}")
        nested_text = F.from_json(ms[key], "map<string,string>")[
            F.when(take_items, F.lit("items")).otherwise(F.lit("list"))
        ]
        chain = chain.when(is_array(value), pair(ms[key], value)).when(
            is_object(value) & is_array(nested), pair(nested_text, nested)
        )
    first_array_key = F.try_element_at(
        F.filter(F.map_keys(mv), lambda k: is_array(mv[k])),
        F.lit(1),
    )
    return chain.when(first_array_key.isNotNull(), pair(ms[first_array_key], mv[first_array_key]))


@lru_cache(maxsize=1)
def _array_columns(context: SparkContext) -> tuple[list[Column], Column]:
    """The nested choice of each candidate and the item array, as expressions over staged columns.

    Putting them together takes longer than parsing a few pages, so a crawl that parses many times does it once.
    """
    nested = []
    for key in CANDIDATE_KEYS:
        value = F.col("_mv")[key]
        ni = F.try_variant_get(value, "$.items", "variant")
        nl = F.try_variant_get(value, "$.list", "variant")
        nested += [truthy(ni).alias(f"_ti_{key}"), F.when(truthy(ni), ni).otherwise(nl).alias(f"_n_{key}")]
    return nested, _item_array(F.col("_v"), F.col("_mv"), F.col("_ms"))


def page_envelopes(scan: DataFrame) -> DataFrame:
    """One row per stored page: fetches, outcome, item array text, its size and paging totals.

    ``scan`` is the page scan with parsed ``value``.  Only usable pages get
    items; totals come from top-level members only and count only when they
    are JSON integers (strings, floats and booleans give null).
    ``total_pages_raw`` and ``total_count_raw`` keep the members as variants,
    whatever their type.  Each body is parsed once per view, in its own
    projection, so later expressions reuse the parsed columns.
    """
    b = stripped_json("body")
    obj = is_object(F.col("value"))
    carried = ["fetches", "fetched_at", "failure"]
    parsed = scan.select(
        "feed_id",
        "page",
        *carried,
        "ok",
        b.alias("_b"),
        F.col("value").alias("_v"),
        F.when(obj, F.from_json(b, "map<string,variant>")).alias("_mv"),
        F.when(obj, F.from_json(b, "map<string,string>")).alias("_ms"),
    )
    nested, arr = _array_columns(scan.sparkSession.sparkContext)
    parsed = parsed.select("*", *nested)
    staged = parsed.select(
        "feed_id",
        "page",
        *carried,
        "ok",
        F.coalesce(arr.text, F.when(is_array(F.col("_v")), F.col("_b"))).alias("items_text"),
        F.try_variant_get(arr.value, "$", "array<variant>").alias("items_value"),
        F.col("_mv")["total_pages"].alias("total_pages_raw"),
        F.col("_mv")["total_count"].alias("total_count_raw"),
    )
    return staged.select(
        "*",
        F.when(is_integer(F.col("total_pages_raw")), F.try_variant_get("total_pages_raw", "$", "bigint")).alias("total_pages"),
        F.when(is_integer(F.col("total_count_raw")), F.try_variant_get("total_count_raw", "$", "bigint")).alias("total_count"),
        F.when(F.col("ok"), F.coalesce(F.size("items_value"), F.lit(0))).alias("n_elements"),
    )


def explode_elements(envelopes: DataFrame, with_pages: bool = False) -> DataFrame:
    """One row per array element, with its JSON text, its parsed value and whether it is an object.

    Pages with no items keep one row whose pos and element are null.  Object
    text keeps key order and non-ASCII text; strings and null are rendered as
    JSON literals.  With ``with_pages``, pages that aren't usable keep one row as well, and the first row of each
    page has the page's other columns in ``of_page``.
    """
    texts = F.from_json("items_text", "array<string>")
    zipped = F.arrays_zip(texts.alias("t"), F.col("items_value").alias("v"))
    carried = ["total_pages", "total_count"]
    if with_pages:
        of_page = F.struct(*[c for c in envelopes.columns if c not in ("feed_id", "page", "items_text", "items_value")])
        envelopes = envelopes.withColumn("of_page", of_page)
        carried.append("of_page")
    else:
        envelopes = envelopes.filter(F.col("ok"))
    exploded = envelopes.select("feed_id", "page", *carried, F.posexplode_outer(zipped).alias("pos", "e"))
    t = F.col("e.t")
    v = F.col("e.v")
    element = F.when(is_object(v) | is_array(v), t).when(vtype(v).isin("STRING", "VOID"), F.to_json(v)).otherwise(t)
    return exploded.select(
        "feed_id",
        "page",
        F.col("pos").cast("int").alias("pos"),
        element.alias("element"),
        "total_pages",
        "total_count",
        is_object(v).alias("is_object"),
        v.alias("value"),
        *([F.when(F.coalesce("pos", F.lit(0)) == 0, F.col("of_page")).alias("of_page")] if with_pages else []),
    )


def keep_object_items(elements: DataFrame, with_value: bool = False) -> DataFrame:
    """Only elements that are JSON objects, keeping their original positions.

    With ``with_value`` the parsed object is kept as ``item_value`` so that
    normalization need not parse the item again.
    """
    extra = [F.col("value").alias("item_value")] if with_value else []
    return elements.filter(F.col("is_object")).select(
        "feed_id", "page", "pos", F.col("element").alias("item_json"), *extra
    )
