"""JSON rules over Spark's variant and string views.

Spark's variant keeps value types but sorts object keys, while ``from_json`` into
``map<string,string>`` or ``array<string>`` keeps document order but loses the
difference between ``0`` and ``"0"``.  The helpers below use the variant for
types and truthiness and the string views for text that must keep key order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from faqforge.functions.text import ustrip


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_parse(text: Column | str) -> Column:
    """Parse text as exactly one JSON value, or give null.

    ``try_parse_json`` ignores trailing text, so the text is parsed wrapped as
    an array and as an object member instead: the array must hold exactly one
    element, and the member wrapper breaks on any text after the value that
    the array wrapper would swallow.  Single quotes, NaN and repeated keys are
    rejected by the parser itself.
    """
    t = _col(text)
    as_elem = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), t, F.lit("]"))), "$", "array<variant>")
    as_member = F.try_parse_json(F.concat(F.lit('{"v":'), t, F.lit("}")))
    single = F.coalesce(F.size(as_elem) == 1, F.lit(False))
    return F.when(single & as_member.isNotNull(), F.try_element_at(as_elem, F.lit(1)))


def stripped_json(text: Column | str) -> Column:
    """``ustrip`` for texts that mostly are a JSON object or array: one look at their ends shows that nothing is to strip."""
    t = _col(text)
    bare = (t.startswith("{") | t.startswith("[")) & (t.endswith("}") | t.endswith("]"))
    return F.when(bare, t).otherwise(ustrip(t))


def vtype(v: Column) -> Column:
    """Variant type name: OBJECT<..>, ARRAY<..>, STRING, BIGINT, BOOLEAN, VOID, ..."""
    return F.schema_of_variant(v)


def _members(v: Column) -> Column:
    return F.try_variant_get(v, "$", "map<string,variant>")


def _elements(v: Column) -> Column:
    return F.try_variant_get(v, "$", "array<variant>")


def is_object(v: Column) -> Column:
    """True for a JSON object; its type's name would take a walk through all that it holds."""
    return _members(v).isNotNull()


def is_array(v: Column) -> Column:
    return _elements(v).isNotNull()


def is_integer(v: Column) -> Column:
    """True for a JSON integer (not a float, string or boolean)."""
    return F.coalesce(vtype(v) == "BIGINT", F.lit(False))


def member(v: Column, key: str) -> Column:
    """Top-level member of a variant object; SQL null when missing."""
    return F.try_variant_get(v, f"$.{key}", "variant")


def truthy(v: Column) -> Column:
    """Python truthiness of a JSON value held in a variant.

    Missing, null, false, 0, 0.0, "", [] and {} are false; everything else,
    including "0" and " ", is true.
    """
    t = vtype(v)
    return (
        F.when(v.isNull(), False)
        .when(is_array(v), F.size(_elements(v)) > 0)
        .when(is_object(v), F.size(_members(v)) > 0)
        .when(t == "VOID", False)
        .when(t == "BOOLEAN", F.try_variant_get(v, "$", "boolean"))
        .when(t == "STRING", F.try_variant_get(v, "$", "string") != "")
        .otherwise(F.coalesce(F.try_variant_get(v, "$", "double") != 0, F.lit(True)))
    )


def stringify(v: Column) -> Column:
    """Text of a JSON value: strings as-is, other values as compact JSON."""
    t = vtype(v)
    return F.when(t == "STRING", F.try_variant_get(v, "$", "string")).otherwise(F.to_json(v))


def json_string(c: Column | str) -> Column:
    """A string column rendered as a JSON string literal (quoted and escaped), or ``null``."""
    wrapped = F.to_json(F.struct(_col(c).alias("s")))
    return F.when(_col(c).isNull(), F.lit("null")).otherwise(F.substring(wrapped, F.lit(6), F.length(wrapped) - 6))
