"""Review queries over dataset B: search, sort, held rows and side-by-side comparison."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faqforge.functions.joins import join_per_key
from faqforge.functions.windows import first_in_order
from faqforge.operators.rewrite import HELD
from faqforge.sinks.csv_export import B_CSV_COLUMNS, read_csv_export

SEARCHED_COLUMNS = ["source_id", "original_title", "original_question", "original_answer", "transformed_text"]
ORDER_KEYS = ["feed_id", "page", "pos"]


def review_search(b: DataFrame, term: str) -> DataFrame:
    """B rows where ``term`` occurs in the id, original or rewritten text, ignoring case.

    Both sides are lower-cased with full Unicode case mapping; nothing is
    trimmed or normalized, so edge spaces in the term must match.
    """
    if not term:
        raise ValueError("search term must be non-empty")
    needle = F.lower(F.lit(term))
    hit = None
    for c in SEARCHED_COLUMNS:
        cond = F.instr(F.lower(F.col(c)), needle) > 0
        hit = cond if hit is None else hit | cond
    return b.filter(hit)


def review_sort(b: DataFrame, column: str, direction: str = "asc", k: int | None = None,
                materialize: Callable[[DataFrame, str], DataFrame] | None = None) -> DataFrame:
    """B ordered by ``column`` (code-point order), ties by feed_id, page, pos; ``rank`` from 1.

    With ``k`` only ranks 1..k are kept, which needs no full sort.  Otherwise the
    rank comes from a range-partitioned sort, which ``materialize`` stores once so
    partition offsets and rows agree.
    """
    if column not in b.columns:
        raise ValueError(f"unknown column {column!r}")
    key = F.col(column).asc() if direction == "asc" else F.col(column).desc()
    order = [key, *[F.col(c).asc() for c in ORDER_KEYS]]
    return first_in_order(b, order, k, materialize)


def review_held(b: DataFrame) -> DataFrame:
    """Held rows of B, whatever the reason."""
    return b.filter(F.col("status") == HELD)


def review_compare(spark: SparkSession, csv_path: str, ids: DataFrame) -> DataFrame:
    """Original and rewritten text side by side, read from the B export, for the distinct ``source_id`` of ``ids``.

    Rows without an id share the empty one, so they are spread by their other columns.
    """
    rows = read_csv_export(spark, csv_path, B_CSV_COLUMNS)
    return join_per_key(rows, ids, "source_id").select(
        "source_id", "original_question", "original_answer", "transformed_text"
    )
