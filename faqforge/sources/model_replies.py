"""The chat-model call log: one final reply per collected record."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

REPLY_KEYS = ["feed_id", "page", "pos"]
# HTTP statuses that are retried with backoff; every other non-200 status is final.
RETRYABLE_STATUSES = [429, 500, 502, 503, 504]


def distinct_attempts(model_replies: DataFrame) -> DataFrame:
    """Attempt rows with logged copies removed (rows equal in key and attempt are copies)."""
    return model_replies.dropDuplicates([*REPLY_KEYS, "attempt"])


def retryable(status: F.Column, error: F.Column) -> F.Column:
    """True for a transport error or a retried HTTP status."""
    return error.isNotNull() | F.coalesce(status.isin(*RETRYABLE_STATUSES), F.lit(False))


def ingest_model_replies(model_replies: DataFrame, a: DataFrame) -> DataFrame:
    """One row per (feed_id, page, pos): its highest attempt and that attempt's reply.

    ``first_at`` and ``last_at`` are the earliest and latest request times over
    all attempts of the key; ``orphan`` marks keys with no row in A.
    """
    top = model_replies.groupBy(*REPLY_KEYS).agg(
        F.max("attempt").alias("attempts"),
        F.min("requested_at").alias("first_at"),
        F.max("requested_at").alias("last_at"),
        F.max_by(F.struct("http_status", "body", "error"), "attempt").alias("_r"),
    )
    in_a = a.select(*REPLY_KEYS).withColumn("_in_a", F.lit(True))
    return top.join(in_a, REPLY_KEYS, "left").select(
        *REPLY_KEYS,
        F.col("attempts").cast("int").alias("attempts"),
        F.col("_r.http_status").alias("http_status"),
        F.col("_r.body").alias("body"),
        F.col("_r.error").alias("error"),
        "first_at",
        "last_at",
        F.col("_in_a").isNull().alias("orphan"),
    )


def final_attempts(model_replies: DataFrame, max_retries: int = 2) -> DataFrame:
    """Per (feed_id, page, pos): the attempt whose result is final.

    Among attempts up to ``max(1, max_retries + 1)``, the first whose result is
    not retryable, else the last one present.  The row-number filter lets
    Spark keep one attempt per key in each map task before the exchange.
    Logged copies of an attempt are identical rows, so whichever copy the
    filter keeps carries the same values; no separate dedup shuffle is needed.
    """
    allowed = max(1, max_retries + 1)
    rows = model_replies.filter(F.col("attempt") <= allowed)
    is_final = ~retryable(F.col("http_status"), F.col("error"))
    # Final results first, earliest first; otherwise the latest retried attempt.
    order = Window.partitionBy(*REPLY_KEYS).orderBy(
        F.when(is_final, 0).otherwise(1), F.when(is_final, F.col("attempt")).otherwise(-F.col("attempt"))
    )
    return (
        rows.withColumn("_rn", F.row_number().over(order))
        .filter(F.col("_rn") == 1)
        .select(*REPLY_KEYS, F.col("attempt").cast("int").alias("attempts"), "http_status", "body", "error")
    )
