"""Rewrite: dataset A and the model call log to dataset B, one row out per row in."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faqforge.operators import rewrite as rw
from faqforge.plans.store import StageStore
from faqforge.sources import model_replies as mr


class Rewrite:
    """All stages of one rewrite over A and the logged replies."""

    def __init__(self, a: DataFrame, model_replies: DataFrame, model: str = rw.DEFAULT_MODEL,
                 instruction: str = rw.DEFAULT_INSTRUCTION, max_retries: int = 2,
                 store: StageStore | None = None):
        """With a ``store``, every step's results are stored for reports; jobs that only read B once do without."""
        self.a_in = a
        self.model_replies = model_replies
        self.model = model
        self.instruction = instruction
        self.max_retries = max_retries
        self.store = store

    def _stage(self, df: DataFrame, name: str) -> DataFrame:
        return self.store.materialize(df, name) if self.store else df

    @cached_property
    def a(self) -> DataFrame:
        return self.a_in

    @cached_property
    def rows(self) -> DataFrame:
        """A joined once to the final attempts, with every step's result as columns."""
        finals = mr.final_attempts(self.model_replies, self.max_retries)
        return self._stage(rw.rewrite_rows(self.a, finals), "rows")

    @cached_property
    def routes(self) -> DataFrame:
        return self.rows.select(*mr.REPLY_KEYS, "to_model")

    @cached_property
    def to_model(self) -> DataFrame:
        return self.routes.filter(F.col("to_model"))

    @cached_property
    def finals(self) -> DataFrame:
        """Final logged call outcome of every row that goes to the model."""
        return self.rows.filter(F.col("to_model")).select(*mr.REPLY_KEYS, "attempts", "http_status", "body", "error")

    @cached_property
    def completions(self) -> DataFrame:
        return self.rows.filter(F.col("to_model")).select(
            *mr.REPLY_KEYS, "content", F.col("call_reason").alias("reason")
        )

    @cached_property
    def parsed(self) -> DataFrame:
        return self.rows.filter(F.col("content").isNotNull()).select(
            *mr.REPLY_KEYS, "payload", F.col("parse_reason").alias("reason")
        )

    @cached_property
    def validated(self) -> DataFrame:
        return self.rows.filter(F.col("payload").isNotNull()).select(
            *mr.REPLY_KEYS,
            F.col("v_valid").alias("valid"),
            F.col("v_question").alias("question"),
            F.col("v_answer").alias("answer"),
            F.col("v_status").alias("status"),
            F.col("v_reason").alias("reason"),
        )

    @cached_property
    def payloads(self) -> DataFrame:
        return self.rows.select(
            *mr.REPLY_KEYS,
            F.col("f_question").alias("question"),
            F.col("f_answer").alias("answer"),
            F.col("f_status").alias("status"),
            F.col("f_reason").alias("reason"),
        )

    @cached_property
    def b(self) -> DataFrame:
        """Dataset B with status and reason; reason is empty on ok rows."""
        b = rw.b_from_rows(self.rows, self.model, self.instruction)
        return b.withColumn("reason", F.when(F.col("status") == rw.OK, F.lit("")).otherwise(F.col("reason")))
