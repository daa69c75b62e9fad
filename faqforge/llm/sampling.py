"""Bounded samples for fitting models, drawn without sorting or a row number."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hash_sample(rows: DataFrame, size: int, *keys: str) -> DataFrame:
    """About ``size`` of ``rows``, or all when there are fewer, picked by a hash of ``keys``.

    Each task keeps its own part, so nothing gathers more than the sample, and
    the same rows are picked every time.
    """
    total = rows.count()
    if total <= size:
        return rows
    return rows.filter(F.shiftrightunsigned(F.xxhash64(F.lit("sample"), *keys), 11) < F.lit(int(size / total * 2**53)))
