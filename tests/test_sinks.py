"""CSV exports and table snapshots round-trip."""

from __future__ import annotations

import glob

import pytest
from pyspark.sql import functions as F

from faqforge.plans.store import StageStore

COLS = ["source_id", "answer"]
ROWS = [("1", "배송, \"빠름\"\n둘째 줄"), ("2", "  edge  "), ("3", ""), ("4", "a\r\nb")]


def test_stage_tables_go_when_nothing_reads_them(spark, scratch_dir):
    store = StageStore(spark, scratch_dir)
    one, two, three = (store.materialize(spark.range(n), f"t{n}") for n in (1, 2, 3))
    store.discard(one)
    result = two.withColumn("more", F.lit(1))
    store.keep_only(result)
    assert result.count() == 2 and len(glob.glob(f"{store.root}/*")) == 1
    with pytest.raises(Exception, match="FILE_NOT_EXIST|FileNotFound|does not exist"):
        three.collect()
