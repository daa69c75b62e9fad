"""Queries over blocks of texts hold few blocks in memory at once."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from faqforge.llm.hidden_markov import BLOCK_FILES, blocks_one_by_one
from faqforge.plans.store import StageStore


def test_blocks_are_stored_and_read_in_small_parts(spark, scratch_dir):
    # Eight blocks of 6 MB, all in one task.
    word = lambda i: F.sha2(F.concat_ws("-", "id", i), 256)
    blocks = spark.range(8, numPartitions=1).select("id", F.transform(F.sequence(F.lit(1), F.lit(96_000)), word).alias("words"))
    store = StageStore(spark, scratch_dir)
    stored = store.materialize(blocks, "blocks", **BLOCK_FILES)
    assert pq.ParquetFile(stored.inputFiles()[0].removeprefix("file://")).num_row_groups > 1

    sizes = lambda batches: (pa.RecordBatch.from_arrays([pa.array([b.num_rows])], ["rows"]) for b in batches)
    with blocks_one_by_one(spark):
        assert {r.rows for r in stored.mapInArrow(sizes, "rows bigint").collect()} == {1}
    assert spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") == "10000"
