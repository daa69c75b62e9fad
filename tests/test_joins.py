"""The size-checked per-key join gives a plain join's rows on both of its paths."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from faqforge.functions.joins import join_per_key, left_join_by_id


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("max_rows", [0, 1_000])
def test_join_per_key_matches_plain_join(spark, how, max_rows):
    # One hot key holding most rows, a key missing on the small side and a null key.
    big_rows = [("hot", p, i) for p in range(1, 40) for i in range(5)] + [("cold", 1, 0), ("gone", 2, 1), (None, 3, 2)]
    big = spark.createDataFrame(big_rows, "feed_id string, page int, pos int")
    small = spark.createDataFrame([("hot", 10), ("cold", 1), ("unused", 7)], "feed_id string, last int")
    got = join_per_key(big, small, "feed_id", how, salt_by=["page", "pos"], max_rows=max_rows, buckets=8)
    want = big.join(small, "feed_id", how)
    canon = lambda rows: sorted(tuple("" if v is None else str(v) for v in r) for r in rows)
    assert canon(got.collect()) == canon(want.collect())
    assert got.columns == want.columns


def test_left_join_by_id_matches_plain_left_join(spark):
    # Many id-less rows of one feed (the skew case), rows with and without a match, and a null id.
    rows = [("f", "", i) for i in range(50)] + [("f", "1", 0), ("f", "2", 1), ("g", "1", 2), ("f", None, 3)]
    df = spark.createDataFrame(rows, "feed_id string, source_id string, pos int")
    other = spark.createDataFrame([("f", "1", "x", True), ("g", "9", "y", False)],
                                  "feed_id string, source_id string, d string, ok boolean")
    got = left_join_by_id(df, other, ["feed_id", "source_id"])
    want = df.join(other, ["feed_id", "source_id"], "left")
    canon = lambda rs: sorted(tuple("" if v is None else str(v) for v in r) for r in rs)
    assert canon(got.select(*want.columns).collect()) == canon(want.collect())
    assert dict(got.dtypes) == dict(want.dtypes)


def test_large_per_key_table_is_never_broadcast(spark, scratch_dir):
    # Stored, so that Spark knows a size, and well below its own bound for a broadcast.
    spark.range(100).select(F.col("id").cast("string").alias("source_id")).write.parquet(f"{scratch_dir}/ids")
    ids = spark.read.parquet(f"{scratch_dir}/ids")
    joined = join_per_key(ids.withColumn("text", F.lit("x")), ids, "source_id", max_rows=99)
    assert joined.count() == 100
    assert "Broadcast" not in joined._jdf.queryExecution().executedPlan().toString()
