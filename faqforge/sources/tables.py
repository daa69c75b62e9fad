"""Loading the raw input tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FEEDS = "feeds"
LIST_PAGES = "list_pages"
DETAIL_PAGES = "detail_pages"
MODEL_REPLIES = "model_replies"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``; column pruning and filters push into the scan."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


class Tables:
    """The four raw inputs of a collect-and-rewrite run, read lazily from one folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    @property
    def feeds(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, FEEDS)

    @property
    def list_pages(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, LIST_PAGES)

    @property
    def detail_pages(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, DETAIL_PAGES)

    @property
    def model_replies(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, MODEL_REPLIES)
