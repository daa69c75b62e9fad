"""Keep dataset A up to date while list and detail fetch rows arrive as streams.

One Structured Streaming query reads both fetch logs (as one unioned stream)
and, for every micro-batch:

1. parses the batch's own rows and stores the results in buckets of feeds:
   list pages, their records, and the fields of fetched detail pages
   (``parsed/<table>/batch=<id>/bucket=<n>``).  Nothing is parsed again later;
2. puts A together again for the feeds the batch touched, from the stored
   results of their latest fetches, and writes it as version ``<id>``
   (``a_versions/version=<id>``);
3. records which feeds version ``<id>`` covers (``feed_versions``).

The current A is, per feed, the rows of its latest version.  A later fetch of
a page or a late, older fetch simply leads to a recomputed feed, so emitted
rows are corrected by the next version.  Every write of a batch goes to a
folder named after the batch id and overwrites it, so a replayed batch after a
failure rewrites the same files; the stream's checkpoint records progress.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faqforge.functions.joins import join_per_key
from faqforge.operators.detail import detail_results
from faqforge.operators.records import KEYS, RECORD_COLUMNS
from faqforge.plans.collect import A_COLUMNS, Collection
from faqforge.plans.store import StageStore
from faqforge.sources.tables import DETAIL_PAGES, LIST_PAGES, Tables

LIST_COLUMNS = ["feed_id", "page", "fetched_at", "http_status", "body", "error"]
DETAIL_COLUMNS = ["feed_id", "source_id", "detail_url", "fetched_at", "http_status", "html", "error"]
# Parsed results are stored in this many buckets of feeds; a batch reads the buckets it touches.
BUCKETS = 64
# Columns of the parsed results.  Schemas are stated, so that partition values are never type-guessed.
PARSED = {
    "pages": "feed_id string, page int, fetched_at timestamp, ok boolean, n_elements int, total_pages bigint, total_count bigint",
    "records": "feed_id string, page int, pos int, " + ", ".join(f"{c} string" for c in [*RECORD_COLUMNS, "record_key"]),
    "details": "feed_id string, source_id string, detail_fetched_at timestamp, fetched boolean, d_category string, d_title string, "
               "d_answer string, html_empty boolean",
}
_ENVELOPE = [
    "kind", "feed_id", "page", "source_id", "detail_url", "fetched_at", "http_status", "body", "html", "error",
]


def _as_envelope(df: DataFrame, kind: str) -> DataFrame:
    cols = {c: F.col(c) for c in df.columns}
    typed = {"page": "int", "http_status": "int", "fetched_at": "timestamp"}
    out = [F.lit(kind).alias("kind")]
    for name in _ENVELOPE[1:]:
        value = cols.get(name, F.lit(None))
        out.append(value.cast(typed.get(name, "string")).alias(name))
    return df.select(*out)


class FeedStream:
    """State folders and the batch handler of one incremental collection."""

    def __init__(self, spark: SparkSession, feeds: DataFrame, root: str):
        self.spark = spark
        self.feeds = feeds
        self.root = root.rstrip("/")

    def _store(self, name: str, rows: DataFrame, batch_id: int) -> DataFrame:
        """Store parsed results of a batch and return their feeds."""
        columns = [c.split()[0] for c in PARSED[name].split(", ")]
        path = f"{self.root}/parsed/{name}/batch={batch_id}"
        bucket = F.pmod(F.xxhash64("feed_id"), F.lit(BUCKETS)).cast("int").alias("bucket")
        # Rebalancing gives a bucket one file, or several when a hot feed makes it large.
        rows.select(*columns, bucket).hint("rebalance", F.col("bucket")).write.mode("overwrite").partitionBy("bucket").parquet(path)
        return self.spark.read.schema(f"{PARSED[name]}, bucket int").parquet(path).select("feed_id", "bucket")

    def handle_batch(self, batch: DataFrame, batch_id: int) -> None:
        store = StageStore(self.spark, f"{self.root}/stages")
        lists = batch.filter(F.col("kind") == "list").select(*LIST_COLUMNS)
        details = batch.filter(F.col("kind") == "detail").select(*DETAIL_COLUMNS)
        new = Collection(self.feeds, lists, details, store=store)
        touched = self._store("pages", new.envelopes, batch_id).unionByName(
            self._store("details", detail_results(details).filter("fetched"), batch_id)).distinct()
        self._store("records", new.normalized, batch_id)
        touched = store.materialize(touched, "touched")
        buckets = [r.bucket for r in touched.select("bucket").distinct().collect()]
        touched = touched.select("feed_id")
        feeds_touched = touched.count()

        def parsed(name: str) -> DataFrame:
            rows = self.spark.read.schema(f"{PARSED[name]}, batch bigint, bucket int").parquet(f"{self.root}/parsed/{name}")
            return join_per_key(rows.filter(F.col("bucket").isin(buckets)).drop("bucket"), touched, "feed_id", small_rows=feeds_touched)

        def latest(rows: DataFrame, keys: list[str], time: str) -> DataFrame:
            rest = [c for c in rows.columns if c not in keys]
            return rows.groupBy(*keys).agg(F.max_by(F.struct(*rest), F.struct(time, "batch")).alias("r")).select(*keys, "r.*")

        pages = store.materialize(latest(parsed("pages"), ["feed_id", "page"], "fetched_at"), "pages")
        # A page's records are those of the batch that brought its latest fetch.
        records = parsed("records").join(pages.select("feed_id", "page", "batch"), ["feed_id", "page", "batch"], "left_semi")
        run = Collection.from_parsed(
            join_per_key(self.feeds, touched, "feed_id", small_rows=feeds_touched), pages,
            store.materialize(records.select(*KEYS, *RECORD_COLUMNS, "record_key"), "records"),
            latest(parsed("details"), ["feed_id", "source_id"], "detail_fetched_at").drop("batch"), store)
        run.a.write.mode("overwrite").parquet(f"{self.root}/a_versions/version={batch_id}")
        touched.write.mode("overwrite").parquet(f"{self.root}/feed_versions/version={batch_id}")

    def current(self) -> DataFrame:
        """A as maintained so far: per feed, the rows of its latest version."""
        versions = self.spark.read.parquet(f"{self.root}/feed_versions")
        latest = versions.groupBy("feed_id").agg(F.max("version").alias("version"))
        rows = self.spark.read.parquet(f"{self.root}/a_versions")
        return rows.join(latest, ["feed_id", "version"]).select(*A_COLUMNS)


def _is_dir(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder; a stream reads a folder, or one file through a name filter."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath).isDirectory()


def fetch_stream(spark: SparkSession, list_path: str, detail_path: str, files_per_batch: int | None = None) -> DataFrame:
    """Both fetch logs read as one stream of envelope rows."""
    def read(path: str) -> DataFrame:
        reader = spark.readStream.schema(spark.read.parquet(path).schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        if _is_dir(spark, path):
            return reader.parquet(path)
        parent, _, name = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(parent)

    return _as_envelope(read(list_path), "list").unionByName(_as_envelope(read(detail_path), "detail"))


def run_collect_stream(spark: SparkSession, feeds: DataFrame, list_path: str, detail_path: str, root: str,
                       files_per_batch: int | None = None) -> DataFrame:
    """Process every fetch row available now, then return the maintained A.

    ``root`` holds the stream checkpoint and state; rerunning with the same
    root resumes after the last committed batch.
    """
    stream = FeedStream(spark, feeds, root)
    query = (
        fetch_stream(spark, list_path, detail_path, files_per_batch)
        .writeStream.foreachBatch(stream.handle_batch)
        .option("checkpointLocation", f"{root.rstrip('/')}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return stream.current()


def stream_collect_faq(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Maintain A from the list and detail logs of ``tables_dir`` read as streams."""
    tables = Tables(spark, tables_dir)
    root = root or StageStore(spark).path("stream_collect")
    base = tables_dir.rstrip("/")
    return run_collect_stream(spark, tables.feeds, f"{base}/{LIST_PAGES}.parquet", f"{base}/{DETAIL_PAGES}.parquet", root)
