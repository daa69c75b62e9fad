"""Stage tables of a run, written as Parquet in a shared folder and read back.

Writing a stage and reading it back cuts its lineage (a lost executor re-reads
the files instead of redoing the JSON and HTML work), keeps later query plans
small, and lets every report of a run read the same stage outputs.

The folder is the session's checkpoint directory (``spark.checkpoint.dir`` or
``SparkContext.setCheckpointDir``).  A local session without one uses the SQL
warehouse directory; on a cluster that is an error, since executors could not
read each other's files.  Each run writes below its own fresh sub-folder, and
each stored table into a folder of its own, so earlier results stay readable.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from faqforge.sources.files import file_system


def work_root(spark: SparkSession) -> str:
    """Shared folder for stage tables, from the session's settings."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local") or spark.sparkContext.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = spark.conf.get("spark.sql.warehouse.dir") + "/_faqforge_stages"
    return root.rstrip("/")


class StageStore:
    """Writes named stage tables below one run folder, reads them back and removes those no longer needed."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.run = f"run-{uuid.uuid4().hex}"
        self.root = f"{(root or work_root(spark)).rstrip('/')}/{self.run}"
        self.made: set[str] = set()

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def materialize(self, df: DataFrame, name: str, by: str | None = None, **options: str) -> DataFrame:
        """Write ``df`` as Parquet to a fresh folder of the run and return it read back.

        With ``by``, rows are kept apart by that column, so that a filter on it reads only its part.
        ``options`` are those of Spark's writer.
        """
        return self.extend(df.repartition(by) if by else df, f"{name}-{uuid.uuid4().hex[:8]}", by, **options)

    def extend(self, df: DataFrame, name: str, by: str | None = None, **options: str) -> DataFrame:
        """Append ``df`` to a table of the run that grows step by step; return all of it."""
        self.made.add(name)
        df.write.mode("append").options(**{"compression": "zstd"} | options).parquet(self.path(name), partitionBy=by)
        return self.spark.read.parquet(self.path(name))

    def tables_of(self, *frames: DataFrame) -> set[str]:
        """Names of the run's tables that ``frames`` read."""
        parts = (file.partition(f"/{self.run}/")[2] for frame in frames for file in frame.inputFiles())
        return {part.partition("/")[0] for part in parts if part}

    def discard(self, *frames: DataFrame) -> None:
        """Remove the run's tables that ``frames`` read, which can't be used any more afterwards."""
        self._remove(self.tables_of(*frames))

    def keep_only(self, *frames: DataFrame) -> None:
        """Remove every table of the run that none of ``frames`` reads."""
        self._remove(self.made - self.tables_of(*frames))

    def _remove(self, names: set[str]) -> None:
        for name in names & self.made:
            files, path = file_system(self.spark, self.path(name))
            files.delete(path, True)
            self.made.discard(name)
