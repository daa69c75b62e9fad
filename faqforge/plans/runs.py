"""Runs over a folder of raw tables, shared by the queries of one session.

Every query over the same tables reads the same stage tables, so a session
that asks many questions of one crawl does the JSON and HTML work once.  The
input files' names, sizes and modification times are part of the key, so
changed inputs start a new run.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from faqforge.operators.rewrite import DEFAULT_INSTRUCTION, DEFAULT_MODEL
from faqforge.plans.collect import Collection
from faqforge.plans.rewrite import Rewrite
from faqforge.plans.store import StageStore
from faqforge.plans.updates import collection_before
from faqforge.sources.files import file_system
from faqforge.sources.tables import DETAIL_PAGES, FEEDS, LIST_PAGES, MODEL_REPLIES, Tables

_collections: dict[tuple, Collection] = {}
_rewrites: dict[tuple, Rewrite] = {}


def _fingerprint(spark: SparkSession, tables_dir: str, names: list[str]) -> tuple:
    """Names, sizes and modification times of the input tables' files, via the Hadoop file system."""
    parts = []
    for name in names:
        files, path = file_system(spark, f"{tables_dir.rstrip('/')}/{name}.parquet")
        found = []
        if files.exists(path):
            # Files in sub-folders count too.
            listing = files.listFiles(path, True)
            while listing.hasNext():
                f = listing.next()
                found.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
        parts.append((name, tuple(sorted(found))))
    return tuple(parts)


def collection_for(spark: SparkSession, tables_dir: str) -> Collection:
    """The collection run over ``tables_dir`` for this session, built on first use."""
    key = (id(spark), tables_dir, _fingerprint(spark, tables_dir, [FEEDS, LIST_PAGES, DETAIL_PAGES]))
    if key not in _collections:
        _collections[key] = Collection.from_tables(Tables(spark, tables_dir), store=StageStore(spark))
    return _collections[key]


def earlier_collection_for(spark: SparkSession, tables_dir: str, moment: str) -> Collection:
    """The collection as it stood at ``moment``, built on first use."""
    key = (id(collection_for(spark, tables_dir)), moment)
    if key not in _collections:
        _collections[key] = collection_before(Tables(spark, tables_dir), moment, StageStore(spark))
    return _collections[key]


def rewrite_for(spark: SparkSession, tables_dir: str, model: str = DEFAULT_MODEL,
                instruction: str = DEFAULT_INSTRUCTION, max_retries: int = 2) -> Rewrite:
    """The rewrite run over ``tables_dir`` with these settings, built on first use."""
    collection = collection_for(spark, tables_dir)
    key = (id(collection), model, instruction, max_retries,
           _fingerprint(spark, tables_dir, [MODEL_REPLIES]))
    if key not in _rewrites:
        tables = Tables(spark, tables_dir)
        _rewrites[key] = Rewrite(collection.a, tables.model_replies, model, instruction, max_retries,
                                 store=StageStore(spark))
    return _rewrites[key]


def forget_runs() -> None:
    """Start anew with the next query, and remove the stage tables of all runs so far.

    Datasets returned before can't be read afterwards; stored snapshots and exports can.
    """
    for run in (*_collections.values(), *_rewrites.values()):
        run.store.keep_only()
    _collections.clear()
    _rewrites.clear()
