"""Queries whose result plain SQL can state, against DuckDB over the same tables."""

from __future__ import annotations

import math

import duckdb
import pytest

from conftest import data_dir
from faqforge.operators.detail import INGEST_DETAIL_PAGES_SQL
from faqforge.plans import queries as q
from faqforge.plans.reports import BACKOFF_GAPS_SQL, FAILURES_BY_HOUR_SQL

CHECKS = [
    ("failures_by_hour", q.failures_by_hour, FAILURES_BY_HOUR_SQL),
    ("backoff_gaps", q.backoff_gaps, BACKOFF_GAPS_SQL),
    ("ingest_detail_pages", q.ingest_detail_pages, INGEST_DETAIL_PAGES_SQL),
]


def _canon(value):
    if isinstance(value, float):
        return round(value, 6) if not math.isnan(value) else "nan"
    if hasattr(value, "isoformat"):
        return value.replace(tzinfo=None).isoformat()
    return value


def duck(folder, sql):
    con = duckdb.connect()
    for name in ["feeds", "list_pages", "detail_pages", "model_replies"]:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    rel = con.sql(sql)
    cols = rel.columns
    return cols, [dict(zip(cols, row)) for row in rel.fetchall()]


@pytest.mark.parametrize("name,query,sql", CHECKS, ids=[c[0] for c in CHECKS])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_duckdb(spark, name, query, sql, which):
    folder = data_dir(which)
    cols, want = duck(folder, sql)
    got = [r.asDict() for r in query(spark, folder).collect()]
    canon = lambda rows: sorted(tuple((c, _canon(r[c])) for c in cols) for r in rows)
    assert canon(got) == canon(want)
