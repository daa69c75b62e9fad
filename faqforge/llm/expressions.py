"""Column expressions shared by the corpus operators."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable

import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = r"[ \t-\r]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, with ``value`` computed once however often ``body`` names it.

    Inside a lambda Spark evaluates a plain sub-expression again for every
    element, which makes array code quadratic; a lambda variable is a value.
    """
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case, everything else as it is."""
    return F.translate(text, UPPER, LOWER)


class LookupIndex:
    """A constant table looked up by string key inside a projection, without a join.

    Entries are spread over hash buckets held in one array literal, so a lookup
    hashes the key and reads one short bucket.  The table is part of the plan,
    so it suits rule sets (up to some ten thousand entries), not data.
    """

    def __init__(self, entries: Iterable[tuple[str, dict]], fields: str):
        entries = list(entries)
        self.size = max(16, 2 * len(entries))
        self.schema = f"array<array<struct<{fields}, key string>>>"
        buckets: list[list[dict]] = [[] for _ in range(self.size)]
        for key, values in entries:
            signed = int.from_bytes(xxhash.xxh64_digest(key.encode(), 42), "big", signed=True)
            buckets[signed % self.size].append({"key": key, **values})
        self.table = F.from_json(F.lit(json.dumps(buckets)), self.schema)

    def find(self, key: Column) -> Column:
        """Array of the entries stored under ``key``."""
        bucket = F.get(self.table, F.pmod(F.xxhash64(key), F.lit(self.size)).cast("int"))
        return F.filter(bucket, lambda entry: entry["key"] == key)
