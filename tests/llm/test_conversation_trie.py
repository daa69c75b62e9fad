"""The prefix tree of conversations against one built in memory, on made-up turns with odd ones among them."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from faqforge.llm.conversation_trie import build_trie, end_checksums

SCHEMA = "conv_id bigint, turn bigint, role string, text string, node string, depth int"


def _expected(turns, others=()):
    """Rows (depth, conv_id, parent_conv_id, n_convs, n_children, n_leaves, saved_bytes, ends) of every node."""
    found = defaultdict(list)
    for conv, turn, role, text, *_ in turns:
        if conv is not None:
            found[conv].append((turn is not None, turn or 0, role or "", text or ""))
    talks = {c: [t[2:] for t in sorted(found[c])] for c in {*found, *others}}
    members, children = defaultdict(list), defaultdict(list)
    for conv, talk in talks.items():
        for depth in range(len(talk) + 1):
            members[tuple(talk[:depth])].append(conv)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    rows, leaves, saved = set(), {}, {}
    for node in sorted(members, key=len, reverse=True):
        below, convs = children[node], members[node]
        leaves[node] = sum(leaves[c] for c in below) if below else 1
        saved[node] = sum(saved[c] for c in below) + (len(convs) - 1) * (len(node[-1][1].encode()) if node else 0)
        ends = ",".join(map(str, sorted(c for c in convs if len(talks[c]) == len(node))))
        rows.add((len(node), min(convs), min(members[node[:-1]]) if node else None, len(convs), len(below), leaves[node],
                  saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def _built(turns, conversations=None, band=16):
    rows = end_checksums(build_trie(turns, conversations, band)).select(
        "depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes", "ends_sha256").collect()
    assert len(set(rows)) == len(rows)
    return {tuple(r) for r in rows}


@pytest.mark.parametrize("band", [2, 16])
def test_tree_equals_one_built_in_memory(spark, band):
    rng = random.Random(5)
    turns = [(c, t, rng.choice(["user", "assistant", None]), rng.choice(["hi", "ça va", None, ""]), "x", 1)
             for c in range(60) for t in range(rng.randrange(1, 6))]
    # A long conversation and a copy of it, repeated rows, missing turn numbers and turns without a conversation.
    turns += [(c, t, "user", f"line {t}", None, None) for c in (100, 101) for t in range(37)]
    turns += [turns[0], turns[0], (3, None, "user", "first", None, None), (None, 1, "user", "lost", None, None)]
    conversations = spark.createDataFrame([(7,), (500,), (500,), (501,), (None,)], "conv_id bigint")
    got = _built(spark.createDataFrame(turns, SCHEMA).repartition(5), conversations, band)
    assert got == _expected(turns, [500, 501])


def test_no_turns(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert _built(none) == set()
    assert _built(none, spark.range(2).withColumnRenamed("id", "conv_id")) == _expected([], [0, 1])
