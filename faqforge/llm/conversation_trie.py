"""Prefix tree of conversations, with totals of each subtree.

Conversations that start with the same turns share a node for each of them, so
the tree shows what a training run or a prompt cache has to read only once.  A
node is known by a 128-bit hash of its turns and their places, so no text is
shuffled.

Totals are rolled up in bands of fixed height.  A node sends its amounts only
to the nodes above it in its own band.  The lowest nodes of the bands then form
a tree that is as many times flatter, whose totals are found in the same way and
sent up once more.  A conversation of n turns takes log(n) rounds, and no node is
copied more often than a band is high.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faqforge.plans.store import StageStore

# Height of a band, and so the most nodes that one node's amounts are sent to.
BAND = 16
# Nodes with this many children are sent to every task, the others are joined by shuffle.
MANY_CHILDREN = 100_000
ROOT = "named_struct('a', 0L, 'b', 0L)"


@dataclass(frozen=True)
class ConversationTrie:
    """``nodes``: one row per node.  ``ends``: ``conv_id`` and the ``node`` at which each conversation ends."""

    nodes: DataFrame
    ends: DataFrame


def sort_by_conversation(turns: DataFrame, order: list[str | Column], store: StageStore) -> DataFrame:
    """``turns`` sorted by conversation and ``order``, with ``_part`` and ``_at``, the place of each row in the sorting.

    The sorting is cut into ranges, so a conversation of any length is spread over tasks.
    """
    placed = turns.withColumn("_row", F.monotonically_increasing_id()).orderBy("conv_id", *order, "_row").drop("_row")
    return store.materialize(
        placed.select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_at")), "sorted_turns")


def running(rows: DataFrame, name: str, value: Column, total: Callable[[Column], Column],
            add: Callable[[Column, Column], Column]) -> DataFrame:
    """Add ``name``: ``total`` of ``value`` over the turns of a conversation up to this one.

    ``rows`` come from ``sort_by_conversation``.  Each range is totalled by itself.  What a conversation
    brings along from earlier ranges is broadcast: at most one row for each range.
    """
    rows = rows.withColumn("_value", value)
    here = Window.partitionBy("_part", "conv_id").orderBy("_at").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("conv_id").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    brought = rows.groupBy("_part", "conv_id").agg(total(F.col("_value")).alias("_total")).select(
        "_part", "conv_id", total(F.col("_total")).over(before).alias("_before")).filter("_before IS NOT NULL")
    joined = rows.withColumn(name, total(F.col("_value")).over(here)).join(F.broadcast(brought), ["_part", "conv_id"], "left")
    return joined.withColumn(name, add(F.col(name), F.coalesce("_before", F.lit(0)))).drop("_value", "_before")


def number_turns(turns: DataFrame, order: list[str | Column], store: StageStore) -> DataFrame:
    """``turns`` with ``place``, which numbers the turns of each conversation from 1 in the given order."""
    return running(sort_by_conversation(turns, order, store), "place", F.lit(1), F.sum, lambda a, b: a + b)


def _prefixes(turns: DataFrame, store: StageStore) -> DataFrame:
    """One row per turn: its conversation, depth, node, parent node and the bytes of its text."""
    text, role = (F.coalesce(c, F.lit("")) for c in ("text", "role"))
    hashed = turns.filter("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.octet_length(text).cast("long").alias("n_bytes"),
        *[F.xxhash64(F.lit(seed), role, text).alias(name) for seed, name in ((1, "_a"), (2, "_b"))])
    rows = number_turns(hashed, [F.asc_nulls_first("turn"), "_a", "_b"], store).withColumnRenamed("place", "depth")
    for name in ("a", "b"):
        rows = rows.withColumn(f"_{name}", F.xxhash64("depth", f"_{name}"))
        rows = running(rows, name, F.col(f"_{name}"), F.bit_xor, lambda x, y: x.bitwiseXOR(y))
    above = [F.col(name).bitwiseXOR(F.col(f"_{name}")).alias(name) for name in ("a", "b")]
    return store.materialize(
        rows.select("conv_id", "depth", F.struct("a", "b").alias("node"), F.struct(*above).alias("parent"), "n_bytes"), "prefixes")


def subtree_totals(paths: DataFrame, own: DataFrame, amounts: list[str], store: StageStore, band: int = BAND) -> DataFrame:
    """Sums of ``amounts`` over the subtree of every node of ``own`` (``node`` and the amounts).

    ``paths`` has a row for each place (``conv_id``, ``depth`` from 1, ``node``, ``parent``) of each way down from the root.
    """
    sums = [F.sum(c).alias(c) for c in amounts]
    in_band = Window.partitionBy("conv_id", F.floor((F.col("depth") - 1) / band)).orderBy("depth")
    above = store.materialize(
        paths.withColumn("above", F.collect_list("parent").over(in_band)).groupBy("node").agg(
            F.first("above").alias("above"), F.first("depth").alias("depth")), "above")
    lowest = F.col("depth") % band == 0

    def sent_up(nodes: DataFrame, which: Column) -> DataFrame:
        ways = above.filter(which).select("node", "above")
        return nodes.join(ways, "node").select(F.explode("above").alias("node"), *amounts)

    inside = store.materialize(own.unionByName(sent_up(own, ~lowest)).groupBy("node").agg(*sums), "inside_bands")
    ends = above.filter(lowest)
    if ends.isEmpty():
        return inside
    top = ends.select("node").unionByName(own.sparkSession.range(1).select(F.expr(ROOT).alias("node")))
    flatter = paths.filter(lowest).select("conv_id", (F.col("depth") / band).cast("long").alias("depth"), "node").join(
        ends.select("node", F.col("above")[0].alias("parent")), "node")
    done = subtree_totals(flatter, inside.join(top, "node"), amounts, store, band)
    others = inside.join(top, "node", "left_anti")
    below = sent_up(done, lowest).join(top, "node", "left_anti")
    return store.materialize(others.unionByName(below).groupBy("node").agg(*sums).unionByName(done), "subtrees")


def _with_parent_conversation(nodes: DataFrame) -> DataFrame:
    """``nodes`` with the ``conv_id`` of each one's parent; parents of very many nodes don't pass through a shuffle."""
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    many = parents.filter(F.col("n_children") >= MANY_CHILDREN).drop("n_children")
    few = parents.filter(F.col("n_children").between(1, MANY_CHILDREN - 1)).drop("n_children")
    found = nodes.join(F.broadcast(many), "parent", "left")
    known = F.col("parent_conv_id").isNotNull()
    return found.filter(known).unionByName(found.filter(~known).drop("parent_conv_id").join(few, "parent", "left"))


def build_trie(turns: DataFrame, conversations: DataFrame | None = None, band: int = BAND) -> ConversationTrie:
    """Prefix tree of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Each distinct sequence of first turns is a node, down from the root, which has none.  Its columns are
    ``node`` (the hash), ``depth``, ``conv_id`` (least id among the conversations that start so), ``parent_conv_id``
    (that of its parent, null for the root), ``n_convs``, ``n_children``, and, over its subtree with itself, ``n_leaves``
    and ``saved_bytes``: text that needn't be stored or read again, as conversations share it.

    Turns are ordered by ``turn``, null first, and those with the same number by a hash of role and text.  Null roles and
    texts count as empty.  Turns without ``conv_id`` belong to no conversation and are left out.  ``conversations`` may
    name (``conv_id``) conversations that have no turns; they end at the root.  Without any conversation there are no nodes.
    """
    store = StageStore(turns.sparkSession)
    paths = _prefixes(turns, store)
    last = paths.groupBy("conv_id").agg(F.max(F.struct("depth", "node")).alias("last")).select("conv_id", F.col("last.node").alias("node"))
    if conversations is not None:
        ids = conversations.select("conv_id").filter("conv_id IS NOT NULL").distinct()
        last = last.unionByName(ids.join(last, "conv_id", "left_anti").select("conv_id", F.expr(ROOT).alias("node")))
    ends = store.materialize(last, "ends")

    shared = paths.groupBy("node", "parent", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("n_bytes").alias("n_bytes"))
    root = ends.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).filter("n_convs > 0").select(
        F.expr(ROOT).alias("node"), F.lit(None).cast("struct<a:bigint,b:bigint>").alias("parent"), F.lit(0).cast("long").alias("depth"),
        "conv_id", "n_convs", F.lit(0).cast("long").alias("n_bytes"))
    shared = store.materialize(shared.unionByName(root), "shared_prefixes")
    children = shared.filter("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = store.materialize(shared.join(children, "node", "left").fillna(0, ["n_children"]), "nodes")

    own = nodes.select("node", (F.col("n_children") == 0).cast("long").alias("n_leaves"),
                       ((F.col("n_convs") - 1) * F.col("n_bytes")).alias("saved_bytes"))
    totals = subtree_totals(paths, own, ["n_leaves", "saved_bytes"], store, band)
    found = _with_parent_conversation(nodes).join(totals, "node")
    return ConversationTrie(found.select("node", "depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes"), ends)


def end_checksums(trie: ConversationTrie) -> DataFrame:
    """Every node of ``trie`` with ``ends_sha256``, the SHA-256 of the ids that end there, in order and joined by commas.

    Two builds of a tree can be compared by it.  A digest reads its ids one after the other, so those of a node pass
    through one task, a batch at a time.  A node at which none ends has the digest of an empty text.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None

        def finished() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([node[0]]), pa.array([node[1]]), pa.array([state.hexdigest()])], ["a", "b", "ends_sha256"])

        for batch in batches:
            start, ids = 0, batch.column("conv_id").to_pylist()
            keys = list(zip(batch.column("a").to_pylist(), batch.column("b").to_pylist(), strict=True))
            while start < len(keys):
                stop = next((i for i in range(start, len(keys)) if keys[i] != keys[start]), len(keys))
                if keys[start] != node:
                    if node is not None:
                        yield finished()
                    node, state = keys[start], hashlib.sha256()
                else:
                    state.update(b",")
                state.update(",".join(map(str, ids[start:stop])).encode())
                start = stop
        if node is not None:
            yield finished()

    rows = trie.ends.select("node.a", "node.b", "conv_id")
    digests = rows.repartition("a", "b").sortWithinPartitions("a", "b", "conv_id").mapInArrow(digest, "a bigint, b bigint, ends_sha256 string")
    return trie.nodes.join(digests.select(F.struct("a", "b").alias("node"), "ends_sha256"), "node", "left").fillna(
        hashlib.sha256().hexdigest(), ["ends_sha256"])
