"""SimHash near-duplicates: fingerprints compared as bit planes.

A 64-bit fingerprint is cut into five blocks.  Two fingerprints that differ in
at most three bits agree on at least two blocks, so each is filed under its ten
pairs of blocks and compared only within a file.  There, up to 64 fingerprints
share one machine word per bit position.  One operation per position then
updates 64 distances, kept as carry-save counters, and a word is dropped once
all its distances exceed the radius.  A crowded file is split into finer ones, by
the same argument on its remaining bits, so no task compares an unbounded group.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faqforge.llm.arrow_text import ascii_words, text_slices
from faqforge.llm.components import connected_components
from faqforge.plans.store import StageStore

SHINGLE_WORDS = 3
# The counters below hold two bits and an overflow, which is this radius.
RADIUS = 3
# First bit and width of the five blocks.
BLOCKS = ((0, 13), (13, 13), (26, 13), (39, 13), (52, 12))
# Fingerprints of a file that one task compares; larger files are split.
CROWD = 1 << 14
# Comparisons (fingerprint against a word of 64) held in memory at once.
CHUNK = 1 << 16
ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def _fingerprints(text: pa.Array) -> np.ndarray:
    """64-bit SimHash of each text: a bit is set when more than half of its shingle hashes have it."""
    bounds, words = ascii_words(pc.ascii_lower(text))
    out = np.zeros(len(text), np.uint64)
    if not len(words):
        return out
    joined = b" ".join(words.cast(pa.binary()).to_pylist())
    sizes = pc.binary_length(words).to_numpy().astype(np.int64)
    starts = np.cumsum(sizes + 1) - sizes - 1
    counts = np.diff(bounds)
    shingles = np.where(counts > 0, np.maximum(counts - SHINGLE_WORDS + 1, 1), 0)
    # Word at which each shingle starts and the one at which it ends.
    offset = np.cumsum(shingles) - shingles
    first = np.arange(shingles.sum()) + np.repeat(bounds[:-1] - offset, shingles)
    last = np.minimum(first + SHINGLE_WORDS, np.repeat(bounds[1:], shingles)) - 1
    digest = xxhash.xxh64_digest
    spans = zip(starts[first].tolist(), (starts[last] + sizes[last]).tolist(), strict=True)
    hashes = b"".join([digest(joined[a:b], 42) for a, b in spans])
    some = np.flatnonzero(shingles)
    bits = np.frombuffer(hashes, np.uint8).reshape(-1, 8)
    set_bits = np.empty((len(some), 64), np.int64)
    for row, (start, n) in enumerate(zip(offset[some].tolist(), shingles[some].tolist(), strict=True)):
        set_bits[row] = np.unpackbits(bits[start:start + n], axis=1).sum(axis=0, dtype=np.int32)
    majority = np.packbits(2 * set_bits > shingles[some, None], axis=1)
    out[some] = majority.view(">u8").ravel()
    return out


def fingerprints(docs: DataFrame) -> DataFrame:
    """SimHash of the three-word shingles of every text of ``docs`` (``doc_id``, ``text``), as a signed integer.

    A-Z are lower-cased first.  Texts of one or two words are one shingle; texts
    without words, null ones included, have fingerprint 0.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, text in text_slices(batches):
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(_fingerprints(text).view(np.int64))],
                                             ["doc_id", "fingerprint"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(hashed, f"doc_id {id_type}, fingerprint bigint")


def _join_groups(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Connect ``a[i]`` and ``b[i]`` for all i; afterwards each member's parent is the least of its group."""
    while True:
        while (parent != (above := parent[parent])).any():
            parent[:] = above
        ra, rb = parent[a], parent[b]
        apart = ra != rb
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(parent, np.maximum(ra, rb)[apart], np.minimum(ra, rb)[apart])


def link_within_groups(values: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Index of the least member linked to each value, directly or through others of its group.

    ``groups`` is sorted.  Values of one group are linked when they differ in at most ``RADIUS`` bits.
    """
    n = len(values)
    parent = np.arange(n)
    new_group = np.r_[True, groups[1:] != groups[:-1]]
    start = np.flatnonzero(new_group)
    size = np.diff(np.r_[start, n])
    # Words of up to 64 members, none across groups: bit plane k of a word holds bit k of its members.
    place = np.arange(n) - np.repeat(start, size)
    slot = (place % 64).astype(np.uint64)
    word_start = np.flatnonzero(slot == 0)
    one = np.uint64(1)
    planes = np.stack([np.bitwise_or.reduceat((values >> np.uint64(k) & one) << slot, word_start) for k in range(64)])
    used = np.bitwise_or.reduceat(one << slot, word_start)
    words = -(-size // 64)
    first_word = np.cumsum(words) - words
    # Each member meets its own word and the later ones of its group.
    own = np.repeat(first_word, size) + place // 64
    meets = np.repeat(first_word + words, size) - own
    meets[np.repeat(size == 1, size)] = 0
    upto = np.cumsum(meets)
    begin = 0
    while begin < n:
        end = max(begin + 1, int(np.searchsorted(upto, (upto[begin - 1] if begin else 0) + CHUNK, side="right")))
        m = meets[begin:end]
        member = np.repeat(np.arange(begin, end), m)
        word = np.arange(m.sum()) + np.repeat(own[begin:end] - (np.cumsum(m) - m), m)
        begin = end
        ones, twos, over = np.zeros(len(member), np.uint64), np.zeros(len(member), np.uint64), ~used[word]
        for k in range(64):
            differs = planes[k][word] ^ (np.uint64(0) - (values[member] >> np.uint64(k) & one))
            carry = ones & differs
            ones ^= differs
            over |= twos & carry
            twos ^= carry
            if k % 8 == 7:
                near = over != ALL
                member, word, ones, twos, over = member[near], word[near], ones[near], twos[near], over[near]
        hits = np.unpackbits((~over).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        row, bit = np.nonzero(hits)
        _join_groups(parent, member[row], word_start[word[row]] + bit)
    return parent


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def first_masks() -> list[int]:
    """Bits on which the members of a file agree: one mask for each pair of blocks."""
    bits = [((1 << width) - 1) << at for at, width in BLOCKS]
    return [_signed(a | b) for a, b in combinations(bits, 2)]


def finer_masks(mask: int) -> list[int]:
    """Masks that split the files of ``mask`` without parting near fingerprints.

    The other bits are dealt into one part more than the radius, so near
    fingerprints agree on all of at least one part.
    """
    free = [k for k in range(64) if not mask >> k & 1]
    return [_signed((mask | sum(1 << k for k in free[part::RADIUS + 1])) % (1 << 64)) for part in range(RADIUS + 1)]


def _links(batches: Iterator[pa.RecordBatch], crowd: int) -> Iterator[pa.RecordBatch]:
    """Links (fingerprint ``a``, least linked fingerprint ``b`` of its file) from rows sorted by file.

    Members of files with more than ``crowd`` rows are handed back instead, with ``b`` null.
    """
    held = np.zeros((3, 0), np.int64)
    # File whose first rows have been handed back already.
    crowded = np.zeros(0, np.int64)

    def handed_back(rows: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(rows[0]), pa.nulls(rows.shape[1], pa.int64()), pa.array(rows[1])], ["a", "b", "mask"])

    def linked(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        _, sizes = np.unique(rows[2], return_counts=True)
        large = np.repeat(sizes > crowd, sizes) | np.isin(rows[2], crowded)
        yield handed_back(rows[:, large])
        values, masks, files = rows[:, ~large]
        if len(values):
            to = link_within_groups(values.view(np.uint64), files)
            moved = np.flatnonzero(to != np.arange(len(to)))
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (values[moved], values[to[moved]], masks[moved])], ["a", "b", "mask"])

    for batch in batches:
        rows = np.c_[held, np.stack([batch.column(c).to_numpy() for c in ("fingerprint", "mask", "file")])]
        if not rows.shape[1]:
            continue
        # The last file may go on in the next batch.
        whole = int(np.searchsorted(rows[2], rows[2, -1]))
        yield from linked(rows[:, :whole])
        held = rows[:, whole:]
        if held.shape[1] > crowd or held[2, 0] in crowded:
            yield handed_back(held)
            crowded, held = held[2, :1], held[:, :0]
    yield from linked(held)


def _all_links(prints: DataFrame, store: StageStore, crowd: int) -> DataFrame:
    """Links that connect all near fingerprints of ``prints`` (``fingerprint``, distinct)."""
    rows, finer, links = prints.select("fingerprint", F.lit(0).cast("long").alias("mask")), {0: first_masks()}, []
    while finer:
        masks = F.create_map(*[x for m, parts in finer.items() for x in (F.lit(m).cast("long"), F.lit(parts).cast("array<bigint>"))])
        filed = rows.select("fingerprint", F.explode(masks[F.col("mask")]).alias("mask"))
        filed = filed.withColumn("file", F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask"))))
        found = store.materialize(filed.repartition("file").sortWithinPartitions("file").mapInArrow(
            lambda batches: _links(batches, crowd), "a bigint, b bigint, mask bigint"), "file_links")
        links.append(found.filter("b IS NOT NULL").select("a", "b"))
        rows = found.filter("b IS NULL").select(F.col("a").alias("fingerprint"), "mask")
        finer = {r.mask: finer_masks(r.mask) for r in rows.select("mask").distinct().collect()}
    return reduce(DataFrame.unionByName, links)


def near_duplicates(docs: DataFrame, crowd: int = CROWD) -> DataFrame:
    """Fingerprint and group of every row of ``docs`` (``doc_id``, ``text``).

    Texts are linked when their fingerprints differ in at most three bits;
    ``component_id`` is the smallest ``doc_id`` reachable over links.  It is
    null for a group whose rows all lack an id.  Files of more than ``crowd``
    fingerprints (16 at least) are split before they are compared.
    """
    store = StageStore(docs.sparkSession)
    prints = store.materialize(fingerprints(docs), "fingerprints")
    distinct = store.materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct")

    links = _all_links(distinct, store, crowd)
    roots = connected_components(links, store)

    grouped = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    ids = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = grouped.join(ids, "root").select("fingerprint", "component_id")
    return prints.join(groups, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
