"""Packing of tokenized documents into training sequences of a fixed length.

Pieces of equal length are interchangeable, so how many there are of each length
decides the packing.  The driver plans it from these counts, of which there are no
more than a sequence has tokens, whatever the corpus size.  Each piece then finds
its place from its number among the pieces of its length.

The plan first deals with pieces above a third of a sequence, of which at most two
fit together: each, longest first, is paired with the longest that still fits.  The
others go, longest first too, where they leave the smallest gap.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faqforge.llm.arrow_text import text_slices
from faqforge.llm.token_ids import encoder_for
from faqforge.plans.store import StageStore

# Text encoded at once: larger slices repeat fewer words between them.
SLICE_BYTES = 4 << 20
# More pieces than there can be of one length; makes one number of a length and a number within it.
PER_LENGTH = 1 << 44


def encode_documents(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Token ids of every whole text of ``docs`` (``doc_id``, ``text``), closed by ``end_id``.

    Documents of more than ``capacity`` ids are cut into pieces of that length; the last may be shorter.  Returns one row
    per piece: ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document before it), ``length`` and ``ids``, which holds
    each id as four bytes, lowest first.  ``tokenizer`` is the path of a vocabulary file on the driver; Spark ships it to the
    executors.  A null or empty text has only the end.
    """
    docs.sparkSession.sparkContext.addFile(tokenizer)
    name = tokenizer.rstrip("/").rpartition("/")[2]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(SparkFiles.get(name))
        for rows, text in text_slices(batches, max_bytes=SLICE_BYTES):
            ids, bounds = encoder.encode(text)
            ids = np.insert(ids, bounds[1:], end_id).astype("<u4")
            bounds = bounds + np.arange(len(bounds))
            pieces = -(-np.diff(bounds) // capacity)
            doc = np.repeat(np.arange(len(pieces)), pieces)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = piece * capacity
            ends = np.append(bounds[doc] + start, bounds[-1])
            values = pa.Array.from_buffers(pa.large_binary(), len(doc), [None, pa.py_buffer(4 * ends), pa.py_buffer(ids)])
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id").take(pa.array(doc)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(np.diff(ends)),
                 values.cast(pa.binary())], ["doc_id", "piece", "start", "length", "ids"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        encode, f"doc_id {id_type}, piece int, start bigint, length bigint, ids binary")


def plan_sequences(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Places for ``counts[n]`` pieces of each length ``n`` from 1 to ``capacity``.

    Returns rows (length, first, sequence, each, offset): the pieces of that length from number ``first`` on fill
    sequence after sequence from ``sequence`` on, ``each`` of them in one, the first of these at ``offset``.
    """
    left = {n: count for n, count in counts.items() if count}
    placed: dict[int, int] = defaultdict(int)
    rows: list[tuple[int, int, int, int, int]] = []
    # Sequences with equal gaps, as runs of neighbouring numbers.
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)
    open_gaps: list[int] = []
    made = 0

    def put(length: int, sequence: int, n: int, each: int, offset: int) -> None:
        rows.append((length, placed[length], sequence, each, offset))
        placed[length] += n * each
        left[length] -= n * each

    def open_run(gap: int, sequence: int, n: int) -> None:
        if gap and n:
            if not gaps[gap]:
                insort(open_gaps, gap)
            gaps[gap].append((sequence, n))

    large = sorted(n for n in left if 3 * n > capacity)
    while large:
        length = large[-1]
        n, partner = left[length], None
        at = bisect_right(large, capacity - length) - 1
        if at >= 0 and large[at] == length and n == 1:
            at -= 1
        if at >= 0:
            partner = large[at]
            n = n // 2 if partner == length else min(n, left[partner])
        put(length, made, n, 1, 0)
        if partner is not None:
            put(partner, made, n, 1, length)
        open_run(capacity - length - (partner or 0), made, n)
        made += n
        for done in {length, partner} - {None}:
            if not left[done]:
                large.remove(done)

    for length in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        while left[length]:
            at = bisect_left(open_gaps, length)
            if at == len(open_gaps):
                n = -(-left[length] // (capacity // length))
                open_run(capacity, made, n)
                made += n
                continue
            gap = open_gaps[at]
            sequence, n = gaps[gap].pop()
            if not gaps[gap]:
                del open_gaps[at]
            # As many as fit go into each; the last sequence may get fewer, and those after it none.
            each = min(gap // length, left[length])
            filled = min(n, left[length] // each)
            put(length, sequence, filled, each, capacity - gap)
            open_run(gap - each * length, sequence, filled)
            open_run(gap, sequence + filled, n - filled)
    return np.array(rows, np.int64).reshape(-1, 5)


def pack_sequences(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """``pieces`` with the ``sequence_id`` each belongs to and its ``offset`` there, replacing any such columns.

    ``length`` (1 to ``capacity``) is a piece's number of tokens.  Sequences have no gaps before their end and are as few as the
    plan can make them.  All columns are stored and some rows shuffled, so leave out token ids that aren't needed in the result.
    """
    store = StageStore(pieces.sparkSession)
    pieces = pieces.drop("sequence_id", "offset")
    columns = pieces.columns
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Number the pieces of each length within this task."""
        seen, part = np.zeros(capacity + 1, np.int64), TaskContext.get().partitionId()
        for batch in batches:
            length = batch.column("length").to_numpy()
            order = np.argsort(length, kind="stable")
            there, begin, n = np.unique(length[order], return_index=True, return_counts=True)
            within = np.empty(len(length), np.int64)
            within[order] = np.arange(len(length)) - np.repeat(begin - seen[there], n)
            seen[there] += n
            yield batch.append_column("_part", pa.array(np.full(len(length), part))).append_column("_number", pa.array(within))

    numbered = store.materialize(pieces.mapInArrow(number, f"{kept}, _part bigint, _number bigint"), "numbered_pieces")
    sizes = numbered.groupBy("_part", "length").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = store.materialize(sizes.select("_part", "length", "n", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_before")), "starts")
    plan = plan_sequences({r.length: r.n for r in starts.groupBy("length").agg(F.sum("n").alias("n")).collect()}, capacity)
    plan = plan[np.lexsort((plan[:, 1], plan[:, 0]))]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = plan[:, 0] * PER_LENGTH + plan[:, 1]
        for batch in batches:
            length = batch.column("length").to_numpy()
            number = pc.add(batch.column("_number"), batch.column("_before")).to_numpy()
            _, start, sequence, each, offset = plan[np.searchsorted(first, length * PER_LENGTH + number, side="right") - 1].T
            further, inside = np.divmod(number - start, each)
            batch = batch.select(columns)
            yield batch.append_column("sequence_id", pa.array(sequence + further)).append_column("offset", pa.array(offset + inside * length))

    # The columns needed to find a place are added by name, since a join moves its keys to the front.
    joined = numbered.join(starts.drop("n"), ["_part", "length"]).select(*columns, "_number", "_before")
    return joined.mapInArrow(place, f"{kept}, sequence_id bigint, offset bigint")
