"""Arrow helpers for operators that read texts in Python tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text handled at once; the lists and arrays derived from it take up to fifty times as much memory.
SLICE_BYTES = 2 << 20


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text",
                max_bytes: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Cut batches into runs of rows of about ``max_bytes`` of text (one row at least).

    Yields each run with its text column, where null has become empty.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        text = pc.fill_null(batch.column(column), "")
        ends = np.cumsum(pc.binary_length(text).to_numpy(zero_copy_only=False).astype(np.int64))
        start, before = 0, 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(start, stop - start), text.slice(start, stop - start)
            before, start = int(ends[stop - 1]), stop


def ascii_words(text: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Words (runs without ASCII white space) of all texts end to end, and each text's word bounds.

    Text ``i`` has the words ``bounds[i]`` up to ``bounds[i + 1]``.
    """
    split = pc.ascii_split_whitespace(text)
    flat = split.flatten()
    filled = pc.greater(pc.binary_length(flat), 0)
    before = np.concatenate([[0], np.cumsum(filled.to_numpy(zero_copy_only=False))])
    offsets = split.offsets.to_numpy() - split.offsets[0].as_py()
    return before[offsets].astype(np.int64), flat.filter(filled)
