"""Sums of matrices that tasks compute from their rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def summed_matrix(rows: DataFrame, partial: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
                  shape: tuple[int, int]) -> np.ndarray:
    """Sum over all partitions of ``partial`` of their batches, a matrix of ``shape``.

    Spark adds the matrices row by row, so the driver receives one matrix
    however many tasks there are.
    """
    names = [f"c{i}" for i in range(shape[1])]

    def filled_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matrix = partial(batches)
        at = np.flatnonzero(matrix.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(at), *(pa.array(matrix[at, i]) for i in range(shape[1]))], ["at", *names])

    parts = rows.mapInArrow(filled_rows, "at bigint, " + ", ".join(f"{n} double" for n in names))
    sums = parts.groupBy("at").agg(*[F.sum(n).alias(n) for n in names]).toPandas()
    total = np.zeros(shape)
    total[sums["at"].to_numpy(np.int64)] = sums[names].to_numpy(float)
    return total
