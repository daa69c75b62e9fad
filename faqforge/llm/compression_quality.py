"""Compression classifier: text that a dictionary of good text compresses better is likelier good.

Two zstandard dictionaries are built from blocks of good and of bad labelled
text.  A text is compressed block by block with each; the difference of the two
sizes over their sum, with how far the text compresses at all, goes through a
logistic curve fitted on labelled texts that the dictionaries have not seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from faqforge.llm.arrow_text import text_slices
from faqforge.llm.sampling import hash_sample

BLOCK = 512
LEVEL = 3
DICTIONARY_BYTES = 256 << 10
# The fit reads about this many labelled texts of each class, and this many blocks for each dictionary.
SAMPLE_TEXTS = 5_000
SAMPLE_BLOCKS = 6_000


@dataclass(frozen=True)
class CompressionModel:
    """Dictionaries for bad and good text, and the weights of the logistic curve."""

    dictionaries: tuple[bytes, bytes]
    weights: tuple[float, float, float]


def _dictionary(blocks: list[bytes]) -> bytes:
    """A trained dictionary, or the blocks themselves when there are too few to train on."""
    content = b"".join(blocks)
    if len(content) < 8 * DICTIONARY_BYTES // 4:
        return content[:DICTIONARY_BYTES]
    return zstandard.train_dictionary(DICTIONARY_BYTES, blocks).as_bytes()


def _measures(texts: pa.Array, dictionaries: tuple[bytes, bytes]) -> np.ndarray:
    """Per text: normalised size difference of the two compressions, and log of compressed over plain size."""
    bad, good = (zstandard.ZstdCompressor(
        level=LEVEL, dict_data=zstandard.ZstdCompressionDict(d) if d else None,
        write_content_size=False, write_dict_id=False) for d in dictionaries)
    out = np.empty((len(texts), 2))
    for row, text in enumerate(texts.cast(pa.binary()).to_pylist()):
        blocks = [text[i:i + BLOCK] for i in range(0, len(text), BLOCK)] or [b""]
        b, g = (sum(len(c.compress(x)) for x in blocks) for c in (bad, good))
        out[row] = (b - g) / (b + g), np.log((b + g) / 2 / (len(text) + 1))
    return out


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, ...]:
    """Weights (constant first) of a lightly regularised logistic regression, by Newton steps."""
    x, w = np.c_[np.ones(len(x)), x], np.zeros(x.shape[1] + 1)
    ridge = 1e-3 * np.eye(len(w))
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (p - y) + ridge @ w)
    return tuple(map(float, w))


def fit_compression_model(docs: DataFrame, labels: DataFrame) -> CompressionModel:
    """Learn from ``docs`` (``doc_id``, ``text``) whose ``labels`` row (``doc_id``, ``quality``) is 0 or 1.

    The fit uses a fixed pseudo-random sample of labelled texts, about
    ``SAMPLE_TEXTS`` of each class: three fifths fill the dictionaries, the rest
    fit the curve.  Rows with a null id or label are left out.  Without
    labels of both classes every text scores 0.5.
    """
    rated = labels.filter(F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    rated = rated.filter("doc_id IS NOT NULL")
    picked = [hash_sample(rated.filter(F.col("quality") == q), SAMPLE_TEXTS, "doc_id") for q in (0, 1)]
    sample = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(
        F.broadcast(picked[0].unionByName(picked[1])), "doc_id")

    for_dictionary = F.pmod(F.xxhash64("doc_id"), F.lit(5)) < 3
    starts = F.sequence(F.lit(1), F.greatest(F.length("text"), F.lit(1)), F.lit(BLOCK))
    blocks = sample.filter(for_dictionary).select("doc_id", "quality", "text", F.explode(starts).alias("at"))
    blocks = blocks.select("doc_id", "at", "quality", F.substring("text", F.col("at"), F.lit(BLOCK)).alias("block"))
    dictionaries = tuple(
        _dictionary(sorted(r.block.encode() for r in hash_sample(
            blocks.filter(F.col("quality") == q), SAMPLE_BLOCKS, "doc_id", "at").collect()))
        for q in (0, 1))
    seen = sample.filter(~for_dictionary).select("quality", "text").mapInArrow(
        lambda batches: _rated_measures(batches, dictionaries), "quality int, difference double, size double").toPandas()
    if not all(dictionaries) or seen["quality"].nunique() < 2:
        return CompressionModel(dictionaries, (0.0, 0.0, 0.0))
    return CompressionModel(dictionaries, _logistic(seen[["difference", "size"]].to_numpy(), seen["quality"].to_numpy()))


def _rated_measures(batches: Iterator[pa.RecordBatch], dictionaries: tuple[bytes, bytes]) -> Iterator[pa.RecordBatch]:
    for rows, text in text_slices(batches):
        m = _measures(text, dictionaries)
        yield pa.RecordBatch.from_arrays([rows.column("quality").cast(pa.int32()), pa.array(m[:, 0]), pa.array(m[:, 1])],
                                         ["quality", "difference", "size"])


def score_quality(docs: DataFrame, model: CompressionModel, column: str = "quality_score") -> DataFrame:
    """``docs`` with a score from 0 to 1 in ``column``, higher for text likelier good.

    Whole texts are read; null texts count as empty.  Other columns are kept, and
    an existing column of that name is replaced.
    """
    docs = docs.drop(column)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, text in text_slices(batches):
            line = np.c_[np.ones(len(text)), _measures(text, model.dictionaries)] @ np.array(model.weights)
            values = pa.array(1 / (1 + np.exp(-np.clip(line, -30, 30))))
            yield pa.RecordBatch.from_arrays([*rows.columns, values], [*rows.schema.names, column])

    return docs.mapInArrow(score, StructType([*docs.schema.fields, StructField(column, DoubleType())]))
