"""Language-model scoring: a hidden Markov model over words, beside a plain word-frequency score.

Every word of the training texts is a symbol of its own.  Those of the most
frequent words are sent to every task; those of rarer words never leave Spark
and are sent to the blocks of texts that hold the word.  A word unseen in training has half a count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faqforge.llm.arrow_text import ascii_words, text_slices
from faqforge.llm.hidden_markov import BLOCK_FILES, blocks_one_by_one, piece_count, rare_counts, shuffles_released, train_hidden_markov
from faqforge.plans.store import StageStore

# Words whose probabilities are sent to every task (about a MB) instead of being joined.
FREQUENT_WORDS = 30_000
# Text of one block, whose rarer words are joined together.  Larger blocks repeat fewer words between them.
BLOCK_BYTES = 8 << 20


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    # Larger slices hold fewer repeated words between them, so less is shuffled.
    for _, text in text_slices(batches, max_bytes=8 << 20):
        found = pc.value_counts(ascii_words(pc.ascii_lower(text))[1])
        yield pa.RecordBatch.from_arrays([found.field("values"), found.field("counts")], ["word", "n"])


def _blocks(docs: DataFrame, frequent: list[str]) -> DataFrame:
    """``docs`` (``doc_id``, ``_row``, ``_train``, ``text``) as blocks of texts, with words as symbols.

    Symbol 0 ends a text, frequent words follow, and higher symbols are places in
    the block's own list of rarer words.  No block mixes training and other texts.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, rare = pa.array(frequent, pa.string()), len(frequent) + 1
        one = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
        for rows, text in text_slices(batches, max_bytes=BLOCK_BYTES):
            train = rows.column("_train").to_numpy(zero_copy_only=False)
            for kind in (True, False):
                at = pa.array(np.flatnonzero(train == kind))
                if not len(at):
                    continue
                bounds, words = ascii_words(pc.ascii_lower(text.take(at)))
                codes = pc.fill_null(pc.add(pc.index_in(words, value_set=known), 1), rare).to_numpy().astype(np.int32)
                others = words.filter(pa.array(codes == rare)).dictionary_encode()
                codes[codes == rare] += others.indices.to_numpy()
                ends = bounds + np.arange(len(bounds))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("_row").take(at[:1]), pa.array([kind]), pa.array([piece_count(ends)]), one(rows.column("doc_id").take(at)),
                     one(pa.array(ends.astype(np.int32))), one(pa.array(np.insert(codes, bounds[1:], 0))), one(others.dictionary)],
                    ["block", "train", "pieces", "doc_ids", "bounds", "codes", "words"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(encode, f"block bigint, train boolean, pieces bigint, doc_ids array<{id_type}>, bounds array<int>, "
                                   "codes array<int>, words array<string>")


def _frequent(counts: DataFrame, most: int) -> DataFrame:
    """The words from the lowest count up at which there are no more than ``most``."""
    band = F.floor(16 * F.log2("n"))
    left, least = most, None
    for row in sorted(counts.groupBy(band.alias("band")).count().collect(), reverse=True):
        left -= row["count"]
        if left < 0:
            break
        least = row.band
    return counts.filter(band >= least if least is not None else F.lit(False))


def score_language(docs: DataFrame, training: Column, states: int = 8, passes: int = 3,
                   frequent: int = FREQUENT_WORDS) -> DataFrame:
    """Score every whole text of ``docs`` (``doc_id``, ``text``) by models learned from the rows where ``training`` holds.

    Tokens are words in lower case (A-Z) and one end.  ``base_score`` is the
    log10 probability under smoothed word frequencies, ``score`` the one under
    the hidden Markov model.  Null texts count as empty and have just the end.
    ``frequent`` bounds the words whose probabilities every task holds.
    """
    store = StageStore(docs.sparkSession)
    texts = docs.select("doc_id", F.monotonically_increasing_id().alias("_row"),
                        F.coalesce(training, F.lit(False)).alias("_train"), "text")
    counted_words = texts.filter("_train").select("text").mapInArrow(_word_counts, "word string, n bigint")
    with shuffles_released(docs.sparkSession):
        counts = store.materialize(counted_words.groupBy("word").agg(F.sum("n").alias("n")), "word_counts")
    texts_seen = texts.filter("_train").count()
    totals = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("words")).first()
    head = _frequent(counts, frequent).toPandas().sort_values("word")
    all_tokens, distinct = totals.n + texts_seen, totals.words + (texts_seen > 0)
    mass = all_tokens + 0.5 * (distinct + 1)
    rare_mass = totals.n - int(head["n"].sum()) + 0.5 * (totals.words - len(head) + 1)
    store.discard(counts)
    overall = np.r_[texts_seen + 0.5, head["n"].to_numpy(float) + 0.5, rare_mass]
    counted = np.r_[texts_seen > 0, np.ones(len(head), bool), False]

    blocks = store.materialize(_blocks(texts, head["word"].tolist()), "blocks", **BLOCK_FILES)
    model, ready, buckets = train_hidden_markov(blocks, overall / overall.sum(), store, states, passes)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                doc_ids, bounds, codes = (batch.column(c)[i].values for c in ("doc_ids", "bounds", "codes"))
                codes, bounds = codes.to_numpy(), bounds.to_numpy().astype(np.int64)
                n, expected = rare_counts(batch.column("words")[i].values, batch.column("rare")[i], buckets, states)
                share = (n + 0.5) / mass
                total = lambda values, codes=codes, bounds=bounds: np.add.reduceat(values[codes], bounds[:-1])
                values = (np.diff(bounds), total(np.r_[counted[:-1], n > 0].astype(np.int64)), total(np.log10(np.r_[overall[:-1] / mass, share])),
                          model.with_rare(n, expected).log10_likelihood(codes, bounds))
                yield pa.RecordBatch.from_arrays([doc_ids, *map(pa.array, values)], ["doc_id", "n_tokens", "n_known", "base_score", "score"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    scored = ready.select("doc_ids", "bounds", "codes", "words", "rare").mapInArrow(
        score, f"doc_id {id_type}, n_tokens bigint, n_known bigint, base_score double, score double")
    with blocks_one_by_one(docs.sparkSession):
        scored = store.materialize(scored, "scores")
    store.keep_only(scored)
    return scored.select("doc_id", "n_tokens", "n_known", F.lit(all_tokens).cast("long").alias("train_tokens"), "base_score", "score")
