"""Benchmark decontamination by latent semantic retrieval.

Documents and benchmark items become sequences of word numbers over the
benchmark's vocabulary.  A randomised singular value decomposition of the
items' TF-IDF passages gives a latent space, in which overlapping passages of
all documents are compared with all items by cosine.  Near passages are then
checked word by word: the longest common subsequence must cover the item, or
most of it together with its answer, so paraphrases are found and chance
likeness is not.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faqforge.llm.arrow_text import ascii_words, text_slices
from faqforge.llm.hidden_markov import list_values
from faqforge.llm.matrix_sums import summed_matrix
from faqforge.plans.store import StageStore

# A passage is four steps of eight words; a new one starts at every step.
STEP, STEPS = 8, 4
DIMENSIONS = 64
POWER_PASSES = 3
# Words in over this share of the documents carry no weight in the space.
COMMON = 0.1
MIN_COSINE = 0.5
# Least projection of a passage on an item, over the item's own length (or the part of it that a passage can hold).
MIN_PROJECTION = 0.35
# Share of an item's words, in order, that a copy holds; and the shares for a paraphrase, of the item and of its answer.
COPY, PARAPHRASE, ANSWER = 0.8, 0.6, 0.8
# Without an answer column, an item's last words stand for its answer.
ANSWER_WORDS = 8
# Fewer distinct words than this stand in many texts by chance, so they don't show a leak.
LEAST_WORDS = 8
# Steps and items compared at once.
CHUNK, ITEM_BLOCK = 1 << 14, 1 << 11


def _plain_words(text: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Runs of letters and digits in lower case, and each text's bounds."""
    return ascii_words(pc.replace_substring_regex(pc.utf8_lower(text), r"[^\p{L}\p{N}]+", " "))


def _word_lists(texts: list[str | None]) -> list[list[str]]:
    bounds, words = _plain_words(pc.fill_null(pa.array(texts, pa.string()), ""))
    words = words.to_pylist()
    return [words[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]


def _numbered(rows: DataFrame, vocabulary: list[str]) -> DataFrame:
    """``rows`` (an id and ``text``) with the text as word numbers; -1 for words outside the vocabulary."""
    key = rows.columns[0]

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pa.array(vocabulary, pa.string())
        for batch, text in text_slices(batches):
            bounds, words = _plain_words(text)
            codes = pc.fill_null(pc.index_in(words, value_set=known), -1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(key), pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), codes)], [key, "codes"])

    return rows.mapInArrow(number, f"{key} {rows.schema[key].dataType.simpleString()}, codes array<int>")


def _document_counts(documents: DataFrame, size: int) -> np.ndarray:
    """Number of documents that hold each word."""

    def counts(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros((size, 1))
        for batch in batches:
            codes, bounds = list_values(batch.column("codes"))
            row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
            held = np.unique((row * size + codes)[codes >= 0])
            total[:, 0] += np.bincount(held % size, minlength=size)
        return total

    return summed_matrix(documents.select("codes"), counts, (size, 1))[:, 0]


def _word_weights(held: np.ndarray, total: int, questions: list[list[int]]) -> np.ndarray:
    """IDF of each word, 0 for common ones.

    An item made mostly of common words, perhaps because it leaked into many
    documents, keeps the weight of all its words, or it could not be found.
    """
    idf = np.log((total + 1) / (held + 0.5))
    common = held > max(COMMON * total, 1)
    weight = np.where(common, 0.0, idf)
    for question in map(np.unique, questions):
        if 2 * common[question].sum() > len(question):
            weight[question] = np.maximum(idf[question], 0.5)
    return weight


def _latent_space(items: DataFrame, weight: np.ndarray) -> np.ndarray:
    """Word vectors whose sums place a passage in the latent space: IDF weights times right singular vectors.

    The singular vectors come from a random start refined by power passes over
    the items, each followed by an orthogonalisation on the driver.
    """
    size = len(weight)
    width = min(DIMENSIONS, size)
    basis = np.linalg.qr(np.random.default_rng(11).standard_normal((size, width)))[0]
    for _ in range(POWER_PASSES):
        def product(batches: Iterator[pa.RecordBatch], basis: np.ndarray = basis) -> np.ndarray:
            total = np.zeros((size, width))
            for batch in batches:
                codes, bounds = list_values(batch.column("codes"))
                for start, end in zip(bounds[:-1], bounds[1:], strict=True):
                    word, n = np.unique(codes[start:end], return_counts=True)
                    value = n * weight[word]
                    length = np.linalg.norm(value)
                    if length:
                        total[word] += np.outer(value, (value @ basis[word])) / length**2
            return total

        basis = np.linalg.qr(summed_matrix(items.select("codes"), product, (size, width)))[0]
    return (basis * weight[:, None]).astype(np.float32)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-9)


def common_subsequence(words: list[int], places: dict[int, int]) -> int:
    """Length of the longest common subsequence of ``words`` and a sequence given as bit masks of each word's places."""
    row = -1
    for word in words:
        hit = places.get(word)
        if hit is not None:
            shared = row & hit
            row = (row + shared) | (row - shared)
    # Zeros among the sequence's places are the matched words; higher bits stay set.
    return (~row).bit_count()


def _places(words: list[int]) -> dict[int, int]:
    masks: dict[int, int] = {}
    for i, word in enumerate(words):
        masks[word] = masks.get(word, 0) | 1 << i
    return masks


def find_benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of a document and a benchmark item whose text it holds, as a copy or as a paraphrase.

    ``docs`` has ``doc_id`` and ``text``; ``benchmark`` has ``item_id``, ``text``
    and perhaps ``answer``.  Returns ``doc_id``, ``item_id``, ``cosine`` of the
    passage, ``covered`` (share of the item's words found in order) and
    ``answer_covered``; a pair appears once for each row of ``docs``.  The
    benchmark is held in memory, the documents are read in whole and in blocks.
    An item of fewer than ``LEAST_WORDS`` distinct words is found only together
    with its answer, and not at all if both have fewer.  Null and empty texts
    leak nothing.
    """
    doc_type, item_type = docs.schema["doc_id"].dataType.simpleString(), benchmark.schema["item_id"].dataType.simpleString()
    schema = f"doc_id {doc_type}, item_id {item_type}, cosine double, covered double, answer_covered double"
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None).cast("string")
    known = benchmark.select("item_id", "text", answer.alias("answer")).toPandas()
    questions, answers = _word_lists(known["text"].tolist()), _word_lists(known["answer"].tolist())
    vocabulary = sorted({w for words in (*questions, *answers) for w in words})
    if not vocabulary:
        return docs.sparkSession.createDataFrame([], schema)
    number = {w: i for i, w in enumerate(vocabulary)}
    items = [(known["item_id"][i], [number[w] for w in q], [number[w] for w in a or q[-ANSWER_WORDS:]])
             for i, (q, a) in enumerate(zip(questions, answers, strict=True)) if q and len({*q, *a}) >= LEAST_WORDS]
    if not items:
        return docs.sparkSession.createDataFrame([], schema)

    documents = StageStore(docs.sparkSession).materialize(_numbered(docs.select("doc_id", "text"), vocabulary), "word_numbers")
    held = _document_counts(documents, len(vocabulary))
    total = max(documents.count(), 1)
    weight = _word_weights(held, total, [q for _, q, _ in items])
    space = _latent_space(_numbered(benchmark.select("item_id", "text"), vocabulary), weight)
    targets = np.stack([space[q].sum(axis=0) for _, q, _ in items])
    # Passages with few weighty words point anywhere, so they must also reach far enough.
    held_part = np.array([min(1.0, STEP * STEPS / len(q)) for _, q, _ in items], np.float32)
    reach = MIN_PROJECTION * held_part * np.linalg.norm(targets, axis=1)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        masks = [(_places(q), _places(a)) for _, q, a in items]
        short = [len(set(q)) < LEAST_WORDS for _, q, _ in items]
        carries = weight > 0
        for batch in batches:
            ids, found = batch.column("doc_id"), []
            codes, bounds = list_values(batch.column("codes"))
            for row, start, item, cosine in _near_passages(codes, bounds, space, carries, _unit(targets), reach):
                if found and found[-1][:2] == (row, item) and found[-1][3] >= COPY:
                    continue
                _, question, reply = items[item]
                begin = max(bounds[row], start - len(question))
                words = codes[begin:min(bounds[row + 1], start + STEP * STEPS + len(question))].tolist()
                covered = common_subsequence(words, masks[item][0]) / len(question)
                replied = common_subsequence(words, masks[item][1]) / len(reply)
                if covered >= COPY and not short[item] or covered >= PARAPHRASE and replied >= ANSWER:
                    found.append((row, item, cosine, covered, replied))
            best = {}
            for hit in found:
                best[hit[:2]] = max(best.get(hit[:2], hit), hit, key=lambda h: (h[3], h[2]))
            hits = list(best.values())
            yield pa.RecordBatch.from_arrays(
                [ids.take(pa.array([h[0] for h in hits], pa.int64())), pa.array([items[h[1]][0] for h in hits], item_arrow),
                 *(pa.array([float(h[i]) for h in hits], pa.float64()) for i in (2, 3, 4))],
                ["doc_id", "item_id", "cosine", "covered", "answer_covered"])

    item_arrow = pa.array(known["item_id"]).type
    return documents.mapInArrow(search, schema)


def _near_passages(codes: np.ndarray, bounds: np.ndarray, space: np.ndarray, carries: np.ndarray,
                   targets: np.ndarray, reach: np.ndarray) -> Iterator[tuple[int, int, int, float]]:
    """(row, first word, item, cosine) of passages near an item, by row and item, nearest first."""
    steps = -(-np.diff(bounds) // STEP)
    first_step = np.r_[0, np.cumsum(steps)]
    row_of_step = np.repeat(np.arange(len(steps)), steps)
    row = np.repeat(np.arange(len(steps)), np.diff(bounds))
    heavy = np.flatnonzero((codes >= 0) & carries[codes])
    step_of = first_step[row[heavy]] + (heavy - bounds[row[heavy]]) // STEP
    hits = []
    for at in range(0, len(row_of_step), CHUNK):
        # Passages that start in this chunk reach up to three steps further.
        end = min(at + CHUNK + STEPS - 1, len(row_of_step))
        low, high = np.searchsorted(step_of, [at, end])
        if low == high:
            continue
        sums = np.zeros((end - at, space.shape[1]), np.float32)
        held, begins = np.unique(step_of[low:high] - at, return_index=True)
        sums[held] = np.add.reduceat(space[codes[heavy[low:high]]], begins, axis=0)
        passages, rows = sums.copy(), row_of_step[at:end]
        for ahead in range(1, min(STEPS, len(sums))):
            same = rows[ahead:] == rows[:-ahead]
            passages[:-ahead][same] += sums[ahead:][same]
        passages = passages[:CHUNK]
        for first in range(0, len(targets), ITEM_BLOCK):
            projections = passages @ targets[first:first + ITEM_BLOCK].T
            passage, item = np.nonzero(projections >= reach[first:first + ITEM_BLOCK])
            cosines = projections[passage, item] / np.linalg.norm(passages[passage], axis=1)
            near = cosines >= MIN_COSINE
            hits.append(np.c_[passage[near] + at, item[near] + first, cosines[near]])
    if hits:
        hits = np.concatenate(hits)
        rows = row_of_step[hits[:, 0].astype(np.int64)]
        for i in np.lexsort((-hits[:, 2], hits[:, 1], rows)):
            step, item = int(hits[i, 0]), int(hits[i, 1])
            yield int(rows[i]), int(bounds[rows[i]] + (step - first_step[rows[i]]) * STEP), item, float(hits[i, 2])
