"""Hidden Markov model of integer sequences, trained over Spark partitions.

A sequence walks through latent states, and each state emits symbols with its
own probabilities.  Frequent symbols stand in a matrix that every task has.  Rare
ones, however many, have expected counts per state of their own.  These travel
between the blocks of sequences that hold the symbol and the bucket that sums
its counts, many symbols to a row and a byte per state, so that little is
shuffled.  Baum-Welch passes run over every training sequence.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faqforge.plans.store import StageStore

# Training cuts sequences into pieces of this length, which step through the model side by side.
# All but the first of a sequence begin with the last symbol of the piece before, so that no move is lost.
PIECE = 128
PIECES_AT_ONCE = 2048
# Pieces of the sample on which the first passes run, and the number of those passes.
WARM_PIECES = 6_000
WARM_PASSES = 25
# Entries (a rare symbol of a block) that one task sums at once, on average.
BUCKET_ENTRIES = 500_000

# A rare symbol's states count as if it had been seen this many times more, in the states of all rare ones.
# Without that, the few places where it was seen would decide its states, and new texts score worse.
SHRINK = 10.0


def _spread(n, counts, rare_states):
    """The ``n`` times that a rare symbol was seen, and half a time more, spread over the states; of arrays or columns."""
    return (counts + SHRINK * rare_states) / (n + SHRINK) * (n + 0.5)


@dataclass(frozen=True)
class HiddenMarkov:
    """Probabilities of the first state, of any state, of moves (from, to) and of symbols (symbol, state).

    The last symbol stands for all rare ones together.  ``rare_states`` are their
    shares of the states, and ``rare_totals`` the sums per state of what
    ``_spread`` makes of each of them and of an unseen one.
    """

    first: np.ndarray
    anywhere: np.ndarray
    moves: np.ndarray
    symbols: np.ndarray
    rare_states: np.ndarray
    rare_totals: np.ndarray

    def with_rare(self, n: np.ndarray, counts: np.ndarray) -> HiddenMarkov:
        """This model with symbols of their own for rare ones seen ``n`` times, from their expected ``counts`` per state."""
        spread = _spread(n[:, None], counts, self.rare_states)
        rare = self.symbols[-1] * spread / self.rare_totals
        return replace(self, symbols=np.vstack([self.symbols[:-1], rare.astype(np.float32)]))

    def log10_likelihood(self, values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Exact log10 probability of each sequence ``values[bounds[i]:bounds[i + 1]]``, by the scaled forward recursion."""
        length = np.diff(bounds)
        order = np.argsort(-length, kind="stable")
        starts, ends = bounds[:-1][order], np.sort(length)
        out = np.zeros(len(order))
        state = np.broadcast_to(self.first, (len(order), len(self.first)))
        for step in range(int(length.max(initial=0))):
            active = len(order) - int(np.searchsorted(ends, step, side="right"))
            state = state[:active] if step == 0 else state[:active] @ self.moves
            state = state * self.symbols[values[starts[:active] + step]]
            scale = state.sum(axis=1)
            out[:active] += np.log10(scale)
            state = state / scale[:, None]
        result = np.empty(len(order))
        result[order] = out
        return result


def _pieces(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and length of the pieces of all sequences, longest first, and whether each begins a sequence."""
    length = np.diff(bounds)
    n = -(-length // PIECE)
    place = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    start = np.repeat(bounds[:-1], n) + place * PIECE
    size = np.minimum(PIECE, np.repeat(bounds[1:], n) - start) + (place > 0)
    start -= place > 0
    order = np.argsort(-size, kind="stable")
    return start[order], size[order], place[order] == 0


def _expected_counts(model: HiddenMarkov, values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Expected first states, states, moves and symbols per state, by the forward-backward recursion."""
    k = len(model.first)
    first, moves = np.zeros(k), np.zeros((k, k))
    symbols = np.zeros(model.symbols.shape)
    all_start, all_size, all_first = _pieces(bounds)
    for at in range(0, len(all_start), PIECES_AT_ONCE):
        start, size, begins = (x[at:at + PIECES_AT_ONCE] for x in (all_start, all_size, all_first))
        steps = int(size[0])
        active = [int(np.searchsorted(-size, -t, side="left")) for t in range(steps)]
        codes = values[np.minimum(start[None, :] + np.arange(steps)[:, None], len(values) - 1)]
        ahead = np.zeros((steps, len(start), k), np.float32)
        scale = np.ones((steps, len(start), 1), np.float32)
        state = np.where(begins[:, None], model.first, model.anywhere).astype(np.float32)
        for t, m in enumerate(active):
            state = (state if t == 0 else ahead[t - 1, :m] @ model.moves) * model.symbols[codes[t, :m]]
            scale[t, :m] = state.sum(axis=1, keepdims=True)
            ahead[t, :m] = state / scale[t, :m]
        behind = np.ones((len(start), k), np.float32)
        for t in range(steps - 1, 0, -1):
            m = active[t]
            seen = model.symbols[codes[t, :m]] * behind[:m] / scale[t, :m]
            moves += ahead[t - 1, :m].T @ seen
            ahead[t, :m] *= behind[:m]
            behind[:m] = seen @ model.moves.T
        ahead[0] *= behind
        first += ahead[0][begins].sum(axis=0)
        inside = np.arange(steps)[:, None] < size[None, :]
        inside[0] = begins
        flat, weight = codes[inside], ahead[inside]
        for i in range(k):
            symbols[:, i] += np.bincount(flat, weights=weight[:, i], minlength=len(symbols))
    return first, moves * model.moves, symbols


def _updated(first: np.ndarray, moves: np.ndarray, symbols: np.ndarray, prior: np.ndarray) -> HiddenMarkov:
    """The model that fits the expected counts, smoothed by ``prior``, the symbols' overall probabilities."""
    k = len(first)
    share = lambda x, axis: (x / x.sum(axis=axis, keepdims=True)).astype(np.float32)
    rare = symbols[-1] + 10 * k * prior[-1]
    return HiddenMarkov(share(first + 0.1, 0), share(symbols.sum(axis=0) + 0.1, 0), share(moves + 0.1, 1),
                        share(symbols + 10 * k * prior[:, None], 0), rare / rare.sum(), np.ones(k))


def list_values(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Values of a list column end to end, and the bounds of each list."""
    offsets = column.offsets.to_numpy().astype(np.int64)
    return column.flatten().to_numpy(), offsets - offsets[0]


def piece_count(bounds: np.ndarray) -> int:
    """Number of pieces into which training cuts the sequences between ``bounds``."""
    return int((-(-np.diff(bounds) // PIECE)).sum())


def _sampled_pieces(blocks: DataFrame, frequent: int) -> list[np.ndarray]:
    """About ``WARM_PIECES`` pieces, each drawn by itself, with one symbol for all rare ones."""
    total = blocks.agg(F.sum("pieces")).first()[0] or 0

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, bounds, codes in zip(*(batch.column(c) for c in ("block", "bounds", "codes")), strict=True):
                start, size, _ = _pieces(bounds.values.to_numpy().astype(np.int64))
                drawn = np.random.default_rng([7, block.as_py()]).random(len(start)) * total < WARM_PIECES
                values = np.minimum(codes.values.to_numpy(), frequent)
                pieces = [values[a:a + n] for a, n in zip(start[drawn], size[drawn], strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(pieces, pa.list_(pa.int32()))], ["piece"])

    with blocks_one_by_one(blocks.sparkSession):
        return sorted(r.piece for r in blocks.select("block", "bounds", "codes").mapInArrow(draw, "piece array<int>").collect())


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    before = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def shuffles_released(spark: SparkSession) -> AbstractContextManager[None]:
    """Let Spark drop each query's shuffle files when it ends, so that those of all passes don't add up on disk."""
    return _settings(spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"})


def blocks_one_by_one(spark: SparkSession) -> AbstractContextManager[None]:
    """Let queries read, join and send to Python one block at a time.

    A block takes some 10 MB, and Spark's usual batches of thousands of rows would hold all those of a task at once.
    """
    return _settings(spark, {"spark.sql.parquet.columnarReaderBatchSize": "1", "spark.sql.execution.arrow.maxRecordsPerBatch": "1",
                             "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1"})


# Parquet's writer looks at its buffer after so many rows, by default a hundred, and writes it out above so many bytes.
BLOCK_FILES = {"parquet.page.size.row.check.min": "1", "parquet.block.size": str(16 << 20)}


def _runs(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The bytes of ``values[bounds[i]:bounds[i + 1]]``, for each i."""
    size = values.itemsize * int(np.prod(values.shape[1:]))
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [
        None, pa.py_buffer((bounds * size).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(values))])


def _joined(runs: pa.Array, kind: type, *shape: int) -> np.ndarray:
    """Values whose bytes ``_runs`` has cut."""
    return np.frombuffer(b"".join(runs.to_pylist()), kind).reshape(-1, *shape)


def _to_bytes(counts: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Each state's share of the ``n`` times that a symbol was seen, as a byte."""
    return np.rint(255 * counts / np.maximum(n, 1)[:, None]).clip(0, 255).astype(np.uint8)


def _by_bucket(words: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of ``words`` in the order of their buckets, these buckets, and the bounds of each one's run."""
    bucket = pd.util.hash_array(words.to_numpy(zero_copy_only=False), categorize=False) % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    found, first = np.unique(bucket[order], return_index=True)
    return order, found.astype(np.int64), np.append(first, len(order))


def _sum_buckets(entries: DataFrame, states: int) -> DataFrame:
    """Sum what blocks expect of each rare symbol, and answer every block in the order in which it asked.

    Each bucket adds a row without a block, with both parts of the sum of ``_spread`` over its symbols.
    """

    def answer(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        lists = table["words"].combine_chunks()
        word = lists.flatten().dictionary_encode().indices.to_numpy()
        seen, shares = _joined(table["n"], np.int64), _joined(table["shares"], np.uint8, states)
        n = np.bincount(word, seen).astype(np.int64)
        counts = np.column_stack([np.bincount(word, seen * (shares[:, i] / 255)) for i in range(states)])
        rounded = _to_bytes(counts, n)
        times = n[n > 0, None]
        # Sums of the rounded values, so that probabilities still add up to one.
        spread = [*_spread(times, rounded[n > 0] / 255 * times, 0.0).sum(axis=0), _spread(times, 0.0, 1.0).sum()]
        bounds = np.append(0, np.cumsum(pc.list_value_length(lists).to_numpy()))
        add = lambda values, last: pa.concat_arrays([values, last])
        return pa.table({
            "block": add(table["block"].combine_chunks(), pa.nulls(1, pa.int64())),
            "bucket": add(table["bucket"].combine_chunks(), pa.nulls(1, pa.int64())),
            "n": add(_runs(n[word], bounds), pa.nulls(1, pa.binary())),
            "shares": add(_runs(rounded[word], bounds), pa.nulls(1, pa.binary())),
            "spread": add(pa.nulls(len(table), pa.list_(pa.float64())), pa.array([spread], pa.list_(pa.float64())))})

    return entries.groupBy("bucket").applyInArrow(answer, "block bigint, bucket bigint, n binary, shares binary, spread array<double>")


def _with_answers(blocks: DataFrame, answers: DataFrame) -> DataFrame:
    """``blocks`` with ``rare``, the answers to each about its rare symbols, in the order of buckets."""
    found = answers.filter("block IS NOT NULL").groupBy("block").agg(
        F.array_sort(F.collect_list(F.struct("bucket", "n", "shares"))).alias("rare"))
    return blocks.join(found, "block", "left")


def rare_counts(words: pa.Array, rare: pa.Scalar, buckets: int, states: int) -> tuple[np.ndarray, np.ndarray]:
    """How often training saw each of a block's rare symbols ``words``, and their expected counts per state."""
    n, counts = np.zeros(len(words), np.int64), np.zeros((len(words), states))
    if rare.is_valid:
        _, times, shares = rare.values.flatten()
        order = _by_bucket(words, buckets)[0]
        n[order] = _joined(times, np.int64)
        counts[order] = _joined(shares, np.uint8, states) / 255
    return n, counts * n[:, None]


def train_hidden_markov(blocks: DataFrame, prior: np.ndarray, store: StageStore, states: int = 8,
                        passes: int = 3) -> tuple[HiddenMarkov, DataFrame, int]:
    """Fit a model to the sequences of the training ``blocks``.

    A block has a number (``block``), a mark for training (``train``), its
    sequences end to end (``codes``, cut at ``bounds``, none empty; ``pieces`` of
    them) and its rare symbols (``words``, each once).  Codes from ``len(prior) - 1``
    on are places among these.  ``prior`` holds the overall probability of each
    frequent symbol and of all rare ones together.  A bounded sample of pieces
    gives the starting point; then ``passes`` Baum-Welch passes (one at least) run
    over all sequences.  Returns the model, all blocks with the column ``rare``, and
    the number of buckets; ``rare_counts`` reads a block's counts with these.
    """
    training, dense = blocks.filter("train"), len(prior) - 1
    buckets = 1 + (blocks.agg(F.sum(F.size("words"))).first()[0] or 0) // BUCKET_ENTRIES
    sample = _sampled_pieces(training, dense)
    rng = np.random.default_rng(7)
    noise = rng.gamma(1.0, size=(len(prior), states)) * prior[:, None]
    stay = np.full((states, states), 0.1 / states) + 0.9 * np.eye(states)
    model = _updated(np.ones(states), 1000 * stay, 1000 * states * noise, prior)
    if sample:
        values = np.concatenate([np.asarray(p, np.int32) for p in sample])
        bounds = np.cumsum([0, *map(len, sample)])
        for _ in range(WARM_PASSES):
            model = _updated(*_expected_counts(model, values, bounds), prior)

    names = [f"c{i}" for i in range(states)]
    schema = pa.schema([("at", pa.int64()), *((c, pa.float64()) for c in names), ("block", pa.int64()), ("bucket", pa.int64()),
                        ("words", pa.list_(pa.string())), ("n", pa.binary()), ("shares", pa.binary())])
    answers = None
    for turn in range(passes):
        def expected(batches: Iterator[pa.RecordBatch], model: HiddenMarkov = model, first_turn: bool = turn == 0) -> Iterator[pa.RecordBatch]:
            def rows(count: int, **columns: pa.Array) -> pa.RecordBatch:
                return pa.RecordBatch.from_arrays([columns.get(f.name, pa.nulls(count, f.type)) for f in schema], schema=schema)

            # One row per frequent symbol, one for the rare ones, then one per state moved from and one for first states.
            total = np.zeros((len(prior) + states + 1, states))
            for batch in batches:
                for i in range(batch.num_rows):
                    codes, bounds, words = (batch.column(c)[i].values for c in ("codes", "bounds", "words"))
                    codes, seen, counts = codes.to_numpy(), np.zeros(len(words), np.int64), np.zeros((len(words), states))
                    # Blocks that aren't for training only ask.
                    if batch.column("train")[i].as_py():
                        if first_turn:
                            # Until they have counts of their own, all rare symbols behave alike.
                            full = replace(model, symbols=np.vstack([model.symbols[:-1], np.repeat(model.symbols[-1:], len(words), axis=0)]))
                        else:
                            full = model.with_rare(*rare_counts(words, batch.column("rare")[i], buckets, states))
                        first, moves, symbols = _expected_counts(full, codes, bounds.to_numpy().astype(np.int64))
                        seen, counts = np.bincount(codes[codes >= dense] - dense, minlength=len(words)), symbols[dense:]
                        total += np.vstack([symbols[:dense], counts.sum(axis=0), moves, first])
                    if len(words):
                        order, bucket, runs = _by_bucket(words, buckets)
                        yield rows(len(bucket), block=pa.array(np.full(len(bucket), batch.column("block")[i].as_py())), bucket=pa.array(bucket),
                                   words=pa.ListArray.from_arrays(pa.array(runs, pa.int32()), words.take(pa.array(order))),
                                   n=_runs(seen[order], runs), shares=_runs(_to_bytes(counts, seen)[order], runs))
            at = np.flatnonzero(total.any(axis=1))
            yield rows(len(at), at=pa.array(at), **{c: pa.array(total[at, i]) for i, c in enumerate(names)})

        # Other blocks need the result of the last pass only.
        ready = blocks if turn == passes - 1 else training
        ready = ready.withColumn("rare", F.lit(None).cast("string")) if answers is None else _with_answers(ready, answers)
        kinds = ", ".join(f"{c} double" for c in names)
        parts = ready.select("block", "train", "codes", "bounds", "words", "rare").mapInArrow(
            expected, f"at bigint, {kinds}, block bigint, bucket bigint, words array<string>, n binary, shares binary")
        with shuffles_released(blocks.sparkSession):
            with blocks_one_by_one(blocks.sparkSession):
                found = store.materialize(parts, f"expected_counts_{turn}")
            if answers is not None:
                store.discard(answers)
            summed = found.filter("at IS NOT NULL").groupBy("at").agg(*[F.sum(c).alias(c) for c in names]).toPandas()
            entries = found.filter("bucket IS NOT NULL").select("block", "bucket", "words", "n", "shares")
            answers = store.materialize(_sum_buckets(entries, states), f"rare_symbols_{turn}")
        store.discard(found)
        total = np.zeros((len(prior) + states + 1, states))
        total[summed["at"].to_numpy(np.int64)] = summed[names].to_numpy(float)
        if sample:
            model = _updated(total[-1], total[-1 - states:-1], total[:len(prior)], prior)
        spread = answers.agg(*[F.coalesce(F.sum(F.col("spread")[i]), F.lit(0.0)) for i in range(states + 1)]).first()
        model = replace(model, rare_totals=np.array(spread[:-1]) + spread[-1] * model.rare_states + _spread(0, 0, model.rare_states))
    return model, _with_answers(blocks, answers), buckets
