"""Temperature mixing of sources, realised as passes over each source.

A source's weight is its share of the tokens to the power of an exponent below
1, which lifts small sources.  The exponent is found by bisection: the smallest
that keeps every source within a repetition limit, or the one whose weights
reach a target entropy.  A source is then read as many times as its weight asks
for, the last time in part.  Each pass has its own order by hash, and the
passes of all sources are cut into blocks, so every block holds the sources in
their target weights.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from faqforge.llm.expressions import words

# Hash ranges in which a source's tokens are summed to find where its last pass ends.
RANGES = 1 << 12
BLOCK_TOKENS = 1_000_000


@dataclass(frozen=True)
class SourceShare:
    """Tokens of a source, its weight in the mixture, and how often it is read."""

    source: str | None
    tokens: int
    weight: float
    epochs: float


def _bisect(low_enough: Callable[[float], bool]) -> float:
    """Smallest exponent in 0 to 1 for which ``low_enough`` holds; it holds from there up."""
    low, high = 0.0, 1.0
    if low_enough(low):
        return low
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (low, middle) if low_enough(middle) else (middle, high)
    return high


def source_shares(tokens: dict[str | None, int], repetition_limit: float = 2.0, entropy: float | None = None,
                  budget: float | None = None) -> list[SourceShare]:
    """Weights and epochs of sources with these token counts.

    With ``entropy`` (bits) the weights have that entropy, or the nearest they
    can reach; otherwise no source is read over ``repetition_limit`` times as
    often as another.  ``budget`` is the number of tokens to fill; by default it
    is the least that reads every source once.  A source without tokens is read once.
    """
    names = [s for s, n in tokens.items() if n > 0]
    share = np.array([tokens[s] for s in names], float)
    share /= share.sum() or 1
    weights = lambda exponent: share**exponent / (share**exponent).sum()

    def fits(exponent: float) -> bool:
        w = weights(exponent)
        if entropy is not None:
            return -(w * np.log2(w)).sum() <= entropy
        return (w / share).max() <= repetition_limit * (w / share).min()

    if not names:
        return [SourceShare(s, 0, 0.0, 1.0) for s in tokens]
    weight = weights(_bisect(fits))
    total = sum(tokens.values())
    filled = budget if budget is not None else total / (weight / share).min()
    epochs = weight * filled / (share * total)
    found = {s: SourceShare(s, tokens[s], float(w), round(float(e), 9)) for s, w, e in zip(names, weight, epochs, strict=True)}
    return [found.get(s, SourceShare(s, 0, 0.0, 1.0)) for s in tokens]


def _place(key: Column, turn: Column) -> Column:
    """Place of a document in a pass, as a 62-bit number."""
    return F.shiftrightunsigned(F.xxhash64(key, turn), 2)


def mix_sources(docs: DataFrame, repetition_limit: float = 2.0, entropy: float | None = None, budget: float | None = None,
                prefix: str = "mix_") -> DataFrame:
    """Rows of ``docs`` (``doc_id``, ``text``, ``source``), each as often as the mixture reads it.

    Adds, with ``prefix``: ``tokens`` (words of the text), ``pass`` (0 for the
    first reading) and ``block``, the place in the mixed stream.  A null source
    is a source of its own, and null texts have no tokens.  Only sums per source
    and hash range are shuffled; the driver handles one row per source.
    """
    name = lambda c: prefix + c
    key = F.when(F.col("doc_id").isNotNull(), F.xxhash64("doc_id")).otherwise(F.xxhash64("text"))
    rows = docs.select("*", F.size(words(F.col("text"))).cast("long").alias(name("tokens")), key.alias(name("key")))
    # Every pass but the last is whole, so one order decides who is in the last.
    last = _place(F.col(name("key")), F.lit(-1))
    step = (1 << 62) // RANGES
    sums = rows.groupBy("source", F.floor(last / F.lit(step)).alias("range")).agg(F.sum(name("tokens")).alias("tokens"))
    sums = sums.persist()
    totals = {r.source: r.tokens for r in sums.groupBy("source").agg(F.sum("tokens").alias("tokens")).collect()}
    shares = source_shares(totals, repetition_limit, entropy, budget)
    spark = docs.sparkSession
    table = spark.createDataFrame(
        [(s.source, int(s.epochs), (s.epochs - int(s.epochs)) * s.tokens, s.epochs) for s in shares],
        f"source {docs.schema['source'].dataType.simpleString()}, whole int, rest double, epochs double")
    same = F.col("a.source").eqNullSafe(F.col("b.source"))

    # The last pass of a source ends inside one hash range; only that range's documents are put in order.
    upto = F.sum("tokens").over(Window.partitionBy("source").orderBy("range"))
    cut = sums.select("source", "range", "tokens", upto.alias("upto")).alias("a").join(F.broadcast(table).alias("b"), same)
    cut = cut.filter((F.col("upto") > F.col("rest")) & (F.col("upto") - F.col("tokens") <= F.col("rest"))).select(
        "a.source", "range", (F.col("rest") - F.col("upto") + F.col("tokens")).alias("left"))
    inside = rows.select("source", name("tokens"), last.alias("place")).alias("a").join(
        F.broadcast(cut).alias("b"), same & (F.floor(F.col("a.place") / F.lit(step)) == F.col("b.range")))
    running = F.sum(name("tokens")).over(Window.partitionBy("a.source").orderBy("place"))
    ends = {r.source: r.end for r in inside.select("a.source", "place", "left", running.alias("upto")).filter("upto > left")
            .groupBy("source").agg(F.min("place").alias("end")).collect()}
    sums.unpersist()

    blocks = max(1, round(sum(s.epochs * s.tokens for s in shares) / BLOCK_TOKENS))
    plan = spark.createDataFrame([(s.source, int(s.epochs), ends.get(s.source, 0), s.epochs) for s in shares],
                                 f"{name('source')} {docs.schema['source'].dataType.simpleString()}, {name('whole')} int, "
                                 f"{name('end')} bigint, {name('epochs')} double")
    read = rows.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col(name("source"))))
    times = F.col(name("whole")) + (last < F.col(name("end"))).cast("int")
    read = read.select("*", F.explode(F.when(times > 0, F.sequence(F.lit(0), times - 1))).alias(name("pass")))
    spot = (F.col(name("pass")) + _place(F.col(name("key")), F.col(name("pass"))) / F.lit(float(1 << 62))) / F.col(name("epochs"))
    block = F.least(F.floor(spot * blocks), F.lit(blocks - 1)).cast("int")
    return read.select(*docs.columns, name("tokens"), name("pass"), block.alias(name("block")))
