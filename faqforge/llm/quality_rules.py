"""Quality rules: a table of thresholds compiled into one Spark projection.

Every measure is a built-in expression over the text, so scoring a corpus is a
single pass without a shuffle and without Python on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faqforge.llm.expressions import SPACE, let, words

# Characters that mark leftovers of markup, tables and code.
SYMBOLS = r"[#*$%&|<>]"
# Very common function words of English, German, French and Spanish.
STOP_WORDS = [
    "the", "of", "and", "to", "in", "is", "that", "it", "was", "for", "with", "be", "by", "this", "are", "from",
    "der", "die", "das", "und", "ist", "von", "mit", "den", "für", "ein", "eine", "auf", "nicht", "zu",
    "le", "la", "les", "de", "des", "et", "un", "une", "en", "que", "est", "dans", "pour", "du", "qui", "avec",
    "el", "los", "las", "y", "no", "se", "por", "con", "una", "para", "del", "es",
]
REPEAT_WINDOW = 5


@dataclass(frozen=True)
class Threshold:
    """A text fails when ``measure`` lies below ``least`` or above ``most``."""

    measure: str
    least: float | None = None
    most: float | None = None

    def fails(self, value: Column) -> Column:
        sides = [value < self.least] if self.least is not None else []
        sides += [value > self.most] if self.most is not None else []
        return reduce(lambda a, b: a | b, sides)


DEFAULT_THRESHOLDS = (
    Threshold("mean_word_chars", least=2, most=20),
    Threshold("symbols_per_word", most=0.2),
    Threshold("stop_word_share", least=0.04),
    Threshold("dup_line_share", most=0.5),
)


def _repeated_words(tokens: Column) -> Column:
    """Words lying in a window of five words that occurs at least twice in the text.

    Windows are compared by a 64-bit hash of their words' hashes; the chance of
    two different windows of one text agreeing is below one in ten billion.
    """

    def window_hashes(h: Column) -> Column:
        starts = F.when(F.size(h) >= REPEAT_WINDOW, F.sequence(F.lit(0), F.size(h) - REPEAT_WINDOW))
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(REPEAT_WINDOW)]))

    def covered(g: Column) -> Column:
        placed = F.sort_array(F.transform(g, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeated = let(placed, lambda s: F.filter(
            s, lambda e, k: (e["h"] == F.get(s, k - 1)["h"]) | (e["h"] == F.get(s, k + 1)["h"])))
        spans = F.transform(repeated, lambda e: F.sequence(e["i"], e["i"] + (REPEAT_WINDOW - 1)))
        return F.size(F.array_distinct(F.flatten(spans)))

    hashes = F.transform(tokens, lambda w: F.xxhash64(w))
    count = let(let(hashes, window_hashes),
                lambda g: F.when(F.size(F.array_distinct(g)) < F.size(g), covered(g)).otherwise(0))
    return F.coalesce(count, F.lit(0))


def text_measures(text: Column) -> Column:
    """Struct of counts and ratios of one text; a null text counts as empty.

    ``n_dup_lines`` counts lines with a word that equal an earlier line.
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.rlike(line, F.lit(r"[^ \t-\r]")))

    def measures(w: Column, ln: Column) -> Column:
        n = F.size(w).cast("long")
        word_chars = F.length(F.regexp_replace(text, SPACE, "")).cast("long")
        symbols = F.regexp_count(text, F.lit(SYMBOLS)).cast("long")
        dup_lines = (F.size(ln) - F.size(F.array_distinct(ln))).cast("long")
        stops = F.size(F.filter(w, lambda x: x.isin(STOP_WORDS)))
        return F.struct(
            n.alias("n_words"), word_chars.alias("word_chars"), symbols.alias("n_symbols"),
            dup_lines.alias("n_dup_lines"), _repeated_words(w).cast("long").alias("n_repeat_words"),
            stops.cast("long").alias("n_stop_words"), F.size(ln).cast("long").alias("n_lines"))

    return let(words(text), lambda w: let(lines, lambda ln: measures(w, ln)))


def apply_quality_rules(docs: DataFrame, thresholds: tuple[Threshold, ...] = DEFAULT_THRESHOLDS) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``) with its measures and verdict.

    ``base_failed``: fewer than 10 words, or over a fifth of the words repeat.
    ``failed_rules`` names the thresholds a text breaks; ``kept`` is true when
    nothing fails.  Null and empty texts have no words and fail.  The share of
    stop words counts two more than found, so that chance does not fail short texts.
    """
    m = docs.select("doc_id", text_measures(F.col("text")).alias("m")).select("doc_id", "m.*")
    per = lambda a, b: F.coalesce(F.try_divide(a if isinstance(a, Column) else F.col(a), F.col(b)), F.lit(0.0))
    m = m.select(
        "*", per("word_chars", "n_words").alias("mean_word_chars"), per("n_symbols", "n_words").alias("symbols_per_word"),
        per(F.col("n_stop_words") + 2, "n_words").alias("stop_word_share"), per("n_dup_lines", "n_lines").alias("dup_line_share"),
        ((F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))).alias("base_failed"))
    failed = F.array_compact(F.array(*[F.when(t.fails(F.col(t.measure)), F.lit(t.measure)) for t in thresholds]))
    m = m.withColumn("failed_rules", failed)
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    return m.select(*first, (~F.col("base_failed") & (F.size("failed_rules") == 0)).alias("kept"), "failed_rules",
                    "mean_word_chars", "symbols_per_word", "stop_word_share", "dup_line_share")
