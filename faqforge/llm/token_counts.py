"""Exact token counts of texts and of their prefixes, by dynamic programming.

In byte-pair encoding a sequence of tokens is the encoding of its text exactly
when each neighbouring pair is the encoding of the pair's own text, so every
prefix of a word has one last token.  Going through a word once therefore gives
the count at every prefix of it.  Words are encoded apart from each other, so
running sums over a text's words extend this to the text: how much of it fits a
token budget is read from the sums, without encoding anything again.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from faqforge.llm.arrow_text import ascii_words, text_slices

END = "</w>"
# Word counts remembered by a Python worker between batches (about 100 MB).
REMEMBERED_WORDS = 500_000


class PrefixCounter:
    """Token counts of words and their prefixes for a byte-level BPE vocabulary with word-end tokens."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.tokenizer = Tokenizer.from_file(path)
        self.vocab = set(spec["model"]["vocab"])
        self.ranks = {tuple(m if isinstance(m, list) else m.split(" ")): i for i, m in enumerate(spec["model"]["merges"])}
        self.pieces = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.special = [t["content"] for t in spec["added_tokens"]]
        # The byte alphabet: printable bytes stand for themselves, the others for characters from U+0100 on.
        printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
        others = (b for b in range(256) if b not in printable)
        self.alphabet = {b: 256 + i for i, b in enumerate(others)}
        # Longest token (word-end mark left out) for each ending of up to three characters.
        self.longest: dict[str, int] = {}
        for token in self.vocab:
            plain = token.removesuffix(END)
            self.longest[plain[-3:]] = max(len(plain), self.longest.get(plain[-3:], 0))
        self.pairs: dict[tuple[str, str], bool] = {}
        self.words: dict[str, int] = {}
        self.tokens: dict[str, int] = {}

    def _merged(self, text: str) -> list[str]:
        """Plain encoding of a short text by lowest-rank merges."""
        closed = text.endswith(END)
        parts = list(text.removesuffix(END))
        if closed:
            parts[-1] += END
        while len(parts) > 1:
            rank, at = min((self.ranks.get(pair, len(self.ranks)), i) for i, pair in enumerate(pairwise(parts)))
            if rank == len(self.ranks):
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _step(self, piece: str, stop: int, last: list[str], count: list[int], end: str) -> tuple[str, int]:
        """Last token and token count of ``piece[:stop]``, from those of all shorter prefixes.

        The last token is the one ending here that stays apart from the last
        token before it when the two are encoded together.
        """
        vocab, pairs = self.vocab, self.pairs
        # Exactly one start is right, so the order is free: most often the previous last token grows by one.
        grown = stop - 1 - len(last[stop - 1])
        least = max(0, stop - max(self.longest.get(piece[max(0, stop - 3):stop], 0), 2))
        for start in (grown, stop - 1, *range(least, stop - 1)):
            token = piece[start:stop] + end
            if token in vocab:
                before = last[start]
                apart = pairs.get((before, token))
                if apart is None:
                    apart = self._merged(before + token) == ([before, token] if before else [token])
                    pairs[before, token] = apart
                if apart:
                    return token, count[start] + 1
        raise ValueError(f"no encoding for {piece[:stop]!r}")

    def piece_tokens(self, pieces: Iterable[str]) -> dict[str, int]:
        """Token count of each piece, written in the byte alphabet.

        Pieces are taken in order, so what is known of a prefix serves all that share it.
        """
        found, previous = {}, ""
        last, count = [""], [0]
        for piece in sorted(pieces):
            shared = 0
            for a, b in zip(piece, previous, strict=False):
                if a != b:
                    break
                shared += 1
            del last[shared + 1:], count[shared + 1:]
            for stop in range(len(last), len(piece)):
                token, n = self._step(piece, stop, last, count, "")
                last.append(token)
                count.append(n)
            found[piece] = self._step(piece, len(piece), last, count, END)[1]
            previous = piece
        return found

    def piece_prefixes(self, piece: str) -> list[int]:
        """Token count of every prefix of a piece, each taken as a text of its own; 0 for the empty one."""
        last, count, closed = [""], [0], [0]
        for stop in range(1, len(piece) + 1):
            closed.append(self._step(piece, stop, last, count, END)[1])
            token, n = self._step(piece, stop, last, count, "")
            last.append(token)
            count.append(n)
        return closed

    def learn(self, words: list[str]) -> None:
        """Count the tokens of new words (no ASCII white space inside) and remember them."""
        special = [w for w in words if any(s in w for s in self.special)]
        for word in special:
            self.words[word] = len(self.tokenizer.encode(word, add_special_tokens=False).ids)
        known = set(special)
        plain = [w for w in words if w not in known] if known else words
        if not plain:
            return
        # The sigma is lower-cased by itself, as the library does, not by its place in the word.
        normal = unicodedata.normalize("NFC", "\n".join(plain)).replace("\u03a3", "\u03c3").lower().split("\n")
        split = [[w] if w.isalpha() else self.pieces.findall(w) for w in normal]
        coded = {p: p if p.isascii() and p.isprintable() else p.encode().decode("latin-1").translate(self.alphabet) for ps in split for p in ps}
        tokens = self.tokens
        tokens.update(self.piece_tokens({p for p in coded.values() if p not in tokens}))
        for word, ps in zip(plain, split, strict=True):
            self.words[word] = tokens[coded[ps[0]]] if len(ps) == 1 else sum(tokens[coded[p]] for p in ps)

    def word_tokens(self, words: pa.Array) -> np.ndarray:
        """Token count of each word."""
        coded = words.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        new = [w for w in distinct if w not in self.words]
        if len(self.words) + len(new) > REMEMBERED_WORDS:
            self.words, self.tokens, self.pairs, new = {}, {}, {}, distinct
        self.learn(new)
        counts = np.fromiter(map(self.words.__getitem__, distinct), np.int64, len(distinct))
        return counts[coded.indices.to_numpy()] if len(distinct) else np.zeros(0, np.int64)


@lru_cache(maxsize=2)
def counter_for(path: str) -> PrefixCounter:
    """The counter of a vocabulary file, loaded once per Python worker."""
    return PrefixCounter(path)


def prefix_counts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Token counts of every text of ``docs`` (``doc_id``, ``text``) up to the end of each of its words, one row per row.

    ``upto`` has one count per word (a run without ASCII white space), so a stored result answers any question about
    budgets and cuts without the tokenizer; ``n_bytes`` is the text's UTF-8 length.  ``tokenizer`` is the path of a
    vocabulary file on the driver; Spark ships it to the executors.  Counts leave out begin, end and added special
    tokens.  Null texts count as empty and have no words.
    """
    docs.sparkSession.sparkContext.addFile(tokenizer)
    name = tokenizer.rstrip("/").rpartition("/")[2]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = counter_for(SparkFiles.get(name))
        for rows, text in text_slices(batches):
            bounds, words = ascii_words(text)
            total = np.concatenate([[0], np.cumsum(counter.word_tokens(words))])
            upto = total[1:] - np.repeat(total[bounds[:-1]], np.diff(bounds))
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pc.binary_length(text).cast(pa.int64()),
                 pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(upto.astype(np.int32)))], ["doc_id", "n_bytes", "upto"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(count, f"doc_id {id_type}, n_bytes bigint, upto array<int>")


def words_within(upto: Column, budget: int | Column) -> Column:
    """How many leading words of a text have at most ``budget`` tokens together, from its ``prefix_counts``."""
    return F.size(F.filter(upto, lambda n: n <= budget)).cast("long")


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 2048) -> DataFrame:
    """Token count of every whole text of ``docs``, read from its ``prefix_counts``; whether it is over ``limit``, and the words that fit."""
    n_tokens = F.coalesce(F.try_element_at("upto", F.lit(-1)), F.lit(0)).cast("long")
    return prefix_counts(docs, tokenizer).select(
        "doc_id", "n_bytes", n_tokens.alias("n_tokens"), (n_tokens > limit).alias("over_limit"), words_within(F.col("upto"), limit).alias("fit_words"))
