"""Token ids of whole texts, encoding each distinct word once.

The vocabularies meant here split texts at white space before anything else, so a
text's ids are those of its words one after the other.  Words of a slice of texts
are looked up among those met before; only new ones are normalised and encoded.
"""

from __future__ import annotations

import codecs
import json
import unicodedata
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from tokenizers import Tokenizer

from faqforge.llm.arrow_text import ascii_words

# Words remembered by a Python worker between slices (about 200 MB).
REMEMBERED_WORDS = 800_000


def gather(pool: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs ``pool[starts[i]:starts[i] + lengths[i]]`` end to end."""
    before = np.cumsum(lengths) - lengths
    return pool[np.repeat(starts - before, lengths) + np.arange(lengths.sum())]


class WordEncoder:
    """Ids of texts under a byte-level BPE vocabulary that marks word ends and lower-cases its input."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t["content"] for t in spec["added_tokens"]]
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.parts = regex.compile(f"{pattern}|\n")
        # The byte alphabet: printable bytes stand for themselves, the others for characters from U+0100 on.
        printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
        others = (b for b in range(256) if b not in printable)
        alphabet = {b: 256 + i for i, b in enumerate(others)}
        self.alphabet = "".join(chr(alphabet.get(b, b)) for b in range(256))
        self.forget()

    def forget(self) -> None:
        self.words: dict[str, int] = {}
        self.ids, self.starts, self.lengths = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _encoded(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the words end to end, and the number of each word's ids; no word holds ASCII white space."""
        # The sigma is lower-cased by itself, as the tokenizer does, not by its place in the word.
        normal = unicodedata.normalize("NFC", "\n".join(words)).replace("Σ", "σ").lower()
        parts = pa.array(self.parts.findall(f"{normal}\n"), pa.string()).dictionary_encode()
        distinct = parts.dictionary.to_numpy(zero_copy_only=False).tolist()
        pool, length, tokenize = array("i"), np.zeros(len(distinct), np.int64), self.tokenizer.model.tokenize
        for i, part in enumerate(distinct):
            if part != "\n":
                ids = [t.id for t in tokenize(codecs.charmap_decode(part.encode(), "strict", self.alphabet)[0])]
                pool.extend(ids)
                length[i] = len(ids)
        codes = parts.indices.to_numpy()
        ends = np.flatnonzero(codes == distinct.index("\n"))
        upto = np.cumsum(length[codes])
        return gather(np.array(pool, np.int32), (np.cumsum(length) - length)[codes], length[codes]), np.diff(upto[ends], prepend=0)

    def _learn(self, words: list[str]) -> None:
        # The tokenizer itself encodes the few words with special tokens or with characters that aren't printable, among which
        # are letters of a newer Unicode version than Python's.
        text = "".join(words)
        rare = [s for s in self.special if s in text]
        known = {w for w in words if not w.isprintable() or any(s in w for s in rare)} if rare or not text.isprintable() else set()
        special, plain = [*known], [w for w in words if w not in known] if known else words
        encoded = [self.tokenizer.encode(w, add_special_tokens=False).ids for w in special]
        found = [(np.array([i for ids in encoded for i in ids], np.int32), np.array([*map(len, encoded)], np.int64))]
        if plain:
            found.append(self._encoded(plain))
        first = len(self.words)
        self.words.update(zip([*special, *plain], range(first, first + len(words)), strict=True))
        self.ids = np.concatenate([self.ids, *(ids for ids, _ in found)])
        self.lengths = np.concatenate([self.lengths, *(n for _, n in found)])
        self.starts = np.cumsum(self.lengths) - self.lengths

    def encode(self, text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and the bounds of each text."""
        bounds, words = ascii_words(text)
        coded = words.dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        new = [w for w in distinct if w not in self.words]
        if len(self.words) + len(new) > REMEMBERED_WORDS:
            self.forget()
            new = distinct
        if new:
            self._learn(new)
        numbers = np.fromiter(map(self.words.__getitem__, distinct), np.int64, len(distinct))[coded.indices.to_numpy()]
        length = self.lengths[numbers]
        return gather(self.ids, self.starts[numbers], length), np.concatenate([[0], np.cumsum(length)])[bounds]


@lru_cache(maxsize=1)
def encoder_for(path: str) -> WordEncoder:
    """The encoder of a vocabulary file, loaded once per Python worker."""
    return WordEncoder(path)
