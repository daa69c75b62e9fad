"""Packing of documents: exact ids, sequences without gaps or overlaps, and few of them."""

from __future__ import annotations

import os
import random
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from faqforge.llm.sequence_packing import encode_documents, pack_sequences, plan_sequences

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def _check_sequences(places, capacity):
    """``places`` (sequence, offset, length) fill sequences from their start on; returns how many there are."""
    found = defaultdict(list)
    for sequence, offset, length in places:
        found[sequence].append((offset, length))
    for inside in found.values():
        inside.sort()
        ends = [0, *accumulate(n for _, n in inside)]
        assert [o for o, _ in inside] == ends[:-1] and ends[-1] <= capacity
    return len(found)


def _first_fit(counts, capacity):
    """Sequences used when each piece, longest first, goes to the first that has room."""
    gaps = []
    for length in sorted((n for n, count in counts.items() for _ in range(count)), reverse=True):
        at = next((i for i, gap in enumerate(gaps) if gap >= length), None)
        if at is None:
            gaps.append(capacity - length)
        else:
            gaps[at] -= length
    return len(gaps)


def test_packed_documents_hold_the_tokenizers_ids(spark):
    rng = random.Random(2)
    word = lambda: rng.choice(["River", "stone's", "Ünï", "ΣΑΣ", "12#3", "日本語", "naïve", "x y", "\x01", "<|endoftext|>", "é"])
    texts = [" ".join(word() for _ in range(rng.choice([1, 5, 30, 200]))) for _ in range(120)] + [None, "", " \n ", "a " * 30_000]
    rows = [(i, t, 7, "x") for i, t in enumerate(texts)] + [(None, "no id", 7, "x"), (0, texts[0], 7, "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, sequence_id int, length string").repartition(3)
    found = pack_sequences(encode_documents(docs, VOCABULARY, 256), 256).collect()
    _check_sequences([(r.sequence_id, r.offset, r.length) for r in found], 256)

    tokenizer, pieces = Tokenizer.from_file(VOCABULARY), defaultdict(list)
    for r in found:
        pieces[r.doc_id].append((r.piece, r.start, np.frombuffer(r.ids, "<u4").tolist()))
    for i, text in [*enumerate(texts), (None, "no id")]:
        expected = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        got = sorted(pieces[i])
        if i == 0:
            assert got[::2] == got[1::2]
            got = got[::2]
        assert [(n, s) for n, s, _ in got] == [(n, 256 * n) for n in range(-(-len(expected) // 256))]
        assert [x for *_, ids in got for x in ids] == expected


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert pack_sequences(encode_documents(docs, VOCABULARY)).count() == 0


@pytest.mark.parametrize("capacity", [10, 64, 4096])
def test_plan_places_every_piece_once_in_few_sequences(capacity):
    rng = random.Random(capacity)
    for spread in (1.0, 0.4, 0.1):
        counts = defaultdict(int)
        for _ in range(400):
            counts[rng.randint(1, max(1, int(capacity * spread)))] += rng.choice([1, 1, 2, 40])
        plan = plan_sequences(counts, capacity)
        places = []
        for length, count in counts.items():
            rows = sorted(r[1:] for r in plan.tolist() if r[0] == length)
            for number in range(count):
                first, sequence, each, offset = [r for r in rows if r[0] <= number][-1]
                further, inside = divmod(number - first, each)
                places.append((sequence + further, offset + inside * length, length))
        made = _check_sequences(places, capacity)
        assert made <= 1.01 * _first_fit(counts, capacity) + 1
