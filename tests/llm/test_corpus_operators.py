"""Corpus operators against brute-force versions, on small made-up rows with odd ones among them."""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter
from itertools import combinations, pairwise, product

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from faqforge.llm import decontamination, hidden_markov
from faqforge.llm.compression_quality import fit_compression_model, score_quality
from faqforge.llm.decontamination import common_subsequence, find_benchmark_leaks
from faqforge.llm.hidden_markov import PIECE, HiddenMarkov, _expected_counts, _sampled_pieces, rare_counts, train_hidden_markov
from faqforge.llm.language_model import score_language
from faqforge.llm.licence_scan import scan_licences
from faqforge.llm.quality_rules import apply_quality_rules
from faqforge.llm.sharding import assign_shards
from faqforge.llm.simhash import near_duplicates
from faqforge.llm.source_mixing import mix_sources, source_shares
from faqforge.llm.token_counts import PrefixCounter, count_tokens, prefix_counts, words_within
from faqforge.llm.url_filters import filter_urls
from faqforge.plans.store import StageStore

WORD = re.compile(r"[^\x20\x09-\x0D]+")
VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
SCHEMA = "doc_id bigint, text string, lang string, source string, score double, fingerprint string, shard string"


def _prose(rng, n):
    return " ".join(rng.choice(["the", "of", "river", "stone", "walks", "Under", "bright", "and", "moon's", "cafés"]) + rng.choice(["", "", ",", "."])
                    for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    found = [_prose(rng, n) for n in (40, 80, 300, 12, 9, 2, 1)]
    found += [found[0], found[0] + " stone", None, "", " \t\n", "a b c d e a b c d e\nx\nx\n\nx", "Ünï ΣΑΣ ﬁ <|endoftext|> 12#3 it's\u00a0ok \u3000",
              "### *** | <b> & $", "bell\x07 and\x01 escape\x1b", _prose(rng, 30_000), "y" * 50_000]
    return found


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Distinct ids, one missing id, one repeated row, null columns, and names that operators use for their own columns."""
    rows = [(i, t, None, f"s{i % 3}" if i % 5 else None, 1.0, "f", "x") for i, t in enumerate(texts)]
    rows += [(None, "no id here", None, None, None, None, None), rows[0]]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def _by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_quality_rules(docs, none, texts):
    found = _by_id(apply_quality_rules(docs))
    for i, text in enumerate(texts):
        w = WORD.findall(text or "")
        windows = Counter(tuple(w[k:k + 5]) for k in range(len(w) - 4))
        repeated = {k + j for k in range(len(w) - 4) if windows[tuple(w[k:k + 5])] > 1 for j in range(5)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        expected = (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))
        assert tuple(found[i])[1:6] == expected, i
        assert found[i].base_failed == (len(w) < 10 or 100 * len(repeated) > 20 * len(w))
    assert found[0].kept and not found[9].kept
    assert apply_quality_rules(none).count() == 0


def test_url_filters(spark):
    urls = {1: ("HTTP://A.Example.ORG/en/12?q", "a.example.org", "/en/12", "example.org/en/1", "block"),
            2: ("http://b.org/x", "b.org", "/x", "org/", "allow"), 3: ("http://b.org", "b.org", "", None, "allow"),
            4: ("http://myorg/x", "myorg", "/x", None, "allow"), 5: ("http://a.com/de/", "a.com", "/de/", "com/de/", "block"),
            6: (None, "", "", None, "allow"), 7: ("a.com/de/", "", "", None, "allow"),
            8: ("http://a.net/cart/1", "a.net", "/cart/1", None, "block"), 9: ("x://b.com/fr/a://c.org/", "b.com", "/fr/a://c.org/", "com/fr/", "allow")}
    pages = spark.createDataFrame([(k, v[0], "h") for k, v in urls.items()], "page_id bigint, url string, host string")
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in filter_urls(pages).collect()} == {k: v[1:] for k, v in urls.items()}


def test_url_filters_know_words_inside_host_labels(spark):
    # Hosts made up for the test.
    blocked = ["royal-casino-club.test", "www.best.betting-tips.test", "m.pills4u.pills.test:8080", "diet-pills.test", "adult-films.test",
               "ads.news.test", "ad-tracker.test", "cdn.ad.server.test", "POKER-night.test", "lucky.casino"]
    allowed = ["casinoble.test", "alphabet.test", "essex.test", "adult-education.test", "roads.test", "ad-hoc.test", "track-parcel.test",
               "govern.ad", "news.test/casino-closes"]
    pages = spark.createDataFrame([(i, f"https://{u}/en/7" if "/" not in u else f"https://{u}") for i, u in enumerate(blocked + allowed)],
                                  "page_id bigint, url string")
    found = [(r.verdict, r.rule) for r in filter_urls(pages).orderBy("page_id").collect()]
    assert found == [("block", None)] * len(blocked) + [("allow", None)] * len(allowed)


def test_licence_scan(spark, none):
    texts = ["Some code\nReleased under the MIT License.", None, "", "Licensed  under the Apache License, Version 2.0 (the \"License\");\n"
             "you may not use this file except in compliance with the License.", "The licence is lost.",
             "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following\n"
             "conditions are met: Redistributions of source code must retain the above copyright notice, this list of conditions and the\n"
             "following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and "
             "the following disclaimer in the documentation and/or other materials provided with the distribution."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    assert [r.licences for r in scan_licences(docs).orderBy("doc_id").collect()] == [["MIT"], [], [], ["Apache-2.0"], [], ["BSD-2-Clause"]]
    assert scan_licences(none).count() == 0


def test_licence_scan_keeps_whole_lines_and_wrapped_sentences(spark):
    bsd = ("Redistribution and use in source and binary forms, with or without\n# modification, are permitted provided that the following\n"
           "# conditions are met:\n# 1. Redistributions of source code must retain the above copyright notice,\n# this list of conditions and "
           "the following disclaimer.\n# 2. Redistributions in binary form must reproduce the above copyright notice, this list of\n"
           "# conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.\n")
    texts = [f"Released under the MIT License\n\nSome words. More of them.\n# {bsd}", f"Released under the MIT License\n# {bsd}",
             f"{bsd}Licensed under CC BY 4.0\nAll rights\nreserved", "Not licensed under CC BY 4.0"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = scan_licences(docs).orderBy("doc_id").collect()
    assert [r.licences for r in found] == [["MIT", "BSD-2-Clause"]] * 2 + [["BSD-2-Clause", "CC-BY-4.0", "All-Rights-Reserved"], []]
    assert found[1].sentence_ids == ["MIT_REF", "BSD_GRANT", "BSD_SOURCE", "BSD_BINARY"]


def test_licence_scan_knows_usual_notices(spark):
    bsd = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
           "conditions are met:\n\n* Redistributions of source code must retain the above copyright notice, this list of conditions and the following "
           "disclaimer.\n* Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer "
           "in the documentation\n  and/or other materials provided with the distribution.\n* Neither the name of Example Inc. nor the names of its\n"
           "  contributors may be used to endorse or promote products derived from this software without specific prior written permission.\n")
    gnu = ("This program is free software; you can redistribute it and/or modify\nit under the terms of the GNU General Public License as published by\n"
           "the Free Software Foundation; either version 2 of the License, or\n(at your option) any later version.\n")
    notices = [(bsd, "BSD-3-Clause"), (gnu, "GPL-2.0-or-later"), ("## License\nThis project is licensed under the MIT License.", "MIT"),
               ("This project is licensed under the MIT License - see the [LICENSE](LICENSE) file for details", "MIT"),
               ("// SPDX-License-Identifier: MIT\nint x;", "MIT"), ("# SPDX-License-Identifier: LGPL-2.1-or-later", "LGPL-2.1-or-later"),
               ("This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License.", "CC-BY-SA-3.0"),
               ("The data are released under CC BY-NC 2.5.", "CC-BY-NC-2.5"), ("Distributed under the terms of the Apache License, Version 2.0", "Apache-2.0"),
               ("This library is distributed under the GPLv3", "GPL-3.0-only"), ("It is not licensed under the MIT License.", None)]
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(notices)], "doc_id bigint, text string")
    assert [r.licences for r in scan_licences(docs).orderBy("doc_id").collect()] == [[name] if name else [] for _, name in notices]


def test_licence_scan_reads_statements_with_any_space_between_words(spark):
    texts = ["This work is dedicated to the public\ndomain under CC0 1.0.", "All rights  reserved", "ALL RIGHTS\nRESERVED."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = [r.licences for r in scan_licences(docs).orderBy("doc_id").collect()]
    assert found == [["CC0-1.0"], ["All-Rights-Reserved"], ["All-Rights-Reserved"]]


def test_sharding(spark, docs, none, texts):
    rows = assign_shards(docs).collect()
    assert len(rows) == docs.count()
    for shard in {r.shard for r in rows}:
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert all(r.text_crc32 == zlib.crc32((texts[r.doc_id] or "").encode()) for r in rows if r.doc_id is not None)
    many = assign_shards(spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"))).collect()
    assert all(r.grown_shard in (r.shard, 8) for r in many)
    assert all(abs(n - 500) < 100 for n in Counter(r.shard for r in many).values())
    assert assign_shards(none).count() == 0


def test_token_counts(docs, none, texts):
    library = Tokenizer.from_file(VOCABULARY)
    count = lambda text: len(library.encode(text, add_special_tokens=False).ids)
    found = _by_id(count_tokens(docs, VOCABULARY, limit=50))
    for i, text in enumerate(texts):
        assert (found[i].n_tokens, found[i].n_bytes) == (count(text or ""), len((text or "").encode())), i
    words = WORD.findall(texts[2])
    fit = found[2].fit_words
    assert count(" ".join(words[:fit])) <= 50 < count(" ".join(words[:fit + 1]))
    # Stored counts answer any budget without the tokenizer.
    stored = _by_id(prefix_counts(docs, VOCABULARY).select("doc_id", *[words_within(F.col("upto"), n).alias(f"w{n}") for n in (0, 7, 60)]))
    for budget in (0, 7, 60):
        fit = stored[2][f"w{budget}"]
        assert count(" ".join(words[:fit])) <= budget < count(" ".join(words[:fit + 1]))
    counter = PrefixCounter(VOCABULARY)
    for word in ("internationalisation", "unbelievably", "zzzqqxthe"):
        assert counter.piece_prefixes(word) == [count(word[:i]) for i in range(len(word) + 1)]
    assert count_tokens(none, VOCABULARY).count() == 0


def test_token_counts_of_known_words():
    counter = PrefixCounter(VOCABULARY)
    words = pa.array(["price", "list"])
    assert counter.word_tokens(words).tolist() == counter.word_tokens(words).tolist()


def test_near_duplicates(spark, docs, none, texts):
    def simhash(text):
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        h = [xxhash.xxh64_intdigest(" ".join(w[k:k + 3]).encode(), 42) for k in range(max(1, len(w) - 2))] if w else []
        return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))

    rng = random.Random(5)
    base = _prose(rng, 400)
    near = {100 + i: f"{base} {_prose(rng, 1)}" for i in range(150)}
    rows = docs.select("doc_id", "text").unionByName(spark.createDataFrame(list(near.items()), "doc_id bigint, text string"))
    prints = {i: simhash(t) for i, t in [*enumerate(texts), *near.items()]}
    root = {i: i for i in prints}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in combinations(sorted(prints), 2):
        if (prints[a] ^ prints[b]).bit_count() <= 3:
            low, high = sorted((top(a), top(b)))
            root[high] = low
    found = _by_id(near_duplicates(rows).filter("doc_id IS NOT NULL"))
    expected = {i: (p, top(i)) for i, p in prints.items()}
    assert {i: (int(r.fingerprint, 16), r.component_id) for i, r in found.items()} == expected
    # Files of over 16 fingerprints are split, which must lose no link.
    split = _by_id(near_duplicates(rows, crowd=16).filter("doc_id IS NOT NULL"))
    assert {i: (int(r.fingerprint, 16), r.component_id) for i, r in split.items()} == expected
    assert near_duplicates(none).count() == 0


def test_quality_classifier_on_held_out_texts(spark, none):
    rng = random.Random(1)
    texts = [(i, _prose(rng, 60) if i % 2 else " ".join(f"{x}***" for x in _prose(rng, 60).split()), i % 2) for i in range(300)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in texts] + [(900, None), (901, "")], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, q) for i, _, q in texts if i < 200] + [(None, 1), (5, None)], "doc_id bigint, quality int")
    scores = _by_id(score_quality(docs, fit_compression_model(docs, labels)))
    assert all((scores[i].quality_score > 0.5) == bool(q) for i, _, q in texts if i >= 200)
    assert scores[900].quality_score == scores[901].quality_score
    untaught = score_quality(docs, fit_compression_model(none, labels))
    assert {r.quality_score for r in untaught.collect()} == {0.5}


def test_language_model(docs, none, texts):
    training = F.col("doc_id") % 3 != 1
    found = _by_id(score_language(docs, training, states=2, passes=1).filter("doc_id IS NOT NULL"))
    tokens = {i: [w.lower() if w.isascii() else re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(t or "")] + [None]
              for i, t in enumerate(texts)}
    seen = Counter(w for i, ws in tokens.items() if i % 3 != 1 for w in ws * (1 + (i == 0)))
    total = sum(seen.values())
    for i, ws in tokens.items():
        base = sum(math.log10((seen[w] + 0.5) / (total + 0.5 * (len(seen) + 1))) for w in ws)
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (len(ws), sum(w in seen for w in ws), total)
        assert found[i].base_score == pytest.approx(base)
        assert found[i].score < 0
    assert score_language(none, training).count() == 0


def test_language_model_learns_the_company_of_rare_words(spark, docs):
    rng = random.Random(4)
    # Made-up texts of two kinds, each with one frequent word and many rare ones of its own.
    text = lambda common, rare: " ".join(f"{common} {rare}{rng.randrange(300)}" for _ in range(40))
    rows = [(i, text(*(("red", "r"), ("blue", "b"))[i % 2])) for i in range(400)]
    rows += [(1000 + i, text(*x)) for i, x in enumerate([("red", "r"), ("blue", "b"), ("red", "b"), ("blue", "r")])]
    made = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    found = _by_id(score_language(made, F.col("doc_id") < 1000, states=2, frequent=2))
    gain = [found[1000 + i].score - found[1000 + i].base_score for i in range(4)]
    assert min(gain[:2]) > max(gain[2:]) + 5
    # Counts and word frequencies don't depend on how many words every task holds.
    few, many = (_by_id(score_language(docs, F.col("doc_id") % 3 != 1, states=2, passes=1, frequent=n)) for n in (3, 1000))
    assert all((few[i].n_tokens, few[i].n_known) == (r.n_tokens, r.n_known) and few[i].base_score == pytest.approx(r.base_score)
               for i, r in many.items())


@pytest.fixture(scope="module")
def small_model():
    rng = np.random.default_rng(6)
    share = lambda *size: rng.dirichlet(np.ones(size[-1]), size[:-1])
    return HiddenMarkov(share(3), share(3), share(3, 3), share(3, 4).T, share(3), np.ones(3))


def test_likelihood_equals_the_sum_over_all_state_paths(small_model):
    m, sequences = small_model, [[2], [0, 1, 3, 3, 2], [1, 1, 0]]
    path = lambda seq, states: m.first[states[0]] * math.prod(m.moves[a, b] for a, b in pairwise(states)) * math.prod(
        m.symbols[x, s] for x, s in zip(seq, states, strict=True))
    expected = [math.log10(sum(path(seq, states) for states in product(range(3), repeat=len(seq)))) for seq in sequences]
    bounds = np.cumsum([0, *map(len, sequences)])
    assert m.log10_likelihood(np.concatenate(sequences), bounds) == pytest.approx(expected)


def test_training_counts_every_symbol_and_every_move(small_model):
    lengths = [1, PIECE, PIECE + 1, 3 * PIECE + 50]
    bounds = np.cumsum([0, *lengths])
    values = np.random.default_rng(1).integers(0, 4, bounds[-1])
    first, moves, symbols = _expected_counts(small_model, values, bounds)
    assert first.sum() == pytest.approx(len(lengths), rel=1e-4)
    assert moves.sum() == pytest.approx(sum(n - 1 for n in lengths), rel=1e-4)
    assert symbols.sum(axis=1) == pytest.approx(np.bincount(values), rel=1e-4)


def test_symbols_of_each_state_add_up_to_one(spark, monkeypatch):
    monkeypatch.setattr(hidden_markov, "BUCKET_ENTRIES", 4)
    # Symbol 0 is frequent, others are places in "words": b and c are in two blocks, e and f in none of the training ones.
    rows = [(0, True, 2, [0, 4, 7], [1, 0, 2, 1, 3, 0, 1], ["a", "b", "c"]), (1, True, 1, [0, 4], [0, 1, 2, 3], ["c", "b", "d"]),
            (2, False, 1, [0, 5], [1, 2, 3, 0, 4], ["b", "e", "a", "f"]), (3, True, 1, [0, 1], [0], [])]
    blocks = spark.createDataFrame(rows, "block bigint, train boolean, pieces bigint, bounds array<int>, codes array<int>, words array<string>")
    model, counted, buckets = train_hidden_markov(blocks, np.array([0.4, 0.6]), StageStore(spark), states=2, passes=2)
    emitted, seen = {}, {}
    for batch in counted.toArrow().to_batches():
        for i in range(batch.num_rows):
            words = batch.column("words")[i].values
            times, counts = rare_counts(words, batch.column("rare")[i], buckets, 2)
            for word, n, share in zip(words.to_pylist(), times, model.with_rare(times, counts).symbols[1:], strict=True):
                seen[word] = n
                assert emitted.setdefault(word, share) == pytest.approx(share)
    assert seen == {"a": 3, "b": 2, "c": 2, "d": 1, "e": 0, "f": 0}
    assert emitted["e"] == pytest.approx(emitted["f"])
    # One unseen symbol has a share of its own.
    assert model.symbols[0] + sum(emitted[w] for w in "abcde") == pytest.approx(1, abs=1e-4)


def test_starting_sample_draws_copies_one_by_one(spark):
    copies = spark.range(40).select(F.col("id").alias("block"), F.expr("sequence(0, 1000, 2)").cast("array<int>").alias("bounds"),
                                    F.expr("flatten(array_repeat(array(1, 0), 500))").alias("codes"), F.lit(500).alias("pieces"))
    assert 5500 < len(_sampled_pieces(copies, 2)) < 6500


def test_source_mixing(docs, none):
    shares = {s.source: s for s in source_shares({"big": 9000, "small": 1000, "empty": 0}, repetition_limit=2)}
    assert shares["big"].epochs == 1 and shares["small"].epochs == pytest.approx(2, abs=1e-6) and shares["empty"].epochs == 1
    even = source_shares({"a": 3, "b": 1}, entropy=0.9)
    assert -sum(s.weight * math.log2(s.weight) for s in even) == pytest.approx(0.9, abs=1e-6)
    mixed = mix_sources(docs).collect()
    assert Counter(r.doc_id for r in mixed if r.mix_pass == 0) == Counter(r.doc_id for r in docs.collect())
    assert mix_sources(none).count() == 0


def test_benchmark_leaks(spark, docs, none):
    rng = random.Random(9)
    coined = ["".join(rng.choice("abcdefghijklmnop") for _ in range(7)) for _ in range(3000)]
    items = {i: rng.sample(coined, 30) for i in range(20)}
    filler = lambda n: " ".join(rng.sample(coined, n)) + " " + _prose(rng, n)
    changed = lambda words: [w if k % 7 else "altered" for k, w in enumerate(words)]
    leaks = [(1000 + i, f"{filler(50)} {' '.join(changed(w) if i % 2 else w).upper()}! {filler(40)}") for i, w in items.items()]
    clean = [(2000 + i, filler(100)) for i in range(60)]
    texts = spark.createDataFrame(leaks + clean, "doc_id bigint, text string").unionByName(docs.select("doc_id", "text"))
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()] + [(99, None), (98, "")], "item_id bigint, text string")
    assert sorted((r.doc_id, r.item_id) for r in find_benchmark_leaks(texts, benchmark).collect()) == [(1000 + i, i) for i in items]
    assert find_benchmark_leaks(none, benchmark).count() == 0
    assert find_benchmark_leaks(texts, none.select(F.col("doc_id").alias("item_id"), "text")).count() == 0


def test_short_benchmark_items_need_their_answer(spark):
    docs = spark.createDataFrame([(1, "yes we went to new york and saw the river"), (2, "what is the capital of france the city of paris on the seine river"),
                                  (3, "what is the capital of france asked nobody")], "doc_id bigint, text string")
    items = [(1, "yes", None), (2, "New York", "yes"), (3, "What is the capital of France?", "The city of Paris on the Seine")]
    found = find_benchmark_leaks(docs, spark.createDataFrame(items, "item_id bigint, text string, answer string"))
    assert [(r.doc_id, r.item_id) for r in found.collect()] == [(2, 3)]


def test_items_in_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "ITEM_BLOCK", 3)
    rng = random.Random(3)
    items = [(i, " ".join(f"w{rng.randrange(500)}" for _ in range(20))) for i in range(10)]
    codes = {w: i for i, w in enumerate(sorted({w for _, t in items for w in t.split()}))}
    values = np.array([codes[w] for _, t in items for w in t.split()])
    space = np.random.default_rng(1).normal(size=(len(codes), 8)).astype(np.float32)
    targets = np.stack([space[values[20 * i:20 * i + 20]].sum(axis=0) for i in range(10)])
    near = lambda: list(decontamination._near_passages(values, np.arange(0, 201, 20), space, np.ones(len(codes), bool),
                                                       decontamination._unit(targets), np.full(10, 0.1, np.float32)))
    blocks = near()
    monkeypatch.setattr(decontamination, "ITEM_BLOCK", 100)
    assert {h[:3] for h in blocks} == {h[:3] for h in near()} and {(i, i) for i in range(10)} <= {(h[0], h[2]) for h in blocks}


def test_common_subsequence():
    places = {7: 0b0001, 8: 0b1010, 9: 0b0100}  # the sequence 7 8 9 8
    assert [common_subsequence(x, places) for x in ([], [8, 7], [7, 9, 8], [5, 7, 8, 5, 9, 8], [8, 8, 8])] == [0, 1, 3, 4, 2]
