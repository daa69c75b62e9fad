"""The corpus pipeline and each of its stages on small made-up documents, odd rows among them."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline

# ``shard`` and ``score`` are names that stages might use for their own columns.
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, shard string, score double"
WORDS = ["the", "of", "river", "stone", "walks", "Under", "bright", "and", "moon's", "cafés"]
GOOD, BAD, LEAK, COPY, NEAR = range(0, 150), range(200, 350), 400, 401, 402


def _prose(rng, n=80):
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", ",", "."]) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(4)
    path = str(tmp_path_factory.mktemp("corpus"))
    coined = " ".join("".join(rng.choice("abcdefghijklmnop") for _ in range(7)) for _ in range(30))
    texts = {i: _prose(rng) for i in GOOD} | {i: " ".join(f"{w}***" for w in _prose(rng).split()) for i in BAD}
    texts |= {LEAK: f"{_prose(rng, 200)} {coined} {_prose(rng, 200)}", COPY: texts[0]}
    long = _prose(rng, 3000)
    texts |= {NEAR: long, NEAR + 1: long + " stone", 500: None, 501: "", 502: " \n"}
    rows = [(i, t, "en", "small" if i % 10 == 0 else "large", 1, "x", 0.5) for i, t in texts.items()]
    rows += [rows[1], (None, texts[2], None, None, None, None, None), (None,) * 7]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{path}/documents.parquet")
    labels = [(i, int(i in GOOD)) for i in [*GOOD, *BAD]] + [(None, 1), (3, None)]
    spark.createDataFrame(labels, "doc_id bigint, quality int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, coined), (2, None)], "item_id bigint, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


@pytest.fixture(scope="module")
def docs(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet")


def _ids(df):
    return Counter(r.doc_id for r in df.select("doc_id").collect())


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES, ids=[name for name, _ in corpus_pipeline.STAGES])
def test_stage_keeps_columns_and_takes_empty_tables(spark, folder, docs, name, stage):
    none = stage(spark, docs.limit(0), folder)
    assert none.count() == 0 and sorted(none.columns) == sorted(docs.columns)


def test_poor_text_goes(spark, folder, docs):
    kept = _ids(corpus_pipeline.keep_good_text(spark, docs, folder))
    assert set(GOOD) <= set(kept) and not set(BAD) & set(kept) and kept[GOOD[1]] == 2


def test_one_of_each_group_stays(spark, folder, docs):
    kept = _ids(corpus_pipeline.keep_one_of_each_group(spark, docs, folder))
    assert kept[0] + kept[COPY] == 1 and kept[NEAR] + kept[NEAR + 1] == 1 and kept[1] == 1
    # Rows without words form one group: three texts and a row of nulls.
    assert kept[500] + kept[501] + kept[502] + kept[None] in (1, 2)
    assert set(GOOD[3:]) <= set(kept)


def test_leaks_go_and_the_rest_stays(spark, folder, docs):
    assert _ids(docs) - _ids(corpus_pipeline.drop_benchmark_leaks(spark, docs, folder)) == Counter([LEAK])


def test_mixing_repeats_small_sources_only(spark, folder, docs):
    before, after = _ids(docs), _ids(corpus_pipeline.mix(spark, docs, folder))
    assert not before - after
    assert all(after[i] == before[i] for i in GOOD if i % 10) and any(after[i] > before[i] for i in GOOD if not i % 10)


def test_whole_pipeline(spark, folder):
    rows = corpus_pipeline.run(spark, folder).collect()
    kept = Counter(r.doc_id for r in rows)
    assert set(GOOD[3:]) <= set(kept) and not {LEAK, *BAD} & set(kept)
    assert len({(r.doc_id, r.shard) for r in rows}) == len(kept) and {r.shard for r in rows} <= set(range(8))
