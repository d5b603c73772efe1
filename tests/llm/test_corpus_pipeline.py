"""Every stage of the corpus pipeline takes effect and keeps clean documents."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F
from texts import documents, paired_texts, prose

import corpus_pipeline

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Clean texts, one made-up insulting one in ten, near copies, a benchmark passage and odd rows."""
    place = str(tmp_path_factory.mktemp("corpus"))
    texts = [prose(i, 100) + (" you total grobbler grobbler" if i % 10 == 1 else "") for i in range(200)]
    item = prose(900, 30)
    texts += [texts[0], texts[2].replace("a", "a", 1) + " end", f"{prose(901, 50)} {item} {prose(902, 50)}", None, "", prose(903, 9000)]
    rows = [(i, t, "en", ("web", "books", None)[i % 3], len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{place}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id bigint, text string").write.parquet(f"{place}/benchmark.parquet")
    spark.createDataFrame([(i, 1, int(i % 10 == 1)) for i in range(200)], "doc_id bigint, quality int, toxic int").write.parquet(f"{place}/labels.parquet")
    return place


def test_one_of_each_pair_of_similar_texts_stays(spark):
    kept = corpus_pipeline.drop_near_duplicates(spark, documents(spark, paired_texts(40)), "")
    assert {r.doc_id % 2 for r in kept.collect()} == {0}


def test_stages_in_turn(spark, folder, scratch_dir):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, left = docs.columns, {r.doc_id for r in docs.collect()}
    expected_losses = {"toxicity": {i for i in range(200) if i % 10 == 1}, "near_duplicates": {200, 201}, "repeated_bytes": set(), "decontamination": {202}, "source_mixing": set()}
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        path = os.path.join(scratch_dir, str(number))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
        now = {r.doc_id for r in docs.select("doc_id").collect()}
        assert left - now == expected_losses[name], name
        if name != "source_mixing":
            assert docs.columns == columns
        left = now
    assert docs.agg(F.min("copies")).head()[0] >= 1


def test_empty_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0, name


def test_repeated_rows_and_missing_ids(spark, folder, scratch_dir):
    """Of a row stored three times one stays whole; rows without an ID, or with another's, go through all stages."""
    passage = prose(950, 60)
    texts = [
        *[(1, prose(940, 100))] * 3, (None, prose(941, 100)), (None, prose(942, 100)), (None, None), (7, prose(943, 100)), (7, prose(944, 100)),
        *[(8, "".join(random.Random(1).choices("-+*/=<>", k=300)))] * 2, (None, f"{prose(945, 100)} 1 {passage}"), (9, f"{prose(946, 100)} 2 {passage}"), (None, f"{prose(947, 50)} {prose(900, 30)}"),
    ]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in texts], COLUMNS)
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        path = os.path.join(scratch_dir, str(number))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    expected = [*dict.fromkeys(texts[:10]), (None, f"{prose(945, 100)} 1"), (9, f"{prose(946, 100)} 2")]
    assert sorted(((r.doc_id, (r.text or "").strip()) for r in docs.collect()), key=str) == sorted(((i, (t or "").strip()) for i, t in expected), key=str)


def test_columns_named_like_row_keys_keep_their_values(spark, folder):
    rows = [(i, prose(960 + i, 100), "en", "web", 600, f"own {i}", f"key {i}") for i in range(6)]
    docs = spark.createDataFrame(rows, f"{COLUMNS}, row string, row_key string")
    for stage in (corpus_pipeline.drop_near_duplicates, corpus_pipeline.cut_repeats, corpus_pipeline.drop_contaminated):
        got = stage(spark, docs, folder)
        assert got.columns == docs.columns
        assert sorted((r.doc_id, r.row, r.row_key) for r in got.collect()) == [(i, f"own {i}", f"key {i}") for i in range(6)]
