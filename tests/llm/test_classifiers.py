"""Toxicity and quality scores on held-out documents, and on odd rows."""

from __future__ import annotations

import os

import pandas as pd
import pytest
from texts import ODD, documents, prose

from ridemart.llm.quality import quality
from ridemart.llm.toxicity import Lexicon, fit_lexicon, score_toxicity, toxicity


def balanced_accuracy(scored, labels, column):
    rows = scored.filter("held_out").join(labels, "doc_id").filter(f"{column} is not null").select("predicted", column).collect()
    rates = [[r.predicted == r[column] for r in rows if r[column] == side] for side in (0, 1)]
    return sum(sum(rate) / len(rate) for rate in rates) / 2


@pytest.mark.parametrize(("operator", "column", "least"), [(toxicity, "toxic", 0.9), (quality, "quality", 0.9)])
def test_held_out_documents_are_told_apart(spark, operator, column, least):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    scored = operator(docs, labels)
    assert scored.count() == docs.count()
    assert balanced_accuracy(scored, labels, column) >= least


@pytest.mark.parametrize(("operator", "column"), [(toxicity, "toxic"), (quality, "quality")])
def test_odd_rows_missing_labels_and_empty_tables(spark, operator, column):
    labels = spark.createDataFrame([(i, i % 2, i % 2) for i in range(5)] + [(None, 1, 1), (6, None, None)], "doc_id bigint, toxic int, quality int")
    for some in (labels, labels.limit(0)):
        rows = operator(documents(spark, [*ODD, "repeated", "repeated"]), some).collect()
        assert len(rows) == len(ODD) + 2 and all(0 <= r.score <= 1 for r in rows)
        assert operator(documents(spark, []), some).count() == 0


def test_disguised_terms_endings_and_exceptions(spark):
    # Made-up insults.
    lexicon = Lexicon({"grobb": 3.0}, {"grobb river"}, slope=4.0, offset=-2.0)
    texts = ["you grobb", "you gr0bb", "you GRОBB", "grobbish talk", "the grobb river is wide", "a clean text", "hogrobb"]
    got = {r.doc_id: r.is_toxic for r in score_toxicity(documents(spark, texts), lexicon).collect()}
    assert [got[i] for i in range(len(texts))] == [True, True, True, True, False, False, False]


def test_long_text_is_normalised_by_length(spark):
    lexicon = Lexicon({"grobb": 3.0}, slope=4.0, offset=-2.0)
    assert lexicon.score("grobb " + prose(1, 4)) > lexicon.score("grobb " + prose(1, 2000))


@pytest.mark.parametrize(("clean", "insult"), [("хороший день", " грубляр"), ("يوم جميل", " غربلار"), ("今天天气很好", "咕")])
def test_terms_of_other_scripts_are_learned(clean, insult):
    # Made-up insults among plain words.
    rows = [(f"{clean}{insult * toxic} {prose(i, 5)}", toxic) for i in range(60) for toxic in (0, 1)]
    lexicon = fit_lexicon(pd.DataFrame(rows, columns=["text", "label"]))
    assert lexicon.score(f"{prose(900, 5)} {insult}") >= 0.5 > lexicon.score(f"{clean} {prose(901, 5)}")
