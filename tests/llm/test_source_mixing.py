"""The mixture's weights, budgets and order."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from texts import ODD, documents, prose

from ridemart.llm.source_mixing import find_exponent, mix_sources, weights

SHARES = {"a": 0.9, "b": 0.08, "c": 0.02}


def test_exponent_meets_the_entropy():
    found = weights(SHARES, find_exponent(SHARES, None, 0.8))
    assert -sum(w * math.log(w) for w in found.values()) == pytest.approx(0.8)


def test_budgets_keep_to_the_repetition_limit(spark):
    texts = [prose(i, 20) for i in range(600)]
    docs = documents(spark, texts, sources=("web",) * 28 + ("books", None))
    rows = mix_sources(docs, most_passes=4.0).collect()
    assert sorted(r.doc_id for r in rows) == list(range(600))
    tokens, used = defaultdict(int), defaultdict(int)
    for r in rows:
        tokens[r.source] += r.n_tokens
        used[r.source] += r.n_tokens * r.copies
    assert min(r.copies for r in rows) == 1
    assert max(used[s] / tokens[s] for s in used) == pytest.approx(4, rel=0.01)
    total = sum(used.values())
    for r in rows:
        assert used[r.source] / total == pytest.approx(r.weight, abs=0.01)
    assert len({(r.source, r.block, r.place) for r in rows}) == len(rows)


def test_odd_rows_and_empty_table(spark):
    rows = mix_sources(documents(spark, ODD)).collect()
    assert len(rows) == len(ODD) and all(r.copies >= 1 for r in rows)
    assert [r.copies for r in mix_sources(documents(spark, [None, ""])).collect()] == [1, 1]
    assert mix_sources(documents(spark, [])).count() == 0


def test_carried_columns_of_repeated_rows_and_missing_ids(spark):
    rows = [(1, "a b c", "web"), (1, "a b c", "web"), (None, "d e", None), (None, None, "web"), (2, "f", "books")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    got = mix_sources(docs, carried=docs.columns)
    assert got.columns == ["doc_id", "text", "source", "n_tokens", "weight", "copies", "block", "place"]
    assert sorted((tuple(r)[:3] for r in got.collect()), key=str) == sorted(rows, key=str)
