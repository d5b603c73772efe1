"""Language-model scores: the word baseline against plain counts, the suffix tree on held-out text."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from texts import ODD, documents, prose

from ridemart.llm import language_model
from ridemart.llm.language_model import SuffixTree, language_model_scores


def tokens(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower), None]


@pytest.mark.parametrize("frequent", [1 << 20, 30])
def test_baseline_equals_plain_counts(spark, monkeypatch, frequent):
    monkeypatch.setattr(language_model, "FREQUENT_WORDS", frequent)
    texts = [*ODD, *(prose(seed, 60) for seed in range(40)), "never seen before"]
    held = [zlib.crc32(str(i).encode()) % 7 == 2 for i in range(len(texts))]
    counts = Counter(t for text, out in zip(texts, held, strict=True) if not out for t in tokens(text))
    n, v = sum(counts.values()), len(counts)
    got = {r.doc_id: r for r in language_model_scores(documents(spark, texts)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        own, row = tokens(text), got[i]
        base = sum(math.log10((counts[t] + 1) / (n + v + 1)) for t in own)
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (held[i], len(own), sum(t in counts for t in own), n)
        assert row.base_score == pytest.approx(base)
        assert row.score < 0


def test_suffix_tree_predicts_held_out_text_better_than_words(spark):
    texts = [prose(seed, 80) for seed in range(200)]
    held = [r for r in language_model_scores(documents(spark, texts)).collect() if r.held_out]
    assert held and sum(r.score for r in held) > sum(r.base_score for r in held) * 1.05


def test_next_symbol_probabilities_sum_to_one(spark):
    counts = language_model.corpus_counts(documents(spark, [prose(seed, 100) for seed in range(20)]))
    spelling = counts.filter(counts.kind == language_model.SPELLING)
    tree = SuffixTree.build(language_model.kept_contexts(spelling).toArrow())
    for context in (b"  ban", b"\n\n\n\n\n", b"zzzzz"):
        packed = (np.uint64(int.from_bytes(context, "big")) << np.uint64(8)) | np.arange(256, dtype=np.uint64)
        assert (10 ** tree.log10(packed)).sum() == pytest.approx(1)


def test_rare_contexts_are_joined_with_the_same_result(spark, monkeypatch):
    docs = documents(spark, [*ODD, *(prose(seed, 80) for seed in range(60))])
    whole = {r.doc_id: r.score for r in language_model_scores(docs).collect()}
    monkeypatch.setattr(language_model, "FREQUENT_SYMBOLS", 60)
    assert {r.doc_id: r.score for r in language_model_scores(docs).collect()} == pytest.approx(whole)


def test_a_larger_corpus_keeps_the_contexts_of_a_smaller_one(spark):
    counts = language_model.corpus_counts(documents(spark, [prose(seed, 100) for seed in range(20)]))
    spelling = counts.filter(counts.kind == language_model.SPELLING)
    other = spark.createDataFrame([(language_model.SPELLING, int.from_bytes(b"######", "big"), 10**10)], spelling.schema)
    small, large = ({(r.size, r.context) for r in language_model.kept_contexts(rows).collect()} for rows in (spelling, spelling.unionByName(other)))
    assert len(small) > 10 and small <= large


def test_empty_table(spark):
    assert language_model_scores(documents(spark, [])).count() == 0
