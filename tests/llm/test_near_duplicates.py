"""Near-duplicate classes against a comparison of all pairs."""

from __future__ import annotations

from collections import Counter
from difflib import SequenceMatcher

import numpy as np
import pytest
from pyspark.sql import functions as F
from texts import ODD, documents, paired_texts, prose

from ridemart.llm import near_duplicates
from ridemart.llm.near_duplicates import near_duplicate_classes


def shingles(text):
    words = (text or "").split()
    runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)] or ([tuple(words)] if words else [])
    seen: Counter = Counter()
    out = []
    for run in runs:
        out.append((run, seen[run]))
        seen[run] += 1
    return out


def brute_force(texts, similarity=0.8):
    parts, root = [shingles(t) for t in texts], list(range(len(texts)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, a in enumerate(parts):
        for j, b in enumerate(parts[:i]):
            common = sum(m.size for m in SequenceMatcher(None, a, b, autojunk=False).get_matching_blocks())
            if a and b and common >= similarity * (len(a) + len(b) - common):
                x, y = sorted((find(i), find(j)))
                root[y] = x
    return {i: find(i) for i in range(len(texts))}


def edited(text, at):
    words = text.split()
    return " ".join([*words[:at], "changed", *words[at + 1 :]])


def test_classes_equal_a_comparison_of_all_pairs(spark):
    base = [prose(seed, 150) for seed in range(12)]
    moved = " ".join([*base[3].split()[75:], *base[3].split()[:75]])
    texts = [*base, *(edited(t, 40) for t in base[:6]), edited(edited(base[0], 90), 20), base[1], base[1], moved, "three words only", "three words only", None, ""]
    got = {r.doc_id: r.class_id for r in near_duplicate_classes(documents(spark, texts)).collect()}
    assert got == brute_force(texts)


def longest_common(a, b):
    """The length of the longest common subsequence, by the plain recurrence."""
    row = [0] * (len(b) + 1)
    for x in a:
        before = row
        row = [0]
        for j, y in enumerate(b):
            row.append(before[j] + 1 if x == y else max(before[j + 1], row[j]))
    return row[-1]


@pytest.mark.parametrize("block", [7, 1 << 14])
def test_common_order_of_repeated_values(monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "ALIGNED", block)
    chosen = np.random.default_rng(3)
    for kinds in (1, 2, 5, 40):
        for _ in range(20):
            a, b = (chosen.integers(0, kinds, chosen.integers(0, 60)).astype(np.uint64) for _ in range(2))
            assert near_duplicates.common_order(a, b) == longest_common(a.tolist(), b.tolist())


def test_edits_in_repeated_paragraphs(spark):
    texts = []
    for seed in range(6):
        text = " ".join([prose(700 + seed, 50)] * 10)
        texts += [text, edited(edited(text, 12), 37), edited(text, 3 + seed), " ".join([*text.split()[:250], *prose(800 + seed, 250).split()])]
    runs = [[run for run, _ in shingles(text)] for text in texts]
    expected = list(range(len(texts)))
    for i, a in enumerate(runs):
        for j, b in enumerate(runs[:i]):
            common = longest_common(a, b) if i // 4 == j // 4 else 0  # other paragraphs share no shingles
            if common >= 0.8 * (len(a) + len(b) - common):
                expected[i] = min(expected[i], expected[j])
    assert expected[:4] == [0, 0, 0, 3]
    got = {r.doc_id: r.class_id for r in near_duplicate_classes(documents(spark, texts)).collect()}
    assert got == dict(enumerate(expected))


def test_a_large_group_of_copies_and_edits_is_one_class(spark):
    text = prose(99, 200)
    texts = [text] * 300 + [edited(text, i) for i in range(100)]
    assert {r.class_id for r in near_duplicate_classes(documents(spark, texts)).collect()} == {0}


def test_texts_around_a_common_passage(spark):
    passage = prose(7, 160)
    texts = [f"{prose(100 + i, 10 + i)} {passage}" for i in range(60)]
    got = {r.doc_id: r.class_id for r in near_duplicate_classes(documents(spark, texts)).collect()}
    assert got == brute_force(texts)
    assert 1 < len(set(got.values())) < len(texts)


def test_pairs_within_a_large_group_of_similar_texts(spark):
    texts = paired_texts(40)
    got = {r.doc_id: r.class_id for r in near_duplicate_classes(documents(spark, texts)).collect()}
    assert got == brute_force(texts)
    assert len(set(got.values())) > 30


def test_texts_that_share_many_buckets_meet_in_few(spark):
    """All pairs with a common bucket come up, most of them far less often than they share one."""
    texts = paired_texts(12)
    rows = documents(spark, texts).selectExpr("doc_id id", "text").cache()
    members = near_duplicates.rarest_shingles(rows, 0.8).withColumn("class", F.col("id")).cache()
    held = [set() for _ in texts]
    for row in members.collect():
        held[row.id].add(row.bucket)
    shared = {(i, j): len(held[i] & held[j]) for i in range(len(texts)) for j in range(i) if held[i] & held[j]}
    met = near_duplicates.crossing_pairs(members, near_duplicates.fingerprints(rows), 0.0).collect()  # at 0 no fingerprint is too far
    assert shared and {(row.a, row.b) for row in met} == set(shared)
    assert len(met) * 4 < sum(shared.values())


def test_odd_and_missing_rows(spark):
    got = {r.doc_id: r.class_id for r in near_duplicate_classes(documents(spark, ODD)).collect()}
    assert got == {i: i for i in range(len(ODD))}
    assert near_duplicate_classes(documents(spark, [])).count() == 0
