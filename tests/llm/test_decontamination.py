"""Benchmark overlap against a search for every window."""

from __future__ import annotations

import hashlib
import re

from texts import ODD, documents, prose

from ridemart.llm.decontamination import benchmark_overlap

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(text, items):
    own, hit, found = words(text), set(), set()
    for item, item_text in items:
        theirs = words(item_text)
        width = min(10, len(theirs))
        for start in range(len(theirs) - width + 1) if width else ():
            for at in range(len(own) - width + 1):
                if own[at : at + width] == theirs[start : start + width]:
                    hit |= set(range(at, at + width))
                    found.add(str(item))
    return len(own), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)


def test_overlap_equals_a_search_for_every_window(spark):
    item = prose(1, 40)
    items = [(1, item), (2, prose(2, 12)), (10, "Short ITEM here"), (3, None), (4, ""), (5, item), (5, item), (6, "one two " * 10), (7, "é")]
    texts = [
        *ODD, f"{prose(3, 30)} {' '.join(item.split()[5:20]).upper()}. {prose(4, 30)}", " ".join(item.split()[:9]), item, item,
        "a short item, here; short item here", "one two " * 30, prose(5, 500), f"{prose(2, 12)} {prose(2, 12)}",
    ]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    got = {r.doc_id: r for r in benchmark_overlap(documents(spark, texts), benchmark).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        row = got[i]
        assert (row.n_words, row.n_hit, row.n_items, row.items_sha256, row.contaminated) == brute_force(text, items), text


def test_empty_tables(spark):
    nothing = spark.createDataFrame([], "item_id bigint, text string")
    assert benchmark_overlap(documents(spark, []), nothing).count() == 0
    assert [r.n_hit for r in benchmark_overlap(documents(spark, ["some words"]), nothing).collect()] == [0]
