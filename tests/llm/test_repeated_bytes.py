"""Removed bytes against a table of all 200-byte strings."""

from __future__ import annotations

from collections import Counter

import pytest
from texts import ODD, documents, prose

from ridemart.llm import repeated_bytes
from ridemart.llm.repeated_bytes import remove_repeats


def brute_force(texts):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + 200] for d in data for i in range(len(d) - 199))
    out = {}
    for number, d in enumerate(data):
        gone = bytearray(len(d))
        for i in range(len(d) - 199):
            if seen[d[i : i + 200]] > 1:
                gone[i : i + 200] = b"\x01" * 200
        runs = sum(1 for i, x in enumerate(gone) if x and not (i and gone[i - 1]))
        out[number] = (len(d), sum(gone), runs, bytes(b for b, x in zip(d, gone, strict=True) if not x))
    return out


@pytest.mark.parametrize("gathered", [4096, 2])
def test_removed_bytes_equal_a_table_of_all_strings(spark, monkeypatch, gathered):
    monkeypatch.setattr(repeated_bytes, "GATHERED", gathered)
    passage, other = prose(70, 60), prose(71, 35)
    texts = [
        *ODD, *(prose(i, 80) for i in range(10)), *(f"{prose(100 + i, 40)} {passage} {prose(200 + i, 40)}" for i in range(12)),
        f"{passage} {passage}", f"é{other}ü{prose(3, 20)}", f"ü{other}é{prose(4, 20)}", prose(5, 80), "é" * 400, passage[:200], passage[:199], "ab" * 300 + prose(80, 50) + "ab" * 300,
    ]
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeats(documents(spark, texts)).collect()}
    expected = brute_force(texts)
    assert {i: v[:3] for i, v in got.items()} == {i: v[:3] for i, v in expected.items()}
    assert got == expected


def test_empty_table(spark):
    assert remove_repeats(documents(spark, [])).count() == 0
