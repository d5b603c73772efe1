"""Runs of repeating words against a search of every period, made for short texts."""

from __future__ import annotations

import random

from texts import ODD, documents

from ridemart.llm.periodic_runs import collapse_runs, find_runs


def every_run(words, least, repeats):
    """All maximal stretches of each period, without those that a smaller period explains."""
    found = []
    for period in range(1, len(words) // repeats + 1):
        end = period
        while end < len(words):
            start = end
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            run, length = words[start - period : end], end - start + period
            smaller = any(run[p:] == run[:-p] for p in range(1, period))
            if length >= max(least, repeats * period) and not smaller:
                found.append((start - period, length, period))
            end += end == start
    return sorted(found, key=lambda run: (run[0], run[2]))


def repetitive(seed):
    chosen, words = random.Random(seed), []
    for _ in range(chosen.randrange(6)):
        phrase = [chosen.choice("abcde"[: chosen.randrange(1, 6)]) for _ in range(chosen.choice((1, 2, 5, 8, 15, 16, 17, 33)))]
        words += (phrase * chosen.randrange(1, 7))[: chosen.randrange(1, 150)]
    return words


def test_runs_and_collapsed_texts_equal_brute_force(spark):
    texts = [*ODD, *(" \t".join(repetitive(seed)) for seed in range(400)), "x y " * 30, "x y " * 30]
    got = {r.doc_id: r for r in collapse_runs(documents(spark, texts)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        runs = every_run(words, 24, 3)
        repeated = {place for start, length, period in runs for place in range(start + period, start + length)}
        assert [tuple(run) for run in got[i].runs] == runs
        assert got[i].collapsed.encode() == b" ".join(word for place, word in enumerate(words) if place not in repeated)


def test_other_limits():
    for seed in range(300):
        words = [word.encode() for word in repetitive(seed)]
        for limits in ((3, 3), (10, 3), (40, 5)):
            assert find_runs(words, *limits) == every_run(words, *limits)


def test_empty_table(spark):
    assert collapse_runs(documents(spark, [])).count() == 0
