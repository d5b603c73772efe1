"""Near-duplicate passages planted in otherwise different texts."""

from __future__ import annotations

from texts import ODD, documents, prose

from ridemart.llm.repeated_passages import near_duplicate_passages


def test_planted_passages_are_found(spark):
    passage = prose(1000, 120).split()
    near = [*passage[:60], "changed", *passage[61:]]
    texts = [prose(i, 200) for i in range(20)]
    texts[3] = f"{prose(50, 100)} {' '.join(passage)} {prose(51, 100)}"
    texts[7] = f"{prose(52, 30)} {' '.join(near)} {prose(53, 30)}"
    texts[9] = f"{prose(54, 30)} {' '.join(passage[:20])} {prose(55, 30)}"
    got = {r.doc_id: r for r in near_duplicate_passages(documents(spark, texts)).collect()}
    assert {i for i, r in got.items() if r.n_repeated} == {3, 7}
    assert got[3].class_id == got[7].class_id == 3 and got[3].n_links == got[7].n_links == 1
    (span,) = got[3].passages
    assert abs(span["start"] - 100) <= 10 and abs(span["end"] - 220) <= 10
    assert got[3].n_repeated == span["end"] - span["start"]


def test_one_passage_in_very_many_texts(spark):
    passage = prose(1000, 80)
    texts = [f"{prose(i, 60)} {passage} {prose(500 + i, 60)}" for i in range(200)]
    got = near_duplicate_passages(documents(spark, texts)).collect()
    assert all(r.n_repeated >= 75 and r.class_id == 0 for r in got)


def test_odd_rows_and_empty_table(spark):
    got = near_duplicate_passages(documents(spark, ODD)).collect()
    assert len(got) == len(ODD) and all(r.n_repeated == 0 and r.class_id == r.doc_id for r in got)
    assert near_duplicate_passages(documents(spark, [])).count() == 0


def passages_by_brute_force(texts):
    """Words that lie in a fifty-word passage of which another text holds 41 or more of its 46 shingles, for all pairs of texts."""
    cut = [[tuple(t[i : i + 5]) for i in range(len(t) - 4)] for t in map(str.split, texts)]
    held = [set(c) for c in cut]
    covered = [set() for _ in texts]
    for a, mine in enumerate(cut):
        for b, other in enumerate(held):
            if a != b and len(held[a] & other) >= 41:
                hits = [s in other for s in mine]
                for i in range(len(mine) - 45):
                    if sum(hits[i : i + 46]) >= 41:
                        covered[a].update(range(i, i + 50))
    return [len(c) for c in covered]


def test_passages_that_partly_consist_of_common_words(spark):
    """In each group all texts share 30 to 44 words, and two texts, one word of them changed in every other group, share 58."""
    texts = []
    for group in range(24):
        common, rest = prose(3000 + group, 30 + 2 * (group % 8)), prose(4000 + group, 58).split()
        whole = f"{common} {' '.join(rest[: 58 - len(common.split())])}".split()
        edited = [*whole[:50], "changed", *whole[51:]] if group % 2 else whole
        members = [common] * 12
        members[3 + group % 4], members[8 - group % 2] = " ".join(whole), " ".join(edited)
        texts += [f"{prose(5000 + 20 * group + i, 60)} {m} {prose(9000 + 20 * group + i, 60)}" for i, m in enumerate(members)]
    got = {r.doc_id: r.n_repeated for r in near_duplicate_passages(documents(spark, texts)).collect()}
    expected = passages_by_brute_force(texts)
    assert sum(n > 0 for n in expected) >= 48
    assert {i: got[i] for i in got if got[i] != expected[i]} == {}


def test_passages_that_change_word_by_word_are_one_class(spark):
    """In each group every text has one more word of a passage changed than the text before, so only neighbours are near-duplicates."""
    texts = []
    for group in range(12):
        passage = prose(6000 + group, 52).split()
        for i in range(4):
            changed = [f"changed{at}" if at in (14, 22, 30)[:i] else word for at, word in enumerate(passage)]
            texts.append(f"{prose(7000 + 4 * group + i, 60)} {' '.join(changed)} {prose(8000 + 4 * group + i, 60)}")
    texts.append(f"{prose(1, 70)} {prose(2, 60)} {prose(1, 70)}")
    got = {r.doc_id: r for r in near_duplicate_passages(documents(spark, texts)).collect()}
    assert [got[i].class_id for i in range(48)] == [i // 4 * 4 for i in range(48)]
    assert all(got[i].n_links == 3 for i in range(48))
    assert {i: got[i].n_repeated for i in got} == dict(enumerate(passages_by_brute_force(texts)))
    assert got[48].n_links == 0, "a text that repeats itself has no link"
