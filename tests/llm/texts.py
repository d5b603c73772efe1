"""Made-up texts for the tests of the text operators."""

from __future__ import annotations

import random

WORDS = [a + b + c for a in ("ba", "ke", "lo", "mi", "tu") for b in ("n", "r", "s", "ll") for c in ("a", "et", "im", "o", "ud")]
ODD = [None, "", "   ", "\n\t", "é", "Ünïcode wörds hére", "a", "!?!", "x" * 5000, "same same " * 400]
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, score double, id string, row int"


def prose(seed: int, n: int) -> str:
    chosen = random.Random(seed)
    return " ".join(chosen.choice(WORDS) for _ in range(n))


def paired_texts(pairs: int) -> list[str]:
    """Texts that are like one other each, which has its edits in the same places, and just not like enough to all the rest."""
    words, chosen, texts = prose(11, 200).split(), random.Random(4), []
    for i in range(pairs):
        places = chosen.sample(range(5, 195, 6), 4)
        texts += [" ".join(f"edit{i}{side}{at}" if at in places else word for at, word in enumerate(words)) for side in "ab"]
    return texts


def documents(spark, texts, sources=("web", None, "books")):
    """The texts as a table with extra columns whose names clash with those that operators use."""
    rows = [(i, text, "en", sources[i % len(sources)], len(text or ""), 0.5, "x", 1) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)
