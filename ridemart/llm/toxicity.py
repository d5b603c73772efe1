"""Toxicity scores from a weighted lexicon that is matched with an Aho-Corasick automaton.

Texts are folded first: accents go, look-alike letters of other scripts become Latin ones, and digits and signs
used as letters become letters. A term matches at the start of a word, so a stem covers its endings. A match
inside an exception phrase doesn't count. The weights are summed, divided by the square root of the number of
words, and turned into a probability.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridemart.llm.labelled_sample import is_training, training_texts

#: Cyrillic and Greek letters that look like Latin ones.
LOOKALIKES = dict(zip("аеорсухкмтвніјѕԁɡαβεικνορτυχ", "aeopcyxkmtbhijsdgabeiknoptux", strict=True))
#: Digits and signs written for letters, inside words only.
SUBSTITUTES = dict(zip("013457@$!|", "oieastasil", strict=True))
SUBSTITUTED = re.compile(r"(?<=[a-z])[013457@$!|]+(?=[a-z])|\b[013457@$]+(?=[a-z]{2})|(?<=[a-z]{2})[013457]+\b")
NOT_A_WORD = re.compile(r"[\W_]+")
#: Chinese characters and Japanese kana, written without spaces: each counts as a word.
UNSPACED = re.compile(r"([\u3040-\u30ff\u3400-\u9fff])")
STEMS = range(3, 9)


class Folding(dict):
    """A translation table that fills itself: each character becomes its Latin base letter, or stays as it is."""

    def __missing__(self, code: int) -> str:
        char = chr(code).lower()
        base = "".join(c for c in unicodedata.normalize("NFKD", char) if not unicodedata.combining(c))
        self[code] = "".join(LOOKALIKES.get(c, c) for c in base)
        return self[code]


FOLDING = Folding()


def fold(text: str) -> str:
    """Lower-case words with one space around each; letters of other scripts stay unless they look like Latin ones."""
    text = text.lower() if text.isascii() else UNSPACED.sub(r" \1 ", text.translate(FOLDING))
    text = SUBSTITUTED.sub(lambda found: "".join(SUBSTITUTES[c] for c in found[0]), text)
    return f" {NOT_A_WORD.sub(' ', text).strip()} "


@dataclass
class Lexicon:
    """Terms and their weights, phrases in which a term doesn't count, and the scale of the probability."""

    terms: dict[str, float]
    exceptions: set[str] = field(default_factory=set)
    slope: float = 1.0
    offset: float = 0.0

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for term, weight in self.terms.items():
            found.add_word(f" {term}", (len(term) + 1, weight))
        for phrase in self.exceptions:
            found.add_word(f" {phrase} ", (len(phrase) + 2, None))
        found.make_automaton()
        return found

    def weigh(self, text: str) -> float:
        """The summed weights of the matches, over the square root of the number of words."""
        if not self.terms and not self.exceptions:
            return 0.0
        folded = fold(text)
        matches = [(end - length + 1, end, weight) for end, (length, weight) in self.automaton.iter(folded)]
        spared = [(start, end) for start, end, weight in matches if weight is None]
        longest: dict[int, float] = {}
        for start, _, weight in matches:
            if weight is not None and not any(a <= start < b for a, b in spared):
                longest[start] = max(weight, longest.get(start, weight))
        return sum(longest.values()) / max(folded.count(" ") - 1, 1) ** 0.5

    def score(self, text: str) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.weigh(text) + self.offset, -30, 30))))


def fit_lexicon(sample: pd.DataFrame, most_terms: int = 400) -> Lexicon:
    """Learn terms, exception phrases and the scale from (text, label) rows.

    A term is a word or a stem found far more often in toxic texts; of forms that tell equally
    much the longest is taken. An exception is a pair of words with a term in it that mostly clean texts hold.
    """
    texts = [fold(text) for text in sample["text"]]
    toxic = sample["label"].to_numpy() == 1
    n_toxic, n_clean = max(int(toxic.sum()), 1), max(int((~toxic).sum()), 1)
    share = np.log(n_toxic / n_clean)

    def counts(of, rows) -> Counter:
        return Counter(x for row in rows for x in set(of(row)))

    def stems(words: str) -> Iterator[str]:
        for word in set(words.split()):
            yield word
            yield from (word[:n] for n in STEMS if n < len(word))

    in_toxic = Counter({x: n for x, n in counts(stems, (t for t, y in zip(texts, toxic, strict=True) if y)).items() if n >= max(4, n_toxic // 80)})
    in_clean = counts(lambda row: (x for x in stems(row) if x in in_toxic), (t for t, y in zip(texts, toxic, strict=True) if not y))
    weight = {x: np.log((n + 0.5) / (in_clean[x] + 0.5)) - share for x, n in in_toxic.items()}
    terms: dict[str, float] = {}
    for x in sorted((x for x, w in weight.items() if w > 2), key=lambda x: (-in_toxic[x] * weight[x], -len(x), x)):
        if len(terms) < most_terms and not any(x.startswith(t) or t.startswith(x) for t in terms):
            terms[x] = float(weight[x])

    start = tuple(terms)

    def phrases(row: str) -> Iterator[str]:
        words = row.split()
        for a, b in zip(words, words[1:], strict=False):
            if start and (a.startswith(start) or b.startswith(start)):
                yield f"{a} {b}"

    clean = counts(phrases, (t for t, y in zip(texts, toxic, strict=True) if not y))
    dirty = counts(phrases, (t for t, y in zip(texts, toxic, strict=True) if y))
    lexicon = Lexicon(terms, {x for x, n in clean.items() if n >= 3 and n * n_toxic > 10 * dirty[x] * n_clean})

    # The scale: logistic regression on the one weighed value.
    x = np.array([lexicon.weigh(text) for text in sample["text"]])
    y, slope, offset = toxic.astype(float), 1.0, 0.0
    for _ in range(50 if len(x) else 0):
        p = 1 / (1 + np.exp(-np.clip(slope * x + offset, -30, 30)))
        v, e = p * (1 - p) + 1e-6, y - p
        hessian = np.array([[v @ (x * x) + 0.1, v @ x], [v @ x, v.sum() + 0.1]])
        step = np.linalg.solve(hessian, [e @ x - 0.1 * slope, e.sum() - 0.1 * offset])
        slope, offset = slope + float(np.clip(step[0], -2, 2)), offset + float(np.clip(step[1], -2, 2))
    lexicon.slope, lexicon.offset = slope, offset if len(x) else -2.0
    return lexicon


def score_toxicity(documents: DataFrame, lexicon: Lexicon, threshold: float = 0.5) -> DataFrame:
    """The documents' columns with `toxicity_score` (0 to 1) and `is_toxic` (score at least `threshold`).

    Each whole text is scored; a null or empty text gets the score of a text without matches. Repeated rows
    each keep theirs. Columns of these two names in the input are replaced.
    """
    terms = documents.sparkSession.sparkContext.broadcast(lexicon)
    kept = documents.drop("toxicity_score", "is_toxic")

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([terms.value.score(text or "") for text in texts], dtype="float64")

    return kept.withColumn("toxicity_score", score("text")).withColumn("is_toxic", F.col("toxicity_score") >= threshold)


def toxicity(documents: DataFrame, labels: DataFrame, sample_rows: int = 4000) -> DataFrame:
    """One row per document: doc_id, held_out, score (0 to 1) and predicted (1 from 0.5 on).

    The lexicon is learned from at most `sample_rows` labelled documents outside the held-out fifth. With no
    usable label every score is the same low value.
    """
    lexicon = fit_lexicon(training_texts(documents, labels, "toxic", sample_rows))
    scored = score_toxicity(documents.select("doc_id", "text"), lexicon)
    return scored.select(
        "doc_id", (~is_training(F.col("doc_id"), 5)).alias("held_out"),
        F.col("toxicity_score").alias("score"), F.col("is_toxic").cast("int").alias("predicted"),
    )
