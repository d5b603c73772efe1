"""Quality scores from a factorisation machine over hashed words, structure statistics and text length.

Each feature has a weight and a short vector; a pair of features interacts by the product of their vectors. The
sum over all pairs is half of (square of the sum less sum of the squares), so a text is scored in time linear in
its features.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridemart.llm.hashing import NOT_SPACE, Texts, slices
from ridemart.llm.labelled_sample import is_training, training_texts

BUCKETS = 1 << 12
RANK = 4
#: Byte classes whose shares describe a text's structure.
CLASSES = {
    "upper": range(65, 91), "lower": range(97, 123), "digit": range(48, 58), "space": b" \t", "line": b"\r\n",
    "stop": b".,;:", "mark": b"!?", "symbol": b"#$%&*+<=>@^_`{|}~/\\[]()", "quote": b"\"'-", "other": range(128, 256),
}
BINS = 12
STATISTICS = [*CLASSES, "length", "word_length", "distinct", "line_length"]


@dataclass
class Features:
    """Sparse features of some texts: text `row[i]` has feature `column[i]` with `value[i]`."""

    row: np.ndarray
    column: np.ndarray
    value: np.ndarray
    rows: int


def features(texts: Texts) -> Features:
    """Hashed distinct words, each text's weighing one together, and every statistic as the bin it falls in."""
    words, n = texts.words(NOT_SPACE), len(texts)
    size = np.maximum(np.diff(texts.bounds), 1)
    row = np.repeat(np.arange(n), words.counts)
    pairs = np.unique(row * BUCKETS + (words.hashes % np.uint64(BUCKETS)).astype(np.int64))
    distinct = np.bincount(pairs // BUCKETS, minlength=n)
    kind = np.zeros(256, dtype=np.int64)
    for i, members in enumerate(CLASSES.values()):
        kind[list(members)] = i + 1
    byte_row = np.repeat(np.arange(n), np.diff(texts.bounds))
    seen = np.bincount(byte_row * (len(CLASSES) + 1) + kind[texts.data], minlength=n * (len(CLASSES) + 1)).reshape(n, -1)[:, 1:]
    count = np.maximum(words.counts, 1)
    longest = seen[:, list(CLASSES).index("line")] + 1
    levels = np.column_stack([
        np.sqrt(seen / size[:, None]) * BINS,
        np.log2(size) / 2, np.log2(1 + size / count) * 2, distinct / count * (BINS - 1), np.log2(size / longest),
    ])
    bins = np.clip(levels.astype(np.int64), 0, BINS - 1) + np.arange(len(STATISTICS)) * BINS + BUCKETS
    return Features(
        np.concatenate([pairs // BUCKETS, np.repeat(np.arange(n), len(STATISTICS))]),
        np.concatenate([pairs % BUCKETS, bins.ravel()]),
        np.concatenate([1 / np.sqrt(np.maximum(distinct, 1))[pairs // BUCKETS], np.full(bins.size, 1 / np.sqrt(len(STATISTICS)))]),
        n,
    )


@dataclass
class FactorisationMachine:
    """A bias, a weight per feature, and a vector of RANK numbers per feature."""

    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def sums(self, x: Features) -> np.ndarray:
        """Per text and rank: the sum of the feature vectors times the values."""
        return np.column_stack([np.bincount(x.row, self.vectors[x.column, f] * x.value, x.rows) for f in range(RANK)])

    def probabilities(self, x: Features) -> np.ndarray:
        squares = np.bincount(x.row, (self.vectors[x.column] ** 2).sum(axis=1) * x.value**2, x.rows)
        pairs = ((self.sums(x) ** 2).sum(axis=1) - squares) / 2
        linear = np.bincount(x.row, self.weights[x.column] * x.value, x.rows)
        return 1 / (1 + np.exp(-np.clip(self.bias + linear + pairs, -30, 30)))


def fit(sample: pd.DataFrame, passes: int = 60, rate: float = 0.05, penalty: float = 1e-4) -> FactorisationMachine:
    """Fit on (text, label) rows by gradient steps of adapted size over all of them; the same rows give the same model."""
    size = BUCKETS + BINS * len(STATISTICS)
    start = np.random.Generator(np.random.PCG64(3)).normal(0, 0.05, (size, RANK))
    y = sample["label"].to_numpy(dtype=float)
    share = (y.sum() + 0.5) / (len(y) + 1)
    machine = FactorisationMachine(float(np.log(share / (1 - share))), np.zeros(size), start)
    if not len(y):
        return machine
    (x,) = (features(texts) for texts in slices(pa.array(sample["text"], pa.large_string()), 1 << 40))
    held = np.zeros((2, size, RANK + 1))
    for step in range(1, passes + 1):
        error = (machine.probabilities(x) - y) / len(y) * 50
        pull, sums = error[x.row] * x.value, machine.sums(x)
        slope = np.column_stack([
            np.bincount(x.column, pull, size),
            *(np.bincount(x.column, pull * (sums[x.row, f] - machine.vectors[x.column, f] * x.value), size) for f in range(RANK)),
        ])
        held[0] = 0.9 * held[0] + 0.1 * slope
        held[1] = 0.99 * held[1] + 0.01 * slope**2
        move = rate * 4 * (held[0] / (1 - 0.9**step)) / (np.sqrt(held[1] / (1 - 0.99**step)) + 1e-3)
        machine.weights = machine.weights * (1 - penalty) - move[:, 0]
        machine.vectors = machine.vectors * (1 - penalty) - move[:, 1:] / 4
        machine.bias -= rate * float(error.mean())
    return machine


def score_quality(documents: DataFrame, machine: FactorisationMachine) -> DataFrame:
    """(doc_id, score) for every row of the documents; the score is the probability that the text is good."""
    model = documents.sparkSession.sparkContext.broadcast(machine)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column("text")):
                scores = model.value.probabilities(features(texts))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(texts.first, len(texts)), pa.array(scores)], ["doc_id", "score"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double")


def quality(documents: DataFrame, labels: DataFrame, sample_rows: int = 3000, threshold: float = 0.3) -> DataFrame:
    """One row per document: doc_id, held_out, score (0 to 1) and predicted (1 from `threshold` on).

    The machine is fitted on at most `sample_rows` labelled documents outside the held-out fifth. Whole texts
    are scored; a null text counts as empty, and an empty one is scored by its structure alone. Without usable
    labels every score is near one half. Repeated rows each keep theirs.
    """
    machine = fit(training_texts(documents, labels, "quality", sample_rows))
    return score_quality(documents, machine).select(
        "doc_id", (~is_training(F.col("doc_id"), 5)).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )
