"""Text scores from a probabilistic suffix tree over characters.

Words are spelled as bytes with a separator after each and an end sign after the last. The tree keeps those
contexts of up to five bytes whose next symbols diverge enough from those of the context one byte shorter. A symbol
is predicted by the longest kept context, whose counts are smoothed with the prediction of the next shorter one.
The tree grows with the corpus. Its frequent contexts are looked up in the map tasks, and symbols that follow a rare one
are joined with it.

Counts of single words give a plain baseline: frequent words are looked up in the map tasks, rare ones are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridemart.llm.bitmaps import bitmap_of, may_hold
from ridemart.llm.hashing import NOT_SPACE, Texts, Words, mix, slices
from ridemart.llm.labelled_sample import is_training
from ridemart.llm.storage import Workspace

DEPTH = 5
SEPARATOR, END = 32, 10
#: Kinds of counted things.
SPELLING, WORD, TEXT = 0, 1, 2
#: A context is kept if it saves so many nats, however large the corpus is.
LEAST_GAIN = 12.0
SMOOTHING = 2.0
FREQUENT_WORDS = 1 << 17
#: Most pairs of a context and its next symbol in the broadcast part of the tree.
FREQUENT_SYMBOLS = 1 << 19
RARE_BITMAP = 1 << 20
#: Stands for the log10 probability of a symbol that has to be joined with rare contexts.
LEFT = 1.0
SLOTS = 1 << 20


def spelled(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Every symbol of some rows with the five before it, packed into one number, and the row of each.

    Before its first symbol a row has end signs.
    """
    sizes = words.ends - words.starts
    row_of = np.repeat(np.arange(len(words.counts)), words.counts)
    begin = np.cumsum(sizes + 1) - sizes - 1 + row_of
    ends = np.cumsum(np.bincount(row_of, sizes + 1, len(words.counts)).astype(np.int64) + 1) - 1
    symbols = np.full(int(ends[-1]) + 1 if len(ends) else 0, SEPARATOR, dtype=np.uint8)
    inside = np.arange(int(sizes.sum())) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    symbols[np.repeat(begin, sizes) + inside] = words.data[np.repeat(words.starts, sizes) + inside]
    symbols[ends] = END
    lengths = np.diff(ends, prepend=-1)
    place = np.arange(len(symbols)) - np.repeat(ends - lengths + 1, lengths)
    packed = symbols.astype(np.uint64)
    for back in range(1, DEPTH + 1):
        earlier = np.full(len(symbols), END, dtype=np.uint64)
        earlier[back:] = np.where(place[back:] >= back, symbols[: len(symbols) - back], END)
        packed |= earlier << np.uint64(8 * back)
    return packed, np.repeat(np.arange(len(lengths)), lengths)


class Tally:
    """Counts of 64-bit values, compacted as they grow."""

    def __init__(self):
        self.parts: list[tuple[np.ndarray, np.ndarray]] = []
        self.waiting = 0

    def add(self, values: np.ndarray) -> None:
        self.parts.append(np.unique(values, return_counts=True))
        self.waiting += len(self.parts[-1][0])
        if self.waiting > 1 << 22:
            self.parts = [self.total()]
            self.waiting = 0

    def total(self) -> tuple[np.ndarray, np.ndarray]:
        if not self.parts:
            return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
        values, counts = (np.concatenate(part) for part in zip(*self.parts, strict=True))
        order = np.argsort(values)
        values, counts = values[order], counts[order]
        first = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else np.zeros(0, dtype=np.int64)
        return values[first], np.add.reduceat(counts, first) if len(first) else counts


def corpus_counts(texts: DataFrame) -> DataFrame:
    """(kind, value, n): spelling contexts with their next symbol, words by hash, and texts, over the whole table."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spelling, words, rows = Tally(), Tally(), 0
        for batch in batches:
            for part in slices(batch.column("text")):
                found = part.words(NOT_SPACE)
                spelling.add(spelled(found)[0])
                words.add(found.hashes)
                rows += len(part)
        ends = (np.zeros(1, dtype=np.uint64), np.array([rows]))
        for kind, (values, counts) in ((SPELLING, spelling.total()), (WORD, words.total()), (TEXT, ends)):
            for i in range(0, len(values), 1 << 16):
                some = slice(i, i + (1 << 16))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(values[some]), kind, dtype=np.int32)), pa.array(values[some].view(np.int64)), pa.array(counts[some].astype(np.int64))], ["kind", "value", "n"]
                )

    return texts.select("text").mapInArrow(run, "kind int, value bigint, n bigint").groupBy("kind", "value").agg(F.sum("n").alias("n")).filter("n > 0")


def kept_contexts(spelling: DataFrame) -> DataFrame:
    """(size, context, symbol, n, total) of the contexts that pass the divergence test, and of the empty one."""
    nodes = spelling.select(
        F.explode(F.expr(f"sequence(0, {DEPTH})")).alias("size"), "n", F.col("value").bitwiseAND(255).alias("symbol"), F.shiftright("value", 8).alias("context"),
    ).withColumn("context", F.expr("context & (shiftleft(1L, 8 * size) - 1)"))
    nodes = nodes.groupBy("size", "context", "symbol").agg(F.sum("n").alias("n"))
    totals = nodes.groupBy("size", "context").agg(F.sum("n").alias("total"))
    counted = nodes.join(totals, ["size", "context"])
    shorter = counted.select((F.col("size") + 1).alias("size"), F.col("context").alias("suffix"), "symbol", (F.col("n") / F.col("total")).alias("expected"))
    own = counted.filter("size > 0").withColumn("suffix", F.expr("context & (shiftleft(1L, 8 * (size - 1)) - 1)"))
    gain = own.join(shorter, ["size", "suffix", "symbol"]).groupBy("size", "context").agg(F.sum(F.expr("n * ln(n / total / expected)")).alias("gain"))
    kept = gain.filter(F.col("gain") >= LEAST_GAIN).select("size", "context")
    return counted.join(kept, ["size", "context"]).unionByName(counted.filter("size = 0")).select("size", "context", "symbol", "n", "total")


def by_frequency(kept: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The kept contexts in two parts: the most frequent ones, as far as a broadcast takes them, and the rest.

    A context is never more frequent than the shorter ones that it ends with, so none of those is in the rest alone.
    """
    level = F.floor(8 * F.log2("total"))
    least, room = 0, FREQUENT_SYMBOLS
    for row in kept.filter("size > 0").groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        room -= row["count"]
        if room < 0:
            least = row.level + 1
            break
    frequent = (F.col("size") == 0) | (level >= least)
    return kept.filter(frequent), kept.filter(~frequent)


def rare_bitmaps(rare: DataFrame) -> list[np.ndarray]:
    """Two bitmaps by different bits of the same hash, which both hold every rare context; none if there are no such contexts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, context = (batch.column(c).to_numpy().astype(np.uint64) for c in ("size", "context"))
            hashed = mix((size << np.uint64(56)) | context)
            yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in (hashed, hashed >> np.uint64(32))], ["low", "high"])

    hashes = rare.select("size", "context").distinct().mapInArrow(run, "low bigint, high bigint")
    return [] if rare.isEmpty() else [bitmap_of(hashes.select(c), RARE_BITMAP) for c in ("low", "high")]


@dataclass
class SuffixTree:
    """Kept contexts as sorted keys (size, context, next symbol) with their counts."""

    contexts: np.ndarray
    totals: np.ndarray
    symbols: np.ndarray
    counts: np.ndarray

    @classmethod
    def build(cls, rows: pa.Table) -> SuffixTree:
        size, context, symbol = (rows[c].to_numpy().astype(np.uint64) for c in ("size", "context", "symbol"))
        state = (size << np.uint64(56)) | context
        contexts, first = np.unique(state, return_index=True)
        full = (size << np.uint64(56)) | (context << np.uint64(8)) | symbol
        order = np.argsort(full)
        return cls(contexts, rows["total"].to_numpy()[first].astype(float), full[order], rows["n"].to_numpy()[order].astype(float))

    @staticmethod
    def find(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(keys):
            return np.zeros(len(wanted), dtype=bool), np.zeros(len(wanted))
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        found = keys[at] == wanted
        return found, np.where(found, values[at], 0.0)

    def log10(self, packed: np.ndarray) -> np.ndarray:
        """The log10 probability of each packed symbol after its context."""
        probability = np.full(len(packed), 1 / 256)
        for size in range(DEPTH + 1):
            whole = packed & np.uint64((1 << (8 * (size + 1))) - 1)
            level = np.uint64(size << 56)
            kept, total = self.find(self.contexts, self.totals, level | (whole >> np.uint64(8)))
            _, count = self.find(self.symbols, self.counts, level | whole)
            probability = np.where(kept, (count + SMOOTHING * probability) / (total + SMOOTHING), probability)
        return np.log10(probability)


def after_rare(packed: np.ndarray, bitmaps: list[np.ndarray]) -> np.ndarray:
    """Whether each packed symbol may follow a rare context."""
    found = np.zeros(len(packed), dtype=bool)
    for size in range(1, DEPTH + 1) if bitmaps else ():
        context = (packed >> np.uint64(8)) & np.uint64((1 << (8 * size)) - 1)
        hashed = mix(np.uint64(size << 56) | context)
        found |= may_hold(bitmaps[0], hashed) & may_hold(bitmaps[1], hashed >> np.uint64(32))
    return found


class Scorer:
    """Log10 probabilities of whole texts; a table of fixed size remembers contexts that were met before."""

    def __init__(self, tree: SuffixTree, bitmaps: list[np.ndarray]):
        self.tree, self.bitmaps = tree, bitmaps
        self.keys = np.zeros(SLOTS, dtype=np.uint64)
        self.values = np.zeros(SLOTS)

    def scores(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The score of each row without the symbols left to a join, and the row and packed value of those."""
        packed, row = spelled(words)
        slot = ((packed * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)).astype(np.int64)
        value = self.values[slot]
        new = np.flatnonzero(self.keys[slot] != packed)
        if len(new):
            wanted, which = np.unique(packed[new], return_inverse=True)
            known = np.where(after_rare(wanted, self.bitmaps), LEFT, self.tree.log10(wanted))
            value[new] = known[which]
            at = ((wanted * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)).astype(np.int64)
            at, last = np.unique(at, return_index=True)  # one of those that share a slot
            self.keys[at], self.values[at] = wanted[last], known[last]
        left = value == LEFT
        return np.bincount(row, np.where(left, 0.0, value), len(words.counts)), row[left], packed[left]


def joined_symbols(wanted: DataFrame, rare: DataFrame, model) -> DataFrame:
    """(value, log10) of distinct packed symbols (value): the broadcast tree's prediction, refined by ever longer rare contexts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = batch.column("value").to_numpy().view(np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("value"), pa.array(10 ** model.value[0].log10(packed))], ["value", "start"])

    contexts = rare.groupBy("size", "context").agg(F.first("total").alias("total"), F.map_from_entries(F.collect_list(F.struct("symbol", "n"))).alias("next"))
    asked = wanted.select("value", F.explode(F.expr(f"sequence(1, {DEPTH})")).alias("size")).withColumn("context", F.expr("shiftright(value, 8) & (shiftleft(1L, 8 * size) - 1)"))
    count = F.coalesce(F.try_element_at("next", F.col("value").bitwiseAND(255)), F.lit(0))
    steps = asked.join(contexts, ["size", "context"]).groupBy("value").agg(F.sort_array(F.collect_list(F.struct("size", "total", count.alias("n")))).alias("steps"))
    refined = F.aggregate("steps", F.col("start"), lambda p, step: (step["n"] + SMOOTHING * p) / (step["total"] + SMOOTHING))
    return wanted.mapInArrow(run, "value bigint, start double").join(steps, "value", "left").select("value", F.log10(F.coalesce(refined, "start")).alias("log10"))


def language_model_scores(documents: DataFrame, folds: int = 7, held_out: int = 2) -> DataFrame:
    """One row per document: doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score.

    Both scores are log10 probabilities of the whole text: `score` by the suffix tree, `base_score` by single words
    with one added to every count. Tokens are words between white space, A-Z folded, and one end. Learned from are
    the texts outside the held-out fold. n_known counts tokens that training texts hold, train_tokens all of
    those. Null and empty texts are an end alone. Repeated rows each keep their scores. Without training texts nothing is
    known and all symbols are alike.
    """
    spark = documents.sparkSession
    work = Workspace(spark, "language-model")
    texts = documents.select(F.col("doc_id").cast("bigint").alias("id"), "text")
    counts = work.save(corpus_counts(texts.filter(is_training(F.col("id"), folds, held_out))))
    sums = {row.kind: row for row in counts.groupBy("kind").agg(F.sum("n").alias("n"), F.count("*").alias("distinct")).collect()}

    def n_of(kind: int, field: str) -> int:
        return sums[kind][field] if kind in sums else 0

    ends = n_of(TEXT, "n")
    tokens, distinct = n_of(WORD, "n") + ends, n_of(WORD, "distinct") + (ends > 0)
    frequent_contexts, rare_contexts = by_frequency(work.save(kept_contexts(counts.filter(F.col("kind") == SPELLING))))
    tree = SuffixTree.build(frequent_contexts.toArrow())

    words = counts.filter(F.col("kind") == WORD).select("value", "n")
    frequent = words.orderBy(F.desc("n"), "value").limit(FREQUENT_WORDS).toArrow()
    keys = frequent["value"].to_numpy().astype(np.int64).view(np.uint64)
    order = np.argsort(keys)
    model = spark.sparkContext.broadcast((tree, keys[order], frequent["n"].to_numpy()[order].astype(float), rare_bitmaps(rare_contexts)))
    complete = len(frequent) < FREQUENT_WORDS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, keys, counts, bitmaps = model.value
        scorer = Scorer(tree, bitmaps)
        for batch in batches:
            for part in slices(batch.column("text")):
                yield scored(part, batch.column("id").slice(part.first, len(part)), scorer, keys, counts, complete)

    rows = work.save(texts.mapInArrow(run, "id bigint, n_words bigint, n_known bigint, known double, score double, rare array<bigint>, symbols array<bigint>").withColumn("row", F.monotonically_increasing_id()))
    rare = rows.select("row", F.explode("rare").alias("value")).join(words, "value").groupBy("row").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("rest"))
    left = rows.select("row", F.explode("symbols").alias("value"))
    symbols = work.save(joined_symbols(work.save(left.select("value").distinct()), rare_contexts, model))
    spelling = left.join(symbols, "value").groupBy("row").agg(F.sum("log10").alias("spelling"))
    n_tokens = F.col("n_words") + 1
    return rows.join(rare, "row", "left").join(spelling, "row", "left").select(
        F.col("id").alias("doc_id"), (~is_training(F.col("id"), folds, held_out)).alias("held_out"), n_tokens.alias("n_tokens"),
        (F.col("n_known") + F.coalesce("more", F.lit(0)) + int(ends > 0)).alias("n_known"), F.lit(tokens).cast("bigint").alias("train_tokens"),
        (F.col("known") + F.coalesce("rest", F.lit(0.0)) + F.log10(F.lit(ends + 1.0)) - n_tokens * F.log10(F.lit(tokens + distinct + 1.0))).alias("base_score"),
        (F.col("score") + F.coalesce("spelling", F.lit(0.0))).alias("score"),
    )


def scored(part: Texts, ids: pa.Array, scorer: Scorer, keys: np.ndarray, counts: np.ndarray, complete: bool) -> pa.RecordBatch:
    """Scores of some rows, with the hashes of the words and the packed symbols that the broadcast tables leave to joins."""
    words = part.words(NOT_SPACE)
    wanted, which = np.unique(words.hashes, return_inverse=True)
    found, count = SuffixTree.find(keys, counts, wanted)
    row = np.repeat(np.arange(len(part)), words.counts)
    known = np.bincount(row, np.log10(count + 1)[which], len(part))
    left = np.flatnonzero(~found[which]) if not complete else np.zeros(0, dtype=np.int64)
    rare = pa.ListArray.from_arrays(np.searchsorted(row[left], np.arange(len(part) + 1)).astype(np.int32), pa.array(words.hashes[left].view(np.int64)))
    score, row_left, packed = scorer.scores(words)
    symbols = pa.ListArray.from_arrays(np.searchsorted(row_left, np.arange(len(part) + 1)).astype(np.int32), pa.array(packed.view(np.int64)))
    columns = [pa.array(words.counts), pa.array(np.bincount(row, found[which], len(part)).astype(np.int64)), pa.array(known), pa.array(score), rare, symbols]
    return pa.RecordBatch.from_arrays([ids, *columns], ["id", "n_words", "n_known", "known", "score", "rare", "symbols"])
