"""Near-duplicate passages found through compact windows.

Only shingles that occur more than once can be part of a near-duplicate passage, so first each text is reduced to the
stretches that hold enough of them. Equal stretches are folded into one.

Under one hash function a passage's signature is its smallest shingle hash. All passages of a stretch that share a
signature form a compact window around the shingle with that hash. Stretches with equal signatures are grouped, and
each is compared with two that its whole group agrees on. This finds most passages at little cost.

What that leaves out is found through the rarest shingles of each passage, of which two near-duplicate passages always
share one: all pairs are compared that share such a shingle and are in different classes yet, or hold passages not yet found.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridemart.llm.bitmaps import bitmap_of, may_hold
from ridemart.llm.components import connected_components
from ridemart.llm.hashing import LETTERS_AND_DIGITS, Words, grams, mix, slices, sliding
from ridemart.llm.spans import SPANS, covered, merged_spans
from ridemart.llm.storage import Workspace

SHINGLE = 5
#: Shortest passage in shingles: fifty words.
PASSAGE = 46
SEEDS = np.random.Generator(np.random.PCG64(13)).integers(1, 1 << 63, 6, dtype=np.uint64) | np.uint64(1)
AGREEING = 3
#: A signature that holds more than this part of all windows is joined by broadcast; there can't be more than a thousand.
CROWDED = 1 / 1000
PLACE_BITS = np.uint64(28)
FREQUENCIES = 1 << 18
#: Passages whose rarest shingles are looked up at a time.
PASSAGES_AT_ONCE = 1 << 15


def shingles(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Five-word hashes of some rows and the rows' bounds among them; shorter rows have none."""
    runs, counts = grams(words.hashes, SHINGLE), np.maximum(words.counts - SHINGLE + 1, 0)
    row_of = np.repeat(np.arange(len(words.counts)), words.counts)
    whole = row_of[: len(runs)] == row_of[SHINGLE - 1 :] if len(runs) else np.zeros(0, dtype=bool)
    return runs[whole], np.concatenate([[0], np.cumsum(counts)])


def shared_by(similarity: float) -> int:
    """How many shingles two passages of the shortest length share at least if they are near-duplicates."""
    return ceil(2 * similarity / (1 + similarity) * PASSAGE - 1e-9)


def within_rows(row: np.ndarray) -> np.ndarray:
    """For the passage that starts at each shingle, whether it ends in the same row."""
    return row[: len(row) - PASSAGE + 1] == row[PASSAGE - 1 :]


def all_shingles(texts: DataFrame) -> DataFrame:
    """The shingles of all texts, one a row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column("text")):
                values, _ = shingles(part.words(LETTERS_AND_DIGITS))
                yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64))], ["shingle"])

    return texts.select("text").mapInArrow(run, "shingle bigint")


def repeated_stretches(texts: DataFrame, bitmap, similarity: float) -> DataFrame:
    """(id, first, shingles): the stretches of each text made of passages of which enough shingles occur elsewhere.

    `first` is the place of the stretch in its text. Shingles that occur nowhere else are 0, so stretches around
    the same passage are equal whatever surrounds them.
    """
    enough = shared_by(similarity)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column("text")):
                values, bounds = shingles(part.words(LETTERS_AND_DIGITS))
                if len(values) < PASSAGE:
                    continue
                held = may_hold(bitmap.value, values)
                values, sums = np.where(held, values, np.uint64(0)), np.concatenate([[0], np.cumsum(held)])
                row = np.repeat(np.arange(len(part)), np.diff(bounds))
                good = (sums[PASSAGE:] - sums[:-PASSAGE] >= enough) & within_rows(row)
                turns = np.flatnonzero(np.diff(np.concatenate([[0], good, [0]])))
                starts, ends = turns[::2], turns[1::2] + PASSAGE - 1
                cuts = pa.array([values[a:b].tobytes() for a, b in zip(starts.tolist(), ends.tolist(), strict=True)], pa.binary())
                ids = batch.column("id").slice(part.first, len(part)).take(pa.array(row[starts]))
                yield pa.RecordBatch.from_arrays([ids, pa.array((starts - bounds[row[starts]]).astype(np.int32)), cuts], ["id", "first", "shingles"])

    return texts.select("id", "text").mapInArrow(run, "id bigint, first int, shingles binary")


def laid_out(cuts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The shingles of all stretches of a batch, one after another, and the row of each."""
    cuts = cuts.to_pylist()
    sizes = np.array([len(cut) // 8 for cut in cuts], dtype=np.int64)
    return np.frombuffer(b"".join(cuts), dtype=np.uint64), np.repeat(np.arange(len(cuts)), sizes)


def compact_windows(values: np.ndarray, row: np.ndarray) -> np.ndarray:
    """The centre of every compact window that holds a passage: each shingle that is smallest in some passage."""
    low = (np.uint64(1) << PLACE_BITS) - np.uint64(1)
    ordered = (values & ~low) | np.arange(len(values), dtype=np.uint64)
    return np.unique((sliding(ordered, PASSAGE) & low).astype(np.int64)[within_rows(row)])


def windows(stretches: DataFrame) -> DataFrame:
    """(node, signature, number, blank) of the compact windows of every stretch (node, shingles), by hash function.

    `blank` is how many shingles lack around the centre, because they occur nowhere else or the stretch ends.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, row = laid_out(batch.column("shingles"))
            sums = np.concatenate([[0], np.cumsum(values != 0)])
            for number, seed in enumerate(SEEDS):
                hashed = np.where(values == 0, ~np.uint64(0), mix((values ^ (seed >> np.uint64(3))) * seed))
                centres = compact_windows(hashed, row)
                signature = mix(hashed[centres] + np.uint64(number)).view(np.int64)
                first = np.maximum(centres - PASSAGE + 1, np.searchsorted(row, row[centres]))
                end = np.minimum(centres + PASSAGE, np.searchsorted(row, row[centres], side="right"))
                blank = 2 * PASSAGE - 1 - (sums[end] - sums[first])
                columns = [pa.array(signature), *(pa.array(x.astype(np.int32)) for x in (np.full(len(centres), number), blank))]
                yield pa.RecordBatch.from_arrays([batch.column("node").take(pa.array(row[centres])), *columns], ["node", "signature", "number", "blank"])

    return stretches.select("node", "shingles").mapInArrow(run, "node bigint, signature bigint, number int, blank int")


def meeting_pairs(met: DataFrame, work: Workspace) -> DataFrame:
    """(a, b): stretches that share signatures of enough hash functions with one that their groups agree on.

    The stretches of one signature each meet the one with the fewest shingles of its own, which is most like all the others,
    and the one that is last by number; `missing_pairs` has what they leave out.
    """
    ends = work.save(met.groupBy("signature").agg(F.min(F.struct("blank", "node"))["node"].alias("low"), F.max("node").alias("high"), F.count("*").alias("n")).filter("n > 1"))
    crowded = F.broadcast(ends.filter(F.col("n") > met.count() * CROWDED))
    others = met.join(crowded.select("signature"), "signature", "left_anti").join(ends, "signature")
    joined = met.join(crowded, "signature").unionByName(others).select("node", "number", F.explode(F.array_distinct(F.array("low", "high"))).alias("other")).filter("node != other")
    pairs = joined.groupBy(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b"))
    return pairs.agg(F.bit_count(F.bit_or(F.expr("shiftleft(1, number)"))).alias("agree")).filter(F.col("agree") >= AGREEING).select("a", "b")


def agreeing(mine: np.ndarray, other: np.ndarray, enough: int) -> list[tuple[int, int]]:
    """Maximal runs of shingles made of passages of which the other stretch holds enough."""
    held = np.concatenate([[0], np.cumsum(np.isin(mine, other) & (mine != 0))])
    good = held[PASSAGE:] - held[:-PASSAGE] >= enough
    edge = np.flatnonzero(np.diff(np.concatenate([[0], good, [0]])))
    runs: list[tuple[int, int]] = []
    for start, end in zip(edge[::2].tolist(), (edge[1::2] + PASSAGE - 1).tolist(), strict=True):
        if runs and start <= runs[-1][1]:
            runs[-1] = (runs[-1][0], end)
        else:
            runs.append((start, end))
    return runs


def shared_passages(pairs: DataFrame, nodes: DataFrame, similarity: float) -> DataFrame:
    """(node, low, other, start, end): the near-duplicate passages, in shingles, of each pair (a, b) of stretches.

    `low` and `other` are the smallest IDs of the texts that hold the one stretch and the other. Two stretches
    that only one and the same text holds aren't compared.
    """
    enough = shared_by(similarity)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for a, b, low_a, low_b, cut_a, cut_b in zip(*(batch.column(c).to_pylist() for c in ("a", "b", "low_a", "low_b", "shingles_a", "shingles_b")), strict=True):
                one, two = np.frombuffer(cut_a, dtype=np.uint64), np.frombuffer(cut_b, dtype=np.uint64)
                in_a, in_b = agreeing(one, two, enough), agreeing(two, one, enough)
                if in_a and in_b:
                    rows += [(a, low_a, low_b, start, end) for start, end in in_a]
                    rows += [(b, low_b, low_a, start, end) for start, end in in_b]
            columns = zip(*rows, strict=True) if rows else ((),) * 5
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["node", "low", "other", "start", "end"])

    for side in "ab":
        pairs = pairs.join(nodes.select(*(F.col(c).alias(f"{c}_{side}") for c in ("node", "low", "high", "shingles"))).withColumnRenamed(f"node_{side}", side), side)
    different = pairs.filter("low_a != low_b or low_a != high_a or low_b != high_b")
    return different.select("a", "b", "low_a", "low_b", "shingles_a", "shingles_b").mapInArrow(run, "node bigint, low bigint, other bigint, start int, end int")


def rarest_shingles(nodes: DataFrame, similarity: float) -> DataFrame:
    """(node, low, shingle, open): the rarest shingles of each passage of every stretch (node, low, shingles, done).

    All stretches order their shingles alike, by a frequency counted in a table of fixed size and then by hash; those that
    occur nowhere else come first. Of n shingles two near-duplicate passages share at least m, so they share one of the first
    n - m + 1 of both. `open` tells whether the shingle is among the rarest of a passage that isn't wholly within the spans `done`.
    """
    leading = PASSAGE - shared_by(similarity)

    def slots(values: np.ndarray) -> np.ndarray:
        return (values % np.uint64(FREQUENCIES)).astype(np.int64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(FREQUENCIES, dtype=np.int64)
        for batch in batches:
            total += np.bincount(slots(laid_out(batch.column("shingles"))[0]), minlength=FREQUENCIES)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["slot", "n"])

    counted = nodes.select("shingles").mapInArrow(count, "slot bigint, n bigint").groupBy("slot").agg(F.sum("n").alias("n")).orderBy("n", "slot").toArrow()
    rank = np.zeros(FREQUENCIES, dtype=np.uint64)
    rank[counted["slot"].to_numpy()] = np.arange(1, len(counted) + 1)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, row = laid_out(batch.column("shingles"))
            keys = np.where(values == 0, np.uint64(0), (rank[slots(values)] << np.uint64(44)) | (mix(values) >> np.uint64(20)))
            passages = np.lib.stride_tricks.sliding_window_view(keys, PASSAGE)
            last = np.concatenate([np.partition(passages[i : i + PASSAGES_AT_ONCE], leading, axis=1)[:, leading] for i in range(0, len(passages), PASSAGES_AT_ONCE)])
            last[~within_rows(row)] = 0
            missing, starts = np.ones(len(values), dtype=np.int64), np.searchsorted(row, np.arange(len(batch)))
            for start, spans in zip(starts.tolist(), batch.column("done").to_pylist(), strict=True):
                for span in spans or ():
                    missing[start + span["start"] : start + span["end"]] = 0
            sums = np.concatenate([[0], np.cumsum(missing)])
            unfound = np.where(sums[PASSAGE:] > sums[:-PASSAGE], last, np.uint64(0))
            around = np.zeros(PASSAGE - 1, dtype=np.uint64)
            bound, open_bound = (sliding(np.concatenate([around, x, around]), PASSAGE, np.maximum) for x in (last, unfound))
            chosen = np.flatnonzero((keys <= bound) & (values != 0))
            ids = (batch.column(c).take(pa.array(row[chosen])) for c in ("node", "low"))
            yield pa.RecordBatch.from_arrays([*ids, pa.array(values[chosen].view(np.int64)), pa.array((keys <= open_bound)[chosen])], ["node", "low", "shingle", "open"])

    picked = nodes.select("node", "low", "shingles", "done").mapInArrow(pick, "node bigint, low bigint, shingle bigint, open boolean")
    return picked.groupBy("node", "low", "shingle").agg(F.max("open").alias("open"))


def missing_pairs(rare: DataFrame, classes: DataFrame) -> DataFrame:
    """(a, b): all pairs of stretches that share one of their rarest shingles and may add a link or a passage.

    Those are pairs in different classes by (node, component), and pairs of which one has the shingle in a passage not found yet.
    """
    placed = rare.join(classes.select(F.col("node").alias("low"), "component"), "low", "left").select("node", "shingle", "open", F.coalesce("component", "low").alias("class"))
    counted = placed.groupBy("shingle", "class").agg(F.count("*").alias("n"), F.max("open").alias("open")).groupBy("shingle")
    mixed = counted.agg(F.max(F.struct("n", "class"))["class"].alias("largest"), F.sum("n").alias("n"), F.count("*").alias("classes"), F.max("open").alias("open"))
    members = placed.join(mixed.filter("n > 1 and (classes > 1 or open)").select("shingle", "largest"), "shingle").withColumn("active", F.expr("open or class != largest"))
    once = F.expr("x.shingle = y.shingle and x.node != y.node and (x.node < y.node or not y.active) and (x.open or y.open or x.class != y.class)")
    pairs = members.filter("active").alias("x").join(members.alias("y"), once)
    return pairs.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct()


def near_duplicate_passages(documents: DataFrame, similarity: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, class_id, n_links, n_repeated and passages.

    A passage of at least fifty words is a near-duplicate if it shares five-word shingles with another text's at a
    Jaccard similarity of `similarity` or more. `passages` lists the maximal ones as (start, end) in words and
    n_repeated counts their words. Documents with a near-duplicate passage in common are linked, and classes are closed
    under links: class_id is the smallest ID of the class, and n_links counts the other documents in it, which are those
    that links lead to. No pair is left out that would join two classes or add a passage; other pairs needn't be compared,
    so the work doesn't grow with the square of the copies of a passage. Null texts and those of fewer than
    fifty words have no passages, and a text isn't compared with itself. IDs are taken to be unique and not null.
    """
    spark = documents.sparkSession
    work = Workspace(spark, "repeated-passages")
    texts = documents.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    repeated = work.save(all_shingles(texts).groupBy("shingle").count().filter("count > 1").select("shingle"))
    bitmap = spark.sparkContext.broadcast(bitmap_of(repeated, 1 << min(max(repeated.count().bit_length() - 2, 16), 22)))
    work.drop(repeated)
    stretches = work.save(repeated_stretches(texts, bitmap, similarity).withColumn("node", F.xxhash64("shingles")))
    nodes = work.save(stretches.groupBy("node").agg(F.min("id").alias("low"), F.max("id").alias("high"), F.first("shingles").alias("shingles")))
    held = work.save(stretches.select("id", "first", "node"))
    work.drop(stretches)

    copies = nodes.filter("low < high").select("node", F.lit(0).alias("start"), (F.octet_length("shingles") / 8).cast("int").alias("end"))
    compared = work.save(meeting_pairs(work.save(windows(nodes)), work))
    found = work.save(shared_passages(compared, nodes, similarity))
    copied = held.join(nodes.filter("low < high").select("node", "low"), "node").select(F.col("id").alias("a"), F.col("low").alias("b"))
    classes = work.save(connected_components(copied.unionByName(found.select(F.col("low").alias("a"), F.col("other").alias("b"))), work))

    spans = merged_spans(F.collect_set(F.struct("start", "end")))
    done = copies.unionByName(found.select("node", "start", "end")).groupBy("node").agg(spans.alias("done"))
    rare = work.save(rarest_shingles(nodes.join(done, "node", "left"), similarity))
    missing = work.save(missing_pairs(rare, classes).join(compared, ["a", "b"], "left_anti"))
    more = work.save(shared_passages(missing, nodes, similarity))
    links = classes.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(more.select(F.col("low").alias("a"), F.col("other").alias("b")))
    classes = work.save(connected_components(links, work))

    all_found = copies.unionByName(found.select("node", "start", "end")).unionByName(more.select("node", "start", "end")).distinct()
    placed = held.join(all_found, "node").select("id", F.struct((F.col("first") + F.col("start")).alias("start"), (F.col("first") + F.col("end") + SHINGLE - 1).alias("end")).alias("span"))
    passages = placed.groupBy("id").agg(merged_spans(F.collect_set("span")).alias("passages"))
    sizes = classes.groupBy("component").agg((F.count("*") - 1).alias("n_links"))
    return texts.select("id").join(passages, "id", "left").join(classes.join(sizes, "component"), F.col("id") == F.col("node"), "left").select(
        F.col("id").alias("doc_id"), F.coalesce("component", "id").alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        F.coalesce(covered("passages"), F.lit(0)).cast("bigint").alias("n_repeated"), F.coalesce("passages", F.expr(f"cast(array() as {SPANS})")).alias("passages"),
    )
