"""Near-duplicate documents by order MinHash.

For the sketches, a text's shingles (runs of five words) are labelled with their occurrence number, so repeats count.
Each of several sketches takes the shingles with the smallest hashes and keeps them in text order. Two texts with an
equal sketch are candidates; an alignment of their shingles, without the labels, decides. Equal texts are folded into
one first. In a large group of equal sketches a few comparisons join most texts; then all pairs are considered that are
still in different classes.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridemart.llm.components import connected_components
from ridemart.llm.hashing import LETTERS_AND_DIGITS, Words, grams, mix, slices
from ridemart.llm.storage import Workspace, broadcast_if_fits

SHINGLE = 5
SKETCHES = 16
SHINGLES_PER_SKETCH = 3
FREQUENCIES = 1 << 18
#: 64-bit numbers in a text's fingerprint. With 16 of them the comparison of a pair is so long an expression that it runs far slower.
FINGERPRINT = 8
#: Members of a bucket that one task compares with the others.
BLOCK = 1 << 10
#: Shingles of one text that are aligned with all of the other's at a time.
ALIGNED = 1 << 14
SEEDS = np.random.Generator(np.random.PCG64(5)).integers(1, 1 << 63, SKETCHES, dtype=np.uint64) | np.uint64(1)


def shingles(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of every row's shingles and the row of each; a row of one to four words has one shingle of all of them."""
    counts, hashes = words.counts, words.hashes
    row_of = np.repeat(np.arange(len(counts)), counts)
    runs = grams(hashes, SHINGLE)
    whole = row_of[: len(runs)] == row_of[SHINGLE - 1 :] if len(runs) else np.zeros(0, dtype=bool)
    rows, values, places = row_of[: len(runs)][whole], runs[whole], np.flatnonzero(whole)
    for width in range(1, SHINGLE):
        short = np.flatnonzero(counts == width)
        if len(short):
            rows = np.concatenate([rows, short])
            values = np.concatenate([values, grams(hashes, width)[words.bounds[short]]])
            places = np.concatenate([places, words.bounds[short]])
    order = np.argsort(places)
    return values[order], rows[order]


def labelled_shingles(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Every row's shingles, hashed together with their occurrence number in the row, and the rows' bounds."""
    values, rows = shingles(words)
    return labelled(values, rows), np.searchsorted(rows, np.arange(len(words.counts) + 1))


def labelled(values: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Shingles hashed together with their occurrence number in the row."""
    keyed = mix(values + rows.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keyed, kind="stable")
    new = np.ones(len(keyed), dtype=bool)
    new[1:] = keyed[order][1:] != keyed[order][:-1]
    place = np.arange(len(keyed))
    occurrence = np.zeros(len(keyed), dtype=np.uint64)
    occurrence[order] = place - np.maximum.accumulate(np.where(new, place, 0))
    return mix(values ^ (occurrence * np.uint64(0xC2B2AE3D27D4EB4F)))


def sketch(shingles: np.ndarray) -> np.ndarray:
    """One hash per sketch: of its smallest shingles, in text order."""
    out = np.zeros(SKETCHES, dtype=np.uint64)
    keep = min(SHINGLES_PER_SKETCH, len(shingles))
    step = max(1, (1 << 20) // len(shingles))
    for first in range(0, SKETCHES, step):
        seeds = SEEDS[first : first + step, None]
        values = (shingles ^ (seeds >> np.uint64(7))) * seeds
        values ^= values >> np.uint64(29)
        values *= np.uint64(0xD6E8FEB86659FD93)
        picked = np.sort(np.argpartition(values, keep - 1, axis=1)[:, :keep], axis=1) if keep < len(shingles) else np.tile(np.arange(keep), (len(seeds), 1))
        chosen = shingles[picked]
        total = np.zeros(len(seeds), dtype=np.uint64)
        for i in range(keep):
            total = total * np.uint64(0x9E3779B97F4A7C15) + chosen[:, i]
        out[first : first + step] = mix(total + np.arange(first, first + len(seeds)).astype(np.uint64))
    return out


def sketched(texts: DataFrame) -> DataFrame:
    """(id, same, size, sketches) per row of (id, same, text): its number of shingles, and no sketches if it has none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column("text")):
                shingles, bounds = labelled_shingles(part.words(LETTERS_AND_DIGITS))
                found = [sketch(shingles[a:b]) for a, b in zip(bounds, bounds[1:], strict=False) if b > a]
                counts = np.diff(bounds)
                sizes = np.where(counts > 0, SKETCHES, 0)
                values = np.concatenate(found).view(np.int64) if found else np.zeros(0, dtype=np.int64)
                lists = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32), pa.array(values))
                own = batch.slice(part.first, len(part))
                yield pa.RecordBatch.from_arrays([own.column("id"), own.column("same"), pa.array(counts), lists], ["id", "same", "size", "sketches"])

    return texts.mapInArrow(run, "id bigint, same binary, size bigint, sketches array<bigint>")


def common_order(a: np.ndarray, b: np.ndarray) -> int:
    """How many values the longest sequence has that both hold in the same order, repeats included.

    A bit for each value of `b` is unset where the sequence grows, and one addition updates the bits of a whole block;
    `carry` takes what goes from each block to the next.
    """
    a, b = a[np.isin(a, b)].tolist(), b[np.isin(b, a)].tolist()
    carry, length = bytearray(len(a)), 0
    for start in range(0, len(b), ALIGNED):
        block = b[start : start + ALIGNED]
        places: dict[int, bytearray | int] = {}
        for i, value in enumerate(block):
            places.setdefault(value, bytearray(len(block) // 8 + 1))[i >> 3] |= 1 << (i & 7)
        places = {value: int.from_bytes(bits, "little") for value, bits in places.items()}
        full = (1 << len(block)) - 1
        free = full
        for i, value in enumerate(a):
            met = free & places.get(value, 0)
            total = free + met + carry[i]
            carry[i] = total >> len(block)
            free = (total & full) | (free ^ met)
        length += len(block) - free.bit_count()
    return length


def aligned(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], similarity: float) -> bool:
    """Whether the shingles that both texts hold in the same order are at least `similarity` of all their shingles.

    Each text comes as its shingles and the labelled ones. Labelled shingles match one to one, which is quick. Their
    number bounds the result from above, and those in the same order bound it from below. Only where a text repeats
    itself can the two differ from the result; then the shingles are aligned without labels.
    """
    (plain_a, a), (plain_b, b) = a, b
    needed = similarity / (1 + similarity) * (len(a) + len(b))
    if min(len(a), len(b)) < needed - 1e-9:
        return False
    _, in_a, in_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    if len(in_a) < needed - 1e-9:
        return False
    band = len(a) + len(b) - 2 * needed
    near = np.abs(in_a - in_b) <= band + 1e-9  # matches further apart leave too many shingles over
    matched = in_b[near][np.argsort(in_a[near])]
    if len(matched) >= needed - 1e-9:
        if np.all(matched[1:] > matched[:-1]):
            return True
        ends: list[int] = []
        for place in matched.tolist():  # the longest rising run of places is the longest common order
            at = bisect_left(ends, place)
            ends[at : at + 1] = [place]
        if len(ends) >= needed - 1e-9:
            return True
    repeats = any(len(np.unique(plain)) < len(plain) for plain in (plain_a, plain_b))
    return repeats and common_order(plain_a, plain_b) >= needed - 1e-9


def verified(pairs: DataFrame, similarity: float) -> DataFrame:
    """The (a, b) of those rows (a, b, text_a, text_b) whose texts align."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = np.zeros(len(batch), dtype=bool)
            for start in range(0, len(batch), 128):
                part = batch.slice(start, 128)
                sides = (shingles_of(part.column(name)) for name in ("text_a", "text_b"))
                keep[start : start + len(part)] = [aligned(a, b, similarity) for a, b in zip(*sides, strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    return pairs.mapInArrow(run, "a bigint, b bigint")


def partners(members: DataFrame) -> DataFrame:
    """(bucket, least, others): five members that the whole bucket of (id, size, bucket) agrees on, the one of the smallest ID apart.

    The others have the largest ID and the shortest text, and two are picked by hash.
    """
    first, second = (F.min(F.struct(F.xxhash64(F.lit(seed), "id"), "id")) for seed in (1, 2))
    shared = members.groupBy("bucket").agg(
        F.min("id").alias("least"), F.max("id").alias("p1"), first["id"].alias("p2"), second["id"].alias("p3"), F.min(F.struct("size", "id"))["id"].alias("p4")
    ).filter("least != p1")
    return shared.select("bucket", "least", F.array_distinct(F.array("p1", "p2", "p3", "p4")).alias("others"))


def candidate_pairs(members: DataFrame, others: DataFrame) -> DataFrame:
    """Distinct pairs (a, b), a > b, of each member (id, bucket) with the one named for its bucket in (bucket, other).

    They join most of a bucket's texts at little cost; `crossing_pairs` has all pairs that they leave apart.
    """
    pairs = members.join(others, "bucket").filter("id != other")
    return pairs.select(F.greatest("id", "other").alias("a"), F.least("id", "other").alias("b")).distinct()


def still_apart(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """Those of the pairs (a, b) that differ in class by (node, component); a text that has no link is its own class."""
    for side in "ab":
        pairs = pairs.join(classes.select(F.col("node").alias(side), F.col("component").alias(f"class_{side}")), side, "left")
    return pairs.filter(F.coalesce("class_a", "a") != F.coalesce("class_b", "b")).select("a", "b")


def classed(members: DataFrame, classes: DataFrame) -> DataFrame:
    """The members with their class by (node, component); one that has no link is its own class."""
    placed = members.join(classes.withColumnRenamed("node", "id"), "id", "left")
    return placed.withColumn("class", F.coalesce("component", "id")).drop("component")


def fingerprints(texts: DataFrame) -> DataFrame:
    """(id, bits) per row of (id, text): each shingle flips one bit, so two texts differ in at least as many shingles as bits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = 64 * FINGERPRINT
        for batch in batches:
            for part in slices(batch.column("text")):
                shingles, bounds = labelled_shingles(part.words(LETTERS_AND_DIGITS))
                places = (shingles % np.uint64(width)).astype(np.int64)
                flips = [np.bincount(places[a:b], minlength=width) & 1 for a, b in zip(bounds, bounds[1:], strict=False)]
                bits = np.packbits(np.concatenate(flips).astype(np.uint8)).view(np.int64)
                lists = pa.ListArray.from_arrays(np.arange(0, len(bits) + 1, FINGERPRINT, dtype=np.int32), pa.array(bits))
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(part.first, len(part)), lists], ["id", "bits"])

    return texts.select("id", "text").mapInArrow(run, "id bigint, bits array<bigint>")


def crossing_pairs(members: DataFrame, prints: DataFrame, similarity: float) -> DataFrame:
    """(a, b, class_a, class_b): all pairs of each bucket's members that differ in class.

    Members are (id, class, size, bucket, own, before), see `rarest_shingles`. Only pairs whose fingerprints differ in more
    bits than similar texts can are left out. Two texts that share many buckets in a row meet in the first of them: in the
    others they agree on the bucket before, too. The largest class of a bucket isn't paired with itself, and a large bucket is dealt to several tasks.
    """
    counted = members.groupBy("bucket", "class").count().groupBy("bucket")
    mixed = counted.agg(F.max(F.struct("count", "class"))["class"].alias("largest"), F.sum("count").alias("n"), F.count("*").alias("classes"))
    mixed = mixed.filter("classes > 1").select("bucket", "largest", F.ceil(F.col("n") / BLOCK).alias("blocks"))
    placed = members.join(mixed, "bucket").join(broadcast_if_fits(prints, 8 * FINGERPRINT + 24), "id")
    all_of_them = placed.withColumn("block", F.pmod(F.xxhash64("id"), "blocks")).alias("y")
    smaller = placed.filter("class != largest").withColumn("block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1))).alias("x")
    apart = F.expr(" + ".join(f"bit_count(x.bits[{i}] ^ y.bits[{i}])" for i in range(FINGERPRINT)))
    once = F.expr("x.bucket = y.bucket and x.block = y.block and x.class != y.class and (y.class = y.largest or x.id > y.id)")
    anew = F.expr("(x.own or y.own) and coalesce(x.before != y.before, true)")
    near = apart <= (1 - similarity) / (1 + similarity) * (F.col("x.size") + F.col("y.size")) + 1e-6
    return smaller.join(all_of_them, once & anew & near).select(
        F.greatest("x.id", "y.id").alias("a"), F.least("x.id", "y.id").alias("b"),
        F.greatest("x.class", "y.class").alias("class_a"), F.least("x.class", "y.class").alias("class_b"),
    )


def in_mixed_buckets(members: DataFrame) -> DataFrame:
    """The IDs of those members (id, class, bucket) in a bucket of several classes.

    Buckets of up to three members don't count: all their pairs are among the candidates already.
    """
    mixed = members.groupBy("bucket").agg(F.count("*").alias("n"), F.min("class").alias("low"), F.max("class").alias("high"))
    return members.join(mixed.filter("n > 3 and low != high").select("bucket"), "bucket").select("id").distinct()


def shingles_of(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The shingles of each text in turn, plain and labelled."""
    for part in slices(column):
        values, rows = shingles(part.words(LETTERS_AND_DIGITS))
        bounds, marked = np.searchsorted(rows, np.arange(len(part) + 1)), labelled(values, rows)
        yield from ((values[a:b], marked[a:b]) for a, b in zip(bounds, bounds[1:], strict=False))


def rarest_shingles(texts: DataFrame, similarity: float) -> DataFrame:
    """(id, size, bucket, own, before): each text (id, text) in two buckets per shingle among its rarest.

    All texts order their shingles alike, by a frequency counted in a table of fixed size and then by hash. Of n shingles
    a similar text holds at least `similarity` * n, so it holds one of the first n - similarity * n + 1; and since the
    same is true of the other text, the two share one of them. A shingle's texts are parted into bands of length, each
    `1 / similarity` times as long as the one before, and a text also goes into the band after its own: similar texts
    are in the same band or in neighbouring ones. `own` tells a text's own band from the one after it, and `before` is
    the text's bucket in the same band for the next rarer shingle, null for the rarest.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(FREQUENCIES, dtype=np.int64)
        for batch in batches:
            for part in slices(batch.column("text")):
                shingles, _ = labelled_shingles(part.words(LETTERS_AND_DIGITS))
                total += np.bincount((shingles % np.uint64(FREQUENCIES)).astype(np.int64), minlength=FREQUENCIES)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["slot", "n"])

    counted = texts.select("text").mapInArrow(count, "slot bigint, n bigint").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    frequency = np.zeros(FREQUENCIES, dtype=np.int64)
    frequency[counted["slot"].to_numpy()] = counted["n"].to_numpy()
    step = max(-log(similarity), 1e-9)

    def rarest(shingles: np.ndarray) -> np.ndarray:
        """A row of buckets for the text's own band and one for the band after it, rarest shingles first."""
        if not len(shingles):
            return np.zeros((2, 0), dtype=np.uint64)
        order = np.lexsort((shingles, frequency[(shingles % np.uint64(FREQUENCIES)).astype(np.int64)]))
        kept = shingles[order[: len(shingles) - ceil(similarity * len(shingles) - 1e-9) + 1]]
        band = int(log(len(shingles)) / step + 1e-9)
        return np.stack([mix(kept + np.uint64(band)), mix(kept + np.uint64(band + 1))])

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column("text")):
                shingles, bounds = labelled_shingles(part.words(LETTERS_AND_DIGITS))
                kept = [rarest(shingles[a:b]) for a, b in zip(bounds, bounds[1:], strict=False)]
                rows = np.repeat(np.arange(len(part)), [k.size for k in kept])
                own = np.concatenate([np.repeat([True, False], k.shape[1]) for k in kept])
                place = np.concatenate([np.tile(np.arange(k.shape[1]), 2) for k in kept])
                found = np.concatenate([k.ravel() for k in kept]).view(np.int64)
                ids = batch.column("id").slice(part.first, len(part)).take(pa.array(rows))
                columns = [ids, pa.array(np.diff(bounds)[rows]), pa.array(found), pa.array(own), pa.array(np.roll(found, 1), mask=place == 0)]
                yield pa.RecordBatch.from_arrays(columns, ["id", "size", "bucket", "own", "before"])

    return texts.select("id", "text").mapInArrow(pick, "id bigint, size bigint, bucket bigint, own boolean, before bigint")


def linked(pairs: DataFrame, texts: DataFrame, similarity: float, work: Workspace) -> DataFrame:
    """Those of the pairs (a, b) whose texts align."""
    pairs = work.save(pairs)
    members = work.save(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct())
    involved = work.save(texts.join(broadcast_if_fits(members, 16), "id"))
    right = pairs.join(involved.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
    both = right.join(involved.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
    return verified(both.select("a", "b", "text_a", "text_b"), similarity)


def merged(classes: DataFrame, links: DataFrame, work: Workspace) -> DataFrame:
    """The classes (node, component) after further links (a, b)."""
    return connected_components(classes.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(links), work)


def near_duplicate_classes(
    documents: DataFrame, similarity: float = 0.8, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """One row per document: doc_id and class_id, the smallest ID among all documents it is linked to.

    Two texts are linked if the five-word shingles that they share in the same order are at least `similarity` of
    the shingles of both together (a Jaccard similarity that respects order and repeats). Classes are closed under
    links. Texts of fewer than five words are linked only if their words are equal. Null, empty and wordless
    texts stay alone, however many there are. IDs are taken to be unique and not null.

    Two texts at a similarity of 0.8 share one of the 16 sketches with a probability above 0.9999, and about eight on
    average. Within a group of equal sketches each text is first compared with the one of the smallest ID, then with up to
    four others that the whole group agrees on, unless they are in one class by then. Where a group still holds several classes then (texts around a common passage), its members are grouped anew
    by their rarest shingles, of which similar texts share at least one, and no pair of different classes is left out: first
    one pair of each two classes is compared, then all pairs that are still apart.
    """
    work = Workspace(documents.sparkSession, "near-duplicates")
    texts = documents.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    keyed = work.save(sketched(texts.select("id", F.unhex(F.md5(F.coalesce("text", F.lit("")).cast("binary"))).alias("same"), "text")))
    worded = keyed.filter(F.size("sketches") > 0)

    copies = work.save(worded.groupBy("same").agg(F.min("id").alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n"))
    copied = work.save(worded.select("id", "same").join(broadcast_if_fits(copies, 48), "same").filter("id != first").select("id", "first").distinct())
    distinct = worded.join(copied, "id", "left_anti").select("id", "size", F.posexplode("sketches").alias("number", "value"))
    buckets = work.save(distinct.select("id", "size", F.xxhash64("number", "value").alias("bucket")))

    agreed = work.save(partners(buckets))
    classes = connected_components(linked(candidate_pairs(buckets, agreed.select("bucket", F.col("least").alias("other"))), texts, similarity, work), work)
    others = candidate_pairs(buckets, agreed.select("bucket", F.explode("others").alias("other")))
    classes = merged(classes, linked(still_apart(others, classes), texts, similarity, work), work)
    rest = work.save(in_mixed_buckets(classed(buckets, classes)))
    rest = work.save(texts.join(broadcast_if_fits(rest, 16), "id"))
    rare, prints = work.save(rarest_shingles(rest, similarity)), work.save(fingerprints(rest))
    one_each = crossing_pairs(classed(rare, classes), prints, similarity).groupBy("class_a", "class_b").agg(F.first("a").alias("a"), F.first("b").alias("b"))
    classes = merged(classes, linked(one_each.select("a", "b"), rest, similarity, work), work)
    apart = crossing_pairs(classed(rare, classes), prints, similarity).select("a", "b").distinct()
    classes = merged(classes, linked(apart, rest, similarity, work), work)

    placed = keyed.select("id").join(copied, "id", "left").select("id", F.coalesce("first", "id").alias("node"))
    return placed.join(classes, "node", "left").select(F.col("id").alias("doc_id"), F.coalesce("component", "node").alias("class_id"))
