"""Removal of long byte strings that occur more than once.

Only some suffixes are indexed: of every 200-byte string the one that starts at its 32 bytes with the smallest
hash. Equal strings choose the same suffix, so repeats always meet in the index, which holds one suffix for about
85 bytes. Documents come in batches. A batch's suffixes, as sorted hashes, are joined with the levels at hand; then
levels that cover equally many batches merge. Suffixes met twice are candidates, and the strings around them are
compared in full. What is found grows with the corpus, so texts meet it in sorted joins and never through a broadcast.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridemart.llm.hashing import Texts, prefix_sums, slices, sliding, span_hashes
from ridemart.llm.storage import Workspace, broadcast_if_fits

LENGTH = 200
ANCHOR = 32
PLACE_BITS = np.uint64(28)
BATCHES = 4
#: Most different surroundings of one suffix that a task compares by itself.
GATHERED = 4096
#: Rows turned into Python objects at a time.
ROWS = 64


def stretches(texts: Texts) -> tuple[np.ndarray, ...]:
    """Runs of consecutive strings that choose the same suffix, as (row, key, around, first, last, again).

    `key` is the hash of the chosen 32 bytes, `around` that of all bytes the strings cover, `first` and `last` the
    starts of the first and last string in the row. `again` marks a run that the next one of the row repeats.
    """
    data, bounds = texts.data, texts.bounds
    n = len(data) - LENGTH + 1
    if n <= 0:
        return tuple(np.zeros(0, dtype=np.int64) for _ in range(6))
    sums = prefix_sums(data)
    at = np.arange(len(data) - ANCHOR + 1)
    grams = span_hashes(sums, at, at + ANCHOR)
    low = (np.uint64(1) << PLACE_BITS) - np.uint64(1)
    chosen = (sliding((grams & ~low) | at.astype(np.uint64), LENGTH - ANCHOR + 1) & low).astype(np.int64)
    inside = np.ones(n + 1, dtype=bool)
    inside[n] = False
    for end in bounds[1:-1]:
        inside[max(end - LENGTH + 1, 0) : min(end, n)] = False
    new = np.ones(n + 1, dtype=bool)
    new[1:n] = (chosen[1:] != chosen[:-1]) | ~inside[: n - 1]
    first = np.flatnonzero(new[:n] & inside[:n])
    last = np.flatnonzero(inside[:n] & (new[1:] | ~inside[1:]))
    key, around = grams[chosen[first]], span_hashes(sums, first, last + LENGTH)
    row = np.searchsorted(bounds, first, side="right") - 1
    same = np.zeros(len(first) + 1, dtype=bool)
    same[1:-1] = (key[1:] == key[:-1]) & (around[1:] == around[:-1]) & (row[1:] == row[:-1])
    keep = ~same[:-1]
    group_end = np.flatnonzero(~same[1:])
    return row[keep], key[keep], around[keep], (first - bounds[row])[keep], (last - bounds[row])[group_end], same[1:][keep]


def in_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(start, ROWS) for batch in batches for start in range(0, len(batch), ROWS))


def index(documents: DataFrame) -> DataFrame:
    """(batch, id, key, around, first, last, again): the chosen suffixes of every row of (id, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column("text")):
                row, key, around, first, last, again = stretches(texts)
                own = batch.slice(texts.first, len(texts)).select(["batch", "id"]).take(pa.array(row))
                columns = [pa.array(key.view(np.int64)), pa.array(around.view(np.int64)), pa.array(first.astype(np.int32)), pa.array(last.astype(np.int32)), pa.array(again.astype(bool))]
                yield pa.RecordBatch.from_arrays([*own.columns, *columns], ["batch", "id", "key", "around", "first", "last", "again"])

    numbered = documents.select(F.pmod(F.xxhash64("id"), F.lit(BATCHES)).cast("int").alias("batch"), "id", "text")
    return numbered.mapInArrow(run, "batch int, id bigint, key bigint, around bigint, first int, last int, again boolean")


def repeated_suffixes(suffixes: DataFrame, work: Workspace) -> DataFrame:
    """(key) of every suffix met more than once, found batch by batch against the family of arrays."""
    levels: list[tuple[int, DataFrame]] = []
    found = []
    for number in range(BATCHES):
        own = suffixes.filter(F.col("batch") == number)
        array = work.save(own.groupBy("key").agg(((F.count("*") > 1) | F.bool_or("again")).alias("twice")).sortWithinPartitions("key"))
        found.append(array.filter("twice").select("key"))
        found += [work.save(array.select("key").join(level, "key")) for _, level in levels]
        levels.append((1, array.select("key")))
        while number < BATCHES - 1 and len(levels) > 1 and levels[-1][0] == levels[-2][0]:
            (size, right), (_, left) = levels.pop(), levels.pop()
            levels.append((2 * size, work.save(left.unionByName(right).distinct().sortWithinPartitions("key"))))
    keys = found[0]
    for more in found[1:]:
        keys = keys.unionByName(more)
    return work.save(keys.distinct())


def surroundings(documents: DataFrame, runs: DataFrame) -> DataFrame:
    """The bytes of (id, runs) cut out of the documents: (key, id, first, single, bytes), or string by string.

    A run marked `many` gives a row (key, id, first, single, string, place) per string instead of its bytes.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            out: dict[str, list] = {name: [] for name in ("key", "id", "first", "single", "bytes", "string", "place")}
            for id_, text, spans in zip(*(batch.column(name).to_pylist() for name in ("id", "text", "runs")), strict=True):
                for span in spans:
                    cut = text[span["first"] : span["last"] + LENGTH]
                    if len(cut) < LENGTH:  # another text under the same ID
                        continue
                    places = [None]
                    if span["many"]:
                        data = np.frombuffer(cut, dtype=np.uint8)
                        places = np.arange(len(data) - LENGTH + 1)
                        out["string"] += span_hashes(prefix_sums(data), places, places + LENGTH).view(np.int64).tolist()
                    else:
                        out["string"].append(None)
                    n = len(places)
                    out["place"] += list(places)
                    out["bytes"] += [None if span["many"] else cut] * n
                    for name, value in (("key", span["key"]), ("id", id_), ("first", span["first"]), ("single", span["single"])):
                        out[name] += [value] * n
            kinds = (pa.int64(), pa.int64(), pa.int32(), pa.bool_(), pa.binary(), pa.int64(), pa.int32())
            yield pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(out.values(), kinds, strict=True)], list(out))

    cut = documents.select("id", F.col("text").cast("binary").alias("text")).join(runs, "id")
    return cut.mapInArrow(run, "key bigint, id bigint, first int, single boolean, bytes binary, string bigint, place int")


def compare(around: DataFrame) -> DataFrame:
    """(id, start, end) of the repeated strings in single surroundings; rows (key, id, first, single, bytes) come sorted by key."""

    def spans(batch: pa.Table) -> pa.RecordBatch:
        (texts,) = slices(batch.column("bytes").cast(pa.large_binary()), 1 << 40)
        sizes = np.diff(texts.bounds) - LENGTH + 1
        row = np.repeat(np.arange(len(texts)), sizes)
        place = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        at = texts.bounds[row] + place
        key = batch.column("key").to_numpy().view(np.uint64)[row]
        strings = span_hashes(prefix_sums(texts.data), at, at + LENGTH) ^ (key * np.uint64(0x9E3779B97F4A7C15))
        _, which, count = np.unique(strings, return_inverse=True, return_counts=True)
        hit = (count[which] > 1) & batch.column("single").to_numpy(zero_copy_only=False)[row]
        row, place = row[hit], place[hit]
        new = np.ones(len(row) + 1, dtype=bool)
        new[1:-1] = (row[1:] != row[:-1]) | (place[1:] != place[:-1] + 1)
        begin, end = np.flatnonzero(new[:-1]), np.flatnonzero(new[1:])
        first = batch.column("first").to_numpy()[row[begin]]
        return pa.RecordBatch.from_arrays(
            [pa.array(batch.column("id").to_numpy()[row[begin]]), pa.array((first + place[begin]).astype(np.int32)), pa.array((first + place[end] + LENGTH).astype(np.int32))],
            ["id", "start", "end"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            for begin in range(0, len(batch), 2048):
                table = pa.Table.from_batches([batch.slice(begin, 2048)])
                table = pa.concat_tables([held, table]) if held else table
                keys = table.column("key").to_numpy()
                whole = int(np.searchsorted(keys, keys[-1]))  # the last suffix may go on in the next rows
                held = table.slice(whole)
                if whole:
                    yield spans(table.slice(0, whole).combine_chunks())
        if held:
            yield spans(held.combine_chunks())

    return around.select("key", "id", "first", "single", "bytes").mapInArrow(run, "id bigint, start int, end int")


def repeated_spans(documents: DataFrame, work: Workspace) -> DataFrame:
    """(id, spans) of the rows of (id, text) with repeated strings; spans may touch and overlap."""
    suffixes = work.save(index(documents))
    keys = repeated_suffixes(suffixes, work)
    met = work.save(suffixes.join(broadcast_if_fits(keys, 16), "key").drop("batch"))
    work.drop(suffixes)

    # Strings around a suffix that are equal as a whole are repeated throughout.
    kinds = work.save(
        met.groupBy("key", "around").agg(((F.count("*") > 1) | F.bool_or("again")).alias("whole"), F.min(F.struct("id", "first", "last")).alias("run"))
    )
    whole = met.join(kinds.filter("whole").select("key", "around"), ["key", "around"], "left_semi").select("id", F.col("first").alias("start"), (F.col("last") + LENGTH).alias("end"))

    # Other strings around a suffix may still agree in part.
    several = kinds.groupBy("key").agg(F.count("*").alias("n"), F.bool_and("whole").alias("done")).filter("n > 1 and not done")
    partly = kinds.join(several, "key").select("run.id", F.struct("key", "run.first", "run.last", (~F.col("whole")).alias("single"), (F.col("n") > GATHERED).alias("many")).alias("run"))
    runs = work.save(partly.groupBy("id").agg(F.collect_list("run").alias("runs")))
    around = work.save(surroundings(documents, runs.hint("merge")))
    few = compare(around.filter("bytes is not null").repartition("key").sortWithinPartitions("key"))
    strings = around.filter("string is not null")
    common = strings.groupBy("key", "string").count().filter("count > 1").drop("count")
    start = F.col("first") + F.col("place")
    many = strings.filter("single").join(common, ["key", "string"], "left_semi").select("id", start.alias("start"), (start + LENGTH).alias("end"))
    return work.save(whole.unionByName(few).unionByName(many).groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("spans")))


def remove_repeats(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", whole_characters: bool = False) -> DataFrame:
    """The documents with n_bytes, n_removed, n_spans, and `kept`, the bytes that remain of the text, for the text.

    Removed is every byte covered by a 200-byte string of the same text that also starts anywhere else, in this or
    another document; overlapping occurrences count, and all of them go. Matches never cross documents. n_spans
    counts maximal removed runs. With `whole_characters`, characters cut in two are dropped from `kept` as well.
    A null text counts as empty; texts under 200 bytes stay whole, and so do rows without an ID. IDs are taken to
    be unique. Columns of the four new names are replaced.
    """
    work = Workspace(documents.sparkSession, "repeated-bytes")
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = repeated_spans(documents.select(F.col(id_col).cast("bigint").alias("id"), text.alias("text")), work)
    others = [c for c in documents.columns if c not in (text_col, "n_bytes", "n_removed", "n_spans", "kept")]
    carried = documents.select(F.struct(*others).alias("row"), F.col(id_col).cast("bigint").alias("id"), text.cast("binary").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            rows = []
            for text, spans in zip(batch.column("text"), batch.column("spans").to_pylist(), strict=True):
                text, kept, done, removed, n = text.as_py(), [], 0, 0, 0
                for start, end in sorted((span["start"], min(span["end"], len(text))) for span in spans or ()):
                    if start > done or not n:
                        kept.append(text[done:start])
                        n, removed, done = n + 1, removed + end - start, end
                    elif end > done:
                        removed, done = removed + end - done, end
                rest = b"".join([*kept, text[done:]])
                rows.append((len(text), removed, n, rest.decode(errors="ignore").encode() if whole_characters else rest))
            columns = zip(*rows, strict=True) if rows else ((),) * 4
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("row"), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))], ["row", "n_bytes", "n_removed", "n_spans", "kept"])

    joined = carried.join(found.hint("merge"), "id", "left").select("row", "text", "spans")
    kind = carried.schema["row"].dataType.simpleString()
    return joined.mapInArrow(run, f"row {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary").select("row.*", "n_bytes", "n_removed", "n_spans", "kept")
