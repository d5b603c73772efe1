"""Benchmark decontamination by winnowed fingerprints.

Of every six consecutive five-word hashes the smallest is kept as a fingerprint, so any shared run of ten words
shares one. Document fingerprints are joined with benchmark fingerprints and each hit is extended to the
ten-word windows around it. Before that join a bitmap of fixed size, made from the benchmark's fingerprints,
drops nearly all document fingerprints inside the map tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridemart.llm.bitmaps import bitmap_of, may_hold
from ridemart.llm.hashing import LETTERS_AND_DIGITS, Words, grams, sliding, slices
from ridemart.llm.spans import SPANS, covered, merged_spans
from ridemart.llm.storage import Workspace, broadcast_if_fits

WINDOW = 10
GRAM = 5
SPAN = WINDOW - GRAM + 1
PRINTS = "fingerprint bigint, start int, windows array<bigint>, width int"


def fingerprints(words: Words, short_widths: list[int]) -> list[tuple[np.ndarray, ...]]:
    """Fingerprints of some rows as (row, fingerprint, first word, windows, width).

    `windows` holds the hashes of the up to six ten-word windows that contain the fingerprint, by their offset
    before it, 0 where a window would leave the row. Texts of fewer than ten words in the benchmark are one
    window each; for their widths every run of that many words is a fingerprint of its own.
    """
    hashes, bounds, found = words.hashes, words.bounds, []
    row_of = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    if len(hashes) >= WINDOW:
        small, whole = grams(hashes, GRAM), grams(hashes, WINDOW)
        fits = row_of[: len(whole)] == row_of[WINDOW - 1 :]
        least = sliding(small, SPAN)
        chosen = np.zeros(len(small), dtype=bool)
        for shift in range(SPAN):
            chosen[shift : shift + len(least)] |= fits & (small[shift : shift + len(least)] == least)
        at = np.flatnonzero(chosen)
        starts = at[:, None] - np.arange(SPAN)
        inside = (starts >= 0) & (starts < len(whole))
        starts = np.clip(starts, 0, len(whole) - 1)
        inside &= fits[starts] & (row_of[starts] == row_of[at][:, None])
        found.append((row_of[at], small[at], at - bounds[row_of[at]], np.where(inside, whole[starts], 0), WINDOW))
    for width in short_widths:
        if len(hashes) >= width:
            runs = grams(hashes, width)
            at = np.flatnonzero(row_of[: len(runs)] == row_of[width - 1 :])
            found.append((row_of[at], runs[at], at - bounds[row_of[at]], runs[at][:, None], width))
    return found


def as_structs(parts: list[tuple[np.ndarray, ...]], rows: int) -> pa.Array:
    """The fingerprints of `rows` rows as one list of structs per row."""
    row = np.concatenate([p[0] for p in parts] or [np.zeros(0, dtype=np.int64)])
    order = np.argsort(row, kind="stable")
    lists = [pa.ListArray.from_arrays(np.arange(0, p[3].size + 1, p[3].shape[1], dtype=np.int32), pa.array(p[3].ravel().view(np.int64))) for p in parts]
    width = np.concatenate([np.full(len(p[0]), p[4], dtype=np.int32) for p in parts] or [np.zeros(0, dtype=np.int32)])
    columns = [
        pa.array(np.concatenate([p[1] for p in parts] or [np.zeros(0, dtype=np.uint64)]).view(np.int64)),
        pa.array(np.concatenate([p[2] for p in parts] or [np.zeros(0)]).astype(np.int32)),
        pa.concat_arrays(lists) if lists else pa.array([], pa.list_(pa.int64())),
        pa.array(width),
    ]
    structs = pa.StructArray.from_arrays(columns, ["fingerprint", "start", "windows", "width"]).take(pa.array(order))
    return pa.ListArray.from_arrays(np.searchsorted(row[order], np.arange(rows + 1)).astype(np.int32), structs)


def print_rows(texts: DataFrame, short_widths: list[int], bitmap=None) -> DataFrame:
    """(id, n_words, prints) per row of (id, text); with a bitmap, only the fingerprints that it may hold."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column("text")):
                words = texts.words(LETTERS_AND_DIGITS)
                short = words.counts[(words.counts > 0) & (words.counts < WINDOW)]
                parts = fingerprints(words, short_widths if bitmap else np.unique(short))
                for i, part in enumerate(parts):
                    whole = np.isin(words.counts[part[0]], part[4]) | (part[4] == WINDOW)
                    keep = may_hold(bitmap.value, part[1]) if bitmap else whole
                    parts[i] = (*(column[keep] for column in part[:4]), part[4])
                ids = batch.column("id").slice(texts.first, len(texts))
                yield pa.RecordBatch.from_arrays([ids, pa.array(words.counts), as_structs(parts, len(texts))], ["id", "n_words", "prints"])

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(run, f"id {kind}, n_words bigint, prints array<struct<{PRINTS.replace(' ', ':').replace(',:', ',')}>>")


def benchmark_overlap(
    documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """One row per document: doc_id, n_words, n_hit, n_items, items_sha256, contaminated, and the spans hit.

    Words are runs of ASCII letters and digits and non-ASCII characters, with A-Z folded. A window is ten
    consecutive words of a benchmark text, or all its words if it has fewer. n_hit counts the document's words
    inside any occurrence of a window, n_items the benchmark items whose windows occur; items_sha256 is the
    lowercase SHA-256 of their IDs, sorted as strings and joined by commas. `spans` lists the maximal hit runs as
    (start, end) in words. Null and wordless texts have no words and hit nothing; benchmark rows without words
    match nothing, and repeated rows count once. Repeated documents each keep their row.
    """
    spark = documents.sparkSession
    work = Workspace(spark, "decontamination")
    items = work.save(print_rows(benchmark.select(F.col(item_col).alias("id"), F.col(item_text_col).alias("text")), []).select("id", F.explode("prints").alias("p")).select("id", "p.*"))
    widths = sorted(row.width for row in items.filter(F.col("width") < WINDOW).select("width").distinct().collect())
    bitmap = spark.sparkContext.broadcast(bitmap_of(items.select("fingerprint")))

    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    marked = work.save(print_rows(texts, widths, bitmap).withColumn("row", F.monotonically_increasing_id()))

    # One row per distinct window around a fingerprint, so that repeated benchmark text doesn't multiply hits.
    known = work.save(
        items.select("id", "fingerprint", "width", F.posexplode("windows").alias("before", "window"))
        .filter("window != 0").groupBy("fingerprint", "width", "before", "window").agg(F.collect_set(F.col("id").cast("string")).alias("items"))
    )
    seen = marked.select("row", F.explode("prints").alias("p")).select("row", "p.*").select("row", "fingerprint", "width", "start", F.posexplode("windows").alias("before", "window")).filter("window != 0")
    hits = seen.join(broadcast_if_fits(known, 128 + 64 * F.size("items")), ["fingerprint", "width", "before", "window"])
    first = F.col("start") - F.col("before")
    by_document = hits.groupBy("row").agg(
        merged_spans(F.collect_set(F.struct(first.alias("start"), (first + F.col("width")).alias("end")))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
    )
    return marked.select("row", "id", "n_words").join(by_document, "row", "left").select(
        F.col("id").alias("doc_id"),
        "n_words",
        F.coalesce(covered("spans"), F.lit(0)).cast("bigint").alias("n_hit"),
        F.coalesce(F.size("items"), F.lit(0)).cast("bigint").alias("n_items"),
        F.sha2(F.coalesce(F.array_join("items", ","), F.lit("")).cast("binary"), 256).alias("items_sha256"),
        F.col("spans").isNotNull().alias("contaminated"),
        F.coalesce("spans", F.expr(f"cast(array() as {SPANS})")).alias("spans"),
    )
