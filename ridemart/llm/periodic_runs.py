"""Runs of words that repeat with a period, such as a sentence said ten times over.

Word i matches lag q if word i - q is the same. A run with period q is a stretch of matches on that diagonal, so the
scan keeps the length of each open match and reports a run as soon as its diagonal ends. Most earlier occurrences of a
word never get that far. They are kept out by looking at windows: a run of period q holds windows of q to 2q words whose
nearest earlier occurrence lies exactly q words back. One window width for each doubling of the period therefore finds
every run, with one lag per word and width instead of one per earlier occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"
ROWS = 512


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A 64-bit hash for each pair of neighbouring windows."""
    mixed = (left ^ (left >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + right
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> np.uint64(31))


def nearest_lags(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of windows that occurred before, in order, and how far back each one's nearest occurrence is."""
    order = np.argsort(windows, kind="stable")
    again = np.flatnonzero(windows[order[1:]] == windows[order[:-1]])
    places, lags = order[again + 1], order[again + 1] - order[again]
    by_place = np.argsort(places)
    return places[by_place], lags[by_place]


def find_runs(words: list[bytes], least: int = 24, repeats: int = 3) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run, by start and then period.

    A run is a stretch of words with this smallest period that can't be extended, at least `least` words and `repeats`
    (3 or more) periods long. A period thus matches max(least - q, 2q) words in a row, which covers the first width.
    """
    if len(words) < least:
        return []
    numbers: dict[bytes, int] = {}
    windows = np.fromiter((numbers.setdefault(word, len(numbers)) for word in words), np.uint64, len(words))
    first = 1 << (max(2 * least // 3, 1).bit_length() - 1)
    width, runs = 1, []

    def close(end: int, lag: int, matched: int) -> None:
        length = matched + lag
        if length >= max(least, repeats * lag):
            runs.append((end - length, length, lag))

    while len(windows):
        if width >= first:
            places, lags = nearest_lags(windows)
            if not len(places):
                break
            fits = (lags <= width) & ((lags > width // 2) | (width == first))
            last, open_lag, matched = -2, 0, 0
            for place, lag in zip(places[fits].tolist(), lags[fits].tolist(), strict=True):
                if place != last + 1 or lag != open_lag:
                    close(last + width, open_lag, matched)
                    open_lag, matched = lag, width - 1
                last, matched = place, matched + 1
            close(last + width, open_lag, matched)
        windows, width = joined(windows[:-width], windows[width:]), 2 * width
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by one space, without those that repeat the first period of a run."""
    if not runs:
        return b" ".join(words)
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period : start + length] = False
    return b" ".join([words[i] for i in np.flatnonzero(kept).tolist()])


def collapse_runs(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = 24, repeats: int = 3) -> DataFrame:
    """One row per document: `doc_id`, its `runs` (see `find_runs`), and `collapsed`, its words with each run said once.

    Words are what lies between ASCII white space, numbered from 0. A null or empty text has no runs and collapses to
    an empty text. Overlapping runs are all reported, and a word goes if it repeats in any of them. Repeated rows each
    give a row, and an empty table an empty result. Other columns of the input play no part.
    """
    if repeats < 3:
        raise ValueError("a run needs three periods or more")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(start, ROWS) for whole in batches for start in range(0, whole.num_rows, ROWS)):
            words = [(text or "").encode().split() for text in batch.column("text").to_pylist()]
            runs = [find_runs(found, least, repeats) for found in words]
            collapsed = pa.array(map(collapse, words, runs), pa.binary()).cast(pa.string())
            records = pa.array([[dict(zip(("start", "length", "period"), run, strict=True)) for run in found] for found in runs], ARROW_RUNS)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), records, collapsed], ["doc_id", "runs", "collapsed"])

    texts = documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(scan, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, runs {RUNS}, collapsed string")


ARROW_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
