"""Vectorised word and byte hashing over Arrow text columns.

Texts are handled as one byte array per slice of rows. A word's hash is a difference of prefix sums of a
polynomial over its bytes, so no Python object is made per word. All hashes are unsigned 64-bit and the same
in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 18
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
BYTE_VALUES = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, 256, dtype=np.uint64)

FOLD_CASE = np.arange(256, dtype=np.uint8)
FOLD_CASE[65:91] += 32

#: Digits, ASCII letters and every byte of a non-ASCII character.
LETTERS_AND_DIGITS = np.zeros(256, dtype=bool)
LETTERS_AND_DIGITS[48:58] = LETTERS_AND_DIGITS[97:123] = LETTERS_AND_DIGITS[128:] = True

#: Everything but ASCII white space.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False

_powers = [np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the base and of its inverse, kept for later calls."""
    if len(_powers[0]) < n:
        for i, factor in enumerate((BASE, INVERSE)):
            steps = np.full(max(n, 2 * SLICE_BYTES), factor, dtype=np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps)
    return _powers[0][:n], _powers[1][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Sums from which span_hashes reads the hash of any span."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(BYTE_VALUES[data] * powers(len(data))[0], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return mix((sums[ends] - sums[starts]) * powers(len(sums))[1][starts] + (ends - starts).astype(np.uint64))


def sliding(values: np.ndarray, width: int, pick=np.minimum) -> np.ndarray:
    """The minimum (or maximum) of every run of `width` values, in time independent of the width."""
    n = len(values) - width + 1
    if n <= 0:
        return values[:0]
    out, have = values, 1
    while 2 * have <= width:
        out = pick(out[:-have], out[have:])
        have *= 2
    return pick(out[:n], out[width - have : width - have + n])


@dataclass
class Texts:
    """The bytes of consecutive rows; row i covers data[bounds[i]:bounds[i + 1]]."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def words(self, letters: np.ndarray) -> Words:
        """Words as maximal runs of the given bytes after folding A-Z; none spans two rows."""
        data = FOLD_CASE[self.data]
        inside = np.zeros(len(data) + 2, dtype=bool)
        inside[1:-1] = letters[data]
        edge = inside[1:] != inside[:-1]
        cuts = np.unique(self.bounds[1:-1])
        cuts = cuts[(cuts > 0) & (cuts < len(data))]
        cuts = cuts[inside[cuts] & inside[cuts + 1]]
        starts = np.flatnonzero(edge & inside[1:])
        ends = np.flatnonzero(edge & inside[:-1])
        if len(cuts):
            starts, ends = np.sort(np.concatenate([starts, cuts])), np.sort(np.concatenate([ends, cuts]))
        return Words(data, starts, ends, np.searchsorted(starts, self.bounds))


@dataclass
class Words:
    """Word spans of some rows; row i has words[bounds[i]:bounds[i + 1]]."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @cached_property
    def hashes(self) -> np.ndarray:
        return span_hashes(prefix_sums(self.data), self.starts, self.ends)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


def slices(column: pa.Array | pa.ChunkedArray, limit: int = SLICE_BYTES) -> Iterator[Texts]:
    """A text column as byte slices of whole rows, about `limit` bytes each; a null counts as an empty text."""
    column = pc.fill_null(column, "").cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1
        end = min(max(end, row + 1), len(column))
        yield Texts(row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end


def grams(hashes: np.ndarray, k: int) -> np.ndarray:
    """The hash of every run of k word hashes, run by run over the whole array."""
    n = max(len(hashes) - k + 1, 0)
    out = np.zeros(n, dtype=np.uint64)
    for i in range(k):
        out = out * BASE + hashes[i : i + n]
    return mix(out + np.uint64(k))
