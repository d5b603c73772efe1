"""Bitmaps of fixed size that let map tasks drop hashes which surely have no partner."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bitmap_of(hashes: DataFrame, size: int = 1 << 18) -> np.ndarray:
    """`size` 64-bit words that hold every hash of the one bigint column; others pass only by chance.

    The bitmap never grows with the table. The fuller it is, the fewer hashes it drops.
    """
    at = F.col(hashes.columns[0]).bitwiseAND(F.lit(64 * size - 1))
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), at.bitwiseAND(F.lit(63)).cast("int"))
    found = hashes.groupBy(F.shiftright(at, 6).alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    bits = np.zeros(size, dtype=np.uint64)
    bits[found["word"].to_numpy().astype(np.int64)] = found["bits"].to_numpy().astype(np.int64).view(np.uint64)
    return bits


def may_hold(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """For each unsigned hash, whether the bitmap may hold it."""
    at = hashes & np.uint64(64 * len(bits) - 1)
    return (bits[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1) == 1
