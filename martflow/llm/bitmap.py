"""A set of 64-bit hashes as a bitmap of fixed size, small enough for every task.

It can hold any number of hashes. It never misses one, but also holds some it was not given:
few while it is sparse, all of them once it is full.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 24


def bitmap_of(rows: DataFrame, column: str) -> np.ndarray:
    """The bitmap of a column of longs, as 64-bit words: at most 2**(BITS - 6) rows are collected."""
    word = F.shiftrightunsigned(column, 64 - BITS + 6).cast("int").alias("word")
    bit = F.expr(f"shiftleft(1L, cast(shiftrightunsigned({column}, {64 - BITS}) & 63 as int))")
    filled = rows.groupBy(word).agg(F.bit_or(bit).alias("bits")).toArrow()
    out = np.zeros(1 << (BITS - 6), np.uint64)
    out[filled.column("word").to_numpy()] = filled.column("bits").to_numpy().view(np.uint64)
    return out


def held(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of the hashes the bitmap holds."""
    bit = hashes >> np.uint64(64 - BITS)
    return (bitmap[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)
