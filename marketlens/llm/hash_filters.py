"""Filters that tell tasks which hashes can't be in a distributed table.

A filter is a bit array that grows with the table it stands for, up to 32 MB.
Each hash sets three bits of one 64-bit word.  A filter never misses a hash of
the table and lets about one in thirty others pass, more where its size is at
the limit, so it only saves work: whoever uses it still counts or joins exactly
what is left.  Tasks fill the words; only the finished array reaches the driver.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bits for each hash of the table.
BITS = 8
# The least and the greatest size, as powers of two; a filter of the greatest size has 32 MB.
LEAST, GREATEST = 20, 28
# Words that one group of hashes fills.
BLOCK = 1 << 13


def _marks(hashes: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The word of each hash in a filter of ``words`` words, and the bits it sets there."""
    bits = np.zeros(len(hashes), dtype=np.uint64)
    for shift in (30, 36, 42):
        bits |= np.uint64(1) << (hashes >> np.uint64(shift) & np.uint64(63))
    return hashes & np.uint64(words - 1), bits


def hash_filter(hashes: DataFrame) -> np.ndarray:
    """The only column of ``hashes``, 64-bit numbers, as a packed bit array; the table is read twice."""
    power = min(max((BITS * hashes.count()).bit_length(), LEAST), GREATEST)
    words = (1 << power) // 64

    def fill(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        at, bits = _marks(group.column(0).to_numpy().view(np.uint64), words)
        filled = np.zeros(BLOCK, dtype=np.uint64)
        np.bitwise_or.at(filled, at % np.uint64(BLOCK), bits)
        return pa.table({"block": pa.array([key[0].as_py()], pa.int64()), "bits": pa.array([filled.tobytes()], pa.binary())})

    given = hashes.select(F.col(hashes.columns[0]).alias("hash"))
    block = F.shiftright(F.col("hash").bitwiseAND(F.lit(words - 1)), BLOCK.bit_length() - 1)
    found = np.zeros(words, dtype=np.uint64)
    for row in given.groupBy(block.alias("block")).applyInArrow(fill, "block long, bits binary").collect():
        found[row["block"] * BLOCK :][:BLOCK] = np.frombuffer(row["bits"], dtype=np.uint64)
    return found


def may_hold(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes the table of a filter may hold."""
    at, wanted = _marks(hashes, len(bits))
    return bits[at] & wanted == wanted
