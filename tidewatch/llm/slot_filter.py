"""Filters of a known size that tell executors which rows to shuffle.

The hashes to look for are marked as bits of a table that is sent to every task.
A row passes if its own bit is marked: every row that is looked for does, and few
others, as the table grows with the number of hashes up to ``MOST_BITS``.  Beyond
that more rows pass, which costs time but changes no result.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_BITS, MOST_BITS = 20, 28


class SlotFilter:
    """Which of ``2**size`` slots, the first bits of a hash, are marked."""

    def __init__(self, size: int, marked: np.ndarray):
        self.size, self.marked = size, marked

    def has(self, hashes: np.ndarray) -> np.ndarray:
        slots = hashes.view(np.uint64) >> np.uint64(64 - self.size)
        return (self.marked[(slots >> np.uint64(3)).astype(np.int64)] >> (slots & np.uint64(7)).astype(np.uint8)) & 1 == 1


def slot_filter(hashes: DataFrame, count: int) -> SlotFilter:
    """A filter for the only column of ``hashes``, 64-bit integers, of which
    there are about ``count``.  The bits are put together by Spark."""
    size = min(MOST_BITS, max(LEAST_BITS, (16 * count).bit_length()))
    slot = F.shiftrightunsigned(hashes.columns[0], 64 - size) + 1
    maps = hashes.groupBy(F.bitmap_bucket_number(slot).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    marked = np.zeros(2 ** size // 8, dtype=np.uint8)
    for row in maps.collect():  # one row of 4 KB for every 32,768 slots
        found = np.frombuffer(row["bits"], dtype=np.uint8)
        marked[(row["part"] - 1) * len(found):row["part"] * len(found)] = found
    return SlotFilter(size, marked)
