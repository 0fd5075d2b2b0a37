"""A set of 64-bit hashes as a table of bits, small enough for every task.

The table has a fixed size, whatever the number of hashes. A hash of the set is
always found; another one may be found too, the oftener the fuller the table.
So it can spare work before an exact step, but never replace one.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 27  # 16 MB
_ROW = 1 << 15  # bits that Spark's bitmap functions keep in one row


def bit_table(hashes: DataFrame, column: str) -> np.ndarray:
    """The table of all non-null values of a long column; empty without any."""
    slot = F.shiftrightunsigned(column, 64 - BITS) + 1
    rows = hashes.where(F.col(column).isNotNull()).groupBy(F.bitmap_bucket_number(slot).alias("row")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    table = np.zeros((1 << BITS) // 8, dtype=np.uint8)
    for r in rows.collect():  # at most 4096 rows of 4 KB
        first = (r.row - 1) * _ROW // 8
        table[first:first + len(r.bits)] = np.frombuffer(r.bits, dtype=np.uint8)
    return table


def may_hold(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of the hashes may be in the set."""
    slot = hashes >> np.uint64(64 - BITS)
    return (table[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
