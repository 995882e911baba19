"""A bit table that tells which 64-bit keys another table may hold.

It thins out a large scan before a join, and goes to every task.  It grows with the number of keys up to
``MOST_BITS``; a fuller table only lets more rows through to the join, which decides.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_BITS, MOST_BITS = 16, 28
#: Bits for each key, where there is room.
SPARSE = 16


def bit_table(frame: DataFrame, column: str) -> np.ndarray:
    """Bits in 32-bit cells, set for the low bits of every value of a bigint column."""
    low = F.col(column).bitwiseAND((1 << MOST_BITS) - 1)
    bit = F.expr(f"shiftleft(1L, cast(`{column}` & 31 as int))")
    cells = frame.groupBy(F.shiftright(low, 5).alias("cell")).agg(F.bit_or(bit).alias("bits")).toArrow()
    size = min(max((SPARSE * cells.num_rows).bit_length(), LEAST_BITS), MOST_BITS)
    table = np.zeros(1 << (size - 5), dtype=np.uint32)
    np.bitwise_or.at(table, cells.column("cell").to_numpy() & (len(table) - 1), cells.column("bits").to_numpy().astype(np.uint32))
    return table


def may_hold(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which of the keys (64-bit, signed or not) the table may hold."""
    low = keys.view(np.uint64) & np.uint64(32 * len(table) - 1)
    return (table[low >> np.uint64(5)] >> (low & np.uint64(31)).astype(np.uint32)) & 1 == 1
