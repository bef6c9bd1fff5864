"""A set of 64-bit keys in a bit table of fixed size, small enough for every task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class KeyFilter:
    """Tells which keys may be in a column of `keys`: never misses one, and rarely lets others pass.

    The keys must be well mixed hashes; their leading `bits` bits choose a place in the
    table.  However many keys there are, the driver gets at most 2 ** (bits - 6) rows, and
    a table that is too small for them only lets more pass.
    """

    def __init__(self, keys: DataFrame, column: str, bits: int):
        slot = F.shiftrightunsigned(column, 64 - bits)
        bit = F.expr(f"shiftleft(1L, cast(shiftrightunsigned({column}, {64 - bits}) & 63 as int))")
        found = keys.groupBy(F.shiftright(slot, 6).alias("at")).agg(F.bit_or(bit).alias("marks")).toArrow()
        self.shift = np.uint64(64 - bits)
        self.table = np.zeros(1 << (bits - 6), np.uint64)
        self.table[found["at"].to_numpy()] = found["marks"].to_numpy().view(np.uint64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        slot = keys >> self.shift
        return (self.table[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)
