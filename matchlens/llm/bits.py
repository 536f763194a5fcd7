"""Fixed-size bit tables that say which 64-bit values a large table may hold."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A table takes 8 MB, however many values are marked.
BITS = 26


def bit_table(values: DataFrame, column: str, bits: int = BITS) -> np.ndarray:
    """A table of ``2 ** bits`` bits with those of all values set, by their lowest bits.

    The bits are put together in blocks on the cluster, so what reaches the
    driver has a fixed bound.
    """
    place = F.col(column).bitwiseAND(F.lit((1 << bits) - 1))
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), (place % 64).cast("int"))
    blocks = values.groupBy(F.floor(place / 64).alias("block")).agg(F.bit_or(bit).alias("bits")).toPandas()
    table = np.zeros(1 << (bits - 6), np.int64)
    table[blocks["block"].to_numpy(np.int64)] = blocks["bits"].to_numpy(np.int64)
    return table.view(np.uint8)


def may_hold(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Whether each value may be among those marked; false only if it isn't."""
    place = values.view(np.uint64) & np.uint64(len(table) * 8 - 1)
    return (table[(place >> np.uint64(3)).astype(np.int64)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 > 0
