"""A bitmap of fixed size over 64-bit hashes, to drop rows early that a later join would drop.

It takes 2 MB however many hashes it marks. With more hashes it lets more rows through that
match nothing; the join after it stays exact.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 1 << 24


def bitmap(hashes: DataFrame) -> np.ndarray:
    """Mark the values of the only column of ``hashes``. Spark merges the bits; the driver gets 2 MB at most."""
    value = F.col(hashes.columns[0])
    word = F.shiftright(value.bitwiseAND(BITS - 1), 6).alias("word")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), value.bitwiseAND(63).cast("int"))
    out = np.zeros(BITS // 64, np.int64)
    for r in hashes.groupBy(word).agg(F.bit_or(bit).alias("bits")).collect():
        out[r["word"]] = r["bits"]
    return out.view(np.uint64)


def marked(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of the unsigned 64-bit hashes may be marked."""
    at = hashes & np.uint64(BITS - 1)
    return (bits[(at >> np.uint64(6)).astype(np.int64)] >> (at & np.uint64(63))) & np.uint64(1) > 0
