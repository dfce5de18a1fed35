"""A bit table of fixed size that lets tasks skip most keys before a shuffle."""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: 16 MB, whatever the input: more keys set more bits and let more rows pass, never fewer.
BITS = 1 << 27


def key_bits(keys: DataFrame) -> Broadcast:
    """The bits of all values of a table's one bigint column, sent to every executor."""
    at = F.col(keys.columns[0]).bitwiseAND(BITS - 1)
    words = keys.select(at.alias("at")).groupBy(F.shiftright("at", 6).alias("word")).agg(F.expr("bit_or(shiftleft(1L, cast(at & 63 as int)))").alias("bits")).toArrow()
    table = np.zeros(BITS // 64, np.int64)
    table[words["word"].to_numpy()] = words["bits"].to_numpy()
    return keys.sparkSession.sparkContext.broadcast(table)


def may_hold(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """False where a key is certainly not among those the table was made of."""
    at = keys.astype(np.int64) & (BITS - 1)
    return (table[at >> 6] >> (at & 63)) & 1 == 1
