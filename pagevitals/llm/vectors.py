"""Checks and layout of embedding columns."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_usable(v: Column) -> Column:
    """Whether a vector of doubles is there, is not empty and holds finite numbers only."""
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(v) > 0) & finite, F.lit(False))


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """A column of equally long vectors without nulls as the rows of one matrix."""
    values = column.combine_chunks().flatten()
    return values.to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
