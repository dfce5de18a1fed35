"""Exact nearest-rank percentiles, distributed.

The p-th percentile of n values is the ceil(p * n)-th smallest.  Values are
first counted per (group, value) with a map-side-combined aggregation, so a
group's work shrinks to its distinct values; a running sum over those counts,
in a window sorted within each group, then finds the value where the target
rank falls.  Windows spill to disk, so no group is ever held in memory whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def nearest_rank(
    df: DataFrame,
    keys: Sequence[str],
    value: str | Column,
    p: float = 0.75,
    out: str = "p75",
    count_out: str = "n_values",
    weight: str | None = None,
) -> DataFrame:
    """One row per group of `keys` having a non-NULL value: its count and percentile.

    `weight` optionally names a column holding how many times each row's value
    occurs (a pre-counted input); by default each row counts once.
    """
    keys = list(keys)
    v = F.col(value) if isinstance(value, str) else value
    w = F.col(weight) if weight else F.lit(1).cast("long")
    counted = (
        df.select(*keys, v.alias("_v"), w.alias("_w"))
        .where(F.col("_v").isNotNull())
        .groupBy(*keys, "_v")
        .agg(F.sum("_w").alias("_c"))
    )
    group = Window.partitionBy(*keys)
    running = group.orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counted.select(
        *keys,
        "_v",
        "_c",
        F.sum("_c").over(running).alias("_cum"),
        F.sum("_c").over(group).alias("_n"),
    )
    target = F.ceil(F.col("_n") * F.lit(p))
    return ranked.where((F.col("_cum") >= target) & (F.col("_cum") - F.col("_c") < target)).select(
        *keys, F.col("_n").alias(count_out), F.col("_v").alias(out)
    )


def median(values: Column) -> Column:
    """Median of an array of doubles: the middle one, or the mean of the two middle ones."""
    s = F.array_sort(values)
    n = F.size(s)
    lo = F.element_at(s, F.floor((n + 1) / 2).cast("int"))
    hi = F.element_at(s, F.floor(n / 2 + 1).cast("int"))
    return F.when(n > 0, (lo + hi) / 2.0)
