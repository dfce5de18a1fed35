"""Approximate reports for sites too large for exact distinct counts or percentiles.

Each uses a bounded-memory, mergeable sketch that Spark combines map-side:
a quantile sketch for percentiles, an HLL sketch for distinct counts and a
frequent-items sketch for heavy hitters.  Memory per group stays fixed however
many rows a group holds.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagevitals.functions import columns as C
from pagevitals.operators.extract import int_param, string_param
from pagevitals.plans.vitals import summary_rows
from pagevitals.sources.export import ExportTables

# Quantile-sketch accuracy: rank error at most n / accuracy.
PERCENTILE_ACCURACY = 1000
# HLL sketch size: 2^14 buckets, about 0.8% relative standard error; exact
# below a few hundred distinct values, where the sketch keeps a list.
HLL_LG_K = 14
# Frequent-items sketch capacity: counts are exact while distinct paths fit,
# and otherwise off by at most about 3.5 / capacity of all views.
TOP_ITEMS_CAPACITY = 10000
# Share of a site's views from which a path is listed.
LISTED_SHARE = 0.0075


def _approx_p75(summary: DataFrame, keys: list[str]) -> DataFrame:
    valued = summary.where(F.col("metric_value").isNotNull())
    return valued.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_values"),
        F.percentile_approx("metric_value", 0.75, PERCENTILE_ACCURACY).alias("p75"),
    )


def approx_p75_by_day_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily 75th percentile of each metric per site from a quantile sketch."""
    return _approx_p75(summary_rows(spark, data_dir), ["property_id", "event_day", "metric_name"])


def approx_p75_by_page_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-page 75th percentile of each metric over the period from a quantile sketch."""
    return _approx_p75(summary_rows(spark, data_dir), ["property_id", "page_path", "metric_name"])


def approx_distinct_users_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily distinct browsers and sessions per site from HLL sketches; hits counted exactly."""
    hits = ExportTables(data_dir).hits(spark)
    sid = int_param("event_params", "ga_session_id")
    session_key = F.when(
        F.col("user_pseudo_id").isNotNull() & sid.isNotNull(),
        F.concat_ws("\u0001", F.col("user_pseudo_id"), sid.cast("string")),
    )
    return hits.groupBy("property_id", "event_date").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_pseudo_id", HLL_LG_K)).alias("n_users_est"),
        F.hll_sketch_estimate(F.hll_sketch_agg(session_key, HLL_LG_K)).alias("n_sessions_est"),
        F.count(F.lit(1)).alias("n_events"),
    )


def approx_top_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most viewed page paths per site from a frequent-items sketch."""
    return top_pages(ExportTables(data_dir).hits(spark))


def top_pages(hits: DataFrame) -> DataFrame:
    """Every path whose estimated views reach 0.75% of its site's.

    With the sketch's error bound this lists every path above 1% and none below
    0.5%.  The sketch is asked for as many paths as can reach that share at once.
    """
    views = hits.where(F.col("event_name") == "page_view")
    paths = views.select("property_id", C.page_path(string_param("event_params", "page_location")).alias("page_path")).where(
        F.col("page_path").isNotNull()
    )
    sketched = paths.groupBy("property_id").agg(
        F.count(F.lit(1)).alias("n_views"),
        F.expr(f"approx_top_k(page_path, {math.ceil(1 / LISTED_SHARE)}, {TOP_ITEMS_CAPACITY})").alias("top"),
    )
    items = sketched.select("property_id", "n_views", F.explode("top").alias("t"))
    return items.where(F.col("t.count") >= F.lit(LISTED_SHARE) * F.col("n_views")).select(
        "property_id", F.col("t.item").alias("page_path"), F.col("t.count").cast("long").alias("n_views_est")
    )
