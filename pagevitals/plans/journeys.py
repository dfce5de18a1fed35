"""What happens within a visit: page loads with all their metrics, and moves between pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagevitals.functions import columns as C
from pagevitals.operators.extract import int_param, string_param
from pagevitals.schema import METRIC_NAMES
from pagevitals.sources.export import ExportTables

VISIT = ("property_id", "user_pseudo_id", "ga_session_id")


def _number_param(params: str, key: str) -> Column:
    """Double slot of a parameter, else its int slot."""
    values = F.filter(params, lambda e: (e["key"] == F.lit(key)) & C.as_number(e["value"]).isNotNull())
    return C.as_number(F.try_element_at(values, F.lit(1))["value"])


def page_load_vitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page load with all its metrics side by side, to tell server time from the rest of a slow paint."""
    return match_loads(ExportTables(data_dir).hits(spark))


def match_loads(hits: DataFrame) -> DataFrame:
    """One row per page load, with the largest value of each metric measured on it.

    A page is one URL in one browser's session; each distinct time of a page view
    there is a load.  A measurement (all reports of one metric id) belongs to the
    latest load at or before its first report; without one it is left out.  Values
    are in raw units, NULL where nothing was measured.

    Reports are merged before they are put in order, so that one pass over each
    page's sorted loads and measurements finds every match without a join.
    """
    page = [*VISIT, "page_location"]
    rows = hits.where(F.col("event_name").isin("page_view", *METRIC_NAMES)).select(
        "property_id",
        "user_pseudo_id",
        int_param("event_params", "ga_session_id").alias("ga_session_id"),
        string_param("event_params", "page_location").alias("page_location"),
        "event_name",
        "event_timestamp",
        F.when(F.col("event_name") != "page_view", string_param("event_params", "metric_id")).alias("metric_id"),
        F.when(F.col("event_name") != "page_view", _number_param("event_params", "metric_value")).alias("value"),
    )
    usable = rows.where(F.col("user_pseudo_id").isNotNull() & F.col("ga_session_id").isNotNull() & F.col("page_location").isNotNull())
    # Page views, and reports without an id, are one per time; those of one time fall to one load anyway.
    alone = F.when(F.col("metric_id").isNull(), F.col("event_timestamp")).alias("alone")
    merged = usable.groupBy(*page, "event_name", "metric_id", alone).agg(F.min("event_timestamp").alias("first"), F.max("value").alias("value"))
    is_load = F.col("event_name") == "page_view"
    so_far = Window.partitionBy(*page).orderBy("first", F.when(is_load, 0).otherwise(1)).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    matched = merged.withColumn("load", F.last(F.when(is_load, F.col("first")), ignorenulls=True).over(so_far)).where(F.col("load").isNotNull())
    largest = [F.max(F.when(F.col("event_name") == m, F.col("value"))).alias(m.lower()) for m in ("TTFB", "LCP", "FID", "INP", "CLS")]
    loads = matched.groupBy(*page, "load").agg(*largest)
    return loads.select(*page, C.micros_to_timestamp("load").alias("loaded_at"), "ttfb", "lcp", "fid", "inp", "cls")


def next_page_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often visitors open each page after each other one, to choose pages worth loading ahead."""
    return count_moves(ExportTables(data_dir).hits(spark))


def count_moves(hits: DataFrame) -> DataFrame:
    """Moves from page to page within sessions, with their share of all that leave the page.

    Views of one path directly after each other are one visit, so reloads and repeated
    hits change nothing.  A session's last visit leads to NULL.  Views of one time count
    in the order of their paths.
    """
    views = hits.where(F.col("event_name") == "page_view").select(
        "property_id",
        "user_pseudo_id",
        int_param("event_params", "ga_session_id").alias("ga_session_id"),
        C.page_path(string_param("event_params", "page_location")).alias("page_path"),
        "event_timestamp",
    )
    usable = views.where(F.col("user_pseudo_id").isNotNull() & F.col("ga_session_id").isNotNull() & F.col("page_path").isNotNull()).distinct()
    in_order = Window.partitionBy(*VISIT).orderBy("event_timestamp", "page_path")
    visits = usable.withColumn("before", F.lag("page_path").over(in_order)).where(~F.col("page_path").eqNullSafe(F.col("before")))
    moves = visits.withColumn("next_path", F.lead("page_path").over(in_order)).groupBy("property_id", "page_path", "next_path").agg(F.count("*").alias("n_moves"))
    leaving = F.sum("n_moves").over(Window.partitionBy("property_id", "page_path"))
    return moves.withColumn("share", F.col("n_moves") / leaving)
