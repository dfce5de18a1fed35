"""The web-vitals summary: one row per session and measurement.

Plan: keep tracked hits, extract parameters, drop hits without a session,
collapse reports per (property, session, metric id), label each session from
all its groups, keep metric-named groups, rescale LCP to seconds and date each
row by the UTC day of its latest report.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagevitals.functions import columns as C
from pagevitals.operators.collapse import collapse_reports
from pagevitals.operators.extract import extract_event_params
from pagevitals.operators.sessions import with_session_labels
from pagevitals.schema import METRIC_NAMES, SUMMARY_COLUMNS


def summarize_groups(groups: DataFrame) -> DataFrame:
    """Summary rows, with property_id first, from collapsed groups.

    Marker-only and metric-less sessions produce no rows, but their groups
    still count for the labels of the sessions they belong to.
    """
    return summary_columns(with_session_labels(groups).where(F.col("event_name").isin(*METRIC_NAMES)))


def summary_columns(labelled: DataFrame) -> DataFrame:
    """The summary's columns, property_id first, of metric groups with their session's labels."""
    return labelled.select(
        "property_id",
        "ga_session_id",
        "user_type",
        "session_engagement",
        "country",
        "device_category",
        "device_os",
        "traffic_medium",
        "traffic_name",
        "traffic_source",
        "page_path",
        "debug_target",
        F.col("last_timestamp").alias("event_timestamp"),
        "metric_id",
        C.rescale_metric("event_name", "metric_value").alias("metric_value"),
        "user_pseudo_id",
        "session_revenue",
        F.col("event_name").alias("metric_name"),
        C.yyyymmdd(C.utc_day_of_timestamp("last_timestamp")).alias("event_date"),
    )


def materialize(df: DataFrame) -> DataFrame:
    """Persist `df` and compute it once, now.

    Without the eager pass, query stages that start together (both sides of a
    join over the same persisted input) can each compute the input before
    the cache is filled.  Lost blocks are recomputed from lineage.
    """
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    cached.count()
    return cached


def summarize_hits(hits: DataFrame) -> DataFrame:
    """Summary rows of every property in `hits`, keyed by property_id first.

    Hits are read once and combined before their shuffle; the labels then come from
    a window over the collapsed groups.  Nothing runs or is cached when this is called.
    """
    return summarize_groups(collapse_reports(extract_event_params(hits)))


def property_summary(hits: DataFrame, property_id: int) -> DataFrame:
    """The eighteen summary columns of one property.

    The property filter is a literal, so it reaches the Parquet scan.
    """
    scoped = hits.where(F.col("property_id") == F.lit(property_id))
    return summarize_hits(scoped).select(*SUMMARY_COLUMNS)


def with_event_day(summary: DataFrame) -> DataFrame:
    """Add the storage partition column: the UTC date of `event_timestamp`."""
    return summary.withColumn("event_day", C.utc_day_of_timestamp("event_timestamp"))


def all_properties_summary(hits: DataFrame, sites: DataFrame) -> DataFrame:
    """Summary rows of every property listed in `sites`, with event_day.

    Hits of unlisted properties are dropped by a semi-join against the site
    table, which has one row per tracked site.
    """
    listed = hits.join(sites.select("property_id"), "property_id", "left_semi")
    return with_event_day(summarize_hits(listed))
