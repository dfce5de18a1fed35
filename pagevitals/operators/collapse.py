"""Collapse repeated metric reports into one row per measurement.

A page sends a metric several times while it grows (CLS, INP, LCP), each report
carrying the same `metric_id`.  Grouping by (property, session, metric id)
merges them.  The aggregation is declarative, so Spark combines map-side before
the shuffle: a browser that floods one session is pre-reduced on every mapper
and its session is spread over reducers by metric id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagevitals.functions import columns as C

MEASUREMENT_KEY = ("property_id", "ga_session_id", "metric_id")


def collapse_reports(extracted: DataFrame, with_shards: bool = False, flags: tuple[str, ...] = ()) -> DataFrame:
    """One row per (property_id, ga_session_id, metric_id) of extracted hits.

    Rows without a session id are dropped before the shuffle; NULL metric ids
    form one group per session, so a session's markers merge into it.  Each
    text column takes its smallest non-NULL value, independently of the others,
    which makes the choice deterministic.  Value and time are independent: the
    largest value need not be the latest report's.  `with_shards` adds the
    set of shards (table suffixes) the group's reports came from; a
    measurement's reports span at most the few days its page stayed open.
    `flags` names boolean columns to carry as "any row of the group"; rows
    with a flag set are kept even without a session id, so the flag survives.
    """
    extra = [F.collect_set("table_suffix").alias("shards")] if with_shards else []
    extra += [F.bool_or(f).alias(f) for f in flags]
    keep = F.col("ga_session_id").isNotNull()
    for f in flags:
        keep = keep | F.col(f)
    return (
        extracted.where(keep)
        .withColumn("page_path", C.page_path("page_location"))
        .groupBy(*MEASUREMENT_KEY)
        .agg(
            F.min("event_name").alias("event_name"),
            F.count(F.lit(1)).alias("n_reports"),
            F.min("event_timestamp").alias("first_timestamp"),
            F.max("event_timestamp").alias("last_timestamp"),
            F.max("metric_value").alias("metric_value"),
            F.max("session_engaged").alias("session_engaged"),
            F.sum("purchase_revenue").alias("session_revenue"),
            F.min("user_pseudo_id").alias("user_pseudo_id"),
            F.min("country").alias("country"),
            F.min("device_category").alias("device_category"),
            F.min("device_os").alias("device_os"),
            F.min("traffic_medium").alias("traffic_medium"),
            F.min("traffic_name").alias("traffic_name"),
            F.min("traffic_source").alias("traffic_source"),
            F.min("page_path").alias("page_path"),
            F.min("debug_target").alias("debug_target"),
            *extra,
        )
    )


COLLAPSED_COLUMNS = (
    "property_id",
    "ga_session_id",
    "metric_id",
    "event_name",
    "n_reports",
    "first_timestamp",
    "last_timestamp",
    "metric_value",
    "session_engaged",
    "session_revenue",
)
