"""Flatten tracked hits into typed columns.

The six parameters the summary reads are looked up in one projection that
builds a small map of just those keys; the nested device, geography, traffic
and revenue fields are projected out so Parquet reads only those leaves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagevitals.functions import columns as C
from pagevitals.schema import TRACKED_NAMES

EXTRACTED_COLUMNS = (
    "property_id",
    "table_suffix",
    "event_name",
    "event_timestamp",
    "user_pseudo_id",
    "ga_session_id",
    "metric_id",
    "page_location",
    "debug_target",
    "metric_value",
    "session_engaged",
    "country",
    "device_category",
    "device_os",
    "traffic_medium",
    "traffic_name",
    "traffic_source",
    "purchase_revenue",
)


def extract_event_params(
    hits: DataFrame, names: tuple[str, ...] | None = TRACKED_NAMES, keep: tuple[str, ...] = (), strict: bool = True
) -> DataFrame:
    """One typed row per hit whose `event_name` is exactly one of `names`.

    Repeated hits stay repeated.  A parameter whose key is absent is NULL; a row
    holding one of the six summary keys twice fails the job.  `keep` names
    extra input columns to carry along (such as `source`).  `names=None`
    keeps every hit.
    """
    rows = hits if names is None else hits.where(F.col("event_name").isin(*names))
    staged = rows.select(
        *keep,
        "property_id",
        "table_suffix",
        "event_name",
        "event_timestamp",
        "user_pseudo_id",
        F.col("geo.country").alias("country"),
        F.col("device.category").alias("device_category"),
        F.col("device.operating_system").alias("device_os"),
        F.col("traffic_source.medium").alias("traffic_medium"),
        F.col("traffic_source.name").alias("traffic_name"),
        F.col("traffic_source.source").alias("traffic_source"),
        F.col("ecommerce.purchase_revenue").alias("purchase_revenue"),
        *(
            [C.param_entries("event_params").alias("_params")]
            if strict
            else [c.alias(n) for c, n in zip(C.flagged_param_entries("event_params"), ("_params", "repeated_key"))]
        ),
    )
    p = F.col("_params")
    flag = [] if strict else ["repeated_key"]
    return staged.select(
        *keep,
        *flag,
        "property_id",
        "table_suffix",
        "event_name",
        C.micros_to_timestamp("event_timestamp").alias("event_timestamp"),
        "user_pseudo_id",
        C.as_int(C.param_value(p, "ga_session_id")).alias("ga_session_id"),
        C.as_string(C.param_value(p, "metric_id")).alias("metric_id"),
        C.as_string(C.param_value(p, "page_location")).alias("page_location"),
        C.as_string(C.param_value(p, "debug_target")).alias("debug_target"),
        C.as_number(C.param_value(p, "metric_value")).alias("metric_value"),
        C.as_flag(C.param_value(p, "session_engaged")).alias("session_engaged"),
        "country",
        "device_category",
        "device_os",
        "traffic_medium",
        "traffic_name",
        "traffic_source",
        "purchase_revenue",
    )


def int_param(params_col: str, key: str) -> F.Column:
    """Int slot of the first entry keyed `key`, for jobs that read one key only.

    Used where a repeated key is not an error (audits, session tables): any
    entry with a set int slot is taken, preferring the first.
    """
    matches = F.filter(F.col(params_col), lambda e: (e["key"] == F.lit(key)) & e["value"]["int_value"].isNotNull())
    return F.try_element_at(matches, F.lit(1))["value"]["int_value"]


def string_param(params_col: str, key: str) -> F.Column:
    """String slot of the first entry keyed `key` with a set string slot."""
    matches = F.filter(F.col(params_col), lambda e: (e["key"] == F.lit(key)) & e["value"]["string_value"].isNotNull())
    return F.try_element_at(matches, F.lit(1))["value"]["string_value"]
