"""Declared schemas and fixed vocabularies of the web-analytics export.

Every reader in the package passes these schemas explicitly: a shard set is
never schema-inferred, so an empty or partially written dataset still yields a
typed DataFrame, and Parquet column pruning sees exactly the fields declared.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Typed value slot of one event parameter.  Normally one slot is set.
PARAM_VALUE = T.StructType(
    [
        T.StructField("string_value", T.StringType()),
        T.StructField("int_value", T.LongType()),
        T.StructField("float_value", T.DoubleType()),
        T.StructField("double_value", T.DoubleType()),
    ]
)

EVENT_PARAMS = T.ArrayType(
    T.StructType(
        [
            T.StructField("key", T.StringType()),
            T.StructField("value", PARAM_VALUE),
        ]
    )
)

DEVICE = T.StructType(
    [
        T.StructField("category", T.StringType()),
        T.StructField("operating_system", T.StringType()),
        T.StructField("browser", T.StringType()),
        T.StructField("language", T.StringType()),
    ]
)

GEO = T.StructType([T.StructField("country", T.StringType()), T.StructField("city", T.StringType())])

TRAFFIC_SOURCE = T.StructType(
    [
        T.StructField("medium", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("source", T.StringType()),
    ]
)

ECOMMERCE = T.StructType(
    [
        T.StructField("purchase_revenue", T.DoubleType()),
        T.StructField("transaction_id", T.StringType()),
    ]
)

# One received hit, as stored in daily (`events_yyyyMMdd`) and intraday
# (`events_intraday_yyyyMMdd`) shards.
EVENTS = T.StructType(
    [
        T.StructField("event_date", T.StringType()),
        T.StructField("event_timestamp", T.LongType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("event_params", EVENT_PARAMS),
        T.StructField("user_pseudo_id", T.StringType()),
        T.StructField("user_first_touch_timestamp", T.LongType()),
        T.StructField("device", DEVICE),
        T.StructField("geo", GEO),
        T.StructField("traffic_source", TRAFFIC_SOURCE),
        T.StructField("ecommerce", ECOMMERCE),
        T.StructField("platform", T.StringType()),
        T.StructField("property_id", T.LongType()),
        T.StructField("table_suffix", T.StringType()),
    ]
)

SITE_PROPERTIES = T.StructType(
    [
        T.StructField("property_id", T.LongType()),
        T.StructField("display_name", T.StringType()),
        T.StructField("time_zone", T.StringType()),
        T.StructField("utc_offset_minutes", T.IntegerType()),
        T.StructField("currency_code", T.StringType()),
        T.StructField("site_host", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

VITAL_THRESHOLDS = T.StructType(
    [
        T.StructField("metric_name", T.StringType()),
        T.StructField("unit", T.StringType()),
        T.StructField("good_max", T.DoubleType()),
        T.StructField("poor_above", T.DoubleType()),
    ]
)

# Page-experience metrics the summary reports, and the two marker events that
# only label sessions.  Names match exactly and case-sensitively.
METRIC_NAMES = ("LCP", "FID", "CLS", "INP", "TTFB")
MARKER_NAMES = ("first_visit", "purchase")
TRACKED_NAMES = METRIC_NAMES + MARKER_NAMES

# The six parameter keys the summary reads.
SUMMARY_PARAM_KEYS = (
    "ga_session_id",
    "metric_id",
    "page_location",
    "debug_target",
    "session_engaged",
    "metric_value",
)

# The three core vitals a page must pass.
CORE_VITALS = ("LCP", "INP", "CLS")

# Histogram bin widths in raw units (milliseconds, CLS unitless).
HISTOGRAM_BIN_WIDTHS = {"LCP": 250.0, "FID": 10.0, "INP": 25.0, "TTFB": 100.0, "CLS": 0.025}

# Order of the three ratings, best first.
RATINGS = ("good", "needs_improvement", "poor")

# Columns of the summary table, in the order dashboards depend on.
SUMMARY_COLUMNS = (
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
    "event_timestamp",
    "metric_id",
    "metric_value",
    "user_pseudo_id",
    "session_revenue",
    "metric_name",
    "event_date",
)

SUMMARY = T.StructType(
    [
        T.StructField("ga_session_id", T.LongType()),
        T.StructField("user_type", T.StringType()),
        T.StructField("session_engagement", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("device_category", T.StringType()),
        T.StructField("device_os", T.StringType()),
        T.StructField("traffic_medium", T.StringType()),
        T.StructField("traffic_name", T.StringType()),
        T.StructField("traffic_source", T.StringType()),
        T.StructField("page_path", T.StringType()),
        T.StructField("debug_target", T.StringType()),
        T.StructField("event_timestamp", T.TimestampType()),
        T.StructField("metric_id", T.StringType()),
        T.StructField("metric_value", T.DoubleType()),
        T.StructField("user_pseudo_id", T.StringType()),
        T.StructField("session_revenue", T.DoubleType()),
        T.StructField("metric_name", T.StringType()),
        T.StructField("event_date", T.StringType()),
    ]
)

# The stored summary adds its partition column.
STORED_SUMMARY = T.StructType(SUMMARY.fields + [T.StructField("event_day", T.DateType())])
