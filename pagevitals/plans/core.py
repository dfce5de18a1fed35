"""Queries along the summary's own path: extraction, collapse, labels, summary.

Each function takes a session and the folder holding the export tables and
returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagevitals.context import new_run_folder
from pagevitals.functions import columns as C
from pagevitals.operators import extract as X
from pagevitals.operators import nesting
from pagevitals.operators.collapse import COLLAPSED_COLUMNS, collapse_reports
from pagevitals.operators.sessions import label_sessions
from pagevitals.operators.summary import property_summary
from pagevitals.schema import METRIC_NAMES
from pagevitals.sources.export import ExportTables, default_property_id, parse_property_id


def scan_event_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every daily shard of the export as one table, with no date bound."""
    return ExportTables(data_dir).daily(spark)


def scan_with_intraday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily and intraday shards as one bag of hits; a hit in both appears twice."""
    return ExportTables(data_dir).hits(spark)


def web_vitals_summary(spark: SparkSession, data_dir: str, property_id: str | int | None = None) -> DataFrame:
    """One property's metric hits as one row per session and measurement.

    Each row carries the session's user type (new or returning) and engagement,
    the measurement's largest value (LCP in seconds), its latest report time
    and the UTC day of that time.  Without `property_id`, the smallest tracked
    property is summarised.
    """
    tables = ExportTables(data_dir)
    pid = default_property_id(spark, tables) if property_id is None else parse_property_id(str(property_id))
    return property_summary(tables.hits(spark), pid)


def extract_event_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracked hits of both tables flattened into typed parameter and dimension columns."""
    return X.extract_event_params(ExportTables(data_dir).hits(spark)).select(*X.EXTRACTED_COLUMNS)


def collapsed_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapsed measurement groups of every property, with all aggregate columns."""
    return collapse_reports(X.extract_event_params(ExportTables(data_dir).hits(spark)))


def collapse_metric_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (property, session, metric id), markers included, before labelling."""
    return collapsed_groups(spark, data_dir).select(*COLLAPSED_COLUMNS)


def session_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """New/returning and engaged labels of every session id, with group counts."""
    return label_sessions(collapsed_groups(spark, data_dir))


def nest_session_events(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Store every session with its measurements nested in it, and read the table back."""
    target = root or new_run_folder(spark, "nested-sessions")
    nested = nesting.nest_session_events(collapsed_groups(spark, data_dir))
    nested.write.partitionBy("property_id").parquet(target)
    return spark.read.schema(nested.schema).parquet(target).select(*nested.columns)


def unnest_session_events(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Summary rows of all properties, read from the stored nested sessions; they are built where `root` is not given."""
    if root is None:
        return nesting.unnest_session_events(nest_session_events(spark, data_dir))
    return nesting.unnest_session_events(spark.read.parquet(root))


def page_path_from_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct page URL of the export with the page path the summary reports."""
    hits = ExportTables(data_dir).hits(spark)
    entries = hits.select(F.explode("event_params").alias("e"))
    urls = (
        entries.where((F.col("e.key") == "page_location") & F.col("e.value.string_value").isNotNull())
        .select(F.col("e.value.string_value").alias("page_location"))
        .distinct()
    )
    return urls.select("page_location", C.page_path("page_location").alias("page_path"))


def shared_session_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session ids used by two or more browsers, whose labels the summary mixes."""
    rows = X.extract_event_params(ExportTables(data_dir).hits(spark)).where(F.col("ga_session_id").isNotNull())
    grouped = rows.groupBy("property_id", "ga_session_id").agg(
        F.count_distinct("user_pseudo_id").alias("n_users"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("event_name").isin(*METRIC_NAMES)).alias("n_metric_rows"),
    )
    return grouped.where(F.col("n_users") >= 2)


def metric_report_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many measurements of each metric were reported once, twice, and so on."""
    groups = collapsed_groups(spark, data_dir)
    measured = groups.where(F.col("metric_id").isNotNull() & F.col("event_name").isin(*METRIC_NAMES))
    return measured.groupBy("property_id", F.col("event_name").alias("metric_name"), "n_reports").agg(
        F.count(F.lit(1)).alias("n_instances")
    )


def instances_spanning_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements whose first and latest reports fall on different UTC days."""
    groups = collapsed_groups(spark, data_dir).where(F.col("metric_id").isNotNull())
    dated = groups.select(
        "property_id",
        "ga_session_id",
        "metric_id",
        "event_name",
        C.utc_day_of_timestamp("first_timestamp").alias("first_day"),
        C.utc_day_of_timestamp("last_timestamp").alias("last_day"),
    )
    return dated.where(F.col("first_day") != F.col("last_day"))


def scan_property_dataset(spark: SparkSession, data_dir: str, property_id: str | None = None) -> DataFrame:
    """All daily and intraday hits of one property given as text.

    The id is validated before anything is read; a non-numeric id fails.
    """
    tables = ExportTables(data_dir)
    pid = default_property_id(spark, tables) if property_id is None else parse_property_id(property_id)
    hits = tables.hits(spark).where(F.col("property_id") == F.lit(pid))
    return hits.select("source", "table_suffix", "event_timestamp", "event_name", "user_pseudo_id")
