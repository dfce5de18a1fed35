"""Visitor behaviour: sessions, browsers, activity, conversion, revenue, page views.

These read every hit, not only the tracked ones.  Parameters are looked up
leniently here (first entry of a key with its slot set), since a repeated key
is not an error for a count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagevitals.functions import columns as C
from pagevitals.operators.extract import int_param, string_param
from pagevitals.sources.export import ExportTables

GAP_MICROS = 30 * 60 * 1_000_000


def _lenient_flag(params: str = "event_params") -> F.Column:
    """The largest engagement flag: double, else int, else text read as a number (NULL if none is one)."""

    def number(entry: F.Column) -> F.Column:
        value = entry["value"]
        text = F.trim(value["string_value"]).try_cast("decimal(38,9)").cast("double")
        return F.coalesce(value["double_value"], value["int_value"].cast("double"), text)

    return F.array_max(F.transform(F.filter(params, lambda e: e["key"] == F.lit("session_engaged")), number))


def sessions_by_browser(hits: DataFrame) -> DataFrame:
    """One row per (property, browser, client session id) with timing, counts and channel.

    Hits need a browser id and an int-slot session id; repeated hits count.
    """
    rows = hits.select(
        "property_id",
        "user_pseudo_id",
        int_param("event_params", "ga_session_id").alias("ga_session_id"),
        "event_timestamp",
        "event_name",
        F.col("ecommerce.purchase_revenue").alias("purchase_revenue"),
        _lenient_flag().alias("flag"),
        F.col("traffic_source.medium").alias("medium"),
        F.col("traffic_source.source").alias("source_name"),
        F.col("traffic_source.name").alias("campaign"),
    ).where(F.col("user_pseudo_id").isNotNull() & F.col("ga_session_id").isNotNull())
    return rows.groupBy("property_id", "user_pseudo_id", "ga_session_id").agg(
        C.micros_to_timestamp(F.min("event_timestamp")).alias("started_at"),
        C.micros_to_timestamp(F.max("event_timestamp")).alias("ended_at"),
        F.count(F.lit(1)).alias("n_events"),
        F.count_if(F.col("event_name") == "page_view").alias("n_page_views"),
        F.coalesce(F.bool_or(F.col("event_name") == "first_visit"), F.lit(False)).alias("has_first_visit"),
        F.count_if(F.col("event_name") == "purchase").alias("n_purchases"),
        F.sum("purchase_revenue").alias("revenue"),
        F.coalesce(F.bool_or(F.col("flag") > 0), F.lit(False)).alias("engaged"),
        F.min("medium").alias("medium"),
        F.min("source_name").alias("source"),
        F.min("campaign").alias("name"),
    )


SESSION_FACT_COLUMNS = (
    "property_id",
    "user_pseudo_id",
    "ga_session_id",
    "started_at",
    "ended_at",
    "n_events",
    "n_page_views",
    "has_first_visit",
    "n_purchases",
    "revenue",
    "engaged",
)


def session_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session table keyed by browser and client session id."""
    return sessions_by_browser(ExportTables(data_dir).hits(spark)).select(*SESSION_FACT_COLUMNS)


def user_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per browser: first and last hit, sessions, events, first touch, channel."""
    hits = ExportTables(data_dir).hits(spark).where(F.col("user_pseudo_id").isNotNull())
    return hits.groupBy("property_id", "user_pseudo_id").agg(
        C.micros_to_timestamp(F.min("event_timestamp")).alias("first_seen"),
        C.micros_to_timestamp(F.max("event_timestamp")).alias("last_seen"),
        F.count(F.lit(1)).alias("n_events"),
        F.count_distinct(int_param("event_params", "ga_session_id")).alias("n_sessions"),
        C.micros_to_timestamp(F.min("user_first_touch_timestamp")).alias("first_touch"),
        F.min("traffic_source.medium").alias("medium"),
    )


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active browsers, sessions and hits per site and local day."""
    hits = ExportTables(data_dir).hits(spark)
    return hits.groupBy("property_id", "event_date").agg(
        F.count_distinct("user_pseudo_id").alias("n_users"),
        F.count_distinct("user_pseudo_id", int_param("event_params", "ga_session_id")).alias("n_sessions"),
        F.count(F.lit(1)).alias("n_events"),
    )


def new_vs_returning_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's active browsers split into first-time and returning visitors."""
    hits = ExportTables(data_dir).hits(spark).where(F.col("user_pseudo_id").isNotNull())
    daily = hits.groupBy("property_id", "event_date").agg(
        F.count_distinct("user_pseudo_id").alias("n_users"),
        F.count_distinct(F.when(F.col("event_name") == "first_visit", F.col("user_pseudo_id"))).alias("n_new"),
    )
    return daily.select(
        "property_id",
        "event_date",
        "n_users",
        "n_new",
        (F.col("n_users") - F.col("n_new")).alias("n_returning"),
        (F.col("n_new") / F.col("n_users")).alias("new_share"),
    )


def sessionize_by_inactivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions rebuilt per browser by a 30-minute inactivity gap."""
    return sessionize_hits(ExportTables(data_dir).hits(spark))


def sessionize_hits(hits: DataFrame) -> DataFrame:
    """Sessions of each browser's hits, cut where a hit follows the previous by over 30 minutes.

    No such pause fits within one half hour, so hits are first summed up per
    browser, half hour and client session id, combined before the shuffle.  Only
    these spans are put in order per browser: a session starts where a span begins
    over 30 minutes after every earlier one has ended.
    """
    browser = ["property_id", "user_pseudo_id"]
    spans = (
        hits.where(F.col("user_pseudo_id").isNotNull())
        .groupBy(*browser, F.floor(F.col("event_timestamp") / F.lit(GAP_MICROS)).alias("half_hour"), int_param("event_params", "ga_session_id").alias("sid"))
        .agg(F.min("event_timestamp").alias("start"), F.max("event_timestamp").alias("end"), F.count(F.lit(1)).alias("n"))
    )
    in_order = Window.partitionBy(*browser).orderBy("start", "end", "sid")
    latest_end = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(latest_end.isNull() | (F.col("start") - latest_end > GAP_MICROS), 1).otherwise(0)
    session_no = F.sum("_starts").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    numbered = spans.withColumn("_starts", starts).withColumn("session_no", session_no.cast("int"))
    return numbered.groupBy(*browser, "session_no").agg(
        C.micros_to_timestamp(F.min("start")).alias("started_at"),
        C.micros_to_timestamp(F.max("end")).alias("ended_at"),
        F.sum("n").alias("n_events"),
        F.count_distinct("sid").alias("n_client_ids"),
    )


def purchase_conversion_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily share of sessions that purchased, by the UTC day each session started."""
    sessions = sessions_by_browser(ExportTables(data_dir).hits(spark))
    daily = sessions.groupBy("property_id", C.utc_day_of_timestamp("started_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_sessions"), F.count_if(F.col("n_purchases") >= 1).alias("n_purchasing")
    )
    return daily.withColumn("conversion_rate", F.col("n_purchasing") / F.col("n_sessions"))


def revenue_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue counting each transaction once, dated by its earliest row."""
    purchases = ExportTables(data_dir).hits(spark).where(F.col("event_name") == "purchase").select(
        "property_id",
        "event_date",
        "event_timestamp",
        F.col("ecommerce.transaction_id").alias("txn"),
        F.col("ecommerce.purchase_revenue").alias("rev"),
    )
    days = purchases.groupBy("property_id", "event_date").agg(F.count_if(F.col("txn").isNull()).alias("n_unidentified"))
    transactions = (
        purchases.where(F.col("txn").isNotNull())
        .groupBy("property_id", "txn")
        .agg(
            F.min_by("event_date", F.struct("event_timestamp", "event_date")).alias("event_date"),
            F.max("rev").alias("rev"),
        )
    )
    per_day = transactions.groupBy("property_id", "event_date").agg(
        F.count(F.lit(1)).alias("n_transactions"), F.sum("rev").alias("revenue")
    )
    out = days.join(per_day, ["property_id", "event_date"], "left")
    return out.select(
        "property_id",
        "event_date",
        F.coalesce("n_transactions", F.lit(0)).alias("n_transactions"),
        F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
        "n_unidentified",
    )


def page_views_daily_by_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily page views and viewing browsers per page path."""
    views = ExportTables(data_dir).hits(spark).where(F.col("event_name") == "page_view")
    path = C.page_path(string_param("event_params", "page_location"))
    return views.groupBy("property_id", "event_date", path.alias("page_path")).agg(
        F.count(F.lit(1)).alias("n_views"), F.count_distinct("user_pseudo_id").alias("n_users")
    )


def traffic_source_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Browsers, sessions and purchasing sessions per acquisition medium, source and campaign."""
    sessions = sessions_by_browser(ExportTables(data_dir).hits(spark))
    return sessions.groupBy("property_id", "medium", "source", "name").agg(
        F.count(F.lit(1)).alias("n_sessions"),
        F.count_distinct("user_pseudo_id").alias("n_users"),
        F.count_if(F.col("n_purchases") >= 1).alias("n_purchasing"),
    )


def engagement_time_by_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total and mean engaged time per page path, from engagement hits."""
    hits = ExportTables(data_dir).hits(spark).where(F.col("event_name") == "user_engagement")
    rows = hits.select(
        "property_id",
        C.page_path(string_param("event_params", "page_location")).alias("page_path"),
        int_param("event_params", "engagement_time_msec").alias("msec"),
    ).where(F.col("msec").isNotNull())
    out = rows.groupBy("property_id", "page_path").agg(F.count(F.lit(1)).alias("n_hits"), F.sum("msec").alias("total_msec"))
    return out.withColumn("mean_msec", F.col("total_msec") / F.col("n_hits"))
