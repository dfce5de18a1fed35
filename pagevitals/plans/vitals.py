"""Field-performance reports built on the summary rows of every tracked site.

Percentiles are exact nearest-rank values (the ceil(0.75 n)-th smallest),
computed by `nearest_rank`, which pre-counts values per group before a sorted
window, so no group is ever gathered into memory.  Ratings compare values in
raw units (LCP back in milliseconds) with the small threshold table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagevitals.functions import columns as C
from pagevitals.operators.extract import int_param
from pagevitals.operators.percentiles import median, nearest_rank
from pagevitals.operators.summary import all_properties_summary
from pagevitals.schema import CORE_VITALS, HISTOGRAM_BIN_WIDTHS, METRIC_NAMES
from pagevitals.sources.export import ExportTables


def summary_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary rows of every tracked site, with property_id and event_day."""
    tables = ExportTables(data_dir)
    return all_properties_summary(tables.hits(spark), tables.sites(spark))


def _rated(df: DataFrame, thresholds: DataFrame, value_col: str, out: str = "rating") -> DataFrame:
    """Attach the rating of a summary-unit value column, compared in raw units."""
    limits = thresholds.select("metric_name", "good_max", "poor_above")
    joined = df.join(limits, "metric_name", "left")
    raw = C.raw_metric("metric_name", value_col)
    return joined.withColumn(out, C.rating(raw, "good_max", "poor_above")).drop("good_max", "poor_above")


def _p75(df: DataFrame, keys: list[str]) -> DataFrame:
    return nearest_rank(df.where(F.col("metric_value").isNotNull()), keys, "metric_value")


def rated_p75(summary: DataFrame, thresholds: DataFrame, keys: list[str]) -> DataFrame:
    """Nearest-rank 75th percentile per `keys`, which include metric_name, with its rating."""
    return _rated(_p75(summary, keys), thresholds, "p75").select(*keys, "n_values", "p75", "rating")


def p75_by_day_metric(summary: DataFrame, thresholds: DataFrame) -> DataFrame:
    return rated_p75(summary, thresholds, ["property_id", "event_day", "metric_name"])


def vitals_p75_by_day_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily 75th percentile of each metric per site with its rating, as a trend line shows it."""
    return p75_by_day_metric(summary_rows(spark, data_dir), ExportTables(data_dir).thresholds(spark))


def vitals_p75_by_page_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """75th percentile of each metric per page over the whole period, to find slow pages."""
    return rated_p75(summary_rows(spark, data_dir), ExportTables(data_dir).thresholds(spark), ["property_id", "page_path", "metric_name"])


def vitals_p75_by_device_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """75th percentile of each metric per device category and day."""
    return rated_p75(summary_rows(spark, data_dir), ExportTables(data_dir).thresholds(spark), ["property_id", "event_day", "device_category", "metric_name"])


def vitals_p75_by_country_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """75th percentile of each metric per visitor country over the whole period."""
    return rated_p75(summary_rows(spark, data_dir), ExportTables(data_dir).thresholds(spark), ["property_id", "country", "metric_name"])


def vitals_p75_by_traffic_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """75th percentile of each metric per acquisition medium and source."""
    return rated_p75(summary_rows(spark, data_dir), ExportTables(data_dir).thresholds(spark), ["property_id", "traffic_medium", "traffic_source", "metric_name"])


def vitals_p75_by_user_type_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """75th percentile of each metric for new/returning and engaged/not sessions, per day."""
    keys = ["property_id", "event_day", "user_type", "session_engagement", "metric_name"]
    return rated_p75(summary_rows(spark, data_dir), ExportTables(data_dir).thresholds(spark), keys)


def rating_distribution_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily count and share of good, needs-improvement and poor measurements."""
    tables = ExportTables(data_dir)
    rated = _rated(summary_rows(spark, data_dir).where(F.col("metric_value").isNotNull()), tables.thresholds(spark), "metric_value")
    counts = rated.groupBy("property_id", "event_day", "metric_name").agg(
        F.count_if(F.col("rating") == "good").alias("n_good"),
        F.count_if(F.col("rating") == "needs_improvement").alias("n_needs_improvement"),
        F.count_if(F.col("rating") == "poor").alias("n_poor"),
    )
    total = F.col("n_good") + F.col("n_needs_improvement") + F.col("n_poor")
    return counts.select(
        "*",
        (F.col("n_good") / total).alias("share_good"),
        (F.col("n_needs_improvement") / total).alias("share_needs_improvement"),
        (F.col("n_poor") / total).alias("share_poor"),
    )


def page_core_vitals_assessment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass or fail each page on LCP, INP and CLS by their 75th percentiles."""
    tables = ExportTables(data_dir)
    rows = summary_rows(spark, data_dir).where(F.col("page_path").isNotNull() & F.col("metric_value").isNotNull())
    pages = rows.select("property_id", "page_path").distinct()
    p75 = _p75(rows.where(F.col("metric_name").isin(*CORE_VITALS)), ["property_id", "page_path", "metric_name"])
    rated = _rated(p75, tables.thresholds(spark), "p75")
    wide = rated.groupBy("property_id", "page_path").agg(
        *[F.max(F.when(F.col("metric_name") == m, F.col("p75"))).alias(f"p75_{m.lower()}") for m in CORE_VITALS],
        *[F.max(F.when(F.col("metric_name") == m, F.col("rating"))).alias(f"_r_{m}") for m in CORE_VITALS],
    )
    passes = F.lit(True)
    for m in CORE_VITALS:
        passes = passes & F.coalesce(F.col(f"_r_{m}") == "good", F.lit(False))
    out = pages.join(wide, ["property_id", "page_path"], "left")
    return out.select("property_id", "page_path", "p75_lcp", "p75_inp", "p75_cls", passes.alias("passes"))


def rolling_28_day_p75(spark: SparkSession, data_dir: str, days: int = 28) -> DataFrame:
    """Trailing 28-day 75th percentile per site, metric and day, with its rating.

    Values are first counted per (site, metric, day, value); each count is then
    replicated to the days whose window it falls in, which multiplies distinct
    values, never raw rows, by the window length.
    """
    tables = ExportTables(data_dir)
    rows = summary_rows(spark, data_dir).where(F.col("metric_value").isNotNull())
    keys = ["property_id", "metric_name"]
    counted = rows.groupBy(*keys, "event_day", "metric_value").agg(F.count(F.lit(1)).alias("c"))
    spread = counted.select(
        *keys,
        F.explode(F.sequence(F.col("event_day"), F.date_add("event_day", days - 1))).alias("window_day"),
        "metric_value",
        "c",
    )
    present = rows.select(*keys, F.col("event_day").alias("window_day")).distinct()
    windows = spread.join(present, [*keys, "window_day"], "left_semi")
    p75 = nearest_rank(windows, [*keys, "window_day"], "metric_value", weight="c").withColumnRenamed("window_day", "event_day")
    return _rated(p75, tables.thresholds(spark), "p75").select(*keys, "event_day", "n_values", "p75", "rating")


def metric_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of each metric's raw values in fixed-width bins per site."""
    rows = summary_rows(spark, data_dir).where(F.col("metric_value").isNotNull())
    width = F.lit(None).cast("double")
    for name, w in HISTOGRAM_BIN_WIDTHS.items():
        width = F.when(F.col("metric_name") == name, F.lit(w)).otherwise(width)
    raw = C.raw_metric("metric_name", "metric_value")
    # `floor` returns a bigint, in which the largest values would share a bin.
    nearest = F.rint(raw / width)
    bin_no = nearest - F.when(nearest > raw / width, 1.0).otherwise(0.0)
    binned = rows.select("property_id", "metric_name", (bin_no * width).alias("bin_start"))
    return binned.groupBy("property_id", "metric_name", "bin_start").agg(F.count(F.lit(1)).alias("n_values"))


def top_debug_targets_poor(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Page elements most often blamed for poor measurements, per site and metric."""
    tables = ExportTables(data_dir)
    rows = summary_rows(spark, data_dir).where(F.col("metric_value").isNotNull() & F.col("debug_target").isNotNull())
    rated = _rated(rows, tables.thresholds(spark), "metric_value")
    counts = rated.groupBy("property_id", "metric_name", "debug_target").agg(
        F.count_if(F.col("rating") == "poor").alias("n_poor"), F.count(F.lit(1)).alias("n_rated")
    )
    w = Window.partitionBy("property_id", "metric_name").orderBy(F.col("n_poor").desc(), F.col("debug_target").asc())
    ranked = counts.where(F.col("n_poor") >= 1).withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= top).select("property_id", "metric_name", "rank", "debug_target", "n_poor", "n_rated")


def rank_poor_pages(summary: DataFrame, thresholds: DataFrame, min_measurements: int, top: int) -> DataFrame:
    """The `top` pages by share of poor measurements per site and metric.

    Only pages with at least `min_measurements` rated measurements compete, so a
    page seen twice cannot top the list; ties go to the page with more rated
    measurements, then to the smaller path.
    """
    rows = summary.where(F.col("metric_value").isNotNull() & F.col("page_path").isNotNull())
    counts = _rated(rows, thresholds, "metric_value").groupBy("property_id", "metric_name", "page_path").agg(
        F.count(F.lit(1)).alias("n_rated"), F.count_if(F.col("rating") == "poor").alias("n_poor")
    )
    eligible = counts.where(F.col("n_rated") >= min_measurements).withColumn("poor_share", F.col("n_poor") / F.col("n_rated"))
    w = Window.partitionBy("property_id", "metric_name").orderBy(F.col("poor_share").desc(), F.col("n_rated").desc(), F.col("page_path").asc())
    ranked = eligible.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= top)
    return ranked.select("property_id", "metric_name", "rank", "page_path", "n_rated", "n_poor", "poor_share")


def worst_pages_by_poor_share(spark: SparkSession, data_dir: str, min_measurements: int = 50, top: int = 20) -> DataFrame:
    """Pages with the largest share of poor measurements per site and metric."""
    return rank_poor_pages(summary_rows(spark, data_dir), ExportTables(data_dir).thresholds(spark), min_measurements, top)


def day_over_day_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Site metrics whose daily 75th-percentile rating got worse than the day before."""
    daily = vitals_p75_by_day_metric(spark, data_dir).withColumn("_rank", C.rating_rank("rating"))
    prev = daily.select(
        "property_id",
        "metric_name",
        F.date_add("event_day", 1).alias("event_day"),
        F.col("p75").alias("prev_p75"),
        F.col("rating").alias("prev_rating"),
        F.col("_rank").alias("_prev_rank"),
    )
    joined = daily.join(prev, ["property_id", "metric_name", "event_day"])
    return joined.where(F.col("_rank") > F.col("_prev_rank")).select(
        "property_id", "metric_name", "event_day", "prev_p75", "p75", "prev_rating", "rating"
    )


def daily_p75_anomalies(spark: SparkSession, data_dir: str, baseline_days: int = 14, min_baseline: int = 7) -> DataFrame:
    """Days whose 75th percentile departs sharply from the two weeks before.

    The baseline is at most fourteen daily values, gathered by a range window
    over the day number, so the list per row is bounded by the window length.
    """
    daily = vitals_p75_by_day_metric(spark, data_dir).withColumn("_d", F.unix_date("event_day"))
    w = Window.partitionBy("property_id", "metric_name").orderBy("_d").rangeBetween(-baseline_days, -1)
    with_base = daily.withColumn("_base", F.collect_list("p75").over(w)).where(F.size("_base") >= min_baseline)
    med = median(F.col("_base"))
    with_med = with_base.withColumn("baseline_median", med)
    mad = median(F.transform("_base", lambda x: F.abs(x - F.col("baseline_median"))))
    out = with_med.withColumn("mad", mad)
    dev = F.abs(F.col("p75") - F.col("baseline_median"))
    anomaly = (dev > F.lit(3 * 1.4826) * F.col("mad")) | ((F.col("mad") == 0) & (F.col("p75") != F.col("baseline_median")))
    return out.select("property_id", "metric_name", "event_day", "p75", "baseline_median", "mad", anomaly.alias("anomaly"))


def _purchasing_sessions(hits: DataFrame) -> DataFrame:
    purchases = hits.where(F.col("event_name") == "purchase")
    return purchases.select("property_id", int_param("event_params", "ga_session_id").alias("ga_session_id")).where(
        F.col("ga_session_id").isNotNull()
    ).distinct()


def conversion_by_lcp_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase conversion of sessions by the rating of their largest LCP."""
    tables = ExportTables(data_dir)
    summary = summary_rows(spark, data_dir)
    lcp = summary.where(F.col("metric_name") == "LCP").groupBy("property_id", "ga_session_id").agg(
        F.max("metric_value").alias("lcp")
    ).where(F.col("lcp").isNotNull())
    limits = tables.thresholds(spark).select("metric_name", "good_max", "poor_above")
    rated = lcp.withColumn("metric_name", F.lit("LCP")).join(limits, "metric_name", "left").withColumn(
        "lcp_rating", C.rating(F.col("lcp") * F.lit(1000.0), "good_max", "poor_above")
    )
    buyers = _purchasing_sessions(tables.hits(spark)).withColumn("_buys", F.lit(True))
    joined = rated.join(buyers, ["property_id", "ga_session_id"], "left")
    out = joined.groupBy("property_id", "lcp_rating").agg(
        F.count(F.lit(1)).alias("n_sessions"), F.count_if(F.col("_buys")).alias("n_converting")
    )
    return out.withColumn("conversion_rate", F.col("n_converting") / F.col("n_sessions"))


def engagement_by_inp_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Engaged share of sessions by the rating of their worst INP."""
    tables = ExportTables(data_dir)
    inp = summary_rows(spark, data_dir).where(F.col("metric_name") == "INP").groupBy("property_id", "ga_session_id").agg(
        F.max("metric_value").alias("inp"), F.max(F.col("session_engagement") == "Engaged").alias("_engaged")
    ).where(F.col("inp").isNotNull())
    limits = tables.thresholds(spark).select("metric_name", "good_max", "poor_above")
    rated = inp.withColumn("metric_name", F.lit("INP")).join(limits, "metric_name", "left").withColumn(
        "inp_rating", C.rating("inp", "good_max", "poor_above")
    )
    out = rated.groupBy("property_id", "inp_rating").agg(
        F.count(F.lit(1)).alias("n_sessions"), F.count_if("_engaged").alias("n_engaged")
    )
    return out.withColumn("engaged_share", F.col("n_engaged") / F.col("n_sessions"))


def metric_reports(hits: DataFrame) -> DataFrame:
    """Metric hits with an int-slot session id and a string-slot metric id, typed."""
    metric_hits = hits.where(F.col("event_name").isin(*METRIC_NAMES))
    first = _first_value
    return metric_hits.select(
        "property_id",
        "event_name",
        "event_timestamp",
        F.col("device.browser").alias("browser"),
        first("ga_session_id")["int_value"].alias("ga_session_id"),
        first("metric_id")["string_value"].alias("metric_id"),
        C.as_number(first("metric_value")).alias("value"),
    ).where(F.col("ga_session_id").isNotNull() & F.col("metric_id").isNotNull())


def _first_value(key: str) -> F.Column:
    """Value struct of the first parameter entry keyed `key`."""
    return F.try_element_at(F.filter("event_params", lambda e: e["key"] == F.lit(key)), F.lit(1))["value"]


MEASUREMENT = ["property_id", "ga_session_id", "metric_id", "event_name"]


def vitals_by_browser(spark: SparkSession, data_dir: str) -> DataFrame:
    """75th percentile of each metric per browser, from collapsed measurements.

    A measurement is all reports sharing (site, session, metric id, name); its
    value is the largest report and its browser the smallest browser name.
    """
    m = metric_reports(ExportTables(data_dir).hits(spark)).groupBy(*MEASUREMENT).agg(
        F.max("value").alias("value"), F.min("browser").alias("browser")
    )
    p = nearest_rank(m, ["property_id", "browser", "event_name"], "value")
    return p.select("property_id", "browser", F.col("event_name").alias("metric_name"), "n_values", "p75")


def report_drift_by_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much metrics grow between their first and their largest report."""
    valued = metric_reports(ExportTables(data_dir).hits(spark)).where(F.col("value").isNotNull())
    m = valued.groupBy(*MEASUREMENT).agg(
        F.count(F.lit(1)).alias("n"),
        F.min_by("value", F.struct("event_timestamp", "value")).alias("first_value"),
        F.max("value").alias("max_value"),
    ).where(F.col("n") >= 2)
    return m.groupBy("property_id", F.col("event_name").alias("metric_name")).agg(
        F.count(F.lit(1)).alias("n_measurements"),
        F.count_if(F.col("max_value") > F.col("first_value")).alias("n_grown"),
        F.avg(F.col("max_value") - F.col("first_value")).alias("mean_growth"),
    )


def landing_page_vitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """LCP of each session's first measured page, summarised per landing page."""
    rows = summary_rows(spark, data_dir).where((F.col("metric_name") == "LCP") & F.col("metric_value").isNotNull())
    order = F.struct("event_timestamp", F.col("metric_id").isNull(), "metric_id")
    landing = rows.groupBy("property_id", "ga_session_id").agg(
        F.min_by(F.struct("page_path", "metric_value"), order).alias("landing")
    )
    flat = landing.select("property_id", F.col("landing.page_path").alias("page_path"), F.col("landing.metric_value").alias("v"))
    return nearest_rank(flat, ["property_id", "page_path"], "v", out="p75_lcp", count_out="n_sessions")


def vitals_by_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metric values of hits that arrived late against those on time, in raw units."""
    daily = ExportTables(data_dir).daily(spark).where(F.col("event_name").isin(*METRIC_NAMES))
    first_value = _first_value("metric_value")
    rows = daily.select(
        "property_id",
        F.col("event_name").alias("metric_name"),
        F.date_diff(C.parse_yyyymmdd("table_suffix"), C.parse_yyyymmdd("event_date")).cast("int").alias("lag_days"),
        C.as_number(first_value).alias("value"),
    )
    return nearest_rank(rows, ["property_id", "metric_name", "lag_days"], "value")


def metric_coverage_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site, day and metric, the share of measured sessions that reported the metric.

    A session counts on a day when it has any summary row that day; a drop in
    one metric's share points at an instrumentation gap (a browser or page
    template that stopped sending it) rather than at faster pages.
    """
    rows = summary_rows(spark, data_dir)
    keys = ["property_id", "event_day"]
    sessions = rows.groupBy(*keys).agg(F.count_distinct("ga_session_id").alias("n_sessions"))
    per_metric = rows.groupBy(*keys, "metric_name").agg(F.count_distinct("ga_session_id").alias("n_reporting"))
    out = per_metric.join(sessions, keys)
    return out.select(*keys, "metric_name", "n_reporting", "n_sessions", (F.col("n_reporting") / F.col("n_sessions")).alias("share"))


def sampled_sessions_summary(spark: SparkSession, data_dir: str, seed: int = 42, fraction: float = 0.1) -> DataFrame:
    """A reproducible sample of about a tenth of sessions, each kept whole.

    A session is chosen when a seeded 64-bit hash of its key falls below the
    fraction, so every row of a session gets the same decision on any
    executor, with no shuffle and no state.
    """
    rows = summary_rows(spark, data_dir)
    buckets = 1 << 30
    h = F.pmod(F.xxhash64(F.lit(seed), "property_id", "ga_session_id"), F.lit(buckets))
    chosen = rows.where(h < F.lit(int(fraction * buckets)))
    return chosen.select(
        "property_id",
        "ga_session_id",
        "user_type",
        "session_engagement",
        "page_path",
        "event_timestamp",
        "metric_id",
        "metric_value",
        "metric_name",
        "event_day",
    )
