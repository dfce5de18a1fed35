"""Structured Streaming jobs over hits arriving as shard files.

Each job reads the daily and intraday shard folders as one file stream with
the declared schema, keeps its aggregation state in Spark's state store, and
records progress in a checkpoint folder on shared storage, so a restarted job
neither loses nor repeats input.

No job uses a watermark: the export delivers hits days late, and every job
must count them however late they come, so windows stay open and state grows
with the number of keys (use the RocksDB state store provider at scale).
Stateful results leave through `foreachBatch` into a `ChangelogTable`: each
micro-batch writes the keys it changed under its epoch number, a replayed
epoch overwrites its own folder, and readers take each key's newest row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pagevitals import schema as S
from pagevitals.context import new_run_folder
from pagevitals.functions import columns as C
from pagevitals.operators.collapse import COLLAPSED_COLUMNS
from pagevitals.operators.extract import extract_event_params, int_param
from pagevitals.operators.percentiles import nearest_rank
from pagevitals.operators.summary import summarize_groups
from pagevitals.plans.audits import hit_digest
from pagevitals.sources.export import DAILY, INTRADAY, ExportTables, default_property_id, read_vital_thresholds
from pagevitals.sources.tables import ChangelogTable, newest_rows

HOUR = 3600
QUARTER_HOUR = 900
FIVE_MINUTES = 300


def read_hit_stream(spark: SparkSession, daily_path: str, intraday_path: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Daily and intraday shard files as one stream of hits, tagged with their source.

    A batch takes all files that have arrived, or `files_per_batch` of each source.
    """
    def one(path: str, source: str) -> DataFrame:
        reader = spark.readStream.schema(S.EVENTS)
        if files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.parquet(path).withColumn("source", F.lit(source))

    daily = one(daily_path, DAILY)
    return daily if intraday_path is None else daily.unionByName(one(intraday_path, INTRADAY))


def stream_paths(data_dir: str) -> tuple[str, str]:
    """Globs matching the two hit tables, whether each is one file or a folder of parts."""
    tables = ExportTables(data_dir)
    return tables.path("export_events")[:-1] + "[t]", tables.path("intraday_events")[:-1] + "[t]"


def _floor_time(ts: F.Column, seconds: int) -> F.Column:
    """Start of the fixed UTC interval of `seconds` holding a timestamp."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / seconds) * seconds)


def _metric_hits(hits: DataFrame) -> DataFrame:
    """Reports of metric values: rows named exactly a metric with a numeric value."""
    value = C.as_number(F.try_element_at(F.filter("event_params", lambda e: e["key"] == F.lit("metric_value")), F.lit(1))["value"])
    rows = hits.where(F.col("event_name").isin(*S.METRIC_NAMES)).select(
        "property_id",
        F.col("event_name").alias("metric_name"),
        C.micros_to_timestamp("event_timestamp").alias("ts"),
        value.alias("value"),
    )
    return rows.where(F.col("value").isNotNull())


def _run(stream: DataFrame, checkpoint: str, sink: Callable[[DataFrame, int], None], mode: str = "update") -> StreamingQuery:
    return stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(sink).trigger(availableNow=True).start()


COMPACT_EVERY = 20


def _latest_rows(out: ChangelogTable, schema: T.StructType, key: list[str], compact_every: int) -> Callable[[DataFrame, int], None]:
    """A sink that keeps the newest row per key, compacted every `compact_every` batches (0: never)."""

    def sink(batch: DataFrame, epoch_id: int) -> None:
        out.write_epoch(batch, epoch_id)
        if compact_every and epoch_id > 0 and epoch_id % compact_every == 0:
            out.compact(schema, key, epoch_id)

    return sink


# Metric collapse ---------------------------------------------------------

COLLAPSE_SCHEMA = T.StructType(
    [
        T.StructField("property_id", T.LongType()),
        T.StructField("ga_session_id", T.LongType()),
        T.StructField("metric_id", T.StringType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("n_reports", T.LongType()),
        T.StructField("first_timestamp", T.TimestampType()),
        T.StructField("last_timestamp", T.TimestampType()),
        T.StructField("metric_value", T.DoubleType()),
        T.StructField("session_engaged", T.DoubleType()),
        T.StructField("session_revenue", T.DoubleType()),
    ]
)
MEASUREMENT_KEY = ["property_id", "ga_session_id", "metric_id"]

GROUP_SCHEMA = T.StructType(
    COLLAPSE_SCHEMA.fields
    + [
        T.StructField(n, T.StringType())
        for n in ("user_pseudo_id", "country", "device_category", "device_os", "traffic_medium", "traffic_name", "traffic_source", "page_path", "debug_target")
    ]
)


def collapse_stream(hits: DataFrame) -> DataFrame:
    """Running collapse of metric reports into measurements, one row per measurement."""
    extracted = extract_event_params(hits).where(F.col("ga_session_id").isNotNull())
    return (
        extracted.withColumn("page_path", C.page_path("page_location"))
        .groupBy("property_id", "ga_session_id", "metric_id")
        .agg(
            F.min("event_name").alias("event_name"),
            F.count(F.lit(1)).alias("n_reports"),
            F.min("event_timestamp").alias("first_timestamp"),
            F.max("event_timestamp").alias("last_timestamp"),
            F.max("metric_value").alias("metric_value"),
            F.max("session_engaged").alias("session_engaged"),
            F.sum("purchase_revenue").alias("session_revenue"),
            *[F.min(c).alias(c) for c in GROUP_SCHEMA.fieldNames()[len(COLLAPSE_SCHEMA.fields):]],
        )
    )


def start_metric_collapse(hits: DataFrame, out: ChangelogTable, checkpoint: str, compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    """Keep the measurement table current: each batch rewrites the measurements it changed."""
    return _run(collapse_stream(hits).select(*COLLAPSED_COLUMNS), checkpoint, _latest_rows(out, COLLAPSE_SCHEMA, MEASUREMENT_KEY, compact_every))


def streaming_metric_collapse(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Run the measurement stream over all available shards and read the final table."""
    root = root or new_run_folder(spark, "stream-collapse")
    out = ChangelogTable(spark, f"{root}/measurements")
    start_metric_collapse(read_hit_stream(spark, *stream_paths(data_dir)), out, f"{root}/checkpoint").awaitTermination()
    return out.latest(COLLAPSE_SCHEMA, MEASUREMENT_KEY)


# Hourly p75 ----------------------------------------------------------------

VALUE_COUNT_SCHEMA = T.StructType(
    [
        T.StructField("property_id", T.LongType()),
        T.StructField("metric_name", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("c", T.LongType()),
    ]
)
VALUE_COUNT_KEY = ["property_id", "metric_name", "window_start", "value"]


def start_hourly_value_counts(hits: DataFrame, out: ChangelogTable, checkpoint: str, compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    """Count each distinct metric value per site, metric and UTC hour as hits arrive.

    Exact percentiles need every value; counting distinct values keeps the
    state to one entry per (hour, value), and late hits update old hours.
    """
    rows = _metric_hits(hits).withColumn("window_start", _floor_time(F.col("ts"), HOUR))
    counts = rows.groupBy(*VALUE_COUNT_KEY).agg(F.count(F.lit(1)).alias("c"))
    return _run(counts, checkpoint, _latest_rows(out, VALUE_COUNT_SCHEMA, VALUE_COUNT_KEY, compact_every))


def streaming_hourly_p75(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Hourly nearest-rank 75th percentile per site and metric, from the streamed counts."""
    root = root or new_run_folder(spark, "stream-hourly")
    out = ChangelogTable(spark, f"{root}/value_counts")
    start_hourly_value_counts(read_hit_stream(spark, *stream_paths(data_dir)), out, f"{root}/checkpoint").awaitTermination()
    counts = out.latest(VALUE_COUNT_SCHEMA, VALUE_COUNT_KEY)
    p = nearest_rank(counts, ["property_id", "metric_name", "window_start"], "value", weight="c")
    return p.select("property_id", "metric_name", "window_start", "n_values", "p75")


# Poor-vitals alerts --------------------------------------------------------

WINDOW_SCHEMA = T.StructType(
    [
        T.StructField("property_id", T.LongType()),
        T.StructField("metric_name", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("n_values", T.LongType()),
        T.StructField("n_poor", T.LongType()),
    ]
)

WINDOW_KEY = ["property_id", "metric_name", "window_start"]
ALERT_MIN_VALUES = 20
ALERT_POOR_SHARE = 0.25


def _alerting(windows: DataFrame) -> DataFrame:
    return windows.where(
        (F.col("n_values") >= ALERT_MIN_VALUES) & (F.col("n_poor") / F.col("n_values") > ALERT_POOR_SHARE)
    ).withColumn("poor_share", F.col("n_poor") / F.col("n_values"))


def start_poor_vitals_alerts(
    hits: DataFrame, thresholds: DataFrame, windows_out: ChangelogTable, alerts_out: ChangelogTable, checkpoint: str, compact_every: int = COMPACT_EVERY
) -> StreamingQuery:
    """Count poor hits per 15-minute window and emit each alerting window once.

    The threshold table (one row per metric) joins the stream as a static
    side.  A window's first batch over the limits appends it to the alert
    sink; windows already alerted are skipped by an anti-join on the sink,
    and a replayed batch writes nothing twice.
    """
    limits = thresholds.select("metric_name", "poor_above")
    rows = _metric_hits(hits).join(limits, "metric_name", "left")
    windows = rows.groupBy("property_id", "metric_name", _floor_time(F.col("ts"), QUARTER_HOUR).alias("window_start")).agg(
        F.count(F.lit(1)).alias("n_values"), F.count_if(F.col("value") > F.col("poor_above")).alias("n_poor")
    )
    keep_window = _latest_rows(windows_out, WINDOW_SCHEMA, WINDOW_KEY, compact_every)
    keep_alert = _latest_rows(alerts_out, ALERT_SCHEMA, WINDOW_KEY, compact_every)

    def sink(batch: DataFrame, epoch_id: int) -> None:
        keep_window(batch, epoch_id)
        seen = alerts_out.read_all(ALERT_SCHEMA).where(F.col("epoch") < F.lit(int(epoch_id))).select(*WINDOW_KEY)
        fresh = _alerting(batch).join(seen, WINDOW_KEY, "left_anti")
        keep_alert(fresh.select(*ALERT_SCHEMA.fieldNames()), epoch_id)

    return _run(windows, checkpoint, sink)


ALERT_SCHEMA = T.StructType(WINDOW_SCHEMA.fields + [T.StructField("poor_share", T.DoubleType())])


def alerts_sent(spark: SparkSession, root: str) -> DataFrame:
    """Every alert the sink received, with the epoch that sent it."""
    return ChangelogTable(spark, f"{root}/alerts").read_all(ALERT_SCHEMA)


def streaming_poor_vitals_alerts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Windows where poor measurements dominate, after all available hits were streamed."""
    root = root or new_run_folder(spark, "stream-alerts")
    windows_out = ChangelogTable(spark, f"{root}/windows")
    thresholds = read_vital_thresholds(spark, ExportTables(data_dir).path("vital_thresholds"))
    alerts_out = ChangelogTable(spark, f"{root}/alerts")
    query = start_poor_vitals_alerts(read_hit_stream(spark, *stream_paths(data_dir)), thresholds, windows_out, alerts_out, f"{root}/checkpoint")
    query.awaitTermination()
    latest = windows_out.latest(WINDOW_SCHEMA, WINDOW_KEY)
    return _alerting(latest).select("property_id", "metric_name", "window_start", "n_values", "n_poor", "poor_share")


# Active sessions -----------------------------------------------------------

ACTIVITY_SCHEMA = T.StructType(
    [
        T.StructField("property_id", T.LongType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("user_pseudo_id", T.StringType()),
        T.StructField("ga_session_id", T.LongType()),
        T.StructField("c", T.LongType()),
    ]
)
ACTIVITY_KEY = ["property_id", "window_start", "user_pseudo_id", "ga_session_id"]


def start_active_sessions(hits: DataFrame, out: ChangelogTable, checkpoint: str, compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    """Count hits per five-minute window, browser and client session as they arrive.

    Exact distinct counts cannot be kept by a streaming aggregate, so the
    state holds one entry per (window, browser, session); the per-window
    counts are taken on read.
    """
    rows = hits.select(
        "property_id",
        _floor_time(C.micros_to_timestamp("event_timestamp"), FIVE_MINUTES).alias("window_start"),
        "user_pseudo_id",
        int_param("event_params", "ga_session_id").alias("ga_session_id"),
    )
    counts = rows.groupBy(*ACTIVITY_KEY).agg(F.count(F.lit(1)).alias("c"))
    return _run(counts, checkpoint, _latest_rows(out, ACTIVITY_SCHEMA, ACTIVITY_KEY, compact_every))


def streaming_active_sessions(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Active browsers, sessions and hits per site and five-minute window."""
    root = root or new_run_folder(spark, "stream-active")
    out = ChangelogTable(spark, f"{root}/activity")
    start_active_sessions(read_hit_stream(spark, *stream_paths(data_dir)), out, f"{root}/checkpoint").awaitTermination()
    latest = out.latest(ACTIVITY_SCHEMA, ACTIVITY_KEY)
    return latest.groupBy("property_id", "window_start").agg(
        F.count_distinct("user_pseudo_id").alias("n_users"),
        F.count_distinct("user_pseudo_id", "ga_session_id").alias("n_sessions"),
        F.sum("c").alias("n_events"),
    )


# Dedupe ----------------------------------------------------------------------


def start_dedupe_hits(hits: DataFrame, out_path: str, checkpoint: str) -> StreamingQuery:
    """Pass each hit identity once; seen identities live in the checkpointed state.

    The state keeps the SHA-256 of an identity, not its parameter list.
    The Parquet file sink commits each batch through its own log, so output is
    written exactly once across restarts.
    """
    firsts = hits.withColumn("_identity", hit_digest()).dropDuplicates(["_identity"]).select(
        "source", "table_suffix", "property_id", "event_timestamp", "event_name", "user_pseudo_id"
    )
    return firsts.writeStream.format("parquet").option("checkpointLocation", checkpoint).trigger(availableNow=True).start(out_path)


DEDUPED_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("table_suffix", T.StringType()),
        T.StructField("property_id", T.LongType()),
        T.StructField("event_timestamp", T.LongType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("user_pseudo_id", T.StringType()),
    ]
)


def streaming_dedupe_hits(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The stream of hits with repeats dropped, read back from the file sink."""
    root = root or new_run_folder(spark, "stream-dedupe")
    start_dedupe_hits(read_hit_stream(spark, *stream_paths(data_dir)), f"{root}/hits", f"{root}/checkpoint").awaitTermination()
    return spark.read.schema(DEDUPED_SCHEMA).parquet(f"{root}/hits")


# Summary refresh -------------------------------------------------------------

SUMMARY_KEY = ["ga_session_id", "metric_id"]


def start_summary_refresh(
    hits: DataFrame, property_id: int, groups_out: ChangelogTable, summary_out: ChangelogTable, checkpoint: str, compact_every: int = COMPACT_EVERY
) -> StreamingQuery:
    """Keep one property's summary current as hits stream in.

    The stream maintains measurement groups; each batch then relabels only the
    sessions it touched, from those sessions' current groups, and rewrites
    their summary rows.  A late first_visit or engagement flag therefore
    relabels the whole session, and a row can move to another day.  Every
    `compact_every` epochs both changelogs are compacted into files sorted by
    session.  Session ids are start times, so the range that a batch touches lets
    the scan skip the files and row groups of all other times.
    """
    scoped = hits.where(F.col("property_id") == F.lit(property_id))
    keep_groups = _latest_rows(groups_out, GROUP_SCHEMA, MEASUREMENT_KEY, compact_every)
    keep_summary = _latest_rows(summary_out, S.SUMMARY, SUMMARY_KEY, compact_every)

    def sink(batch: DataFrame, epoch_id: int) -> None:
        keep_groups(batch, epoch_id)
        # Read back what was written: each further use of the batch itself would run the stream's query again.
        current = changed = groups_out.read_epoch(GROUP_SCHEMA, epoch_id)
        if not groups_out.one_batch():
            touched = changed.select("property_id", "ga_session_id").distinct()
            first, last = changed.agg(F.min("ga_session_id"), F.max("ga_session_id")).first()
            history = groups_out.read_all(GROUP_SCHEMA).where(F.col("ga_session_id").between(first, last))
            current = newest_rows(history.join(touched, ["property_id", "ga_session_id"], "left_semi"), MEASUREMENT_KEY)
        keep_summary(summarize_groups(current).select(*S.SUMMARY_COLUMNS), epoch_id)

    return _run(collapse_stream(scoped).select(*GROUP_SCHEMA.fieldNames()), checkpoint, sink)


def streaming_summary_refresh(spark: SparkSession, data_dir: str, property_id: int | None = None, root: str | None = None) -> DataFrame:
    """Stream all available shards of one property into its summary and read the result."""
    tables = ExportTables(data_dir)
    pid = default_property_id(spark, tables) if property_id is None else int(property_id)
    root = root or new_run_folder(spark, f"stream-summary-{pid}")
    groups_out = ChangelogTable(spark, f"{root}/groups")
    summary_out = ChangelogTable(spark, f"{root}/summary")
    query = start_summary_refresh(read_hit_stream(spark, *stream_paths(data_dir)), pid, groups_out, summary_out, f"{root}/checkpoint")
    query.awaitTermination()
    return summary_out.latest(S.SUMMARY, SUMMARY_KEY)
