"""Streaming jobs end equal to their batch counterparts, also across a restart."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from pagevitals.operators.summary import property_summary
from pagevitals.plans import core
from pagevitals.schema import EVENTS, SUMMARY
from pagevitals.sources.export import ExportTables
from pagevitals.sources.tables import ChangelogTable
from pagevitals.streaming import jobs
from tests.events_builder import frame, hit, param


def bag(df):
    return sorted(map(tuple, df.select(*sorted(df.columns)).collect()), key=repr)


def test_streamed_summary_is_the_batch_summary(spark, sf_small):
    assert bag(jobs.streaming_summary_refresh(spark, sf_small)) == bag(core.web_vitals_summary(spark, sf_small))


def test_dedupe_keeps_each_identity_once(spark, sf_small):
    got = jobs.streaming_dedupe_hits(spark, sf_small)
    hits = ExportTables(sf_small).hits(spark)
    ids = ["property_id", "event_timestamp", "event_name", "user_pseudo_id", "event_params"]
    assert got.count() == hits.select(*ids).distinct().count()


def staged_folders(spark, sf_dir):
    """Split the hits into three arrival waves of files; the late wave holds old days too."""
    base = tempfile.mkdtemp(prefix="pagevitals-stream-")
    daily, intraday = f"{base}/daily", f"{base}/intraday"
    tables = ExportTables(sf_dir)
    d = tables.daily(spark)
    waves = [
        d.where(F.col("table_suffix") < "20240310"),
        d.where(F.col("table_suffix") >= "20240310").where(F.col("event_timestamp") % 3 != 0),
        d.where(F.col("table_suffix") >= "20240310").where(F.col("event_timestamp") % 3 == 0),
    ]
    return base, daily, intraday, waves, tables.intraday(spark)


def test_summary_stream_survives_restart_and_late_hits(spark, sf_small):
    base, daily, intraday, waves, intra = staged_folders(spark, sf_small)
    pid = 318406275
    groups, summary = ChangelogTable(spark, f"{base}/groups"), ChangelogTable(spark, f"{base}/summary")
    checkpoint = f"{base}/checkpoint"
    intra.coalesce(1).write.parquet(intraday)
    for i, wave in enumerate(waves):
        wave.coalesce(1).write.parquet(f"{daily}/wave={i}")
        stream = jobs.read_hit_stream(spark, f"{daily}/*", intraday, files_per_batch=1)
        jobs.start_summary_refresh(stream, pid, groups, summary, checkpoint).awaitTermination()
    got = summary.latest(SUMMARY, ["ga_session_id", "metric_id"])
    hits = spark.read.schema(EVENTS).parquet(f"{daily}/*").withColumn("source", F.lit("daily")).unionByName(
        spark.read.schema(EVENTS).parquet(intraday).withColumn("source", F.lit("intraday"))
    )
    assert bag(got) == bag(property_summary(hits, pid))
    assert bag(got) == bag(core.web_vitals_summary(spark, sf_small))


def test_collapse_stream_restart_counts_each_file_once(spark, sf_small):
    base, daily, intraday, waves, intra = staged_folders(spark, sf_small)
    out = ChangelogTable(spark, f"{base}/m")
    intra.coalesce(1).write.parquet(intraday)
    for i, wave in enumerate(waves):
        wave.coalesce(1).write.parquet(f"{daily}/wave={i}")
        jobs.start_metric_collapse(jobs.read_hit_stream(spark, f"{daily}/*", intraday, files_per_batch=1), out, f"{base}/ck").awaitTermination()
    # A rerun with nothing new must change nothing.
    jobs.start_metric_collapse(jobs.read_hit_stream(spark, f"{daily}/*", intraday, files_per_batch=1), out, f"{base}/ck").awaitTermination()
    got = out.latest(jobs.COLLAPSE_SCHEMA, ["property_id", "ga_session_id", "metric_id"])
    assert bag(got) == bag(core.collapse_metric_reports(spark, sf_small))
    assert os.path.isdir(f"{base}/ck/commits")


def test_replayed_epoch_is_written_once(spark):
    out = ChangelogTable(spark, tempfile.mkdtemp(prefix="pagevitals-log-"))
    batch = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    out.write_epoch(batch, 0)
    out.write_epoch(batch, 0)
    out.write_epoch(spark.createDataFrame([(1, "c")], "k long, v string"), 1)
    schema = batch.schema
    assert out.read_all(schema).count() == 3
    assert sorted(map(tuple, out.latest(schema, ["k"]).collect())) == [(1, "c"), (2, "b")]


def test_rows_of_a_single_batch_are_read_without_a_shuffle(spark):
    out = ChangelogTable(spark, tempfile.mkdtemp(prefix="pagevitals-log-"))
    rows = spark.createDataFrame([(1, "a"), (None, "b")], "k long, v string")
    out.write_epoch(rows, 0)
    latest = out.latest(rows.schema, ["k"])
    assert "Exchange" not in latest._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, latest.collect()), key=str) == [(1, "a"), (None, "b")]
    out.write_epoch(spark.createDataFrame([(None, "c")], "k long, v string"), 1)
    assert sorted(map(tuple, out.latest(rows.schema, ["k"]).collect()), key=str) == [(1, "a"), (None, "c")]


def test_compaction_keeps_the_latest_rows(spark):
    out = ChangelogTable(spark, tempfile.mkdtemp(prefix="pagevitals-log-"))
    schema = spark.createDataFrame([], "k long, v string").schema
    out.write_epoch(spark.createDataFrame([(1, "a"), (2, "b")], schema), 0)
    out.write_epoch(spark.createDataFrame([(1, "c")], schema), 1)
    out.compact(schema, ["k"], 1)
    out.write_epoch(spark.createDataFrame([(2, "d"), (3, "e")], schema), 2)
    assert out.read_all(schema).count() == 4
    assert sorted(map(tuple, out.latest(schema, ["k"]).collect())) == [(1, "c"), (2, "d"), (3, "e")]


def test_summary_stream_with_frequent_compaction(spark, sf_small):
    base, daily, intraday, waves, intra = staged_folders(spark, sf_small)
    pid = 318406275
    groups, summary = ChangelogTable(spark, f"{base}/groups"), ChangelogTable(spark, f"{base}/summary")
    intra.coalesce(1).write.parquet(intraday)
    for i, wave in enumerate(waves):
        wave.coalesce(1).write.parquet(f"{daily}/wave={i}")
        stream = jobs.read_hit_stream(spark, f"{daily}/*", intraday, files_per_batch=1)
        jobs.start_summary_refresh(stream, pid, groups, summary, f"{base}/checkpoint", compact_every=1).awaitTermination()
    got = summary.latest(SUMMARY, ["ga_session_id", "metric_id"])
    assert bag(got) == bag(core.web_vitals_summary(spark, sf_small))


def test_dedupe_stream_remembers_identities_across_restarts(spark, sf_small):
    base, daily, intraday, waves, intra = staged_folders(spark, sf_small)
    intra.coalesce(1).write.parquet(intraday)
    out, checkpoint = f"{base}/hits", f"{base}/ck"
    for i, wave in enumerate(waves):
        wave.coalesce(1).write.parquet(f"{daily}/wave={i}")
        # The second wave repeats the first one's rows: seen identities must be skipped.
        if i == 1:
            waves[0].coalesce(1).write.parquet(f"{daily}/again")
        jobs.start_dedupe_hits(jobs.read_hit_stream(spark, f"{daily}/*", intraday, files_per_batch=1), out, checkpoint).awaitTermination()
    got = spark.read.schema(jobs.DEDUPED_SCHEMA).parquet(out)
    ids = ["property_id", "event_timestamp", "event_name", "user_pseudo_id", "event_params"]
    assert got.count() == ExportTables(sf_small).hits(spark).select(*ids).distinct().count()


def test_each_alert_is_sent_once_across_restarts(spark):
    base = tempfile.mkdtemp(prefix="pagevitals-alerts-")
    windows, alerts = ChangelogTable(spark, f"{base}/windows"), ChangelogTable(spark, f"{base}/alerts")
    limits = spark.createDataFrame([("LCP", 4000.0)], "metric_name string, poor_above double")
    poor = [hit(i, "LCP", [param("metric_value", double=9000.0)]) for i in range(25)]
    for wave in range(3):
        frame(spark, poor).drop("source").coalesce(1).write.parquet(f"{base}/daily/wave={wave}")
        jobs.start_poor_vitals_alerts(jobs.read_hit_stream(spark, f"{base}/daily/*"), limits, windows, alerts, f"{base}/ck", compact_every=1).awaitTermination()
    assert [(r.n_values, r.epoch) for r in jobs.alerts_sent(spark, base).collect()] == [(25, 0)]
    assert [r.n_values for r in windows.latest(jobs.WINDOW_SCHEMA, jobs.WINDOW_KEY).collect()] == [75]
    windows.compact(jobs.WINDOW_SCHEMA, jobs.WINDOW_KEY, 2)  # a replayed batch finds its base and keeps it
