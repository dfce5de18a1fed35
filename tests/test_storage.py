import os
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from pagevitals.plans import core, erasure, storage, vitals
from pagevitals.plans.sql import reference_sql
from pagevitals.schema import STORED_SUMMARY, SUMMARY_COLUMNS
from pagevitals.sources import tables as store
from pagevitals.sources.export import ExportTables
from tests.compare import assert_same
from tests.events_builder import frame, hit, param


def fresh_dir():
    return tempfile.mkdtemp(prefix="pagevitals-store-")


def bag(df):
    return sorted(map(tuple, df.select(*sorted(df.columns)).collect()), key=repr)


@pytest.mark.parametrize("name", ["ingest_export_shards", "validate_export_events"])
def test_matches_reference_sql(spark, sf_small, name):
    assert_same(getattr(storage, name)(spark, sf_small), reference_sql(name), sf_small)


def test_all_sites_and_dashboard_reads_are_the_summary(spark, sf_small):
    every = vitals.summary_rows(spark, sf_small)
    assert bag(storage.refresh_all_properties(spark, sf_small)) == bag(every)
    assert bag(storage.read_dashboard_slice(spark, sf_small).select(*SUMMARY_COLUMNS)) == bag(core.web_vitals_summary(spark, sf_small))


def test_corrected_and_removed_shards(spark, sf_small):
    """A changed value alone reloads a shard, and a shard that left the input leaves the table."""
    hits, root = ExportTables(sf_small).hits(spark), fresh_dir()
    storage.ingest_shards(spark, hits, root)
    dearer = hits.withColumn("ecommerce", F.col("ecommerce").withField("purchase_revenue", F.col("ecommerce.purchase_revenue") + 1))
    gone = hits.agg(F.min("table_suffix")).first()[0]
    listed = storage.ingest_shards(spark, dearer.where(F.col("table_suffix") != gone), root)
    assert listed.where(F.col("table_suffix") == gone).count() == 0
    revenue = lambda df: df.where(F.col("table_suffix") != gone).agg(F.sum("ecommerce.purchase_revenue"), F.count("ecommerce.purchase_revenue")).first()
    before, after = revenue(hits), revenue(storage.read_loaded_events(spark, root))
    assert before[1] > 0 and after[0] == pytest.approx(before[0] + before[1])


def test_validation_of_clean_input(spark, sf_small):
    hits, root = ExportTables(sf_small).hits(spark), fresh_dir()
    clean = storage.validation_rules(hits).where(F.size("rules") == 0).drop("rules")
    found = storage.validate_hits(spark, clean, root)
    assert found.count() == 0 and found.columns[-1] == "rule"
    assert storage.read_clean_hits(spark, root).count() == clean.count()


def test_refresh_is_the_summary_and_rerun_is_identical(spark, sf_small):
    root = fresh_dir()
    first = storage.refresh_web_vitals_summary(spark, sf_small, root=root)
    assert first.schema.simpleString() == STORED_SUMMARY.simpleString()
    a = bag(first.select(*SUMMARY_COLUMNS))
    assert a == bag(core.web_vitals_summary(spark, sf_small))
    again = storage.refresh_web_vitals_summary(spark, sf_small, root=root)
    assert bag(again) == bag(first)
    assert len(store.list_names(spark, f"{root}/_commits")) == 2


def test_rejects_non_numeric_property(spark, sf_small):
    for bad in ["", "12a", " 12", "-1", "1.0"]:
        with pytest.raises(ValueError):
            storage.refresh_web_vitals_summary(spark, sf_small, property_id=bad, root=fresh_dir())


def test_uncommitted_run_leaves_previous_table(spark, sf_small):
    root = fresh_dir()
    first = bag(storage.refresh_web_vitals_summary(spark, sf_small, root=root))
    table = storage.summary_table(spark, root)
    # A run that wrote files but stopped before its commit must be invisible.
    spark.range(3).write.parquet(f"{root}/v=99999999999999999999-dead/event_day=2024-01-01")
    assert bag(table.read()) == first


def test_files_sorted_by_metric_within_day(spark, sf_small):
    root = fresh_dir()
    storage.refresh_web_vitals_summary(spark, sf_small, root=root)
    m = storage.summary_table(spark, root).manifest()
    day, folder = sorted(m["partitions"].items())[0]
    for name in store.list_names(spark, folder):
        if name.endswith(".parquet"):
            names = [r[0] for r in spark.read.parquet(f"{folder}/{name}").select("metric_name").collect()]
            assert names == sorted(names)


def test_dashboard_slice_reads_only_days_in_range(spark, sf_small):
    root = fresh_dir()
    full = storage.refresh_web_vitals_summary(spark, sf_small, root=root)
    got = storage.read_dashboard_slice(spark, sf_small, first_day="2024-03-05", last_day="2024-03-09", metrics=("LCP", "CLS", "lcp"), root=root)
    want = full.where((F.col("event_day") >= "2024-03-05") & (F.col("event_day") <= "2024-03-09") & F.col("metric_name").isin("LCP", "CLS"))
    assert bag(got) == bag(want) and got.count() > 0
    files = got.inputFiles()
    assert files and all("event_day=2024-03-0" in f and int(f.split("event_day=2024-03-0")[1][0]) in range(5, 10) for f in files)


def test_incremental_refresh_equals_full_refresh(spark, sf_small):
    tables = ExportTables(sf_small)
    hits = tables.hits(spark)
    pid = 318406275
    suffixes = sorted(r[0] for r in hits.where(F.col("property_id") == pid).select("table_suffix").distinct().collect())
    held_back = [s for s in suffixes if s.startswith("intraday_")] + [s for s in suffixes if not s.startswith("intraday_")][-3:]
    root = fresh_dir()
    storage.refresh_summary(spark, hits.where(~F.col("table_suffix").isin(*held_back)), pid, root)
    got = storage.incremental_refresh(spark, hits, pid, root, held_back)
    want = storage.refresh_summary(spark, hits, pid, fresh_dir())
    assert bag(got) == bag(want)
    # Removing shards again, found by fingerprint, drops their rows and empty days.
    shrunk = hits.where(~F.col("table_suffix").isin(*held_back))
    again = storage.incremental_refresh(spark, shrunk, pid, root)
    assert bag(again) == bag(storage.refresh_summary(spark, shrunk, pid, fresh_dir()))


def test_ingest_reload_is_idempotent(spark, sf_small):
    root = fresh_dir()
    first = bag(storage.ingest_export_shards(spark, sf_small, root=root))
    assert bag(storage.ingest_export_shards(spark, sf_small, root=root)) == first
    ledgers = [n for n in store.list_names(spark, f"{root}/_ledger") if n.endswith(".json")]
    assert len(ledgers) == 1


def test_stamp_changes_when_a_value_moves_to_another_field(spark):
    row = hit(0, "page_view", [param("page_title", "a")])
    stamps = [storage.shard_fingerprints(frame(spark, [{**row, "traffic_source": {"medium": None, "name": n, "source": s}}])) for n, s in (("x", None), (None, "x"))]
    assert stamps[0] != stamps[1]


def test_reloaded_shard_replaces_its_rows(spark, sf_small):
    root = fresh_dir()
    hits = ExportTables(sf_small).hits(spark)
    storage.ingest_shards(spark, hits, root)
    # The same shard arrives again with fewer rows: only its newest load counts.
    shard = "20240305"
    smaller = hits.where((F.col("table_suffix") != shard) | (F.col("event_timestamp") % 2 == 0))
    got = {(r.source, r.table_suffix, r.property_id): r.n_rows for r in storage.ingest_shards(spark, smaller, root).collect()}
    want = {(r.source, r.table_suffix, r.property_id): r["count"] for r in smaller.groupBy("source", "table_suffix", "property_id").count().collect()}
    assert got == want
    stored = storage.read_loaded_events(spark, root)
    assert stored.count() == smaller.count()


def test_dedupe_keeps_one_row_per_identity_preferring_daily(spark, sf_small):
    out = storage.dedupe_export_events(spark, sf_small, root=os.path.join(fresh_dir(), "d"))
    ids = ["property_id", "event_timestamp", "event_name", "user_pseudo_id", "event_params"]
    hits = ExportTables(sf_small).hits(spark)
    assert out.count() == hits.select(*ids).distinct().count()
    daily_ids = ExportTables(sf_small).daily(spark).select(*ids).distinct()
    assert out.where(F.col("source") == "daily").count() == daily_ids.count()


def test_dedupe_reads_each_table_once_and_drops_copies_before_its_shuffle(spark, sf_small):
    plan = storage.dedupe_hits(ExportTables(sf_small).hits(spark))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 2 and plan.count("Exchange") == 1
    assert "Partial" in plan[plan.index("Exchange"):]


def test_stored_hits_are_deduplicated_without_shuffling_their_parameters(spark, sf_small, capsys):
    hits = ExportTables(sf_small).hits(spark, with_place=True)
    rows = storage.distinct_stored_hits(hits)
    rows.explain("formatted")
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out)
    assert shuffled and not any("event_params" in columns for columns in shuffled)
    want = storage.dedupe_hits(hits)
    assert rows.exceptAll(want).isEmpty() and want.exceptAll(rows).isEmpty()


def test_validation_splits_input_and_feeds_the_summary(spark, sf_small):
    root = os.path.join(fresh_dir(), "v")
    hits = ExportTables(sf_small).hits(spark)
    rules = storage.validate_hits(spark, hits, root)
    quarantined_rows = spark.read.parquet(f"{root}/quarantine").drop("rule").distinct().count()
    clean = storage.read_clean_hits(spark, root)
    failing = storage.validation_rules(hits).where(F.size("rules") > 0).count()
    assert clean.count() + failing == hits.count()
    assert rules.count() >= failing and quarantined_rows <= failing
    stored = storage.refresh_from_clean(spark, root, 318406275, fresh_dir())
    assert stored.count() > 0
    # Clean input has no tracked row without a usable session or with a repeated key.
    assert storage.validation_rules(clean).where(F.size("rules") > 0).count() == 0


def test_site_without_tracked_events_gets_an_empty_table(spark, sf_small):
    hits = ExportTables(sf_small).hits(spark).where(F.col("property_id") != 402117730)
    root = fresh_dir()
    got = storage.refresh_summary(spark, hits, 402117730, root)
    assert got.count() == 0
    assert got.schema.simpleString() == STORED_SUMMARY.simpleString()
    assert storage.summary_table(spark, root).manifest()["partitions"] == {}


def export_copy(spark, sf_dir, extra_daily_rows=()):
    """A copy of the export tables in a temporary folder, optionally with extra daily hits."""
    from pagevitals.schema import EVENTS

    folder = fresh_dir()
    tables = ExportTables(sf_dir)
    daily = tables.daily(spark)
    if extra_daily_rows:
        daily = daily.unionByName(spark.createDataFrame(list(extra_daily_rows), EVENTS))
    daily.write.parquet(f"{folder}/export_events.parquet")
    tables.intraday(spark).write.parquet(f"{folder}/intraday_events.parquet")
    tables.sites(spark).write.parquet(f"{folder}/site_properties.parquet")
    tables.thresholds(spark).write.parquet(f"{folder}/vital_thresholds.parquet")
    return folder


def test_all_sites_in_one_pass_match_single_site_refreshes(spark, sf_small):
    root = fresh_dir()
    everything = storage.refresh_all_properties(spark, sf_small, root=root)
    hits = ExportTables(sf_small).hits(spark)
    for pid in (318406275, 318406291, 402117730):
        own = storage.summary_table(spark, f"{root}/analytics_{pid}").read()
        assert bag(own) == bag(storage.refresh_summary(spark, hits, pid, fresh_dir()))
        assert bag(everything.where(F.col("property_id") == pid).drop("property_id")) == bag(own)
    # A table committed by the one-pass job can be refreshed incrementally.
    got = storage.incremental_refresh(spark, hits, 318406275, f"{root}/analytics_318406275", ["20240301"])
    assert bag(got) == bag(storage.refresh_summary(spark, hits, 318406275, fresh_dir()))


def test_one_failing_site_leaves_the_others_refreshed(spark, sf_small):
    from tests.events_builder import hit, param

    # A made-up hit whose parameter list repeats metric_id, for one site only.
    bad = hit(0, "LCP", [param("ga_session_id", int_=1), param("metric_id", string="a"), param("metric_id", string="b")], property_id=402117730)
    data = export_copy(spark, sf_small, [bad])
    root = fresh_dir()
    with pytest.raises(RuntimeError, match="402117730"):
        storage.refresh_all_properties(spark, data, root=root)
    hits = ExportTables(sf_small).hits(spark)
    for pid in (318406275, 318406291):
        own = storage.summary_table(spark, f"{root}/analytics_{pid}").read()
        assert bag(own) == bag(storage.refresh_summary(spark, hits, pid, fresh_dir()))
    assert storage.summary_table(spark, f"{root}/analytics_402117730").manifest() is None


def test_incremental_refresh_of_a_site_that_had_no_hits(spark, sf_small):
    hits = ExportTables(sf_small).hits(spark)
    pid = 402117730
    root = fresh_dir()
    storage.refresh_summary(spark, hits.where(F.col("property_id") != pid), pid, root)
    got = storage.incremental_refresh(spark, hits, pid, root)
    assert bag(got) == bag(storage.refresh_summary(spark, hits, pid, fresh_dir()))


def test_incremental_refresh_reads_only_shards_of_touched_sessions(spark):
    """A shard that shares no session with the changed one is not read: here it would fail the job."""

    def report(shard, session, value):
        return hit(0, "LCP", [param("ga_session_id", int_=session), param("metric_id", string=f"m{session}-{shard}"), param("metric_value", double=value)], suffix=shard)

    first = [report("20240101", 1, 1000.0), report("20240102", 1, 1000.0), report("20240103", 2, 1000.0)]
    root = fresh_dir()
    storage.refresh_summary(spark, frame(spark, first), 1, root)
    broken = report("20240103", 2, 1000.0)
    broken["event_params"] = broken["event_params"] * 2
    now = [report("20240101", 1, 3000.0), report("20240102", 1, 1000.0), broken]
    got = storage.incremental_refresh(spark, frame(spark, now), 1, root, ["20240101"])
    assert sorted((r.metric_id, r.metric_value) for r in got.collect()) == [("m1-20240101", 3.0), ("m1-20240102", 1.0), ("m2-20240103", 1.0)]


def test_stored_events_are_written_where_they_are_read(spark, sf_small, monkeypatch):
    """Raw hits are neither shuffled nor sorted on their way into the stored tables."""
    plans, write = [], store.write_partitioned

    def watched(rows, path, *columns):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        write(rows, path, *columns)

    monkeypatch.setattr(store, "write_partitioned", watched)
    storage.ingest_export_shards(spark, sf_small, root=fresh_dir())
    storage.validate_export_events(spark, sf_small, root=os.path.join(fresh_dir(), "v"))
    erasure.load(spark, ExportTables(sf_small).hits(spark), [], fresh_dir())
    assert len(plans) == 4
    assert not any(step in plan for plan in plans for step in ("hashpartitioning", "rangepartitioning", "Sort"))
