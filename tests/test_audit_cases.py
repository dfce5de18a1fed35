"""Hand-built cases for audits, sessions and duplicates (made-up hits)."""

import tempfile

from pagevitals.plans import audits, behaviour, storage, vitals
from pagevitals.schema import EVENTS
from tests.events_builder import frame, hit, param


def export_folder(spark, hits):
    folder = tempfile.mkdtemp(prefix="pagevitals-case-")
    df = frame(spark, hits).drop("source")
    df.write.parquet(f"{folder}/export_events.parquet")
    spark.createDataFrame([], EVENTS).write.parquet(f"{folder}/intraday_events.parquet")
    return folder


def test_revenue_counts_each_transaction_once_on_its_first_day(spark):
    sid = [param("ga_session_id", int_=1)]
    hits = [
        hit(0, "purchase", sid, revenue=10.0, transaction_id="t1", suffix="20240101"),
        hit(2, "purchase", sid, revenue=10.0, transaction_id="t1", suffix="20240101"),
        hit(86_400 * 1.5, "purchase", sid, revenue=12.0, transaction_id="t1", suffix="20240102"),
        hit(86_400 * 1.5, "purchase", sid, revenue=None, transaction_id="t2", suffix="20240102"),
        hit(86_400 * 1.6, "purchase", sid, revenue=3.0, suffix="20240102"),
    ]
    got = {r.event_date: (r.n_transactions, r.revenue, r.n_unidentified) for r in behaviour.revenue_daily(spark, export_folder(spark, hits)).collect()}
    # t1 is dated by its earliest row (day 1) with its largest revenue; t2 has no revenue.
    assert got == {"20240101": (1, 12.0, 0), "20240102": (1, 0.0, 1)}


def test_name_variants(spark):
    names = [" LCP ", "Lcp", "first_Visit", "LCPX", "LCP", None, "purchase\t", "page_view"]
    hits = [hit(i, n, [param("ga_session_id", int_=1)]) for i, n in enumerate(names)]
    got = {(r.event_name, r.matches, r.n_rows) for r in audits.untracked_name_variants(spark, export_folder(spark, hits)).collect()}
    assert got == {(" LCP ", "LCP", 1), ("Lcp", "LCP", 1), ("first_Visit", "first_visit", 1), (None, None, 1), ("purchase\t", "purchase", 1)}


def test_engagement_is_any_positive_flag(spark):
    """A session is engaged if any of its flags says so, also when a hit repeats the key."""
    sid = param("ga_session_id", int_=1)
    hits = [
        hit(0, "page_view", [sid, param("session_engaged", string="yes"), param("session_engaged", string=" 1 ")]),
        hit(1, "page_view", [sid, param("session_engaged", int_=0), param("session_engaged")], user="u2"),
    ]
    got = {r.user_pseudo_id: r.engaged for r in behaviour.session_facts(spark, export_folder(spark, hits)).collect()}
    assert got == {"u1": True, "u2": False}


def test_histogram_has_no_last_bin(spark):
    def report(t, metric_id, value):
        return hit(t, "INP", [param("ga_session_id", int_=1), param("metric_id", string=metric_id), param("metric_value", double=value)])

    folder = export_folder(spark, [report(i, f"m{i}", v) for i, v in enumerate([0.0, 24.9, 25.0, -1.0, 1e25, 1e30])])
    spark.createDataFrame([(1, "site")], "property_id long, display_name string").write.parquet(f"{folder}/site_properties.parquet")
    bins = {r.bin_start: r.n_values for r in vitals.metric_histogram(spark, folder).collect()}
    assert bins == {-25.0: 1, 0.0: 2, 25.0: 1, 1e25: 1, 1e30: 1}


def test_overlap_counts_intraday_rows_found_in_any_daily_shard(spark):
    sid = [param("ga_session_id", int_=1)]
    folder = export_folder(spark, [hit(0, "click", sid), hit(0, "click", sid), hit(5, None, None, suffix="20240102")])
    late = [hit(t, n, p, suffix="intraday_20240101") for t, n, p in [(0, "click", sid), (0, "click", sid), (5, None, None), (6, "click", sid)]]
    frame(spark, late).drop("source").write.mode("overwrite").parquet(f"{folder}/intraday_events.parquet")
    got = [tuple(r) for r in audits.daily_intraday_overlap(spark, folder).collect()]
    assert got == [(1, "20240101", 4, 2, 3)]
    rows = storage.dedupe_export_events(spark, folder, f"{folder}/deduped").select("source", "event_name", "event_date").collect()
    assert sorted(map(tuple, rows), key=str) == [("daily", "click", "20240101"), ("daily", None, "20240102"), ("intraday", "click", "20240101")]


def test_copies_are_counted_without_moving_whole_rows(spark, sf_small):
    """The shuffle of the copy audit carries digests, however many rows are copies."""
    plan = audits.exact_duplicate_audit(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 2 and "Join" not in plan
