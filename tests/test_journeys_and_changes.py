"""Page loads, moves between pages, nested sessions and weekly changes on hand-made hits."""

import datetime

import pytest
from pyspark.sql import functions as F

from pagevitals.operators import nesting
from pagevitals.operators.collapse import collapse_reports
from pagevitals.operators.extract import extract_event_params
from pagevitals.operators.summary import summarize_hits
from pagevitals.plans import changes, core, journeys, vitals
from tests.events_builder import frame, hit, param

PAGE = "https://a.example/x?y=1"


def view(t, page=PAGE, **more):
    return hit(t, "page_view", [param("ga_session_id", int_=7), param("page_location", page)], **more)


def metric(t, name, value, metric_id, page=PAGE, **more):
    return hit(t, name, [param("ga_session_id", int_=7), param("page_location", page), param("metric_value", double=value), param("metric_id", metric_id)], **more)


def test_measurements_go_to_the_latest_load_before_them(spark):
    hits = [
        metric(1, "TTFB", 9.0, "early"),
        view(10), view(10), view(20),
        metric(10, "TTFB", 100.0, "a"), metric(12, "LCP", 900.0, "b"), metric(25, "LCP", 1500.0, "b"),
        metric(20, "TTFB", 50.0, "c"), metric(21, "CLS", 0.1, None), metric(22, "CLS", 0.3, None), metric(23, "INP", None, "d"),
        view(30, page="https://a.example/other"), view(31, user=None), metric(40, "LCP", 5.0, "e", user="u2"),
    ]
    got = journeys.match_loads(frame(spark, hits))
    values = {(r.page_location, r.loaded_at.second): (r.ttfb, r.lcp, r.fid, r.inp, r.cls) for r in got.collect()}
    assert values == {(PAGE, 10): (100.0, 1500.0, None, None, None), (PAGE, 20): (50.0, None, None, None, 0.3), ("https://a.example/other", 30): (None,) * 5}


def test_reloads_and_copies_are_no_moves(spark):
    a, b = "https://a.example/a", "https://a.example/b"
    hits = [view(1, a), view(2, a + "?x=1"), view(3, b), view(3, b), view(4, a), view(5, "?only"), view(6, b, user="u2")]
    got = {(r.page_path, r.next_path): (r.n_moves, r.share) for r in journeys.count_moves(frame(spark, hits)).collect()}
    assert got == {(a, b): (1, 0.5), (a, None): (1, 0.5), (b, a): (1, 0.5), (b, None): (1, 0.5)}


def test_effects_sum_to_the_change_in_poor_share(spark):
    day = lambda d: datetime.date(2024, 1, d)
    rows = [(1, "LCP", "a", "mobile", day(2), 3.0)] * 3 + [(1, "LCP", "a", "mobile", day(2), 5.0)] + [(1, "LCP", "gone", None, day(7), 1.0)] * 4
    rows += [(1, "LCP", "a", "mobile", day(14), 5.0)] * 2 + [(1, "LCP", None, "mobile", day(9), 1.0)] * 6 + [(1, "LCP", "a", "mobile", day(14), None), (1, "CLS", "a", "mobile", day(14), 0.9)]
    summary = spark.createDataFrame(rows, "property_id long, metric_name string, page_path string, device_category string, event_day date, metric_value double")
    limits = spark.createDataFrame([("LCP", "ms", 2500.0, 4000.0), ("CLS", "score", 0.1, 0.25)], "metric_name string, unit string, good_max double, poor_above double")
    got = {r.page_path: r for r in changes.split_change(summary, limits).collect()}
    assert {p: (r.old_weight, r.new_weight, r.old_poor, r.new_poor) for p, r in got.items()} == {"a": (0.5, 0.25, 0.25, 1.0), "gone": (0.5, 0.0, 0.0, None), None: (0.0, 0.75, None, 0.0)}
    assert got["a"].speed_effect == pytest.approx(0.75 * 0.375) and got["gone"].speed_effect == 0
    assert sum(r.speed_effect + r.traffic_effect for r in got.values()) == pytest.approx(2 / 8 - 1 / 8)


def test_effects_on_the_tables_sum_to_the_change(spark, sf_small):
    rows = changes.poor_share_change_drivers(spark, sf_small)
    sums = rows.groupBy("property_id", "metric_name").agg(
        F.sum(F.col("speed_effect") + F.col("traffic_effect")).alias("effects"),
        (F.sum(F.col("new_weight") * F.coalesce("new_poor", F.lit(0))) - F.sum(F.col("old_weight") * F.coalesce("old_poor", F.lit(0)))).alias("change"),
        F.sum("new_weight").alias("all"),
    )
    found = sums.collect()
    assert found and all(r.effects == pytest.approx(r.change, abs=1e-9) and r["all"] == pytest.approx(1) for r in found)


def bag(df):
    return sorted(map(tuple, df.select(*sorted(df.columns)).collect()), key=repr)


def test_nested_sessions_give_the_summary(spark, sf_small, tmp_path):
    root = str(tmp_path / "nested")
    nested = core.nest_session_events(spark, sf_small, root)
    assert nested.count() > 0
    every = summarize_hits(vitals.ExportTables(sf_small).hits(spark))
    assert bag(core.unnest_session_events(spark, sf_small, root)) == bag(every)


def test_a_long_session_takes_several_bounded_arrays(spark):
    hits = [metric(i, "CLS", 0.1, f"m{i:04}") for i in range(2345)]
    hits.append(hit(5, "first_visit", [param("ga_session_id", int_=7), param("session_engaged", string="1")]))
    groups = collapse_reports(extract_event_params(frame(spark, hits)))
    nested = nesting.nest_session_events(groups, 500)
    assert sorted((r.chunk, r.n_events) for r in nested.collect()) == [(0, 500), (1, 500), (2, 500), (3, 500), (4, 346)]
    rows = nesting.unnest_session_events(nested)
    labels = rows.groupBy("user_type", "session_engagement").count().collect()
    assert [tuple(r) for r in labels] == [("New user", "Engaged", 2345)]


def test_the_summary_reads_each_table_once(spark, sf_small):
    plan = core.web_vitals_summary(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 2
