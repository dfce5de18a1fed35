"""Approximate reports stay within their stated error of the exact ones."""

import math

from pyspark.sql import functions as F

from pagevitals.plans import approx, behaviour, vitals
from tests.events_builder import frame, hit, param


def test_approx_p75_rank_within_one_percent(spark, sf_mid):
    rows = vitals.summary_rows(spark, sf_mid).where(F.col("metric_value").isNotNull())
    got = approx.approx_p75_by_day_metric(spark, sf_mid)
    exact = vitals.vitals_p75_by_day_metric(spark, sf_mid).select("property_id", "event_day", "metric_name", F.col("n_values").alias("n"))
    keys = ["property_id", "event_day", "metric_name"]
    ranks = rows.join(got, keys).groupBy(*keys, "n_values", "p75").agg(
        F.count_if(F.col("metric_value") < F.col("p75")).alias("below"),
        F.count_if(F.col("metric_value") <= F.col("p75")).alias("upto"),
    )
    checked = ranks.join(exact, keys).collect()
    assert len(checked) == got.count() == exact.count()
    for r in checked:
        target = math.ceil(0.75 * r["n_values"])
        tol = 0.01 * r["n_values"]
        assert r["n_values"] == r["n"]
        assert r["below"] + 1 - tol <= target <= r["upto"] + tol


def test_approx_distinct_within_five_percent(spark, sf_mid):
    got = approx.approx_distinct_users_daily(spark, sf_mid)
    exact = behaviour.daily_active_users(spark, sf_mid)
    rows = got.join(exact, ["property_id", "event_date"]).collect()
    assert len(rows) == exact.count()
    for r in rows:
        for est, true in ((r["n_users_est"], r["n_users"]), (r["n_sessions_est"], r["n_sessions"])):
            if true < 100:
                assert est == true
            else:
                assert abs(est - true) <= 0.05 * true
        assert r["n_events"] is not None


def test_approx_top_pages_bounds(spark, sf_mid):
    got = {(r.property_id, r.page_path): r.n_views_est for r in approx.approx_top_pages(spark, sf_mid).collect()}
    views = behaviour.page_views_daily_by_path(spark, sf_mid).where(F.col("page_path").isNotNull())
    counts = views.groupBy("property_id", "page_path").agg(F.sum("n_views").alias("c"))
    totals = {r.property_id: r.n for r in counts.groupBy("property_id").agg(F.sum("c").alias("n")).collect()}
    exact = {(r.property_id, r.page_path): r.c for r in counts.collect()}
    for (pid, path), c in exact.items():
        if c >= 0.01 * totals[pid]:
            assert (pid, path) in got
    for (pid, path), est in got.items():
        assert exact[(pid, path)] >= 0.005 * totals[pid]
        assert abs(est - exact[(pid, path)]) <= 0.001 * totals[pid]


def test_equally_viewed_pages_are_all_listed(spark):
    views = [hit(i, "page_view", [param("page_location", f"https://a.example/p{i % 30}?x={i}")]) for i in range(300)]
    got = approx.top_pages(frame(spark, views)).collect()
    assert {(r.page_path, r.n_views_est) for r in got} == {(f"https://a.example/p{i}", 10) for i in range(30)}
