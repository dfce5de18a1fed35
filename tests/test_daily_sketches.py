"""Stored daily sketches against exact results."""

import math

from pyspark.sql import functions as F

from pagevitals.plans import daily_sketches, vitals
from pagevitals.sources.export import ExportTables


def test_p75_of_any_period_is_within_one_percent(spark, sf_mid):
    values = {}
    for r in vitals.summary_rows(spark, sf_mid).where("metric_value is not null").select("property_id", "page_path", "metric_name", "event_day", "metric_value").collect():
        values.setdefault(r.property_id, []).append(r)
    found = daily_sketches.page_p75_any_period(spark, sf_mid).collect()
    expected = set()
    for site, rows in values.items():
        latest = max(r.event_day for r in rows)
        for days in (7, 28):
            expected |= {(site, r.page_path, r.metric_name, days) for r in rows if (latest - r.event_day).days < days}
    assert {(r.property_id, r.page_path, r.metric_name, (r.last_day - r.first_day).days + 1) for r in found} == expected and len(found) == len(expected)
    for r in found:
        group = sorted(x.metric_value for x in values[r.property_id] if (x.page_path, x.metric_name) == (r.page_path, r.metric_name) and r.first_day <= x.event_day <= r.last_day)
        wanted, near = math.ceil(0.75 * len(group)), 0.01 * len(group)
        assert r.n_values == len(group) and r.p75 in group
        assert group.index(r.p75) + 1 - near <= wanted <= len(group) - group[::-1].index(r.p75) + near


def test_shared_visitors_are_exact_for_small_sites(spark, sf_small):
    seen = {}
    for r in ExportTables(sf_small).hits(spark).where("user_pseudo_id is not null").select("property_id", "event_date", "user_pseudo_id").distinct().collect():
        seen.setdefault(r.property_id, {}).setdefault(r.event_date, set()).add(r.user_pseudo_id)
    expected = {(site, a, b, len(days[a]), len(days[b]), len(days[a] & days[b])) for site, days in seen.items() for a in days for b in days if a < b}
    assert {tuple(r) for r in daily_sketches.shared_visitors_by_day(spark, sf_small).collect()} == expected


def test_shared_visitors_of_large_days_are_close(spark):
    rows = spark.range(300_000).select(F.lit(1).alias("property_id"), F.explode(F.array(F.lit(0), F.lit(1))).alias("day"), "id").where("day = 0 and id < 200000 or day = 1 and id >= 150000")
    sketches = rows.groupBy("property_id", F.col("day").cast("string").alias("event_date")).agg(F.theta_sketch_agg(F.col("id").cast("string"), daily_sketches.VISITOR_LG_K).alias("sketch"))
    r = daily_sketches.shared_visitors(sketches).first()
    assert abs(r.n_first_est - 200_000) < 4000 and abs(r.n_second_est - 150_000) < 3000 and abs(r.n_shared_est - 50_000) < 6000
