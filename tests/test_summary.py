import pytest
from pyspark.sql import functions as F

from pagevitals.operators.summary import property_summary
from pagevitals.plans import core
from pagevitals.schema import SUMMARY
from tests.events_builder import frame, hit, param

URL = "https://shop.example/a"


def sid(n):
    return param("ga_session_id", int_=n)


def mid(m):
    return param("metric_id", string=m)


def url(u=URL):
    return param("page_location", string=u)


def golden_hits():
    return [
        hit(0, "first_visit", [sid(1), url()]),
        hit(10, "LCP", [sid(1), mid("a"), param("metric_value", int_=1200), param("session_engaged", string="0"), url(URL + "?x=1#top")]),
        hit(20, "LCP", [sid(1), mid("a"), param("metric_value", double=2500.0), param("session_engaged", string="1"), url(), param("debug_target", string="img")]),
        hit(30, "CLS", [sid(1), mid("b"), param("metric_value", double=0.25), url(URL + "#top")]),
        hit(40, "purchase", [sid(1), url()], revenue=30.0),
        hit(86390, "INP", [sid(2), mid("c"), param("metric_value", int_=300), param("session_engaged", int_=0), url()]),
        hit(86410, "INP", [sid(2), mid("c"), param("metric_value", int_=200), url()]),
        hit(50, "page_view", [sid(2), param("session_engaged", int_=1), url()]),
        hit(60, "TTFB", [sid(3), mid("d"), param("metric_value", string="80"), url("?only=query")]),
        hit(70, "purchase", [sid(3), param("session_engaged", double=1.0), url()], revenue=5.0),
        hit(80, "FID", [mid("e"), param("metric_value", int_=8), url()]),
        hit(90, "first_visit", [sid(4), url()]),
        hit(100, "FID", [sid(5), param("metric_value", int_=16), url()]),
        hit(110, "first_visit", [sid(5), url()]),
        hit(120, "purchase", [sid(5), url()], revenue=7.5),
        hit(130, "first_visit", [sid(6), url()]),
        hit(140, "LCP", [sid(6), mid("f"), param("metric_value", int_=4000), url()], user="u2"),
    ]


def as_tuples(df):
    cols = ["ga_session_id", "user_type", "session_engagement", "metric_name", "metric_id", "metric_value", "ts", "event_date", "page_path", "debug_target", "user_pseudo_id", "session_revenue"]
    out = df.select(*[c for c in cols if c != "ts"], F.unix_seconds("event_timestamp").alias("ts")).select(*cols)
    return sorted(tuple(r) for r in out.collect())


def test_golden_case(spark):
    got = as_tuples(property_summary(frame(spark, golden_hits()), 1))
    t0 = 1_704_067_200
    expected = sorted(
        [
            (1, "New user", "Engaged", "LCP", "a", 2.5, t0 + 20, "20240101", URL, "img", "u1", None),
            (1, "New user", "Engaged", "CLS", "b", 0.25, t0 + 30, "20240101", URL + "#top", None, "u1", None),
            (2, "Returning user", "Not engaged", "INP", "c", 300.0, t0 + 86410, "20240102", URL, None, "u1", None),
            (3, "Returning user", "Engaged", "TTFB", "d", None, t0 + 60, "20240101", None, None, "u1", None),
            (5, "Returning user", "Not engaged", "FID", None, 16.0, t0 + 120, "20240101", URL, None, "u1", 7.5),
            (6, "New user", "Not engaged", "LCP", "f", 4.0, t0 + 140, "20240101", URL, None, "u2", None),
        ]
    )
    assert got == expected


def test_schema_and_order(spark):
    df = property_summary(frame(spark, golden_hits()), 1)
    assert df.schema.simpleString() == SUMMARY.simpleString()


def test_intraday_copy_doubles_only_revenue(spark):
    daily = frame(spark, golden_hits())
    copy = frame(spark, golden_hits(), source="intraday")
    got = {(r[0], r[3], r[4]): r for r in as_tuples(property_summary(daily.unionByName(copy), 1))}
    assert got[(5, "FID", None)][-1] == 15.0
    assert got[(1, "LCP", "a")][5] == 2.5


def test_repeated_summary_key_fails(spark):
    bad = [hit(0, "LCP", [param("ga_session_id", int_=1), param("metric_id", string="a"), param("metric_id", string="b")])]
    with pytest.raises(Exception, match="repeats|DUPLICATED_MAP_KEY"):
        property_summary(frame(spark, bad), 1).collect()


def test_repeated_summary_key_fails_under_last_wins_policy(spark):
    bad = [hit(0, "LCP", [param("ga_session_id", int_=1), param("metric_id", string="a"), param("metric_id", string="b")])]
    spark.conf.set("spark.sql.mapKeyDedupPolicy", "LAST_WIN")
    try:
        with pytest.raises(Exception, match="repeats"):
            property_summary(frame(spark, bad), 1).collect()
    finally:
        spark.conf.unset("spark.sql.mapKeyDedupPolicy")


def test_unread_repeats_null_keys_and_dropped_rows(spark):
    rows = [
        hit(0, "LCP", [param("ga_session_id", int_=1), param("metric_id", string="a"), param("page_title", string="x"), param("page_title", string="y"), param(None, string="z"), param("metric_value", int_=100)]),
        hit(1, "LCP", None),
        hit(2, "LCP", []),
        hit(3, "lcp", [param("ga_session_id", int_=1), param("metric_id", string="q")]),
        hit(4, None, [param("ga_session_id", int_=1), param("metric_id", string="r")]),
        hit(5, "CLS", [param("ga_session_id", string="1"), param("metric_id", string="s")]),
    ]
    got = property_summary(frame(spark, rows), 1).collect()
    assert [(r.metric_id, r.metric_value) for r in got] == [("a", 0.1)]


def test_engagement_text_decimal_and_slots(spark):
    rows = [
        hit(0, "CLS", [param("ga_session_id", int_=1), param("metric_id", string="a"), param("session_engaged", string="0.4")]),
        hit(0, "CLS", [param("ga_session_id", int_=2), param("metric_id", string="a"), param("session_engaged", string="true", int_=1)]),
        hit(0, "CLS", [param("ga_session_id", int_=3), param("metric_id", string="a"), param("metric_value", int_=1, double=0.5)]),
    ]
    got = {r.ga_session_id: r for r in property_summary(frame(spark, rows), 1).collect()}
    assert got[1].session_engagement == "Engaged"
    assert got[2].session_engagement == "Engaged"
    assert got[3].metric_value == 0.5


def test_non_numeric_engagement_text_fails(spark):
    rows = [hit(0, "CLS", [param("ga_session_id", int_=1), param("metric_id", string="a"), param("session_engaged", string="true")])]
    with pytest.raises(Exception):
        property_summary(frame(spark, rows), 1).collect()


def test_empty_input_keeps_schema(spark):
    df = property_summary(frame(spark, [hit(0, "page_view", [param("ga_session_id", int_=1)])]), 1)
    assert df.count() == 0
    assert df.schema.simpleString() == SUMMARY.simpleString()


def test_output_unique_and_labels_constant(spark, sf_mid):
    df = core.web_vitals_summary(spark, sf_mid)
    assert df.groupBy("ga_session_id", "metric_id").count().where("count > 1").count() == 0
    per_session = df.groupBy("ga_session_id").agg(
        F.count_distinct("user_type").alias("a"), F.count_distinct("session_engagement").alias("b")
    )
    assert per_session.where("a > 1 or b > 1").count() == 0


def test_name_filter_reaches_scan(spark, sf_mid):
    plan = core.web_vitals_summary(spark, sf_mid)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "In(event_name" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_scans_read_every_shard_with_the_declared_schema(spark, sf_mid):
    from pagevitals.schema import EVENTS
    from tests.compare import duck

    daily = core.scan_event_shards(spark, sf_mid)
    both = core.scan_with_intraday(spark, sf_mid)
    assert daily.schema == EVENTS
    n_daily = int(duck("SELECT count(*) AS n FROM export_events", sf_mid)["n"][0])
    n_intra = int(duck("SELECT count(*) AS n FROM intraday_events", sf_mid)["n"][0])
    assert daily.count() == n_daily
    assert both.count() == n_daily + n_intra
    assert both.where(F.col("source") == "intraday").count() == n_intra


def test_sampled_sessions_are_whole_reproducible_and_about_a_tenth(spark, sf_mid):
    import math

    from pagevitals.plans import vitals

    summary = vitals.summary_rows(spark, sf_mid)
    sample = vitals.sampled_sessions_summary(spark, sf_mid, seed=7)
    key = ["property_id", "ga_session_id", "metric_id"]
    assert sample.join(summary, [summary[k].eqNullSafe(sample[k]) for k in key], "left_anti").count() == 0
    chosen = sample.select("property_id", "ga_session_id").distinct()
    whole = summary.join(chosen, ["property_id", "ga_session_id"], "left_semi")
    assert whole.count() == sample.count()
    n_sessions = summary.select("property_id", "ga_session_id").distinct().count()
    k = chosen.count()
    assert abs(k - 0.1 * n_sessions) <= 4 * math.sqrt(0.09 * n_sessions) + 1
    again = vitals.sampled_sessions_summary(spark, sf_mid, seed=7)
    assert sorted(map(tuple, again.select("property_id", "ga_session_id", "metric_id").collect()), key=repr) == sorted(
        map(tuple, sample.select("property_id", "ga_session_id", "metric_id").collect()), key=repr
    )


def executed_plan(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_the_nested_fields_used(spark, sf_mid):
    plan = core.web_vitals_summary(spark, sf_mid)._jdf.queryExecution().executedPlan().toString()
    read_schemas = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert read_schemas
    for line in read_schemas:
        for unused in ("browser", "language", "city", "transaction_id", "platform", "user_first_touch_timestamp"):
            assert unused not in line, unused


def test_raw_hits_are_shuffled_once_on_the_measurement_key(spark, sf_mid):
    plan = executed_plan(core.collapse_metric_reports(spark, sf_mid))
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert len(exchanges) == 1 and "metric_id" in exchanges[0]
    assert "partial_" in plan
