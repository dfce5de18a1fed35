"""Invariants of the summary: zone, order and sharding change nothing; copies change only sums."""

from pyspark.sql import functions as F

from pagevitals.operators.summary import property_summary
from pagevitals.sources.export import ExportTables

PID = 318406275


def as_bag(df):
    flat = df.withColumn("event_timestamp", F.unix_micros("event_timestamp"))
    return sorted(map(tuple, flat.collect()), key=repr)


def test_session_time_zone_changes_nothing(spark, sf_small):
    hits = ExportTables(sf_small).hits(spark)
    base = as_bag(property_summary(hits, PID))
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        tokyo = as_bag(property_summary(hits, PID))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert tokyo == base


def test_row_order_and_file_split_change_nothing(spark, sf_small, tmp_path):
    hits = ExportTables(sf_small).hits(spark)
    base = as_bag(property_summary(hits, PID))
    shuffled = hits.withColumn("_r", F.rand(7)).repartition(5, "_r").sortWithinPartitions("_r").drop("_r")
    shuffled.write.parquet(str(tmp_path / "split"))
    reread = spark.read.parquet(str(tmp_path / "split"))
    assert as_bag(property_summary(reread, PID)) == base


def test_duplicated_input_changes_only_revenue(spark, sf_small):
    hits = ExportTables(sf_small).hits(spark)
    once = property_summary(hits, PID)
    twice = property_summary(hits.unionByName(hits), PID)
    key = ["ga_session_id", "metric_id"]
    joined = once.alias("a").join(twice.alias("b"), [once[k].eqNullSafe(twice[k]) for k in key], "full")
    assert joined.where(F.col("a.ga_session_id").isNull() | F.col("b.ga_session_id").isNull()).count() == 0
    same = [c for c in once.columns if c != "session_revenue"]
    for c in same:
        assert joined.where(~F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}"))).count() == 0, c
    doubled = joined.where(F.col("a.session_revenue").isNotNull())
    assert doubled.where(F.abs(F.col("b.session_revenue") - 2 * F.col("a.session_revenue")) > 1e-9).count() == 0
