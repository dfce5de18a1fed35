"""Small stored summaries per day that answer for any days, without reading the hits again.

A sketch of bounded size stands for a day's values or visitors.  Sketches of several
days merge into one for all of them, so each new day costs one small write, and a
report over any period reads sketches only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagevitals.context import new_run_folder
from pagevitals.plans.vitals import summary_rows
from pagevitals.sources.export import ExportTables

# Quantile sketch size: ranks are off by about 0.3% of the values, and exact up to this many.
QUANTILE_K = 1000
# Distinct-count sketch size: 2^16 ids, about 0.4% relative standard error, and exact up to that many.
VISITOR_LG_K = 16


def store_page_sketches(summary: DataFrame, root: str) -> None:
    """Store one quantile sketch per property, day, page and metric of the summary rows with a value."""
    valued = summary.where(F.col("metric_value").isNotNull())
    daily = valued.groupBy("property_id", "event_day", "page_path", "metric_name").agg(
        F.count("*").alias("n"), F.kll_sketch_agg_double("metric_value", F.lit(QUANTILE_K)).alias("sketch")
    )
    daily.write.mode("append").partitionBy("event_day").parquet(root)


def page_p75(sketches: DataFrame, ranges: DataFrame) -> DataFrame:
    """75th percentile of each page and metric over day ranges (property_id, first_day, last_day, inclusive)."""
    in_range = sketches.join(ranges, (sketches["property_id"] == ranges["property_id"]) & F.col("event_day").between(F.col("first_day"), F.col("last_day"))).drop(ranges["property_id"])
    merged = in_range.groupBy("property_id", "page_path", "metric_name", "first_day", "last_day").agg(
        F.sum("n").alias("n_values"), F.kll_merge_agg_double("sketch", F.lit(QUANTILE_K)).alias("sketch")
    )
    return merged.withColumn("p75", F.kll_sketch_get_quantile_double("sketch", F.lit(0.75))).drop("sketch")


def page_p75_any_period(spark: SparkSession, data_dir: str, days: tuple[int, ...] = (7, 28), root: str | None = None) -> DataFrame:
    """Each page's 75th percentiles over the last 7 and 28 days, from stored daily sketches.

    `root` names a folder with sketches; without one, they are built first.  Other
    periods are asked of `page_p75`.
    """
    if root is None:
        root = new_run_folder(spark, "page-sketches")
        store_page_sketches(summary_rows(spark, data_dir), root)
    fields = "property_id long, page_path string, metric_name string, n long, sketch binary, event_day date"
    sketches = spark.read.schema(fields).parquet(root)
    latest = sketches.groupBy("property_id").agg(F.max("event_day").alias("last_day"))
    ranges = latest.select("property_id", "last_day", F.explode(F.array(*[F.lit(n) for n in days])).alias("n")).select(
        "property_id", F.date_sub("last_day", F.col("n") - 1).alias("first_day"), "last_day"
    )
    return page_p75(sketches, ranges)


def store_visitor_sketches(hits: DataFrame, root: str) -> None:
    """Store one sketch of the browsers seen per property and day."""
    daily = hits.where(F.col("user_pseudo_id").isNotNull()).groupBy("property_id", "event_date")
    daily.agg(F.theta_sketch_agg("user_pseudo_id", VISITOR_LG_K).alias("sketch")).write.mode("append").partitionBy("property_id").parquet(root)


def shared_visitors(sketches: DataFrame) -> DataFrame:
    """How many browsers any two days of a property have in common, estimated from their sketches.

    With up to 65,536 browsers on two days the numbers are exact; beyond that, the shared
    ones are off by well under 2% of those seen on either day.
    """
    first = sketches.select("property_id", F.col("event_date").alias("first_date"), F.col("sketch").alias("first"))
    second = sketches.select("property_id", F.col("event_date").alias("second_date"), F.col("sketch").alias("second"))
    pairs = first.join(second, "property_id").where("first_date < second_date")
    estimate = lambda sketch, name: F.theta_sketch_estimate(sketch).cast("long").alias(name)
    return pairs.select(
        "property_id", "first_date", "second_date", estimate("first", "n_first_est"), estimate("second", "n_second_est"), estimate(F.theta_intersection("first", "second"), "n_shared_est")
    )


def shared_visitors_by_day(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Browsers that any two days share, from stored daily sketches; they are built where `root` is not given."""
    if root is None:
        root = new_run_folder(spark, "visitor-sketches")
        store_visitor_sketches(ExportTables(data_dir).hits(spark), root)
    return shared_visitors(spark.read.schema("event_date string, sketch binary, property_id long").parquet(root))
