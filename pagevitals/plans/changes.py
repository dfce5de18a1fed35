"""What lies behind a change of a site's figures from one week to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagevitals.context import new_run_folder
from pagevitals.functions import columns as C
from pagevitals.plans.vitals import summary_rows
from pagevitals.sources.export import ExportTables


def poor_share_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each metric's weekly change in poor share, split by page and device into speed and traffic."""
    return split_change(summary_rows(spark, data_dir), ExportTables(data_dir).thresholds(spark))


def split_change(summary: DataFrame, thresholds: DataFrame, days: int = 7) -> DataFrame:
    """Tell for every page and device how much it moved its metric's share of poor values.

    A site's new period is the `days` days up to its latest one with values, the old
    period those before.  A page gets slower (speed_effect) or a larger part of the
    traffic (traffic_effect); summed over a metric's rows, both give its whole change.
    Metrics without values in one of the periods are left out.  Pages and devices are
    compared exactly, NULL as a value of its own; where one was seen in one period only,
    its poor share counts as unchanged.
    """
    cell = ["property_id", "metric_name", "page_path", "device_category"]
    spark = summary.sparkSession
    limits = thresholds.select("metric_name", "poor_above")
    poor = F.count_if(C.raw_metric("metric_name", "metric_value") > F.col("poor_above")).alias("n_poor")
    daily = summary.where(F.col("metric_value").isNotNull()).join(limits, "metric_name", "left").groupBy(*cell, "event_day").agg(F.count("*").alias("n"), poor)
    # Stored, as the latest day must be known before any count has its period.
    folder = new_run_folder(spark, "daily-poor-counts")
    daily.write.parquet(folder)
    daily = spark.read.schema(daily.schema).parquet(folder)

    age = F.date_diff("latest", "event_day")
    dated = daily.join(daily.groupBy("property_id").agg(F.max("event_day").alias("latest")), "property_id").where(age < 2 * days)
    in_period = {"new": age < days, "old": age >= days}
    sums = [F.sum(F.when(inside, F.col(n)).otherwise(0)).alias(f"{period}_{n}") for period, inside in in_period.items() for n in ("n", "n_poor")]
    cells = dated.groupBy(*cell).agg(*sums)
    totals = cells.groupBy("property_id", "metric_name").agg(*[F.sum(f"{period}_{n}").alias(f"{period}_all_{n}") for period in in_period for n in ("n", "n_poor")])
    both = cells.join(totals.where("old_all_n > 0 and new_all_n > 0"), ["property_id", "metric_name"])

    shares = both.select(
        *cell,
        *[(F.col(f"{p}_n") / F.col(f"{p}_all_n")).alias(f"{p}_weight") for p in ("old", "new")],
        *[F.when(F.col(f"{p}_n") > 0, F.col(f"{p}_n_poor") / F.col(f"{p}_n")).alias(f"{p}_poor") for p in ("old", "new")],
        ((F.col("old_all_n_poor") / F.col("old_all_n") + F.col("new_all_n_poor") / F.col("new_all_n")) / 2).alias("overall"),
    )
    old, new = F.coalesce("old_poor", "new_poor"), F.coalesce("new_poor", "old_poor")
    speed = (new - old) * (F.col("old_weight") + F.col("new_weight")) / 2
    traffic = (F.col("new_weight") - F.col("old_weight")) * ((old + new) / 2 - F.col("overall"))
    return shares.select(*cell, "old_weight", "new_weight", "old_poor", "new_poor", speed.alias("speed_effect"), traffic.alias("traffic_effect"))
