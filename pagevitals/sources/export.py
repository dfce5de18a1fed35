"""Readers for the web-analytics export.

A property's export is a set of daily shards and optional intraday shards.
Every reader passes a declared schema, so Parquet pushdown and nested-column
pruning see exactly the fields named, and an empty shard set still has a type.
Paths may be files, directories or globs; they are never listed by hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagevitals import schema as S

DAILY = "daily"
INTRADAY = "intraday"


def read_events(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Raw hits of one or more shard paths with the declared nested schema."""
    paths = [path] if isinstance(path, str) else list(path)
    return spark.read.schema(S.EVENTS).parquet(*paths)


#: Columns that tell where a stored hit lies.
PLACE = ("file", "row")


def read_hits(spark: SparkSession, daily_path: str | list[str], intraday_path: str | list[str] | None, with_place: bool = False) -> DataFrame:
    """Daily and intraday hits as one bag, tagged with their `source`.

    A hit present in both a daily and an intraday shard appears twice, as it
    does in the export; deduplication is a separate, explicit job.  `with_place` adds
    each hit's `file` and its number there, `row`, which are the same in every read.
    """
    place = [F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")] if with_place else []
    daily = read_events(spark, daily_path).select("*", F.lit(DAILY).alias("source"), *place)
    if intraday_path is None:
        return daily
    intraday = read_events(spark, intraday_path).select("*", F.lit(INTRADAY).alias("source"), *place)
    return daily.unionByName(intraday)


def read_site_properties(spark: SparkSession, path: str) -> DataFrame:
    """The tracked sites: id, time zone, fixed UTC offset, currency, host."""
    return spark.read.schema(S.SITE_PROPERTIES).parquet(path)


def read_vital_thresholds(spark: SparkSession, path: str) -> DataFrame:
    """Good and poor limits of each metric, in raw units."""
    return spark.read.schema(S.VITAL_THRESHOLDS).parquet(path)


def parse_property_id(text: str) -> int:
    """A property id given as text; anything but the digits 0-9 is rejected.

    This runs on the driver before any data is read.
    """
    if not isinstance(text, str) or not text or any(ch not in "0123456789" for ch in text):
        raise ValueError(f"property id must be all digits, got {text!r}")
    return int(text)


class ExportTables:
    """Locations of one export: hits, intraday hits, sites and thresholds.

    `root` is a folder holding `export_events`, `intraday_events`,
    `site_properties` and `vital_thresholds` Parquet datasets.
    """

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}.parquet"

    def daily(self, spark: SparkSession) -> DataFrame:
        return read_events(spark, self.path("export_events"))

    def intraday(self, spark: SparkSession) -> DataFrame:
        return read_events(spark, self.path("intraday_events"))

    def hits(self, spark: SparkSession, with_place: bool = False) -> DataFrame:
        return read_hits(spark, self.path("export_events"), self.path("intraday_events"), with_place)

    def sites(self, spark: SparkSession) -> DataFrame:
        return read_site_properties(spark, self.path("site_properties"))

    def thresholds(self, spark: SparkSession) -> DataFrame:
        return read_vital_thresholds(spark, self.path("vital_thresholds"))


def default_property_id(spark: SparkSession, tables: ExportTables) -> int:
    """The smallest tracked property id, used when a job is not given one.

    `site_properties` holds one row per tracked site, so this reads a handful
    of rows, never event data.
    """
    row = tables.sites(spark).agg(F.min("property_id").alias("p")).first()
    if row is None or row["p"] is None:
        raise ValueError("site_properties lists no property")
    return int(row["p"])
