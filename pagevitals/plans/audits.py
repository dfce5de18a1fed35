"""Data-quality audits of the raw export, run before a refresh.

They count what the summary silently drops or double-counts: late shards,
daily/intraday overlap, exact copies, missing session ids, odd event names,
repeated parameter keys, double-sent purchases and shard gaps.  All are single
aggregations over the scan, combined map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagevitals.functions import columns as C
from pagevitals.schema import TRACKED_NAMES
from pagevitals.sources.export import ExportTables

HIT_IDENTITY = ("property_id", "event_timestamp", "event_name", "user_pseudo_id", "event_params")


def hit_digest(*columns: str | Column) -> Column:
    """SHA-256 of some columns, by default a hit's identity.  JSON with its nulls written out tells any two apart."""
    return F.unhex(F.sha2(F.to_json(F.struct(*(columns or HIT_IDENTITY)), {"ignoreNullFields": "false"}), 256))


def _unsigned_zeros(value: Column, *fields: str) -> Column:
    """A struct whose given numbers are 0.0 where they were -0.0, which equals it but is written differently."""
    for field in fields:
        value = value.withField(field, value[field] + F.lit(0.0))
    return value


def _entries_with_first_flag(hits: DataFrame, *keep: str) -> DataFrame:
    """One row per parameter entry, flagged when it is its key's first entry in its row.

    NULL keys are one key value of their own.  `key_count` is how many entries
    of the row share the entry's key.
    """
    tagged = hits.select(
        *keep,
        F.transform(
            "event_params", lambda e: F.struct(e["key"].isNull().alias("n"), F.coalesce(e["key"], F.lit("")).alias("k"))
        ).alias("_tags"),
        "event_params",
    )
    exploded = tagged.select(*keep, "_tags", F.posexplode("event_params").alias("_pos", "e"))
    tag = F.element_at("_tags", F.col("_pos") + 1)
    return exploded.select(
        *keep,
        F.col("e.key").alias("key"),
        F.col("e.value").alias("value"),
        (F.array_position("_tags", tag) == F.col("_pos") + 1).alias("is_first"),
        F.size(F.filter("_tags", lambda t: t == tag)).alias("key_count"),
    )


def param_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which parameter keys each event carries and in which typed slots values arrive."""
    entries = _entries_with_first_flag(ExportTables(data_dir).hits(spark), "source", "event_name")
    v = F.col("value")
    empty = v.isNull() | (
        v["string_value"].isNull() & v["int_value"].isNull() & v["float_value"].isNull() & v["double_value"].isNull()
    )
    return entries.groupBy("source", "event_name", "key").agg(
        F.count(F.lit(1)).alias("n_entries"),
        F.count(v["string_value"]).alias("n_string"),
        F.count(v["int_value"]).alias("n_int"),
        F.count(v["float_value"]).alias("n_float"),
        F.count(v["double_value"]).alias("n_double"),
        F.count_if(empty).alias("n_empty"),
        F.count_if("is_first").alias("n_rows"),
    )


def repeated_param_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits whose parameter list holds a key twice or more, per source, event and key."""
    entries = _entries_with_first_flag(ExportTables(data_dir).hits(spark), "source", "event_name")
    repeated = entries.where(F.col("is_first") & (F.col("key_count") >= 2))
    return repeated.groupBy("source", "event_name", "key").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("key_count").cast("long").alias("n_entries")
    )


def late_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily-shard hits that landed in a shard other than their own day, with the lag."""
    daily = ExportTables(data_dir).daily(spark)
    late = daily.where(F.col("table_suffix") != F.col("event_date"))
    return late.groupBy("property_id", "event_date", "table_suffix").agg(
        F.date_diff(C.parse_yyyymmdd("table_suffix"), C.parse_yyyymmdd("event_date")).cast("int").alias("lag_days"),
        F.count(F.lit(1)).alias("n_rows"),
    ).select("property_id", "event_date", "table_suffix", "lag_days", "n_rows")


def _identity_match(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    cond = [left[c].eqNullSafe(right[c]) for c in HIT_IDENTITY]
    return left.join(right, cond, how)


def daily_intraday_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per property and day, intraday hits that duplicate a daily-shard hit.

    Daily hits are first matched to the few intraday ones by a hash of their
    identity, so that only likely partners are shuffled with their parameters.
    """
    tables = ExportTables(data_dir)
    intraday = tables.intraday(spark).withColumn("day", F.regexp_replace("table_suffix", "^intraday_", ""))
    identity = F.xxhash64(*HIT_IDENTITY).alias("_identity")
    daily_ids = tables.daily(spark).select(*HIT_IDENTITY, identity).join(intraday.select(identity).distinct(), "_identity", "left_semi")
    shared = _identity_match(intraday.alias("i"), daily_ids.alias("d"), "left_semi")
    per_day = intraday.groupBy("property_id", "day").agg(F.count(F.lit(1)).alias("n_intraday"))
    shared_per_day = shared.groupBy("property_id", "day").agg(F.count(F.lit(1)).alias("n_shared"))
    daily_per_shard = tables.daily(spark).groupBy("property_id", F.col("table_suffix").alias("day")).agg(
        F.count(F.lit(1)).alias("n_daily")
    )
    out = per_day.join(daily_per_shard, ["property_id", "day"], "left").join(shared_per_day, ["property_id", "day"], "left")
    return out.select(
        "property_id",
        "day",
        "n_intraday",
        F.coalesce("n_daily", F.lit(0)).alias("n_daily"),
        F.coalesce("n_shared", F.lit(0)).alias("n_shared"),
    )


def exact_duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shard, rows that are exact copies of another row (nested columns included).

    Rows are told apart by a digest of all their columns, so that the shuffle carries
    a few bytes per row, whatever share of them are copies.  Copies combine map-side.
    """
    hits = ExportTables(data_dir).hits(spark)
    shard = ["source", "table_suffix"]
    plain = {
        "event_params": F.transform("event_params", lambda e: e.withField("value", _unsigned_zeros(e["value"], "float_value", "double_value"))),
        "ecommerce": _unsigned_zeros(F.col("ecommerce"), "purchase_revenue"),
    }
    columns = [plain.get(c, F.col(c)).alias(c) for c in hits.columns if c not in shard]
    copies = hits.groupBy(*shard, hit_digest(*columns).alias("row")).agg(F.count(F.lit(1)).alias("n"))
    out = copies.groupBy(*shard).agg(F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"))
    return out.select(*shard, "n_rows", "n_distinct", (F.col("n_rows") - F.col("n_distinct")).alias("n_extra"))


def _session_entry_state(params: str = "event_params") -> tuple[Column, Column, Column]:
    has_key = F.coalesce(F.exists(params, lambda e: e["key"] == F.lit("ga_session_id")), F.lit(False))
    usable = F.coalesce(
        F.exists(params, lambda e: (e["key"] == F.lit("ga_session_id")) & e["value"]["int_value"].isNotNull()), F.lit(False)
    )
    text = F.coalesce(
        F.exists(params, lambda e: (e["key"] == F.lit("ga_session_id")) & e["value"]["string_value"].isNotNull()),
        F.lit(False),
    )
    return has_key, usable, text


def session_id_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shard, hits the summary must drop for lacking a usable session id."""
    has_key, usable, text = _session_entry_state()
    hits = ExportTables(data_dir).hits(spark)
    return hits.groupBy("property_id", "source", "table_suffix").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(~has_key).alias("n_no_session"),
        F.count_if(has_key & ~usable & text).alias("n_text_session"),
        F.count_if(usable).alias("n_usable"),
    )


def _folded_name(name: Column) -> Column:
    return F.lower(F.regexp_replace(name, r"^\s+|\s+$", ""))


def untracked_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits named NULL or a case/spacing variant of a tracked name, which the summary drops."""
    hits = ExportTables(data_dir).hits(spark)
    folded = _folded_name(F.col("event_name"))
    matches = F.lit(None).cast("string")
    for name in reversed(TRACKED_NAMES):
        matches = F.when(folded == F.lit(name.lower()), F.lit(name)).otherwise(matches)
    variants = hits.where(F.col("event_name").isNull() | (~F.col("event_name").isin(*TRACKED_NAMES) & matches.isNotNull()))
    return variants.groupBy("source", "event_name", matches.alias("matches")).agg(F.count(F.lit(1)).alias("n_rows"))


def busiest_clients_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top three browsers by hit count per site and day, with their share of the day's hits."""
    hits = ExportTables(data_dir).hits(spark)
    totals = hits.groupBy("property_id", "event_date").agg(F.count(F.lit(1)).alias("day_rows"))
    per_user = (
        hits.where(F.col("user_pseudo_id").isNotNull())
        .groupBy("property_id", "event_date", "user_pseudo_id")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    w = Window.partitionBy("property_id", "event_date").orderBy(F.col("n_rows").desc(), F.col("user_pseudo_id").asc())
    top = per_user.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= 3)
    return top.join(totals, ["property_id", "event_date"]).select(
        "property_id",
        "event_date",
        F.col("rank").cast("int").alias("rank"),
        "user_pseudo_id",
        "n_rows",
        (F.col("n_rows") / F.col("day_rows")).alias("share"),
    )


def local_vs_utc_day_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per property, hits whose event_date disagrees with the site's local or the UTC day.

    Hits of properties that the site table does not list are counted apart.
    """
    tables = ExportTables(data_dir)
    hits = tables.hits(spark).select("property_id", "event_timestamp", "event_date")
    sites = tables.sites(spark).select("property_id", "utc_offset_minutes", F.lit(True).alias("_known"))
    joined = hits.join(sites, "property_id", "left")
    known = F.coalesce(F.col("_known"), F.lit(False))
    utc_date = C.yyyymmdd(C.utc_day_of_micros("event_timestamp"))
    local_date = C.yyyymmdd(C.local_day_of_micros("event_timestamp", "utc_offset_minutes"))
    return joined.groupBy("property_id").agg(
        F.count_if(known).alias("n_rows"),
        F.count_if(known & (utc_date != F.col("event_date"))).alias("n_utc_differs"),
        F.count_if(known & (local_date != F.col("event_date"))).alias("n_mismatch"),
        F.count_if(~known).alias("n_unknown_property"),
    )


def duplicate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase transactions sent more than once at different times."""
    hits = ExportTables(data_dir).hits(spark)
    purchases = hits.where((F.col("event_name") == "purchase") & F.col("ecommerce.transaction_id").isNotNull())
    grouped = purchases.groupBy("property_id", F.col("ecommerce.transaction_id").alias("transaction_id")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("event_timestamp").alias("n_times"),
        F.min("ecommerce.purchase_revenue").alias("min_revenue"),
        F.max("ecommerce.purchase_revenue").alias("max_revenue"),
    )
    return grouped.where(F.col("n_times") >= 2)


def shard_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and source, the shard days present, the newest, and the days missing."""
    hits = ExportTables(data_dir).hits(spark)
    days = hits.select("property_id", "source", C.shard_day("table_suffix").alias("day")).distinct()
    out = days.groupBy("property_id", "source").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count("day").alias("n_shards")
    )
    span = F.date_diff("last_day", "first_day") + 1
    return out.select("property_id", "source", "first_day", "last_day", "n_shards", (span - F.col("n_shards")).cast("long").alias("n_missing"))


PLACEHOLDERS = ("(not set)", "(none)", "")


def traffic_field_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shard, hits whose acquisition fields are missing or placeholders.

    The summary reports the smallest non-NULL medium, source and campaign of
    a measurement, so shards that drop these fields (intraday shards often do)
    shift the channel columns; placeholders such as `(not set)` are counted
    apart from NULLs.
    """
    hits = ExportTables(data_dir).hits(spark)
    fields = ("medium", "source", "name")
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for f in fields:
        c = F.col(f"traffic_source.{f}")
        aggs.append(F.count_if(c.isNull()).alias(f"n_null_{f}"))
        aggs.append(F.count_if(F.trim(c).isin(*PLACEHOLDERS)).alias(f"n_placeholder_{f}"))
    return hits.groupBy("property_id", "source", "table_suffix").agg(*aggs)
