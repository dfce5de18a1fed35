"""Jobs that store tables: summary refreshes, dashboard reads, ingestion, validation, dedupe.

Every stored table lives under a folder given by the caller, or under the
shared warehouse folder of the session (see `pagevitals.context`).  Tables are
replaced only by committing a new manifest after all files are written.
"""

from __future__ import annotations

import json

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagevitals import schema as S
from pagevitals.context import new_run_folder
from pagevitals.functions import columns as C
from pagevitals.operators.collapse import collapse_reports
from pagevitals.operators.extract import extract_event_params
from pagevitals.operators.summary import materialize, summarize_groups, with_event_day
from pagevitals.sources import tables as store
from pagevitals.sources.export import PLACE, ExportTables, default_property_id, parse_property_id
from pagevitals.plans.audits import hit_digest

CLUSTER = ("metric_name", "ga_session_id")


def summary_table(spark: SparkSession, root: str) -> store.VersionedTable:
    return store.VersionedTable(spark, root, S.STORED_SUMMARY)


def shard_fingerprints(hits: DataFrame) -> list[dict]:
    """A version stamp of every shard: its row count and a hash over all columns of its rows.

    Any corrected value changes the stamp; see `row_hash`.  The result has one row per
    shard.
    """
    stamp = C.row_hash(S.T.StructType([f for f in hits.schema.fields if f.name != "source"]))
    rows = hits.groupBy("source", "table_suffix").agg(
        F.count(F.lit(1)).alias("n"), F.sum(stamp.cast("decimal(38,0)")).cast("string").alias("h")
    )
    return [r.asDict() for r in rows.orderBy("source", "table_suffix").collect()]


def session_index(hits: DataFrame) -> DataFrame:
    """Which client session ids each shard holds (tracked hits only)."""
    ex = extract_event_params(hits, keep=("source",))
    return ex.where(F.col("ga_session_id").isNotNull()).select("table_suffix", "ga_session_id").distinct()


def index_of_groups(groups: DataFrame) -> DataFrame:
    """The shard session index, from groups collapsed with their shard sets."""
    return groups.select("property_id", F.explode("shards").alias("table_suffix"), "ga_session_id").distinct()


def refresh_summary(spark: SparkSession, hits: DataFrame, property_id: str | int, root: str, stamps: list[dict] | None = None) -> DataFrame:
    """Rebuild one property's stored summary from all its shards and read it back.

    The id is checked before anything is read.  The new version is written
    beside the old one, clustered by metric within each day, and committed
    only when complete, with the shard fingerprints and session index it was
    built from (which incremental refreshes start from).  `stamps` gives these
    fingerprints where they are known.
    """
    pid = parse_property_id(str(property_id))
    scoped = hits.where(F.col("property_id") == F.lit(pid))
    table = summary_table(spark, root)
    groups = collapse_reports(extract_event_params(scoped), with_shards=True).persist(StorageLevel.MEMORY_AND_DISK)
    rows = with_event_day(summarize_groups(groups).select(*S.SUMMARY_COLUMNS))
    index_root = new_run_folder(spark, "session-index")
    index_of_groups(groups).write.parquet(index_root)
    table.replace(rows, CLUSTER, {"property_id": pid, "shards": shard_fingerprints(scoped) if stamps is None else stamps, "session_index": index_root})
    groups.unpersist()
    return table.read()


def refresh_web_vitals_summary(spark: SparkSession, data_dir: str, property_id: str | None = None, root: str | None = None) -> DataFrame:
    """Rebuild the stored summary of one property (default: the smallest tracked one)."""
    tables = ExportTables(data_dir)
    pid = parse_property_id(property_id) if property_id is not None else default_property_id(spark, tables)
    return refresh_summary(spark, tables.hits(spark), pid, root or new_run_folder(spark, f"summary-{pid}"))


def refresh_all_properties(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Refresh the stored summary of every tracked site in one pass, each in its own table.

    All sites are computed from one scan.  A site whose hits repeat a summary
    key or hold an engagement flag that is no number fails alone: its rows are flagged instead of failing the job, its
    table keeps its previous version, and the error is raised after every
    other site is committed.  Good sites are written by one job partitioned
    by site and day; each site's table then commits a manifest pointing at
    its own partitions.  Sites without tracked hits get an empty table.
    """
    tables = ExportTables(data_dir)
    root = root or new_run_folder(spark, "summaries")
    sites = tables.sites(spark)
    ids = [int(r["property_id"]) for r in sites.select("property_id").distinct().orderBy("property_id").collect()]
    hits = tables.hits(spark).join(sites.select("property_id"), "property_id", "left_semi")
    extracted = extract_event_params(hits, strict=False)
    groups = collapse_reports(extracted, with_shards=True, flags=("repeated_key",)).persist(StorageLevel.MEMORY_AND_DISK)
    failed = sorted(int(r["property_id"]) for r in groups.where("repeated_key").select("property_id").distinct().collect())
    good = groups.where(F.col("ga_session_id").isNotNull() & ~F.col("property_id").isin(*failed))
    rows = with_event_day(summarize_groups(good))
    run_id = store.new_run_id()
    data_root, index_root = f"{root}/_runs/{run_id}/summary", f"{root}/_runs/{run_id}/session_index"
    ordered = rows.repartitionByRange("property_id", "event_day", *CLUSTER).sortWithinPartitions("property_id", "event_day", *CLUSTER)
    ordered.write.partitionBy("property_id", "event_day").parquet(data_root)
    index_of_groups(good).write.partitionBy("property_id").parquet(index_root)
    prints: dict[int, list[dict]] = {}
    for entry in shard_fingerprints(hits.withColumn("source", F.concat_ws("|", F.col("property_id").cast("string"), "source"))):
        pid_text, source = entry["source"].split("|", 1)
        prints.setdefault(int(pid_text), []).append({**entry, "source": source})
    for pid in ids:
        if pid in failed:
            continue
        folder = f"{data_root}/property_id={pid}"
        days = {n.split("=", 1)[1]: f"{folder}/{n}" for n in store.list_names(spark, folder) if n.startswith("event_day=")}
        summary_table(spark, f"{root}/analytics_{pid}").commit_external(
            days,
            data_root,
            [["property_id", "long"]],
            {"property_id": pid, "shards": prints.get(pid, []), "session_index": f"{index_root}/property_id={pid}"},
        )
    groups.unpersist()
    if failed:
        raise RuntimeError(f"refresh failed for properties {failed}: a parameter list repeats a summary key or holds an engagement flag that is no number")
    stored_schema = S.T.StructType(
        [f for f in S.STORED_SUMMARY.fields if f.name != "event_day"]
        + [S.T.StructField("property_id", S.T.LongType()), S.T.StructField("event_day", S.T.DateType())]
    )
    out = spark.read.schema(stored_schema).option("basePath", data_root).parquet(data_root) if days_written(spark, data_root) else spark.createDataFrame([], stored_schema)
    return out.select("property_id", *[f.name for f in S.STORED_SUMMARY.fields])


def days_written(spark: SparkSession, folder: str) -> bool:
    """Whether a partitioned write produced any partition folder."""
    return any("=" in n for n in store.list_names(spark, folder))


def read_dashboard_slice(
    spark: SparkSession,
    data_dir: str,
    property_id: str | None = None,
    first_day: str | None = None,
    last_day: str | None = None,
    metrics: tuple[str, ...] = S.METRIC_NAMES,
    root: str | None = None,
) -> DataFrame:
    """A dashboard's read of the stored summary: a day range and a set of metrics.

    Only the day partitions in range are opened; the metric filter then
    prunes row groups, because files are sorted by metric within each day.
    Without a stored table at `root`, one is built first.
    """
    table_root = root
    if table_root is None or not store.exists(spark, f"{table_root}/_commits"):
        refreshed_root = table_root or new_run_folder(spark, "dashboard-summary")
        refresh_web_vitals_summary(spark, data_dir, property_id, refreshed_root)
        table_root = refreshed_root
    table = summary_table(spark, table_root)
    days = [d for d in (table.manifest() or {"partitions": {}})["partitions"] if (first_day is None or d >= first_day) and (last_day is None or d <= last_day)]
    return table.read(days).where(F.col("metric_name").isin(*metrics))


def incremental_refresh(spark: SparkSession, hits: DataFrame, property_id: int, root: str, changed: list[str] | None = None, stamps: list[dict] | None = None) -> DataFrame:
    """Bring a stored summary up to date after shards were added, replaced or removed.

    `changed` lists the affected table suffixes; by default they are found by
    comparing the fingerprints of all shards (`stamps`, where they are known) with
    those the stored version was built from.  Every session seen in a changed shard, before or after the
    change, is recomputed from the shards that hold it, which the stored session
    index tells; no other shard is read.  Only the day partitions holding old or
    new rows of those sessions are rewritten, and days left empty disappear.
    """
    pid = parse_property_id(str(property_id))
    scoped = hits.where(F.col("property_id") == F.lit(pid))
    table = summary_table(spark, root)
    manifest = table.manifest()
    if manifest is None:
        return refresh_summary(spark, hits, pid, root, stamps)
    before = manifest.get("shards", [])
    if changed is None:
        current_prints = shard_fingerprints(scoped) if stamps is None else stamps
        changed = sorted({s["table_suffix"] for s in [*before, *current_prints] if s not in before or s not in current_prints})
    else:
        current_prints = [s for s in before if s["table_suffix"] not in changed] + shard_fingerprints(scoped.where(F.col("table_suffix").isin(*changed)))
    if not changed:
        return table.read()

    index_schema = "table_suffix string, ga_session_id long"
    old_index = (
        spark.read.schema(index_schema).parquet(manifest["session_index"])
        if store.exists(spark, manifest["session_index"])
        else spark.createDataFrame([], index_schema)
    )
    in_changed = F.col("table_suffix").isin(*changed)
    index_root = new_run_folder(spark, "session-index")
    old_index.where(~in_changed).unionByName(session_index(scoped.where(in_changed))).write.parquet(index_root)
    new_index = spark.read.schema(index_schema).parquet(index_root)
    touched = old_index.where(in_changed).unionByName(new_index.where(in_changed)).select("ga_session_id").distinct()
    holding = [r["table_suffix"] for r in new_index.join(touched, "ga_session_id", "left_semi").select("table_suffix").distinct().collect()]
    extracted = extract_event_params(scoped.where(F.col("table_suffix").isin(*holding))).join(touched, "ga_session_id", "left_semi")
    touched_groups = materialize(collapse_reports(extracted))
    fresh = with_event_day(summarize_groups(touched_groups).select(*S.SUMMARY_COLUMNS)).persist(StorageLevel.MEMORY_AND_DISK)
    old_rows = table.read()
    old_touched_days = old_rows.join(touched, "ga_session_id", "left_semi").select("event_day")
    days = [str(r["event_day"]) for r in old_touched_days.unionByName(fresh.select("event_day")).distinct().collect()]
    kept = table.read(days).join(touched, "ga_session_id", "left_anti")
    rewritten = kept.unionByName(fresh.select(*kept.columns))
    table.replace_days(
        rewritten,
        days,
        CLUSTER,
        {"property_id": pid, "shards": current_prints, "session_index": index_root, "applied": changed, "based_on": manifest["run"]},
    )
    fresh.unpersist()
    touched_groups.unpersist()
    return table.read()


EVENTS_STORED = S.T.StructType(
    [f for f in S.EVENTS.fields if f.name not in ("property_id", "table_suffix")]
    + [
        S.T.StructField("load", S.T.StringType()),
        S.T.StructField("property_id", S.T.LongType()),
        S.T.StructField("source", S.T.StringType()),
        S.T.StructField("table_suffix", S.T.StringType()),
    ]
)


def current_loads(spark: SparkSession, root: str) -> dict[tuple[str, str], dict]:
    """The newest ledger entry of every shard that is still in the input, keyed by (source, table_suffix)."""
    ledger = f"{root}/_ledger"
    current: dict[tuple[str, str], dict] = {}
    for name in store.list_names(spark, ledger):
        if name.endswith(".json"):
            for entry in json.loads(store.read_text(spark, f"{ledger}/{name}")):
                current[(entry["source"], entry["table_suffix"])] = entry
    return {shard: entry for shard, entry in current.items() if entry["n"]}


def read_loaded_events(spark: SparkSession, root: str) -> DataFrame:
    """The stored events table: for every shard, the rows of its newest load only."""
    paths = [
        f"{root}/events/load={e['load']}/property_id=*/source={e['source']}/table_suffix={e['table_suffix']}"
        for e in current_loads(spark, root).values()
    ]
    if not paths:
        return spark.createDataFrame([], EVENTS_STORED).drop("load")
    rows = spark.read.schema(EVENTS_STORED).option("basePath", f"{root}/events").parquet(*sorted(paths))
    return rows.drop("load")


def ingest_shards(spark: SparkSession, hits: DataFrame, root: str, only: set[tuple[str, str]] | None = None) -> DataFrame:
    """Load shards into one typed events table partitioned by property and shard.

    Each load writes the shards it takes under its own `load=<run>` folder and
    then appends a ledger entry per shard (with the shard's fingerprint).  The
    table is, for every shard, its newest load, so a reloaded shard replaces
    its earlier rows without any file being overwritten, and a restart loads
    only shards missing from the ledger or changed since.  A shard that left the
    input gets an entry without rows and is no longer part of the table.  With `only`,
    a set of (source, table_suffix), other stored shards stay as they are.  Returns what
    each stored shard holds.
    """
    prints = shard_fingerprints(hits)
    loaded = current_loads(spark, root)
    missing = []
    for shard in prints:
        entry = loaded.get((shard["source"], shard["table_suffix"]))
        if entry is None or (entry["n"], entry["h"]) != (shard["n"], shard["h"]):
            missing.append(shard)
    present = {(shard["source"], shard["table_suffix"]) for shard in prints}
    gone = [{"source": source, "table_suffix": suffix, "n": 0, "h": None} for source, suffix in loaded if (source, suffix) not in present and (only is None or (source, suffix) in only)]
    run_id = store.new_run_id()
    if missing:
        wanted = spark.createDataFrame([(s["source"], s["table_suffix"]) for s in missing], "source string, table_suffix string")
        todo = hits.join(F.broadcast(wanted), ["source", "table_suffix"], "left_semi")
        store.write_partitioned(todo, f"{root}/events/load={run_id}", "property_id", "source", "table_suffix")
    if missing or gone:
        entries = [{**s, "load": run_id} for s in [*missing, *gone]]
        store.write_text(spark, f"{root}/_ledger/{run_id}.json", json.dumps(entries))
    stored = read_loaded_events(spark, root)
    return stored.groupBy("property_id", "source", "table_suffix").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("event_name").isin(*S.TRACKED_NAMES)).alias("n_tracked"),
        C.micros_to_timestamp(F.min("event_timestamp")).alias("first_event"),
        C.micros_to_timestamp(F.max("event_timestamp")).alias("last_event"),
    )


def ingest_export_shards(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Load all daily and intraday shards into one stored events table and report them."""
    return ingest_shards(spark, ExportTables(data_dir).hits(spark), root or new_run_folder(spark, "events"))


def validation_rules(hits: DataFrame) -> DataFrame:
    """Input rows with the array of rules they fail (empty when clean)."""
    p = F.col("event_params")
    tracked = F.col("event_name").isin(*S.TRACKED_NAMES)
    metric = F.col("event_name").isin(*S.METRIC_NAMES)

    def entries(key: str) -> F.Column:
        return F.filter(p, lambda e: e["key"] == F.lit(key))

    usable_session = F.coalesce(F.exists(p, lambda e: (e["key"] == "ga_session_id") & e["value"]["int_value"].isNotNull()), F.lit(False))
    keys = F.transform(F.filter(p, lambda e: e["key"].isin(*S.SUMMARY_PARAM_KEYS)), lambda e: e["key"])
    repeated = F.coalesce(F.size(F.array_distinct(keys)) < F.size(keys), F.lit(False))
    bad_flag = F.coalesce(
        F.exists(
            entries("session_engaged"),
            lambda e: e["value"]["double_value"].isNull()
            & e["value"]["int_value"].isNull()
            & e["value"]["string_value"].isNotNull()
            & ~C.is_decimal_text(e["value"]["string_value"]),
        ),
        F.lit(False),
    )
    mv = entries("metric_value")
    text_metric = F.coalesce(
        F.forall(mv, lambda e: e["value"]["double_value"].isNull() & e["value"]["int_value"].isNull())
        & F.exists(mv, lambda e: e["value"]["string_value"].isNotNull()),
        F.lit(False),
    )
    rules = F.array_compact(
        F.array(
            F.when(F.col("event_name").isNull(), F.lit("no_event_name")),
            F.when(p.isNull() | (F.size(p) == 0), F.lit("no_params")),
            F.when(F.coalesce(tracked, F.lit(False)) & ~usable_session, F.lit("no_session_id")),
            F.when(F.coalesce(tracked, F.lit(False)) & repeated, F.lit("repeated_key")),
            F.when(bad_flag, F.lit("bad_engaged_flag")),
            F.when(F.coalesce(metric, F.lit(False)) & text_metric, F.lit("text_metric_value")),
        )
    )
    return hits.withColumn("rules", rules)


def validate_hits(spark: SparkSession, hits: DataFrame, root: str) -> DataFrame:
    """Split hits into a quarantine (failing rows whole, with their rule) and clean input.

    The two outputs are written by two scans of the input rather than by
    caching it: the rules are cheap to recompute, while caching would copy the
    whole raw table onto executor disks.  Returns one row per failed rule per
    input row, read back from the quarantine.
    """
    tagged = validation_rules(hits)
    quarantine = tagged.where(F.size("rules") > 0).select("*", F.explode("rules").alias("rule")).drop("rules")
    store.write_partitioned(quarantine, f"{root}/quarantine", "source")
    store.write_partitioned(tagged.where(F.size("rules") == 0).drop("rules"), f"{root}/clean", "source")
    stored = spark.read.schema(QUARANTINE_STORED).parquet(f"{root}/quarantine")
    return stored.select("source", "table_suffix", "property_id", "event_timestamp", "event_name", "user_pseudo_id", "rule")


CLEAN_STORED = S.T.StructType(S.EVENTS.fields + [S.T.StructField("source", S.T.StringType())])
QUARANTINE_STORED = S.T.StructType(S.EVENTS.fields + [S.T.StructField("rule", S.T.StringType()), S.T.StructField("source", S.T.StringType())])


def read_clean_hits(spark: SparkSession, root: str) -> DataFrame:
    """The hits of a validation run that failed no rule, with their source."""
    return spark.read.schema(CLEAN_STORED).parquet(f"{root}/clean")


def refresh_from_clean(spark: SparkSession, validated_root: str, property_id: str | int, table_root: str) -> DataFrame:
    """Rebuild a property's stored summary from the clean output of a validation run."""
    return refresh_summary(spark, read_clean_hits(spark, validated_root), property_id, table_root)


def validate_export_events(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Check every raw hit against the summary's rules and set failing ones aside."""
    return validate_hits(spark, ExportTables(data_dir).hits(spark), root or new_run_folder(spark, "validated"))


DEDUPED_STORED = S.T.StructType(
    [S.T.StructField("source", S.T.StringType())]
    + [f for f in S.EVENTS.fields if f.name not in ("property_id", "user_first_touch_timestamp", "platform")]
    + [S.T.StructField("property_id", S.T.LongType())]
)


DEDUPED_COLUMNS = (
    "source", "table_suffix", "property_id", "event_date", "event_timestamp", "event_name", "user_pseudo_id",
    "event_params", "device", "geo", "traffic_source", "ecommerce",
)


def dedupe_hits(hits: DataFrame, columns: tuple[str, ...] = DEDUPED_COLUMNS, ties: tuple[str, ...] = ()) -> DataFrame:
    """One row per distinct hit, preferring the daily copy over an intraday one.

    Hits are the same if their identities are, NULL equal to NULL.  Daily rows come
    first, then the smallest of the other columns and of `ties`, so the choice is deterministic.
    Keeping the first row of a window lets Spark drop copies before the one shuffle,
    which carries `columns` and what the choice depends on.
    """
    rank = F.when(F.col("source") == "daily", 0).otherwise(1)
    order = ("table_suffix", "event_date", "device", "geo", "traffic_source", "ecommerce", *ties)
    copies = Window.partitionBy("_identity").orderBy("_rank", *order)
    keyed = hits.select(*dict.fromkeys((*columns, *order)), hit_digest().alias("_identity"), rank.alias("_rank"))
    return keyed.withColumn("_copy", F.row_number().over(copies)).where("_copy = 1").select(*columns)


def distinct_stored_hits(hits: DataFrame) -> DataFrame:
    """The rows that `dedupe_hits` keeps of hits read with their place, without shuffling them whole.

    The copies to keep are chosen by place.  Their places, a bit for each row of a
    file, go to all tasks, which then read the hits again and pass the kept ones on.
    """
    bucket, bit = F.bitmap_bucket_number("row"), F.bitmap_bit_position("row")
    places = dedupe_hits(hits, PLACE, PLACE)
    kept = places.groupBy(F.col("file").alias("_file"), bucket.alias("_bucket")).agg(F.bitmap_construct_agg(bit).alias("_kept"))
    byte = F.conv(F.hex(F.substring("_kept", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("long")
    is_kept = F.getbit(byte, (bit % 8).cast("int")) == 1
    return hits.join(F.broadcast(kept), (F.col("file") == F.col("_file")) & (bucket == F.col("_bucket")) & is_kept, "left_semi").select(*DEDUPED_COLUMNS)


def dedupe_export_events(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Store one row per distinct hit and read the stored table back."""
    target = root or new_run_folder(spark, "deduped")
    store.write_partitioned(distinct_stored_hits(ExportTables(data_dir).hits(spark, with_place=True)), target, "property_id")
    return spark.read.schema(DEDUPED_STORED).parquet(target).select(*DEDUPED_COLUMNS)
