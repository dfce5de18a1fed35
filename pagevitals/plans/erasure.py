"""Erasing browsers from everything that is stored about a site's visitors.

A store is a folder with the events table (`events`), one summary table per property
(`summaries`), an index from browsers to the shards that hold them (`browsers`) and the
browsers erased so far (`erased`).  The last two keep digests of the ids only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagevitals.context import new_run_folder
from pagevitals.plans import storage
from pagevitals.sources import tables as store
from pagevitals.sources.export import ExportTables

#: The monitoring client that opens pages around the clock.
MONITOR = "1000000000.1704067200"


def erase_browsers(spark: SparkSession, data_dir: str, browsers: tuple[str, ...] = (MONITOR,), root: str | None = None) -> DataFrame:
    """Erase browsers from the store at `root` and return its summaries; without one, the export is stored first."""
    sites = [int(r[0]) for r in ExportTables(data_dir).sites(spark).select("property_id").distinct().orderBy("property_id").collect()]
    if root is None:
        root = new_run_folder(spark, "visitor-store")
        load(spark, ExportTables(data_dir).hits(spark), sites, root)
    return erase(spark, spark.createDataFrame([(b,) for b in browsers], "user_pseudo_id string"), sites, root)


def load(spark: SparkSession, hits: DataFrame, sites: list[int], root: str) -> DataFrame:
    """Bring the store up to date with `hits`, leaving out browsers erased before; returns the summaries."""
    storage.ingest_shards(spark, _without(hits, _erased(spark, root)), f"{root}/events")
    _index_browsers(spark, root)
    return _refresh(spark, sites, root)


def erase(spark: SparkSession, browsers: DataFrame, sites: list[int], root: str) -> DataFrame:
    """Erase the browsers listed in `browsers` (user_pseudo_id, compared exactly) from the store.

    Only shards that the index names are read and written anew, without the browsers'
    hits; the sessions in them are summarised again.  Hits without a browser id stay.
    The browsers are noted first, so that later loads leave them out as well.

    Every table is replaced by a commit, so a stopped run leaves all of them readable,
    and the next run carries on: shards still naming a browser are found in the index,
    and summaries built from older shards by their stamps.  Erasing again changes nothing.
    Files of replaced versions stay until they are removed; `replaced_folders` lists them.
    """
    wanted = browsers.select(_digest("user_pseudo_id").alias("browser")).where("browser is not null").distinct()
    wanted.join(_erased(spark, root), "browser", "left_anti").write.parquet(f"{root}/erased/{store.new_run_id()}")
    _index_browsers(spark, root)
    holding = {(r["source"], r["table_suffix"]) for r in _index(spark, root).join(_erased(spark, root), "browser", "left_semi").select("source", "table_suffix").distinct().collect()}
    if holding:
        shard = F.struct("source", "table_suffix").isin(*[F.struct(F.lit(source), F.lit(suffix)) for source, suffix in sorted(holding)])
        kept = _without(storage.read_loaded_events(spark, f"{root}/events").where(shard), _erased(spark, root))
        storage.ingest_shards(spark, kept, f"{root}/events", only=holding)
        _index_browsers(spark, root)
    return _refresh(spark, sites, root)


def replaced_folders(spark: SparkSession, root: str) -> list[str]:
    """Folders of the store that no table uses any more and that may still hold erased browsers."""
    events = f"{root}/events/events"
    live = {f"load={e['load']}/{source}/{suffix}" for (source, suffix), e in storage.current_loads(spark, f"{root}/events").items()}
    found = []
    for run in store.list_names(spark, events):
        for site in store.list_names(spark, f"{events}/{run}") if run.startswith("load=") else []:
            for source in store.list_names(spark, f"{events}/{run}/{site}") if site.startswith("property_id=") else []:
                names = store.list_names(spark, f"{events}/{run}/{site}/{source}")
                found += [f"{events}/{run}/{site}/{source}/{n}" for n in names if f"{run}/{source.split('=', 1)[1]}/{n.split('=', 1)[1]}" not in live]
    for site in store.list_names(spark, f"{root}/summaries"):
        table = f"{root}/summaries/{site}"
        used = set((storage.summary_table(spark, table).manifest() or {"partitions": {}})["partitions"].values())
        for version in store.list_names(spark, table):
            days = store.list_names(spark, f"{table}/{version}") if version.startswith("v=") else []
            found += [f"{table}/{version}/{day}" for day in days if day.startswith("event_day=") and f"{table}/{version}/{day}" not in used]
    return found


def _digest(browser: str) -> Column:
    return F.sha2(F.col(browser), 256)


def _erased(spark: SparkSession, root: str) -> DataFrame:
    runs = [f"{root}/erased/{r}" for r in store.list_names(spark, f"{root}/erased") if store.exists(spark, f"{root}/erased/{r}/_SUCCESS")]
    # A range of known size, unlike an empty local table, keeps the hits from being shuffled to join nothing.
    return spark.read.schema("browser string").parquet(*runs) if runs else spark.range(0).select(F.lit("").alias("browser"))


def _without(hits: DataFrame, erased: DataFrame) -> DataFrame:
    return hits.join(erased, _digest("user_pseudo_id") == erased["browser"], "left_anti")


def _loads(spark: SparkSession, root: str) -> set[str]:
    return {e["load"] for e in storage.current_loads(spark, f"{root}/events").values()}


def _index_of(spark: SparkSession, root: str, run: str) -> str | None:
    """The complete index of a load; attempts of stopped runs do not count."""
    folder = f"{root}/browsers/load={run}"
    return next((f"{folder}/{a}" for a in store.list_names(spark, folder) if store.exists(spark, f"{folder}/{a}/_SUCCESS")), None)


def _index_browsers(spark: SparkSession, root: str) -> None:
    """Index every load that has no complete index yet."""
    for run in sorted(_loads(spark, root)):
        if _index_of(spark, root, run) is None:
            rows = spark.read.schema(storage.EVENTS_STORED).option("basePath", f"{root}/events/events").parquet(f"{root}/events/events/load={run}")
            found = rows.where("user_pseudo_id is not null").select(_digest("user_pseudo_id").alias("browser"), "source", "table_suffix").distinct()
            found.write.parquet(f"{root}/browsers/load={run}/attempt={store.new_run_id()}")


def _index(spark: SparkSession, root: str) -> DataFrame:
    """Which shards hold each browser, by the newest load of every shard."""
    current = [(source, suffix, e["load"]) for (source, suffix), e in storage.current_loads(spark, f"{root}/events").items()]
    live = spark.createDataFrame(current, "source string, table_suffix string, load string")
    runs = [index for run in sorted(_loads(spark, root)) if (index := _index_of(spark, root, run))]
    if not runs:
        return spark.createDataFrame([], "browser string, source string, table_suffix string")
    fields = "browser string, source string, table_suffix string, load string"
    return spark.read.schema(fields).option("basePath", f"{root}/browsers").parquet(*runs).join(live, ["source", "table_suffix", "load"], "left_semi")


def _refresh(spark: SparkSession, sites: list[int], root: str) -> DataFrame:
    """Bring each property's summary up to date with the stored events, and read all of them."""
    events = storage.read_loaded_events(spark, f"{root}/events")
    stamps = [{k: e[k] for k in ("source", "table_suffix", "n", "h")} for _, e in sorted(storage.current_loads(spark, f"{root}/events").items())]
    out = None
    for site in sites:
        table = storage.incremental_refresh(spark, events, site, f"{root}/summaries/{site}", stamps=stamps)
        rows = table.select(F.lit(site).cast("long").alias("property_id"), "*")
        out = rows if out is None else out.unionByName(rows)
    return out
