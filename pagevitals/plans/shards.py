"""Which stored shards changed since they were last read, told from their files.

A shard is a folder source=<table>/property_id=<site>/table_suffix=<day> of Parquet
files.  A ledger notes the files of every shard that a refresh has applied, with their
sizes and times, and what they held.  A shard whose files are the same is not opened
again; only those stored anew are read and compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagevitals import schema as S
from pagevitals.functions.columns import row_hash
from pagevitals.sources import tables as store

SHARD = ["source", "property_id", "table_suffix"]
HIT_FIELDS = S.T.StructType([f for f in S.EVENTS.fields if f.name not in SHARD])
LEDGER = "source string, property_id long, table_suffix string, files array<struct<name:string,size:long,changed:timestamp>>, n_rows long, content string"


def write_shards(hits: DataFrame, root: str) -> None:
    """Store hits as shard folders under `root`."""
    hits.repartition(*SHARD).write.partitionBy(*SHARD).parquet(root)


def shard_folders(spark: SparkSession, root: str) -> dict[tuple[str, str, str], str]:
    """The shard folders under `root`, by source, property and table suffix."""
    found = {}
    for source in store.list_names(spark, root):
        for site in store.list_names(spark, f"{root}/{source}") if source.startswith("source=") else []:
            for suffix in store.list_names(spark, f"{root}/{source}/{site}"):
                found[tuple(x.split("=", 1)[1] for x in (source, site, suffix))] = f"{root}/{source}/{site}/{suffix}"
    return found


def changed_shards(spark: SparkSession, folders: list[str], ledger: str) -> DataFrame:
    """Compare the shards in `folders` with those noted in `ledger`, and note them there.

    One row per shard now or then: source, property_id, table_suffix, change (added,
    corrected, removed or unchanged), n_old_rows and n_new_rows.  A shard is unchanged if
    it holds the same rows equally often, in any order and in whatever files; every
    column and nested field counts, and NULL differs from empty.
    """
    old = _noted(spark, ledger)
    files = spark.read.format("binaryFile").load(folders) if folders else spark.createDataFrame([], "path string, modificationTime timestamp, length long")
    file = F.struct(F.col("path").alias("name"), F.col("length").alias("size"), F.col("modificationTime").alias("changed"))
    present = files.where(F.col("path").endswith(".parquet")).select(*_shard(F.col("path")), file.alias("file")).groupBy(*SHARD).agg(F.sort_array(F.collect_list("file")).alias("files"))
    same = present.join(old, [*SHARD, "files"], "left_semi")
    stored_anew = present.join(same, SHARD, "left_anti")
    # One path per file of the shards stored since: the ledger spares all others.
    paths = [r["name"] for r in stored_anew.select(F.explode("files.name").alias("name")).collect()]
    hits = spark.read.schema(HIT_FIELDS).parquet(*paths).select("*", "_metadata.file_path") if paths else spark.createDataFrame([], HIT_FIELDS).withColumn("file_path", F.lit(None).cast("string"))
    content = F.sum(row_hash(HIT_FIELDS).cast("decimal(38,0)")).cast("string").alias("content")
    read = hits.select("*", *_shard(F.col("file_path"))).groupBy(*SHARD).agg(F.count("*").alias("n_rows"), content)
    now = stored_anew.join(read, SHARD).unionByName(old.join(same, [*SHARD, "files"], "left_semi"))
    version = f"{ledger}/{store.new_run_id()}"
    now.write.parquet(version)

    new = spark.read.schema(LEDGER).parquet(version)
    both = new.select(*SHARD, F.col("n_rows").alias("n_new_rows"), F.col("content").alias("new")).join(
        old.select(*SHARD, F.col("n_rows").alias("n_old_rows"), F.col("content").alias("old")), SHARD, "full"
    )
    change = F.when(F.col("n_old_rows").isNull(), "added").when(F.col("n_new_rows").isNull(), "removed").when((F.col("old") == F.col("new")) & (F.col("n_old_rows") == F.col("n_new_rows")), "unchanged").otherwise("corrected")
    zero = lambda name: F.coalesce(name, F.lit(0).cast("long")).alias(name)
    return both.select(*SHARD, change.alias("change"), zero("n_old_rows"), zero("n_new_rows"))


def _noted(spark: SparkSession, ledger: str) -> DataFrame:
    """The newest complete version of a ledger, empty at first."""
    versions = [v for v in store.list_names(spark, ledger) if store.exists(spark, f"{ledger}/{v}/_SUCCESS")]
    return spark.read.schema(LEDGER).parquet(f"{ledger}/{versions[-1]}") if versions else spark.createDataFrame([], LEDGER)


def _shard(path: Column) -> list[Column]:
    """The shard that a file belongs to, from its path."""
    level = lambda name: F.url_decode(F.regexp_extract(path, f"{name}=([^/]+)/", 1))
    return [level("source").alias("source"), level("property_id").cast("long").alias("property_id"), level("table_suffix").alias("table_suffix")]
