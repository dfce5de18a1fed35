"""Stored tables on a shared file system: versioned snapshots and changelogs.

A `VersionedTable` is a folder of immutable data versions plus a `_commits`
folder of small JSON manifests.  A run writes its Parquet files under a fresh
`v=<run>` folder and only then creates its manifest, so a stopped or failed
run leaves the previous version readable and a rerun simply writes a newer
one.  A manifest lists the day partitions that make up the table, so an
incremental run can rewrite a few days and reuse the rest.

A `ChangelogTable` takes the output of a streaming query: each micro-batch
writes its changed rows under `epoch=<id>` (overwritten if the batch is
replayed after a restart), and readers keep the latest version of each key.

File listing and manifest writes go through Hadoop's FileSystem API, so the
same code runs on local disk, HDFS or an object store.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file; fails if it exists, which makes the create a commit."""
    fs, p = _fs(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder; empty when it does not exist."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


#: Spark's setting for how many partition files a task may fill at once, and the value for event tables.
OPEN_FILES_CONF, OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters", "100"


def write_partitioned(rows: DataFrame, path: str, *columns: str) -> None:
    """Write rows into the folders of their partitions from the tasks that read them.

    Each task fills the files of several partitions side by side, so wide rows are
    neither shuffled nor sorted; only a task that meets more than `OPEN_FILES` partitions
    sorts what is left.
    """
    conf = rows.sparkSession.conf
    before = conf.get(OPEN_FILES_CONF, "0")
    conf.set(OPEN_FILES_CONF, OPEN_FILES)
    try:
        rows.write.partitionBy(*columns).parquet(path)
    finally:
        conf.set(OPEN_FILES_CONF, before)


def new_run_id() -> str:
    """Sortable, unique id of one run: nanosecond time, then random hex."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


# Types a folder level between a table's base and its day folders may have.
LEVEL_TYPES = {"string": T.StringType(), "long": T.LongType()}


class VersionedTable:
    """A day-partitioned table replaced whole or per day, never in place."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, partition_column: str = "event_day"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.partition_column = partition_column

    # Manifests -----------------------------------------------------------

    @property
    def commits(self) -> str:
        return f"{self.root}/_commits"

    def manifest(self) -> dict | None:
        """The newest committed manifest, or None when nothing was committed."""
        names = [n for n in list_names(self.spark, self.commits) if n.endswith(".json")]
        if not names:
            return None
        return json.loads(read_text(self.spark, f"{self.commits}/{names[-1]}"))

    def _own_layout(self) -> dict:
        return {"base": self.root, "partition_columns": [["v", "string"]]}

    @staticmethod
    def _layouts(manifest: dict | None) -> list[dict]:
        """Folder layouts (base folder and levels above the day) of a manifest's partitions."""
        return list((manifest or {}).get("layouts", []))

    def _commit(self, run_id: str, partitions: dict[str, str], extra: dict, layouts: list[dict] | None = None) -> dict:
        live = []
        for layout in (layouts or []) + [self._own_layout()]:
            if layout not in live and any(p.startswith(layout["base"] + "/") for p in partitions.values()):
                live.append(layout)
        body = {"run": run_id, "partitions": partitions, "layouts": live, **extra}
        write_text(self.spark, f"{self.commits}/{run_id}.json", json.dumps(body, sort_keys=True))
        return body

    # Writing -------------------------------------------------------------

    def _write_days(self, df: DataFrame, run_id: str, cluster_by: Iterable[str]) -> dict[str, str]:
        """Write rows partitioned by day under a new run folder; returns day -> folder."""
        folder = f"{self.root}/v={run_id}"
        part = self.partition_column
        ordered = df.repartitionByRange(F.col(part), *[F.col(c) for c in cluster_by]).sortWithinPartitions(part, *cluster_by)
        ordered.write.mode("errorifexists").partitionBy(part).parquet(folder)
        days = {}
        for name in list_names(self.spark, folder):
            if name.startswith(f"{part}="):
                days[name.split("=", 1)[1]] = f"{folder}/{name}"
        return days

    def replace(self, df: DataFrame, cluster_by: Iterable[str] = (), extra: dict | None = None) -> dict:
        """Replace the whole table with `df`; committed only once every file is written."""
        run_id = new_run_id()
        cols = [f.name for f in self.schema.fields]
        days = self._write_days(df.select(*cols), run_id, tuple(cluster_by))
        return self._commit(run_id, days, extra or {})

    def replace_days(self, df: DataFrame, days: Iterable[str], cluster_by: Iterable[str] = (), extra: dict | None = None) -> dict:
        """Replace the listed days with the rows of `df` (which must lie in them).

        Days of the list without rows in `df` leave the table; other days keep
        their current files.
        """
        current = self.manifest() or {"partitions": {}}
        run_id = new_run_id()
        cols = [f.name for f in self.schema.fields]
        written = self._write_days(df.select(*cols), run_id, tuple(cluster_by))
        partitions = {d: p for d, p in current["partitions"].items() if d not in set(days)}
        partitions.update(written)
        return self._commit(run_id, partitions, extra or {}, self._layouts(current))

    def commit_external(self, partitions: dict[str, str], base: str, partition_columns: list[list[str]], extra: dict | None = None) -> dict:
        """Commit day partitions written elsewhere (under `base`) as this table's new version.

        `partition_columns` lists the (name, type) of the folder levels between
        `base` and the day folders, so readers can discover them and drop them.
        """
        layout = {"base": base.rstrip("/"), "partition_columns": partition_columns}
        return self._commit(new_run_id(), partitions, extra or {}, [layout])

    # Reading -------------------------------------------------------------

    def read(self, days: Iterable[str] | None = None) -> DataFrame:
        """The committed table, optionally only some day partitions (others are not read).

        Partitions written by different runs may sit under different base
        folders; each group is read with its own base and the groups are
        unioned (there are at most as many groups as runs with live days).
        """
        m = self.manifest()
        if m is None:
            raise FileNotFoundError(f"no committed version under {self.root}")
        wanted = m["partitions"] if days is None else {d: p for d, p in m["partitions"].items() if d in set(days)}
        names = [f.name for f in self.schema.fields]
        out = None
        for layout in self._layouts(m):
            paths = sorted(p for p in wanted.values() if p.startswith(layout["base"] + "/"))
            if not paths:
                continue
            levels = [T.StructField(n, LEVEL_TYPES[k]) for n, k in layout["partition_columns"]]
            level_names = {lv.name for lv in levels}
            data_fields = [f for f in self.schema.fields if f.name != self.partition_column and f.name not in level_names]
            part_field = [f for f in self.schema.fields if f.name == self.partition_column]
            read_schema = T.StructType(data_fields + levels + part_field)
            part = self.spark.read.schema(read_schema).option("basePath", layout["base"]).parquet(*paths).select(*names)
            out = part if out is None else out.unionByName(part)
        return out if out is not None else self.spark.createDataFrame([], self.schema)


class ChangelogTable:
    """Micro-batch outputs of a streaming query, read as the latest row per key.

    Each batch writes its rows to a fresh attempt folder under its epoch and
    then creates the epoch's commit marker.  A batch replayed after a restart
    finds the marker and writes nothing, so every epoch counts exactly once
    and no file is ever overwritten or deleted.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def markers(self) -> str:
        return f"{self.root}/_committed"

    def write_epoch(self, df: DataFrame, epoch_id: int) -> None:
        """Write one batch's changed rows once; a replay of a committed epoch is skipped."""
        epoch = f"{int(epoch_id):012d}"
        if exists(self.spark, f"{self.markers}/{epoch}"):
            return
        attempt = uuid.uuid4().hex
        df.write.parquet(f"{self.root}/epoch={epoch}/attempt={attempt}")
        write_text(self.spark, f"{self.markers}/{epoch}", attempt)

    def read_epoch(self, schema: T.StructType, epoch_id: int) -> DataFrame:
        """The rows that a committed batch wrote."""
        epoch = f"{int(epoch_id):012d}"
        attempt = read_text(self.spark, f"{self.markers}/{epoch}").strip()
        return self.spark.read.schema(schema).parquet(f"{self.root}/epoch={epoch}/attempt={attempt}")

    @property
    def bases(self) -> str:
        return f"{self.root}/_bases"

    def _base(self) -> tuple[int, str] | None:
        """The newest compacted base: (last epoch it covers, its folder)."""
        names = list_names(self.spark, self.bases)
        if not names:
            return None
        folder = read_text(self.spark, f"{self.bases}/{names[-1]}").strip()
        return int(names[-1]), folder

    def committed_paths(self, after: int = -1) -> list[str]:
        """Folders of the committed attempt of every epoch after `after`."""
        paths = []
        for epoch in list_names(self.spark, self.markers):
            if int(epoch) <= after:
                continue
            attempt = read_text(self.spark, f"{self.markers}/{epoch}").strip()
            paths.append(f"{self.root}/epoch={epoch}/attempt={attempt}")
        return paths

    def read_all(self, schema: T.StructType) -> DataFrame:
        """Every live row with its epoch: the newest compacted base, then later epochs."""
        full = T.StructType(schema.fields + [T.StructField("epoch", T.LongType())])
        base = self._base()
        upto = -1 if base is None else base[0]
        paths = self.committed_paths(after=upto)
        parts = []
        if base is not None:
            parts.append(self.spark.read.schema(full).parquet(base[1]))
        if paths:
            with_attempt = T.StructType(full.fields + [T.StructField("attempt", T.StringType())])
            rows = self.spark.read.schema(with_attempt).option("basePath", self.root).parquet(*paths)
            parts.append(rows.select(*[f.name for f in full.fields]))
        if not parts:
            return self.spark.createDataFrame([], full)
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return out

    def one_batch(self) -> bool:
        """Whether one batch wrote all rows so far, so that none of them has a newer version."""
        return self._base() is None and len(self.committed_paths()) == 1

    def compact(self, schema: T.StructType, key: list[str], upto_epoch: int) -> None:
        """Write the newest row per key up to `upto_epoch` as a new base, then commit it.

        Readers then skip every epoch the base covers, so reading stays
        proportional to the live keys plus recent epochs.  A base is sorted by
        key, so that filters on its first columns skip files.  Nothing is deleted,
        and a base that a stopped batch has committed already is kept.
        """
        if exists(self.spark, f"{self.bases}/{int(upto_epoch):012d}"):
            return
        rows = newest_rows(self.read_all(schema).where(F.col("epoch") <= F.lit(int(upto_epoch))), key)
        folder = f"{self.root}/base={int(upto_epoch):012d}-{uuid.uuid4().hex[:8]}"
        rows.repartitionByRange(*key).sortWithinPartitions(*key).write.parquet(folder)
        write_text(self.spark, f"{self.bases}/{int(upto_epoch):012d}", folder)

    def latest(self, schema: T.StructType, key: list[str]) -> DataFrame:
        """The row of each key from the newest epoch that wrote it."""
        rows = self.read_all(schema)
        return (rows if self.one_batch() else newest_rows(rows, key)).select(*[f.name for f in schema.fields])


def newest_rows(rows: DataFrame, key: list[str]) -> DataFrame:
    """The row of each key with the highest epoch; a null key equals a null."""
    newest = rows.groupBy(*key).agg(F.max("epoch").alias("_top"))
    cond = [rows[k].eqNullSafe(newest[k]) for k in key] + [rows["epoch"] == newest["_top"]]
    return rows.join(newest, cond, "left_semi")
