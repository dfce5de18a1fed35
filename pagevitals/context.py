"""Session settings and the shared folder that stored tables live under.

Stored tables and lineage cuts go to the folder the cluster names in
`spark.checkpoint.dir`, which every executor can reach.  Only a local session,
as on a laptop or in tests, may go without one: it then gets a temporary folder.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "pagevitals.warehouse.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "pagevitals") -> SparkSession:
    """A session with the settings the jobs assume: AQE on, UI off, UTC zone."""
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; a temporary one on a local master only.

    Executors of a real cluster each see their own disk, so a missing setting
    fails there instead of leaving tables in pieces.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise ValueError("set spark.checkpoint.dir to a folder that every executor can reach")
    local = tempfile.mkdtemp(prefix="pagevitals-checkpoint-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def shared_root(spark: SparkSession) -> str:
    """Root of stored tables: `pagevitals.warehouse.dir`, else under the checkpoint folder."""
    configured = spark.conf.get(WAREHOUSE_CONF, None)
    if configured:
        return configured.rstrip("/")
    return f"{checkpoint_root(spark)}/pagevitals-warehouse"


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared root for one run of one job."""
    return f"{shared_root(spark)}/{name}/run-{uuid.uuid4().hex[:12]}"
