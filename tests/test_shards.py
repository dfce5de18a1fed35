"""Changed shards are told from their files, and files that stayed are not opened."""

from pyspark.sql import functions as F

from pagevitals.plans import shards
from tests.events_builder import frame, hit, param


def test_changes_between_versions(spark, tmp_path):
    hits = [hit(i, "LCP", [param("metric_id", f"m{i}")], suffix=f"2024010{i % 4 + 1}", property_id=1 + i % 2) for i in range(16)]
    first = frame(spark, hits + hits[:1])
    shards.write_shards(first, f"{tmp_path}/a")
    old = shards.shard_folders(spark, f"{tmp_path}/a")
    assert len(old) == 4
    got = shards.changed_shards(spark, list(old.values()), f"{tmp_path}/ledger").collect()
    assert {(r.table_suffix, r.change, r.n_old_rows, r.n_new_rows) for r in got} == {(f"2024010{k}", "added", 0, 5 if k == 1 else 4) for k in range(1, 5)}

    moved = F.when(F.col("table_suffix") == "20240102", F.struct(F.col("geo.city").alias("country"), F.lit(None).cast("string").alias("city"))).otherwise(F.col("geo"))
    changed = first.where("table_suffix in ('20240102', '20240103')").withColumn("geo", moved).orderBy(F.desc("event_timestamp"))
    shards.write_shards(changed, f"{tmp_path}/b")
    shards.write_shards(frame(spark, [hit(0, "LCP", None, suffix="20240109")]), f"{tmp_path}/c")
    new = old | shards.shard_folders(spark, f"{tmp_path}/b") | shards.shard_folders(spark, f"{tmp_path}/c")
    del new[("daily", "1", "20240101")]
    got = shards.changed_shards(spark, list(new.values()), f"{tmp_path}/ledger").collect()
    assert {(r.source, r.property_id, r.table_suffix, r.change, r.n_old_rows, r.n_new_rows) for r in got} == {
        ("daily", 1, "20240101", "removed", 5, 0), ("daily", 2, "20240102", "corrected", 4, 4), ("daily", 1, "20240103", "unchanged", 4, 4),
        ("daily", 2, "20240104", "unchanged", 4, 4), ("daily", 1, "20240109", "added", 0, 1),
    }


def test_unchanged_files_are_not_opened(spark, tmp_path, monkeypatch):
    shards.write_shards(frame(spark, [hit(0, "LCP", None)]), f"{tmp_path}/a")
    folders = list(shards.shard_folders(spark, f"{tmp_path}/a").values())
    shards.changed_shards(spark, folders, f"{tmp_path}/ledger").collect()
    monkeypatch.setattr(shards, "row_hash", lambda schema: F.raise_error(F.lit("a file was opened")))
    assert [r.change for r in shards.changed_shards(spark, folders, f"{tmp_path}/ledger").collect()] == ["unchanged"]
    assert [r.change for r in shards.changed_shards(spark, [], f"{tmp_path}/ledger").collect()] == ["removed"]
