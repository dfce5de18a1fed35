"""Erased browsers leave every table, also after a stopped run, and do not come back."""

import pytest
from pyspark.sql import functions as F

from pagevitals.operators.summary import all_properties_summary
from pagevitals.plans import erasure, storage
from pagevitals.sources.export import ExportTables


def bag(df):
    return sorted(map(tuple, df.select(*sorted(df.columns)).collect()), key=repr)


def test_erased_browsers_leave_events_and_summaries(spark, sf_small, tmp_path, monkeypatch):
    tables, root = ExportTables(sf_small), str(tmp_path / "store")
    hits, sites = tables.hits(spark), [int(r[0]) for r in tables.sites(spark).select("property_id").collect()]
    erasure.load(spark, hits, sites, root)
    one = hits.where(F.col("user_pseudo_id").isNotNull() & (F.col("user_pseudo_id") != erasure.MONITOR) & (F.col("event_name") == "LCP")).agg(F.min("user_pseudo_id")).first()[0]
    gone = F.coalesce(F.col("user_pseudo_id").isin(erasure.MONITOR, one), F.lit(False))
    expected = bag(all_properties_summary(hits.where(~gone), tables.sites(spark)))

    # A run that stops once the events are rewritten leaves the old summaries readable.
    with monkeypatch.context() as patch:
        patch.setattr(storage, "incremental_refresh", lambda *a, **k: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError, match="stopped"):
            erasure.erase_browsers(spark, sf_small, (erasure.MONITOR, one, "nobody"), root)
    assert storage.summary_table(spark, f"{root}/summaries/{sites[0]}").read().count() > 0

    assert bag(erasure.erase_browsers(spark, sf_small, (erasure.MONITOR, one, "nobody"), root)) == expected
    events = storage.read_loaded_events(spark, f"{root}/events")
    assert events.where(gone).count() == 0 and events.count() == hits.where(~gone).count()
    loads = storage.current_loads(spark, f"{root}/events")
    assert erasure.replaced_folders(spark, root)

    # Neither erasing again nor loading the same export again changes anything.
    assert bag(erasure.erase_browsers(spark, sf_small, (erasure.MONITOR,), root)) == expected
    assert bag(erasure.load(spark, hits, sites, root)) == expected
    assert storage.current_loads(spark, f"{root}/events") == loads
