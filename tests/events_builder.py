"""Build small export hits for tests.  All values are made up for the tests."""

from __future__ import annotations

from pagevitals import schema as S

T0 = 1_704_067_200_000_000  # 2024-01-01 00:00:00 UTC in microseconds


def param(key, string=None, int_=None, double=None):
    return {"key": key, "value": {"string_value": string, "int_value": int_, "float_value": None, "double_value": double}}


def hit(
    t_seconds,
    name,
    params,
    user="u1",
    revenue=None,
    property_id=1,
    suffix="20240101",
    country="NATION_1",
    category="desktop",
    transaction_id=None,
    event_date=None,
):
    ts = T0 + int(t_seconds * 1_000_000)
    return {
        "event_date": event_date or suffix.replace("intraday_", ""),
        "event_timestamp": ts,
        "event_name": name,
        "event_params": params,
        "user_pseudo_id": user,
        "user_first_touch_timestamp": T0,
        "device": {"category": category, "operating_system": "os_1", "browser": "Chrome", "language": "en-us"},
        "geo": {"country": country, "city": "Town"},
        "traffic_source": {"medium": "organic", "name": "campaign_1", "source": "source_1"},
        "ecommerce": None if revenue is None and transaction_id is None else {"purchase_revenue": revenue, "transaction_id": transaction_id},
        "platform": "WEB",
        "property_id": property_id,
        "table_suffix": suffix,
    }


def frame(spark, hits, source="daily"):
    from pyspark.sql import functions as F

    return spark.createDataFrame(hits, S.EVENTS).withColumn("source", F.lit(source))
