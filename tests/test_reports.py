"""Percentile and ranking reports on small summaries, with results worked out by hand."""

import pytest

from pagevitals.plans.vitals import rank_poor_pages, rated_p75

LIMITS = [("LCP", "ms", 2500.0, 4000.0), ("CLS", "score", 0.1, 0.25)]


@pytest.fixture(scope="module")
def limits(spark):
    return spark.createDataFrame(LIMITS, "metric_name string, unit string, good_max double, poor_above double")


@pytest.mark.parametrize("key", ["page_path", "device_category", "country", "user_type"])
def test_p75_and_its_rating(spark, limits, key):
    """LCP is stored in seconds and rated in milliseconds; the third of four values is the 75th percentile."""
    rows = [(1, "a", "LCP", v) for v in (1.0, 2.5, 2.5, 9.0)] + [(1, None, "LCP", 4.001), (1, "a", "CLS", 0.25), (1, "a", "CLS", None), (1, "b", "CLS", None)]
    summary = spark.createDataFrame(rows, f"property_id long, {key} string, metric_name string, metric_value double")
    found = rated_p75(summary, limits, ["property_id", key, "metric_name"])
    assert found.columns == ["property_id", key, "metric_name", "n_values", "p75", "rating"]
    assert {tuple(r) for r in found.collect()} == {(1, "a", "LCP", 4, 2.5, "good"), (1, None, "LCP", 1, 4.001, "poor"), (1, "a", "CLS", 1, 0.25, "needs_improvement")}


def test_worst_pages_past_the_tenth(spark, limits):
    """Page p has p poor measurements of 50, the last two tie but one is larger, and a small page is left out."""
    counts = {f"p{i:02}": (i, 50) for i in range(1, 24)} | {"tie": (46, 100), "small": (49, 49)}
    rows = [(1, page, "LCP", 5.0 if i < poor else 1.0) for page, (poor, n) in counts.items() for i in range(n)]
    summary = spark.createDataFrame(rows, "property_id long, page_path string, metric_name string, metric_value double")
    found = rank_poor_pages(summary, limits, 50, 20).orderBy("rank").collect()
    assert [r.page_path for r in found] == ["tie", *(f"p{i:02}" for i in range(23, 4, -1))]
    assert (found[0].n_rated, found[0].n_poor, found[0].poor_share, found[19]["rank"]) == (100, 46, 0.46, 20)
