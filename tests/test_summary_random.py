"""The summary equals a plain-Python reading of its definition on generated hits."""

import datetime
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pagevitals.operators.summary import property_summary
from tests.events_builder import T0, frame, hit, param

NAMES = ["LCP", "FID", "CLS", "INP", "TTFB", "first_visit", "purchase", "page_view", "lcp"]
METRICS = {"LCP", "FID", "CLS", "INP", "TTFB"}
TRACKED = METRICS | {"first_visit", "purchase"}

one_hit = st.fixed_dictionaries(
    {
        "t": st.integers(0, 200_000),
        "name": st.sampled_from(NAMES),
        "sid": st.sampled_from([None, 1, 2, 3]),
        "mid": st.sampled_from([None, "a", "b"]),
        "value": st.sampled_from([None, ("int", 1200), ("double", 2500.5), ("double", 0.25), ("string", "80")]),
        "engaged": st.sampled_from([None, ("string", "0"), ("string", "1"), ("int", 0), ("int", 1), ("double", 0.4)]),
        "url": st.sampled_from([None, "https://s.example/a", "https://s.example/a?x=1", "?q", "", "https://s.example/b#top"]),
        "user": st.sampled_from(["u1", "u2"]),
        "country": st.sampled_from(["X", "Y", None]),
        "revenue": st.sampled_from([None, 5.0, 7.5]),
    }
)


def build(h):
    params = []
    if h["sid"] is not None:
        params.append(param("ga_session_id", int_=h["sid"]))
    if h["mid"] is not None:
        params.append(param("metric_id", string=h["mid"]))
    for key, slot in (("metric_value", h["value"]), ("session_engaged", h["engaged"])):
        if slot is not None:
            kind, v = slot
            params.append(param(key, string=v) if kind == "string" else param(key, int_=v) if kind == "int" else param(key, double=v))
    if h["url"] is not None:
        params.append(param("page_location", string=h["url"]))
    return hit(h["t"], h["name"], params, user=h["user"], country=h["country"], revenue=h["revenue"])


def expected(hits):
    def number(slot):
        if slot is None or slot[0] == "string":
            return None
        return float(slot[1])

    def flag(slot):
        if slot is None:
            return None
        return float(Decimal(slot[1])) if slot[0] == "string" else float(slot[1])

    def path(url):
        if url is None:
            return None
        head = url.split("?", 1)[0]
        return head or None

    def smallest(values):
        present = [v for v in values if v is not None]
        return min(present) if present else None

    def largest(values):
        present = [v for v in values if v is not None]
        return max(present) if present else None

    groups = {}
    for h in hits:
        if h["name"] in TRACKED and h["sid"] is not None:
            groups.setdefault((h["sid"], h["mid"]), []).append(h)
    collapsed = {}
    for key, rows in groups.items():
        revenue = [r["revenue"] for r in rows if r["revenue"] is not None]
        collapsed[key] = {
            "name": smallest(r["name"] for r in rows),
            "t": max(r["t"] for r in rows),
            "value": largest(number(r["value"]) for r in rows),
            "engaged": largest(flag(r["engaged"]) for r in rows),
            "path": smallest(path(r["url"]) for r in rows),
            "user": smallest(r["user"] for r in rows),
            "country": smallest(r["country"] for r in rows),
            "revenue": sum(revenue) if revenue else None,
        }
    out = set()
    for (sid, mid), g in collapsed.items():
        if g["name"] not in METRICS:
            continue
        session = [v for (s, _), v in collapsed.items() if s == sid]
        new = any(v["name"] == "first_visit" for v in session)
        engaged = (largest(v["engaged"] for v in session) or 0) > 0
        value = g["value"] / 1000 if g["name"] == "LCP" and g["value"] is not None else g["value"]
        day = (datetime.datetime(2024, 1, 1) + datetime.timedelta(seconds=g["t"])).strftime("%Y%m%d")
        out.add(
            (sid, "New user" if new else "Returning user", "Engaged" if engaged else "Not engaged", g["country"], g["path"],
             mid, value, g["user"], g["revenue"], g["name"], day, T0 + g["t"] * 1_000_000)
        )
    return out


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(one_hit, min_size=1, max_size=25))
def test_matches_plain_python(spark, hits):
    rows = [build(h) for h in hits]
    rows = rows + rows[:2]  # a repeated hit counts twice, as in the export
    hits = hits + hits[:2]
    got = property_summary(frame(spark, rows), 1).select(
        "ga_session_id", "user_type", "session_engagement", "country", "page_path", "metric_id", "metric_value",
        "user_pseudo_id", "session_revenue", "metric_name", "event_date", F.unix_micros("event_timestamp"),
    )
    assert set(map(tuple, got.collect())) == expected(hits)
