"""Sessionization by inactivity equals a brute-force sort-and-scan, on generated timelines."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pagevitals.plans.behaviour import sessionize_hits
from pagevitals.sources.export import ExportTables
from tests.events_builder import T0, frame, hit, param

GAP = 30 * 60 * 1_000_000

# Offsets in microseconds that sit on and around the 30-minute gap and hour edges.
STEPS = st.sampled_from([0, 1, 60_000_000, GAP - 1, GAP, GAP + 1, 3_600_000_000, 5 * GAP, 10_000_000])


def brute_force(rows):
    """rows: (user, ts_micros, sid) -> {(user, no): (start, end, n, n_ids)}."""
    out = {}
    for user in {r[0] for r in rows}:
        mine = sorted((r for r in rows if r[0] == user), key=lambda r: r[1])
        no, prev, current = 0, None, []
        for r in mine:
            if prev is None or r[1] - prev > GAP:
                if current:
                    out[(user, no)] = current
                no += 1
                current = []
            current.append(r)
            prev = r[1]
        out[(user, no)] = current
    return {
        k: (min(r[1] for r in v), max(r[1] for r in v), len(v), len({r[2] for r in v if r[2] is not None}))
        for k, v in out.items()
    }


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(
        st.tuples(st.sampled_from(["u1", "u2"]), st.lists(STEPS, min_size=1, max_size=12), st.sampled_from([None, 1, 2])),
        min_size=1,
        max_size=4,
    )
)
def test_matches_brute_force(spark, timelines):
    rows, clock = [], {}
    for user, steps, sid in timelines:
        t = clock.get(user, 0)
        for step in steps:
            t += step
            rows.append((user, T0 + t, sid))
        clock[user] = t
    hits = [
        hit((ts - T0) / 1_000_000, "page_view", [param("ga_session_id", int_=sid)] if sid is not None else [], user=user)
        for user, ts, sid in rows
    ]
    df = frame(spark, hits)
    # Timestamps go through float seconds in the builder; read them back exactly.
    exact = [(r.user_pseudo_id, r.event_timestamp, sid) for r, (_, _, sid) in zip(df.select("user_pseudo_id", "event_timestamp").collect(), rows)]
    want = brute_force(exact)
    got = {
        (r.user_pseudo_id, r.session_no): (r.s, r.e, r.n_events, r.n_client_ids)
        for r in sessionize_hits(df)
        .selectExpr("user_pseudo_id", "session_no", "unix_micros(started_at) AS s", "unix_micros(ended_at) AS e", "n_events", "n_client_ids")
        .collect()
    }
    assert got == want


def test_hits_are_summed_up_before_one_shuffle(spark, sf_small):
    sessions = sessionize_hits(ExportTables(sf_small).hits(spark))
    sessions.collect()
    plan = sessions._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert plan.count("FileScan parquet") == 2  # one of each table
    assert plan.count("Exchange hashpartitioning") == 2  # spans, then sessions
