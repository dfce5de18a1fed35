"""Nearest-rank percentiles equal a brute-force sort, with ties, NULLs and pre-counted weights."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pagevitals.operators.percentiles import median, nearest_rank

values = st.one_of(st.none(), st.sampled_from([0.0, 0.5, 1.0, 2.5, 7.0, 100.0]))


def brute(rows, p):
    out = {}
    for g in {r[0] for r in rows}:
        vs = sorted(v for k, v, w in rows if k == g and v is not None for _ in range(w))
        if vs:
            out[g] = (len(vs), vs[math.ceil(p * len(vs)) - 1])
    return out


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), values, st.integers(1, 4)), min_size=1, max_size=40),
    st.sampled_from([0.5, 0.75, 0.9]),
)
def test_matches_brute_force(spark, rows, p):
    df = spark.createDataFrame(rows, "g string, v double, w long")
    got = {r.g: (r.n_values, r.p75) for r in nearest_rank(df, ["g"], "v", p=p, weight="w").collect()}
    assert got == brute(rows, p)


def test_one_value_holding_a_third_of_a_group(spark):
    rows = [("hot", 5.0, 1)] * 300 + [("hot", float(i), 1) for i in range(600)]
    df = spark.createDataFrame(rows, "g string, v double, w long")
    (r,) = nearest_rank(df, ["g"], "v").collect()
    assert (r.n_values, r.p75) == brute(rows, 0.75)["hot"]


def test_median_of_even_and_odd_lists(spark):
    df = spark.createDataFrame([([3.0, 1.0, 2.0],), ([4.0, 1.0, 3.0, 2.0],), ([],)], "xs array<double>")
    assert [r.m for r in df.select(median(df.xs).alias("m")).collect()] == [2.0, 2.5, None]
