"""Property tests of the core operators on random small inputs."""

import math

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from flowcube.operators.ordinals import dense_row_number, running_sums
from flowcube.operators.quantiles import quantile_map

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

values = st.lists(
    st.one_of(
        st.integers(-50, 50).map(float),
        st.sampled_from([float("inf"), float("-inf"), 0.5, -0.0]),
    ),
    min_size=1,
    max_size=60,
)


def _numpy_quantile(xs, q):
    v = sorted(xs)
    pos = q * (len(v) - 1)
    lo, hi = math.floor(pos), math.ceil(pos)
    if lo == hi or v[lo] == v[hi]:
        return v[lo]
    return v[lo] + (v[hi] - v[lo]) * (pos - lo)


@SETTINGS
@given(xs=values, q=st.sampled_from([0.15, 0.5, 0.75]))
def test_exact_quantile_matches_sorted_interpolation(spark, xs, q):
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = quantile_map(df, ["x"], q)["x"]
    want = _numpy_quantile(xs, q)
    assert (got == want) or (math.isnan(want) and got is not None and math.isnan(got)) or (
        abs(got - want) < 1e-9
    )


@SETTINGS
@given(keys=st.lists(st.integers(0, 10**6), min_size=1, max_size=80, unique=True),
       parts=st.integers(1, 9))
def test_numbering_is_a_gap_free_rank(spark, keys, parts):
    df = spark.createDataFrame([(k,) for k in keys], "k long")
    got = {r.k: r.n for r in dense_row_number(df, ["k"], "n", num_partitions=parts).collect()}
    assert got == {k: i + 1 for i, k in enumerate(sorted(keys))}


@SETTINGS
@given(vals=st.lists(st.integers(-5, 5), min_size=1, max_size=80), parts=st.integers(1, 7))
def test_running_sums_are_prefix_sums(spark, vals, parts):
    df = spark.createDataFrame(list(enumerate(vals)), "k long, v long")
    got = [r.cum_v for r in running_sums(df, ["k"], ["v"], num_partitions=parts).orderBy("k").collect()]
    assert got == list(np.cumsum(vals))
