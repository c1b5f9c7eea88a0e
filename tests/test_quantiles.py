"""Exact quantiles against a brute-force linear interpolation."""

import math

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tablewright.operators.quantiles import exact_quantiles

values = st.lists(st.tuples(st.sampled_from(["a", "b", None]),
                            st.one_of(st.none(), st.integers(-5, 5).map(float),
                                      st.floats(-1e6, 1e6, allow_nan=False, allow_infinity=False))),
                  min_size=0, max_size=60)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=values, blocks=st.integers(min_value=1, max_value=6))
def test_exact_quantiles_match_brute_force(spark, rows, blocks):
    qs = [0.0, 0.25, 0.5, 0.75, 1.0]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r for r in exact_quantiles(df, "g", "v", qs, n_blocks=blocks).collect()}
    expected = {}
    for g in {g for g, _ in rows}:
        vs = sorted(v for gg, v in rows if gg == g and v is not None)
        if vs:
            expected[g] = (len(vs), [float(np.quantile(vs, q)) for q in qs])
    assert set(got) == set(expected)
    for g, (n, qv) in expected.items():
        assert got[g].n == n
        for i, q in enumerate(qv):
            assert math.isclose(got[g][f"q{i}"], q, rel_tol=1e-9, abs_tol=1e-6)


def test_median_of_one_to_four(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,)], "v double")
    assert exact_quantiles(df, None, "v", [0.5]).first().q0 == 2.5
