"""keep_most_complete against a brute-force choice, on random rows."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from reviewmart.operators import keep_most_complete

SCHEMA = "id string, name string, n bigint, x double"

row = st.tuples(
    st.sampled_from(["a", "b", "c", None]),
    st.one_of(st.none(), st.sampled_from(["", "Zoë", "zoe", "ab", "a"])),
    st.one_of(st.none(), st.integers(-3, 3)),
    st.one_of(st.none(), st.just(float("nan")), st.sampled_from([0.5, -1.0, 2.25])),
)


def brute_force(rows):
    def missing(r):
        return sum(v is None or (isinstance(v, float) and math.isnan(v)) for v in r)

    def order(r):
        # NULLs last; NaN above every number; text by code point.
        return tuple(
            (v is None, (math.inf, 1) if isinstance(v, float) and math.isnan(v) else (v, 0)) if v is not None
            else (True, None)
            for v in r
        )

    best = {}
    for r in rows:
        if r[0] is None:
            continue
        key = (missing(r), order(r))
        if r[0] not in best or key < best[r[0]][0]:
            best[r[0]] = (key, r)
    return {v[1] for v in best.values()}


def normal(r):
    return tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=0, max_size=12))
def test_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = {normal(tuple(r)) for r in keep_most_complete(df, "id").collect()}
    assert got == {normal(r) for r in brute_force(rows)}
