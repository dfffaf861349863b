"""Version merge and exact quantiles agree with plain Python on generated data."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from crashlens.operators.quantiles import lower_quantile
from crashlens.operators.versions import first_versions, latest_versions

SETTINGS = settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

versions = st.lists(st.tuples(st.integers(1, 4), st.integers(0, 3)), max_size=20)


@SETTINGS
@given(versions, st.randoms(use_true_random=False))
def test_latest_and_first_versions(spark, rows, rnd):
    # Rows equal in (id, version) are identical, as in the crash table; order is shuffled.
    full = [(i, v, f"c{i}-{v}") for i, v in rows]
    full += full[: len(full) // 3]  # repeats
    rnd.shuffle(full)
    df = spark.createDataFrame(full, "CRASH_ID long, AMEND_NBR int, CNTY_NAME string")
    ids = {i for i, _, _ in full}
    hi = {i: max(v for j, v, _ in full if j == i) for i in ids}
    lo = {i: min(v for j, v, _ in full if j == i) for i in ids}
    assert sorted(map(tuple, latest_versions(df).collect())) == sorted((i, hi[i], f"c{i}-{hi[i]}") for i in ids)
    assert sorted(map(tuple, first_versions(df).collect())) == sorted((i, lo[i], f"c{i}-{lo[i]}") for i in ids)


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.one_of(st.none(), st.integers(-5, 5))),
                min_size=1, max_size=40),
       st.sampled_from([0.01, 0.25, 0.5, 0.9, 1.0]))
def test_lower_quantile(spark, rows, q):
    df = spark.createDataFrame([(g, None if v is None else float(v)) for g, v in rows], "g string, v double")
    got = {r.g: r.x for r in lower_quantile(df, ["g"], "v", q, "x").collect()}
    by = {}
    for g, v in rows:
        if v is not None:
            by.setdefault(g, []).append(float(v))
    want = {g: sorted(vs)[max(math.ceil(q * len(vs)), 1) - 1] for g, vs in by.items()}
    assert got == want
