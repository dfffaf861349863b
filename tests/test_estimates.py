"""Estimates within their stated error, a reproducible stratified sample, and
hot spots on made-up clustered crash locations."""

from __future__ import annotations

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from crashlens.plans.approximate import (approx_distinct_crashes_by_county, approx_reporting_lag_quantiles,
                                         stratified_crash_sample)
from crashlens.plans.spatial import hotspot_clusters
from crashlens.plans.timeline import _LAGS_SQL
from crashlens.schemas import CRASHES, PERSONS
from crashlens.sources.tables import read_table
from tests.oracle import duckdb_for


def test_distinct_estimate_within_ten_percent(spark, sf001):
    crashes = read_table(spark, sf001, "crashes")
    got = {r.county: (r.rows, r.crashes_approx) for r in approx_distinct_crashes_by_county(crashes).collect()}
    want = dict(duckdb_for(sf001).execute(
        "SELECT nullif(upper(trim(CNTY_NAME)), ''), count(DISTINCT CRASH_ID) FROM crashes GROUP BY 1").fetchall())
    assert set(got) == set(want)
    close = sum(abs(got[c][1] - want[c]) <= 0.1 * want[c] for c in want)
    assert close >= 0.95 * len(want)
    assert all(1 <= est <= rows for rows, est in got.values())


def test_quantile_estimates_have_small_rank_error(spark, sf001):
    est = approx_reporting_lag_quantiles(read_table(spark, sf001, "crashes")).collect()
    lags = {}
    for county, lag in duckdb_for(sf001).execute(f"SELECT county, lag_hours FROM ({_LAGS_SQL})").fetchall():
        lags.setdefault(county, []).append(lag)
    for r in est:
        vals = sorted(lags[r.county])
        assert r.crashes == len(vals)
        for q, v in ((0.5, r.p50_hours), (0.9, r.p90_hours), (0.99, r.p99_hours)):
            below = sum(x < v for x in vals) / len(vals)
            upto = sum(x <= v for x in vals) / len(vals)
            assert below - 0.01 <= q <= upto + 0.01


def test_sample_is_reproducible_and_stratified(spark, sf001):
    crashes = read_table(spark, sf001, "crashes")
    a = sorted(r.CRASH_ID for r in stratified_crash_sample(crashes).collect())
    b = sorted(r.CRASH_ID for r in stratified_crash_sample(crashes).collect())
    assert a == b
    sample = stratified_crash_sample(crashes, fraction=0.05, min_per_county=2)
    per_county = {r.county: r.n for r in sample.groupBy("county").agg(F.count("*").alias("n")).collect()}
    sizes = dict(duckdb_for(sf001).execute(
        "SELECT nullif(upper(trim(CNTY_NAME)), ''), count(DISTINCT CRASH_ID) FROM crashes GROUP BY 1").fetchall())
    assert set(per_county) == set(sizes)
    assert all(per_county[c] >= min(2, sizes[c]) for c in sizes)
    assert sample.select("CRASH_ID").distinct().count() == sample.count()


def test_hotspots_on_made_up_clusters(spark):
    # Made-up crash locations: two dense blobs, one spanning two cells, plus scattered noise.
    rng = random.Random(5)
    rows, ts = [], dt.datetime(2021, 1, 1)
    for i in range(60):
        rows.append((1000 + i, 30.05 + rng.random() * 0.04, -97.05 - rng.random() * 0.04))  # one cell
    for i in range(80):
        rows.append((2000 + i, 31.02 + rng.random() * 0.16, -98.15 + rng.random() * 0.04))  # two adjacent cells
    for i in range(100):
        rows.append((3000 + i, 25 + rng.random() * 10, -105 + rng.random() * 10))  # noise
    crashes = spark.createDataFrame([(c, 0, ts, ts, None, None, la, lo, None, None, None, None) for c, la, lo in rows],
                                    CRASHES)
    killed = [(1000, 1, 1, "KILLED"), (2001, 1, 1, "KILLED")]
    persons = spark.createDataFrame([(c, u, p, None, s, None, None, None, None, None, None, None, None, None)
                                     for c, u, p, s in killed], PERSONS)
    got = sorted((r.cells, r.crashes, r.fatal_crashes) for r in hotspot_clusters(crashes, persons).collect())
    assert got == [(1, 60, 1), (2, 80, 1)]
    centre = {r.crashes: (r.centre_lat, r.centre_lon) for r in hotspot_clusters(crashes, persons).collect()}
    assert math.isclose(centre[60][0], sum(r[1] for r in rows[:60]) / 60)
