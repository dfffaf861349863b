"""Secondary crashes against a comparison of all pairs, where cells and time slots meet."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from crashlens.plans.secondary import CellGrid, SECONDARY_CRASHES_SQL, distance_km, secondary_crashes
from crashlens.schemas import CRASHES
from tests.oracle import assert_same, duckdb_for

START = dt.datetime(2021, 6, 1, tzinfo=dt.UTC)


def crash_rows(spark, rows):
    """Made-up crashes from (id, minutes after the start, latitude, longitude)."""
    return spark.createDataFrame([(i, 0, None if m is None else START + dt.timedelta(minutes=m), START, None, None, lat, lon, None, None, None, None)
                                  for i, m, lat, lon in rows], CRASHES)


def km(a, b):
    (la, lo), (lb, lp) = (map(math.radians, x) for x in (a, b))
    h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lp - lo) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def expected(rows, hours, most):
    rows = [r for r in rows if r[1] is not None and r[2] is not None and abs(r[2]) <= 90 and abs(r[3]) <= 180 and r[2:] != (0.0, 0.0)]
    out = {}
    for i, m, *place in rows:
        before = [(-n, j) for j, n, *other in rows if 0 < m - n <= hours * 60 and km(place, other) <= most]
        if before:
            out[i] = min(before)[1]
    return out


@pytest.mark.parametrize("centre, most, hours", [((31.0, -97.0), 3.2, 2), ((0.0, 180.0), 3.2, 2), ((89.98, 10.0), 3.2, 2), ((-89.9, 0.0), 50, 1), ((60.0, -180.0), 400, 5), ((0.001, 0.001), 1, 0.5)])
def test_matches_all_pairs(spark, centre, most, hours):
    rng = random.Random(str(centre))
    spread = math.degrees(most / 6371) * 2.5
    rows = []
    for i in range(700):
        lat = centre[0] + rng.uniform(-spread, spread)
        lat = 180 - lat if lat > 90 else -180 - lat if lat < -90 else lat
        lon = rng.uniform(-180, 180) if abs(centre[0]) > 89 else centre[1] + rng.uniform(-spread, spread) / math.cos(math.radians(centre[0]))
        # Whole minutes over a few slots, so that many crashes share an instant.
        rows.append((i, rng.randrange(int(hours * 60 * 30)), lat, (lon + 180) % 360 - 180))
    rows += [(1000 + i, rng.randrange(200), *centre) for i in range(30)]
    rows += [(2000, None, *centre), (2001, 5, None, None), (2002, 5, 0.0, 0.0), (2003, 5, 91.0, 0.0), (2004, 5, float("nan"), 0.0)]
    found = secondary_crashes(crash_rows(spark, rows), hours, most).collect()
    want = expected(rows, hours, most)
    assert len(want) > 50
    assert {r.CRASH_ID: r.primary_crash_id for r in found} == want and len(found) == len(want)
    where = {r[0]: r for r in rows}
    for r in found:
        a, b = where[r.primary_crash_id], where[r.CRASH_ID]
        assert r.minutes_after == pytest.approx(b[1] - a[1]) and r.distance_km == pytest.approx(km(a[2:], b[2:]), abs=1e-6)


def test_points_of_a_cell_are_near(spark):
    grid = CellGrid(3.2)
    points = spark.range(200_000).select((F.lit(0.5) + F.rand(1) * 0.002).alias("lat"), (F.rand(2) * 0.004).alias("lon"))
    cells = points.groupBy(grid.cell(F.col("lat"), F.col("lon"))).agg(*(f(c).alias(f"{f.__name__}_{c}") for f in (F.min, F.max) for c in ("lat", "lon")))
    corner = distance_km(*(F.col(c) for c in ("min_lat", "min_lon", "max_lat", "max_lon")))
    assert 2.5 < cells.agg(F.max(corner)).first()[0] <= 3.2


def test_crowded_junction(spark):
    """Where all crashes lie within reach of each other, all but the first follow another."""
    for n in (500, 2000):
        rows = spark.range(n).select(F.col("id").alias("CRASH_ID"), F.lit(0).alias("AMEND_NBR"), F.timestamp_micros(F.col("id") * 1000).alias("CRASH_TS"),
                                     (30 + F.rand(1) * 0.02).alias("LATITUDE"), (F.rand(2) * 0.02).alias("LONGITUDE"))
        assert secondary_crashes(rows).count() == n - 1


def test_local_reports(spark, sf001):
    con = duckdb_for(sf001)
    con.execute(f"CREATE OR REPLACE VIEW crashes AS SELECT * FROM read_parquet('{sf001}/local_crashes.parquet')")
    assert_same(secondary_crashes(spark.read.parquet(f"{sf001}/local_crashes.parquet")), con, SECONDARY_CRASHES_SQL)
