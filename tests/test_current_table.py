"""The current-crash table: one row per crash, the highest version, whatever the
order of updates; re-applying any subset of versions changes nothing."""

from __future__ import annotations

from crashlens.plans.current import CURRENT_CRASHES_SQL, upsert_current_crashes
from crashlens.sources.tables import read_table
from tests.oracle import duckdb_for, normalise


def _rows(df):
    return normalise(tuple(r) for r in df.collect())


def test_upserts_in_any_order_and_repeated(spark, sf0001, tmp_path):
    crashes = read_table(spark, sf0001, "crashes")
    table = str(tmp_path / "current")
    upsert_current_crashes(spark, table, crashes.where("AMEND_NBR >= 1"))  # newer versions first
    upsert_current_crashes(spark, table, crashes.where("AMEND_NBR = 0"))
    first = _rows(upsert_current_crashes(spark, table, crashes.where("CRASH_ID % 3 = 0")))
    want = normalise(duckdb_for(sf0001).execute(CURRENT_CRASHES_SQL).fetchall())
    assert first == want
    again = _rows(upsert_current_crashes(spark, table, crashes.sample(0.5, seed=3)))
    assert again == want


def test_a_stopped_update_loses_nothing(spark, sf0001, tmp_path):
    crashes = read_table(spark, sf0001, "crashes")
    table, half = tmp_path / "current", crashes.where("CRASH_ID % 2 = 0")
    upsert_current_crashes(spark, str(table), crashes.where("CRASH_ID % 2 = 1"), "first")
    upsert_current_crashes(spark, str(table), half, "second")
    next((table / "update=second").glob("part-*.parquet")).unlink()  # as if the second write had stopped halfway
    got = _rows(upsert_current_crashes(spark, str(table), half, "second"))
    assert got == normalise(duckdb_for(sf0001).execute(CURRENT_CRASHES_SQL).fetchall())
