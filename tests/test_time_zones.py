"""Calendar fields are UTC whatever the session time zone."""

from __future__ import annotations

import pytest

from crashlens.plans import facts, quality, timeline
from tests.oracle import assert_same, duckdb_for

JOBS = [
    (timeline.monthly_fatal_crashes_job, timeline.MONTHLY_FATAL_CRASHES_SQL),
    (timeline.hour_weekday_profile_job, timeline.HOUR_WEEKDAY_PROFILE_SQL),
    (timeline.county_rolling_28_day_deaths_job, timeline.COUNTY_ROLLING_28_DAY_DEATHS_SQL),
    (timeline.county_year_over_year_job, timeline.COUNTY_YEAR_OVER_YEAR_SQL),
    (facts.crash_fact_table_job, facts.CRASH_FACT_TABLE_SQL),
    (quality.column_profile_job, quality.COLUMN_PROFILE_SQL),
]


@pytest.fixture
def chicago(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.mark.parametrize("job, sql", JOBS, ids=lambda x: getattr(x, "__name__", "sql"))
def test_utc_fields_in_another_session_zone(chicago, sf001, job, sql):
    df = job(chicago, sf001)
    rows = df.collect()
    chicago.conf.set("spark.sql.session.timeZone", "UTC")
    con = duckdb_for(sf001)
    assert_same(_Rows(rows), con, sql)


class _Rows:
    """Rows collected under the other zone, compared after the zone is reset."""

    def __init__(self, rows):
        self.rows = rows

    def collect(self):
        return self.rows
