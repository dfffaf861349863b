"""Physical plans: no Python in the hot path, no Cartesian products, filters and
column pruning reach the Parquet scan, and only bounded sets are broadcast."""

from __future__ import annotations

import re

import pytest

from crashlens.plans import analyses, primitives, rates, relations, rollups, timeline


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = [analyses.top_speeding_makes_job, analyses.top_alcohol_zips_job, analyses.top_ethnicity_by_body_style_job,
        analyses.severe_crashes_without_property_damage_job, relations.speeding_cohort_job,
        timeline.monthly_fatal_crashes_job, timeline.reporting_lag_by_county_job,
        rates.out_of_state_vehicle_share_job]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_or_cartesian(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_filter_and_projection_reach_scan(spark, sf001):
    df = analyses.male_fatality_crashes_job(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(PRSN_GNDR_ID), IsNotNull(PRSN_INJRY_SEV_ID), EqualTo(PRSN_GNDR_ID,MALE)" in plan
    assert "ReadSchema: struct<CRASH_ID:bigint,PRSN_INJRY_SEV_ID:string,PRSN_GNDR_ID:string>" in plan


def test_top_sets_are_broadcast_with_a_limit(spark, sf001):
    plan = _plan(analyses.top_speeding_makes_job(spark, sf001))
    assert "BroadcastHashJoin" in plan
    assert "TakeOrderedAndProject(limit=10" in plan and "TakeOrderedAndProject(limit=25" in plan


GROWING_JOINS = [analyses.top_ethnicity_by_body_style_job, analyses.top_alcohol_zips_job,
                 analyses.severe_crashes_without_property_damage_job, relations.top_offence_states_job,
                 primitives.join_unit_key, rollups.body_style_severity_pivot_job]


@pytest.mark.parametrize("job", GROWING_JOINS, ids=lambda j: j.__name__)
def test_sides_that_grow_are_merged(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
