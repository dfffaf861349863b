"""Invariants of the standard questions: partitioning and repeated rows do not
change answers where they should not, and empty inputs give empty answers."""

from __future__ import annotations

import pytest

from crashlens.plans import analyses as A
from crashlens.sources.tables import read_table


@pytest.fixture(scope="module")
def t(spark, sf001):
    return {n: read_table(spark, sf001, n) for n in ("persons", "units", "charges", "damages")}


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_repartitioning_changes_nothing(t):
    shuffled = {k: v.repartition(13) for k, v in t.items()}
    assert _rows(A.top_speeding_makes(t["persons"], t["units"], t["charges"])) == _rows(
        A.top_speeding_makes(shuffled["persons"], shuffled["units"], shuffled["charges"]))
    assert _rows(A.makes_by_casualty_rank(t["units"])) == _rows(A.makes_by_casualty_rank(shuffled["units"]))


def test_repeating_persons_and_units_changes_nothing(t):
    p2, u2 = t["persons"].unionByName(t["persons"]), t["units"].unionByName(t["units"])
    assert _rows(A.makes_by_casualty_rank(t["units"])) == _rows(A.makes_by_casualty_rank(u2))
    assert _rows(A.top_ethnicity_by_body_style(t["persons"], t["units"])) == _rows(
        A.top_ethnicity_by_body_style(p2, u2))
    assert _rows(A.top_alcohol_zips(t["persons"], t["units"])) == _rows(A.top_alcohol_zips(p2, u2))
    assert _rows(A.male_fatality_crashes(t["persons"])) == _rows(A.male_fatality_crashes(p2))


def test_doubling_charges(t):
    c2 = t["charges"].unionByName(t["charges"])
    assert _rows(A.charged_two_wheelers(t["units"], t["charges"])) == _rows(A.charged_two_wheelers(t["units"], c2))
    once = dict(_rows(A.top_speeding_makes(t["persons"], t["units"], t["charges"])))
    twice = dict(_rows(A.top_speeding_makes(t["persons"], t["units"], c2)))
    assert twice == {k: 2 * v for k, v in once.items()}


def test_empty_inputs(t):
    e = {k: v.where("false") for k, v in t.items()}
    assert _rows(A.male_fatality_crashes(e["persons"])) == [(0,)]
    assert _rows(A.charged_two_wheelers(e["units"], e["charges"])) == [(0,)]
    assert _rows(A.severe_crashes_without_property_damage(e["units"], e["damages"])) == [(0,)]
    assert _rows(A.top_speeding_makes(e["persons"], e["units"], e["charges"])) == []
    assert _rows(A.makes_by_casualty_rank(e["units"])) == []
    assert _rows(A.top_female_crash_state(e["persons"])) == []
