"""The eight questions on tiny hand-made tables whose answers can be checked by hand.

The rows are made up for the test: they exercise repeats, NULLs, case
differences, ties and placeholder codes.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from crashlens.plans import analyses as A
from crashlens.schemas import CHARGES, DAMAGES, PERSONS, UNITS


def _frame(spark, schema, columns, rows):
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns))
    out = []
    for f in schema.fields:
        out.append((F.col(f.name) if f.name in columns else F.lit(None)).cast(f.dataType).alias(f.name))
    return df.select(*out)


UNIT_COLS = ["CRASH_ID", "UNIT_NBR", "VEH_BODY_STYL_ID", "VEH_MAKE_ID", "VEH_COLOR_ID", "VEH_LIC_STATE_ID",
             "TOT_INJRY_CNT", "DEATH_CNT", "VEH_DMAG_SCL_1_ID", "VEH_DMAG_SCL_2_ID", "FIN_RESP_TYPE_ID"]
UNIT_ROWS = [
    ("1", "1", "MOTORCYCLE", "HONDA", "BLK", "TX", "5", "2", "DAMAGED 5", "DAMAGED 6", "LIABILITY INSURANCE POLICY"),
    ("1", "1", "MOTORCYCLE", "HONDA", "BLK", "TX", "5", "2", "DAMAGED 5", "DAMAGED 6", "LIABILITY INSURANCE POLICY"),
    ("2", "1", "Police Motorcycle", "BMW", "WHI", "TX", "3", "0", "DAMAGED 7 HIGHEST", "DAMAGED 5", "proof of insurance"),
    ("2", "1", "Police Motorcycle", "BMW", "RED", "TX", "3", "0", "NA", "NA", "NA"),
    ("3", "1", "PASSENGER CAR, 4-DOOR", "FORD", "BLK", "TX", "5", "0", "DAMAGED 6", "DAMAGED 4", "LIABILITY INSURANCE POLICY"),
    ("3", "2", "PASSENGER CAR, 4-DOOR", "KIA", "NA", "TX", "4", "0", "DAMAGED", "DAMAGED X", "LIABILITY INSURANCE POLICY"),
    ("4", "1", "BUS", "NA", "WHI", None, "1", "1", "DAMAGED 5", "DAMAGED 5", "LIABILITY INSURANCE POLICY"),
    ("5", "1", None, "JEEP", "BLK", "OK", None, "9", "DAMAGED 5", "DAMAGED 5", "SURETY BOND"),
]
PERSON_COLS = ["CRASH_ID", "UNIT_NBR", "PRSN_NBR", "PRSN_GNDR_ID", "PRSN_INJRY_SEV_ID", "PRSN_ETHNICITY_ID",
               "PRSN_ALC_RSLT_ID", "DRVR_LIC_TYPE_ID", "DRVR_LIC_STATE_ID", "DRVR_ZIP"]
PERSON_ROWS = [
    ("1", "1", "1", "MALE", "KILLED", "WHITE", "Positive", "DRIVER LICENSE", "Texas", "78521"),
    ("1", "1", "2", "MALE", "KILLED", "BLACK", "Negative", "UNLICENSED", "Texas", "78521"),
    ("2", "1", "1", "male", "KILLED", "HISPANIC", "NA", "ID CARD", "Texas", "76010"),
    ("3", "1", "1", "FEMALE", "NOT INJURED", "WHITE", "Positive", "DRIVER LICENSE", "Texas", "01234"),
    ("3", "2", "1", "FEMALE", "NOT INJURED", "WHITE", "POSITIVE", "DRIVER LICENSE", "Texas", "01234"),
    ("4", "1", "1", "female", "KILLED", None, "Positive", "DRIVER LICENSE", "Oklahoma", "79936"),
    ("4", "1", "2", "MALE", "NOT INJURED", None, "Positive", "NA", "Texas", "null"),
    ("4", "1", "3", "MALE", "NOT INJURED", "ASIAN", "Positive", "UNKNOWN", "Texas", None),
    ("5", "1", "1", "FEMALE", "NOT INJURED", "ASIAN", "Positive", None, "Oklahoma", "79907"),
]
CHARGE_ROWS = [
    ("1", "1", "1", "SPEEDING", "C1"), ("1", "1", "1", "SPEEDING", "C1"), ("1", "1", "2", "UNSAFE SPEED", "C2"),
    ("2", "1", "1", "fail to control speed", "C3"), ("3", "1", "1", "SPEEDING", "C4"), ("3", "1", "1", None, "C5"),
    ("3", "2", "1", "SPEEDING", "C6"), ("4", "1", "1", "SPEEDING", "C7"), ("5", "1", "1", "SPEEDING", "C8"),
    ("9", "1", "1", "SPEEDING", "C9"),
]
DAMAGE_ROWS = [("2", "NONE"), ("3", "FENCE"), ("4", None)]


@pytest.fixture(scope="module")
def hand(spark):
    return {
        "units": _frame(spark, UNITS, UNIT_COLS, UNIT_ROWS),
        "persons": _frame(spark, PERSONS, PERSON_COLS, PERSON_ROWS),
        "charges": _frame(spark, CHARGES, [f.name for f in CHARGES.fields], CHARGE_ROWS),
        "damages": _frame(spark, DAMAGES, ["CRASH_ID", "DAMAGED_PROPERTY"], DAMAGE_ROWS),
    }


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_male_fatality_crashes(hand):
    # Two deaths in crash 1 count once; 'male' does not match.
    assert _rows(A.male_fatality_crashes(hand["persons"])) == [(1,)]


def test_charged_two_wheelers(hand):
    # Crash 1's repeat collapses; crash 2's two different rows both count.
    assert _rows(A.charged_two_wheelers(hand["units"], hand["charges"])) == [(3,)]


def test_top_female_crash_state(hand):
    assert _rows(A.top_female_crash_state(hand["persons"])) == [("Oklahoma",)]


def test_top_female_crash_state_empty(hand):
    assert _rows(A.top_female_crash_state(hand["persons"].where("false"))) == []


def test_makes_by_casualty_rank(hand):
    # Ranks 5 and 6; a NULL injury count hides nine deaths, and a NULL sum ranks last.
    assert _rows(A.makes_by_casualty_rank(hand["units"])) == [("NA", 2), ("JEEP", None)]


def test_top_ethnicity_by_body_style(hand):
    got = dict(_rows(A.top_ethnicity_by_body_style(hand["persons"], hand["units"])))
    assert got == {"MOTORCYCLE": "BLACK", "Police Motorcycle": "HISPANIC", "PASSENGER CAR, 4-DOOR": "WHITE",
                   "BUS": None, None: "ASIAN"}


def test_top_alcohol_zips(hand):
    assert _rows(A.top_alcohol_zips(hand["persons"], hand["units"])) == [("01234", 1), ("79936", 1)]


def test_severe_crashes_without_property_damage(hand):
    # Crashes 1 and 4; 'NONE' is a note and removes crash 2; crash 3 passes one scale only.
    assert _rows(A.severe_crashes_without_property_damage(hand["units"], hand["damages"])) == [(2,)]


def test_top_speeding_makes(hand):
    got = _rows(A.top_speeding_makes(hand["persons"], hand["units"], hand["charges"]))
    assert got == [("BMW", 2), ("HONDA", 2), ("FORD", 1)]
