"""Column names, types and record keys of the crash-record tables.

Types follow the extracts: ``CRASH_ID`` is a 64-bit id, unit and person numbers
are 32-bit, coded values stay text (``'NA'``, ``'98'`` and ``'null'`` are data,
not missing values), times are UTC timestamps.
"""

from __future__ import annotations

from pyspark.sql import types as T

CRASH_KEY = ("CRASH_ID",)
UNIT_KEY = ("CRASH_ID", "UNIT_NBR")
PERSON_KEY = ("CRASH_ID", "UNIT_NBR", "PRSN_NBR")
VERSION_KEY = ("CRASH_ID", "AMEND_NBR")

_S = T.StringType()
_I = T.IntegerType()
_L = T.LongType()
_D = T.DoubleType()
_TS = T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


CRASHES = _struct(
    ("CRASH_ID", _L), ("AMEND_NBR", _I), ("CRASH_TS", _TS), ("REPORTED_TS", _TS),
    ("CNTY_NAME", _S), ("CITY_NAME", _S), ("LATITUDE", _D), ("LONGITUDE", _D),
    ("CRASH_SPEED_LIMIT", _I), ("WTHR_COND_ID", _S), ("LIGHT_COND_ID", _S),
    ("INVESTIGATOR_NARRATIVE", _S),
)

UNITS = _struct(
    ("CRASH_ID", _L), ("UNIT_NBR", _I), ("UNIT_DESC_ID", _S), ("VEH_LIC_STATE_ID", _S),
    ("VIN", _S), ("VEH_MOD_YEAR", _I), ("VEH_COLOR_ID", _S), ("VEH_MAKE_ID", _S),
    ("VEH_BODY_STYL_ID", _S), ("FIN_RESP_TYPE_ID", _S), ("VEH_DMAG_SCL_1_ID", _S),
    ("VEH_DMAG_SCL_2_ID", _S), ("CONTRIB_FACTR_1_ID", _S), ("TOT_INJRY_CNT", _I),
    ("DEATH_CNT", _I),
)

PERSONS = _struct(
    ("CRASH_ID", _L), ("UNIT_NBR", _I), ("PRSN_NBR", _I), ("PRSN_TYPE_ID", _S),
    ("PRSN_INJRY_SEV_ID", _S), ("PRSN_AGE", _I), ("PRSN_ETHNICITY_ID", _S),
    ("PRSN_GNDR_ID", _S), ("PRSN_HELMET_ID", _S), ("PRSN_ALC_RSLT_ID", _S),
    ("PRSN_BAC_TEST_RSLT", _D), ("DRVR_LIC_TYPE_ID", _S), ("DRVR_LIC_STATE_ID", _S),
    ("DRVR_ZIP", _S),
)

CHARGES = _struct(
    ("CRASH_ID", _L), ("UNIT_NBR", _I), ("PRSN_NBR", _I), ("CHARGE", _S), ("CITATION_NBR", _S),
)

DAMAGES = _struct(("CRASH_ID", _L), ("DAMAGED_PROPERTY", _S))

ENDORSEMENTS = _struct(("CRASH_ID", _L), ("UNIT_NBR", _I), ("DRVR_LIC_ENDORS_ID", _S))

RESTRICTIONS = _struct(("CRASH_ID", _L), ("UNIT_NBR", _I), ("DRVR_LIC_RESTRIC_ID", _S))

# Registration periods of vehicles, from the vehicle register.
REGISTRATIONS = _struct(
    ("REG_ID", _L), ("VIN", _S), ("VEH_MAKE_ID", _S), ("VEH_MOD_YEAR", _I), ("OWNER_CNTY_NAME", _S),
    ("VALID_FROM_TS", _TS), ("VALID_TO_TS", _TS),
)

TABLES: dict[str, T.StructType] = {
    "crashes": CRASHES,
    "units": UNITS,
    "persons": PERSONS,
    "charges": CHARGES,
    "damages": DAMAGES,
    "endorsements": ENDORSEMENTS,
    "restrictions": RESTRICTIONS,
}

# The logical record key of each table (never enforced by the extracts).
RECORD_KEYS: dict[str, tuple[str, ...]] = {
    "crashes": VERSION_KEY,
    "units": UNIT_KEY,
    "persons": PERSON_KEY,
    "charges": PERSON_KEY,
    "damages": CRASH_KEY,
    "endorsements": UNIT_KEY,
    "restrictions": UNIT_KEY,
}

# Key columns that must be present and positive for a row to be usable.
KEY_COLUMNS: dict[str, tuple[str, ...]] = {
    "crashes": ("CRASH_ID", "AMEND_NBR"),
    "units": UNIT_KEY,
    "persons": PERSON_KEY,
    "charges": PERSON_KEY,
    "damages": CRASH_KEY,
    "endorsements": UNIT_KEY,
    "restrictions": UNIT_KEY,
}

# The declared string-only schemas of the four extracts that the standard
# crash job reads with a fixed schema (file column order).
DECLARED_TEXT_SCHEMAS: dict[str, T.StructType] = {
    name: T.StructType([T.StructField(f.name, _S, True) for f in TABLES[name].fields])
    for name in ("charges", "damages", "endorsements", "restrictions")
}
