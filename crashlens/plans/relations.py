"""Intermediate tables of the standard crash questions.

Each function maps input DataFrames to a lazy DataFrame; the ``*_job``
wrappers read the tables under a folder.  ``*_SQL`` constants state the same
result in plain SQL over tables registered under their own names; the test
suite compares the two.

Scale notes: joins of units with charges are written as a join of
pre-aggregated sides (unit rows per key x charges per key), so a unit key with
many charges never multiplies rows through a shuffle, and the bounded top-k
sets are broadcast on the strength of their ``limit``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.operators.membership import keep_members, merged
from crashlens.operators.ranking import top_k
from crashlens.schemas import PERSON_KEY, UNIT_KEY
from crashlens.session import checkpoint_root
from crashlens.sources.tables import read_table

# Upper-cased body styles that count as two-wheelers.
MOTORCYCLE_STYLES = ("MOTORCYCLE", "POLICE MOTORCYCLE")
# Licence types that mean "not licensed"; compared exactly (case-sensitive).
NOT_LICENSED_TYPES = ("NA", "UNKNOWN", "UNLICENSED")
# A unit is badly damaged above this level on both damage scales.
SEVERE_DAMAGE_ABOVE = 4

OFFENCE_STATES_K = 25
COLOURS_K = 10


# ---------------------------------------------------------------- charged units
def charged_units(charges: DataFrame) -> DataFrame:
    """Distinct unit keys with at least one charge row, whatever its text."""
    return charges.select(*UNIT_KEY).distinct()


CHARGED_UNITS_SQL = "SELECT DISTINCT CRASH_ID, UNIT_NBR FROM charges"


def charged_units_job(spark: SparkSession, root: str) -> DataFrame:
    return charged_units(read_table(spark, root, "charges"))


# ------------------------------------------------------- female crashes by state
def female_crashes_by_state(persons: DataFrame, gender: str = "FEMALE") -> DataFrame:
    """Distinct crashes with a person of ``gender`` (any case), per licence state as stored."""
    return (
        persons.where(F.upper("PRSN_GNDR_ID") == gender.upper())
        .groupBy("DRVR_LIC_STATE_ID")
        .agg(F.count_distinct("CRASH_ID").alias("numberOfCrashes"))
    )


FEMALE_CRASHES_BY_STATE_SQL = """
SELECT DRVR_LIC_STATE_ID, count(DISTINCT CRASH_ID) AS numberOfCrashes
FROM persons WHERE upper(PRSN_GNDR_ID) = 'FEMALE'
GROUP BY DRVR_LIC_STATE_ID
"""


def female_crashes_by_state_job(spark: SparkSession, root: str) -> DataFrame:
    return female_crashes_by_state(read_table(spark, root, "persons"))


# ----------------------------------------------------------- casualties by make
def casualties_by_make(units: DataFrame, deduplicate: bool = True) -> DataFrame:
    """Sum of injuries plus deaths per make over distinct unit rows.

    ``sum(a + b)`` skips a row when either count is NULL, and the sum is NULL
    when every row of the make is skipped.  Counts are widened to 64 bits
    before adding so a large total cannot overflow.  ``deduplicate=False``
    skips the deduplication for input already reduced to distinct rows.
    """
    return (
        (units.distinct() if deduplicate else units)
        .groupBy("VEH_MAKE_ID")
        .agg(F.sum(F.col("TOT_INJRY_CNT").cast("long") + F.col("DEATH_CNT")).alias("NO_OF_CASUALTIES"))
    )


CASUALTIES_BY_MAKE_SQL = """
SELECT VEH_MAKE_ID, CAST(sum(CAST(TOT_INJRY_CNT AS BIGINT) + DEATH_CNT) AS BIGINT) AS NO_OF_CASUALTIES
FROM (SELECT DISTINCT * FROM units)
GROUP BY VEH_MAKE_ID
"""


def casualties_by_make_job(spark: SparkSession, root: str) -> DataFrame:
    return casualties_by_make(read_table(spark, root, "units"))


# ------------------------------------------------------- style/ethnicity counts
def style_ethnicity_counts(persons: DataFrame, units: DataFrame, deduplicate: bool = True) -> DataFrame:
    """Unit-person pairs per (body style, ethnicity), NULL a value in both.

    Persons are reduced to distinct rows and counted per (unit key, ethnicity)
    before the join, so the join sees at most one row per unit and ethnicity
    however many persons a unit has.
    """
    styles = units.select(*UNIT_KEY, "VEH_BODY_STYL_ID").distinct()
    people = (
        (persons.distinct() if deduplicate else persons)
        .groupBy(*UNIT_KEY, "PRSN_ETHNICITY_ID")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        people.join(merged(styles), list(UNIT_KEY))
        .groupBy("VEH_BODY_STYL_ID", "PRSN_ETHNICITY_ID")
        .agg(F.sum("n").alias("count"))
    )


STYLE_ETHNICITY_COUNTS_SQL = """
SELECT u.VEH_BODY_STYL_ID, p.PRSN_ETHNICITY_ID, count(*) AS count
FROM (SELECT DISTINCT * FROM persons) p
JOIN (SELECT DISTINCT CRASH_ID, UNIT_NBR, VEH_BODY_STYL_ID FROM units) u
  ON p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR
GROUP BY u.VEH_BODY_STYL_ID, p.PRSN_ETHNICITY_ID
"""


def style_ethnicity_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return style_ethnicity_counts(read_table(spark, root, "persons"), read_table(spark, root, "units"))


# ----------------------------------------------------- alcohol-positive persons
def alcohol_positive_persons(persons: DataFrame) -> DataFrame:
    """Persons with a positive alcohol result (any case) and a usable driver ZIP."""
    return persons.where(
        (F.upper("PRSN_ALC_RSLT_ID") == "POSITIVE") & (F.col("DRVR_ZIP") != "null")
    ).select(*PERSON_KEY, "PRSN_ALC_RSLT_ID", "DRVR_ZIP")


ALCOHOL_POSITIVE_PERSONS_SQL = """
SELECT CRASH_ID, UNIT_NBR, PRSN_NBR, PRSN_ALC_RSLT_ID, DRVR_ZIP FROM persons
WHERE upper(PRSN_ALC_RSLT_ID) = 'POSITIVE' AND DRVR_ZIP IS NOT NULL AND DRVR_ZIP <> 'null'
"""


def alcohol_positive_persons_job(spark: SparkSession, root: str) -> DataFrame:
    return alcohol_positive_persons(read_table(spark, root, "persons"))


# --------------------------------------------------------- non-motorcycle units
def non_motorcycle_units(units: DataFrame) -> DataFrame:
    """Unit keys (one per row) whose known body style is not a motorcycle."""
    style = F.upper("VEH_BODY_STYL_ID")
    return units.where(~style.isin(*MOTORCYCLE_STYLES)).select(*UNIT_KEY)


NON_MOTORCYCLE_UNITS_SQL = """
SELECT CRASH_ID, UNIT_NBR FROM units
WHERE VEH_BODY_STYL_ID IS NOT NULL AND upper(VEH_BODY_STYL_ID) NOT IN ('MOTORCYCLE', 'POLICE MOTORCYCLE')
"""


def non_motorcycle_units_job(spark: SparkSession, root: str) -> DataFrame:
    return non_motorcycle_units(read_table(spark, root, "units"))


# ----------------------------------------------------- crashes with damage note
def crashes_with_damage_note(damages: DataFrame) -> DataFrame:
    """Distinct crashes with a damaged-property note that is neither NULL nor empty.

    Any other text is a note, ``'NONE'`` and ``'N/A'`` included: the
    standard job treats a written ``NONE`` as a note.
    """
    return damages.where(F.col("DAMAGED_PROPERTY") != "").select("CRASH_ID").distinct()


CRASHES_WITH_DAMAGE_NOTE_SQL = """
SELECT DISTINCT CRASH_ID FROM damages WHERE DAMAGED_PROPERTY IS NOT NULL AND DAMAGED_PROPERTY <> ''
"""


def crashes_with_damage_note_job(spark: SparkSession, root: str) -> DataFrame:
    return crashes_with_damage_note(read_table(spark, root, "damages"))


# ------------------------------------------------------- severe insured crashes
def _severe_level(column: str, above: int) -> F.Column:
    digits = [str(d) for d in range(above + 1, 10)]
    return F.col(column).startswith("DAMAGED") & F.substring(column, 9, 1).isin(*digits)


def severe_insured_crashes(units: DataFrame, above: int = SEVERE_DAMAGE_ABOVE) -> DataFrame:
    """Distinct crashes with one insured unit row damaged above level ``above`` on both scales.

    The level is the 9th character of a label starting with ``DAMAGED``;
    labels without a digit there simply fail the test.  "Insured" is a
    substring test, so ``NO INSURANCE PROVIDED`` passes, as in the standard job.
    """
    return (
        units.where(
            _severe_level("VEH_DMAG_SCL_1_ID", above)
            & _severe_level("VEH_DMAG_SCL_2_ID", above)
            & F.upper("FIN_RESP_TYPE_ID").contains("INSURANCE")
        )
        .select("CRASH_ID")
        .distinct()
    )


SEVERE_INSURED_CRASHES_SQL = """
SELECT DISTINCT CRASH_ID FROM units
WHERE starts_with(VEH_DMAG_SCL_1_ID, 'DAMAGED') AND substring(VEH_DMAG_SCL_1_ID, 9, 1) IN ('5', '6', '7', '8', '9')
  AND starts_with(VEH_DMAG_SCL_2_ID, 'DAMAGED') AND substring(VEH_DMAG_SCL_2_ID, 9, 1) IN ('5', '6', '7', '8', '9')
  AND contains(upper(FIN_RESP_TYPE_ID), 'INSURANCE')
"""


def severe_insured_crashes_job(spark: SparkSession, root: str) -> DataFrame:
    return severe_insured_crashes(read_table(spark, root, "units"))


# ----------------------------------------------------------- top offence states
def offence_counts_by_state(units: DataFrame, charges: DataFrame) -> DataFrame:
    """Non-NULL charges per plate state over all (distinct unit row, charge row) pairs.

    Computed without materialising the pairs: distinct unit rows are counted
    per (unit key, state), charges per unit key, and the product summed.
    """
    unit_rows = units.distinct().groupBy(*UNIT_KEY, "VEH_LIC_STATE_ID").agg(F.count(F.lit(1)).alias("unit_rows"))
    charge_rows = charges.groupBy(*UNIT_KEY).agg(F.count("CHARGE").alias("charges"))
    return (
        unit_rows.join(merged(charge_rows), list(UNIT_KEY))
        .groupBy("VEH_LIC_STATE_ID")
        .agg(F.sum(F.col("unit_rows") * F.col("charges")).alias("Offense_Count"))
    )


def top_offence_states(units: DataFrame, charges: DataFrame, k: int = OFFENCE_STATES_K) -> DataFrame:
    """The ``k`` plate states with most charges against their units."""
    return top_k(offence_counts_by_state(units, charges), k, "Offense_Count", "VEH_LIC_STATE_ID")


TOP_OFFENCE_STATES_SQL = """
SELECT u.VEH_LIC_STATE_ID, count(c.CHARGE) AS Offense_Count
FROM (SELECT DISTINCT * FROM units) u
JOIN charges c ON u.CRASH_ID = c.CRASH_ID AND u.UNIT_NBR = c.UNIT_NBR
GROUP BY u.VEH_LIC_STATE_ID
ORDER BY Offense_Count DESC, u.VEH_LIC_STATE_ID ASC NULLS LAST
LIMIT 25
"""


def top_offence_states_job(spark: SparkSession, root: str) -> DataFrame:
    return top_offence_states(read_table(spark, root, "units"), read_table(spark, root, "charges"))


# ------------------------------------------------------------------ top colours
def top_colours(units: DataFrame, k: int = COLOURS_K) -> DataFrame:
    """The ``k`` most common colours over distinct unit rows, leaving out ``'NA'``."""
    counts = (
        units.distinct()
        .where(F.col("VEH_COLOR_ID") != "NA")
        .groupBy("VEH_COLOR_ID")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return top_k(counts, k, "count", "VEH_COLOR_ID")


TOP_COLOURS_SQL = """
SELECT VEH_COLOR_ID, count(*) AS count
FROM (SELECT DISTINCT * FROM units)
WHERE VEH_COLOR_ID IS NOT NULL AND VEH_COLOR_ID <> 'NA'
GROUP BY VEH_COLOR_ID
ORDER BY count DESC, VEH_COLOR_ID
LIMIT 10
"""


def top_colours_job(spark: SparkSession, root: str) -> DataFrame:
    return top_colours(read_table(spark, root, "units"))


# ------------------------------------------------------------- licensed persons
def licensed_persons(persons: DataFrame) -> DataFrame:
    """Distinct person keys whose licence type is known and not a no-licence code."""
    return (
        persons.where(~F.col("DRVR_LIC_TYPE_ID").isin(*NOT_LICENSED_TYPES))
        .select(*PERSON_KEY)
        .distinct()
    )


LICENSED_PERSONS_SQL = """
SELECT DISTINCT CRASH_ID, UNIT_NBR, PRSN_NBR FROM persons
WHERE DRVR_LIC_TYPE_ID IS NOT NULL AND DRVR_LIC_TYPE_ID NOT IN ('NA', 'UNKNOWN', 'UNLICENSED')
"""


def licensed_persons_job(spark: SparkSession, root: str) -> DataFrame:
    return licensed_persons(read_table(spark, root, "persons"))


# ------------------------------------------------------------- speeding charges
def speeding_charges(charges: DataFrame, word: str = "SPEED") -> DataFrame:
    """Charge rows whose upper-cased text contains ``word``; repeats kept."""
    return charges.where(F.upper("CHARGE").contains(word.upper()))


SPEEDING_CHARGES_SQL = "SELECT * FROM charges WHERE contains(upper(CHARGE), 'SPEED')"


def speeding_charges_job(spark: SparkSession, root: str) -> DataFrame:
    return speeding_charges(read_table(spark, root, "charges"))


# ------------------------------------------------------------- speeding cohort
def unit_profile(units: DataFrame, deduplicate: bool = True) -> DataFrame:
    """Distinct unit rows counted per (unit key, plate state, colour, make).

    Everything the speeding questions need from units in one compact table:
    top colours, offence states and the cohort all derive from it, so units
    are deduplicated once however many of them are used.
    """
    rows = units.distinct() if deduplicate else units
    return rows.groupBy(*UNIT_KEY, "VEH_LIC_STATE_ID", "VEH_COLOR_ID", "VEH_MAKE_ID").agg(
        F.count(F.lit(1)).alias("unit_rows"))


def shared_unit_profile(units: DataFrame, deduplicate: bool = True) -> DataFrame:
    """``unit_profile`` written once to the shared checkpoint folder (one eager job).

    Each use of the profile pushes a different filter into it, which would
    otherwise make Spark repeat the whole-row deduplication for every use.
    """
    checkpoint_root(units.sparkSession)
    return unit_profile(units, deduplicate).checkpoint()


def cohort_profile(profile: DataFrame, charges: DataFrame, colours_k: int = COLOURS_K,
                   states_k: int = OFFENCE_STATES_K) -> DataFrame:
    """Profile rows whose colour is a top colour and whose plate state is a top offence state."""
    colours = top_k(profile.where(F.col("VEH_COLOR_ID") != "NA").groupBy("VEH_COLOR_ID")
                    .agg(F.sum("unit_rows").alias("count")), colours_k, "count", "VEH_COLOR_ID")
    charges_per_unit = charges.groupBy(*UNIT_KEY).agg(F.count("CHARGE").alias("charges"))
    states = top_k(profile.join(merged(charges_per_unit), list(UNIT_KEY)).groupBy("VEH_LIC_STATE_ID")
                   .agg(F.sum(F.col("unit_rows") * F.col("charges")).alias("Offense_Count")),
                   states_k, "Offense_Count", "VEH_LIC_STATE_ID")
    return keep_members(keep_members(profile, colours, "VEH_COLOR_ID", bound=colours_k),
                        states, "VEH_LIC_STATE_ID", bound=states_k)


def licensed_speeding_charges(persons: DataFrame, charges: DataFrame, word: str = "SPEED") -> DataFrame:
    """Speeding charge rows whose person key is a licensed driver."""
    return speeding_charges(charges, word).join(merged(licensed_persons(persons)), list(PERSON_KEY), "left_semi")


def speeding_cohort(persons: DataFrame, units: DataFrame, charges: DataFrame, deduplicate: bool = True) -> DataFrame:
    """Pairs of a distinct unit row and a licensed driver's speeding charge on that unit,
    for units in a top colour and a top offence state.

    Each kept profile row is expanded back to its number of distinct unit
    rows, so the pairs multiply exactly as unit rows x charge rows.
    """
    kept = cohort_profile(shared_unit_profile(units, deduplicate), charges)
    rows = kept.select(*UNIT_KEY, "VEH_COLOR_ID", "VEH_LIC_STATE_ID", "VEH_MAKE_ID",
                       F.explode(F.sequence(F.lit(1), F.col("unit_rows"))).alias("_copy"))
    return licensed_speeding_charges(persons, charges).join(merged(rows), list(UNIT_KEY)).select(
        "CRASH_ID", "UNIT_NBR", "PRSN_NBR", "CHARGE", "CITATION_NBR",
        "VEH_COLOR_ID", "VEH_LIC_STATE_ID", "VEH_MAKE_ID",
    )


SPEEDING_COHORT_SQL = """
WITH u AS (SELECT DISTINCT * FROM units),
states AS (
  SELECT u.VEH_LIC_STATE_ID, count(c.CHARGE) AS n FROM u
  JOIN charges c ON u.CRASH_ID = c.CRASH_ID AND u.UNIT_NBR = c.UNIT_NBR
  GROUP BY u.VEH_LIC_STATE_ID ORDER BY n DESC, u.VEH_LIC_STATE_ID ASC NULLS LAST LIMIT 25),
colours AS (
  SELECT VEH_COLOR_ID, count(*) AS n FROM u WHERE VEH_COLOR_ID IS NOT NULL AND VEH_COLOR_ID <> 'NA'
  GROUP BY VEH_COLOR_ID ORDER BY n DESC, VEH_COLOR_ID LIMIT 10),
licensed AS (
  SELECT DISTINCT CRASH_ID, UNIT_NBR, PRSN_NBR FROM persons
  WHERE DRVR_LIC_TYPE_ID IS NOT NULL AND DRVR_LIC_TYPE_ID NOT IN ('NA', 'UNKNOWN', 'UNLICENSED'))
SELECT c.CRASH_ID, c.UNIT_NBR, c.PRSN_NBR, c.CHARGE, c.CITATION_NBR, u.VEH_COLOR_ID, u.VEH_LIC_STATE_ID, u.VEH_MAKE_ID
FROM u JOIN charges c ON u.CRASH_ID = c.CRASH_ID AND u.UNIT_NBR = c.UNIT_NBR
WHERE contains(upper(c.CHARGE), 'SPEED')
  AND (c.CRASH_ID, c.UNIT_NBR, c.PRSN_NBR) IN (SELECT (CRASH_ID, UNIT_NBR, PRSN_NBR) FROM licensed)
  AND u.VEH_COLOR_ID IN (SELECT VEH_COLOR_ID FROM colours)
  AND u.VEH_LIC_STATE_ID IN (SELECT VEH_LIC_STATE_ID FROM states WHERE VEH_LIC_STATE_ID IS NOT NULL)
"""


def speeding_cohort_job(spark: SparkSession, root: str) -> DataFrame:
    persons, units, charges = (read_table(spark, root, t) for t in ("persons", "units", "charges"))
    return speeding_cohort(persons, units, charges)
