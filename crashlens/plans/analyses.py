"""The eight standard crash questions.

Every answer is a lazy DataFrame; single-number answers are one-row
DataFrames so that callers decide when to run them.  Inputs are the loaded
tables; where a question is defined over distinct unit or person rows the
function deduplicates itself (``deduplicate=False`` when the caller already
holds distinct rows), and where the answer only depends on distinct keys
(counts of distinct crashes, existence tests) it skips the whole-row
deduplication, which gives the same result with a far smaller shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.operators.membership import drop_members, keep_members, merged
from crashlens.operators.ranking import arg_max, rank_band, top_k, top_per_group
from crashlens.plans import relations as R
from crashlens.schemas import UNIT_KEY
from crashlens.sources.tables import read_table

MAKES_RANK_FIRST, MAKES_RANK_LAST = 5, 15
ALCOHOL_ZIPS_K = 5
SPEEDING_MAKES_K = 5


def _count(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(name))


# ---------------------------------------------------------- male fatality crashes
def male_fatality_crashes(persons: DataFrame, gender: str = "MALE", severity: str = "KILLED") -> DataFrame:
    """Crashes in which a person of ``gender`` had injury ``severity`` (exact, case-sensitive)."""
    killed = persons.where((F.col("PRSN_GNDR_ID") == gender) & (F.col("PRSN_INJRY_SEV_ID") == severity))
    return _count(killed.select("CRASH_ID").distinct(), "crash_count")


MALE_FATALITY_CRASHES_SQL = """
SELECT count(*) AS crash_count FROM (
  SELECT DISTINCT CRASH_ID FROM persons WHERE PRSN_GNDR_ID = 'MALE' AND PRSN_INJRY_SEV_ID = 'KILLED')
"""


def male_fatality_crashes_job(spark: SparkSession, root: str) -> DataFrame:
    return male_fatality_crashes(read_table(spark, root, "persons"))


# ---------------------------------------------------------- charged two-wheelers
def charged_two_wheelers(units: DataFrame, charges: DataFrame, deduplicate: bool = True) -> DataFrame:
    """Distinct motorcycle unit rows with at least one charge row on their unit key."""
    bikes = units.where(F.upper("VEH_BODY_STYL_ID").isin(*R.MOTORCYCLE_STYLES))
    bikes = bikes.distinct() if deduplicate else bikes
    return _count(keep_members(bikes, charges, list(UNIT_KEY)), "unit_count")


CHARGED_TWO_WHEELERS_SQL = """
SELECT count(*) AS unit_count FROM (SELECT DISTINCT * FROM units) u
WHERE upper(u.VEH_BODY_STYL_ID) IN ('MOTORCYCLE', 'POLICE MOTORCYCLE')
  AND EXISTS (SELECT 1 FROM charges c WHERE c.CRASH_ID = u.CRASH_ID AND c.UNIT_NBR = u.UNIT_NBR)
"""


def charged_two_wheelers_job(spark: SparkSession, root: str) -> DataFrame:
    return charged_two_wheelers(read_table(spark, root, "units"), read_table(spark, root, "charges"))


# -------------------------------------------------------- top female crash state
def top_female_crash_state(persons: DataFrame) -> DataFrame:
    """The licence state with most distinct crashes involving a female; no row if none."""
    return arg_max(R.female_crashes_by_state(persons), "numberOfCrashes", "DRVR_LIC_STATE_ID")


TOP_FEMALE_CRASH_STATE_SQL = f"""
SELECT DRVR_LIC_STATE_ID FROM ({R.FEMALE_CRASHES_BY_STATE_SQL})
ORDER BY numberOfCrashes DESC, DRVR_LIC_STATE_ID ASC NULLS LAST LIMIT 1
"""


def top_female_crash_state_job(spark: SparkSession, root: str) -> DataFrame:
    return top_female_crash_state(read_table(spark, root, "persons"))


# -------------------------------------------------------- makes by casualty rank
def makes_by_casualty_rank(units: DataFrame, first: int = MAKES_RANK_FIRST, last: int = MAKES_RANK_LAST,
                           deduplicate: bool = True) -> DataFrame:
    """Makes ranked ``first`` to ``last`` by injuries plus deaths, in rank order."""
    return rank_band(R.casualties_by_make(units, deduplicate), first, last, "NO_OF_CASUALTIES", "VEH_MAKE_ID")


MAKES_BY_CASUALTY_RANK_SQL = f"""
SELECT VEH_MAKE_ID, NO_OF_CASUALTIES FROM ({R.CASUALTIES_BY_MAKE_SQL})
ORDER BY NO_OF_CASUALTIES DESC NULLS LAST, VEH_MAKE_ID ASC NULLS LAST
LIMIT 11 OFFSET 4
"""


def makes_by_casualty_rank_job(spark: SparkSession, root: str) -> DataFrame:
    return makes_by_casualty_rank(read_table(spark, root, "units"))


# --------------------------------------------------- top ethnicity by body style
def top_ethnicity_by_body_style(persons: DataFrame, units: DataFrame, deduplicate: bool = True) -> DataFrame:
    """For each body style, the ethnicity with most unit-person pairs (ties ascending, NULL last)."""
    counts = R.style_ethnicity_counts(persons, units, deduplicate)
    best = top_per_group(counts, "VEH_BODY_STYL_ID", "count", "PRSN_ETHNICITY_ID")
    return best.select("VEH_BODY_STYL_ID", F.col("PRSN_ETHNICITY_ID").alias("TOP_ETHNIC_GROUP")).orderBy(
        F.col("VEH_BODY_STYL_ID").asc_nulls_last()
    )


TOP_ETHNICITY_BY_BODY_STYLE_SQL = f"""
SELECT VEH_BODY_STYL_ID, PRSN_ETHNICITY_ID AS TOP_ETHNIC_GROUP FROM (
  SELECT *, row_number() OVER (PARTITION BY VEH_BODY_STYL_ID
                               ORDER BY count DESC, PRSN_ETHNICITY_ID ASC NULLS LAST) AS rn
  FROM ({R.STYLE_ETHNICITY_COUNTS_SQL}))
WHERE rn = 1
ORDER BY VEH_BODY_STYL_ID ASC NULLS LAST
"""


def top_ethnicity_by_body_style_job(spark: SparkSession, root: str) -> DataFrame:
    return top_ethnicity_by_body_style(read_table(spark, root, "persons"), read_table(spark, root, "units"))


# ------------------------------------------------------------- top alcohol ZIPs
def top_alcohol_zips(persons: DataFrame, units: DataFrame, k: int = ALCOHOL_ZIPS_K) -> DataFrame:
    """The ``k`` driver ZIPs with most distinct crashes of alcohol-positive persons
    whose unit is a known, non-motorcycle style."""
    positive = keep_members(R.alcohol_positive_persons(persons), R.non_motorcycle_units(units), list(UNIT_KEY))
    counts = positive.groupBy("DRVR_ZIP").agg(F.count_distinct("CRASH_ID").alias("num_records"))
    return top_k(counts, k, "num_records", "DRVR_ZIP")


TOP_ALCOHOL_ZIPS_SQL = """
SELECT p.DRVR_ZIP, count(DISTINCT p.CRASH_ID) AS num_records FROM persons p
WHERE upper(p.PRSN_ALC_RSLT_ID) = 'POSITIVE' AND p.DRVR_ZIP IS NOT NULL AND p.DRVR_ZIP <> 'null'
  AND EXISTS (SELECT 1 FROM units u WHERE u.CRASH_ID = p.CRASH_ID AND u.UNIT_NBR = p.UNIT_NBR
              AND u.VEH_BODY_STYL_ID IS NOT NULL
              AND upper(u.VEH_BODY_STYL_ID) NOT IN ('MOTORCYCLE', 'POLICE MOTORCYCLE'))
GROUP BY p.DRVR_ZIP
ORDER BY num_records DESC, p.DRVR_ZIP
LIMIT 5
"""


def top_alcohol_zips_job(spark: SparkSession, root: str) -> DataFrame:
    return top_alcohol_zips(read_table(spark, root, "persons"), read_table(spark, root, "units"))


# ----------------------------------------- severe crashes without property damage
def severe_crashes_without_property_damage(units: DataFrame, damages: DataFrame,
                                           above: int = R.SEVERE_DAMAGE_ABOVE) -> DataFrame:
    """Severe insured crashes (see ``severe_insured_crashes``) with no damaged-property note."""
    severe = R.severe_insured_crashes(units, above)
    return _count(drop_members(severe, R.crashes_with_damage_note(damages), "CRASH_ID"), "crash_count")


SEVERE_CRASHES_WITHOUT_PROPERTY_DAMAGE_SQL = f"""
SELECT count(*) AS crash_count FROM ({R.SEVERE_INSURED_CRASHES_SQL}) s
WHERE NOT EXISTS (SELECT 1 FROM damages d WHERE d.CRASH_ID = s.CRASH_ID
                  AND d.DAMAGED_PROPERTY IS NOT NULL AND d.DAMAGED_PROPERTY <> '')
"""


def severe_crashes_without_property_damage_job(spark: SparkSession, root: str) -> DataFrame:
    return severe_crashes_without_property_damage(read_table(spark, root, "units"), read_table(spark, root, "damages"))


# ------------------------------------------------------------ top speeding makes
def top_speeding_makes(persons: DataFrame, units: DataFrame, charges: DataFrame, k: int = SPEEDING_MAKES_K,
                       deduplicate: bool = True, colours_k: int = R.COLOURS_K, states_k: int = R.OFFENCE_STATES_K,
                       word: str = "SPEED") -> DataFrame:
    """The ``k`` makes with most speeding charges by licensed drivers, counted over
    (distinct unit row, charge row) pairs of units in top colours and top offence states.

    Units are deduplicated once into the shared unit profile, which all three
    uses (colours, offence states, cohort) read.  Pairs are never built:
    charges are counted per unit key and multiplied by the unit rows of that key.
    """
    kept = R.cohort_profile(R.shared_unit_profile(units, deduplicate), charges, colours_k, states_k)
    speeding = R.licensed_speeding_charges(persons, charges, word).groupBy(*UNIT_KEY).agg(
        F.count(F.lit(1)).alias("charges"))
    counts = (
        kept.join(merged(speeding), list(UNIT_KEY))
        .groupBy("VEH_MAKE_ID")
        .agg(F.sum(F.col("unit_rows") * F.col("charges")).alias("count"))
    )
    return top_k(counts, k, "count", "VEH_MAKE_ID")


TOP_SPEEDING_MAKES_SQL = f"""
SELECT VEH_MAKE_ID, count(*) AS count FROM ({R.SPEEDING_COHORT_SQL})
GROUP BY VEH_MAKE_ID
ORDER BY count DESC, VEH_MAKE_ID ASC NULLS LAST
LIMIT 5
"""


def top_speeding_makes_job(spark: SparkSession, root: str) -> DataFrame:
    persons, units, charges = (read_table(spark, root, t) for t in ("persons", "units", "charges"))
    return top_speeding_makes(persons, units, charges)
