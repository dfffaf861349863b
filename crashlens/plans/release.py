"""A public release of persons in crashes in which nobody stands out by a rare profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.functions.codes import age_band
from crashlens.functions.text import code, county
from crashlens.functions.time import utc_year
from crashlens.plans.current import current_crashes
from crashlens.plans.rates import _AGE_BAND_SQL
from crashlens.plans.timeline import _CURRENT, _county_sql
from crashlens.schemas import PERSON_KEY
from crashlens.session import work_dir
from crashlens.sources.csv import read_csv_declared
from crashlens.sources.tables import read_table

# The fewest persons that may share a released profile.
MIN_PERSONS = 5
PROFILE = ("crash_year", "county", "age_band", "gender")
RELEASE_SCHEMA = "crash_year int, county string, age_band string, gender string, severity string"


def public_persons(crashes: DataFrame, persons: DataFrame, k: int = MIN_PERSONS) -> DataFrame:
    """One row per person and distinct set of values: crash year, county, age band, gender and severity, without keys.

    A profile is the first four, NULL being a value.  Profiles of fewer than ``k`` persons lose their county.
    Those that fewer than ``k`` persons share even then are left out.
    """
    cur = current_crashes(crashes, ["CRASH_TS", "CNTY_NAME"]).select("CRASH_ID", utc_year("CRASH_TS").alias("crash_year"), county())
    # One row per person and profile: counting rows then counts persons.
    held = (persons.select(*PERSON_KEY, age_band().alias("age_band"), code("PRSN_GNDR_ID").alias("gender"), F.struct(F.col("PRSN_INJRY_SEV_ID").alias("severity")).alias("s"))
            .groupBy(*PERSON_KEY, "age_band", "gender").agg(F.collect_set("s").alias("severities"))
            .join(cur, "CRASH_ID", "left").select(*PROFILE, "severities"))
    # A crash has one county, so nobody holds two profiles that differ only there, and their persons add up.
    profiles = held.groupBy(*PROFILE).agg(F.count("*").alias("n")).withColumn("shown_county", F.when(F.col("n") >= k, F.col("county")))
    shared = Window.partitionBy("crash_year", "shown_county", "age_band", "gender")
    kept = profiles.withColumn("n", F.sum("n").over(shared)).where(F.col("n") >= k).select(*(F.col(c).alias(f"_{c}") for c in PROFILE), "shown_county")
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in PROFILE]
    return (held.join(kept, same).select("crash_year", F.col("shown_county").alias("county"), "age_band", "gender", F.explode("severities").alias("s"))
            .select("crash_year", "county", "age_band", "gender", "s.severity"))


def save_public_persons(crashes: DataFrame, persons: DataFrame, path: str, k: int = MIN_PERSONS) -> DataFrame:
    """Write the release to ``path`` as headed CSV files, in place of earlier ones, and read it back."""
    exact = {"header": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    public_persons(crashes, persons, k).write.mode("overwrite").options(**exact).csv(path)
    return read_csv_declared(crashes.sparkSession, path, RELEASE_SCHEMA)


def public_person_release_job(spark: SparkSession, root: str) -> DataFrame:
    return save_public_persons(read_table(spark, root, "crashes"), read_table(spark, root, "persons"), work_dir(spark, "public-persons"))


PUBLIC_PERSON_RELEASE_SQL = f"""
WITH p AS (
  SELECT DISTINCT p.CRASH_ID, UNIT_NBR, PRSN_NBR, CAST(year(timezone('UTC', c.CRASH_TS)) AS INTEGER) AS crash_year, {_county_sql('c.CNTY_NAME')} AS county,
    {_AGE_BAND_SQL} AS age_band, nullif(upper(trim(PRSN_GNDR_ID)), '') AS gender, PRSN_INJRY_SEV_ID AS severity
  FROM persons p LEFT JOIN {_CURRENT} c ON p.CRASH_ID = c.CRASH_ID),
n AS (SELECT crash_year, county, age_band, gender, count(DISTINCT (CRASH_ID, UNIT_NBR, PRSN_NBR)) AS n FROM p GROUP BY ALL),
shown AS (SELECT p.* REPLACE (CASE WHEN n >= 5 THEN p.county END AS county) FROM p JOIN n
          ON p.crash_year IS NOT DISTINCT FROM n.crash_year AND p.county IS NOT DISTINCT FROM n.county
         AND p.age_band = n.age_band AND p.gender IS NOT DISTINCT FROM n.gender),
again AS (SELECT crash_year, county, age_band, gender, count(DISTINCT (CRASH_ID, UNIT_NBR, PRSN_NBR)) AS n FROM shown GROUP BY ALL)
SELECT s.crash_year, s.county, s.age_band, s.gender, s.severity FROM shown s JOIN again n
    ON s.crash_year IS NOT DISTINCT FROM n.crash_year AND s.county IS NOT DISTINCT FROM n.county
   AND s.age_band = n.age_band AND s.gender IS NOT DISTINCT FROM n.gender
WHERE n.n >= 5
"""
