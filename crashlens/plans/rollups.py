"""Subtotal rollups and pivots of person injury severity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions.text import county
from crashlens.operators.membership import merged
from crashlens.plans.current import current_crashes
from crashlens.plans.timeline import _CURRENT, _county_sql
from crashlens.schemas import PERSON_KEY, UNIT_KEY
from crashlens.sources.tables import read_table

# Pivot columns of body_style_severity_pivot: output name and exact severity text.
SEVERITY_COLUMNS = (
    ("killed", "KILLED"),
    ("incapacitating", "INCAPACITATING INJURY"),
    ("non_incapacitating", "NON-INCAPACITATING INJURY"),
    ("possible", "POSSIBLE INJURY"),
    ("not_injured", "NOT INJURED"),
)


def county_severity_rollup(crashes: DataFrame, persons: DataFrame) -> DataFrame:
    """Distinct persons per (county, severity), per county and overall, told apart by ``level``.

    Persons are counted per crash first - per severity for the detail level,
    in total for the county and overall levels - so one join to the current
    crash and one aggregation give every level, and a person with rows of two
    severities counts once in its county's subtotal.
    """
    per_sev = (persons.select(*PERSON_KEY, F.col("PRSN_INJRY_SEV_ID").alias("severity")).distinct()
               .groupBy("CRASH_ID", "severity").agg(F.count(F.lit(1)).alias("n"))
               .select("CRASH_ID", F.lit("detail").alias("level"), "severity", "n"))
    per_crash = (persons.select(*PERSON_KEY).distinct().groupBy("CRASH_ID").agg(F.count(F.lit(1)).alias("n"))
                 .select("CRASH_ID", F.explode(F.array(F.lit("county"), F.lit("all"))).alias("level"),
                         F.lit(None).cast("string").alias("severity"), "n"))
    cur = current_crashes(crashes, ["CNTY_NAME"]).select("CRASH_ID", county())
    tagged = per_sev.unionByName(per_crash).join(cur, "CRASH_ID").select(
        "level", F.when(F.col("level") != "all", F.col("county")).alias("county"), "severity", "n")
    # An overall row exists even when no person matches a crash.
    spark = persons.sparkSession
    empty_total = spark.range(1).select(F.lit("all").alias("level"), F.lit(None).cast("string").alias("county"),
                                        F.lit(None).cast("string").alias("severity"), F.lit(0).cast("long").alias("n"))
    return (tagged.unionByName(empty_total).groupBy("level", "county", "severity")
            .agg(F.sum("n").alias("persons")))


COUNTY_SEVERITY_ROLLUP_SQL = f"""
WITH c AS (SELECT CRASH_ID, {_county_sql()} AS county FROM {_CURRENT}),
p AS (SELECT DISTINCT p.CRASH_ID, p.UNIT_NBR, p.PRSN_NBR, p.PRSN_INJRY_SEV_ID AS severity, c.county
      FROM persons p JOIN c ON p.CRASH_ID = c.CRASH_ID)
SELECT 'detail' AS level, county, severity, count(DISTINCT (CRASH_ID, UNIT_NBR, PRSN_NBR)) AS persons FROM p GROUP BY ALL
UNION ALL
SELECT 'county', county, NULL, count(DISTINCT (CRASH_ID, UNIT_NBR, PRSN_NBR)) FROM p GROUP BY county
UNION ALL
SELECT 'all', NULL, NULL, count(DISTINCT (CRASH_ID, UNIT_NBR, PRSN_NBR)) FROM p
"""


def county_severity_rollup_job(spark: SparkSession, root: str) -> DataFrame:
    return county_severity_rollup(read_table(spark, root, "crashes"), read_table(spark, root, "persons"))


def body_style(c: str = "VEH_BODY_STYL_ID") -> F.Column:
    """Body style trimmed, upper-cased, inner runs of spaces made one space; NULL stays NULL."""
    return F.regexp_replace(F.upper(F.trim(F.col(c))), " +", " ")


def body_style_severity_pivot(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Unit-person pairs per normalised body style, pivoted by injury severity."""
    styles = units.select(*UNIT_KEY, body_style().alias("style")).distinct()
    sev = F.col("PRSN_INJRY_SEV_ID")
    bucket = F.lit("other")
    for name, text in reversed(SEVERITY_COLUMNS):
        bucket = F.when(sev == text, name).otherwise(bucket)
    people = (persons.distinct().groupBy(*UNIT_KEY, bucket.alias("bucket"))
              .agg(F.count(F.lit(1)).alias("n")))
    names = [n for n, _ in SEVERITY_COLUMNS] + ["other"]
    pivot = (people.join(merged(styles), list(UNIT_KEY))
             .groupBy("style").pivot("bucket", names).agg(F.sum("n")))
    return pivot.select("style", *(F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n) for n in names))


BODY_STYLE_SEVERITY_PIVOT_SQL = """
SELECT style,
  count(*) FILTER (WHERE s = 'KILLED') AS killed,
  count(*) FILTER (WHERE s = 'INCAPACITATING INJURY') AS incapacitating,
  count(*) FILTER (WHERE s = 'NON-INCAPACITATING INJURY') AS non_incapacitating,
  count(*) FILTER (WHERE s = 'POSSIBLE INJURY') AS possible,
  count(*) FILTER (WHERE s = 'NOT INJURED') AS not_injured,
  count(*) FILTER (WHERE s IS NULL OR s NOT IN ('KILLED', 'INCAPACITATING INJURY', 'NON-INCAPACITATING INJURY',
                                                'POSSIBLE INJURY', 'NOT INJURED')) AS other
FROM (SELECT u.style, p.PRSN_INJRY_SEV_ID AS s
      FROM (SELECT DISTINCT CRASH_ID, UNIT_NBR, regexp_replace(upper(trim(VEH_BODY_STYL_ID)), ' +', ' ', 'g') AS style
            FROM units) u
      JOIN (SELECT DISTINCT * FROM persons) p ON u.CRASH_ID = p.CRASH_ID AND u.UNIT_NBR = p.UNIT_NBR)
GROUP BY style
"""


def body_style_severity_pivot_job(spark: SparkSession, root: str) -> DataFrame:
    return body_style_severity_pivot(read_table(spark, root, "units"), read_table(spark, root, "persons"))
