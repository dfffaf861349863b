"""The crash fact table: one summary row per current crash, saved partitioned by month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions.text import county
from crashlens.functions.time import utc_date
from crashlens.plans.current import current_crashes
from crashlens.plans.relations import crashes_with_damage_note
from crashlens.plans.timeline import _CURRENT, _county_sql, killed_per_crash
from crashlens.schemas import PERSON_KEY, UNIT_KEY
from crashlens.session import work_dir
from crashlens.sources.tables import read_table

FACT_COLUMNS = ("CRASH_ID", "crash_date", "county", "units_n", "persons_n", "killed_n", "charges_n", "has_damage_note")


def crash_facts(crashes: DataFrame, units: DataFrame, persons: DataFrame, charges: DataFrame,
                damages: DataFrame) -> DataFrame:
    """Per current crash: date, county and counts of units, persons, killed persons and charges.

    Every child table is reduced to one row per crash before the joins, which
    are then one-to-one; child rows of crashes without a crash row drop out.
    """
    def per_crash(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("CRASH_ID").agg(F.count(F.lit(1)).alias(name))

    cur = current_crashes(crashes, ["CRASH_TS", "CNTY_NAME"]).select(
        "CRASH_ID", utc_date("CRASH_TS").alias("crash_date"), county())
    parts = [
        per_crash(units.select(*UNIT_KEY).distinct(), "units_n"),
        per_crash(persons.select(*PERSON_KEY).distinct(), "persons_n"),
        killed_per_crash(persons).withColumnRenamed("killed", "killed_n"),
        per_crash(charges, "charges_n"),
        crashes_with_damage_note(damages).withColumn("has_damage_note", F.lit(True)),
    ]
    out = cur
    for part in parts:
        out = out.join(part, "CRASH_ID", "left")
    return out.select(
        "CRASH_ID", "crash_date", "county",
        *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("units_n", "persons_n", "killed_n", "charges_n")),
        F.coalesce("has_damage_note", F.lit(False)).alias("has_damage_note"))


def save_crash_facts(facts: DataFrame, path: str) -> None:
    """Replace ``path`` with the fact table partitioned by crash year and month.

    Rows are range-partitioned by (year, month, crash id): tasks stay balanced
    however large a month grows (a big month spans several files, small months
    share a task), and each file holds one sorted run of crash ids.
    """
    (facts.withColumn("crash_year", F.year("crash_date")).withColumn("crash_month", F.month("crash_date"))
     .repartitionByRange("crash_year", "crash_month", "CRASH_ID")
     .write.mode("overwrite").partitionBy("crash_year", "crash_month").parquet(path))


def crash_fact_table(spark: SparkSession, root: str, path: str) -> DataFrame:
    """Build the fact table from the tables under ``root``, save it at ``path`` and read it back."""
    tables = {n: read_table(spark, root, n) for n in ("crashes", "units", "persons", "charges", "damages")}
    save_crash_facts(crash_facts(**tables), path)
    return spark.read.parquet(path).select(*FACT_COLUMNS)


def crash_fact_table_job(spark: SparkSession, root: str) -> DataFrame:
    return crash_fact_table(spark, root, work_dir(spark, "crash-facts"))


CRASH_FACT_TABLE_SQL = f"""
SELECT c.CRASH_ID, CAST(timezone('UTC', c.CRASH_TS) AS DATE) AS crash_date, {_county_sql('c.CNTY_NAME')} AS county,
  (SELECT count(DISTINCT UNIT_NBR) FROM units u WHERE u.CRASH_ID = c.CRASH_ID) AS units_n,
  (SELECT count(DISTINCT (UNIT_NBR, PRSN_NBR)) FROM persons p WHERE p.CRASH_ID = c.CRASH_ID) AS persons_n,
  (SELECT count(DISTINCT (UNIT_NBR, PRSN_NBR)) FROM persons p WHERE p.CRASH_ID = c.CRASH_ID
     AND p.PRSN_INJRY_SEV_ID = 'KILLED') AS killed_n,
  (SELECT count(*) FROM charges g WHERE g.CRASH_ID = c.CRASH_ID) AS charges_n,
  EXISTS (SELECT 1 FROM damages d WHERE d.CRASH_ID = c.CRASH_ID AND d.DAMAGED_PROPERTY IS NOT NULL
          AND d.DAMAGED_PROPERTY <> '') AS has_damage_note
FROM {_CURRENT} c
"""
