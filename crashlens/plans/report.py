"""The standard crash report: load four extracts, answer the eight questions,
save four answers as CSV reports and return the four single-value answers.

Persons and units are reduced to distinct rows once.  They and the charges are
kept in memory (with spill to disk) for the eight analyses, with only the
columns these need, then released.  The single-value answers are written next
to the CSV reports and returned from that copy, so the returned table does not
depend on the released cache.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.plans import analyses as A
from crashlens.schemas import PERSON_KEY, UNIT_KEY
from crashlens.sources.csv import load_charges, load_damages, load_persons, load_units
from crashlens.session import work_dir
from crashlens.sources.sinks import save_single_csv
from crashlens.sources.tables import read_table

# Saved reports: folder name and the analysis producing it.
SAVED_ANSWERS = (
    ("answerAnalytics4", "makes_by_casualty_rank"),
    ("answerAnalytics5", "top_ethnicity_by_body_style"),
    ("answerAnalytics6", "top_alcohol_zips"),
    ("answerAnalytics8", "top_speeding_makes"),
)
PRINTED_ANSWERS = ("male_fatality_crashes", "charged_two_wheelers", "top_female_crash_state",
                   "severe_crashes_without_property_damage")

# What the analyses read of the tables that several of them use.
PERSON_COLUMNS = (*PERSON_KEY, "PRSN_INJRY_SEV_ID", "PRSN_ETHNICITY_ID", "PRSN_GNDR_ID", "PRSN_ALC_RSLT_ID",
                  "DRVR_LIC_TYPE_ID", "DRVR_LIC_STATE_ID", "DRVR_ZIP")
UNIT_COLUMNS = (*UNIT_KEY, "VEH_LIC_STATE_ID", "VEH_COLOR_ID", "VEH_MAKE_ID", "VEH_BODY_STYL_ID", "FIN_RESP_TYPE_ID",
                "VEH_DMAG_SCL_1_ID", "VEH_DMAG_SCL_2_ID", "TOT_INJRY_CNT", "DEATH_CNT")
CHARGE_COLUMNS = (*PERSON_KEY, "CHARGE")


def answers(persons: DataFrame, units: DataFrame, charges: DataFrame, damages: DataFrame,
            deduplicate: bool = True) -> dict[str, DataFrame]:
    """All eight answers as lazy DataFrames over loaded tables (``deduplicate=False``
    when persons and units already hold distinct rows)."""
    d = deduplicate
    return {
        "male_fatality_crashes": A.male_fatality_crashes(persons),
        "charged_two_wheelers": A.charged_two_wheelers(units, charges, deduplicate=d),
        "top_female_crash_state": A.top_female_crash_state(persons),
        "makes_by_casualty_rank": A.makes_by_casualty_rank(units, deduplicate=d),
        "top_ethnicity_by_body_style": A.top_ethnicity_by_body_style(persons, units, deduplicate=d),
        "top_alcohol_zips": A.top_alcohol_zips(persons, units),
        "severe_crashes_without_property_damage": A.severe_crashes_without_property_damage(units, damages),
        "top_speeding_makes": A.top_speeding_makes(persons, units, charges, deduplicate=d),
    }


def printed_summary(results: dict[str, DataFrame]) -> DataFrame:
    """(metric, value) rows of the four single-value answers; a missing state is NULL."""
    rows = []
    for metric in PRINTED_ANSWERS:
        df = results[metric]
        value = F.first(F.col(df.columns[0]).cast("string"))
        rows.append(df.agg(value.alias("value")).select(F.lit(metric).alias("metric"), "value"))
    return reduce(DataFrame.unionByName, rows)


def crash_report_tables(spark: SparkSession, persons: DataFrame, units: DataFrame, charges: DataFrame,
                        damages: DataFrame, out_dir: str, deduplicate: bool = True) -> DataFrame:
    """Run the report over loaded tables and write it under ``out_dir``.

    Writes ``answerAnalytics4/5/6/8`` (one headed CSV part file each, replacing
    earlier output) and ``summary`` (the four printed answers), and returns
    the summary as ``metric, value`` text.  With ``deduplicate`` persons and
    units are first reduced to distinct rows; pass ``False`` when they already
    hold distinct rows.  Every table is read once.
    """
    if deduplicate:
        persons, units = persons.distinct(), units.distinct()
    kept = [table.select(*columns).persist(StorageLevel.MEMORY_AND_DISK)
            for table, columns in ((persons, PERSON_COLUMNS), (units, UNIT_COLUMNS), (charges, CHARGE_COLUMNS))]
    persons, units, charges = kept
    try:
        results = answers(persons, units, charges, damages, deduplicate=False)
        # The five outputs are independent jobs over the same cached tables;
        # submitting them from separate threads lets Spark run them side by side.
        writes = [lambda f=folder, n=name: save_single_csv(results[n], f"{out_dir}/{f}")
                  for folder, name in SAVED_ANSWERS]
        writes.append(lambda: printed_summary(results).coalesce(1).write.mode("overwrite")
                      .parquet(f"{out_dir}/summary"))
        with ThreadPoolExecutor(max_workers=len(writes)) as pool:
            # Answers that start on an empty cache would each compute it, on different executors.
            list(pool.map(DataFrame.count, kept))
            for done in [pool.submit(w) for w in writes]:
                done.result()
    finally:
        for table in kept:
            table.unpersist()
    return spark.read.parquet(f"{out_dir}/summary")


def crash_report(spark: SparkSession, persons_path: str, units_path: str, charges_path: str, damages_path: str,
                 out_dir: str) -> DataFrame:
    """Run the report over four CSV extracts and write it under ``out_dir``.

    Persons and units are read binding columns by header name, charges and
    damages with their declared schemas; malformed lines are dropped.  The
    loaders reduce persons and units to distinct rows.
    """
    return crash_report_tables(spark, load_persons(spark, persons_path, persist=False),
                               load_units(spark, units_path, persist=False), load_charges(spark, charges_path),
                               load_damages(spark, damages_path), out_dir, deduplicate=False)


def crash_report_tables_job(spark: SparkSession, root: str) -> DataFrame:
    """The standard report over the Parquet tables under ``root``, written to a new
    folder under the shared checkpoint folder; returns the four printed answers."""
    persons, units, charges, damages = (read_table(spark, root, n) for n in ("persons", "units", "charges", "damages"))
    return crash_report_tables(spark, persons, units, charges, damages, work_dir(spark, "crash-report"))


CRASH_REPORT_TABLES_SQL = f"""
SELECT 'male_fatality_crashes' AS metric, (SELECT CAST(crash_count AS VARCHAR) FROM ({A.MALE_FATALITY_CRASHES_SQL})) AS value
UNION ALL
SELECT 'charged_two_wheelers', (SELECT CAST(unit_count AS VARCHAR) FROM ({A.CHARGED_TWO_WHEELERS_SQL}))
UNION ALL
SELECT 'top_female_crash_state', (SELECT DRVR_LIC_STATE_ID FROM ({A.TOP_FEMALE_CRASH_STATE_SQL}))
UNION ALL
SELECT 'severe_crashes_without_property_damage',
       (SELECT CAST(crash_count AS VARCHAR) FROM ({A.SEVERE_CRASHES_WITHOUT_PROPERTY_DAMAGE_SQL}))
"""
