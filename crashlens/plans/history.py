"""The history of crash reports: when each version was the current one, and what each changed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.functions.time import utc_text
from crashlens.schemas import CRASHES, VERSION_KEY
from crashlens.session import work_dir
from crashlens.sources.tables import read_table


def version_history(crashes: DataFrame) -> DataFrame:
    """Every version that was ever current, with ``valid_from`` (inclusive) and ``valid_to`` (exclusive, NULL while it still is).

    A version is current from its arrival until a higher-numbered one arrives.  One that arrives with or after a
    higher one never was.  The periods of a crash don't overlap and leave no gap after its first report.
    Periods are found on the keys and times alone; whole rows are exchanged once, after repeats are merged.
    """
    higher = Window.partitionBy("CRASH_ID").orderBy(F.col("AMEND_NBR").desc()).rowsBetween(Window.unboundedPreceding, -1)
    periods = (crashes.groupBy(*VERSION_KEY).agg(F.min("REPORTED_TS").alias("valid_from"))
               .withColumn("valid_to", F.min("valid_from").over(higher))
               .where(F.col("valid_to").isNull() | (F.col("valid_from") < F.col("valid_to"))))
    return crashes.dropDuplicates(list(VERSION_KEY)).join(periods, list(VERSION_KEY)).select(*CRASHES.fieldNames(), "valid_from", "valid_to")


def save_version_history(crashes: DataFrame, path: str) -> DataFrame:
    """Write the history to ``path`` in place of what an earlier run wrote there, and read it back."""
    version_history(crashes).write.mode("overwrite").parquet(path)
    return crashes.sparkSession.read.parquet(path)


def crashes_as_of(history: DataFrame, moment: dt.datetime) -> DataFrame:
    """The current version of every crash as it was known at ``moment``."""
    at = F.lit(moment)
    known = (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
    return history.where(known).drop("valid_from", "valid_to")


def crash_version_history_job(spark: SparkSession, root: str) -> DataFrame:
    return save_version_history(read_table(spark, root, "crashes"), work_dir(spark, "crash-history"))


CRASH_VERSION_HISTORY_SQL = """
SELECT * FROM (
  SELECT *, REPORTED_TS AS valid_from, min(REPORTED_TS) OVER (
    PARTITION BY CRASH_ID ORDER BY AMEND_NBR RANGE BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS valid_to
  FROM (SELECT DISTINCT * FROM crashes))
WHERE valid_to IS NULL OR valid_from < valid_to
"""


# -------------------------------------------------------------------- change log
COMPARED = tuple(f for f in CRASHES.fields if f.name not in (*VERSION_KEY, "REPORTED_TS"))


def _as_text(value: Column, kind: T.DataType) -> Column:
    """Times in UTC, coordinates with six decimals, everything else as Spark writes it."""
    if isinstance(kind, T.TimestampType):
        return utc_text(value)
    if isinstance(kind, T.DoubleType):
        return F.when(value.isNotNull(), F.format_string("%.6f", value))
    return value.cast("string")


def crash_change_log(crashes: DataFrame) -> DataFrame:
    """One row per version and field in which it differs from the crash's version before it, with both values as text.

    The version before is the next lower amendment number there is.  Only reports with several versions are exchanged whole.
    """
    amended = crashes.groupBy("CRASH_ID").agg(F.min("AMEND_NBR").alias("low"), F.max("AMEND_NBR").alias("high")).where("low < high").select("CRASH_ID")
    names = [f.name for f in COMPARED]
    versions = crashes.join(amended, "CRASH_ID", "left_semi").dropDuplicates(list(VERSION_KEY)).select(*VERSION_KEY, F.struct(*names).alias("new"))
    pairs = versions.withColumn("old", F.lag("new").over(Window.partitionBy("CRASH_ID").orderBy("AMEND_NBR"))).where(F.col("old").isNotNull())
    fields = [F.when(~F.col(f"old.{f.name}").eqNullSafe(F.col(f"new.{f.name}")),
                     F.struct(F.lit(f.name).alias("field"), _as_text(F.col(f"old.{f.name}"), f.dataType).alias("old_value"), _as_text(F.col(f"new.{f.name}"), f.dataType).alias("new_value")))
              for f in COMPARED]
    return pairs.select(*VERSION_KEY, F.explode(F.array_compact(F.array(*fields))).alias("c")).select(*VERSION_KEY, "c.*")


def crash_change_log_job(spark: SparkSession, root: str) -> DataFrame:
    return crash_change_log(read_table(spark, root, "crashes"))


def _changed_sql(field: T.StructField) -> str:
    as_text = {T.TimestampType: "strftime(timezone('UTC', {0}), '%Y-%m-%d %H:%M:%S.%f')", T.DoubleType: "printf('%.6f', {0})"}.get(type(field.dataType), "CAST({0} AS VARCHAR)")
    old, new = (f"CASE WHEN {x} IS NOT NULL THEN {as_text.format(x)} END" for x in (f"a.{field.name}", f"b.{field.name}"))
    return (f"SELECT b.CRASH_ID, b.AMEND_NBR, '{field.name}' AS field, {old} AS old_value, {new} AS new_value "
            f"FROM v a JOIN v b ON a.CRASH_ID = b.CRASH_ID AND b.nth = a.nth + 1 WHERE a.{field.name} IS DISTINCT FROM b.{field.name}")


CRASH_CHANGE_LOG_SQL = f"""
WITH v AS (SELECT *, row_number() OVER (PARTITION BY CRASH_ID ORDER BY AMEND_NBR) AS nth FROM (SELECT DISTINCT * FROM crashes))
{" UNION ALL ".join(map(_changed_sql, COMPARED))}
"""
