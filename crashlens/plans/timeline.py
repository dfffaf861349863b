"""Crash counts over time: months, hours, rolling windows, years and reporting lag.

All calendar fields are UTC and computed from absolute time.  Person-level
facts are reduced to one row per crash before they meet the crash table, so
the catch-all crash id (a large share of person rows) never skews a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.functions.text import county
from crashlens.functions.time import hours_between, is_late, utc_date, utc_hour, utc_month, utc_weekday, utc_year
from crashlens.operators.membership import join_on
from crashlens.operators.quantiles import lower_quantile
from crashlens.plans.current import current_crashes, first_reports
from crashlens.schemas import PERSON_KEY
from crashlens.session import checkpoint_root
from crashlens.sources.tables import read_table

KILLED = "KILLED"


def killed_per_crash(persons: DataFrame) -> DataFrame:
    """Distinct killed person keys per crash (crashes without a killed person absent)."""
    return (
        persons.where(F.col("PRSN_INJRY_SEV_ID") == KILLED)
        .select(*PERSON_KEY).distinct()
        .groupBy("CRASH_ID").agg(F.count(F.lit(1)).alias("killed"))
    )


def fatal_crash_ids(persons: DataFrame) -> DataFrame:
    """Distinct crash ids with a person recorded as killed."""
    return persons.where(F.col("PRSN_INJRY_SEV_ID") == KILLED).select("CRASH_ID").distinct()


def _dated_current(crashes: DataFrame, *extra: str) -> DataFrame:
    return current_crashes(crashes, ["CRASH_TS", *extra]).where(F.col("CRASH_TS").isNotNull())


# ------------------------------------------------------------ monthly fatal crashes
def monthly_fatal_crashes(crashes: DataFrame, persons: DataFrame) -> DataFrame:
    """Current crashes, fatal crashes and killed persons per UTC calendar month."""
    cur = _dated_current(crashes).select("CRASH_ID", utc_month("CRASH_TS").alias("month"))
    return (
        cur.join(killed_per_crash(persons), "CRASH_ID", "left")
        .groupBy("month")
        .agg(F.count(F.lit(1)).alias("crashes"), F.count("killed").alias("fatal_crashes"),
             F.coalesce(F.sum("killed"), F.lit(0)).cast("long").alias("killed_persons"))
    )


_CURRENT = "(SELECT * FROM crashes QUALIFY row_number() OVER (PARTITION BY CRASH_ID ORDER BY AMEND_NBR DESC) = 1)"
_FIRST = "(SELECT * FROM crashes QUALIFY row_number() OVER (PARTITION BY CRASH_ID ORDER BY AMEND_NBR) = 1)"

MONTHLY_FATAL_CRASHES_SQL = f"""
WITH cur AS (SELECT CRASH_ID, CAST(date_trunc('month', timezone('UTC', CRASH_TS)) AS DATE) AS month
             FROM {_CURRENT} WHERE CRASH_TS IS NOT NULL),
k AS (SELECT CRASH_ID, count(*) AS killed FROM
      (SELECT DISTINCT CRASH_ID, UNIT_NBR, PRSN_NBR FROM persons WHERE PRSN_INJRY_SEV_ID = 'KILLED') GROUP BY CRASH_ID)
SELECT month, count(*) AS crashes, count(k.killed) AS fatal_crashes, CAST(coalesce(sum(k.killed), 0) AS BIGINT) AS killed_persons
FROM cur LEFT JOIN k USING (CRASH_ID) GROUP BY month
"""


def monthly_fatal_crashes_job(spark: SparkSession, root: str) -> DataFrame:
    return monthly_fatal_crashes(read_table(spark, root, "crashes"), read_table(spark, root, "persons"))


# ------------------------------------------------------------ hour/weekday profile
def hour_weekday_profile(crashes: DataFrame) -> DataFrame:
    """Current crashes per (weekday 1=Monday..7, UTC hour 0..23); all 168 cells, zeros included."""
    spark = crashes.sparkSession
    counts = (
        _dated_current(crashes)
        .groupBy(utc_weekday("CRASH_TS").alias("weekday"), utc_hour("CRASH_TS").alias("hour"))
        .agg(F.count(F.lit(1)).alias("crashes"))
    )
    cells = spark.range(7 * 24).select((F.col("id") / 24 + 1).cast("int").alias("weekday"),
                                       (F.col("id") % 24).cast("int").alias("hour"))
    # ``counts`` has at most 168 rows, so broadcasting it is bounded.
    return (cells.join(F.broadcast(counts), ["weekday", "hour"], "left")
            .select("weekday", "hour", F.coalesce("crashes", F.lit(0)).alias("crashes")))


HOUR_WEEKDAY_PROFILE_SQL = f"""
WITH c AS (SELECT isodow(timezone('UTC', CRASH_TS)) AS weekday, hour(timezone('UTC', CRASH_TS)) AS hour, count(*) AS n
           FROM {_CURRENT} WHERE CRASH_TS IS NOT NULL GROUP BY ALL),
cells AS (SELECT CAST(w AS INT) AS weekday, CAST(h AS INT) AS hour FROM range(1, 8) t(w), range(0, 24) s(h))
SELECT cells.weekday, cells.hour, coalesce(c.n, 0) AS crashes FROM cells LEFT JOIN c USING (weekday, hour)
"""


def hour_weekday_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return hour_weekday_profile(read_table(spark, root, "crashes"))


# ------------------------------------------------------ county rolling 28-day deaths
ROLLING_DAYS = 28


def county_rolling_28_day_deaths(crashes: DataFrame, persons: DataFrame, days: int = ROLLING_DAYS) -> DataFrame:
    """Killed persons per (county, UTC day with a crash) and their trailing ``days``-day total."""
    cur = _dated_current(crashes, "CNTY_NAME").select("CRASH_ID", county(), utc_date("CRASH_TS").alias("day"))
    daily = (
        cur.join(killed_per_crash(persons), "CRASH_ID", "left")
        .groupBy("county", "day")
        .agg(F.coalesce(F.sum("killed"), F.lit(0)).cast("long").alias("killed_day"))
    )
    window = (Window.partitionBy("county").orderBy(F.unix_date("day"))
              .rangeBetween(-(days - 1), Window.currentRow))
    return daily.withColumn("killed_28d", F.sum("killed_day").over(window))


def _county_sql(col: str = "CNTY_NAME") -> str:
    return f"nullif(upper(trim({col})), '')"


COUNTY_ROLLING_28_DAY_DEATHS_SQL = f"""
WITH cur AS (SELECT CRASH_ID, {_county_sql()} AS county, CAST(timezone('UTC', CRASH_TS) AS DATE) AS day
             FROM {_CURRENT} WHERE CRASH_TS IS NOT NULL),
k AS (SELECT CRASH_ID, count(*) AS killed FROM
      (SELECT DISTINCT CRASH_ID, UNIT_NBR, PRSN_NBR FROM persons WHERE PRSN_INJRY_SEV_ID = 'KILLED') GROUP BY CRASH_ID),
d AS (SELECT county, day, CAST(coalesce(sum(killed), 0) AS BIGINT) AS killed_day FROM cur LEFT JOIN k USING (CRASH_ID)
      GROUP BY county, day)
SELECT a.county, a.day, a.killed_day,
       (SELECT CAST(sum(b.killed_day) AS BIGINT) FROM d b WHERE b.county IS NOT DISTINCT FROM a.county
          AND b.day BETWEEN a.day - INTERVAL 27 DAY AND a.day) AS killed_28d
FROM d a
"""


def county_rolling_28_day_deaths_job(spark: SparkSession, root: str) -> DataFrame:
    return county_rolling_28_day_deaths(read_table(spark, root, "crashes"), read_table(spark, root, "persons"))


# ----------------------------------------------------------- county year over year
def county_year_over_year(crashes: DataFrame) -> DataFrame:
    """Current crashes per (county, UTC year) with the previous year's count and change in percent.

    The previous year comes from the preceding row of the county's years (a
    window over at most a handful of rows per county), kept only when it is
    exactly the year before.
    """
    yearly = (
        _dated_current(crashes, "CNTY_NAME")
        .groupBy(county(), utc_year("CRASH_TS").alias("year"))
        .agg(F.count(F.lit(1)).alias("crashes"))
    )
    w = Window.partitionBy("county").orderBy("year")
    prev = F.when(F.lag("year").over(w) == F.col("year") - 1, F.lag("crashes").over(w))
    return (
        yearly.withColumn("prev_crashes", prev)
        .withColumn("change_pct", 100.0 * (F.col("crashes") - F.col("prev_crashes")) / F.col("prev_crashes"))
        .select("county", "year", "crashes", "prev_crashes", "change_pct")
    )


COUNTY_YEAR_OVER_YEAR_SQL = f"""
WITH y AS (SELECT {_county_sql()} AS county, CAST(year(timezone('UTC', CRASH_TS)) AS INT) AS year, count(*) AS crashes
           FROM {_CURRENT} WHERE CRASH_TS IS NOT NULL GROUP BY ALL)
SELECT a.county, a.year, a.crashes, b.crashes AS prev_crashes,
       100.0 * (a.crashes - b.crashes) / b.crashes AS change_pct
FROM y a LEFT JOIN y b ON a.county IS NOT DISTINCT FROM b.county AND b.year = a.year - 1
"""


def county_year_over_year_job(spark: SparkSession, root: str) -> DataFrame:
    return county_year_over_year(read_table(spark, root, "crashes"))


# --------------------------------------------------------- reporting lag by county
def _first_report_lags(crashes: DataFrame) -> DataFrame:
    first = first_reports(crashes, ["CRASH_TS", "REPORTED_TS", "CNTY_NAME"]).where(F.col("CRASH_TS").isNotNull())
    return first.select(
        "CRASH_ID", county(), utc_month("CRASH_TS").alias("month"),
        hours_between("CRASH_TS", "REPORTED_TS").alias("lag_hours"),
        is_late("CRASH_TS", "REPORTED_TS").alias("late"),
    )


def reporting_lag_by_county(crashes: DataFrame) -> DataFrame:
    """First-report lag per county: crashes, late (over 30 days) count and share, exact lower median.

    The per-crash lag table is written once to the shared checkpoint folder
    (one eager job): the exact median reads it three times and the counts once,
    each with different columns, so Spark would otherwise repeat the scan and
    the version merge four times.
    """
    checkpoint_root(crashes.sparkSession)
    lags = _first_report_lags(crashes).checkpoint()
    counts = lags.groupBy("county").agg(
        F.count(F.lit(1)).alias("crashes"), F.count_if("late").alias("late_crashes"))
    median = lower_quantile(lags, ["county"], "lag_hours", 0.5, "median_lag_hours")
    return (
        join_on(counts, median, ["county"])
        .select("county", "crashes", "late_crashes",
                (F.col("late_crashes") / F.col("crashes")).alias("late_share"), "median_lag_hours")
    )


_LAGS_SQL = f"""
SELECT CRASH_ID, {_county_sql()} AS county, CAST(date_trunc('month', timezone('UTC', CRASH_TS)) AS DATE) AS month,
       (epoch_us(REPORTED_TS) - epoch_us(CRASH_TS)) / 3600000000.0 AS lag_hours,
       (epoch_us(REPORTED_TS) - epoch_us(CRASH_TS)) > 720 * 3600000000 AS late
FROM {_FIRST} WHERE CRASH_TS IS NOT NULL
"""

REPORTING_LAG_BY_COUNTY_SQL = f"""
WITH l AS ({_LAGS_SQL}),
r AS (SELECT county, lag_hours, count(*) OVER (PARTITION BY county) AS n,
             count(*) OVER (PARTITION BY county ORDER BY lag_hours RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS upto
      FROM l)
SELECT c.county, c.crashes, c.late_crashes, c.late_crashes / c.crashes AS late_share, m.median_lag_hours
FROM (SELECT county, count(*) AS crashes, count(*) FILTER (WHERE late) AS late_crashes FROM l GROUP BY county) c
JOIN (SELECT county, min(lag_hours) AS median_lag_hours FROM r WHERE upto >= n / 2.0 GROUP BY county) m
  ON c.county IS NOT DISTINCT FROM m.county
"""


def reporting_lag_by_county_job(spark: SparkSession, root: str) -> DataFrame:
    return reporting_lag_by_county(read_table(spark, root, "crashes"))


# ------------------------------------------------------- late report share by month
def late_report_share_by_month(crashes: DataFrame) -> DataFrame:
    """Share of crashes per UTC crash month whose first report came over 30 days later."""
    return (
        _first_report_lags(crashes)
        .groupBy("month")
        .agg(F.count(F.lit(1)).alias("crashes"), F.count_if("late").alias("late_crashes"))
        .withColumn("late_share", F.col("late_crashes") / F.col("crashes"))
    )


LATE_REPORT_SHARE_BY_MONTH_SQL = f"""
SELECT month, count(*) AS crashes, count(*) FILTER (WHERE late) AS late_crashes,
       count(*) FILTER (WHERE late) / count(*) AS late_share
FROM ({_LAGS_SQL}) GROUP BY month
"""


def late_report_share_by_month_job(spark: SparkSession, root: str) -> DataFrame:
    return late_report_share_by_month(read_table(spark, root, "crashes"))
