"""Expected final crash counts of recent months, whose reports are still coming in.

This is the chain-ladder method: earlier months show by what factor the reports of a
month grow from one month of delay to the next, and the factors still ahead of a recent
month are multiplied onto its count.  All steps after the first count work on a table of
months and delays.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.functions.time import utc_month
from crashlens.plans.current import first_reports
from crashlens.sources.tables import read_table

AS_OF = dt.date(2024, 1, 1)


def _month_number(date: Column) -> Column:
    return F.year(date) * 12 + F.month(date)


def provisional_crash_counts(crashes: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Reported and expected crashes per UTC month, from the reports that had arrived before the month ``as_of``.

    A crash counts from its first report, unless that has no crash time or one after the report.  ``completeness``
    is the reported share of the expected count.
    """
    if as_of.day != 1:
        raise ValueError("as_of must be the first day of a month")
    start = int(dt.datetime(as_of.year, as_of.month, 1, tzinfo=dt.UTC).timestamp()) * 1_000_000
    first = (first_reports(crashes.where(F.unix_micros("REPORTED_TS") < start), ["CRASH_TS", "REPORTED_TS"])
             .where(F.col("CRASH_TS") <= F.col("REPORTED_TS")))
    age = F.lit(as_of.year * 12 + as_of.month - 1) - _month_number(F.col("month"))
    cells = (first.select(utc_month("CRASH_TS").alias("month"), utc_month("REPORTED_TS").alias("reported"))
             .withColumn("delay", _month_number(F.col("reported")) - _month_number(F.col("month")))
             .groupBy("month", "delay").agg(F.count("*").alias("n")).withColumn("age", age))
    # Reports of delay d multiply what months at least d old had before.  A month leaves that base at its own age.
    by_delay = (cells.select(F.explode(F.array(F.struct(F.col("delay").alias("d"), F.col("n").alias("new"), F.col("n").alias("change")),
                                               F.struct(F.col("age").alias("d"), F.lit(0).cast("long").alias("new"), (-F.col("n")).alias("change")))).alias("x"))
                .groupBy("x.d").agg(F.sum("x.new").alias("new"), F.sum("x.change").alias("change")))
    base = F.coalesce(F.sum("change").over(Window.orderBy("d").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    growth = by_delay.withColumn("base", base).withColumn("factor", F.when(F.col("base") > 0, 1 + F.col("new") / F.col("base")).otherwise(1.0))
    ahead = F.coalesce(F.product("factor").over(Window.orderBy(F.col("d").desc()).rowsBetween(Window.unboundedPreceding, -1)), F.lit(1.0))
    months = cells.groupBy("month", "age").agg(F.sum("n").alias("reported_crashes"))
    return (months.join(growth.select(F.col("d").alias("age"), ahead.alias("ahead")), "age")
            .select("month", "reported_crashes", (F.col("reported_crashes") * F.col("ahead")).alias("expected_crashes"), (1 / F.col("ahead")).alias("completeness")))


def provisional_crash_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return provisional_crash_counts(read_table(spark, root, "crashes"))


PROVISIONAL_CRASH_COUNTS_SQL = """
WITH f AS (SELECT timezone('UTC', CRASH_TS) AS c, timezone('UTC', REPORTED_TS) AS r FROM (
             SELECT * FROM crashes WHERE REPORTED_TS < TIMESTAMPTZ '2024-01-01 00:00:00+00'
             QUALIFY row_number() OVER (PARTITION BY CRASH_ID ORDER BY AMEND_NBR) = 1) WHERE CRASH_TS <= REPORTED_TS),
n AS (SELECT CAST(date_trunc('month', c) AS DATE) AS month, date_diff('month', c, r) AS delay, count(*) AS n FROM f GROUP BY ALL),
months AS (SELECT month, date_diff('month', month, DATE '2023-12-01') AS age, sum(n) AS reported FROM n GROUP BY ALL),
delays AS (SELECT unnest(range(0, (SELECT max(age) FROM months) + 1)) AS d),
triangle AS (SELECT m.month, m.age, d.d, coalesce(sum(n.n) FILTER (n.delay <= d.d), 0) AS c, coalesce(sum(n.n) FILTER (n.delay <= d.d + 1), 0) AS following
             FROM months m CROSS JOIN delays d JOIN n ON n.month = m.month WHERE d.d < m.age GROUP BY ALL),
growth AS (SELECT d, CASE WHEN sum(c) > 0 THEN sum(following) / sum(c) ELSE 1 END AS g FROM triangle GROUP BY d)
SELECT month, CAST(reported AS BIGINT) AS reported_crashes, reported * ahead AS expected_crashes, 1 / ahead AS completeness
FROM (SELECT month, reported, coalesce((SELECT product(g) FROM growth WHERE d >= age), 1) AS ahead FROM months)
"""
