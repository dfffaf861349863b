"""Alarms for counties whose daily crash counts stay above their usual level (a one-sided CUSUM chart)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.functions.text import county
from crashlens.functions.time import utc_date
from crashlens.plans.current import current_crashes
from crashlens.plans.timeline import _CURRENT, _county_sql
from crashlens.sources.tables import read_table

# Days that make the usual level, the excess in standard deviations that is tolerated each day, and the score that raises an alarm.
USUAL_DAYS = 84
TOLERATED = 0.5
ALARM_SCORE = 5.000001


def daily_county_counts(crashes: DataFrame) -> DataFrame:
    """Current crashes per county and UTC day, from the county's first crash to its last; 0 on days without any."""
    counts = (current_crashes(crashes, ["CRASH_TS", "CNTY_NAME"]).where(F.col("CRASH_TS").isNotNull())
              .groupBy(county(), utc_date("CRASH_TS").alias("day")).agg(F.count(F.lit(1)).alias("crashes")))
    # Each count brings the empty days up to the next one.
    following = F.lead("day").over(Window.partitionBy("county").orderBy("day"))
    gap = F.sequence("day", F.coalesce(F.date_sub("following", 1), F.col("day")))
    return (counts.withColumn("following", following).select("county", "crashes", F.col("day").alias("first"), F.explode(gap).alias("day"))
            .select("county", "day", F.when(F.col("day") == F.col("first"), F.col("crashes")).otherwise(0).alias("crashes")))


def county_crash_alarms(crashes: DataFrame, alarm_score: float = ALARM_SCORE) -> DataFrame:
    """One row per unbroken run of days on which a county's score is above ``alarm_score``.

    The score adds up by how many standard deviations each day exceeds the mean of the 84 days before it, less
    what is tolerated, and never falls below 0.  That is the running sum less its lowest value so far.
    """
    days = Window.partitionBy("county").orderBy("day")
    so_far = days.rowsBetween(Window.unboundedPreceding, 0)
    usual = F.avg("crashes").over(days.rowsBetween(-USUAL_DAYS, -1))
    excess = F.when(F.col("nth") > USUAL_DAYS, (F.col("crashes") - F.col("usual")) / F.greatest(F.sqrt("usual"), F.lit(1.0)) - TOLERATED).otherwise(0.0)
    scored = (daily_county_counts(crashes).withColumn("nth", F.row_number().over(days)).withColumn("usual", usual)
              .withColumn("total", F.sum(excess).over(so_far))
              .withColumn("score", F.col("total") - F.least(F.min("total").over(so_far), F.lit(0.0))))
    runs = scored.where(F.col("score") > alarm_score).withColumn("run", F.col("nth") - F.row_number().over(days))
    return (runs.groupBy("county", "run")
            .agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.sum("crashes").alias("crashes"), F.max("score").alias("peak_score"))
            .drop("run"))


def county_crash_alarms_job(spark: SparkSession, root: str) -> DataFrame:
    return county_crash_alarms(read_table(spark, root, "crashes"))


COUNTY_CRASH_ALARMS_SQL = f"""
WITH RECURSIVE c AS (SELECT coalesce({_county_sql()}, '') AS county, CAST(timezone('UTC', CRASH_TS) AS DATE) AS day FROM {_CURRENT} WHERE CRASH_TS IS NOT NULL),
span AS (SELECT county, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM c GROUP BY county),
n AS (SELECT s.county, s.day, count(c.day) AS n FROM span s LEFT JOIN c ON c.county = s.county AND c.day = s.day GROUP BY ALL),
e AS (SELECT *, row_number() OVER w AS nth, avg(n) OVER (w ROWS BETWEEN 84 PRECEDING AND 1 PRECEDING) AS usual FROM n WINDOW w AS (PARTITION BY county ORDER BY day)),
s AS (SELECT county, day, nth, n, 0::DOUBLE AS score FROM e WHERE nth = 1
      UNION ALL SELECT e.county, e.day, e.nth, e.n,
        CASE WHEN e.nth > 84 THEN greatest(0, s.score + (e.n - e.usual) / greatest(1, sqrt(e.usual)) - 0.5) ELSE 0 END
      FROM s JOIN e ON e.county = s.county AND e.nth = s.nth + 1),
runs AS (SELECT *, nth - row_number() OVER (PARTITION BY county ORDER BY day) AS run FROM s WHERE score > 5.000001)
SELECT nullif(county, '') AS county, min(day) AS first_day, max(day) AS last_day, CAST(sum(n) AS BIGINT) AS crashes, max(score) AS peak_score
FROM runs GROUP BY county, run
"""
