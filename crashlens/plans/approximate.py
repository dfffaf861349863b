"""Cheap estimates with stated error, and a reproducible stratified sample."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.functions.text import county
from crashlens.operators.membership import join_on
from crashlens.plans.current import current_crashes
from crashlens.plans.timeline import _first_report_lags
from crashlens.session import checkpoint_root
from crashlens.sources.tables import read_table

# HyperLogLog++ relative standard deviation: 2% keeps estimates within 10% of
# the exact count for far more than 95% of groups.
DISTINCT_RSD = 0.02
# Rank error of the quantile sketch is 1 / accuracy.
QUANTILE_ACCURACY = 10_000
SAMPLE_FRACTION = 0.01
SAMPLE_MIN_PER_COUNTY = 3
SAMPLE_SEED = 20_240_101


def approx_distinct_crashes_by_county(crashes: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Exact rows and a HyperLogLog++ estimate of distinct crashes per county, clamped to [1, rows]."""
    return (
        crashes.groupBy(county())
        .agg(F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("CRASH_ID", rsd).alias("_est"))
        .select("county", "rows", F.least(F.greatest(F.col("_est"), F.lit(1)), F.col("rows")).alias("crashes_approx"))
    )


def approx_distinct_crashes_by_county_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_crashes_by_county(read_table(spark, root, "crashes"))


def approx_reporting_lag_quantiles(crashes: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """First-report lag quantiles (0.5, 0.9, 0.99) per county from a mergeable sketch."""
    return (
        _first_report_lags(crashes).groupBy("county")
        .agg(F.count(F.lit(1)).alias("crashes"),
             F.percentile_approx("lag_hours", [0.5, 0.9, 0.99], accuracy).alias("_q"))
        .select("county", "crashes", F.col("_q")[0].alias("p50_hours"), F.col("_q")[1].alias("p90_hours"),
                F.col("_q")[2].alias("p99_hours"))
    )


def approx_reporting_lag_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_reporting_lag_quantiles(read_table(spark, root, "crashes"))


def stratified_crash_sample(crashes: DataFrame, fraction: float = SAMPLE_FRACTION,
                            min_per_county: int = SAMPLE_MIN_PER_COUNTY, seed: int = SAMPLE_SEED) -> DataFrame:
    """A reproducible sample of current crashes: ``fraction`` of each county, and at
    least ``min_per_county`` crashes (or all) of every county.

    Each crash gets a fixed pseudo-random key from a hash of its id and the
    seed, so the same data and seed always give the same sample, and the
    sample only grows when ``fraction`` grows.  The per-county minimum is the
    ``min_per_county`` smallest keys of the county: Spark limits each group
    within every task before the shuffle (a window group limit), so no task
    ever holds more than that many rows of a county however large it is.
    ``county_crashes`` is the stratum size, for weighting.
    """
    cur = current_crashes(crashes, ["AMEND_NBR", "CRASH_TS", "CNTY_NAME"]).select(
        "CRASH_ID", "AMEND_NBR", "CRASH_TS", county(),
        (F.pmod(F.xxhash64("CRASH_ID", F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)).alias("sample_key"))
    # Read three times below (share, minimum, stratum sizes): computed once.
    checkpoint_root(crashes.sparkSession)
    cur = cur.checkpoint()
    by_share = cur.where(F.col("sample_key") < fraction)
    window = Window.partitionBy("county").orderBy("sample_key", "CRASH_ID")
    floor_rows = cur.withColumn("_r", F.row_number().over(window)).where(F.col("_r") <= min_per_county).drop("_r")
    sample = by_share.unionByName(floor_rows).distinct()
    sizes = cur.groupBy("county").agg(F.count(F.lit(1)).alias("county_crashes"))
    return join_on(sample, sizes, ["county"])


def stratified_crash_sample_job(spark: SparkSession, root: str) -> DataFrame:
    return stratified_crash_sample(read_table(spark, root, "crashes"))
