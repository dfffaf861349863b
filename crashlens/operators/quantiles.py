"""Exact per-group order statistics without collecting a group into one task.

``lower_quantile`` returns, per group, the smallest value ``L`` such that at
least ``q`` of the group's rows are ``<= L`` (the k-th smallest value with
``k = ceil(q * n)``).  A naive exact percentile sorts every group inside one
task, which fails when one group holds a large share of the data.  Instead:

1. a mergeable sketch (``percentile_approx``, rank error ``1/accuracy``) gives
   per group two values that bracket the wanted rank;
2. one aggregation counts, per group, the rows below the bracket and checks
   that the wanted rank lies inside it;
3. only rows inside the bracket - about ``4 / accuracy`` of each group - are
   counted per distinct value and scanned in order to find the exact answer.

A group whose bracket check fails (not expected given the sketch guarantee)
falls back to scanning all of its distinct values.  The input is read three
times; materialise an expensive input first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens.operators.membership import join_on

DEFAULT_ACCURACY = 10_000


def lower_quantile(df: DataFrame, groups: Sequence[str], value: str, q: float, name: str,
                   accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Exact lower ``q``-quantile of ``value`` per ``groups`` (NULL values ignored)."""
    groups = list(groups)
    eps = 2.0 / accuracy
    vals = df.where(F.col(value).isNotNull()).select(*groups, value)
    stats = vals.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx(value, [max(q - eps, 0.0), min(q + eps, 1.0)], accuracy).alias("_b"),
    ).select(*groups, "_n", F.ceil(F.col("_n") * q).cast("long").alias("_k"),
             F.col("_b")[0].alias("_lo"), F.col("_b")[1].alias("_hi"))
    joined = join_on(vals, stats, groups)
    placed = joined.groupBy(*groups).agg(
        F.first("_k").alias("_k"), F.first("_lo").alias("_lo"), F.first("_hi").alias("_hi"),
        F.count_if(F.col(value) < F.col("_lo")).alias("_below"),
        F.count_if(F.col(value) <= F.col("_hi")).alias("_upto"),
    ).withColumn("_ok", (F.col("_below") < F.col("_k")) & (F.col("_upto") >= F.col("_k")))
    bounds = placed.select(
        *groups, "_k",
        F.when(F.col("_ok"), F.col("_below")).otherwise(F.lit(0)).alias("_below"),
        F.when(F.col("_ok"), F.col("_lo")).alias("_lo"),
        F.when(F.col("_ok"), F.col("_hi")).alias("_hi"),
    )
    inside = join_on(vals, bounds, groups).where(
        F.col("_lo").isNull() | F.col(value).between(F.col("_lo"), F.col("_hi"))
    )
    counted = inside.groupBy(*groups, value).agg(
        F.count(F.lit(1)).alias("_c"), F.first("_k").alias("_k"), F.first("_below").alias("_below"))
    window = Window.partitionBy(*groups).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counted.withColumn("_cum", F.col("_below") + F.sum("_c").over(window))
    hit = ranked.where((F.col("_cum") >= F.col("_k")) & (F.col("_cum") - F.col("_c") < F.col("_k")))
    return hit.select(*groups, F.col(value).alias(name))

