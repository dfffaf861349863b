"""Deterministic ranking: top-k, rank bands, arg-max and top-per-group.

Every ranking sorts by a measure descending and breaks ties by a label
ascending, NULLs last in both, so results never depend on partitioning.
Top-k and rank bands plan as ``TakeOrderedAndProject`` (each task keeps its k
best rows, the driver merges k x tasks rows); top-per-group uses
``row_number() == 1``, which Spark turns into a window group limit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.session import work_dir


def ranking_order(measure: str, labels: str | Sequence[str]) -> list[Column]:
    """Measure descending, then each label ascending; NULLs last everywhere."""
    if isinstance(labels, str):
        labels = [labels]
    return [F.col(measure).desc_nulls_last(), *(F.col(c).asc_nulls_last() for c in labels)]


def top_k(df: DataFrame, k: int, measure: str, labels: str | Sequence[str]) -> DataFrame:
    """The ``k`` rows with the largest ``measure``, in rank order."""
    return df.orderBy(*ranking_order(measure, labels)).limit(k)


def rank_band(df: DataFrame, first: int, last: int, measure: str, labels: str | Sequence[str]) -> DataFrame:
    """Rows ranked ``first`` to ``last`` inclusive (1-based), in rank order."""
    if first < 1 or last < first:
        raise ValueError("rank band needs 1 <= first <= last")
    return df.orderBy(*ranking_order(measure, labels)).offset(first - 1).limit(last - first + 1)


def arg_max(df: DataFrame, measure: str, label: str) -> DataFrame:
    """One row holding the label of the largest group; no row when ``df`` is empty."""
    return top_k(df, 1, measure, label).select(label)


def top_per_group(df: DataFrame, group: str | Sequence[str], measure: str, labels: str | Sequence[str]) -> DataFrame:
    """The best row of each group by ``measure`` (ties by ``labels`` ascending, NULLs last)."""
    if isinstance(group, str):
        group = [group]
    window = Window.partitionBy(*group).orderBy(*ranking_order(measure, labels))
    return df.withColumn("_rank", F.row_number().over(window)).where(F.col("_rank") == 1).drop("_rank")


def numbered(df: DataFrame, measure: str, labels: str | Sequence[str], name: str = "position") -> DataFrame:
    """Number every row by rank over the whole table (use on small, reduced tables)."""
    window = Window.orderBy(*ranking_order(measure, labels))
    return df.withColumn(name, F.row_number().over(window))


def number_rows(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Number all rows from 1 in the given order, however many there are; fully equal sort keys are numbered in any order.

    Sorted ranges are written to the work folder, each row with its place in its range, and read back with the
    number of rows in earlier ranges.  ``df`` is computed twice, so pass a written table if that is costly.
    """
    spark, path = df.sparkSession, work_dir(df.sparkSession, "numbered")
    # The last sort key lets a frequent key be cut into several ranges.
    ranged = df.withColumn("_tie", F.monotonically_increasing_id()).orderBy(*order, "_tie").drop("_tie")
    ranged.withColumn("_at", F.monotonically_increasing_id()).write.parquet(path)
    rows = spark.read.parquet(path).withColumn("_range", F.shiftright("_at", 33))
    sizes = rows.groupBy("_range").agg(F.count("*").alias("_size"))
    before = sizes.select("_range", (F.sum("_size").over(Window.orderBy("_range")) - F.col("_size")).alias("_before"))
    nth = F.col("_at").bitwiseAND((1 << 33) - 1)
    return rows.join(F.broadcast(before), "_range").withColumn(name, F.col("_before") + nth + 1).select(*df.columns, name)
