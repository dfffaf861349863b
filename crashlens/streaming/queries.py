"""Whole streaming jobs: run a stream over a source folder and return the resulting table.

``limits`` are those of ``jobs.arriving``: ``files_per_batch`` and ``bytes_per_batch``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crashlens.plans.current import read_current_table
from crashlens.schemas import TABLES
from crashlens.sources.tables import conform
from crashlens.streaming import jobs as J


def stream_current_crashes(spark: SparkSession, source_dir: str, table_path: str, checkpoint: str, **limits) -> DataFrame:
    J.run_available(J.current_crash_upsert(J.arriving(spark, source_dir, "crashes", **limits), table_path, checkpoint))
    return read_current_table(spark, table_path)


def stream_distinct_units(spark: SparkSession, source_dir: str, target: str, checkpoint: str, **limits) -> DataFrame:
    J.run_available(J.distinct_rows_ingest(J.arriving(spark, source_dir, "units", **limits), target, checkpoint))
    return conform(spark.read.parquet(target), TABLES["units"])


def stream_charges(spark: SparkSession, source_dir: str, target: str, checkpoint: str, **limits) -> DataFrame:
    J.run_available(J.append_exactly_once(J.arriving(spark, source_dir, "charges", **limits), target, checkpoint))
    return conform(spark.read.parquet(target), TABLES["charges"])


def stream_daily_counts(spark: SparkSession, source_dir: str, result_path: str, checkpoint: str, **limits) -> DataFrame:
    J.run_available(J.daily_crash_counts(J.arriving(spark, source_dir, "crashes", **limits), result_path, checkpoint))
    return J.read_daily_counts(spark, result_path)


def stream_daily_counts_watermarked(spark: SparkSession, source_dir: str, target: str, checkpoint: str, **limits) -> DataFrame:
    J.run_available(J.daily_crash_counts_watermarked(J.arriving(spark, source_dir, "crashes", **limits), target, checkpoint))
    return spark.read.parquet(target)


def stream_late_alerts(spark: SparkSession, source_dir: str, target: str, checkpoint: str, **limits) -> DataFrame:
    J.run_available(J.late_report_alerts(J.arriving(spark, source_dir, "crashes", **limits), target, checkpoint))
    return spark.read.parquet(target)


def stream_fatal_notices(spark: SparkSession, crash_dir: str, person_dir: str, table_path: str, checkpoint: str, **limits) -> DataFrame:
    crashes, persons = J.arriving(spark, crash_dir, "crashes", **limits), J.arriving(spark, person_dir, "persons", **limits)
    J.run_available(J.fatal_crash_notices(crashes, persons, table_path, checkpoint))
    return J.read_notices(spark, table_path)
