"""Typed ingest: bad rows go to the quarantine with the first failed rule, every
input row lands exactly once, and a table with the wrong columns fails the job."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from crashlens.plans.quality import TABLE_ORDER, ingest_tables
from crashlens.schemas import TABLES
from crashlens.sources.tables import read_table


def _write_tables(spark, sf0001, root, crashes_rows):
    for name in TABLE_ORDER:
        df = read_table(spark, sf0001, name)
        if name == "crashes":
            df = df.unionByName(spark.createDataFrame(crashes_rows, TABLES["crashes"]))
        if name == "units":
            # made-up bad keys: a zero unit number and a negative crash id
            bad = df.limit(2).withColumn("UNIT_NBR", F.lit(0)).unionByName(
                df.limit(1).withColumn("CRASH_ID", F.lit(-5).cast("long")))
            df = df.unionByName(bad)
        df.write.parquet(os.path.join(root, f"{name}.parquet"))


def test_quarantine_rules_and_counts(spark, sf0001, tmp_path):
    root, out = str(tmp_path / "in"), str(tmp_path / "out")
    t0 = dt.datetime(2021, 5, 1, 12, 0)
    crashes_rows = [  # made-up crash versions breaking the time rules
        (77, 0, None, t0, None, None, None, None, None, None, None, None),
        (78, 0, t0 + dt.timedelta(days=2), t0, None, None, None, None, None, None, None, None),
        (79, None, t0, t0, None, None, None, None, None, None, None, None),
    ]
    _write_tables(spark, sf0001, root, crashes_rows)
    stats = {r.table_name: r for r in ingest_tables(spark, root, out).collect()}
    for name in TABLE_ORDER:
        read = spark.read.parquet(os.path.join(root, f"{name}.parquet")).count()
        assert stats[name].rows_read == read == stats[name].rows_loaded + stats[name].rows_quarantined
    q = spark.read.parquet(os.path.join(out, "quarantine"))
    reasons = {(r.table_name, r.reason) for r in q.collect()}
    assert ("crashes", "CRASH_TS missing") in reasons
    assert ("crashes", "CRASH_TS after REPORTED_TS") in reasons
    assert ("crashes", "AMEND_NBR missing or negative") in reasons
    base_bad = read_table(spark, sf0001, "crashes").where(
        "CRASH_TS IS NULL OR CRASH_TS > REPORTED_TS OR CRASH_ID <= 0 OR AMEND_NBR < 0").count()
    assert stats["crashes"].rows_quarantined == base_bad + 3  # original reports (version 0) load
    assert ("units", "UNIT_NBR missing or not positive") in reasons
    assert ("units", "CRASH_ID missing or not positive") in reasons
    # Rerunning replaces the output.
    again = {r.table_name: r.rows_loaded for r in ingest_tables(spark, root, out).collect()}
    assert again == {n: stats[n].rows_loaded for n in TABLE_ORDER}


def test_wrong_columns_fail(spark, sf0001, tmp_path):
    root = str(tmp_path / "in")
    for name in TABLE_ORDER:
        df = read_table(spark, sf0001, name)
        if name == "damages":
            df = df.withColumnRenamed("DAMAGED_PROPERTY", "PROPERTY")
        df.write.parquet(os.path.join(root, f"{name}.parquet"))
    with pytest.raises(ValueError):
        ingest_tables(spark, root, str(tmp_path / "out"))
