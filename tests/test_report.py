"""The standard report over CSV extracts: four single-file CSV answers and a four-row summary."""

from __future__ import annotations

import glob
import os

from crashlens.plans import analyses as A
from crashlens.plans.report import  answers, crash_report, crash_report_tables
from crashlens.sources.tables import read_table
from tests.oracle import duckdb_for

EXACT = {"header": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def test_report_over_loaded_tables(spark, sf001, tmp_path):
    t = {n: read_table(spark, sf001, n) for n in ("persons", "units", "charges", "damages")}
    summary = {r.metric: r.value for r in crash_report_tables(spark, t["persons"], t["units"], t["charges"],
                                                              t["damages"], str(tmp_path / "r")).collect()}
    con = duckdb_for(sf001)
    assert summary["charged_two_wheelers"] == str(con.execute(A.CHARGED_TWO_WHEELERS_SQL).fetchall()[0][0])
    assert len(summary) == 4
