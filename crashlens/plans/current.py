"""Current and first versions of amended crash reports, and the current-crash table.

A crash report can be amended; ``AMEND_NBR`` 0 is the original and higher
numbers replace it.  The *current* crash is the highest version, the *first
report* the lowest.  ``upsert_current_crashes`` keeps a persistent Parquet
table of them.  Every update adds a folder with its own newest versions and
reading takes the highest version per id, so replaying an update, or applying
older versions after newer ones, changes nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from crashlens.operators.versions import first_versions, latest_versions
from crashlens.schemas import CRASHES
from crashlens.session import work_dir
from crashlens.sources.tables import conform, read_table


def current_crashes(crashes: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per CRASH_ID: its highest-numbered version (``columns`` to keep, default all)."""
    return latest_versions(crashes, "CRASH_ID", "AMEND_NBR", columns)


def first_reports(crashes: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per CRASH_ID: its lowest-numbered version, i.e. the first report."""
    return first_versions(crashes, "CRASH_ID", "AMEND_NBR", columns)


CURRENT_CRASHES_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY CRASH_ID ORDER BY AMEND_NBR DESC) AS rn FROM crashes)
WHERE rn = 1
"""

CRASH_VERSIONS_CURRENT_SQL = CURRENT_CRASHES_SQL

FIRST_REPORTS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY CRASH_ID ORDER BY AMEND_NBR) AS rn FROM crashes)
WHERE rn = 1
"""


def upsert_current_crashes(spark: SparkSession, table_path: str, updates: DataFrame, update_id: str | None = None) -> DataFrame:
    """Merge crash versions ``updates`` into the current-crash table at ``table_path`` and return the table.

    New ids are inserted, older versions replaced, repeats ignored.  An update is written to a folder of its
    own, so it costs no more than its own rows and a stop halfway harms nothing stored before.  Repeating an
    update with the same ``update_id`` replaces only what that update wrote.
    """
    newest = latest_versions(conform(updates, CRASHES), "CRASH_ID", "AMEND_NBR")
    newest.write.mode("overwrite").parquet(f"{table_path}/update={update_id or uuid.uuid4().hex}")
    return read_current_table(spark, table_path)


def read_current_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The current-crash table: the highest stored version of every crash; empty when nothing has been merged yet."""
    try:
        stored = spark.read.schema(CRASHES).option("recursiveFileLookup", "true").parquet(table_path)
    except AnalysisException:  # no table written yet
        return spark.createDataFrame([], CRASHES)
    return latest_versions(stored, "CRASH_ID", "AMEND_NBR")


def merge_current_updates(spark: SparkSession, table_path: str, new_path: str) -> DataFrame:
    """Start a new table at ``new_path`` from the current rows of an old one, and return it.

    Reads of a table with very many updates open all of them.  Point readers and streams to the new table
    afterwards; what a stream writes there is merged as before.  The old table stays as it is.
    """
    return upsert_current_crashes(spark, new_path, read_current_table(spark, table_path), "merged")


def crash_versions_current_job(spark: SparkSession, root: str) -> DataFrame:
    """Build the current-crash table from all versions under ``root`` and return it."""
    table = work_dir(spark, "current-crashes")
    return upsert_current_crashes(spark, table, read_table(spark, root, "crashes"))
