"""Version merges for amended records: the latest or the first version per id.

``latest_versions`` keeps, per id, the row with the highest version number.
It is an aggregation (``max`` of a struct led by the version) rather than a
window: partial aggregation collapses repeated rows and a busy id on the map
side, so no task ever holds all versions of a hot id, and the result does not
depend on row or arrival order.  Applying it again to any subset of the same
rows unioned with its output gives the same table (it is idempotent), which
is what an upsert needs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _pick(df: DataFrame, key: str, version: str, columns: Sequence[str] | None, agg) -> DataFrame:
    columns = [c for c in (columns or df.columns) if c not in (key, version)]
    picked = df.groupBy(key).agg(agg(F.struct(version, *columns)).alias("_v"))
    return picked.select(key, *(F.col(f"_v.{c}").alias(c) for c in (version, *columns)))


def latest_versions(df: DataFrame, key: str = "CRASH_ID", version: str = "AMEND_NBR",
                    columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``key``: the row with the highest ``version`` (``columns`` to keep, default all)."""
    out = _pick(df, key, version, columns, F.max)
    return out.select(*[c for c in df.columns if c in out.columns])


def first_versions(df: DataFrame, key: str = "CRASH_ID", version: str = "AMEND_NBR",
                   columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``key``: the row with the lowest ``version``."""
    out = _pick(df, key, version, columns, F.min)
    return out.select(*[c for c in df.columns if c in out.columns])
