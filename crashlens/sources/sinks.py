"""Writers for small result tables."""

from __future__ import annotations

from pyspark.sql import DataFrame


def save_single_csv(df: DataFrame, path: str) -> None:
    """Replace ``path`` with a folder holding one headed CSV part file of ``df``.

    Meant for small, already-reduced results (top-k lists, per-group answers):
    ``coalesce(1)`` runs the final stage as one task, so the rows must fit in
    one task's memory and output.  As with Spark's CSV writer defaults, outer
    spaces of text are trimmed and empty text reads back as NULL.
    """
    df.coalesce(1).write.mode("overwrite").option("header", "true").csv(path)
