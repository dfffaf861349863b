"""Membership joins: semi and anti joins against key sets.

Existence tests are written as ``left_semi`` / ``left_anti`` joins so that
rows never multiply.  A key set is broadcast only when its size is proven
(it comes from a ``limit``, such as a top-k set); any other grows with the
tables and is merged (``merged``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def merged(df: DataFrame) -> DataFrame:
    """``df`` as the side of a join that grows with the tables: joined by sorting and merging, never broadcast.

    Spark guesses a side's size from its compressed files or cache.  A side of hundreds of MB can pass for a
    small one, and a broadcast then holds all of it in the driver and in every executor.
    """
    return df.hint("merge")


def keep_members(df: DataFrame, keys: DataFrame, on: str | Sequence[str], bound: int | None = None) -> DataFrame:
    """Rows of ``df`` whose ``on`` value occurs in ``keys`` (NULL never matches).

    ``bound`` is a proven upper limit on the rows of ``keys``, such as the
    ``k`` of a top-k set; only then is the set broadcast.
    """
    on = [on] if isinstance(on, str) else list(on)
    right = keys.select(*on)
    right = merged(right) if bound is None else F.broadcast(right)
    return df.join(right, on, "left_semi").select(*df.columns)


def drop_members(df: DataFrame, keys: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose ``on`` value has no match in ``keys`` (a NULL key is kept)."""
    on = [on] if isinstance(on, str) else list(on)
    return df.join(merged(keys.select(*on)), on, "left_anti").select(*df.columns)


def join_on(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL equals NULL (a NULL group is a group).

    Spark plans ``<=>`` as an ordinary hash or sort-merge join key, so this
    costs the same as a plain equi-join.  The right side's key columns are dropped.
    """
    keys = list(keys)
    r = right.select(*(F.col(k).alias(f"_r_{k}") for k in keys),
                     *(c for c in right.columns if c not in keys))
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*(f"_r_{k}" for k in keys))
