"""Typed access to the crash-record tables stored as Parquet (or CSV) files.

A table ``name`` lives at ``{root}/{name}.parquet``.  Columns are bound by
name and cast to the declared types, so extracts with extra columns or a
different column order load the same way.  Parquet scans keep predicate
pushdown and column pruning: a job that touches two columns reads two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.schemas import TABLES


def _typed(column: Column, source: T.DataType, target: T.DataType) -> Column:
    if source == target:
        return column
    if isinstance(source, T.StringType) and isinstance(target, T.StringType):
        return column
    # A value that does not fit the declared type becomes NULL instead of failing.
    return column.try_cast(target)


def conform(df: DataFrame, schema: T.StructType, allow_missing: bool = False) -> DataFrame:
    """Select ``schema``'s columns by name and cast each to its declared type.

    Text that does not parse as the declared number becomes NULL rather than
    failing the job (ANSI casts would throw on a dirty key).  A column absent
    from ``df`` is an error unless ``allow_missing``, which reads it as NULL.
    """
    by_upper = {f.name.upper(): f for f in df.schema.fields}
    columns = []
    for field in schema.fields:
        src = by_upper.get(field.name.upper())
        if src is None and allow_missing:
            columns.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        if src is None:
            raise ValueError(f"missing column {field.name}; found {df.columns}")
        columns.append(_typed(F.col(f"`{src.name}`"), src.dataType, field.dataType).alias(field.name))
    return df.select(*columns)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under ``root`` with its declared column types."""
    return conform(spark.read.parquet(table_path(root, name)), TABLES[name])


def read_tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, name) for name in names]
