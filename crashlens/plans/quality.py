"""Data-quality jobs: typed ingest with quarantine, referential integrity,
duplicate records and column profiles over all seven crash-record tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.functions.time import utc_text
from crashlens.schemas import KEY_COLUMNS, PERSON_KEY, RECORD_KEYS, TABLES, UNIT_KEY
from crashlens.session import work_dir
from crashlens.sources.tables import table_path

TABLE_ORDER = ("crashes", "units", "persons", "charges", "damages", "endorsements", "restrictions")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


# ------------------------------------------------------------------ ingest
def check_schema(df: DataFrame, name: str) -> DataFrame:
    """Fail unless ``df`` has exactly the declared column names and types of table ``name``."""
    want = [(f.name, f.dataType) for f in TABLES[name].fields]
    got = [(f.name, f.dataType) for f in df.schema.fields]
    if sorted(want, key=lambda x: x[0]) != sorted(got, key=lambda x: x[0]):
        raise ValueError(f"table {name}: expected columns {want}, found {got}")
    return df.select(*(n for n, _ in want))


# Version numbers start at 0 (the original report); every other key starts at 1.
ZERO_BASED_KEYS = ("AMEND_NBR",)


def _key_rule(key: str) -> tuple[Column, str]:
    if key in ZERO_BASED_KEYS:
        return F.col(key).isNull() | (F.col(key) < 0), f"{key} missing or negative"
    return F.col(key).isNull() | (F.col(key) <= 0), f"{key} missing or not positive"


def quarantine_reason(name: str) -> Column:
    """The first failed load rule of a row of table ``name``; NULL for a good row.

    A key that is NULL or out of range (ids and numbers below 1, the
    amendment number below 0) makes a row unusable; so does a crash time that
    is missing or later than the report time.
    """
    reason = None
    for key in KEY_COLUMNS[name]:
        bad, text = _key_rule(key)
        reason = F.when(bad, text) if reason is None else reason.when(bad, text)
    if name == "crashes":
        reason = (reason.when(F.col("CRASH_TS").isNull(), "CRASH_TS missing")
                  .when(F.col("CRASH_TS") > F.col("REPORTED_TS"), "CRASH_TS after REPORTED_TS"))
    return reason


def ingest_tables(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Load the raw tables under ``root`` into ``out_dir/tables/<name>``, moving bad rows
    to ``out_dir/quarantine`` (table name, reason and the row as JSON).

    Every input row lands exactly once in one of the two.  Output folders are
    replaced on every run.  Returns per-table read, loaded and quarantined
    counts, read back from what was written.
    """
    quarantined = []
    for name in TABLE_ORDER:
        df = check_schema(spark.read.parquet(table_path(root, name)), name)
        tagged = df.withColumn("_reason", quarantine_reason(name))
        tagged.where(F.col("_reason").isNull()).drop("_reason").write.mode("overwrite").parquet(
            f"{out_dir}/tables/{name}")
        quarantined.append(
            tagged.where(F.col("_reason").isNotNull()).select(
                F.lit(name).alias("table_name"), F.col("_reason").alias("reason"),
                F.to_json(F.struct(*df.columns)).alias("row_json")))
    _union(quarantined).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    bad = spark.read.parquet(f"{out_dir}/quarantine").groupBy("table_name").agg(
        F.count(F.lit(1)).alias("rows_quarantined"))
    good = _union([spark.read.parquet(f"{out_dir}/tables/{name}").agg(F.count(F.lit(1)).alias("rows_loaded"))
                   .select(F.lit(name).alias("table_name"), "rows_loaded") for name in TABLE_ORDER])
    return (
        good.join(F.broadcast(bad), "table_name", "left")  # at most seven rows
        .select("table_name",
                (F.col("rows_loaded") + F.coalesce("rows_quarantined", F.lit(0))).alias("rows_read"),
                "rows_loaded", F.coalesce("rows_quarantined", F.lit(0)).alias("rows_quarantined"))
    )


def _bad_sql(name: str) -> str:
    parts = [f"{k} IS NULL OR {k} {'<' if k in ZERO_BASED_KEYS else '<='} 0" for k in KEY_COLUMNS[name]]
    if name == "crashes":
        parts += ["CRASH_TS IS NULL", "CRASH_TS > REPORTED_TS"]
    return " OR ".join(f"({p})" for p in parts)


CRASH_TABLES_INGEST_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE NOT coalesce({_bad_sql(n)}, false)) "
    f"AS rows_loaded, count(*) FILTER (WHERE coalesce({_bad_sql(n)}, false)) AS rows_quarantined FROM {n}"
    for n in TABLE_ORDER)


def crash_tables_ingest_job(spark: SparkSession, root: str) -> DataFrame:
    return ingest_tables(spark, root, work_dir(spark, "ingest"))


# ------------------------------------------------------------ orphan records
# (child, parent, key): each child row should have a parent row with the same key.
LINKS = (
    ("units", "crashes", ("CRASH_ID",)),
    ("damages", "crashes", ("CRASH_ID",)),
    ("persons", "units", UNIT_KEY),
    ("charges", "units", UNIT_KEY),
    ("endorsements", "units", UNIT_KEY),
    ("restrictions", "units", UNIT_KEY),
    ("charges", "persons", PERSON_KEY),
)


def orphan_counts(child: DataFrame, parent: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """Child rows and distinct child keys with no parent row of the same key."""
    keys = child.groupBy(*key).agg(F.count(F.lit(1)).alias("_rows"))
    orphans = keys.join(parent.select(*key).distinct(), list(key), "left_anti")
    return orphans.agg(F.coalesce(F.sum("_rows"), F.lit(0)).alias("orphan_rows"),
                       F.count(F.lit(1)).alias("orphan_keys"))


def orphan_records(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([
        orphan_counts(tables[child], tables[parent], key).select(
            F.lit(child).alias("child_table"), F.lit(parent).alias("parent_table"), "orphan_rows", "orphan_keys")
        for child, parent, key in LINKS
    ])


ORPHAN_RECORDS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS child_table, '{p}' AS parent_table, count(*) AS orphan_rows, "
    f"count(DISTINCT ({', '.join('c.' + k for k in key)})) AS orphan_keys FROM {c} c "
    f"WHERE NOT EXISTS (SELECT 1 FROM {p} p WHERE {' AND '.join(f'p.{k} = c.{k}' for k in key)})"
    for c, p, key in LINKS)


def _all_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    from crashlens.sources.tables import read_table
    return {name: read_table(spark, root, name) for name in TABLE_ORDER}


def orphan_records_job(spark: SparkSession, root: str) -> DataFrame:
    return orphan_records(_all_tables(spark, root))


# ---------------------------------------------------------- duplicate profile
def duplicate_counts(df: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """Total, distinct and repeated rows, distinct keys and keys with conflicting rows.

    One pass: rows are grouped by their full content (repeats collapse map-side),
    then by key.
    """
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_m"))
    per_key = per_row.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"), F.sum("_m").alias("_t"))
    return per_key.agg(
        F.coalesce(F.sum("_t"), F.lit(0)).alias("total_rows"),
        F.coalesce(F.sum("_n"), F.lit(0)).alias("distinct_rows"),
        F.count(F.lit(1)).alias("distinct_keys"),
        F.count_if(F.col("_n") >= 2).alias("conflicting_keys"),
    ).select("total_rows", "distinct_rows", (F.col("total_rows") - F.col("distinct_rows")).alias("repeated_rows"),
             "distinct_keys", "conflicting_keys")


def duplicate_profile(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([duplicate_counts(tables[n], RECORD_KEYS[n]).select(F.lit(n).alias("table_name"), "*")
                   for n in TABLE_ORDER])


DUPLICATE_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, (SELECT count(*) FROM {n}) AS total_rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {n})) AS distinct_rows, "
    f"(SELECT count(*) FROM {n}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {n})) AS repeated_rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT {', '.join(RECORD_KEYS[n])} FROM {n})) AS distinct_keys, "
    f"(SELECT count(*) FROM (SELECT {', '.join(RECORD_KEYS[n])} FROM (SELECT DISTINCT * FROM {n}) "
    f"GROUP BY ALL HAVING count(*) >= 2)) AS conflicting_keys"
    for n in TABLE_ORDER)


def duplicate_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_profile(_all_tables(spark, root))


# ------------------------------------------------------------- column profile
# Texts that stand for a missing value, compared after trimming and upper-casing.
PLACEHOLDER_TEXTS = ("", "NA", "N/A", "NULL", "NONE", "UNKNOWN")


def _kind(dtype: T.DataType) -> str:
    return {T.IntegerType: "long", T.LongType: "long", T.DoubleType: "double", T.TimestampType: "timestamp"}.get(type(dtype), "string")


def column_profile_of(df: DataFrame, name: str) -> DataFrame:
    """Nulls, exact distinct values, placeholder texts, and min/max per column of one table.

    Columns of one type go together, so that values keep their type: a row becomes one cell per column, cells are
    counted per distinct value (repeats collapse map-side), then per column.  Each column is read once.
    """
    by_kind: dict[str, list[str]] = {}
    for f in df.schema.fields:
        by_kind.setdefault(_kind(f.dataType), []).append(f.name)
    profiles = []
    for kind, columns in by_kind.items():
        value = lambda c: F.col(c).cast(kind) + F.lit(0.0) if kind == "double" else F.col(c).cast(kind)  # -0.0 and 0.0 are one value
        cells = [F.struct(F.lit(i).alias("column"), value(c).alias("value")) for i, c in enumerate(columns)]
        per_value = df.select(F.explode(F.array(*cells)).alias("c")).select("c.*").groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
        placeholder = F.upper(F.trim("value")).isin(*PLACEHOLDER_TEXTS) if kind == "string" else F.lit(False)
        text = utc_text if kind == "timestamp" else lambda c: F.col(c).cast("string")
        names = F.array(*map(F.lit, columns))
        per_column = per_value.groupBy("column").agg(
            F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("null_count"), F.count("value").alias("distinct_values"),
            F.sum(F.when(placeholder, F.col("n")).otherwise(0)).alias("placeholder_count"), F.min("value").alias("low"), F.max("value").alias("high"))
        profiles.append(per_column.select(
            F.lit(name).alias("table_name"), F.element_at(names, F.col("column") + 1).alias("column_name"), "null_count", "distinct_values", "placeholder_count",
            text("low").alias("min_text"), text("high").alias("max_text")))
    return _union(profiles)


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([column_profile_of(tables[n], n) for n in TABLE_ORDER])


def _profile_sql(name: str) -> str:
    parts = []
    for f in TABLES[name].fields:
        c = f.name
        if isinstance(f.dataType, T.TimestampType):
            mn = f"strftime(timezone('UTC', min({c})), '%Y-%m-%d %H:%M:%S.%f')"
            mx = f"strftime(timezone('UTC', max({c})), '%Y-%m-%d %H:%M:%S.%f')"
        else:
            mn, mx = f"CAST(min({c}) AS VARCHAR)", f"CAST(max({c}) AS VARCHAR)"
        ph = (f"count(*) FILTER (WHERE upper(trim({c})) IN ('', 'NA', 'N/A', 'NULL', 'NONE', 'UNKNOWN'))"
              if isinstance(f.dataType, T.StringType) else "0")
        parts.append(f"SELECT '{name}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) "
                     f"AS null_count, count(DISTINCT {c}) AS distinct_values, CAST({ph} AS BIGINT) AS placeholder_count, "
                     f"{mn} AS min_text, {mx} AS max_text FROM {name}")
    return " UNION ALL ".join(parts)


COLUMN_PROFILE_SQL = " UNION ALL ".join(_profile_sql(n) for n in TABLE_ORDER)


def column_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return column_profile(_all_tables(spark, root))
