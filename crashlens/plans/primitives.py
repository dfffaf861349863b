"""Single-operator queries over the crash tables.

Each query applies one projection, filter, join, aggregation, window,
ordering or scalar function the way the standard crash questions use it, over
whole tables, so that each building block can be checked on its own against
plain SQL.  The ``*_SQL`` constant next to each query states its result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.operators.membership import drop_members, keep_members, merged
from crashlens.operators.ranking import arg_max, number_rows, rank_band, ranking_order, top_k, top_per_group
from crashlens.plans import relations as R
from crashlens.schemas import PERSON_KEY, UNIT_KEY
from crashlens.sources.tables import read_table


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


# ------------------------------------------------------------ projections
def project_columns(spark: SparkSession, root: str) -> DataFrame:
    """Select columns by name."""
    return _t(spark, root, "persons").select("CRASH_ID", "UNIT_NBR", "PRSN_ETHNICITY_ID")


PROJECT_COLUMNS_SQL = "SELECT CRASH_ID, UNIT_NBR, PRSN_ETHNICITY_ID FROM persons"


def derive_column(spark: SparkSession, root: str) -> DataFrame:
    """Add a computed column: injuries plus deaths per unit row."""
    units = _t(spark, root, "units")
    return units.withColumn("casualties", F.col("TOT_INJRY_CNT").cast("long") + F.col("DEATH_CNT")).select(
        *UNIT_KEY, "casualties")


DERIVE_COLUMN_SQL = "SELECT CRASH_ID, UNIT_NBR, CAST(TOT_INJRY_CNT AS BIGINT) + DEATH_CNT AS casualties FROM units"


def alias_column(spark: SparkSession, root: str) -> DataFrame:
    """Name expressions."""
    return _t(spark, root, "units").select(F.col("VEH_MAKE_ID").alias("make"), F.col("VEH_COLOR_ID").alias("colour"))


ALIAS_COLUMN_SQL = "SELECT VEH_MAKE_ID AS make, VEH_COLOR_ID AS colour FROM units"


def drop_column(spark: SparkSession, root: str) -> DataFrame:
    """Remove helper columns."""
    return _t(spark, root, "damages").withColumn("_helper", F.lit(1)).drop("_helper")


DROP_COLUMN_SQL = "SELECT CRASH_ID, DAMAGED_PROPERTY FROM damages"


# ----------------------------------------------------------------- filters
def filter_equal(spark: SparkSession, root: str) -> DataFrame:
    """Equality with a literal, case-sensitive."""
    return _t(spark, root, "persons").where(F.col("PRSN_GNDR_ID") == "MALE")


FILTER_EQUAL_SQL = "SELECT * FROM persons WHERE PRSN_GNDR_ID = 'MALE'"


def filter_not_equal(spark: SparkSession, root: str) -> DataFrame:
    """Inequality; NULL fails the test too."""
    return _t(spark, root, "units").where(F.col("VEH_COLOR_ID") != "NA")


FILTER_NOT_EQUAL_SQL = "SELECT * FROM units WHERE VEH_COLOR_ID <> 'NA'"


def filter_boolean(spark: SparkSession, root: str) -> DataFrame:
    """Three-valued AND, OR and NOT."""
    p = _t(spark, root, "persons")
    cond = ((F.col("PRSN_GNDR_ID") == "MALE") & (F.col("PRSN_INJRY_SEV_ID") == "KILLED")) | ~(
        F.col("DRVR_LIC_TYPE_ID") == "DRIVER LICENSE")
    return p.where(cond)


FILTER_BOOLEAN_SQL = """SELECT * FROM persons
WHERE (PRSN_GNDR_ID = 'MALE' AND PRSN_INJRY_SEV_ID = 'KILLED') OR NOT (DRVR_LIC_TYPE_ID = 'DRIVER LICENSE')"""


def filter_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Keep non-NULL values."""
    return _t(spark, root, "damages").where(F.col("DAMAGED_PROPERTY").isNotNull())


FILTER_NOT_NULL_SQL = "SELECT * FROM damages WHERE DAMAGED_PROPERTY IS NOT NULL"


def filter_between(spark: SparkSession, root: str) -> DataFrame:
    """Inclusive range."""
    return _t(spark, root, "units").where(F.col("TOT_INJRY_CNT").between(1, 3))


FILTER_BETWEEN_SQL = "SELECT * FROM units WHERE TOT_INJRY_CNT BETWEEN 1 AND 3"


def filter_not_in(spark: SparkSession, root: str) -> DataFrame:
    """Exclude listed values and NULL."""
    return _t(spark, root, "persons").where(~F.col("DRVR_LIC_TYPE_ID").isin(*R.NOT_LICENSED_TYPES))


FILTER_NOT_IN_SQL = "SELECT * FROM persons WHERE DRVR_LIC_TYPE_ID NOT IN ('NA', 'UNKNOWN', 'UNLICENSED')"


def filter_like(spark: SparkSession, root: str) -> DataFrame:
    """Substring pattern, case-sensitive."""
    return _t(spark, root, "charges").where(F.col("CHARGE").like("%SPEED%"))


FILTER_LIKE_SQL = "SELECT * FROM charges WHERE CHARGE LIKE '%SPEED%'"


def filter_prefix(spark: SparkSession, root: str) -> DataFrame:
    """Case-sensitive prefix."""
    return _t(spark, root, "units").where(F.col("VEH_DMAG_SCL_1_ID").startswith("DAMAGED"))


FILTER_PREFIX_SQL = "SELECT * FROM units WHERE starts_with(VEH_DMAG_SCL_1_ID, 'DAMAGED')"


def filter_greater(spark: SparkSession, root: str) -> DataFrame:
    """Strict threshold on a damage level read leniently from text."""
    level = F.substring("VEH_DMAG_SCL_1_ID", 9, 1).try_cast("int")
    return _t(spark, root, "units").where(level > 4)


FILTER_GREATER_SQL = "SELECT * FROM units WHERE TRY_CAST(substring(VEH_DMAG_SCL_1_ID, 9, 1) AS INTEGER) > 4"


# ------------------------------------------------------------------- joins
def join_unit_key(spark: SparkSession, root: str) -> DataFrame:
    """Inner join of persons and units on the unit key; rows multiply."""
    units = _t(spark, root, "units").select(*UNIT_KEY, "VEH_BODY_STYL_ID")
    return _t(spark, root, "persons").select(*PERSON_KEY, "PRSN_ETHNICITY_ID").join(merged(units), list(UNIT_KEY))


JOIN_UNIT_KEY_SQL = """SELECT p.CRASH_ID, p.UNIT_NBR, p.PRSN_NBR, p.PRSN_ETHNICITY_ID, u.VEH_BODY_STYL_ID
FROM persons p JOIN units u ON p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR"""


def join_person_key(spark: SparkSession, root: str) -> DataFrame:
    """Charges of licensed persons: a join to distinct person keys, as a semi join."""
    return keep_members(_t(spark, root, "charges"), R.licensed_persons(_t(spark, root, "persons")), list(PERSON_KEY))


JOIN_PERSON_KEY_SQL = f"""SELECT c.* FROM charges c
WHERE EXISTS (SELECT 1 FROM ({R.LICENSED_PERSONS_SQL}) l
              WHERE l.CRASH_ID = c.CRASH_ID AND l.UNIT_NBR = c.UNIT_NBR AND l.PRSN_NBR = c.PRSN_NBR)"""


def join_exists(spark: SparkSession, root: str) -> DataFrame:
    """Units with at least one charge on their key."""
    return keep_members(_t(spark, root, "units"), _t(spark, root, "charges"), list(UNIT_KEY))


JOIN_EXISTS_SQL = """SELECT * FROM units u
WHERE EXISTS (SELECT 1 FROM charges c WHERE c.CRASH_ID = u.CRASH_ID AND c.UNIT_NBR = u.UNIT_NBR)"""


def join_top_n_members(spark: SparkSession, root: str) -> DataFrame:
    """Units whose colour is one of the ten most common (a broadcast of a bounded set)."""
    units = _t(spark, root, "units")
    return keep_members(units, R.top_colours(units), "VEH_COLOR_ID", bound=R.COLOURS_K)


JOIN_TOP_N_MEMBERS_SQL = f"SELECT * FROM units WHERE VEH_COLOR_ID IN (SELECT VEH_COLOR_ID FROM ({R.TOP_COLOURS_SQL}))"


def join_anti(spark: SparkSession, root: str) -> DataFrame:
    """Units with no charge on their key."""
    return drop_members(_t(spark, root, "units"), _t(spark, root, "charges"), list(UNIT_KEY))


JOIN_ANTI_SQL = """SELECT * FROM units u
WHERE NOT EXISTS (SELECT 1 FROM charges c WHERE c.CRASH_ID = u.CRASH_ID AND c.UNIT_NBR = u.UNIT_NBR)"""


# ------------------------------------------------------------ aggregations
def distinct_rows(spark: SparkSession, root: str) -> DataFrame:
    """Remove whole-row repeats."""
    return _t(spark, root, "units").distinct()


DISTINCT_ROWS_SQL = "SELECT DISTINCT * FROM units"


def distinct_keys(spark: SparkSession, root: str) -> DataFrame:
    """Remove repeats after a projection."""
    return _t(spark, root, "persons").select(*UNIT_KEY).distinct()


DISTINCT_KEYS_SQL = "SELECT DISTINCT CRASH_ID, UNIT_NBR FROM persons"


def count_rows(spark: SparkSession, root: str) -> DataFrame:
    """Count all rows; 0 when empty."""
    return _t(spark, root, "charges").agg(F.count(F.lit(1)).alias("rows"))


COUNT_ROWS_SQL = "SELECT count(*) AS rows FROM charges"


def group_count(spark: SparkSession, root: str) -> DataFrame:
    """Rows per two keys."""
    return _t(spark, root, "units").groupBy("VEH_BODY_STYL_ID", "VEH_COLOR_ID").count()


GROUP_COUNT_SQL = "SELECT VEH_BODY_STYL_ID, VEH_COLOR_ID, count(*) AS count FROM units GROUP BY ALL"


def group_count_non_null(spark: SparkSession, root: str) -> DataFrame:
    """Non-NULL values per group."""
    return _t(spark, root, "charges").groupBy("CRASH_ID").agg(F.count("CHARGE").alias("charges"))


GROUP_COUNT_NON_NULL_SQL = "SELECT CRASH_ID, count(CHARGE) AS charges FROM charges GROUP BY CRASH_ID"


def group_count_distinct(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct non-NULL values per group."""
    return _t(spark, root, "persons").groupBy("DRVR_LIC_STATE_ID").agg(F.count_distinct("CRASH_ID").alias("crashes"))


GROUP_COUNT_DISTINCT_SQL = "SELECT DRVR_LIC_STATE_ID, count(DISTINCT CRASH_ID) AS crashes FROM persons GROUP BY ALL"


def group_sum(spark: SparkSession, root: str) -> DataFrame:
    """Sum of an expression per group; rows with a NULL operand are skipped."""
    return _t(spark, root, "units").groupBy("VEH_MAKE_ID").agg(
        F.sum(F.col("TOT_INJRY_CNT").cast("long") + F.col("DEATH_CNT")).alias("casualties"))


GROUP_SUM_SQL = """SELECT VEH_MAKE_ID, CAST(sum(CAST(TOT_INJRY_CNT AS BIGINT) + DEATH_CNT) AS BIGINT) AS casualties
FROM units GROUP BY ALL"""


# ----------------------------------------------------------------- windows
def window_row_number(spark: SparkSession, root: str) -> DataFrame:
    """Number the per-make casualty totals in descending order (ties by make)."""
    totals = R.casualties_by_make(_t(spark, root, "units"))
    return number_rows(totals, ranking_order("NO_OF_CASUALTIES", "VEH_MAKE_ID"), "rank")


WINDOW_ROW_NUMBER_SQL = f"""SELECT *, row_number() OVER (ORDER BY NO_OF_CASUALTIES DESC NULLS LAST, VEH_MAKE_ID ASC NULLS LAST)
AS rank FROM ({R.CASUALTIES_BY_MAKE_SQL})"""


def window_first_value(spark: SparkSession, root: str) -> DataFrame:
    """Copy each body style's leading ethnicity (NULL included) to all its rows."""
    counts = R.style_ethnicity_counts(_t(spark, root, "persons"), _t(spark, root, "units"))
    w = Window.partitionBy("VEH_BODY_STYL_ID").orderBy(*ranking_order("count", "PRSN_ETHNICITY_ID"))
    return counts.withColumn("leader", F.first("PRSN_ETHNICITY_ID", ignorenulls=False).over(w))


WINDOW_FIRST_VALUE_SQL = f"""SELECT *, first_value(PRSN_ETHNICITY_ID) OVER (PARTITION BY VEH_BODY_STYL_ID
  ORDER BY count DESC, PRSN_ETHNICITY_ID ASC NULLS LAST) AS leader FROM ({R.STYLE_ETHNICITY_COUNTS_SQL})"""


# --------------------------------------------------------- sorts and top-k
def sort_descending(spark: SparkSession, root: str) -> DataFrame:
    """Sort by one measure descending, ties by label."""
    return R.female_crashes_by_state(_t(spark, root, "persons")).orderBy(
        *ranking_order("numberOfCrashes", "DRVR_LIC_STATE_ID"))


SORT_DESCENDING_SQL = f"""SELECT * FROM ({R.FEMALE_CRASHES_BY_STATE_SQL})
ORDER BY numberOfCrashes DESC, DRVR_LIC_STATE_ID ASC NULLS LAST"""


def _make_counts(spark: SparkSession, root: str) -> DataFrame:
    return _t(spark, root, "units").groupBy("VEH_MAKE_ID").agg(F.count(F.lit(1)).alias("units"))


_MAKE_COUNTS_SQL = "SELECT VEH_MAKE_ID, count(*) AS units FROM units GROUP BY ALL"


def top_k_query(spark: SparkSession, root: str) -> DataFrame:
    """The ten makes with most unit rows."""
    return top_k(_make_counts(spark, root), 10, "units", "VEH_MAKE_ID")


TOP_K_SQL = f"SELECT * FROM ({_MAKE_COUNTS_SQL}) ORDER BY units DESC, VEH_MAKE_ID ASC NULLS LAST LIMIT 10"


def arg_max_query(spark: SparkSession, root: str) -> DataFrame:
    """The make with most unit rows."""
    return arg_max(_make_counts(spark, root), "units", "VEH_MAKE_ID")


ARG_MAX_SQL = f"SELECT VEH_MAKE_ID FROM ({_MAKE_COUNTS_SQL}) ORDER BY units DESC, VEH_MAKE_ID ASC NULLS LAST LIMIT 1"


def rank_band_query(spark: SparkSession, root: str) -> DataFrame:
    """Makes ranked 3rd to 7th by unit rows."""
    return rank_band(_make_counts(spark, root), 3, 7, "units", "VEH_MAKE_ID")


RANK_BAND_SQL = f"""SELECT * FROM ({_MAKE_COUNTS_SQL}) ORDER BY units DESC, VEH_MAKE_ID ASC NULLS LAST
LIMIT 5 OFFSET 2"""


def top_per_group_query(spark: SparkSession, root: str) -> DataFrame:
    """The most common make of each body style."""
    counts = _t(spark, root, "units").groupBy("VEH_BODY_STYL_ID", "VEH_MAKE_ID").agg(F.count(F.lit(1)).alias("units"))
    return top_per_group(counts, "VEH_BODY_STYL_ID", "units", "VEH_MAKE_ID")


TOP_PER_GROUP_SQL = """SELECT VEH_BODY_STYL_ID, VEH_MAKE_ID, units FROM (
  SELECT *, row_number() OVER (PARTITION BY VEH_BODY_STYL_ID ORDER BY units DESC, VEH_MAKE_ID ASC NULLS LAST) AS rn
  FROM (SELECT VEH_BODY_STYL_ID, VEH_MAKE_ID, count(*) AS units FROM units GROUP BY ALL)) WHERE rn = 1"""


# -------------------------------------------------------- scalar functions
def string_upper(spark: SparkSession, root: str) -> DataFrame:
    return _t(spark, root, "persons").select(*PERSON_KEY, F.upper("PRSN_GNDR_ID").alias("gender"))


STRING_UPPER_SQL = "SELECT CRASH_ID, UNIT_NBR, PRSN_NBR, upper(PRSN_GNDR_ID) AS gender FROM persons"


def string_lower(spark: SparkSession, root: str) -> DataFrame:
    return _t(spark, root, "charges").select(*PERSON_KEY, F.lower("CHARGE").alias("charge"))


STRING_LOWER_SQL = "SELECT CRASH_ID, UNIT_NBR, PRSN_NBR, lower(CHARGE) AS charge FROM charges"


def string_substring(spark: SparkSession, root: str) -> DataFrame:
    return _t(spark, root, "units").select(*UNIT_KEY, F.substring("VEH_DMAG_SCL_1_ID", 9, 1).alias("level"))


STRING_SUBSTRING_SQL = "SELECT CRASH_ID, UNIT_NBR, substring(VEH_DMAG_SCL_1_ID, 9, 1) AS level FROM units"


def numeric_add(spark: SparkSession, root: str) -> DataFrame:
    """Add two counts, widened to 64 bits; NULL if either is NULL."""
    return _t(spark, root, "units").select(
        *UNIT_KEY, (F.col("TOT_INJRY_CNT").cast("long") + F.col("DEATH_CNT")).alias("casualties"))


NUMERIC_ADD_SQL = DERIVE_COLUMN_SQL


def lenient_cast(spark: SparkSession, root: str) -> DataFrame:
    """Text to number, NULL when the text is not a number (never an error)."""
    return _t(spark, root, "units").select(
        *UNIT_KEY, F.substring("VEH_DMAG_SCL_2_ID", 9, 1).try_cast("int").alias("level"))


LENIENT_CAST_SQL = "SELECT CRASH_ID, UNIT_NBR, TRY_CAST(substring(VEH_DMAG_SCL_2_ID, 9, 1) AS INTEGER) AS level FROM units"
