"""Jobs over free-text and coded fields: ZIP codes, citation numbers, charge
texts and damaged-property notes, each normalised before counting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions.codes import charge_category, zip5
from crashlens.functions.text import squeeze, squeeze_or_null
from crashlens.operators.ranking import numbered, top_k
from crashlens.schemas import PERSON_KEY
from crashlens.session import checkpoint_root
from crashlens.sources.tables import read_table

TOP_CHARGE_TEXTS_K = 20

_SQUEEZE_SQL = "upper(trim(regexp_replace({c}, '[\\s\\x{{00A0}}]+', ' ', 'g')))"


def _squeeze_sql(c: str) -> str:
    return _SQUEEZE_SQL.format(c=c)


# ------------------------------------------------------------- driver ZIP counts
def driver_zip_counts(persons: DataFrame) -> DataFrame:
    """Distinct persons and crashes per five-digit driver ZIP (NULL for unusable ZIPs)."""
    return (
        persons.select(zip5("DRVR_ZIP").alias("zip5"), *PERSON_KEY).distinct()
        .groupBy("zip5")
        .agg(F.count(F.lit(1)).alias("persons"), F.count_distinct("CRASH_ID").alias("crashes"))
    )


DRIVER_ZIP_COUNTS_SQL = """
SELECT zip5, count(DISTINCT (CRASH_ID, UNIT_NBR, PRSN_NBR)) AS persons, count(DISTINCT CRASH_ID) AS crashes
FROM (SELECT CASE WHEN regexp_full_match(trim(DRVR_ZIP), '[0-9]{5}(-[0-9]{4})?') THEN substring(trim(DRVR_ZIP), 1, 5) END
             AS zip5, CRASH_ID, UNIT_NBR, PRSN_NBR FROM persons)
GROUP BY zip5
"""


def driver_zip_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return driver_zip_counts(read_table(spark, root, "persons"))


# ---------------------------------------------------------------- citation reuse
def citation_reuse(charges: DataFrame) -> DataFrame:
    """Normalised citation numbers carried by two or more distinct person keys."""
    citation = F.upper(F.trim("CITATION_NBR"))
    return (
        charges.select(citation.alias("CITATION_NBR"), *PERSON_KEY)
        .where(F.col("CITATION_NBR") != "")
        .groupBy("CITATION_NBR")
        .agg(F.count_distinct(*PERSON_KEY).alias("person_keys"), F.count(F.lit(1)).alias("charge_rows"))
        .where(F.col("person_keys") >= 2)
    )


CITATION_REUSE_SQL = """
SELECT upper(trim(CITATION_NBR)) AS CITATION_NBR, count(DISTINCT (CRASH_ID, UNIT_NBR, PRSN_NBR)) AS person_keys,
       count(*) AS charge_rows
FROM charges WHERE CITATION_NBR IS NOT NULL AND upper(trim(CITATION_NBR)) <> ''
GROUP BY 1 HAVING count(DISTINCT (CRASH_ID, UNIT_NBR, PRSN_NBR)) >= 2
"""


def citation_reuse_job(spark: SparkSession, root: str) -> DataFrame:
    return citation_reuse(read_table(spark, root, "charges"))


# -------------------------------------------------------- charge category counts
def charge_category_counts(charges: DataFrame) -> DataFrame:
    """Charge rows and distinct persons per offence category of the normalised charge text."""
    return (
        charges.select(charge_category(squeeze("CHARGE")).alias("category"), *PERSON_KEY)
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("charge_rows"), F.count_distinct(*PERSON_KEY).alias("person_keys"))
    )


CHARGE_CATEGORY_COUNTS_SQL = f"""
SELECT category, count(*) AS charge_rows, count(DISTINCT (CRASH_ID, UNIT_NBR, PRSN_NBR)) AS person_keys
FROM (SELECT CASE WHEN t IS NULL OR t = '' THEN 'missing' WHEN t IN ('NO CHARGES', 'NONE') THEN 'none'
                  WHEN contains(t, 'SPEED') THEN 'speed'
                  WHEN contains(t, 'INTOX') OR contains(t, 'DWI') THEN 'impaired'
                  WHEN contains(t, 'LICENSE') THEN 'licence'
                  WHEN contains(t, 'INSURANCE') OR contains(t, 'FINANCIAL') THEN 'insurance'
                  WHEN contains(t, 'RED LIGHT') OR contains(t, 'STOP') OR contains(t, 'YIELD') THEN 'right_of_way'
                  ELSE 'other' END AS category, CRASH_ID, UNIT_NBR, PRSN_NBR
      FROM (SELECT {_squeeze_sql('CHARGE')} AS t, CRASH_ID, UNIT_NBR, PRSN_NBR FROM charges))
GROUP BY category
"""


def charge_category_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return charge_category_counts(read_table(spark, root, "charges"))


# ------------------------------------------------------------- top charge texts
def top_charge_texts(charges: DataFrame, k: int = TOP_CHARGE_TEXTS_K) -> DataFrame:
    """The ``k`` most frequent normalised charge texts with their 1-based position."""
    counts = (
        charges.select(squeeze_or_null("CHARGE").alias("charge_text"))
        .where(F.col("charge_text").isNotNull())
        .groupBy("charge_text").agg(F.count(F.lit(1)).alias("charge_rows"))
    )
    # ``numbered`` orders all rows in one partition; it only ever sees the k rows kept.
    best = numbered(top_k(counts, k, "charge_rows", "charge_text"), "charge_rows", "charge_text")
    return best.select(F.col("position").cast("int"), "charge_text", "charge_rows")


TOP_CHARGE_TEXTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, t) AS INT) AS position, t AS charge_text, count(*) AS charge_rows
FROM (SELECT {_squeeze_sql('CHARGE')} AS t FROM charges) WHERE t IS NOT NULL AND t <> ''
GROUP BY t ORDER BY charge_rows DESC, t LIMIT 20
"""


def top_charge_texts_job(spark: SparkSession, root: str) -> DataFrame:
    return top_charge_texts(read_table(spark, root, "charges"))


# -------------------------------------------------------- damaged property types
def damaged_property_types(damages: DataFrame) -> DataFrame:
    """Notes and distinct crashes per normalised damaged-property description."""
    return (
        damages.groupBy(squeeze_or_null("DAMAGED_PROPERTY").alias("property"))
        .agg(F.count(F.lit(1)).alias("notes"), F.count_distinct("CRASH_ID").alias("crashes"))
    )


DAMAGED_PROPERTY_TYPES_SQL = f"""
SELECT nullif({_squeeze_sql('DAMAGED_PROPERTY')}, '') AS property, count(*) AS notes, count(DISTINCT CRASH_ID) AS crashes
FROM damages GROUP BY 1
"""


def damaged_property_types_job(spark: SparkSession, root: str) -> DataFrame:
    return damaged_property_types(read_table(spark, root, "damages"))


# ------------------------------------------------------ offences charged together
def charge_associations(charges: DataFrame) -> DataFrame:
    """Pairs of charge texts that some person has both of, with how much likelier than by chance (``lift``).

    Texts are normalised and a person has each once.  Pairs are made per person only, by joining the person's
    texts, so a person with very many texts is spread over tasks like any other large join key.
    """
    checkpoint_root(charges.sparkSession)
    held = (charges.select(*PERSON_KEY, squeeze_or_null("CHARGE").alias("charge")).where(F.col("charge").isNotNull())
            .distinct().checkpoint())
    persons = held.select(*PERSON_KEY).distinct().count()
    counts = held.groupBy("charge").agg(F.count(F.lit(1)).alias("persons"))
    a, b = (held.withColumnRenamed("charge", f"charge_{x}") for x in "ab")
    both = (a.join(b, list(PERSON_KEY)).where(F.col("charge_a") < F.col("charge_b"))
            .groupBy("charge_a", "charge_b").agg(F.count(F.lit(1)).alias("persons_both")))
    for x in "ab":
        both = both.join(counts.select(F.col("charge").alias(f"charge_{x}"), F.col("persons").alias(f"persons_{x}")), f"charge_{x}")
    lift = F.col("persons_both") * float(persons) / (F.col("persons_a").cast("double") * F.col("persons_b"))
    return both.select("charge_a", "charge_b", "persons_a", "persons_b", "persons_both", lift.alias("lift"))


CHARGE_ASSOCIATIONS_SQL = f"""
WITH h AS (SELECT DISTINCT (CRASH_ID, UNIT_NBR, PRSN_NBR) AS p, {_squeeze_sql('CHARGE')} AS t FROM charges
           WHERE CHARGE IS NOT NULL AND {_squeeze_sql('CHARGE')} <> ''),
n AS (SELECT t, count(*) AS n FROM h GROUP BY t)
SELECT a.t AS charge_a, b.t AS charge_b, any_value(x.n) AS persons_a, any_value(y.n) AS persons_b, count(*) AS persons_both,
  count(*) * (SELECT count(DISTINCT p) FROM h)::DOUBLE / (any_value(x.n) * any_value(y.n)) AS lift
FROM h a JOIN h b ON a.p = b.p AND a.t < b.t JOIN n x ON x.t = a.t JOIN n y ON y.t = b.t GROUP BY a.t, b.t
"""


def charge_associations_job(spark: SparkSession, root: str) -> DataFrame:
    return charge_associations(read_table(spark, root, "charges"))
