"""A fatality-risk model: the probability that a person is killed, learned
from person and vehicle attributes with Spark ML logistic regression."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions.codes import age_band
from crashlens.functions.text import code
from crashlens.operators.membership import merged
from crashlens.schemas import PERSON_KEY, UNIT_KEY
from crashlens.session import checkpoint_root, work_dir
from crashlens.sources.tables import read_table

# Persons whose CRASH_ID is divisible by this are held out for scoring.
HOLDOUT_MODULUS = 5

PERSON_CATEGORIES = ("PRSN_TYPE_ID", "PRSN_HELMET_ID", "PRSN_ALC_RSLT_ID", "PRSN_GNDR_ID",
                     "PRSN_ETHNICITY_ID", "DRVR_LIC_TYPE_ID")
UNIT_CATEGORIES = ("UNIT_DESC_ID", "VEH_BODY_STYL_ID", "CONTRIB_FACTR_1_ID", "VEH_DMAG_SCL_1_ID",
                   "VEH_DMAG_SCL_2_ID", "FIN_RESP_TYPE_ID")


# Slots for the hashed categories; far more than there are codes, so few share one.
HASHED_FEATURES = 1 << 14


def person_features(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Distinct persons with a known severity, their label and model features.

    Each person gets the attributes of its unit key; a unit key with several
    differing rows contributes, per attribute, its largest value, so persons
    never multiply.
    """
    unit_attrs = units.groupBy(*UNIT_KEY).agg(
        *(F.max(code(c)).alias(c) for c in UNIT_CATEGORIES), F.max("VEH_MOD_YEAR").alias("VEH_MOD_YEAR"))
    people = persons.distinct().where(F.col("PRSN_INJRY_SEV_ID").isNotNull()).select(
        *PERSON_KEY, (F.col("PRSN_INJRY_SEV_ID") == "KILLED").cast("double").alias("label"),
        *(code(c).alias(c) for c in PERSON_CATEGORIES), age_band("PRSN_AGE").alias("age_band"),
        F.coalesce(F.col("PRSN_BAC_TEST_RSLT"), F.lit(-1.0)).alias("bac"),
        F.col("PRSN_BAC_TEST_RSLT").isNull().cast("double").alias("bac_missing"))
    joined = people.join(merged(unit_attrs), list(UNIT_KEY), "left")
    return joined.select(
        "*", F.coalesce(F.col("VEH_MOD_YEAR").cast("double"), F.lit(0.0)).alias("model_year"),
        F.col("VEH_MOD_YEAR").isNull().cast("double").alias("model_year_missing")).drop("VEH_MOD_YEAR")


def fatality_pipeline() -> Pipeline:
    """Logistic regression on hashed categories: no vocabulary is collected, however many codes a column has."""
    cats = [*PERSON_CATEGORIES, *UNIT_CATEGORIES, "age_band"]
    return Pipeline(stages=[
        FeatureHasher(inputCols=cats, outputCol="categories", numFeatures=HASHED_FEATURES),
        VectorAssembler(inputCols=["categories", "bac", "bac_missing", "model_year", "model_year_missing"],
                        outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001),
    ])


def is_holdout(c: str = "CRASH_ID") -> F.Column:
    return F.pmod(F.col(c), F.lit(HOLDOUT_MODULUS)) == 0


def fatality_risk_model(persons: DataFrame, units: DataFrame, model_path: str) -> DataFrame:
    """Train on persons outside the hold-out, save the model at ``model_path``,
    and return p_killed for every distinct held-out person key.

    The feature table is written once to the shared checkpoint folder: training
    and scoring both read it.
    """
    checkpoint_root(persons.sparkSession)
    data = person_features(persons, units).checkpoint()
    model = fatality_pipeline().fit(data.where(~is_holdout()))
    model.write().overwrite().save(model_path)
    return score_persons(PipelineModel.load(model_path), data.where(is_holdout()))


def score_persons(model: PipelineModel, features: DataFrame) -> DataFrame:
    scored = model.transform(features).select(*PERSON_KEY, vector_to_array("probability")[1].alias("p"))
    return scored.groupBy(*PERSON_KEY).agg(F.avg("p").alias("p_killed"))


def fatality_risk_model_job(spark: SparkSession, root: str) -> DataFrame:
    persons, units = read_table(spark, root, "persons"), read_table(spark, root, "units")
    return fatality_risk_model(persons, units, work_dir(spark, "fatality-model"))
