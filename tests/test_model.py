"""The fatality-risk model ranks held-out persons well (area under the ROC curve)."""

from __future__ import annotations

import os

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from crashlens.plans.model import fatality_risk_model, is_holdout
from crashlens.schemas import PERSON_KEY
from crashlens.sources.tables import read_table


def test_holdout_auc(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.1")
    if not os.path.isdir(root):
        pytest.skip("needs the sf0.1 tables")
    persons, units = read_table(spark, root, "persons"), read_table(spark, root, "units")
    scores = fatality_risk_model(persons, units, str(tmp_path / "model"))
    labels = (persons.where(F.col("PRSN_INJRY_SEV_ID").isNotNull() & is_holdout())
              .groupBy(*PERSON_KEY).agg(F.max((F.col("PRSN_INJRY_SEV_ID") == "KILLED").cast("double")).alias("label")))
    joined = scores.join(labels, list(PERSON_KEY))
    assert joined.count() == scores.count() == labels.count()
    assert joined.where("label = 1").count() >= 100
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_killed", labelCol="label").evaluate(joined)
    assert auc >= 0.70
    assert os.path.isdir(str(tmp_path / "model"))
