"""Held-out quality of the predictive jobs, and that test labels never leak into training."""

from __future__ import annotations

import os

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from clickledger.plans import models as m
from tests.conftest import data_root


def _auc(df, score: str, label: str) -> float:
    scored = df.withColumn("__y", F.col(label).cast("double"))
    return BinaryClassificationEvaluator(rawPredictionCol=score, labelCol="__y").evaluate(scored)


@pytest.fixture(scope="module")
def sf01_dir():
    return os.path.join(data_root(), "sf0.1")


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_refund_risk_auc(spark, folder):
    out = m.refund_risk_model(spark, os.path.join(data_root(), folder))
    assert out.where((F.col("risk") < 0) | (F.col("risk") > 1)).count() == 0
    assert _auc(out, "risk", "refunded") >= 0.6


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_conversion_propensity_auc(spark, folder):
    out = m.conversion_propensity_model(spark, os.path.join(data_root(), folder))
    assert out.select("sessionid").distinct().count() == out.count()
    assert _auc(out, "propensity", "converted") >= 0.6


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_user_return_auc(spark, folder):
    out = m.user_return_model(spark, os.path.join(data_root(), folder)).cache()
    n = out.count()
    assert out.where("userid % 5 <> 0 OR chance NOT BETWEEN 0 AND 1").count() == 0
    assert out.select("userid").distinct().count() == n
    assert _auc(out, "chance", "returned") >= (0.7 if n >= 200 else 0.6)


def test_gender_from_name_beats_majority(spark, sf01_dir):
    out = m.gender_from_name_model(spark, sf01_dir).toPandas()
    accuracy = (out.predicted == out.gender).mean()
    majority = out.gender.value_counts(normalize=True).max()
    assert accuracy - majority >= 0.08
    assert set(out.predicted) <= {"M", "F"}
    assert (out.line_no % 5 == 0).all()


def test_test_rows_are_exactly_the_held_out_keys(spark, sf_dir):
    out = m.conversion_propensity_model(spark, sf_dir)
    assert out.where(~F.substring("sessionid", -1, 1).isin(m.TEST_HEX_DIGITS)).count() == 0
    refund = m.refund_risk_model(spark, sf_dir)
    assert refund.where(~F.substring("sessionid", -1, 1).isin(m.TEST_HEX_DIGITS)).count() == 0
