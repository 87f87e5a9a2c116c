"""Fraud scores: quality on the given payments, and what the scores may depend on."""

import os

import pytest
from pyspark.sql import functions as F

from strata.plans import fraud
from strata.plans.payments import payments
from tests.conftest import data_root

SCHEMA = ("step INT, type STRING, amount DOUBLE, nameOrig STRING, oldbalanceOrg DOUBLE, newbalanceOrig DOUBLE, "
          "nameDest STRING, oldbalanceDest DOUBLE, newbalanceDest DOUBLE, isFraud INT, isFlaggedFraud INT")


def area(rows):
    """Share of (fraud, honest) pairs that the scores put in order, from ranks."""
    scores = sorted({r.fraud_score for r in rows})
    below, seen = {}, 0
    for s in scores:
        n = sum(1 for r in rows if r.fraud_score == s and not r.isFraud)
        below[s], seen = seen + n / 2, seen + n
    frauds = [r for r in rows if r.isFraud]
    return sum(below[r.fraud_score] for r in frauds) / len(frauds) / seen


def test_scores_of_later_payments(spark, tmp_path):
    folder, root = os.path.join(data_root(), "sf0.01"), str(tmp_path / "run")
    scored = fraud.fraud_scoring(spark, folder, root=root)
    later = payments(spark, folder).filter("step > 558")
    assert scored.drop("fraud_score").exceptAll(later.select(scored.columns[:-1])).count() == 0
    rows = scored.collect()
    assert len(rows) == later.count() and all(0 <= r.fraud_score <= 1 for r in rows)
    report = spark.read.parquet(f"{root}/report").first()
    assert report.n_scored == len(rows) and report.n_fraud == sum(r.isFraud for r in rows)
    assert report.area_under_roc == pytest.approx(area(rows)) and report.area_under_roc > 0.85
    # The saved model gives the same scores, whatever the labels say.
    blind = later.withColumn("isFraud", F.lit(None).cast("int")).withColumn("isFlaggedFraud", F.lit(1))
    again = fraud.score_fraud(blind, f"{root}/model").select("nameOrig", "step", "amount", "fraud_score")
    assert again.exceptAll(scored.select(again.columns)).count() == 0


def test_without_fraud_or_values(spark, tmp_path):
    rows = [(s, "TRANSFER", 5.0, "a", 5.0, 0.0, "b", None, None, 0, 0) for s in (1, 2, 600)]
    rows += [(700, None, None, None, None, None, None, None, None, None, None)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/honest/payments.parquet")
    scored = fraud.fraud_scoring(spark, f"{tmp_path}/honest", root=f"{tmp_path}/a").collect()
    assert [r.fraud_score for r in scored] == [0.0, 0.0]
    rows += [(3, "TRANSFER", 7.0, "a", 7.0, 0.0, "b", None, None, 1, 0)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/some/payments.parquet")
    scored = fraud.fraud_scoring(spark, f"{tmp_path}/some", root=f"{tmp_path}/b").collect()
    assert len(scored) == 2 and all(r.fraud_score is not None for r in scored)
    assert spark.read.parquet(f"{tmp_path}/b/report").first().area_under_roc is None
