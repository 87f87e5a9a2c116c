"""Fraud scores for payments, learned from earlier ones.

A logistic regression on a few traits of a payment: its type, its amount, and
how it compares with the sender's and the recipient's balance.  Stolen accounts are
emptied, so an amount equal to the whole balance says the most.  The fitted
model is saved, and later payments are scored with the saved one.
"""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.stats import assemble
from strata.plans.payments import payments
from strata.session import work_path


def _traits() -> dict:
    """Numbers that describe a payment; without a balance or amount, 0 stands for it, and no comparison holds."""
    cash_out, transfer = F.col("type") == "CASH_OUT", F.col("type") == "TRANSFER"
    empties = (F.col("amount") == F.col("oldbalanceOrg")) & (F.col("amount") > 0)
    booked = F.col("newbalanceDest") - F.col("oldbalanceDest") == F.col("amount")
    flags = {"cash_out": cash_out, "transfer": transfer, "pays_out": cash_out | transfer, "empties": empties,
             "empties_by_payout": empties & (cash_out | transfer), "overdraws": F.col("amount") > F.col("oldbalanceOrg"),
             "had_nothing": F.col("oldbalanceOrg") == 0, "left_nothing": F.col("newbalanceOrig") == 0, "booked": booked}
    size = lambda c: F.log1p(F.greatest(F.coalesce(F.col(c), F.lit(0.0)), F.lit(0.0)))
    return {**{name: F.coalesce(flag.cast("double"), F.lit(0.0)) for name, flag in flags.items()},
            **{f"log_{c}": size(c) for c in ("amount", "oldbalanceOrg", "oldbalanceDest")}}


def with_traits(df: DataFrame) -> DataFrame:
    """Payments with their traits as a vector column ``features``."""
    traits = {f"_{name}": trait for name, trait in _traits().items()}
    return assemble(df.withColumns(traits), list(traits)).drop(*traits)


def learn_fraud(df: DataFrame, path: str) -> bool:
    """Fit a model to payments with ``isFraud`` and save it; False, and nothing saved, if none or all are fraud."""
    labelled = with_traits(df.filter(F.col("isFraud").isNotNull())).select("features", F.col("isFraud").cast("double"))
    if labelled.agg(F.count_distinct("isFraud")).first()[0] < 2:
        return False
    model = LogisticRegression(labelCol="isFraud", maxIter=50, regParam=1e-4).fit(labelled)
    PipelineModel([model]).write().save(path)
    return True


def score_fraud(df: DataFrame, path: str) -> DataFrame:
    """Add ``fraud_score``, from 0 to 1, by the model saved at ``path``."""
    scored = PipelineModel.load(path).transform(with_traits(df))
    return scored.select(*df.columns, vector_to_array("probability")[1].alias("fraud_score"))


def fraud_scoring(spark: SparkSession, folder: str, last_step: int = 558, root: str | None = None) -> DataFrame:
    """Learn from payments up to ``last_step`` and score the later ones.

    ``root`` gets the ``model``, the ``scores`` and a ``report`` with the number of
    scored payments, the frauds among them and the area under the ROC curve.
    """
    root = root or work_path(spark, "payments_fraud_scoring")
    model, report = os.path.join(root, "model"), os.path.join(root, "report")
    known = payments(spark, folder).filter(F.col("step") <= last_step)
    later = payments(spark, folder).filter(F.col("step") > last_step)
    scored = score_fraud(later, model) if learn_fraud(known, model) else later.withColumn("fraud_score", F.lit(0.0))
    scored.select("step", "type", "amount", "nameOrig", "nameDest", "isFraud", "fraud_score").write.parquet(
        os.path.join(root, "scores"))
    scored = spark.read.parquet(os.path.join(root, "scores"))
    counts = scored.agg(F.count("*").alias("n_scored"), F.count_if(F.col("isFraud") == 1).alias("n_fraud"),
                        F.count_if(F.col("isFraud") == 0).alias("n_honest")).first()
    area = None
    if counts.n_fraud and counts.n_honest:
        judge = BinaryClassificationEvaluator(rawPredictionCol="fraud_score", labelCol="isFraud", numBins=0)
        area = judge.evaluate(scored.filter("isFraud IN (0, 1)").select("fraud_score", F.col("isFraud").cast("double")))
    spark.createDataFrame([(counts.n_scored, counts.n_fraud, area)],
                          "n_scored LONG, n_fraud LONG, area_under_roc DOUBLE").write.parquet(report)
    return scored
