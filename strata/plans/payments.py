"""Mobile-money payment log: ingestion with event time, nesting, fraud rates,
amount bins and outliers, and collinearity screening.

One recipient takes about a tenth of all rows and amounts are heavy-tailed,
so per-key work is done with partially aggregated group-bys and the exact
quantiles of :mod:`strata.operators.ranking`, never with per-key windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.dates import step_to_time
from strata.functions.numeric import exact_sum, pct
from strata.operators import stats
from strata.operators.ranking import exact_quantiles
from strata.operators.relational import top_k, with_scalar
from strata.session import work_path
from strata.sources.files import write_partitioned
from strata.sources.tables import read_table

BALANCE_COLUMNS = ["amount", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest"]
INPUT_COLUMNS = ["step", "type", "amount", "nameOrig", "oldbalanceOrg", "newbalanceOrig", "nameDest",
                 "oldbalanceDest", "newbalanceDest", "isFraud", "isFlaggedFraud"]


def payments(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "payments")


def with_event_time(df: DataFrame, origin: str = "2023-01-01") -> DataFrame:
    """event_date, hour_of_day and event_ts from the hour counter, plus balance deltas."""
    t = step_to_time(F.col("step"), origin, jitter_key=[F.col(c) for c in INPUT_COLUMNS])
    return df.select(
        *INPUT_COLUMNS,
        t["event_date"].alias("event_date"), t["hour_of_day"].alias("hour_of_day"),
        t["event_ts"].alias("event_ts"),
        F.round(F.col("oldbalanceOrg") - F.col("newbalanceOrig"), 2).alias("orig_delta"),
        F.round(F.col("oldbalanceDest") - F.col("newbalanceDest"), 2).alias("dest_delta"),
    )


def ingest(spark: SparkSession, folder: str, origin: str = "2023-01-01",
           target: str | None = None) -> DataFrame:
    """Typed payments with event time, written partitioned by event_date.

    Only the partitions present in this batch are replaced in ``target``; the
    result is read back from the written table.
    """
    target = target or work_path(spark, "payments_ingest")
    typed = with_event_time(payments(spark, folder), origin)
    write_partitioned(typed, target, ["event_date"])
    back = spark.read.parquet(target)
    return back.select(*INPUT_COLUMNS, F.col("event_date").cast("date"), "hour_of_day", "event_ts",
                       "orig_delta", "dest_delta")


INGEST_SQL = """
SELECT step, type, amount, nameOrig, oldbalanceOrg, newbalanceOrig, nameDest, oldbalanceDest,
       newbalanceDest, isFraud, isFlaggedFraud,
       CAST(DATE '2023-01-01' + CAST(round_even(step / 24.0, 0) AS INTEGER) AS DATE) AS event_date,
       CAST(step % 24 AS INTEGER) AS hour_of_day,
       round(oldbalanceOrg - newbalanceOrig, 2) AS orig_delta,
       round(oldbalanceDest - newbalanceDest, 2) AS dest_delta
FROM payments
"""


def nested_by_step(spark: SparkSession, folder: str) -> DataFrame:
    """Per step, per type, the ordered list of transactions and their totals."""
    df = payments(spark, folder)
    txn = F.struct("nameOrig", "nameDest", "amount", "isFraud")
    by_type = df.groupBy("step", "type").agg(
        F.count("*").alias("n_txns"), exact_sum("amount").alias("amount_sum"),
        F.sort_array(F.collect_list(txn)).alias("txns"))
    return by_type.groupBy("step").agg(
        F.sum("n_txns").cast("long").alias("n_txns"),
        F.sort_array(F.collect_list(F.struct("type", "n_txns", "amount_sum", "txns"))).alias("by_type"))


def fraud_rate_by_type(spark: SparkSession, folder: str) -> DataFrame:
    df = payments(spark, folder)
    fraud = F.col("isFraud") == 1
    out = df.groupBy("type").agg(
        F.count("*").alias("n_txns"),
        F.count_if(fraud).alias("n_fraud"),
        exact_sum(F.when(fraud, F.col("amount"))).alias("_fraud_amount"),
        exact_sum("amount").alias("_amount"),
        F.count_if(F.col("isFlaggedFraud") == 1).alias("n_flagged"))
    return out.select(
        "type", "n_txns", "n_fraud", pct(F.col("n_fraud"), F.col("n_txns")).alias("fraud_rate_pct"),
        F.coalesce(pct(F.coalesce("_fraud_amount", F.lit(0.0)), F.col("_amount")), F.lit(0.0))
        .alias("fraud_amount_pct"),
        "n_flagged")


FRAUD_RATE_BY_TYPE_SQL = """
SELECT type, count(*) AS n_txns, count(*) FILTER (WHERE isFraud = 1) AS n_fraud,
  100.0 * count(*) FILTER (WHERE isFraud = 1) / count(*) AS fraud_rate_pct,
  coalesce(100.0 * coalesce(sum(amount) FILTER (WHERE isFraud = 1), 0) / nullif(sum(amount), 0), 0)
    AS fraud_amount_pct,
  count(*) FILTER (WHERE isFlaggedFraud = 1) AS n_flagged
FROM payments GROUP BY type
"""


def fraud_rate_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    df = payments(spark, folder)
    fraud = F.col("isFraud") == 1
    out = df.groupBy((F.col("step") % 24).cast("int").alias("hour_of_day")).agg(
        F.count("*").alias("n_txns"), F.count_if(fraud).alias("n_fraud"),
        exact_sum(F.when(fraud, F.col("amount"))).alias("fraud_amount"))
    return out.select("hour_of_day", "n_txns", "n_fraud",
                      F.coalesce(pct(F.col("n_fraud"), F.col("n_txns")), F.lit(0.0)).alias("fraud_rate_pct"),
                      F.coalesce("fraud_amount", F.lit(0.0)).alias("fraud_amount"))


FRAUD_RATE_BY_HOUR_SQL = """
SELECT CAST(step % 24 AS INTEGER) AS hour_of_day, count(*) AS n_txns,
  count(*) FILTER (WHERE isFraud = 1) AS n_fraud,
  100.0 * count(*) FILTER (WHERE isFraud = 1) / count(*) AS fraud_rate_pct,
  coalesce(sum(amount) FILTER (WHERE isFraud = 1), 0) AS fraud_amount
FROM payments GROUP BY 1
"""


def amount_quartile_bins(spark: SparkSession, folder: str) -> DataFrame:
    """Low / Mid / High / Very High bins at the amount quartiles, right-closed from 0."""
    df = payments(spark, folder)
    q = exact_quantiles(df, [], "amount", {"p25": 0.25, "p50": 0.5, "p75": 0.75})
    edges = with_scalar(q, df.agg(F.max("amount").alias("pmax")))
    a = F.col("amount")

    def bin_of(name, lo, hi):
        return F.struct(F.lit(name).alias("bin"), lo.cast("double").alias("lo"), hi.alias("hi"))

    binned = with_scalar(df.select("amount", "isFraud"), edges).select(
        "amount", "isFraud",
        F.when((a >= 0) & (a <= F.col("p25")), bin_of("Low", F.lit(0.0), F.col("p25")))
        .when((a > F.col("p25")) & (a <= F.col("p50")), bin_of("Mid", F.col("p25"), F.col("p50")))
        .when((a > F.col("p50")) & (a <= F.col("p75")), bin_of("High", F.col("p50"), F.col("p75")))
        .when((a > F.col("p75")) & (a <= F.col("pmax")), bin_of("Very High", F.col("p75"), F.col("pmax")))
        .alias("_b"))
    return binned.filter(F.col("_b").isNotNull()).groupBy(
        F.col("_b.bin").alias("bin"), F.col("_b.lo").alias("lower_edge"), F.col("_b.hi").alias("upper_edge")
    ).agg(F.count("*").alias("n_txns"), F.min("amount").alias("min_amount"),
          F.max("amount").alias("max_amount"), exact_sum("amount").alias("sum_amount"),
          pct(F.count_if(F.col("isFraud") == 1), F.count("*")).alias("fraud_rate_pct"))


AMOUNT_QUARTILE_BINS_SQL = """
WITH q AS (SELECT quantile_cont(amount, 0.25) AS p25, quantile_cont(amount, 0.5) AS p50,
                  quantile_cont(amount, 0.75) AS p75, max(amount) AS pmax FROM payments),
b AS (SELECT amount, isFraud,
        CASE WHEN amount >= 0 AND amount <= p25 THEN 'Low' WHEN amount > p25 AND amount <= p50 THEN 'Mid'
             WHEN amount > p50 AND amount <= p75 THEN 'High' WHEN amount > p75 AND amount <= pmax THEN 'Very High'
        END AS bin,
        CASE WHEN amount >= 0 AND amount <= p25 THEN 0.0 WHEN amount > p25 AND amount <= p50 THEN p25
             WHEN amount > p50 AND amount <= p75 THEN p50 ELSE p75 END AS lower_edge,
        CASE WHEN amount >= 0 AND amount <= p25 THEN p25 WHEN amount > p25 AND amount <= p50 THEN p50
             WHEN amount > p50 AND amount <= p75 THEN p75 ELSE pmax END AS upper_edge
      FROM payments, q)
SELECT bin, lower_edge, upper_edge, count(*) AS n_txns, min(amount) AS min_amount, max(amount) AS max_amount,
       sum(amount) AS sum_amount, 100.0 * count(*) FILTER (WHERE isFraud = 1) / count(*) AS fraud_rate_pct
FROM b WHERE bin IS NOT NULL GROUP BY 1, 2, 3
"""


def amount_iqr_outliers(spark: SparkSession, folder: str) -> DataFrame:
    return stats.iqr_outliers(payments(spark, folder), ["type"], "amount", count_name="n_txns")


AMOUNT_IQR_OUTLIERS_SQL = """
WITH f AS (SELECT type, quantile_cont(amount, 0.25) AS q1, quantile_cont(amount, 0.75) AS q3
           FROM payments GROUP BY type)
SELECT f.type, q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence,
  count(*) FILTER (WHERE amount < q1 - 1.5 * (q3 - q1) OR amount > q3 + 1.5 * (q3 - q1)) AS n_outliers,
  count(*) AS n_txns,
  100.0 * count(*) FILTER (WHERE amount < q1 - 1.5 * (q3 - q1) OR amount > q3 + 1.5 * (q3 - q1)) / count(*)
    AS outlier_pct
FROM payments p JOIN f ON p.type = f.type GROUP BY f.type, q1, q3
"""


def amount_zscore_outliers(spark: SparkSession, folder: str) -> DataFrame:
    return stats.zscore_outliers(payments(spark, folder), ["type"], "amount")


AMOUNT_ZSCORE_OUTLIERS_SQL = """
WITH m AS (SELECT type, count(*) AS n_txns, avg(amount) AS mean_amount,
                  CASE WHEN count(*) > 1 THEN stddev_samp(amount) END AS sd_amount FROM payments GROUP BY type)
SELECT m.type, n_txns, mean_amount, sd_amount,
  count(*) FILTER (WHERE sd_amount > 0 AND abs(amount - mean_amount) / sd_amount > 3) AS n_outliers
FROM payments p JOIN m ON p.type = m.type GROUP BY m.type, n_txns, mean_amount, sd_amount
"""


def correlated_columns(spark: SparkSession, folder: str) -> DataFrame:
    return stats.correlated_columns(payments(spark, folder), BALANCE_COLUMNS, 0.7)


def vif_pruning(spark: SparkSession, folder: str) -> DataFrame:
    return stats.prune_by_vif(payments(spark, folder), BALANCE_COLUMNS, 10.0)


def top_fraud_recipients(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    fraud = payments(spark, folder).filter(F.col("isFraud") == 1)
    per = fraud.groupBy("nameDest").agg(exact_sum("amount").alias("fraud_amount"),
                                         F.count("*").alias("n_fraud"))
    return top_k(per, [F.desc("fraud_amount"), F.asc("nameDest")], k).select(
        "rank", "nameDest", "fraud_amount", "n_fraud")


TOP_FRAUD_RECIPIENTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY fraud_amount DESC, nameDest) AS INTEGER) AS rank, nameDest,
       fraud_amount, n_fraud
FROM (SELECT nameDest, sum(amount) AS fraud_amount, count(*) AS n_fraud FROM payments
      WHERE isFraud = 1 GROUP BY nameDest)
QUALIFY rank <= 10
"""


def pass_through_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts that receive transfers and also cash out, with counts and sums of both sides.

    A payment counts for one account at most, by its type, so the two sets of
    accounts meet in a single aggregation instead of a join.
    """
    received, cashed = F.col("type") == "TRANSFER", F.col("type") == "CASH_OUT"
    sides = payments(spark, folder).filter(received | cashed).select(
        F.when(received, F.col("nameDest")).otherwise(F.col("nameOrig")).alias("account"), "type", "amount", "isFraud")
    return (sides.filter(F.col("account").isNotNull()).groupBy("account")
            .agg(F.count_if(received).alias("n_received"), exact_sum(F.when(received, F.col("amount"))).alias("amount_received"),
                 F.count_if(cashed).alias("n_cashed_out"), exact_sum(F.when(cashed, F.col("amount"))).alias("amount_cashed_out"),
                 F.count_if(F.col("isFraud") == 1).alias("n_fraud"))
            .filter("n_received > 0 AND n_cashed_out > 0"))


PASS_THROUGH_ACCOUNTS_SQL = """
WITH r AS (SELECT nameDest AS account, count(*) AS n_received, sum(amount) AS amount_received,
                  count(*) FILTER (WHERE isFraud = 1) AS f FROM payments WHERE type = 'TRANSFER' GROUP BY 1),
c AS (SELECT nameOrig AS account, count(*) AS n_cashed_out, sum(amount) AS amount_cashed_out,
             count(*) FILTER (WHERE isFraud = 1) AS f FROM payments WHERE type = 'CASH_OUT' GROUP BY 1)
SELECT account, n_received, amount_received, n_cashed_out, amount_cashed_out, r.f + c.f AS n_fraud
FROM r JOIN c USING (account)
"""
