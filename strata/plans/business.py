"""Card transactions against merchants: decoding with quarantine, RFM, JSON
children, contact directory, surrogate keys, data tests and a file-backed
topic round trip.

Business 7 takes about a tenth of transactions; per-business and per-card
work is partially aggregated before any shuffle.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.dates import parse_timestamp
from strata.functions.hashing import md5_text, surrogate_key
from strata.operators.quality import (Check, check_accepted_values, check_not_null, check_relationships, check_unique,
                                      run_checks)
from strata.operators.relational import with_scalar
from strata.plans.customers import current_customers
from strata.session import work_path
from strata.sources.tables import read_table

ACCEPTED_GENRES = ["Retail", "Food", "Travel", "Games", "Books", "Fitness", "Music"]
TXN_SCHEMA = "business_id INT, email_address STRING, card_number BIGINT, timestamp STRING, amount DECIMAL(12,2)"


def txns(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "business_txns")


def decode_txns(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(readable, quarantine): rows with a 'yyyy-MM-dd HH:mm:ss' time, and the raw rest."""
    timed = df.withColumn("event_time", parse_timestamp("timestamp"))
    good = timed.filter(F.col("event_time").isNotNull()).select(
        "business_id", "email_address", F.lower(F.trim("email_address")).alias("email_norm"),
        "card_number", "amount", "event_time")
    bad = timed.filter(F.col("event_time").isNull()).drop("event_time") \
        .withColumn("reason", F.lit("unreadable timestamp"))
    return good, bad


def txn_decode(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    target = target or work_path(spark, "business_txn_decode")
    good, bad = decode_txns(txns(spark, folder))
    bad.write.mode("overwrite").parquet(os.path.join(target, "quarantine"))
    good.write.mode("overwrite").parquet(os.path.join(target, "decoded"))
    return spark.read.parquet(os.path.join(target, "decoded"))


_READABLE_SQL = ("CASE WHEN regexp_full_match(trim(timestamp), '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}') "
                 "THEN try_strptime(trim(timestamp), '%Y-%m-%d %H:%M:%S') END")
TXN_DECODE_SQL = f"""
SELECT * FROM (
  SELECT business_id, email_address, lower(trim(email_address)) AS email_norm, card_number, amount,
         {_READABLE_SQL} AS event_time FROM business_txns)
WHERE event_time IS NOT NULL
"""


def txn_rfm(spark: SparkSession, folder: str) -> DataFrame:
    """Recency (days to the overall latest), frequency and monetary value per card."""
    good, _ = decode_txns(txns(spark, folder))
    good = good.filter(F.col("amount").isNotNull())
    anchor = good.agg(F.to_date(F.max("event_time")).alias("_anchor"))
    per = good.groupBy("card_number").agg(F.to_date(F.max("event_time")).alias("_last"),
                                          F.count("*").alias("frequency"), F.sum("amount").alias("monetary"))
    return with_scalar(per, anchor).select(
        "card_number", F.datediff("_anchor", "_last").cast("int").alias("recency_days"), "frequency",
        F.col("monetary").cast("decimal(22,2)").alias("monetary"))


TXN_RFM_SQL = f"""
WITH g AS (SELECT card_number, amount, {_READABLE_SQL} AS t FROM business_txns),
k AS (SELECT * FROM g WHERE t IS NOT NULL AND amount IS NOT NULL)
SELECT card_number, CAST(date_diff('day', CAST(max(t) AS DATE), (SELECT CAST(max(t) AS DATE) FROM k)) AS INTEGER)
         AS recency_days, count(*) AS frequency, CAST(sum(amount) AS DECIMAL(22,2)) AS monetary
FROM k GROUP BY card_number
"""


def children_as_json(parent: DataFrame, child: DataFrame, key: str, fields: list[str], order: list[str],
                     name: str) -> DataFrame:
    """Each parent with its children as a JSON array (NULL when none) and their count.

    Children are aggregated per key before the join, so the join is one row per key.
    """
    ordered = F.array_sort(F.collect_list(F.struct(*order, *[f for f in fields if f not in order])))
    kids = child.groupBy(key).agg(F.count("*").alias("_n"), ordered.alias("_kids"))
    shaped = F.to_json(F.transform("_kids", lambda k: F.struct(*[k[f].alias(f) for f in fields])), {"ignoreNullFields": "false"})
    return parent.join(kids, key, "left").select(
        *parent.columns, F.coalesce("_n", F.lit(0)).cast("long").alias(f"n_{name}"),
        shaped.alias(f"{name}_json"))


def business_with_txn_json(spark: SparkSession, folder: str) -> DataFrame:
    parents = read_table(spark, folder, "businesses").select("business_id", "title")
    return children_as_json(parents, txns(spark, folder), "business_id", ["card_number", "amount", "timestamp"],
                            ["card_number", "timestamp", "amount"], "txns")


def contact_directory(spark: SparkSession, folder: str) -> DataFrame:
    """Customer and transaction emails (trimmed, lower case) tagged by origin, with in_both."""
    cust = current_customers(read_table(spark, folder, "customer_cdc")).select(
        F.lower(F.trim("email")).alias("email"), F.lit("customer").alias("origin"))
    txn = txns(spark, folder).select(F.lower(F.trim("email_address")).alias("email"), F.lit("txn").alias("origin"))
    both = cust.unionByName(txn).filter(F.col("email").isNotNull()).distinct()
    origins = both.groupBy("email").agg((F.count("*") > 1).alias("in_both"))
    return both.join(origins, "email", "inner").select("email", "origin", "in_both")


CONTACT_DIRECTORY_SQL = """
WITH ev AS (SELECT * FROM (SELECT DISTINCT lsn, op, after, CASE WHEN op = 'd' THEN before.id ELSE after.id END AS id
            FROM customer_cdc) WHERE id IS NOT NULL),
cur AS (SELECT after.email AS email FROM ev QUALIFY row_number() OVER (PARTITION BY id ORDER BY lsn DESC) = 1
        AND op <> 'd'),
u AS (SELECT DISTINCT email, origin FROM (
        SELECT lower(trim(email)) AS email, 'customer' AS origin FROM cur
        UNION ALL SELECT lower(trim(email_address)), 'txn' FROM business_txns) WHERE email IS NOT NULL)
SELECT email, origin, count(*) OVER (PARTITION BY email) > 1 AS in_both FROM u
"""


def txn_surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    df = txns(spark, folder)
    return df.select(surrogate_key(["business_id", "card_number", "timestamp", "amount"]).alias("txn_key"),
                     md5_text("email_address").alias("email_hash"), "business_id", "card_number")


TXN_SURROGATE_KEYS_SQL = """
SELECT md5(coalesce(CAST(business_id AS VARCHAR), '') || '|' || coalesce(CAST(card_number AS VARCHAR), '') || '|' ||
           coalesce(timestamp, '') || '|' || coalesce(CAST(amount AS VARCHAR), '')) AS txn_key,
       md5(email_address) AS email_hash, business_id, card_number
FROM business_txns
"""


def txn_data_tests(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """unique, not-null, accepted-values and relationship tests with stored failures."""
    store = store or work_path(spark, "txn_data_tests")
    biz, tx = read_table(spark, folder, "businesses"), txns(spark, folder)
    checks = [
        Check("businesses_id_unique", check_unique(biz, "business_id")),
        Check("txn_email_not_null", check_not_null(tx, "email_address")),
        Check("genre_accepted", check_accepted_values(biz, "genre", ACCEPTED_GENRES), measure="sum(n_records)"),
        Check("txn_business_exists", check_relationships(tx, "business_id", biz, "business_id")),
    ]
    return run_checks(spark, checks, store_failures=store)


TXN_DATA_TESTS_SQL = """
SELECT 'businesses_id_unique' AS test_name,
       (SELECT count(*) FROM (SELECT business_id FROM businesses WHERE business_id IS NOT NULL
                              GROUP BY 1 HAVING count(*) > 1)) AS failures
UNION ALL SELECT 'txn_email_not_null', (SELECT count(*) FROM business_txns WHERE email_address IS NULL)
UNION ALL SELECT 'genre_accepted', (SELECT count(*) FROM businesses WHERE genre IS NOT NULL AND genre NOT IN
                                   ('Retail', 'Food', 'Travel', 'Games', 'Books', 'Fitness', 'Music'))
UNION ALL SELECT 'txn_business_exists', (SELECT count(*) FROM business_txns t WHERE business_id IS NOT NULL
                                        AND NOT EXISTS (SELECT 1 FROM businesses b WHERE b.business_id = t.business_id))
"""
