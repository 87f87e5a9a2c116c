"""App and store ratings: channel shares, leaderboard, event-time buckets,
medians by club status, the status when rating, source freshness, the density
of stars and a log of all customer activity.

Ratings repeat (same rating_id means the same row); each query states
whether it counts repeats.  User 1 writes about a tenth of all ratings, so
per-user work is a partially aggregated count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.dates import epoch_millis_to_ts
from strata.operators import stats
from strata.operators.asof import as_of
from strata.operators.quality import freshness
from strata.operators.ranking import exact_quantiles
from strata.operators.relational import join_null_safe, top_k, union_superset, value_counts
from strata.plans.customers import current_customers
from strata.sources.tables import read_table


def raw_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ratings")


def distinct_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """One row per rating_id (rows with the same id are copies)."""
    return raw_ratings(spark, folder).dropDuplicates(["rating_id"])


def channel_shares(spark: SparkSession, folder: str) -> DataFrame:
    """How many ratings come from each channel, as number, share and percentage."""
    shares = value_counts(distinct_ratings(spark, folder), "channel")
    return shares.withColumn("pct", F.round(100 * F.col("share"), 2))


CHANNEL_SHARES_SQL = """
WITH d AS (SELECT DISTINCT * FROM ratings)
SELECT channel, count(*) AS n, count(*) / (SELECT count(*) FROM d) AS share,
       round(100.0 * count(*) / (SELECT count(*) FROM d), 2) AS pct
FROM d GROUP BY channel
"""


def top_raters(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    per = distinct_ratings(spark, folder).filter(F.col("user_id").isNotNull()) \
        .groupBy("user_id").agg(F.count("*").alias("n_ratings"))
    return top_k(per, [F.desc("n_ratings"), F.asc("user_id")], k).select("rank", "user_id", "n_ratings")


TOP_RATERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n_ratings DESC, user_id) AS INTEGER) AS rank, user_id, n_ratings
FROM (SELECT user_id, count(*) AS n_ratings FROM (SELECT DISTINCT * FROM ratings)
      WHERE user_id IS NOT NULL GROUP BY 1)
QUALIFY rank <= 5
"""


def with_bucket(df: DataFrame, ts: str, size_minutes: int) -> DataFrame:
    """Tumbling event-time buckets aligned to 1970-01-01 00:00: bucket_start, bucket_end."""
    w = F.window(F.col(ts), f"{size_minutes} minutes")
    return df.withColumn("_w", w).withColumn("bucket_start", F.col("_w.start").cast("timestamp_ntz")) \
        .withColumn("bucket_end", F.col("_w.end").cast("timestamp_ntz")).drop("_w")


def windowed_counts(df: DataFrame, ts: str, size_minutes: int, by: str) -> DataFrame:
    """Row counts per (bucket, ``by``); usable on a batch or a streaming DataFrame."""
    return with_bucket(df, ts, size_minutes).groupBy("bucket_start", "bucket_end", by).agg(
        F.count("*").alias("n_ratings"))


def ratings_windowed_counts(spark: SparkSession, folder: str, size: int = 60) -> DataFrame:
    return windowed_counts(distinct_ratings(spark, folder), "rating_time", size, "channel").select(
        "bucket_start", "bucket_end", "channel", "n_ratings")


WINDOWED_COUNTS_SQL = """
SELECT time_bucket(INTERVAL 60 MINUTE, rating_time) AS bucket_start,
       time_bucket(INTERVAL 60 MINUTE, rating_time) + INTERVAL 60 MINUTE AS bucket_end, channel,
       count(*) AS n_ratings
FROM (SELECT DISTINCT * FROM ratings) GROUP BY 1, 2, 3
"""


def windowed_median_stars(spark: SparkSession, folder: str, size: int = 60) -> DataFrame:
    """Exact median stars per (bucket, current club status), unmatched users under NULL."""
    rated = distinct_ratings(spark, folder).filter(F.col("stars").isNotNull())
    status = current_customers(read_table(spark, folder, "customer_cdc")).select(
        F.col("id").alias("user_id"), "club_status")
    joined = join_null_safe(with_bucket(rated, "rating_time", size), status, ["user_id"], "left")
    med = exact_quantiles(joined, ["bucket_start", "club_status"], "stars", {"median_stars": 0.5})
    return med.select("bucket_start", "club_status", "median_stars", F.col("n").alias("n_ratings"))


def source_freshness(spark: SparkSession, folder: str, as_of: str = "2024-04-01 00:00:00",
                     warn_after_seconds: float = 12 * 3600, error_after_seconds: float = 24 * 3600,
                     where: str | None = None) -> DataFrame:
    df = raw_ratings(spark, folder)
    if where:
        df = df.filter(where)
    return freshness(df, "rating_time", as_of, warn_after_seconds, error_after_seconds)


FRESHNESS_SQL = """
SELECT max(rating_time) AS max_loaded_at,
  epoch(TIMESTAMP '2024-04-01 00:00:00') - epoch(max(rating_time)) AS age_seconds,
  CASE WHEN max(rating_time) IS NULL THEN 'error'
       WHEN epoch(TIMESTAMP '2024-04-01 00:00:00') - epoch(max(rating_time)) > 86400 THEN 'error'
       WHEN epoch(TIMESTAMP '2024-04-01 00:00:00') - epoch(max(rating_time)) > 43200 THEN 'warn'
       ELSE 'pass' END AS status
FROM ratings
"""


def stars_density(spark: SparkSession, folder: str, points: int = 100) -> DataFrame:
    return stats.kde(distinct_ratings(spark, folder), "stars", points)


def _status_changes(spark: SparkSession, folder: str) -> DataFrame:
    """(``id``, ``lsn``, ``op``, ``changed_at``, ``club_status``, ``email``) of every change event, repeats included."""
    deleted = F.col("op") == "d"
    return read_table(spark, folder, "customer_cdc").select(
        F.when(deleted, F.col("before.id")).otherwise(F.col("after.id")).alias("id"), "lsn", "op",
        epoch_millis_to_ts("ts_ms").alias("changed_at"),
        *[F.when(~deleted, F.col(f"after.{c}")).alias(c) for c in ("club_status", "email")])


def ratings_at_time_status(spark: SparkSession, folder: str) -> DataFrame:
    """Each rating with the club status that its customer had when rating, and the one of today.

    The feed's log position tells which of two changes is newer, also when their event times say otherwise.
    """
    rated = distinct_ratings(spark, folder).select("rating_id", "user_id", "rating_time", "stars")
    changes = _status_changes(spark, folder).filter(F.col("id").isNotNull())
    found = as_of(rated, "user_id", "rating_time", changes, "id", "changed_at", "lsn", ["op", "club_status"])
    return found.select(*rated.columns, F.col("then.club_status").alias("status_then"),
                        F.coalesce(F.col("then.op") != "d", F.lit(False)).alias("known_then"),
                        F.col("now.club_status").alias("status_now"))


_CHANGES_SQL = """
SELECT DISTINCT lsn, op, CAST(make_timestamp(ts_ms * 1000) AS TIMESTAMP) AS changed_at,
       CASE WHEN op = 'd' THEN before.id ELSE after.id END AS id, CASE WHEN op <> 'd' THEN after.club_status END AS status,
       CASE WHEN op <> 'd' THEN after.email END AS email FROM customer_cdc
"""
RATINGS_AT_TIME_STATUS_SQL = f"""
WITH r AS (SELECT DISTINCT rating_id, user_id, rating_time, stars FROM ratings), c AS ({_CHANGES_SQL}),
t AS (SELECT rating_id, arg_max({{'op': op, 'status': status}}, lsn) AS e FROM r JOIN c ON id = user_id
      AND changed_at <= rating_time GROUP BY 1),
n AS (SELECT id, arg_max({{'status': status}}, lsn) AS e FROM c GROUP BY 1)
SELECT r.*, t.e.status AS status_then, coalesce(t.e.op <> 'd', false) AS known_then, n.e.status AS status_now
FROM r LEFT JOIN t ON r.rating_id = t.rating_id LEFT JOIN n ON id = user_id
"""


def customer_activity_log(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings and account changes of all customers in one log, with the columns of both."""
    rated = distinct_ratings(spark, folder).select(
        F.lit("rating").alias("kind"), F.col("rating_id").alias("entry_id"), F.col("user_id").alias("customer_id"),
        F.col("rating_time").alias("happened_at"), "stars", "channel", "message")
    changed = _status_changes(spark, folder).dropDuplicates(["lsn"]).select(
        F.lit("change").alias("kind"), F.col("lsn").alias("entry_id"), F.col("id").alias("customer_id"),
        F.col("changed_at").alias("happened_at"), "op", "club_status", "email")
    return union_superset([rated, changed])


CUSTOMER_ACTIVITY_LOG_SQL = f"""
SELECT 'rating' AS kind, rating_id AS entry_id, user_id AS customer_id, rating_time AS happened_at, stars, channel,
       message, NULL AS op, NULL AS club_status, NULL AS email FROM (SELECT DISTINCT * FROM ratings)
UNION ALL SELECT 'change', lsn, id, changed_at, NULL, NULL, NULL, op, status, email FROM ({_CHANGES_SQL})
"""
