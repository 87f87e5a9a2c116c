"""Green-taxi trip analytics: performance marts, daily extremes, zone cube, top routes,
load activity, histogram, correlation, regression, imputation and a report on monthly files.

Every job reads ``taxi_trips`` from a folder of Parquet tables and returns a
DataFrame.  Filters are written on raw columns (``pickup >= 2021-01-01`` rather
than ``year(pickup) >= 2021``) so they reach the Parquet scan as pushed filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.ml.feature import Imputer

from strata.operators import stats
from strata.operators.relational import cube_counts, top_k, within_period
from strata.sources.tables import define_files_table, read_table

# Sums are taken over decimals so they do not depend on summation order, and
# half-up rounding to 2 places is exact.
EXACT = "decimal(38,12)"

MEASURE_COLUMNS = ["trip_distance", "passenger_count", "fare_amount", "tip_amount", "total_amount"]


def trips(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "taxi_trips")


def performance_summary(df: DataFrame, by: str, by_expr=None) -> DataFrame:
    """Trips with passengers from 2021 on: counts, sums and means rounded to 2 places."""
    grp = (by_expr if by_expr is not None else F.col(by)).alias(by)
    kept = df.filter((F.col("passenger_count") >= 1)
                     & (F.col("lpep_pickup_datetime") >= F.lit("2021-01-01 00:00:00").cast("timestamp_ntz")))
    aggs = [F.count("trip_distance").alias("n_trips")]
    for col, name in [("trip_distance", "distance"), ("passenger_count", "passengers"),
                      ("total_amount", "amount")]:
        exact = F.col(col).cast(EXACT)
        aggs += [F.round(F.sum(exact), 2).cast("double").alias(f"total_{name}"),
                 F.round(F.sum(exact) / F.count(exact), 2).cast("double").alias(f"avg_{name}")]
    return kept.groupBy(grp).agg(*aggs)


def vendor_performance(spark: SparkSession, folder: str) -> DataFrame:
    return performance_summary(trips(spark, folder), "VendorID")


def payment_type_performance(spark: SparkSession, folder: str) -> DataFrame:
    return performance_summary(trips(spark, folder), "payment_type")


def daily_performance(spark: SparkSession, folder: str) -> DataFrame:
    return performance_summary(trips(spark, folder), "pickup_date", F.to_date("lpep_pickup_datetime"))


def monthly_performance(spark: SparkSession, folder: str) -> DataFrame:
    return performance_summary(trips(spark, folder), "pickup_month",
                               F.month("lpep_pickup_datetime").cast("int"))


_PERF = """
SELECT {key} AS {name}, count(trip_distance) AS n_trips,
  round(sum(trip_distance::DECIMAL(38,12)), 2)::DOUBLE AS total_distance,
  round((sum(trip_distance::DECIMAL(38,12)) / count(trip_distance))::DECIMAL(38,8), 2)::DOUBLE AS avg_distance,
  round(sum(passenger_count::DECIMAL(38,12)), 2)::DOUBLE AS total_passengers,
  round((sum(passenger_count::DECIMAL(38,12)) / count(passenger_count))::DECIMAL(38,8), 2)::DOUBLE AS avg_passengers,
  round(sum(total_amount::DECIMAL(38,12)), 2)::DOUBLE AS total_amount,
  round((sum(total_amount::DECIMAL(38,12)) / count(total_amount))::DECIMAL(38,8), 2)::DOUBLE AS avg_amount
FROM taxi_trips
WHERE passenger_count >= 1 AND year(lpep_pickup_datetime) >= 2021
GROUP BY 1
"""
VENDOR_PERFORMANCE_SQL = _PERF.format(key="VendorID", name="VendorID")
PAYMENT_TYPE_PERFORMANCE_SQL = _PERF.format(key="payment_type", name="payment_type")
DAILY_PERFORMANCE_SQL = _PERF.format(key="CAST(lpep_pickup_datetime AS DATE)", name="pickup_date")
MONTHLY_PERFORMANCE_SQL = _PERF.format(key="CAST(month(lpep_pickup_datetime) AS INTEGER)",
                                       name="pickup_month")


def daily_longest_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Trip count and longest distance per pickup day."""
    return trips(spark, folder).groupBy(F.to_date("lpep_pickup_datetime").alias("pickup_date")).agg(
        F.count("*").alias("n_trips"), F.max("trip_distance").alias("max_distance"))


DAILY_LONGEST_TRIP_SQL = """
SELECT CAST(lpep_pickup_datetime AS DATE) AS pickup_date, count(*) AS n_trips,
       max(trip_distance) AS max_distance
FROM taxi_trips GROUP BY 1
"""


def zone_cube(spark: SparkSession, folder: str, start: str = "2021-01-01 00:00:00",
              end: str = "2022-01-01 00:00:00") -> DataFrame:
    """Trip counts for every grouping set of (pickup zone, drop-off zone) inside [start, end)."""
    lo, hi = F.lit(start).cast("timestamp_ntz"), F.lit(end).cast("timestamp_ntz")
    inside = within_period(trips(spark, folder), ["lpep_pickup_datetime", "lpep_dropoff_datetime"], lo, hi)
    return cube_counts(inside, ["PULocationID", "DOLocationID"], "n_trips")


ZONE_CUBE_SQL = """
SELECT PULocationID, DOLocationID, CAST(GROUPING(PULocationID, DOLocationID) AS INTEGER) AS grouping_id,
       count(*) AS n_trips
FROM taxi_trips
WHERE lpep_pickup_datetime >= TIMESTAMP '2021-01-01' AND lpep_pickup_datetime < TIMESTAMP '2022-01-01'
  AND lpep_dropoff_datetime >= TIMESTAMP '2021-01-01' AND lpep_dropoff_datetime < TIMESTAMP '2022-01-01'
GROUP BY CUBE (PULocationID, DOLocationID)
"""


def top_routes(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k most frequent (pickup, drop-off) zone pairs, ties by zone ids."""
    counts = trips(spark, folder).groupBy("PULocationID", "DOLocationID").agg(F.count("*").alias("n_trips"))
    ranked = top_k(counts, [F.desc("n_trips"), F.asc("PULocationID"), F.asc("DOLocationID")], k)
    return ranked.select("rank", "PULocationID", "DOLocationID", "n_trips")


TOP_ROUTES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n_trips DESC, PULocationID, DOLocationID) AS INTEGER) AS rank,
       PULocationID, DOLocationID, n_trips
FROM (SELECT PULocationID, DOLocationID, count(*) AS n_trips FROM taxi_trips GROUP BY 1, 2)
QUALIFY rank <= 10
"""


def load_activity(df: DataFrame, ts: str) -> DataFrame:
    """Row count, latest time and rows at it, in its week (Sunday start, within the year), in its month."""
    latest = df.agg(F.max(ts).alias("latest"))
    day = F.to_date(F.col("latest"))
    sunday = F.date_sub(day, F.dayofweek(day) - 1)
    week_start = F.greatest(sunday, F.trunc(day, "year"))
    week_end = F.least(F.date_add(sunday, 6), F.last_day(F.make_date(F.year(day), F.lit(12), F.lit(1))))
    bounds = latest.select("latest", week_start.alias("_ws"), week_end.alias("_we"),
                           F.trunc(day, "month").alias("_ms"))
    joined = df.select(ts).crossJoin(F.broadcast(bounds))
    d = F.to_date(F.col(ts))
    return joined.groupBy("latest").agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.col(ts) == F.col("latest")).alias("n_at_latest"),
        F.count_if((d >= F.col("_ws")) & (d <= F.col("_we"))).alias("n_latest_week"),
        F.count_if(F.trunc(d, "month") == F.col("_ms")).alias("n_latest_month"),
    ).select("n_rows", "latest", "n_at_latest", "n_latest_week", "n_latest_month")


def taxi_load_activity(spark: SparkSession, folder: str) -> DataFrame:
    return load_activity(trips(spark, folder), "lpep_pickup_datetime")


LOAD_ACTIVITY_SQL = """
WITH t AS (SELECT max(lpep_pickup_datetime) AS latest FROM taxi_trips),
b AS (SELECT latest, CAST(latest AS DATE) AS d,
        greatest(CAST(latest AS DATE) - CAST(dayofweek(latest) AS INTEGER), date_trunc('year', latest)::DATE) AS ws,
        least(CAST(latest AS DATE) - CAST(dayofweek(latest) AS INTEGER) + 6,
              make_date(year(latest), 12, 31)) AS we
      FROM t)
SELECT count(*) AS n_rows, b.latest,
  count(*) FILTER (WHERE lpep_pickup_datetime = b.latest) AS n_at_latest,
  count(*) FILTER (WHERE CAST(lpep_pickup_datetime AS DATE) BETWEEN b.ws AND b.we) AS n_latest_week,
  count(*) FILTER (WHERE date_trunc('month', lpep_pickup_datetime) = date_trunc('month', b.latest)) AS n_latest_month
FROM taxi_trips, b GROUP BY b.latest
"""


def distance_histogram(spark: SparkSession, folder: str, bins: int = 20) -> DataFrame:
    return stats.histogram(trips(spark, folder), "trip_distance", bins)


DISTANCE_HISTOGRAM_SQL = """
WITH v AS (SELECT trip_distance AS x FROM taxi_trips WHERE trip_distance IS NOT NULL),
b AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 20.0 AS w FROM v),
c AS (SELECT CAST(least(coalesce(floor((x - lo) / nullif(w, 0)), 0), 19) AS INTEGER) AS bin, count(*) AS n
      FROM v, b GROUP BY 1)
SELECT CAST(g.i AS INTEGER) AS bin, b.lo + g.i * b.w AS lo, b.lo + (g.i + 1) * b.w AS hi,
       coalesce(c.n, 0) AS n
FROM range(20) g(i) CROSS JOIN b LEFT JOIN c ON c.bin = g.i
"""


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return stats.correlation_matrix(trips(spark, folder), MEASURE_COLUMNS)


def fare_regression(spark: SparkSession, folder: str) -> DataFrame:
    """OLS of total_amount on trip_distance and passenger_count, with in-sample errors."""
    return stats.linear_regression(trips(spark, folder), ["trip_distance", "passenger_count"], "total_amount")


def passenger_imputation(spark: SparkSession, folder: str) -> DataFrame:
    """passenger_count_imputed: the value, or the column median when missing."""
    df = trips(spark, folder)
    imputer = Imputer(strategy="median", inputCols=["passenger_count"],
                      outputCols=["passenger_count_imputed"], relativeError=0.001)
    return imputer.fit(df).transform(df)


def monthly_file_report(spark: SparkSession, pattern: str, table: str = "monthly_trips") -> DataFrame:
    """What each month holds, for trip files in one folder per month; defines ``table`` over all that match."""
    define_files_table(spark, table, pattern, "source_month")
    return spark.table(table).groupBy("source_month").agg(
        F.count("*").alias("n_trips"), F.min("lpep_pickup_datetime").alias("first_pickup"),
        F.max("lpep_pickup_datetime").alias("last_pickup"), F.sum(F.col("total_amount").cast(EXACT)).cast("double")
        .alias("total_amount"))
