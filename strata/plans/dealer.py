"""Motorcycle dealer sales: cleaning, price deviation, outliers, resampling,
star schema, repeat purchases, model lists, pivots, trailing metrics, holidays,
prices on stored quote pages.

Exact repeated rows (same sale_id) are copies and count once.  One dealer
holds about 30% of sales; per-dealer work is partially aggregated.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.dates import date_key, week_ending_monday
from strata.functions.html import html_value
from strata.functions.numeric import exact_sum, pct
from strata.functions.strings import name_case
from strata.operators import stats
from strata.operators.relational import sequential_key, with_scalar
from strata.session import work_path
from strata.sources.tables import read_table

GROUPS = {"Big Bike": "big_bike", "Cub": "cub", "Scooter": "scooter", "Sport": "sport", "Trail": "trail"}


def raw_sales(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "dealer_sales")


def clean_sales(df: DataFrame) -> DataFrame:
    """One row per sale, dealer names trimmed and in name case."""
    return df.distinct().select("sale_id", "purchase_date", name_case("dealer_origin").alias("dealer"),
                                "motorcycle_name", "motorcycle_group", "price", "qty", "total")


def sales(spark: SparkSession, folder: str) -> DataFrame:
    return clean_sales(raw_sales(spark, folder))


def sales_clean(spark: SparkSession, folder: str) -> DataFrame:
    return sales(spark, folder)


# DuckDB has no initcap; words are rebuilt from a split on single spaces.
_DEALER_SQL = ("array_to_string(list_transform(string_split(trim(regexp_replace(dealer_origin, '\\s+', ' ', 'g')), ' '), "
               "lambda w: upper(w[1]) || lower(w[2:])), ' ')")

SALES_CLEAN_SQL = f"""
SELECT DISTINCT sale_id, purchase_date, {_DEALER_SQL} AS dealer, motorcycle_name, motorcycle_group,
       price, qty, total
FROM dealer_sales
"""


def price_deviation_columns(total="total", qty="qty", price="price"):
    unit = F.try_divide(F.col(total), F.col(qty).cast("double"))
    gap = unit - F.col(price)
    return unit, gap, F.try_divide(gap, F.col(price))


def price_deviation(spark: SparkSession, folder: str) -> DataFrame:
    unit, gap, ratio = price_deviation_columns()
    return raw_sales(spark, folder).select("sale_id", "dealer_origin", "motorcycle_group",
                                           unit.alias("unit_price"), gap.alias("price_gap"),
                                           ratio.alias("gap_ratio"))


PRICE_DEVIATION_SQL = """
SELECT sale_id, dealer_origin, motorcycle_group,
  CASE WHEN qty <> 0 THEN total / qty END AS unit_price,
  CASE WHEN qty <> 0 THEN total / qty END - price AS price_gap,
  CASE WHEN price <> 0 THEN (CASE WHEN qty <> 0 THEN total / qty END - price) / price END AS gap_ratio
FROM dealer_sales
"""


def total_iqr_outliers(spark: SparkSession, folder: str) -> DataFrame:
    return stats.iqr_outliers(sales(spark, folder), ["motorcycle_group"], "total", count_name="n_sales") \
        .drop("iqr")


TOTAL_IQR_OUTLIERS_SQL = """
WITH d AS (SELECT DISTINCT * FROM dealer_sales),
f AS (SELECT motorcycle_group, quantile_cont(total, 0.25) AS q1, quantile_cont(total, 0.75) AS q3
      FROM d GROUP BY 1)
SELECT f.motorcycle_group, q1, q3, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence,
  count(*) FILTER (WHERE total < q1 - 1.5 * (q3 - q1) OR total > q3 + 1.5 * (q3 - q1)) AS n_outliers,
  count(*) AS n_sales,
  100.0 * count(*) FILTER (WHERE total < q1 - 1.5 * (q3 - q1) OR total > q3 + 1.5 * (q3 - q1)) / count(*)
    AS outlier_pct
FROM d JOIN f ON d.motorcycle_group = f.motorcycle_group GROUP BY 1, 2, 3
"""


def anomaly_share(spark: SparkSession, folder: str, threshold: float = 3.0) -> DataFrame:
    """Per dealer and group, sales whose unit price is >= threshold x list price above it."""
    _, _, ratio = price_deviation_columns()
    out = sales(spark, folder).groupBy("dealer", "motorcycle_group").agg(
        F.count("*").alias("n_sales"), F.count_if(ratio >= threshold).alias("n_anomalies"))
    return out.filter(F.col("n_anomalies") > 0).withColumn(
        "anomaly_pct", pct(F.col("n_anomalies"), F.col("n_sales")))


ANOMALY_SHARE_SQL = f"""
WITH d AS (SELECT DISTINCT sale_id, {_DEALER_SQL} AS dealer, motorcycle_group, price, qty, total FROM dealer_sales)
SELECT dealer, motorcycle_group, count(*) AS n_sales,
  count(*) FILTER (WHERE price <> 0 AND qty <> 0 AND (total / qty - price) / price >= 3) AS n_anomalies,
  100.0 * count(*) FILTER (WHERE price <> 0 AND qty <> 0 AND (total / qty - price) / price >= 3) / count(*)
    AS anomaly_pct
FROM d GROUP BY 1, 2 HAVING n_anomalies > 0
"""


def trimmed_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Drop sales at or above the upper total fence; summarize the kept rows per group."""
    df = sales(spark, folder)
    fences = stats.iqr_fences(df, [], "total").select("upper_fence", F.col("n").alias("_all"))
    marked = with_scalar(df, fences)
    kept = marked.filter(F.col("total") < F.col("upper_fence"))
    n_kept = kept.agg(F.count("*").alias("_kept"))
    per = kept.groupBy("motorcycle_group").agg(
        F.count("*").alias("n_sales"), exact_sum("total").alias("sum_total"), F.avg("total").alias("mean_total"))
    total_rows = df.agg(F.count("*").alias("_rows"))
    return with_scalar(with_scalar(per, n_kept), total_rows).select(
        "motorcycle_group", "n_sales", "sum_total", "mean_total",
        pct(F.col("_kept"), F.col("_rows")).alias("kept_pct"))


TRIMMED_SUMMARY_SQL = """
WITH d AS (SELECT DISTINCT * FROM dealer_sales),
f AS (SELECT quantile_cont(total, 0.75) + 1.5 * (quantile_cont(total, 0.75) - quantile_cont(total, 0.25)) AS upper,
             count(*) AS n_all FROM d),
k AS (SELECT d.* FROM d, f WHERE total < upper)
SELECT motorcycle_group, count(*) AS n_sales, sum(total) AS sum_total, avg(total) AS mean_total,
       100.0 * (SELECT count(*) FROM k) / (SELECT n_all FROM f) AS kept_pct
FROM k GROUP BY 1
"""


def resample(df: DataFrame, date_col: str, value: str, grain: str) -> DataFrame:
    """Counts and sums per period; weeks end on Monday, months are labelled by their last day.

    Every period between the first and last one with data appears, empty ones as 0.
    Day grain lists observed dates only.
    """
    if grain == "day":
        label = F.col(date_col)
    elif grain == "week":
        label = week_ending_monday(date_col)
    elif grain == "month":
        label = F.last_day(date_col)
    else:
        raise ValueError(f"unknown grain {grain!r}")
    per = df.groupBy(label.alias("period_end")).agg(F.count("*").alias("n_sales"),
                                                     exact_sum(value).alias("sum_total"))
    if grain == "day":
        spine = per.select("period_end")
    else:
        bounds = per.agg(F.min("period_end").alias("lo"), F.max("period_end").alias("hi"))
        if grain == "week":
            seq = F.sequence("lo", "hi", F.expr("INTERVAL 7 DAYS"))
            spine = bounds.select(F.explode(seq).alias("period_end"))
        else:
            seq = F.sequence(F.trunc("lo", "month"), F.trunc("hi", "month"), F.expr("INTERVAL 1 MONTH"))
            spine = bounds.select(F.explode(F.transform(seq, F.last_day)).alias("period_end"))
    return spine.join(per, "period_end", "left").select(
        F.lit(grain).alias("grain"), "period_end",
        F.coalesce("n_sales", F.lit(0)).cast("long").alias("n_sales"),
        F.coalesce("sum_total", F.lit(0.0)).alias("sum_total"))


def sales_resample(spark: SparkSession, folder: str, grains=("week", "month")) -> DataFrame:
    df = sales(spark, folder)
    out = None
    for g in grains:
        part = resample(df, "purchase_date", "total", g)
        out = part if out is None else out.unionByName(part)
    return out


def daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Number and total of sales on each day on which something was sold."""
    return sales_resample(spark, folder, ("day",))


DAILY_SALES_SQL = """
SELECT 'day' AS grain, purchase_date AS period_end, count(*) AS n_sales, sum(total) AS sum_total
FROM (SELECT DISTINCT * FROM dealer_sales) GROUP BY 2
"""


SALES_RESAMPLE_SQL = """
WITH d AS (SELECT DISTINCT * FROM dealer_sales),
w AS (SELECT CAST(purchase_date + CAST((8 - isodow(purchase_date)) % 7 AS INTEGER) AS DATE) AS period_end, total FROM d),
m AS (SELECT last_day(purchase_date) AS period_end, total FROM d),
ws AS (SELECT CAST(unnest(generate_series(min(period_end), max(period_end), INTERVAL 7 DAY)) AS DATE) AS period_end FROM w),
ms AS (SELECT last_day(CAST(unnest(generate_series(date_trunc('month', min(period_end)), date_trunc('month', max(period_end)), INTERVAL 1 MONTH)) AS DATE)) AS period_end FROM m)
SELECT 'week' AS grain, ws.period_end, count(w.total) AS n_sales, coalesce(sum(w.total), 0) AS sum_total
FROM ws LEFT JOIN w ON w.period_end = ws.period_end GROUP BY 1, 2
UNION ALL
SELECT 'month', ms.period_end, count(m.total), coalesce(sum(m.total), 0)
FROM ms LEFT JOIN m ON m.period_end = ms.period_end GROUP BY 1, 2
"""


def star_schema(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Dealer, model and date dimensions with dense keys, and the fact table; all written.

    Keys are assigned by a range-partitioned numbering, not a global window.
    The fact joins its dimensions on natural keys; Spark broadcasts a dimension
    at run time only when its measured size is under the broadcast threshold.
    """
    target = target or work_path(spark, "dealer_star_schema")
    df = sales(spark, folder)
    dealers = sequential_key(df.select("dealer").distinct(), ["dealer"], "dealer_key")
    models = sequential_key(df.select("motorcycle_group", "motorcycle_name").distinct(),
                            ["motorcycle_group", "motorcycle_name"], "model_key")
    dates = df.select("purchase_date").distinct().select(
        date_key("purchase_date").alias("date_key"), F.col("purchase_date").alias("date"),
        F.year("purchase_date").alias("year"), F.month("purchase_date").alias("month"),
        F.dayofmonth("purchase_date").alias("day"))
    for name, dim in [("dim_dealer", dealers), ("dim_model", models), ("dim_date", dates)]:
        dim.write.mode("overwrite").parquet(os.path.join(target, name))
    d = spark.read.parquet(os.path.join(target, "dim_dealer"))
    m = spark.read.parquet(os.path.join(target, "dim_model"))
    fact = (df.join(d, "dealer", "inner").join(m, ["motorcycle_group", "motorcycle_name"], "inner")
            .select("sale_id", "dealer_key", "model_key", date_key("purchase_date").alias("date_key"),
                    "qty", "price", "total"))
    fact.write.mode("overwrite").parquet(os.path.join(target, "fact_sales"))
    return spark.read.parquet(os.path.join(target, "fact_sales"))


STAR_SCHEMA_SQL = f"""
WITH d AS (SELECT DISTINCT sale_id, purchase_date, {_DEALER_SQL} AS dealer, motorcycle_name, motorcycle_group,
                  price, qty, total FROM dealer_sales),
dd AS (SELECT dealer, CAST(row_number() OVER (ORDER BY dealer) AS INTEGER) AS dealer_key
       FROM (SELECT DISTINCT dealer FROM d)),
dm AS (SELECT motorcycle_group, motorcycle_name,
              CAST(row_number() OVER (ORDER BY motorcycle_group, motorcycle_name) AS INTEGER) AS model_key
       FROM (SELECT DISTINCT motorcycle_group, motorcycle_name FROM d))
SELECT sale_id, dealer_key, model_key, CAST(strftime(purchase_date, '%Y%m%d') AS INTEGER) AS date_key,
       qty, price, total
FROM d JOIN dd USING (dealer) JOIN dm USING (motorcycle_group, motorcycle_name)
"""


def repeat_purchases(spark: SparkSession, folder: str) -> DataFrame:
    df = sales(spark, folder)
    entry = F.struct("purchase_date", "total", "sale_id")
    out = df.groupBy("dealer", "motorcycle_name").agg(
        F.count("*").alias("n_sales"), F.sort_array(F.collect_list(entry)).alias("_sales"))
    return out.filter(F.col("n_sales") > 1).select(
        "dealer", "motorcycle_name", "n_sales",
        F.transform("_sales", lambda s: F.struct(s["purchase_date"].alias("purchase_date"),
                                                 s["total"].alias("total"))).alias("sales"))


def model_list(spark: SparkSession, folder: str, limit: int | None = None) -> DataFrame:
    """Each dealer's distinct models in byte order, joined by ', ' (first ``limit`` when given)."""
    names = sales(spark, folder).groupBy("dealer").agg(F.array_sort(F.collect_set("motorcycle_name")).alias("_m"))
    kept = F.slice("_m", 1, limit) if limit else F.col("_m")
    return names.select("dealer", F.array_join(kept, ", ").alias("models"),
                        F.size("_m").cast("long").alias("n_models"))


MODEL_LIST_SQL = f"""
SELECT dealer, string_agg(motorcycle_name, ', ' ORDER BY motorcycle_name) AS models, count(*) AS n_models
FROM (SELECT DISTINCT {_DEALER_SQL} AS dealer, motorcycle_name FROM dealer_sales) GROUP BY dealer
"""


def monthly_group_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """One row per month with sales, one revenue column per motorcycle group."""
    df = sales(spark, folder).withColumn("month", F.trunc("purchase_date", "month"))
    wide = df.groupBy("month").pivot("motorcycle_group", list(GROUPS)).agg(exact_sum("total"))
    return wide.select("month", *[F.col(f"`{g}`").alias(c) for g, c in GROUPS.items()])


MONTHLY_GROUP_PIVOT_SQL = """
SELECT CAST(date_trunc('month', purchase_date) AS DATE) AS month,
  sum(total) FILTER (WHERE motorcycle_group = 'Big Bike') AS big_bike,
  sum(total) FILTER (WHERE motorcycle_group = 'Cub') AS cub,
  sum(total) FILTER (WHERE motorcycle_group = 'Scooter') AS scooter,
  sum(total) FILTER (WHERE motorcycle_group = 'Sport') AS sport,
  sum(total) FILTER (WHERE motorcycle_group = 'Trail') AS trail
FROM (SELECT DISTINCT * FROM dealer_sales) GROUP BY 1
"""


def trailing_revenue_metric(spark: SparkSession, folder: str, window: int = 3) -> DataFrame:
    """Monthly revenue per group and its sum over the trailing ``window`` months.

    Revenue is aggregated first; the window then runs over one row per
    (group, month), never over raw sales.
    """
    df = sales(spark, folder).withColumn("month", F.trunc("purchase_date", "month"))
    monthly = df.groupBy("motorcycle_group", "month").agg(exact_sum("total").alias("revenue"))
    last = monthly.agg(F.max("month").alias("_last"))
    first = monthly.groupBy("motorcycle_group").agg(F.min("month").alias("_first"))
    spine = with_scalar(first, last).select(
        "motorcycle_group", F.explode(F.sequence("_first", "_last", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    filled = spine.join(monthly, ["motorcycle_group", "month"], "left").withColumn(
        "revenue", F.coalesce("revenue", F.lit(0.0)))
    w = Window.partitionBy("motorcycle_group").orderBy("month").rowsBetween(-(window - 1), 0)
    return filled.withColumn("trailing", F.sum("revenue").over(w)).select(
        "motorcycle_group", "month", "revenue", "trailing")


TRAILING_REVENUE_METRIC_SQL = """
WITH d AS (SELECT DISTINCT * FROM dealer_sales),
mo AS (SELECT motorcycle_group, CAST(date_trunc('month', purchase_date) AS DATE) AS month, sum(total) AS revenue
       FROM d GROUP BY 1, 2),
sp AS (SELECT motorcycle_group, CAST(unnest(generate_series(min(month), (SELECT max(month) FROM mo), INTERVAL 1 MONTH)) AS DATE) AS month
       FROM mo GROUP BY 1),
f AS (SELECT sp.motorcycle_group, sp.month, coalesce(mo.revenue, 0) AS revenue
      FROM sp LEFT JOIN mo USING (motorcycle_group, month))
SELECT motorcycle_group, month, revenue,
       sum(revenue) OVER (PARTITION BY motorcycle_group ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
         AS trailing
FROM f
"""

def with_holidays(df: DataFrame, date_col: str, calendar: DataFrame) -> DataFrame:
    """Tag rows with is_public_holiday, is_shared_leave, the holidays' names and the weekday name.

    ``calendar`` has holiday_date, holiday_name and kind ('public' or 'shared
    leave'); a date may occur more than once, and be both.
    """
    per_day = calendar.groupBy("holiday_date").agg(
        F.array_join(F.array_sort(F.collect_set("holiday_name")), " / ").alias("holiday_name"),
        F.bool_or(F.col("kind") == "public").alias("_public"),
        F.bool_or(F.col("kind") == "shared leave").alias("_leave"))
    joined = df.join(per_day, df[date_col] == per_day["holiday_date"], "left")
    return joined.select(*[df[c] for c in df.columns], F.coalesce("_public", F.lit(False)).alias("is_public_holiday"),
                         F.coalesce("_leave", F.lit(False)).alias("is_shared_leave"), "holiday_name",
                         F.date_format(date_col, "EEEE").alias("day_name"))


def sales_with_holidays(spark: SparkSession, folder: str) -> DataFrame:
    """Each sale with the days off that its date falls on."""
    rows = sales(spark, folder).select("sale_id", "purchase_date", "dealer", "total")
    return with_holidays(rows, "purchase_date", read_table(spark, folder, "holidays"))


def page_prices(pages: DataFrame, missing: float = 99999.0) -> DataFrame:
    """(``sale_id``, ``quoted_at``, ``price``): the price that each stored quote page (``html``) shows.

    It stands in the element tagged as the price, with commas between thousands.  Pages
    without a readable one give ``missing``, so that they are not taken for free offers.
    """
    price = F.regexp_replace(html_value("html", "data-field", "price"), ",", "").try_cast("double")
    return pages.select("sale_id", "quoted_at", F.coalesce(price, F.lit(missing)).alias("price"))
