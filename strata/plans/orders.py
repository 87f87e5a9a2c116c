"""Order marts over the shared order tables: a customer RFM mart, a snowflake
sales mart (line -> order -> customer -> nation -> region), a wide table of
order lines, shipping times, order value metrics and data tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.dates import datediff, last_day_of
from strata.functions.numeric import exact_sum
from strata.operators.marts import metrics_by_grain, rfm
from strata.operators.quality import Check, check_relationships, check_unique_together, run_checks
from strata.operators.relational import denormalize
from strata.session import work_path
from strata.sources.tables import read_table
from strata.sources.versioned import VersionedTable


def customer_rfm_mart(spark: SparkSession, folder: str, anchor: str = "last") -> DataFrame:
    """Recency, frequency and monetary value of each customer's orders, with the nation name."""
    orders = read_table(spark, folder, "orders").select("o_custkey", "o_orderdate", "o_totalprice")
    scores = rfm(orders, ["o_custkey"], "o_orderdate", "o_totalprice", anchor)
    customers = read_table(spark, folder, "customer").select("c_custkey", "c_nationkey")
    nations = read_table(spark, folder, "nation").select("n_nationkey", "n_name")
    return (scores.join(customers, scores["o_custkey"] == customers["c_custkey"], "inner")
            .join(nations, F.col("c_nationkey") == F.col("n_nationkey"), "left")
            .select("c_custkey", "n_name", F.col("recency_days").alias("recency"), "frequency", "monetary"))


CUSTOMER_RFM_MART_SQL = """
WITH s AS (SELECT o_custkey, CAST(max(o_orderdate) AS DATE) AS last_order, count(*) AS frequency,
                  CAST(sum(CAST(o_totalprice AS DECIMAL(38,12))) AS DOUBLE) AS monetary FROM orders GROUP BY 1)
SELECT c_custkey, n_name, CAST(date_diff('day', last_order, (SELECT CAST(max(o_orderdate) AS DATE) FROM orders))
       AS INTEGER) AS recency, frequency, monetary
FROM s JOIN customer ON o_custkey = c_custkey LEFT JOIN nation ON c_nationkey = n_nationkey
"""


def sales_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines carried through the snowflake to nation and region (left joins keep every line)."""
    lines = read_table(spark, folder, "lineitem").select(
        "l_orderkey", "l_linenumber", (F.col("l_extendedprice") * (1 - F.col("l_discount"))).alias("revenue"))
    orders = read_table(spark, folder, "orders").select("o_orderkey", "o_custkey", "o_orderdate")
    customers = read_table(spark, folder, "customer").select("c_custkey", "c_nationkey")
    nations = read_table(spark, folder, "nation").select("n_nationkey", "n_name", "n_regionkey")
    regions = read_table(spark, folder, "region").select("r_regionkey", "r_name")
    return (lines.join(orders, F.col("l_orderkey") == F.col("o_orderkey"), "left")
            .join(customers, F.col("o_custkey") == F.col("c_custkey"), "left")
            .join(nations, F.col("c_nationkey") == F.col("n_nationkey"), "left")
            .join(regions, F.col("n_regionkey") == F.col("r_regionkey"), "left"))


def join_fanout(before: DataFrame, after: DataFrame) -> DataFrame:
    """Row counts before and after a chain of joins; they differ when a join fans out."""
    return before.agg(F.count("*").alias("rows_before")).crossJoin(after.agg(F.count("*").alias("rows_after")))


def order_sales_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and line counts per region, nation and order year."""
    lines = sales_lines(spark, folder)
    return lines.groupBy("r_name", "n_name", F.year("o_orderdate").alias("order_year")).agg(
        F.count("*").alias("n_lines"), exact_sum("revenue").alias("revenue"))


ORDER_SALES_MART_SQL = """
SELECT r_name, n_name, year(o_orderdate) AS order_year, count(*) AS n_lines,
       CAST(sum(CAST(l_extendedprice * (1 - l_discount) AS DECIMAL(38,12))) AS DOUBLE) AS revenue
FROM lineitem LEFT JOIN orders ON l_orderkey = o_orderkey LEFT JOIN customer ON o_custkey = c_custkey
LEFT JOIN nation ON c_nationkey = n_nationkey LEFT JOIN region ON n_regionkey = r_regionkey
GROUP BY 1, 2, 3
"""


def shipping_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Per order, the calendar boundaries crossed from the order to its last shipment."""
    shipped = read_table(spark, folder, "lineitem").groupBy("l_orderkey").agg(F.max("l_shipdate").alias("last_ship"))
    orders = read_table(spark, folder, "orders").select("o_orderkey", "o_orderdate")
    return orders.join(shipped, F.col("o_orderkey") == F.col("l_orderkey"), "left").select(
        "o_orderkey", "last_ship", last_day_of("o_orderdate", "quarter").cast("date").alias("quarter_end"),
        *[datediff("o_orderdate", "last_ship", part).cast("int").alias(f"{part}s")
          for part in ("day", "week", "month", "quarter", "year")])


SHIPPING_SPANS_SQL = """
SELECT o_orderkey, last_ship,
       CAST(date_trunc('quarter', o_orderdate) + INTERVAL 3 MONTH - INTERVAL 1 DAY AS DATE) AS quarter_end,
       date_diff('day', a, b) AS days, date_diff('month', a, b) AS months,
       date_diff('day', date_trunc('week', a + 1), date_trunc('week', b + 1)) // 7 AS weeks,
       date_diff('quarter', a, b) AS quarters, date_diff('year', a, b) AS years
FROM (SELECT o_orderkey, o_orderdate, last_ship, CAST(o_orderdate AS DATE) AS a, CAST(last_ship AS DATE) AS b
      FROM orders LEFT JOIN (SELECT l_orderkey, max(l_shipdate) AS last_ship FROM lineitem GROUP BY 1)
      ON o_orderkey = l_orderkey)
"""


def order_value_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Count, revenue and average value of finished orders per period and priority, for five period lengths."""
    found = metrics_by_grain(
        read_table(spark, folder, "orders").withColumnRenamed("o_orderpriority", "order_priority"), "o_orderdate",
        {"count_orders": ("count", "1"), "sum_order_revenue": ("sum", "o_totalprice")}, ["order_priority"],
        where="o_orderstatus = 'F'")
    return found.withColumn("average_order_value", F.col("sum_order_revenue") / F.col("count_orders"))


ORDER_VALUE_METRICS_SQL = """
SELECT grain, CAST(date_trunc(grain, o_orderdate) AS DATE) AS period_start, o_orderpriority AS order_priority,
       count(*) AS count_orders, CAST(sum(CAST(o_totalprice AS DECIMAL(38,12))) AS DOUBLE) AS sum_order_revenue,
       CAST(sum(CAST(o_totalprice AS DECIMAL(38,12))) AS DOUBLE) / count(*) AS average_order_value
FROM orders, (SELECT unnest(['day', 'week', 'month', 'quarter', 'year']) AS grain)
WHERE o_orderstatus = 'F' AND o_orderdate IS NOT NULL GROUP BY 1, 2, 3
"""


def wide_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every order line with its order, customer, the customer's nation and region, its part and its supplier."""
    def table(name: str, key: str | None = None, **columns: str) -> DataFrame:
        return read_table(spark, folder, name).select(*([key] if key else []),
                                                      *[F.col(c).alias(to) for to, c in columns.items()])

    lines = table("lineitem", line_number="l_linenumber", quantity="l_quantity", extended_price="l_extendedprice",
                  discount="l_discount", tax="l_tax", return_flag="l_returnflag", line_status="l_linestatus",
                  ship_date="l_shipdate", order="l_orderkey", part="l_partkey", supplier="l_suppkey")
    return denormalize(lines, [
        (table("orders", "o_orderkey", order_date="o_orderdate", order_status="o_orderstatus",
               order_priority="o_orderpriority", customer="o_custkey"), "order", "o_orderkey"),
        (table("customer", "c_custkey", customer_name="c_name", market_segment="c_mktsegment",
               home="c_nationkey"), "customer", "c_custkey"),
        (table("nation", "n_nationkey", nation="n_name", area="n_regionkey"), "home", "n_nationkey"),
        (table("region", "r_regionkey", region="r_name"), "area", "r_regionkey"),
        (table("part", "p_partkey", part_name="p_name", part_brand="p_brand", part_type="p_type"), "part", "p_partkey"),
        (table("supplier", "s_suppkey", supplier_name="s_name"), "supplier", "s_suppkey")])


def sales_order_table(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The wide table of order lines, written; it replaces the one that the last run left at ``root``."""
    table = VersionedTable(spark, root or work_path(spark, "sales_order_table", "current"))
    return table.write(wide_order_lines(spark, folder))


_FIRST_SQL = "(SELECT * FROM {0} WHERE {1} IS NOT NULL QUALIFY row_number() OVER (PARTITION BY {1} ORDER BY {2}) = 1)"
_first = lambda table, key, *columns: _FIRST_SQL.format(table, key, ", ".join(f"{c} NULLS FIRST" for c in columns))
SALES_ORDER_TABLE_SQL = f"""
SELECT l_linenumber AS line_number, l_quantity AS quantity, l_extendedprice AS extended_price, l_discount AS discount,
  l_tax AS tax, l_returnflag AS return_flag, l_linestatus AS line_status, l_shipdate AS ship_date,
  o_orderdate AS order_date, o_orderstatus AS order_status, o_orderpriority AS order_priority,
  c_name AS customer_name, c_mktsegment AS market_segment, n_name AS nation, r_name AS region,
  p_name AS part_name, p_brand AS part_brand, p_type AS part_type, s_name AS supplier_name
FROM lineitem
LEFT JOIN {_first("orders", "o_orderkey", "o_orderdate", "o_orderstatus", "o_orderpriority", "o_custkey")}
  ON l_orderkey = o_orderkey
LEFT JOIN {_first("customer", "c_custkey", "c_name", "c_mktsegment", "c_nationkey")} ON o_custkey = c_custkey
LEFT JOIN {_first("nation", "n_nationkey", "n_name", "n_regionkey")} ON c_nationkey = n_nationkey
LEFT JOIN {_first("region", "r_regionkey", "r_name")} ON n_regionkey = r_regionkey
LEFT JOIN {_first("part", "p_partkey", "p_name", "p_brand", "p_type")} ON l_partkey = p_partkey
LEFT JOIN {_first("supplier", "s_suppkey", "s_name")} ON l_suppkey = s_suppkey
"""


def order_data_tests(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """A verdict on keys, references and prices of orders and their lines; failing rows are stored per test."""
    orders = read_table(spark, folder, "orders")
    lines = read_table(spark, folder, "lineitem").select("l_orderkey", "l_linenumber")
    checks = [
        Check("line_unique", check_unique_together(lines, ["l_orderkey", "l_linenumber"], ["l_linenumber"]),
              measure="sum(n_records)", error_if="> 0"),
        Check("line_order_exists", check_relationships(lines, "l_orderkey", orders, "o_orderkey"),
              measure="count(DISTINCT l_orderkey)", error_if="> 0"),
        Check("order_customer_exists", check_relationships(
            orders.select("o_orderkey", "o_custkey"), "o_custkey", read_table(spark, folder, "customer"), "c_custkey"),
              measure="count(DISTINCT o_custkey)", severity="warn", warn_if="> 0"),
        Check("finished_order_priced", orders.filter("o_totalprice IS NULL"), where="o_orderstatus = 'F'",
              warn_if="> 0", error_if="> 1000"),
    ]
    return run_checks(spark, checks, store or work_path(spark, "order_data_tests"))


ORDER_DATA_TESTS_SQL = """
WITH t AS (
  SELECT 'line_unique' AS test_name, (SELECT sum(n) FROM (SELECT count(*) AS n FROM lineitem
    WHERE l_linenumber IS NOT NULL GROUP BY l_orderkey, l_linenumber HAVING count(*) > 1)) AS n, 0 AS most, 'fail' AS bad
  UNION ALL SELECT 'line_order_exists', (SELECT count(DISTINCT l_orderkey) FROM lineitem
    WHERE NOT EXISTS (SELECT 1 FROM orders WHERE o_orderkey = l_orderkey)), 0, 'fail'
  UNION ALL SELECT 'order_customer_exists', (SELECT count(DISTINCT o_custkey) FROM orders
    WHERE NOT EXISTS (SELECT 1 FROM customer WHERE c_custkey = o_custkey)), 0, 'warn'
  UNION ALL SELECT 'finished_order_priced', (SELECT count(*) FROM orders
    WHERE o_orderstatus = 'F' AND o_totalprice IS NULL), 1000, 'fail')
SELECT test_name, CAST(coalesce(n, 0) AS BIGINT) AS failures,
       CASE WHEN n > most THEN bad WHEN n > 0 THEN 'warn' ELSE 'pass' END AS status FROM t
"""
