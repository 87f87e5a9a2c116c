"""HR employee pipeline: staging to curated to monthly mart, plus every
incremental-load strategy (upsert, insert missing, delete matching, append
newer, delete+insert, replace where, schema evolution), materialization,
load comparison, seed type inference and table copying.

Staging holds several versions per employee.  "Newest per key" means the
greatest ModifiedDate, ties by the greatest (JobTitle, MaritalStatus,
VacationHours, SickLeaveHours, CurrentFlag) with NULL smallest.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import maintenance as mt
from strata.operators.quality import compare_tables
from strata.operators.relational import latest_per_key, lowercase_columns
from strata.session import work_path
from strata.sources.files import write_partitioned
from strata.sources.tables import read_table
from strata.sources.versioned import VersionedTable
from strata.streaming.sinks import path_exists

KEY = "BusinessEntityID"
TIEBREAK = ["JobTitle", "MaritalStatus", "VacationHours", "SickLeaveHours", "CurrentFlag"]
SPLIT = "2024-07-01 00:00:00"
SINCE = "2024-08-01 00:00:00"


def staging(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "employee_staging")


def _ts(value: str):
    return F.lit(value).cast("timestamp_ntz")


def newest_per_employee(df: DataFrame, key: str = KEY, order: str = "ModifiedDate",
                        tiebreak: Sequence[str] = TIEBREAK) -> DataFrame:
    return latest_per_key(df, key, [order], list(tiebreak))


def before(df: DataFrame, split: str) -> DataFrame:
    return df.filter(F.col("ModifiedDate") < _ts(split))


def at_or_after(df: DataFrame, split: str) -> DataFrame:
    return df.filter(F.col("ModifiedDate") >= _ts(split))


_NEWEST_SQL = """
SELECT * FROM ({src}) QUALIFY row_number() OVER (PARTITION BY BusinessEntityID ORDER BY ModifiedDate DESC,
  JobTitle DESC NULLS LAST, MaritalStatus DESC NULLS LAST, VacationHours DESC NULLS LAST,
  SickLeaveHours DESC NULLS LAST, CurrentFlag DESC NULLS LAST, NationalIDNumber DESC NULLS LAST,
  LoginID DESC NULLS LAST, BirthDate DESC NULLS LAST, Gender DESC NULLS LAST, HireDate DESC NULLS LAST,
  SalariedFlag DESC NULLS LAST, rowguid DESC NULLS LAST) = 1
"""


def _newest_sql(where: str = "TRUE") -> str:
    return _NEWEST_SQL.format(src=f"SELECT * FROM employee_staging WHERE {where}")


def upsert_job(spark: SparkSession, folder: str, split: str = SPLIT, since: str = SINCE,
               root: str | None = None) -> DataFrame:
    """Newest rows before ``split`` as the target; newer rows (at or after split and since) merged in.

    The merged table is written as a new version beside the one it was built from.
    """
    table = VersionedTable(spark, root or work_path(spark, "employee_upsert"))
    df = staging(spark, folder)
    if not table.exists():
        table.write(newest_per_employee(before(df, split)))
    target = table.read()
    source = newest_per_employee(at_or_after(at_or_after(df, split), since))
    mt.reject_duplicate_keys(source, [KEY])
    return table.write(mt.upsert(target, source, [KEY]))


UPSERT_SQL = f"""
WITH t AS ({_newest_sql("ModifiedDate < TIMESTAMP '2024-07-01'")}),
s AS ({_newest_sql("ModifiedDate >= TIMESTAMP '2024-07-01' AND ModifiedDate >= TIMESTAMP '2024-08-01'")})
SELECT * FROM t WHERE BusinessEntityID NOT IN (SELECT BusinessEntityID FROM s) UNION ALL SELECT * FROM s
"""


def insert_missing_job(spark: SparkSession, folder: str, split: str = SPLIT) -> DataFrame:
    df = staging(spark, folder)
    target = newest_per_employee(before(df, split))
    source = newest_per_employee(at_or_after(df, split))
    return mt.insert_missing(target, source, [KEY])


INSERT_MISSING_SQL = f"""
WITH t AS ({_newest_sql("ModifiedDate < TIMESTAMP '2024-07-01'")}),
s AS ({_newest_sql("ModifiedDate >= TIMESTAMP '2024-07-01'")})
SELECT * FROM t UNION ALL SELECT * FROM s WHERE BusinessEntityID NOT IN (SELECT BusinessEntityID FROM t)
"""


def delete_matching_job(spark: SparkSession, folder: str, split: str = SPLIT) -> DataFrame:
    df = staging(spark, folder)
    target = newest_per_employee(before(df, split))
    source = at_or_after(df, split).filter(~F.col("CurrentFlag"))
    return mt.delete_matching(target, source, [KEY]).select(KEY, "JobTitle", "ModifiedDate")


DELETE_MATCHING_SQL = f"""
WITH t AS ({_newest_sql("ModifiedDate < TIMESTAMP '2024-07-01'")})
SELECT BusinessEntityID, JobTitle, ModifiedDate FROM t WHERE BusinessEntityID NOT IN (
  SELECT BusinessEntityID FROM employee_staging WHERE ModifiedDate >= TIMESTAMP '2024-07-01' AND NOT CurrentFlag)
"""


def append_newer_job(spark: SparkSession, folder: str, split: str = SPLIT) -> DataFrame:
    df = staging(spark, folder)
    return mt.append_newer(before(df, split), df, "ModifiedDate")


APPEND_NEWER_SQL = """
WITH t AS (SELECT * FROM employee_staging WHERE ModifiedDate < TIMESTAMP '2024-07-01')
SELECT * FROM t UNION ALL
SELECT * FROM employee_staging WHERE (SELECT max(ModifiedDate) FROM t) IS NULL
  OR ModifiedDate > (SELECT max(ModifiedDate) FROM t)
"""


def delete_insert_job(spark: SparkSession, folder: str, split: str = SPLIT) -> DataFrame:
    df = staging(spark, folder)
    return mt.delete_insert(before(df, split), at_or_after(df, split), [KEY])


DELETE_INSERT_SQL = """
SELECT * FROM employee_staging WHERE ModifiedDate < TIMESTAMP '2024-07-01' AND BusinessEntityID NOT IN (
  SELECT BusinessEntityID FROM employee_staging WHERE ModifiedDate >= TIMESTAMP '2024-07-01'
  AND BusinessEntityID IS NOT NULL)
UNION ALL SELECT * FROM employee_staging WHERE ModifiedDate >= TIMESTAMP '2024-07-01'
"""


def replace_where_job(spark: SparkSession, folder: str, lo: str = "2015-01-01", hi: str = "2019-01-01") -> DataFrame:
    df = staging(spark, folder)
    pred = (F.col("HireDate") >= F.lit(lo).cast("date")) & (F.col("HireDate") < F.lit(hi).cast("date"))
    source = df.filter(pred).withColumn("JobTitle", F.upper(F.trim("JobTitle")))
    return mt.replace_where(df, source, pred)


REPLACE_WHERE_SQL = """
SELECT * FROM employee_staging WHERE HireDate IS NULL OR NOT (HireDate >= DATE '2015-01-01' AND HireDate < DATE '2019-01-01')
UNION ALL
SELECT * REPLACE (upper(trim(JobTitle)) AS JobTitle) FROM employee_staging
WHERE HireDate >= DATE '2015-01-01' AND HireDate < DATE '2019-01-01'
"""


def schema_evolution_job(spark: SparkSession, folder: str, split: str = SPLIT,
                         policy: str = "append_new_columns") -> DataFrame:
    df = staging(spark, folder)
    target = before(df, split).drop("SickLeaveHours")
    source = at_or_after(df, split).drop("VacationHours").withColumn(
        "tenure_days", F.datediff(F.to_date("ModifiedDate"), F.col("HireDate")).cast("int"))
    return mt.evolve_schema(target, source, policy)


SCHEMA_EVOLUTION_SQL = """
SELECT BusinessEntityID, VacationHours, CAST(NULL AS INTEGER) AS tenure_days, ModifiedDate
FROM employee_staging WHERE ModifiedDate < TIMESTAMP '2024-07-01'
UNION ALL
SELECT BusinessEntityID, CAST(NULL AS INTEGER), CAST(date_diff('day', HireDate, CAST(ModifiedDate AS DATE)) AS INTEGER),
       ModifiedDate
FROM employee_staging WHERE ModifiedDate >= TIMESTAMP '2024-07-01'
"""


def curated_rows(df: DataFrame, as_of: str) -> DataFrame:
    """Lower-cased columns, newest row per employee, stamped with the load time and month."""
    low = lowercase_columns(df)
    newest = newest_per_employee(low, KEY.lower(), "modifieddate", [c.lower() for c in TIEBREAK])
    return newest.withColumn("curated_date", _ts(as_of)) \
        .withColumn("load_month", F.date_format("modifieddate", "yyyyMM"))


def refresh_monthly_mart(curated: DataFrame, mart_path: str, as_of: str, months: int = 2,
                         ts: str = "modifieddate") -> str:
    """Rewrite the mart's yyyyMM partitions from the first of the month ``months`` before as_of.

    Partitions before that start are not touched.  A month from the start on
    that has no curated rows any more is emptied.
    """
    spark = curated.sparkSession
    start = F.add_months(F.trunc(F.lit(as_of).cast("date"), "month"), -months)
    recent = curated.filter(F.col(ts) >= start.cast("timestamp_ntz")) \
        .withColumn("load_month", F.date_format(ts, "yyyyMM"))
    months_now = [r[0] for r in recent.select("load_month").distinct().collect()]
    if path_exists(spark, mart_path):
        first = curated.sparkSession.range(1).select(F.date_format(start, "yyyyMM")).first()[0]
        stored = [str(r[0]) for r in spark.read.parquet(mart_path).select("load_month").distinct().collect()]
        for month in stored:
            if month >= first and month not in months_now:
                recent.drop("load_month").limit(0).write.mode("overwrite").parquet(
                    os.path.join(mart_path, f"load_month={month}"))
    write_partitioned(recent, mart_path, ["load_month"])
    return mart_path


def curate(spark: SparkSession, folder: str, as_of: str = "2025-03-01 00:00:00", root: str | None = None) -> DataFrame:
    """Staging to curated (bootstrap, then merge by key) and the monthly mart refresh."""
    root = root or work_path(spark, "employee_curate")
    table = VersionedTable(spark, os.path.join(root, "curated"))
    rows = curated_rows(staging(spark, folder), as_of)
    key = KEY.lower()
    if not table.exists():
        current = table.write(rows)
    else:
        current = table.write(mt.upsert(table.read(), rows, [key]))
    refresh_monthly_mart(current, os.path.join(root, "mart"), as_of)
    return current.select(*rows.columns)


CURATE_SQL = f"""
SELECT BusinessEntityID AS businessentityid, NationalIDNumber AS nationalidnumber, LoginID AS loginid,
  JobTitle AS jobtitle, BirthDate AS birthdate, MaritalStatus AS maritalstatus, Gender AS gender,
  HireDate AS hiredate, SalariedFlag AS salariedflag, VacationHours AS vacationhours,
  SickLeaveHours AS sickleavehours, CurrentFlag AS currentflag, rowguid, ModifiedDate AS modifieddate,
  TIMESTAMP '2025-03-01 00:00:00' AS curated_date, strftime(ModifiedDate, '%Y%m') AS load_month
FROM ({_newest_sql()})
"""


def monthly_mart_refresh(spark: SparkSession, folder: str, as_of: str = "2025-01-15", root: str | None = None) -> DataFrame:
    """An old mart (rows before the refresh start) refreshed from the curated rows; rows per partition."""
    root = root or work_path(spark, "employee_monthly_mart_refresh")
    mart = os.path.join(root, "mart")
    df = staging(spark, folder)
    start = F.add_months(F.trunc(F.lit(as_of).cast("date"), "month"), -2).cast("timestamp_ntz")
    old = lowercase_columns(df.filter(F.col("ModifiedDate") < start)) \
        .withColumn("load_month", F.date_format("modifieddate", "yyyyMM"))
    write_partitioned(old, mart, ["load_month"])
    refresh_monthly_mart(curated_rows(df, as_of + " 00:00:00"), mart, as_of)
    back = spark.read.parquet(mart)
    return back.groupBy(F.col("load_month").cast("string").alias("load_month")).agg(F.count("*").alias("n_rows"))


MONTHLY_MART_REFRESH_SQL = f"""
WITH old AS (SELECT strftime(ModifiedDate, '%Y%m') AS load_month FROM employee_staging
             WHERE ModifiedDate < TIMESTAMP '2024-11-01'),
cur AS (SELECT strftime(ModifiedDate, '%Y%m') AS load_month FROM ({_newest_sql()})
        WHERE ModifiedDate >= TIMESTAMP '2024-11-01')
SELECT load_month, count(*) AS n_rows FROM (SELECT * FROM old UNION ALL SELECT * FROM cur) GROUP BY 1
"""


def materialize(spark: SparkSession, df: DataFrame, name: str, kind: str, root: str,
                keys: Sequence[str] = (), full_refresh: bool = False) -> DataFrame:
    """Publish ``df`` under ``name`` as a view, a table or an incremental table.

    Tables are written as a new version and become readable only once
    complete; a failed build leaves the previous version in place.  An
    incremental table merges by key into the current version unless
    ``full_refresh`` rebuilds it.
    """
    if kind not in ("view", "table", "incremental"):
        raise ValueError(f"unknown kind {kind!r}")
    if kind == "view":
        df.createOrReplaceTempView(name)
        return spark.table(name)
    table = VersionedTable(spark, os.path.join(root, name))
    if kind == "table" or full_refresh or not table.exists():
        current = table.write(df)
    elif kind == "incremental":
        mt.reject_duplicate_keys(df, keys)
        current = table.write(mt.upsert(table.read(), df, list(keys)))
    else:
        raise ValueError(f"unknown materialization {kind!r}")
    current.createOrReplaceTempView(name)
    return spark.table(name)


def materialize_job(spark: SparkSession, folder: str, name: str = "employee_current", kind: str = "incremental",
                    full_refresh: bool = False, root: str | None = None) -> DataFrame:
    root = root or work_path(spark, "employee_materialize")
    model = newest_per_employee(staging(spark, folder))
    return materialize(spark, model, name, kind, root, [KEY], full_refresh).select(KEY, "JobTitle", "ModifiedDate")


MATERIALIZE_SQL = f"SELECT BusinessEntityID, JobTitle, ModifiedDate FROM ({_newest_sql()})"


def compare_loads(spark: SparkSession, folder: str, split: str = SPLIT) -> DataFrame:
    df = staging(spark, folder)
    a = before(df, split)
    b = df.withColumn("JobTitle", F.trim("JobTitle"))
    return compare_tables(a, b)


COMPARE_LOADS_SQL = """
WITH a AS (SELECT * FROM employee_staging WHERE ModifiedDate < TIMESTAMP '2024-07-01'),
b AS (SELECT * REPLACE (trim(JobTitle) AS JobTitle) FROM employee_staging)
SELECT (SELECT count(*) FROM b) - (SELECT count(*) FROM a) AS count_diff,
       (SELECT count(*) FROM (SELECT * FROM a EXCEPT SELECT * FROM b)) AS only_in_a,
       (SELECT count(*) FROM (SELECT * FROM b EXCEPT SELECT * FROM a)) AS only_in_b
"""


def as_text(df: DataFrame) -> DataFrame:
    """Every column cast to text, the way a CSV seed file holds it."""
    return df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])


def infer_seed_types(df: DataFrame) -> DataFrame:
    """For each text column, the first of number, date, datetime, boolean, text that every value fits.

    'null' and empty text are NULL.  Numbers with a decimal point are double,
    others bigint.  One unpivot and one aggregation over all columns.
    """
    v = F.col("value")
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in df.columns
    ])).alias("kv")).select("kv.*")
    long = long.withColumn("value", F.when(F.lower(F.trim(v)).isin("", "null"), None).otherwise(F.trim(v))) \
        .filter(F.col("value").isNotNull())
    is_int = v.rlike(r"^[-+]?\d+$")
    is_num = is_int | v.rlike(r"^[-+]?(\d+\.\d*|\.\d+)([eE][-+]?\d+)?$")
    is_date = v.rlike(r"^\d{4}-\d{2}-\d{2}$") & F.try_to_timestamp(v, F.lit("yyyy-MM-dd")).isNotNull()
    is_dt = v.rlike(r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?$") & F.try_to_timestamp(v).isNotNull()
    is_bool = F.lower(v).isin("true", "false")
    fits = long.groupBy("column_name").agg(
        F.bool_and(is_num).alias("num"), F.bool_and(is_int).alias("int"), F.bool_and(is_date).alias("date"),
        F.bool_and(is_dt).alias("dt"), F.bool_and(is_bool).alias("bool"))
    inferred = (F.when(F.col("num") & F.col("int"), "bigint").when(F.col("num"), "double")
                .when(F.col("date"), "date").when(F.col("dt"), "datetime").when(F.col("bool"), "boolean")
                .otherwise("text"))
    names = df.sparkSession.createDataFrame([(c,) for c in df.columns], "column_name string")
    return names.join(fits.select("column_name", inferred.alias("inferred_type")), "column_name", "left") \
        .select("column_name", F.coalesce("inferred_type", F.lit("text")).alias("inferred_type"))


def seed_type_inference(spark: SparkSession, folder: str) -> DataFrame:
    return infer_seed_types(as_text(staging(spark, folder)))


def copy_tables(spark: SparkSession, sources: dict[str, DataFrame], control: DataFrame, target_root: str,
                fmt: str = "parquet") -> DataFrame:
    """Copy every enabled table named in ``control`` (table_name, enabled) and report rows copied.

    The control list is a small table collected to the driver; each copy is
    its own distributed write, and counts are read from the written copies.
    """
    rows = []
    for r in control.filter(F.coalesce(F.col("enabled"), F.lit(True))).select("table_name").distinct().collect():
        name = r["table_name"]
        if name not in sources:
            rows.append((name, None, "missing"))
            continue
        path = os.path.join(target_root, name)
        sources[name].write.mode("overwrite").format(fmt).save(path)
        rows.append((name, spark.read.format(fmt).load(path).count(), "copied"))
    return spark.createDataFrame(rows, "table_name string, rows_copied bigint, status string")


def source_table_copy(spark: SparkSession, folder: str, target_root: str | None = None) -> DataFrame:
    target_root = target_root or work_path(spark, "source_table_copy")
    df = staging(spark, folder)
    sources = {"employee_staging": df, "employee_current": newest_per_employee(df)}
    control = spark.createDataFrame([("employee_staging", True), ("employee_current", True)],
                                    "table_name string, enabled boolean")
    return copy_tables(spark, sources, control, target_root)
