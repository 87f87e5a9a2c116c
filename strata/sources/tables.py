"""Declared schemas of the raw tables and a loader that enforces them.

Jobs read their inputs with a declared schema so that a changed upstream
file fails loudly instead of silently changing types.  Parquet keeps column
pruning and predicate pushdown: only the columns a plan uses are read.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

CUSTOMER_IMAGE = (
    "STRUCT<id: BIGINT, first_name: STRING, last_name: STRING, email: STRING, "
    "gender: STRING, club_status: STRING, comments: STRING, "
    "create_ts: TIMESTAMP_NTZ, update_ts: TIMESTAMP_NTZ>"
)

RAW_SCHEMAS: dict[str, str] = {
    "payments": (
        "step INT, type STRING, amount DOUBLE, nameOrig STRING, oldbalanceOrg DOUBLE, "
        "newbalanceOrig DOUBLE, nameDest STRING, oldbalanceDest DOUBLE, newbalanceDest DOUBLE, "
        "isFraud INT, isFlaggedFraud INT"
    ),
    "taxi_trips": (
        "VendorID INT, lpep_pickup_datetime TIMESTAMP_NTZ, lpep_dropoff_datetime TIMESTAMP_NTZ, "
        "store_and_fwd_flag STRING, PULocationID INT, DOLocationID INT, passenger_count DOUBLE, "
        "trip_distance DOUBLE, fare_amount DOUBLE, tip_amount DOUBLE, total_amount DOUBLE, "
        "payment_type INT"
    ),
    "dealer_sales": (
        "sale_id BIGINT, purchase_date DATE, dealer_origin STRING, motorcycle_name STRING, "
        "motorcycle_group STRING, price DOUBLE, qty INT, total DOUBLE"
    ),
    "employee_staging": (
        "BusinessEntityID BIGINT, NationalIDNumber STRING, LoginID STRING, JobTitle STRING, "
        "BirthDate DATE, MaritalStatus STRING, Gender STRING, HireDate DATE, SalariedFlag BOOLEAN, "
        "VacationHours INT, SickLeaveHours INT, CurrentFlag BOOLEAN, rowguid STRING, "
        "ModifiedDate TIMESTAMP_NTZ"
    ),
    "customer_cdc": (
        f"lsn BIGINT, topic STRING, topic_partition INT, op STRING, ts_ms BIGINT, "
        f"before {CUSTOMER_IMAGE}, after {CUSTOMER_IMAGE}"
    ),
    "ratings": (
        "rating_id BIGINT, user_id BIGINT, stars INT, rating_time TIMESTAMP_NTZ, channel STRING, "
        "message STRING"
    ),
    "businesses": (
        "business_id INT, title STRING, genre STRING, year INT, contact STRING, revenue DOUBLE"
    ),
    "business_txns": (
        "business_id INT, email_address STRING, card_number BIGINT, timestamp STRING, "
        "amount DECIMAL(12,2)"
    ),
    "news_posts": (
        "id BIGINT, date_gmt TIMESTAMP_NTZ, modified_gmt TIMESTAMP_NTZ, title STRING, "
        "content STRING, author STRUCT<display_name: STRING>, "
        "seo STRUCT<title: STRING, description: STRING>, sponsor STRUCT<name: STRING>, "
        "featured_image STRUCT<source: STRING>, "
        "comments STRUCT<comments: ARRAY<STRUCT<id: BIGINT, content: STRING>>>, "
        "categories ARRAY<STRUCT<id: BIGINT, name: STRING>>, "
        "tags ARRAY<STRUCT<id: BIGINT, name: STRING>>, "
        "companies ARRAY<STRUCT<id: BIGINT, name: STRING>>, "
        "vsitems ARRAY<STRING>, external_scripts ARRAY<STRING>"
    ),
    "holidays": "holiday_date DATE, holiday_name STRING, kind STRING",
    "lineage_nodes": (
        "resource_id STRING, resource_name STRING, resource_type STRING, file_path STRING, "
        "materialized STRING, source_name STRING, column_name STRING, test_type STRING, "
        "package_name STRING, is_enabled BOOLEAN, is_described BOOLEAN, depends_on ARRAY<STRING>"
    ),
}


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside a folder of ``<name>.parquet`` tables."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan one raw table, with its declared schema when one is known."""
    reader = spark.read
    if name in RAW_SCHEMAS:
        reader = reader.schema(RAW_SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


def define_files_table(spark: SparkSession, name: str, pattern: str, folder_column: str) -> None:
    """A temporary view over all Parquet files whose path matches ``pattern``, such as ``/trips/2021-*``.

    ``folder_column`` holds the name of the folder that a row's file is in.
    The files are listed anew by every query, so new ones that match show up
    without another definition.
    """
    quoted = pattern.replace("`", "``")
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW `{name}` AS SELECT *, "
              f"regexp_extract(_metadata.file_path, '([^/]+)/[^/]+$', 1) AS `{folder_column}` FROM parquet.`{quoted}`")
