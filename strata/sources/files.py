"""File sources and sinks: CSV, JSON, Parquet layouts, binary files, directories."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


# Never occurs in data: lets the parser tell an unquoted empty field (NULL) from "".
_NULL_MARK = "\u0000"


def read_csv(spark: SparkSession, path: str, sep: str = ",", header: bool = True,
             schema: str | None = None, multiline: bool = True) -> DataFrame:
    """Delimited text; a declared schema when given, otherwise inferred.

    An unquoted empty field is NULL and a quoted empty field ("") is empty
    text, matching what :func:`write_csv` produces.
    """
    reader = spark.read.option("sep", sep).option("header", header).option("multiLine", multiline) \
        .option("escape", '"').option("nullValue", _NULL_MARK).option("emptyValue", "")
    reader = reader.schema(schema) if schema else reader.option("inferSchema", True)
    return reader.csv(path)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Header row, fields quoted when needed; multi-line and padded text kept exactly.

    NULL is written as an empty field and empty text as a quoted empty string,
    so the two stay distinct when read back.
    """
    (df.write.mode(mode).option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def read_json(spark: SparkSession, path: str, schema: str | None = None, multiline: bool = False) -> DataFrame:
    reader = spark.read.option("multiLine", multiline)
    if schema:
        reader = reader.schema(schema)
    return reader.json(path)


def write_json(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    df.write.mode(mode).json(path)


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                  cluster_by: Sequence[str] = (), mode: str = "overwrite",
                  max_records_per_file: int | None = None) -> None:
    """Parquet with optional Hive partitions and rows clustered inside files.

    Rows are brought together by the partition columns first, so each task
    writes few folders; adaptive execution splits a large folder over tasks.
    """
    out = df
    if partition_by:
        out = out.hint("rebalance", *map(F.col, partition_by))
    if cluster_by:
        out = out.sortWithinPartitions(*partition_by, *cluster_by)
    writer = out.write.mode(mode)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_partitioned(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace only the partitions present in ``df``; other partitions stay as they are."""
    (df.hint("rebalance", *map(F.col, partition_by)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def read_blobs(spark: SparkSession, folder: str, glob: str = "*") -> DataFrame:
    """One row per file: path, name, label (parent folder), length and content."""
    df = spark.read.format("binaryFile").option("pathGlobFilter", glob) \
        .option("recursiveFileLookup", True).load(folder)
    return df.select(
        "path",
        F.regexp_extract("path", r"([^/]+)$", 1).alias("name"),
        F.regexp_extract("path", r"([^/]+)/[^/]+$", 1).alias("label"),
        "length", "content")


def load_directory(spark: SparkSession, folder: str, suffix: str = ".csv",
                   schema: dict[str, str] | None = None) -> dict[str, DataFrame]:
    """Each file of the folder, on any file system Spark reads, becomes a lazily scanned table named after the file."""
    tables = {}
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
    for entry in sorted(f.getPath().getName() for f in files):
        if entry.endswith(suffix):
            name = entry[: -len(suffix)]
            path = os.path.join(folder, entry)
            if suffix == ".parquet":
                tables[name] = spark.read.parquet(path)
            else:
                tables[name] = read_csv(spark, path, schema=(schema or {}).get(name))
    return tables


def convert(spark: SparkSession, src: str, dst: str, schema: str,
            timestamp_format: str = "yyyy-MM-dd HH:mm:ss") -> DataFrame:
    """CSV with a header into Parquet, with declared columns and parsed timestamps."""
    df = spark.read.option("header", True).option("timestampFormat", timestamp_format) \
        .option("timestampNTZFormat", timestamp_format).schema(schema).csv(src)
    df.write.mode("overwrite").parquet(dst)
    return spark.read.parquet(dst)
