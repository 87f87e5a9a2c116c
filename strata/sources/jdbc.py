"""JDBC tables: partitioned reads (or a pushed-down query) and batched writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(spark: SparkSession, url: str, table: str | None = None, query: str | None = None,
              partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
              num_partitions: int = 8, properties: dict[str, str] | None = None) -> DataFrame:
    """A table, or a query run by the database, read in ``num_partitions`` parallel ranges."""
    reader = spark.read.format("jdbc").option("url", url)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if query is not None:
        reader = reader.option("query", query)
    else:
        reader = reader.option("dbtable", table)
    if partition_column is not None and query is None:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower)
                  .option("upperBound", upper).option("numPartitions", num_partitions))
    return reader.load()


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append", batch_size: int = 10_000,
               truncate: bool = False, properties: dict[str, str] | None = None) -> None:
    """Replace (``overwrite``), truncate-and-load (``truncate=True``) or append in batches."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table) \
        .option("batchsize", batch_size).option("truncate", truncate).mode(mode)
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()
