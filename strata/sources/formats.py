"""Any Spark data source by name, and seed files loaded with inferred types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SEED_TYPES = {"bigint": "bigint", "double": "double", "date": "date", "datetime": "timestamp_ntz",
              "boolean": "boolean", "text": "string"}


def read_format(spark: SparkSession, fmt: str, path: str | None = None, schema: str | None = None,
                **options) -> DataFrame:
    """``spark.read.format(fmt)`` with options; connectors must be on the classpath."""
    reader = spark.read.format(fmt).options(**{k: str(v) for k, v in options.items()})
    if schema:
        reader = reader.schema(schema)
    return reader.load(path) if path else reader.load()


def write_format(df: DataFrame, fmt: str, path: str | None = None, mode: str = "append", **options) -> None:
    writer = df.write.format(fmt).mode(mode).options(**{k: str(v) for k, v in options.items()})
    writer.save(path) if path else writer.save()


def load_seed(spark: SparkSession, path: str, overrides: dict[str, str] | None = None) -> DataFrame:
    """A CSV seed read as text, each column cast to the first type all its values fit.

    'null' and empty text are NULL; a byte-order mark at the start is skipped;
    ``overrides`` fix a column's type by name.  Type inference is one
    aggregation over the file.
    """
    from strata.plans.employee import infer_seed_types

    raw = (spark.read.option("header", True).option("encoding", "UTF-8").option("multiLine", True)
           .option("escape", '"').csv(path))
    raw = raw.toDF(*[c.lstrip("﻿") for c in raw.columns])
    cleaned = raw.select(*[F.when(F.lower(F.trim(c)).isin("", "null"), None).otherwise(F.col(c)).alias(c)
                           for c in raw.columns])
    types = {r["column_name"]: SEED_TYPES[r["inferred_type"]] for r in infer_seed_types(cleaned).collect()}
    types.update(overrides or {})
    out = []
    for c in cleaned.columns:
        col = F.col(c)
        if types[c] == "boolean":
            col = F.lower(col)
        out.append(col.cast(types[c]).alias(c))
    return cleaned.select(*out)
