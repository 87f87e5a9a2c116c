"""Cut a corpus into equal shards along a Hilbert curve over its metadata.

Source, language and text size are quantised to ``BITS`` bits each and make a
point in a cube.  Documents are sorted by the place of their point on the
Hilbert curve, which keeps near points together in all dimensions at once, and
cut into runs of equal length.  A reader that filters by any of the dimensions
can then skip most shards by their column statistics.

The sort is a range partitioning that also splits a point with very many
documents, by their id; each task numbers its own rows.  Text never moves.
NULL values sort before all others, NULL and empty texts have no bytes.
Repeated rows each take a slot; an empty table gives no shards.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.session import ensure_checkpoint_dir
from strata.sources.tables import read_table

BITS = 8
_ROW = (1 << 33) - 1


def hilbert_index(points: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of each row of coordinates below ``2 ** bits``.

    From the highest bit down, each level says in which half of every axis a
    point lies, and turns the axes so that the curve goes on where it left off.
    """
    x = points.astype(np.int64).T.copy()
    dims = len(x)
    for level in range(bits - 1, 0, -1):
        below = (1 << level) - 1
        for axis in range(dims):
            upper = (x[axis] >> level & 1).astype(bool)
            swap = np.where(upper, 0, (x[0] ^ x[axis]) & below)
            x[0] ^= np.where(upper, below, swap)
            x[axis] ^= swap
    gray = np.zeros(x.shape[1], np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in range(dims):
            gray = gray << 1 | x[axis] >> level & 1
    # The axes of all levels in a row are one Gray code.
    shift = 1
    while shift < dims * bits:
        gray ^= gray >> shift
        shift *= 2
    return gray


def curve_place(columns: Sequence[Column], bits: int = BITS) -> Column:
    @F.arrow_udf("long")
    def place(*axes: pa.Array) -> pa.Array:
        return pa.array(hilbert_index(np.stack([a.to_numpy(zero_copy_only=False) for a in axes], 1), bits))

    return place(*columns)


def _ranked(docs: DataFrame, column: str, bits: int) -> DataFrame:
    """Add ``_<column>``: the place of its value in the sorted distinct ones, so that equal shares of rows differ."""
    counts = docs.groupBy(column).agg(F.count("*").alias("_n"))
    order = Window.orderBy(F.col(column).asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("_n").over(order), F.lit(0)) / F.sum("_n").over(Window.partitionBy())
    codes = counts.select(F.col(column).alias("_value"), F.floor(before * (1 << bits)).cast("int").alias(f"_{column}"))
    return docs.join(codes, F.col(column).eqNullSafe(F.col("_value"))).drop("_value")


def assign_shards(docs: DataFrame, shards: int, bits: int = BITS) -> DataFrame:
    """Add ``shard`` and ``slot`` (from 0, without gaps) to rows of ``doc_id``, ``source``, ``lang`` and ``size``."""
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    log_size = F.least(F.floor(F.log2(F.col("size") + 1) * (1 << bits) / 32), F.lit((1 << bits) - 1)).cast("int")
    points = _ranked(_ranked(docs, "source", bits), "lang", bits).withColumn("_size", log_size)
    points = points.withColumn("_place", curve_place([F.col("_source"), F.col("_lang"), F.col("_size")], bits))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = ["_place", "doc_id"]
    placed = (points.select(*docs.columns, "_place").repartitionByRange(tasks, *order).sortWithinPartitions(*order)
              .withColumn("_id", F.monotonically_increasing_id()).checkpoint())
    task = F.shiftright("_id", 33)
    before = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy(task.alias("_task")).agg(F.count("*").alias("_n"))
              .select("_task", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"),
                      F.sum("_n").over(Window.partitionBy()).alias("_all")))
    # One row for each task.
    ranked = placed.withColumn("_task", task).join(F.broadcast(starts), "_task").withColumn(
        "_rank", F.col("_start") + F.col("_id").bitwiseAND(_ROW))
    # The first ``more`` shards hold one row more than the others.
    each, more = F.floor(F.col("_all") / shards), F.col("_all") % shards
    cut = more * (each + 1)
    shard = F.when(F.col("_rank") < cut, F.floor(F.col("_rank") / (each + 1))).otherwise(
        more + F.floor((F.col("_rank") - cut) / F.greatest(each, F.lit(1))))
    first = F.col("shard") * each + F.least(F.col("shard"), more)
    return ranked.withColumn("shard", shard.cast("int")).select(
        *docs.columns, "shard", (F.col("_rank") - first).cast("long").alias("slot"))


def write_shards(docs: DataFrame, path: str, shards: int) -> None:
    """Write whole documents as one folder per shard, each sorted along the curve."""
    # Rows travel whole, as ids may repeat or be missing.
    rows = docs.select("doc_id", "source", "lang", F.coalesce(F.octet_length("text"), F.lit(0)).alias("size"),
                       F.struct(*[f"`{c}`" for c in docs.columns if c not in ("shard", "slot")]).alias("row"))
    (assign_shards(rows, shards).select("row.*", "shard", "slot").repartitionByRange(shards, "shard", "slot")
     .sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path))


def document_shards(spark: SparkSession, folder: str, shards: int = 24) -> DataFrame:
    """Put every document into one of 24 shards with row counts at most one apart."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "source", "lang", (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    return assign_shards(docs, shards).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard",
                                              "slot", F.lit(None).cast("int").alias("grown_shard"))
