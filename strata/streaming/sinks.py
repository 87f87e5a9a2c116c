"""Structured Streaming plumbing: file-backed stream sources and idempotent
micro-batch sinks.

A sink is a folder of Parquet partitions, one per micro-batch
(``ingest_batch=<id>``).  A replayed batch (after a failure between writing
and committing the checkpoint) overwrites its own partition, so the sink
holds each batch exactly once.  With a dedup key the batch first drops keys
already present in earlier batches, so repeats arriving in different
micro-batches land once.  New columns are picked up on read (schema merge).
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.sources.tables import RAW_SCHEMAS, table_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the file system that holds it."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def read_sink(spark: SparkSession, sink: str) -> DataFrame:
    """All batches of a sink, with columns merged across batches."""
    return spark.read.option("mergeSchema", True).parquet(sink).withColumn(
        "ingest_batch", F.col("ingest_batch").cast("long"))


def _files_per_batch(most: int | None) -> dict[str, int]:
    """Without a limit, a micro-batch takes all files that are there."""
    return {"maxFilesPerTrigger": most} if most else {}


def stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A raw table read as a stream of files, with its declared schema."""
    path = table_path(folder, name)
    if os.path.isdir(path):
        return stream_files(spark, path, RAW_SCHEMAS[name], max_files_per_trigger)
    return (spark.readStream.schema(RAW_SCHEMAS[name])
            .options(**_files_per_batch(max_files_per_trigger))
            .option("pathGlobFilter", os.path.basename(path))
            .parquet(os.path.dirname(path)))


def stream_files(spark: SparkSession, path: str, schema: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Any folder of Parquet files read as a stream, with a declared schema."""
    return spark.readStream.schema(schema).options(**_files_per_batch(max_files_per_trigger)).parquet(path)


def batch_writer(sink: str, transform: Callable[[DataFrame, int], DataFrame] | None = None,
                 dedup_key: str | None = None) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each batch to its own sink partition."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        out = transform(batch, batch_id) if transform else batch
        if dedup_key:
            out = out.dropDuplicates([dedup_key])
            if path_exists(spark, sink):
                # Only sink rows inside this batch's key range can match; the range filter reaches
                # the Parquet scan, so files of other ranges are skipped by their statistics.
                lo, hi = out.agg(F.min(dedup_key), F.max(dedup_key)).first()
                seen = (read_sink(spark, sink).filter(F.col("ingest_batch") != batch_id)
                        .filter(F.col(dedup_key).between(lo, hi)).select(dedup_key))
                out = out.join(seen, dedup_key, "left_anti")
        out.write.mode("overwrite").parquet(os.path.join(sink, f"ingest_batch={batch_id}"))

    return write


def run_to_sink(stream: DataFrame, sink: str, checkpoint: str,
                transform: Callable[[DataFrame, int], DataFrame] | None = None,
                dedup_key: str | None = None, available_now: bool = True) -> StreamingQuery:
    """Start a checkpointed query that appends micro-batches to ``sink``.

    With ``available_now`` the query processes everything present and stops,
    which makes scheduled incremental runs resume from the checkpoint.
    """
    writer = (stream.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(batch_writer(sink, transform, dedup_key)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")
    return writer.start()


def drain(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish, surfacing its error."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
