"""Continuous jobs: the change-feed sink, rating and transaction enrichment,
landing ratings with a growing schema, and low-rating alerts.

Each job reads its source as a stream, checkpoints progress and appends to
idempotent sinks (see :mod:`strata.streaming.sinks`).  The current customer
table is a state of its own: a run first merges the changes that are new, and
then joins the ratings with it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.relational import latest_per_key
from strata.plans.customers import IMAGE_FIELDS, change_events, unwrap_cdc
from strata.session import work_path
from strata.sources.tables import read_table
from strata.sources.versioned import VersionedTable
from strata.streaming.sinks import (batch_writer, drain, path_exists, read_sink, run_to_sink, stream_files,
                                    stream_table)

RATING_COLUMNS = ["rating_id", "user_id", "stars", "rating_time", "channel", "message"]


def cdc_stream_sink(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Flattened change rows appended once per distinct lsn, across restarts."""
    root = root or work_path(spark, "customer_cdc_stream_sink")
    sink, ckpt = os.path.join(root, "sink"), os.path.join(root, "_checkpoint")
    query = run_to_sink(stream_table(spark, folder, "customer_cdc"), sink, ckpt,
                        transform=lambda b, _: unwrap_cdc(b), dedup_key="lsn")
    drain(query)
    return read_sink(spark, sink)


def enriched_ratings(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Each rating of a present customer with the customer's name and club status."""
    root = root or work_path(spark, "ratings_enriched_stream")
    sink, ckpt = os.path.join(root, "sink"), os.path.join(root, "_checkpoint")

    update_customers(spark, folder, os.path.join(root, "customers"))

    def enrich(batch: DataFrame, _batch_id: int) -> DataFrame:
        customers = present_customers(batch.sparkSession, os.path.join(root, "customers")).select(
            F.col("id").alias("user_id"), "first_name", "last_name", "club_status")
        return batch.join(customers, "user_id", "inner").select(
            *RATING_COLUMNS, "first_name", "last_name", "club_status")

    drain(run_to_sink(stream_table(spark, folder, "ratings"), sink, ckpt, transform=enrich))
    return read_sink(spark, sink).drop("ingest_batch")


def ratings_to_table(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Every rating row once per occurrence, plus the trimmed message length."""
    root = root or work_path(spark, "ratings_stream_to_table")
    sink, ckpt = os.path.join(root, "sink"), os.path.join(root, "_checkpoint")

    def land(batch: DataFrame, _batch_id: int) -> DataFrame:
        return batch.withColumn("msg_len", F.length(F.trim("message")).cast("int"))

    drain(run_to_sink(stream_table(spark, folder, "ratings"), sink, ckpt, transform=land))
    return read_sink(spark, sink).drop("ingest_batch")


def land_files(spark: SparkSession, source: str, schema: str, root: str) -> DataFrame:
    """Append the new Parquet files of the folder ``source`` to the table at ``root``, and return all of it.

    A run takes up where the last one stopped, also when ``schema`` has gained
    columns since: these are added to the table, and are NULL in the rows that
    landed before.  Columns are never taken away.  Without new files nothing changes.
    """
    table, ckpt = os.path.join(root, "table"), os.path.join(root, "_checkpoint")
    drain(run_to_sink(stream_files(spark, source, schema), table, ckpt))
    wanted = spark.createDataFrame([], schema)
    if not path_exists(spark, table):
        return wanted
    return wanted.unionByName(read_sink(spark, table).drop("ingest_batch"), allowMissingColumns=True)


def txn_enrichment(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Each transaction joined to its business (inner; orphans give nothing)."""
    root = root or work_path(spark, "business_txn_enrichment")
    sink, ckpt = os.path.join(root, "sink"), os.path.join(root, "_checkpoint")

    def enrich(batch: DataFrame, _batch_id: int) -> DataFrame:
        businesses = read_table(batch.sparkSession, folder, "businesses").select("business_id", "title", "genre")
        return batch.join(businesses, "business_id", "inner").select(
            "business_id", "title", "genre", "email_address", "card_number", "timestamp", "amount")

    drain(run_to_sink(stream_table(spark, folder, "business_txns"), sink, ckpt, transform=enrich))
    return read_sink(spark, sink).drop("ingest_batch")


def rating_alerts(batch: DataFrame, customers: DataFrame, max_stars: int = 2) -> DataFrame:
    """Route each rating: 'fallback' when unusable, 'alert' for a low platinum rating, else nothing."""
    people = customers.select(F.col("id").alias("user_id"), "first_name", "last_name", "club_status",
                              F.lit(True).alias("_known"))
    joined = batch.join(people, "user_id", "left")
    unusable = F.col("stars").isNull() | F.col("user_id").isNull() | F.col("_known").isNull()
    alert = (F.col("club_status") == "platinum") & (F.col("stars") <= max_stars)
    message = F.concat(F.col("first_name"), F.lit(" "), F.col("last_name"), F.lit(" ("),
                       F.col("user_id").cast("string"), F.lit(") rated "), F.col("stars").cast("string"),
                       F.lit(" on "), F.coalesce(F.col("channel"), F.lit("unknown")))
    routed = joined.select(
        "rating_id",
        F.when(unusable, F.lit("fallback")).when(alert, F.lit("alert")).alias("route"),
        F.when(~unusable & alert, message).alias("message"))
    return routed.filter(F.col("route").isNotNull())


def low_rating_alerts(spark: SparkSession, folder: str, max_stars: int = 2, root: str | None = None) -> DataFrame:
    """Alerts and fallback rows in two sinks; each rating_id is routed once."""
    root = root or work_path(spark, "platinum_low_rating_alerts")
    routed_sink, ckpt = os.path.join(root, "routed"), os.path.join(root, "_checkpoint")
    alert_sink, fallback_sink = os.path.join(root, "alerts"), os.path.join(root, "fallback")
    update_customers(spark, folder, os.path.join(root, "customers"))

    def route(batch: DataFrame, batch_id: int) -> DataFrame:
        customers = present_customers(batch.sparkSession, os.path.join(root, "customers"))
        out = rating_alerts(batch.dropDuplicates(["rating_id"]), customers, max_stars)
        if path_exists(batch.sparkSession, routed_sink):
            seen = read_sink(batch.sparkSession, routed_sink).filter(F.col("ingest_batch") != batch_id)
            out = out.join(seen.select("rating_id"), "rating_id", "left_anti")
        part = f"ingest_batch={batch_id}"
        out.filter("route = 'alert'").write.mode("overwrite").parquet(os.path.join(alert_sink, part))
        out.filter("route = 'fallback'").write.mode("overwrite").parquet(os.path.join(fallback_sink, part))
        return out

    drain(run_to_sink(stream_table(spark, folder, "ratings"), routed_sink, ckpt, transform=route,
                      dedup_key="rating_id"))
    return read_sink(spark, routed_sink).drop("ingest_batch")


def _rating_events(spark: SparkSession, folder: str, watermark: str) -> DataFrame:
    """Ratings as a stream with event time as TIMESTAMP (UTC), repeats dropped within the watermark."""
    from strata.functions.dates import epoch_micros

    stream = stream_table(spark, folder, "ratings").withColumn(
        "_event", F.timestamp_micros(epoch_micros(F.col("rating_time"))))
    return stream.withWatermark("_event", watermark).dropDuplicatesWithinWatermark(["rating_id"])


def _wall_clock(instant):
    """A UTC instant back as a timestamp without zone, from its epoch value (no session time zone)."""
    from strata.functions.dates import from_epoch_micros

    return from_epoch_micros(F.unix_micros(instant))


def latest_rows(sink: DataFrame, keys: list[str]) -> DataFrame:
    """For an update-mode sink, each key's row from the newest batch that wrote it."""
    others = [c for c in sink.columns if c not in keys and c != "ingest_batch"]
    best = sink.groupBy(*keys).agg(F.max(F.struct("ingest_batch", *others)).alias("_b"))
    return best.select(*keys, *[F.col("_b").getField(c).alias(c) for c in others])


def windowed_counts_stream(spark: SparkSession, folder: str, size: int = 60, watermark: str = "30 days",
                           root: str | None = None) -> DataFrame:
    """Live bucket counts per channel: tumbling event-time windows in update mode.

    Each micro-batch writes the buckets it changed; reading keeps each
    bucket's newest count.  Rows later than the watermark would be dropped,
    so the watermark is set wider than the lateness the feed shows.
    """
    root = root or work_path(spark, "ratings_windowed_counts_stream")
    sink, ckpt = os.path.join(root, "sink"), os.path.join(root, "_checkpoint")
    events = _rating_events(spark, folder, watermark)
    counts = events.groupBy(F.window("_event", f"{size} minutes").alias("w"), "channel").agg(
        F.count("*").alias("n_ratings")).select(
        _wall_clock(F.col("w.start")).alias("bucket_start"),
        _wall_clock(F.col("w.end")).alias("bucket_end"), "channel", "n_ratings")
    query = (counts.writeStream.outputMode("update").option("checkpointLocation", ckpt)
             .foreachBatch(batch_writer(sink)).trigger(availableNow=True).start())
    drain(query)
    return latest_rows(read_sink(spark, sink), ["bucket_start", "bucket_end", "channel"])


def top_raters_stream(spark: SparkSession, folder: str, k: int = 5, watermark: str = "30 days",
                      root: str | None = None) -> DataFrame:
    """Running leaderboard: per-user counts kept as streaming state, the top k read from the sink."""
    from strata.operators.relational import top_k

    root = root or work_path(spark, "ratings_top_raters_stream")
    sink, ckpt = os.path.join(root, "sink"), os.path.join(root, "_checkpoint")
    events = _rating_events(spark, folder, watermark).filter(F.col("user_id").isNotNull())
    counts = events.groupBy("user_id").agg(F.count("*").alias("n_ratings"))
    query = (counts.writeStream.outputMode("update").option("checkpointLocation", ckpt)
             .foreachBatch(batch_writer(sink)).trigger(availableNow=True).start())
    drain(query)
    board = latest_rows(read_sink(spark, sink), ["user_id"])
    return top_k(board, [F.desc("n_ratings"), F.asc("user_id")], k).select("rank", "user_id", "n_ratings")


def archive_stream(spark: SparkSession, folder: str, per_file: int = 100, fmt: str = "json",
                   root: str | None = None) -> DataFrame:
    """Change events archived as JSON (or CSV) files per topic and partition, at most ``per_file`` per file.

    A file sink with a checkpoint: restarts continue where they stopped and
    files of a finished batch are never written twice.
    """
    root = root or work_path(spark, "customer_change_archive_stream")
    out, ckpt = os.path.join(root, "files"), os.path.join(root, "_checkpoint")
    events = stream_table(spark, folder, "customer_cdc").select(
        "lsn", "topic", "topic_partition", "op", "ts_ms", F.to_json("before").alias("before"),
        F.to_json("after").alias("after"))
    query = (events.writeStream.format(fmt).option("checkpointLocation", ckpt).option("path", out)
             .option("maxRecordsPerFile", per_file).partitionBy("topic", "topic_partition")
             .trigger(availableNow=True).start())
    drain(query)
    return spark.read.format(fmt).schema(
        "lsn bigint, op string, ts_ms bigint, before string, after string, topic string, topic_partition int"
    ).load(out)


def update_customers(spark: SparkSession, folder: str, root: str) -> None:
    """Merge the change events that came since the last run into the customer state at ``root``.

    State is one row per customer id: the highest-lsn event seen so far,
    deletes included as tombstones, so a late event with a lower lsn can never
    win.  Each micro-batch merges its newest event per id into the state and
    writes the result as a new table version.
    """
    state = VersionedTable(spark, os.path.join(root, "state"))

    def merge(batch: DataFrame, _batch_id: int) -> None:
        newest = latest_per_key(change_events(batch).select("id", "lsn", "op", "after"), "id", ["lsn"])
        current = state.read()
        merged = newest if current is None else latest_per_key(current.unionByName(newest), "id", ["lsn"])
        state.write(merged)

    query = (stream_table(spark, folder, "customer_cdc").writeStream
             .option("checkpointLocation", os.path.join(root, "_checkpoint"))
             .foreachBatch(merge).trigger(availableNow=True).start())
    drain(query)


def present_customers(spark: SparkSession, root: str) -> DataFrame:
    """The customers of the state at ``root`` whose last event is not a delete."""
    state = VersionedTable(spark, os.path.join(root, "state")).read()
    return state.filter(F.col("op") != "d").select(*[F.col("after").getField(c).alias(c) for c in IMAGE_FIELDS], "lsn")


def changelog_table_stream(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The current customer table, kept up to date from the change stream."""
    root = root or work_path(spark, "customer_changelog_stream")
    update_customers(spark, folder, root)
    return present_customers(spark, root)


def encode_json(df: DataFrame, key_cols: list[str]) -> DataFrame:
    """Rows as messages: key (JSON of the key columns) and value (JSON of the whole row)."""
    return df.select(F.to_json(F.struct(*key_cols)).alias("key"), F.to_json(F.struct(*df.columns)).alias("value"))


def decode_json(messages: DataFrame, schema: str, value_col: str = "value") -> DataFrame:
    """Typed columns back from JSON message values; unparsable values give NULL fields."""
    return messages.select(F.from_json(F.col(value_col), schema).alias("_v")).select("_v.*")
