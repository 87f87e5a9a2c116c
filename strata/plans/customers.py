"""Customer change feed (Debezium-style envelopes): flattening, the current
table, type-2 history (timestamp, check and hard-delete strategies), polling,
latest changes and archiving.

Envelopes are ordered by log position (lsn) within a customer id; event time
(ts_ms) never decides order.  Ordered per-key logic runs through
:func:`strata.operators.scan.scan`, which stays parallel for a customer with
a very long history.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.dates import epoch_millis_to_ts, timestamp_text
from strata.operators.ranking import group_positions
from strata.operators.relational import join_null_safe, latest_per_key, latest_with_ties, with_scalar
from strata.operators.scan import scan
from strata.session import work_path
from strata.sources.tables import read_table
from strata.streaming.sinks import path_exists

IMAGE_FIELDS = ["id", "first_name", "last_name", "email", "gender", "club_status", "comments",
                "create_ts", "update_ts"]


def raw_changes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "customer_cdc")


def unwrap_cdc(envelopes: DataFrame) -> DataFrame:
    """Flat change rows: the row image (before-image for deletes), operation, topic and event time."""
    image = F.when(F.col("op") == "d", F.col("before")).otherwise(F.col("after"))
    return (envelopes.distinct()
            .filter(F.col("after").isNotNull() | F.col("before").isNotNull())
            .select("lsn", "op", (F.col("op") == "d").alias("deleted"),
                    *[image.getField(c).alias(c) for c in IMAGE_FIELDS],
                    epoch_millis_to_ts("ts_ms").alias("event_ts"),
                    F.col("topic").alias("source_topic"),
                    F.substring_index("topic", ".", -1).alias("table_name"),
                    "topic_partition"))


def cdc_unwrap(spark: SparkSession, folder: str) -> DataFrame:
    return unwrap_cdc(raw_changes(spark, folder))


CDC_UNWRAP_SQL = """
SELECT DISTINCT lsn, op, op = 'd' AS deleted,
  CASE WHEN op = 'd' THEN before.id ELSE after.id END AS id,
  CASE WHEN op = 'd' THEN before.first_name ELSE after.first_name END AS first_name,
  CASE WHEN op = 'd' THEN before.last_name ELSE after.last_name END AS last_name,
  CASE WHEN op = 'd' THEN before.email ELSE after.email END AS email,
  CASE WHEN op = 'd' THEN before.gender ELSE after.gender END AS gender,
  CASE WHEN op = 'd' THEN before.club_status ELSE after.club_status END AS club_status,
  CASE WHEN op = 'd' THEN before.comments ELSE after.comments END AS comments,
  CASE WHEN op = 'd' THEN before.create_ts ELSE after.create_ts END AS create_ts,
  CASE WHEN op = 'd' THEN before.update_ts ELSE after.update_ts END AS update_ts,
  CAST(make_timestamp(ts_ms * 1000) AS TIMESTAMP) AS event_ts, topic AS source_topic,
  string_split(topic, '.')[-1] AS table_name, topic_partition
FROM customer_cdc WHERE after IS NOT NULL OR before IS NOT NULL
"""


def change_events(envelopes: DataFrame) -> DataFrame:
    """Distinct envelopes keyed by customer id (after.id, or before.id for deletes).

    An envelope whose key image is missing cannot be attributed to a customer
    and is left out.
    """
    return (envelopes.distinct()
            .withColumn("id", F.when(F.col("op") == "d", F.col("before.id")).otherwise(F.col("after.id")))
            .filter(F.col("id").isNotNull()))


def current_customers(envelopes: DataFrame) -> DataFrame:
    """The current customer table: each id's highest-lsn event, unless it is a delete."""
    ev = change_events(envelopes).select("id", "lsn", "op", "after")
    newest = latest_per_key(ev, "id", ["lsn"])
    return newest.filter(F.col("op") != "d").select(
        *[F.col("after").getField(c).alias(c) for c in IMAGE_FIELDS], "lsn")


def changelog_table(spark: SparkSession, folder: str) -> DataFrame:
    return current_customers(raw_changes(spark, folder))


_EVENTS_SQL = """
SELECT * FROM (SELECT DISTINCT lsn, op, ts_ms, before, after,
                      CASE WHEN op = 'd' THEN before.id ELSE after.id END AS id FROM customer_cdc)
WHERE id IS NOT NULL
"""
_CURRENT_SQL = f"""
SELECT after.id AS id, after.first_name AS first_name, after.last_name AS last_name, after.email AS email,
  after.gender AS gender, after.club_status AS club_status, after.comments AS comments,
  after.create_ts AS create_ts, after.update_ts AS update_ts, lsn
FROM ({_EVENTS_SQL}) QUALIFY row_number() OVER (PARTITION BY id ORDER BY lsn DESC) = 1 AND op <> 'd'
"""
CHANGELOG_TABLE_SQL = _CURRENT_SQL


def _states(envelopes: DataFrame) -> DataFrame:
    """After-images of non-delete events, one per distinct envelope."""
    ev = change_events(envelopes).filter((F.col("op") != "d") & F.col("after").isNotNull())
    return ev.select("lsn", *[F.col("after").getField(c).alias(c) for c in IMAGE_FIELDS])


def _scd_id(key: str, ts: str):
    return F.md5(F.concat(F.col(key).cast("string"), F.lit("|"), timestamp_text(ts)))


def snapshot_timestamp(envelopes: DataFrame, key: str = "id", updated_at: str = "update_ts") -> DataFrame:
    """Type-2 history, timestamp strategy: a state opens a version when its
    updated_at is later than the current version's valid_from.

    The current version's valid_from is always the greatest updated_at seen so
    far (ignored states never exceed it), so "opens a version" is a running
    max comparison in lsn order.
    """
    states = _states(envelopes)
    scanned = scan(states, [key], ["lsn"], running_max=[updated_at])
    opened = scanned.filter((F.col("_pos") == 0) | (F.col(updated_at) > F.col(f"max_before_{updated_at}")))
    versions = scan(opened.drop("_pos", f"max_before_{updated_at}"), [key], ["lsn"], next_=[updated_at])
    return versions.select(
        _scd_id(key, updated_at).alias("scd_id"), *IMAGE_FIELDS,
        F.col(updated_at).alias("valid_from"), F.col(f"next_{updated_at}").alias("valid_to"))


def customer_snapshot_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    return snapshot_timestamp(raw_changes(spark, folder)).select(
        "scd_id", "id", "email", "club_status", "update_ts", "valid_from", "valid_to")


_STATES_SQL = f"""
SELECT lsn, after.id AS id, after.email AS email, after.club_status AS club_status, after.update_ts AS update_ts
FROM ({_EVENTS_SQL}) WHERE op <> 'd' AND after IS NOT NULL
"""


def _ts_text_sql(col: str) -> str:
    return (f"CASE WHEN microsecond({col}) % 1000000 = 0 THEN strftime({col}, '%Y-%m-%d %H:%M:%S') "
            f"ELSE strftime({col}, '%Y-%m-%d %H:%M:%S') || '.' || "
            f"rtrim(lpad(CAST(microsecond({col}) % 1000000 AS VARCHAR), 6, '0'), '0') END")


SNAPSHOT_TIMESTAMP_SQL = f"""
WITH s AS ({_STATES_SQL}),
m AS (SELECT *, max(update_ts) OVER (PARTITION BY id ORDER BY lsn ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior,
             row_number() OVER (PARTITION BY id ORDER BY lsn) AS rn FROM s),
v AS (SELECT * FROM m WHERE rn = 1 OR update_ts > prior)
SELECT md5(CAST(id AS VARCHAR) || '|' || {_ts_text_sql('update_ts')}) AS scd_id, id, email, club_status, update_ts,
       update_ts AS valid_from, lead(update_ts) OVER (PARTITION BY id ORDER BY lsn) AS valid_to
FROM v
"""


def snapshot_check(envelopes: DataFrame, cols: Sequence[str] = ("email", "club_status"), key: str = "id",
                   updated_at: str = "update_ts") -> DataFrame:
    """Type-2 history, check strategy: a state opens a version when any checked
    column differs (NULL-safely) from the current version.

    Ignored states equal the current version in every checked column, so
    comparing with the previous state is the same as comparing with the
    current version.
    """
    cols = list(cols)
    states = _states(envelopes)
    scanned = scan(states, [key], ["lsn"], prev=cols)
    changed = None
    for c in cols:
        diff = ~F.col(c).eqNullSafe(F.col(f"prev_{c}"))
        changed = diff if changed is None else changed | diff
    opened = scanned.filter((F.col("_pos") == 0) | changed).select("lsn", key, *cols, updated_at)
    versions = scan(opened, [key], ["lsn"], next_=[updated_at])
    return versions.select(_scd_id(key, updated_at).alias("scd_id"), key, *cols,
                           F.col(updated_at).alias("valid_from"),
                           F.col(f"next_{updated_at}").alias("valid_to"))


def customer_snapshot_check(spark: SparkSession, folder: str) -> DataFrame:
    return snapshot_check(raw_changes(spark, folder))


SNAPSHOT_CHECK_SQL = f"""
WITH s AS ({_STATES_SQL}),
m AS (SELECT *, lag(email) OVER w AS pe, lag(club_status) OVER w AS pc, row_number() OVER w AS rn
      FROM s WINDOW w AS (PARTITION BY id ORDER BY lsn)),
v AS (SELECT * FROM m WHERE rn = 1 OR email IS DISTINCT FROM pe OR club_status IS DISTINCT FROM pc)
SELECT md5(CAST(id AS VARCHAR) || '|' || {_ts_text_sql('update_ts')}) AS scd_id, id, email, club_status,
       update_ts AS valid_from, lead(update_ts) OVER (PARTITION BY id ORDER BY lsn) AS valid_to
FROM v
"""


def snapshot_hard_deletes(envelopes: DataFrame, key: str = "id", updated_at: str = "update_ts") -> DataFrame:
    """Timestamp-strategy history where a delete closes the open version at the
    delete's event time and a later event opens a new one.

    Each event gets a segment number, the count of deletes before it; the
    timestamp rule then runs inside (id, segment), and the last version of a
    segment is closed by the delete that ends it.
    """
    ev = change_events(envelopes).select(
        "lsn", key, "op", (F.col("op") == "d").alias("_is_delete"),
        epoch_millis_to_ts("ts_ms").alias("_event_ts"),
        *[F.col("after").getField(c).alias(c) for c in IMAGE_FIELDS if c != key])
    seg = scan(ev, [key], ["lsn"], running_count=["_is_delete"]).withColumnRenamed(
        "count_before__is_delete", "_seg").drop("_pos")
    deletes = seg.filter("_is_delete").select(key, "_seg", F.col("_event_ts").alias("_closed_at"))
    states = seg.filter(~F.col("_is_delete") & F.col(updated_at).isNotNull())
    scanned = scan(states, [key, "_seg"], ["lsn"], running_max=[updated_at])
    opened = scanned.filter((F.col("_pos") == 0) | (F.col(updated_at) > F.col(f"max_before_{updated_at}")))
    versions = scan(opened.drop("_pos", f"max_before_{updated_at}"), [key, "_seg"], ["lsn"], next_=[updated_at])
    closed = join_null_safe(versions, deletes, [key, "_seg"], "left")
    return closed.select(
        _scd_id(key, updated_at).alias("scd_id"), key, "club_status",
        F.col(updated_at).alias("valid_from"),
        F.coalesce(F.col(f"next_{updated_at}"), F.col("_closed_at")).alias("valid_to"))


def customer_snapshot_hard_deletes(spark: SparkSession, folder: str) -> DataFrame:
    return snapshot_hard_deletes(raw_changes(spark, folder))


SNAPSHOT_HARD_DELETES_SQL = f"""
WITH e AS (SELECT lsn, id, op, op = 'd' AS is_del, CAST(make_timestamp(ts_ms * 1000) AS TIMESTAMP) AS ets,
                  after.club_status AS club_status, after.update_ts AS update_ts FROM ({_EVENTS_SQL})),
g AS (SELECT *, coalesce(sum(CAST(is_del AS INTEGER)) OVER (PARTITION BY id ORDER BY lsn
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS seg FROM e),
s AS (SELECT *, max(update_ts) OVER (PARTITION BY id, seg ORDER BY lsn ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior,
             row_number() OVER (PARTITION BY id, seg ORDER BY lsn) AS rn FROM g WHERE NOT is_del AND update_ts IS NOT NULL),
v AS (SELECT * FROM s WHERE rn = 1 OR update_ts > prior),
d AS (SELECT id, seg, ets AS closed_at FROM g WHERE is_del)
SELECT md5(CAST(v.id AS VARCHAR) || '|' || {_ts_text_sql('update_ts')}) AS scd_id, v.id, club_status,
       update_ts AS valid_from,
       coalesce(lead(update_ts) OVER (PARTITION BY v.id, v.seg ORDER BY lsn), d.closed_at) AS valid_to
FROM v LEFT JOIN d ON d.id = v.id AND d.seg = v.seg
"""


def changes_since(envelopes: DataFrame, since_lsn: int, include_deletes: bool = False) -> DataFrame:
    """Inserts and updates after ``since_lsn`` with the customer's current row, newest first."""
    ops = ["c", "u", "d"] if include_deletes else ["c", "u"]
    ev = change_events(envelopes).filter((F.col("lsn") > since_lsn) & F.col("op").isin(ops)) \
        .select("lsn", "op", "id")
    current = current_customers(envelopes).select(
        "id", F.col("club_status").alias("current_club_status"), F.col("email").alias("current_email"))
    joined = join_null_safe(ev, current, ["id"], "left")
    cursor = ev.agg(F.max("lsn").alias("next_lsn"))
    return with_scalar(joined, cursor).orderBy(F.desc("lsn"))


def save_cursor(spark: SparkSession, path: str, next_lsn: int | None) -> None:
    """Add the position to the stored ones; the highest counts, so a failed write loses none."""
    spark.createDataFrame([(next_lsn,)], "next_lsn bigint").coalesce(1).write.mode("append").json(path)


def load_cursor(spark: SparkSession, path: str, default: int) -> int:
    """The stored cursor, or ``default`` when none has been saved yet."""
    if not path_exists(spark, path):
        return default
    stored = spark.read.schema("next_lsn bigint").json(path).agg(F.max("next_lsn")).first()[0]
    return default if stored is None else int(stored)


def customer_changes_since(spark: SparkSession, folder: str, since_lsn: int = 1_005_000,
                           include_deletes: bool = False, cursor_path: str | None = None) -> DataFrame:
    """One poll: the changes after the stored cursor, or after ``since_lsn`` in the first poll.

    The cursor for the next poll is stored once the batch is written.
    """
    root = work_path(spark, "customer_changes_since")
    cursor_path = cursor_path or os.path.join(root, "cursor")
    since_lsn = load_cursor(spark, cursor_path, since_lsn)
    out = changes_since(raw_changes(spark, folder), since_lsn, include_deletes)
    batch_path = os.path.join(root, "batch")
    out.write.parquet(batch_path)
    result = spark.read.parquet(batch_path)
    top = result.agg(F.max("next_lsn")).first()[0]
    save_cursor(spark, cursor_path, top if top is not None else since_lsn)
    return result.orderBy(F.desc("lsn"))


CHANGES_SINCE_SQL = f"""
WITH e AS (SELECT lsn, op, id FROM ({_EVENTS_SQL}) WHERE lsn > 1005000 AND op IN ('c', 'u')),
c AS ({_CURRENT_SQL})
SELECT e.lsn, e.op, e.id, c.club_status AS current_club_status, c.email AS current_email,
       (SELECT max(lsn) FROM e) AS next_lsn
FROM e LEFT JOIN c ON c.id = e.id ORDER BY e.lsn DESC
"""


def latest_changes(envelopes: DataFrame, ops: Sequence[str] = ("c", "u")) -> DataFrame:
    """Per customer, every event of the chosen operations at its newest ts_ms (ties kept)."""
    ev = change_events(envelopes).filter(F.col("op").isin(list(ops)))
    newest = latest_with_ties(ev, "id", "ts_ms")
    return newest.select("lsn", "id", F.col("op").alias("change_flag"), F.col("after.club_status").alias("club_status"))


def customer_latest_changes(spark: SparkSession, folder: str) -> DataFrame:
    return latest_changes(raw_changes(spark, folder))


LATEST_CHANGES_SQL = f"""
SELECT lsn, id, op AS change_flag, after.club_status AS club_status
FROM ({_EVENTS_SQL}) WHERE op IN ('c', 'u')
QUALIFY ts_ms = max(ts_ms) OVER (PARTITION BY id)
"""


def archive_changes(envelopes: DataFrame, target: str, per_file: int = 100) -> DataFrame:
    """Write distinct envelopes as JSON, one file per ``per_file`` consecutive events of a
    topic partition (in lsn order), under a folder per topic and partition.

    Returns one row per file.  Only the positions of events and a hash of each
    are numbered (skew-safe).  The envelopes themselves move once to meet their number,
    and once to the task that writes their file, which leaves out repeats.
    """
    place = ["topic", "topic_partition", "lsn", "_hash"]
    ev = envelopes.withColumn("_hash", F.xxhash64(*envelopes.columns))
    ranked = group_positions(ev.select(*place).distinct(), place[:2], place[2:], name="_pos") \
        .withColumn("file_seq", F.floor(F.col("_pos") / per_file).cast("long")).drop("_pos")
    # Folders are named by copies of the columns, so that the rows keep their own.
    folders = {"of_topic": F.col("topic"), "of_partition": F.col("topic_partition"), "of_file": F.col("file_seq")}
    (join_null_safe(ev, ranked, place).withColumns(folders).repartition(*folders)
     .dropDuplicates([*folders, "lsn", "_hash"]).sortWithinPartitions(*folders, "lsn")
     .select(*envelopes.columns, *folders).write.option("ignoreNullFields", "false")
     .partitionBy(*folders).json(target))
    return ranked.groupBy("topic_partition", "file_seq").agg(
        F.count("*").alias("n_records"), F.min("lsn").alias("first_lsn"), F.max("lsn").alias("last_lsn"))


def customer_change_archive(spark: SparkSession, folder: str, per_file: int = 100,
                            target: str | None = None) -> DataFrame:
    target = target or work_path(spark, "customer_change_archive")
    summary = archive_changes(raw_changes(spark, folder), target, per_file)
    path = os.path.join(target, "_files")
    summary.write.mode("overwrite").parquet(path)
    return summary.sparkSession.read.parquet(path)


CHANGE_ARCHIVE_SQL = """
WITH d AS (SELECT DISTINCT * FROM customer_cdc),
r AS (SELECT topic_partition, lsn,
             (row_number() OVER (PARTITION BY topic, topic_partition ORDER BY lsn) - 1) // 100 AS file_seq FROM d)
SELECT topic_partition, CAST(file_seq AS BIGINT) AS file_seq, count(*) AS n_records, min(lsn) AS first_lsn,
       max(lsn) AS last_lsn
FROM r GROUP BY 1, 2
"""



def annotate(df: DataFrame, fields: dict[str, str], record_time: str | None = "event_ts") -> DataFrame:
    """Add static fields (e.g. the source system) and the record time under a fixed name."""
    out = df
    for name, value in fields.items():
        out = out.withColumn(name, F.lit(value))
    if record_time and record_time in df.columns:
        out = out.withColumn("record_time", F.col(record_time))
    return out


def route_topic(df: DataFrame, regex: str, replacement: str, col: str = "source_topic") -> DataFrame:
    """Rename topics by a regular expression, as a router between source and sink would."""
    return df.withColumn(col, F.regexp_replace(F.col(col), regex, replacement))
