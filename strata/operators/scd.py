"""Incremental type-2 snapshots: merge a new source snapshot into a history table.

History rows carry four extra columns: ``scd_id`` (md5 of key and valid_from
text), ``updated_at``, ``valid_from`` and ``valid_to`` (NULL for the current
version).  Each run compares the source with the current versions only:

- timestamp strategy: a key changed when current ``valid_from`` < source ``updated_at``;
- check strategy: a key changed when any checked column differs, NULL-safely;
- new keys open a version; changed keys close the current one and open another;
- with ``invalidate_hard_deletes`` current keys missing from the source are closed
  at the snapshot time, and a returning key opens a new version.

New source columns are added to the history (NULL in older versions).  The
merge is a join on the key plus unions; running it twice with the same
source changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.dates import timestamp_text

META = ["scd_id", "updated_at", "valid_from", "valid_to"]


def _scd_id(keys: Sequence[str], ts: Column) -> Column:
    parts = [F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys]
    return F.md5(F.concat_ws("|", *parts, timestamp_text(ts)))


def _open(rows: DataFrame, keys: Sequence[str], ts: Column) -> DataFrame:
    data = [c for c in rows.columns if c not in META and c != "_ts"]
    opened = rows.withColumn("updated_at", ts).withColumn("valid_from", ts) \
        .withColumn("valid_to", F.lit(None).cast("timestamp_ntz")) \
        .withColumn("scd_id", _scd_id(keys, F.col("valid_from")))
    return opened.select(*data, *META)


def snapshot_merge(history: DataFrame | None, source: DataFrame, keys: Sequence[str], strategy: str = "timestamp",
                   updated_at: str | None = None, check_cols: Sequence[str] | None = None,
                   invalidate_hard_deletes: bool = False, as_of: str | None = None) -> DataFrame:
    """The new history after taking a snapshot of ``source`` (one row per key)."""
    keys = list(keys)
    now = F.lit(as_of).cast("timestamp_ntz") if as_of else F.localtimestamp()
    if strategy == "timestamp":
        if not updated_at:
            raise ValueError("the timestamp strategy needs updated_at")
        change_ts = F.col(updated_at).cast("timestamp_ntz")
    elif strategy == "check":
        change_ts = F.col(updated_at).cast("timestamp_ntz") if updated_at else now
    else:
        raise ValueError(f"unknown strategy {strategy!r}")
    if history is None:
        return _open(source, keys, change_ts)

    data_cols = [c for c in history.columns if c not in META]
    new_cols = [c for c in source.columns if c not in data_cols]
    for c in new_cols:
        history = history.withColumn(c, F.lit(None).cast(source.schema[c].dataType))
    history = history.select(*data_cols, *new_cols, *META)
    current = history.filter(F.col("valid_to").isNull())
    closed = history.filter(F.col("valid_to").isNotNull())

    cur = current.select(*[F.col(c).alias(f"_c_{c}") for c in current.columns])
    joined = source.join(cur, [F.col(k).eqNullSafe(F.col(f"_c_{k}")) for k in keys], "left")
    matched = F.col(f"_c_{keys[0]}").isNotNull() | F.col("_c_scd_id").isNotNull()
    if strategy == "timestamp":
        changed = matched & (F.col("_c_valid_from") < change_ts)
    else:
        cols = list(check_cols) if check_cols else [c for c in source.columns if c not in keys]
        differs = F.lit(False)
        for c in cols:
            prev = F.col(f"_c_{c}") if f"_c_{c}" in joined.columns else F.lit(None)
            differs = differs | ~F.col(c).eqNullSafe(prev)
        changed = matched & differs
    decided = joined.withColumn("_matched", matched).withColumn("_changed", changed) \
        .withColumn("_ts", change_ts)

    inserts = _open(decided.filter(~F.col("_matched") | F.col("_changed")).select(*source.columns, "_ts"),
                    keys, F.col("_ts"))
    closing = decided.filter("_changed").select(*[F.col(f"_c_{k}").alias(k) for k in keys],
                                                F.col("_ts").alias("_close_at"))
    kept_current = current.join(closing, keys, "left").withColumn(
        "valid_to", F.coalesce(F.col("valid_to"), F.col("_close_at"))).drop("_close_at")
    if invalidate_hard_deletes:
        gone = current.join(source.select(*keys), keys, "left_anti").select(*keys, F.lit(True).alias("_gone"))
        kept_current = kept_current.join(gone, keys, "left").withColumn(
            "valid_to", F.when(F.col("_gone") & F.col("valid_to").isNull(), now).otherwise(F.col("valid_to"))
        ).drop("_gone")
    cols = data_cols + new_cols + META
    return closed.select(*cols).unionByName(kept_current.select(*cols)).unionByName(inserts.select(*cols))
