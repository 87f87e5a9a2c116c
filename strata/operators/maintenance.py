"""Table maintenance as pure functions ``(target, source) -> new target``.

Plain Parquet tables have no MERGE, so each strategy is a join plus a union;
the caller writes the result as a new table version (see
:class:`strata.sources.versioned.VersionedTable`), never over the input.
NULL keys never match anything.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _all_present(cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def _key_match(target: DataFrame, source: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    skeys = source.select(*[F.col(k).alias(f"_sk_{k}") for k in keys]).filter(
        _all_present([f"_sk_{k}" for k in keys])).distinct()
    cond = [F.col(k) == F.col(f"_sk_{k}") for k in keys]
    return target.join(skeys, cond, how)


def upsert(target: DataFrame | None, source: DataFrame, keys: Sequence[str],
           update_cols: Sequence[str] | None = None) -> DataFrame:
    """Update matched keys from the source, insert unmatched source rows.

    ``update_cols`` (default: every non-key column) take the source value on a
    match, even when it is NULL; other columns keep the target value.  The
    source must have at most one row per key.  With no target the result is
    the source; with no keys every source row is inserted.
    """
    keys = list(keys)
    if target is None:
        return source
    if not keys:
        return target.unionByName(source)
    cols = target.columns
    update_cols = [c for c in (update_cols or [c for c in cols if c not in keys])]
    keep_cols = [c for c in cols if c not in keys and c not in update_cols]
    t = target.select(*[F.col(c).alias(f"t_{c}") for c in cols], F.lit(True).alias("_in_t"))
    s = source.select(*[F.col(c).alias(f"s_{c}") for c in source.columns], F.lit(True).alias("_in_s"))
    cond = [F.col(f"t_{k}") == F.col(f"s_{k}") for k in keys]
    joined = t.join(s, cond, "full_outer")
    matched = F.col("_in_t").isNotNull() & F.col("_in_s").isNotNull()

    def pick(c: str) -> Column:
        if c in keys:
            return F.coalesce(F.col(f"t_{c}"), F.col(f"s_{c}")).alias(c) if c in source.columns \
                else F.col(f"t_{c}").alias(c)
        if c in update_cols and c in source.columns:
            return F.when(matched | F.col("_in_t").isNull(), F.col(f"s_{c}")).otherwise(F.col(f"t_{c}")).alias(c)
        if c in keep_cols and c in source.columns:
            return F.when(F.col("_in_t").isNull(), F.col(f"s_{c}")).otherwise(F.col(f"t_{c}")).alias(c)
        return F.col(f"t_{c}").alias(c)

    return joined.select(*[pick(c) for c in cols])


def reject_duplicate_keys(source: DataFrame, keys: Sequence[str]) -> None:
    """Raise when the source holds a key more than once (a merge would be ambiguous)."""
    dup = source.groupBy(*keys).count().filter("count > 1").limit(1).collect()
    if dup:
        raise ValueError(f"source has repeated keys, e.g. {dup[0].asDict()}")


def insert_missing(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Target unchanged plus source rows whose key is not in the target."""
    fresh = source.join(target.select(*keys).filter(_all_present(keys)).distinct(), list(keys), "left_anti")
    return target.unionByName(fresh)


def delete_matching(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Target rows whose key does not appear in the source."""
    return _key_match(target, source, keys, "left_anti")


def append(target: DataFrame, source: DataFrame) -> DataFrame:
    return target.unionByName(source)


def append_newer(target: DataFrame, source: DataFrame, ts: str) -> DataFrame:
    """Target plus source rows strictly newer than the target's newest; all rows when it is empty."""
    newest = target.agg(F.max(ts).alias("_newest"))
    fresh = source.crossJoin(F.broadcast(newest)).filter(
        F.col("_newest").isNull() | (F.col(ts) > F.col("_newest"))).drop("_newest")
    return target.unionByName(fresh)


def delete_insert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop target rows of keys present in the source, then add every source row."""
    return _key_match(target, source, keys, "left_anti").unionByName(source)


def replace_where(target: DataFrame, source: DataFrame, predicate: Column | str | None) -> DataFrame:
    """Replace the slice selected by ``predicate`` (everything when None) with the source."""
    if predicate is None:
        return source
    pred = F.expr(predicate) if isinstance(predicate, str) else predicate
    return target.filter(~F.coalesce(pred, F.lit(False))).unionByName(source)


POLICIES = ("ignore", "fail", "append_new_columns", "sync_all_columns")


class SchemaChangeError(ValueError):
    """Raised by the ``fail`` policy when source and target columns differ."""


def evolve_schema(target: DataFrame, source: DataFrame, policy: str) -> DataFrame:
    """Append source rows to target under a schema-change policy.

    ignore: target columns only; fail: raise naming the differing columns;
    append_new_columns: target columns then new source columns;
    sync_all_columns: exactly the source columns.  Missing values are NULL.
    """
    if policy not in POLICIES:
        raise ValueError(f"unknown policy {policy!r}")
    t_cols, s_cols = target.columns, source.columns
    added = [c for c in s_cols if c not in t_cols]
    removed = [c for c in t_cols if c not in s_cols]
    if policy == "fail" and (added or removed):
        raise SchemaChangeError(f"schema changed: added {added}, removed {removed}")
    if policy in ("ignore", "fail"):
        cols = t_cols
    elif policy == "append_new_columns":
        cols = t_cols + added
    else:
        cols = s_cols
    types = {f.name: f.dataType for f in target.schema.fields}
    types.update({f.name: f.dataType for f in source.schema.fields})

    def shape(df: DataFrame) -> DataFrame:
        return df.select(*[(F.col(c) if c in df.columns else F.lit(None)).cast(types[c]).alias(c) for c in cols])

    return shape(target).unionByName(shape(source))
