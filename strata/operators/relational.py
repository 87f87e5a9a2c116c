"""Relational building blocks shared by the jobs.

The reductions here are written so that a key holding a large share of the
rows does not end up in one task: "newest row per key" is a ``max`` over a
struct, which Spark combines map-side before the shuffle, and "newest rows
with ties" joins back on (key, newest value) so a hot key spreads over its
order values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(names: str | Sequence[str]) -> list[str]:
    return [names] if isinstance(names, str) else list(names)


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str],
                   how: str = "inner") -> DataFrame:
    """Join on keys where NULL matches NULL; with no keys, attach a one-row ``right``.

    The right side's keys are renamed before the join, so both sides may come
    from the same lineage.  For outer joins the key columns are coalesced.
    """
    keys = list(keys)
    if not keys:
        return left.crossJoin(F.broadcast(right))
    tmp = [f"_rk{i}" for i in range(len(keys))]
    renamed = right.select(*[F.col(k).alias(t) for k, t in zip(keys, tmp)],
                           *[c for c in right.columns if c not in keys])
    cond = [F.col(k).eqNullSafe(F.col(t)) for k, t in zip(keys, tmp)]
    joined = left.join(renamed, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti"):
        return joined
    if how in ("inner", "left", "left_outer"):
        return joined.drop(*tmp)
    rest = [c for c in joined.columns if c not in keys and c not in tmp]
    return joined.select(*[F.coalesce(F.col(k), F.col(t)).alias(k) for k, t in zip(keys, tmp)], *rest)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Exact repeated rows once (NULLs compare equal)."""
    return df.distinct()


def latest_per_key(df: DataFrame, keys: str | Sequence[str], order: Sequence[str],
                   tiebreak: Sequence[str] = ()) -> DataFrame:
    """Exactly one row per key: the greatest ``order`` then ``tiebreak`` values.

    NULL sorts lowest.  Remaining columns act as a final tiebreak, so the pick
    is deterministic even between rows equal in every listed column.  Runs as
    one hash aggregate with partial aggregation, so no key is gathered into a
    single task before it has been reduced.
    """
    keys = _cols(keys)
    rank_cols = [c for c in list(order) + list(tiebreak) if c not in keys]
    rest = [c for c in df.columns if c not in keys and c not in rank_cols]
    packed = F.struct(*[F.col(c) for c in rank_cols + rest]).alias("_best")
    best = df.groupBy(*keys).agg(F.max(packed).alias("_best"))
    return best.select(*keys, *[F.col("_best").getField(c).alias(c) for c in rank_cols + rest]) \
        .select(*df.columns)


def latest_with_ties(df: DataFrame, keys: str | Sequence[str], order: str) -> DataFrame:
    """Every row whose ``order`` equals the greatest value of its key."""
    keys = _cols(keys)
    newest = df.groupBy(*keys).agg(F.max(order).alias("_newest"))
    cond = [df[k].eqNullSafe(newest[k]) for k in keys] + [df[order] == newest["_newest"]]
    return df.join(newest, cond, "left_semi")


def keep_first_per_key(df: DataFrame, keys: str | Sequence[str], order: Sequence[str]) -> DataFrame:
    """The row with the smallest ``order`` per key (first arrival wins)."""
    keys = _cols(keys)
    rank_cols = [c for c in order if c not in keys]
    rest = [c for c in df.columns if c not in keys and c not in rank_cols]
    packed = F.struct(*[F.col(c) for c in rank_cols + rest])
    best = df.groupBy(*keys).agg(F.min(packed).alias("_first"))
    return best.select(*keys, *[F.col("_first").getField(c).alias(c) for c in rank_cols + rest]) \
        .select(*df.columns)


def sequential_key(df: DataFrame, order: Sequence[str], name: str,
                   num_partitions: int | None = None) -> DataFrame:
    """Add a 1-based key numbering rows in the global order of ``order``.

    Avoids a global window (one task for all rows): rows are range-partitioned
    and sorted, the per-partition row counts (one small row per partition) give
    each partition its offset, and a row's key is offset plus its position
    inside the partition.  The sorted data is checkpointed first so counting
    and numbering see the same partitions.
    """
    from strata.operators.ranking import group_positions

    ranked = group_positions(df, [], list(order), name="_seq", num_partitions=num_partitions)
    return ranked.withColumn(name, (F.col("_seq") + 1).cast("int")).drop("_seq")


def with_scalar(df: DataFrame, aggregate: DataFrame) -> DataFrame:
    """Attach a one-row aggregate to every row (a broadcast of one row)."""
    return df.crossJoin(F.broadcast(aggregate))


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` (which must break every tie), ranked 1..k.

    ``orderBy().limit()`` plans as a per-partition top-k plus a merge of k rows
    per partition, so only k rows per task reach the final step.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def union_common(frames: Sequence[DataFrame], tag_col: str | None = None,
                 tags: Sequence[str] | None = None) -> DataFrame:
    """Union on the columns all frames share, in the first frame's order."""
    common = [c for c in frames[0].columns if all(c in f.columns for f in frames[1:])]
    out = None
    for i, f in enumerate(frames):
        part = f.select(*common)
        if tag_col:
            part = part.withColumn(tag_col, F.lit(tags[i]))
        out = part if out is None else out.unionByName(part)
    return out


def union_superset(frames: Sequence[DataFrame]) -> DataFrame:
    """Union of all columns; NULL where a frame lacks one."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lower-case every column name; fail when two names collide."""
    lowered = [c.lower() for c in df.columns]
    seen = {}
    for original, low in zip(df.columns, lowered):
        if low in seen:
            raise ValueError(f"columns {seen[low]!r} and {original!r} collide as {low!r}")
        seen[low] = original
    return df.toDF(*lowered)


def within_period(df: DataFrame, cols: Sequence[str], start, end) -> DataFrame:
    """Rows whose every listed timestamp lies in the half-open range [start, end)."""
    cond = None
    for c in cols:
        one = (F.col(c) >= F.lit(start)) & (F.col(c) < F.lit(end))
        cond = one if cond is None else cond & one
    return df.filter(cond)


def cube_counts(df: DataFrame, cols: Sequence[str], count_name: str = "n") -> DataFrame:
    """Row counts for every grouping set of ``cols``, with ``grouping_id``."""
    return df.cube(*cols).agg(F.grouping_id().cast("int").alias("grouping_id"),
                              F.count("*").alias(count_name))


def listagg(df: DataFrame, by: Sequence[str], col: str, sep: str = ",", order: Sequence[str] | None = None,
            limit: int | None = None, name: str = "listagg") -> DataFrame:
    """Per group, the values of ``col`` joined by ``sep`` in ``order`` (default: the values), first ``limit``.

    The collected list holds one group, so it must fit one task; ``limit``
    bounds the output, not the collection.
    """
    order = list(order or [col])
    items = F.array_sort(F.collect_list(F.struct(*[F.col(c) for c in order], F.col(col).alias("_v"))))
    values = F.transform(items, lambda x: x["_v"].cast("string"))
    if limit:
        values = F.slice(values, 1, limit)
    return df.groupBy(*by).agg(F.array_join(values, sep).alias(name))


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """Frequency and share of all rows for each value (NULL is a value)."""
    per = df.groupBy(col).agg(F.count("*").alias("n"))
    total = df.agg(F.count("*").alias("_all"))
    return with_scalar(per, total).select(col, "n", (F.col("n") / F.col("_all")).alias("share"))


def drop_nulls(df: DataFrame, how: str = "any", thresh: int | None = None,
               subset: Sequence[str] | None = None) -> DataFrame:
    """Rows with any NULL, fewer than ``thresh`` non-NULLs, or a NULL in ``subset`` removed."""
    return df.na.drop(how=how, thresh=thresh, subset=list(subset) if subset else None)


def fill_nulls(df: DataFrame, value, subset: Sequence[str] | None = None) -> DataFrame:
    return df.na.fill(value, subset=list(subset) if subset else None)


def denormalize(fact: DataFrame, lookups: Sequence[tuple[DataFrame, str, str]]) -> DataFrame:
    """A wide table: ``fact`` with the columns of each lookup (table, key in the rows so far, key in the table).

    Lookups are joined in order, so one may be reached by a key that an earlier
    one brought in.  Every row of ``fact`` stays exactly once: without a match
    the columns are NULL, and of several lookup rows with one key the first, by
    all their columns, counts.  A column whose name is taken gets the
    name of the lookup's key in front.  The keys are dropped once all joins are done.
    """
    out, keys = fact, []
    for i, (table, key, lookup_key) in enumerate(lookups):
        match = f"_lookup_{i}"
        names = {c: f"{lookup_key}_{c}" if c in out.columns else c for c in table.columns if c != lookup_key}
        rows = table.filter(F.col(lookup_key).isNotNull()).select(
            F.col(lookup_key).alias(match), *[F.col(c).alias(name) for c, name in names.items()])
        rows = keep_first_per_key(rows, match, list(names.values()))
        out = out.join(rows, F.col(key) == F.col(match), "left").drop(match)
        keys.append(key)
    return out.drop(*keys)


def from_rows(spark, rows: Sequence[Sequence], schema: str) -> DataFrame:
    """A literal table from rows and a DDL schema."""
    return spark.createDataFrame(list(rows), schema)


def promote_header(df: DataFrame, order_col: str) -> DataFrame:
    """Use the first row (smallest ``order_col``) of an all-text grid as column names."""
    first = df.orderBy(order_col).limit(1).collect()[0]
    names = [str(first[c]) if c != order_col else c for c in df.columns]
    body = df.filter(F.col(order_col) != first[order_col])
    return body.toDF(*names).drop(order_col)


def enforce_types(df: DataFrame, json_col: str, spec: dict[str, str], list_key: str | None = None) -> DataFrame:
    """Parse a JSON text column keeping only the listed keys, each cast to its type.

    Missing keys are NULL; when ``list_key`` names an array key, rows whose
    list is empty or missing are dropped.
    """
    nested = {k for k, t in spec.items() if t.lower().startswith(("array", "struct", "map"))}
    schema = ", ".join(f"`{k}` {t if k in nested else 'string'}" for k, t in spec.items())
    parsed = df.withColumn("_doc", F.from_json(F.col(json_col), schema))
    out = parsed.select(*[c for c in df.columns if c != json_col],
                        *[(F.col("_doc").getField(k) if k in nested else F.col("_doc").getField(k).try_cast(t))
                          .alias(k) for k, t in spec.items()])
    if list_key:
        out = out.filter(F.coalesce(F.size(list_key), F.lit(0)) > 0)
    return out


def any_value(col: str) -> Column:
    """A representative value of the group: the smallest, so results repeat run to run."""
    return F.min(col)


def bool_or(col: str) -> Column:
    return F.bool_or(F.col(col))


def poll_incrementing(df: DataFrame, col: str, last) -> DataFrame:
    """Rows whose incrementing column is larger than the last value seen."""
    return df.filter(F.col(col) > F.lit(last))
