"""Positions of rows within groups, computed without a per-group window.

A window ``PARTITION BY g ORDER BY v`` sends every row of a group to one task,
so one group holding a third of the data becomes one task holding a third of
the data.  Here rows are range-partitioned on (group, value) instead, which
splits a large group over many tasks; each task numbers its rows, and a small
table of per-(task, group) counts turns those local numbers into positions
inside the group.  Exact quantiles, medians and dense surrogate keys are built
on top of it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.relational import join_null_safe
from strata.session import ensure_checkpoint_dir

_ROW_MASK = (1 << 33) - 1


def group_positions(df: DataFrame, by: Sequence[str], order: Sequence[str],
                    name: str = "_pos", num_partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 0-based position of each row inside its ``by`` group.

    Rows are ordered by ``order`` ascending with NULLs first; rows equal in
    ``by`` and ``order`` get distinct positions in an unspecified order.
    """
    by, order = list(by), list(order)
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = num_partitions or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    sort_cols = [F.col(c).asc_nulls_first() for c in by + order]
    ordered = (df.repartitionByRange(n, *sort_cols)
               .sortWithinPartitions(*sort_cols)
               .checkpoint(eager=True))
    tagged = (ordered.withColumn("_pid", F.spark_partition_id())
              .withColumn("_row", F.monotonically_increasing_id().bitwiseAND(F.lit(_ROW_MASK))))
    blocks = tagged.groupBy("_pid", *by).agg(F.count("*").alias("_cnt"), F.min("_row").alias("_first"))
    before = Window.partitionBy(*by).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_offset", F.coalesce(F.sum("_cnt").over(before), F.lit(0)))
    joined = join_null_safe(tagged, blocks.select("_pid", *by, "_offset", "_first"), ["_pid", *by])
    return joined.select(*df.columns, (F.col("_offset") + F.col("_row") - F.col("_first")).alias(name))


def exact_quantiles(df: DataFrame, by: Sequence[str], value: str, probs: dict[str, float],
                    num_partitions: int | None = None) -> DataFrame:
    """Exact quantiles of ``value`` per group, interpolated at position (n-1)p.

    Returns one row per group with ``by``, ``n`` (non-NULL values) and one
    column per entry of ``probs``.  Equal values are counted before anything is
    shuffled.  The distinct ones are range-partitioned, so a large group is
    spread over tasks; running counts inside each task, plus those of earlier
    tasks, say which positions a value takes in its group.
    """
    by = list(by)
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    parts = num_partitions or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    counted = (df.select(*by, F.col(value).cast("double").alias("_v")).filter(F.col("_v").isNotNull())
               .groupBy(*by, "_v").agg(F.count("*").alias("_c")))
    ordered = (counted.repartitionByRange(parts, *[F.col(c).asc_nulls_first() for c in by], "_v")
               .withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True))
    earlier = Window.partitionBy(*by).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    blocks = ordered.groupBy("_pid", *by).agg(F.sum("_c").alias("_sum")).select(
        "_pid", *by, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"),
        F.sum("_sum").over(Window.partitionBy(*by)).alias("n"))
    here = Window.partitionBy("_pid", *by).orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    placed = join_null_safe(ordered.withColumn("_to", F.sum("_c").over(here)), blocks, ["_pid", *by])
    end, out = F.col("_before") + F.col("_to"), []
    for p in probs.values():
        at = (F.col("n") - 1) * F.lit(float(p))
        for position in (F.floor(at), F.ceil(at)):
            out.append(F.max(F.when((position < end) & (position >= end - F.col("_c")), F.col("_v"))))
    found = placed.groupBy(*by).agg(F.max("n").alias("n"), *[x.alias(f"_q{i}") for i, x in enumerate(out)])
    if not by:
        found = found.filter("n IS NOT NULL")
    for i, (name, p) in enumerate(probs.items()):
        at, low, high = (F.col("n") - 1) * F.lit(float(p)), F.col(f"_q{2 * i}"), F.col(f"_q{2 * i + 1}")
        found = found.withColumn(name, low + (high - low) * (at - F.floor(at)))
    return found.select(*by, "n", *probs)
