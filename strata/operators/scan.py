"""Ordered scans inside a key (previous value, next value, running max/count)
that stay parallel when one key holds a large share of the rows.

Rows are range-partitioned by key and order, which splits a hot key over many
tasks, and windows run per (task, key).  Only keys that lie on the border of
two tasks need anything from outside: the last row before, the first row
after, or the running value so far.  These are at most two keys for each task,
so what is carried over is a small table at any size of the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.session import ensure_checkpoint_dir


def scan(df: DataFrame, keys: Sequence[str], order: Sequence[str], prev: Sequence[str] = (),
         next_: Sequence[str] = (), running_max: Sequence[str] = (), running_count: Sequence[str] = (),
         num_partitions: int | None = None) -> DataFrame:
    """Add, for each row in (keys, order) order, NULLs first:

    - ``prev_<c>``: ``c`` on the previous row of the key (NULL on the first row),
    - ``next_<c>``: ``c`` on the next row of the key (NULL on the last row),
    - ``max_before_<c>``: the greatest ``c`` on earlier rows of the key,
    - ``count_before_<c>``: the number of earlier rows where boolean ``c`` is true,
    - ``_pos``: the 0-based position of the row in its key.

    Rows that are equal in key and order follow each other in any order.
    """
    spark, keys, order = df.sparkSession, list(keys), list(order)
    ensure_checkpoint_dir(spark)
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Checkpointed, because the sums below and the windows must see the same tasks.
    data = (df.repartitionByRange(parts, *[F.col(c).asc_nulls_first() for c in keys + order])
            .withColumn("_task", F.spark_partition_id()).checkpoint())

    here = Window.partitionBy("_task", *keys).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    before_here = here.rowsBetween(Window.unboundedPreceding, -1)
    count = lambda c: F.sum(F.col(c).cast("long"))
    place = F.struct(*order).alias("_at")
    totals = data.groupBy("_task", *keys).agg(
        F.count("*").alias("_rows"),
        F.max(F.struct(place, *prev)).alias("_last"), F.min(F.struct(place, *next_)).alias("_first"),
        *[F.max(c).alias(f"_max_{c}") for c in running_max], *[count(c).alias(f"_count_{c}") for c in running_count])
    tasks = Window.partitionBy(*keys).orderBy("_task")
    earlier = tasks.rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.withColumn("_tasks", F.count("*").over(Window.partitionBy(*keys))).select(
        F.col("_task").alias("_task_"), *[F.col(k).alias(f"_key_{i}") for i, k in enumerate(keys)], "_tasks",
        F.sum("_rows").over(earlier).alias("_rows_before"), F.lag("_last").over(tasks).alias("_last_before"),
        F.lead("_first").over(tasks).alias("_first_after"),
        *[F.max(f"_max_{c}").over(earlier).alias(f"_max_{c}") for c in running_max],
        *[F.sum(f"_count_{c}").over(earlier).alias(f"_count_{c}") for c in running_count]).filter("_tasks > 1")

    same = [F.col("_task") == F.col("_task_"), *[F.col(k).eqNullSafe(F.col(f"_key_{i}")) for i, k in enumerate(keys)]]
    at, zero = F.row_number().over(here), F.lit(0)
    last = F.lead(F.lit(True)).over(here).isNull()
    windows = data.select(
        "*", at.alias("_at"), last.alias("_end"), *[F.lag(c).over(here).alias(f"_prev_{c}") for c in prev],
        *[F.lead(c).over(here).alias(f"_next_{c}") for c in next_],
        *[F.max(c).over(before_here).alias(f"_most_{c}") for c in running_max],
        *[count(c).over(before_here).alias(f"_true_{c}") for c in running_count])
    return windows.join(F.broadcast(carried), same, "left").select(
        *df.columns, (F.col("_at") - 1 + F.coalesce("_rows_before", zero)).cast("long").alias("_pos"),
        *[F.when(F.col("_at") == 1, F.col(f"_last_before.{c}")).otherwise(F.col(f"_prev_{c}")).alias(f"prev_{c}")
          for c in prev],
        *[F.when(F.col("_end"), F.col(f"_first_after.{c}")).otherwise(F.col(f"_next_{c}")).alias(f"next_{c}")
          for c in next_],
        *[F.greatest(f"_most_{c}", f"_max_{c}").alias(f"max_before_{c}") for c in running_max],
        *[(F.coalesce(f"_true_{c}", zero) + F.coalesce(f"_count_{c}", zero)).alias(f"count_before_{c}")
          for c in running_count])
