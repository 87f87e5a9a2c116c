"""Mix sources to target weights by weighted sampling without replacement.

A target above a source's size is met with whole passes over the source first;
the rest is a sample.  Each document draws a key -ln(u) / w from its id, u
uniform and w its quality weight, so good documents tend to come first
(Efraimidis and Spirakis).  In the order of the keys, documents are taken until
their sizes add up to the budget; the last one only counts as far as it fits.

The running sums come from two steps, over slices of the key range and then
inside each slice, so a source with a large share of all documents is spread
over many tasks.  Only the table of sources, one row each, is ordered in one.

Everything follows from ids and texts, so a rerun takes the same documents.
NULL is a source of its own, the last one.  NULL and empty texts have size 0
and nothing is taken from them.  Repeated rows each count.  An empty table
gives an empty mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.sources.tables import read_table

_SLICES = 4096


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Targets for sources (``source``, ``source_size``).

    Sources in code-point order take the ``weights`` in turn and divide
    ``share`` of all sizes by them, but no source gets more than ``most`` times
    its size; what is over goes to the others by weight.  That is the same as
    one price per weight at which all targets add up, found by going through
    the sources in the order in which they reach their limit.
    """
    everything = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    rows = (sizes.withColumn("_i", F.row_number().over(everything) - 1)
            .withColumn("_w", F.get(cycle, F.col("_i") % len(weights)))
            .withColumn("_limit", F.col("source_size") * float(most)))
    full = Window.orderBy(F.col("_limit") / F.col("_w"), "_i")
    before, rest = full.rowsBetween(Window.unboundedPreceding, -1), full.rowsBetween(0, Window.unboundedFollowing)
    total = F.sum("source_size").over(Window.partitionBy()) * float(share)
    price = (total - F.coalesce(F.sum("_limit").over(before), F.lit(0.0))) / F.sum("_w").over(rest)
    rows = rows.withColumn("_price", price)
    # The price holds from the first source on that stays below its limit at it.
    level = F.min(F.when(F.col("_price") * F.col("_w") <= F.col("_limit"), F.struct(
        (F.col("_limit") / F.col("_w")).alias("at"), F.col("_i").alias("i"), F.col("_price").alias("price")))
    ).over(Window.partitionBy())
    target = F.coalesce(F.least(level["price"] * F.col("_w"), F.col("_limit")), F.col("_limit"))
    return rows.select("source", "source_size", target.alias("target"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
                quality: Column | None = None, seed: int = 11) -> DataFrame:
    """How much of each document the mix takes.

    ``docs`` has ``doc_id``, ``source`` and ``size``; ``quality`` is a positive
    weight, by default 1.  Adds ``source_size``, the source's ``target`` and
    ``taken``, in units of size with repeats counted.
    """
    uniform = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    weight = F.coalesce(quality, F.lit(1.0)) if quality is not None else F.lit(1.0)
    keyed = docs.withColumn("_key", -F.log(uniform) / weight)
    keyed = keyed.withColumn("_slice", F.floor((1 - F.exp(-F.col("_key"))) * _SLICES).cast("int"))
    slices = keyed.groupBy("source", "_slice").agg(F.sum("size").alias("_size"))
    targets = source_targets(slices.groupBy("source").agg(F.sum("_size").alias("source_size")), weights, share, most)
    of_source = Window.partitionBy("source").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (slices.withColumn("_start", F.coalesce(F.sum("_size").over(of_source), F.lit(0)))
              .join(targets.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s")))
              .select(F.col("source").alias("_source"), F.col("_slice").alias("_at"), "_start", "source_size", "target"))
    in_slice = (Window.partitionBy("source", "_slice").orderBy("_key", "doc_id", "size")
                .rowsBetween(Window.unboundedPreceding, -1))
    placed = (keyed.withColumn("_before", F.coalesce(F.sum("size").over(in_slice), F.lit(0)))
              .join(starts, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_slice") == F.col("_at"))))
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    budget = F.round(F.col("target")).cast("long") - passes * F.col("source_size")
    part = F.greatest(F.lit(0), F.least(F.col("size"), budget - F.col("_start") - F.col("_before")))
    return placed.select(*[f"`{c}`" for c in docs.columns], "source_size", "target",
                         (passes * F.col("size") + part).cast("long").alias("taken"))


def _quality_weight() -> Column:
    """Twice the chance for texts labelled good, half of it for those labelled poor."""
    return F.when(F.col("quality") == 1, 2.0).when(F.col("quality") == 0, 0.5).otherwise(1.0)


def _mixed(docs: DataFrame, labels: DataFrame, *more: Column) -> DataFrame:
    sizes = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), *more)
    quality = labels.groupBy("doc_id").agg(F.max("quality").alias("quality"))
    return mix_sources(sizes.join(quality, "doc_id", "left"), quality=_quality_weight())


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The words that a mix of all sources takes from each document."""
    found = _mixed(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return found.select("doc_id", "size", "source_size", "target", "taken")


def repeat_by_mix(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Whole documents as often as the mix takes them, rounded to the nearest number of times."""
    times = F.round(F.col("taken") / F.col("size")).cast("int")
    # Rows are known by a hash of id and text; each of several equal ones is taken as often as their mean.
    row = F.xxhash64("doc_id", "text").alias("_row")
    taken = (_mixed(docs, labels, row).groupBy("_row")
             .agg(F.sum("taken").alias("taken"), F.sum("size").alias("size")).filter("taken > 0")
             .select("_row", times.alias("_times")))
    return (docs.select("*", row).join(taken.filter("_times > 0"), "_row")
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_times"))))
            .select(*[f"`{c}`" for c in docs.columns]))
