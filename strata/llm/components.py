"""Connected components of links between rows, by star contraction in Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import ensure_checkpoint_dir


def components(links: DataFrame) -> DataFrame:
    """(``id``, ``component``): the smallest id that links lead to, for every id in ``links`` (``a``, ``b``).

    Each step links all neighbours of an id to the smallest one of them, first
    the larger neighbours and then the smaller, until nothing changes; long
    chains shrink exponentially.  The smallest neighbour is found with partial
    sums, so an id with very many links needs no task of its own.
    """
    ensure_checkpoint_dir(links.sparkSession)
    edges = (links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        rest = edges.join(least.filter("least = a").select(F.col("a").alias("b")), "b", "left_semi").select("a", "b")
        large = larger.union(rest).filter("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        edges = (large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .union(least.select("a", F.col("least").alias("b"))).filter("a <> b").distinct().checkpoint())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(roots)
