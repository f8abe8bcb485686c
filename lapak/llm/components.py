"""Connected components of a graph that no single machine holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapak.llm.rows import checkpoint_root


def _star(edges: DataFrame) -> DataFrame:
    """Point each node's neighbours (high, low) at the least node around it.  Only per-node minimums are grouped."""
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    pointed = edges.join(least, "high")
    return pointed.select(F.col("low").alias("high"), F.col("least").alias("low")).union(least.select("high", F.col("least").alias("low"))).where("high > low").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the least node of its component) for every node of ``edges`` (columns ``a``, ``b``) but the roots.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours its least neighbour, then its smaller ones.  The number of rounds
    grows with the logarithm of the longest path.
    """
    checkpoint_root(edges.sparkSession)
    now = edges.where("a != b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct().checkpoint()
    mark = None
    while True:
        both = now.union(now.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = both.groupBy("high").agg(F.min("low").alias("least")).withColumn("least", F.least("least", "high"))
        large = both.where("low > high").join(least, "high").select(F.col("low").alias("high"), F.col("least").alias("low"))
        now = _star(large.where("high > low").distinct()).checkpoint()
        seen = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if seen == mark:
            return now.select(F.col("high").alias("node"), F.col("low").alias("root"))
        mark = seen
