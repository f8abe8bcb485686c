"""Mixing sources to target weights by weighted fair queueing.

Each source's documents stand in a shuffled queue.  A document's virtual finish
time is the number of words its source has sent up to the middle of it, divided
by the source's target.  Taking documents in the order of these times, all
sources reach their targets together, at time 1, where the total budget ends.
A source whose target is above its size queues up again.

Queues are summed in buckets of a shuffled order, so that no task holds a whole
source, however large.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BUCKET_ROWS = 10_000
ADDED = ("size", "source_size", "target", "taken", "finish")


def source_targets(sizes: DataFrame, weights: Sequence[float], budget: float, most: float) -> DataFrame:
    """One row per source: ``source``, ``source_size`` and ``target``.

    ``sizes`` has ``source`` and ``size``.  Sources in the order of their code
    points, null last, take ``weights`` in turn and share ``budget`` times all
    sizes.  A target stops at ``most`` times its source's size; the excess goes
    to the others by weight.  Windows here run over one row per source.
    """
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cap, weight = F.col("source_size") * F.lit(float(most)), F.col("weight")
    filled = Window.orderBy("full_at", "turn")
    every = Window.partitionBy()
    before = filled.rowsBetween(Window.unboundedPreceding, -1)
    return (
        by_source.withColumn("turn", turn)
        .withColumn("weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (F.col("turn") % len(weights) + 1).cast("int")))
        .withColumn("full_at", cap / weight)
        .withColumn("left", F.sum("source_size").over(every) * budget - F.coalesce(F.sum(cap).over(before), F.lit(0.0)))
        .withColumn("sharing", F.sum(weight).over(every) - F.coalesce(F.sum(weight).over(before), F.lit(0.0)))
        .withColumn("full", F.col("full_at") * F.col("sharing") <= F.col("left"))
        .withColumn("level", F.min(F.when(~F.col("full"), F.struct("full_at", "turn", (F.col("left") / F.col("sharing")).alias("share")))).over(every)["share"])
        .select("source", "source_size", F.when(F.col("full"), cap).otherwise(weight * F.col("level")).alias("target"))
    )


def queue_documents(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), budget: float = 1.5, most: float = 2.0) -> DataFrame:
    """``docs`` with what the mix takes of each; columns named as in ``ADDED`` are replaced.

    ``size``: words of the text (null: 0).  ``source_size``, ``target``: its
    source's.  ``taken``: words taken, ``size`` times the number of copies.
    ``finish``: virtual finish time of the first copy (null for a source without
    a target).  The order within a source depends on the rows alone, so reruns agree.
    """
    docs = docs.drop(*ADDED).withColumn("size", F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint"))
    n_buckets = docs.select(F.lit(1)).count() // BUCKET_ROWS + 1
    docs = docs.withColumn("_at", F.xxhash64("doc_id", F.lit("queue"), "size")).withColumn("_bucket", F.pmod(F.shiftright("_at", 20), F.lit(n_buckets)))
    sums = docs.groupBy("source", "_bucket").agg(F.sum("size").alias("_sum"))
    ahead = Window.partitionBy("source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.withColumn("_ahead", F.coalesce(F.sum("_sum").over(ahead), F.lit(0)))
    heads = sums.join(source_targets(sums.select("source", F.col("_sum").alias("size")), weights, budget, most).withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
    heads = heads.select("_source", F.col("_bucket").alias("_b"), "_ahead", "source_size", "target")
    own = Window.partitionBy("source", "_bucket").orderBy("_at", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    middle = F.col("_ahead") + F.col("_sent") - F.col("size") / 2
    copies = F.greatest(F.lit(0), F.least(F.lit(int(most)), F.floor((F.col("target") - middle) / F.col("source_size")) + 1))
    return (
        docs.withColumn("_sent", F.sum("size").over(own))
        .join(heads, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_bucket") == F.col("_b")))
        .withColumn("taken", F.when(F.col("size") > 0, F.col("size") * copies).otherwise(0).cast("bigint"))
        .withColumn("finish", F.try_divide(middle, F.col("target")))
        .drop("_at", "_bucket", "_sent", "_source", "_b", "_ahead")
    )


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """The mixed documents in the order of their finish times, each as often as it is taken; columns as in ``docs``."""
    keep = docs.select(F.struct(*docs.columns).alias("_doc"), "doc_id", "source", "text")
    queued = queue_documents(keep, **options).where("taken > 0")
    copies = queued.withColumn("_copy", F.explode(F.sequence(F.lit(0), (F.col("taken") / F.col("size")).cast("int") - 1)))
    time = F.col("finish") + F.col("_copy") * F.col("source_size") / F.col("target")
    return copies.withColumn("_time", time).orderBy("_time").select("_doc.*")


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its size, its source's size and target, and the words the mix takes of it."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "source", "text")
    return queue_documents(docs).select("doc_id", "size", "source_size", "target", "taken")
