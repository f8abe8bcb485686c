"""The latest earlier row of another table, for every row."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_before(df: DataFrame, history: DataFrame, key: str, at: str, order: str, name: str, span: int = 3600) -> DataFrame:
    """``df`` with ``name``: the row of ``history`` with the same ``key`` and the largest ``at`` not after its own, or NULL.

    Of rows with equal ``at`` the one with the largest ``order`` counts.  ``name`` is
    a struct of the columns of ``history``.  Rows with a NULL ``key`` or ``at`` find nothing.

    Time is cut into buckets of ``span``.  A row looks into its own bucket, then takes
    what the buckets before it leave behind, one row for each.  ``history`` is first
    brought down to one row for each key and time, so a key with a large share of all
    rows is spread over many small groups.
    """
    bucket = F.floor(F.col(at) / span).cast("bigint")
    values = [c for c in history.columns if c not in (key, at, order)]
    known = history.where(F.col(key).isNotNull() & F.col(at).isNotNull())
    # A struct compares by its first fields: time, then order, which is unique.
    known = known.groupBy(key, at).agg(F.max(F.struct(at, order, *values)).alias("_seen")).select(key, bucket.alias("_bucket"), at, "_seen")
    left = df.select(F.struct(*df.columns).alias("_row"), key, bucket.alias("_bucket"), at)

    inside = Window.partitionBy(key, "_bucket").orderBy(at)
    both = left.unionByName(known, allowMissingColumns=True).withColumn("_own", F.max("_seen").over(inside))
    rows = both.where("_row is not null").select("_row", F.col(key).alias("_key"), "_bucket", "_own")

    ends = known.groupBy(key, "_bucket").agg(F.max("_seen").alias("_end"))
    wanted = left.select(key, "_bucket").where(F.col(key).isNotNull() & F.col("_bucket").isNotNull()).distinct()
    earlier = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = wanted.join(ends, [key, "_bucket"], "full").withColumn("_before", F.max("_end").over(earlier))
    carried = carried.select(F.col(key).alias("_key"), "_bucket", "_before")
    return rows.join(carried, ["_key", "_bucket"], "left").select("_row.*", F.coalesce("_own", "_before").alias(name))
