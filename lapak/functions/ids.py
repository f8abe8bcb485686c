"""Deterministic, dense, increasing ids for appended rows.

``append_ids`` numbers rows 1, 2, 3, ... in the order of a unique column
(arrival ``seq``) and adds a start value such as the table's largest id.
It avoids a global window: rows are cut into ``seq`` ranges of about equal size,
the per-range counts (a few rows per million input rows) are prefix-summed,
and ``row_number`` runs inside each range only.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_RANGE = 1 << 20


def max_value(df: DataFrame, column: str, default: int = 0) -> int:
    """Largest value of a column as a Python int (one small aggregate)."""
    v = df.agg(F.max(column).alias("m")).first()["m"]
    return default if v is None else int(v)


def in_ranges(df: DataFrame, order_col: str, rows: int) -> DataFrame:
    """``df`` with ``_range``: 0, 1, ... in ``order_col`` order, each with about ROWS_PER_RANGE of its ``rows``.

    The limits are quantiles, so a few values far from all others don't crowd the rest into one range.
    """
    ranges = math.ceil(rows / ROWS_PER_RANGE)
    if ranges <= 1:
        return df.withColumn("_range", F.lit(0).cast("bigint"))
    at = df.withColumn("_at", F.col(order_col).cast("double"))
    cuts = sorted(set(at.approxQuantile("_at", [i / ranges for i in range(1, ranges)], 1 / (4 * ranges))))
    dealt = Bucketizer(splits=[-math.inf, *cuts, math.inf], inputCol="_at", outputCol="_range").transform(at)
    return dealt.withColumn("_range", F.col("_range").cast("bigint")).drop("_at")


def append_ids(df: DataFrame, order_col: str, id_col: str, start: int | Column = 0) -> DataFrame:
    """Add ``id_col = start + rank`` with rank 1, 2, ... in ``order_col`` order.

    ``order_col`` must be unique and non-NULL within ``df``.
    """
    rows = df.count()
    if not rows:
        return df.withColumn(id_col, F.lit(None).cast("bigint"))
    start_col = start if isinstance(start, Column) else F.lit(int(start)).cast("bigint")
    tagged = in_ranges(df, order_col, rows)
    if rows <= ROWS_PER_RANGE:
        tagged = tagged.withColumn("_offset", F.lit(0).cast("bigint"))
    else:
        # One row for each range: small enough for one window and for every task.
        counts = tagged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
        before = F.sum("_n").over(Window.orderBy("_range")) - F.col("_n")
        tagged = tagged.join(F.broadcast(counts.select("_range", before.alias("_offset"))), "_range")
    rank = F.row_number().over(Window.partitionBy("_range").orderBy(order_col))
    return tagged.withColumn(id_col, (start_col + F.col("_offset") + rank).cast("bigint")).drop("_range", "_offset")
