"""From which request on a row exists.

Rows that the request log itself inserts carry the inserting request's ``seq``
in ``_added``; stored rows have NULL there, or lack the column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ADDED = "_added"
ALWAYS = -(2**63)


def with_added(rows: DataFrame) -> DataFrame:
    """``rows`` with ``_added``, NULL where they are stored."""
    return rows if ADDED in rows.columns else rows.withColumn(ADDED, F.lit(None).cast("bigint"))


def since(rows: DataFrame, key: str, name: str) -> DataFrame:
    """One row per value of ``key``, now called ``name``, and the ``{name}_since`` after which it exists."""
    first = F.min(F.coalesce(F.col(ADDED), F.lit(ALWAYS)))
    return with_added(rows).groupBy(F.col(key).alias(name)).agg(first.alias(f"{name}_since"))


def exists_at(seq: Column, name: str) -> Column:
    """Whether the row joined from :func:`since` was there when request ``seq`` came."""
    return F.coalesce(F.col(f"{name}_since") < seq, F.lit(False))
