"""Helpers shared by the text operators: row numbers, whole key groups, checkpoints."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapak.session import checkpoint_root

ROW = "_row"


def numbered(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """``docs`` with a column ``_row``: unique, never null, in the order of ``key``.

    It is the key itself where that is unique and never null.  Else rows are
    ordered by key (null last) and text, and of equal rows any may come first.
    """
    seen = docs.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where(F.col(key).isNull() | (F.col("n") > 1))
    if seen.isEmpty():
        return docs.withColumn(ROW, F.col(key).cast("bigint")).where(F.col(ROW).isNotNull())
    checkpoint_root(docs.sparkSession)
    order = [F.col(key).asc_nulls_last(), *([F.col("text")] if "text" in docs.columns else [])]
    return docs.orderBy(*order).withColumn(ROW, F.monotonically_increasing_id()).checkpoint()


def whole_groups(batches: Iterable[pa.RecordBatch], key: str, size: int = 20_000) -> Iterator[pa.Table]:
    """Tables of about ``size`` rows or more that never part neighbours with one ``key``."""
    held: list[pa.RecordBatch] = []
    rows = 0
    for batch in batches:
        held.append(batch)
        rows += len(batch)
        if rows < size:
            continue
        table = pa.Table.from_batches(held).combine_chunks()
        keys = table[key].to_numpy()
        cut = int(np.flatnonzero(keys != keys[-1])[-1]) + 1 if keys[0] != keys[-1] else 0
        if cut:
            yield table.slice(0, cut)
            held, rows = table.slice(cut).to_batches(), len(table) - cut
    if rows:
        yield pa.Table.from_batches(held).combine_chunks()
