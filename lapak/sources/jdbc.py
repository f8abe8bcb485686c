"""Copying tables to and from a relational database over JDBC.

Reads are split into ranges of the key column, so every executor reads its
own slice in parallel; writes go through Spark's batched JDBC writer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapak.schemas import SCHEMAS, key_column


def write_table(df: DataFrame, url: str, table: str, properties: dict | None = None, mode: str = "overwrite") -> None:
    """Write ``df`` to database table ``table``."""
    df.write.jdbc(url, table, mode=mode, properties=properties or {})


def read_table(
    spark: SparkSession, url: str, table: str, partitions: int = 8, properties: dict | None = None
) -> DataFrame:
    """Read a marketplace table back, split into ``partitions`` key ranges.

    The key bounds come from one small MIN/MAX query; rows with a NULL key
    land in the first range (Spark adds ``OR key IS NULL`` there).
    """
    props = dict(properties or {})
    key = key_column(table)
    bounds = spark.read.jdbc(url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) b", properties=props).first()
    if bounds is None or bounds["lo"] is None:
        df = spark.read.jdbc(url, table, properties=props)
    else:
        df = spark.read.jdbc(
            url, table, column=key, lowerBound=int(bounds["lo"]), upperBound=int(bounds["hi"]) + 1,
            numPartitions=partitions, properties=props,
        )
    want = SCHEMAS[table]
    return df.select(*[F.col(f.name).cast(f.dataType) for f in want.fields])


def same_rows(a: DataFrame, b: DataFrame) -> DataFrame:
    """One-row DataFrame: whether two tables hold the same multiset of rows."""
    return (
        a.exceptAll(b).limit(1).union(b.exceptAll(a).limit(1)).agg(F.count(F.lit(1)).alias("_d")).select(
            (F.col("_d") == 0).alias("same")
        )
    )
