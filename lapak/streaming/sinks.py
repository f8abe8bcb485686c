"""Idempotent, versioned sinks for ``foreachBatch``.

A micro-batch writes its rows into ``{sink}/batches/batch_id={id}`` with
overwrite, so a batch replayed after a failure replaces its own output
instead of adding to it.  Readers combine the batches: for keyed state, the
row of the latest batch per key wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType


def batch_folder(sink: str, batch_id: int) -> str:
    return f"{sink.rstrip('/')}/batches/batch_id={batch_id}"


def write_batch(sink: str):
    """``foreachBatch`` function that writes each micro-batch to its own folder."""

    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(batch_folder(sink, batch_id))

    return write


def _batches(spark: SparkSession, sink: str, schema: StructType) -> DataFrame:
    root = f"{sink.rstrip('/')}/batches"
    with_batch = StructType([f for f in schema.fields if f.name != "batch_id"] + [StructField("batch_id", LongType())])
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return spark.createDataFrame([], with_batch)
    return spark.read.schema(with_batch).parquet(root)


def latest_per_key(spark: SparkSession, sink: str, schema: StructType, keys: list[str]) -> DataFrame:
    """Keyed state: for each key, the row written by the latest batch."""
    rows = _batches(spark, sink, schema)
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return rows.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).select(*schema.fieldNames())
