"""JSON-lines documents: lossless export of nested result rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

JSON_OPTIONS = {"ignoreNullFields": "false"}


def to_documents(df: DataFrame, key: str) -> DataFrame:
    """(key, doc): each row as one JSON object, every field present."""
    return df.select(F.col(key).alias(key), F.to_json(F.struct(*df.columns), JSON_OPTIONS).alias("doc"))


def export_json(df: DataFrame, path: str, key: str = "id") -> DataFrame:
    """Write ``df`` as JSON lines below ``path`` and return (key, doc) as written.

    The returned rows are read back from the written files, so they show
    exactly what a consumer receives.  ``parse_documents`` inverts it.
    """
    docs = to_documents(df, key)
    docs.select("doc").write.mode("error").text(path)
    written = df.sparkSession.read.text(path).select(F.col("value").alias("doc"))
    return written.select(F.get_json_object("doc", f"$.{key}").cast("bigint").alias(key), "doc")


def parse_documents(docs: DataFrame, schema) -> DataFrame:
    """Rows back from JSON documents with the original schema."""
    return docs.select(F.from_json("doc", schema).alias("_r")).select("_r.*")
