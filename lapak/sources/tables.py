"""Reading the marketplace tables with their fixed schemas.

A table lives at ``{root}/{name}.parquet`` (a file or a folder of part files).
Reads are strict: a file whose column names or types differ from the fixed
schema fails the job instead of being coerced.  Column pruning and filter
pushdown still reach the Parquet scan, because the typed read is a plain
``spark.read.parquet`` followed by ``select``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapak.functions.ids import max_value
from lapak.schemas import MARKETPLACE_TABLES, SCHEMAS, SNAPSHOT_TABLES, key_column


class SchemaMismatch(ValueError):
    """A stored table does not have the fixed columns and types."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table and check it against its fixed schema."""
    expected = SCHEMAS[name]
    df = spark.read.parquet(table_path(root, name))
    got = [(f.name, f.dataType) for f in df.schema.fields]
    want = [(f.name, f.dataType) for f in expected.fields]
    if got != want:
        raise SchemaMismatch(f"{name}: expected {want}, found {got}")
    return df


def table_exists(spark: SparkSession, root: str, name: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(table_path(root, name))
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], SCHEMAS[name])


class Tables:
    """Lazily read, schema-checked marketplace tables of one folder.

    Snapshot tables are read from the folder.  Tables that the folder does
    not hold (gallery, images, tracking, cancels, tokens, promos) are empty
    unless a job derives them from the request log.
    """

    def __init__(self, spark: SparkSession, root: str, overrides: dict[str, DataFrame] | None = None, last_ids: dict[str, int] | None = None):
        self.spark = spark
        self.root = root
        self._last_ids = last_ids or {}
        self._cache: dict[str, DataFrame] = dict(overrides or {})

    def get(self, name: str) -> DataFrame:
        if name not in self._cache:
            if name in SNAPSHOT_TABLES or name == "apirequest" or table_exists(self.spark, self.root, name):
                self._cache[name] = scan_table(self.spark, self.root, name)
            else:
                self._cache[name] = empty_table(self.spark, name)
        return self._cache[name]

    def last_id(self, name: str) -> int:
        """The largest id a table has given out, also to rows since deleted."""
        return self._last_ids[name] if name in self._last_ids else max_value(self.get(name), "id")

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.get(name)
        raise AttributeError(name)

    @property
    def requests(self) -> DataFrame:
        """The parsed request log: one row per distinct ``seq``, read anew for each plan."""
        return self.requests_of()

    def requests_of(self, *routes: str) -> DataFrame:
        """The parsed requests of some routes; all others are passed over unread."""
        from lapak.plans.requestlog import parsed_requests

        return parsed_requests(self.get("apirequest"), *routes)


def load_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Read the eleven snapshot tables strictly and report their key health.

    One row per table: ``row_count`` (all rows, repeats included),
    ``null_keys`` (rows with a NULL first column) and ``repeated_keys``
    (distinct first-column values held by more than one row).  When ``out``
    is given, typed copies of the tables are written below it first.
    """
    parts = []
    for name in SNAPSHOT_TABLES:
        df = scan_table(spark, root, name)
        if out is not None:
            df.write.mode("overwrite").parquet(table_path(out, name))
            df = scan_table(spark, out, name)
        key = key_column(name)
        per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        parts.append(
            per_key.agg(
                F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("row_count"),
                F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_keys"),
                F.count(F.when(F.col(key).isNotNull() & (F.col("n") > 1), 1)).cast("bigint").alias("repeated_keys"),
            ).select(F.lit(name).alias("table_name"), "*")
        )
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def ensure_tables(spark: SparkSession, root: str) -> DataFrame:
    """Create every missing marketplace table empty and typed; keep the rest.

    A table that exists is not touched, whatever it holds.  Running twice
    changes nothing the second time.  One row per table: ``existed`` before
    the run, and ``row_count`` after it.
    """
    existed = {name: table_exists(spark, root, name) for name in MARKETPLACE_TABLES}
    for name, present in existed.items():
        if not present:
            empty_table(spark, name).write.mode("ignore").parquet(table_path(root, name))
    parts = []
    for name in MARKETPLACE_TABLES:
        df = scan_table(spark, root, name)
        parts.append(
            df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
                F.lit(name).alias("table_name"), F.lit(existed[name]).alias("existed"), "row_count"
            )
        )
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result
