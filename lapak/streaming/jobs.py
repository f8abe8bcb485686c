"""Streaming jobs over the request log and the status-event table.

Sources are Parquet folders read as file streams (one or more files per
micro-batch).  Results go through idempotent ``foreachBatch`` sinks (see
``sinks``) with a checkpoint folder, so a stopped query resumes where it
stopped and a replayed batch rewrites only its own output.  No watermark
is set: the marketplace accepts events however late, and ``seq`` (arrival
order), not the client clock, decides which write is the latest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lapak.operators import changes, orderflow
from lapak.plans.requestlog import parsed_requests
from lapak.plans.snapshots import apply_requests, compared
from lapak.schemas import SCHEMAS
from lapak.session import checkpoint_root
from lapak.sources.catalogue import Catalogue
from lapak.sources.tables import Tables
from lapak.streaming.sinks import latest_per_key, write_batch


def read_stream(spark: SparkSession, path: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """A table's Parquet files as a file stream.

    A table stored as a folder streams its files; a table stored as a
    single file streams that file from its parent folder.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(jpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", jpath.getName()).parquet(jpath.getParent().toString())


def run(df: DataFrame, sink: str, mode: str, process=None) -> None:
    """Run a streaming query until its source is drained (``availableNow``)."""
    q = (
        df.writeStream.outputMode(mode)
        .foreachBatch(process or write_batch(sink))
        .option("checkpointLocation", f"{sink.rstrip('/')}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


# ---------------------------------------------------------------- order status

def _struct(ddl: str) -> StructType:
    from lapak.schemas import _ddl

    return _ddl(ddl)


ORDER_STATUS_T = _struct("order_id BIGINT, status BIGINT, event_count BIGINT")


def order_status_stream(spark: SparkSession, events_path: str, sink: str, files_per_batch: int | None = None) -> DataFrame:
    """Running highest status and event count per order; insensitive to order."""
    events = read_stream(spark, events_path, "ordervendorjourney", files_per_batch)
    agg = events.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.max("status").alias("status"), F.count(F.lit(1)).alias("event_count")
    )
    run(agg, sink, "update")
    return latest_per_key(spark, sink, ORDER_STATUS_T, ["order_id"])


# ---------------------------------------------------------------- the log applied batch by batch

APPLIED = "appliedrequest"
APPLIED_T = "bucket BIGINT, bits BINARY"


def applied_requests(log: DataFrame) -> DataFrame:
    """The ``seq`` numbers of ``log`` as bitmaps of 4 KB for each 32,768 numbers."""
    bits = F.bitmap_construct_agg(F.bitmap_bit_position("seq"))
    return log.groupBy(F.bitmap_bucket_number("seq").alias("bucket")).agg(bits.alias("bits"))


def not_applied(log: DataFrame, applied: DataFrame) -> DataFrame:
    """Requests of ``log`` that no bitmap of ``applied`` holds."""
    byte = "conv(hex(substring(bits, cast(bitmap_bit_position(seq) div 8 as int) + 1, 1)), 16, 10)"
    held = F.expr(f"bucket = bitmap_bucket_number(seq) and getbit(cast({byte} as int), cast(bitmap_bit_position(seq) % 8 as int)) = 1")
    return log.join(applied, held, "left_anti")


def run_on_catalogue(catalogue: Catalogue, log_path: str, apply, files_per_batch: int | None) -> None:
    """Call ``apply(new requests, batch id, bitmaps)`` for each micro-batch of the log that was not published before.

    The log arrives in the order of ``seq``; a request that is delivered again,
    in the same batch or a later one, counts once.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= catalogue.current().batch:
            return
        new = not_applied(batch, catalogue.read(APPLIED, APPLIED_T))
        apply(new, batch_id, applied_requests(new))

    run(read_stream(catalogue.spark, log_path, "apirequest", files_per_batch), catalogue.folder, "append", process)


POSITION = "position"
PROVIDER_POSITION_T = "provider_id BIGINT, latitude DOUBLE, longitude DOUBLE, last_seq BIGINT, last_ts BIGINT, pings BIGINT"
TRACKING_POSITION_T = "id BIGINT, order_id BIGINT, latitude DOUBLE, longitude DOUBLE, last_seq BIGINT, last_ts BIGINT, pings BIGINT"


def latest_positions(spark: SparkSession, log_path: str, sink: str, pings_of, keys: list[str], schema: str, files_per_batch: int | None) -> DataFrame:
    """Last position and number of pings for each of ``keys``, kept up to date as the log streams in.

    The state is one row per key and the bitmaps of applied requests.  ``seq``
    decides which ping is the last, so late ones and any order of files are fine.
    """
    catalogue = Catalogue(spark, sink)

    def process(new: DataFrame, batch_id: int, applied: DataFrame) -> None:
        pings = pings_of(new).select(*keys, "latitude", "longitude", F.col("seq").alias("last_seq"), F.col("ts").alias("last_ts"), F.lit(1).cast("bigint").alias("pings"))
        last = F.max_by(F.struct("latitude", "longitude", "last_seq", "last_ts"), "last_seq").alias("last")
        rows = catalogue.read(POSITION, schema).unionByName(pings).groupBy(*keys).agg(last, F.sum("pings").alias("pings"))
        catalogue.publish({APPLIED: applied}, {POSITION: rows.select(*keys, "last.*", "pings")}, batch=batch_id)

    run_on_catalogue(catalogue, log_path, process, files_per_batch)
    return catalogue.read(POSITION, schema)


def positions_stream(spark: SparkSession, log_path: str, sink: str, files_per_batch: int | None = None) -> DataFrame:
    """Latest position, last seq and ts, and ping count per provider."""

    def pings(log: DataFrame) -> DataFrame:
        return changes.location_pings(parsed_requests(log, "POST /provider/mylocation"))

    return latest_positions(spark, log_path, sink, pings, ["provider_id"], PROVIDER_POSITION_T, files_per_batch)


def tracking_stream(spark: SparkSession, log_path: str, orders: DataFrame, sink: str, files_per_batch: int | None = None) -> DataFrame:
    """Latest applied tracking position and update count per tracked order."""

    def pings(log: DataFrame) -> DataFrame:
        requests = parsed_requests(log, "PUT /order/tracking")
        return changes.tracking_pings(requests, orders).join(requests.select("seq", "ts"), "seq")

    rows = latest_positions(spark, log_path, sink, pings, ["id", "order_id"], TRACKING_POSITION_T, files_per_batch)
    return rows.select("id", "order_id", "latitude", "longitude", F.col("pings").alias("updates"))


OUTBOX, WAITING = "outbox", "waitingcancel"
OUTBOX_T = "role STRING, seq BIGINT, order_id BIGINT, account_id BIGINT, device_token STRING, payload MAP<STRING, STRING>"

WAITING_T = "seq BIGINT, order_id BIGINT, status BIGINT"


def outbox_stream(spark: SparkSession, root: str, log_path: str, sink: str, files_per_batch: int | None = None) -> DataFrame:
    """Append-only outbox of customers and providers: each message written once across replays and restarts.

    A micro-batch looks only at its own requests.  What it needs of earlier ones is
    published in one version with the messages: the orders they placed, and the
    customers' cancels of orders that nobody has placed yet.
    """
    catalogue = Catalogue(spark, sink, root)
    stored = Tables(spark, root)

    def process(new: DataFrame, batch_id: int, applied: DataFrame) -> None:
        checkpoint_root(spark)
        version = catalogue.current()
        t = catalogue.tables(version)
        requests = parsed_requests(new).where(F.col("route").isin(orderflow.NEW_ORDER, orderflow.PROVIDER_STATUS, orderflow.USER_CANCEL)).checkpoint()
        last_id = t.last_id("ordervendor")
        placed = orderflow.place_orders(requests, t.provideraccount, t.useraccount, t.ordervendor, last_id).checkpoint()
        updates = orderflow.status_requests(requests, orderflow.PROVIDER_STATUS)
        cancels = orderflow.status_requests(requests, orderflow.USER_CANCEL).unionByName(catalogue.read(WAITING, WAITING_T, version))
        new_orders = orderflow.new_order_rows(placed)
        known = t.ordervendor.select("id").unionByName(new_orders.select("id")).withColumnRenamed("id", "order_id")
        customer = orderflow.customer_outbox(updates, stored.ordervendor, stored.useraccount).withColumn("role", F.lit("customer"))
        provider = orderflow.provider_outbox(placed, cancels, t.ordervendor, stored.provideraccount).withColumn("role", F.lit("provider"))
        messages = customer.unionByName(provider).select("role", "seq", "order_id", "account_id", "device_token", "payload")
        rows = {OUTBOX: messages, "ordervendor": new_orders, APPLIED: applied}
        waiting = {WAITING: cancels.join(known, "order_id", "left_anti").select("seq", "order_id", "status")}
        catalogue.publish(rows, waiting, last_ids={"ordervendor": last_id + placed.where("accepted").count()}, batch=batch_id)

    run_on_catalogue(catalogue, log_path, process, files_per_batch)
    return catalogue.read(OUTBOX, OUTBOX_T)


def apply_changes_stream(spark: SparkSession, root: str, log_path: str, sink: str, files_per_batch: int | None = None) -> DataFrame:
    """Apply the log micro-batch by micro-batch, each on top of the tables the one before it published."""
    catalogue = Catalogue(spark, sink, root)

    def process(new: DataFrame, batch_id: int, applied: DataFrame) -> None:
        apply_requests(catalogue, new, batch_id, **{APPLIED: applied})

    run_on_catalogue(catalogue, log_path, process, files_per_batch)
    return compared(Tables(spark, root), catalogue.tables())
