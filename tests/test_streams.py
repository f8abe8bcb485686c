"""Streams equal their batch twins across micro-batch splits and restarts."""

from __future__ import annotations

from pyspark.sql import functions as F

from lapak.operators import changes, orders
from lapak.plans import jobs
from lapak.plans.requestlog import parsed_requests
from lapak.sources.json_docs import parse_documents
from lapak.sources.tables import Tables
from lapak.streaming.jobs import order_status_stream, positions_stream
from tests.conftest import rows_of


def test_order_status_stream_equals_batch_after_restart(spark, sf001, tmp_path):
    events = Tables(spark, sf001).ordervendorjourney
    src, sink = str(tmp_path / "events"), str(tmp_path / "sink")
    spread = events.withColumn("_part", F.pmod(F.xxhash64("id"), F.lit(4)))
    for i in range(2):
        spread.where(F.col("_part") == i).drop("_part").coalesce(1).write.mode("append").parquet(src)
    order_status_stream(spark, src, sink, files_per_batch=1)
    for i in range(2, 4):
        spread.where(F.col("_part") == i).drop("_part").coalesce(1).write.mode("append").parquet(src)
    got = order_status_stream(spark, src, sink, files_per_batch=1)
    assert rows_of(got) == rows_of(orders.order_status(events))


def test_positions_stream_equals_batch_with_redelivery(spark, sf001, tmp_path):
    log = Tables(spark, sf001).apirequest
    src, sink = str(tmp_path / "log"), str(tmp_path / "sink")
    spread = log.withColumn("_part", F.pmod(F.col("seq"), F.lit(3)))
    spread.where("_part = 0").drop("_part").coalesce(1).write.mode("append").parquet(src)
    positions_stream(spark, src, sink, files_per_batch=1)
    spread.where("_part > 0").drop("_part").coalesce(1).write.mode("append").parquet(src)
    # A redelivered copy of some requests arrives later.
    log.limit(200).coalesce(1).write.mode("append").parquet(src)
    got = positions_stream(spark, src, sink, files_per_batch=1)
    pings = changes.location_pings(parsed_requests(log))
    want = pings.groupBy("provider_id").agg(
        F.max_by(F.struct("latitude", "longitude", "seq", "ts"), "seq").alias("p"), F.count(F.lit(1)).alias("pings")
    ).select("provider_id", "p.latitude", "p.longitude", F.col("p.seq").alias("last_seq"), F.col("p.ts").alias("last_ts"), "pings")
    assert rows_of(got) == rows_of(want)


def test_json_documents_round_trip(spark, sf001):
    docs = jobs.export_json_documents(spark, sf001)
    profiles = jobs.provider_profile(spark, sf001)
    back = parse_documents(docs, profiles.schema)
    assert rows_of(back) == rows_of(profiles)
