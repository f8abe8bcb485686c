"""The log applied in one go, in micro-batches, after a restart and with redelivered requests.

All accounts, requests and tokens below are made up for the tests.
"""

from __future__ import annotations

import json

import pytest

from lapak.plans.snapshots import REJECTED, new_tables
from lapak.schemas import MARKETPLACE_TABLES, SCHEMAS, SNAPSHOT_TABLES
from lapak.sources.catalogue import Catalogue
from lapak.sources.tables import Tables, table_path
from lapak.streaming.jobs import APPLIED_T, applied_requests, apply_changes_stream, not_applied, outbox_stream
from tests.conftest import rows_of
from tests.test_snapshots import interpreted  # noqa: F401


def order(provider, n=1):
    return {"provider_id": provider, "data": [{"service_name": "s", "service_price": 5, "qty": 1}] * n}


REQUESTS = [
    (1, "POST", "/provider/create", None, None, {"nama": "new", "email": "p@x"}),
    (2, "POST", "/provider/price/add", None, 1, {"service_name": "first", "service_price": 9}),
    (3, "DELETE", "/price/delete/8", None, 1, None),  # the price just added; its id isn't used again
    (4, "POST", "/provider/gallery/add", None, 1, {"image": "a.jpg"}),
    (5, "POST", "/provider/upload/profile", None, 1, {"profile_pict": "face"}),
    (6, "POST", "/order/new", 10, None, order(2, 3)),
    (7, "POST", "/user/cancel/order", 10, None, {"order_id": 101, "status": 7, "message": "no"}),
    (8, "POST", "/user/signin/email", None, None, {"email": "a@x", "password": "pw", "auth_mode": "email", "device_token": "d1"}),
    (9, "POST", "/promo/create", None, None, {"title": "t", "active": 1}),
    (10, "POST", "/provider/rating/add", 10, None, {"provider_id": 1, "user_rating": 4}),
    # a later batch
    (11, "POST", "/provider/price/add", None, 1, {"service_name": "second", "service_price": 9}),
    (12, "DELETE", "/gallery/delete", None, 1, {"id": 1}),
    (13, "POST", "/provider/gallery/add", None, 1, {"image": "b.jpg"}),
    (14, "POST", "/provider/upload/bg", None, 1, {"profile_bg": "sea"}),
    (15, "POST", "/provider/order/cancel", None, 2, {"order_id": 101, "canceled_by": 2}),  # cancelled already
    (16, "POST", "/order/status", None, 1, {"order_id": 100, "status": 3}),
    (17, "POST", "/order/new", 10, None, order(1)),
    (18, "POST", "/user/signin/email", None, None, {"email": "a@x", "password": "pw", "auth_mode": "email", "device_token": ""}),
    (19, "POST", "/promo/create", None, None, {"title": "u", "active": 1}),
    (20, "POST", "/provider/rating/add", 10, None, {"provider_id": 1, "user_rating": 1}),  # rated already
    (21, "PUT", "/order/tracking", None, 2, {"id": 101, "order_id": 101, "latitude": 1.5, "longitude": 2.5}),
    (22, "POST", "/user/cancel/order", 10, None, {"order_id": 101, "status": 7, "message": "again"}),
    (23, "POST", "/jasa/create", None, None, {"jenis": "k"}),
    (24, "POST", "/user/signup/email", None, None, {"email": "n@x", "password": "pw"}),
    (25, "POST", "/user/signup/email", None, None, {"email": "n@x", "password": "pw"}),
    (26, "PUT", "/provider/edit", None, 1, {"nama": "renamed"}),
    (27, "PUT", "/provider/maxdistance", None, 1, {"max_distance": 7}),
    (28, "PUT", "/order/tracking", None, 1, {"id": 100, "order_id": 100, "latitude": 3.0, "longitude": 4.0}),
]
STORED = {
    "providerdata": [(1, "a") + (None,) * 12],
    "provideraccount": [(1, 1, "b@x", "pw", "push", 1, 1, 0)],
    "providerpricelist": [(7, 1, "old", 1, 0, 0, 1)],
    "useraccount": [(10, "a@x", "pw", "email", "old", 1)],
    "ordervendor": [(100, 1, 10) + (None,) * 7],
}


@pytest.fixture
def stored(interpreted, tmp_path):  # noqa: F811
    spark = interpreted
    log = [(s, 1000 + s, m, f"/api/v1{p}", None, None, u, v, b and json.dumps(b)) for s, m, p, u, v, b in REQUESTS]
    root = str(tmp_path / "stored")
    for name in SNAPSHOT_TABLES:
        spark.createDataFrame(STORED.get(name, []), SCHEMAS[name]).coalesce(1).write.parquet(table_path(root, name))

    def deliver(*numbers):
        rows = [r for r in log if r[0] in numbers]
        spark.createDataFrame(rows, SCHEMAS["apirequest"]).coalesce(1).write.mode("append").parquet(str(tmp_path / "log"))

    return root, str(tmp_path / "log"), str(tmp_path / "sink"), deliver, spark.createDataFrame(log, SCHEMAS["apirequest"])


def test_micro_batches_leave_the_tables_of_one_run(interpreted, stored):  # noqa: F811
    root, log_path, sink, deliver, log = stored
    deliver(*range(1, 11))
    apply_changes_stream(interpreted, root, log_path, sink)
    deliver(*range(5, 29))  # after a restart, some requests come again
    report = apply_changes_stream(interpreted, root, log_path, sink)
    want = new_tables(Tables(interpreted, root, {"apirequest": log}))
    catalogue = Catalogue(interpreted, sink, root)
    for name in (*MARKETPLACE_TABLES, REJECTED):
        assert rows_of(catalogue.read(name).select(*want[name].columns)) == rows_of(want[name]), name
    assert {r.id for r in catalogue.read("providerpricelist").collect()} == {7, 9}
    changed = {r.table_name: (r.rows_before, r.inserted, r.updated, r.deleted) for r in report.collect()}
    assert changed["ordervendor"] == (1, 2, 0, 0) and changed["userprofile"] == (0, 0, 0, 0)
    version = catalogue.current()
    assert version.number == 2
    # What no request touched is still the stored file; what only grows got one folder a batch.
    assert version.parts["userprofile"] == [table_path(root, "userprofile")]
    assert len(version.parts["ordervendor"]) == 3


def test_outbox_in_micro_batches_has_each_message_once(interpreted, stored):  # noqa: F811
    from lapak.plans import jobs

    root, log_path, sink, deliver, log = stored
    deliver(*range(1, 8))
    outbox_stream(interpreted, root, log_path, sink)
    deliver(*range(6, 29))
    got = outbox_stream(interpreted, root, log_path, sink)
    log.coalesce(1).write.parquet(table_path(root, "apirequest"))
    customer = [("customer", *r) for r in rows_of(jobs.customer_outbox(interpreted, root))]
    provider = [("provider", *r) for r in rows_of(jobs.provider_outbox(interpreted, root))]
    assert len(customer) == 1 and len(provider) >= 1
    assert rows_of(got) == sorted(customer + provider, key=repr)


def test_bitmaps_know_every_request(spark):
    log = spark.createDataFrame([(s,) for s in (1, 2, 8, 9, 32768, 32769, 65536, 10**12, 0)], "seq BIGINT")
    assert not_applied(log, applied_requests(log)).count() == 0
    near = spark.createDataFrame([(s,) for s in (3, 7, 10, 32767, 32770, 65535, 65537, 10**12 + 1)], "seq BIGINT")
    assert not_applied(near, applied_requests(log)).count() == 8
    assert not_applied(near, spark.createDataFrame([], APPLIED_T)).count() == 8


def test_a_failed_change_publishes_nothing(spark, sf001, tmp_path):
    from pyspark.sql import functions as F

    catalogue = Catalogue(spark, str(tmp_path / "c"), sf001)
    good = spark.createDataFrame([(1, "x")], SCHEMAS["kategorijasa"])
    bad = good.withColumn("id", F.raise_error(F.lit("broken")).cast("bigint"))
    with pytest.raises(Exception, match="broken"):
        catalogue.publish({"kategorijasa": good}, {"promo": bad.selectExpr("id", *[f"null as {f.name}" for f in SCHEMAS["promo"].fields[1:]])})
    assert catalogue.current().number == 0
    before = catalogue.read("kategorijasa").count()
    catalogue.publish({"kategorijasa": good})
    assert catalogue.read("kategorijasa").count() == before + 1


#: For each job: table, columns and all rows that it leaves there.
PUBLISHED = {
    "add_categories": {"kategorijasa": ("id, jenis", [(1, "k")])},
    "add_ratings": {"providerrating": ("id, provider_id, user_id, user_rating", [(1, 1, 10, 4)]), REJECTED: ("seq, reason", [(20, "already_rated")])},
    "edit_ratings": {"providerrating": ("id, user_rating", [(1, 4)]), REJECTED: ("seq, reason", [(20, "already_rated")])},
    "apply_price_changes": {"providerpricelist": ("id, service_name", [(7, "old"), (9, "second")]), REJECTED: ("seq", [])},
    "register_providers": {"providerdata": ("id, nama", [(1, "a"), (2, "new")]), "provideraccount": ("id, provider_id, approved", [(1, 1, 1), (2, 2, 0)])},
    "register_users": {"useraccount": ("id, email", [(10, "a@x"), (11, "n@x")]), REJECTED: ("seq, reason", [(25, "email_taken")])},
    "update_provider_data": {"providerdata": ("id, nama", [(1, "renamed")])},
    "update_provider_account": {"provideraccount": ("id, max_distance", [(1, 7)])},
    "update_device_tokens": {"useraccount": ("id, device_token", [(10, "d1")]), "provideraccount": ("id, device_token", [(1, "push")])},
    "apply_tracking_pings": {"ordervendortracking": ("id, latitude, longitude", [(100, 3.0, 4.0)]), REJECTED: ("seq, reason", [(21, "no_tracking_row")])},
    "place_orders": {
        "ordervendor": ("id, provider_id", [(100, 1), (101, 1)]),
        "ordervendordetail": ("id, order_id, service_price", [(1, 101, 5)]),
        "ordervendorjourney": ("id, order_id, status", [(1, 101, 0)]),
        "ordervendortracking": ("id, order_id, latitude", [(101, 101, 0.0)]),
        "outbox": ("seq, account_id, device_token", [(17, 1, "push")]),
        REJECTED: ("seq, reason", [(6, "unknown_provider")]),
    },
    "advance_order_status": {"ordervendorjourney": ("id, order_id, status", [(2, 100, 3)]), "ordercancel": ("id", []), "outbox": ("seq, account_id", [(16, 10)])},
    "apply_user_cancels": {
        "ordervendorjourney": ("id, order_id, status", [(1, 101, 7), (4, 101, 7)]),
        "ordercancel": ("id, order_id, canceled_by, message", [(1, 101, 1, "no"), (2, 101, 1, "again")]),
        "outbox": ("seq, account_id", [(7, 1), (22, 1)]),
    },
    "record_direct_cancels": {"ordercancel": ("id", []), REJECTED: ("seq, reason", [(15, "unknown_order")])},
}


def test_jobs_publish_what_they_change(interpreted, stored, tmp_path):  # noqa: F811
    from lapak.plans import change_jobs

    root, *_, log = stored
    log.coalesce(1).write.parquet(table_path(root, "apirequest"))
    for job, tables in PUBLISHED.items():
        catalogue = Catalogue(interpreted, str(tmp_path / job), root)
        getattr(change_jobs, job)(interpreted, root, catalogue)
        assert catalogue.current().number == 1
        for name, (columns, rows) in tables.items():
            got = catalogue.read(name).selectExpr(*columns.split(", "))
            assert sorted(map(tuple, got.collect())) == rows, (job, name)
