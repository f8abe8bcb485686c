"""The whole log applied as one sequence.

All accounts, requests and tokens below are made up for the tests.
"""

from __future__ import annotations

import json

import pytest

from lapak.plans.snapshots import REJECTED, new_tables
from lapak.schemas import SCHEMAS, SNAPSHOT_TABLES
from lapak.sources.tables import Tables


@pytest.fixture
def interpreted(spark):
    """No code generation: for a few rows, compiling the many plans takes far longer than running them.

    Fields of stored variants can't be read by the scan itself then.
    """
    settings = {"spark.sql.codegen.wholeStage": "false", "spark.sql.codegen.factoryMode": "NO_CODEGEN", "spark.sql.variant.pushVariantIntoScan": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield spark
    for name, value in before.items():
        spark.conf.set(name, value)


def _tables(spark, requests, **stored):
    log = [
        (seq, 1000 + seq, method, f"/api/v1{path}", None, None, user, provider, None if body is None else json.dumps(body))
        for seq, method, path, user, provider, body in requests
    ]
    rows = {name: [] for name in SNAPSHOT_TABLES} | stored | {"apirequest": log}
    return Tables(spark, "unused", {name: spark.createDataFrame(r, SCHEMAS[name]) for name, r in rows.items()})


def _order(provider):
    return {"provider_id": provider, "data": [{"service_name": "s", "service_price": 5, "qty": 1}]}


def test_later_requests_see_what_earlier_ones_added(interpreted):
    spark = interpreted
    requests = [
        (1, "POST", "/order/new", 10, None, _order(2)),  # provider 2 comes at 3
        (2, "PUT", "/provider/approved/2", None, None, None),  # too early
        (3, "POST", "/provider/create", None, None, {"nama": "new", "email": "p@x"}),
        (4, "PUT", "/provider/maxdistance", None, 2, {"max_distance": 7}),
        (5, "PUT", "/provider/edit", None, 2, {"nama": "renamed"}),
        (6, "POST", "/order/new", 11, None, _order(2)),  # customer 11 comes at 7
        (7, "POST", "/user/signup/email", None, None, {"email": "u@x", "password": "pw", "device_token": "d1"}),
        (8, "POST", "/user/signup/email", None, None, {"email": "u@x", "password": "other"}),
        (9, "PUT", "/order/tracking", None, 2, {"id": 101, "order_id": 101, "latitude": 9.0, "longitude": 9.0}),  # too early
        (10, "POST", "/order/new", 11, None, _order(2)),  # becomes order 101
        (11, "PUT", "/order/tracking", None, 2, {"id": 101, "order_id": 101, "latitude": 1.5, "longitude": 2.5}),
        (12, "POST", "/user/order/cancel", 11, None, {"order_id": 101, "canceled_by": 1, "message": "no"}),
        (13, "POST", "/provider/order/cancel", None, 2, {"order_id": 101, "canceled_by": 2}),
        (14, "POST", "/provider/rating/add", 11, None, {"provider_id": 2, "user_rating": 4}),
        (15, "PUT", "/provider/rating/edit", 11, None, {"provider_id": 2, "user_rating": 5}),
        (16, "POST", "/user/signin/email", None, None, {"email": "u@x", "password": "pw", "device_token": "d2"}),
        (17, "PUT", "/user/devicetoken/update", 10, None, {"device_token": "d3"}),
        (18, "POST", "/jasa/create", None, None, [1]),
    ]
    # Key 10 is held by two rows: both change, none is lost or multiplied.
    stored_users = [(10, "a@x", "pw", "email", "old", 1), (10, "b@x", "pw", "email", "old", 1)]
    out = new_tables(_tables(
        spark, requests,
        providerdata=[(1, "a") + (None,) * 12], provideraccount=[(1, 1, "a@x", "pw", None, 1, 1, 0)],
        useraccount=stored_users, ordervendor=[(100, 1, 10) + (None,) * 7],
    ))
    rows = lambda name, *cols: sorted(tuple(r) for r in out[name].select(*cols).collect())
    assert rows("providerdata", "id", "nama") == [(1, "a"), (2, "renamed")]
    assert rows("provideraccount", "id", "provider_id", "approved", "max_distance") == [(1, 1, 1, 0), (2, 2, 0, 7)]
    assert rows("useraccount", "id", "email", "device_token") == [(10, "a@x", "d3"), (10, "b@x", "d3"), (11, "u@x", "d2")]
    assert rows("ordervendor", "id", "provider_id", "user_id") == [(100, 1, 10), (101, 2, 11)]
    assert rows("ordervendortracking", "id", "latitude", "longitude") == [(101, 1.5, 2.5)]
    assert rows("ordercancel", "order_id", "canceled_by", "message") == [(101, 1, "no")]
    assert rows("providerrating", "provider_id", "user_id", "user_rating") == [(2, 11, 5)]
    assert rows(REJECTED, "seq", "reason") == [
        (1, "unknown_provider"), (6, "unknown_user"), (8, "email_taken"), (9, "no_tracking_row"),
        (13, "already_cancelled"), (18, "malformed_body"),
    ]
