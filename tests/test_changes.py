"""Replayed writes equal one-at-a-time application in arrival order.

All requests, tokens and texts below are made up for the tests.
"""

from __future__ import annotations

import json
import random

from pyspark.sql import functions as F

from lapak.operators import changes, orderflow
from lapak.plans.requestlog import parsed_requests
from lapak.schemas import schema


def _req(seq, method, path, body=None, user=None, provider=None, query=None):
    return (seq, 1_500_000_000 + seq, method, "/api/v1" + path, query, "Bearer x", user, provider,
            None if body is None else json.dumps(body))


def _requests(spark, rows):
    return parsed_requests(spark.createDataFrame(rows, schema("apirequest")))


def _table(spark, name, rows):
    return spark.createDataFrame(rows, schema(name))


def test_rate_once(spark):
    reqs = _requests(spark, [
        _req(1, "POST", "/provider/rating/add", {"provider_id": 1, "user_rating": 5}, user=9),
        _req(2, "POST", "/provider/rating/add", {"provider_id": 1, "user_rating": 1}, user=9),
        _req(3, "POST", "/provider/rating/add", {"provider_id": 2, "user_rating": 4}, user=9),
        _req(4, "POST", "/provider/rating/add", {"provider_id": 3, "user_rating": 4}, user=8),
        _req(5, "POST", "/provider/rating/add", {"provider_id": 1, "user_rating": 10}, user=8),
    ])
    providers = _table(spark, "providerdata", [(1,) + (None,) * 13, (2,) + (None,) * 13])
    ratings = _table(spark, "providerrating", [(40, 2, 9, 3, "ok")])
    out = {r.seq: r for r in changes.add_ratings(reqs, providers, ratings).collect()}
    assert out[1].accepted and out[1].rating_id == 41
    assert out[2].reason == "already_rated"
    assert out[3].reason == "already_rated"
    assert out[4].reason == "unknown_provider"
    assert out[5].accepted and out[5].rating_id == 42


def test_price_edits_respect_owner_and_order(spark):
    reqs = _requests(spark, [
        _req(1, "PUT", "/provider/price/edit", {"id": 11, "service_name": "x", "service_price": 1}, provider=5),
        _req(2, "PUT", "/provider/price/edit", {"id": 10, "service_name": "mine", "service_price": 7}, provider=5),
        _req(3, "PUT", "/provider/price/edit", {"id": 10, "service_name": "theirs"}, provider=6),
        _req(4, "POST", "/provider/price/add", {"service_name": "new", "service_price": 3}, provider=5),
        _req(5, "DELETE", "/price/delete/11", provider=5),
        _req(6, "DELETE", "/price/delete/10", provider=6),
    ])
    prices = _table(spark, "providerpricelist", [(10, 5, "old", 2, 0, 0, 1)])
    out = {r.id: r for r in changes.apply_price_changes(reqs, prices).collect()}
    # Row 11 is added at seq 4 and deleted by its owner at seq 5; the edit at
    # seq 1 came before it existed.  Provider 6 owns nothing.
    assert set(out) == {10}
    assert out[10].service_name == "mine" and out[10].service_price == 7 and out[10].negotiable == 0
    ignored = {r.seq for r in changes.ignored_price_changes(reqs, prices).collect()}
    assert ignored == {1, 3, 6}


def test_price_delete_after_add(spark):
    reqs = _requests(spark, [
        _req(1, "DELETE", "/price/delete/11", provider=5),
        _req(2, "POST", "/provider/price/add", {"service_name": "a"}, provider=5),
        _req(3, "POST", "/provider/price/add", {"service_name": "b"}, provider=5),
        _req(4, "DELETE", "/price/delete/12", provider=5),
    ])
    prices = _table(spark, "providerpricelist", [(10, 5, "old", 2, 0, 0, 1)])
    assert sorted(r.id for r in changes.apply_price_changes(reqs, prices).collect()) == [10, 11]


def test_picture_then_background_gives_one_row(spark):
    reqs = _requests(spark, [
        _req(1, "POST", "/provider/upload/profile", {"profile_pict": "p1"}, provider=3),
        _req(2, "POST", "/provider/upload/bg", {"profile_bg": "b1"}, provider=3),
        _req(3, "POST", "/provider/upload/bg", {"profile_bg": "b2"}, provider=4),
        _req(4, "POST", "/provider/profile/add", {"profile_pict": "p2"}, provider=4),
    ])
    out = {r.provider_id: r for r in changes.upsert_profile_images(reqs).collect()}
    assert (out[3].id, out[3].profile_pict, out[3].profile_bg) == (1, "p1", "b1")
    assert (out[4].id, out[4].profile_pict, out[4].profile_bg) == (2, "p2", "")


def test_gallery_delete_needs_owner_and_prior_add(spark):
    reqs = _requests(spark, [
        _req(1, "DELETE", "/gallery/delete", {"id": 1}, provider=3),
        _req(2, "POST", "/provider/gallery/add", {"image": "a"}, provider=3),
        _req(3, "POST", "/provider/gallery/add", {"image": "b"}, provider=3),
        _req(4, "DELETE", "/provider/image/2", provider=4),
        _req(5, "DELETE", "/provider/image/2", provider=3),
    ])
    assert [(r.id, r.image) for r in changes.apply_gallery_changes(reqs).collect()] == [(1, "a")]


def _cancel_model(log, orders):
    """One request at a time: which cancels get written."""
    written = []
    has_cancel = set()
    for seq, kind, order in log:
        if kind == "provider7" and order not in has_cancel:
            written.append(seq)
            has_cancel.add(order)
        elif kind == "customer":
            written.append(seq)
            has_cancel.add(order)
        elif kind == "direct" and order in orders and order not in has_cancel:
            written.append(seq)
            has_cancel.add(order)
    return written


def test_cancels_match_sequential_model(spark):
    rng = random.Random(3)
    orders = {1, 2, 3}
    log = [(i + 1, rng.choice(["provider7", "provider4", "customer", "direct"]), rng.choice([1, 2, 3, 4])) for i in range(60)]
    rows = []
    for seq, kind, order in log:
        if kind.startswith("provider"):
            rows.append(_req(seq, "POST", "/order/status", {"order_id": order, "status": int(kind[-1])}, provider=1))
        elif kind == "customer":
            rows.append(_req(seq, "POST", "/user/cancel/order", {"order_id": order, "status": 7}, user=2))
        else:
            rows.append(_req(seq, "POST", "/user/order/cancel", {"order_id": order, "journey_id": 5, "canceled_by": 1}, user=2))
    reqs = _requests(spark, rows)
    ov = _table(spark, "ordervendor", [(o, 1, 2) + (None,) * 7 for o in orders])
    empty = _table(spark, "ordervendorjourney", [])
    placed = orderflow.place_orders(reqs, _table(spark, "provideraccount", []), _table(spark, "useraccount", []), ov)
    events = orderflow.appended_events(reqs, placed, empty)
    cancels = orderflow.order_cancels(orderflow.resolve_cancels(orderflow.cancel_candidates(reqs, events, ov)))
    got = [r.seq for r in cancels.orderBy("id").collect()]
    assert got == _cancel_model(log, orders)
    assert [r.id for r in cancels.orderBy("id").collect()] == list(range(1, len(got) + 1))


def test_event_ids_follow_arrival_order(spark):
    reqs = _requests(spark, [
        _req(5, "POST", "/order/status", {"order_id": 1, "status": 1}, provider=1),
        _req(2, "POST", "/order/new", {"provider_id": 1, "data": [{"qty": 1, "service_price": 5}, {"qty": 2}]}, user=2),
        _req(9, "POST", "/user/cancel/order", {"order_id": 100, "status": 0}, user=2),
        _req(3, "POST", "/order/new", {"provider_id": 99}, user=2),
    ])
    acc = _table(spark, "provideraccount", [(1, 1, None, None, "tok", 1, 1, 0)])
    users = _table(spark, "useraccount", [(2, "a@b", None, "email", None, 0)])
    ov = _table(spark, "ordervendor", [(100, 1, 2) + (None,) * 7])
    placed = orderflow.place_orders(reqs, acc, users, ov)
    report = {r.seq: r for r in orderflow.place_orders_report(placed).collect()}
    assert report[2].accepted and report[2].order_id == 101 and report[2].line_count == 2
    assert report[3].reason == "unknown_provider"
    journey = _table(spark, "ordervendorjourney", [(70, 100, 0, 0, None)])
    ev = {r.seq: r.event_id for r in orderflow.appended_events(reqs, placed, journey).collect()}
    assert ev == {2: 71, 5: 72, 9: 73}
    lines = orderflow.new_order_lines(placed, _table(spark, "ordervendordetail", [])).orderBy("id").collect()
    assert [(r.id, r.order_id, r.qty) for r in lines] == [(1, 101, 1), (2, 101, 2)]
    outbox = orderflow.provider_outbox(placed, orderflow.apply_user_cancels(orderflow.appended_events(reqs, placed, journey)), ov, acc)
    msgs = {r.seq: r.payload["message"] for r in outbox.collect()}
    assert msgs == {2: "Anda mendapatkan pesanan baru.", 9: "Anda mendapatkan pesanan baru."}


def test_location_pings_last_by_seq(spark):
    reqs = _requests(spark, [
        _req(3, "POST", "/provider/mylocation", {"latitude": 3.0, "longitude": 3.0}, provider=1),
        _req(1, "POST", "/provider/mylocation", {"latitude": 1.0, "longitude": 1.0}, provider=1),
        _req(2, "POST", "/provider/mylocation", {"latitude": 2.0}, provider=2),
    ])
    loc = _table(spark, "providerlocation", [(10, 1, 0.0, 0.0), (11, 1, 5.0, 5.0)])
    out = sorted(tuple(r) for r in changes.apply_location_pings(reqs, loc).collect())
    assert out == [(10, 1, 3.0, 3.0), (11, 1, 3.0, 3.0), (12, 2, 2.0, 0.0)]


def test_register_users_first_email_wins(spark):
    reqs = _requests(spark, [
        _req(1, "POST", "/user/signup/email", {"email": "a@x", "password": "p"}),
        _req(2, "POST", "/user/auth/social", {"email": "a@x"}),
        _req(3, "POST", "/user/signup/email", {"email": "b@x"}),
        _req(4, "POST", "/user/signup/email", {"email": "A@x"}),
    ])
    users = _table(spark, "useraccount", [(7, "b@x", "q", "email", None, 0)])
    out = {r.seq: (r.outcome, r.user_id) for r in changes.register_users(reqs, users).collect()}
    assert out == {1: ("created", 8), 2: ("signin", 8), 3: ("email_taken", 7), 4: ("created", 9)}
