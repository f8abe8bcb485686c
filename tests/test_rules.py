"""Rules that small hand-made rows decide."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from lapak.functions import ids
from lapak.functions.asof import latest_before
from lapak.operators import documents, orders, sessions
from lapak.plans import change_jobs, jobs
from lapak.plans.requestlog import parsed_requests
from lapak.schemas import SCHEMAS

NO_TOKENS = "id long, {} long, auth_token string, expired_date long"


def _log(spark, rows):
    """Requests made up for the test: (seq, ts, method, path, authorization, user_id, provider_id, body)."""
    return spark.createDataFrame([(s, t, m, f"/api/v1{p}", None, a, u, v, b) for s, t, m, p, a, u, v, b in rows], SCHEMAS["apirequest"])


def test_second_call_sees_added_files(spark, tmp_path):
    path = f"{tmp_path}/apirequest.parquet"
    rows = [(i, 1_500_000_000, "GET", "/order/me", None, 7, None, None) for i in range(10)]
    _log(spark, rows).write.parquet(path)
    count = lambda: change_jobs.parse_request_log(spark, str(tmp_path)).count()
    assert count() == 10 and jobs.route_traffic_report(spark, str(tmp_path)).count() == 1
    _log(spark, [(100, *rows[0][1:])]).write.mode("append").parquet(path)
    assert count() == 11
    assert jobs.Replay(jobs.Tables(spark, str(tmp_path))).requests.count() == 11


@pytest.mark.parametrize(
    ("body", "accepted"),
    [('{"jenis":"a"}', True), (' {"jenis":"a"} ', True), ('{"jenis":"a"} x', False), ('{"jenis":"a"},{"jenis":"b"}', False), ('{"jenis":"a"},null', False), ('{"jenis":"a"', False), ("", False), (None, False), ("[]", False)],
)
def test_a_body_is_one_object(spark, body, accepted):
    log = _log(spark, [(1, 1, "POST", "/jasa/create", None, 1, 1, body)])
    assert parsed_requests(log).first()["accepted"] is accepted


def test_a_session_is_issued_whenever_none_is_valid(spark):
    hour = 3600
    signins = [(i, t * hour, u, True) for i, (u, t) in enumerate([(1, 0), (1, 72), (2, 0), (2, 10), (3, 5), (3, 60), (3, 100), (3, 170)])]
    users = spark.createDataFrame(signins, "seq long, ts long, user_id long, matched boolean")
    provs = users.withColumnRenamed("user_id", "provider_id")
    stored = spark.createDataFrame([(10, 3, "t", 50 * hour)], NO_TOKENS.format("user_id"))
    none = spark.createDataFrame([], NO_TOKENS.format("provider_id"))
    new_users, new_provs = sessions.renew_tokens(users, provs, stored, none)
    got = sorted((r.user_id, r.expired_date // hour - 48) for r in new_users.where("id > 10").collect())
    assert got == [(1, 0), (1, 72), (2, 0), (3, 60), (3, 170)]
    assert new_provs.count() == 3


def test_renewal_equals_one_sign_in_at_a_time(spark):
    r, hour = random.Random(5), 3600
    # The clock of the client may lag behind the order of arrival.
    signins = [(seq, max(0, seq // 2 - r.choice([0, 0, 0, 5, 60])) * hour, r.choice([1, 1, 1, 2, 3]), r.random() < 0.9) for seq in range(800)]
    valid, want = {3: 100 * hour}, []
    for seq, ts, user, matched in signins:
        if matched and ts >= valid.get(user, 0):
            want.append((11 + len(want), user, ts + 48 * hour))
            valid[user] = ts + 48 * hour
    users = spark.createDataFrame(signins, "seq long, ts long, user_id long, matched boolean")
    stored = spark.createDataFrame([(10, 3, "t", 100 * hour)], NO_TOKENS.format("user_id"))
    none = spark.createDataFrame([], NO_TOKENS.format("provider_id"))
    got = sessions.renew_tokens(users, users.withColumnRenamed("user_id", "provider_id"), stored, none)[0].where("id > 10")
    assert sorted((x.id, x.user_id, x.expired_date) for x in got.collect()) == want


def test_ids_follow_the_order_and_an_outlier_crowds_no_range(spark, monkeypatch):
    monkeypatch.setattr(ids, "ROWS_PER_RANGE", 100)
    values = [*range(1000, 3000, 2), 10**15]
    df = spark.createDataFrame([(v,) for v in random.Random(6).sample(values, len(values))], "seq long")
    assert [tuple(x) for x in ids.append_ids(df, "seq", "id", 7).orderBy("seq").collect()] == [(v, 8 + i) for i, v in enumerate(values)]
    assert max(x["count"] for x in ids.in_ranges(df, "seq", len(values)).groupBy("_range").count().collect()) <= 200
    assert ids.append_ids(df.limit(0), "seq", "id").count() == 0


def test_latest_earlier_row(spark):
    r = random.Random(7)
    key = lambda: r.choice([1] * 8 + [2, 3, None])
    history = [(i, key(), r.choice([None, *[r.randrange(50_000) for _ in range(9)]]), float(i)) for i in range(400)]
    rows = [(i, key(), r.randrange(60_000)) for i in range(300)] + [(1000, history[0][1], history[0][2]), (1001, 9, 5), (1002, 1, None)]
    found = latest_before(
        spark.createDataFrame(rows, "n long, who long, ts long"), spark.createDataFrame(history, "seq long, who long, ts long, x double"), "who", "ts", "seq", "last"
    )
    got = {x.n: x["last"] and (x["last"].ts, x["last"].seq, x["last"].x) for x in found.collect()}
    known = [h for h in history if None not in h]
    want = {n: max(((t, s, x) for s, w, t, x in known if w == who and ts is not None and t <= ts), default=None) for n, who, ts in rows}
    assert got == want


def test_all_token_labels(spark):
    hour = 3600
    log = _log(
        spark,
        [
            (1, 0, "GET", "/order/me", "Bearer stored", 5, None, None),
            (2, 99 * hour, "GET", "/order/me", "bearer stored", 5, None, None),
            (3, 0, "GET", "/order/me", "Bearer later", 6, None, None),
            (4, 49 * hour, "GET", "/order/me", "Bearer later", 6, None, None),
            (5, 0, "GET", "/order/me", "Bearer unknown", None, None, None),
            (6, 0, "GET", "/order/me", "Bearer ", None, None, None),
            (7, 0, "GET", "/provider/order/me", "Bearer shop", None, 8, None),
        ],
    )
    stored = spark.createDataFrame([(1, 5, "stored", 50 * hour)], NO_TOKENS.format("user_id"))
    users = sessions.with_tokens_in_use(stored, log, "user_id", 48)
    provs = sessions.with_tokens_in_use(spark.createDataFrame([], NO_TOKENS.format("provider_id")), log, "provider_id", 24)
    out = sessions.attribute_requests(log, users, provs, parsed_requests(log).select("seq", "route", "actor_role")).orderBy("seq").collect()
    assert [(r.label, r.owner_id) for r in out] == [("ok", 5), ("expired", -1), ("ok", 6), ("expired", -1), ("invalid", -1), ("missing", -1), ("ok", 8)]


def test_provider_order_detail(spark):
    history = "id long, provider_id long, destination string, latitude double, longitude double, order_date long, customer_id long, customer_name string, customer_domisili string, jasa_id long, jasa_name string, price long, status long, complete_date long, phone_number string, destination_desc string, notes string"
    row = lambda i, status: (i, 9, "d", 1.0, 2.0, 3, 4, "n", "c", 5, "j", 6, status, 7, "p", "dd", "nn")
    lines = [(2, 1, 5, "b", 10, 1, 0), (1, 1, 5, "a", None, 1, 0), (3, 1, 5, "b", 10, 1, 0)]
    cancels = [(21, 1, 2, "second"), (20, 1, 1, None), (22, 2, 1, "kept silent")]
    out = documents.provider_order_detail(
        spark.createDataFrame([row(1, 7), row(2, 6), row(3, 7)], history),
        spark.createDataFrame(lines, SCHEMAS["ordervendordetail"]),
        spark.createDataFrame(cancels, "id long, order_id long, canceled_by int, message string"),
    )
    got = {r.order_id: (r.is_canceled, r.canceled_by, r.message, [i.service_name for i in r["items"]]) for r in out.collect()}
    assert got == {1: (True, 1, "", ["a", "b", "b"]), 2: (False, 0, "", []), 3: (True, 0, "", [])}


def test_latest_terminal_date(spark, sf001):
    detail = jobs.provider_order_detail(spark, sf001)
    history = jobs.provider_order_history(spark, sf001).groupBy("id").agg(F.max("complete_date").alias("latest"), F.first("status").alias("s"))
    assert detail.count() == history.count() == detail.join(history, (F.col("order_id") == F.col("id")) & (F.col("complete_date") == F.col("latest")) & (F.col("status") == F.col("s"))).count()


def test_scope_to_owner(spark):
    asked = spark.createDataFrame([("user", 1), ("user", 1), ("provider", 9), ("provider", None), ("user", 77)], "actor_role string, actor_id long")
    order = spark.createDataFrame([(100, 9, 1), (101, 9, 2), (102, 8, 3), (103, None, None)], "id long, provider_id long, user_id long")
    lines = spark.createDataFrame([(1, 100), (2, 101), (3, 102), (4, None)], "id long, order_id long")
    out = orders.scope_to_owner(asked, order, lines, lines.where("id = 1"))
    assert sorted(map(tuple, out.collect())) == [
        ("provider", 9, "event", 1, 100), ("provider", 9, "line", 1, 100), ("provider", 9, "line", 2, 101),
        ("user", 1, "event", 1, 100), ("user", 1, "line", 1, 100),
    ]


def test_rows_by_provider(spark):
    ratings = spark.createDataFrame([(2, 1, 5, 0, ""), (1, 1, 5, None, None), (3, None, 5, 4, "x")], SCHEMAS["providerrating"])
    (row,) = documents.rows_by_provider(ratings, "ratings").collect()
    assert row.provider_id == 1 and [tuple(x) for x in row.ratings] == [(1, 1, 5, None, None), (2, 1, 5, 0, "")]
