"""Validation and typing of raw request-log rows built in the test."""

from __future__ import annotations

import pytest

from lapak.plans.requestlog import parse_request_log, parsed_requests
from lapak.schemas import schema


def _log(spark, rows):
    return spark.createDataFrame(rows, schema("apirequest"))


def test_verdicts(spark):
    # Made-up requests and tokens for the test.
    rows = [
        (1, 100, "POST", "/api/v1/provider/mylocation", None, "Bearer t", None, 7, '{"latitude":1.5,"longitude":2}'),
        (1, 100, "POST", "/api/v1/provider/mylocation", None, "Bearer t", None, 7, '{"latitude":1.5,"longitude":2}'),
        (2, 101, "POST", "/api/v1/provider/mylocation", None, "Bearer t", None, 7, '{"latitude":"1.5","longitude":2}'),
        (3, 102, "POST", "/api/v1/provider/mylocation", None, "Bearer t", None, None, '{"latitude":1.5}'),
        (4, 103, "GET", "/api/v1/provider/jasa/12", "lat=1&long=2", "Bearer u", 5, None, None),
        (5, 104, "GET", "/api/v1/provider/jasa/abc", "lat=1", "Bearer u", 5, None, None),
        (6, 105, "POST", "/api/v1/order/new", None, "Bearer u", 5, None, '{"provider_id":1,"data":[{"qty":"2"}]}'),
        (7, 106, "POST", "/api/v1/order/new", None, "Bearer u", 5, None, '{"provider_id":1,"data":[{"qty":2}],"extra":{"x":1}}'),
        (8, 107, "POST", "/api/v1/jasa/create", None, None, None, None, '{"jenis":"Cuci'),
        (9, 108, "PUT", "/api/v1/provider/active", None, "Bearer t", None, 7, None),
        (10, 109, "GET", "/api/v1/provider/profile/9", None, None, None, None, None),
        (11, 110, "POST", "/api/v1/provider/rating/add", None, "Bearer u", 5, None, ""),
        (12, 111, "PUT", "/api/v1/provider/approved/15", None, None, None, None, None),
    ]
    out = {r.seq: r for r in parse_request_log(_log(spark, rows)).collect()}
    assert len(out) == 12
    assert out[1].accepted and out[1].route == "POST /provider/mylocation" and out[1].actor_id == 7
    assert out[2].reason == "malformed_body"
    assert out[3].reason == "unauthenticated"
    assert out[4].route == "GET /provider/jasa/:id" and out[4].path_id == 12 and out[4].actor_role == "user"
    assert out[5].reason == "bad_path_id"
    assert out[6].reason == "malformed_body"
    assert out[7].accepted
    assert out[8].reason == "malformed_body" and out[8].actor_role is None
    assert out[9].accepted
    assert out[10].accepted and out[10].path_id == 9 and out[10].actor_role is None
    assert out[11].reason == "malformed_body"
    assert out[12].accepted and out[12].path_id == 15


def test_each_body_is_parsed_once_and_requests_are_sorted_once(spark):
    plan = parsed_requests(_log(spark, []))._jdf.queryExecution().sparkPlan().toString()
    whole = parsed_requests(_log(spark, []))._jdf.queryExecution().executedPlan().toString()
    assert plan.lower().count("parsejson") == 1
    assert whole.count("Sort [seq") == 1


@pytest.mark.parametrize(("data", "fits"), [
    ("[]", True), ("null", True), ("[null]", True), ('[null,{"qty":1}]', True), ('[{"qty":1},{"service_name":"a","qty":null}]', True),
    ('[{"qty":1},{"qty":"1"}]', False), ('[{"qty":1},{"qty":1.5}]', False), ('[{"qty":1},5]', False), ('[{"qty":99999999999999999999}]', False),
    ('[{"qty":1,"qty: BIGINT, more":"1"}]', True), ('[{"other":{"qty":"1"}}]', True), ("{}", False), ('"a"', False), ('[["a"]]', False),
])
def test_order_lines_of_the_right_type(spark, data, fits):
    # A made-up order.
    row = (1, 1, "POST", "/api/v1/order/new", None, "Bearer u", 5, None, f'{{"provider_id":1,"data":{data}}}')
    assert parse_request_log(_log(spark, [row])).first().accepted == fits
