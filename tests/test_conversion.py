"""Searches followed by an order, against a comparison of all pairs."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime, timezone

import pytest

from lapak.operators.traffic import search_order_conversion


def compare_all(searches, orders, reach):
    out = defaultdict(lambda: [0, 0, set(), set()])
    for route, who, ts in searches:
        row = out[datetime.fromtimestamp(ts, timezone.utc).strftime("%Y-%m-%d"), route]
        hit = who is not None and any(w == who and 0 <= t - ts <= reach for w, t in orders)
        row[0] += 1
        row[1] += hit
        row[2] |= {who} - {None}
        row[3] |= {who} if hit else set()
    return sorted((*key, a, b, len(c), len(d)) for key, (a, b, c, d) in out.items())


@pytest.mark.parametrize("hours", [0, 1, 24])
def test_equals_a_comparison_of_all_pairs(spark, hours):
    r = random.Random(hours)
    start, reach = 1498867200, 3600 * hours
    # Customer 1 is busy; one customer in twenty is unknown.
    who = lambda: r.choice([1] * 10 + [*range(2, 11)] + [None])
    orders = [(who(), start + r.randrange(4 * 86400)) for _ in range(60)] + [(None, start)]
    searches = [(r.choice("ab"), who(), start + r.randrange(4 * 86400)) for _ in range(600)]
    # Both ends of the time allowed, and one second beyond either.
    searches += [("edge", w, t - d) for w, t in orders[:20] for d in (-1, 0, reach, reach + 1)]
    searches += searches[:50]
    got = search_order_conversion(
        spark.createDataFrame(searches, "route string, actor_id long, ts long"), spark.createDataFrame(orders, "actor_id long, ts long"), hours
    )
    assert sorted(tuple(x) for x in got.collect()) == compare_all(searches, orders, reach)


def test_no_rows(spark):
    none = spark.createDataFrame([], "route string, actor_id long, ts long")
    assert search_order_conversion(none, none.drop("route")).count() == 0
