"""Order analytics: totals, status, histories, queues, timelines, reports.

Per-order aggregates (``order_totals``, ``order_status``) are computed once
and joined to the orders on the order id, never the other way round, so a
busy provider's orders do not fan out.  Ranks per customer or provider use
``rank_within`` and stay balanced when one provider takes most orders.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapak.functions.ranking import rank_within
from lapak.functions.skew import join_crowded, join_repeated
from lapak.functions.values import STATUS_CANCELLED, STATUS_COMPLETE, cancel_fields


def order_totals(lines: DataFrame) -> DataFrame:
    """``SUM(service_price * qty)`` and the line count per order id."""
    return (
        lines.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.sum(F.col("service_price") * F.col("qty")).cast("bigint").alias("total_price"),
            F.count(F.lit(1)).alias("line_count"),
        )
    )


def order_status(events: DataFrame) -> DataFrame:
    """Current status of each order: the highest status code among its events."""
    return (
        events.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.max("status").alias("status"), F.count(F.lit(1)).alias("event_count"))
    )


def order_complete_dates(events: DataFrame) -> DataFrame:
    """Every terminal event (status 6 or 7) with its date."""
    return events.where(F.col("status").isin(STATUS_COMPLETE, STATUS_CANCELLED)).select(
        F.col("id").alias("event_id"), "order_id", "status", F.col("date").alias("complete_date")
    )


def status_band(df: DataFrame, lower_than: int = 0, greater_than: int = 0) -> DataFrame:
    """``status < lower_than`` if positive, else ``status > greater_than`` if positive."""
    if lower_than > 0:
        return df.where(F.col("status") < lower_than)
    if greater_than > 0:
        return df.where(F.col("status") > greater_than)
    return df


def status_band_col(lower_than: Column, greater_than: Column) -> Column:
    """The same filter with per-row bounds (for per-request answers)."""
    return (
        F.when(lower_than > 0, F.col("status") < lower_than)
        .when(greater_than > 0, F.col("status") > greater_than)
        .otherwise(F.lit(True))
    )


def _history_base(orders: DataFrame, lines: DataFrame, events: DataFrame, providerdata: DataFrame, kategorijasa: DataFrame, one_date: bool = False) -> DataFrame:
    p = providerdata.select(F.col("id").alias("vendor_id"), F.col("nama").alias("vendor_name"), F.col("jasa_id").alias("_pj"))
    k = kategorijasa.select(F.col("id").alias("jasa_id"), F.col("jenis").alias("jasa_name"))
    totals = order_totals(lines).select(F.col("order_id").alias("id"), F.col("total_price").alias("price"))
    status = order_status(events).select(F.col("order_id").alias("id"), "status")
    done = order_complete_dates(events).select(F.col("order_id").alias("id"), "complete_date")
    if one_date:
        done = done.groupBy("id").agg(F.max("complete_date").alias("complete_date"))
    return (
        orders.join(p, orders["provider_id"] == p["vendor_id"])
        .join(k, F.col("_pj") == F.col("jasa_id"))
        .join(totals, "id")
        .join(status, "id")
        .join(done, "id", "left")
        .withColumn("complete_date", F.coalesce("complete_date", F.lit(0)).cast("bigint"))
    )


def user_order_history(
    orders: DataFrame, lines: DataFrame, events: DataFrame, providerdata: DataFrame, kategorijasa: DataFrame,
    lower_than: int = 0, greater_than: int = 0,
) -> DataFrame:
    """Order history of every customer, ranked by order id (descending in the
    ``greater_than`` branch), then completion date."""
    base = status_band(_history_base(orders, lines, events, providerdata, kategorijasa), lower_than, greater_than)
    rows = base.select(
        "user_id", "id", "destination", F.col("destination_lat").alias("latitude"),
        F.col("destination_long").alias("longitude"), "order_date", "vendor_id", "vendor_name", "jasa_id",
        "jasa_name", "price", "status", "complete_date",
    )
    by_id = F.col("id").desc() if (lower_than <= 0 and greater_than > 0) else F.col("id").asc()
    ranked = rank_within(rows, ["user_id"], [by_id, F.col("complete_date").asc()])
    return ranked.select("user_id", "rank", *[c for c in rows.columns if c != "user_id"])


def provider_history_rows(
    orders: DataFrame, lines: DataFrame, events: DataFrame, providerdata: DataFrame, kategorijasa: DataFrame, userprofile: DataFrame,
    one_date: bool = False,
) -> DataFrame:
    """Unranked, unfiltered provider order history rows: one per terminal event, or with ``one_date`` one per order."""
    u = userprofile.select(
        F.col("user_id").alias("customer_id"), F.col("full_name").alias("customer_name"),
        F.col("address").alias("customer_domisili"), F.col("phone_number").alias("_u_phone"),
    )
    base = _history_base(orders, lines, events, providerdata, kategorijasa, one_date)
    return base.join(u, base["user_id"] == u["customer_id"]).select(
        "provider_id", "id", "destination", F.col("destination_lat").alias("latitude"),
        F.col("destination_long").alias("longitude"), "order_date", "customer_id", "customer_name",
        "customer_domisili", "jasa_id", "jasa_name", "price", "status", "complete_date",
        F.col("_u_phone").alias("phone_number"), "destination_desc", "notes",
    )


def provider_order_history(
    orders: DataFrame, lines: DataFrame, events: DataFrame, providerdata: DataFrame, kategorijasa: DataFrame,
    userprofile: DataFrame, lower_than: int = 0, greater_than: int = 0,
) -> DataFrame:
    """Order history of every provider with customer details, by order date."""
    rows = status_band(provider_history_rows(orders, lines, events, providerdata, kategorijasa, userprofile), lower_than, greater_than)
    # Ascending with NULLs last, as the marketplace database sorts.
    ranked = rank_within(
        rows, ["provider_id"], [F.col("order_date").asc_nulls_last(), F.col("id").asc(), F.col("complete_date").asc()]
    )
    return ranked.select("provider_id", "rank", *[c for c in rows.columns if c != "provider_id"])


def answer_history_requests(requests: DataFrame, history: DataFrame, owner: str, order: list[Column]) -> DataFrame:
    """The rows of its ``owner``'s history that each request's status bounds let through, ranked in ``order``.

    ``requests``: ``seq``, ``actor_id`` and the bounds ``_lt`` and ``_gt``.  The answer to the same
    bounds is ranked once for each owner, so only that is sorted and stored, not every request's copy.
    """
    key = [owner, "_lt", "_gt"]
    asked = requests.withColumnRenamed("actor_id", owner)
    rows = asked.select(*key).distinct().join(history, owner).where(status_band_col(F.col("_lt"), F.col("_gt")))
    answers = join_repeated(asked, rank_within(rows, key, order), key)
    return answers.select("seq", owner, "rank", *[c for c in history.columns if c != owner])


def scope_to_owner(asked: DataFrame, orders: DataFrame, lines: DataFrame, events: DataFrame) -> DataFrame:
    """Lines and events of the orders of those who ``asked`` (``actor_role``, ``actor_id``), once per owner."""
    owners = asked.where(F.col("actor_id").isNotNull()).distinct()
    owned = [
        orders.select(F.lit(role).alias("role"), F.col(column).alias("owner_id"), F.col("id").alias("order_id")).join(
            owners.where(F.col("actor_role") == role).select(F.col("actor_id").alias("owner_id")), "owner_id", "left_semi"
        )
        for role, column in (("user", "user_id"), ("provider", "provider_id"))
    ]
    parts = lines.select(F.lit("line").alias("kind"), "id", "order_id").union(events.select(F.lit("event").alias("kind"), "id", "order_id"))
    return owned[0].unionByName(owned[1]).join(parts, "order_id").select("role", "owner_id", "kind", "id", "order_id")


def job_queue_rows(orders: DataFrame, events: DataFrame, userprofile: DataFrame, providerdata: DataFrame, kategorijasa: DataFrame) -> DataFrame:
    """Open orders (current status < 6) with customer name and category."""
    u = userprofile.select(F.col("user_id"), F.col("full_name").alias("customer_name"))
    st = order_status(events).select(F.col("order_id").alias("id"), "status")
    p = providerdata.select(F.col("id").alias("provider_id"), F.col("jasa_id").alias("_pj"))
    k = kategorijasa.select(F.col("id").alias("_pj"), F.col("jenis").alias("jenis_jasa"))
    return (
        orders.join(u, "user_id")
        .join(st, "id")
        .join(p, "provider_id")
        .join(k, "_pj")
        .where(F.col("status") < STATUS_COMPLETE)
        .select("provider_id", F.col("id").alias("order_id"), "customer_name", "status", "jenis_jasa", "order_date")
    )


def job_queue(orders: DataFrame, events: DataFrame, userprofile: DataFrame, providerdata: DataFrame, kategorijasa: DataFrame) -> DataFrame:
    """Each provider's open jobs, most advanced first, then by order id."""
    rows = job_queue_rows(orders, events, userprofile, providerdata, kategorijasa)
    ranked = rank_within(rows, ["provider_id"], [F.col("status").desc(), F.col("order_id").asc()])
    return ranked.select("provider_id", "rank", "order_id", "customer_name", "status", "jenis_jasa", "order_date")


def _count_per(df: DataFrame, key: str, name: str) -> DataFrame:
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(name)).withColumnRenamed(key, "provider_id")


def provider_activity(providerdata: DataFrame, queue_rows: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per provider: open-job queue size and number of ratings (0 when none)."""
    q = _count_per(queue_rows, "provider_id", "job_que")
    r = _count_per(ratings, "provider_id", "rate_review")
    return (
        providerdata.select(F.col("id").alias("provider_id"))
        .join(q, "provider_id", "left")
        .join(r, "provider_id", "left")
        .select("provider_id", F.coalesce("job_que", F.lit(0)).alias("job_que"), F.coalesce("rate_review", F.lit(0)).alias("rate_review"))
    )


def provider_quick_info(providerdata: DataFrame, pricelist: DataFrame, ratings: DataFrame, history_rows: DataFrame) -> DataFrame:
    """Per provider: listed services, distinct orders in its history, reviews."""
    j = _count_per(pricelist, "provider_id", "count_jasa")
    r = _count_per(ratings, "provider_id", "count_review")
    o = history_rows.select("provider_id", "id").distinct().groupBy("provider_id").agg(F.count(F.lit(1)).alias("count_order"))
    return (
        providerdata.select(F.col("id").alias("provider_id"))
        .join(j, "provider_id", "left")
        .join(o, "provider_id", "left")
        .join(r, "provider_id", "left")
        .select(
            "provider_id",
            F.coalesce("count_jasa", F.lit(0)).alias("count_jasa"),
            F.coalesce("count_order", F.lit(0)).alias("count_order"),
            F.coalesce("count_review", F.lit(0)).alias("count_review"),
        )
    )


def order_timeline(events: DataFrame, orders: DataFrame, providerdata: DataFrame, kategorijasa: DataFrame, cancels: DataFrame) -> DataFrame:
    """Every event with its order's category and, for status 7, the cancel.

    Cancels are left-joined on the order id: an order with two cancels
    repeats each of its events.
    """
    o = orders.select(F.col("id").alias("order_id"), F.col("provider_id").alias("_pid"))
    p = providerdata.select(F.col("id").alias("_pid"), F.col("jasa_id").alias("_pj"))
    k = kategorijasa.select(F.col("id").alias("_pj"), F.col("jenis").alias("jenis_jasa"))
    c = cancels.select(F.col("order_id"), F.col("canceled_by").alias("_by"), F.col("message").alias("_msg"))
    rows = events.join(o, "order_id").join(p, "_pid").join(k, "_pj").join(c, "order_id", "left")
    is_canceled, by, msg = cancel_fields(F.col("status"), F.col("_by"), F.col("_msg"))
    return rows.select(
        "order_id", "id", "status", "date", "jenis_jasa",
        is_canceled.alias("is_canceled"), by.alias("canceled_by"), msg.alias("message"),
    )


def status_vs_latest_event_audit(events: DataFrame) -> DataFrame:
    """Orders whose highest status differs from their latest event's status."""
    latest = F.max_by(F.struct("status", "date"), F.struct("date", "id"))
    agg = (
        events.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.max("status").alias("max_status"), latest.alias("_l"), F.count(F.lit(1)).alias("events"))
    )
    return agg.where(~F.col("max_status").eqNullSafe(F.col("_l.status"))).select(
        "order_id", "max_status", F.col("_l.status").alias("latest_status"), F.col("_l.date").alias("latest_date"), "events"
    )


def stale_open_orders(orders: DataFrame, events: DataFrame, now: int = 1498867200, hours: int = 24) -> DataFrame:
    """Open orders (status 0-5) whose last event up to ``now`` is ``hours`` old."""
    st = order_status(events).select("order_id", "status")
    last = events.where(F.col("date") <= now).groupBy("order_id").agg(F.max("date").alias("last_event_date"))
    return (
        orders.select(F.col("id").alias("order_id"), "provider_id", "user_id")
        .join(st, "order_id")
        .join(last, "order_id")
        .where(F.col("status").between(0, 5) & (F.col("last_event_date") <= F.lit(now - 3600 * hours)))
        .select(
            "order_id", "provider_id", "user_id", "status", "last_event_date",
            ((F.lit(now) - F.col("last_event_date")) / F.lit(3600.0)).alias("idle_hours"),
        )
    )


def _utc_month(seconds: Column) -> Column:
    return F.date_format(F.date_from_unix_date(F.floor(seconds / 86400).cast("int")), "yyyy-MM")


def category_demand_report(orders: DataFrame, providerdata: DataFrame, kategorijasa: DataFrame, lines: DataFrame, events: DataFrame) -> DataFrame:
    """Monthly orders, completions, cancellations, revenue and customers per category."""
    p = providerdata.select(F.col("id").alias("provider_id"), F.col("jasa_id").alias("_pj"))
    k = kategorijasa.select(F.col("id").alias("_pj"), F.col("jenis").alias("jenis_jasa"))
    st = order_status(events).select(F.col("order_id").alias("id"), "status")
    tot = order_totals(lines).select(F.col("order_id").alias("id"), "total_price")
    rows = (
        orders.join(p, "provider_id")
        .join(k, "_pj")
        .join(st, "id", "left")
        .join(tot, "id", "left")
        .withColumn("month", _utc_month(F.col("order_date")))
    )
    done = F.col("status") == STATUS_COMPLETE
    # jenis_jasa depends on the category id alone; grouping on it keeps the
    # aggregate a hash aggregate.
    return rows.groupBy(F.col("_pj").alias("jasa_id"), "month", "jenis_jasa").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(done, 1)).alias("completed"),
        F.count(F.when(F.col("status") == STATUS_CANCELLED, 1)).alias("cancelled"),
        F.coalesce(F.sum(F.when(done, F.coalesce("total_price", F.lit(0)))), F.lit(0)).cast("bigint").alias("revenue"),
        F.countDistinct("user_id").alias("customers"),
    )


def top_providers_by_revenue(orders: DataFrame, providerdata: DataFrame, lines: DataFrame, events: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` providers per category by revenue from completed orders.

    Top-k runs in two phases - within hash slices of each category, then
    over the few survivors - so a category holding most providers is never
    sorted by one task.
    """
    st = order_status(events).select(F.col("order_id").alias("id"), "status")
    tot = order_totals(lines).select(F.col("order_id").alias("id"), "total_price")
    per_provider = (
        orders.join(st, "id")
        .where(F.col("status") == STATUS_COMPLETE)
        .join(tot, "id", "left")
        .groupBy("provider_id")
        .agg(F.count(F.lit(1)).alias("completed"), F.coalesce(F.sum("total_price"), F.lit(0)).cast("bigint").alias("revenue"))
    )
    p = providerdata.select(F.col("id").alias("provider_id"), "jasa_id")
    rows = p.join(per_provider, "provider_id")
    order = [F.col("revenue").desc(), F.col("provider_id").asc()]
    slices = 64
    first = rows.withColumn("_slice", F.pmod(F.xxhash64("provider_id"), F.lit(slices))).withColumn(
        "_r", F.row_number().over(Window.partitionBy("jasa_id", "_slice").orderBy(*order))
    ).where(F.col("_r") <= k)
    final = first.withColumn("rank", F.row_number().over(Window.partitionBy("jasa_id").orderBy(*order))).where(F.col("rank") <= k)
    return final.select("jasa_id", "rank", "provider_id", "completed", "revenue")


def order_stage_times(orders: DataFrame, events: DataFrame, providerdata: DataFrame, kategorijasa: DataFrame) -> DataFrame:
    """Per category and status from 1 to 7: the orders that reached it, and the median and 90th percentile of the seconds it took.

    The first event of a status counts; events without a date or from before the order don't.
    Times are counted by value first, so a category with a large share of all orders is no large group.
    """
    category = providerdata.select(F.col("id").alias("provider_id"), "jasa_id").join(kategorijasa.select(F.col("id").alias("jasa_id")), "jasa_id")
    placed = orders.where(F.col("order_date").isNotNull()).select(F.col("id").alias("order_id"), "provider_id", "order_date")
    reached = events.where(F.col("status").between(1, 7)).join(placed, "order_id").where(F.col("date") >= F.col("order_date"))
    first = reached.groupBy("order_id", "provider_id", "status").agg(F.min(F.col("date") - F.col("order_date")).alias("seconds"))
    times = first.groupBy("provider_id", "status", "seconds").agg(F.count(F.lit(1)).alias("n"))
    times = times.join(category, "provider_id").groupBy("jasa_id", "status", "seconds").agg(F.sum("n").alias("n"))
    totals = times.groupBy("jasa_id", "status").agg(F.sum("n").alias("orders"))
    upto = Window.partitionBy("jasa_id", "status").orderBy("seconds")
    ranked = times.withColumn("_upto", F.sum("n").over(upto)).join(totals, ["jasa_id", "status"])
    least = lambda percent: F.min(F.when(F.col("_upto") * 100 >= F.col("orders") * percent, F.col("seconds")))
    return ranked.groupBy("jasa_id", "status", "orders").agg(least(50).alias("median_seconds"), least(90).alias("p90_seconds"))


def undercharged_order_lines(orders: DataFrame, lines: DataFrame, pricelist: DataFrame) -> DataFrame:
    """Order lines priced below the lowest price that the provider lists for the service, unless it is negotiable anywhere."""
    fixed = F.every(F.coalesce(F.col("negotiable") == 0, F.lit(False)))
    key = ["provider_id", "service_name"]
    listed = pricelist.where(F.col("service_price").isNotNull()).groupBy(*key).agg(F.min("service_price").alias("listed_price"), fixed.alias("_fixed"))
    charged = lines.select(F.col("id").alias("line_id"), "order_id", "service_name", "service_price", "qty")
    charged = charged.join(orders.select(F.col("id").alias("order_id"), "provider_id"), "order_id")
    return join_crowded(charged, listed.where("_fixed"), key).where(F.col("service_price") < F.col("listed_price")).select(
        "line_id", "order_id", *key, "service_price", "qty", "listed_price",
        ((F.col("listed_price") - F.col("service_price")) * F.col("qty")).alias("shortfall"),
    )


def order_value_quantiles_approx(orders: DataFrame, providerdata: DataFrame, lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of order value per category.

    ``percentile_approx`` merges per-partition sketches, so no category is
    gathered in one place; its rank error is at most orders / accuracy.
    """
    p = providerdata.select(F.col("id").alias("provider_id"), "jasa_id")
    tot = order_totals(lines).where(F.col("total_price").isNotNull()).select(F.col("order_id").alias("id"), "total_price")
    rows = orders.join(p, "provider_id").join(tot, "id")
    q = F.percentile_approx("total_price", [0.5, 0.9], accuracy)
    return rows.groupBy("jasa_id").agg(F.count(F.lit(1)).alias("orders"), q.alias("_q")).select(
        "jasa_id", "orders", F.col("_q")[0].cast("bigint").alias("p50"), F.col("_q")[1].cast("bigint").alias("p90")
    )


REFERENCES = [
    ("providerdata", "jasa_id", "kategorijasa", "id"),
    ("provideraccount", "provider_id", "providerdata", "id"),
    ("providerlocation", "provider_id", "providerdata", "id"),
    ("providerpricelist", "provider_id", "providerdata", "id"),
    ("providerrating", "provider_id", "providerdata", "id"),
    ("providerrating", "user_id", "useraccount", "id"),
    ("userprofile", "user_id", "useraccount", "id"),
    ("ordervendor", "provider_id", "providerdata", "id"),
    ("ordervendor", "user_id", "useraccount", "id"),
    ("ordervendordetail", "order_id", "ordervendor", "id"),
    ("ordervendorjourney", "order_id", "ordervendor", "id"),
]


def snapshot_reference_audit(tables) -> DataFrame:
    """NULL and dangling references for every reference between snapshot tables."""
    parts = []
    for child, col, parent, key in REFERENCES:
        keys = tables.get(parent).select(F.col(key).alias("_k")).distinct().withColumn("_hit", F.lit(True))
        ref = tables.get(child).select(F.col(col).alias("_ref"))
        j = ref.join(keys, ref["_ref"] == keys["_k"], "left")
        dangling = F.col("_ref").isNotNull() & F.col("_hit").isNull()
        parts.append(
            j.agg(
                F.count(F.lit(1)).alias("child_rows"),
                F.count(F.when(F.col("_ref").isNull(), 1)).alias("null_refs"),
                F.count(F.when(dangling, 1)).alias("dangling"),
                F.countDistinct(F.when(dangling, F.col("_ref"))).alias("distinct_dangling"),
            ).select(F.lit(f"{child}.{col}->{parent}.{key}").alias("relation"), "*")
        )
    return reduce(DataFrame.unionByName, parts)


# Reference SQL (DuckDB) restating the operators above over the stored tables.

ORDER_TOTALS_SQL = """
SELECT order_id, CAST(SUM(service_price * qty) AS BIGINT) AS total_price, COUNT(*) AS line_count
FROM ordervendordetail WHERE order_id IS NOT NULL GROUP BY order_id
"""

ORDER_STATUS_SQL = """
SELECT order_id, MAX(status) AS status, COUNT(*) AS event_count
FROM ordervendorjourney WHERE order_id IS NOT NULL GROUP BY order_id
"""

USER_ORDER_HISTORY_SQL = """
WITH t AS (""" + ORDER_TOTALS_SQL + """), s AS (""" + ORDER_STATUS_SQL + """),
c AS (SELECT order_id, date AS complete_date FROM ordervendorjourney WHERE status IN (6, 7)),
r AS (
  SELECT o.user_id, o.id, o.destination, o.destination_lat AS latitude, o.destination_long AS longitude,
         o.order_date, p.id AS vendor_id, p.nama AS vendor_name, k.id AS jasa_id, k.jenis AS jasa_name,
         t.total_price AS price, s.status, COALESCE(c.complete_date, 0) AS complete_date
  FROM ordervendor o JOIN providerdata p ON o.provider_id = p.id JOIN kategorijasa k ON k.id = p.jasa_id
  JOIN t ON t.order_id = o.id JOIN s ON s.order_id = o.id LEFT JOIN c ON c.order_id = o.id)
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY id, complete_date) AS INTEGER) AS rank,
       id, destination, latitude, longitude, order_date, vendor_id, vendor_name, jasa_id, jasa_name, price, status,
       complete_date
FROM r
"""

JOB_QUEUE_SQL = """
WITH s AS (""" + ORDER_STATUS_SQL + """)
SELECT o.provider_id,
       CAST(row_number() OVER (PARTITION BY o.provider_id ORDER BY s.status DESC, o.id) AS INTEGER) AS rank,
       o.id AS order_id, u.full_name AS customer_name, s.status, k.jenis AS jenis_jasa, o.order_date
FROM ordervendor o JOIN userprofile u ON u.user_id = o.user_id JOIN s ON s.order_id = o.id
JOIN providerdata p ON p.id = o.provider_id JOIN kategorijasa k ON k.id = p.jasa_id
WHERE s.status < 6
"""

STATUS_VS_LATEST_EVENT_SQL = """
WITH e AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY date DESC NULLS LAST, id DESC) AS rn
           FROM ordervendorjourney WHERE order_id IS NOT NULL),
a AS (SELECT order_id, MAX(status) AS max_status, COUNT(*) AS events FROM e GROUP BY order_id)
SELECT a.order_id, a.max_status, e.status AS latest_status, e.date AS latest_date, a.events
FROM a JOIN e ON e.order_id = a.order_id AND e.rn = 1
WHERE a.max_status IS DISTINCT FROM e.status
"""

CATEGORY_DEMAND_SQL = """
WITH t AS (""" + ORDER_TOTALS_SQL + """), s AS (""" + ORDER_STATUS_SQL + """)
SELECT k.id AS jasa_id, strftime(to_timestamp(o.order_date) AT TIME ZONE 'UTC', '%Y-%m') AS month,
       MIN(k.jenis) AS jenis_jasa, COUNT(*) AS orders,
       COUNT(*) FILTER (WHERE s.status = 6) AS completed, COUNT(*) FILTER (WHERE s.status = 7) AS cancelled,
       CAST(COALESCE(SUM(COALESCE(t.total_price, 0)) FILTER (WHERE s.status = 6), 0) AS BIGINT) AS revenue,
       COUNT(DISTINCT o.user_id) AS customers
FROM ordervendor o JOIN providerdata p ON p.id = o.provider_id JOIN kategorijasa k ON k.id = p.jasa_id
LEFT JOIN s ON s.order_id = o.id LEFT JOIN t ON t.order_id = o.id
GROUP BY 1, 2
"""

TOP_PROVIDERS_SQL = """
WITH t AS (""" + ORDER_TOTALS_SQL + """), s AS (""" + ORDER_STATUS_SQL + """),
pp AS (SELECT o.provider_id, COUNT(*) AS completed, CAST(COALESCE(SUM(t.total_price), 0) AS BIGINT) AS revenue
       FROM ordervendor o JOIN s ON s.order_id = o.id LEFT JOIN t ON t.order_id = o.id
       WHERE s.status = 6 GROUP BY o.provider_id),
r AS (SELECT p.jasa_id, pp.provider_id, pp.completed, pp.revenue,
             row_number() OVER (PARTITION BY p.jasa_id ORDER BY pp.revenue DESC, pp.provider_id) AS rank
      FROM providerdata p JOIN pp ON pp.provider_id = p.id)
SELECT jasa_id, CAST(rank AS INTEGER) AS rank, provider_id, completed, revenue FROM r WHERE rank <= 10
"""

STALE_OPEN_ORDERS_SQL = """
WITH s AS (""" + ORDER_STATUS_SQL + """),
l AS (SELECT order_id, MAX(date) AS last_event_date FROM ordervendorjourney WHERE date <= 1498867200 GROUP BY 1)
SELECT o.id AS order_id, o.provider_id, o.user_id, s.status, l.last_event_date,
       (1498867200 - l.last_event_date) / 3600.0 AS idle_hours
FROM ordervendor o JOIN s ON s.order_id = o.id JOIN l ON l.order_id = o.id
WHERE s.status BETWEEN 0 AND 5 AND l.last_event_date <= 1498867200 - 3600 * 24
"""

ORDER_COMPLETE_DATES_SQL = """
SELECT id AS event_id, order_id, status, date AS complete_date FROM ordervendorjourney WHERE status IN (6, 7)
"""

PROVIDER_ORDER_HISTORY_SQL = """
WITH t AS (""" + ORDER_TOTALS_SQL + """), s AS (""" + ORDER_STATUS_SQL + """),
c AS (SELECT order_id, date AS complete_date FROM ordervendorjourney WHERE status IN (6, 7)),
r AS (
  SELECT o.provider_id, o.id, o.destination, o.destination_lat AS latitude, o.destination_long AS longitude,
         o.order_date, u.user_id AS customer_id, u.full_name AS customer_name, u.address AS customer_domisili,
         k.id AS jasa_id, k.jenis AS jasa_name, t.total_price AS price, s.status,
         COALESCE(c.complete_date, 0) AS complete_date, u.phone_number, o.destination_desc, o.notes
  FROM ordervendor o JOIN providerdata p ON o.provider_id = p.id JOIN kategorijasa k ON k.id = p.jasa_id
  JOIN t ON t.order_id = o.id JOIN s ON s.order_id = o.id JOIN userprofile u ON u.user_id = o.user_id
  LEFT JOIN c ON c.order_id = o.id)
SELECT provider_id,
       CAST(row_number() OVER (PARTITION BY provider_id ORDER BY order_date, id, complete_date) AS INTEGER) AS rank,
       id, destination, latitude, longitude, order_date, customer_id, customer_name, customer_domisili, jasa_id,
       jasa_name, price, status, complete_date, phone_number, destination_desc, notes
FROM r
"""

PROVIDER_ACTIVITY_SQL = """
WITH q AS (""" + JOB_QUEUE_SQL + """)
SELECT p.id AS provider_id,
       (SELECT COUNT(*) FROM q WHERE q.provider_id = p.id) AS job_que,
       (SELECT COUNT(*) FROM providerrating r WHERE r.provider_id = p.id) AS rate_review
FROM providerdata p
"""

PROVIDER_QUICK_INFO_SQL = """
WITH h AS (""" + PROVIDER_ORDER_HISTORY_SQL + """)
SELECT p.id AS provider_id,
       (SELECT COUNT(*) FROM providerpricelist x WHERE x.provider_id = p.id) AS count_jasa,
       (SELECT COUNT(DISTINCT h.id) FROM h WHERE h.provider_id = p.id) AS count_order,
       (SELECT COUNT(*) FROM providerrating r WHERE r.provider_id = p.id) AS count_review
FROM providerdata p
"""

SNAPSHOT_REFERENCE_AUDIT_SQL = " UNION ALL ".join(
    f"""(SELECT '{child}.{col}->{parent}.{key}' AS relation, COUNT(*) AS child_rows,
        COUNT(*) FILTER (WHERE c.{col} IS NULL) AS null_refs,
        COUNT(*) FILTER (WHERE c.{col} IS NOT NULL AND c.{col} NOT IN (SELECT {key} FROM {parent} WHERE {key} IS NOT NULL)) AS dangling,
        COUNT(DISTINCT c.{col}) FILTER (WHERE c.{col} IS NOT NULL AND c.{col} NOT IN (SELECT {key} FROM {parent} WHERE {key} IS NOT NULL)) AS distinct_dangling
       FROM {child} c)"""
    for child, col, parent, key in REFERENCES
)

ORDER_STAGE_TIMES_SQL = """
WITH f AS (
  SELECT o.id, p.jasa_id, e.status, MIN(e.date - o.order_date) AS seconds
  FROM ordervendor o JOIN providerdata p ON p.id = o.provider_id JOIN kategorijasa k ON k.id = p.jasa_id
  JOIN ordervendorjourney e ON e.order_id = o.id
  WHERE e.status BETWEEN 1 AND 7 AND e.date >= o.order_date
  GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY jasa_id, status ORDER BY seconds) AS i, COUNT(*) OVER (PARTITION BY jasa_id, status) AS n FROM f)
SELECT jasa_id, status, n AS orders, MIN(seconds) FILTER (WHERE 2 * i >= n), MIN(seconds) FILTER (WHERE 10 * i >= 9 * n)
FROM r GROUP BY 1, 2, 3
"""

UNDERCHARGED_ORDER_LINES_SQL = """
SELECT l.id AS line_id, l.order_id, o.provider_id, l.service_name, l.service_price, l.qty, MIN(x.service_price) AS listed_price,
       (MIN(x.service_price) - l.service_price) * l.qty AS shortfall
FROM ordervendordetail l JOIN ordervendor o ON o.id = l.order_id
JOIN providerpricelist x ON x.provider_id = o.provider_id AND x.service_name = l.service_name AND x.service_price IS NOT NULL
GROUP BY l.id, l.order_id, o.provider_id, l.service_name, l.service_price, l.qty
HAVING l.service_price < MIN(x.service_price) AND COUNT(*) = COUNT(*) FILTER (WHERE x.negotiable = 0)
"""
