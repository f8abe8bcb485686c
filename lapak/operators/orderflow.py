"""Replaying order requests: placement, status events, cancels, outboxes.

The request log is applied as if one request at a time in ``seq`` order,
but computed in bulk: every rule that depends on earlier requests is
expressed as an aggregate over ``seq`` (the first candidate per order, the
rank among accepted requests), never as a loop.

Status events are appended by three routes - accepted new orders (status 0),
provider status updates and customer cancellations - and share one id
sequence: ``max(ordervendorjourney.id) + 1, + 2, ...`` in ``seq`` order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapak.functions.asof import latest_before
from lapak.functions.geo import earth_distance
from lapak.functions.ids import append_ids, max_value
from lapak.functions.presence import ADDED, exists_at, since
from lapak.functions.values import STATUS_ARRIVED, STATUS_CANCELLED, payload, provider_message, status_message
from lapak.plans.requestlog import accepted, body_double, body_int, body_long, body_str

NEW_ORDER = "POST /order/new"
PROVIDER_STATUS = "POST /order/status"
USER_CANCEL = "POST /user/cancel/order"
DIRECT_CANCELS = ("POST /user/order/cancel", "POST /provider/order/cancel")

ITEM_TYPE = "array<struct<jasa_id:bigint,service_name:string,service_price:bigint,qty:bigint,modified_date:bigint>>"


def order_requests(requests: DataFrame) -> DataFrame:
    """Typed new-order requests (absent fields 0 or '', items in array order)."""
    items = F.coalesce(F.try_variant_get(F.col("v"), "$.data", ITEM_TYPE), F.array().cast(ITEM_TYPE))
    items = F.transform(
        items,
        lambda e: F.struct(
            F.coalesce(e["jasa_id"], F.lit(0)).alias("jasa_id"),
            F.coalesce(e["service_name"], F.lit("")).alias("service_name"),
            F.coalesce(e["service_price"], F.lit(0)).alias("service_price"),
            F.coalesce(e["qty"], F.lit(0)).alias("qty"),
            F.coalesce(e["modified_date"], F.lit(0)).alias("modified_date"),
        ),
    )
    return accepted(requests, NEW_ORDER).select(
        "seq", "ts", F.col("actor_id").alias("user_id"),
        body_long("provider_id").alias("provider_id"), body_str("destination").alias("destination"),
        body_double("destination_lat").alias("destination_lat"), body_double("destination_long").alias("destination_long"),
        body_str("destination_desc").alias("destination_desc"), body_str("notes").alias("notes"),
        body_int("payment_method").alias("payment_method"), items.alias("data"),
    )


def checked_orders(requests: DataFrame, provideraccount: DataFrame, useraccount: DataFrame) -> DataFrame:
    """New-order requests with ``accepted`` and ``reason``.

    Rejected with 'unknown_provider' when no account has the body's
    provider_id at that point, else 'unknown_user' when the customer has none.
    """
    req = order_requests(requests)
    prov, users = since(provideraccount, "provider_id", "_p"), since(useraccount, "id", "_u")
    checked = req.join(prov, req["provider_id"] == prov["_p"], "left").join(users, req["user_id"] == users["_u"], "left")
    seq = F.col("seq")
    reason = F.when(~exists_at(seq, "_p"), F.lit("unknown_provider")).when(~exists_at(seq, "_u"), F.lit("unknown_user"))
    return checked.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull()).drop("_p", "_u", "_p_since", "_u_since")


def place_orders(
    requests: DataFrame, provideraccount: DataFrame, useraccount: DataFrame, ordervendor: DataFrame, last_id: int | None = None
) -> DataFrame:
    """Validate new orders and number the accepted ones.

    Accepted orders get ``max(ordervendor.id) + rank`` in ``seq`` order.
    Returns the typed request columns plus accepted, reason, order_id.
    """
    checked = checked_orders(requests, provideraccount, useraccount)
    ok = append_ids(checked.where("accepted"), "seq", "order_id", max_value(ordervendor, "id") if last_id is None else last_id)
    bad = checked.where(~F.col("accepted")).withColumn("order_id", F.lit(None).cast("bigint"))
    return ok.unionByName(bad)


def place_orders_report(placed: DataFrame) -> DataFrame:
    """One row per new-order request: seq, accepted, reason, order_id, line_count."""
    return placed.select(
        "seq", "accepted", "reason", "order_id",
        F.when(F.col("accepted"), F.size("data")).otherwise(F.lit(0)).cast("int").alias("line_count"),
    )


def new_order_rows(placed: DataFrame) -> DataFrame:
    """``ordervendor`` rows of the accepted orders."""
    return placed.where("accepted").select(
        F.col("order_id").alias("id"), "provider_id", "user_id", "destination", "destination_lat", "destination_long",
        "destination_desc", "notes", "payment_method", F.col("ts").alias("order_date"), F.col("seq").alias(ADDED),
    )


def new_order_lines(placed: DataFrame, ordervendordetail: DataFrame) -> DataFrame:
    """``ordervendordetail`` rows: one per item, ids in (seq, position) order."""
    lines = placed.where("accepted").select("seq", "order_id", F.posexplode("data").alias("_pos", "_item"))
    lines = lines.withColumn("_order", F.col("seq") * F.lit(1 << 20) + F.col("_pos"))
    lines = append_ids(lines, "_order", "id", max_value(ordervendordetail, "id"))
    return lines.select(
        "id", "order_id", F.col("_item.jasa_id").alias("jasa_id"), F.col("_item.service_name").alias("service_name"),
        F.col("_item.service_price").alias("service_price"), F.col("_item.qty").alias("qty"),
        F.col("_item.modified_date").alias("modified_date"),
    )


def new_tracking_rows(placed: DataFrame) -> DataFrame:
    """One tracking row at (0, 0) per accepted order (id = order id)."""
    return placed.where("accepted").select(
        F.col("order_id").alias("id"), "order_id", F.lit(0.0).alias("latitude"), F.lit(0.0).alias("longitude"), F.col("seq").alias(ADDED)
    )


def appended_events(requests: DataFrame, placed: DataFrame, ordervendorjourney: DataFrame) -> DataFrame:
    """All appended status events with their ids, in one ``seq`` order.

    Columns: seq, route, event_id, order_id, status, date, body_message.
    """
    orders = placed.where("accepted").select(
        "seq", F.lit(NEW_ORDER).alias("route"), "order_id", F.lit(0).cast("bigint").alias("status"),
        F.col("ts").alias("date"), F.lit(None).cast("string").alias("body_message"),
    )
    updates = accepted(requests, PROVIDER_STATUS, USER_CANCEL).select(
        "seq", "route", body_long("order_id").alias("order_id"), body_long("status").alias("status"),
        F.col("ts").alias("date"), body_str("message").alias("body_message"),
    )
    return append_ids(orders.unionByName(updates), "seq", "event_id", max_value(ordervendorjourney, "id"))


def journey_rows(events: DataFrame) -> DataFrame:
    """``ordervendorjourney`` rows of appended events (message NULL)."""
    return events.select(
        F.col("event_id").alias("id"), "order_id", "status", "date", F.lit(None).cast("string").alias("message")
    )


def cancel_candidates(requests: DataFrame, events: DataFrame, ordervendor: DataFrame) -> DataFrame:
    """Every request that may write a cancel, with the order's existence."""
    provider = events.where((F.col("route") == PROVIDER_STATUS) & (F.col("status") == STATUS_CANCELLED)).select(
        "seq", "order_id", F.col("event_id").alias("journey_id"), F.lit(2).alias("canceled_by"),
        F.col("body_message").alias("message"), F.lit("provider").alias("kind"),
    )
    customer = events.where(F.col("route") == USER_CANCEL).select(
        "seq", "order_id", F.col("event_id").alias("journey_id"), F.lit(1).alias("canceled_by"),
        F.col("body_message").alias("message"), F.lit("customer").alias("kind"),
    )
    direct = accepted(requests, *DIRECT_CANCELS).select(
        "seq", body_long("order_id").alias("order_id"), body_long("journey_id").alias("journey_id"),
        body_int("canceled_by").alias("canceled_by"), body_str("message").alias("message"), F.lit("direct").alias("kind"),
    )
    known = since(ordervendor, "id", "_o")
    direct = direct.join(known, direct["order_id"] == known["_o"], "left").select(
        *direct.columns, exists_at(F.col("seq"), "_o").alias("order_exists")
    )
    both = provider.unionByName(customer).withColumn("order_exists", F.lit(True))
    return both.unionByName(direct)


def resolve_cancels(candidates: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Which candidates write a cancel, resolved in one ``seq`` order.

    Customer cancels always write.  A provider or direct cancel writes only
    when no cancel of the order was written before it - which is exactly
    when it is the order's first candidate, since the first candidate
    always writes - and no ``stored`` cancel has the order.  Direct cancels of
    unknown orders are not candidates.
    """
    live = candidates.where(F.col("order_exists"))
    first = live.groupBy("order_id").agg(F.min("seq").alias("_first"))
    if stored is not None:
        first = first.join(stored.select("order_id"), "order_id", "left_anti")
    return candidates.join(first, "order_id", "left").withColumn(
        "written",
        F.col("order_exists") & ((F.col("kind") == "customer") | F.coalesce(F.col("seq") == F.col("_first"), F.lit(False))),
    ).drop("_first")


def order_cancels(resolved: DataFrame, last_id: int = 0) -> DataFrame:
    """The written cancels, numbered ``last_id`` + 1, + 2, ... in ``seq`` order."""
    written = append_ids(resolved.where("written"), "seq", "id", last_id)
    return written.select("id", "journey_id", "order_id", F.col("canceled_by").cast("int").alias("canceled_by"), "message", "seq")


def advance_order_status(events: DataFrame, resolved: DataFrame) -> DataFrame:
    """One row per provider status update, with whether it wrote a cancel."""
    wrote = resolved.where((F.col("kind") == "provider") & F.col("written")).select("seq", F.lit(True).alias("_w"))
    return (
        events.where(F.col("route") == PROVIDER_STATUS)
        .join(wrote, "seq", "left")
        .select("seq", "event_id", "order_id", "status", "date", F.coalesce("_w", F.lit(False)).alias("cancel_written"))
    )


def apply_user_cancels(events: DataFrame) -> DataFrame:
    """One row per customer cancellation: its event and the sent message."""
    return events.where(F.col("route") == USER_CANCEL).select(
        "seq", "event_id", "order_id", "status", "date", F.col("body_message").alias("message")
    )


def record_direct_cancels(resolved: DataFrame) -> DataFrame:
    """One row per direct cancel request: accepted, or why not."""
    d = resolved.where(F.col("kind") == "direct")
    reason = F.when(~F.col("order_exists"), F.lit("unknown_order")).when(~F.col("written"), F.lit("already_cancelled"))
    return d.select("seq", "order_id", reason.isNull().alias("accepted"), reason.alias("reason"))


def check_reported_arrivals(arrivals: DataFrame, pings: DataFrame, orders: DataFrame) -> DataFrame:
    """How far each provider was from the customer's address when they reported to have arrived.

    ``arrivals`` has ``seq, ts, provider_id, order_id``; ``pings`` ``seq, ts,
    provider_id, latitude, longitude``.  The provider's last position by client time
    counts, however old.  Distance is NULL without a position or a known destination.
    """
    seen = latest_before(arrivals, pings, "provider_id", "ts", "seq", "_ping")
    to = orders.groupBy(F.col("id").alias("order_id")).agg(F.min(F.struct("destination_lat", "destination_long")).alias("_to"))
    distance = earth_distance(F.col("_ping.latitude"), F.col("_ping.longitude"), F.col("_to.destination_lat"), F.col("_to.destination_long"))
    return seen.join(to, "order_id", "left").select(
        "seq", "order_id", "provider_id", F.col("_ping.seq").alias("ping_seq"), (F.col("ts") - F.col("_ping.ts")).alias("ping_age"), distance.alias("distance")
    )


def status_requests(requests: DataFrame, route: str) -> DataFrame:
    """Accepted status events of one route: seq, order_id, status."""
    return accepted(requests, route).select("seq", body_long("order_id").alias("order_id"), body_long("status").alias("status"))


def customer_outbox(status_rows: DataFrame, ordervendor: DataFrame, useraccount: DataFrame) -> DataFrame:
    """Push messages to customers for provider status updates."""
    o = ordervendor.select(F.col("id").alias("order_id"), F.col("user_id").alias("account_id"))
    u = useraccount.select(F.col("id").alias("account_id"), "device_token")
    return (
        status_rows.join(o, "order_id")
        .join(u, "account_id")
        .where(F.col("device_token").isNotNull())
        .select("seq", "order_id", "account_id", "device_token", payload(F.col("order_id"), status_message(F.col("status"))).alias("payload"))
    )


def provider_outbox(placed: DataFrame, user_cancels: DataFrame, ordervendor: DataFrame, provideraccount: DataFrame) -> DataFrame:
    """Push messages to providers for new orders and customer cancels.

    Sent only when the order's provider has exactly one account and its
    device token is neither NULL nor '-'.
    """
    new = placed.where("accepted").select("seq", "order_id", F.lit(0).cast("bigint").alias("status"))
    cands = new.unionByName(user_cancels.select("seq", "order_id", "status"))
    all_orders = ordervendor.select("id", "provider_id").unionByName(
        placed.where("accepted").select(F.col("order_id").alias("id"), "provider_id")
    )
    counts = provideraccount.groupBy("provider_id").agg(F.count(F.lit(1)).alias("_n"))
    accounts = provideraccount.select("provider_id", "device_token").join(counts, "provider_id")
    return (
        cands.join(all_orders.withColumnRenamed("id", "order_id"), "order_id")
        .join(accounts, "provider_id")
        .where((F.col("_n") == 1) & F.col("device_token").isNotNull() & (F.col("device_token") != "-"))
        .select(
            "seq", "order_id", F.col("provider_id").alias("account_id"), "device_token",
            payload(F.col("order_id"), provider_message(F.col("status"))).alias("payload"),
        )
    )
