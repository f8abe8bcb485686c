"""Whole-table jobs, each a function of (spark, root).

``root`` is the folder holding the marketplace tables as
``{root}/{table}.parquet``.  Every job reads whole tables (or data Spark
derives from them) and returns a DataFrame; none collects rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapak.functions.skew import join_documents
from lapak.functions.values import STATUS_ARRIVED
from lapak.operators import changes, documents, orderflow, orders, reassign, search, sessions, traffic
from lapak.operators import providers as prov
from lapak.plans.requestlog import accepted, body_long
from lapak.plans.replay import Replay
from lapak.session import checkpoint_root
from lapak.sources.tables import Tables

ORIGIN_LAT, ORIGIN_LON, ORIGIN_RADIUS_M = -6.2, 106.8, 2000


def _cards(t: Tables, keep_keys: bool = True) -> DataFrame:
    return prov.provider_cards(
        t.providerdata, t.providerlocation, t.provideraccount, t.providerpricelist, t.providerrating, keep_keys=keep_keys
    )


# ---------------------------------------------------------------- discovery


def near_origin_entry(spark: SparkSession, root: str) -> DataFrame:
    """Providers within 2 km of (-6.2, 106.8) with price range and rating, nearest first."""
    t = Tables(spark, root)
    probe = spark.createDataFrame(
        [(0, ORIGIN_LAT, ORIGIN_LON, ORIGIN_RADIUS_M)], "probe_id BIGINT, latitude DOUBLE, longitude DOUBLE, radius BIGINT"
    )
    rows = search.near_providers(probe, _cards(t), t.providerlocation, t.kategorijasa)
    return rows.drop("probe_id")


def list_categories(spark: SparkSession, root: str) -> DataFrame:
    """Every service category with its id and name."""
    return prov.list_categories(Tables(spark, root).kategorijasa)


def price_range(spark: SparkSession, root: str) -> DataFrame:
    """Lowest and highest listed price per provider."""
    return prov.price_range(Tables(spark, root).providerpricelist)


def provider_rating(spark: SparkSession, root: str) -> DataFrame:
    """Rating per provider, NULL ratings counted in the divisor."""
    return prov.provider_rating(Tables(spark, root).providerrating)


def provider_cards(spark: SparkSession, root: str) -> DataFrame:
    """Searchable provider cards, the base of every search."""
    return _cards(Tables(spark, root), keep_keys=False)


def provider_directory(spark: SparkSession, root: str) -> DataFrame:
    """Provider directory labelled new, offline or online."""
    t = Tables(spark, root)
    return prov.provider_directory(t.providerdata, t.provideraccount, t.kategorijasa)


def user_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Profile of every customer account, blank when missing."""
    t = Tables(spark, root)
    return prov.user_profiles(t.useraccount, t.userprofile)


def duplicate_provider_registrations(spark: SparkSession, root: str) -> DataFrame:
    """Providers registered more than once under the same e-mail."""
    return prov.duplicate_provider_registrations(Tables(spark, root).providerdata)


def rating_once_violations(spark: SparkSession, root: str) -> DataFrame:
    """Customer-provider pairs rated more than once."""
    return prov.rating_once_violations(Tables(spark, root).providerrating)


def normalize_search_probes(spark: SparkSession, root: str) -> DataFrame:
    """Typed probes of nearby and by-category searches."""
    return search.normalize_search_probes(Tables(spark, root).requests_of(search.NEAR_ROUTE, search.CATEGORY_ROUTE))


def probe_radius_join(spark: SparkSession, root: str) -> DataFrame:
    """Every probe x provider-location pair within the probe's radius."""
    t = Tables(spark, root)
    return search.probe_radius_join(_probes(t, search.NEAR_ROUTE, search.CATEGORY_ROUTE), t.providerlocation)


def _probes(t: Tables, *routes: str) -> DataFrame:
    """Search probes, stored: they are narrow, and a search reads them several times."""
    checkpoint_root(t.spark)
    return search.normalize_search_probes(t.requests_of(*routes)).checkpoint()


def near_category_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per nearby search and category: providers in range and the nearest."""
    t = Tables(spark, root)
    return search.near_category_summary(_probes(t, search.NEAR_ROUTE), t.providerlocation, t.providerdata, t.kategorijasa)


def nearby_search_job(spark: SparkSession, root: str) -> DataFrame:
    """Answer every logged nearby search with its map and category summary."""
    t = Tables(spark, root)
    return search.nearby_search(_probes(t, search.NEAR_ROUTE), _cards(t), t.providerlocation, t.providerdata, t.kategorijasa)


def category_search_job(spark: SparkSession, root: str) -> DataFrame:
    """Answer every logged by-category search, nearest first."""
    t = Tables(spark, root)
    return search.category_search(_probes(t, search.CATEGORY_ROUTE), _cards(t), t.providerlocation)


def keyword_search_job(spark: SparkSession, root: str) -> DataFrame:
    """Answer every logged keyword search, nearest first, at any distance."""
    t = Tables(spark, root)
    checkpoint_root(spark)
    searches = search.keyword_searches(t.requests_of(search.KEYWORD_ROUTE)).checkpoint()
    return search.keyword_search(searches, _cards(t).checkpoint(), t.kategorijasa)


def unserved_searches(spark: SparkSession, root: str) -> DataFrame:
    """Nearby searches that found nobody, per map cell."""
    t = Tables(spark, root)
    probes = _probes(t, search.NEAR_ROUTE)
    nearby = search.nearby_search(probes, _cards(t), t.providerlocation, t.providerdata, t.kategorijasa, sizes=True)
    return search.unserved_searches(nearby, probes)


# ---------------------------------------------------------------- orders


def order_totals(spark: SparkSession, root: str) -> DataFrame:
    """Total price and line count of every order."""
    return orders.order_totals(Tables(spark, root).ordervendordetail)


def order_status(spark: SparkSession, root: str) -> DataFrame:
    """Current (highest) status and event count of every order."""
    return orders.order_status(Tables(spark, root).ordervendorjourney)


def order_complete_dates(spark: SparkSession, root: str) -> DataFrame:
    """Every terminal event with its date."""
    return orders.order_complete_dates(Tables(spark, root).ordervendorjourney)


def user_order_history(spark: SparkSession, root: str, lower_than: int = 0, greater_than: int = 0) -> DataFrame:
    """Order history of every customer."""
    t = Tables(spark, root)
    return orders.user_order_history(
        t.ordervendor, t.ordervendordetail, t.ordervendorjourney, t.providerdata, t.kategorijasa, lower_than, greater_than
    )


def provider_order_history(spark: SparkSession, root: str, lower_than: int = 0, greater_than: int = 0) -> DataFrame:
    """Order history of every provider with customer details."""
    t = Tables(spark, root)
    return orders.provider_order_history(
        t.ordervendor, t.ordervendordetail, t.ordervendorjourney, t.providerdata, t.kategorijasa, t.userprofile,
        lower_than, greater_than,
    )


def job_queue(spark: SparkSession, root: str) -> DataFrame:
    """Each provider's open jobs, most advanced first."""
    t = Tables(spark, root)
    return orders.job_queue(t.ordervendor, t.ordervendorjourney, t.userprofile, t.providerdata, t.kategorijasa)


def provider_activity(spark: SparkSession, root: str) -> DataFrame:
    """Open-job queue size and rating count per provider."""
    return Replay(Tables(spark, root)).activity


def provider_quick_info(spark: SparkSession, root: str) -> DataFrame:
    """Listed services, orders in history and reviews per provider."""
    t = Tables(spark, root)
    hist = orders.provider_history_rows(
        t.ordervendor, t.ordervendordetail, t.ordervendorjourney, t.providerdata, t.kategorijasa, t.userprofile
    )
    return orders.provider_quick_info(t.providerdata, t.providerpricelist, t.providerrating, hist)


def order_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Status timeline of every order with cancellation fields."""
    return Replay(Tables(spark, root)).timeline


def status_vs_latest_event_audit(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose highest status differs from their latest event's."""
    return orders.status_vs_latest_event_audit(Tables(spark, root).ordervendorjourney)


def stale_open_orders(spark: SparkSession, root: str, now: int = 1498867200, hours: int = 24) -> DataFrame:
    """Open orders idle for ``hours`` at ``now``."""
    t = Tables(spark, root)
    return orders.stale_open_orders(t.ordervendor, t.ordervendorjourney, now, hours)


def category_demand_report(spark: SparkSession, root: str) -> DataFrame:
    """Monthly demand per service category."""
    t = Tables(spark, root)
    return orders.category_demand_report(t.ordervendor, t.providerdata, t.kategorijasa, t.ordervendordetail, t.ordervendorjourney)


def top_providers_by_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Top ten providers per category by completed revenue."""
    t = Tables(spark, root)
    return orders.top_providers_by_revenue(t.ordervendor, t.providerdata, t.ordervendordetail, t.ordervendorjourney)


def order_value_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and p90 of order value per category."""
    t = Tables(spark, root)
    return orders.order_value_quantiles_approx(t.ordervendor, t.providerdata, t.ordervendordetail)


def order_stage_times(spark: SparkSession, root: str) -> DataFrame:
    """How long orders take from placing to each status, per service category."""
    t = Tables(spark, root)
    return orders.order_stage_times(t.ordervendor, t.ordervendorjourney, t.providerdata, t.kategorijasa)


def undercharged_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Order lines priced below the provider's own fixed price."""
    t = Tables(spark, root)
    return orders.undercharged_order_lines(t.ordervendor, t.ordervendordetail, t.providerpricelist)


def snapshot_reference_audit(spark: SparkSession, root: str) -> DataFrame:
    """NULL and dangling references between snapshot tables."""
    return orders.snapshot_reference_audit(Tables(spark, root))


def reassign_waiting_orders(spark: SparkSession, root: str, count: int = 3) -> DataFrame:
    """For each order still awaiting confirmation, the nearest other online providers who could take it."""
    t = Tables(spark, root)
    checkpoint_root(spark)
    directory = prov.provider_directory(t.providerdata, t.provideraccount, t.kategorijasa)
    return reassign.reassign_waiting_orders(t.ordervendor, t.ordervendorjourney, t.providerdata, directory, t.providerlocation, count)


def search_order_conversion(spark: SparkSession, root: str, hours: int = 24) -> DataFrame:
    """Per day and kind of search, how many searches an order of the same customer follows within ``hours``."""
    t = Tables(spark, root)
    searches = t.requests_of(search.NEAR_ROUTE, search.CATEGORY_ROUTE, search.KEYWORD_ROUTE).where("accepted")
    placed = orderflow.checked_orders(t.requests_of(orderflow.NEW_ORDER), t.provideraccount, t.useraccount).where("accepted")
    return traffic.search_order_conversion(searches.select("route", "actor_id", "ts"), placed.select(F.col("user_id").alias("actor_id"), "ts"), hours)


def check_reported_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """For every arrival a provider reports, how far their last known position was from the customer's address."""
    t = Tables(spark, root)
    requests = t.requests_of(orderflow.PROVIDER_STATUS, orderflow.NEW_ORDER, "POST /provider/mylocation")
    updates = accepted(requests, orderflow.PROVIDER_STATUS).select(
        "seq", "ts", F.col("actor_id").alias("provider_id"), body_long("order_id").alias("order_id"), body_long("status").alias("status")
    )
    arrivals = updates.where(F.col("status") == STATUS_ARRIVED).drop("status")
    placed = orderflow.new_order_rows(orderflow.place_orders(requests, t.provideraccount, t.useraccount, t.ordervendor))
    destination = ["id", "destination_lat", "destination_long"]
    orders_ = t.ordervendor.select(destination).unionByName(placed.select(destination))
    return orderflow.check_reported_arrivals(arrivals, changes.location_pings(requests), orders_)


# ---------------------------------------------------------------- order requests


def order_cancels(spark: SparkSession, root: str) -> DataFrame:
    """The cancellation table resolved in one arrival order."""
    return Replay(Tables(spark, root)).cancels


def customer_outbox(spark: SparkSession, root: str) -> DataFrame:
    """Push messages to customers for provider status updates."""
    r = Replay(Tables(spark, root))
    return orderflow.customer_outbox(r.status_updates, r.t.ordervendor, r.t.useraccount)


def provider_outbox(spark: SparkSession, root: str) -> DataFrame:
    """Push messages to providers for new orders and customer cancels."""
    r = Replay(Tables(spark, root))
    return orderflow.provider_outbox(r.placed, r.user_cancels, r.t.ordervendor, r.t.provideraccount)


# ---------------------------------------------------------------- table maintenance


def add_promos(spark: SparkSession, root: str) -> DataFrame:
    """The promo table built from the log."""
    return changes.add_promos(Tables(spark, root).requests)


def active_promos(spark: SparkSession, root: str) -> DataFrame:
    """Active promotional banners."""
    return changes.active_promos(changes.add_promos(Tables(spark, root).requests))


def apply_gallery_changes(spark: SparkSession, root: str) -> DataFrame:
    """The providers' photo gallery built from the log."""
    return Replay(Tables(spark, root)).gallery


def upsert_profile_images(spark: SparkSession, root: str) -> DataFrame:
    """Provider profile pictures and backgrounds built from the log."""
    return Replay(Tables(spark, root)).images


def upsert_user_profiles(spark: SparkSession, root: str) -> DataFrame:
    """The customer profile table after the log's updates."""
    t = Tables(spark, root)
    return changes.upsert_user_profiles(t.requests, t.userprofile)


def apply_location_pings(spark: SparkSession, root: str) -> DataFrame:
    """The provider location table after the log's position updates."""
    t = Tables(spark, root)
    return changes.apply_location_pings(t.requests, t.providerlocation)


# ---------------------------------------------------------------- sign-ins and sessions


def match_user_signins(spark: SparkSession, root: str) -> DataFrame:
    """Customer e-mail sign-ins matched to accounts."""
    return Replay(Tables(spark, root)).user_signins.drop("device_token", "ts")


def match_provider_signins(spark: SparkSession, root: str) -> DataFrame:
    """Provider sign-ins matched to accounts."""
    return Replay(Tables(spark, root)).provider_signins.drop("device_token", "ts", "account_id")


def _issued_tokens(r: Replay) -> tuple[DataFrame, DataFrame]:
    return sessions.renew_tokens(r.user_signins, r.provider_signins, r.t.usersession, r.t.providersession)


def attribute_requests(spark: SparkSession, root: str) -> DataFrame:
    """Bearer-token label and owner of every logged request, from the stored sessions and the tokens in use in the log."""
    t = Tables(spark, root)
    users = sessions.with_tokens_in_use(t.usersession, t.apirequest, "user_id", 48)
    provs = sessions.with_tokens_in_use(t.providersession, t.apirequest, "provider_id", 24)
    return sessions.attribute_requests(t.apirequest, users, provs, t.requests.select("seq", "route", "actor_role"))


def expire_tokens(spark: SparkSession, root: str, now: int = 1500000000) -> DataFrame:
    """Customer session tokens still valid at ``now``."""
    users, _ = _issued_tokens(Replay(Tables(spark, root)))
    return sessions.expire_tokens(users, now)


def renew_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Session tables after the log's sign-ins, one row per token with its role."""
    users, provs = _issued_tokens(Replay(Tables(spark, root)))
    return users.select(F.lit("user").alias("role"), "id", F.col("user_id").alias("owner_id"), "expired_date").unionByName(
        provs.select(F.lit("provider").alias("role"), "id", F.col("provider_id").alias("owner_id"), "expired_date")
    )


# ---------------------------------------------------------------- documents


def provider_profile(spark: SparkSession, root: str) -> DataFrame:
    """Public provider page for every provider."""
    return Replay(Tables(spark, root)).profiles


def provider_self_info(spark: SparkSession, root: str) -> DataFrame:
    """The provider's own page for every provider."""
    r = Replay(Tables(spark, root))
    return documents.provider_self_info(r.t.providerdata, r.t.kategorijasa, r.gallery, r.images)


def provider_images(spark: SparkSession, root: str) -> DataFrame:
    """Every provider's images with blanks for missing ones."""
    r = Replay(Tables(spark, root))
    return documents.provider_images(r.t.providerdata, r.gallery, r.images)


def user_order_detail(spark: SparkSession, root: str) -> DataFrame:
    """Customer's order detail for every order."""
    r = Replay(Tables(spark, root))
    return documents.user_order_detail(r.t.ordervendor, r.t.providerdata, r.timeline, r.t.ordervendordetail, r.images)


def provider_order_detail(spark: SparkSession, root: str) -> DataFrame:
    """Provider's order detail for every order in its history."""
    r = Replay(Tables(spark, root))
    t = r.t
    rows = orders.provider_history_rows(
        t.ordervendor, t.ordervendordetail, t.ordervendorjourney, t.providerdata, t.kategorijasa, t.userprofile, one_date=True
    )
    return documents.provider_order_detail(rows, t.ordervendordetail, r.cancels)


def provider_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Every provider's ratings and reviews, as stored."""
    return documents.rows_by_provider(Tables(spark, root).providerrating, "ratings")


def provider_prices(spark: SparkSession, root: str) -> DataFrame:
    """Every provider's price list, as stored."""
    return documents.rows_by_provider(Tables(spark, root).providerpricelist, "prices")


def scope_to_owner(spark: SparkSession, root: str) -> DataFrame:
    """Order lines and status events of the customers and providers who asked for their history."""
    t = Tables(spark, root)
    asked = accepted(t.requests, "GET /order/me", "GET /provider/order/me")
    return orders.scope_to_owner(asked.select("actor_role", "actor_id"), t.ordervendor, t.ordervendordetail, t.ordervendorjourney)


# ---------------------------------------------------------------- request-log reports


def route_traffic_report(spark: SparkSession, root: str) -> DataFrame:
    """Daily traffic per route."""
    return traffic.route_traffic_report(Tables(spark, root).requests)


def route_distinct_callers_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct callers per route and day."""
    return traffic.route_distinct_callers_approx(Tables(spark, root).requests)


def late_arrival_profile(spark: SparkSession, root: str) -> DataFrame:
    """Lag of client timestamps behind arrival order, per route."""
    return traffic.late_arrival_profile(Tables(spark, root).requests)


def provider_ping_rate(spark: SparkSession, root: str, limit: int = 120) -> DataFrame:
    """Provider-hours with more location pings than ``limit``."""
    return traffic.provider_ping_rate(Tables(spark, root).requests, limit)


# ---------------------------------------------------------------- snapshots


def load_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Strict read of the eleven snapshot tables with a key-health report."""
    from lapak.session import fresh_dir
    from lapak.sources.tables import load_report

    return load_report(spark, root, out=fresh_dir(spark, "typed-snapshots"))


# ---------------------------------------------------------------- per-request answers


def _history_requests(t: Tables, route: str) -> DataFrame:
    from lapak.plans.requestlog import accepted, query_int

    return accepted(t.requests, route).select(
        "seq", "actor_id", query_int("lower_than").alias("_lt"), query_int("greater_than").alias("_gt")
    )


def answer_order_history_requests(spark: SparkSession, root: str) -> DataFrame:
    """Each logged customer history request answered with its own status bounds."""
    t = Tables(spark, root)
    hist = orders.user_order_history(t.ordervendor, t.ordervendordetail, t.ordervendorjourney, t.providerdata, t.kategorijasa).drop("rank")
    reqs = _history_requests(t, "GET /order/me")
    newest_first = (F.col("_lt") <= 0) & (F.col("_gt") > 0)
    by_id = F.when(newest_first, -F.col("id")).otherwise(F.col("id"))
    return orders.answer_history_requests(reqs, hist, "user_id", [by_id.asc(), F.col("complete_date").asc()])


def answer_provider_order_requests(spark: SparkSession, root: str) -> DataFrame:
    """Each logged provider order-list request answered with its own bounds."""
    t = Tables(spark, root)
    hist = orders.provider_history_rows(
        t.ordervendor, t.ordervendordetail, t.ordervendorjourney, t.providerdata, t.kategorijasa, t.userprofile
    )
    reqs = _history_requests(t, "GET /provider/order/me")
    order = [F.col("order_date").asc_nulls_last(), F.col("id").asc(), F.col("complete_date").asc()]
    return orders.answer_history_requests(reqs, hist, "provider_id", order)


def answer_profile_views(spark: SparkSession, root: str) -> DataFrame:
    """Each logged provider-page view answered with the profile document."""
    r = Replay(Tables(spark, root))
    views = accepted(r.requests, "GET /provider/profile/:id", "GET /provider/data/:id").select("seq", F.col("path_id").alias("id"))
    return join_documents(views, r.profiles, "id").select("seq", *r.profiles.columns)


def answer_order_detail_requests(spark: SparkSession, root: str) -> DataFrame:
    """Each logged order-detail request answered with the order's detail."""
    r = Replay(Tables(spark, root))
    detail = documents.user_order_detail(r.t.ordervendor, r.t.providerdata, r.timeline, r.t.ordervendordetail, r.images)
    reqs = accepted(r.requests, "GET /order/detail/:id").select("seq", F.col("path_id").alias("order_id"))
    return join_documents(reqs, detail, "order_id").select("seq", *detail.columns)


# ---------------------------------------------------------------- whole-log replay and table files


def apply_request_log_to_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Apply the whole log to all eighteen tables, publish them together, report."""
    from lapak.plans.snapshots import apply_request_log
    from lapak.session import fresh_dir

    return apply_request_log(spark, root, fresh_dir(spark, "snapshots"))


def ensure_empty_tables(spark: SparkSession, root: str) -> DataFrame:
    """Create the marketplace tables a copy of ``root`` lacks; report existence.

    The stored folder is read-only input, so the job works on a copy of its
    eleven snapshot tables in a fresh folder and runs the creation there
    twice, the second run changing nothing.
    """
    from lapak.schemas import SNAPSHOT_TABLES
    from lapak.session import fresh_dir
    from lapak.sources.tables import ensure_tables, scan_table, table_path

    work = fresh_dir(spark, "tables")
    for name in SNAPSHOT_TABLES:
        scan_table(spark, root, name).write.parquet(table_path(work, name))
    report = ensure_tables(spark, work).collect()
    again = ensure_tables(spark, work).collect()
    if [tuple(r) for r in again] != [(r.table_name, True, r.row_count) for r in report]:
        raise RuntimeError("creating missing tables is not idempotent")
    return spark.createDataFrame(report, "table_name STRING, existed BOOLEAN, row_count BIGINT")


def export_json_documents(spark: SparkSession, root: str) -> DataFrame:
    """Write provider profile documents as JSON lines and return what was written."""
    from lapak.session import fresh_dir
    from lapak.sources.json_docs import export_json

    docs = Replay(Tables(spark, root)).profiles
    return export_json(docs, fresh_dir(spark, "profiles-json"), key="id")


# ---------------------------------------------------------------- streams


def _stream_sink(spark: SparkSession, purpose: str) -> str:
    from lapak.session import fresh_dir

    return fresh_dir(spark, purpose)


def stream_order_status(spark: SparkSession, root: str) -> DataFrame:
    """Current status per order maintained from the event table read as a stream."""
    from lapak.sources.tables import table_path
    from lapak.streaming.jobs import order_status_stream

    return order_status_stream(spark, table_path(root, "ordervendorjourney"), _stream_sink(spark, "order-status"))


def stream_positions(spark: SparkSession, root: str) -> DataFrame:
    """Latest provider positions maintained from the request log read as a stream."""
    from lapak.sources.tables import table_path
    from lapak.streaming.jobs import positions_stream

    return positions_stream(spark, table_path(root, "apirequest"), _stream_sink(spark, "positions"))


def stream_tracking_positions(spark: SparkSession, root: str) -> DataFrame:
    """Latest tracking positions maintained from the request log read as a stream."""
    from lapak.sources.tables import table_path
    from lapak.streaming.jobs import tracking_stream

    t = Tables(spark, root)
    return tracking_stream(spark, table_path(root, "apirequest"), t.ordervendor, _stream_sink(spark, "tracking"))


def stream_outbox(spark: SparkSession, root: str) -> DataFrame:
    """Customer and provider push messages produced as the log streams in."""
    from lapak.sources.tables import table_path
    from lapak.streaming.jobs import outbox_stream

    return outbox_stream(spark, root, table_path(root, "apirequest"), _stream_sink(spark, "outbox"))


def stream_apply_changes(spark: SparkSession, root: str) -> DataFrame:
    """The request log applied to all tables micro-batch by micro-batch."""
    from lapak.sources.tables import table_path
    from lapak.streaming.jobs import apply_changes_stream

    return apply_changes_stream(spark, root, table_path(root, "apirequest"), _stream_sink(spark, "apply"))
