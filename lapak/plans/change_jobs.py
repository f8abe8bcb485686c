"""Jobs that apply one kind of logged request and publish the tables it changes.

Each job is a function of (spark, root) and returns its report.  What it changes, the
tables that belong together and the requests it refused, becomes one new version of
a catalogue: the one passed as ``into``, whose current tables it then starts from, or a
new one beside the other results of the session.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapak.operators import changes, orderflow, sessions
from lapak.plans.replay import Replay
from lapak.plans.snapshots import CHANGED_BY, REJECTED, with_device_tokens
from lapak.session import checkpoint_root, fresh_dir
from lapak.sources.catalogue import Catalogue
from lapak.sources.tables import Tables

OUTBOX = "outbox"
ORDER_ROUTES = (orderflow.NEW_ORDER, orderflow.PROVIDER_STATUS, orderflow.USER_CANCEL, *orderflow.DIRECT_CANCELS)


class _Change(Replay):
    """The requests of some routes against the current tables of a catalogue."""

    def __init__(self, spark: SparkSession, root: str, into: Catalogue | None, *routes: str):
        checkpoint_root(spark)
        self.catalogue = into or Catalogue(spark, fresh_dir(spark, "changed"), root)
        super().__init__(self.catalogue.tables(apirequest=Tables(spark, root).apirequest))
        self.requests = self.t.requests_of(*routes).checkpoint()

    # Reports and tables both read these.
    @cached_property
    def placed(self) -> DataFrame:
        return super().placed.checkpoint()

    @cached_property
    def events(self) -> DataFrame:
        return super().events.checkpoint()

    def refused(self, rows: DataFrame, reason: Column | str = "reason") -> DataFrame:
        """Refused requests with their route, those that the log's parser refused included."""
        late = rows.select("seq", (F.col(reason) if isinstance(reason, str) else reason).alias("reason"))
        late = late.join(self.requests.select("seq", "route"), "seq").select("seq", "route", "reason")
        return self.requests.where(~F.col("accepted")).select("seq", "route", "reason").unionByName(late)

    def cancel_rows(self, kind: str) -> DataFrame:
        """The cancels that requests of one kind wrote, with the ids all kinds share."""
        written = self.resolved_cancels.where(F.col("kind") == kind).select("seq")
        return self.cancels.join(written, "seq").drop("seq")


def add_categories(spark: SparkSession, root: str, into: Catalogue | None = None) -> DataFrame:
    """Categories appended by the log."""
    c = _Change(spark, root, into, "POST /jasa/create")
    rows = changes.add_categories(c.requests, c.t.kategorijasa)
    c.catalogue.publish({"kategorijasa": rows, REJECTED: c.refused(rows.limit(0), F.lit(""))})
    return rows


def add_ratings(spark: SparkSession, root: str, into: Catalogue | None = None) -> DataFrame:
    """Outcome of every logged new rating."""
    c = _Change(spark, root, into, "POST /provider/rating/add")
    outcomes = c.rating_outcomes.checkpoint()
    new = changes.rating_rows(c.t.providerrating.limit(0), outcomes)
    c.catalogue.publish({"providerrating": new, REJECTED: c.refused(outcomes.where(~F.col("accepted")))})
    return outcomes.drop("user_rating")


def edit_ratings(spark: SparkSession, root: str, into: Catalogue | None = None) -> DataFrame:
    """The rating table after new ratings and edits."""
    c = _Change(spark, root, into, *CHANGED_BY["providerrating"])
    rows = changes.edit_ratings(c.requests, c.t.providerdata, c.t.providerrating).checkpoint()
    early = changes.rejected_rating_edits(c.requests, c.t.providerdata, c.t.providerrating)
    late = c.rating_outcomes.where(~F.col("accepted")).select("seq", "reason").unionByName(early.select("seq", F.lit("no_rating").alias("reason")))
    c.catalogue.publish({REJECTED: c.refused(late)}, {"providerrating": rows})
    return rows


def apply_price_changes(spark: SparkSession, root: str, into: Catalogue | None = None) -> DataFrame:
    """The price list after the log's additions, edits and deletions."""
    c = _Change(spark, root, into, *CHANGED_BY["providerpricelist"])
    last_id = c.t.last_id("providerpricelist")
    rows = changes.apply_price_changes(c.requests, c.t.providerpricelist, last_id).checkpoint()
    ignored = changes.ignored_price_changes(c.requests, c.t.providerpricelist, last_id)
    given = c.requests.where("accepted and route = 'POST /provider/price/add'").count()
    c.catalogue.publish({REJECTED: c.refused(ignored, F.lit("no_own_price"))}, {"providerpricelist": rows}, {"providerpricelist": last_id + given})
    return rows


def register_providers(spark: SparkSession, root: str, into: Catalogue | None = None) -> DataFrame:
    """New providers and accounts registered by the log."""
    c = _Change(spark, root, into, "POST /provider/create")
    new = changes.register_providers(c.requests, c.t.providerdata, c.t.provideraccount).checkpoint()
    data, accounts = changes.registered_provider_rows(new)
    c.catalogue.publish({"providerdata": data, "provideraccount": accounts, REJECTED: c.refused(new.limit(0), F.lit(""))})
    return new.select("seq", "provider_id", "account_id", "nama", "email", "jasa_id")


def register_users(spark: SparkSession, root: str, into: Catalogue | None = None) -> DataFrame:
    """Outcome of every logged customer sign-up."""
    c = _Change(spark, root, into, "POST /user/signup/email", "POST /user/auth/social")
    outcomes = changes.register_users(c.requests, c.t.useraccount).checkpoint()
    taken = outcomes.where(F.col("outcome") == "email_taken")
    c.catalogue.publish({"useraccount": changes.registered_user_rows(outcomes), REJECTED: c.refused(taken, "outcome")})
    return outcomes.select("seq", "email", "outcome", "user_id")


def update_provider_data(spark: SparkSession, root: str, into: Catalogue | None = None) -> DataFrame:
    """Providers whose name or info the log edited."""
    c = _Change(spark, root, into, "PUT /provider/edit", "PUT /provider/info")
    c.catalogue.publish(replaced={"providerdata": changes.edited_providers(c.requests, c.t.providerdata, c.t.provideraccount)})
    return changes.update_provider_data(c.requests, c.t.providerdata, c.t.provideraccount)


def update_provider_account(spark: SparkSession, root: str, into: Catalogue | None = None) -> DataFrame:
    """Accounts changed by approvals, status switches and distance settings."""
    c = _Change(spark, root, into, *changes.ACCOUNT_WRITES)
    c.catalogue.publish(replaced={"provideraccount": changes.edited_accounts(c.requests, c.t.provideraccount)})
    return changes.update_provider_account(c.requests, c.t.provideraccount)


def update_device_tokens(spark: SparkSession, root: str, into: Catalogue | None = None) -> DataFrame:
    """Final push token of every account the log wrote."""
    routes = ("PUT /user/devicetoken/update", "PUT /provider/devicetoken/update", sessions.USER_SIGNIN, sessions.PROVIDER_SIGNIN)
    c = _Change(spark, root, into, *routes)
    tokens = sessions.update_device_tokens(c.requests, c.users, c.accounts, c.user_signins, c.provider_signins).checkpoint()
    accounts = {"useraccount": with_device_tokens(c.users, tokens, "user"), "provideraccount": with_device_tokens(c.accounts, tokens, "provider")}
    c.catalogue.publish(replaced=accounts)
    return tokens


def apply_tracking_pings(spark: SparkSession, root: str, into: Catalogue | None = None) -> DataFrame:
    """Tracking rows changed by the log, at their last position."""
    c = _Change(spark, root, into, "PUT /order/tracking")
    rows = changes.apply_tracking_pings(c.requests, c.orders).checkpoint()
    kept = c.t.ordervendortracking.join(rows.select("id"), "id", "left_anti")
    unknown = changes.tracking_requests(c.requests).join(changes.tracking_pings(c.requests, c.orders), "seq", "left_anti")
    c.catalogue.publish({REJECTED: c.refused(unknown, F.lit("no_tracking_row"))}, {"ordervendortracking": kept.unionByName(rows.drop("updates"))})
    return rows


def place_orders(spark: SparkSession, root: str, into: Catalogue | None = None) -> DataFrame:
    """Outcome of every logged new-order request; order, first event, lines, tracking row and message go together."""
    c = _Change(spark, root, into, orderflow.NEW_ORDER)
    placed = c.placed
    rows = {
        "ordervendor": orderflow.new_order_rows(placed),
        "ordervendordetail": orderflow.new_order_lines(placed, c.t.ordervendordetail),
        "ordervendorjourney": orderflow.journey_rows(c.events),
        "ordervendortracking": orderflow.new_tracking_rows(placed),
        OUTBOX: orderflow.provider_outbox(placed, orderflow.status_requests(c.requests, orderflow.USER_CANCEL), c.t.ordervendor, c.accounts),
        REJECTED: c.refused(placed.where(~F.col("accepted"))),
    }
    c.catalogue.publish(rows)
    return orderflow.place_orders_report(placed)


def _status_change(c: _Change, route: str, kind: str, messages: DataFrame) -> None:
    """Publish the events of one route, the cancels they wrote and the messages about them."""
    events = orderflow.journey_rows(c.events.where(F.col("route") == route))
    c.catalogue.publish({"ordervendorjourney": events, "ordercancel": c.cancel_rows(kind), OUTBOX: messages})


def advance_order_status(spark: SparkSession, root: str, into: Catalogue | None = None) -> DataFrame:
    """Appended provider status events and whether each wrote a cancel."""
    c = _Change(spark, root, into, *ORDER_ROUTES)
    updates = c.status_updates.checkpoint()
    _status_change(c, orderflow.PROVIDER_STATUS, "provider", orderflow.customer_outbox(updates, c.orders, c.users))
    return updates


def apply_user_cancels(spark: SparkSession, root: str, into: Catalogue | None = None) -> DataFrame:
    """Appended customer cancellation events."""
    c = _Change(spark, root, into, *ORDER_ROUTES)
    cancels = c.user_cancels.checkpoint()
    messages = orderflow.provider_outbox(c.placed, cancels, c.orders, c.accounts).join(cancels.select("seq"), "seq")
    _status_change(c, orderflow.USER_CANCEL, "customer", messages)
    return cancels


def record_direct_cancels(spark: SparkSession, root: str, into: Catalogue | None = None) -> DataFrame:
    """Outcome of every direct cancel record."""
    c = _Change(spark, root, into, *ORDER_ROUTES)
    outcomes = orderflow.record_direct_cancels(c.resolved_cancels).checkpoint()
    c.catalogue.publish({"ordercancel": c.cancel_rows("direct"), REJECTED: c.refused(outcomes.where(~F.col("accepted")))})
    return outcomes


def parse_request_log(spark: SparkSession, root: str) -> DataFrame:
    """One validated row per request of the log, with a reject reason; the requests are stored by route, refused ones apart."""
    requests = Replay(Tables(spark, root)).requests
    return requests.select("seq", "ts", "route", "path_id", "actor_role", "actor_id", "accepted", "reason")
