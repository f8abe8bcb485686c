"""Derived tables of one request-log replay, shared by the jobs that need them.

Each property is a lazy DataFrame built once per ``Replay``; nothing runs
until a job's result is evaluated.  ``Replay`` checks requests against the
stored tables, ``WholeReplay`` also against what earlier requests added.
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapak.functions.presence import with_added
from lapak.operators import changes, orderflow, orders, providers, sessions
from lapak.plans.requestlog import split_by_route
from lapak.session import fresh_dir
from lapak.sources.tables import Tables


class Replay:
    def __init__(self, tables: Tables):
        self.t = tables

    @cached_property
    def requests(self) -> DataFrame:
        """The parsed log, written once by route for the many tables derived from it."""
        return split_by_route(self.t.requests, fresh_dir(self.t.spark, "requests"))

    # the rows that requests are checked against
    @property
    def providers(self) -> DataFrame:
        return self.t.providerdata

    @property
    def accounts(self) -> DataFrame:
        return self.t.provideraccount

    @property
    def users(self) -> DataFrame:
        return self.t.useraccount

    @property
    def orders(self) -> DataFrame:
        return self.t.ordervendor

    # orders, events and cancels
    @cached_property
    def placed(self) -> DataFrame:
        return orderflow.place_orders(self.requests, self.accounts, self.users, self.t.ordervendor)

    @cached_property
    def events(self) -> DataFrame:
        return orderflow.appended_events(self.requests, self.placed, self.t.ordervendorjourney)

    @cached_property
    def resolved_cancels(self) -> DataFrame:
        return orderflow.cancel_candidates(self.requests, self.events, self.orders).transform(orderflow.resolve_cancels)

    @cached_property
    def cancels(self) -> DataFrame:
        return orderflow.order_cancels(self.resolved_cancels)

    @cached_property
    def status_updates(self) -> DataFrame:
        return orderflow.advance_order_status(self.events, self.resolved_cancels)

    @cached_property
    def user_cancels(self) -> DataFrame:
        return orderflow.apply_user_cancels(self.events)

    # provider media
    @cached_property
    def gallery(self) -> DataFrame:
        return changes.apply_gallery_changes(self.requests)

    @cached_property
    def images(self) -> DataFrame:
        return changes.upsert_profile_images(self.requests)

    # ratings and sign-ins
    @cached_property
    def rating_outcomes(self) -> DataFrame:
        return changes.add_ratings(self.requests, self.providers, self.t.providerrating)

    @cached_property
    def user_signins(self) -> DataFrame:
        return sessions.match_user_signins(self.requests, self.users, self.t.userprofile)

    @cached_property
    def provider_signins(self) -> DataFrame:
        t = self.t
        return sessions.match_provider_signins(self.requests, t.provideraccount, t.providerdata, t.kategorijasa)

    # order analytics over the snapshot
    @cached_property
    def queue_rows(self) -> DataFrame:
        t = self.t
        return orders.job_queue_rows(t.ordervendor, t.ordervendorjourney, t.userprofile, t.providerdata, t.kategorijasa)

    @cached_property
    def activity(self) -> DataFrame:
        return orders.provider_activity(self.t.providerdata, self.queue_rows, self.t.providerrating)

    @cached_property
    def timeline(self) -> DataFrame:
        t = self.t
        return orders.order_timeline(t.ordervendorjourney, t.ordervendor, t.providerdata, t.kategorijasa, self.cancels)

    @cached_property
    def profiles(self) -> DataFrame:
        from lapak.operators import documents

        t = self.t
        return documents.provider_profile(
            t.providerdata, t.kategorijasa, t.provideraccount, t.providerlocation, t.providerpricelist,
            self.gallery, self.images, providers.provider_rating(t.providerrating), self.activity,
        )


class WholeReplay(Replay):
    """All change jobs as one sequence: a request sees the rows that earlier ones added.

    A provider registered by the log can be approved, rated and ordered from
    afterwards, a new customer can sign in and order, a new order can be
    cancelled and tracked.
    """

    @cached_property
    def registered(self) -> tuple[DataFrame, DataFrame]:
        t = self.t
        new = changes.register_providers(self.requests, t.providerdata, t.provideraccount).checkpoint()
        return changes.registered_provider_rows(new)

    @cached_property
    def signups(self) -> DataFrame:
        return changes.register_users(self.requests, self.t.useraccount).checkpoint()

    @cached_property
    def placed(self) -> DataFrame:
        return super().placed.checkpoint()

    # What earlier versions of the tables hold counts as well.
    @cached_property
    def resolved_cancels(self) -> DataFrame:
        return orderflow.resolve_cancels(orderflow.cancel_candidates(self.requests, self.events, self.orders), self.t.ordercancel)

    @cached_property
    def cancels(self) -> DataFrame:
        return orderflow.order_cancels(self.resolved_cancels, self.t.last_id("ordercancel"))

    @cached_property
    def gallery(self) -> DataFrame:
        return changes.apply_gallery_changes(self.requests, self.t.providergallery, self.t.last_id("providergallery"))

    @cached_property
    def images(self) -> DataFrame:
        return changes.upsert_profile_images(self.requests, self.t.providerprofileimage)

    @cached_property
    def providers(self) -> DataFrame:
        return with_added(self.t.providerdata).unionByName(self.registered[0])

    @cached_property
    def accounts(self) -> DataFrame:
        return with_added(self.t.provideraccount).unionByName(self.registered[1])

    @cached_property
    def users(self) -> DataFrame:
        return with_added(self.t.useraccount).unionByName(changes.registered_user_rows(self.signups))

    @cached_property
    def orders(self) -> DataFrame:
        return with_added(self.t.ordervendor).unionByName(orderflow.new_order_rows(self.placed))

    @cached_property
    def tracking(self) -> DataFrame:
        return with_added(self.t.ordervendortracking).unionByName(orderflow.new_tracking_rows(self.placed))

    @cached_property
    def rejected(self) -> DataFrame:
        """Requests that changed nothing, and why: seq, route, reason."""
        req, t = self.requests, self.t
        pings = changes.tracking_requests(req).join(changes.tracking_pings(req, self.tracking), "seq", "left_anti")
        no_row = [
            (changes.rejected_rating_edits(req, self.providers, t.providerrating), "no_rating"),
            (changes.ignored_price_changes(req, t.providerpricelist, t.last_id("providerpricelist")), "no_own_price"),
            (pings, "no_tracking_row"),
            (self.signups.where(F.col("outcome") == "email_taken"), "email_taken"),
        ]
        checked = [self.placed, orderflow.record_direct_cancels(self.resolved_cancels), self.rating_outcomes]
        parts = [df.where(~F.col("accepted")).select("seq", "reason") for df in checked]
        parts += [df.select("seq", F.lit(reason).alias("reason")) for df, reason in no_row]
        late = reduce(DataFrame.unionByName, parts).join(req.select("seq", "route"), "seq").select("seq", "route", "reason")
        return req.where(~F.col("accepted")).select("seq", "route", "reason").unionByName(late)
