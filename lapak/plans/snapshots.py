"""Applying the whole request log to all eighteen marketplace tables.

The change jobs run as one sequence in arrival order: each request sees what
earlier ones added, in the same log or in earlier versions of the tables.  The
changed tables and the rejected requests are published together as one new version
of a catalogue; a failed run publishes nothing.
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapak.operators import changes, orderflow, sessions
from lapak.plans.replay import WholeReplay
from lapak.schemas import MARKETPLACE_TABLES, SCHEMAS, key_column
from lapak.sources.catalogue import Catalogue
from lapak.sources.tables import Tables

#: Written beside the tables: requests that changed nothing, with the reason.
REJECTED = "rejectedrequest"


def with_device_tokens(accounts: DataFrame, tokens: DataFrame, role: str) -> DataFrame:
    """``accounts`` with the device tokens that the log wrote for this role."""
    new = tokens.where(F.col("role") == role).select("id", F.col("device_token").alias("_tok"), F.lit(True).alias("_w"))
    token = F.when(F.col("_w"), F.col("_tok")).otherwise(F.col("device_token"))
    return accounts.join(new, "id", "left").withColumn("device_token", token).drop("_tok", "_w")


#: Requests that can change a table.
CHANGED_BY: dict[str, set[str]] = {
    "kategorijasa": {"POST /jasa/create"},
    "providerdata": {"POST /provider/create", "PUT /provider/edit", "PUT /provider/info"},
    "provideraccount": {"POST /provider/create", *changes.ACCOUNT_WRITES, "PUT /provider/devicetoken/update", sessions.PROVIDER_SIGNIN},
    "providerlocation": {"POST /provider/mylocation"},
    "providerpricelist": {"POST /provider/price/add", "PUT /provider/price/edit", "DELETE /price/delete/:id"},
    "providerrating": {"POST /provider/rating/add", "PUT /provider/rating/edit"},
    "providergallery": {"POST /provider/gallery/add", "DELETE /gallery/delete", "DELETE /provider/image/:id"},
    "providerprofileimage": set(changes.IMAGE_ROUTES),
    "useraccount": {"POST /user/signup/email", "POST /user/auth/social", "PUT /user/devicetoken/update", sessions.USER_SIGNIN},
    "userprofile": {"PUT /user/profile/update"},
    "ordervendor": {orderflow.NEW_ORDER},
    "ordervendordetail": {orderflow.NEW_ORDER},
    "ordervendorjourney": {orderflow.NEW_ORDER, orderflow.PROVIDER_STATUS, orderflow.USER_CANCEL},
    "ordervendortracking": {orderflow.NEW_ORDER, "PUT /order/tracking"},
    "ordercancel": {orderflow.PROVIDER_STATUS, orderflow.USER_CANCEL, *orderflow.DIRECT_CANCELS},
    "authtoken": {sessions.USER_SIGNIN},
    "authtokenprovider": {sessions.PROVIDER_SIGNIN},
    "promo": {"POST /promo/create"},
}
#: Routes whose new rows take an id that a later request can delete again.
DELETABLE = {"providerpricelist": "POST /provider/price/add", "providergallery": "POST /provider/gallery/add"}


class LogChanges:
    """What the requests of ``tables`` do to its tables, as lazy DataFrames.

    ``added`` are new rows of tables that only grow, ``replaced`` whole new tables.
    Tables that no request can change are in neither.
    """

    def __init__(self, tables: Tables):
        self.replay = r = WholeReplay(tables)
        self.t = t = tables
        self.counts = {row.route: row.n for row in r.requests.where("accepted").groupBy("route").agg(F.count(F.lit(1)).alias("n")).collect()}
        req = r.requests
        rows = {
            "kategorijasa": lambda: changes.add_categories(req, t.kategorijasa),
            "ordervendor": lambda: orderflow.new_order_rows(r.placed),
            "ordervendordetail": lambda: orderflow.new_order_lines(r.placed, t.ordervendordetail),
            "ordervendorjourney": lambda: orderflow.journey_rows(r.events),
            "ordercancel": lambda: r.cancels,
            "promo": lambda: changes.add_promos(req, t.last_id("promo")),
        }
        whole = {
            "providerdata": lambda: changes.edited_providers(req, r.providers, r.accounts),
            "provideraccount": lambda: with_device_tokens(changes.edited_accounts(req, r.accounts), self.device_tokens, "provider"),
            "providerlocation": lambda: changes.apply_location_pings(req, t.providerlocation),
            "providerpricelist": lambda: changes.apply_price_changes(req, t.providerpricelist, t.last_id("providerpricelist")),
            "providerrating": lambda: changes.edit_ratings(req, r.providers, t.providerrating),
            "providergallery": lambda: r.gallery,
            "providerprofileimage": lambda: r.images,
            "useraccount": lambda: with_device_tokens(r.users, self.device_tokens, "user"),
            "userprofile": lambda: changes.upsert_user_profiles(req, t.userprofile),
            "ordervendortracking": self._tracking,
            "authtoken": lambda: self.tokens[0],
            "authtokenprovider": lambda: self.tokens[1],
        }
        self.added = {name: typed(name, make()) for name, make in rows.items() if self._touched(name)} | {REJECTED: r.rejected}
        self.replaced = {name: typed(name, make()) for name, make in whole.items() if self._touched(name)}

    def _touched(self, name: str) -> bool:
        return not CHANGED_BY[name].isdisjoint(self.counts)

    @property
    def last_ids(self) -> dict[str, int]:
        """The last ids given out by tables whose newest rows may be deleted already."""
        return {name: self.t.last_id(name) + self.counts.get(route, 0) for name, route in DELETABLE.items() if self._touched(name)}

    @cached_property
    def device_tokens(self) -> DataFrame:
        r = self.replay
        return sessions.update_device_tokens(r.requests, r.users, r.accounts, r.user_signins, r.provider_signins)

    @cached_property
    def tokens(self) -> tuple[DataFrame, DataFrame]:
        return sessions.renew_tokens(self.replay.user_signins, self.replay.provider_signins, self.t.authtoken, self.t.authtokenprovider)

    def _tracking(self) -> DataFrame:
        rows = self.replay.tracking
        pings = changes.tracking_pings(self.replay.requests, rows).groupBy("id").agg(F.max_by(F.struct("latitude", "longitude"), "seq").alias("_p"))
        return rows.join(pings, "id", "left").select(
            "id", "order_id", F.coalesce("_p.latitude", "latitude").alias("latitude"), F.coalesce("_p.longitude", "longitude").alias("longitude")
        )


def typed(name: str, rows: DataFrame) -> DataFrame:
    return rows.select(*[F.col(f.name).cast(f.dataType) for f in SCHEMAS[name].fields])


def new_tables(tables: Tables) -> dict[str, DataFrame]:
    """The eighteen tables after the whole log and the rejected requests, as lazy DataFrames."""
    done = LogChanges(tables)
    grown = {name: tables.get(name).unionByName(rows) for name, rows in done.added.items() if name != REJECTED}
    return {name: tables.get(name) for name in MARKETPLACE_TABLES} | grown | done.replaced | {REJECTED: done.added[REJECTED]}


def change_summary(name: str, before: DataFrame, after: DataFrame) -> DataFrame:
    """rows_before, rows_after, inserted, updated and deleted of one table."""
    key = key_column(name)
    cols = [c for c in before.columns]
    b = before.select(F.col(key).alias("_k"), F.xxhash64(F.to_json(F.struct(*cols))).alias("_hb"), F.lit(1).alias("_b"))
    a = after.select(F.col(key).alias("_k"), F.xxhash64(F.to_json(F.struct(*cols))).alias("_ha"), F.lit(1).alias("_a"))
    j = b.join(a, "_k", "full")
    return j.agg(
        F.coalesce(F.sum("_b"), F.lit(0)).cast("bigint").alias("rows_before"),
        F.coalesce(F.sum("_a"), F.lit(0)).cast("bigint").alias("rows_after"),
        F.count(F.when(F.col("_b").isNull(), 1)).cast("bigint").alias("inserted"),
        F.count(F.when(F.col("_b").isNotNull() & F.col("_a").isNotNull() & (F.col("_ha") != F.col("_hb")), 1)).cast("bigint").alias("updated"),
        F.count(F.when(F.col("_a").isNull(), 1)).cast("bigint").alias("deleted"),
    ).select(F.lit(name).alias("table_name"), "*")


def compared(before: Tables, after: Tables) -> DataFrame:
    """``change_summary`` of all eighteen tables."""
    return reduce(DataFrame.unionByName, [change_summary(n, before.get(n), after.get(n)) for n in MARKETPLACE_TABLES])


def apply_requests(catalogue: Catalogue, log: DataFrame, batch: int | None = None, **more: DataFrame) -> None:
    """Apply the requests of ``log`` to the current tables and publish the outcome as one version.

    Only tables that they can change are written, of those that only grow just the
    new rows.  ``more`` are rows added to other tables of the same version.
    """
    done = LogChanges(catalogue.tables(apirequest=log))
    catalogue.publish(done.added | more, done.replaced, done.last_ids, batch)


def apply_request_log(spark: SparkSession, root: str, out_root: str) -> DataFrame:
    """Apply the whole log, publish the new version, report per table."""
    tables = Tables(spark, root)
    catalogue = Catalogue(spark, out_root, root)
    apply_requests(catalogue, tables.apirequest)
    return compared(tables, catalogue.tables())
