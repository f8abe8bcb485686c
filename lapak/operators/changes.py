"""Table maintenance: the request log's writes applied to snapshot tables.

Each operator takes current tables and the parsed request log and returns
the new table (or the per-request outcome), equal to applying the
requests one at a time in ``seq`` order.  Sequential rules become
aggregates over ``seq``:

* last write wins per row or per column - ``max_by(value, seq)``;
* first write wins (rate once, sign up once) - ``min(seq)`` per key;
* an edit or delete applies only after the row's insert - a join with
  ``seq > insert_seq``;
* fresh ids - ``append_ids`` (max existing id + rank in ``seq`` order).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapak.functions.ids import append_ids, max_value
from lapak.functions.presence import ADDED, ALWAYS, exists_at, since
from lapak.plans.requestlog import accepted, body_double, body_int, body_long, body_str


def _last(value: Column, when: Column | None = None) -> Column:
    """Value of the latest request (largest ``seq``), optionally among some."""
    if when is None:
        return F.max_by(value, F.col("seq"))
    return F.max_by(F.when(when, value), F.when(when, F.col("seq")))


# ---------------------------------------------------------------- categories, promos


def add_categories(requests: DataFrame, kategorijasa: DataFrame) -> DataFrame:
    """Appended categories: id = max(id) + rank in ``seq`` order, name as sent."""
    reqs = accepted(requests, "POST /jasa/create").select("seq", body_str("jenis").alias("jenis"))
    return append_ids(reqs, "seq", "id", max_value(kategorijasa, "id")).select("id", "jenis", "seq")


def add_promos(requests: DataFrame, last_id: int = 0) -> DataFrame:
    """Promos created by the log (ids ``last_id`` + 1, + 2, ... in ``seq`` order)."""
    reqs = accepted(requests, "POST /promo/create").select(
        "seq", body_str("title").alias("title"), body_str("promo_image").alias("promo_image"),
        body_long("start_date").alias("start_date"), body_long("end_date").alias("end_date"),
        body_int("position").alias("position"), body_int("active").alias("active"), body_str("target").alias("target"),
    )
    return append_ids(reqs, "seq", "id", last_id).select(
        "id", "title", "promo_image", "start_date", "end_date", "position", "active", "target"
    )


def active_promos(promo: DataFrame) -> DataFrame:
    """Promos with active = 1; dates and position are ignored."""
    return promo.where(F.col("active") == 1)


# ---------------------------------------------------------------- gallery and images


def gallery_changes(requests: DataFrame, last_id: int = 0) -> tuple[DataFrame, DataFrame]:
    """(added images with their ids and ``seq``, deletions)."""
    adds = accepted(requests, "POST /provider/gallery/add").select(
        "seq", F.col("actor_id").alias("provider_id"), body_str("image").alias("image")
    )
    by_body = accepted(requests, "DELETE /gallery/delete").select("seq", "actor_id", body_long("id").alias("id"))
    by_path = accepted(requests, "DELETE /provider/image/:id").select("seq", "actor_id", F.col("path_id").alias("id"))
    return append_ids(adds, "seq", "id", last_id), by_body.unionByName(by_path)


def apply_gallery_changes(requests: DataFrame, gallery: DataFrame | None = None, last_id: int = 0) -> DataFrame:
    """The gallery: stored and added images minus those their own provider deleted later."""
    adds, deletes = gallery_changes(requests, last_id)
    if gallery is not None:
        adds = adds.unionByName(gallery.withColumn("seq", F.lit(ALWAYS)))
    d = deletes.select(F.col("seq").alias("_dseq"), F.col("actor_id").alias("_actor"), F.col("id").alias("_id"))
    hit = (adds["id"] == d["_id"]) & (adds["provider_id"] == d["_actor"]) & (d["_dseq"] > adds["seq"])
    return adds.join(d, hit, "left_anti").select("id", "provider_id", "image")


IMAGE_ROUTES = {
    "POST /provider/profile/add": (True, True),
    "POST /provider/upload/profile": (True, False),
    "POST /provider/upload/bg": (False, True),
}


def upsert_profile_images(requests: DataFrame, images: DataFrame | None = None) -> DataFrame:
    """One image row per provider: the last picture and the last background, stored ones included.

    A column never set stays NULL; ids follow the providers' first upload.
    """
    reqs = accepted(requests, *IMAGE_ROUTES).select(
        "seq", F.col("actor_id").alias("provider_id"), "route",
        body_str("profile_pict").alias("pict"), body_str("profile_bg").alias("bg"),
    )
    sets_pict = F.col("route").isin(*[r for r, (p, _) in IMAGE_ROUTES.items() if p])
    sets_bg = F.col("route").isin(*[r for r, (_, b) in IMAGE_ROUTES.items() if b])
    per = reqs.groupBy("provider_id").agg(
        F.min("seq").alias("_first"),
        _last(F.col("pict"), sets_pict).alias("profile_pict"),
        _last(F.col("bg"), sets_bg).alias("profile_bg"),
    )
    columns = ["id", "provider_id", "profile_pict", "profile_bg"]
    if images is None:
        return append_ids(per, "_first", "id", 0).select(*columns)
    fresh = append_ids(per.join(images, "provider_id", "left_anti"), "_first", "id", max_value(images, "id")).select(*columns)
    new = per.select("provider_id", F.col("profile_pict").alias("_pict"), F.col("profile_bg").alias("_bg"))
    # Uploaded values are never NULL, so NULL means that the log set none.
    kept = images.join(new, "provider_id", "left").select(
        "id", "provider_id", F.coalesce("_pict", "profile_pict").alias("profile_pict"), F.coalesce("_bg", "profile_bg").alias("profile_bg")
    )
    return kept.unionByName(fresh)


# ---------------------------------------------------------------- providers


def register_providers(requests: DataFrame, providerdata: DataFrame, provideraccount: DataFrame) -> DataFrame:
    """New provider and account ids plus the registered fields, per request."""
    reqs = accepted(requests, "POST /provider/create").select(
        "seq", body_str("nama").alias("nama"), body_str("email").alias("email"), body_str("phone_number").alias("phone_number"),
        body_long("jasa_id").alias("jasa_id"), body_str("alamat").alias("alamat"), body_str("provinsi").alias("provinsi"),
        body_str("kabupaten").alias("kabupaten"), body_str("kelurahan").alias("kelurahan"), body_str("kode_pos").alias("kode_pos"),
        body_str("dokumen").alias("dokumen"), body_long("join_date").alias("join_date"),
        body_long("modified_date").alias("modified_date"), body_str("password").alias("password"),
    )
    with_pid = append_ids(reqs, "seq", "provider_id", max_value(providerdata, "id"))
    return append_ids(with_pid, "seq", "account_id", max_value(provideraccount, "id"))


def registered_provider_rows(registered: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(providerdata rows, provideraccount rows) of registrations, with the request that added them."""
    data = registered.select(
        F.col("provider_id").alias("id"), "nama", "email", "phone_number", "jasa_id", "alamat", "provinsi", "kabupaten",
        "kelurahan", "kode_pos", "dokumen", "join_date", "modified_date", F.lit(None).cast("string").alias("additional_info"),
        F.col("seq").alias(ADDED),
    )
    accounts = registered.select(
        F.col("account_id").alias("id"), "provider_id", "email", F.lit(None).cast("string").alias("password"),
        F.lit(None).cast("string").alias("device_token"), F.lit(0).cast("bigint").alias("status"),
        F.lit(0).cast("bigint").alias("approved"), F.lit(None).cast("bigint").alias("max_distance"), F.col("seq").alias(ADDED),
    )
    return data, accounts


def update_provider_data(requests: DataFrame, providerdata: DataFrame, provideraccount: DataFrame) -> DataFrame:
    """Provider rows touched by a name or info edit, with their final values."""
    return edited_providers(requests, providerdata, provideraccount, "inner").select("id", "nama", "additional_info")


def edited_providers(requests: DataFrame, providerdata: DataFrame, provideraccount: DataFrame, how: str = "left") -> DataFrame:
    """``providerdata`` after all name and info edits ("inner": only the rows touched).

    A name edit applies only when the provider has an account; an info edit
    always applies.  ``modified_date`` is untouched.
    """
    seq = F.col("seq")
    reqs = accepted(requests, "PUT /provider/edit", "PUT /provider/info").select(
        "seq", "route", F.col("actor_id").alias("id"), body_str("nama").alias("_nama"), body_str("additional_info").alias("_info")
    )
    reqs = reqs.join(since(providerdata, "id", "_d"), F.col("id") == F.col("_d")).where(exists_at(seq, "_d"))
    reqs = reqs.join(since(provideraccount, "provider_id", "_a"), F.col("id") == F.col("_a"), "left")
    is_name = (F.col("route") == "PUT /provider/edit") & exists_at(seq, "_a")
    is_info = F.col("route") == "PUT /provider/info"
    per = reqs.where(is_name | is_info).groupBy("id").agg(
        _last(F.col("_nama"), is_name).alias("_nama"),
        F.max(is_name.cast("int")).alias("_has_name"),
        _last(F.col("_info"), is_info).alias("_info"),
        F.max(is_info.cast("int")).alias("_has_info"),
    )
    edited = {
        "nama": F.when(F.col("_has_name") == 1, F.col("_nama")).otherwise(F.col("nama")).alias("nama"),
        "additional_info": F.when(F.col("_has_info") == 1, F.col("_info")).otherwise(F.col("additional_info")).alias("additional_info"),
    }
    return providerdata.join(per, "id", how).select(*[edited.get(c, F.col(c)) for c in providerdata.columns])


ACCOUNT_WRITES = {
    "PUT /provider/approved/:id": ("approved", 1),
    "PUT /provider/disapproved/:id": ("approved", 0),
    "PUT /provider/active": ("status", 1),
    "PUT /provider/inactive": ("status", 0),
    "PUT /provider/maxdistance": ("max_distance", None),
}


ACCOUNT_COLUMNS = ("status", "approved", "max_distance")


def update_provider_account(requests: DataFrame, provideraccount: DataFrame) -> DataFrame:
    """Accounts changed by approvals, online switches and distance settings."""
    return edited_accounts(requests, provideraccount, "inner").select("id", "provider_id", *ACCOUNT_COLUMNS)


def edited_accounts(requests: DataFrame, provideraccount: DataFrame, how: str = "left") -> DataFrame:
    """``provideraccount`` after approvals, online switches and distance settings ("inner": only rows touched).

    Every account of the provider changes; each column keeps its last write.
    """
    target = F.when(F.col("route").isin("PUT /provider/approved/:id", "PUT /provider/disapproved/:id"), F.col("path_id")).otherwise(
        F.col("actor_id")
    )
    value = F.lit(None).cast("bigint")
    column = F.lit(None).cast("string")
    for route, (col, v) in ACCOUNT_WRITES.items():
        is_r = F.col("route") == route
        value = F.when(is_r, body_long("max_distance") if v is None else F.lit(v).cast("bigint")).otherwise(value)
        column = F.when(is_r, F.lit(col)).otherwise(column)
    reqs = accepted(requests, *ACCOUNT_WRITES).select("seq", target.alias("provider_id"), column.alias("_col"), value.alias("_val"))
    known = since(provideraccount, "provider_id", "_a")
    reqs = reqs.join(known, F.col("provider_id") == F.col("_a")).where(exists_at(F.col("seq"), "_a"))
    per = reqs.groupBy("provider_id").agg(
        *[_last(F.col("_val"), F.col("_col") == c).alias(f"_{c}") for c in ACCOUNT_COLUMNS],
        *[F.max((F.col("_col") == c).cast("int")).alias(f"_has_{c}") for c in ACCOUNT_COLUMNS],
    )
    edited = {c: F.when(F.col(f"_has_{c}") == 1, F.col(f"_{c}")).otherwise(F.col(c)).alias(c) for c in ACCOUNT_COLUMNS}
    return provideraccount.join(per, "provider_id", how).select(*[edited.get(c, F.col(c)) for c in provideraccount.columns])


# ---------------------------------------------------------------- prices


PRICE_VALUES = ["service_name", "service_price", "negotiable", "support_per_item", "min_order_qty"]


def _price_values() -> list[Column]:
    return [
        body_str("service_name").alias("service_name"), body_long("service_price").alias("service_price"),
        body_long("negotiable").alias("negotiable"), body_long("support_per_item").alias("support_per_item"),
        body_long("min_order_qty").alias("min_order_qty"),
    ]


def price_changes(requests: DataFrame, pricelist: DataFrame, last_id: int | None = None) -> tuple[DataFrame, DataFrame]:
    """(rows with their insert seq, edit and delete events)."""
    adds = accepted(requests, "POST /provider/price/add").select("seq", F.col("actor_id").alias("provider_id"), *_price_values())
    adds = append_ids(adds, "seq", "id", max_value(pricelist, "id") if last_id is None else last_id).withColumnRenamed("seq", "_added")
    rows = pricelist.withColumn("_added", F.lit(None).cast("bigint")).unionByName(adds.select(*pricelist.columns, "_added"))
    edits = accepted(requests, "PUT /provider/price/edit").select(
        "seq", "route", "actor_id", body_long("id").alias("target"), *_price_values()
    )
    deletes = accepted(requests, "DELETE /price/delete/:id").select(
        "seq", "route", "actor_id", F.col("path_id").alias("target"),
        *[F.lit(None).cast(t).alias(c) for c, t in zip(PRICE_VALUES, ["string", "bigint", "bigint", "bigint", "bigint"])],
    )
    return rows, edits.unionByName(deletes)


def _valid_events(rows: DataFrame, events: DataFrame, owner: str = "provider_id") -> DataFrame:
    r = rows.select(F.col("id").alias("_rid"), F.col(owner).alias("_owner"), "_added")
    hit = (events["target"] == r["_rid"]) & (events["actor_id"] == r["_owner"]) & (
        r["_added"].isNull() | (events["seq"] > r["_added"])
    )
    return events.join(r, hit)


def apply_price_changes(requests: DataFrame, pricelist: DataFrame, last_id: int | None = None) -> DataFrame:
    """The whole price list after adds, owner-only edits and deletes."""
    rows, events = price_changes(requests, pricelist, last_id)
    valid = _valid_events(rows, events)
    is_edit = F.col("route") == "PUT /provider/price/edit"
    per = valid.groupBy(F.col("_rid").alias("id")).agg(
        F.max((F.col("route") == "DELETE /price/delete/:id").cast("int")).alias("_deleted"),
        F.max(is_edit.cast("int")).alias("_edited"),
        _last(F.struct(*PRICE_VALUES), is_edit).alias("_v"),
    )
    out = rows.join(per, "id", "left").where(F.coalesce(F.col("_deleted"), F.lit(0)) == 0)
    return out.select(
        "id", "provider_id",
        *[F.when(F.col("_edited") == 1, F.col(f"_v.{c}")).otherwise(F.col(c)).alias(c) for c in PRICE_VALUES],
    )


def ignored_price_changes(requests: DataFrame, pricelist: DataFrame, last_id: int | None = None) -> DataFrame:
    """Edits and deletes that changed nothing (unknown row, other owner, too early)."""
    rows, events = price_changes(requests, pricelist, last_id)
    valid = _valid_events(rows, events).select("seq")
    return events.join(valid, "seq", "left_anti").select("seq", "route", "actor_id", F.col("target").alias("id"))


# ---------------------------------------------------------------- ratings


def add_ratings(requests: DataFrame, providerdata: DataFrame, ratings: DataFrame) -> DataFrame:
    """Outcome of every new rating: the provider must exist, one rating per pair."""
    reqs = accepted(requests, "POST /provider/rating/add").select(
        "seq", body_long("provider_id").alias("provider_id"), F.col("actor_id").alias("user_id"),
        body_long("user_rating").alias("user_rating"),
    )
    known = since(providerdata, "id", "_p")
    rated = ratings.select(F.col("provider_id").alias("_rp"), F.col("user_id").alias("_ru")).distinct().withColumn("_rated", F.lit(True))
    reqs = reqs.join(known, reqs["provider_id"] == known["_p"], "left").join(
        rated, (reqs["provider_id"] == rated["_rp"]) & (reqs["user_id"] == rated["_ru"]), "left"
    )
    reqs = reqs.withColumn("_known", exists_at(F.col("seq"), "_p"))
    live = reqs.where(F.col("_known") & F.col("_rated").isNull())
    first = live.groupBy("provider_id", "user_id").agg(F.min("seq").alias("_first"))
    reqs = reqs.join(first, ["provider_id", "user_id"], "left")
    reason = F.when(~F.col("_known"), F.lit("unknown_provider")).when(
        F.col("_rated").isNotNull() | (F.col("seq") != F.col("_first")), F.lit("already_rated")
    )
    out = reqs.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())
    ok = append_ids(out.where("accepted"), "seq", "rating_id", max_value(ratings, "id"))
    bad = out.where(~F.col("accepted")).withColumn("rating_id", F.lit(None).cast("bigint"))
    cols = ["seq", "provider_id", "user_id", "accepted", "reason", "rating_id", "user_rating"]
    return ok.select(*cols).unionByName(bad.select(*cols))


def rating_rows(ratings: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The rating table with accepted new ratings (review NULL) and insert seq."""
    new = outcomes.where("accepted").select(
        F.col("rating_id").alias("id"), "provider_id", "user_id", "user_rating",
        F.lit(None).cast("string").alias("review"), F.col("seq").alias("_added"),
    )
    return ratings.withColumn("_added", F.lit(None).cast("bigint")).unionByName(new)


def edit_ratings(requests: DataFrame, providerdata: DataFrame, ratings: DataFrame) -> DataFrame:
    """The rating table after new ratings and edits of existing pairs."""
    rows = rating_rows(ratings, add_ratings(requests, providerdata, ratings))
    edits = accepted(requests, "PUT /provider/rating/edit").select(
        "seq", F.col("actor_id").alias("_u"), body_long("provider_id").alias("_p"), body_long("user_rating").alias("_val")
    )
    hit = (rows["user_id"] == edits["_u"]) & (rows["provider_id"] == edits["_p"]) & (
        rows["_added"].isNull() | (edits["seq"] > rows["_added"])
    )
    per = rows.select("id", "user_id", "provider_id", "_added").join(edits, hit).groupBy("id").agg(
        F.max_by("_val", "seq").alias("_val")
    )
    return rows.join(per, "id", "left").select(
        "id", "provider_id", "user_id", F.coalesce("_val", "user_rating").alias("user_rating"), "review"
    )


def rejected_rating_edits(requests: DataFrame, providerdata: DataFrame, ratings: DataFrame) -> DataFrame:
    """Rating edits with no rating of that pair existing at that point."""
    rows = rating_rows(ratings, add_ratings(requests, providerdata, ratings))
    edits = accepted(requests, "PUT /provider/rating/edit").select(
        "seq", F.col("actor_id").alias("_u"), body_long("provider_id").alias("_p")
    )
    hit = (rows["user_id"] == edits["_u"]) & (rows["provider_id"] == edits["_p"]) & (
        rows["_added"].isNull() | (edits["seq"] > rows["_added"])
    )
    return edits.join(rows, hit, "left_anti").select("seq", F.col("_u").alias("user_id"), F.col("_p").alias("provider_id"))


# ---------------------------------------------------------------- customers


def register_users(requests: DataFrame, useraccount: DataFrame) -> DataFrame:
    """Outcome per sign-up: created, email_taken (email route) or signin (social).

    Emails compare exactly.  Created accounts get ``max(id) + rank``.
    Extra columns carry the new account's fields.
    """
    reqs = accepted(requests, "POST /user/signup/email", "POST /user/auth/social").select(
        "seq", "ts", "route", body_str("email").alias("email"), body_str("password").alias("password"),
        body_str("auth_mode").alias("auth_mode"), body_str("device_token").alias("device_token"),
    )
    existing = useraccount.where(F.col("email").isNotNull()).groupBy("email").agg(
        F.count(F.lit(1)).alias("_n"), F.min("id").alias("_eid")
    )
    reqs = reqs.join(existing, "email", "left")
    fresh = reqs.where(F.col("_n").isNull())
    first = fresh.groupBy("email").agg(F.min("seq").alias("_first"))
    created = append_ids(
        fresh.join(first, "email").where(F.col("seq") == F.col("_first")).select("seq"), "seq", "_new_id", max_value(useraccount, "id")
    )
    by_email = fresh.join(first, "email").where(F.col("seq") == F.col("_first")).select("email", "seq").join(created, "seq").select(
        "email", "_new_id", F.col("seq").alias("_created_seq")
    )
    reqs = reqs.join(by_email, "email", "left")
    is_created = F.col("_created_seq").isNotNull() & (F.col("seq") == F.col("_created_seq"))
    other = F.when(F.col("route") == "POST /user/signup/email", F.lit("email_taken")).otherwise(F.lit("signin"))
    outcome = F.when(is_created, F.lit("created")).otherwise(other)
    user_id = F.when(F.col("_new_id").isNotNull(), F.col("_new_id")).when(F.col("_n") == 1, F.col("_eid"))
    return reqs.select(
        "seq", "email", outcome.alias("outcome"), user_id.cast("bigint").alias("user_id"),
        "ts", "password", "auth_mode", "device_token",
    )


def registered_user_rows(outcomes: DataFrame) -> DataFrame:
    """``useraccount`` rows of created accounts (join date one day after sign-up)."""
    return outcomes.where(F.col("outcome") == "created").select(
        F.col("user_id").alias("id"), "email", "password", "auth_mode", "device_token",
        (F.col("ts") + F.lit(86400)).alias("join_date"), F.col("seq").alias(ADDED),
    )


PROFILE_FIELDS = ["full_name", "address", "city", "dob", "phone_number", "gender"]


def upsert_user_profiles(requests: DataFrame, userprofile: DataFrame) -> DataFrame:
    """The whole profile table after inserts and full overwrites (last wins)."""
    reqs = accepted(requests, "PUT /user/profile/update").select(
        "seq", F.col("actor_id").alias("user_id"), *[body_str(c).alias(c) for c in PROFILE_FIELDS]
    )
    last = reqs.groupBy("user_id").agg(F.max_by(F.struct(*PROFILE_FIELDS), "seq").alias("_p")).select(
        "user_id", *[F.col(f"_p.{c}").alias(c) for c in PROFILE_FIELDS]
    )
    return userprofile.join(last.select("user_id"), "user_id", "left_anti").unionByName(last)


# ---------------------------------------------------------------- positions


def location_pings(requests: DataFrame) -> DataFrame:
    return accepted(requests, "POST /provider/mylocation").select(
        "seq", "ts", F.col("actor_id").alias("provider_id"),
        body_double("latitude").alias("latitude"), body_double("longitude").alias("longitude"),
    )


def apply_location_pings(requests: DataFrame, location: DataFrame) -> DataFrame:
    """The location table: known providers' rows all moved to their last ping,
    new providers inserted at their first ping's rank."""
    last = location_pings(requests).groupBy("provider_id").agg(
        F.max_by(F.struct("latitude", "longitude"), "seq").alias("_p"), F.min("seq").alias("_first")
    )
    known = location.select("provider_id").distinct()
    moved = location.join(last, "provider_id", "left").select(
        "id", "provider_id",
        F.when(F.col("_p").isNotNull(), F.col("_p.latitude")).otherwise(F.col("latitude")).alias("latitude"),
        F.when(F.col("_p").isNotNull(), F.col("_p.longitude")).otherwise(F.col("longitude")).alias("longitude"),
    )
    fresh = last.join(known, "provider_id", "left_anti")
    inserted = append_ids(fresh, "_first", "id", max_value(location, "id")).select(
        "id", "provider_id", F.col("_p.latitude").alias("latitude"), F.col("_p.longitude").alias("longitude")
    )
    return moved.unionByName(inserted)


def tracking_requests(requests: DataFrame) -> DataFrame:
    return accepted(requests, "PUT /order/tracking").select(
        "seq", body_long("id").alias("id"), body_long("order_id").alias("order_id"),
        body_double("latitude").alias("latitude"), body_double("longitude").alias("longitude"),
    )


def tracking_pings(requests: DataFrame, ordervendor: DataFrame) -> DataFrame:
    """Tracking requests that match a tracking row (id = order_id = an order placed before)."""
    reqs = tracking_requests(requests)
    known = reqs.where(F.col("id") == F.col("order_id")).join(since(ordervendor, "id", "_o"), F.col("id") == F.col("_o"))
    return known.where(exists_at(F.col("seq"), "_o")).select(*reqs.columns)


def apply_tracking_pings(requests: DataFrame, ordervendor: DataFrame) -> DataFrame:
    """Tracking rows changed at least once, at their last applied position."""
    return (
        tracking_pings(requests, ordervendor)
        .groupBy("id", "order_id")
        .agg(F.max_by(F.struct("latitude", "longitude"), "seq").alias("_p"), F.count(F.lit(1)).alias("updates"))
        .select("id", "order_id", F.col("_p.latitude").alias("latitude"), F.col("_p.longitude").alias("longitude"), "updates")
    )
