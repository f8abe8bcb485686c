"""Nested documents: provider pages, provider images and order details.

Each child table is aggregated per parent on its own (``collect_list`` of
structs, sorted by child id) before it is joined to the parent rows, so a
provider's gallery and price list never multiply each other.  Missing
children give ``[]``, never NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapak.functions.values import STATUS_CANCELLED, blank_default

GALLERY_T = "array<struct<id:bigint,provider_id:bigint,image:string>>"
PRICE_T = (
    "array<struct<id:bigint,provider_id:bigint,service_name:string,service_price:bigint,"
    "negotiable:bigint,support_per_item:bigint,min_order_qty:bigint>>"
)
JOURNEY_T = "array<struct<id:bigint,status:bigint,date:bigint,jenis_jasa:string,is_canceled:boolean,canceled_by:int,message:string>>"
ITEMS_T = "array<struct<jasa_id:bigint,service_name:string,service_price:bigint,qty:bigint,modified_date:bigint>>"


def _children(df: DataFrame, key: str, fields: list[str], name: str) -> DataFrame:
    """Per ``key``: the rows as structs, sorted by their first field (the id)."""
    return df.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_key")).agg(
        F.array_sort(F.collect_list(F.struct(*fields))).alias(name)
    )


def _images(images: DataFrame) -> DataFrame:
    """The image row per provider (the image table has one per provider)."""
    return images.select(F.col("provider_id").alias("_key"), F.col("profile_pict").alias("_pict"), F.col("profile_bg").alias("_bg"))


def provider_profile(
    providerdata: DataFrame, kategorijasa: DataFrame, provideraccount: DataFrame, location: DataFrame,
    pricelist: DataFrame, gallery: DataFrame, images: DataFrame, ratings_per_provider: DataFrame, activity: DataFrame,
) -> DataFrame:
    """Public provider page per (provider, account) with a known category."""
    k = kategorijasa.select(F.col("id").alias("jasa_id"), F.col("jenis").alias("jenis_jasa"))
    acc = provideraccount.select(F.col("provider_id").alias("id"), "status", "max_distance", "approved")
    loc = location.groupBy(F.col("provider_id").alias("_key")).agg(
        F.count(F.lit(1)).alias("_n"), F.first("latitude").alias("_lat"), F.first("longitude").alias("_lon")
    )
    gal = _children(gallery, "provider_id", ["id", "provider_id", "image"], "gallery")
    price = _children(
        pricelist, "provider_id",
        ["id", "provider_id", "service_name", "service_price", "negotiable", "support_per_item", "min_order_qty"], "price",
    )
    rt = ratings_per_provider.select(F.col("provider_id").alias("_key"), F.col("rating").alias("_rating"))
    act = activity.select(F.col("provider_id").alias("_key"), "job_que", "rate_review")
    base = providerdata.join(k, "jasa_id").join(acc, "id")

    def left(df: DataFrame, other: DataFrame) -> DataFrame:
        return df.join(other, df["id"] == other["_key"], "left").drop("_key")

    rows = left(left(left(left(left(left(base, loc), gal), price), _images(images)), rt), act)
    one_loc = (F.col("_n") == 1) & F.col("_lat").isNotNull() & F.col("_lon").isNotNull()
    location_col = F.struct(
        F.when(one_loc, F.col("_lat")).otherwise(F.lit(0.0)).alias("latitude"),
        F.when(one_loc, F.col("_lon")).otherwise(F.lit(0.0)).alias("longitude"),
    )
    return rows.select(
        "id", "nama", "alamat", "jasa_id", "jenis_jasa",
        F.coalesce("additional_info", F.lit("")).alias("additional_info"),
        location_col.alias("location"),
        blank_default(F.col("_pict")).alias("profile_pict"),
        blank_default(F.col("_bg")).alias("profile_bg"),
        F.coalesce("gallery", F.array().cast(GALLERY_T)).alias("gallery"),
        F.coalesce("price", F.array().cast(PRICE_T)).alias("price"),
        F.coalesce("job_que", F.lit(0)).cast("bigint").alias("job_que"),
        F.coalesce("rate_review", F.lit(0)).cast("bigint").alias("rate_review"),
        F.coalesce("_rating", F.lit(0.0)).alias("rating"),
        "status", "email", "max_distance", "dokumen", "phone_number", "approved",
    )


def provider_self_info(providerdata: DataFrame, kategorijasa: DataFrame, gallery: DataFrame, images: DataFrame) -> DataFrame:
    """The provider's own page: contact details, info, images and gallery."""
    k = kategorijasa.select(F.col("id").alias("jasa_id"), F.col("jenis").alias("jenis_jasa"))
    gal = _children(gallery, "provider_id", ["id", "provider_id", "image"], "gallery")
    base = providerdata.join(k, "jasa_id")
    rows = base.join(gal, base["id"] == gal["_key"], "left").drop("_key")
    im = _images(images)
    rows = rows.join(im, rows["id"] == im["_key"], "left").drop("_key")
    return rows.select(
        "id", "nama", "alamat", "jasa_id", "jenis_jasa", F.coalesce("additional_info", F.lit("")).alias("additional_info"),
        "email", "phone_number", blank_default(F.col("_pict")).alias("profile_pict"),
        blank_default(F.col("_bg")).alias("profile_bg"), F.coalesce("gallery", F.array().cast(GALLERY_T)).alias("gallery"),
    )


def provider_images(providerdata: DataFrame, gallery: DataFrame, images: DataFrame) -> DataFrame:
    """Per provider: picture, background and gallery images, blanks for missing."""
    gal = gallery.where(F.col("provider_id").isNotNull()).groupBy(F.col("provider_id").alias("_key")).agg(
        F.array_sort(F.collect_list(F.struct("id", F.coalesce("image", F.lit("")).alias("image")))).alias("_g")
    )
    p = providerdata.select(F.col("id").alias("provider_id"))
    rows = p.join(gal, p["provider_id"] == gal["_key"], "left").drop("_key")
    im = _images(images)
    rows = rows.join(im, rows["provider_id"] == im["_key"], "left").drop("_key")
    return rows.select(
        "provider_id", blank_default(F.col("_pict")).alias("image_profile"), blank_default(F.col("_bg")).alias("image_bg"),
        F.coalesce(F.transform("_g", lambda e: e["image"]), F.array().cast("array<string>")).alias("image_galleries"),
    )


def user_order_detail(
    orders: DataFrame, providerdata: DataFrame, timeline: DataFrame, lines: DataFrame, images: DataFrame
) -> DataFrame:
    """Customer's order detail: provider header, timeline and items per order."""
    p = providerdata.select(
        F.col("id").alias("provider_id"), F.col("nama").alias("provider_name"), F.col("alamat").alias("provider_address"),
        F.col("jasa_id").alias("provider_type"), "phone_number",
    )
    bg = _images(images).select(F.col("_key").alias("provider_id"), F.col("_bg").alias("provider_bg_images"))
    journey = timeline.groupBy(F.col("order_id").alias("_key")).agg(
        F.array_sort(
            F.collect_list(F.struct("id", "canceled_by", "status", "date", "jenis_jasa", "is_canceled", "message"))
        ).alias("_j")
    )
    items = lines.where(F.col("order_id").isNotNull()).groupBy(F.col("order_id").alias("_key")).agg(
        F.array_sort(F.collect_list(F.struct("id", "jasa_id", "service_name", "service_price", "qty", "modified_date"))).alias("_i")
    )
    o = orders.select(F.col("id").alias("order_id"), "provider_id")
    rows = o.join(p, "provider_id").join(bg, "provider_id", "left")
    rows = rows.join(journey, rows["order_id"] == journey["_key"], "left").drop("_key")
    rows = rows.join(items, rows["order_id"] == items["_key"], "left").drop("_key")
    j = F.transform(
        "_j",
        lambda e: F.struct(
            e["id"].alias("id"), e["status"].alias("status"), e["date"].alias("date"), e["jenis_jasa"].alias("jenis_jasa"),
            e["is_canceled"].alias("is_canceled"), e["canceled_by"].alias("canceled_by"), e["message"].alias("message"),
        ),
    )
    it = F.transform(
        "_i",
        lambda e: F.struct(
            e["jasa_id"].alias("jasa_id"), e["service_name"].alias("service_name"), e["service_price"].alias("service_price"),
            e["qty"].alias("qty"), e["modified_date"].alias("modified_date"),
        ),
    )
    return rows.select(
        "order_id", "provider_id", "provider_name", "provider_address", "provider_type", "phone_number", "provider_bg_images",
        F.coalesce(j, F.array().cast(JOURNEY_T)).alias("journey"), F.coalesce(it, F.array().cast(ITEMS_T)).alias("items"),
    )


def rows_by_provider(rows: DataFrame, name: str) -> DataFrame:
    """All rows of each provider with every column as stored, ordered by id, as the array ``name``."""
    return _children(rows, "provider_id", rows.columns, name).withColumnRenamed("_key", "provider_id")


def provider_order_detail(history: DataFrame, lines: DataFrame, cancels: DataFrame) -> DataFrame:
    """Provider's order detail: an order of its history (one row each) with its cancellation and items.

    Only a cancelled order tells who cancelled it: the order's first cancel.
    """
    fields = ["jasa_id", "service_name", "service_price", "qty", "modified_date"]
    items = _children(lines, "order_id", ["id", *fields], "_items").withColumnRenamed("_key", "order_id")
    first = cancels.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(F.min_by(F.struct("canceled_by", "message"), "id").alias("_c"))
    rows = history.withColumnRenamed("id", "order_id").join(items, "order_id", "left").join(first, "order_id", "left")
    cancelled = F.coalesce(F.col("status") == STATUS_CANCELLED, F.lit(False))
    listed = F.transform("_items", lambda e: F.struct(*(e[f].alias(f) for f in fields)))
    return rows.select(
        "order_id", "provider_id", "destination", "latitude", "longitude", "order_date", "customer_id", "customer_name",
        "customer_domisili", "jasa_id", "jasa_name", "price", "status", "complete_date", cancelled.alias("is_canceled"),
        F.when(cancelled, F.coalesce("_c.canceled_by", F.lit(0))).otherwise(0).cast("int").alias("canceled_by"),
        F.when(cancelled, F.coalesce("_c.message", F.lit(""))).otherwise("").alias("message"),
        "phone_number", "destination_desc", "notes", F.coalesce(listed, F.array().cast(ITEMS_T)).alias("items"),
    )
