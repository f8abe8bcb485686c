"""Provider and customer reference data: price ranges, ratings, cards, lists.

Aggregates are computed per provider *before* they are joined to the
provider rows, so that a provider with many prices or ratings never fans
out the join (partial + final hash aggregation, one shuffle each).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapak.functions.text import strip_space
from lapak.functions.values import zero_default


def list_categories(kategorijasa: DataFrame) -> DataFrame:
    """Every category with id and name exactly as stored."""
    return kategorijasa.select("id", "jenis")


def price_range(pricelist: DataFrame) -> DataFrame:
    """Lowest and highest non-NULL price and the row count per provider."""
    return (
        pricelist.where(F.col("provider_id").isNotNull())
        .groupBy("provider_id")
        .agg(
            F.min("service_price").alias("min_price"),
            F.max("service_price").alias("max_price"),
            F.count(F.lit(1)).alias("price_rows"),
        )
    )


def provider_rating(ratings: DataFrame) -> DataFrame:
    """Sum of ratings divided by the number of rating rows, per provider.

    NULL ratings count in the divisor (this is not ``avg``); the rating is
    NULL when every rating of the provider is NULL.
    """
    return (
        ratings.where(F.col("provider_id").isNotNull())
        .groupBy("provider_id")
        .agg(F.sum("user_rating").alias("_sum"), F.count(F.lit(1)).alias("rating_rows"))
        .select("provider_id", (F.col("_sum").cast("double") / F.col("rating_rows")).alias("rating"), "rating_rows")
    )


def provider_cards(
    providerdata: DataFrame,
    location: DataFrame,
    account: DataFrame,
    pricelist: DataFrame,
    ratings: DataFrame,
    keep_keys: bool = False,
) -> DataFrame:
    """Searchable card per (provider, location row, account row).

    Inner joins to location and account (two of either multiply rows),
    price range and rating left-joined with 0 defaults.  No category join,
    and nothing is filtered on approval, online status or coordinates.
    With ``keep_keys`` the location and account ids are kept as
    ``_location_id`` and ``_account_id`` for later joins.
    """
    p = providerdata.select("id", "nama", "jasa_id")
    loc = location.select(
        F.col("id").alias("_location_id"), F.col("provider_id").alias("id"), "latitude", "longitude"
    )
    acc = account.select(F.col("id").alias("_account_id"), F.col("provider_id").alias("id"), "status")
    pr = price_range(pricelist).select(F.col("provider_id").alias("id"), "min_price", "max_price")
    rt = provider_rating(ratings).select(F.col("provider_id").alias("id"), "rating")
    cards = (
        p.join(loc, "id")
        .join(acc, "id")
        .join(pr, "id", "left")
        .join(rt, "id", "left")
        .select(
            "id",
            "nama",
            "jasa_id",
            "latitude",
            "longitude",
            zero_default(F.col("min_price")).cast("bigint").alias("min_price"),
            zero_default(F.col("max_price")).cast("bigint").alias("max_price"),
            F.coalesce(F.col("rating"), F.lit(0.0)).alias("rating"),
            "status",
            "_location_id",
            "_account_id",
        )
    )
    return cards if keep_keys else cards.drop("_location_id", "_account_id")


def provider_directory(providerdata: DataFrame, account: DataFrame, kategorijasa: DataFrame) -> DataFrame:
    """Provider x account x category with the admin-list state.

    ``state`` is 'new' (approved = 0), 'offline' (approved = 1, status = 0),
    'online' (approved = 1, status = 1), else NULL.
    """
    acc = account.select(F.col("provider_id").alias("id"), "approved", "status")
    cat = kategorijasa.select(F.col("id").alias("jasa_id"), F.col("jenis").alias("jenis_jasa"))
    state = (
        F.when(F.col("approved") == 0, F.lit("new"))
        .when((F.col("approved") == 1) & (F.col("status") == 0), F.lit("offline"))
        .when((F.col("approved") == 1) & (F.col("status") == 1), F.lit("online"))
    )
    return (
        providerdata.join(acc, "id")
        .join(cat, "jasa_id")
        .select(
            "id", "nama", "email", "phone_number", "jasa_id", "jenis_jasa", "alamat", "provinsi",
            "kabupaten", "kelurahan", "approved", "status", "join_date", "dokumen", state.alias("state"),
        )
    )


def providers_by_state(directory: DataFrame, state: str) -> DataFrame:
    """One admin list: 'new', 'offline' or 'online'."""
    return directory.where(F.col("state") == state)


def user_profiles(useraccount: DataFrame, userprofile: DataFrame) -> DataFrame:
    """Profile of every customer account; blanks when there is none."""
    prof = userprofile.select(F.col("user_id").alias("_uid"), "*")
    joined = useraccount.select(F.col("id").alias("requested_id")).join(
        prof, F.col("requested_id") == F.col("_uid"), "left"
    )
    has = F.col("_uid").isNotNull()

    def blank(c: str):
        return F.when(has, F.col(c)).otherwise(F.lit(""))

    return joined.select(
        "requested_id",
        F.when(has, F.col("user_id")).otherwise(F.lit(0)).cast("bigint").alias("user_id"),
        blank("full_name").alias("full_name"),
        blank("address").alias("address"),
        blank("city").alias("city"),
        blank("dob").alias("dob"),
        blank("phone_number").alias("phone_number"),
        F.coalesce(F.col("gender"), F.lit("")).alias("gender"),
    )


def duplicate_provider_registrations(providerdata: DataFrame) -> DataFrame:
    """Providers registered more than once under one e-mail (trimmed, lower case)."""
    key = F.lower(strip_space(F.col("email")))
    return (
        providerdata.where(F.col("email").isNotNull())
        .withColumn("email_key", key)
        .where(F.col("email_key") != "")
        .groupBy("email_key")
        .agg(
            F.count(F.lit(1)).alias("providers"),
            F.array_sort(F.collect_list("id")).alias("ids"),
            F.array_sort(F.collect_set("nama")).alias("names"),
        )
        .where(F.col("providers") >= 2)
    )


def rating_once_violations(ratings: DataFrame) -> DataFrame:
    """(provider, user) pairs rated more than once, with the id the rule keeps."""
    return (
        ratings.where(F.col("provider_id").isNotNull() & F.col("user_id").isNotNull())
        .groupBy("provider_id", "user_id")
        .agg(F.count(F.lit(1)).alias("ratings"), F.min("id").alias("first_id"), F.array_sort(F.collect_list("id")).alias("_ids"))
        .where(F.col("ratings") >= 2)
        .select("provider_id", "user_id", "ratings", "first_id", F.slice("_ids", 2, F.size("_ids")).alias("other_ids"))
    )


# Reference SQL (DuckDB) restating the operators above over the stored tables.

PRICE_RANGE_SQL = """
SELECT provider_id, MIN(service_price) AS min_price, MAX(service_price) AS max_price, COUNT(*) AS price_rows
FROM providerpricelist WHERE provider_id IS NOT NULL GROUP BY provider_id
"""

PROVIDER_RATING_SQL = """
SELECT provider_id, SUM(user_rating)::DOUBLE / COUNT(*) AS rating, COUNT(*) AS rating_rows
FROM providerrating WHERE provider_id IS NOT NULL GROUP BY provider_id
"""

PROVIDER_CARDS_SQL = """
WITH pr AS (SELECT provider_id, MIN(service_price) mn, MAX(service_price) mx FROM providerpricelist
            WHERE provider_id IS NOT NULL GROUP BY 1),
     rt AS (SELECT provider_id, SUM(user_rating)::DOUBLE / COUNT(*) r FROM providerrating
            WHERE provider_id IS NOT NULL GROUP BY 1)
SELECT p.id, p.nama, p.jasa_id, l.latitude, l.longitude, COALESCE(pr.mn, 0) AS min_price,
       COALESCE(pr.mx, 0) AS max_price, COALESCE(rt.r, 0.0) AS rating, a.status
FROM providerdata p
JOIN providerlocation l ON l.provider_id = p.id
JOIN provideraccount a ON a.provider_id = p.id
LEFT JOIN pr ON pr.provider_id = p.id
LEFT JOIN rt ON rt.provider_id = p.id
"""

NEAR_ORIGIN_SQL = """
WITH cards AS (""" + PROVIDER_CARDS_SQL + """),
d AS (
  SELECT c.*, k.jenis AS jenis_jasa,
         2 * 6378168 * asin(sqrt(least(1.0,
           pow(sin(radians(c.latitude - (-6.2)) / 2), 2)
           + cos(radians(-6.2)) * cos(radians(c.latitude)) * pow(sin(radians(c.longitude - 106.8) / 2), 2)))) AS distance
  FROM cards c JOIN kategorijasa k ON k.id = c.jasa_id)
SELECT CAST(row_number() OVER (ORDER BY distance, id, nama, jasa_id, jenis_jasa, latitude, longitude,
                               min_price, max_price, rating, status) AS INTEGER) AS rank,
       id, nama, jasa_id, jenis_jasa, latitude, longitude, distance, min_price, max_price, rating, status
FROM d WHERE distance <= 2000
"""

PROVIDER_DIRECTORY_SQL = """
SELECT p.id, p.nama, p.email, p.phone_number, p.jasa_id, k.jenis AS jenis_jasa, p.alamat, p.provinsi,
       p.kabupaten, p.kelurahan, a.approved, a.status, p.join_date, p.dokumen,
       CASE WHEN a.approved = 0 THEN 'new'
            WHEN a.approved = 1 AND a.status = 0 THEN 'offline'
            WHEN a.approved = 1 AND a.status = 1 THEN 'online' END AS state
FROM providerdata p JOIN provideraccount a ON a.provider_id = p.id JOIN kategorijasa k ON k.id = p.jasa_id
"""

USER_PROFILES_SQL = """
SELECT a.id AS requested_id, COALESCE(u.user_id, 0) AS user_id,
       CASE WHEN u.user_id IS NULL THEN '' ELSE u.full_name END AS full_name,
       CASE WHEN u.user_id IS NULL THEN '' ELSE u.address END AS address,
       CASE WHEN u.user_id IS NULL THEN '' ELSE u.city END AS city,
       CASE WHEN u.user_id IS NULL THEN '' ELSE u.dob END AS dob,
       CASE WHEN u.user_id IS NULL THEN '' ELSE u.phone_number END AS phone_number,
       COALESCE(u.gender, '') AS gender
FROM useraccount a LEFT JOIN userprofile u ON u.user_id = a.id
"""

LIST_CATEGORIES_SQL = "SELECT id, jenis FROM kategorijasa"

DUPLICATE_REGISTRATIONS_SQL = """
SELECT lower(regexp_replace(email, '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g')) AS email_key, COUNT(*) AS providers, list_sort(list(id)) AS ids,
       list_sort(list(DISTINCT nama) FILTER (WHERE nama IS NOT NULL)) AS names
FROM providerdata WHERE email IS NOT NULL AND regexp_replace(email, '[\\s\\p{Z}]+', '', 'g') <> ''
GROUP BY 1 HAVING COUNT(*) >= 2
"""

RATING_ONCE_VIOLATIONS_SQL = """
SELECT provider_id, user_id, COUNT(*) AS ratings, MIN(id) AS first_id, list_sort(list(id))[2:] AS other_ids
FROM providerrating WHERE provider_id IS NOT NULL AND user_id IS NOT NULL
GROUP BY 1, 2 HAVING COUNT(*) >= 2
"""
