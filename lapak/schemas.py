"""Fixed schemas of the marketplace tables and of the raw request log.

Column names and types follow the marketplace database exactly, so that a
dump of it loads unchanged.  Times are Unix seconds (BIGINT), coordinates
are degrees (DOUBLE).
"""

from __future__ import annotations

from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

_TYPES = {"BIGINT": LongType(), "INT": IntegerType(), "DOUBLE": DoubleType(), "STRING": StringType()}


def _ddl(text: str) -> StructType:
    """Schema from a flat ``name TYPE, ...`` column list (no session needed)."""
    fields = []
    for part in text.split(","):
        name, type_name = part.split()
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)


TABLE_DDL: dict[str, str] = {
    "kategorijasa": "id BIGINT, jenis STRING",
    "providerdata": (
        "id BIGINT, nama STRING, email STRING, phone_number STRING, jasa_id BIGINT, "
        "alamat STRING, provinsi STRING, kabupaten STRING, kelurahan STRING, kode_pos STRING, "
        "dokumen STRING, join_date BIGINT, modified_date BIGINT, additional_info STRING"
    ),
    "provideraccount": (
        "id BIGINT, provider_id BIGINT, email STRING, password STRING, device_token STRING, "
        "status BIGINT, approved BIGINT, max_distance BIGINT"
    ),
    "providerlocation": "id BIGINT, provider_id BIGINT, latitude DOUBLE, longitude DOUBLE",
    "providerpricelist": (
        "id BIGINT, provider_id BIGINT, service_name STRING, service_price BIGINT, "
        "negotiable BIGINT, support_per_item BIGINT, min_order_qty BIGINT"
    ),
    "providerrating": "id BIGINT, provider_id BIGINT, user_id BIGINT, user_rating BIGINT, review STRING",
    "providergallery": "id BIGINT, provider_id BIGINT, image STRING",
    "providerprofileimage": "id BIGINT, provider_id BIGINT, profile_pict STRING, profile_bg STRING",
    "useraccount": (
        "id BIGINT, email STRING, password STRING, auth_mode STRING, device_token STRING, join_date BIGINT"
    ),
    "userprofile": (
        "user_id BIGINT, full_name STRING, address STRING, city STRING, dob STRING, "
        "phone_number STRING, gender STRING"
    ),
    "ordervendor": (
        "id BIGINT, provider_id BIGINT, user_id BIGINT, destination STRING, destination_lat DOUBLE, "
        "destination_long DOUBLE, destination_desc STRING, notes STRING, payment_method INT, order_date BIGINT"
    ),
    "ordervendordetail": (
        "id BIGINT, order_id BIGINT, jasa_id BIGINT, service_name STRING, service_price BIGINT, "
        "qty BIGINT, modified_date BIGINT"
    ),
    "ordervendorjourney": "id BIGINT, order_id BIGINT, status BIGINT, date BIGINT, message STRING",
    "ordervendortracking": "id BIGINT, order_id BIGINT, latitude DOUBLE, longitude DOUBLE",
    "ordercancel": "id BIGINT, journey_id BIGINT, order_id BIGINT, canceled_by INT, message STRING",
    "authtoken": "id BIGINT, user_id BIGINT, auth_token STRING, expired_date BIGINT",
    "authtokenprovider": "id BIGINT, provider_id BIGINT, auth_token STRING, expired_date BIGINT",
    "promo": (
        "id BIGINT, title STRING, promo_image STRING, start_date BIGINT, end_date BIGINT, "
        "position INT, active INT, target STRING"
    ),
}

#: The eighteen marketplace tables, in a stable order.
MARKETPLACE_TABLES: tuple[str, ...] = tuple(TABLE_DDL)

#: The eleven tables delivered as snapshots; the other seven start empty.
SNAPSHOT_TABLES: tuple[str, ...] = (
    "kategorijasa",
    "providerdata",
    "provideraccount",
    "providerlocation",
    "providerpricelist",
    "providerrating",
    "useraccount",
    "userprofile",
    "ordervendor",
    "ordervendordetail",
    "ordervendorjourney",
)

#: Raw request log: one row per delivered request (a redelivery repeats a row).
APIREQUEST_DDL = (
    "seq BIGINT, ts BIGINT, method STRING, path STRING, query STRING, authorization STRING, "
    "user_id BIGINT, provider_id BIGINT, body STRING"
)

SCHEMAS: dict[str, StructType] = {name: _ddl(ddl) for name, ddl in TABLE_DDL.items()}
SCHEMAS["apirequest"] = _ddl(APIREQUEST_DDL)
#: Sessions in force at the start of the log.
SCHEMAS["usersession"] = SCHEMAS["authtoken"]
SCHEMAS["providersession"] = SCHEMAS["authtokenprovider"]


def schema(name: str) -> StructType:
    """Schema of a marketplace table or of ``apirequest``."""
    return SCHEMAS[name]


def key_column(name: str) -> str:
    """First column of a table: its key."""
    return SCHEMAS[name].fields[0].name
