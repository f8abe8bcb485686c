"""Parsing and validating the raw request log.

The request log holds one row per delivered HTTP request of the marketplace
API (``/api/v1/...``).  A request delivered twice appears twice with the
same ``seq``; such rows are identical and count once.

``parsed_requests`` turns the log into one typed row per request:

* ``route`` - method, a space and the path without ``/api/v1``, with a
  declared path parameter replaced by ``:id``;
* ``path_id`` - that parameter as a BIGINT, else NULL;
* ``actor_role`` / ``actor_id`` - the customer or provider the gateway
  resolved from the token, for routes behind a token check;
* ``reason`` - why a request is rejected: ``unauthenticated``,
  ``bad_path_id`` or ``malformed_body``; ``accepted`` when there is none;
* ``v`` - the body parsed as a VARIANT, for typed field access.

Body validation is strict in the way the API's JSON binding is: a known
field must have the right JSON type (a number sent as a string is
malformed); unknown fields are ignored, absent or null ones read as 0 or ''.
Everything runs as native expressions (``try_parse_json``,
``schema_of_variant``, ``variant_get``), inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INT, FLOAT, STR, ITEMS = "int", "float", "str", "items"

# JSON fields each request body binds to, with their types.
USER_ACCOUNT = {"id": INT, "email": STR, "password": STR, "auth_mode": STR, "device_token": STR, "join_date": INT}
PROVIDER_DATA = {
    "id": INT, "nama": STR, "email": STR, "phone_number": STR, "jasa_id": INT, "alamat": STR,
    "provinsi": STR, "kabupaten": STR, "kelurahan": STR, "kode_pos": STR, "dokumen": STR,
    "join_date": INT, "modified_date": INT, "additional_info": STR,
}
PROVIDER_ACCOUNT = {
    "id": INT, "provider_id": INT, "email": STR, "password": STR, "device_token": STR,
    "status": INT, "approved": INT, "max_distance": INT,
}
CATEGORY = {"id": INT, "jenis": STR}
PROMO = {
    "id": INT, "title": STR, "promo_image": STR, "start_date": INT, "end_date": INT,
    "position": INT, "active": INT, "target": STR,
}
SEARCH = {"keyword": STR, "latitude": FLOAT, "longitude": FLOAT}
RATING = {"id": INT, "provider_id": INT, "user_id": INT, "user_rating": INT, "review": STR}
ORDER_ITEM = {"jasa_id": INT, "service_name": STR, "service_price": INT, "qty": INT, "modified_date": INT}
NEW_ORDER = {
    "provider_id": INT, "destination": STR, "destination_lat": FLOAT, "destination_long": FLOAT,
    "destination_desc": STR, "notes": STR, "payment_method": INT, "data": ITEMS,
}
USER_PROFILE = {
    "user_id": INT, "full_name": STR, "address": STR, "city": STR, "dob": STR, "phone_number": STR, "gender": STR,
}
CANCEL = {"id": INT, "journey_id": INT, "order_id": INT, "canceled_by": INT, "message": STR}
JOURNEY = {"id": INT, "order_id": INT, "status": INT, "date": INT, "message": STR}
LOCATION = {"id": INT, "provider_id": INT, "latitude": FLOAT, "longitude": FLOAT}
PRICE = {
    "id": INT, "provider_id": INT, "service_name": STR, "service_price": INT, "negotiable": INT,
    "support_per_item": INT, "min_order_qty": INT,
}
GALLERY = {"id": INT, "provider_id": INT, "image": STR}
PROFILE_IMAGE = {"id": INT, "provider_id": INT, "profile_pict": STR, "profile_bg": STR}
TRACKING = {"id": INT, "order_id": INT, "latitude": FLOAT, "longitude": FLOAT}
PROVIDER_INFO = {
    "id": INT, "nama": STR, "alamat": STR, "jasa_id": INT, "jenis_jasa": STR, "additional_info": STR,
    "email": STR, "phone_number": STR, "status": INT, "max_distance": INT, "dokumen": STR, "approved": INT,
}

PUBLIC, USER, PROVIDER = None, "user", "provider"

# The API's routes: (method, path, token check, body fields or None).
ROUTES: list[tuple[str, str, str | None, dict | None]] = [
    ("POST", "/user/signin/email", PUBLIC, USER_ACCOUNT),
    ("POST", "/user/signup/email", PUBLIC, USER_ACCOUNT),
    ("POST", "/user/auth/social", PUBLIC, USER_ACCOUNT),
    ("POST", "/provider/create", PUBLIC, PROVIDER_DATA),
    ("POST", "/provider/signin", PUBLIC, PROVIDER_ACCOUNT),
    ("POST", "/jasa/create", PUBLIC, CATEGORY),
    ("GET", "/jasa/list", PUBLIC, None),
    ("POST", "/promo/create", PUBLIC, PROMO),
    ("GET", "/providers/new", PUBLIC, None),
    ("GET", "/providers/offline", PUBLIC, None),
    ("GET", "/providers/online", PUBLIC, None),
    ("PUT", "/provider/approved/:id", PUBLIC, None),
    ("PUT", "/provider/disapproved/:id", PUBLIC, None),
    ("GET", "/provider/profile/:id", PUBLIC, None),
    ("GET", "/providers/near", USER, None),
    ("POST", "/providers/search", USER, SEARCH),
    ("GET", "/provider/jasa/:id", USER, None),
    ("GET", "/provider/data/:id", USER, None),
    ("GET", "/provider/prices/:id", USER, None),
    ("POST", "/provider/rating/add", USER, RATING),
    ("GET", "/rating/get/:id", USER, None),
    ("GET", "/jobque/get/:id", USER, None),
    ("PUT", "/provider/rating/edit", USER, RATING),
    ("GET", "/gallery/data/:id", USER, None),
    ("GET", "/profile/data/:id", USER, None),
    ("POST", "/order/new", USER, NEW_ORDER),
    ("GET", "/order/me", USER, None),
    ("GET", "/order/detail/:id", USER, None),
    ("PUT", "/user/profile/update", USER, USER_PROFILE),
    ("PUT", "/user/devicetoken/update", USER, USER_ACCOUNT),
    ("GET", "/user/me", USER, None),
    ("POST", "/user/order/cancel", USER, CANCEL),
    ("POST", "/user/cancel/order", USER, JOURNEY),
    ("GET", "/user/promo", USER, None),
    ("POST", "/provider/mylocation", PROVIDER, LOCATION),
    ("POST", "/provider/price/add", PROVIDER, PRICE),
    ("GET", "/price/me", PROVIDER, None),
    ("PUT", "/provider/price/edit", PROVIDER, PRICE),
    ("POST", "/provider/gallery/add", PROVIDER, GALLERY),
    ("DELETE", "/gallery/delete", PROVIDER, GALLERY),
    ("DELETE", "/price/delete/:id", PROVIDER, None),
    ("POST", "/provider/profile/add", PROVIDER, PROFILE_IMAGE),
    ("POST", "/provider/upload/profile", PROVIDER, PROFILE_IMAGE),
    ("POST", "/provider/upload/bg", PROVIDER, PROFILE_IMAGE),
    ("PUT", "/provider/edit", PROVIDER, PROVIDER_DATA),
    ("POST", "/order/status", PROVIDER, JOURNEY),
    ("PUT", "/order/tracking", PROVIDER, TRACKING),
    ("GET", "/rating/me", PROVIDER, None),
    ("GET", "/provider/quickinfo", PROVIDER, None),
    ("GET", "/provider/order/me", PROVIDER, None),
    ("GET", "/provider/order/detail/:id", PROVIDER, None),
    ("PUT", "/provider/devicetoken/update", PROVIDER, PROVIDER_ACCOUNT),
    ("POST", "/provider/order/cancel", PROVIDER, CANCEL),
    ("PUT", "/provider/maxdistance", PROVIDER, PROVIDER_ACCOUNT),
    ("GET", "/provider/me/image", PROVIDER, None),
    ("PUT", "/provider/info", PROVIDER, PROVIDER_INFO),
    ("GET", "/provider/me", PROVIDER, None),
    ("PUT", "/provider/inactive", PROVIDER, None),
    ("PUT", "/provider/active", PROVIDER, None),
    ("DELETE", "/provider/image/:id", PROVIDER, None),
]

ROUTE_FIELDS: dict[str, dict] = {f"{m} {p}": fields for m, p, _, fields in ROUTES if fields is not None}
API_PREFIX = "/api/v1"

_INT_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "VOID")
DECIMAL_INT = r"^[+-]?[0-9]+$"
DECIMAL_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _kind_ok(type_name: Column, kind: Column, v: Column) -> Column:
    """Whether a JSON value of variant type ``type_name`` fits field ``kind``."""
    is_int = type_name.isin(*_INT_TYPES)
    return (
        F.when(kind == INT, is_int)
        .when(kind == FLOAT, is_int | type_name.isin("DOUBLE", "FLOAT") | type_name.startswith("DECIMAL"))
        .when(kind == STR, type_name.isin("STRING", "VOID"))
        .when(kind == ITEMS, (type_name == "VOID") | (type_name.startswith("ARRAY") & _items_ok(v)))
        .otherwise(F.lit(True))
    )


def _fields_map(v: Column) -> Column:
    """A JSON object's fields as map<string, variant>; NULL for non-objects."""
    return F.try_variant_get(v, "$", "map<string,variant>")


def _items_ok(v: Column) -> Column:
    item_kinds = F.create_map(*[x for name, kind in ORDER_ITEM.items() for x in (F.lit(name), F.lit(kind))])
    elements = F.try_variant_get(v, "$.data", "array<variant>")

    def element_ok(e: Column) -> Column:
        fields = _fields_map(e)

        def item_ok(k: Column) -> Column:
            kind = F.try_element_at(item_kinds, k)
            t = F.schema_of_variant(fields[k])
            return kind.isNull() | ((kind == INT) & t.isin(*_INT_TYPES)) | ((kind == STR) & t.isin("STRING", "VOID"))

        return (F.schema_of_variant(e) == "VOID") | (fields.isNotNull() & F.forall(F.map_keys(fields), item_ok))

    return F.coalesce(F.forall(elements, element_ok), F.lit(False))


def _shape() -> str:
    """Pattern of the schemas of bodies in which each field is a known one of the right type.

    A field has one type in all routes that know it, so one pattern serves them all.  The
    schema of a list is what its elements have in common: a plain type there holds for each.
    """
    types = {INT: "BIGINT|VOID", STR: "STRING|VOID", FLOAT: r"BIGINT|VOID|DOUBLE|DECIMAL\([0-9]+,[0-9]+\)"}

    def of(fields: dict[str, str]) -> str:
        known = "|".join(f"(?:{'|'.join(n for n, k in fields.items() if k == kind)}): (?:{t})" for kind, t in types.items() if kind in fields.values())
        return f"OBJECT<(?:(?:{known})(?:, |(?=>)))*+>"

    types[ITEMS] = f"VOID|ARRAY<(?:VOID|{of(ORDER_ITEM)})>"
    return f"^{of({name: kind for fields in ROUTE_FIELDS.values() for name, kind in fields.items()})}$"


def _route_kinds() -> Column:
    """Literal map: route -> map(field -> kind) for every body-taking route."""
    pairs = []
    for route, fields in ROUTE_FIELDS.items():
        kinds = F.create_map(*[x for name, kind in fields.items() for x in (F.lit(name), F.lit(kind))])
        pairs += [F.lit(route), kinds]
    return F.create_map(*pairs)


def body_check(route: Column, v: Column) -> Column:
    """True when the route takes no body, or when ``v`` is a JSON object whose
    known fields (for that route) have the right JSON types.

    The schema of most bodies tells at once that they fit; the others are checked field by field.
    """
    kinds = F.try_element_at(_route_kinds(), route)
    fields = _fields_map(v)

    def field_ok(k: Column) -> Column:
        kind = F.try_element_at(kinds, k)
        return kind.isNull() | _kind_ok(F.schema_of_variant(fields[k]), kind, v)

    checked = fields.isNotNull() & F.forall(F.map_keys(fields), field_ok)
    fits = F.schema_of_variant(v).rlike(_shape())
    return F.when(~route.isin(*ROUTE_FIELDS) | fits, F.lit(True)).otherwise(F.coalesce(checked, F.lit(False)))


def _route_columns(method: Column, rel: Column) -> tuple[Column, Column]:
    exact = sorted({f"{m} {p}" for m, p, _, _ in ROUTES if ":id" not in p})
    templated = sorted({f"{m} {p}" for m, p, _, _ in ROUTES if ":id" in p})
    direct = F.concat_ws(" ", method, rel)
    prefix = F.regexp_extract(rel, r"^(.*)/[^/]+$", 1)
    as_template = F.concat(method, F.lit(" "), prefix, F.lit("/:id"))
    last = F.regexp_extract(rel, r"/([^/]+)$", 1)
    is_template = (prefix != "") & as_template.isin(*templated) & ~direct.isin(*exact)
    route = F.when(is_template, as_template).otherwise(direct)
    raw_id = F.when(is_template, last)
    return route, raw_id


def _role(route: Column) -> Column:
    pairs = []
    for m, p, role, _ in ROUTES:
        if role is not None:
            pairs += [F.lit(f"{m} {p}"), F.lit(role)]
    return F.try_element_at(F.create_map(*pairs), route)


def _one_value(body: Column) -> Column:
    """The JSON value of a body as the only element of a list; NULL unless the whole body is exactly one value.

    The parser stops after a first value.  So the body is parsed in a list, followed
    by its own hash: only a body that is one whole value has that hash right after it.
    """
    code = F.xxhash64(body)
    listed = F.try_parse_json(F.concat(F.lit("["), body, F.lit(","), code.cast("string"), F.lit("]")))
    # Named in a function, the parsed list is made once for both uses.
    return F.transform(F.array(listed), lambda x: F.when(F.try_variant_get(x, "$[1]", "bigint") == code, F.try_variant_get(x, "$[0]", "variant")))


def parsed_requests(log: DataFrame, *routes: str) -> DataFrame:
    """One typed, validated row per distinct ``seq`` of the raw request log (of ``routes``, if any are named).

    Rows sharing a ``seq`` are identical redeliveries and are dropped on ``seq``
    alone.  Requests of other routes are left out before that, and bodies are read
    only where a route takes one.  Of a field sent twice the last value counts.
    """
    log.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    rel = F.when(F.col("path").startswith(API_PREFIX), F.expr(f"substring(path, {len(API_PREFIX) + 1})")).otherwise(
        F.col("path")
    )
    route, raw_id = _route_columns(F.col("method"), rel)
    if routes:
        log = log.where(route.isin(*routes))
    if not routes or ROUTE_FIELDS.keys() & set(routes):
        body = F.when(route.isin(*ROUTE_FIELDS), F.col("body"))
    else:
        body = F.lit(None).cast("string")
    raw = log.select("seq", "ts", route.alias("route"), raw_id.alias("_raw_id"), "query", "user_id", "provider_id", body.alias("_body"))
    # A generated column is computed once; filters on a projected one would repeat the parsing.
    parsed = F.explode(_one_value(F.col("_body")))
    # Dealt out first, the requests are sorted once to find copies, not before and after.
    df = raw.repartition("seq").dropDuplicates(["seq"]).select("*", parsed.alias("v"))
    role = _role(F.col("route"))
    path_id = F.when(F.col("_raw_id").rlike(DECIMAL_INT), F.col("_raw_id").try_cast("bigint"))
    body_valid = body_check(F.col("route"), F.col("v"))
    actor = F.when(role == USER, F.col("user_id")).when(role == PROVIDER, F.col("provider_id"))
    reason = (
        F.when(role.isNotNull() & actor.isNull(), F.lit("unauthenticated"))
        .when(F.col("_raw_id").isNotNull() & path_id.isNull(), F.lit("bad_path_id"))
        .when(~body_valid, F.lit("malformed_body"))
    )
    checked = F.explode(F.array(F.struct(reason.alias("reason"))))
    return df.select(
        "seq", "ts", "route", path_id.alias("path_id"), role.alias("actor_role"), actor.alias("actor_id"), "query", "v", checked.alias("_checked")
    ).select("*", F.col("_checked.reason").alias("reason"), F.col("_checked.reason").isNull().alias("accepted")).drop("_checked")


def split_by_route(requests: DataFrame, folder: str) -> DataFrame:
    """Write parsed requests in one batch per route, rejected ones apart with their reason, and read them back.

    What later asks for accepted requests of some routes opens only their files.
    """
    requests.hint("rebalance", "accepted", "route").write.partitionBy("accepted", "route").parquet(folder)
    return requests.sparkSession.read.schema(requests.schema).parquet(folder)


def parse_request_log(log: DataFrame) -> DataFrame:
    """The request log as published: seq, ts, route, path_id, actor, verdict."""
    return parsed_requests(log).select(
        "seq", "ts", "route", "path_id", "actor_role", "actor_id", "accepted", "reason"
    )


def accepted(requests: DataFrame, *routes: str) -> DataFrame:
    """Accepted requests of the given routes."""
    return requests.where(F.col("accepted") & F.col("route").isin(*routes))


def body_long(name: str) -> Column:
    """A body field as BIGINT; absent or null reads as 0."""
    return F.coalesce(F.try_variant_get(F.col("v"), f"$.{name}", "bigint"), F.lit(0)).cast("bigint")


def body_int(name: str) -> Column:
    return F.coalesce(F.try_variant_get(F.col("v"), f"$.{name}", "int"), F.lit(0)).cast("int")


def body_double(name: str) -> Column:
    return F.coalesce(F.try_variant_get(F.col("v"), f"$.{name}", "double"), F.lit(0.0)).cast("double")


def body_str(name: str) -> Column:
    """A body field as STRING; absent or null reads as ''."""
    return F.coalesce(F.try_variant_get(F.col("v"), f"$.{name}", "string"), F.lit(""))


def query_param(name: str) -> Column:
    """First value of a query parameter, '' when absent or empty."""
    return F.regexp_extract(F.coalesce(F.col("query"), F.lit("")), rf"(?:^|&){name}(?:=([^&]*))?(?:&|$)", 1)


def query_int(name: str, default: int = 0) -> Column:
    """Query parameter read as a decimal integer; ``default`` when unusable."""
    raw = query_param(name)
    return F.coalesce(F.when(raw.rlike(DECIMAL_INT), raw.try_cast("bigint")), F.lit(default)).cast("bigint")

