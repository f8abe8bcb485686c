"""Sign-in matching, device tokens and session tokens from the request log.

These are offline classifications of logged requests against the account
tables; they grant no access.  Passwords are opaque digests, compared for
equality and never output.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapak.functions.ids import append_ids, max_value
from lapak.functions.presence import ADDED, exists_at, since, with_added
from lapak.functions.values import epoch_offset
from lapak.plans.requestlog import accepted, body_str

USER_SIGNIN = "POST /user/signin/email"
PROVIDER_SIGNIN = "POST /provider/signin"
USER_TOKEN_HOURS = 48


def _signins(requests: DataFrame, route: str) -> DataFrame:
    return accepted(requests, route).select(
        "seq", "ts", body_str("email").alias("email"), body_str("password").alias("password"),
        body_str("auth_mode").alias("auth_mode"), body_str("device_token").alias("device_token"),
    )


def match_user_signins(requests: DataFrame, useraccount: DataFrame, userprofile: DataFrame) -> DataFrame:
    """Customer e-mail sign-ins matched to exactly one account.

    The e-mail must be equal exactly; the password is checked only when the
    request's auth_mode is 'email'.  Several candidates count as no match.
    Carries ``device_token`` (the request's) for token updates.
    """
    s = _signins(requests, USER_SIGNIN).withColumn("password_checked", F.col("auth_mode") == "email")
    acc = with_added(useraccount).select(
        F.col("id").alias("_id"), F.col("email").alias("_email"), F.col("password").alias("_pw"), F.col("auth_mode").alias("_mode"), ADDED
    )
    cond = (s["email"] == acc["_email"]) & (~s["password_checked"] | (s["password"] == acc["_pw"])) & (
        acc[ADDED].isNull() | (s["seq"] > acc[ADDED])
    )
    pairs = s.select("seq", "email", "password", "password_checked").join(acc, cond)
    counts = pairs.groupBy("seq").agg(F.count(F.lit(1)).alias("_n"))
    cands = pairs.join(counts, "seq").where(F.col("_n") == 1).select("seq", "_n", "_id", "_email", "_mode")
    prof = userprofile.select(F.col("user_id").alias("_id"), "full_name", F.col("phone_number").alias("_phone"))
    m = s.join(cands, "seq", "left").withColumn("matched", F.coalesce(F.col("_n") == 1, F.lit(False)))
    m = m.join(prof, "_id", "left")
    on = F.col("matched")
    return m.select(
        "seq", "matched", "password_checked",
        F.when(on, F.col("_id")).alias("user_id"),
        F.when(on, F.col("_email")).alias("email"),
        F.when(on, F.col("_mode")).alias("auth_mode"),
        F.when(on, F.coalesce("full_name", F.lit(""))).alias("full_name"),
        F.when(on, F.coalesce("_phone", F.lit(""))).alias("phone_number"),
        "device_token", "ts",
    )


def match_provider_signins(requests: DataFrame, provideraccount: DataFrame, providerdata: DataFrame, kategorijasa: DataFrame) -> DataFrame:
    """Provider sign-ins matched by lower-cased e-mail and password, to one account."""
    s = _signins(requests, PROVIDER_SIGNIN)
    acc = provideraccount.select(
        F.col("id").alias("_acc"), F.col("provider_id").alias("_pid"), F.lower("email").alias("_lemail"),
        F.col("password").alias("_pw"), F.col("max_distance").alias("_maxd"),
    )
    cond = (F.lower(s["email"]) == acc["_lemail"]) & (s["password"] == acc["_pw"])
    pairs = s.select("seq", "email", "password").join(acc, cond)
    counts = pairs.groupBy("seq").agg(F.count(F.lit(1)).alias("_n"))
    cands = pairs.join(counts, "seq").where(F.col("_n") == 1).select("seq", "_n", "_acc", "_pid", "_maxd")
    p = providerdata.select(F.col("id").alias("_pid"), F.col("nama").alias("_nama"), F.col("phone_number").alias("_phone"), F.col("jasa_id").alias("_jasa"))
    k = kategorijasa.select(F.col("id").alias("_jasa"), F.col("jenis").alias("_jenis"))
    m = s.join(cands, "seq", "left").withColumn("matched", F.coalesce(F.col("_n") == 1, F.lit(False)))
    m = m.join(p, "_pid", "left").join(k, "_jasa", "left")
    on = F.col("matched")
    return m.select(
        "seq", "matched",
        F.when(on, F.col("_pid")).alias("provider_id"),
        F.when(on, F.col("_nama")).alias("full_name"),
        F.when(on, F.col("_phone")).alias("phone_number"),
        F.when(on, F.col("_jasa")).alias("jasa_id"),
        F.when(on, F.col("_jenis")).alias("jasa_nama"),
        F.when(on, F.col("_maxd")).alias("max_distance"),
        F.when(on, F.col("_acc")).alias("account_id"),
        "device_token", "ts",
    )


def update_device_tokens(
    requests: DataFrame, useraccount: DataFrame, provideraccount: DataFrame, user_signins: DataFrame, provider_signins: DataFrame
) -> DataFrame:
    """Final device token of every account written at least once.

    Explicit updates always write ('' included); a matched sign-in writes
    only a non-empty token.  The last write per account wins.
    """
    user_upd = accepted(requests, "PUT /user/devicetoken/update").select(
        "seq", F.col("actor_id").alias("id"), body_str("device_token").alias("device_token")
    )
    user_upd = user_upd.join(since(useraccount, "id", "_u"), F.col("id") == F.col("_u")).where(exists_at(F.col("seq"), "_u")).select(*user_upd.columns)
    prov_upd = accepted(requests, "PUT /provider/devicetoken/update").select(
        "seq", F.col("actor_id").alias("provider_id"), body_str("device_token").alias("device_token")
    ).join(with_added(provideraccount).select("id", "provider_id", ADDED), "provider_id").where(
        F.col(ADDED).isNull() | (F.col("seq") > F.col(ADDED))
    ).select("seq", "id", "device_token")
    user_in = user_signins.where(F.col("matched") & (F.col("device_token") != "")).select("seq", F.col("user_id").alias("id"), "device_token")
    prov_in = provider_signins.where(F.col("matched") & (F.col("device_token") != "")).select(
        "seq", F.col("account_id").alias("id"), "device_token"
    )
    writes = (
        user_upd.unionByName(user_in).withColumn("role", F.lit("user"))
        .unionByName(prov_upd.unionByName(prov_in).withColumn("role", F.lit("provider")))
    )
    return writes.groupBy("role", "id").agg(F.max_by("device_token", "seq").alias("device_token"))


def bearer_token(authorization: Column) -> Column:
    """Token after a case-insensitive 'Bearer ' prefix (header longer than 7)."""
    h = F.coalesce(authorization, F.lit(""))
    return F.when((F.length(h) > 7) & (F.upper(F.substring(h, 1, 7)) == "BEARER "), F.substring(h, 8, 1 << 30))


def with_tokens_in_use(sessions: DataFrame, log: DataFrame, owner: str, hours: int) -> DataFrame:
    """``sessions`` and those that only the log tells of.

    The log names the owner to whom the gateway resolved a token.  A token that
    no session has, with one owner in all the log, is taken as issued at its
    first use.
    """
    used = log.select(bearer_token(F.col("authorization")).alias("auth_token"), owner, "ts").where(F.col("auth_token").isNotNull() & F.col(owner).isNotNull())
    used = used.groupBy("auth_token").agg(F.min(owner).alias(owner), F.max(owner).alias("_last"), F.min("ts").alias("_ts"))
    fresh = used.where(F.col(owner) == F.col("_last")).join(sessions.select("auth_token"), "auth_token", "left_anti")
    return sessions.unionByName(fresh.select(F.lit(None).cast("bigint").alias("id"), owner, "auth_token", epoch_offset(F.col("_ts"), hours).cast("bigint").alias("expired_date")))


def attribute_requests(log: DataFrame, authtoken: DataFrame, authtokenprovider: DataFrame, token_roles: DataFrame) -> DataFrame:
    """Label each request's bearer token: missing, invalid, expired or ok.

    ``token_roles``: ``route, actor_role`` of the parsed log (which token
    table a route checks).  Customer tokens expire when ``ts >=
    expired_date``; provider tokens never expire.  A token matching several
    rows counts as invalid.
    """
    one = log.dropDuplicates(["seq"]).select("seq", "ts", "authorization").join(token_roles, "seq")
    one = one.withColumn("token", bearer_token(F.col("authorization")))
    users = authtoken.groupBy("auth_token").agg(
        F.count(F.lit(1)).alias("_un"), F.first("user_id").alias("_uid"), F.first("expired_date").alias("_exp")
    )
    provs = authtokenprovider.groupBy("auth_token").agg(F.count(F.lit(1)).alias("_pn"), F.first("provider_id").alias("_pid"))
    j = one.join(users, one["token"] == users["auth_token"], "left").drop("auth_token").join(
        provs, one["token"] == provs["auth_token"], "left"
    )
    is_user = F.col("actor_role") == "user"
    n = F.when(is_user, F.col("_un")).otherwise(F.col("_pn"))
    label = (
        F.when(F.col("actor_role").isNull(), F.lit(None))
        .when(F.col("token").isNull(), F.lit("missing"))
        .when(F.coalesce(n, F.lit(0)) != 1, F.lit("invalid"))
        .when(is_user & (F.col("ts") >= F.col("_exp")), F.lit("expired"))
        .otherwise(F.lit("ok"))
    )
    owner = F.when(label == "ok", F.when(is_user, F.col("_uid")).otherwise(F.col("_pid"))).otherwise(F.lit(-1))
    return j.select("seq", "route", "actor_role", label.alias("label"), owner.cast("bigint").alias("owner_id"))


def expire_tokens(authtoken: DataFrame, now: int) -> DataFrame:
    """Customer tokens that are still valid at ``now`` (expired_date > now)."""
    return authtoken.where(F.col("expired_date") > now)


def _due(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of sign-ins (user_id, seq, ts, until) sorted by user and seq: those at which no token is valid.

    ``until`` is when the last stored token ends.  Only the current customer's is kept in mind.
    """
    user, valid = None, None
    for batch in batches:
        due = []
        for i, (who, ts, until) in enumerate(zip(*(batch[c].to_pylist() for c in ("user_id", "ts", "until")))):
            if who != user:
                user, valid = who, until
            if valid is None or ts >= valid:
                due.append(i)
                valid = ts + USER_TOKEN_HOURS * 3600
        yield batch.select(["user_id", "seq", "ts"]).take(pa.array(due, pa.int64()))


def renew_tokens(
    user_signins: DataFrame, provider_signins: DataFrame, authtoken: DataFrame, authtokenprovider: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Apply matched sign-ins to the session tables.

    A customer gets a new token (valid 48 h from the sign-in) at every sign-in,
    in arrival order, at which none is valid; a provider only when it has none
    (24 h).  Token text is an opaque stand-in derived from the account and time.
    Returns the new (authtoken, authtokenprovider) tables.
    """
    # A token is only issued at a later time than all before, so the first sign-in of each second is enough.
    signins = user_signins.where("matched").groupBy("user_id", "ts").agg(F.min("seq").alias("seq"))
    last_valid = authtoken.groupBy("user_id").agg(F.max("expired_date").alias("until"))
    signins = signins.join(last_valid, "user_id", "left").select("user_id", "seq", "ts", "until")
    issued = signins.repartition("user_id").sortWithinPartitions("user_id", "seq").mapInArrow(_due, "user_id bigint, seq bigint, ts bigint")
    new_user = append_ids(issued, "seq", "id", max_value(authtoken, "id")).select(
        "id", "user_id", F.sha2(F.concat_ws(":", F.lit("u"), "user_id", "ts"), 256).alias("auth_token"),
        epoch_offset(F.col("ts"), USER_TOKEN_HOURS).alias("expired_date"),
    )
    ps = provider_signins.where("matched").select("seq", "ts", "provider_id")
    have = authtokenprovider.select("provider_id").distinct()
    fresh = ps.join(have, "provider_id", "left_anti")
    firstp = fresh.groupBy("provider_id").agg(F.min("seq").alias("seq"))
    issuedp = fresh.join(firstp, ["provider_id", "seq"])
    new_prov = append_ids(issuedp, "seq", "id", max_value(authtokenprovider, "id")).select(
        "id", "provider_id", F.sha2(F.concat_ws(":", F.lit("p"), "provider_id", "ts"), 256).alias("auth_token"),
        epoch_offset(F.col("ts"), 24).alias("expired_date"),
    )
    return authtoken.unionByName(new_user), authtokenprovider.unionByName(new_prov)
