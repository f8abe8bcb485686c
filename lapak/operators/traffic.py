"""Request-log reports: traffic per route and day, lateness, stuck devices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapak.functions.ranking import max_before
from lapak.plans.requestlog import accepted


def utc_day(seconds: Column) -> Column:
    """'YYYY-MM-DD' of a Unix time in UTC, independent of the session time zone."""
    return F.date_format(F.date_from_unix_date(F.floor(seconds / 86400).cast("int")), "yyyy-MM-dd")


def route_traffic_report(requests: DataFrame) -> DataFrame:
    """Per UTC day and route: requests, rejections, distinct and busiest caller.

    Counted per caller first, so a caller sending a third of all requests
    is one partial aggregate, not a hot group.
    """
    r = requests.withColumn("day", utc_day(F.col("ts")))
    per_caller = r.groupBy("day", "route", "actor_id").agg(
        F.count(F.lit(1)).alias("_n"), F.count(F.when(~F.col("accepted"), 1)).alias("_rej")
    )
    known = F.col("actor_id").isNotNull()
    agg = per_caller.groupBy("day", "route").agg(
        F.sum("_n").alias("requests"),
        F.sum("_rej").alias("rejected"),
        F.count("actor_id").alias("distinct_callers"),
        # Most requests first, then the smaller id.
        F.max_by(F.when(known, F.col("actor_id")), F.when(known, F.struct(F.col("_n"), -F.col("actor_id")))).alias("busiest_caller"),
        F.max(F.when(known, F.col("_n"))).alias("_top"),
    )
    return agg.select(
        "day", "route", F.col("requests").cast("bigint").alias("requests"), F.col("rejected").cast("bigint").alias("rejected"),
        F.col("distinct_callers").cast("bigint").alias("distinct_callers"), "busiest_caller",
        (F.col("_top") / F.col("requests")).alias("busiest_share"),
    )


def route_distinct_callers_approx(requests: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct callers per day and route (HyperLogLog++ sketch)."""
    r = requests.withColumn("day", utc_day(F.col("ts")))
    return r.groupBy("day", "route").agg(
        F.count(F.lit(1)).alias("requests"), F.approx_count_distinct("actor_id", rsd).cast("bigint").alias("approx_callers")
    )


def late_arrival_profile(requests: DataFrame) -> DataFrame:
    """How far client timestamps lag arrival order, per route.

    A request's lag is the largest ``ts`` of any earlier request (smaller
    ``seq``) minus its own ``ts``, or 0 when that is not positive.
    """
    r = max_before(requests.select("seq", "ts", "route"), "seq", "ts", "_prior")
    lag = F.greatest(F.coalesce(F.col("_prior") - F.col("ts"), F.lit(0)), F.lit(0))
    return r.withColumn("_lag", lag).groupBy("route").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(F.col("_lag") > 0, 1)).alias("late"),
        F.count(F.when(F.col("_lag") > 600, 1)).alias("late_over_600"),
        F.max("_lag").cast("bigint").alias("max_lag"),
    )


def provider_ping_rate(requests: DataFrame, limit: int = 120) -> DataFrame:
    """Hourly location-ping counts per provider above ``limit``, with their share."""
    pings = accepted(requests, "POST /provider/mylocation").select(
        F.col("actor_id").alias("provider_id"), (F.floor(F.col("ts") / 3600) * 3600).cast("bigint").alias("hour")
    )
    per = pings.groupBy("provider_id", "hour").agg(F.count(F.lit(1)).alias("pings"))
    hourly = per.groupBy("hour").agg(F.sum("pings").alias("_all"))
    return per.where(F.col("pings") > limit).join(hourly, "hour").select(
        "provider_id", "hour", "pings", (F.col("pings") / F.col("_all")).alias("share")
    )


def search_order_conversion(searches: DataFrame, orders: DataFrame, hours: int = 24) -> DataFrame:
    """Per UTC day and search route: searches, and those whose customer ordered within ``hours``.

    ``searches`` has ``route, actor_id, ts``, ``orders`` ``actor_id, ts``.  A search is
    converted by an order of the same customer 0 to ``3600 * hours`` seconds later.

    Time is cut into buckets of that length, so an order can only convert searches of
    its own bucket and the one before.  Both sides are first counted by customer and
    second: however busy a customer is, a bucket has a few rows for each of its seconds.
    """
    reach = 3600 * hours
    bucket = F.floor(F.col("ts") / max(reach, 1)).cast("bigint")
    asked = searches.groupBy("actor_id", "route", "ts").agg(F.count(F.lit(1)).alias("_n"))
    asked = asked.select("actor_id", bucket.alias("_bucket"), "ts", "route", "_n", F.lit(None).cast("bigint").alias("_ordered"))
    bought = orders.where(F.col("actor_id").isNotNull()).select("actor_id", "ts").distinct()
    bought = bought.select(
        "actor_id", F.explode(F.array(bucket, bucket - 1)).alias("_bucket"), "ts",
        F.lit(None).cast("string").alias("route"), F.lit(0).cast("bigint").alias("_n"), F.col("ts").alias("_ordered"),
    )
    # Latest first, so that the least order time so far is that of the next order.
    later = Window.partitionBy("actor_id", "_bucket").orderBy(F.desc("ts"))
    wait = F.min("_ordered").over(later) - F.col("ts")
    known = asked.unionByName(bought).withColumn("_hit", F.coalesce(wait <= reach, F.lit(False))).where(F.col("route").isNotNull())
    per_customer = known.groupBy(utc_day(F.col("ts")).alias("day"), "route", "actor_id").agg(
        F.sum("_n").alias("_n"), F.sum(F.when(F.col("_hit"), F.col("_n")).otherwise(0)).alias("_hits")
    )
    return per_customer.groupBy("day", "route").agg(
        F.sum("_n").alias("searches"), F.sum("_hits").alias("converted"),
        F.count("actor_id").alias("customers"), F.count(F.when(F.col("_hits") > 0, F.col("actor_id"))).alias("buyers"),
    )
