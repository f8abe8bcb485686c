"""Who could take over an order that its provider hasn't confirmed.

The nearest providers of a category are found without a fixed radius.  Providers
are counted in cubes of doubling size; the smallest cube around a place that
holds enough of them bounds how far the nearest can be, and the radius join looks
no farther than that.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapak.functions.geo import EARTH_RADIUS_M, ll_to_earth
from lapak.functions.skew import join_crowded
from lapak.operators.orders import order_status
from lapak.operators.providers import providers_by_state
from lapak.operators.search import MAX_LEVEL, PAD_M, radius_join, rank_by

SMALLEST_LEVEL = 4
"""Providers are counted in cubes of 16 m and more."""
PLACE = ["jasa_id", "latitude", "longitude"]
_CUBE = ["jasa_id", "_level", "_x", "_y", "_z"]


def _cubes(places: DataFrame) -> DataFrame:
    """Each row once for every cube around it, one of each size; the largest holds the whole earth."""
    side = F.pow(F.lit(2.0), F.col("_level"))
    sized = places.withColumn("_level", F.explode(F.sequence(F.lit(SMALLEST_LEVEL), F.lit(MAX_LEVEL))))
    axes = zip(("_x", "_y", "_z"), ll_to_earth(F.col("latitude"), F.col("longitude")))
    return sized.select("*", *[F.floor((at + 2 * EARTH_RADIUS_M) / side).cast("bigint").alias(name) for name, at in axes])


def nearest_providers(places: DataFrame, positions: DataFrame, count: int) -> DataFrame:
    """The ``count`` nearest providers of each place's category: the place, ``provider_id``, ``distance``.

    ``places`` has distinct ``jasa_id, latitude, longitude``, none null;
    ``positions`` has the same columns and ``provider_id``.  Of several positions
    of a provider the nearest counts; ties go to the smaller id.  A category with
    fewer providers gives them all.
    """
    enough = _cubes(positions).groupBy(*_CUBE).agg(F.count_distinct("provider_id").alias("n")).where(F.col("n") >= count).drop("n")
    level = join_crowded(_cubes(places), enough, _CUBE).groupBy(*PLACE).agg(F.min("_level").alias("_level"))
    # No two points of a cube are farther apart than its diagonal.
    diagonal = F.lit(math.sqrt(3)) * F.pow(F.lit(2.0), F.col("_level"))
    arc = F.lit(2 * EARTH_RADIUS_M) * F.asin(F.least(diagonal / (2 * EARTH_RADIUS_M), F.lit(1.0))) + PAD_M
    anywhere = F.lit(math.pi * EARTH_RADIUS_M + PAD_M)
    probes = places.join(level, PLACE, "left").select(*PLACE, F.coalesce(arc, anywhere).alias("radius")).checkpoint()
    pairs = radius_join(probes, positions, same=["jasa_id"])
    near = pairs.groupBy(*PLACE, "provider_id").agg(F.min("distance").alias("distance"))
    order = Window.partitionBy(*PLACE).orderBy("distance", "provider_id")
    return near.withColumn("_nth", F.row_number().over(order)).where(F.col("_nth") <= count).drop("_nth")


def reassign_waiting_orders(
    ordervendor: DataFrame, events: DataFrame, providerdata: DataFrame, directory: DataFrame, location: DataFrame, count: int = 3
) -> DataFrame:
    """Per order awaiting confirmation: the ``count`` nearest other online providers of its provider's category.

    Orders to one place share a search, which asks for one provider more than
    wanted, as the order's own provider may be among them.
    """
    waiting = order_status(events).where(F.col("status") == 0).select(F.col("order_id").alias("id"))
    category = providerdata.select(F.col("id").alias("provider_id"), "jasa_id")
    orders = ordervendor.join(waiting, "id", "left_semi").join(category, "provider_id").select(
        F.col("id").alias("order_id"), F.col("provider_id").alias("_own"), "jasa_id",
        F.col("destination_lat").alias("latitude"), F.col("destination_long").alias("longitude"),
    ).dropna(subset=PLACE).checkpoint()
    online = providers_by_state(directory, "online").select(F.col("id").alias("provider_id"), "jasa_id").distinct()
    positions = location.select("provider_id", "latitude", "longitude").dropna().join(online, "provider_id").checkpoint()
    near = nearest_providers(orders.select(*PLACE).distinct(), positions, count + 1)
    found = join_crowded(orders, near, PLACE).where(F.col("provider_id") != F.col("_own"))
    found = found.groupBy("order_id", "provider_id").agg(F.min("distance").alias("distance"))
    return rank_by(found, ["order_id"], ["distance", "provider_id"]).where(F.col("rank") <= count).select("order_id", "rank", "provider_id", "distance")


REASSIGN_WAITING_ORDERS_SQL = """
WITH waiting AS (SELECT order_id FROM ordervendorjourney GROUP BY order_id HAVING max(status) = 0),
online AS (
  SELECT DISTINCT p.id, p.jasa_id
  FROM providerdata p JOIN provideraccount a ON a.provider_id = p.id JOIN kategorijasa k ON k.id = p.jasa_id
  WHERE a.approved = 1 AND a.status = 1),
pairs AS (
  SELECT o.id AS order_id, c.id AS provider_id,
         min(2 * 6378168 * asin(sqrt(least(1.0,
           pow(sin(radians(l.latitude - o.destination_lat) / 2), 2)
           + cos(radians(o.destination_lat)) * cos(radians(l.latitude))
             * pow(sin(radians(l.longitude - o.destination_long) / 2), 2))))) AS distance
  FROM ordervendor o JOIN waiting w ON w.order_id = o.id JOIN providerdata p ON p.id = o.provider_id
  JOIN online c ON c.jasa_id = p.jasa_id AND c.id <> o.provider_id JOIN providerlocation l ON l.provider_id = c.id
  WHERE o.destination_lat IS NOT NULL AND o.destination_long IS NOT NULL AND l.latitude IS NOT NULL AND l.longitude IS NOT NULL
  GROUP BY o.id, c.id)
SELECT order_id, CAST(row_number() OVER (PARTITION BY order_id ORDER BY distance, provider_id) AS INTEGER) AS rank, provider_id, distance
FROM pairs QUALIFY rank <= 3
"""
