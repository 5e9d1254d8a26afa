"""Trips that could have shared a cab: others left nearby, at about the same time,
for about the same place.

Pickup time, pickup point and drop-off point make a grid of five dimensions.  Any two
trips in one small cell match, so crowded cells are settled by a count.  Only trips
alone in their cell look for a partner around them, and they stop at the first.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, functions as F

from tripflow import config
from tripflow.functions import geo
from tripflow.operators.joins import broadcast_if_small

MICROS_PER_MINUTE = 60_000_000
ENDS = ("pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude")
# Width of a search cell in limits: wider cells need fewer copies of a trip that
# searches, and hold more trips to compare it with.
SEARCH_WIDTH = 3
# Trips of one search cell that a lone trip is compared with in one task.
TRIPS_PER_SEARCH = 10_000


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _degrees(km: float, latitude: float) -> tuple[float, float]:
    """``km`` in degrees of longitude and of latitude, at ``latitude``."""
    degrees = math.degrees(km / config.EARTH_RADIUS_KM)
    return degrees / math.cos(math.radians(latitude)), degrees


def _search_key(cells: list[Column]) -> Column:
    # Cells that share a hash only add trips to compare with.
    return F.xxhash64(*cells).alias("key")


def shareable_trips(trips: DataFrame, minutes: int = 10, km: float = 1.0,
                    latitudes: tuple[float, float] = (config.MIN_LATITUDE, config.MAX_LATITUDE),
                    trips_per_search: int = TRIPS_PER_SEARCH) -> DataFrame:
    """``pickup_date, hour, n_trips, n_shareable``: trips per pickup hour, and those
    with another trip picked up at most ``minutes`` and ``km`` away and dropped off at
    most ``km`` away.

    ``trips`` holds one row per ``id``, with points between ``latitudes``.  It is read
    three times, so pass a written table rather than a long plan.
    """
    limit = minutes * MICROS_PER_MINUTE
    near_equator, near_pole = min(map(abs, latitudes)), max(map(abs, latitudes))
    if min(latitudes) < 0 < max(latitudes):
        near_equator = 0
    points = trips.select(
        "id", F.timestamp_diff("MICROSECOND", _epoch(), F.col("pickup_datetime")).alias("at"), *ENDS)

    # The diagonal of a square of 0.7 km is just below 1 km.
    side = _degrees(0.7 * km, near_equator) * 2
    cells = (points.groupBy(F.floor(F.col("at") / (60 * MICROS_PER_MINUTE)).alias("hours"),
                            F.floor(F.col("at") / limit).alias("slot"),
                            *[F.floor(F.col(c) / w).alias(f"cell_{c}") for c, w in zip(ENDS, side)])
             .agg(F.count(F.lit(1)).alias("n"), *[F.first(c).alias(c) for c in ("at", *ENDS)]))
    alone = cells.filter("n = 1").select("hours", "at", *ENDS)

    # A little more than the limits, against rounding.
    reach = dict(zip(("at", *ENDS), (limit, *_degrees(1.01 * km, near_pole) * 2)))

    def search_cell(value: Column, name: str) -> Column:
        return F.floor(value / (SEARCH_WIDTH * reach[name]))

    # Crowded search cells are dealt to several tasks.
    others = points.withColumn("key", _search_key([search_cell(F.col(c), c) for c in reach]))
    crowded = broadcast_if_small(
        others.groupBy("key").agg(F.ceil(F.count(F.lit(1)) / trips_per_search).alias("parts")).filter("parts > 1"))
    parts = F.coalesce("parts", F.lit(1))
    others = (others.join(crowded, "key", "left")
              .select(F.col("key").alias("other_key"), F.pmod(F.xxhash64("id"), parts).alias("other_part"),
                      *[F.col(c).alias(f"other_{c}") for c in reach]))

    # A trip with the same time and points would share the small cell, so this is itself.
    itself = F.lit(True)
    for c in reach:
        itself &= F.col(c) == F.col(f"other_{c}")
    matches = ((F.col("key") == F.col("other_key")) & (F.col("part") == F.col("other_part"))
               & (F.abs(F.col("at") - F.col("other_at")) <= limit) & ~itself)
    for end in ("pickup", "dropoff"):
        matches &= geo.haversine_km(f"{end}_longitude", f"{end}_latitude",
                                    f"other_{end}_longitude", f"other_{end}_latitude") <= km

    # Most lone trips have a partner in their own search cell, where one copy of them
    # finds it.  Only the rest visit every part of all search cells around them.
    rest = (alone.withColumn("key", _search_key([search_cell(F.col(c), c) for c in reach]))
            .join(crowded, "key", "left")
            .select("key", F.pmod(F.xxhash64("at"), parts).alias("part"), "hours", *reach)
            .join(others, matches, "left_anti").select("hours", *reach))
    searches = rest
    for c in reach:
        searches = searches.withColumn(f"in_{c}", F.explode(F.sequence(
            search_cell(F.col(c) - reach[c], c), search_cell(F.col(c) + reach[c], c))))
    searches = (searches.select("hours", *reach, _search_key([F.col(f"in_{c}") for c in reach]))
                .join(crowded, "key", "left")
                .select("key", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("part"), "hours", *reach))
    found = (searches.join(others, matches, "left_semi").select("hours", *reach).distinct()
             .groupBy("hours").agg(F.count(F.lit(1)).alias("n_found")))
    left = rest.groupBy("hours").agg(F.count(F.lit(1)).alias("n_rest"))

    per_hour = cells.groupBy("hours").agg(F.sum("n").alias("n_trips"))
    start = F.timestamp_add("HOUR", F.col("hours"), _epoch())
    return per_hour.join(left, "hours", "left").join(found, "hours", "left").select(
        F.to_date(start).alias("pickup_date"), F.hour(start).alias("hour"), "n_trips",
        (F.col("n_trips") - F.coalesce("n_rest", F.lit(0)) + F.coalesce("n_found", F.lit(0))).alias("n_shareable"))
