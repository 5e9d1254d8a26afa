"""Places that trips start from or go to: the surroundings of landmarks, crowded
spots of any shape, and how many different places there are.

Points meet landmarks through grid cells, never each with each.
"""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import Column, DataFrame, functions as F

from tripflow import config
from tripflow.functions import geo
from tripflow.operators.joins import broadcast_if_small, collect_small

# Degrees of a grid cell that points and landmarks meet in.
CELL_DEGREES = 0.01
# Cells a degree, and the least share of all pickups, of a crowded cell.
HOTSPOT_CELLS_PER_DEGREE = 500
HOTSPOT_SHARE = 0.001


def _cell(degrees: Column) -> Column:
    return F.floor(degrees / CELL_DEGREES)


def cells_within(landmarks: DataFrame, km: float) -> DataFrame:
    """``landmarks`` with one row for each grid cell (``x``, ``y``) that may hold a
    point at most ``km`` away."""
    angle = km / config.EARTH_RADIUS_KM * 1.001
    d_lat = F.lit(math.degrees(angle))
    # The widest a circle on the globe reaches east and west; all around near a pole.
    reach = F.lit(math.sin(angle)) / F.cos(F.radians("latitude"))
    d_lon = F.when(F.abs("latitude") + d_lat >= 90, 180.0).otherwise(F.degrees(F.asin(reach)))

    def span(at: str, by: Column) -> Column:
        return F.sequence(_cell(F.col(at) - by), _cell(F.col(at) + by))

    return (landmarks.withColumn("x", F.explode(span("longitude", d_lon)))
            .withColumn("y", F.explode(span("latitude", d_lat))))


def trips_near_landmarks(trips: DataFrame, landmarks: DataFrame, km: float = 1.0) -> DataFrame:
    """Per landmark the trips that start and that end at most ``km`` away, with their
    mean log durations; every landmark has a row."""
    ends = trips.select(F.ln("trip_duration").alias("log"), F.inline(F.array(*[
        F.struct(F.lit(end == "pickup").alias("starts"), F.col(f"{end}_longitude").alias("lon"),
                 F.col(f"{end}_latitude").alias("lat")) for end in ("pickup", "dropoff")])))
    around = broadcast_if_small(cells_within(landmarks, km).select("landmark_id", "longitude", "latitude", "x", "y"))
    near = (ends.withColumns({"x": _cell(F.col("lon")), "y": _cell(F.col("lat"))}).join(around, ["x", "y"])
            .filter(geo.haversine_km("lon", "lat", "longitude", "latitude") <= km))
    counts = near.groupBy("landmark_id").agg(*[f for name, of in (("from", F.col("starts")), ("to", ~F.col("starts")))
                                               for f in (F.count(F.when(of, 1)).alias(f"n_{name}"),
                                                         F.avg(F.when(of, F.col("log"))).alias(f"mean_{name}"))])
    return landmarks.join(counts, "landmark_id", "left").select(
        "landmark_id", "name", *[F.coalesce(f"n_{e}", F.lit(0)).alias(f"n_{e}") for e in ("from", "to")],
        *[F.col(f"mean_{e}").alias(f"mean_log_duration_{e}") for e in ("from", "to")])


def connected_cells(cells: set[tuple[int, int]]) -> list[list[tuple[int, int]]]:
    """Cells grouped by touching at a side or a corner, each group sorted."""
    left, groups = set(cells), []
    while left:
        found, new = set(), {min(left)}
        while new:
            found |= new
            left -= new
            new = {(x + dx, y + dy) for x, y in new for dx in (-1, 0, 1) for dy in (-1, 0, 1)} & left
        groups.append(sorted(found))
    return groups


def pickup_hotspots(trips: DataFrame, landmarks: DataFrame, share: float = HOTSPOT_SHARE) -> DataFrame:
    """Connected cells that each hold at least ``share`` of all pickups, with the
    landmark nearest to their mean point.

    Pickups are summed up per cell first, so a crowded cell fills no task.  At most
    1 / ``share`` cells can be dense, so grouping them is work for the driver."""
    spark = trips.sparkSession
    lon, lat = F.col("pickup_longitude"), F.col("pickup_latitude")
    cells = trips.groupBy(*[F.floor(c * HOTSPOT_CELLS_PER_DEGREE).cast("int").alias(n)
                            for c, n in ((lon, "x"), (lat, "y"))]).agg(
        F.count(F.lit(1)).alias("n"), F.sum(lon).alias("lon"), F.sum(lat).alias("lat"))
    most = math.ceil(1 / share)
    total = trips.count()
    dense = {(r.x, r.y): r for r in collect_small(cells.filter(F.col("n") * most >= total), "dense cells", most)}
    rows = []
    for group in connected_cells(set(dense)):
        held = [dense[c] for c in group]
        n = sum(r.n for r in held)
        rows.append((*group[0], len(group), n, sum(r.lon for r in held) / n, sum(r.lat for r in held) / n))
    hotspots = spark.createDataFrame(rows, "cell_x int, cell_y int, n_cells bigint, n_pickups bigint, "
                                           "longitude double, latitude double")
    if not rows:
        return hotspots.select("*", F.lit(None).cast("bigint").alias("landmark_id"),
                               F.lit(None).cast("double").alias("km_to_landmark"))
    # Each landmark is measured from every hotspot, of which there are few.
    points = F.array(*[F.struct(F.lit(x).alias("cell_x"), F.lit(y).alias("cell_y"), F.lit(lon).alias("lon"),
                                F.lit(lat).alias("lat")) for x, y, _, _, lon, lat in rows])
    km = geo.haversine_km("lon", "lat", "longitude", "latitude")
    nearest = (landmarks.select("landmark_id", "longitude", "latitude", F.inline(points))
               .groupBy("cell_x", "cell_y").agg(F.min(F.struct(km.alias("km"), "landmark_id")).alias("near")))
    return (hotspots.join(nearest, ["cell_x", "cell_y"], "left")
            .select(*hotspots.columns, "near.landmark_id", F.col("near.km").alias("km_to_landmark")))


def place_sketches(trips: DataFrame, cells_per_degree: int = HOTSPOT_CELLS_PER_DEGREE) -> DataFrame:
    """Per pickup date a sketch of the grid cells that trips started from, a few
    kilobytes however many trips there are."""
    cell = F.concat_ws(":", *[F.floor(F.col(c) * cells_per_degree) for c in ("pickup_longitude", "pickup_latitude")])
    return (trips.groupBy(F.to_date("pickup_datetime").alias("pickup_date"))
            .agg(F.hll_sketch_agg(cell, F.lit(14)).alias("places"), F.count(F.lit(1)).alias("n_trips")))


def place_counts(sketches: DataFrame, ranges: list[tuple[date, date]]) -> DataFrame:
    """For each range of dates, both ends included, its trips and about how many
    different cells they started from (within about 2%), from stored sketches."""
    named = F.broadcast(sketches.sparkSession.createDataFrame(ranges, "first_date date, last_date date"))
    inside = F.col("pickup_date").between(F.col("first_date"), F.col("last_date"))
    return (named.join(sketches, inside).groupBy("first_date", "last_date")
            .agg(F.sum("n_trips").alias("n_trips"),
                 F.hll_sketch_estimate(F.hll_union_agg("places")).alias("n_places")))
