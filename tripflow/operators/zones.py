"""Pickup zones: labelling trip endpoints with the nearest zone centre, and
counting the flows between zones.

A zone model is a handful of centres.  The centres are read to the driver
(after a size check) and turned into literal column expressions, so labelling
a trip costs k distance computations in generated code and needs no join.
Flow tables are keyed aggregates with partial aggregation, then zero-filled
against the (small) list of zone pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from tripflow.functions import calendar as cal
from tripflow.functions import geo
from tripflow.operators import derive
from tripflow.operators.joins import collect_small

Centres = Sequence[tuple[int, float, float]]


def model_centres(zone_centroids: DataFrame, k: int = 3) -> list[tuple[int, float, float]]:
    """``(cluster_id, longitude, latitude)`` of the saved model with ``k``
    clusters, ordered by cluster_id."""
    rows = collect_small(
        zone_centroids.filter(F.col("k") == k).select("cluster_id", "longitude", "latitude")
        .orderBy("cluster_id"), f"zone model k={k}")
    if not rows:
        raise ValueError(f"no saved zone model with k={k}")
    return [(int(r[0]), float(r[1]), float(r[2])) for r in rows]


def all_models(zone_centroids: DataFrame) -> dict[int, list[tuple[int, float, float]]]:
    """Every saved model's centres, keyed by k."""
    rows = collect_small(zone_centroids.select("k", "cluster_id", "longitude", "latitude")
                         .orderBy("k", "cluster_id"), "zone models")
    models: dict[int, list[tuple[int, float, float]]] = {}
    for r in rows:
        models.setdefault(int(r[0]), []).append((int(r[1]), float(r[2]), float(r[3])))
    return models


def label_endpoints(trips: DataFrame, centres: Centres) -> DataFrame:
    """Add ``pickup_cluster`` and ``dropoff_cluster``: the nearest of the same
    pickup centres for both ends, ties to the smaller id."""
    return trips.withColumns({
        "pickup_cluster": geo.nearest_centre("pickup_longitude", "pickup_latitude", centres),
        "dropoff_cluster": geo.nearest_centre("dropoff_longitude", "dropoff_latitude", centres),
    })


def _pairs(spark: SparkSession, ids: Sequence[int], ordered: bool) -> DataFrame:
    pairs = [(a, b) for a in ids for b in ids if ordered or a <= b]
    schema = T.StructType([T.StructField("a", T.IntegerType(), False),
                           T.StructField("b", T.IntegerType(), False)])
    return spark.createDataFrame(pairs, schema)


def cluster_flows(labelled: DataFrame, centres: Centres) -> DataFrame:
    """Trips per ordered (pickup_cluster, dropoff_cluster), every pair present."""
    counts = labelled.groupBy("pickup_cluster", "dropoff_cluster").agg(
        F.count(F.lit(1)).alias("trips"))
    pairs = _pairs(labelled.sparkSession, [c[0] for c in centres], ordered=True).select(
        F.col("a").alias("pickup_cluster"), F.col("b").alias("dropoff_cluster"))
    return (pairs.join(counts, ["pickup_cluster", "dropoff_cluster"], "left")
            .select("pickup_cluster", "dropoff_cluster",
                    F.coalesce("trips", F.lit(0)).cast("bigint").alias("trips")))


def _unordered(labelled: DataFrame) -> DataFrame:
    return labelled.withColumns({
        "cluster_a": F.least("pickup_cluster", "dropoff_cluster"),
        "cluster_b": F.greatest("pickup_cluster", "dropoff_cluster"),
    })


def undirected_flows(labelled: DataFrame, centres: Centres, by: Sequence[str] = ()) -> DataFrame:
    """Trips per unordered zone pair, both directions together, all pairs
    present (zero-filled) for every value of the ``by`` columns.  ``kind`` is
    ``intra`` within a zone, else ``inter``.

    The counts are a keyed aggregate with partial aggregation.  Without
    groups, the k(k+1)/2 zone pairs are left-joined to them so that pairs
    without trips show 0; with groups, the few counts are read back after a
    size check and the zero-filled grid is built from them.
    """
    counts = (_unordered(labelled).groupBy(*by, "cluster_a", "cluster_b")
              .agg(F.count(F.lit(1)).alias("trips")))
    ids = [c[0] for c in centres]
    pairs = [(a, b) for a in ids for b in ids if a <= b]
    spark = labelled.sparkSession
    if by:
        # The counts are few (groups times pairs); bring them back once and
        # build the zero-filled result on the driver.
        rows = collect_small(counts, "flow counts")
        found = {tuple(r[c] for c in (*by, "cluster_a", "cluster_b")): r["trips"] for r in rows}
        groups = sorted({tuple(r[c] for c in by) for r in rows}, key=str)
        group_fields = [f for f in counts.schema.fields if f.name in by]
        schema = T.StructType([*group_fields,
                               T.StructField("cluster_a", T.IntegerType(), False),
                               T.StructField("cluster_b", T.IntegerType(), False),
                               T.StructField("kind", T.StringType(), False),
                               T.StructField("trips", T.LongType(), False)])
        out_rows = [(*g, a, b, "intra" if a == b else "inter", int(found.get((*g, a, b), 0)))
                    for g in groups for a, b in pairs]
        return spark.createDataFrame(out_rows, schema)
    schema = T.StructType([T.StructField("cluster_a", T.IntegerType(), False),
                           T.StructField("cluster_b", T.IntegerType(), False)])
    grid = spark.createDataFrame(pairs, schema)
    out = grid.join(counts, ["cluster_a", "cluster_b"], "left")
    return out.select(
        "cluster_a", "cluster_b",
        F.when(F.col("cluster_a") == F.col("cluster_b"), "intra").otherwise("inter").alias("kind"),
        F.coalesce("trips", F.lit(0)).cast("bigint").alias("trips"))


def rank_flows(flows: DataFrame) -> DataFrame:
    """Rank intra-zone and inter-zone pairs separately, busiest first; ties by
    cluster_a then cluster_b.  The input has one row per zone pair, so the
    window sorts a table of k(k+1)/2 rows."""
    from pyspark.sql import Window
    w = Window.partitionBy("kind").orderBy(F.desc("trips"), "cluster_a", "cluster_b")
    return flows.select("kind", F.row_number().over(w).alias("rank"),
                        "cluster_a", "cluster_b", "trips")


MAP_VIEWS = {
    "pickup_by_pickup": ("pickup_longitude", "pickup_latitude", "pickup_cluster"),
    "dropoff_by_pickup": ("dropoff_longitude", "dropoff_latitude", "pickup_cluster"),
    "dropoff_by_dropoff": ("dropoff_longitude", "dropoff_latitude", "dropoff_cluster"),
}


def cluster_map(labelled: DataFrame, cells_per_degree: int = 100) -> DataFrame:
    """Trips per (view, grid cell, cluster) for the three zone maps, in one
    pass over the trips."""
    views = F.explode(F.array(*[
        F.struct(F.lit(v).alias("view"),
                 F.floor(F.col(lon) * cells_per_degree).cast("int").alias("cell_x"),
                 F.floor(F.col(lat) * cells_per_degree).cast("int").alias("cell_y"),
                 F.col(label).cast("int").alias("cluster"))
        for v, (lon, lat, label) in MAP_VIEWS.items()
    ])).alias("m")
    return (labelled.select(views)
            .groupBy("m.view", "m.cell_x", "m.cell_y", "m.cluster")
            .agg(F.count(F.lit(1)).alias("n_trips")))


def flows_by_part_of_day(labelled: DataFrame, centres: Centres) -> DataFrame:
    with_part = labelled.withColumn("part_of_day", cal.part_of_day("pickup_datetime"))
    return undirected_flows(with_part, centres, by=("part_of_day",)).drop("kind")


def cluster_pair_durations(labelled: DataFrame) -> DataFrame:
    """Per unordered zone pair with trips: count, mean log duration and mean
    great-circle km."""
    d = derive.with_distance(_unordered(labelled))
    return (d.groupBy("cluster_a", "cluster_b")
            .agg(F.count(F.lit(1)).alias("n_trips"),
                 F.avg("log_duration").alias("mean_log_duration"),
                 F.avg("great_circle_km").alias("mean_km")))


def landmark_clusters(landmarks: DataFrame, centres: Centres) -> DataFrame:
    """The nearest zone of each landmark and the great-circle km to its
    centre."""
    cid = geo.nearest_centre("longitude", "latitude", centres)
    labelled = landmarks.withColumn("cluster_id", cid)
    km = None
    for c, cx, cy in centres:
        d = geo.haversine_km("longitude", "latitude", F.lit(cx), F.lit(cy))
        km = F.when(F.col("cluster_id") == c, d) if km is None else km.when(F.col("cluster_id") == c, d)
    return labelled.select("landmark_id", "name", F.col("cluster_id").cast("int"),
                           km.alias("km_to_centre"))


def zone_pair_speed(labelled: DataFrame) -> DataFrame:
    """Per unordered zone pair and pickup hour: trips, mean great-circle
    speed in km/h (distance over meter time) and its spread, a view of
    congestion between zones over the day."""
    d = derive.with_distance(_unordered(labelled))
    speed = d["great_circle_km"] / (d["trip_duration"] / 3600.0)
    return (d.withColumn("_speed", speed)
            .groupBy("cluster_a", "cluster_b", F.hour("pickup_datetime").alias("hour"))
            .agg(F.count(F.lit(1)).alias("n_trips"), F.avg("_speed").alias("mean_kmh"),
                 F.stddev_pop("_speed").alias("sd_kmh")))


def zone_net_flow(labelled: DataFrame) -> DataFrame:
    """Per zone and hour of day: pickups in the zone, drop-offs in it, and the
    net inflow of cabs (drop-offs minus pickups).  A pickup counts at its
    pickup hour, a drop-off at pickup time plus meter time (the drop-off
    stamp can be missing).  Each trip becomes two rows, aggregated once."""
    dropoff_at = F.timestamp_add("SECOND", F.col("trip_duration"), F.col("pickup_datetime"))
    ends = F.explode(F.array(
        F.struct(F.col("pickup_cluster").alias("cluster_id"),
                 F.hour("pickup_datetime").alias("hour"), F.lit(1).alias("pickup")),
        F.struct(F.col("dropoff_cluster").alias("cluster_id"),
                 F.hour(dropoff_at).alias("hour"), F.lit(0).alias("pickup")))).alias("e")
    counts = (labelled.select(ends).groupBy("e.cluster_id", "e.hour")
              .agg(F.sum("e.pickup").cast("bigint").alias("n_pickups"),
                   F.sum(1 - F.col("e.pickup")).cast("bigint").alias("n_dropoffs")))
    return counts.withColumn("net_inflow", F.col("n_dropoffs") - F.col("n_pickups"))
