"""Zone labels and flows under the saved zone models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tripflow import config, session
from tripflow.functions import geo
from tripflow.operators import demand, silhouette as sil
from tripflow.operators import zones
from tripflow.plans import common
from tripflow.sources import sinks, tables

ZONE_K = 3


def _labelled(spark: SparkSession, tables_dir: str, k: int = ZONE_K):
    centres = zones.model_centres(tables.zone_centroids(spark, tables_dir), k)
    return zones.label_endpoints(common.kept_trips(spark, tables_dir), centres), centres


def label_endpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickup and drop-off zone of each kept trip under the saved k = 3
    model."""
    labelled, _ = _labelled(spark, tables_dir)
    return labelled.select("id", "pickup_cluster", "dropoff_cluster")


def cluster_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per ordered (pickup zone, drop-off zone), zero-filled."""
    labelled, centres = _labelled(spark, tables_dir)
    return zones.cluster_flows(labelled, centres)


def undirected_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips within and between zones, both directions together."""
    labelled, centres = _labelled(spark, tables_dir)
    return zones.undirected_flows(labelled, centres)


def rank_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Intra-zone and inter-zone flows ranked separately, busiest first."""
    return zones.rank_flows(undirected_flows(spark, tables_dir))


def cluster_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per 0.01-degree cell for the three zone maps."""
    labelled, _ = _labelled(spark, tables_dir)
    return zones.cluster_map(labelled)


def landmark_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The saved zone holding each landmark and the km to its centre."""
    centres = zones.model_centres(tables.zone_centroids(spark, tables_dir), ZONE_K)
    return zones.landmark_clusters(tables.landmarks(spark, tables_dir), centres)


def flows_by_part_of_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone-pair flows split by part of day of the pickup."""
    labelled, centres = _labelled(spark, tables_dir)
    return zones.flows_by_part_of_day(labelled, centres)


def cluster_pair_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean log duration and mean km per unordered zone pair."""
    labelled, _ = _labelled(spark, tables_dir)
    return zones.cluster_pair_durations(labelled)


def zone_hourly_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept pickups per saved k = 3 zone and hour of day, with their mean log
    duration: the demand curve of each zone over the day."""
    labelled, _ = _labelled(spark, tables_dir)
    return (labelled.groupBy(F.col("pickup_cluster").alias("cluster_id"),
                             F.hour("pickup_datetime").alias("hour"))
            .agg(F.count(F.lit(1)).alias("n_pickups"),
                 F.avg(F.ln("trip_duration")).alias("mean_log_duration")))


def zone_pair_speed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean great-circle speed of kept trips per pair of saved zones (both
    directions together) and pickup hour."""
    labelled, _ = _labelled(spark, tables_dir)
    return zones.zone_pair_speed(labelled)


def zone_net_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickups, drop-offs and net inflow of kept trips per saved k = 3 zone
    and hour of day."""
    labelled, _ = _labelled(spark, tables_dir)
    return zones.zone_net_flow(labelled)


ENDPOINTS = {"pickup": ("pickup_longitude", "pickup_latitude"),
             "dropoff": ("dropoff_longitude", "dropoff_latitude")}


def given_centroid_silhouettes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silhouette of kept pickups and of kept drop-offs labelled by each saved
    model: per endpoint, one label column per model, all scored together."""
    models = zones.all_models(tables.zone_centroids(spark, tables_dir))
    kept = common.kept_trips(spark, tables_dir)
    all_centres = [c for cs in models.values() for c in cs]
    near = (sum(c[1] for c in all_centres) / len(all_centres),
            sum(c[2] for c in all_centres) / len(all_centres))
    names = [f"l{k}" for k in models]
    rows = []
    for endpoint, (lon, lat) in ENDPOINTS.items():
        pts = kept.select(F.col(lon).alias("x"), F.col(lat).alias("y"),
                          *[geo.nearest_centre(lon, lat, centres).alias(name)
                            for name, centres in zip(names, models.values())])
        scores = sil.label_silhouettes(pts, names, sil.label_statistics(pts, names, near), near)
        rows += [(endpoint, k, score) for k, score in zip(models, scores)]
    return spark.createDataFrame(rows, "endpoint string, k int, silhouette double")


def forecast_zone_demand(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Pickups of every saved zone and hour of the week after the training rows, with
    their forecast from the three weeks before.  The error per zone, beside that of
    repeating the last week, is written to ``errors``."""
    out_dir = out_dir or session.new_run_dir(spark, "forecast_zone_demand")
    labelled, centres = _labelled(spark, tables_dir)
    forecast = spark.read.parquet(sinks.write_table(
        demand.forecast_demand(labelled, [c[0] for c in centres], config.SPLIT_DATE), f"{out_dir}/forecast"))
    sinks.write_table(demand.forecast_errors(forecast), f"{out_dir}/errors")
    return forecast.drop("last_week")


# DuckDB statements stating what each job above returns; the tests compare
# each job with its statement.

_L = f"WITH {common.KEPT_TRIPS_SQL}, {common.KEPT_NUMBERED_SQL}, {common.LABELLED_SQL}"

LABEL_ENDPOINTS_SQL = f"{_L} SELECT id, pickup_cluster, dropoff_cluster FROM labelled"

CLUSTER_FLOWS_SQL = f"""{_L},
grid AS (SELECT a.cluster_id AS pickup_cluster, b.cluster_id AS dropoff_cluster
         FROM zone_centroids a JOIN zone_centroids b ON a.k = 3 AND b.k = 3),
counts AS (SELECT pickup_cluster, dropoff_cluster, count(*) AS n FROM labelled GROUP BY 1, 2)
SELECT g.pickup_cluster, g.dropoff_cluster, CAST(coalesce(c.n, 0) AS BIGINT) AS trips
FROM grid g LEFT JOIN counts c USING (pickup_cluster, dropoff_cluster)"""

_UNDIRECTED = f"""{_L}, {common.ZONE_PAIRS_SQL},
counts AS (SELECT least(pickup_cluster, dropoff_cluster) AS cluster_a,
                  greatest(pickup_cluster, dropoff_cluster) AS cluster_b, count(*) AS n
           FROM labelled GROUP BY 1, 2),
flows AS (SELECT p.cluster_a, p.cluster_b,
                 CASE WHEN p.cluster_a = p.cluster_b THEN 'intra' ELSE 'inter' END AS kind,
                 CAST(coalesce(c.n, 0) AS BIGINT) AS trips
          FROM pairs p LEFT JOIN counts c USING (cluster_a, cluster_b))"""

UNDIRECTED_FLOWS_SQL = f"{_UNDIRECTED} SELECT * FROM flows"

RANK_FLOWS_SQL = f"""{_UNDIRECTED}
SELECT kind, CAST(row_number() OVER (PARTITION BY kind ORDER BY trips DESC, cluster_a, cluster_b)
                  AS INTEGER) AS rank,
       cluster_a, cluster_b, trips
FROM flows"""

CLUSTER_MAP_SQL = f"""{_L}
SELECT 'pickup_by_pickup' AS view, CAST(floor(pickup_longitude * 100) AS INTEGER) AS cell_x,
       CAST(floor(pickup_latitude * 100) AS INTEGER) AS cell_y, pickup_cluster AS cluster,
       CAST(count(*) AS BIGINT) AS n_trips FROM labelled GROUP BY 1, 2, 3, 4
UNION ALL
SELECT 'dropoff_by_pickup', CAST(floor(dropoff_longitude * 100) AS INTEGER),
       CAST(floor(dropoff_latitude * 100) AS INTEGER), pickup_cluster, count(*)
FROM labelled GROUP BY 1, 2, 3, 4
UNION ALL
SELECT 'dropoff_by_dropoff', CAST(floor(dropoff_longitude * 100) AS INTEGER),
       CAST(floor(dropoff_latitude * 100) AS INTEGER), dropoff_cluster, count(*)
FROM labelled GROUP BY 1, 2, 3, 4"""

LANDMARK_CLUSTERS_SQL = """WITH lab AS (
    SELECT l.landmark_id, l.name, l.longitude, l.latitude,
      (SELECT cluster_id FROM zone_centroids z WHERE z.k = 3
        ORDER BY (l.longitude - z.longitude) * (l.longitude - z.longitude)
               + (l.latitude - z.latitude) * (l.latitude - z.latitude), cluster_id LIMIT 1) AS cluster_id
    FROM landmarks l),
j AS (SELECT lab.*, z.longitude AS cx, z.latitude AS cy
      FROM lab JOIN zone_centroids z ON z.k = 3 AND z.cluster_id = lab.cluster_id),
a AS (SELECT *, least(pow(sin(radians(cy - latitude) / 2), 2)
                 + cos(radians(latitude)) * cos(radians(cy)) * pow(sin(radians(cx - longitude) / 2), 2),
                 1.0) AS a FROM j)
SELECT landmark_id, name, cluster_id, 12742.0 * atan2(sqrt(a), sqrt(1 - a)) AS km_to_centre FROM a"""

FLOWS_BY_PART_OF_DAY_SQL = f"""{_L}, {common.ZONE_PAIRS_SQL},
parted AS (SELECT *, {common.PART_OF_DAY_SQL.format(t='pickup_datetime')} AS part_of_day FROM labelled),
counts AS (SELECT part_of_day, least(pickup_cluster, dropoff_cluster) AS cluster_a,
                  greatest(pickup_cluster, dropoff_cluster) AS cluster_b, count(*) AS n
           FROM parted GROUP BY 1, 2, 3),
parts AS (SELECT DISTINCT part_of_day FROM parted)
SELECT parts.part_of_day, p.cluster_a, p.cluster_b, CAST(coalesce(c.n, 0) AS BIGINT) AS trips
FROM parts CROSS JOIN pairs p
LEFT JOIN counts c ON c.part_of_day = parts.part_of_day AND c.cluster_a = p.cluster_a
                  AND c.cluster_b = p.cluster_b"""

CLUSTER_PAIR_DURATIONS_SQL = f"""{_L}
SELECT least(pickup_cluster, dropoff_cluster) AS cluster_a,
       greatest(pickup_cluster, dropoff_cluster) AS cluster_b, CAST(count(*) AS BIGINT) AS n_trips,
       avg(ln(trip_duration)) AS mean_log_duration, avg({common.GREAT_CIRCLE_KM_SQL}) AS mean_km
FROM labelled GROUP BY 1, 2"""

# Silhouette of the saved models' labels in closed form: per label the count,
# mean point and mean squared norm (coordinates shifted near the data), then
# each point's mean squared distance to every label.
GIVEN_CENTROID_SILHOUETTES_SQL = f"""WITH {common.KEPT_TRIPS_SQL}, {common.KEPT_NUMBERED_SQL},
pts AS (SELECT 'pickup' AS endpoint, rn, pickup_longitude AS x, pickup_latitude AS y FROM kept_n
        UNION ALL
        SELECT 'dropoff', rn, dropoff_longitude, dropoff_latitude FROM kept_n),
models AS (SELECT DISTINCT k FROM zone_centroids),
lab AS (SELECT p.endpoint, m.k, p.rn, p.x + 73.9 AS x, p.y - 40.75 AS y,
          (SELECT cluster_id FROM zone_centroids z WHERE z.k = m.k
            ORDER BY (p.x - z.longitude) * (p.x - z.longitude) + (p.y - z.latitude) * (p.y - z.latitude),
                     cluster_id LIMIT 1) AS label
        FROM pts p CROSS JOIN models m),
stats AS (SELECT endpoint, k, label, count(*) AS n, avg(x) AS mx, avg(y) AS my, avg(x * x + y * y) AS q
          FROM lab GROUP BY 1, 2, 3),
d AS (SELECT l.endpoint, l.k, l.rn, l.label, s.label AS other, s.n,
             (l.x * l.x + l.y * l.y) - 2 * (l.x * s.mx + l.y * s.my) + s.q AS dist
      FROM lab l JOIN stats s ON s.endpoint = l.endpoint AND s.k = l.k),
per AS (SELECT endpoint, k, rn, count(*) AS n_labels,
               max(CASE WHEN other = label THEN n END) AS n_own,
               max(CASE WHEN other = label AND n > 1 THEN dist * n / (n - 1) END) AS a,
               min(CASE WHEN other <> label THEN dist END) AS b
        FROM d GROUP BY endpoint, k, rn, label),
s AS (SELECT endpoint, k, CASE WHEN n_labels < 2 THEN NULL WHEN n_own = 1 THEN 0.0
                                WHEN greatest(a, b) > 0 THEN (b - a) / greatest(a, b) ELSE 0.0 END AS s
      FROM per),
grid AS (SELECT e.endpoint, m.k FROM (VALUES ('pickup'), ('dropoff')) e(endpoint) CROSS JOIN models m)
SELECT g.endpoint, CAST(g.k AS INTEGER) AS k, avg(s.s) AS silhouette
FROM grid g LEFT JOIN s ON s.endpoint = g.endpoint AND s.k = g.k GROUP BY 1, 2"""

ZONE_HOURLY_DEMAND_SQL = f"""{_L}
SELECT pickup_cluster AS cluster_id, CAST(hour(pickup_datetime) AS INTEGER) AS hour,
       CAST(count(*) AS BIGINT) AS n_pickups, avg(ln(trip_duration)) AS mean_log_duration
FROM labelled GROUP BY 1, 2"""

ZONE_PAIR_SPEED_SQL = f"""{_L}
SELECT least(pickup_cluster, dropoff_cluster) AS cluster_a,
       greatest(pickup_cluster, dropoff_cluster) AS cluster_b,
       CAST(hour(pickup_datetime) AS INTEGER) AS hour, CAST(count(*) AS BIGINT) AS n_trips,
       avg({common.GREAT_CIRCLE_KM_SQL} / (trip_duration / 3600.0)) AS mean_kmh,
       stddev_pop({common.GREAT_CIRCLE_KM_SQL} / (trip_duration / 3600.0)) AS sd_kmh
FROM labelled GROUP BY 1, 2, 3"""

ZONE_NET_FLOW_SQL = f"""{_L},
ends AS (SELECT pickup_cluster AS cluster_id, hour(pickup_datetime) AS hour, 1 AS pickup FROM labelled
         UNION ALL
         SELECT dropoff_cluster, hour(pickup_datetime + trip_duration * INTERVAL 1 SECOND), 0
         FROM labelled)
SELECT cluster_id, CAST(hour AS INTEGER) AS hour, CAST(sum(pickup) AS BIGINT) AS n_pickups,
       CAST(sum(1 - pickup) AS BIGINT) AS n_dropoffs,
       CAST(sum(1 - pickup) - sum(pickup) AS BIGINT) AS net_inflow
FROM ends GROUP BY 1, 2"""
