"""Jobs about places: landmarks, crowded spots and the number of places served."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, functions as F

from tripflow import session
from tripflow.operators import occupancy, places, sharing
from tripflow.plans import common
from tripflow.sources import sinks, tables


def trips_under_way(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current trips under way at every minute: how many cabs the city needs at once."""
    return occupancy.trips_under_way(common.current_trips(spark, tables_dir))


def trips_near_landmarks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept trips that start or end within 1 km of each landmark, and their durations."""
    return places.trips_near_landmarks(common.kept_trips(spark, tables_dir), tables.landmarks(spark, tables_dir))


def pickup_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places of any shape where pickups crowd together, with the nearest landmark."""
    return places.pickup_hotspots(common.kept_trips(spark, tables_dir), tables.landmarks(spark, tables_dir))


def place_counts_any_range(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """How many different places pickups came from, for every stretch of seven days
    and for the whole feed.  The sketches per date are written to ``sketches`` and
    answer for any other range without reading a trip."""
    out_dir = out_dir or session.new_run_dir(spark, "place_counts_any_range")
    sketches = spark.read.parquet(sinks.write_table(
        places.place_sketches(common.kept_trips(spark, tables_dir)), f"{out_dir}/sketches"))
    first, last = sketches.agg(F.min("pickup_date"), F.max("pickup_date")).first()
    if first is None:
        return places.place_counts(sketches, [])
    weeks = [(first + timedelta(days=i), first + timedelta(days=i + 6)) for i in range((last - first).days - 5)]
    return places.place_counts(sketches, sorted({*weeks, (first, last)}))


def shareable_trips(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per pickup hour the current trips, and those that could have shared a cab: another
    left within 10 minutes and 1 km, for a place within 1 km.  What the search needs
    of the current trips is written to ``points``, since it reads them several times."""
    out_dir = out_dir or session.new_run_dir(spark, "shareable_trips")
    points = common.current_trips(spark, tables_dir, ["pickup_datetime"]).select("id", "pickup_datetime", *sharing.ENDS)
    return sharing.shareable_trips(spark.read.parquet(sinks.write_table(points, f"{out_dir}/points")))


# DuckDB statements stating what the jobs above return.

TRIPS_UNDER_WAY_SQL = f"""WITH {common.CURRENT_TRIPS_SQL},
spans AS (
    SELECT pickup_datetime AS t0, pickup_datetime + to_seconds(trip_duration) AS t1 FROM current_trips),
minutes AS (
    SELECT unnest(generate_series(date_trunc('minute', t0), t1, INTERVAL 1 MINUTE)) AS minute, t0, t1 FROM spans)
SELECT minute, CAST(count(*) AS BIGINT) AS n_trips FROM minutes WHERE minute >= t0 AND minute < t1 GROUP BY 1"""


def _km_sql(lon1: str, lat1: str, lon2: str, lat2: str) -> str:
    """Great-circle km between two points."""
    a = (f"least(pow(sin(radians({lat2} - {lat1}) / 2), 2) + cos(radians({lat1})) * cos(radians({lat2})) "
         f"* pow(sin(radians({lon2} - {lon1}) / 2), 2), 1.0)")
    return f"(12742.0 * atan2(sqrt({a}), sqrt(1 - {a})))"


_FROM = _km_sql("k.pickup_longitude", "k.pickup_latitude", "l.longitude", "l.latitude")
_TO = _km_sql("k.dropoff_longitude", "k.dropoff_latitude", "l.longitude", "l.latitude")

TRIPS_NEAR_LANDMARKS_SQL = f"""WITH {common.KEPT_TRIPS_SQL},
near AS (SELECT l.landmark_id, {_FROM} <= 1 AS starts, {_TO} <= 1 AS ends, ln(k.trip_duration) AS log
         FROM kept k CROSS JOIN landmarks l)
SELECT l.landmark_id, any_value(l.name) AS name, CAST(count(*) FILTER (WHERE starts) AS BIGINT) AS n_from,
       CAST(count(*) FILTER (WHERE ends) AS BIGINT) AS n_to,
       avg(log) FILTER (WHERE starts) AS mean_log_duration_from, avg(log) FILTER (WHERE ends) AS mean_log_duration_to
FROM landmarks l LEFT JOIN near USING (landmark_id) GROUP BY l.landmark_id"""

_NEAREST = _km_sql("s.longitude", "s.latitude", "l.longitude", "l.latitude")

PICKUP_HOTSPOTS_SQL = f"""WITH RECURSIVE {common.KEPT_TRIPS_SQL},
cells AS (
    SELECT CAST(floor(500 * pickup_longitude) AS INTEGER) AS x, CAST(floor(500 * pickup_latitude) AS INTEGER) AS y,
           count(*) AS n, sum(pickup_longitude) AS lon, sum(pickup_latitude) AS lat
    FROM kept GROUP BY 1, 2),
dense AS (SELECT * FROM cells WHERE n * 1000 >= (SELECT count(*) FROM kept)),
linked AS (
    SELECT x, y, x AS to_x, y AS to_y FROM dense
    UNION
    SELECT r.x, r.y, d.x, d.y FROM linked r JOIN dense d ON abs(r.to_x - d.x) <= 1 AND abs(r.to_y - d.y) <= 1),
named AS (SELECT x, y, min({{'x': to_x, 'y': to_y}}) AS first FROM linked GROUP BY x, y),
spots AS (
    SELECT first.x AS cell_x, first.y AS cell_y, count(*) AS n_cells, CAST(sum(n) AS BIGINT) AS n_pickups,
           sum(lon) / sum(n) AS longitude, sum(lat) / sum(n) AS latitude
    FROM named JOIN dense USING (x, y) GROUP BY 1, 2),
near AS (SELECT cell_x, cell_y, min({{'km': {_NEAREST}, 'id': landmark_id}}) AS near
         FROM spots s CROSS JOIN landmarks l GROUP BY 1, 2)
SELECT s.*, near.id AS landmark_id, near.km AS km_to_landmark FROM spots s LEFT JOIN near USING (cell_x, cell_y)"""

_PICKUPS = _km_sql("a.pickup_longitude", "a.pickup_latitude", "b.pickup_longitude", "b.pickup_latitude")
_DROPOFFS = _km_sql("a.dropoff_longitude", "a.dropoff_latitude", "b.dropoff_longitude", "b.dropoff_latitude")

SHAREABLE_TRIPS_SQL = f"""WITH {common.CURRENT_TRIPS_SQL},
matched AS (
    SELECT DISTINCT a.id FROM current_trips a JOIN current_trips b
      ON b.pickup_datetime >= a.pickup_datetime - INTERVAL 10 MINUTE
     AND b.pickup_datetime <= a.pickup_datetime + INTERVAL 10 MINUTE
    WHERE a.id <> b.id AND {_PICKUPS} <= 1 AND {_DROPOFFS} <= 1)
SELECT CAST(pickup_datetime AS DATE) AS pickup_date, CAST(hour(pickup_datetime) AS INTEGER) AS hour,
       CAST(count(*) AS BIGINT) AS n_trips, CAST(count(m.id) AS BIGINT) AS n_shareable
FROM current_trips c LEFT JOIN matched m USING (id) GROUP BY 1, 2"""
