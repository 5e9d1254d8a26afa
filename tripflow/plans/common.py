"""Inputs shared by the jobs."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from tripflow.operators import clean, versions, weather as wx
from tripflow.schemas import T
from tripflow.sources import tables


def trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.taxi_trips(spark, tables_dir)


def kept_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips passing the three cleaning rules; every later step reads these."""
    return clean.clean_trips(trips(spark, tables_dir))


def current_trips(spark: SparkSession, tables_dir: str, columns: Sequence[str] = ("*",)) -> DataFrame:
    """The latest version of each trip, where it passes the cleaning rules.  ``columns``
    are those to read besides what that takes: the id, upload time, duration and points."""
    needed = columns if "*" in columns else {"id", "uploaded_at", "trip_duration", *clean.COORDS, *columns}
    return clean.clean_trips(versions.latest_versions(trips(spark, tables_dir).select(*needed)))


def deliveries(feed: DataFrame, table_dir: str) -> Iterator[DataFrame]:
    """The rows of ``feed`` one upload date at a time, oldest first.

    They are stored by upload date under ``table_dir`` first.  Parquet files can't skip
    rows by a time without a zone, so each delivery would read the whole feed."""
    path = f"{table_dir}/deliveries/{uuid.uuid4().hex}"
    feed.withColumn("upload_date", F.to_date("uploaded_at")).write.partitionBy("upload_date").parquet(path)
    schema = T.StructType([*feed.schema.fields, T.StructField("upload_date", T.DateType())])
    stored = feed.sparkSession.read.schema(schema).parquet(path)
    for (day,) in stored.select("upload_date").distinct().orderBy("upload_date").collect():
        yield stored.filter(F.col("upload_date") == F.lit(day)).select(*feed.columns)


def weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed hourly observations, one row per observation."""
    return wx.read_weather(tables.weather_hourly(spark, tables_dir))


# DuckDB statements over the input tables registered as views under their
# names.  The fragments below are shared by the statements beside each
# job; each statement states what its job returns.

DECIMAL_RE_SQL = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'"

# Trips passing the three cleaning rules (a NaN coordinate fails the box).
KEPT_TRIPS_SQL = """kept AS (
    SELECT * FROM taxi_trips
    WHERE trip_duration BETWEEN 180 AND 21600
      AND pickup_longitude BETWEEN -74.03 AND -73.75
      AND dropoff_longitude BETWEEN -74.03 AND -73.75
      AND pickup_latitude BETWEEN 40.63 AND 40.85
      AND dropoff_latitude BETWEEN 40.63 AND 40.85
      AND NOT (pickup_longitude = dropoff_longitude AND pickup_latitude = dropoff_latitude))"""

# The first rule a trip fails, or NULL when it is kept.
REJECTION_REASON_SQL = """CASE
      WHEN NOT coalesce(trip_duration BETWEEN 180 AND 21600, false) THEN 'duration'
      WHEN pickup_longitude IS NOT NULL AND NOT isnan(pickup_longitude)
           AND pickup_latitude IS NOT NULL AND NOT isnan(pickup_latitude)
           AND dropoff_longitude IS NOT NULL AND NOT isnan(dropoff_longitude)
           AND dropoff_latitude IS NOT NULL AND NOT isnan(dropoff_latitude)
           AND pickup_longitude = dropoff_longitude AND pickup_latitude = dropoff_latitude
        THEN 'stationary'
      WHEN NOT coalesce(pickup_longitude BETWEEN -74.03 AND -73.75
                        AND dropoff_longitude BETWEEN -74.03 AND -73.75
                        AND pickup_latitude BETWEEN 40.63 AND 40.85
                        AND dropoff_latitude BETWEEN 40.63 AND 40.85, false) THEN 'bbox'
    END"""


# The latest version of each trip, where it passes the cleaning rules.
CURRENT_TRIPS_SQL = f"""latest_trips AS (
    SELECT * FROM taxi_trips QUALIFY row_number() OVER (PARTITION BY id ORDER BY uploaded_at DESC) = 1),
current_trips AS (SELECT * FROM latest_trips WHERE {REJECTION_REASON_SQL} IS NULL)"""


def _station_number_sql(col: str) -> str:
    return (f"CASE WHEN regexp_full_match(trim({col}), {DECIMAL_RE_SQL}) "
            f"AND TRY_CAST(trim({col}) AS DOUBLE) <> -9999 "
            f"THEN TRY_CAST(trim({col}) AS DOUBLE) END")


TEMPERATURE_SQL = _station_number_sql("temperature")
PRESSURE_SQL = _station_number_sql("pressure")
PRECIPITATION_SQL = (f"CASE WHEN trim(precipitation) = 'T' THEN 0.0 "
                     f"ELSE {_station_number_sql('precipitation')} END")

# Typed observations, one row per observation.
TYPED_WEATHER_SQL = f"""weather AS (
    SELECT obs_seq,
           CAST(try_strptime(trim(hour_key), '%m/%d/%Y %H:%M') AS TIMESTAMP) AS hour,
           {TEMPERATURE_SQL} AS temperature,
           {PRESSURE_SQL} AS pressure,
           {PRECIPITATION_SQL} AS precipitation
    FROM weather_hourly)"""

# The first observation (smallest obs_seq) of every hour.
WEATHER_LOOKUP_SQL = """lookup AS (
    SELECT DISTINCT w.hour, w.obs_seq, w.temperature, w.pressure, w.precipitation
    FROM weather w
    JOIN (SELECT hour, min(obs_seq) AS obs_seq FROM weather WHERE hour IS NOT NULL GROUP BY hour) f
      ON w.obs_seq = f.obs_seq AND w.hour = f.hour)"""

PART_OF_DAY_SQL = """CASE WHEN hour({t}) <= 6 THEN 'night' WHEN hour({t}) <= 11 THEN 'morning'
         WHEN hour({t}) <= 16 THEN 'afternoon' ELSE 'evening' END"""
WEEKEND_SQL = "CASE WHEN dayofweek({t}) IN (0, 6) THEN 'weekend' ELSE 'weekday' END"
RUSH_HOUR_SQL = """CASE WHEN dayofweek({t}) NOT IN (0, 6) AND hour({t}) IN (8, 9, 15, 16, 17, 18, 19)
         THEN 'Rush Hour' ELSE 'Normal' END"""
LEGACY_WEEKDAY_SQL = """CASE day({t}) % 7 WHEN 0 THEN 'Tuesday' WHEN 1 THEN 'Wednesday'
         WHEN 2 THEN 'Thursday' WHEN 3 THEN 'Friday' WHEN 4 THEN 'Saturday' WHEN 5 THEN 'Sunday'
         ELSE 'Monday' END"""
LEGACY_WEEKEND_SQL = "CASE WHEN day({t}) IN (4, 5) THEN 'weekend' ELSE 'weekday' END"
LEGACY_RUSH_HOUR_SQL = """CASE WHEN day({t}) NOT IN (4, 5) AND hour({t}) IN (8, 9, 15, 16, 17, 18, 19)
         THEN 'Rush Hour' ELSE 'Normal' END"""

_HAVERSINE_A = ("least(pow(sin(radians(dropoff_latitude - pickup_latitude) / 2), 2) "
                "+ cos(radians(pickup_latitude)) * cos(radians(dropoff_latitude)) "
                "* pow(sin(radians(dropoff_longitude - pickup_longitude) / 2), 2), 1.0)")
# Great-circle km from pickup to drop-off, R = 6371 km.
GREAT_CIRCLE_KM_SQL = f"(12742.0 * atan2(sqrt({_HAVERSINE_A}), sqrt(1 - {_HAVERSINE_A})))"


def calendar_sql(t: str, mode: str = "calendar") -> str:
    """Select-list of the calendar buckets of timestamp column ``t``."""
    if mode == "calendar":
        dow, wk, rush = f"dayname({t})", WEEKEND_SQL, RUSH_HOUR_SQL
    else:
        dow, wk, rush = LEGACY_WEEKDAY_SQL, LEGACY_WEEKEND_SQL, LEGACY_RUSH_HOUR_SQL
    return (f"CAST(day({t}) AS INTEGER) AS day_of_month, CAST(hour({t}) AS INTEGER) AS hour, "
            f"{dow.format(t=t)} AS day_of_week, {PART_OF_DAY_SQL.format(t=t)} AS part_of_day, "
            f"{wk.format(t=t)} AS weekend_or_weekday, {rush.format(t=t)} AS weekday_rush_hour")


# Kept trips numbered, so that repeated rows stay apart in per-row joins.
KEPT_NUMBERED_SQL = "kept_n AS (SELECT *, row_number() OVER () AS rn FROM kept)"

# Pickup and drop-off labels under the saved k = 3 model (nearest centre by
# squared degrees, ties to the smaller id).
LABELLED_SQL = """labelled AS (
    SELECT t.*,
      (SELECT cluster_id FROM zone_centroids z WHERE z.k = 3
        ORDER BY (t.pickup_longitude - z.longitude) * (t.pickup_longitude - z.longitude)
               + (t.pickup_latitude - z.latitude) * (t.pickup_latitude - z.latitude), cluster_id
        LIMIT 1) AS pickup_cluster,
      (SELECT cluster_id FROM zone_centroids z WHERE z.k = 3
        ORDER BY (t.dropoff_longitude - z.longitude) * (t.dropoff_longitude - z.longitude)
               + (t.dropoff_latitude - z.latitude) * (t.dropoff_latitude - z.latitude), cluster_id
        LIMIT 1) AS dropoff_cluster
    FROM kept_n t)"""

ZONE_PAIRS_SQL = """pairs AS (
    SELECT a.cluster_id AS cluster_a, b.cluster_id AS cluster_b
    FROM zone_centroids a JOIN zone_centroids b ON a.k = 3 AND b.k = 3 AND a.cluster_id <= b.cluster_id)"""
