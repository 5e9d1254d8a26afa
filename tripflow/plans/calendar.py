"""Per-trip calendar buckets, distance and the train/test split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripflow.operators import derive
from tripflow.plans import common


def _calendar(spark: SparkSession, tables_dir: str, mode: str) -> DataFrame:
    return derive.with_calendar(common.kept_trips(spark, tables_dir), mode).select(
        "id", "pickup_datetime", *derive.CALENDAR_COLUMNS)


def trip_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar buckets of each kept trip by the real calendar."""
    return _calendar(spark, tables_dir, "calendar")


def trip_calendar_legacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar buckets derived from the day of month alone (legacy
    mode)."""
    return _calendar(spark, tables_dir, "legacy")


def trip_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Great-circle km of each kept trip, with the logs of distance and
    duration."""
    return derive.with_distance(common.kept_trips(spark, tables_dir)).select(
        "id", "great_circle_km", "log_great_circle", "log_duration")


def split_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train before the cutoff date, test from it on."""
    return derive.with_split(common.kept_trips(spark, tables_dir)).select(
        "id", "pickup_datetime", "split")


# DuckDB statements stating what each job above returns; the tests compare
# each job with its statement.

TRIP_CALENDAR_SQL = f"""WITH {common.KEPT_TRIPS_SQL}
SELECT id, pickup_datetime, {common.calendar_sql('pickup_datetime')} FROM kept"""

TRIP_CALENDAR_LEGACY_SQL = f"""WITH {common.KEPT_TRIPS_SQL}
SELECT id, pickup_datetime, {common.calendar_sql('pickup_datetime', 'legacy')} FROM kept"""

TRIP_DISTANCE_SQL = f"""WITH {common.KEPT_TRIPS_SQL}
SELECT id, {common.GREAT_CIRCLE_KM_SQL} AS great_circle_km,
       ln({common.GREAT_CIRCLE_KM_SQL}) AS log_great_circle, ln(trip_duration) AS log_duration
FROM kept"""

SPLIT_BY_DAY_SQL = f"""WITH {common.KEPT_TRIPS_SQL}
SELECT id, pickup_datetime,
       CASE WHEN CAST(pickup_datetime AS DATE) < DATE '2025-06-24' THEN 'train' ELSE 'test' END
         AS split
FROM kept"""
