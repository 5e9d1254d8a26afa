"""Duration profiles over the kept trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tripflow import config, session
from tripflow.functions import calendar as cal
from tripflow.operators import profiles
from tripflow.plans import common
from tripflow.sources import sinks


def duration_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean log duration per pickup date; months never merge."""
    return profiles.mean_log_duration(common.kept_trips(spark, tables_dir),
                                      F.to_date("pickup_datetime"), "pickup_date")


def _by(spark, tables_dir, expr, name):
    return profiles.mean_log_duration(common.kept_trips(spark, tables_dir), expr, name)


def duration_by_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean log duration per weekday of the pickup date."""
    return _by(spark, tables_dir, cal.day_of_week("pickup_datetime"), "day_of_week")


def duration_by_weekday_legacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean log duration per weekday named from day of month modulo 7."""
    return _by(spark, tables_dir, cal.day_of_week("pickup_datetime", "legacy"), "day_of_week")


def duration_by_part_of_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean log duration for night, morning, afternoon and evening pickups."""
    return _by(spark, tables_dir, cal.part_of_day("pickup_datetime"), "part_of_day")


def duration_by_weekend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekdays against weekends by the real calendar."""
    return _by(spark, tables_dir, cal.weekend_or_weekday("pickup_datetime"), "weekend_or_weekday")


def duration_by_weekend_legacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekdays against weekends in legacy mode (only the 4th and 5th of
    the month are weekend)."""
    return _by(spark, tables_dir, cal.weekend_or_weekday("pickup_datetime", "legacy"),
               "weekend_or_weekday")


def duration_by_rush_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekday rush hours against all other times."""
    return _by(spark, tables_dir, cal.weekday_rush_hour("pickup_datetime"), "weekday_rush_hour")


def duration_by_rush_hour_legacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rush hour in legacy mode (every day but the 4th and 5th is a
    weekday)."""
    return _by(spark, tables_dir, cal.weekday_rush_hour("pickup_datetime", "legacy"),
               "weekday_rush_hour")


def log_duration_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """30 equal-width bins of ln(duration), all present."""
    return profiles.log_duration_histogram(common.kept_trips(spark, tables_dir),
                                           config.HISTOGRAM_BINS)


def log_duration_peak(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fullest bin of the log-duration histogram."""
    return profiles.log_duration_peak(log_duration_histogram(spark, tables_dir))


def log_log_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per kept trip: log great-circle km and log duration."""
    return profiles.log_log_pairs(common.kept_trips(spark, tables_dir))


def log_log_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept trips on a 0.1 x 0.1 grid of log distance by log duration."""
    return profiles.log_log_density(log_log_pairs(spark, tables_dir))


def log_log_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares line of log duration on log distance."""
    return profiles.log_log_fit(log_log_pairs(spark, tables_dir))


def duration_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles and 90th percentile of duration per part of day."""
    return profiles.duration_quantiles(common.kept_trips(spark, tables_dir),
                                       cal.part_of_day("pickup_datetime").alias("part_of_day"))


def duration_profile_report(spark: SparkSession, tables_dir: str,
                            out_dir: str | None = None) -> DataFrame:
    """All five profiles in one table; each profile (sorted by bucket, in
    ``profile_reports/profile=<name>``), the histogram and the per-trip
    log-log pairs are also written as outputs."""
    out_dir = out_dir or session.new_run_dir(spark, "duration_profile_report")
    kept = common.kept_trips(spark, tables_dir)
    table = sinks.write_table(profiles.duration_profiles(kept), f"{out_dir}/profiles")
    result = spark.read.parquet(table)
    # One small job writes every profile as its own folder of
    # "bucket : n_trips : mean" lines, sorted by bucket.
    lines = result.select(
        "profile", "bucket",
        F.concat_ws(" : ", "bucket", F.format_string("%d : %.6f", "n_trips",
                                                      "mean_log_duration")).alias("value"))
    # Already ordered by (profile, bucket), the rows need no further sort by
    # the partitioned writer, so each folder keeps bucket order.
    (lines.coalesce(1).sortWithinPartitions("profile", "bucket").select("profile", "value")
     .write.mode("overwrite").partitionBy("profile").text(f"{out_dir}/profile_reports"))
    sinks.write_table(profiles.log_duration_histogram(kept), f"{out_dir}/histogram")
    sinks.write_table(profiles.log_log_pairs(kept), f"{out_dir}/log_log_pairs")
    return result


def speed_envelope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typical, near-top and top speed of kept trips per kilometre of distance,
    to see whether a speed limit bounds how fast a distance is covered."""
    return profiles.speed_envelope(common.kept_trips(spark, tables_dir))


# DuckDB statements stating what each job above returns; the tests compare
# each job with its statement.

_K = f"WITH {common.KEPT_TRIPS_SQL}"
_MEAN = "CAST(count(*) AS BIGINT) AS n_trips, avg(ln(trip_duration)) AS mean_log_duration"


def _profile_sql(key: str, name: str) -> str:
    return f"{_K} SELECT {key.format(t='pickup_datetime')} AS {name}, {_MEAN} FROM kept GROUP BY 1"


DURATION_BY_DAY_SQL = _profile_sql("CAST({t} AS DATE)", "pickup_date")
DURATION_BY_WEEKDAY_SQL = _profile_sql("dayname({t})", "day_of_week")
DURATION_BY_WEEKDAY_LEGACY_SQL = _profile_sql(common.LEGACY_WEEKDAY_SQL, "day_of_week")
DURATION_BY_PART_OF_DAY_SQL = _profile_sql(common.PART_OF_DAY_SQL, "part_of_day")
DURATION_BY_WEEKEND_SQL = _profile_sql(common.WEEKEND_SQL, "weekend_or_weekday")
DURATION_BY_WEEKEND_LEGACY_SQL = _profile_sql(common.LEGACY_WEEKEND_SQL, "weekend_or_weekday")
DURATION_BY_RUSH_HOUR_SQL = _profile_sql(common.RUSH_HOUR_SQL, "weekday_rush_hour")
DURATION_BY_RUSH_HOUR_LEGACY_SQL = _profile_sql(common.LEGACY_RUSH_HOUR_SQL, "weekday_rush_hour")

_HISTOGRAM_CTES = f"""{_K},
x AS (SELECT ln(trip_duration) AS x FROM kept),
r AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 30 AS w FROM x),
c AS (SELECT CASE WHEN r.w > 0 THEN least(greatest(CAST(floor((x.x - r.lo) / r.w) AS INTEGER), 0), 29)
                  ELSE 0 END AS bin, count(*) AS n
      FROM x, r GROUP BY 1),
h AS (SELECT CAST(b.range AS INTEGER) AS bin, r.lo + b.range * r.w AS lower,
             r.lo + (b.range + 1) * r.w AS upper, CAST(coalesce(c.n, 0) AS BIGINT) AS n_trips
      FROM range(30) b CROSS JOIN r LEFT JOIN c ON c.bin = b.range)"""

LOG_DURATION_HISTOGRAM_SQL = f"{_HISTOGRAM_CTES} SELECT * FROM h"

LOG_DURATION_PEAK_SQL = f"""{_HISTOGRAM_CTES}
SELECT bin, lower, upper, (lower + upper) / 2 AS centre, exp((lower + upper) / 2) AS centre_seconds,
       n_trips
FROM h ORDER BY n_trips DESC, bin LIMIT 1"""

_PAIRS = f"""{_K}, pairs AS (
    SELECT id, ln({common.GREAT_CIRCLE_KM_SQL}) AS log_distance, ln(trip_duration) AS log_duration
    FROM kept)"""

LOG_LOG_PAIRS_SQL = f"{_PAIRS} SELECT * FROM pairs"

LOG_LOG_DENSITY_SQL = f"""{_PAIRS}
SELECT CAST(floor(log_distance * 10) AS INTEGER) AS distance_cell,
       CAST(floor(log_duration * 10) AS INTEGER) AS duration_cell, CAST(count(*) AS BIGINT) AS n_trips
FROM pairs GROUP BY 1, 2"""

LOG_LOG_FIT_SQL = f"""{_PAIRS}
SELECT CAST(count(*) AS BIGINT) AS n,
       CASE WHEN var_pop(log_distance) > 0
            THEN covar_pop(log_distance, log_duration) / var_pop(log_distance) END AS slope,
       CASE WHEN var_pop(log_distance) > 0
            THEN avg(log_duration) - covar_pop(log_distance, log_duration) / var_pop(log_distance)
                 * avg(log_distance) END AS intercept,
       CASE WHEN var_pop(log_distance) > 0
            THEN pow(corr(log_distance, log_duration), 2) END AS r2
FROM pairs"""

DURATION_PROFILE_REPORT_SQL = f"""{_K}
SELECT 'date' AS profile, strftime(pickup_datetime, '%Y-%m-%d') AS bucket, {_MEAN} FROM kept GROUP BY 2
UNION ALL
SELECT 'weekday', dayname(pickup_datetime), {_MEAN} FROM kept GROUP BY 2
UNION ALL
SELECT 'part_of_day', {common.PART_OF_DAY_SQL.format(t='pickup_datetime')}, {_MEAN} FROM kept GROUP BY 2
UNION ALL
SELECT 'weekend', {common.WEEKEND_SQL.format(t='pickup_datetime')}, {_MEAN} FROM kept GROUP BY 2
UNION ALL
SELECT 'rush_hour', {common.RUSH_HOUR_SQL.format(t='pickup_datetime')}, {_MEAN} FROM kept GROUP BY 2"""

SPEED_ENVELOPE_SQL = f"""{_K},
d AS (SELECT {common.GREAT_CIRCLE_KM_SQL} AS km, trip_duration FROM kept),
s AS (SELECT CAST(floor(km) AS INTEGER) AS km_band, km / (trip_duration / 3600.0) AS speed FROM d),
r AS (SELECT *, row_number() OVER (PARTITION BY km_band ORDER BY speed) AS place,
             count(*) OVER (PARTITION BY km_band) AS n FROM s)
SELECT km_band, count(*) AS n_trips, min(speed) FILTER (100 * place >= 50 * n) AS median_speed_kmh,
       min(speed) FILTER (100 * place >= 99 * n) AS p99_speed_kmh, max(speed) AS top_speed_kmh
FROM r GROUP BY km_band"""
