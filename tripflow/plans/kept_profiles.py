"""Duration profiles kept current from daily deliveries.

The profiles are stored as sums per pickup hour, since every calendar bucket is a set
of whole hours.  A delivery looks up the stored version of each of its trips.  Where
its own is newer, the old version's duration is taken out of its hour and the new one
put into its own, so no other trip is counted again.  Logs are summed as decimals,
which makes taking out exact.

Versions are appended, never rewritten, in folders by delivery and by a hash of the
trip id; a delivery reads only the hash buckets that hold its ids.  Versions and hours
of one delivery share a number, and the hours are written last, so a delivery that was
stopped half-way is as if it had never been applied.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tripflow import session
from tripflow.operators import clean, profiles, versions
from tripflow.operators.joins import key_filters
from tripflow.plans import common
from tripflow.streaming import snapshots

# Buckets by trip id; it must stay the same for the life of a table.
N_BUCKETS = 16
LOG_TYPE = "decimal(18,15)"
STORED = (f"id string, uploaded_at timestamp_ntz, hour timestamp_ntz, log_duration {LOG_TYPE}, "
          f"old_hour timestamp_ntz, old_log {LOG_TYPE}, v int, bucket int")
HOURS = "pickup_datetime timestamp_ntz, n_trips bigint, sum_log decimal(38,15)"


def _bucket(n_buckets: int) -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(n_buckets)).cast("int").alias("bucket")


def _hour() -> Column:
    return F.to_date("pickup_datetime").cast("timestamp_ntz") + F.make_dt_interval(hours=F.hour("pickup_datetime"))


def _hours(spark: SparkSession, table_dir: str) -> DataFrame:
    newest = snapshots.read_latest(spark, f"{table_dir}/hours")
    return spark.createDataFrame([], HOURS) if newest is None else newest


def apply_delivery(spark: SparkSession, table_dir: str, delivery: DataFrame, n_buckets: int = N_BUCKETS) -> None:
    """Bring the profiles up to date with ``delivery``.  Versions that are stored
    already, or older than the stored one of their trip, change nothing."""
    last = snapshots.latest_number(spark, f"{table_dir}/hours")
    number = 0 if last is None else last + 1
    # An implausible version counts in no hour, but still replaces the one before it.
    kept = F.col("outcome") == "kept"
    incoming = clean.with_outcome(versions.latest_versions(delivery)).select(
        "id", "uploaded_at", F.when(kept, _hour()).alias("hour"),
        F.when(kept, profiles.log_duration().cast(LOG_TYPE)).alias("log_duration"), _bucket(n_buckets))
    if last is None:
        known = spark.createDataFrame([], "id string, known_at timestamp_ntz, old_hour timestamp_ntz, "
                                          f"old_log {LOG_TYPE}")
    else:
        hit = [r.bucket for r in delivery.select(_bucket(n_buckets)).distinct().collect()]
        stored = spark.read.schema(STORED).parquet(f"{table_dir}/versions")
        known = (stored.filter((F.col("v") <= last) & F.col("bucket").isin(hit))
                 .join(delivery.select("id"), "id", "left_semi").groupBy("id")
                 .agg(F.max(F.struct("uploaded_at", "hour", "log_duration")).alias("old"))
                 .select("id", F.col("old.uploaded_at").alias("known_at"), F.col("old.hour").alias("old_hour"),
                         F.col("old.log_duration").alias("old_log")))
    newer = F.col("known_at").isNull() | (F.col("uploaded_at") > F.col("known_at"))
    path = snapshots.snapshot_path(f"{table_dir}/versions", number)
    with key_filters(spark):
        (incoming.join(known, "id", "left").filter(newer).drop("known_at")
         .hint("rebalance", "bucket").write.mode("overwrite").partitionBy("bucket").parquet(path))

    accepted = spark.read.schema(STORED).parquet(path)

    def move(hour: str, sign: int, log: str) -> Column:
        return F.struct(F.col(hour).alias("pickup_datetime"), F.lit(sign).cast("long").alias("n_trips"),
                        (F.col(log) * sign).cast(LOG_TYPE).alias("sum_log"))

    moves = accepted.select(F.inline(F.array(move("hour", 1, "log_duration"), move("old_hour", -1, "old_log"))))
    hours = (_hours(spark, table_dir).unionByName(moves.filter("pickup_datetime is not null"))
             .groupBy("pickup_datetime")
             .agg(F.sum("n_trips").alias("n_trips"), F.sum("sum_log").cast("decimal(38,15)").alias("sum_log"))
             .filter("n_trips > 0"))
    snapshots.write_snapshot(hours.coalesce(1), f"{table_dir}/hours", number)


def read_profiles(spark: SparkSession, table_dir: str) -> DataFrame:
    """The profiles of the trips that are current after the deliveries so far."""
    hours = _hours(spark, table_dir)
    return profiles.profiles_of_hours(hours.select(
        "pickup_datetime", "n_trips", F.col("n_trips").alias("n_logs"), F.col("sum_log").cast("double").alias("sum_log")))


def profiles_kept_current(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """Apply the feed's deliveries, one upload date at a time, and return the
    duration profiles of the current trips."""
    table_dir = table_dir or session.new_run_dir(spark, "profiles_kept_current")
    feed = common.trips(spark, tables_dir).select("id", "uploaded_at", "pickup_datetime", "trip_duration",
                                                  *clean.COORDS)
    for delivery in common.deliveries(feed, table_dir):
        apply_delivery(spark, table_dir, delivery)
    return read_profiles(spark, table_dir)


# DuckDB statement stating what the job returns.

PROFILES_KEPT_CURRENT_SQL = f"""WITH {common.CURRENT_TRIPS_SQL},
p AS (
    SELECT trip_duration, unnest([
        {{'profile': 'date', 'bucket': strftime(pickup_datetime, '%Y-%m-%d')}},
        {{'profile': 'weekday', 'bucket': dayname(pickup_datetime)}},
        {{'profile': 'part_of_day', 'bucket': {common.PART_OF_DAY_SQL.format(t='pickup_datetime')}}},
        {{'profile': 'weekend', 'bucket': {common.WEEKEND_SQL.format(t='pickup_datetime')}}},
        {{'profile': 'rush_hour', 'bucket': {common.RUSH_HOUR_SQL.format(t='pickup_datetime')}}}]) AS p
    FROM current_trips)
SELECT p.profile AS profile, p.bucket AS bucket, CAST(count(*) AS BIGINT) AS n_trips,
       avg(ln(trip_duration)) AS mean_log_duration
FROM p GROUP BY 1, 2"""
