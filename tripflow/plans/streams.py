"""Streaming jobs over the trip feed in ``tables_dir``, each run to the end
of the available input and returning its published table.

Rerunning a job resumes from its checkpoint: input already processed is not
processed again, so the published table keeps one copy of every row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripflow.operators import zones
from tripflow.plans import common
from tripflow.schemas import TRIP_COLUMNS
from tripflow.sources import tables
from tripflow.streaming import jobs, source

TRIP_SCHEMA = ("id string, vendor_id int, pickup_datetime timestamp_ntz, "
               "dropoff_datetime timestamp_ntz, passenger_count int, pickup_longitude double, "
               "pickup_latitude double, dropoff_longitude double, dropoff_latitude double, "
               "store_and_fwd_flag string, trip_duration bigint, uploaded_at timestamp_ntz")


def _feed(spark: SparkSession, tables_dir: str, job: str):
    path = tables.table_path(tables_dir, "taxi_trips")
    return source.trip_stream(spark, path), jobs.Paths(source.job_dir(spark, job, path))


def stream_clean_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept trips appended as the feed arrives; rejects go to a quarantine."""
    stream, paths = _feed(spark, tables_dir, "stream_clean_trips")
    jobs.process(*jobs.run_clean(stream, paths))
    return jobs.read_sink(spark, paths.table("kept")).select(*TRIP_COLUMNS)


def stream_enrich_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept trips with their pickup hour's first observation, as they arrive."""
    stream, paths = _feed(spark, tables_dir, "stream_enrich_trips")
    jobs.process(jobs.run_enrich(stream, common.weather(spark, tables_dir), paths))
    return jobs.read_sink(spark, paths.table("enriched"))


def stream_daily_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pickup date trip counts and mean log duration, kept current."""
    stream, paths = _feed(spark, tables_dir, "stream_daily_profile")
    jobs.process(jobs.run_daily_profile(stream, paths))
    return jobs.read_snapshot(spark, paths.table("daily"),
                              "pickup_date date, n_trips bigint, mean_log_duration double")


def stream_cluster_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running zone-pair flows under the saved three-zone model."""
    centres = zones.model_centres(tables.zone_centroids(spark, tables_dir), 3)
    stream, paths = _feed(spark, tables_dir, "stream_cluster_flows")
    jobs.process(jobs.run_cluster_flows(stream, centres, paths))
    return jobs.read_snapshot(spark, paths.table("flows"),
                              "cluster_a int, cluster_b int, kind string, trips bigint")


def stream_latest_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The streaming feed upserted into a latest-upload-per-id table."""
    stream, paths = _feed(spark, tables_dir, "stream_latest_versions")
    jobs.process(jobs.run_latest_versions(stream, paths))
    return jobs.read_snapshot(spark, paths.table("trips"), TRIP_SCHEMA).select(*TRIP_COLUMNS)


def stream_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each corrected trip version beside the one it replaces, sent within two days."""
    stream, paths = _feed(spark, tables_dir, "stream_corrections")
    jobs.process(jobs.run_corrections(stream, None, paths))
    return jobs.read_corrections(spark, paths)


def stream_hourly_windows_watermark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closed hourly pickup windows of kept trips, two hours' lateness
    allowed."""
    stream, paths = _feed(spark, tables_dir, "stream_hourly_windows_watermark")
    jobs.process(jobs.run_hourly_windows(stream, paths))
    return jobs.read_sink(spark, paths.table("windows"))


# DuckDB statement stating what the job returns.

STREAM_CORRECTIONS_SQL = f"""WITH versions AS (
    SELECT id, uploaded_at, any_value(trip_duration) AS duration,
           any_value(coalesce({common.REJECTION_REASON_SQL}, 'kept')) AS outcome
    FROM taxi_trips GROUP BY id, uploaded_at),
pairs AS (
    SELECT id, lag(uploaded_at) OVER w AS replaced_at, uploaded_at AS corrected_at,
           lag(duration) OVER w AS duration_before, duration AS duration_after,
           lag(outcome) OVER w AS outcome_before, outcome AS outcome_after
    FROM versions WINDOW w AS (PARTITION BY id ORDER BY uploaded_at))
SELECT * FROM pairs WHERE corrected_at <= replaced_at + INTERVAL 48 HOURS"""
