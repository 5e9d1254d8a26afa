"""Streaming jobs: fed in upload order in several files, stopped part-way and
restarted from their checkpoints, they end with the batch results."""

import os

import pytest
from pyspark.sql import functions as F

from tests.compare import compare
from tripflow.operators import clean, versions, weather as wx, zones
from tripflow.plans import common, streams
from tripflow.schemas import TRIP_COLUMNS
from tripflow.sources import tables
from tripflow.streaming import jobs, snapshots, source


def land(spark, trips, landing, parts, start, stop):
    """Write upload-ordered slices ``start..stop-1`` of ``trips`` as files."""
    ordered = trips.withColumn("_part", F.ntile(parts).over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy("uploaded_at", "id")))
    for p in range(start, stop):
        (ordered.filter(F.col("_part") == p + 1).drop("_part").coalesce(1)
         .write.mode("overwrite").parquet(f"{landing}/part={p:03d}"))


def rows(df):
    return [tuple(r) for r in df.collect()]


def same(a, b):
    diff = compare(a.columns, rows(a), b.columns, rows(b))
    assert diff is None, diff


def feed(spark, landing):
    # Each upload slice is its own folder; the stream reads one per batch.
    return (spark.readStream.schema(tables.schemas.TAXI_TRIPS)
            .option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true")
            .parquet(landing))


def test_clean_and_flows_resume_without_double_counting(spark, data_dir, scratch):
    tables_dir = f"{data_dir}/odd"
    trips = common.trips(spark, tables_dir)
    landing = os.path.join(scratch, "landing")
    paths = jobs.Paths(os.path.join(scratch, "out"))
    centres = zones.model_centres(tables.zone_centroids(spark, tables_dir), 3)

    land(spark, trips, landing, 4, 0, 2)
    jobs.process(*jobs.run_clean(feed(spark, landing), paths))
    jobs.process(jobs.run_cluster_flows(feed(spark, landing), centres, paths))
    jobs.process(jobs.run_daily_profile(feed(spark, landing), paths))
    land(spark, trips, landing, 4, 2, 4)
    for _ in range(2):
        jobs.process(*jobs.run_clean(feed(spark, landing), paths))
        jobs.process(jobs.run_cluster_flows(feed(spark, landing), centres, paths))
        jobs.process(jobs.run_daily_profile(feed(spark, landing), paths))

    kept = spark.read.parquet(paths.table("kept")).select(*TRIP_COLUMNS)
    same(kept, clean.clean_trips(trips))
    quarantine = spark.read.parquet(paths.table("quarantine"))
    same(quarantine.select(*TRIP_COLUMNS, "reason"), clean.rejected_trips(trips))
    flows = snapshots.read_latest(spark, paths.table("flows"))
    same(flows, zones.undirected_flows(zones.label_endpoints(clean.clean_trips(trips), centres),
                                       centres))
    daily = snapshots.read_latest(spark, paths.table("daily"))
    from tripflow.plans import profiles
    same(daily, profiles.duration_by_day(spark, tables_dir))


def test_flows_are_counted_where_no_side_is_broadcast(spark, data_dir, scratch):
    tables_dir = f"{data_dir}/odd"
    paths = jobs.Paths(os.path.join(scratch, "out"))
    centres = zones.model_centres(tables.zone_centroids(spark, tables_dir), 3)
    land(spark, common.trips(spark, tables_dir), os.path.join(scratch, "landing"), 2, 0, 2)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        jobs.process(jobs.run_cluster_flows(feed(spark, os.path.join(scratch, "landing")), centres, paths))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    same(snapshots.read_latest(spark, paths.table("flows")), zones.undirected_flows(
        zones.label_endpoints(common.kept_trips(spark, tables_dir), centres), centres))


def test_enrich_stream_matches_batch(spark, data_dir, scratch):
    tables_dir = f"{data_dir}/sf0.001"
    trips = common.trips(spark, tables_dir)
    landing = os.path.join(scratch, "landing")
    paths = jobs.Paths(os.path.join(scratch, "out"))
    land(spark, trips, landing, 3, 0, 3)
    weather = common.weather(spark, tables_dir)
    jobs.process(jobs.run_enrich(feed(spark, landing), weather, paths))
    got = spark.read.parquet(paths.table("enriched"))
    want = wx.attach_weather(clean.clean_trips(trips), weather).select(*got.columns)
    same(got, want)


def test_latest_versions_any_batching_and_replay(spark, data_dir, scratch):
    tables_dir = f"{data_dir}/odd"
    trips = common.trips(spark, tables_dir)
    landing = os.path.join(scratch, "landing")
    paths = jobs.Paths(os.path.join(scratch, "out"))
    land(spark, trips, landing, 5, 0, 3)
    jobs.process(jobs.run_latest_versions(feed(spark, landing), paths))
    land(spark, trips, landing, 5, 3, 5)
    jobs.process(jobs.run_latest_versions(feed(spark, landing), paths))
    table = paths.table("trips")
    want = versions.latest_versions(trips)
    same(snapshots.read_latest(spark, table).select(*TRIP_COLUMNS), want)
    # Replaying the last batch rewrites the same snapshot with the same rows.
    last = snapshots.latest_number(spark, table)
    snapshots.merge_into_latest(spark, table, trips, number=last)
    same(snapshots.read_latest(spark, table).select(*TRIP_COLUMNS), want)


def test_hourly_windows_drop_rows_behind_the_watermark(spark, scratch):
    import datetime as dt
    from tests.rows import trip, trips_df
    # Made-up feed in three uploads: hour-8 trips, a noon trip, then a trip
    # from 1 am.  Late rows are judged against the watermark of the previous
    # batch, so the 1 am trip, arriving after the watermark has passed 7 am,
    # is dropped.
    uploads = [
        [trip(id=f"a{i}", pickup_datetime=dt.datetime(2025, 6, 4, 8, 10 + i)) for i in range(3)],
        [trip(id="b", pickup_datetime=dt.datetime(2025, 6, 4, 12, 5))],
        [trip(id="late", pickup_datetime=dt.datetime(2025, 6, 4, 1, 0))],
    ]
    landing = os.path.join(scratch, "landing")
    for i, rows_ in enumerate(uploads):
        trips_df(spark, rows_).coalesce(1).write.parquet(f"{landing}/part={i:03d}")
    paths = jobs.Paths(os.path.join(scratch, "out"))
    jobs.process(jobs.run_hourly_windows(feed(spark, landing), paths, lateness="1 hour"))
    got = {(r.window_start, r.n_trips) for r in spark.read.parquet(paths.table("windows")).collect()}
    assert (dt.datetime(2025, 6, 4, 8), 3) in got
    assert all(start != dt.datetime(2025, 6, 4, 1) for start, _ in got)


def test_registered_hourly_windows_equal_a_batch_count(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    want = {r.start: (r.n, r.mean) for r in common.kept_trips(spark, tables).groupBy(
        F.date_trunc("hour", "pickup_datetime").cast("timestamp_ntz").alias("start")).agg(
        F.count("*").alias("n"), F.avg(F.ln("trip_duration")).alias("mean")).collect()}
    got = {r.window_start: (r.n_trips, r.mean_log_duration)
           for r in streams.stream_hourly_windows_watermark(spark, tables).collect()}
    # Only windows that the lateness allowance keeps open at the end are missing.
    assert all(got[s] == pytest.approx(want[s]) for s in got)
    assert sorted(want)[:len(got)] == sorted(got) and len(want) - len(got) <= 3


def test_stream_path_accepts_a_single_file():
    assert source.stream_path("/x/y/taxi_trips.parquet", True) == "/x/y/[t]axi_trips.parquet"
    assert source.stream_path("/x/y/uploads.parquet/", False) == "/x/y/uploads.parquet"
