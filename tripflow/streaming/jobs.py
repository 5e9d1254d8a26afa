"""Streaming jobs over the trip feed.

Each job reads the feed as a stream, applies the same operators as the batch
jobs, and publishes to a table with exactly-once semantics: file sinks commit
through their metadata log, and per-batch writers key their output by batch
id so that a replayed batch replaces its own output.  Progress lives in a
checkpoint folder, so a stopped job resumes where it left off.

``run_*`` functions start a query and return it; ``process`` runs one to the
end of the currently available input (``availableNow``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.streaming import StreamingQuery

from tripflow.functions import calendar as cal
from tripflow.operators import clean, profiles, weather as wx, zones
from tripflow.schemas import TRIP_COLUMNS
from tripflow.streaming import snapshots


@dataclass(frozen=True)
class Paths:
    """Where a streaming job keeps its checkpoint and its output."""

    root: str

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"

    def table(self, name: str) -> str:
        return f"{self.root}/{name}"


def _start(writer, available_now: bool, processing_time: str | None) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def process(*queries: StreamingQuery) -> None:
    """Wait until each query has processed its available input and stopped."""
    for q in queries:
        q.awaitTermination()


def run_clean(stream: DataFrame, paths: Paths, available_now: bool = True,
              processing_time: str | None = None) -> list[StreamingQuery]:
    """Append kept trips to ``kept`` and rejected trips with their reason to
    ``quarantine``; two file-sink queries with their own checkpoints."""
    kept = clean.clean_trips(stream)
    rejected = clean.rejected_trips(stream)
    q1 = _start(kept.writeStream.format("parquet").outputMode("append")
                .option("checkpointLocation", paths.checkpoint("kept"))
                .option("path", paths.table("kept")), available_now, processing_time)
    q2 = _start(rejected.writeStream.format("parquet").outputMode("append")
                .option("checkpointLocation", paths.checkpoint("quarantine"))
                .option("path", paths.table("quarantine")), available_now, processing_time)
    return [q1, q2]


def run_enrich(stream: DataFrame, weather: DataFrame, paths: Paths, available_now: bool = True,
               processing_time: str | None = None) -> StreamingQuery:
    """Append kept trips with the first observation of their pickup hour
    (a stream-static join against the broadcast hourly lookup)."""
    enriched = wx.attach_weather(clean.clean_trips(stream), weather)
    out = enriched.select("id", "pickup_datetime", "hour", "obs_seq", "temperature",
                          "pressure", "precipitation")
    return _start(out.writeStream.format("parquet").outputMode("append")
                  .option("checkpointLocation", paths.checkpoint("enriched"))
                  .option("path", paths.table("enriched")), available_now, processing_time)


def _snapshot_writer(table_dir: str, finish):
    def write(batch: DataFrame, batch_id: int) -> None:
        snapshots.write_snapshot(finish(batch), table_dir, batch_id)
    return write


def run_daily_profile(stream: DataFrame, paths: Paths, available_now: bool = True,
                      processing_time: str | None = None) -> StreamingQuery:
    """Per pickup date: kept trips and mean log duration, kept current in a
    snapshot table.  The state holds one row per date, so the complete result
    is small and is republished after every batch; late uploads update their
    own date and nothing is dropped."""
    daily = profiles.mean_log_duration(clean.clean_trips(stream),
                                       F.to_date("pickup_datetime"), "pickup_date")
    writer = (daily.writeStream.outputMode("complete")
              .option("checkpointLocation", paths.checkpoint("daily"))
              .foreachBatch(_snapshot_writer(paths.table("daily"), lambda b: b)))
    return _start(writer, available_now, processing_time)


def run_cluster_flows(stream: DataFrame, centres, paths: Paths, available_now: bool = True,
                      processing_time: str | None = None) -> StreamingQuery:
    """Running within-zone and between-zone counts under a saved zone model,
    republished (zero-filled, six rows for k = 3) after every batch."""
    labelled = zones.label_endpoints(clean.clean_trips(stream), centres)
    counts = (labelled.groupBy(F.least("pickup_cluster", "dropoff_cluster").alias("cluster_a"),
                               F.greatest("pickup_cluster", "dropoff_cluster").alias("cluster_b"))
              .agg(F.count(F.lit(1)).alias("trips")))

    def finish(batch: DataFrame) -> DataFrame:
        spark = batch.sparkSession
        ids = [c[0] for c in centres]
        grid = spark.createDataFrame([(a, b) for a in ids for b in ids if a <= b],
                                     "cluster_a int, cluster_b int")
        # A join could leave parts of the batch unread, and then their state is not saved.
        filled = grid.withColumn("trips", F.lit(0).cast("bigint")).unionByName(batch)
        return (filled.groupBy("cluster_a", "cluster_b").agg(F.sum("trips").alias("trips"))
                .select("cluster_a", "cluster_b",
                        F.when(F.col("cluster_a") == F.col("cluster_b"), "intra")
                        .otherwise("inter").alias("kind"), "trips"))

    writer = (counts.writeStream.outputMode("complete")
              .option("checkpointLocation", paths.checkpoint("flows"))
              .foreachBatch(_snapshot_writer(paths.table("flows"), finish)))
    return _start(writer, available_now, processing_time)


def run_latest_versions(stream: DataFrame, paths: Paths, available_now: bool = True,
                        processing_time: str | None = None) -> StreamingQuery:
    """Merge every batch into the latest-upload-per-id table.  Batch ``n``
    merges into the newest snapshot below ``n`` and writes snapshot ``n``, so
    a replayed batch rewrites the same snapshot and changes nothing."""
    table = paths.table("trips")

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        snapshots.merge_into_latest(spark, table, batch.select(*TRIP_COLUMNS), number=batch_id)

    writer = (stream.writeStream.option("checkpointLocation", paths.checkpoint("trips"))
              .foreachBatch(merge))
    return _start(writer, available_now, processing_time)


def hourly_windows(kept: DataFrame, lateness: str = "2 hours") -> DataFrame:
    """Hourly pickup windows with a lateness allowance.

    The watermark trails the latest pickup time seen by ``lateness``; a window
    is emitted once the watermark passes its end, and rows for windows already
    closed are dropped.  Pickup times are local and zone-less; windows align
    to local hours.
    """
    timed = kept.withColumn("_event", cal.event_time("pickup_datetime"))
    agg = (timed.withWatermark("_event", lateness)
           .groupBy(F.window("_event", "1 hour").alias("w"))
           .agg(F.count(F.lit(1)).alias("n_trips"),
                F.avg(F.ln("trip_duration")).alias("mean_log_duration")))
    return agg.select(cal.local_time("w.start").alias("window_start"),
                      cal.local_time("w.end").alias("window_end"),
                      "n_trips", "mean_log_duration")


def run_hourly_windows(stream: DataFrame, paths: Paths, lateness: str = "2 hours",
                       available_now: bool = True,
                       processing_time: str | None = None) -> StreamingQuery:
    """Append each closed hourly window of kept trips to ``windows``."""
    out = hourly_windows(clean.clean_trips(stream), lateness)
    return _start(out.writeStream.format("parquet").outputMode("append")
                  .option("checkpointLocation", paths.checkpoint("windows"))
                  .option("path", paths.table("windows")), available_now, processing_time)


VERSION = "id string, uploaded_at timestamp_ntz, trip_duration bigint, outcome string"
CORRECTION = ("id string, replaced_at timestamp_ntz, corrected_at timestamp_ntz, duration_before bigint, "
              "duration_after bigint, outcome_before string, outcome_after string")


def _corrections(versions: DataFrame, within_hours: int) -> DataFrame:
    """Each version beside the latest before it, where one of the two is ``new``."""
    by_time = Window.partitionBy("id").orderBy("uploaded_at", "new")
    # Copies stand side by side, and one that was known before comes first.
    distinct = (versions.withColumn("copy_of", F.lag("uploaded_at").over(by_time))
                .filter("copy_of is null or copy_of < uploaded_at"))
    before = F.lag(F.struct("uploaded_at", "trip_duration", "outcome", "new")).over(by_time)
    return (distinct.withColumn("old", before)
            .filter(f"(new or old.new) and uploaded_at <= old.uploaded_at + INTERVAL {within_hours} HOURS")
            .select("id", F.col("old.uploaded_at").alias("replaced_at"), F.col("uploaded_at").alias("corrected_at"),
                    F.col("old.trip_duration").alias("duration_before"), F.col("trip_duration").alias("duration_after"),
                    F.col("old.outcome").alias("outcome_before"), F.col("outcome").alias("outcome_after")))


def run_corrections(feed: DataFrame, again: DataFrame | None, paths: Paths, within_hours: int = 48,
                    lateness: str = "2 hours", available_now: bool = True,
                    processing_time: str | None = None) -> StreamingQuery:
    """Append to ``corrections`` each version of a trip beside the one that it replaces,
    the latest before it, if that was uploaded at most ``within_hours`` earlier.
    ``read_corrections`` reads the result.

    A batch also meets the versions that earlier ones left in ``recent``.  They stay
    there until uploads are ``lateness`` plus ``within_hours`` ahead of them, when none
    can meet them any more.  Both tables have a folder per batch, so a replayed batch
    replaces its own rows.  One reading of the feed holds both versions, so ``again``,
    a second one, is not needed and not read.
    """
    recent, found = paths.table("recent"), paths.table("corrections")

    def match(batch: DataFrame, batch_id: int) -> None:
        known = snapshots.read_latest(batch.sparkSession, recent, below=batch_id)
        versions = batch.withColumn("new", F.lit(True))
        if known is not None:
            versions = versions.unionByName(known.withColumn("new", F.lit(False)))
        snapshots.write_snapshot(_corrections(versions, within_hours), found, batch_id)
        newest = versions.agg(F.max("uploaded_at")).first()[0]
        kept_from = F.lit(newest).cast("timestamp_ntz") - F.expr(f"INTERVAL {within_hours} HOURS") - F.expr(
            f"INTERVAL {lateness}")
        snapshots.write_snapshot(versions.drop("new").filter(F.col("uploaded_at") >= kept_from)
                                 .dropDuplicates(["id", "uploaded_at"]), recent, batch_id)

    judged = clean.with_outcome(feed).select(*[c.split()[0] for c in VERSION.split(", ")])
    return _start(judged.writeStream.option("checkpointLocation", paths.checkpoint("corrections"))
                  .foreachBatch(match), available_now, processing_time)


def read_corrections(spark: SparkSession, paths: Paths) -> DataFrame:
    """Each correction beside the version that it replaces.  Where a version between the
    two came in a later batch, the latest one counts."""
    table = paths.table("corrections")
    folders = [snapshots.snapshot_path(table, n) for n in snapshots.snapshot_numbers(spark, table)]
    if not folders:
        return spark.createDataFrame([], CORRECTION)
    names = [c.split()[0] for c in CORRECTION.split(", ")]
    latest = F.max_by(F.struct(*[c for c in names if c not in ("id", "corrected_at")]), "replaced_at").alias("m")
    return (spark.read.schema(CORRECTION).parquet(*folders).groupBy("id", "corrected_at").agg(latest)
            .select("id", "corrected_at", "m.*").select(*names))


def read_sink(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def read_snapshot(spark: SparkSession, table_dir: str, empty_schema: str) -> DataFrame:
    latest = snapshots.read_latest(spark, table_dir)
    return latest if latest is not None else spark.createDataFrame([], empty_schema)
