"""The trip feed as a stream.

Vendors' uploads land as Parquet files in a folder; the stream picks up new
files in arrival order.  A path may name a folder or a single file (a file is
matched through a one-character glob so that its folder is the stream's base
path).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripflow import schemas, session
from tripflow.sources import paths


def stream_path(path: str, is_file: bool) -> str:
    """A path the file stream source accepts for ``path``: a folder as it is,
    a single file through a one-character glob on its name."""
    path = path.rstrip("/")
    if not is_file:
        return path
    folder, name = path.rsplit("/", 1)
    return f"{folder}/[{name[0]}]{name[1:]}"


def trip_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None
                ) -> DataFrame:
    """Read the trip feed at ``path`` (a folder of uploads, or one file) as a
    stream with the explicit schema."""
    fs, p, _ = paths.filesystem(spark, path)
    is_file = bool(fs.exists(p)) and bool(fs.getFileStatus(p).isFile())
    reader = spark.readStream.schema(schemas.TAXI_TRIPS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(path, is_file))


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """Outputs and checkpoints of one streaming job over one source.  Each
    source gets its own folder, so a checkpoint is never reused for another
    feed."""
    return session.job_output_dir(spark, job, source)
