"""Read the study's Parquet tables with their explicit schemas.

Each table lives at ``<tables_dir>/<name>.parquet``.  Columns are selected by
the caller, so the scan reads only what a job uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tripflow import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(tables_dir, name))


def taxi_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw trip feed: twelve columns, as vendors upload it."""
    return read_table(spark, tables_dir, "taxi_trips")


def weather_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The station's hourly observations, every field as text."""
    return read_table(spark, tables_dir, "weather_hourly")


def trip_csv_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw text lines of the trips CSV files."""
    return read_table(spark, tables_dir, "trip_csv_lines")


def landmarks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landmarks")


def zone_centroids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Centres of saved pickup-zone models, one model per k."""
    return read_table(spark, tables_dir, "zone_centroids")


def read_trips_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read trips CSV files (header line, the eleven trip columns in file
    order) with the fixed schema, never an inferred one.  Malformed values
    become null; use ``tripflow.plans.raw_lines`` for a strict parse with a
    quarantine of bad lines."""
    schema = schemas.T.StructType([f for f in schemas.TAXI_TRIPS.fields
                                   if f.name in schemas.CSV_TRIP_COLUMNS])
    return (spark.read.schema(schema).option("header", True).option("mode", "PERMISSIVE")
            .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss").csv(path))


def read_trip_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of the trips CSV files under ``path`` as text (``value``), each
    without its line feed; a carriage return stays."""
    return (spark.read.schema("value string").option("lineSep", "\n")
            .option("recursiveFileLookup", True).text(path))


def read_weather_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read station CSV files (header line) with every field as text, in the
    station layout; ``obs_seq`` orders the rows by file name, then by place in the
    file, so the first observation of an hour can be told apart.  Type the
    result with ``tripflow.operators.weather.read_weather``."""
    text_fields = [f for f in schemas.WEATHER_HOURLY.fields if f.name != "obs_seq"]
    raw = spark.read.schema(schemas.T.StructType(text_fields)).option("header", True).csv(path)
    place = F.struct("_metadata.file_path", "_metadata.file_block_start",
                     F.monotonically_increasing_id().alias("row"))
    return raw.select("*", place.alias("obs_seq"))
