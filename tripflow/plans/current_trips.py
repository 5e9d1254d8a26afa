"""An analysis-ready trips table kept current from daily deliveries.

The table holds the latest version of every trip with its cleaning outcome and
its pickup hour's weather, stored by pickup date.  A delivery adds a folder of its
own to each date that it changes.  Where it replaces a version, it leaves a mark
there under the old date, and readers skip marked versions; a date is rewritten
only once a quarter of its versions are replaced.  A small snapshot names the
folders of every date, so readers see a delivery whole or not at all.  Rejected
versions stay in the table, unseen by readers, so that an older version never
comes back when deliveries are repeated or arrive out of order.
"""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import Column, DataFrame, Row, SparkSession, functions as F

from tripflow import session
from tripflow.operators import clean, versions, weather as wx
from tripflow.operators.joins import broadcast_if_small, key_filters
from tripflow.plans import common
from tripflow.schemas import TAXI_TRIPS, TRIP_COLUMNS, T
from tripflow.streaming import snapshots

STORED = T.StructType([*TAXI_TRIPS.fields, *[T.StructField(c, T.DoubleType()) for c in wx.WEATHER_FIELDS],
                       T.StructField("outcome", T.StringType())])
DATES = "pickup_date date, folders array<string>, n_stored bigint, n_replaced bigint"
# The outcome of a mark: the version with its id and upload time is replaced.
REPLACED = "replaced"
# A date is rewritten when more than this share of its versions is replaced.
REWRITE_SHARE = 0.25


def _pickup_date() -> Column:
    return F.to_date("pickup_datetime")


def _dates(spark: SparkSession, table_dir: str) -> dict[date, Row]:
    newest = snapshots.read_latest(spark, f"{table_dir}/dates")
    return {r.pickup_date: r for r in newest.collect()} if newest is not None else {}


def date_folders(spark: SparkSession, table_dir: str) -> dict[date, list[str]]:
    """The folders that hold each pickup date now."""
    return {day: r.folders for day, r in _dates(spark, table_dir).items()}


def _stored(spark: SparkSession, dates: list[Row]) -> DataFrame:
    """All versions and marks of ``dates``."""
    if not dates:
        return spark.createDataFrame([], STORED)
    return spark.read.schema(STORED).parquet(*[folder for r in dates for folder in r[1]])


def _write_dates(rows: DataFrame, table_dir: str) -> str:
    """Write ``rows`` to a new folder with one folder per pickup date."""
    target = f"{table_dir}/trips/{uuid.uuid4().hex}"
    rows.withColumn("pickup_date", _pickup_date()).write.partitionBy("pickup_date").parquet(target)
    return target


def _current(stored: DataFrame) -> DataFrame:
    """The versions that no mark names.  Marks lie under the date of their version."""
    marks = stored.filter(F.col("outcome") == REPLACED).select("id", "uploaded_at")
    return stored.filter(F.col("outcome") != REPLACED).join(marks, ["id", "uploaded_at"], "left_anti")


def read_current(spark: SparkSession, table_dir: str) -> DataFrame:
    """The plausible trips of the table, one row per id."""
    rows = _current(_stored(spark, list(_dates(spark, table_dir).values())))
    return (rows.filter(F.col("outcome") == "kept")
            .select(_pickup_date().alias("pickup_date"), *TRIP_COLUMNS, *wx.WEATHER_FIELDS))


def apply_delivery(spark: SparkSession, table_dir: str, delivery: DataFrame, lookup: DataFrame) -> None:
    """Merge ``delivery`` into the table.  ``lookup`` has one weather row per
    hour.  Versions that the table has already, or has later ones of, change
    nothing."""
    dates = _dates(spark, table_dir)
    incoming = versions.latest_versions(delivery)
    # Only ids and times of the table are read here, and only rows of delivered ids go
    # on.  A mark is older than the version that replaced its own, so it is never the last.
    known = (_stored(spark, list(dates.values())).select("id", "uploaded_at", "pickup_datetime")
             .join(delivery.select("id"), "id", "left_semi")
             .groupBy("id").agg(F.max(F.struct("uploaded_at", "pickup_datetime")).alias("known")))
    newer = F.col("known").isNull() | (F.col("uploaded_at") > F.col("known.uploaded_at"))
    accepted = clean.with_outcome(incoming.join(known, "id", "left").filter(newer))
    accepted = wx.with_pickup_hour(accepted).join(lookup, "hour", "left")
    # Each accepted version, and a mark for the one that it replaces.
    mark = {"id": F.col("id"), "uploaded_at": F.col("known.uploaded_at"),
            "pickup_datetime": F.col("known.pickup_datetime"), "outcome": F.lit(REPLACED)}
    marks = F.struct(*[mark.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in STORED])
    version = F.struct(*STORED.names)
    rows = accepted.select(F.inline(F.when(F.col("known").isNull(), F.array(version)).otherwise(F.array(version, marks))))
    with key_filters(spark):
        target = _write_dates(rows, table_dir)
    replaced = F.count(F.when(F.col("outcome") == REPLACED, 1))
    written = spark.read.schema(STORED).parquet(target)
    changed = written.groupBy(_pickup_date().alias("day")).agg(F.count(F.lit(1)), replaced).collect()
    if not changed:
        return
    for day, n_rows, n_replaced in changed:
        old = dates.get(day) or Row(day, [], 0, 0)
        dates[day] = Row(day, [*old[1], f"{target}/pickup_date={day}"], old[2] + n_rows - n_replaced, old[3] + n_replaced)
    worn = [dates[day] for day, *_ in changed if dates[day][3] > REWRITE_SHARE * dates[day][2]]
    if worn:
        # Rebalancing gives a large date several files and small ones one each.
        target = _write_dates(_current(_stored(spark, worn)).withColumn("day", _pickup_date())
                              .hint("rebalance", "day").drop("day"), table_dir)
        for day, _, n_stored, n_replaced in worn:
            dates[day] = Row(day, [f"{target}/pickup_date={day}"], n_stored - n_replaced, 0)
            # A date whose trips all moved away has no folder any more.
            if n_stored == n_replaced:
                del dates[day]
    newest = snapshots.latest_number(spark, f"{table_dir}/dates")
    snapshots.write_snapshot(spark.createDataFrame(sorted(dates.values()), DATES).coalesce(1),
                             f"{table_dir}/dates", 0 if newest is None else newest + 1)


def publish_current_trips(spark: SparkSession, tables_dir: str,
                          table_dir: str | None = None) -> DataFrame:
    """Apply the feed's deliveries, one upload date at a time, and return the
    table: each trip's latest version if it is plausible, with its weather."""
    table_dir = table_dir or session.new_run_dir(spark, "publish_current_trips")
    feed = common.trips(spark, tables_dir)
    lookup = broadcast_if_small(wx.weather_lookup(common.weather(spark, tables_dir)))
    for delivery in common.deliveries(feed, table_dir):
        apply_delivery(spark, table_dir, delivery, lookup)
    return read_current(spark, table_dir)


# DuckDB statement stating what the job returns.

PUBLISH_CURRENT_TRIPS_SQL = f"""WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY uploaded_at DESC) AS rn FROM taxi_trips),
latest AS (SELECT * EXCLUDE rn, {common.REJECTION_REASON_SQL} AS reason FROM ranked WHERE rn = 1),
{common.TYPED_WEATHER_SQL}, {common.WEATHER_LOOKUP_SQL}
SELECT CAST(k.pickup_datetime AS DATE) AS pickup_date, k.* EXCLUDE reason, l.temperature, l.pressure,
       l.precipitation
FROM latest k LEFT JOIN lookup l ON l.hour = date_trunc('hour', k.pickup_datetime)
WHERE reason IS NULL"""
