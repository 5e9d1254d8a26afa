"""Trips under way at each minute, by a sweep over their starts and ends."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

MICROS_PER_MINUTE = 60_000_000
MINUTES_PER_DAY = 1440


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def trips_under_way(trips: DataFrame) -> DataFrame:
    """``minute, n_trips`` for every full minute at which a trip is under way: from
    its pickup, included, until ``trip_duration`` seconds later, excluded.

    A trip adds one at its first full minute and takes it away at the first one after
    its end.  These changes are summed per minute, so what is left grows with the time
    covered and not with the trips; then each day starts from the sum of the days
    before and is added up by itself.
    """
    start = F.timestamp_diff("MICROSECOND", _epoch(), F.col("pickup_datetime"))

    def full_minute(micros: Column) -> Column:
        return ((micros + F.pmod(-micros, F.lit(MICROS_PER_MINUTE))) / MICROS_PER_MINUTE).cast("long")

    def change(micros: Column, by: int) -> Column:
        return F.struct(full_minute(micros).alias("minute"), F.lit(by).alias("change"))

    changes = (trips.select(start.alias("start"), "trip_duration")
               .select(F.inline(F.array(change(F.col("start"), 1),
                                        change(F.col("start") + F.col("trip_duration") * 1_000_000, -1))))
               .groupBy("minute").agg(F.sum("change").alias("change"))
               .withColumn("day", F.floor(F.col("minute") / MINUTES_PER_DAY)))
    # A row per day, those without changes included.
    span = changes.agg(F.min("day").alias("first"), F.max("day").alias("last")).filter("first is not null")
    days = span.select(F.explode(F.sequence("first", "last")).alias("day"))
    before = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    starts = (days.join(changes.groupBy("day").agg(F.sum("change").alias("net")), "day", "left")
              .select("day", F.coalesce(F.sum("net").over(before), F.lit(0)).alias("at_start")))
    minutes = starts.select("day", "at_start", F.explode(F.sequence(
        F.col("day") * MINUTES_PER_DAY, F.col("day") * MINUTES_PER_DAY + MINUTES_PER_DAY - 1)).alias("minute"))
    so_far = F.sum(F.coalesce("change", F.lit(0))).over(Window.partitionBy("day").orderBy("minute"))
    return (minutes.join(changes, ["day", "minute"], "left")
            .select(F.timestamp_add("MINUTE", F.col("minute"), _epoch()).alias("minute"),
                    (F.col("at_start") + so_far).alias("n_trips"))
            .filter("n_trips > 0"))
