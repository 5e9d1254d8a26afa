"""Per-trip derived attributes: calendar buckets, weather hour key, distance,
and the temporal train/test split."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tripflow import config
from tripflow.functions import calendar as cal
from tripflow.functions import geo

CALENDAR_COLUMNS = ("day_of_month", "hour", "day_of_week", "part_of_day",
                    "weekend_or_weekday", "weekday_rush_hour")


def with_calendar(df: DataFrame, mode: str = "calendar", ts: str = "pickup_datetime") -> DataFrame:
    """Add day of month, hour, weekday name, part of day, weekend flag and
    rush-hour flag of ``ts``."""
    return df.withColumns({
        "day_of_month": F.dayofmonth(ts),
        "hour": F.hour(ts),
        "day_of_week": cal.day_of_week(ts, mode),
        "part_of_day": cal.part_of_day(ts),
        "weekend_or_weekday": cal.weekend_or_weekday(ts, mode),
        "weekday_rush_hour": cal.weekday_rush_hour(ts, mode),
    })


def with_hour_key(df: DataFrame) -> DataFrame:
    return df.withColumn("hour_key", cal.hour_key("pickup_datetime"))


def with_distance(df: DataFrame, radius: float = config.EARTH_RADIUS_KM) -> DataFrame:
    """Add great-circle km from pickup to drop-off, its log, and the log of
    the duration."""
    km = geo.haversine_km("pickup_longitude", "pickup_latitude",
                          "dropoff_longitude", "dropoff_latitude", radius)
    return df.withColumns({
        "great_circle_km": km,
        "log_great_circle": F.ln(km),
        "log_duration": F.ln(F.col("trip_duration")),
    })


def with_split(df: DataFrame, cutoff: str = config.SPLIT_DATE, mode: str = "calendar",
               cutoff_day: int = config.SPLIT_DAY_OF_MONTH) -> DataFrame:
    """Add ``split``: ``train`` before the cutoff, else ``test``.

    Calendar mode compares pickup dates, so months never merge; legacy mode
    compares the day of month.
    """
    if mode == "calendar":
        is_train = F.to_date("pickup_datetime") < F.lit(cutoff).cast("date")
    else:
        is_train = F.dayofmonth("pickup_datetime") < cutoff_day
    return df.withColumn("split", F.when(is_train, "train").otherwise("test"))
