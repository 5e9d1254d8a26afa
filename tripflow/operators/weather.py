"""Hourly weather: typing the station's text fields, choosing one observation
per hour, and attaching it to trips by pickup hour.

The station file holds one row per observation; some hours have none and some
have two or three (special reports and late corrections appended at the end of
the file).  The lookup keeps the first observation of each hour in file order
(smallest ``obs_seq``), so joining it to trips never multiplies a trip.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from tripflow.functions import calendar as cal
from tripflow.functions import text
from tripflow.operators.joins import broadcast_if_small

# The study reads these station fields, by zero-based position in the file:
# hour text 0, temperature 1, pressure 5, precipitation 10.
WEATHER_POSITIONS = (0, 1, 5, 10)
WEATHER_FIELDS = ("temperature", "pressure", "precipitation")
MISSING_NUMBER = -9999.0
TRACE = "T"
CLOCK_PATTERN = r"^(0?[1-9]|1[0-2]):([0-5][0-9]) ?[AP]M$"


def station_number(raw: Column) -> Column:
    """A station reading: decimal text gives its value, ``-9999`` means
    missing, anything else is null."""
    v = text.parse_decimal(F.trim(raw))
    return F.when(v != MISSING_NUMBER, v)


def precipitation_amount(raw: Column) -> Column:
    """Precipitation in mm; a trace (``T``) reads as 0."""
    t = F.trim(raw)
    return F.when(t == TRACE, F.lit(0.0)).otherwise(station_number(t))


def read_weather(raw: DataFrame, positions: tuple[int, int, int, int] = WEATHER_POSITIONS,
                 order_col: str = "obs_seq", keep: Sequence[Column] = ()) -> DataFrame:
    """Typed observations: ``obs_seq, hour, temperature, pressure,
    precipitation``, one row per observation, rows never merged.

    ``positions`` picks the hour, temperature, pressure and precipitation
    fields by position in the station layout; ``keep`` adds more columns.
    """
    cols = raw.columns
    hour_c, temp_c, pres_c, prec_c = (cols[p] for p in positions)
    return raw.select(
        F.col(order_col).alias("obs_seq"),
        text.parse_hour_key(F.col(hour_c)).alias("hour"),
        station_number(F.col(temp_c)).alias("temperature"),
        station_number(F.col(pres_c)).alias("pressure"),
        precipitation_amount(F.col(prec_c)).alias("precipitation"), *keep)


def weather_bad_values(raw: DataFrame) -> DataFrame:
    """Fields whose text does not give a usable number, with the text as it is.

    A trace of precipitation is a valid reading and is not reported.
    """
    parsed = {
        "temperature": station_number(F.col("temperature")),
        "pressure": station_number(F.col("pressure")),
        "precipitation": precipitation_amount(F.col("precipitation")),
    }
    long = raw.select(
        "obs_seq", "hour_key",
        F.explode(F.array(*[
            F.struct(F.lit(name).alias("field"), F.col(name).alias("value"),
                     expr.isNull().alias("bad"))
            for name, expr in parsed.items()
        ])).alias("f"),
    )
    return (long.filter("f.bad")
            .select("obs_seq", "hour_key", F.col("f.field").alias("field"),
                    F.col("f.value").alias("value")))


def weather_lookup(weather: DataFrame) -> DataFrame:
    """One row per hour with an observation: the one with the smallest
    ``obs_seq``, whatever its values.

    ``min`` of a struct led by ``obs_seq`` aggregates partially on every task,
    so an hour with many reports never gathers them in one place.
    """
    first = F.min(F.struct("obs_seq", *WEATHER_FIELDS)).alias("w")
    return (weather.filter(F.col("hour").isNotNull())
            .groupBy("hour").agg(first)
            .select("hour", "w.obs_seq", *[f"w.{c}" for c in WEATHER_FIELDS]))


def weather_duplicate_hours(weather: DataFrame) -> DataFrame:
    """Hours reported more than once."""
    return (weather.filter(F.col("hour").isNotNull())
            .groupBy("hour")
            .agg(F.count(F.lit(1)).alias("n_obs"),
                 F.min("obs_seq").alias("first_obs_seq"),
                 F.max("obs_seq").alias("last_obs_seq"))
            .filter(F.col("n_obs") > 1))


def with_pickup_hour(trips: DataFrame) -> DataFrame:
    return trips.withColumn("hour", cal.hour_start("pickup_datetime"))


def attach_weather(trips: DataFrame, weather: DataFrame, on_missing: str = "null") -> DataFrame:
    """Left-join each trip to the first observation of its pickup hour.

    The lookup has at most one row per hour, so its size is bounded by the
    hours covered, and it is broadcast after a row count.  With the default
    ``on_missing="null"`` a trip whose hour has no observation keeps its row
    with null weather, so the row count equals that of ``trips``;
    ``"drop"`` drops such trips; ``"error"`` raises if there is any.
    """
    if on_missing not in ("null", "drop", "error"):
        raise ValueError(f"on_missing must be null, drop or error, not {on_missing!r}")
    lookup = broadcast_if_small(weather_lookup(weather))
    trips = with_pickup_hour(trips)
    if on_missing == "drop":
        return trips.join(lookup, "hour", "inner")
    if on_missing == "error":
        missing = trips.join(lookup.select("hour"), "hour", "left_anti").limit(1).count()
        if missing:
            raise ValueError("some trips have no weather observation for their pickup hour")
    return trips.join(lookup, "hour", "left")


def observed_at(hour: Column | str = "hour", clock: Column | str = "obs_time") -> Column:
    """When a report was made: the date of its hour at its clock time, like
    ``8:51 AM``; null without such a time."""
    text_ = F.upper(F.trim(F.col(clock) if isinstance(clock, str) else clock))
    h, m = (F.regexp_extract(text_, CLOCK_PATTERN, i).cast("int") for i in (1, 2))
    minutes = (h % 12 + F.when(F.endswith(text_, F.lit("PM")), 12).otherwise(0)) * 60 + m
    day = F.to_date(hour).cast("timestamp_ntz")
    return F.when(text_.rlike(CLOCK_PATTERN), F.timestamp_add("MINUTE", minutes, day))


def weather_as_of(trips: DataFrame, weather: DataFrame, within_hours: int = 2) -> DataFrame:
    """``trips`` with, for each weather field, its latest value observed at or before
    the pickup and at most ``within_hours`` before it.

    ``weather`` has ``observed_at`` besides the columns of ``read_weather``.  Of values
    observed at the same time the one first in the file counts, since corrections came
    later.  The reports that a pickup hour can look back to are gathered in one row per
    hour, at most one per minute, so a join on the hour finds them and trips never
    multiply.
    """
    first = {f: F.min(F.when(F.col(f).isNotNull(), F.struct("obs_seq", f)))[f].alias(f) for f in WEATHER_FIELDS}
    reports = weather.filter(F.col("observed_at").isNotNull()).groupBy("observed_at").agg(*first.values())
    later = F.explode(F.sequence(F.lit(0), F.lit(within_hours))).alias("later")
    per_hour = (reports.select("*", later)
                .withColumn("hour", F.timestamp_add("HOUR", F.col("later"), cal.hour_start("observed_at")))
                .groupBy("hour").agg(F.collect_list(F.struct("observed_at", *WEATHER_FIELDS)).alias("reports")))
    pickup = F.col("pickup_datetime")
    oldest = F.timestamp_add("HOUR", F.lit(-within_hours), pickup)

    def latest(field: str) -> Column:
        seen = F.filter("reports", lambda r: r[field].isNotNull() & (r["observed_at"] <= pickup)
                        & (r["observed_at"] >= oldest))
        return F.array_max(F.transform(seen, lambda r: F.struct(r["observed_at"], r[field].alias("value"))))["value"]

    joined = with_pickup_hour(trips).join(broadcast_if_small(per_hour), "hour", "left")
    return joined.select(*trips.columns, *[latest(f).alias(f) for f in WEATHER_FIELDS])


def left_join_weather(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Plain left join on the pickup hour: an hour reported twice gives the
    trip twice."""
    obs = broadcast_if_small(weather.filter(F.col("hour").isNotNull()))
    return with_pickup_hour(trips).join(obs, "hour", "left")


def trips_without_weather(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Per pickup date: kept trips, and those whose hour has no observation."""
    hours = broadcast_if_small(
        weather.filter(F.col("hour").isNotNull()).select("hour").distinct()
        .withColumn("observed", F.lit(True)))
    joined = with_pickup_hour(trips).join(hours, "hour", "left")
    return (joined.groupBy(F.to_date("pickup_datetime").alias("pickup_date"))
            .agg(F.count(F.lit(1)).alias("n_trips"),
                 F.count(F.when(F.col("observed").isNull(), 1)).alias("n_without_weather")))


def rain_class(precipitation: Column | str = "precipitation") -> Column:
    p = F.col(precipitation) if isinstance(precipitation, str) else precipitation
    return F.when(p > 0, "wet").when(p == 0, "dry").otherwise("unknown")


def weather_gap_hours(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Per weather field, the pickup hours of ``trips`` whose first
    observation gives no value for that field (or that have no observation):
    ``field, hour, observed, n_trips``.  Trips are first counted per hour
    (partial aggregation), so only one row per hour meets the lookup."""
    per_hour = with_pickup_hour(trips).groupBy("hour").agg(F.count(F.lit(1)).alias("n_trips"))
    lookup = broadcast_if_small(weather_lookup(weather))
    joined = per_hour.join(lookup, "hour", "left")
    gaps = F.explode(F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f).isNull().alias("missing"))
        for f in WEATHER_FIELDS])).alias("g")
    return (joined.select("hour", "n_trips", F.col("obs_seq").isNotNull().alias("observed"), gaps)
            .filter("g.missing")
            .select(F.col("g.field").alias("field"), "hour", "observed", "n_trips"))
