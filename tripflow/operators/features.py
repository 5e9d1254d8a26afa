"""The model feature table and the 19-slot model input.

Slots 0-7 are numeric (passengers, the four coordinates, temperature,
pressure, precipitation).  Then come one-hot indicators of the four calendar
categories, indexed by descending frequency in the training rows (ties in
ascending string order); the last-indexed value of each category has no slot
and shows as all zeros.  With 7 weekdays and 4 parts of day that gives slots
8-13 weekday, 14-16 part of day, 17 weekend flag, 18 rush-hour flag.  Day of
month and log distance are not slots (log distance can be added as a numeric
slot).

The category index is a small aggregate (one row per category value) that is
read to the driver after a size check; the slots are then literal column
expressions, so assembling a row never joins or calls Python.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

from tripflow.operators import derive, weather as wx
from tripflow.operators.joins import collect_small

NUMERIC_SLOTS = ("passenger_count", "pickup_longitude", "pickup_latitude",
                 "dropoff_longitude", "dropoff_latitude", "temperature", "pressure",
                 "precipitation")
CATEGORIES = ("day_of_week", "part_of_day", "weekend_or_weekday", "weekday_rush_hour")
REQUIRED = ("passenger_count", "temperature", "pressure", "precipitation")

FEATURE_COLUMNS = ("id", "passenger_count", "pickup_longitude", "pickup_latitude",
                   "dropoff_longitude", "dropoff_latitude", "trip_duration", "temperature",
                   "pressure", "precipitation", "day_of_month", "day_of_week", "part_of_day",
                   "weekend_or_weekday", "weekday_rush_hour", "log_great_circle")


def trip_features(kept: DataFrame, weather: DataFrame, mode: str = "calendar",
                  keep: Sequence[str] = ()) -> DataFrame:
    """One row per kept trip: passengers, coordinates, duration, the pickup
    hour's weather (null when the hour has none), calendar buckets and log
    distance.  ``keep`` adds more trip columns (such as the pickup time)."""
    enriched = wx.attach_weather(kept, weather)
    enriched = derive.with_distance(derive.with_calendar(enriched, mode))
    return enriched.select(*FEATURE_COLUMNS, *[c for c in keep if c not in FEATURE_COLUMNS])


def complete_rows(features: DataFrame) -> DataFrame:
    """Rows with every numeric model input present."""
    cond = F.lit(True)
    for c in REQUIRED:
        cond = cond & F.col(c).isNotNull()
    return features.filter(cond)


@dataclass(frozen=True)
class CategoryValue:
    feature: str
    value: str
    n_train: int
    index: int
    slot: int | None


def index_categories(rows: DataFrame, categories: Sequence[str] = CATEGORIES,
                     first_slot: int = len(NUMERIC_SLOTS)) -> list[CategoryValue]:
    """Index every category value by descending count in ``rows`` (ties in
    ascending string order) and give each a one-hot slot, the last index of
    each category excepted.

    One pass: the categories are unpivoted and counted together, with partial
    aggregation; only one row per distinct value reaches the driver.
    """
    long = rows.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("value"))
        for c in categories])).alias("c"))
    counts = collect_small(
        long.groupBy("c.feature", "c.value").agg(F.count(F.lit(1)).alias("n")),
        "category values")
    out: list[CategoryValue] = []
    slot = first_slot
    for feature in categories:
        values = sorted(((r["value"], r["n"]) for r in counts if r["feature"] == feature),
                        key=lambda vn: (-vn[1], vn[0] is None, vn[0] or ""))
        for i, (value, n) in enumerate(values):
            has_slot = i < len(values) - 1
            out.append(CategoryValue(feature, value, int(n), i, slot if has_slot else None))
            if has_slot:
                slot += 1
    return out


def index_table(spark, index: Sequence[CategoryValue]) -> DataFrame:
    return spark.createDataFrame(
        [(v.feature, v.value, v.n_train, v.index, v.slot) for v in index],
        "feature string, value string, n_train bigint, index int, slot int")


def slot_names(index: Sequence[CategoryValue], extra: Sequence[str] = ()) -> list[str]:
    """The meaning of each slot, in slot order."""
    ind = sorted((v for v in index if v.slot is not None), key=lambda v: v.slot)
    return [*NUMERIC_SLOTS, *[f"{v.feature}={v.value}" for v in ind], *extra]


def seen_in_training(index: Sequence[CategoryValue]) -> Column:
    """True when every category value of the row has an index."""
    cond = F.lit(True)
    for feature in {v.feature for v in index}:
        values = [v.value for v in index if v.feature == feature]
        cond = cond & F.col(feature).cast("string").isin(*values)
    return cond


def slots(index: Sequence[CategoryValue], extra: Sequence[str] = ()) -> Column:
    """The model input as ``array<double>``: numeric slots, one-hot
    indicators in slot order, then ``extra`` numeric columns."""
    ind = sorted((v for v in index if v.slot is not None), key=lambda v: v.slot)
    return F.array(
        *[F.col(c).cast("double") for c in NUMERIC_SLOTS],
        *[F.when(F.col(v.feature).cast("string") == v.value, 1.0).otherwise(0.0) for v in ind],
        *[F.col(c).cast("double") for c in extra],
    )


def assemble(rows: DataFrame, index: Sequence[CategoryValue], extra: Sequence[str] = (),
             keep: Sequence[str] = ()) -> DataFrame:
    """``id, split, features, label`` (+ ``keep``) for rows whose category
    values all have an index; others are dropped."""
    return (rows.filter(seen_in_training(index))
            .select("id", "split", slots(index, extra).alias("features"),
                    F.col("trip_duration").cast("double").alias("label"), *keep))
