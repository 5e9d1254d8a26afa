"""Trip cleaning: three plausibility rules, the rows they keep and the rows
they reject.

The rules are column predicates, so Catalyst pushes the range tests down to
the Parquet scan.  A null or NaN value fails a rule; nothing is deduplicated.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

from tripflow import config

COORDS = ("pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude")

OUTCOMES = ("kept", "duration", "stationary", "bbox")


@dataclass(frozen=True)
class Rules:
    """Cleaning thresholds; the defaults are the study's."""

    min_duration: int = config.MIN_DURATION_S
    max_duration: int = config.MAX_DURATION_S
    min_lon: float = config.MIN_LONGITUDE
    max_lon: float = config.MAX_LONGITUDE
    min_lat: float = config.MIN_LATITUDE
    max_lat: float = config.MAX_LATITUDE


DEFAULT_RULES = Rules()


def duration_ok(rules: Rules = DEFAULT_RULES) -> Column:
    """True when the meter ran between the bounds, both included."""
    d = F.col("trip_duration")
    return d.isNotNull() & (d >= rules.min_duration) & (d <= rules.max_duration)


def is_stationary() -> Column:
    """True when all four coordinates are numbers and the drop-off equals the
    pickup exactly.  (Spark treats NaN as equal to NaN, so NaN is excluded
    first.)"""
    defined = [F.col(c).isNotNull() & ~F.isnan(c) for c in COORDS]
    same = ((F.col("pickup_longitude") == F.col("dropoff_longitude"))
            & (F.col("pickup_latitude") == F.col("dropoff_latitude")))
    cond = defined[0]
    for d in defined[1:]:
        cond = cond & d
    return cond & same


def in_box(rules: Rules = DEFAULT_RULES) -> Column:
    """True when both endpoints lie inside the box, edges included.  NaN
    compares above every number, so it fails the upper bound."""
    conds = []
    for c in COORDS:
        lo, hi = ((rules.min_lon, rules.max_lon) if c.endswith("longitude")
                  else (rules.min_lat, rules.max_lat))
        conds.append(F.col(c).isNotNull() & (F.col(c) >= lo) & (F.col(c) <= hi))
    cond = conds[0]
    for c in conds[1:]:
        cond = cond & c
    return cond


def filter_duration(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return df.filter(duration_ok(rules))


def filter_moved(df: DataFrame) -> DataFrame:
    return df.filter(~is_stationary())


def filter_bbox(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return df.filter(in_box(rules))


def clean_trips(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Rows passing all three rules, as one conjunctive filter."""
    return df.filter(duration_ok(rules) & in_box(rules) & ~is_stationary())


def rejection_reason(rules: Rules = DEFAULT_RULES) -> Column:
    """The first rule a row fails (duration, then stationary, then box), or
    null for a kept row."""
    return (F.when(~duration_ok(rules), "duration")
            .when(is_stationary(), "stationary")
            .when(~in_box(rules), "bbox"))


def with_outcome(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add ``outcome``: ``kept`` or the rule that rejects the row."""
    return df.withColumn("outcome", F.coalesce(rejection_reason(rules), F.lit("kept")))


def rejected_trips(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Rejected rows with their ``reason``; together with ``clean_trips`` they
    hold each input row exactly once."""
    reason = rejection_reason(rules)
    return df.withColumn("reason", reason).filter(F.col("reason").isNotNull())


def rejection_summary(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Rows per outcome, all four outcomes always present.

    One pass with conditional counts (partial aggregation on every task), then
    unpivoted to four rows, so empty outcomes show 0 without a join.
    """
    outcome = F.coalesce(rejection_reason(rules), F.lit("kept"))
    counts = df.select(outcome.alias("outcome")).agg(*[
        F.count(F.when(F.col("outcome") == o, 1)).alias(o) for o in OUTCOMES
    ])
    stack = "stack({n}, {pairs}) as (outcome, n_rows)".format(
        n=len(OUTCOMES), pairs=", ".join(f"'{o}', `{o}`" for o in OUTCOMES))
    return counts.selectExpr(stack)
