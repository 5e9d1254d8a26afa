"""Pickups per zone and hour, and their forecast from the weeks before."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

from tripflow.functions import calendar as cal

HOURS_A_WEEK = 168


def forecast_demand(labelled: DataFrame, zone_ids: Sequence[int], start: str, weeks: int = 3,
                    hours: int = HOURS_A_WEEK) -> DataFrame:
    """``cluster_id, hour, n_trips, forecast, last_week`` for every zone and each of
    ``hours`` hours (a week at most) from ``start`` on, hours without trips included.

    The forecast is the mean demand of the same hour of the week over the ``weeks``
    before ``start``; ``last_week`` is the demand one week earlier.  Trips are counted
    once per zone and hour, and only those few rows are compared.
    """
    first = F.lit(start).cast("timestamp_ntz")
    counts = (labelled.groupBy(F.col("pickup_cluster").alias("cluster_id"), cal.hour_start("pickup_datetime").alias("at"))
              .agg(F.count(F.lit(1)).alias("n")))
    # Hours since the start, and the hour of the week that they stand for.
    since = F.timestamp_diff("HOUR", first, F.col("at"))
    week = F.floor(since / HOURS_A_WEEK)
    past = (counts.select("cluster_id", "n", F.pmod(since, F.lit(HOURS_A_WEEK)).alias("place"), week.alias("week"))
            .filter(F.col("week").between(-weeks, 0)).groupBy("cluster_id", "place")
            .agg(F.sum(F.when(F.col("week") == 0, F.col("n"))).alias("n_trips"),
                 (F.sum(F.when(F.col("week") < 0, F.col("n"))) / weeks).alias("forecast"),
                 F.sum(F.when(F.col("week") == -1, F.col("n"))).alias("last_week")))
    zones = labelled.sparkSession.createDataFrame([(z,) for z in zone_ids], "cluster_id int")
    grid = zones.select("cluster_id", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(hours - 1))).alias("place"))
    return grid.join(past, ["cluster_id", "place"], "left").select(
        "cluster_id", F.timestamp_add("HOUR", F.col("place"), first).alias("hour"),
        *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in ("n_trips", "forecast", "last_week")])


def forecast_errors(forecast: DataFrame) -> DataFrame:
    """Per zone the root mean squared error of the forecast and of repeating the week
    before."""
    def rmse(column: str):
        return F.sqrt(F.avg(F.pow(F.col(column) - F.col("n_trips"), 2)))
    return forecast.groupBy("cluster_id").agg(rmse("forecast").alias("rmse_forecast"),
                                              rmse("last_week").alias("rmse_last_week"))
