"""Prediction intervals from the errors of held-back rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

# Steps that factors are counted in first, per unit.
STEPS_PER_UNIT = 1000


def error_factor(actual: str = "actual", prediction: str = "prediction") -> Column:
    """How many times too high or too low a prediction is; 1 is exact."""
    a, p = F.col(actual), F.col(prediction)
    return F.greatest(a / p, p / a)


def interval_factors(calibration: DataFrame, by: str, coverage_percent: int = 90) -> DataFrame:
    """``(by, factor)``: in each group of n held-back rows, the smallest factor that
    n + 1 rows out of ``coverage_percent`` in 100 stay within (split conformal
    prediction); null where n is too small for one.

    The rank is exact and no group is sorted in one task: factors are counted per step,
    which says in which step the rank falls, and only that step is ranked one by one.
    """
    rows = calibration.select(by, error_factor().alias("factor"))
    rows = rows.withColumn("step", F.floor(F.col("factor") * STEPS_PER_UNIT))
    group = Window.partitionBy(by)
    steps = rows.groupBy(by, "step").agg(F.count(F.lit(1)).alias("n")).withColumns({
        "before": F.sum("n").over(group.orderBy("step")) - F.col("n"), "total": F.sum("n").over(group)})
    rank = F.expr(f"({coverage_percent} * (total + 1) + 99) div 100")
    place = (steps.withColumn("rank", rank).filter("rank > before and rank <= before + n and rank <= total")
             .select(by, "step", (F.col("rank") - F.col("before")).alias("rank")))
    near = rows.join(F.broadcast(place), [by, "step"]).groupBy(by, "rank", "factor").count()  # a row per group
    up_to = F.sum("count").over(Window.partitionBy(by).orderBy("factor"))
    found = near.withColumn("up_to", up_to).filter("up_to >= rank").groupBy(by).agg(F.min("factor").alias("factor"))
    return steps.select(by).distinct().join(found, by, "left")
