"""Duration models: ordinary least squares and a regression forest, with
their predictions and error metrics.

Both are fitted by ``pyspark.ml``.  The real-calendar weekend slot is a sum of
weekday slots, so least squares has no unique coefficients on all slots.  It is
fitted on those that the slots before them don't determine; the others get
coefficient 0, which leaves the predictions as they are.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (LinearRegression, RandomForestRegressionModel,
                                   RandomForestRegressor)
from pyspark.ml.stat import Correlation
from pyspark.sql import Column, DataFrame, functions as F

from tripflow import config

METRICS = ("mse", "rmse", "mae", "r2")


@dataclass(frozen=True)
class LinearModel:
    intercept: float
    coefficients: tuple[float, ...]
    n_rows: int
    rank: int

    def terms(self) -> list[tuple[str, float]]:
        return [("intercept", self.intercept),
                *[(f"slot_{i}", c) for i, c in enumerate(self.coefficients)]]

    def predict(self, features: Column | str = "features") -> Column:
        f = F.col(features) if isinstance(features, str) else features
        out = F.lit(self.intercept)
        for i, c in enumerate(self.coefficients):
            if c != 0.0:
                out = out + f[i] * F.lit(c)
        return out


def independent_slots(vectors: DataFrame, tolerance: float = 1e-8) -> list[int]:
    """The slots of ``fv`` that vary and are no linear combination of earlier ones,
    read off the slots' correlations."""
    corr = Correlation.corr(vectors, "fv").first()[0].toArray()
    kept: list[int] = []
    for slot in range(len(corr)):
        tried = corr[np.ix_([*kept, slot], [*kept, slot])]
        if np.isfinite(tried).all() and np.linalg.eigvalsh(tried)[0] > tolerance:
            kept.append(slot)
    return kept


def fit_linear(rows: DataFrame, n_slots: int, features: str = "features",
               label: str = "label") -> LinearModel:
    """Least squares with an intercept and no penalty.  Slots are fitted as distances
    from their means: coordinates vary little around large values, which would cost
    digits."""
    slots = [F.col(features)[i] for i in range(n_slots)]
    n, mean, *means = rows.agg(F.count(F.lit(1)), F.avg(label), *[F.avg(s) for s in slots]).first()
    if n == 0:
        raise ValueError("no training rows")
    centred = [s - F.lit(m) for s, m in zip(slots, means)]
    kept = independent_slots(rows.select(array_to_vector(F.array(*centred)).alias("fv"))) if n > 1 else []
    if not kept:
        return LinearModel(float(mean), (0.0,) * n_slots, n, 0)
    fitted = LinearRegression(featuresCol="fv", labelCol="label", solver="normal").fit(rows.select(
        array_to_vector(F.array(*[centred[i] for i in kept])).alias("fv"), F.col(label).alias("label")))
    found = dict(zip(kept, fitted.coefficients.toArray().tolist()))
    intercept = fitted.intercept - sum(c * means[i] for i, c in found.items())
    return LinearModel(intercept, tuple(found.get(i, 0.0) for i in range(n_slots)), n, len(kept))


def _solve(n: int, means: np.ndarray, y_mean: float, sxx: np.ndarray, sxy: np.ndarray,
           rcond: float) -> LinearModel:
    """The minimum-norm coefficients for centred cross-products."""
    scale = np.sqrt(np.diag(sxx))
    constant = scale <= 0
    scale[constant] = 1.0
    std_xx = sxx / np.outer(scale, scale)
    std_xx[constant, :] = 0.0
    std_xx[:, constant] = 0.0
    std_xy = sxy / scale
    std_xy[constant] = 0.0
    gamma, _, rank, _ = np.linalg.lstsq(std_xx, std_xy, rcond=rcond)
    beta = gamma / scale
    beta[constant] = 0.0
    intercept = y_mean - float(means @ beta)
    return LinearModel(intercept=intercept, coefficients=tuple(float(b) for b in beta),
                       n_rows=n, rank=int(rank))


def fit_ols_before(rows: DataFrame, n_slots: int, day: str, features: str = "features",
                   label: str = "label", rcond: float = 1e-10) -> dict[date, LinearModel]:
    """For every ``day``, least squares on all rows of earlier days.

    Cross-products add up, so they are summed once per day, and each day's model
    comes from the running total: one pass, however many days are refitted.  The
    first day has no earlier rows and no model.
    """
    values = [*[F.col(features)[i] for i in range(n_slots)], F.col(label)]
    near = [float(v or 0.0) for v in rows.agg(*[F.avg(v) for v in values]).first()]
    shifted = [F.lit(1.0), *[v - m for v, m in zip(values, near)]]
    width = len(shifted)
    pairs = [(i, j) for i in range(width) for j in range(i, width)]
    per_day = (rows.groupBy(F.col(day).alias("day"))
               .agg(*[F.sum(shifted[i] * shifted[j]).alias(f"s{i}_{j}") for i, j in pairs]).collect())
    total, fitted = np.zeros((width, width)), {}
    for row in sorted(per_day, key=lambda r: r["day"]):
        n = total[0, 0]
        if n:
            means = total[0, 1:] / n
            centred = total[1:, 1:] - n * np.outer(means, means)
            # A slot that was constant so far leaves rounding noise only.
            constant = np.diag(centred) <= 1e-12 * np.diag(total)[1:]
            centred[constant, :] = centred[:, constant] = 0.0
            means = means + near
            fitted[row["day"]] = _solve(int(n), means[:-1], float(means[-1]), centred[:-1, :-1],
                                        centred[:-1, -1], rcond)
        for (i, j), v in zip(pairs, row[1:]):
            total[i, j] += v
            total[j, i] = total[i, j]
    return fitted


def fit_forest(train: DataFrame, num_trees: int = 50, max_depth: int = 10,
               seed: int = config.SEED, features: str = "features",
               label: str = "label") -> RandomForestRegressionModel:
    """Regression forest on the slot array.  Node ids are cached between
    levels, with checkpoints to the session's checkpoint folder cutting the
    lineage of deep trees; 1 GB per executor for split statistics lets each
    pass over the data grow more nodes at once."""
    vec = train.select(array_to_vector(features).alias("fv"), F.col(label).alias("label"))
    rf = RandomForestRegressor(featuresCol="fv", labelCol="label", numTrees=num_trees,
                               maxDepth=max_depth, seed=seed, cacheNodeIds=True,
                               checkpointInterval=10, maxMemoryInMB=1024)
    return rf.fit(vec)


def predict_forest(model: RandomForestRegressionModel, rows: DataFrame,
                   features: str = "features") -> DataFrame:
    """``rows`` plus ``prediction``."""
    vec = rows.withColumn("fv", array_to_vector(features))
    return model.setFeaturesCol("fv").setPredictionCol("prediction").transform(vec).drop("fv")


def regression_metrics(pred: DataFrame, actual: str = "actual",
                       prediction: str = "prediction") -> DataFrame:
    """``(metric, value)``: mse, rmse, mae and r2 = 1 - mse / population
    variance of the actual values, in one aggregate."""
    e = F.col(prediction) - F.col(actual)
    agg = pred.agg(F.avg(e * e).alias("mse"), F.avg(F.abs(e)).alias("mae"),
                   F.var_pop(actual).alias("var"))
    wide = agg.select("mse", F.sqrt("mse").alias("rmse"), "mae",
                      F.when(F.col("var") > 0, 1 - F.col("mse") / F.col("var")).alias("r2"))
    return wide.selectExpr(
        "stack(4, 'mse', mse, 'rmse', rmse, 'mae', mae, 'r2', r2) as (metric, value)")


def importance_table(spark, model: RandomForestRegressionModel, names: Sequence[str]) -> DataFrame:
    """``(slot, name, importance, rank)``: rank by importance descending, ties
    by slot."""
    imp = model.featureImportances.toArray()
    rows = [(i, names[i] if i < len(names) else f"slot_{i}", float(imp[i])) for i in range(len(imp))]
    order = sorted(range(len(rows)), key=lambda i: (-rows[i][2], i))
    rank = {i: r + 1 for r, i in enumerate(order)}
    return spark.createDataFrame([(*r, rank[r[0]]) for r in rows],
                                 "slot int, name string, importance double, rank int")
