import numpy as np
import pytest
from pyspark.sql import functions as F

from tripflow.operators import features as feat
from tripflow.operators import models


def rows_df(spark, X, y):
    return spark.createDataFrame([(list(map(float, x)), float(t)) for x, t in zip(X, y)],
                                 "features array<double>, label double")


def test_ols_matches_numpy(spark):
    rng = np.random.default_rng(7)
    X = np.column_stack([rng.normal(-73.97, 0.05, 300), rng.normal(40.75, 0.04, 300),
                         rng.integers(0, 2, 300)])
    y = 3 + X @ np.array([1500.0, -800.0, 40.0]) + rng.normal(0, 5, 300)
    model = models.fit_linear(rows_df(spark, X, y), 3)
    A = np.column_stack([np.ones(len(X)), X])
    ref, *_ = np.linalg.lstsq(A, y, rcond=None)
    assert np.allclose([model.intercept, *model.coefficients], ref, rtol=1e-6, atol=1e-6)


def test_ols_rank_deficient_gives_least_squares_predictions(spark):
    rng = np.random.default_rng(3)
    a = rng.integers(0, 2, 200).astype(float)
    b = 1.0 - a
    c = rng.normal(0, 1, 200)
    X = np.column_stack([a, b, c, a + c])
    y = 10 + 5 * a + 2 * c + rng.normal(0, 0.1, 200)
    df = rows_df(spark, X, y)
    model = models.fit_linear(df, 4)
    assert model.rank == 2
    pred = np.array([r[0] for r in df.select(model.predict()).collect()])
    A = np.column_stack([np.ones(len(X)), X])
    ref = A @ np.linalg.lstsq(A, y, rcond=None)[0]
    assert np.allclose(pred, ref, rtol=1e-8, atol=1e-6)


def test_metrics(spark):
    df = spark.createDataFrame([(1.0, 2.0), (3.0, 3.0), (5.0, 2.0)], "actual double, prediction double")
    got = {r.metric: r.value for r in models.regression_metrics(df).collect()}
    e = np.array([1.0, 0.0, -3.0])
    assert got["mse"] == pytest.approx(np.mean(e ** 2))
    assert got["rmse"] == pytest.approx(np.sqrt(np.mean(e ** 2)))
    assert got["mae"] == pytest.approx(np.mean(np.abs(e)))
    assert got["r2"] == pytest.approx(1 - np.mean(e ** 2) / np.var([1.0, 3.0, 5.0]))


def test_forest_predictions_stay_within_training_labels(spark):
    rng = np.random.default_rng(1)
    X = rng.normal(0, 1, (400, 3))
    y = 100 + 50 * (X[:, 0] > 0) + 10 * X[:, 1]
    df = rows_df(spark, X, y)
    model = models.fit_forest(df, num_trees=10, max_depth=4)
    pred = [r.prediction for r in models.predict_forest(model, df).collect()]
    assert min(y) <= min(pred) and max(pred) <= max(y)
    again = [r.prediction for r in models.predict_forest(models.fit_forest(df, num_trees=10, max_depth=4),
                                                           df).collect()]
    assert pred == again
    imp = model.featureImportances.toArray()
    assert abs(imp.sum() - 1.0) < 1e-9 and imp[0] == imp.max()


def test_one_hot_slots_follow_frequency_and_drop_the_rarest(spark):
    values = ["a"] * 4 + ["b"] * 3 + ["c"] * 3 + ["d"] * 1
    df = spark.createDataFrame([(v,) for v in values], "cat string")
    index = feat.index_categories(df, categories=("cat",), first_slot=0)
    assert [(v.value, v.index, v.slot) for v in index] == [("a", 0, 0), ("b", 1, 1), ("c", 2, 2),
                                                          ("d", 3, None)]
    ind = sorted((v for v in index if v.slot is not None), key=lambda v: v.slot)
    arr = df.select(F.array(*[F.when(F.col("cat") == v.value, 1.0).otherwise(0.0) for v in ind])
                    .alias("s"), "cat").collect()
    assert all(r.s == [0.0, 0.0, 0.0] for r in arr if r.cat == "d")


def brute_silhouette(P, labels):
    n = len(P)
    D = ((P[:, None, :] - P[None, :, :]) ** 2).sum(-1)
    out = []
    for i in range(n):
        own = labels == labels[i]
        if own.sum() == 1:
            out.append(0.0)
            continue
        a = D[i, own].sum() / (own.sum() - 1)
        b = min(D[i, labels == c].mean() for c in set(labels) if c != labels[i])
        out.append((b - a) / max(a, b))
    return float(np.mean(out))


def test_no_fit_partition_grows_with_the_table(spark):
    from tripflow.operators.joins import fixed_partitions
    rows = fixed_partitions(spark.range(4_000_000), ["id"])
    sizes = [r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 4_000_000 and max(sizes) < 320_000
