"""Jobs whose exact values are left open (fits, forests, sketches), checked
by the laws their results must obey, against brute force over the kept
points."""

import numpy as np
import pandas as pd
import pytest
from tripflow.operators.features import CATEGORIES, NUMERIC_SLOTS, complete_rows
from tripflow.plans import common, modelling, profiles


@pytest.fixture(scope="module")
def tables(data_dir):
    return f"{data_dir}/sf0.01"


def kept_points(spark, tables, lon="pickup_longitude", lat="pickup_latitude"):
    rows = common.kept_trips(spark, tables).select(lon, lat).collect()
    return np.array([(r[0], r[1]) for r in rows])


def nearest(pts, centres):
    d = ((pts[:, None, :] - centres[None, :, :]) ** 2).sum(-1)
    return d.argmin(1), d.min(1)


def test_least_squares_jobs_agree(spark, tables):
    pred = {}
    for r in modelling.predict_duration_linear(spark, tables).collect():
        pred.setdefault(r.id, []).append(r.prediction - r.actual)
    errors = np.concatenate(list(pred.values()))
    parts = modelling.residuals_by_part_of_day(spark, tables).collect()
    assert sum(r.n_rows for r in parts) == len(errors)
    assert sum(r.n_rows * r.mae for r in parts) == pytest.approx(np.abs(errors).sum(), rel=1e-6)
    assert sum(r.n_rows * r.mean_error for r in parts) == pytest.approx(errors.sum(), rel=1e-6, abs=1e-3)
    terms = {r.term: r.coefficient for r in modelling.fit_linear(spark, tables).collect()}
    rows = modelling.assemble_features(spark, tables).filter("split = 'test'").collect()
    again = [terms["intercept"] + sum(terms[f"slot_{i}"] * x for i, x in enumerate(r.features))
             - r.label for r in rows]
    assert np.allclose(np.sort(again), np.sort(errors), atol=1e-3)


def test_forest_beats_least_squares(spark, tables):
    rows = modelling.model_comparison(spark, tables).collect()
    got = {(r.model, r.metric): r.value for r in rows}
    assert len(rows) == 8
    assert got[("forest", "r2")] > got[("linear", "r2")]
    for m in ("linear", "forest"):
        assert got[(m, "rmse")] == pytest.approx(np.sqrt(got[(m, "mse")]))


def test_importances_cover_all_slots(spark, tables):
    rows = modelling.feature_importance(spark, tables).collect()
    assert [r.slot for r in sorted(rows, key=lambda r: r.slot)] == list(range(19))
    assert abs(sum(r.importance for r in rows) - 1.0) < 1e-9
    assert sorted(r.rank for r in rows) == list(range(1, 20))


def test_quantiles_within_rank_tolerance(spark, tables):
    out = {r.part_of_day: r for r in profiles.duration_quantiles_approx(spark, tables).collect()}
    kept = common.kept_trips(spark, tables).select("pickup_datetime", "trip_duration").collect()
    parts = {}
    for r in kept:
        h = r.pickup_datetime.hour
        p = "night" if h <= 6 else "morning" if h <= 11 else "afternoon" if h <= 16 else "evening"
        parts.setdefault(p, []).append(r.trip_duration)
    for p, values in parts.items():
        v = np.sort(values)
        n = len(v)
        assert out[p].n_trips == n
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90")):
            x = getattr(out[p], col)
            ranks = np.nonzero(v == x)[0] + 1
            assert len(ranks) and min(abs(ranks - q * n)) <= 0.01 * n + 1


@pytest.mark.parametrize("mode", ["calendar", "legacy"])
def test_least_squares_predictions_match_numpy_on_the_model_rows(spark, tables, mode):
    study = modelling.ModelStudy(spark, tables, mode=mode)
    try:
        model = study.fit_linear()
        train = study.train().select("features", "label").collect()
        test = study.test().select("features", "label").collect()
        got = np.array([r[0] for r in study.test().select(model.predict()).collect()])
    finally:
        study.close()
    X = np.array([[1.0, *r.features] for r in train])
    y = np.array([r.label for r in train])
    beta = np.linalg.lstsq(X, y, rcond=None)[0]
    want = np.array([[1.0, *r.features] for r in test]) @ beta
    assert np.allclose(got, want, rtol=1e-4, atol=1e-6)


def test_forest_error_by_zone_pair_covers_every_test_row(spark, tables):
    rows = modelling.forest_by_zone_pair(spark, tables).collect()
    pred = modelling.predict_duration_forest(spark, tables).collect()
    assert sum(r.n_rows for r in rows) == len(pred)
    assert all(r.cluster_a <= r.cluster_b and r.mae >= abs(r.mean_error) - 1e-9 for r in rows)
    total_abs = sum(abs(p.prediction - p.actual) for p in pred)
    assert sum(r.mae * r.n_rows for r in rows) == pytest.approx(total_abs, rel=1e-9)


def plain_least_squares(spark, tables, features, trained, extra=()):
    """Test metrics of NumPy's least squares on plain indicators of every category."""
    rows = complete_rows(features(spark, tables)).toPandas()
    flags = pd.get_dummies(rows[list(CATEGORIES)]).to_numpy(float)
    x = np.column_stack([np.ones(len(rows)), rows[[*NUMERIC_SLOTS, *extra]].to_numpy(float), flags])
    # Columns of one scale keep the solution exact.
    x[:, 1:] -= x[:, 1:].mean(0)
    x /= np.maximum(np.abs(x).max(0), 1e-12)
    y, train = rows["trip_duration"].to_numpy(float), trained(rows["day_of_month"]).to_numpy()
    fitted = np.linalg.lstsq(x[train], y[train], rcond=None)[0]
    error = x[~train] @ fitted - y[~train]
    mse = (error ** 2).mean()
    return {"mse": mse, "rmse": mse ** 0.5, "mae": np.abs(error).mean(), "r2": 1 - mse / y[~train].var()}


@pytest.mark.parametrize("job, features, trained, extra", [
    # The feed begins on the evening of 31 May, which trains by date and tests by day of month.
    (modelling.linear_with_log_distance, modelling.trip_features, lambda day: (day < 24) | (day == 31),
     ["log_great_circle"]),
    (modelling.legacy_linear_report, modelling.trip_features_legacy, lambda day: day < 24, [])])
def test_least_squares_variants_equal_numpy(spark, tables, job, features, trained, extra):
    got = {r.metric: r.value for r in job(spark, tables).collect()}
    assert got == pytest.approx(plain_least_squares(spark, tables, features, trained, extra), rel=1e-4)


def test_forest_report_is_that_of_its_written_predictions(spark, tables, scratch):
    got = {r.metric: r.value for r in modelling.forest_duration_report(spark, tables, scratch).collect()}
    rows = spark.read.parquet(f"{scratch}/predictions").toPandas()
    error = rows["prediction"] - rows["actual"]
    mse = (error ** 2).mean()
    assert got == pytest.approx({"mse": mse, "rmse": mse ** 0.5, "mae": error.abs().mean(),
                                 "r2": 1 - mse / rows["actual"].var(ddof=0)})
    linear = {r.metric: r.value for r in modelling.linear_duration_report(spark, tables).collect()}
    assert got["r2"] > linear["r2"]
    assert len(rows) == modelling.assemble_features(spark, tables).filter("split = 'test'").count()
