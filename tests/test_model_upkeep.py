"""Refitting zones, retraining every day and choosing a forest, against values
worked out apart from the jobs."""

import datetime as dt
import os
import shutil

import numpy as np
import pytest
from pyspark.sql import functions as F
from tripflow.operators import zones
from tripflow.plans import modelling


@pytest.fixture(scope="module")
def tables(data_dir):
    return f"{data_dir}/sf0.001"


def test_daily_retraining_matches_separate_fits(spark, tables):
    got = {r.pickup_date: r for r in modelling.daily_retrain_backtest(spark, tables).collect()}
    study = modelling.ModelStudy(spark, tables)
    try:
        rows = study.assembled.select(F.to_date("pickup_datetime"), "features", "label").collect()
    finally:
        study.close()
    days = np.array([r[0] for r in rows])
    x, y = np.array([[1.0, *r.features] for r in rows]), np.array([r.label for r in rows])
    assert sorted(got) == sorted(set(days[days >= dt.date(2025, 6, 24)]))
    for day, row in got.items():
        now = days == day
        for before, rmse in ((dt.date(2025, 6, 24), row.rmse_once), (day, row.rmse_retrained)):
            beta = np.linalg.lstsq(x[days < before], y[days < before], rcond=None)[0]
            assert rmse == pytest.approx(np.sqrt(np.mean((x[now] @ beta - y[now]) ** 2)), rel=1e-5)
        assert row.n_rows == now.sum()


def test_the_forest_of_least_error_is_chosen(spark, tables):
    rows = modelling.tune_duration_forest(spark, tables, trees=(2, 5), depths=(2,)).collect()
    best = min(rows, key=lambda r: r.validation_rmse)
    assert [r.chosen for r in rows] == [r is best for r in rows]
    assert [r.test_rmse is not None for r in rows] == [r.chosen for r in rows]
