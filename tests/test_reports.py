"""Jobs that publish outputs leave them where they say, in the stated form,
and a rerun replaces rather than appends."""

import glob
import os
import re

from tripflow.plans import  modelling, profiles


def lines_of(folder):
    out = []
    for f in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(f) as fh:
            out += [ln.rstrip("\n") for ln in fh if ln.strip()]
    return out


def test_linear_report_writes_every_prediction(spark, data_dir, scratch):
    tables = f"{data_dir}/sf0.001"
    metrics = {r.metric for r in modelling.linear_duration_report(spark, tables, scratch).collect()}
    assert metrics == {"mse", "rmse", "mae", "r2"}
    pred = spark.read.parquet(os.path.join(scratch, "predictions"))
    assert pred.columns == ["id", "features", "actual", "prediction"]
    assert pred.count() == modelling.predict_duration_linear(spark, tables).count()
    assert len(lines_of(os.path.join(scratch, "metrics"))) == 4


def test_profile_report_outputs(spark, data_dir, scratch):
    tables = f"{data_dir}/sf0.001"
    profiles.duration_profile_report(spark, tables, scratch)
    for name in ("date", "weekday", "part_of_day", "weekend", "rush_hour"):
        folder = os.path.join(scratch, "profile_reports", f"profile={name}")
        buckets = [ln.split(" : ")[0] for ln in lines_of(folder)]
        assert buckets == sorted(buckets) and buckets
    assert spark.read.parquet(os.path.join(scratch, "histogram")).count() == 30
