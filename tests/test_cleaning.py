import math

from pyspark.sql import functions as F

from tests.rows import trip, trips_df
from tripflow.operators import clean


def ids(df):
    return sorted(r.id for r in df.select("id").collect())


def test_duration_edges(spark):
    df = trips_df(spark, [trip(id=str(d), trip_duration=d) for d in (179, 180, 21600, 21601)]
                  + [trip(id="null", trip_duration=None)])
    assert ids(clean.filter_duration(df)) == ["180", "21600"]


def test_moved_needs_both_coordinates_equal(spark):
    df = trips_df(spark, [
        trip(id="both", dropoff_longitude=-73.99, dropoff_latitude=40.72),
        trip(id="lon_only", dropoff_longitude=-73.99),
        trip(id="lat_only", dropoff_latitude=40.72),
        trip(id="nan", pickup_longitude=math.nan, dropoff_longitude=math.nan,
             dropoff_latitude=40.72),
        trip(id="null", pickup_longitude=None, dropoff_longitude=None, dropoff_latitude=40.72),
    ])
    assert ids(clean.filter_moved(df)) == ["lat_only", "lon_only", "nan", "null"]


def test_box_edges_included_and_just_outside_dropped(spark):
    rows = [
        trip(id="w", pickup_longitude=-74.03), trip(id="e", dropoff_longitude=-73.75),
        trip(id="s", pickup_latitude=40.63), trip(id="n", dropoff_latitude=40.85),
        trip(id="w_out", pickup_longitude=-74.030001), trip(id="n_out", dropoff_latitude=40.850001),
        trip(id="zero", pickup_longitude=0.0, pickup_latitude=0.0),
        trip(id="nan", dropoff_latitude=math.nan), trip(id="null", pickup_latitude=None),
    ]
    assert ids(clean.filter_bbox(trips_df(spark, rows))) == ["e", "n", "s", "w"]


def test_first_failed_rule_is_the_reason(spark):
    rows = [
        trip(id="short_and_still", trip_duration=60, dropoff_longitude=-73.99,
             dropoff_latitude=40.72),
        trip(id="still", dropoff_longitude=-73.99, dropoff_latitude=40.72),
        trip(id="outside", pickup_longitude=-75.0),
        trip(id="nan", pickup_longitude=math.nan),
        trip(id="kept"),
    ]
    df = trips_df(spark, rows)
    got = {r.id: r.reason for r in clean.rejected_trips(df).collect()}
    assert got == {"short_and_still": "duration", "still": "stationary", "outside": "bbox",
                   "nan": "bbox"}
    assert ids(clean.clean_trips(df)) == ["kept"]


def test_kept_and_rejected_partition_the_input(spark):
    rows = [trip(id=str(i), trip_duration=d, pickup_longitude=lon)
            for i, (d, lon) in enumerate([(600, -73.99), (600, -73.99), (100, None),
                                          (None, math.nan), (700, -80.0)])]
    df = trips_df(spark, rows)
    assert clean.clean_trips(df).count() + clean.rejected_trips(df).count() == df.count()
    summary = {r.outcome: r.n_rows for r in clean.rejection_summary(df).collect()}
    assert summary == {"kept": 2, "duration": 2, "stationary": 0, "bbox": 1}


def test_repeated_rows_are_kept(spark):
    df = trips_df(spark, [trip(id="a"), trip(id="a"), trip(id="a")])
    assert clean.clean_trips(df).count() == 3


def test_clean_filter_reaches_the_scan(spark, data_dir):
    from tripflow.plans import common
    plan = common.kept_trips(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "trip_duration" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_stationary_ignores_nan_equality(spark):
    df = trips_df(spark, [trip(id="nan_pair", pickup_longitude=math.nan,
                               dropoff_longitude=math.nan, dropoff_latitude=40.72)])
    assert df.filter(clean.is_stationary()).count() == 0
    assert df.select(F.col("pickup_longitude")).count() == 1
