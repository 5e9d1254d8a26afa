"""Occupancy, places, demand forecasts and prediction intervals, on trips made up for
the tests and by the laws that their results must obey."""

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from tests.rows import trip, trips_df
from tripflow.functions import geo
from tripflow.operators import demand, intervals, occupancy, places, sharing, zones
from tripflow.plans import common, modelling, places as place_jobs
from tripflow.sources import tables


def test_minutes_under_way_at_the_edges(spark):
    at = lambda *t: dt.datetime(2025, 6, 4, *t)
    rows = [trip(id="a", pickup_datetime=at(8, 0, 30), trip_duration=180),
            trip(id="b", pickup_datetime=at(8, 2), trip_duration=180),
            trip(id="night", pickup_datetime=at(23, 58), trip_duration=240),
            trip(id="later", pickup_datetime=dt.datetime(2025, 6, 7, 1), trip_duration=180)]
    got = {r.minute: r.n_trips for r in occupancy.trips_under_way(trips_df(spark, rows)).collect()}
    want = {at(8, 1): 1, at(8, 2): 2, at(8, 3): 2, at(8, 4): 1, at(23, 58): 1, at(23, 59): 1,
            dt.datetime(2025, 6, 5): 1, dt.datetime(2025, 6, 5, 0, 1): 1}
    assert got == want | {dt.datetime(2025, 6, 7, 1, m): 1 for m in range(3)}
    assert occupancy.trips_under_way(trips_df(spark, [])).count() == 0


def test_landmarks_meet_trips_without_a_nested_loop(spark, data_dir):
    tables_dir = f"{data_dir}/sf0.001"
    near = places.trips_near_landmarks(common.kept_trips(spark, tables_dir), tables.landmarks(spark, tables_dir))
    plan = near._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_cells_that_touch_form_one_place():
    line, corner, alone = [(0, i) for i in range(5)], [(1, 5), (2, 4)], [(9, 9)]
    assert places.connected_cells({*line, *corner, *alone}) == [[*line, *corner], alone]


def test_place_counts_are_close_for_any_range(spark, data_dir):
    kept = common.kept_trips(spark, f"{data_dir}/sf0.01")
    cells = {(r.d, r.x, r.y) for r in kept.select(
        F.to_date("pickup_datetime").alias("d"), F.floor(F.col("pickup_longitude") * 500).alias("x"),
        F.floor(F.col("pickup_latitude") * 500).alias("y")).collect()}
    got = place_jobs.place_counts_any_range(spark, f"{data_dir}/sf0.01").collect()
    assert len(got) > 20
    for r in got:
        exact = len({(x, y) for d, x, y in cells if r.first_date <= d <= r.last_date})
        assert abs(r.n_places - exact) <= 0.03 * exact + 1


def test_forecast_beats_repeating_last_week_and_sees_no_later_trip(spark, data_dir):
    tables_dir = f"{data_dir}/sf0.01"
    centres = zones.model_centres(tables.zone_centroids(spark, tables_dir), 3)
    labelled = zones.label_endpoints(common.kept_trips(spark, tables_dir), centres)
    full, before = (demand.forecast_demand(df, [0, 1, 2], "2025-06-24").collect()
                    for df in (labelled, labelled.filter("pickup_datetime < '2025-06-24'")))
    key = lambda r: (r.cluster_id, r.hour)
    assert len(full) == 3 * 168
    assert {key(r): r.forecast for r in full} == {key(r): r.forecast for r in before}
    assert all(r.n_trips == 0 for r in before) and sum(r.n_trips for r in full) > 1000
    rmse = lambda c: math.sqrt(sum((r[c] - r.n_trips) ** 2 for r in full) / len(full))
    assert rmse("forecast") < rmse("last_week")


def test_interval_factors_are_exact_ranks(spark):
    draw = random.Random(5)
    rows = [(g, draw.uniform(100, 4000), draw.uniform(100, 4000)) for g in "abc" for _ in range(draw.randrange(9, 400))]
    rows += [("few", 100.0, 200.0)] * 8 + [("same", 300.0, 300.0)] * 50
    got = dict(intervals.interval_factors(spark.createDataFrame(rows, "g string, actual double, prediction double"),
                                          "g").collect())
    for group in "abc":
        factors = sorted(max(a / p, p / a) for g, a, p in rows if g == group)
        assert got[group] == factors[math.ceil(0.9 * (len(factors) + 1)) - 1]
    assert got["few"] is None and got["same"] == 1.0


def test_intervals_hold_about_nine_trips_in_ten(spark, data_dir, scratch):
    rows = modelling.duration_intervals(spark, f"{data_dir}/sf0.01", f"{scratch}/out")
    per_part = spark.read.parquet(f"{scratch}/out/coverage").collect()
    assert sum(r.n_trips for r in per_part) == rows.filter("role = 'test'").count()
    assert all(0.8 < r.share_inside < 0.97 for r in per_part)


def test_shareable_trips_equal_a_comparison_of_each_with_each(spark):
    draw = random.Random(3)
    # A crowded rank, and trips strewn around it over two hours.
    spread = lambda at, by: at + draw.uniform(-by, by)
    rows = []
    for i in range(600):
        by = 0.0 if i % 3 == 0 else 0.03
        rows.append(trip(id=str(i), pickup_longitude=spread(-73.9, by), pickup_latitude=spread(40.75, by),
                         dropoff_longitude=spread(-73.95, 0.03), dropoff_latitude=spread(40.72, 0.03),
                         pickup_datetime=dt.datetime(2025, 6, 4, 23) + dt.timedelta(seconds=draw.randrange(7200))))
    # Exactly ten minutes apart, and a second more.
    far = dict(pickup_longitude=-73.8, dropoff_longitude=-73.76)
    at = dt.datetime(2025, 6, 5, 8, 55)
    rows += [trip(id="first", pickup_datetime=at, **far),
             trip(id="second", pickup_datetime=at + dt.timedelta(minutes=10), **far),
             trip(id="late", pickup_datetime=at + dt.timedelta(minutes=20, seconds=1), **far)]
    trips = trips_df(spark, rows).cache()
    a, b = trips.alias("a"), trips.alias("b")
    km = lambda end: geo.haversine_km(*[f"{t}.{end}_{c}" for t in "ab" for c in ("longitude", "latitude")])
    matched = {r.id for r in a.join(b, F.expr(
        "a.id <> b.id AND abs(timestampdiff(SECOND, a.pickup_datetime, b.pickup_datetime)) <= 600")
        & (km("pickup") <= 1) & (km("dropoff") <= 1)).select("a.id").distinct().collect()}
    assert {"first", "second"} <= matched and "late" not in matched and 100 < len(matched) < 550
    want = {}
    for r in trips.collect():
        n, m = want.get((r.pickup_datetime.date(), r.pickup_datetime.hour), (0, 0))
        want[r.pickup_datetime.date(), r.pickup_datetime.hour] = (n + 1, m + (r.id in matched))
    for per_search in (sharing.TRIPS_PER_SEARCH, 2):
        got = sharing.shareable_trips(trips, trips_per_search=per_search).collect()
        assert {(r.pickup_date, r.hour): (r.n_trips, r.n_shareable) for r in got} == want
    assert sharing.shareable_trips(trips_df(spark, [])).count() == 0


def test_current_trips_read_only_the_columns_asked_for(spark, data_dir):
    from tripflow.plans import common
    got = common.current_trips(spark, f"{data_dir}/sf0.001", ["pickup_datetime"])
    assert sorted(got.columns) == sorted(["id", "pickup_datetime", "trip_duration", "uploaded_at", *sharing.ENDS])
    assert got.count() == common.current_trips(spark, f"{data_dir}/sf0.001").count()
