import datetime as dt

from pyspark.sql import functions as F

from tripflow.functions import calendar as cal
from tripflow.functions import geo


def one(spark, col, ts):
    return spark.createDataFrame([(ts,)], "t timestamp_ntz").select(col).first()[0]


def test_hour_key_has_no_padding(spark):
    assert one(spark, cal.hour_key("t"), dt.datetime(2016, 6, 4, 8, 59, 59)) == "6/4/2016 8:00"
    assert one(spark, cal.hour_key("t"), dt.datetime(2016, 6, 10, 0, 0)) == "6/10/2016 0:00"


def test_hour_start_stays_zone_less(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = one(spark, cal.hour_start("t"), dt.datetime(2025, 3, 9, 2, 30))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == dt.datetime(2025, 3, 9, 2, 0)


def test_weekday_modes(spark):
    assert one(spark, cal.day_of_week("t"), dt.datetime(2016, 6, 1)) == "Wednesday"
    assert one(spark, cal.day_of_week("t", "legacy"), dt.datetime(2016, 6, 1)) == "Wednesday"
    assert one(spark, cal.day_of_week("t"), dt.datetime(2024, 1, 1)) == "Monday"
    assert one(spark, cal.day_of_week("t", "legacy"), dt.datetime(2024, 1, 1)) == "Wednesday"


def test_part_of_day_edges(spark):
    expect = {0: "night", 6: "night", 7: "morning", 11: "morning", 12: "afternoon",
              16: "afternoon", 17: "evening", 23: "evening"}
    for h, name in expect.items():
        assert one(spark, cal.part_of_day("t"), dt.datetime(2025, 6, 2, h)) == name


def test_weekend_modes(spark):
    sat_4th, sat_11th = dt.datetime(2016, 6, 4), dt.datetime(2016, 6, 11)
    assert one(spark, cal.weekend_or_weekday("t"), sat_4th) == "weekend"
    assert one(spark, cal.weekend_or_weekday("t", "legacy"), sat_4th) == "weekend"
    assert one(spark, cal.weekend_or_weekday("t"), sat_11th) == "weekend"
    assert one(spark, cal.weekend_or_weekday("t", "legacy"), sat_11th) == "weekday"


def test_rush_hour_modes(spark):
    monday = dt.datetime(2016, 6, 6)
    for h in (8, 9, 15, 19):
        assert one(spark, cal.weekday_rush_hour("t"), monday.replace(hour=h)) == "Rush Hour"
    for h in (7, 10, 14, 20):
        assert one(spark, cal.weekday_rush_hour("t"), monday.replace(hour=h)) == "Normal"
    sat_8am = dt.datetime(2016, 6, 11, 8)
    assert one(spark, cal.weekday_rush_hour("t"), sat_8am) == "Normal"
    assert one(spark, cal.weekday_rush_hour("t", "legacy"), sat_8am) == "Rush Hour"


def test_event_time_round_trip(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        got = one(spark, cal.local_time(cal.event_time("t")), dt.datetime(2025, 6, 4, 8, 15, 1))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == dt.datetime(2025, 6, 4, 8, 15, 1)


def test_haversine_known_distances(spark):
    # (0, 0) to (1, 0), and LaGuardia (-73.87, 40.78) to JFK (-73.79, 40.64).
    df = spark.createDataFrame([(0.0, 0.0, 1.0, 0.0), (-73.87, 40.78, -73.79, 40.64)],
                               "a double, b double, c double, d double")
    got = [r[0] for r in df.select(geo.haversine_km("a", "b", "c", "d")).collect()]
    assert abs(got[0] - 111.194927) < 1e-5
    assert abs(got[1] - 16.964936) < 1e-5


def test_nearest_centre_ties_go_to_smaller_id(spark):
    df = spark.createDataFrame([(0.0, 0.0), (0.9, 0.0)], "x double, y double")
    centres = [(1, 1.0, 0.0), (0, -1.0, 0.0)]
    got = [r[0] for r in df.select(geo.nearest_centre("x", "y", centres)).collect()]
    assert got == [0, 1]
    assert df.select(F.col("x")).count() == 2
