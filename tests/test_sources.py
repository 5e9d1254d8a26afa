import datetime as dt
import os

from tests.rows import trip, trips_df, weather_raw
from tripflow.operators import weather as wx
from tripflow.schemas import CSV_TRIP_COLUMNS
from tripflow.sources import sinks, tables


def test_trips_csv_round_trip(spark, scratch):
    rows = [trip(id="a"), trip(id="b", passenger_count=None, trip_duration=645)]
    df = trips_df(spark, rows).select(*CSV_TRIP_COLUMNS)
    path = sinks.write_csv(df.coalesce(1), os.path.join(scratch, "csv"))
    back = tables.read_trips_csv(spark, path)
    assert back.columns == list(CSV_TRIP_COLUMNS)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


def test_weather_csv_keeps_file_order(spark, scratch):
    raw = weather_raw(spark, [(0, "6/4/2025 8:00", "21.0", "1000", "0"),
                              (1, "6/4/2025 8:00", "71.0", "1000", "0")])
    path = sinks.write_csv(raw.drop("obs_seq").coalesce(1), os.path.join(scratch, "w"))
    back = tables.read_weather_csv(spark, path)
    first = wx.weather_lookup(wx.read_weather(back)).first()
    assert first.temperature == 21.0


def test_on_missing_policies(spark):
    raw = weather_raw(spark, [(1, "6/4/2025 8:00", "21.0", "1000", "0")])
    trips = trips_df(spark, [trip(id="a"), trip(id="b", pickup_datetime=dt.datetime(2025, 6, 4, 9))])
    w = wx.read_weather(raw)
    assert wx.attach_weather(trips, w).count() == 2
    assert [r.id for r in wx.attach_weather(trips, w, on_missing="drop").collect()] == ["a"]
    try:
        wx.attach_weather(trips, w, on_missing="error")
        raise AssertionError("expected an error for the missing hour")
    except ValueError:
        pass
