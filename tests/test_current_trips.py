"""The current-trips table, delivery by delivery, with trips made up for the test."""

import datetime as dt

from tests.rows import trip, trips_df, weather_raw
from tripflow.operators import weather as wx
from tripflow.plans import current_trips

JUNE_4, JUNE_5 = dt.date(2025, 6, 4), dt.date(2025, 6, 5)


def test_deliveries_move_remove_and_repeat_trips(spark, scratch):
    lookup = wx.weather_lookup(wx.read_weather(
        weather_raw(spark, [(1, "6/4/2025 8:00", "21.0", "1000", "0")])))
    first = [trip(id="moves"), trip(id="fails"), trip(id="fails"),
             trip(id="stays", pickup_datetime=dt.datetime(2025, 6, 6, 8))]
    later = dt.datetime(2025, 6, 5, 9)
    second = [trip(id="moves", pickup_datetime=dt.datetime(2025, 6, 5, 8), uploaded_at=later),
              trip(id="fails", trip_duration=1, uploaded_at=later)]

    def deliver(rows):
        current_trips.apply_delivery(spark, scratch, trips_df(spark, rows), lookup)
        out = current_trips.read_current(spark, scratch).collect()
        return sorted((r.id, r.pickup_date, r.temperature) for r in out)

    stays = ("stays", dt.date(2025, 6, 6), None)
    assert deliver(first) == [("fails", JUNE_4, 21.0), ("moves", JUNE_4, 21.0), stays]
    before = current_trips.date_folders(spark, scratch)
    want = [("moves", JUNE_5, None), stays]
    assert deliver(second) == want
    after = current_trips.date_folders(spark, scratch)
    assert after[dt.date(2025, 6, 6)] == before[dt.date(2025, 6, 6)]
    # Repeated and out of order: neither rows nor folders change.
    assert deliver(second) == want and deliver(first) == want
    assert current_trips.date_folders(spark, scratch) == after


def test_a_date_left_empty_goes(spark, scratch):
    lookup = wx.weather_lookup(wx.read_weather(weather_raw(spark, [(1, "6/4/2025 8:00", "1", "1", "0")])))
    moved = trip(pickup_datetime=dt.datetime(2025, 6, 5, 8), uploaded_at=dt.datetime(2025, 6, 5, 9))
    for row in (trip(), moved):
        current_trips.apply_delivery(spark, scratch, trips_df(spark, [row]), lookup)
    assert list(current_trips.date_folders(spark, scratch)) == [JUNE_5]


def test_a_delivery_adds_only_its_own_rows(spark, scratch):
    lookup = wx.weather_lookup(wx.read_weather(weather_raw(spark, [(1, "6/4/2025 8:00", "1", "1", "0")])))
    later = dt.datetime(2025, 6, 5, 9)
    deliveries = [[trip(id=f"t{i}") for i in range(20)], [trip(id="t3", passenger_count=5, uploaded_at=later)],
                  [trip(id="t4", pickup_datetime=dt.datetime(2025, 6, 5, 8), uploaded_at=later)]]
    stored = []
    for rows in deliveries:
        current_trips.apply_delivery(spark, scratch, trips_df(spark, rows), lookup)
        stored.append(spark.read.option("recursiveFileLookup", True).parquet(f"{scratch}/trips").count())
    # A correction adds itself and the mark of the version that it replaces.
    assert stored == [20, 22, 24]
    out = {r.id: (r.pickup_date, r.passenger_count) for r in current_trips.read_current(spark, scratch).collect()}
    assert len(out) == 20 and out["t3"] == (JUNE_4, 5) and out["t4"][0] == JUNE_5
