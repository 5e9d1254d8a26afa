"""Small trip and weather rows made up for the tests."""

import datetime as dt

from tripflow import schemas

BASE = dict(id="t", vendor_id=1, pickup_datetime=dt.datetime(2025, 6, 4, 8, 15),
            dropoff_datetime=None, passenger_count=1, pickup_longitude=-73.99,
            pickup_latitude=40.72, dropoff_longitude=-73.95, dropoff_latitude=40.79,
            store_and_fwd_flag="N", trip_duration=600,
            uploaded_at=dt.datetime(2025, 6, 4, 9, 0))


def trip(**kw):
    row = dict(BASE)
    row.update(kw)
    return tuple(row[c] for c in schemas.TRIP_COLUMNS)


def trips_df(spark, rows):
    return spark.createDataFrame(rows, schemas.TAXI_TRIPS)


def weather_raw(spark, rows):
    """``rows`` of (obs_seq, hour_key, temperature, pressure, precipitation) text."""
    full = [(hk, t, None, None, None, p, None, None, None, None, pr, None, None, seq)
            for seq, hk, t, p, pr in rows]
    return spark.createDataFrame(full, schemas.WEATHER_HOURLY)
