"""Explicit schemas of the input tables. Nothing is inferred."""

from pyspark.sql import types as T

__all__ = ["T", "TABLES", "TAXI_TRIPS", "TRIP_CSV_LINES", "WEATHER_HOURLY", "LANDMARKS",
           "ZONE_CENTROIDS", "TRIP_COLUMNS", "CSV_TRIP_COLUMNS"]

TRIP_COLUMNS = (
    "id", "vendor_id", "pickup_datetime", "dropoff_datetime", "passenger_count",
    "pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude",
    "store_and_fwd_flag", "trip_duration", "uploaded_at",
)

# The eleven columns of the trips CSV layout, in file order.
CSV_TRIP_COLUMNS = TRIP_COLUMNS[:11]

TAXI_TRIPS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("vendor_id", T.IntegerType()),
    T.StructField("pickup_datetime", T.TimestampNTZType()),
    T.StructField("dropoff_datetime", T.TimestampNTZType()),
    T.StructField("passenger_count", T.IntegerType()),
    T.StructField("pickup_longitude", T.DoubleType()),
    T.StructField("pickup_latitude", T.DoubleType()),
    T.StructField("dropoff_longitude", T.DoubleType()),
    T.StructField("dropoff_latitude", T.DoubleType()),
    T.StructField("store_and_fwd_flag", T.StringType()),
    T.StructField("trip_duration", T.LongType()),
    T.StructField("uploaded_at", T.TimestampNTZType()),
])

TRIP_CSV_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
])

# Every field of the station file is text, as the station writes it.
WEATHER_HOURLY = T.StructType([
    T.StructField("hour_key", T.StringType()),
    T.StructField("temperature", T.StringType()),
    T.StructField("dew_point", T.StringType()),
    T.StructField("humidity", T.StringType()),
    T.StructField("wind_speed", T.StringType()),
    T.StructField("pressure", T.StringType()),
    T.StructField("visibility", T.StringType()),
    T.StructField("wind_dir", T.StringType()),
    T.StructField("gust_speed", T.StringType()),
    T.StructField("conditions", T.StringType()),
    T.StructField("precipitation", T.StringType()),
    T.StructField("events", T.StringType()),
    T.StructField("obs_time", T.StringType()),
    T.StructField("obs_seq", T.LongType()),
])

LANDMARKS = T.StructType([
    T.StructField("landmark_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("latitude", T.DoubleType()),
])

ZONE_CENTROIDS = T.StructType([
    T.StructField("centroid_id", T.LongType()),
    T.StructField("model_id", T.LongType()),
    T.StructField("k", T.IntegerType()),
    T.StructField("cluster_id", T.IntegerType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("trained_month", T.StringType()),
])

TABLES = {
    "taxi_trips": TAXI_TRIPS,
    "trip_csv_lines": TRIP_CSV_LINES,
    "weather_hourly": WEATHER_HOURLY,
    "landmarks": LANDMARKS,
    "zone_centroids": ZONE_CENTROIDS,
}
