"""Running a job again: earlier results stay readable, replaced input is
noticed, and the layout of the input's files changes nothing."""

import datetime as dt
import os
import shutil

from pyspark.sql import functions as F

from tests.rows import trip, trips_df
from tripflow.operators import joins, raw_lines


def copied_tables(data_dir, scratch) -> str:
    folder = f"{scratch}/tables"
    os.makedirs(folder)
    for name in ("taxi_trips", "weather_hourly", "trip_csv_lines"):
        shutil.copyfile(f"{data_dir}/sf0.001/{name}.parquet", f"{folder}/{name}.parquet")
    return folder


def test_one_trailing_carriage_return_is_dropped(spark):
    lines = spark.createDataFrame([("a\r\r",), ("a\r",), ("a",)], "value string")
    rows = lines.select(raw_lines.prepared_value("value").alias("v")).collect()
    assert [r["v"] for r in rows] == ["a\r", "a", "a"]


def test_fits_read_rows_in_one_order_however_the_input_is_split(spark):
    rows = [trip(id=f"t{i}", trip_duration=200 + i,
                 uploaded_at=dt.datetime(2025, 6, 4, 9, i % 60)) for i in range(200)]
    orders = []
    for n in (1, 16):
        df = joins.fixed_partitions(trips_df(spark, rows).repartition(n), ["id", "uploaded_at"])
        orders.append(df.select("id", F.spark_partition_id(), F.monotonically_increasing_id())
                      .orderBy(F.monotonically_increasing_id()).collect())
    assert orders[0] == orders[1]


def test_fits_read_more_partitions_for_more_rows(spark):
    df = trips_df(spark, [trip(id=f"t{i}") for i in range(100)])
    sizes = [joins.fixed_partitions(df, ["id"], rows_per_partition=n).rdd.getNumPartitions() for n in (1000, 10, 3)]
    assert sizes == [8, 10, 34]
