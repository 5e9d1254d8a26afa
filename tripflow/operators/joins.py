"""Join helpers."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, functions as F

from tripflow import config


def broadcast_if_small(df: DataFrame, max_rows: int = config.MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    The lookup is counted first, so its size is known rather than estimated;
    a larger table is left to the planner, which then shuffles both sides on
    the key (adaptive execution splits a skewed key) instead of copying it to
    every task.  Lookups are small aggregates or filters and are recomputed
    rather than cached, so nothing stays pinned in executor memory.
    """
    if df.count() <= max_rows:
        return F.broadcast(df)
    return df


def collect_small(df: DataFrame, what: str, max_rows: int = config.MAX_LITERAL_ROWS) -> list:
    """Bring a small table to the driver, refusing one above ``max_rows``."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"{what} has more than {max_rows} rows; refusing to collect it")
    return rows


def fixed_partitions(df: DataFrame, order_by: Sequence[str], key: str = "id",
                     rows_per_partition: int = config.ROWS_PER_FIT_PARTITION) -> DataFrame:
    """The rows of ``df`` dealt by ``key`` to as many partitions as their number
    asks for, sorted within each.

    Seeded fits (k-means starts, a forest's bootstrap) draw rows in that order.
    It depends on the rows alone, not on the input's files or the cluster, so the
    same seed and rows give the same model.  ``key`` should be spread evenly:
    coordinates are not, as many trips share one point.
    """
    n = max(config.MIN_FIT_PARTITIONS, -(-df.count() // rows_per_partition))
    return df.repartition(n, key).sortWithinPartitions(*order_by)


# Spark builds a Bloom filter of a join's filtered side and drops other rows of the
# large side before they are shuffled.  By default it does so from 10 GB on only.
KEY_FILTERS = {
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "32m",
    "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "1t",
    "spark.sql.optimizer.runtime.bloomFilter.expectedNumItems": "4000000",
    "spark.sql.optimizer.runtime.bloomFilter.numBits": "33554432",
}


@contextmanager
def key_filters(spark: SparkSession) -> Iterator[None]:
    """Have joins run in this block, each of a large table with the few keys of a
    filtered one, shuffle only the rows that are likely to match."""
    before = {k: spark.conf.get(k) for k in KEY_FILTERS}
    try:
        for k, v in KEY_FILTERS.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
