"""Write result tables and plain-text reports.

Writes replace their target, so rerunning a job after a stop leaves one copy of
each output, never two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def write_table(df: DataFrame, path: str, partitions: int | None = None) -> str:
    """Write ``df`` as Parquet at ``path``, replacing what was there."""
    out = df.repartition(partitions) if partitions else df
    out.write.mode("overwrite").parquet(path)
    return path


def write_report(df: DataFrame, path: str, label: Column | str, value: Column | str,
                 order_by: list | None = None) -> str:
    """Write ``label : value`` text lines, one per row of ``df``.

    Reports are small (a row per metric, per k or per zone pair), so they are
    written as a single ordered text file.
    """
    label_c = F.col(label) if isinstance(label, str) else label
    value_c = F.col(value) if isinstance(value, str) else value
    lines = df.select(
        F.concat_ws(" : ", label_c.cast("string"), value_c.cast("string")).alias("value"),
        *[F.col(c) for c in (order_by or [])],
    )
    if order_by:
        lines = lines.orderBy(*order_by).select("value")
    lines.coalesce(1).write.mode("overwrite").text(path)
    return path


def write_predictions(df: DataFrame, path: str) -> str:
    """Write every prediction row: model slots, actual duration, prediction."""
    return write_table(df, path)


def write_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` as CSV files, each with a header line and times as
    ``yyyy-MM-dd HH:mm:ss`` (the trips file layout), replacing what was
    there."""
    (df.write.mode("overwrite").option("header", True)
     .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss").csv(path))
    return path
