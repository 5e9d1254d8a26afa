"""Tables read by the corpus jobs, and folders for what they write."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tripflow.session import output_dir


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder of its own for one run of ``job``, under the shared folder, so
    that no run changes what an earlier one returned."""
    return output_dir(spark, "llm", job, uuid.uuid4().hex)


def written(df: DataFrame, path: str) -> DataFrame:
    """``df`` written as Parquet and read back: work is done once, and lost
    executors don't lose it."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
