"""Tables published as numbered snapshots.

Each change of a result table goes to a new folder ``v=<number>`` beside the older
ones; readers take the highest-numbered folder whose write completed (it has a
``_SUCCESS`` marker).  A rewrite under an existing number replaces that snapshot, so
replaying a streaming batch or rerunning a merge never adds a second copy of any row.

Small tables (per-date profile, zone flows) are rewritten whole.  The table of latest
trip versions is split into buckets by a hash of the id: a snapshot holds only the
buckets that changed, and each other bucket stays where it was last written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tripflow.operators import versions
from tripflow.sources.paths import filesystem

PREFIX = "v="
BUCKET = "bucket"
# Buckets of a new table: one for so many rows of its first merge, and the fewest.
ROWS_PER_BUCKET = 1_000_000
MIN_BUCKETS = 16


def snapshot_numbers(spark: SparkSession, table_dir: str) -> list[int]:
    """Numbers of the complete snapshots, ascending."""
    fs, root, jvm = filesystem(spark, table_dir)
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(PREFIX):
            done = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(done):
                out.append(int(name[len(PREFIX):]))
    return sorted(out)


def snapshot_path(table_dir: str, number: int) -> str:
    return f"{table_dir.rstrip('/')}/{PREFIX}{number:012d}"


def latest_number(spark: SparkSession, table_dir: str, below: int | None = None) -> int | None:
    nums = [n for n in snapshot_numbers(spark, table_dir) if below is None or n < below]
    return nums[-1] if nums else None


def bucket_folders(spark: SparkSession, table_dir: str, below: int | None = None) -> dict[str, str]:
    """The folder of every bucket of a bucketed table now; none for other tables."""
    fs, _, jvm = filesystem(spark, table_dir)
    found = {}
    for n in snapshot_numbers(spark, table_dir):
        if below is None or n < below:
            for status in fs.listStatus(jvm.org.apache.hadoop.fs.Path(snapshot_path(table_dir, n))):
                name = status.getPath().getName()
                if name.startswith(f"{BUCKET}="):
                    found[name.removeprefix(f"{BUCKET}=")] = str(status.getPath())
    return found


def read_latest(spark: SparkSession, table_dir: str, below: int | None = None) -> DataFrame | None:
    n = latest_number(spark, table_dir, below)
    if n is None:
        return None
    folders = bucket_folders(spark, table_dir, below)
    return spark.read.parquet(*(folders.values() or [snapshot_path(table_dir, n)]))


def write_snapshot(df: DataFrame, table_dir: str, number: int) -> str:
    path = snapshot_path(table_dir, number)
    df.write.mode("overwrite").parquet(path)
    return path


def merge_into_latest(spark: SparkSession, table_dir: str, incoming: DataFrame,
                      number: int | None = None) -> DataFrame:
    """Upsert ``incoming`` into the latest-version-per-id table.

    The buckets that hold incoming ids are read as they were below ``number``,
    merged (latest upload per id wins) and written as snapshot ``number`` (default:
    one past the newest).  Merging the same rows again gives the same table.  The
    first merge sets the number of buckets, which is part of their names.
    """
    if number is None:
        last = latest_number(spark, table_dir)
        number = 0 if last is None else last + 1
    folders = bucket_folders(spark, table_dir, below=number)
    n_buckets = (int(next(iter(folders)).rpartition("-")[2]) if folders
                 else max(MIN_BUCKETS, incoming.count() // ROWS_PER_BUCKET))
    bucket = F.concat(F.pmod(F.xxhash64("id"), F.lit(n_buckets)), F.lit(f"-of-{n_buckets}")).alias(BUCKET)
    changed = [r[0] for r in incoming.select(bucket).distinct().collect()]
    stored = [folders[b] for b in changed if b in folders]
    merged = versions.merge_latest(spark.read.parquet(*stored) if stored else None, incoming)
    path = snapshot_path(table_dir, number)
    if changed:
        (merged.select("*", bucket).hint("rebalance", BUCKET)
         .write.mode("overwrite").partitionBy(BUCKET).parquet(path))
    else:
        write_snapshot(merged, table_dir, number)
    return read_latest(spark, table_dir)
