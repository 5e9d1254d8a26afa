"""Re-deliveries and corrections in the trip feed.

Vendors re-send records: an exact repeat has the same id and upload time; a
correction reuses the id with a later upload time.  Both reports are keyed
aggregates that combine partially on every task before the shuffle, so one id
with a very large number of rows still spreads its work over all tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tripflow.operators import clean
from tripflow.schemas import TRIP_COLUMNS


def duplicate_trip_records(trips: DataFrame) -> DataFrame:
    """Ids on more than one row: rows, distinct upload times, first and last
    upload.  Exact repeats collapse in a first aggregate on (id, uploaded_at),
    so the versions are counted without a distinct over a single group."""
    per_version = trips.groupBy("id", "uploaded_at").agg(F.count(F.lit(1)).alias("n"))
    return (per_version.groupBy("id")
            .agg(F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"),
                 F.min("uploaded_at").alias("first_uploaded_at"),
                 F.max("uploaded_at").alias("last_uploaded_at"))
            .filter(F.col("n_rows") > 1))


def latest_versions(trips: DataFrame) -> DataFrame:
    """One row per id: the row with the greatest ``uploaded_at``, all columns
    as that row has them (a later upload wins even with nulls).

    ``max_by`` over the whole row is a partial aggregate, so each task first
    keeps only its own latest row per id.  Rows equal in id and upload time
    are identical, so the winner is well defined.  The result is the same
    however the input is split into batches and merged again.
    """
    cols = [c for c in TRIP_COLUMNS if c in trips.columns]
    others = [c for c in cols if c != "id"]
    latest = F.max_by(F.struct(*others), "uploaded_at").alias("r")
    return trips.groupBy("id").agg(latest).select("id", *[F.col(f"r.{c}").alias(c) for c in others])


def merge_latest(current: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Upsert ``incoming`` into ``current``, keeping the latest upload per id."""
    both = incoming if current is None else current.unionByName(incoming)
    return latest_versions(both)


def upload_delay_profile(trips: DataFrame, quantiles=(0.5, 0.9, 0.99),
                         accuracy: int = 10000) -> DataFrame:
    """Seconds from drop-off to upload per vendor and store-and-forward flag:
    rows, mean and largest delay, and approximate quantiles (one mergeable
    sketch per group).  Rows without a drop-off time are left out.  This is
    what a streaming job's lateness allowance has to cover."""
    delay = F.timestamp_diff("SECOND", F.col("dropoff_datetime"), F.col("uploaded_at"))
    rows = trips.filter(F.col("dropoff_datetime").isNotNull()).withColumn("delay_s", delay)
    out = rows.groupBy("vendor_id", "store_and_fwd_flag").agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg("delay_s").alias("mean_delay_s"),
        F.max("delay_s").alias("max_delay_s"),
        F.percentile_approx("delay_s", list(quantiles), accuracy).alias("q"))
    names = [f"p{int(round(q * 100))}_delay_s" for q in quantiles]
    return out.select("vendor_id", "store_and_fwd_flag", "n_rows", "mean_delay_s", "max_delay_s",
                      *[F.col("q")[i].alias(n) for i, n in enumerate(names)])


def vendor_quality_report(trips: DataFrame) -> DataFrame:
    """Per vendor and upload date: rows delivered, exact re-deliveries,
    corrections, and the rows' cleaning outcomes.

    Rows collapse to one per id and upload time first.  A version is a
    correction unless it is its id's first, so corrections are the versions of
    a day less the ids first seen on it, and no id's versions need to meet."""
    day = F.to_date("uploaded_at").alias("upload_date")
    versions = (clean.with_outcome(trips).groupBy("id", "uploaded_at")
                .agg(F.count(F.lit(1)).alias("n"), F.min("vendor_id").alias("vendor_id"),
                     F.min("outcome").alias("outcome")))
    delivered = versions.groupBy("vendor_id", day).agg(
        F.sum("n").alias("n_rows"), F.sum(F.col("n") - 1).alias("n_repeats"),
        F.count(F.lit(1)).alias("n_versions"),
        *[F.sum(F.when(F.col("outcome") == o, F.col("n")).otherwise(F.lit(0))).alias(f"n_{o}")
          for o in clean.OUTCOMES])
    first = (trips.groupBy("id").agg(F.min(F.struct("uploaded_at", "vendor_id")).alias("f"))
             .select("f.*").groupBy("vendor_id", day).agg(F.count(F.lit(1)).alias("n_first")))
    corrections = F.col("n_versions") - F.coalesce("n_first", F.lit(0))
    return (delivered.join(first, ["vendor_id", "upload_date"], "left")
            .select("vendor_id", "upload_date", "n_rows", "n_repeats",
                    corrections.alias("n_corrections"), *[f"n_{o}" for o in clean.OUTCOMES]))
