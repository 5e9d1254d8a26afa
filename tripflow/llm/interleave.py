"""Deal documents into shards that all hold the corpus's mixture of sources.

Rows are shuffled within their source by a seeded hash, and the row of rank r
among n gets the fraction (r + shift) / n.  Sorted by that fraction, every
stretch of the order holds each source in proportion; the order is cut into
shards whose row counts differ by at most one.

No source is ranked in one task.  Rows fall into buckets by their hash, then by
their fraction; both are spread evenly whatever the sources' sizes, so a rank is
the count of the buckets before plus a rank within one small bucket.

A null source is a source of its own, a null text has 0 bytes and the checksum
of an empty text, repeated rows take a slot each, an empty table gives no rows,
and other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.llm.tables import new_run_dir, read_table, written

SHARDS = 40
SEED = 1234
ROWS_PER_BUCKET = 20_000
#: Bytes that a row takes in a shard besides its text.
ROW_OVERHEAD = 16


def _share(hashed: Column) -> Column:
    """A 64-bit hash as a number from 0 to below 1."""
    return F.least(hashed / F.lit(2.0 ** 64) + 0.5, F.lit(1 - 2.0 ** -53))


def _ranked(rows: DataFrame, within: list[str], share: str, order: list[str], n_buckets: int,
            rank: str) -> DataFrame:
    """Add the 0-based ``rank`` by ``share`` and then ``order`` among the rows
    that agree in ``within``."""
    rows = rows.withColumn("bucket", F.floor(F.col(share) * n_buckets))
    before = Window.partitionBy(*within).orderBy("bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = (rows.groupBy(*within, "bucket").agg(F.count("*").alias("n_rows"))
              .withColumn("start", F.coalesce(F.sum("n_rows").over(before), F.lit(0)))
              .drop("n_rows"))
    inside = Window.partitionBy(*within, "bucket").orderBy(share, *order)
    placed = rows.withColumn("place", F.row_number().over(inside) - 1)
    return (placed.join(starts, [*within, "bucket"])
            .withColumn(rank, F.col("start") + F.col("place")).drop("bucket", "start", "place"))


def interleave(docs: DataFrame, n_shards: int = SHARDS, seed: int = SEED, id_col: str = "doc_id",
               text_col: str = "text", source_col: str = "source",
               rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """The shard of each row and its slot there, with its size and checksum."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    # Sources are compared by a hash that tells null from every text.
    narrow = docs.select(
        F.col(id_col).alias("id"), (F.octet_length(text) + ROW_OVERHEAD).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(F.lit(seed), F.col(source_col).isNull(), F.col(source_col)).alias("stratum"),
        _share(F.xxhash64(F.lit(seed), F.col(id_col))).alias("draw"))
    rows = written(narrow, new_run_dir(docs.sparkSession, "interleave"))
    total = rows.count()
    n_buckets = total // rows_per_bucket + 1
    ties = ["id", "text_crc32", "size"]

    sizes = rows.groupBy("stratum").agg(F.count("*").alias("n_stratum"))
    ranked = _ranked(rows, ["stratum"], "draw", ties, n_buckets, "rank").join(sizes, "stratum")
    # Each source starts at a shift of its own, or all small ones would meet in one place.
    dealt = ranked.withColumn(
        "fraction", (F.col("rank") + _share(F.xxhash64("stratum"))) / F.col("n_stratum"))
    ordered = _ranked(dealt.withColumn("all", F.lit(0)), ["all"], "fraction", ["stratum", *ties],
                      n_buckets, "place_of_all")
    shard = F.expr(f"place_of_all * {n_shards} div {max(total, 1)}")
    first = F.expr(f"(shard * {total} + {n_shards - 1}) div {n_shards}")
    return (ordered.withColumn("shard", shard)
            .select(F.col("id").alias(id_col), "size", "text_crc32", F.lit("rows").alias("law"),
                    F.col("shard").cast("int").alias("shard"),
                    (F.col("place_of_all") - first).alias("slot")))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deal ``documents`` into shards with equal row counts and equal mixture.

    Row counts decide this layout, so adding a shard deals all rows anew and
    ``grown_shard`` is null."""
    return (interleave(read_table(spark, tables_dir, "documents"))
            .withColumn("grown_shard", F.lit(None).cast("int")))
