"""Draw the documents that look most like a target corpus.

Every document is scored by importance: its features (runs of words) fall into
hashed buckets, and a bucket's gain is the log of how much more common it is in
the target texts than in the documents.  A document's weight is the sum of its
features' gains; Gumbel noise from its id turns "take the highest scores" into a
draw without replacement with those weights.

The gains are one array of ``BUCKETS`` numbers that every task gets.  Scores are
written down, and the cutoff is found by bisection: each pass over them counts
exactly how many reach each of a few thresholds, first for the score, then for the
id among documents tied at it.  Only the rows above the cutoff are sorted, by
range, to give them ranks; nothing is ranked in one task.

Words are runs of ASCII letters (lower-cased), digits and non-ASCII characters.  A
null or empty text has no features and weight 0.  Documents with fewer words than
``MIN_WORDS`` are scored but never drawn.  A null id draws its noise as the word
``null`` and loses ties.  Repeated rows score alike and are drawn each by itself.
An empty table gives no rows, and other columns are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.llm.tables import new_run_dir, read_table, written

BUCKETS = 10_000
#: Longest run of words that is a feature.
MAX_WORDS_IN_FEATURE = 1
MIN_WORDS = 20
PERCENT = 10
SEED = 2024
#: Parts into which each pass over the scores cuts the interval left.
CUTS = 32
#: Drawn rows that one task ranks.
ROWS_PER_RANGE = 500_000
_LAST_ID = 2 ** 63 - 1

_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


def words(text: str | None) -> list[bytes]:
    """The words of a text in UTF-8; ``bytes.lower`` leaves non-ASCII letters alone."""
    return _WORD.findall((text or "").encode().lower())


class FeatureBuckets(dict):
    """The bucket of each feature, for features seen lately."""

    def __init__(self, longest: int = MAX_WORDS_IN_FEATURE, limit: int = 1_000_000):
        super().__init__()
        self._longest, self._limit = longest, limit

    def __missing__(self, feature: bytes) -> int:
        if len(self) >= self._limit:
            self.clear()
        self[feature] = bucket = crc32(feature) % BUCKETS
        return bucket

    def of(self, found: list[bytes]) -> np.ndarray:
        """The buckets of all runs of one to ``longest`` words."""
        runs = found
        for n in range(2, self._longest + 1):
            runs = runs + [b" ".join(found[i:i + n]) for i in range(len(found) - n + 1)]
        return np.fromiter(map(self.__getitem__, runs), np.int64, len(runs))


def bucket_counts(texts: DataFrame, text_col: str = "text",
                  longest: int = MAX_WORDS_IN_FEATURE) -> np.ndarray:
    """Features per bucket over all texts: a partial count per task, then one row
    per bucket."""
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buckets, total = FeatureBuckets(longest), np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch["text"]:
                total += np.bincount(buckets.of(words(text)), minlength=BUCKETS)
        held = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": held, "n": total[held]})

    per_task = texts.select(F.col(text_col).alias("text")).mapInPandas(counted, "bucket int, n bigint")
    out = np.zeros(BUCKETS, np.int64)
    for bucket, n in per_task.groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = n
    return out


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of smoothed frequencies, rounded down."""
    up = (target + 1.0) * (float(corpus.sum()) + BUCKETS)
    down = (corpus + 1.0) * (float(target.sum()) + BUCKETS)
    return np.floor(1000 * np.log(up / down)).astype(np.int64)


def noise(doc_id: Column, seed: int = SEED) -> Column:
    """Gumbel noise in thousandths, drawn from the id."""
    named = F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit("null")))
    drawn = F.conv(F.substring(F.sha2(named, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.ln(-F.ln((drawn + 0.5) / 4294967296.0)))


def score(docs: DataFrame, gain: np.ndarray, seed: int = SEED, id_col: str = "doc_id",
          text_col: str = "text", longest: int = MAX_WORDS_IN_FEATURE) -> DataFrame:
    """``id, n_words, n_features, weight, score`` of every document."""
    def weighed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buckets = FeatureBuckets(longest)
        for batch in batches:
            rows = []
            for text in batch["text"]:
                found = words(text)
                held = buckets.of(found)
                rows.append((len(found), len(held), int(gain[held].sum())))
            counts = pd.DataFrame(rows, columns=["n_words", "n_features", "weight"], dtype="int64")
            yield pd.concat([batch[["id"]].reset_index(drop=True), counts], axis=1)

    weights = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInPandas(
        weighed, "id bigint, n_words bigint, n_features bigint, weight bigint")
    return weights.withColumn("score", F.col("weight") + noise(F.col("id"), seed))


def _least(low: int, high: int, enough: Callable[[list[int]], list[bool]]) -> int:
    """The least number from ``low`` to ``high`` for which ``enough`` holds; it
    holds for ``high`` and all numbers above the first it holds for."""
    while low < high:
        step = -(-(high - low) // CUTS)
        tried = list(range(low, high, step))
        first = next((i for i, held in enumerate(enough(tried)) if held), len(tried))
        if first < len(tried):
            high = tried[first]
        if first:
            low = tried[first - 1] + 1
    return low


def cutoff(scored: DataFrame, n_drawn: int) -> tuple[int, int]:
    """The score and id of the last of the ``n_drawn`` rows with the highest
    scores, ties to the smaller id."""
    def counts(conditions: list[Column]) -> list[int]:
        return list(scored.agg(*[F.count(F.when(c, 1)) for c in conditions]).first())

    low, high = scored.agg(F.min("score"), F.max("score")).first()
    # Fewer rows lie above a higher score: the least score with at most n above it.
    at = _least(low, high, lambda scores: [
        n < n_drawn for n in counts([F.col("score") > s for s in scores])])
    missing = n_drawn - counts([F.col("score") > at])[0]
    tied = F.col("score") == at
    low, high = scored.filter(tied).agg(F.min("tie"), F.max("tie")).first()
    return at, _least(low, high, lambda ids: [
        n >= missing for n in counts([tied & (F.col("tie") <= i) for i in ids])])


def draw(scored: DataFrame, work_dir: str, percent: int = PERCENT, min_words: int = MIN_WORDS) -> DataFrame:
    """Add ``rank`` to written scores: 1, 2, 3... for the drawn share of those
    with enough words, null for the others."""
    scored = scored.withColumn("tie", F.coalesce("id", F.lit(_LAST_ID)))
    eligible = F.col("n_words") >= min_words
    n_drawn = percent * scored.filter(eligible).count() // 100
    unranked = F.lit(None).cast("long").alias("rank")
    if not n_drawn:
        return scored.select("*", unranked).drop("tie")
    at, last = cutoff(scored.filter(eligible), n_drawn)
    above = eligible & ((F.col("score") > at) | ((F.col("score") == at) & (F.col("tie") <= last)))
    # Written with the number of their range, which must not change afterwards.
    order = [F.desc("score"), F.asc("tie")]
    ranged = written(scored.filter(above).repartitionByRange(n_drawn // ROWS_PER_RANGE + 1, *order)
                     .withColumn("range", F.spark_partition_id()), f"{work_dir}/drawn")
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (ranged.groupBy("range").agg(F.count("*").alias("n"))  # a row per range
              .select("range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")))
    place = F.row_number().over(Window.partitionBy("range").orderBy(*order))
    ranks = ranged.withColumn("place", place).join(starts, "range").withColumn("r", F.col("start") + F.col("place"))
    # Repeated rows tied at the cutoff may be more than are left to draw.
    drawn = ranks.withColumn("rank", F.when(F.col("r") <= n_drawn, F.col("r")))
    return (drawn.select(*scored.columns, "rank")
            .unionByName(scored.filter(~above).select("*", unranked)).drop("tie"))


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS,
             seed: int = SEED, id_col: str = "doc_id", text_col: str = "text",
             target_col: str = "text", longest: int = MAX_WORDS_IN_FEATURE) -> DataFrame:
    """Score ``docs`` against the texts of ``target`` and draw ``percent`` of them."""
    work_dir = new_run_dir(docs.sparkSession, "resampling")
    gain = gains(bucket_counts(docs, text_col, longest), bucket_counts(target, target_col, longest))
    scored = written(score(docs, gain, seed, id_col, text_col, longest), f"{work_dir}/scores")
    return draw(scored, work_dir, percent, min_words).withColumnRenamed("id", id_col)


def documents_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tenth of ``documents`` drawn for their likeness to ``benchmark``."""
    out = resample(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return out.select("doc_id", "n_features", "weight", "score", "rank", "n_words")
