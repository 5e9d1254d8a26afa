"""Find documents whose word shingles overlap, and group them.

The similarity of two texts is the Jaccard index of their sets of five-word
shingles; texts at ``THRESHOLD`` or above are linked.

1. Equal texts are merged, so copies are joined once and counted afterwards.
2. Each text gets MinHash values.  Texts that agree on a whole band of them are
   candidates; following agreements gives neighbourhoods, found by joins.
3. Within a neighbourhood each pair's MinHash values are compared a few at a
   time.  A pair is dropped once the posterior probability that it reaches the
   threshold falls below ``TOLERANCE``; the others are verified exactly.

Pairs are never rows: a task compares the texts of a neighbourhood (large ones
are split into blocks, each pair of blocks a task) and returns each text's
number of links and enough links to connect the group.

Words are what white space separates, lower-cased.  A text of fewer than five
words is one shingle.  Null, empty and wordless texts resemble nothing, not
even each other.  Ids must be whole numbers and not null.  A row that repeats another, id
and text, counts as the same document.  An id with several texts is judged by the one
with the least digest.  Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tripflow.llm.components import connected_components
from tripflow.llm.tables import new_run_dir, read_table, written

SHINGLE_WORDS = 5
THRESHOLD = 0.8
TOLERANCE = 1e-6
#: A pair at the threshold misses all bands once in about 12 million times, and is
#: still found if a third text connects the two.
BANDS = 41
BAND_VALUES = 5
#: MinHash values compared before a pair is judged again.
STEP = 17
#: Shingles of a neighbourhood that one side of a comparison holds.
BLOCK_SHINGLES = 400_000

_WORD_PRIME = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: str | None) -> np.ndarray:
    """Distinct 64-bit hashes of a text's shingles, sorted."""
    words = (text or "").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    codes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(SHINGLE_WORDS, len(codes))
    mixed = np.zeros(len(codes) - size + 1, np.uint64)
    for k in range(size):
        mixed = (mixed ^ codes[k:k + len(mixed)]) * _WORD_PRIME
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


@lru_cache(maxsize=1)
def _multipliers() -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(2025)
    n = BANDS * BAND_VALUES
    return (rng.integers(0, 1 << 32, n, np.uint32) | np.uint32(1),
            rng.integers(0, 1 << 32, n, np.uint32))


def minhash(found: np.ndarray) -> np.ndarray:
    """The smallest value of the shingles under each of the hash functions."""
    by, plus = _multipliers()
    values = np.full(len(by), np.iinfo(np.uint32).max, np.uint32)
    folded = (found ^ found >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(folded), 512):
        hashed = np.multiply.outer(by, folded[at:at + 512]) + plus[:, None]
        hashed ^= hashed >> np.uint32(15)
        np.minimum(values, hashed.min(1), out=values)
    return values


@lru_cache(maxsize=8)
def least_matches(threshold: float, tolerance: float) -> np.ndarray:
    """For n compared values, the fewest matches that keep a pair: with a
    uniform prior, fewer leave the threshold a posterior below ``tolerance``."""
    fewest = [0]
    for n in range(1, BANDS * BAND_VALUES + 1):
        reached, m = 0.0, -1
        while reached < tolerance:
            m += 1
            reached += comb(n + 1, m) * threshold ** m * (1 - threshold) ** (n + 1 - m)
        fewest.append(m)
    return np.array(fewest)


def linked(left: list, right: list | None, threshold: float,
           tolerance: float) -> Iterator[tuple[int, np.ndarray]]:
    """For each text of ``left``, the places in ``right`` it is linked with; with
    no ``right``, the later places in ``left``.  A text is its MinHash values and
    its shingles."""
    within = right is None
    others = left if within else right
    signatures = np.array([signature for signature, _ in others])
    sizes = np.array([len(found) for _, found in others])
    keeps = least_matches(threshold, tolerance)
    for i, (signature, found) in enumerate(left):
        alive = np.arange(i + 1 if within else 0, len(others))
        small, large = np.minimum(sizes[alive], len(found)), np.maximum(sizes[alive], len(found))
        alive = alive[small >= threshold * large]
        matches = np.zeros(len(alive), np.int64)
        for at in range(0, len(signature), STEP):
            if not len(alive):
                break
            matches += (signatures[alive, at:at + STEP] == signature[at:at + STEP]).sum(1)
            kept = matches >= keeps[min(at + STEP, len(signature))]
            alive, matches = alive[kept], matches[kept]
        if len(alive):
            ends = np.cumsum(sizes[alive])
            flat = np.concatenate([others[j][1] for j in alive])
            at = np.minimum(np.searchsorted(found, flat), len(found) - 1)
            common = np.add.reduceat((found[at] == flat).astype(np.int64), ends - sizes[alive])
            union = len(found) + sizes[alive] - common
            yield i, alive[common >= threshold * union]


def digest(text: str) -> bytes:
    """Equal for texts with the same words."""
    return hashlib.blake2b(" ".join(text.lower().split()).encode(), digest_size=16).digest()


def _signed(docs: DataFrame) -> DataFrame:
    """``id``, a digest of the words, the number of shingles and the bands' keys."""
    def signed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["id"], batch["text"]):
                found = shingles(text)
                if len(found):
                    bands = minhash(found).reshape(BANDS, BAND_VALUES).astype(np.uint64)
                    keys = np.zeros(BANDS, np.uint64)
                    for k in range(BAND_VALUES):
                        keys = (keys ^ bands[:, k]) * _WORD_PRIME
                        keys ^= keys >> np.uint64(31)
                    rows.append((doc_id, digest(text), len(found), keys.view(np.int64)))
            yield pd.DataFrame(rows, columns=["id", "digest", "n", "bands"])

    return docs.mapInPandas(signed, "id bigint, digest binary, n bigint, bands array<bigint>")


class _Groups:
    """Ids joined into groups, each named by its smallest id."""

    def __init__(self):
        self.parent: dict[int, int] = {}

    def name(self, x: int) -> int:
        while (up := self.parent.get(x, x)) != x:
            self.parent[x] = self.parent.get(up, up)
            x = up
        return x

    def join(self, x: int, y: int) -> None:
        x, y = self.name(x), self.name(y)
        self.parent[max(x, y)] = min(x, y)


COMPARED = "id bigint, n_links bigint, linked_to bigint"


def _compare(texts: DataFrame, threshold: float, tolerance: float) -> DataFrame:
    """Links within each neighbourhood: per text and task the number of linked
    documents, and the smallest text that its links there lead to."""
    def compared(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("id").sort_values("id")
        sides = [group[group["own"] == b] for b in
                 dict.fromkeys((group["block"].iloc[0], group["other"].iloc[0]))]
        read = [[(minhash(s), s) for s in (np.frombuffer(x, "<u8") for x in side["shingles"])]
                for side in sides]
        ids = [side["id"].to_numpy() for side in sides]
        copies = [side["copies"].to_numpy() for side in sides]
        links = [np.zeros(len(i), np.int64) for i in ids]
        groups = _Groups()
        pairs = linked(read[0], read[1] if len(sides) > 1 else None, threshold, tolerance)
        for i, found in pairs:
            links[0][i] += copies[-1][found].sum()
            links[-1][found] += copies[0][i]
            for j in ids[-1][found].tolist():
                groups.join(int(ids[0][i]), j)
        rows = [(i, n, groups.name(i)) for side, counts in zip(ids, links)
                for i, n in zip(side.tolist(), counts.tolist()) if n]
        return pd.DataFrame(rows, columns=["id", "n_links", "linked_to"])

    return texts.groupBy("component", "block", "other").applyInPandas(compared, COMPARED)


def near_duplicates(docs: DataFrame, threshold: float = THRESHOLD, tolerance: float = TOLERANCE,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document its class, named by the smallest id in it, and its number of
    links: the other documents, copies included, at the threshold or above."""
    run_dir = new_run_dir(docs.sparkSession, "near_duplicates")
    narrow = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = written(_signed(narrow), f"{run_dir}/signed")
    known = signed.groupBy("id").agg(F.min(F.struct("digest", "n")).alias("text")).select("id", "text.*")
    texts = written(known.groupBy("digest").agg(F.min("id").alias("id"), F.first("n").alias("n"),
                                                F.count("*").alias("copies")), f"{run_dir}/texts")

    bands = (signed.join(texts, ["id", "digest"], "left_semi")
             .select("id", F.posexplode("bands").alias("band", "key")))
    smallest = bands.groupBy("band", "key").agg(F.min("id").alias("least"), F.count("*").alias("n"))
    agreeing = (bands.join(smallest.filter("n > 1"), ["band", "key"]).filter("id != least")
                .select("id", "least").distinct())
    near = written(connected_components(agreeing, f"{run_dir}/near"), f"{run_dir}/neighbourhoods")

    # Blocks of a neighbourhood hold about equally many shingles.
    sized = near.join(texts, "id")
    blocks = sized.groupBy("component").agg(
        (F.sum("n") / BLOCK_SHINGLES + 1).cast("int").alias("n_blocks"))
    own = F.pmod(F.xxhash64("id"), F.col("n_blocks")).cast("int")
    placed = (sized.join(blocks, "component")
              .select("id", "digest", "component", "n_blocks", "copies", own.alias("own")))

    def shingled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            judged = [t is not None and digest(t) == d for t, d in zip(batch["text"], batch["digest"])]
            batch = batch[judged]
            found = [shingles(t).astype("<u8").tobytes() for t in batch["text"]]
            yield batch.drop(columns=["text", "digest"]).assign(shingles=found)

    held = narrow.join(placed, "id").mapInPandas(
        shingled, "id bigint, component bigint, n_blocks int, copies bigint, own int, "
                  "shingles binary")
    pairs = (held.select("*", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)).alias("with"))
             .withColumn("block", F.least("own", "with"))
             .withColumn("other", F.greatest("own", "with")).drop("with", "n_blocks"))
    compared = written(_compare(pairs, threshold, tolerance), f"{run_dir}/compared")

    classes = connected_components(compared.select("id", "linked_to"), f"{run_dir}/classes")
    links = compared.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    judged = (texts.join(links, "id", "left").join(classes, "id", "left")
              .select("digest", F.coalesce("component", "id").alias("class_id"),
                      (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    members = known.join(judged, "digest").select("id", "class_id", "n_links")
    return (narrow.select("id").join(members, "id", "left")
            .select(F.col("id").alias(id_col), F.coalesce("class_id", "id").alias("class_id"),
                    F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links")))


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     **options) -> DataFrame:
    """The rows of ``docs`` that name their class, all columns as they are.  Of rows
    with the same id and text one stays."""
    found = near_duplicates(docs, id_col=id_col, text_col=text_col, **options)
    dropped = found.filter(F.col(id_col) != F.col("class_id"))
    kept = docs.join(dropped.select(id_col), id_col, "left_anti").select(docs.columns)
    repeated = docs.groupBy(id_col).count().filter("count > 1").select(id_col)
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, id_col, "left_semi").dropDuplicates([id_col, text_col])
    return kept.join(repeated, id_col, "left_anti").unionByName(once).select(docs.columns)


def document_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classes of near-duplicates among all ``documents``."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
