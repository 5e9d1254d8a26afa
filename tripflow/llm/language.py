"""Language identification by nearest centroid.

A text becomes a TF-IDF vector of hashed letter trigrams.  Each language has a
few centroids, found by spherical k-means among its own training vectors; a
text takes the language of the centroid with the highest cosine, and is
rejected when even that one is too far away.  How far that is follows from the
labelled texts and passages of them: for each centroid and number of different
trigrams, the bound lies between the cosines of texts in its own language and
those of texts in the others.  A text of a few words can't be told from other
languages in the same script, and is kept.

The classifier is fitted on a bounded sample of labelled rows (at most
``per_language`` of each language, the bound a parameter); prediction reads
whole texts.  A null text or one without a letter is ``und``, scores 0 and is
rejected.  Repeated rows are classified alike; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.llm.tables import read_table

#: Hashed trigrams per vector, a power of two.
DIMENSIONS = 4096
#: Characters hashed at a time, so a very long text needs no more memory.
_CHUNK = 1_000_000
#: Labelled rows per language that the classifier is fitted on, at most.
PER_LANGUAGE = 1000
CENTROIDS = 4
#: Cosine to the nearest centroid below which a text is of no learned language,
#: however short it is.
MIN_COSINE = 0.05
#: Characters of the passages by which the bounds for short texts are found.
PASSAGES = (16, 32, 64, 128, 256, 512)
#: Numbers of different trigrams with a bound of their own: each power of two.
LEVELS = DIMENSIONS.bit_length()
#: Cosines that a bound is derived from, at least.
FEWEST_COSINES = 10
#: How near a bound lies to the cosines of other languages, from 0 to 1.  Over
#: half, as texts hold names, numbers and quotes besides their language.
CAUTION = 2 / 3
#: Level, about a long sentence, below which one quoted line may be most of a
#: text: there the bound is the cosine of other languages itself.
SENTENCE = 7

UNDETERMINED = "und"

_letters: np.ndarray | None = None


def _is_letter() -> np.ndarray:
    """Whether each code point is a letter; made once per Python process."""
    global _letters
    if _letters is None:
        _letters = np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)
    return _letters


def trigram_counts(text: str | None) -> np.ndarray:
    """Counts of the hashed trigrams of a text's words, lower-cased; runs of
    anything but letters count as one space.  All zero if there is no letter."""
    counts = np.zeros(DIMENSIONS, np.int64)
    text = text or ""
    for start in range(0, len(text), _CHUNK):
        codes = np.frombuffer(f" {text[start:start + _CHUNK].lower()} ".encode("utf-32-le"),
                              np.uint32)
        letter = _is_letter()[codes]
        keep = letter.copy()
        keep[1:] |= letter[:-1]
        codes = np.where(letter, codes, np.uint32(32))[keep]
        if len(codes) < 2:
            continue
        codes = np.concatenate(([np.uint32(32)], codes))
        mixed = (codes[:-2] * np.uint32(0x9E3779B1) ^ codes[1:-1] * np.uint32(0x85EBCA77)
                 ^ codes[2:] * np.uint32(0xC2B2AE3D))
        mixed ^= mixed >> np.uint32(15)
        counts += np.bincount(mixed * np.uint32(0x27D4EB2F) >> np.uint32(20),
                              minlength=DIMENSIONS)
    return counts


def _unit(vectors: np.ndarray) -> np.ndarray:
    norm = np.linalg.norm(vectors, axis=-1, keepdims=True)
    return vectors / np.where(norm == 0, 1, norm)


def vectors(texts, idf: np.ndarray) -> np.ndarray:
    """Unit TF-IDF vectors, one row per text; a text without letters is all zero."""
    counts = np.array([trigram_counts(t) for t in texts], np.float32).reshape(-1, DIMENSIONS)
    return _unit(np.log1p(counts) * idf)


def levels(found: np.ndarray) -> np.ndarray:
    """The power of two in the number of different trigrams of each vector."""
    return np.log2(np.maximum(np.count_nonzero(found, axis=1), 1)).astype(int)


def spherical_kmeans(points: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    """Up to ``k`` unit centroids of unit vectors, by cosine.  The starts are
    points at even steps of distance from the mean, so the result is the same
    for the same points."""
    order = np.argsort(points @ points.mean(0), kind="stable")
    k = min(k, len(points))
    centroids = points[order[(2 * np.arange(k) + 1) * len(points) // (2 * k)]]
    for _ in range(rounds):
        nearest = (points @ centroids.T).argmax(1)
        groups = [points[nearest == i] for i in range(len(centroids))]
        centroids = _unit(np.array([g.mean(0) for g in groups if len(g)]))
    return centroids


@dataclass(frozen=True)
class LanguageModel:
    """Centroids with their languages, and the weights of the trigrams."""

    languages: tuple[str, ...]
    centroids: np.ndarray
    idf: np.ndarray
    #: Lowest cosine to each centroid, per level of different trigrams.
    bounds: np.ndarray

    def predict(self, texts) -> pd.DataFrame:
        texts = list(texts)
        rows = []
        for start in range(0, len(texts), 256):
            found = vectors(texts[start:start + 256], self.idf)
            cosines = found @ self.centroids.T
            best = cosines.argmax(1)
            score = np.clip(cosines[np.arange(len(best)), best], 0, 1)
            empty = ~found.any(1)
            far = score < self.bounds[best, levels(found)]
            rows += [(UNDETERMINED, 0.0, True) if none else
                     (self.languages[b], float(s), bool(f))
                     for b, s, f, none in zip(best, score, far, empty)]
        return pd.DataFrame(rows, columns=["lang_pred", "score", "rejected"])


def fit(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
        per_language: int = PER_LANGUAGE, k: int = CENTROIDS) -> LanguageModel:
    """Fit on rows with a text and a language.

    Each language's share of rows is drawn by a hash of the id, so the same
    rows give the same model however they are partitioned.  The languages are
    clustered in parallel; only their centroids reach the driver.
    """
    labelled = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"),
                           F.xxhash64(F.col(id_col)).alias("draw")).filter("lang is not null")
    # One count per language, far less than the model holds of each: sent to the
    # texts, which would else be shuffled by language, the largest in one task.
    shares = F.broadcast(labelled.groupBy("lang").agg(F.count("*").alias("n")))
    span = 2.0 ** 64
    drawn = (labelled.join(shares, "lang").filter("text is not null")
             .filter((F.col("draw") / span + 0.5) * F.col("n") < per_language))

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = [trigram_counts(t) for t in batch["text"]]
            yield pd.DataFrame({"lang": batch["lang"], "draw": batch["draw"],
                                "counts": [c.astype("<u4").tobytes() for c in counts],
                                "passage": [t[len(t) // 3:len(t) // 3 + PASSAGES[-1]]
                                            for t in batch["text"]]})

    sample = drawn.mapInPandas(
        counted, "lang string, draw bigint, counts binary, passage string").persist()
    try:
        idf = _idf(sample)

        def clustered(group: pd.DataFrame) -> pd.DataFrame:
            counts = np.array([np.frombuffer(c, "<u4")
                               for c in group.sort_values("draw")["counts"]], np.float32)
            found = _unit(np.log1p(counts) * idf)
            centroids = spherical_kmeans(found[found.any(1)], k) if found.any() else []
            return pd.DataFrame({"lang": [group["lang"].iloc[0]] * len(centroids),
                                 "centroid": [c.astype("<f4").tobytes() for c in centroids]})

        rows = (sample.groupBy("lang").applyInPandas(clustered, "lang string, centroid binary")
                .collect())
        rows.sort(key=lambda r: (r["lang"], bytes(r["centroid"])))
        languages = tuple(r["lang"] for r in rows)
        centroids = np.array([np.frombuffer(r["centroid"], "<f4") for r in rows],
                             np.float32).reshape(-1, DIMENSIONS)
        bounds = _bounds(sample, languages, centroids, idf)
    finally:
        sample.unpersist()
    return LanguageModel(languages, centroids, idf, bounds)


def _bounds(sample: DataFrame, languages: tuple[str, ...], centroids: np.ndarray,
            idf: np.ndarray) -> np.ndarray:
    """The lowest cosine of a text to each centroid, per level: a weighted geometric
    mean of what nearly all texts of its language reach and what nearly all texts
    stay below in languages other than their own."""
    bounds = np.full((len(languages), LEVELS), MIN_COSINE)
    if not languages:
        return bounds
    shared = sample.sparkSession.sparkContext.broadcast((np.array(languages), centroids, idf))

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names, centroids, idf = shared.value
        for batch in batches:
            for lang, whole, passage in zip(batch["lang"], batch["counts"], batch["passage"]):
                counts = [np.frombuffer(whole, "<u4")] + [
                    trigram_counts(passage[:n]) for n in PASSAGES if n <= len(passage)]
                found = _unit(np.log1p(np.array(counts, np.float32)) * idf)
                found = found[found.any(1)]
                cosines = found @ centroids.T
                for own in (True, False):
                    among = np.flatnonzero((names == lang) == own)
                    if len(among) and len(found):
                        best = cosines[:, among].argmax(1)
                        yield pd.DataFrame({
                            "centroid": among[best], "level": levels(found), "own": own,
                            "cosine": cosines[np.arange(len(best)), among[best]]})

    cosines = sample.select("lang", "counts", "passage").mapInPandas(
        measured, "centroid int, level int, own boolean, cosine double")
    found = cosines.groupBy("level", "own", F.when(F.col("own"), F.col("centroid")).alias("c")).agg(
        F.count("*").alias("n"), F.percentile("cosine", F.lit(0.05)).alias("low"),
        F.percentile("cosine", F.lit(0.95)).alias("high")).collect()
    others = {r["level"]: r["high"] for r in found if not r["own"]}
    names = np.array(languages)
    known = np.full(bounds.shape, np.inf)
    for r in found:
        if r["own"] and r["n"] >= FEWEST_COSINES:
            own = max(r["low"], MIN_COSINE)
            other = min(max(others.get(r["level"], 0), MIN_COSINE), own)
            caution = CAUTION if r["level"] >= SENTENCE else 1
            known[r["c"], r["level"]] = own ** (1 - caution) * other ** caution
    for c, level in np.ndindex(bounds.shape):
        # Else as for the language's other centroids, or for shorter texts.
        bound = known[c, level]
        if np.isinf(bound):
            bound = known[names == names[c], level].min()
        bounds[c, level] = bounds[c, max(level - 1, 0)] if np.isinf(bound) else bound
    return bounds


def _idf(sample: DataFrame) -> np.ndarray:
    """Inverse document frequency of each hashed trigram; tasks add up their
    own rows first."""
    def seen(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, n = np.zeros(DIMENSIONS, np.int64), 0
        for batch in batches:
            for counts in batch["counts"]:
                total += np.frombuffer(counts, "<u4") > 0
                n += 1
        yield pd.DataFrame({"n": [n], "seen": [total]})

    parts = sample.select("counts").mapInPandas(seen, "n bigint, seen array<bigint>")
    per_trigram = (parts.select("n", F.posexplode("seen")).groupBy("pos")
                   .agg(F.sum("n").alias("n"), F.sum("col").alias("seen")).collect())
    idf = np.ones(DIMENSIONS, np.float32)
    for r in per_trigram:
        idf[r["pos"]] = np.log((1 + r["n"]) / (1 + r["seen"])) + 1
    return idf


PREDICTION = T.StructType([T.StructField("lang_pred", T.StringType()),
                           T.StructField("score", T.DoubleType()),
                           T.StructField("rejected", T.BooleanType())])


def classify(model: LanguageModel, text: Column) -> Column:
    """Language, cosine and rejection of each text, as a struct.  Without any
    labelled row there is no language to predict, and all is ``und``."""
    if not model.languages:
        return F.struct(F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"),
                        F.lit(True).alias("rejected"))
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.pandas_udf(PREDICTION)
    def predicted(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            yield shared.value.predict(batch)

    return predicted(text)


def held_out_rows(id_col: str = "doc_id") -> Column:
    """The quarter of the rows kept out of training, by a checksum of the id."""
    return F.crc32(F.col(id_col).cast("string")) % 4 == 2


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the language of every document, learning from three quarters of them."""
    docs = read_table(spark, tables_dir, "documents")
    model = fit(docs.filter(~held_out_rows()))
    return (docs.select("doc_id", held_out_rows().alias("held_out"),
                        classify(model, F.col("text")).alias("p"))
            .select("doc_id", "held_out", "p.lang_pred", "p.score", "p.rejected"))
