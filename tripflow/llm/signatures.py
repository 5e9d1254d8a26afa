"""Fingerprint texts by what follows their common words, and find near copies.

Common words stand all over a text, and the words after them are rarely shared by
unrelated texts.  So each common word is an anchor, and the next ``CHAIN`` content
words after it, common words left out, are one signature.  A text's fingerprint is
the sorted set of its signatures: small edits change few of them, wherever they are.

Two fingerprints are compared by the Jaccard index of their sets.  Sets whose sizes
differ too much cannot be alike, so a search files sets by length and compares only
those of neighbouring lengths that share one of their smallest signatures.

Everything is SQL functions.  Words are runs of letters, marks and digits,
lower-cased.  The first content word always starts a signature, and in a text
without anchors every word does.  A null, empty or wordless text has the empty
fingerprint, which is like itself and nothing else.  Equal texts have equal
fingerprints; an empty table gives no rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Content words in a signature.
CHAIN = 3
THRESHOLD = 0.8

#: Common words of English, French, Spanish and German.
ANCHORS = """
a an and are as at be been but by for from had has have he her his if in is it its not of on or she that the
their there they this to was we were which who will with would you
au aux avec ce ces dans de des du elle en est et il ils je la le les leur mais ne nous on ou par pas pour que
qui sa se ses son sont sur un une vous
al como con del el ella era es esta este fue ha las lo los más muy no para pero por si sin su sus también una y ya
aber als am auch auf aus bei bin das dass dem den der die ein eine einem einen einer er es für hat ich im ist
mit nach nicht noch nur oder sich sie sind so über um und von vor war werden wie wir zu zum zur
""".split()

_NOT_WORD = r"[^\p{L}\p{M}\p{N}]+"
#: Stands before a word that follows an anchor; no word contains it.
_AFTER_ANCHOR = "~"


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _content(words: Column) -> Column:
    """The words that are no anchors, those after an anchor marked; all words of a
    text that has only anchors."""
    def marked(word: Column, i: Column) -> Column:
        return (F.when(word.isin(*ANCHORS) | (word == ""), None)
                .when(F.get(words, i - 1).isin(*ANCHORS), F.concat(F.lit(_AFTER_ANCHOR), word))
                .otherwise(word))
    return _with(F.array_compact(F.transform(words, marked)), lambda found: F.when(
        F.size(found) == 0, F.array_remove(words, "")).otherwise(found))


def _chains(content: Column) -> Column:
    unmarked = ~F.exists(content, lambda word: F.startswith(word, F.lit(_AFTER_ANCHOR)))

    def hashed(anywhere: Column) -> Column:
        return F.transform(content, lambda word, i: F.when(
            anywhere | (i == 0) | F.startswith(word, F.lit(_AFTER_ANCHOR)),
            F.hash(F.slice(content, i + 1, CHAIN))))

    return F.array_sort(F.array_distinct(F.array_compact(_with(unmarked, hashed))))


def signatures(text: Column) -> Column:
    """The fingerprint of a text as a sorted array of 32-bit hashes."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), _NOT_WORD)
    return _with(_with(words, _content), _chains)


def as_text(found: Column) -> Column:
    """A fingerprint as a string: its hashes, separated by spaces."""
    return F.array_join(found.cast("array<string>"), " ")


def likeness(a: Column, b: Column, at_least: float = 0.0) -> Column:
    """The Jaccard index of two fingerprints, or 0 where their sizes alone keep it
    below ``at_least``."""
    small, large = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    common = F.size(F.array_intersect(a, b))
    return (F.when(large == 0, 1.0).when(small < at_least * large, 0.0)
            .otherwise(common / (small + large - common)))


def near_copies(queries: DataFrame, texts: DataFrame, threshold: float = THRESHOLD, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """``query_id, id, likeness``: the rows of ``texts`` whose fingerprints are at
    least ``threshold`` alike to those of a stated set of ``queries``.

    Of two sets that alike, the sizes lie in the same or neighbouring length
    classes, and the smallest signatures, as many as may be missing from the other
    set and one more, share at least one.  Texts without words are never found."""
    size = F.size("found")
    length_class = F.floor(F.ln(size.cast("double")) / -math.log(threshold)).cast("int")
    # Rounded down a little, so that a whole number is not missed by rounding.
    smallest = F.slice("found", 1, size - F.ceil(threshold * size - 1e-9).cast("int") + 1)

    def fingerprinted(df: DataFrame) -> DataFrame:
        found = df.select(F.col(id_col).alias("id"), signatures(F.col(text_col)).alias("found"))
        return found.filter(size > 0).withColumn("length_class", length_class)

    filed = (fingerprinted(texts)
             .select("id", "found", "length_class", F.explode(smallest).alias("signature")))
    classes = F.explode(F.array(*[F.col("length_class") + d for d in (-1, 0, 1)]))
    asked = (fingerprinted(queries).select(F.col("id").alias("query_id"), F.col("found").alias("asked"),
                                           smallest.alias("smallest"), classes.alias("length_class"))
             .withColumn("signature", F.explode("smallest")).drop("smallest"))
    alike = likeness(F.col("found"), F.col("asked"), threshold)
    return (filed.join(asked, ["length_class", "signature"])
            .select("query_id", "id", alike.alias("likeness")).filter(F.col("likeness") >= threshold)
            .distinct())
