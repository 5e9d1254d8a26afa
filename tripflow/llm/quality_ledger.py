"""Quality rules kept as a ledger of failure bits.

Each text is measured once and every rule is evaluated once; the ledger stores
the measurements and one bit per failed rule.  A policy is a versioned set of
rules, applied later by a bitwise and, so a changed policy or an ablation never
reads a text again.

Words are runs of characters other than ASCII white space.  A null or empty
text has no words, measures 0 everywhere and fails ``few_words``.  Every row
gets a ledger row, repeated rows too; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.llm.tables import new_run_dir, read_table, written

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\x0b\x0c\r"
#: Words in a window of the repetition measure.
WINDOW = 5

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")

#: Each rule's failure condition on the measurements ``m``.  A rule's bit is its
#: place here, so new rules are added at the end and none is ever moved.
RULES = {
    "few_words": lambda m: m["n_words"] < 10,
    "repeated_windows": lambda m: 100 * m["n_repeat_words"] > 20 * m["n_words"],
    "many_symbols": lambda m: 10 * m["n_symbols"] > m["n_words"],
    "repeated_lines": lambda m: 2 * m["n_dup_lines"] > m["n_lines"],
    "long_words": lambda m: m["word_chars"] > 20 * m["n_words"],
}
#: Versioned policies: the rules whose failure rejects a document.
POLICIES = {
    "base": ("few_words", "repeated_windows"),
    "v1": ("few_words", "repeated_windows", "many_symbols", "repeated_lines", "long_words"),
}


def _window_keys(ids: np.ndarray, n_distinct: int) -> np.ndarray:
    """One integer per window of ``WINDOW`` ids, equal only for equal windows."""
    keys, span = ids, n_distinct
    for k in range(1, WINDOW):
        if span * n_distinct >= 2 ** 62:
            values, keys = np.unique(keys, return_inverse=True)
            span = len(values)
        keys = keys[:-1] * n_distinct + ids[k:]
        span *= n_distinct
    return keys


def repeated_words(words: list) -> int:
    """Words inside windows of ``WINDOW`` words that occur twice or more, the
    first occurrence included."""
    n = len(words)
    if n <= WINDOW:
        return 0
    number: dict = {}
    ids = np.fromiter((number.setdefault(w, len(number)) for w in words), np.int64, n)
    keys = _window_keys(ids, len(number))
    ordered = np.sort(keys)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    starts = np.isin(keys, twice)
    inside = np.zeros(n, bool)
    for k in range(WINDOW):
        inside[k:k + len(keys)] |= starts
    return int(inside.sum())


def measure(text: str | None) -> tuple[int, ...]:
    """The measurements of one text, in the order of ``MEASURES``."""
    if not text:
        return (0,) * len(MEASURES)
    words = text.encode().split()
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return (len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
            len(lines), len(lines) - len(set(lines)), repeated_words(words))


@F.pandas_udf(T.StructType([T.StructField(m, T.LongType()) for m in MEASURES]))
def measurements(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for batch in texts:
        yield pd.DataFrame([measure(t) for t in batch], columns=MEASURES, dtype="int64")


def _bits(rules) -> int:
    order = list(RULES)
    return sum(1 << order.index(r) for r in set(rules))


def failure_bits(m) -> Column:
    """The bits of the rules that the measurements ``m`` fail."""
    bits = [F.when(fails(m), 1 << i).otherwise(0) for i, fails in enumerate(RULES.values())]
    return reduce(Column.bitwiseOR, bits).cast("long")


def passes(failures: Column, policy: str) -> Column:
    """Whether failure bits hold none of the policy's rules."""
    return failures.bitwiseAND(F.lit(_bits(POLICIES[policy]))) == 0


def ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, the measurements and ``failures``, the
    bits of the rules it fails."""
    measured = docs.select(F.col(id_col), measurements(F.col(text_col)).alias("m"))
    return measured.select(id_col, "m.*", failure_bits(F.col("m")).alias("failures"))


def keep_good(docs: DataFrame, policy: str = "v1", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text passes the policy, all columns as they are."""
    return docs.filter(passes(failure_bits(measurements(F.col(text_col))), policy))


def ablation(entries: DataFrame, policy: str = "v1") -> DataFrame:
    """Per rule of the policy: documents failing it, documents failing it alone
    (those that dropping the rule would bring back), and the policy's rejects.

    Ledger rows are counted by their failure bits first, so what is spread over
    the rules is at most one row per combination of failures."""
    mask = _bits(POLICIES[policy])
    combos = (entries.groupBy(F.col("failures").bitwiseAND(F.lit(mask)).alias("failures"))
              .agg(F.count("*").alias("n")))
    rules = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(_bits([r])).cast("long").alias("bit"))
                      for r in POLICIES[policy]])
    hit = F.col("failures").bitwiseAND(F.col("r.bit")) != 0
    zero = F.lit(0).cast("long")
    return (combos.select("failures", "n", F.explode(rules).alias("r"))
            .groupBy(F.col("r.rule").alias("rule"))
            .agg(F.sum(F.when(hit, F.col("n")).otherwise(zero)).alias("n_failed"),
                 F.sum(F.when(F.col("failures") == F.col("r.bit"), F.col("n")).otherwise(zero))
                 .alias("n_failed_alone"),
                 F.sum(F.when(F.col("failures") != 0, F.col("n")).otherwise(zero))
                 .alias("n_rejected")))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger of ``documents`` with the verdict of the current policy.

    The ledger is stored in ``ledger``; the verdicts are read from it, and so is what
    each rule of the policy costs, stored in ``ablation``."""
    run_dir = new_run_dir(spark, "quality")
    entries = written(ledger(read_table(spark, tables_dir, "documents")), f"{run_dir}/ledger")
    written(ablation(entries), f"{run_dir}/ablation")
    return entries.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                          "n_repeat_words", (~passes(F.col("failures"), "base")).alias("base_failed"),
                          passes(F.col("failures"), "v1").alias("kept"), "n_lines", "failures")
