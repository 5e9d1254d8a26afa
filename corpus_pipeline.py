"""From raw documents to packed training sequences.

``STAGES`` lists the stages in order.  Each is a function of ``(spark, docs,
tables_dir)``; what it returns is written and read again as the next one's
``docs``, so a stopped stage never costs an earlier one.  All but the last keep
the columns of ``documents`` and only leave rows out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm import decontaminate, jaccard_join, language, packing, quality_ledger
from tripflow.llm.tables import new_run_dir, read_table, written
from tripflow.llm.tokens import tokenizer_path


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents in a language that the labelled ones teach."""
    model = language.fit(docs)
    return docs.filter(~language.classify(model, F.col("text"))["rejected"])


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents that pass the current quality policy."""
    return quality_ledger.keep_good(docs)


def one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return jaccard_join.keep_one_of_each(docs)


def unseen_in_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents that hold no passage of a benchmark."""
    return decontaminate.remove_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def training_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents into sequences for training."""
    return packing.pack_documents(docs, tokenizer_path("byte_bpe_50k.json"))


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near_duplicates", one_of_each),
    ("decontamination", unseen_in_benchmarks),
    ("packing", training_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed pieces."""
    run_dir = new_run_dir(spark, "pipeline")
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), f"{run_dir}/{name}")
    return docs
