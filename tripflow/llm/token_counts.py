"""Token counts of whole texts without encoding most of their words.

Many words are single tokens.  Which vocabulary strings encode alone as one
token is proved once, by encoding each with the library; a word in that set
counts one, and only the others are merged.  Vocabularies that don't cut texts
at spaces have no such set, and their texts are counted by the library whole.

A null or empty text has no tokens.  Every row is counted, repeated rows too;
other columns are ignored.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.llm.tables import read_table
from tripflow.llm.tokens import cut, text_encoder, tokenizer_path

#: Tokens that a training example can hold.
TOKEN_LIMIT = 512


def single_token_words(path: str) -> list[str]:
    """The words that, after a space, encode alone as one token."""
    encoder = text_encoder(path)
    if not encoder.cuts_at_spaces:
        return []
    ids = range(encoder.tokenizer.get_vocab_size())
    texts = encoder.tokenizer.decode_batch([[i] for i in ids], skip_special_tokens=False)
    words = [t[1:] for t in texts if t[:1] == " " and len(t) > 1 and not t[1].isspace()]
    return [w for w in words if len(encoder.whole(" " + w)) == 1]


@functools.lru_cache(maxsize=2)
def _counter(path: str, single: tuple[str, ...]) -> Callable[[str], int]:
    if path.endswith(".model"):
        from sentencepiece import SentencePieceProcessor
        processor = SentencePieceProcessor(model_file=path)
        return lambda text: len(processor.encode(text, num_threads=1))
    encoder = text_encoder(path)
    if not encoder.cuts_at_spaces:
        return lambda text: len(encoder.whole(text))
    start, after_space = encoder.memories(lambda piece: len(encoder.piece(piece)),
                                          known=dict.fromkeys(single, 1))

    def count(text: str) -> int:
        if not encoder.may_cut(text):
            return len(encoder.whole(text))
        first, *later = cut(text)
        return start[first] + sum(map(after_space.__getitem__, later))

    return count


def token_count(text: Column, path: str) -> Column:
    """Tokens of each text under the vocabulary file at ``path``, which every
    executor must have; no begin, end or added tokens."""
    single = () if path.endswith(".model") else tuple(single_token_words(path))
    shared = SparkSession.active().sparkContext.broadcast(single)

    @F.pandas_udf(T.LongType())
    def counted(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        count = _counter(path, shared.value)
        for batch in texts:
            yield pd.Series([count(t) if t else 0 for t in batch], dtype="int64")

    return counted(text)


def document_token_counts(spark: SparkSession, tables_dir: str,
                          vocabulary: str = "byte_bpe_50k.json") -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the limit."""
    docs = read_table(spark, tables_dir, "documents")
    counted = docs.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(F.col("text"), tokenizer_path(vocabulary)).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
