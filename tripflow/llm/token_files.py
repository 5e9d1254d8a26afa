"""Token ids on disk, compressed by a grammar, readable from any place.

Documents are encoded in ascending id order and written in shards of about
``SHARD_TOKENS`` ids.  In each shard, Re-Pair compression replaces frequent
neighbouring pairs by new symbols, again and again; the shard stores the pairs
(its rules), the number of ids each rule expands to, and the sequence that is
left.  Those lengths say where any id lies, so a stretch is decoded alone.

The shards are rows of a Parquet table, so Spark's own commit decides which
files count when executors are lost.  A document is never split over shards.  A
null or empty text has the end id only; rows with the same id stay in one shard,
those without an id come first, an empty table gives an empty one, and other columns
are ignored.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.llm.tables import new_run_dir, read_table
from tripflow.llm.tokens import text_encoder, tokenizer_path

END_ID = 2
SHARD_TOKENS = 1 << 20
#: Occurrences in a shard that make a pair worth a rule.
MIN_PAIRS = 64

SHARDS = ("shard bigint, doc_ids array<bigint>, doc_lengths array<bigint>, first_symbol bigint, "
          "rules binary, rule_lengths binary, sequence binary, symbol_bytes int")


@dataclass
class Grammar:
    """Ids below ``first_symbol`` stand for themselves; rule i is the pair that
    symbol ``first_symbol + i`` stands for."""

    first_symbol: int
    rules: np.ndarray
    rule_lengths: np.ndarray
    sequence: np.ndarray

    @cached_property
    def ends(self) -> np.ndarray:
        """Where the ids of each symbol of the sequence end."""
        lengths = np.concatenate((np.ones(self.first_symbol, np.int64), self.rule_lengths))
        return np.cumsum(lengths[self.sequence])

    def decode(self, start: int, stop: int) -> np.ndarray:
        """The ids from ``start`` to ``stop``, following the rules of the symbols
        that overlap them alone."""
        first, last = np.searchsorted(self.ends, start, "right"), np.searchsorted(self.ends, stop) + 1
        symbols = self.sequence[first:last]
        while (ruled := symbols >= self.first_symbol).any():
            places = np.arange(len(symbols)) + np.cumsum(ruled) - ruled
            longer = np.empty(len(symbols) + int(ruled.sum()), np.int64)
            longer[places] = symbols
            pairs = self.rules[symbols[ruled] - self.first_symbol]
            longer[places[ruled]], longer[places[ruled] + 1] = pairs[:, 0], pairs[:, 1]
            symbols = longer
        before = int(self.ends[first - 1]) if first else 0
        return symbols[start - before:stop - before]

    def decode_all(self) -> np.ndarray:
        """All ids; each rule is written out once and copied to where it stands."""
        lengths = np.concatenate((np.ones(self.first_symbol, np.int64), self.rule_lengths))
        places = np.cumsum(lengths) - lengths
        flat = np.empty(int(lengths.sum()), np.uint32)
        flat[:self.first_symbol] = np.arange(self.first_symbol)
        for symbol, (left, right) in enumerate(self.rules, self.first_symbol):
            at, middle = places[symbol], places[symbol] + lengths[left]
            flat[at:middle] = flat[places[left]:places[left] + lengths[left]]
            flat[middle:at + lengths[symbol]] = flat[places[right]:places[right] + lengths[right]]
        sizes = lengths[self.sequence]
        begins = np.cumsum(sizes) - sizes
        return flat[np.repeat(places[self.sequence] - begins, sizes) + np.arange(int(sizes.sum()))]


def compress(ids: np.ndarray, min_pairs: int = MIN_PAIRS) -> Grammar:
    """Replace every pair that occurs ``min_pairs`` times or more, round by
    round, until none is left."""
    sequence = ids.astype(np.int64)
    first_symbol = symbol = int(sequence.max(initial=-1)) + 1
    lengths = [np.ones(first_symbol, np.int64)]
    rules = [np.empty((0, 2), np.int64)]
    place_bits = len(sequence).bit_length()
    symbol_bits = (63 - place_bits) // 2
    while len(sequence) > 1:
        # Sorted with their places, equal pairs lie together in text order.
        packed = (sequence[:-1] << symbol_bits | sequence[1:]) << place_bits
        packed |= np.arange(len(packed))
        packed.sort()
        pairs = packed >> place_bits
        starts = np.flatnonzero(np.concatenate(([True], pairs[1:] != pairs[:-1])))
        counts = np.diff(np.append(starts, len(pairs)))
        frequent = np.flatnonzero(counts >= min_pairs)
        frequent = frequent[:(1 << symbol_bits) - symbol]
        if not len(frequent):
            break
        new = np.zeros(len(sequence), np.int64)
        chosen = np.repeat(np.arange(len(frequent)) + symbol, counts[frequent])
        offsets = np.cumsum(counts[frequent]) - counts[frequent]
        where = (np.repeat(starts[frequent] - offsets, counts[frequent]) + np.arange(len(chosen)))
        new[packed[where] & ((1 << place_bits) - 1)] = chosen
        # Of neighbouring replacements every second one is made, from the left.
        at = np.flatnonzero(new)
        number = np.arange(len(at))
        begins = np.concatenate(([True], at[1:] != at[:-1] + 1))
        at = at[(number - np.maximum.accumulate(np.where(begins, number, 0))) % 2 == 0]
        pair = pairs[starts[frequent]]
        sides = np.stack((pair >> symbol_bits, pair & ((1 << symbol_bits) - 1)), 1)
        known = np.concatenate(lengths)
        lengths.append(known[sides].sum(1))
        rules.append(sides)
        sequence[at] = new[at]
        sequence = np.delete(sequence, at + 1)
        symbol += len(frequent)
    return Grammar(first_symbol, np.concatenate(rules), np.concatenate(lengths)[first_symbol:],
                   sequence)


def _shard(number: int, doc_ids: list, parts: list[bytes]) -> dict:
    grammar = compress(np.frombuffer(b"".join(parts), "<u4"))
    width = 2 if len(grammar.rules) + grammar.first_symbol <= 1 << 16 else 4
    return {"shard": number, "doc_ids": doc_ids, "doc_lengths": [len(p) // 4 for p in parts],
            "first_symbol": grammar.first_symbol, "rules": grammar.rules.astype("<u4").tobytes(),
            "rule_lengths": grammar.rule_lengths.astype("<u4").tobytes(),
            "sequence": grammar.sequence.astype(f"<u{width}").tobytes(), "symbol_bytes": width}


def stored_grammar(row) -> Grammar:
    """The grammar of one row of a token table."""
    return Grammar(int(row["first_symbol"]),
                   np.frombuffer(row["rules"], "<u4").reshape(-1, 2).astype(np.int64),
                   np.frombuffer(row["rule_lengths"], "<u4").astype(np.int64),
                   np.frombuffer(row["sequence"], f"<u{row['symbol_bytes']}").astype(np.int64))


def write_token_files(docs: DataFrame, path: str, vocabulary_path: str, end_id: int = END_ID,
                      shard_tokens: int = SHARD_TOKENS, id_col: str = "doc_id",
                      text_col: str = "text") -> None:
    """Encode ``docs`` in id order and write the shards to ``path``."""
    end = np.array([end_id], "<u4").tobytes()

    def sharded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = text_encoder(vocabulary_path).encode
        # Tasks hold ascending ranges of ids, so these numbers ascend with the ids.
        number = TaskContext.get().partitionId() << 32
        doc_ids, parts, size = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["id"], batch["text"]):
                doc_id = int(doc_id) if isinstance(doc_id, str) else None
                if size >= shard_tokens and doc_id != doc_ids[-1]:
                    yield pd.DataFrame([_shard(number, doc_ids, parts)])
                    doc_ids, parts, size, number = [], [], 0, number + 1
                doc_ids.append(doc_id)
                parts.append(encode(text) + end)
                size += len(parts[-1]) // 4
        if doc_ids:
            yield pd.DataFrame([_shard(number, doc_ids, parts)])

    ordered = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
               .repartitionByRange("id").sortWithinPartitions("id")
               # As text, since pandas turns whole numbers with nulls into doubles.
               .withColumn("id", F.col("id").cast("string")))
    ordered.mapInPandas(sharded, SHARDS).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document of a token table: its place among all ids, its number of
    ids and their checksum, all from the decoded ids."""
    shards = spark.read.schema(SHARDS).parquet(path)
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    # One narrow row per shard, about a millionth of the ids.
    starts = (shards.select("shard", F.aggregate("doc_lengths", F.lit(0).cast("long"), lambda a, b: a + b)
                            .alias("n"))
              .select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shard_start")))

    def decoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.to_dict("records"):
                ids = stored_grammar(row).decode_all().astype("<u4")
                ends = np.cumsum(row["doc_lengths"])
                parts = np.split(ids, ends[:-1])
                yield pd.DataFrame({"doc_id": row["doc_ids"], "start": ends - row["doc_lengths"],
                                    "n_tokens": [len(p) for p in parts],
                                    "ids_crc32": [zlib.crc32(p.tobytes()) for p in parts],
                                    "shard": row["shard"]})

    docs = (shards.withColumn("doc_ids", F.col("doc_ids").cast("array<string>"))
            .mapInPandas(decoded, "doc_id string, start bigint, n_tokens bigint, ids_crc32 bigint, shard bigint"))
    return (docs.join(starts, "shard")
            .select(F.col("doc_id").cast("long").alias("doc_id"),
                    (F.col("shard_start") + F.col("start")).alias("start"), "n_tokens", "ids_crc32"))


def document_token_files(spark: SparkSession, tables_dir: str,
                         vocabulary: str = "byte_bpe_50k.json") -> DataFrame:
    """Write the token ids of ``documents`` and read the files back."""
    path = new_run_dir(spark, "token_files")
    write_token_files(read_table(spark, tables_dir, "documents"), path,
                      tokenizer_path(vocabulary))
    return read_token_files(spark, path)
