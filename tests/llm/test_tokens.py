"""Encoding, counting, storing and packing of tokens, against the tokenizer's own library."""

import random
import struct
import zlib
from math import ceil

import numpy as np
import pytest

from tripflow.llm import packing, token_counts, token_files
from tripflow.llm.tables import new_run_dir
from tripflow.llm.tokens import TextEncoder, tokenizer_path


def packed(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def test_encoder_equals_the_library(vocabulary, odd_texts):
    encoder = TextEncoder(vocabulary)
    parts = [" ", "  ", "\n", "\t", "a", "Bé", "ß", "12", "'s", "'", ".", ",", "$", "\x1c", "　",
             "日本", "ſ", "🙂", "<|endoftext|>", "don't", "word", "\r", "\x85",
             "e\u0301", "×", "²", "_", "-", "A.\nB", "\u0250"]
    rnd = random.Random(5)
    made = ["".join(rnd.choices(parts, k=rnd.randint(0, 12))) for _ in range(3000)]
    for text in [t for t in odd_texts if t] + made + ["a\n" * 9000, "a-" * 9000]:
        assert encoder.encode(text) == packed(encoder.whole(text)), repr(text[:50])


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_counts_equal_the_library(documents, odd_texts, name):
    from pyspark.sql import functions as F
    path = tokenizer_path(name)
    if name.endswith(".model"):
        from sentencepiece import SentencePieceProcessor
        encode = SentencePieceProcessor(model_file=path).encode
    else:
        encode = TextEncoder(path).whole
    rows = documents(odd_texts).select("doc_id", token_counts.token_count(F.col("text"), path)
                                       .alias("n")).collect()
    assert {r["doc_id"]: r["n"] for r in rows} == {
        i: len(encode(t)) if t else 0 for i, t in enumerate(odd_texts)}


@pytest.mark.parametrize("n, kinds", [(0, 1), (1, 1), (2, 1), (3, 1), (999, 1), (5000, 3),
                                      (5000, 60)])
def test_grammar_gives_back_any_stretch(n, kinds):
    rng = np.random.default_rng(n + kinds)
    ids = rng.integers(0, kinds, n)
    grammar = token_files.compress(ids, min_pairs=4)
    assert grammar.decode_all().tolist() == ids.tolist()
    for _ in range(10):
        start, stop = sorted(rng.integers(0, n + 1, 2))
        assert grammar.decode(start, stop).tolist() == ids[start:stop].tolist()
    if n > 100 and kinds < 5:
        assert len(grammar.sequence) < n / 2


def test_token_files_round_trip(spark, documents, odd_texts, vocabulary):
    path = new_run_dir(spark, "test")
    docs = documents(odd_texts)
    docs = docs.union(docs.filter("doc_id = 3")).repartition(3)
    token_files.write_token_files(docs, path, vocabulary, shard_tokens=20)
    assert spark.read.parquet(path).count() > 3
    encoder, start, expected = TextEncoder(vocabulary), 0, []
    for i, text in sorted([*enumerate(odd_texts), (3, odd_texts[3])], key=lambda d: d[0]):
        ids = encoder.whole(text or "") + [2]
        expected.append((i, start, len(ids), zlib.crc32(packed(ids))))
        start += len(ids)
    assert sorted(map(tuple, token_files.read_token_files(spark, path).collect())) == expected


def test_token_files_keep_rows_without_an_id(spark, vocabulary):
    path, large = new_run_dir(spark, "test"), (1 << 60) + 1
    docs = spark.createDataFrame([(None, "no id"), (5, "five"), (None, "none either"), (large, "large")],
                                 "doc_id bigint, text string")
    token_files.write_token_files(docs.coalesce(1), path, vocabulary, shard_tokens=1)
    rows = token_files.read_token_files(spark, path).sort("start").collect()
    assert [r.doc_id for r in rows] == [None, None, 5, large]
    assert [r.start for r in rows] == [sum(r.n_tokens for r in rows[:i]) for i in range(4)]


def test_token_files_of_no_documents(spark, documents, vocabulary):
    path = new_run_dir(spark, "test")
    token_files.write_token_files(documents(["x"]).limit(0), path, vocabulary)
    assert token_files.read_token_files(spark, path).count() == 0


def test_packing_keeps_every_token(documents, odd_texts, vocabulary):
    rows = packing.pack_documents(documents(odd_texts), vocabulary, capacity=64).collect()
    encoder = TextEncoder(vocabulary)
    for i, text in enumerate(odd_texts):
        ids = encoder.whole(text or "") + [0]
        pieces = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["piece"])
        assert [r["piece"] for r in pieces] == list(range(ceil(len(ids) / 64)))
        assert [r["length"] for r in pieces[1:]] == [64] * (len(pieces) - 1)
        assert [r["ids_crc32"] for r in pieces] == [
            zlib.crc32(packed(ids[r["start"]:r["start"] + r["length"]])) for r in pieces]
    sequences = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == sequences.get(r["sequence_id"], 0)
        sequences[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(sequences.values()) <= 64
    assert len(sequences) <= ceil(sum(sequences.values()) / 64) + 1


def test_local_search_empties_bins():
    lengths = [6, 5, 5, 4, 4, 3, 3]
    bins = packing.best_fit(lengths, 15)
    better = packing.improve([list(b) for b in bins], lengths, 15)
    assert sorted(i for b in better for i in b) == list(range(len(lengths)))
    assert all(sum(lengths[i] for i in b) <= 15 for b in better)
    assert len(better) == len(bins) == 2
    # Each move pairs a long document with the gap it fits.
    assert len(packing.improve([[0], [1], [2]], [5, 6, 9], 15)) == 2


@pytest.mark.parametrize("held", [
    [[6, 3], [7], [4]],  # the 4 fits only where the 3 leaves
    [[5, 2, 2], [6], [5]],  # the last 5 fits only where both 2s leave
])
def test_exchanges_empty_a_bin_that_no_move_could(held):
    lengths = [n for b in held for n in b]
    places = iter(range(len(lengths)))
    bins = packing.improve([[next(places) for _ in b] for b in held], lengths, 10)
    assert sorted(sum(lengths[i] for i in b) for b in bins) == [10, 10]


def fewest_bins(lengths, capacity):
    """The least number of bins, by trying every place for every length."""
    best = len(lengths)

    def place(i, fills):
        nonlocal best
        if len(fills) >= best:
            return
        if i == len(lengths):
            best = len(fills)
            return
        for fill in set(fills):
            if fill + lengths[i] <= capacity:
                rest = list(fills)
                rest.remove(fill)
                place(i + 1, [*rest, fill + lengths[i]])
        place(i + 1, [*fills, lengths[i]])

    place(0, [])
    return best


def test_packing_is_close_to_the_best():
    rng = np.random.default_rng(4)
    more = []
    for _ in range(150):
        lengths = rng.integers(1, 60, rng.integers(1, 10)).tolist()
        more.append(len(packing.pack_lengths(lengths, 64)) - fewest_bins(sorted(lengths, reverse=True), 64))
    assert set(more) <= {0, 1} and sum(more) <= 3
    # Lengths that leave gaps everywhere: the search saves bins.
    lengths = rng.integers(500, 1001, 1000).tolist()
    assert len(packing.pack_lengths(lengths, 2048)) < 0.975 * len(packing.best_fit(lengths, 2048))


def test_packing_of_no_documents(documents, vocabulary):
    assert packing.pack_documents(documents(["x"]).limit(0), vocabulary).count() == 0
