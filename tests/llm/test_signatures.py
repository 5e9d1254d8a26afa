"""Fingerprints and the search for near copies, on texts made up for the test."""

import random

from pyspark.sql import functions as F

from tripflow.llm import signatures as sg


def found(spark, documents, texts):
    return [r[0] for r in documents(texts).orderBy("doc_id").select(sg.signatures(F.col("text"))).collect()]


def test_chains_follow_anchors(spark, documents):
    said = "Over the old bridge of stone, and to a quiet mill."
    words = [["over", "~old", "bridge"], ["~old", "bridge", "~stone"], ["~stone", "~quiet", "mill"],
             ["~quiet", "mill"]]
    want = spark.createDataFrame([(w,) for w in words], "w array<string>").select(F.hash("w")).collect()
    got, = found(spark, documents, [said])
    assert got == sorted(r[0] for r in want)


def test_odd_texts_have_fingerprints(spark, documents, odd_texts):
    got = found(spark, documents, odd_texts)
    assert got[0] == got[1] == got[2] == []
    assert got[9] == got[10] and all(got[i] for i in (3, 4, 5, 6, 7, 8, 9, 11))
    alike = documents(odd_texts[:4]).select(
        "doc_id", sg.likeness(sg.signatures(F.col("text")), sg.signatures(F.lit(""))).alias("x")).orderBy("doc_id")
    assert [r.x for r in alike.collect()] == [1.0, 1.0, 1.0, 0.0]


def test_near_copies_are_those_of_a_full_comparison(spark, documents):
    draw = random.Random(3)
    vocabulary = ["the", "of", "and", *(f"word{i}" for i in range(300))]
    texts = [" ".join(draw.choices(vocabulary, k=draw.randrange(1, 200))) for _ in range(60)]
    for text in texts[:40]:
        words = text.split()
        for _ in range(draw.randrange(6)):
            words[draw.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    texts += ["", None, texts[0]]
    docs = documents(texts)
    sets = [set(s) for s in found(spark, documents, texts)]
    want = {(a, b) for a in range(0, len(sets), 3) for b in range(len(sets))
            if sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])}
    pairs = sg.near_copies(docs.filter("doc_id % 3 = 0"), docs)
    rows = [(r.query_id, r.id) for r in pairs.collect()]
    assert len(want) > 50 and len(rows) == len(set(rows)) and set(rows) == want
