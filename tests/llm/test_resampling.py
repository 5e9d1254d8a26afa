"""Importance resampling against a plain version that scores and sorts in memory."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from tripflow.llm import resampling as rs
from tripflow.llm.tables import read_table


def plain(docs, target, percent=10, min_words=20, longest=1):
    """Per id: features, weight, score and rank."""
    def features(text):
        lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        runs = [" ".join(found[i:i + n]) for n in range(1, longest + 1) for i in range(len(found) - n + 1)]
        return len(found), [zlib.crc32(r.encode()) % 10_000 for r in runs]

    found = {i: features(text) for i, text in docs}
    s = Counter(b for _, held in found.values() for b in held)
    t = Counter(b for text in target for b in features(text)[1])
    all_s, all_t, rows = s.total(), t.total(), {}
    for i, (n_words, held) in found.items():
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * (all_s + 10_000)
                                                / ((s[b] + 1) * (all_t + 10_000)))) for b in held)
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        rows[i] = [len(held), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))), None]
    long_enough = sorted((i for i in rows if found[i][0] >= min_words), key=lambda i: (-rows[i][2], i))
    for rank, i in enumerate(long_enough[:percent * len(long_enough) // 100], 1):
        rows[i][3] = rank
    return {i: tuple(r) for i, r in rows.items()}


@pytest.mark.parametrize("longest", [1, 2])
def test_draw_equals_the_plain_version(spark, table_sets, longest):
    for tables_dir in table_sets:
        docs, target = (read_table(spark, tables_dir, t) for t in ("documents", "benchmark"))
        want = plain([(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()],
                     [r.text for r in target.collect()], longest=longest)
        got = rs.resample(docs, target, longest=longest).collect()
        assert len(got) == docs.count()
        assert {r.doc_id: (r.n_features, r.weight, r["score"], r["rank"]) for r in got} == want


def test_ties_and_repeats_are_drawn_exactly(spark, scratch):
    # Made-up scores: many equal ones, rows repeated in full, and a null id.
    rows = [(i // 2, 30, 30, 0, i % 3) for i in range(300)] + [(7, 30, 30, 0, 2)] * 50 + [
        (None, 30, 30, 0, 2), (900, 5, 5, 0, 99)]
    table = spark.createDataFrame(rows, "id bigint, n_words bigint, n_features bigint, weight bigint, score bigint")
    for percent in (0, 1, 12, 30, 43, 77, 100):
        out = rs.draw(table, f"{scratch}/{percent}", percent=percent).collect()
        drawn = sorted((r for r in out if r["rank"]), key=lambda r: r["rank"])
        n = percent * 351 // 100
        order = sorted((r for r in rows if r[1] >= 20), key=lambda r: (-r[4], r[0] is None, r[0] or 0))
        assert [r["rank"] for r in drawn] == list(range(1, n + 1)) and len(out) == len(rows)
        assert [(r["score"], r.id) for r in drawn] == [(r[4], r[0]) for r in order[:n]]


def test_empty_tables(spark, documents):
    none = documents([])
    assert rs.resample(none, none).count() == 0
    odd = rs.resample(documents([None, "", "of " * 40]), none).orderBy("doc_id").collect()
    assert [(r.n_features, r["rank"]) for r in odd] == [(0, None), (0, None), (40, None)]
