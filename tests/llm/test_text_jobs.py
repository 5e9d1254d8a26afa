"""The text operators against plain versions, on small texts made up for the tests."""

import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tripflow.llm import (decontaminate, interleave, jaccard_join, language, license_scan,
                          quality_ledger)
from tripflow.llm.tables import read_table

PLAIN_WORDS = "a river ran past the old mill where seven geese slept in the tall grass".split()


def prose(n, seed=0):
    """``n`` words without a repeated window."""
    return " ".join(f"{PLAIN_WORDS[(i * 7 + seed) % 15]}{seed}x{i}" for i in range(n))


# Licenses

def test_license_spans():
    index = license_scan.LicenseIndex(license_scan.TEMPLATES)
    text = "İstanbul notes.\nReleased under the MIT  License. More text follows here."
    [(name, coverage, matched, start, end, found)] = index.scan(text)
    assert (name, coverage, matched) == ("mit-notice", 1.0, 5)
    assert found == text[start:end] == "Released under the MIT  License"


def test_winnowing_keeps_one_of_any_windows_in_a_row():
    windows = [(str(i * 7919 % 101), "a", "b") for i in range(300)]
    picked = license_scan.winnow(windows)
    assert picked[0] < license_scan.WINNOWED and len(picked) < len(windows)
    assert all(b - a <= license_scan.WINNOWED for a, b in zip(picked, picked[1:]))


def test_license_with_changed_words_and_no_license():
    index = license_scan.LicenseIndex(license_scan.TEMPLATES)
    changed = license_scan.TEMPLATES["bsd"].replace("binary", "object").replace("provided that", "if")
    [(name, coverage, *_)] = index.scan(prose(50) + " " + changed + " " + prose(50))
    assert name == "bsd" and 0.8 <= coverage < 1
    assert index.scan("This permission is hereby granted under the stars.") == []


def test_license_rows(documents, odd_texts):
    notice = license_scan.TEMPLATES["apache-2.0-notice"]
    docs = documents([*odd_texts, f"{notice}\n{prose(30)}\n{notice}"]).withColumn(
        "license", F.lit("clash"))
    rows = license_scan.scan_licenses(docs).collect()
    assert [r["doc_id"] for r in rows] == [len(odd_texts)] * 2
    assert {r["license"] for r in rows} == {"apache-2.0-notice"}
    assert license_scan.scan_licenses(docs.limit(0)).count() == 0


@pytest.mark.parametrize("name", ["mpl-2.0", "isc", "cc0-1.0", "unlicense", "gpl-3.0", "mit-0",
                                  "bsd-2-clause", "bsd-4-clause", "lgpl-2.1", "cc-by-sa-4.0"])
def test_whole_license_texts(name):
    index = license_scan.LicenseIndex(license_scan.TEMPLATES)
    words = license_scan.TEMPLATES[name].split()
    changed = " ".join(w for i, w in enumerate(words) if i % 29 != 20 or w[0].isupper())
    [(found, coverage, *_)] = index.scan(f"{prose(30)} {changed} {prose(30)}")
    assert found == name and 0.9 < coverage < 1
    assert name not in {f[0] for f in index.scan(" ".join(words[:len(words) // 2]))}


@pytest.mark.parametrize("notice, name", [
    ("Distributed under the terms of the Mozilla Public License, v. 2.0", "mpl-2.0-notice"),
    ("SPDX-License-Identifier: ISC", "isc-notice"),
    ("This file is available under the BSD 3-Clause License", "bsd-3-clause-notice")])
def test_usual_notices(notice, name):
    index = license_scan.LicenseIndex(license_scan.TEMPLATES)
    assert [(f[0], f[5]) for f in index.scan(f"{prose(9)}. {notice}. {prose(9)}")] == [(name, notice)]
    assert index.scan("They met under the MIT dome and under an apache helicopter.") == []


@pytest.mark.parametrize("notice, name", [
    ("Licensed under CC BY 4.0.", "cc-by-4.0-notice"),
    ("Licensed under CC BY-SA 4.0.", "cc-by-sa-4.0-notice"),
    ("This work is licensed under the GNU General Public License, version 2.", "gpl-2.0-notice"),
    ("This work is licensed under the GNU Lesser General Public License, version 3.",
     "lgpl-3.0-notice")])
def test_related_notices_are_told_apart(notice, name):
    index = license_scan.LicenseIndex(license_scan.TEMPLATES)
    assert [f[0] for f in index.scan(notice)] == [name]


def test_related_texts_are_told_apart():
    only = {name: license_scan.LicenseIndex({name: license_scan.TEMPLATES[name]})
            for name in ("gpl-3.0", "gpl-3.0-header", "cc-by-sa-4.0", "lgpl-2.0")}
    texts = license_scan.TEMPLATES
    assert all(index.scan(texts[name]) for name, index in only.items())
    # Made up for the test: texts of relatives that differ in their names only.
    affero = re.sub("(?i)GNU General", "GNU Affero General", texts["gpl-3.0"])
    assert only["gpl-3.0"].scan(affero) == []
    assert only["gpl-3.0-header"].scan(texts["gpl-2.0-header"]) == []
    assert only["gpl-3.0-header"].scan(texts["lgpl-3.0-header"]) == []
    assert only["cc-by-sa-4.0"].scan(texts["cc-by-sa-4.0"].replace("ShareAlike", "")) == []
    assert only["lgpl-2.0"].scan(texts["lgpl-2.0"].replace("Library", "Lesser")) == []


# Near duplicates

def plain_duplicates(texts):
    sets = {i: {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))}
            for i, w in ((i, (t or "").lower().split()) for i, t in texts.items()) if w}
    links, name = defaultdict(int), {i: i for i in texts}
    for i in sets:
        for j in sets:
            if i < j and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                links[i] += 1
                links[j] += 1
                a, b = sorted((name[i], name[j]))
                name = {k: a if v == b else v for k, v in name.items()}
    return {i: (name[i], links[i]) for i in texts}


@pytest.mark.parametrize("block", [jaccard_join.BLOCK_SHINGLES, 500])
def test_near_duplicates(documents, odd_texts, monkeypatch, block):
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", block)
    base = prose(120).split()
    # A chain of cuts: neighbours are similar, the ends are not.
    chain = [" ".join(base[:i * 4] + base[i * 5:]) for i in range(12)]
    texts = [*odd_texts, *chain, chain[0].upper(), chain[3], prose(120, seed=1), prose(119, seed=1)]
    rows = jaccard_join.near_duplicates(documents(texts).withColumn("id", F.lit(7))).collect()
    assert {r["doc_id"]: (r["class_id"], r["n_links"]) for r in rows} == plain_duplicates(
        dict(enumerate(texts)))


def test_one_of_each_stays(documents):
    texts = [prose(60), prose(60), prose(60) + " end", None, "", prose(60, seed=2)]
    docs = documents(texts)
    kept = jaccard_join.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 3, 4, 5]
    assert jaccard_join.keep_one_of_each(docs.limit(0)).count() == 0


def test_repeated_rows_and_ids(spark, documents):
    docs = documents([prose(60), prose(60, seed=3), prose(70, seed=4)])
    docs = docs.union(docs.filter("doc_id = 0")).union(docs.filter("doc_id = 2").withColumn("doc_id", F.lit(1)))
    found = jaccard_join.near_duplicates(docs).collect()
    assert sorted(r["doc_id"] for r in found) == [0, 0, 1, 1, 2]
    kept = jaccard_join.keep_one_of_each(docs).collect()
    assert [r["doc_id"] for r in kept].count(0) == 1


def test_fewest_matches_keep_sure_pairs():
    fewest = jaccard_join.least_matches(0.8, 1e-6)
    assert fewest[0] == 0 and (fewest[1:] <= range(1, len(fewest))).all()
    assert 0.5 * 204 < fewest[204] < 0.8 * 204


# Benchmark passages

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_contamination(texts, items, window):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

    def split(text):
        return WORD.findall((text or "").translate(lower))
    grams = defaultdict(set)
    for item, text in items:
        w = split(text)
        n = min(window, len(w))
        for k in range(len(w) - n + 1 if n else 0):
            grams[tuple(w[k:k + n])].add(str(item))
    found = {}
    for i, text in enumerate(texts):
        w, hit, names = split(text), set(), set()
        for gram, holders in grams.items():
            for k in range(len(w) - len(gram) + 1):
                if tuple(w[k:k + len(gram)]) == gram:
                    hit.update(range(k, k + len(gram)))
                    names |= holders
        if hit:
            found[i] = (len(hit), sorted(names))
    return found


@pytest.mark.parametrize("most", [decontaminate.MAX_BROADCAST_HASHES, 0])
def test_passages(spark, documents, odd_texts, monkeypatch, most):
    monkeypatch.setattr(decontaminate, "MAX_BROADCAST_HASHES", most)
    passage = prose(25, seed=4)
    items = [(1, passage), (2, "Same TEXT here"), (10, passage), (3, None), (4, ""), (5, "日本"),
             (6, "É x"), (None, prose(12, seed=5))]
    texts = [*odd_texts, f"Start. {passage.upper()}, end", " ".join(passage.split()[3:14]),
             " ".join(passage.split()[:9]), "é x", "É, X!", prose(12, seed=5),
             "same text here same text here"]
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    found = decontaminate.find_passages(documents(texts).withColumn("place", F.lit(1)), benchmark)
    expected = plain_contamination(texts, items, 10)
    got = {r["doc_id"]: (r["n_hit"], r["items"]) for r in found.collect()}
    unnamed = len(texts) - 2
    assert got.pop(unnamed) == (12, [])
    del expected[unnamed]
    assert got == expected
    kept = decontaminate.remove_contaminated(documents(texts), benchmark)
    assert {r["doc_id"] for r in kept.collect()} == (
        set(range(len(texts))) - set(expected) - {unnamed})


def test_passages_of_empty_tables(spark, documents):
    benchmark = spark.createDataFrame([(1, "some words of a test")], "item_id int, text string")
    assert decontaminate.find_passages(documents(["x"]).limit(0), benchmark).count() == 0
    assert decontaminate.find_passages(documents(["x"]), benchmark.limit(0)).count() == 0


def test_contamination_of_every_document(spark, table_sets):
    for folder in table_sets:
        rows = decontaminate.document_contamination(spark, folder).collect()
        assert len(rows) == spark.read.parquet(f"{folder}/documents.parquet").count()
        nothing = hashlib.sha256(b"").hexdigest()
        assert all((r["n_items"] == 0) == (r["items_sha256"] == nothing) for r in rows)
        assert 0 < sum(r["contaminated"] for r in rows) < len(rows) / 5


# Shards

def test_shards_hold_the_mixture(documents):
    texts = ["t" * (i % 5) for i in range(900)]
    sources = {i: "big" if i % 3 else None if i % 2 else f"small{i % 5}" for i in range(900)}
    docs = documents(texts, sources=sources)
    rows = interleave.interleave(docs, n_shards=7, rows_per_bucket=50).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(900))
    shards = defaultdict(list)
    for r in rows:
        shards[r["shard"]].append(r)
    assert {len(s) for s in shards.values()} <= {128, 129} and len(shards) == 7
    for held in shards.values():
        assert sorted(r["slot"] for r in held) == list(range(len(held)))
        big = sum(sources[r["doc_id"]] == "big" for r in held)
        null = sum(sources[r["doc_id"]] is None for r in held)
        assert abs(big - 600 / 7) < 2.5 and abs(null - 150 / 7) < 2.5


def test_shards_of_odd_rows(documents, odd_texts):
    docs = documents(odd_texts)
    twice = interleave.interleave(docs.union(docs), n_shards=5).collect()
    assert len({(r["shard"], r["slot"]) for r in twice}) == 2 * len(odd_texts)
    assert {r["size"] for r in twice if r["doc_id"] < 2} == {16}
    assert interleave.interleave(docs.limit(0)).count() == 0


# Languages

TEACH = {"en": "the and of that with this from were there which have water house under",
         "de": "der und nicht eine wasser haus unter ist auch sich werden zwischen über",
         "fr": "le et les des une eau maison sous est aussi dans être entre avec où"}


def test_languages(documents):
    texts, langs = [], {}
    for n in range(40):
        for lang, words in TEACH.items():
            w = words.split()
            langs[len(texts)] = lang
            texts.append(" ".join(w[(i * (n + 3) + n) % len(w)] for i in range(12 + n)))
    model = language.fit(documents(texts, langs), k=2)
    odd = [None, "", "12 $ 4", "das Haus ist unter Wasser und nicht auch", "THE HOUSE WITH WATER",
           "une maison sous les eaux " * 50_000, "語語語語"]
    rows = documents(odd).select("doc_id", language.classify(model, F.col("text")).alias("p"))
    got = {r["doc_id"]: r["p"] for r in rows.collect()}
    assert [got[i]["lang_pred"] for i in range(6)] == ["und", "und", "und", "de", "en", "fr"]
    assert [got[i]["rejected"] for i in range(7)] == [True] * 3 + [False] * 3 + [True]
    assert all(0 <= p["score"] <= 1 for p in got.values())


@pytest.fixture(scope="module")
def latin_model(spark, table_sets):
    return language.fit(spark.read.parquet(f"{table_sets[1]}/documents.parquet"))


def test_languages_without_labels(documents):
    model = language.fit(documents(["some text"]))
    [row] = documents(["some text"]).select(language.classify(model, F.col("text")).alias("p")).collect()
    assert tuple(row["p"]) == ("und", 0.0, True)


def test_held_out_accuracy(spark, table_sets):
    folder = table_sets[1]
    told = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang", "text")
    rows = (language.document_languages(spark, folder).join(told, "doc_id")
            .filter("held_out and lang is not null and text is not null").collect())
    assert sum(r["lang"] == r["lang_pred"] for r in rows) > 0.95 * len(rows) > 0
    assert not any(r["rejected"] for r in rows)


@pytest.mark.parametrize("text", [
    "Tutti gli esseri umani nascono liberi ed eguali in dignità e diritti. Essi sono dotati di "
    "ragione e di coscienza e devono agire gli uni verso gli altri in spirito di fratellanza.",
    "Alle mensen worden vrij en gelijk in waardigheid en rechten geboren. Zij zijn begiftigd met "
    "verstand en geweten, en behoren zich jegens elkander in een geest van broederschap te gedragen.",
    "Todos os seres humanos nascem livres e iguais em dignidade e em direitos. Dotados de razão e "
    "de consciência, devem agir uns para com os outros em espírito de fraternidade.",
    "Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw. Są oni "
    "obdarzeni rozumem i sumieniem i powinni postępować wobec innych w duchu braterstwa.",
    "Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan. Heille on "
    "annettu järki ja omatunto, ja heidän on toimittava toisiaan kohtaan veljeyden hengessä."],
    ids=["it", "nl", "pt", "pl", "fi"])
def test_other_languages_in_the_same_script(latin_model, text):
    assert latin_model.predict([text])["rejected"].all()


@pytest.mark.parametrize("left_out", ["de", "fr", "es"])
def test_a_language_left_out_of_training(spark, table_sets, left_out):
    docs = spark.read.parquet(f"{table_sets[1]}/documents.parquet").filter("length(text) > 300")
    model = language.fit(docs.filter(F.col("lang") != left_out))
    unknown = [r["text"] for r in docs.filter(F.col("lang") == left_out).collect()]
    known = [r["text"] for r in docs.filter(F.col("lang") != left_out).collect()]
    assert model.predict(unknown)["rejected"].mean() > 0.9
    assert model.predict(known)["rejected"].mean() < 0.01


# Quality

def plain_measures(text):
    words = re.findall("[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    lines = [x for x in (text or "").split("\n") if re.search("[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text or "")),
            len(lines), len(lines) - len(set(lines)), len(inside))


def test_measures(odd_texts):
    more = ["a b c d e " * 2, "a a a a a a", "x\n\nx\n x\nx", "one\x0btwo\x0cthree\x1cfour five",
            prose(40) + " " + prose(6), "#*$%&|<>"]
    for text in [t for t in odd_texts if t is None or len(t) < 1000] + more:
        assert quality_ledger.measure(text) == plain_measures(text), text


def test_window_keys_of_many_words():
    words = [str(i) for i in range(9000)]
    assert quality_ledger.repeated_words(words + words[100:107]) == 14


def test_verdicts_and_ablation_come_from_the_stored_ledger(spark, table_sets):
    for tables_dir in table_sets:
        texts = {r["doc_id"]: r["text"] for r in read_table(spark, tables_dir, "documents").collect()}
        rows = quality_ledger.quality_verdicts(spark, tables_dir)
        assert all("/ledger/" in f for f in rows.inputFiles())
        for r in rows.collect():
            measured = dict(zip(quality_ledger.MEASURES, plain_measures(texts[r["doc_id"]])))
            assert all(r[m] == n for m, n in measured.items())
            assert r["base_failed"] == (r["n_words"] < 10 or 100 * r["n_repeat_words"] > 20 * r["n_words"])
            assert r["kept"] == (r["failures"] == 0)
        stored = spark.read.parquet(rows.inputFiles()[0].rsplit("/ledger/", 1)[0] + "/ablation").collect()
        assert {r["n_rejected"] for r in stored} == {rows.filter("not kept").count()}


def test_ledger_policies_and_ablation(documents, odd_texts):
    texts = [prose(40), "$ " + "## " * 30 + prose(10), "again and again we say it " * 9, "few words"]
    docs = documents([*texts, *odd_texts])
    entries = quality_ledger.ledger(docs)
    passed = quality_ledger.passes(F.col("failures"), "v1")
    assert [r["doc_id"] for r in entries.filter(passed).collect()] == [0]
    assert [r["doc_id"] for r in quality_ledger.keep_good(docs).collect()] == [0]
    report = {r["rule"]: r for r in quality_ledger.ablation(entries).collect()}
    bits = [r["failures"] for r in entries.collect()]
    for i, rule in enumerate(quality_ledger.RULES):
        assert report[rule]["n_failed"] == sum(b >> i & 1 for b in bits)
        assert report[rule]["n_failed_alone"] == sum(b == 1 << i for b in bits)
        assert report[rule]["n_rejected"] == len(bits) - 1
    assert quality_ledger.ledger(docs.limit(0)).count() == 0
