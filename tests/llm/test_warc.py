"""Archives: what is read back is what was written."""

import base64
import hashlib

from tripflow.llm import warc
from tripflow.llm.tables import new_run_dir

PAGES = [(1, "http://a.example/x y\n", "<p>one</p>"), (2, None, None), (3, "http://b.example", ""),
         (4, "u", "<p>one</p>"), (900, "u", "é" * 70_000), (901, "u", "\r\n\r\nWARC/1.1\r\n")]


def archive(spark, rows, **options):
    folder = new_run_dir(spark, "test")
    pages = spark.createDataFrame(rows, "page_id int, url string, html string")
    return folder, warc.write_archive(pages, folder, **options)


def test_round_trip(spark):
    folder, manifest = archive(spark, PAGES, shard_bytes=100_000, roll_bytes=400)
    assert manifest.count() > 2
    rows = {r["page_id"]: r for r in warc.read_archive(spark, folder).collect()}
    assert len(rows) == len(PAGES)
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (rows[page_id]["payload_bytes"], rows[page_id]["payload_digest"]) == (
            len(payload), digest)
    assert {i: r["refers_to"] for i, r in rows.items() if r["record_type"] == "revisit"} == {
        3: 2, 4: 1}
    assert rows[1]["url"] == "http://a.example/x%20y%0A"


def test_same_pages_give_the_same_files(spark):
    manifests = [sorted(map(tuple, archive(spark, rows, roll_bytes=400)[1].collect()))
                 for rows in (PAGES, PAGES[::-1])]
    assert manifests[0] == manifests[1]


def test_repeated_rows_and_empty_tables(spark):
    folder, _ = archive(spark, [*PAGES, PAGES[0]])
    assert warc.read_archive(spark, folder).count() == len(PAGES) + 1
    folder, _ = archive(spark, PAGES[:0])
    assert warc.read_archive(spark, folder).count() == 0


def test_repeated_ids_are_judged_by_their_own_payload(spark):
    rows = [(1, "u", "<p>a</p>"), (2, "u", "<p>b</p>"), (5, "u", "<p>a</p>"), (5, "u", "<p>b</p>"),
            (5, "u", "<p>c</p>")]
    folder, _ = archive(spark, rows)
    read = warc.read_archive(spark, folder).filter("page_id = 5").collect()
    refers = {warc.payload_digest(html.encode()): to
              for html, to in (("<p>a</p>", 1), ("<p>b</p>", 2), ("<p>c</p>", None))}
    assert len(read) == 3
    assert {r["payload_digest"]: r["refers_to"] for r in read} == refers


def test_shards_are_even_however_the_ids_are_spread(spark):
    rows = [(i * i, "u", "x" * 500) for i in range(2000)] + [(2 ** 31 - 1, "u", "x" * 500)]
    _, manifest = archive(spark, rows, shard_bytes=100_000)
    sizes = [r.n_records for r in manifest.collect()]
    assert sum(sizes) == len(rows) and len(sizes) >= 15 and max(sizes) < 3 * len(rows) / len(sizes)
