"""Write web pages as WARC archives, and read them back.

Pages are sorted by id over shards of about equal bytes.  Each shard's task
writes its records, each a gzip member of its own, and starts a new file when
the compressed size reaches a limit.  Headers and payload digests are made anew,
so the same pages always give the same bytes.  Files are written under temporary
names; those of the attempts that counted are renamed and listed in a manifest,
and only the manifest makes them part of the archive.

Of records with equal payloads the one with the smallest id holds the payload as
a ``response``; the others are ``revisit`` records that refer to it.  A null page
is an empty payload.  Ids must be whole numbers, not null; rows with the same id
are each written, and each is judged by its own payload.  An empty table gives an
empty archive, and other columns are ignored.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.files import storage
from tripflow.llm.tables import new_run_dir, read_table, written

#: Compressed bytes after which a new file is started.
ROLL_BYTES = 32 << 20
#: Payload bytes that one task writes.
SHARD_BYTES = 128 << 20
#: Pages, for each shard, whose ids and sizes place the shards' borders.
SAMPLED_PER_SHARD = 100
#: The capture time in the headers; pages carry none.
DATE = "1970-01-01T00:00:00Z"

_CONTROL = re.compile(r"[\x00-\x20\x7f]")
_PAGE_URI = "urn:page:"
MANIFEST = "name string, temporary string, n_records bigint, n_bytes bigint"
RECORDS = ("page_id bigint, payload_bytes bigint, payload_digest string, record_type string, "
           "refers_to bigint, url string")


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One record as a gzip member.  A revisit keeps the page's HTTP headers
    and leaves the payload out."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if refers_to is not None else http + payload
    fields = {"WARC-Type": "response" if refers_to is None else "revisit",
              "WARC-Record-ID": f"<{_PAGE_URI}{page_id}>", "WARC-Date": DATE}
    if url:
        fields["WARC-Target-URI"] = _CONTROL.sub(lambda m: f"%{ord(m[0]):02X}", url)
    if refers_to is not None:
        fields["WARC-Refers-To"] = f"<{_PAGE_URI}{refers_to}>"
        fields["WARC-Profile"] = (
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    fields |= {"WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
               "Content-Type": "application/http;msgtype=response", "Content-Length": len(block)}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", 6, mtime=0)


def _fields(stream) -> dict[str, str]:
    """Header lines up to the blank one, the version or status line left out."""
    lines = iter(lambda: stream.readline().decode().rstrip("\r\n"), "")
    next(lines)
    return dict(line.split(": ", 1) for line in lines)


def read_records(stream) -> Iterator[tuple]:
    """The records of an open archive, in the columns of ``RECORDS``; the
    payload of a response is checked against its digest."""
    while stream.readline():
        # The version line is gone; what follows are fields.
        fields = dict(line.split(": ", 1) for line in
                      iter(lambda: stream.readline().decode().rstrip("\r\n"), ""))
        http = _fields(stream)
        size, digest = int(http["Content-Length"]), fields["WARC-Payload-Digest"][5:]
        if fields["WARC-Type"] == "response":
            payload = stream.read(size)
            if payload_digest(payload) != digest:
                raise ValueError(f"{fields['WARC-Record-ID']}: payload and digest differ")
        stream.read(4)
        refers_to = fields.get("WARC-Refers-To")
        page = len(_PAGE_URI) + 1
        yield (int(fields["WARC-Record-ID"][page:-1]), size, digest, fields["WARC-Type"],
               refers_to and int(refers_to[page:-1]), fields.get("WARC-Target-URI"))


def shard_borders(sizes: DataFrame, shard_bytes: int) -> np.ndarray:
    """The first id of each shard but the first, so that shards hold about equal bytes
    however the ids are spread.

    They are read off pages sampled by a hash of their ids, so the same pages always
    have the same borders; every page is written whatever the sample says."""
    n_pages, n_bytes = sizes.agg(F.count("*"), F.sum("n_bytes")).first()
    n_shards = -(-(n_bytes or 0) // shard_bytes)
    if n_shards < 2:
        return np.empty(0, np.int64)
    share = min(1.0, SAMPLED_PER_SHARD * n_shards / n_pages)
    drawn = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int(share * (1 << 30))
    rows = np.array(sorted(sizes.filter(drawn).select("id", "n_bytes").collect()), np.int64).reshape(-1, 2)
    before = np.cumsum(rows[:, 1]) - rows[:, 1]
    wanted = rows[:, 1].sum() * np.arange(1, n_shards) / n_shards
    return np.unique(rows[np.searchsorted(before, wanted).clip(max=len(rows) - 1), 0]) if len(rows) else rows[:, 0]


def write_archive(pages: DataFrame, folder: str, shard_bytes: int = SHARD_BYTES,
                  roll_bytes: int = ROLL_BYTES, id_col: str = "page_id", url_col: str = "url",
                  payload_col: str = "html") -> DataFrame:
    """Write ``pages`` to ``folder`` and return the manifest of its files."""
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"),
                        F.coalesce(F.col(payload_col), F.lit("")).alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    digests = written(rows.select("id", "digest", (F.octet_length("payload") + 500).cast("long").alias("n_bytes")),
                      f"{folder}/_digests")
    borders = shard_borders(digests, shard_bytes)

    @F.pandas_udf("int")
    def shard(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(borders, ids, "right").astype("int32"))

    firsts = (digests.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n"))
              .filter("n > 1").drop("n"))
    revisits = (digests.join(firsts, "digest").filter("id > first")
                .select("id", "digest", F.col("first").alias("refers_to")).distinct())
    # What a page refers to travels as a row without a payload, before the page itself:
    # a join would shuffle all payloads once more.
    notices = revisits.select("id", F.lit(None).cast("string").alias("url"),
                              F.lit(None).cast("string").alias("payload"), "digest", "refers_to")
    ordered = (rows.withColumn("refers_to", F.lit(None).cast("long")).unionByName(notices)
               .withColumn("shard", shard("id")).repartition("shard")
               .sortWithinPartitions("shard", "id", F.col("payload").isNotNull(), "url", "digest")
               .select("shard", "id", "url", "payload", "digest", "refers_to"))

    def archived(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, path = storage(folder)
        attempt = uuid.uuid4().hex
        out, shard, number, done = None, None, 0, []
        page, first = None, {}
        for batch in batches:
            refers = batch["refers_to"].astype("Int64")
            for s, i, url, payload, digest, to in zip(batch["shard"], batch["id"], batch["url"],
                                                      batch["payload"], batch["digest"], refers):
                if i != page:
                    page, first = i, {}
                if to is not pd.NA:
                    first[digest] = int(to)
                    continue
                if out is not None and (s != shard or done[-1][3] >= roll_bytes):
                    out.close()
                    out = None
                if out is None:
                    number = number + 1 if s == shard else 0
                    shard, name = s, f"pages-{s:06d}-{number:04d}.warc.gz"
                    temporary = f"_temporary/{attempt}-{name}"
                    files.create_dir(f"{path}/_temporary", recursive=True)
                    out = files.open_output_stream(f"{path}/{temporary}", compression=None)
                    done.append([name, temporary, 0, 0])
                member = record(i, url, payload.encode(), first.get(digest))
                out.write(member)
                done[-1][2] += 1
                done[-1][3] += len(member)
        if out is not None:
            out.close()
        yield pd.DataFrame(done, columns=["name", "temporary", "n_records", "n_bytes"])

    # Written down first, so that each file is named by the attempt that counted.
    made = written(ordered.mapInPandas(archived, MANIFEST), f"{folder}/_attempts")

    def renamed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, path = storage(folder)
        for batch in batches:
            for name, temporary in zip(batch["name"], batch["temporary"]):
                # A task that runs again finds the file in its place.
                if files.get_file_info(f"{path}/{temporary}").is_file:
                    files.move(f"{path}/{temporary}", f"{path}/{name}")
            yield batch

    return written(made.mapInPandas(renamed, MANIFEST).drop("temporary"), f"{folder}/manifest")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The records of every file in the archive's manifest, each file read as a stream."""
    manifest = spark.read.parquet(f"{folder}/manifest").select("name")

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, path = storage(folder)
        columns = [c.split()[0] for c in RECORDS.split(", ")]
        for batch in batches:
            for name in batch["name"]:
                with files.open_input_file(f"{path}/{name}") as raw, gzip.open(raw) as stream:
                    rows = pd.DataFrame(read_records(stream), columns=columns)
                    yield rows.astype({"refers_to": "Int64"})

    return manifest.repartition("name").mapInPandas(records, RECORDS)


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive ``pages`` and report every record as read from the files."""
    folder = new_run_dir(spark, "archive")
    write_archive(read_table(spark, tables_dir, "pages"), folder)
    return read_archive(spark, folder)
