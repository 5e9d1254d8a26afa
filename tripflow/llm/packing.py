"""Pack documents into training sequences with as little room left as possible.

Documents longer than a sequence are cut; full pieces are sequences of their
own.  The others start in the fullest sequence that still has room, longest
first.  Local search then works on the underfull sequences: a document moves
into another sequence, alone or in exchange for one or two shorter ones that
come back, whenever the sum of squared fills grows.  That drains the emptiest
sequences until they are gone.

Pieces are packed in groups of bounded size, drawn by a hash, so packing runs
in parallel and at most one barely filled sequence a group is left over.

A null or empty text is one piece that holds the end id.  Repeated rows are
packed each, an empty table gives no rows, and other columns are ignored.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.tables import new_run_dir, read_table, written
from tripflow.llm.tokens import text_encoder, tokenizer_path

SEQUENCE_TOKENS = 2048
END_ID = 0
#: The search over so many pieces takes a second on most lengths and minutes on the
#: worst; each group leaves at most one sequence barely filled.
GROUP_PIECES = 20_000
#: Pieces of text whose ids one Python worker remembers, about 100 MB: packing follows
#: other stages, whose memory the executors still hold.
REMEMBERED_PIECES = 500_000

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
PACKED = PIECES + ", sequence_id bigint, offset bigint"


def piece_starts(n_tokens: int, capacity: int) -> list[int]:
    """Where a document's pieces start: full ones at the end, the rest first."""
    first = n_tokens % capacity or capacity
    return [0, *range(first, n_tokens, capacity)]


def cut_documents(docs: DataFrame, vocabulary_path: str, capacity: int = SEQUENCE_TOKENS,
                  end_id: int = END_ID, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """The pieces of each document with the checksum of their ids."""
    end = np.array([end_id], "<u4").tobytes()

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = text_encoder(vocabulary_path, REMEMBERED_PIECES).encode
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["id"], batch["text"]):
                ids = encode(text) + end
                starts = piece_starts(len(ids) // 4, capacity)
                for i, (start, stop) in enumerate(zip(starts, [*starts[1:], len(ids) // 4])):
                    rows.append((doc_id, i, start, stop - start,
                                 zlib.crc32(ids[4 * start:4 * stop])))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInPandas(pieces, PIECES))


class _Slots:
    """Things filed under a size from 0 to a capacity; the smallest size from a
    given one on that holds anything is found by one bit operation."""

    def __init__(self, capacity: int):
        self.at: list[list] = [[] for _ in range(capacity + 1)]
        self.filled = 0

    def add(self, size: int, thing, put=list.append) -> None:
        put(self.at[size], thing)
        self.filled |= 1 << size

    def sizes_from(self, size: int) -> Iterator[int]:
        left = self.filled >> size
        while left:
            size += (left & -left).bit_length() - 1
            yield size
            size += 1
            left = self.filled >> size

    def drop_empty(self, size: int) -> None:
        if not self.at[size]:
            self.filled &= ~(1 << size)


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Bins of places in ``lengths``: longest first, each into the fullest bin with room."""
    bins: list[list[int]] = []
    room = _Slots(capacity)
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        space = next(room.sizes_from(lengths[i]), None)
        if space is None:
            bins.append([i])
            room.add(capacity - lengths[i], len(bins) - 1)
            continue
        chosen = room.at[space].pop()
        room.drop_empty(space)
        bins[chosen].append(i)
        room.add(space - lengths[i], chosen)
    return bins


def _exchanges(held: list[int], lengths: list[int]) -> dict[int, tuple[int, ...]]:
    """What a bin may give back for a longer document, by its length: nothing, one
    document or two.  Documents of equal length are interchangeable, and so are pairs
    of equal sum."""
    by_length = {lengths[i]: i for i in held}
    twice = {lengths[i]: (i, by_length[lengths[i]]) for i in held if i != by_length[lengths[i]]}
    found = {a + b: (by_length[a], by_length[b]) for a, b in combinations(by_length, 2)}
    found |= {2 * length: pair for length, pair in twice.items()}
    return found | {length: (i,) for length, i in by_length.items()} | {0: ()}


def improve(bins: list[list[int]], lengths: list[int], capacity: int) -> list[list[int]]:
    """Empty underfull bins by exchanges that each raise the sum of squared fills,
    the emptiest bins first."""
    fill = [sum(lengths[i] for i in b) for b in bins]
    version = [0] * len(bins)
    offers = _Slots(capacity)

    def offer(b: int) -> None:
        """File what ``b`` would give back under the longest document it could take for it."""
        version[b] += 1
        if fill[b] < capacity:
            for size, given in _exchanges(bins[b], lengths).items():
                offers.add(size + capacity - fill[b], (size, b, version[b], given), heappush)

    def least(limit: int, b: int) -> tuple | None:
        """The offer at ``limit`` that gives back least, from a bin other than ``b``."""
        made, own, found = offers.at[limit], [], None
        while made and not found:
            if made[0][2] != version[made[0][1]]:
                heappop(made)  # its bin has changed since
            elif made[0][1] == b:
                own.append(heappop(made))
            else:
                found = made[0]
        for o in own:
            heappush(made, o)
        offers.drop_empty(limit)
        return found

    def take(b: int, i: int) -> bool:
        """Place document ``i`` of ``b`` elsewhere, if that fills another bin further."""
        for limit in offers.sizes_from(lengths[i]):
            # The other bin ends up this much short of full; with more room than b has
            # now, the sum of squares would fall.
            if limit - lengths[i] >= capacity - fill[b]:
                return False
            found = least(limit, b)
            if found and found[0] < lengths[i]:
                size, other, _, given = found
                bins[b].remove(i)
                bins[b].extend(given)
                bins[other] = [j for j in bins[other] if j not in given] + [i]
                fill[b] -= lengths[i] - size
                fill[other] += lengths[i] - size
                offer(other)
                offer(b)
                return True
        return False

    for b in range(len(bins)):
        offer(b)
    for b in sorted(range(len(bins)), key=lambda b: fill[b]):
        moved = fill[b] < capacity
        while moved and bins[b]:
            moved = any(take(b, i) for i in sorted(bins[b], key=lambda i: -lengths[i]))
        version[b] += 1 if not bins[b] else 0
    return [b for b in bins if b]


def pack_lengths(lengths: list[int], capacity: int) -> list[list[int]]:
    return improve(best_fit(lengths, capacity), lengths, capacity)


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS,
         group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Give each piece a sequence and an offset in it."""
    n_open = pieces.filter(F.col("length") < capacity).count()
    n_groups = n_open // group_pieces + 1
    group = F.when(F.col("length") < capacity, F.pmod(F.xxhash64("doc_id", "ids_crc32"), F.lit(n_groups)))

    def packed(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["length", "doc_id", "ids_crc32"], ignore_index=True)
        lengths = pdf["length"].tolist()
        sequence, offset = np.zeros(len(pdf), np.int64), np.zeros(len(pdf), np.int64)
        for number, held in enumerate(pack_lengths(lengths, capacity)):
            at = 0
            for i in held:
                sequence[i], offset[i] = number, at
                at += lengths[i]
        return pdf.drop(columns="group").assign(sequence_id=sequence * n_groups + pdf["group"],
                                                offset=offset)

    grouped = (pieces.withColumn("group", group).filter("group is not null")
               .groupBy("group").applyInPandas(packed, PACKED))
    # Full pieces need no packing; their sequences count down from -1.
    full = (pieces.filter(F.col("length") == capacity)
            .select("*", (-1 - F.monotonically_increasing_id()).alias("sequence_id"),
                    F.lit(0).cast("long").alias("offset")))
    return grouped.unionByName(full)


def pack_documents(docs: DataFrame, vocabulary_path: str,
                   capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Cut and pack ``docs``: one row per piece."""
    pieces = cut_documents(docs, vocabulary_path, capacity)
    return pack(written(pieces, new_run_dir(docs.sparkSession, "packing")), capacity)


def document_sequences(spark: SparkSession, tables_dir: str,
                       vocabulary: str = "byte_bpe_50k.json") -> DataFrame:
    """Pack all of ``documents`` into sequences of 2048 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_path(vocabulary))
