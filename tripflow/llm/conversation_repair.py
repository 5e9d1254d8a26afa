"""Repair the structure of conversations with the cheapest edits.

A sound conversation is empty, or an optional system turn followed by pairs of a
user turn and an assistant turn.  Edits lead there: keep a turn (K), give it
another role (R), delete it (D) or insert an empty turn (I).  Turns without text
and repeated turns must go, and a turn cut off in mid-sentence costs extra when it
stays.

The edits are paths through a lattice of (turns read, role written last).  Two
searches run towards each other, from the start and from the end, each settling
the cheapest node next.  They stop once no path as cheap as the best meeting can
be left; among all the cheapest the one with the least audit wins, the audit being
the edits' letters in order.  Conversations are searched in stretches of
``STRETCH`` turns, joined at every role they can meet in, so the work grows with
the number of turns.

Rows are sorted by conversation and read as a stream, and the texts of the
conversation at hand wait in a file once they are large.  A conversation's hash runs
over all its text in order, so one conversation is one task's work.

Turns are taken by turn number, nulls first, then by role and text.  A null role or
text counts as one space.  An empty table gives no rows; other columns are ignored.
"""

from __future__ import annotations

import hashlib
import os
import pickle
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush
from tempfile import SpooledTemporaryFile

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_digest

RETURNED = ("conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, "
            "cost bigint, audit string, repaired_sha256 string")

REROLE, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3
#: Turns that one pair of searches covers.
STRETCH = 64
#: Bytes of a conversation's text held in memory.
HELD_BYTES = 8 << 20

#: What may follow each role in a sound conversation; "" is the start.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
FINAL = ("", "a")
#: Pairs of neighbouring roles that are in order.
LEGAL = {"su", "ua", "au"}
ROLES = {"u": "user", "a": "assistant"}

SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
_SPACES = " \t\n\x0b\x0c\r"

#: A turn for the search: its role's initial, whether it must go, and whether it is cut off.
Turn = tuple[str, bool, bool]
#: The cost of a path and its edits' letters.
Path = tuple[int, str]


def _new_role(last: str) -> str:
    """The role that an inserted or changed turn takes after ``last``."""
    return "a" if last == "u" else "u"


def _edits(turn: Turn | None, last: str) -> Iterator[tuple[int, str, int, str]]:
    """Edits after ``last``: cost, letter, turns read, and the role then written last."""
    yield INSERT, "I", 0, _new_role(last)
    if turn is None:
        return
    role, must_go, cut_off = turn
    yield DELETE, "D", 1, last
    if not must_go:
        extra = CUT_OFF if cut_off else 0
        if role in FOLLOWS[last]:
            yield extra, "K", 1, role
        yield REROLE + extra, "R", 1, _new_role(last)


@lru_cache(maxsize=50_000)
def cheapest(turns: tuple[Turn, ...], start: str, end: str) -> Path | None:
    """The cheapest path that reads all ``turns``, from last role ``start`` to
    ``end``; of equally cheap ones that with the least audit."""
    n = len(turns)
    ways = {(i, last): [(c, letter, (i + read, new)) for c, letter, read, new in
                        _edits(turns[i] if i < n else None, last)]
            for i in range(n + 1) for last in FOLLOWS}
    back: dict[tuple, list] = {node: [] for node in ways}
    for node, edges in ways.items():
        for cost, letter, to in edges:
            back[to].append((cost, letter, node))
    # Edits that cost nothing read a turn.  Equal costs are settled in the order of
    # reading, so a node's least audit is known when its turn comes.
    heaps = [[(0, 0, "", (0, start))], [(0, -n, "", (n, end))]]
    settled: list[dict[tuple, Path]] = [{}, {}]
    best = (0, "") if not n and start == end else None
    while heaps[0] and heaps[1] and (best is None or heaps[0][0][0] + heaps[1][0][0] <= best[0]):
        side = 0 if heaps[0][0][0] <= heaps[1][0][0] else 1
        cost, _, audit, node = heappop(heaps[side])
        if node in settled[side]:
            continue
        settled[side][node] = cost, audit
        for extra, letter, to in (back if side else ways)[node]:
            longer = letter + audit if side else audit + letter
            if to in settled[1 - side]:
                rest, rest_audit = settled[1 - side][to]
                met = (cost + extra + rest, rest_audit + longer if side else longer + rest_audit)
                best = met if best is None else min(best, met)
            if to not in settled[side]:
                heappush(heaps[side], (cost + extra, -to[0] if side else to[0], longer, to))
    return best


def plan(turns: list[Turn]) -> Path:
    """The cheapest edits for a whole conversation, stretch by stretch."""
    paths: dict[str, Path] = {"": (0, "")}
    agreed: list[str] = []
    for at in range(0, len(turns), STRETCH):
        stretch = tuple(turns[at:at + STRETCH])
        ends = FINAL if at + STRETCH >= len(turns) else FOLLOWS
        longer: dict[str, Path] = {}
        for start, (cost, audit) in paths.items():
            for end in ends:
                if found := cheapest(stretch, start, end):
                    new = cost + found[0], audit + found[1]
                    longer[end] = min(longer.get(end, new), new)
        # What all paths share is settled; only the rest is carried on.
        shared = os.path.commonprefix([audit for _, audit in longer.values()])
        agreed.append(shared)
        paths = {end: (cost, audit[len(shared):]) for end, (cost, audit) in longer.items()}
    cost, audit = min(paths.values())
    return cost, "".join(agreed) + audit


def repaired(audit: str, turns: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str]]:
    """The turns after the edits, as role and text."""
    last = ""
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(turns)
        if edit == "D":
            continue
        if edit != "K":
            role = ROLES[_new_role(last)]
        last = role[0]
        yield role, text


class Conversation:
    """One conversation, read turn by turn: 12 bytes a turn, and its texts in a
    file once they are large."""

    def __init__(self):
        self.initials: list[str] = []
        self.faults, self.digests = bytearray(), bytearray()
        self.texts = SpooledTemporaryFile(HELD_BYTES)
        self.first = self.latest = None
        self.n_numbers = 0

    def add(self, number: int | None, role: str, text: str) -> None:
        if number is not None and number != self.latest:
            self.first = number if self.first is None else self.first
            self.latest = number
            self.n_numbers += 1
        said = text.rstrip(_SPACES)
        self.initials.append(role[:1] or " ")
        self.faults.append(BLANK if not said else TRUNCATED if said[-1] not in ".!?" else SOUND)
        self.digests += xxh3_64_digest(f"{len(role)} {role}{text}".encode())
        pickle.dump((role, text), self.texts)

    def _turns(self) -> Iterator[tuple[str, str]]:
        self.texts.seek(0)
        for _ in self.initials:
            yield pickle.load(self.texts)

    def repair(self) -> tuple:
        """The columns of ``RETURNED`` after the id."""
        faults = np.frombuffer(self.faults, np.uint8).copy()
        again = np.ones(len(faults), bool)
        again[np.unique(np.frombuffer(self.digests, "<u8"), return_index=True)[1]] = False
        faults[again & (faults != BLANK)] = DUPLICATE
        counts = np.bincount(faults, minlength=4).tolist()
        illegal = sum(a + b not in LEGAL for a, b in zip(self.initials, self.initials[1:]))
        gaps = self.latest - self.first + 1 - self.n_numbers if self.n_numbers else 0
        cost, audit = plan([(role, fault in (BLANK, DUPLICATE), fault == TRUNCATED)
                            for role, fault in zip(self.initials, faults.tolist())])
        digest = hashlib.sha256()
        for i, (role, text) in enumerate(repaired(audit, self._turns())):
            digest.update(f"{chr(10) if i else ''}{role}:{text}".encode())
        return (gaps, counts[BLANK], counts[DUPLICATE], counts[TRUNCATED], illegal, cost, audit,
                digest.hexdigest())


def repair(conversations: DataFrame, id_col: str = "conv_id", turn_col: str = "turn",
           role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Per conversation its faults, the cheapest edits with their cost, and the
    hash of the repaired ``role:text`` lines.

    ``gaps`` counts turn numbers missing between the first and the last.  A turn is
    counted under its first fault: blank, duplicate (its role and text came before)
    or truncated (no ``.``, ``!`` or ``?`` at its end)."""
    rows = conversations.select(
        F.col(id_col).cast("long").alias("conv_id"), F.col(turn_col).cast("long").alias("turn"),
        F.coalesce(role_col, F.lit(" ")).alias("role"), F.coalesce(text_col, F.lit(" ")).alias("text"))
    # Numbers go to Python as text, since pandas turns a column with nulls into floats.
    ordered = (rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
               .select(F.coalesce(F.col("conv_id").cast("string"), F.lit("")).alias("conv_id"),
                       F.coalesce(F.col("turn").cast("string"), F.lit("")).alias("turn"), "role", "text"))

    def streamed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        open_id, conversation, columns = None, None, [c.split()[0] for c in RETURNED.split(", ")]
        for batch in batches:
            done = []
            for conv_id, turn, role, text in batch.itertuples(index=False, name=None):
                if conv_id != open_id:
                    if conversation:
                        done.append((int(open_id) if open_id else None, *conversation.repair()))
                    open_id, conversation = conv_id, Conversation()
                conversation.add(int(turn) if turn else None, role, text)
            yield pd.DataFrame(done, columns=columns).astype({"conv_id": "Int64"})
        if conversation:
            yield pd.DataFrame([(int(open_id) if open_id else None, *conversation.repair())],
                               columns=columns).astype({"conv_id": "Int64"})

    return ordered.mapInPandas(streamed, RETURNED)
