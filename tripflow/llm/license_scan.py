"""Find license texts in documents, whole or slightly changed.

The templates' word windows are winnowed: of any few in a row the one with the least
hash is kept, in an inverted index.  A document's windows are looked up there; each hit pairs a place in a template with one in
the document.  Where enough hits of a template lie near one diagonal, the
longest chain of them is aligned word by word, and matches that cover enough of
the template are reported.  Licenses of one family share most of their words, so
a match is dropped when a word that tells them apart (``Lesser``, ``ShareAlike``,
a version) differs.

A short template such as "Licensed under the MIT License" is a notice.  The name
in it must be there word for word, after any of the usual phrases for "licensed
under"; of several names the longest counts.

Words are runs of letters, digits and underscores, lower-cased.  A null or
empty text has no findings.  Each occurrence is one finding; a shorter template
inside a longer one that was found at the same place is not reported.  Other
columns are ignored; repeated rows repeat their findings.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from zlib import crc32

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from tripflow.llm.license_templates import TEMPLATES
from tripflow.llm.tables import read_table

WORD = re.compile(r"\w+")
#: Words in an indexed window.
WINDOW = 3
#: Of so many windows in a row, one at least is indexed.
WINNOWED = 2
#: Words by which the ends of an alignment may drift from its diagonal.
BAND = 8
#: Share of a template's words that a finding must cover.
MIN_COVERAGE = 0.8
#: What a word left out between two matches costs, in matches.
GAP_COST = 0.1

#: Words that tell licenses of one family apart, besides versions.
MARKS = frozenset("lesser library affero nc noncommercial sa sharealike nd noderivatives "
                  "noderivs".split())
_NUMBER = re.compile(r"v?\d+")
_BEFORE_VERSION = MARKS | {"version", "v", "attribution"}

#: Longest notice, in words.
NOTICE_WORDS = 20
#: Words between "under" and a license's name, and before "under".
_FILLERS = frozenset("a an and any both conditions either of or the terms".split())
_STATED = frozenset("available covered distributed licensed offered provided published "
                    "redistributed released shared".split())
_LEADS = ("under", "identifier")

FINDINGS = ("license string, coverage double, n_matched bigint, start bigint, "
            "end bigint, matched_text string")


def align(template: list[str], words: list[str], band: int = BAND) -> list[tuple[int, int]]:
    """Pairs of places of a longest common subsequence, with places at most
    ``band`` apart."""
    best: dict[tuple[int, int], int] = {}
    for i in range(len(template) - 1, -1, -1):
        for j in range(min(len(words), i + band + 1) - 1, max(0, i - band) - 1, -1):
            best[i, j] = (1 + best.get((i + 1, j + 1), 0) if template[i] == words[j]
                          else max(best.get((i + 1, j), 0), best.get((i, j + 1), 0)))
    pairs, i, j = [], 0, 0
    while i < len(template) and j < len(words):
        if template[i] == words[j] and abs(i - j) <= band:
            pairs.append((i, j))
            i, j = i + 1, j + 1
        elif best.get((i + 1, j), 0) >= best.get((i, j + 1), 0):
            i += 1
        else:
            j += 1
    return pairs


def chain(hits: list[tuple[int, int]], size: int) -> list[tuple[int, int]]:
    """The best run of ``hits`` (place in the text, place in a template of
    ``size`` words) that rises in both, less the cost of words left out."""
    # A binary indexed tree holds the best chain that ends before each place.
    tree: list[tuple[float, int]] = [(0.0, -1)] * (size + 1)
    hits = sorted(hits, key=lambda h: (h[0], -h[1]))
    before, top, last = [], 0.0, 0
    for n, (i, place) in enumerate(hits):
        best, k = (0.0, -1), place
        while k:
            if tree[k][1] >= 0 and (best[1] < 0 or tree[k] > best):
                best = tree[k]
            k &= k - 1
        score = best[0] - GAP_COST * (i - 1) if best[1] >= 0 else 0.0
        before.append(best[1] if score > 0 else -1)
        score = 1 + max(score, 0.0)
        if score > top:
            top, last = score, n
        entry, k = (score + GAP_COST * i, n), place + 1
        while k <= size:
            if tree[k][1] < 0 or entry > tree[k]:
                tree[k] = entry
            k += k & -k
    chained = []
    while last >= 0:
        chained.append(hits[last])
        last = before[last]
    return chained[::-1]


def marks(words: list[str]) -> set[int]:
    """Places of the words that tell related licenses apart."""
    found: set[int] = set()
    for i, word in enumerate(words):
        if word in MARKS or (i and _NUMBER.fullmatch(word) and (
                words[i - 1] in _BEFORE_VERSION
                or i - 1 in found and _NUMBER.fullmatch(words[i - 1]))):
            found.add(i)
    return found


def winnow(windows: list[tuple[str, ...]]) -> list[int]:
    """Places of the windows with the least hash among ``WINNOWED`` in a row."""
    codes = [crc32(" ".join(w).encode()) for w in windows]
    return sorted({min(range(i, min(i + WINNOWED, len(codes))), key=codes.__getitem__)
                   for i in range(max(1, len(codes) - WINNOWED + 1))})


class LicenseIndex:
    """The inverted index of the templates' windows and of the notices' names."""

    def __init__(self, templates: Mapping[str, str], min_coverage: float = MIN_COVERAGE):
        self.min_coverage = min_coverage
        self.templates: dict[str, list[str]] = {}
        self.index: dict[tuple[str, ...], list[tuple[str, int]]] = defaultdict(list)
        #: The share of each template's windows that is indexed.
        self.density: dict[str, float] = {}
        #: Names by their first word, longest first, and whether "under" must precede.
        self.names: dict[str, list[tuple[list[str], str, bool]]] = defaultdict(list)
        for name, text in templates.items():
            words = WORD.findall(text.lower())
            lead = words.index("under") + 1 if "under" in words[:6] else 0
            while lead and lead < len(words) and words[lead] in _FILLERS:
                lead += 1
            if words[lead:] and (lead and len(words) <= NOTICE_WORDS or len(words) < WINDOW):
                self.names[words[lead]].append((words[lead:], name.split("/")[0], lead > 0))
                continue
            self.templates[name] = words
            windows = list(zip(*(words[k:] for k in range(WINDOW))))
            picked = winnow(windows)
            self.density[name] = len(picked) / len(windows)
            for place in picked:
                self.index[windows[place]].append((name, place))
        for names in self.names.values():
            names.sort(key=lambda n: -len(n[0]))
        self.marks = {name: marks(words) for name, words in self.templates.items()}

    def scan(self, text: str | None) -> list[tuple]:
        """Findings in ``text``, by place: license, coverage, matched words,
        first and last character and the text between."""
        if not text:
            return []
        # Joined for one call; a word lower-cases to one word, whatever its length.
        words = " ".join(WORD.findall(text)).lower().split(" ")
        found = self._notices(words) + self._texts(words)
        if not found:
            return []
        spans = [m.span() for m in WORD.finditer(text)]
        return [(name, coverage, n, spans[a][0], spans[b][1], text[spans[a][0]:spans[b][1]])
                for name, coverage, n, a, b in _outermost(found)]

    def _notices(self, words: list[str]) -> list[tuple]:
        found: list[tuple] = []
        end = 0
        for i in [i for i, word in enumerate(words) if word in self.names]:
            if i < end:
                continue
            for name, license, led in self.names[words[i]]:
                if words[i:i + len(name)] == name:
                    start = _lead(words, i, end, name) if led else i
                    if start is not None:
                        end = i + len(name)
                        found.append((license, 1.0, end - start, start, end - 1))
                        break
        return found

    def _texts(self, words: list[str]) -> list[tuple]:
        hits: dict[str, list[tuple[int, int]]] = defaultdict(list)
        index = self.index
        for i, window in enumerate(zip(*(words[k:] for k in range(WINDOW)))):
            if window in index:
                for name, place in index[window]:
                    hits[name].append((i, place))
        found = []
        for name, pairs in hits.items():
            size = len(self.templates[name])
            # Changed words, each by itself, leave this share of the windows
            # whole; half of it leaves room for words put in between.
            whole = size * (1 - WINDOW * (1 - self.min_coverage)) / 2
            fewest = max(1, int((whole - WINDOW) * self.density[name]))
            if len(pairs) < fewest:
                continue
            drift = BAND + size // 5
            pairs.sort(key=lambda p: p[0] - p[1])
            starts = [i - place for i, place in pairs]
            ends = [bisect_right(starts, s + drift) for s in starts]
            at = 0
            while at < len(pairs):
                if ends[at] - at < fewest:
                    at += 1
                    continue
                # On to the densest diagonals near, so that none is cut in two.
                while (peak := max(range(at, ends[at]), key=lambda k: ends[k] - k)) != at:
                    at = peak
                match = self._match(name, words, pairs[at:ends[at]])
                if match:
                    found.append(match)
                at = ends[at]
        return found

    def _match(self, name: str, words: list[str], hits: list[tuple[int, int]]) -> tuple | None:
        """The finding of a template around ``hits``, if they cover enough of it."""
        template = self.templates[name]
        anchors = chain(hits, len(template))
        (i, place), reach = anchors[0], WINDOW + BAND
        # Backwards from the first anchor, between anchors, onwards from the last.
        pairs = [(place - 1 - a, i - 1 - b) for a, b in align(
            template[max(0, place - reach):place][::-1], words[max(0, i - reach):i][::-1])][::-1]
        for (i, place), (j, until) in zip(anchors, anchors[1:]):
            pairs.append((place, i))
            if until > place + 1 and j > i + 1:
                pairs += [(place + 1 + a, i + 1 + b) for a, b in align(
                    template[place + 1:until], words[i + 1:j], BAND + abs(until - place - j + i))]
        i, place = anchors[-1]
        pairs.append((place, i))
        pairs += [(place + 1 + a, i + 1 + b) for a, b in align(
            template[place + 1:place + 1 + reach], words[i + 1:i + 1 + reach])]
        coverage = len(pairs) / len(template)
        if coverage < self.min_coverage or self._is_sibling(name, words, pairs):
            return None
        return name.split("/")[0], coverage, len(pairs), pairs[0][1], pairs[-1][1]

    def _is_sibling(self, name: str, words: list[str], pairs: list[tuple[int, int]]) -> bool:
        """Whether some telling word was put in, or left out between words that
        match, more often than it matches.  In a long text, one edit that happens
        to hit such a word tells nothing."""
        there, here = {b for _, b in pairs}, {a for a, _ in pairs}
        first, last = pairs[0][1], pairs[-1][1]
        template, same, changed = self.templates[name], Counter(), Counter()
        for place in marks(words[first:last + 1]):
            (same if first + place in there else changed)[words[first + place]] += 1
        for place in self.marks[name] - here:
            changed[template[place]] += place - 1 in here or place + 1 in here
        stray = len(template) // 1000
        return any(n > same[word] + stray for word, n in changed.items())


def _lead(words: list[str], i: int, end: int, name: list[str]) -> int | None:
    """Where the notice starts that gives a license's ``name`` at ``i``: with what
    says "licensed under", or at the name if "and" or "or" joins it to the notice
    that ended at ``end``.  A mere "under" needs a name that says "license" or a
    version."""
    k = i - 1
    while k >= end and words[k] in _FILLERS:
        k -= 1
    if k < end:
        return i if end and {"and", "or"} & set(words[end:i]) else None
    if words[k] not in _LEADS:
        return None
    if words[k] == "identifier":
        return k - 2 if words[max(0, k - 2):k] == ["spdx", "license"] else None
    if k > end and words[k - 1] in _STATED:
        k -= 1
        if k - 3 >= end and words[k - 1] in ("is", "are") and words[k - 3] in ("this", "these"):
            k -= 3
        return k
    return k if any(w in ("license", "licence") or _NUMBER.fullmatch(w) for w in name) else None


def _outermost(found: list[tuple]) -> list[tuple]:
    """Findings that don't overlap: those with more matched words, less the
    template's words that are missing, win."""
    kept: list[tuple] = []
    for f in sorted(found, key=lambda f: (-(2 * f[2] - f[2] / f[1]), -f[1], f[3], f[0])):
        if all(f[4] < k[3] or f[3] > k[4] for k in kept):
            kept.append(f)
    return sorted(kept, key=lambda f: f[3])


def scan_licenses(docs: DataFrame, templates: Mapping[str, str] = TEMPLATES,
                  min_coverage: float = MIN_COVERAGE, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """One row per license text found in ``docs``: the document, the license,
    the share of its words that match, and the span of characters."""
    shared = docs.sparkSession.sparkContext.broadcast(LicenseIndex(templates, min_coverage))
    narrow = docs.select(id_col, text_col)
    id_type = dict(narrow.dtypes)[id_col]

    def scanned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = shared.value
        for batch in batches:
            rows = [(key, *finding) for key, text in zip(batch.iloc[:, 0], batch.iloc[:, 1])
                    for finding in index.scan(text)]
            yield pd.DataFrame(rows, columns=[id_col, "license", "coverage", "n_matched",
                                              "start", "end", "matched_text"])

    return narrow.mapInPandas(scanned, f"`{id_col}` {id_type}, {FINDINGS}")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License texts found in ``documents``."""
    return scan_licenses(read_table(spark, tables_dir, "documents"))
