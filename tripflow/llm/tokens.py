"""Token ids and token counts of whole texts, as the tokenizer's own library
gives them.

Byte-level vocabularies cut a text before every space that a non-space
follows, whatever stands around it.  So a text is cut there and each piece is
encoded once and remembered; most pieces of a corpus repeat.  The memory of
pieces is bounded, and a piece that is not remembered is encoded again, so its
size never changes a result.  Texts that hold an added token (such as an end
marker), and vocabularies of other kinds, are encoded whole.
"""

from __future__ import annotations

import functools
import json
import os
import re
import struct

_CUT = re.compile(r" (?=\S)")
#: A space that is not cut at: texts with one are cut with the pattern, which is
#: slower than a plain split.
_UNCUT = re.compile(r" (?!\S)")
#: Latin letters, which are letters in every Unicode version, and all characters
#: up to the last of them.
_LETTERS, _SETTLED = "A-Za-zªµºÀ-ÖØ-öø-ɏ", "\x00-ɏ"
_WORD = re.compile(f"[{_LETTERS}]+")
_WORD_AND_REST = re.compile(f"([{_LETTERS}]++)([{_SETTLED}].*)", re.DOTALL)
_TWO_LINES = re.compile(r"(.*\S)\n(\S.*)", re.DOTALL)
#: Characters of a piece that is taken apart and remembered; longer ones are
#: encoded whole each time.
LONGEST_PIECE = 100
#: Pieces remembered by one Python worker: about 300 MB.
REMEMBERED_PIECES = 1_500_000


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The file of a vocabulary in ``folder``, by default ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def cut(text: str) -> list[str]:
    """``text`` cut before each space that a non-space follows; the space is
    left out, so all pieces but the first stand for a space and the piece."""
    return _CUT.split(text) if _UNCUT.search(text) else text.split(" ")


class PieceMemory(dict):
    """What ``value`` gives for ``before`` and a piece, for pieces seen lately.

    The library always splits after a run of letters and around a single line
    end.  Pieces are taken apart there, so a word costs one encoding however it
    is punctuated; ``later`` holds the parts that nothing stands before."""

    def __init__(self, value, before: str = "", later: PieceMemory | None = None,
                 known: dict | None = None, limit: int = REMEMBERED_PIECES):
        super().__init__(known or {})
        self._value, self._before, self._known, self._limit = value, before, known or {}, limit
        self._later = self if later is None else later

    def __missing__(self, piece: str):
        if len(piece) > LONGEST_PIECE:
            return self._value(self._before + piece)
        if len(self) >= self._limit + len(self._known):
            self.clear()
            self.update(self._known)
        if parts := _WORD_AND_REST.fullmatch(piece):
            value = self[parts[1]] + self._later[parts[2]]
        elif "\n" in piece and (parts := _TWO_LINES.fullmatch(piece)):
            value = self[parts[1]] + self._later["\n"] + self._later[parts[2]]
        else:
            value = self._value(self._before + piece)
        self[piece] = value
        return value


def _byte_letters() -> dict[int, str]:
    """The letter by which byte-level vocabularies write each byte: printable
    bytes stand for themselves, the others follow from 256 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class TextEncoder:
    """Encodes texts with one ``.json`` vocabulary of the tokenizers library."""

    def __init__(self, path: str, remembered: int = REMEMBERED_PIECES):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.added = [t["content"] for t in spec["added_tokens"]]
        split = spec["pre_tokenizer"] or {}
        self.cuts_at_spaces = (split.get("type") == "ByteLevel" and split.get("use_regex", True)
                               and not split["add_prefix_space"] and not spec["normalizer"])
        self._merge = self.tokenizer.model.tokenize
        self._letters = _byte_letters()
        self._ids = self.memories(lambda piece: _packed(self.piece(piece)), limit=remembered)

    def whole(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def piece(self, piece: str) -> list[int]:
        """Ids of a piece, with or without a space before it."""
        if _WORD.fullmatch(piece, piece[:1] == " "):
            # The library's split keeps a space and a run of letters together,
            # so its merges can be asked for directly.
            written = piece.encode().decode("latin-1").translate(self._letters)
            return [t.id for t in self._merge(written)]
        return self.whole(piece)

    @staticmethod
    def memories(value, known: dict | None = None,
                 limit: int = REMEMBERED_PIECES) -> tuple[PieceMemory, PieceMemory]:
        """A memory for the first piece of a text and one for those after a
        space, where ``known`` holds values that are never forgotten."""
        first = PieceMemory(value, limit=limit)
        return first, PieceMemory(value, " ", first, known, limit)

    def may_cut(self, text: str) -> bool:
        return self.cuts_at_spaces and not any(t in text for t in self.added)

    def encode(self, text: str | None) -> bytes:
        """Ids of ``text`` as little-endian unsigned 32-bit integers; none for null."""
        if not text:
            return b""
        if not self.may_cut(text):
            return _packed(self.whole(text))
        first, *later = cut(text)
        start, after_space = self._ids
        return start[first] + b"".join(map(after_space.__getitem__, later))


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@functools.lru_cache(maxsize=2)
def text_encoder(path: str, remembered: int = REMEMBERED_PIECES) -> TextEncoder:
    """The encoder of this Python worker; it keeps its pieces from task to task."""
    return TextEncoder(path, remembered)
