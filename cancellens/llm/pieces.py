"""Token ids of whole texts, merging every distinct piece once.

A byte-pair tokenizer treats the pieces between white space independently.  Each
distinct piece is therefore merged once per worker and its ids are reused; the ids
of a text equal those the ``tokenizers`` library gives for the whole text.
"""

from __future__ import annotations

import os
from functools import lru_cache
from typing import Protocol

import numpy as np
from tokenizers import Tokenizer

from cancellens.llm.merges import MergeTable, plain_pieces
from cancellens.llm.textbuf import Slice, Words, span_hashes, words

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
END_OF_TEXT = "<|endoftext|>"

#: Pieces remembered by a worker before it starts afresh; bounds its memory.
REMEMBERED = 1_500_000
#: Longest piece, in bytes, that is merged together with others; the library takes longer ones.
MERGED_BYTES = 256
#: Bytes of text encoded at once.
SLICE_BYTES = 1 << 22

#: UTF-8 of white space beyond ASCII, and of the special token.  Beside them the
#: pieces of a byte-level tokenizer depend on their neighbours.
_CONTEXTUAL = [
    c.encode() for c in "\x85\xa0     　" + "".join(map(chr, range(0x2000, 0x200B)))
] + [END_OF_TEXT.encode()]
#: Short strings, one of which every one of those holds.
_HINTS = (b"\xc2\x85", b"\xc2\xa0", b"\xe1\x9a", b"\xe2\x80", b"\xe2\x81", b"\xe3\x80", b"<|")


def tokenizer_text(name: str, folder: str | None = None) -> str:
    """The definition of a tokenizer, from ``folder`` or the folder TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


class Lexicon(Protocol):
    """Something that knows the ids of some pieces beforehand."""

    start: np.ndarray
    size: np.ndarray
    ids: np.ndarray

    def find(self, data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The number of each byte span, or -1."""


class PieceEncoder:
    """Encodes pieces of a byte buffer and remembers their ids."""

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.end = self.tokenizer.token_to_id(END_OF_TEXT)
        self.merges = MergeTable(definition)
        self._forget()

    def _forget(self) -> None:
        self.keys, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.uint32)
        self.start, self.size = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def whole(self, text: str) -> np.ndarray:
        """Ids of one text by the library itself."""
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)

    def _merge(self, data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of distinct pieces, and how many each has."""
        length = end - begin
        end = np.cumsum(length)
        data = data[np.repeat(begin - end + length, length) + np.arange(length.sum())]
        begin = end - length
        plain = plain_pieces(data, begin, end) & (length <= MERGED_BYTES)
        owner = np.repeat(np.cumsum(plain) - 1, length)
        own = np.repeat(plain, length)
        ids, some = self.merges.merge(data[own], owner[own], int(plain.sum()))
        rest = [self.whole(data[b:e].tobytes().decode()) for b, e in zip(begin[~plain], end[~plain], strict=True)]
        size = np.zeros(len(begin), np.int64)
        size[plain], size[~plain] = some, [len(x) for x in rest]
        found = np.zeros(size.sum(), np.uint32)
        of_plain = np.repeat(plain, size)
        found[of_plain] = ids
        if rest:
            found[~of_plain] = np.concatenate(rest)
        return found, size

    def _recall(self, data: np.ndarray, keys: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the ids of sorted distinct pieces lie in ``self.ids``; merges unknown ones."""
        if len(self.keys) > REMEMBERED:
            self._forget()
        place = np.searchsorted(self.keys, keys)
        known = np.zeros(len(keys), bool)
        inside = place < len(self.keys)
        known[inside] = self.keys[place[inside]] == keys[inside]
        new = np.flatnonzero(~known)
        if len(new):
            ids, size = self._merge(data, begin[new], end[new])
            start = np.cumsum(size) - size + len(self.ids)
            self.ids = np.concatenate([self.ids, ids])
            self.start = np.insert(self.start, place[new], start)
            self.size = np.insert(self.size, place[new], size)
            self.keys = np.insert(self.keys, place[new], keys[new])
            place = np.searchsorted(self.keys, keys)
        return self.start[place], self.size[place]

    def encode(
        self, data: np.ndarray, begin: np.ndarray, end: np.ndarray, hashes: np.ndarray, lexicon: Lexicon | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces in order, and how many each piece has."""
        if not len(begin):
            return np.zeros(0, np.uint32), np.zeros(0, np.int64)
        keys, first, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        begin, end = begin[first], end[first]
        if lexicon is None:
            start, size = self._recall(data, keys, begin, end)
            ids = self.ids
        else:
            number = lexicon.find(data, begin, end)
            start, size = lexicon.start[number], lexicon.size[number]
            unseen = np.flatnonzero(number < 0)
            start[unseen], size[unseen] = self._recall(data, keys[unseen], begin[unseen], end[unseen])
            start[unseen] += len(lexicon.ids)
            ids = np.concatenate([lexicon.ids, self.ids])
        start, size = start[inverse], size[inverse]
        return ids[np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())], size


@lru_cache(maxsize=2)
def encoder(definition: str) -> PieceEncoder:
    """The encoder of this worker process for a tokenizer definition."""
    return PieceEncoder(definition)


def word_ids(
    part: Slice, coder: PieceEncoder, found: Words | None = None, lexicon: Lexicon | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Ids of a slice, and ids per document, for tokenizers that drop white space."""
    found = found or words(part, fold=False)
    ids, size = coder.encode(part.data, found.begin, found.end, found.hash, lexicon)
    return ids, np.bincount(found.doc, size, len(part.rows)).astype(np.int64)


def byte_level_ids(part: Slice, coder: PieceEncoder) -> tuple[np.ndarray, np.ndarray]:
    """Ids of a slice, and ids per document, for byte-level tokenizers that keep white space.

    A word takes along one space before it.  Of a longer gap, all but the last
    character is one piece, and a last character other than a space is another.
    """
    data, starts = part.data, part.starts
    count = len(part.rows)
    if not len(data):
        return np.zeros(0, np.uint32), np.zeros(count, np.int64)
    found = words(part, hashed=False)
    begin, end, doc = found.begin, found.end, found.doc
    before = starts[doc]
    same = np.zeros(len(doc), bool)
    same[1:] = doc[1:] == doc[:-1]
    before[same] = end[:-1][same[1:]]
    gap = begin - before
    spaced = np.zeros(len(doc), bool)
    spaced[gap > 0] = data[begin[gap > 0] - 1] == 0x20
    alone, long = (gap > 0) & ~spaced, gap > 1
    last = starts[:-1].copy()
    last[doc] = end  # of equal documents the last word counts
    tail = last < starts[1:]
    begins = np.concatenate([begin - spaced, begin[alone] - 1, before[long], last[tail]])
    ends = np.concatenate([end, begin[alone], begin[long] - 1, starts[1:][tail]])
    order = np.argsort(begins, kind="stable")
    begins, ends = begins[order], ends[order]
    ids, size = coder.encode(data, begins, ends, span_hashes(data, begins, ends))
    per_doc = np.bincount(np.searchsorted(starts, begins, "right") - 1, size, count).astype(np.int64)
    raw = data.tobytes()
    if any(hint in raw for hint in _HINTS) and any(mark in raw for mark in _CONTEXTUAL):
        pieces = np.split(ids, np.cumsum(per_doc)[:-1])
        for place in range(count):
            text = raw[starts[place] : starts[place + 1]]
            if any(mark in text for mark in _CONTEXTUAL):
                pieces[place] = coder.whole(text.decode())
        ids, per_doc = np.concatenate(pieces), np.array([len(x) for x in pieces], np.int64)
    return ids, per_doc
