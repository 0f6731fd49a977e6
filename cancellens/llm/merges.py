"""Byte-pair merges of many pieces at once.

All pieces of a call lie in one array of symbols.  Each round merges, in every
piece, the pair that was learned first; a pair made from a merged symbol was always
learned later, so this gives the same ids as merging one pair at a time.
"""

from __future__ import annotations

import json

import numpy as np

_NEVER = np.iinfo(np.int64).max
_OTHER, _LETTER, _DIGIT = 0, 1, 2

_KIND = np.zeros(256, np.int8)
_KIND[[*range(65, 91), *range(97, 123)]] = _LETTER
_KIND[0x80:] = _LETTER
_KIND[48:58] = _DIGIT


def plain_pieces(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Which byte spans hold only printable ASCII without apostrophes, and Latin-1 letters.

    For those the normal form, lower case and character classes follow from the bytes.
    Spans with ``<|``, which opens special tokens, or with a space inside do not count.
    """
    second = np.zeros(len(data), bool)
    second[1:] = data[:-1] == 0xC3
    letter = second & (data >= 0x80) & (data != 0x97) & (data != 0xB7)
    lead = data == 0xC3
    lead[:-1] &= letter[1:]
    good = (data >= 0x20) & (data < 0x7F) & (data != 0x27) | letter | lead
    good[:-1] &= (data[:-1] != 0x3C) | (data[1:] != 0x7C)
    wrong, spaces = np.r_[0, np.cumsum(~good)], np.r_[0, np.cumsum(data == 0x20)]
    return (wrong[end] == wrong[begin]) & (spaces[end] == spaces[begin + 1])


def _byte_symbols() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in shown]
    names = {b: chr(b) for b in shown} | {b: chr(256 + place) for place, b in enumerate(others)}
    return [names[b] for b in range(256)]


class MergeTable:
    """The merges of a byte-level tokenizer, with or without an end-of-word mark."""

    def __init__(self, definition: str) -> None:
        model = json.loads(definition)["model"]
        vocabulary, suffix = model["vocab"], model["end_of_word_suffix"] or ""
        self.marks_ends = bool(suffix)
        symbols = _byte_symbols()
        self.inner = np.array([vocabulary[s] for s in symbols])
        self.last = np.array([vocabulary[s + suffix] for s in symbols])
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        keys = np.array([vocabulary[a] << 32 | vocabulary[b] for a, b in pairs])
        order = np.argsort(keys, kind="stable")
        self.keys, self.rank = keys[order], order
        self.result = np.array([vocabulary[a + b] for a, b in pairs])

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << 32 | right
        place = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[place] == keys, self.rank[place], _NEVER)

    def _split(self, data: np.ndarray, owner: np.ndarray) -> np.ndarray:
        """Where the tokenizer's words begin: at changes of letters, digits and other characters."""
        kind = _KIND[data]
        opens = np.ones(len(data), bool)
        opens[1:] = (owner[1:] != owner[:-1]) | (kind[1:] != kind[:-1])
        if self.marks_ends:  # each digit is a word
            return opens | (kind == _DIGIT)
        space = np.flatnonzero(data == 0x20)  # a space opens the word after it
        opens[space] = True
        opens[space[space + 1 < len(data)] + 1] = False
        return opens

    def merge(self, data: np.ndarray, owner: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of ``count`` pieces and how many each has; ``owner`` is the piece of each byte."""
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(count, np.int64)
        if self.marks_ends:
            data = data.copy()
            data[(data >= 65) & (data <= 90)] += 32
            data[1:][(data[:-1] == 0xC3) & (data[1:] < 0x9F)] += 32
        opens = self._split(data, owner)
        word = np.cumsum(opens) - 1
        closes = np.r_[opens[1:], True]
        symbol = np.where(closes, self.last[data], self.inner[data])
        place = np.arange(len(data))
        kept_symbol, kept_place = [], []
        ranks = np.full(len(data), _NEVER)
        inner = np.flatnonzero(~closes)
        ranks[inner] = self._ranks(symbol[inner], symbol[inner + 1])
        while len(symbol):
            heads = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            size = np.diff(np.r_[heads, len(word)])
            least = np.repeat(np.minimum.reduceat(ranks, heads), size)
            active = least != _NEVER
            kept_symbol.append(symbol[~active])
            kept_place.append(place[~active])
            symbol, word, place, ranks, least = (x[active] for x in (symbol, word, place, ranks, least))
            chosen = ranks == least
            follows = np.flatnonzero(chosen[1:] & chosen[:-1]) + 1
            for at in follows:  # of overlapping pairs the left one merges
                if chosen[at - 1] and word[at] == word[at - 1]:
                    chosen[at] = False
            at = np.flatnonzero(chosen)
            symbol[at] = self.result[ranks[at]]
            stays = np.ones(len(symbol), bool)
            stays[at + 1] = False
            renewed = np.zeros(len(symbol), bool)
            renewed[at] = True
            before = at - 1
            before -= ~stays[before]
            renewed[before[at > 0]] = True
            symbol, word, place, ranks, renewed = (x[stays] for x in (symbol, word, place, ranks, renewed))
            fresh = np.flatnonzero(renewed)
            ranks[fresh] = _NEVER
            fresh = fresh[fresh + 1 < len(word)]
            fresh = fresh[word[fresh] == word[fresh + 1]]
            ranks[fresh] = self._ranks(symbol[fresh], symbol[fresh + 1])
        symbol, place = np.concatenate(kept_symbol), np.concatenate(kept_place)
        symbol = symbol[np.argsort(place)]
        return symbol.astype(np.uint32), np.bincount(owner[place], minlength=count)
