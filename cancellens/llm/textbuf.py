"""Words of whole Arrow text columns as numpy arrays.

A column of texts is one byte buffer with offsets.  Word boundaries and 64-bit
word hashes are computed over that buffer in slices of whole documents, without
a Python object per word.  Words are runs of bytes other than space and
``\\t``..``\\r``, with A-Z read as a-z unless told otherwise; a NULL text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256)
_LOWER[65:91] += 32
_BYTE_VALUE = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
_FOLDED_VALUE = _BYTE_VALUE[_LOWER]


@dataclass
class Slice:
    """Some whole documents: ``rows[i]`` is the row of the i-th one in its batch."""

    rows: np.ndarray
    data: np.ndarray
    starts: np.ndarray


@dataclass
class Words:
    """Words of a slice in order: byte spans, hashes, and the document of each."""

    begin: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    doc: np.ndarray
    per_doc: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread a 64-bit value over all bits (the SplitMix64 finisher)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(column: pa.Array | pa.ChunkedArray, limit: int = SLICE_BYTES) -> Iterator[Slice]:
    """Cut a text column into runs of whole documents of about ``limit`` bytes."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column, "").cast(pa.large_string())
    count = len(column)
    if not count:
        return
    buffers = column.buffers()
    offsets = np.frombuffer(buffers[1], np.int64)[column.offset : column.offset + count + 1]
    data = np.frombuffer(buffers[2], np.uint8) if buffers[2] else np.zeros(0, np.uint8)
    row = 0
    while row < count:
        stop = int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1
        stop = min(count, max(row + 1, stop))
        yield Slice(
            np.arange(row, stop),
            data[offsets[row] : offsets[stop]],
            offsets[row : stop + 1] - offsets[row],
        )
        row = stop


class _Powers:
    """Powers of the hash base and of its inverse, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def of(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < size:
            for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
                values = np.full(max(size, SLICE_BYTES + 2), base, np.uint64)
                values[0] = 1
                setattr(self, name, np.multiply.accumulate(values))
        return self.up[:size], self.down[:size]


_powers = _Powers()


def span_hashes(data: np.ndarray, begin: np.ndarray, end: np.ndarray, fold: bool = False) -> np.ndarray:
    """64-bit hashes of byte spans; ``fold`` reads A-Z as a-z."""
    up, down = _powers.of(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_FOLDED_VALUE if fold else _BYTE_VALUE)[data] * up[:-1], out=total[1:])
    return mix((total[end] - total[begin]) * down[begin])


def words(part: Slice, fold: bool = True, hashed: bool = True) -> Words:
    """Find the words of a slice, with hashes if asked; a document border also ends a word."""
    data, starts = part.data, part.starts
    size = len(data)
    if not size:
        none = np.zeros(0, np.int64)
        return Words(none, none, np.zeros(0, np.uint64), none, np.zeros(len(part.rows), np.int64))
    inside = ~_SPACE[data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    borders = starts[1:-1]
    borders = borders[(borders > 0) & (borders < size)]
    opens[borders] = inside[borders]
    closes[borders - 1] = inside[borders - 1]
    begin, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    hashes = span_hashes(data, begin, end, fold) if hashed else np.zeros(0, np.uint64)
    bounds = np.searchsorted(begin, starts)
    per_doc = np.diff(bounds)
    return Words(begin, end, hashes, np.repeat(np.arange(len(per_doc)), per_doc), per_doc)


def shingles(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``size``-word shingle hashes per document, as (hashes, documents).

    Sorted by document, then hash.  A document with fewer words has one shingle,
    its whole word sequence; one without words has none.
    """
    count = len(found.hash)
    if not count:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    first = np.cumsum(found.per_doc) - found.per_doc
    place = np.arange(count) - first[found.doc]
    length = np.minimum(size, found.per_doc[found.doc])
    keep = np.flatnonzero(place <= found.per_doc[found.doc] - length)
    value = np.zeros(len(keep), np.uint64)
    for step in range(size):
        at = np.minimum(keep + step, count - 1)
        within = step < length[keep]
        value = np.where(within, mix(value * np.uint64(3) + found.hash[at] + np.uint64(step + 1)), value)
    doc = found.doc[keep]
    order = np.lexsort((value, doc))
    value, doc = value[order], doc[order]
    fresh = np.ones(len(value), bool)
    fresh[1:] = (value[1:] != value[:-1]) | (doc[1:] != doc[:-1])
    return value[fresh], doc[fresh]
