"""Document fingerprints from closed syncmers.

A k-mer of bytes is chosen when the smallest of its inner s-mers, by hash, is the
first or the last one.  The choice depends on the k-mer alone, so an edit moves only
the anchors it touches, and equal passages have equal anchors wherever they lie.

The fingerprint of a text lists all its anchors in order, each as eight hex digits of
its byte position and eight of its hash.  The likeness of two texts is the share of
anchors that match in order: those of the longest sequence that both have, over all
anchors of either.  A text shorter than k is its own single anchor.  NULL and empty
texts have an empty fingerprint, which is like another empty one (1) and unlike every
other (0).
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cancellens.llm.textbuf import Slice, slices, span_hashes

K = 16
S = 6

#: Rows whose fingerprints are made at once.
_TOGETHER = 128
#: Anchors of one text whose places are kept at hand while it is compared.
_AT_HAND = 1024
#: Equal anchors per anchor up to which two texts are compared pair by pair.
_FEW_PAIRS = 16


def anchors(part: Slice, k: int = K, s: int = S) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, byte position and 64-bit hash of every anchor of a slice, in order."""
    starts, size = part.starts, len(part.data)
    length = np.diff(starts)
    short = np.flatnonzero((length > 0) & (length < k))
    position = np.zeros(0, np.int64)
    if size >= k:
        count = size - s + 1
        inner = span_hashes(part.data, np.arange(count), np.arange(s, size + 1))
        reach, least = 1, inner
        while reach < k - s + 1:
            step = min(reach, k - s + 1 - reach)
            least = np.minimum(least[:-step], least[step:])
            reach += step
        last = inner[k - s :]
        chosen = (inner[: len(least)] == least) | (last == least)
        for border in range(1, k):  # no k-mer crosses into the next document
            at = starts[1:-1] - border
            chosen[at[(at >= 0) & (at < len(chosen))]] = False
        position = np.flatnonzero(chosen)
    begin = np.concatenate([position, starts[short]])
    end = np.concatenate([position + k, starts[short + 1]])
    order = np.argsort(begin, kind="stable")
    begin, end = begin[order], end[order]
    doc = np.searchsorted(starts, begin, "right") - 1
    return doc, begin - starts[doc], span_hashes(part.data, begin, end)


def fingerprints(part: Slice) -> list[np.ndarray]:
    """Rows of (position, hash), 32 bits each, of all anchors of each document."""
    doc, position, value = anchors(part)
    rows = np.stack([position.astype(np.uint64), value >> np.uint64(32)], axis=1).astype(">u4")
    return np.split(rows, np.searchsorted(doc, np.arange(1, len(part.rows))))


def _common_start(one: np.ndarray, other: np.ndarray) -> int:
    size = min(len(one), len(other))
    differing = one[:size] != other[:size]
    return int(differing.argmax()) if differing.any() else size


def _longest_rise(places: list[int]) -> int:
    """Length of the longest strictly rising subsequence."""
    least: list[int] = []  # the lowest end of a rise of each length
    for place in places:
        at = bisect_left(least, place)
        least[at : at + 1] = [place]
    return len(least)


def matched_in_order(one: np.ndarray, other: np.ndarray) -> int:
    """Length of the longest common subsequence.

    Texts with few repeats have few pairs of equal elements; the longest run of pairs
    that rises in both is the answer.  Otherwise one bit per element of ``one`` tells where
    the length grows, so each element of ``other`` takes a few operations on one long number.
    """
    start = _common_start(one, other)
    one, other = one[start:], other[start:]
    end = _common_start(one[::-1], other[::-1])
    one, other = one[: len(one) - end], other[: len(other) - end]
    one, other = one[np.isin(one, other)], other[np.isin(other, one)]
    value, code = np.unique(one, return_inverse=True)
    order = np.argsort(code, kind="stable")
    bounds = np.r_[0, np.cumsum(np.bincount(code, minlength=len(value)))]
    own = np.searchsorted(value, other)
    repeats = np.diff(bounds)[own]
    if repeats.sum() <= _FEW_PAIRS * len(other):
        back = np.arange(repeats.sum()) - np.repeat(np.cumsum(repeats) - repeats, repeats)
        return start + end + _longest_rise(order[np.repeat(bounds[own + 1], repeats) - 1 - back].tolist())

    @lru_cache(_AT_HAND)
    def places(code: int) -> int:
        bits = np.zeros(len(one), bool)
        bits[order[bounds[code] : bounds[code + 1]]] = True
        return int.from_bytes(np.packbits(bits, bitorder="little").tobytes(), "little")

    every = still = (1 << len(one)) - 1
    for code in own.tolist():
        met = still & places(code)
        still = (still + met | still - met) & every
    return start + end + len(one) - still.bit_count()


def likeness(one: np.ndarray, other: np.ndarray) -> float:
    """Share of anchors that match in order, of two fingerprints."""
    if not len(one) or not len(other):
        return float(len(one) == len(other))
    matched = matched_in_order(one[:, 1].astype(np.uint32), other[:, 1].astype(np.uint32))
    return matched / (len(one) + len(other) - matched)


def fingerprint_columns(frame: DataFrame, key: str, texts: dict[str, str], pairs: dict[str, tuple[str, str]]) -> DataFrame:
    """Fingerprints of text columns, and likenesses between them.

    ``texts`` maps a text column to the name of its fingerprint; ``pairs`` maps the
    name of a likeness to two text columns.  Returns ``key`` and the named columns.
    """
    read = list(dict.fromkeys([*texts, *(name for pair in pairs.values() for name in pair)]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(row, _TOGETHER) for whole in batches for row in range(0, whole.num_rows, _TOGETHER)):
            prints = {name: [p for part in slices(batch.column(name)) for p in fingerprints(part)] for name in read}
            columns = {key: batch.column(key)}
            for name, label in texts.items():
                columns[label] = pa.array([p.tobytes().hex() for p in prints[name]], pa.string())
            for label, (a, b) in pairs.items():
                columns[label] = pa.array(map(likeness, prints[a], prints[b]), pa.float64())
            yield pa.RecordBatch.from_pydict(columns)

    schema = ", ".join([
        f"`{key}` {frame.schema[key].dataType.simpleString()}",
        *(f"`{label}` string" for label in texts.values()), *(f"`{label}` double" for label in pairs),
    ])
    return frame.select(key, *read).mapInArrow(run, schema)
