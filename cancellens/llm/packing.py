"""Packing documents into training sequences along a space-filling curve.

Each text becomes a hashed vector of a few dimensions: every word adds +1 or -1 to
each, by bits of its hash.  The Hilbert key of that point orders the corpus, so that
similar texts lie side by side.  Documents are range-sorted by key, tokenized where
they land, and cut into sequences of ``capacity`` ids along the curve.  The last ids
of a partition are cut at powers of two, so that no sequence needs padding.

A NULL or empty text is a document with only its end id.  Rows with equal keys are
ordered by id; repeated rows are packed as often as they occur.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cancellens.llm.pieces import WORD_TOKENIZER, encoder, tokenizer_text, word_ids
from cancellens.llm.textbuf import Words, slices, words

CAPACITY = 4096
END_ID = 2
DIMENSIONS = 4
BITS = 12
#: Bytes of text tokenized at once; a worker needs some 50 times as many.
TOKENIZED_BYTES = 1 << 21

PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
)


def project(found: Words) -> np.ndarray:
    """A point in [0, 2**BITS) per dimension for each document of a slice."""
    count = np.maximum(found.per_doc, 1)
    bound = np.r_[0, np.cumsum(found.per_doc)]
    points = np.empty((len(found.per_doc), DIMENSIONS), np.int64)
    for axis in range(DIMENSIONS):
        total = np.r_[0, np.cumsum((found.hash >> np.uint64(axis)) & np.uint64(1), dtype=np.int64)]
        balance = 2 * (total[bound[1:]] - total[bound[:-1]]) / count - 1
        share = np.arctan(4 * balance) / np.pi + 0.5
        points[:, axis] = np.minimum((share * 2**BITS).astype(np.int64), 2**BITS - 1)
    return points


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Place of each point (one row) on the Hilbert curve through a grid of ``2**bits`` per axis."""
    axes = [column.copy() for column in points.T]
    for level in range(bits - 1, 0, -1):
        side = 1 << level
        for axis in axes:
            upper = (axis & side) != 0
            swap = np.where(upper, 0, (axes[0] ^ axis) & (side - 1))
            axes[0] ^= np.where(upper, side - 1, swap)
            axis ^= swap
    for before, axis in zip(axes, axes[1:], strict=False):
        axis ^= before
    flip = np.zeros_like(axes[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where(axes[-1] & (1 << level), (1 << level) - 1, 0)
    key = np.zeros_like(flip)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            key = key << 1 | ((axis ^ flip) >> level & 1)
    return key


def _keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = [hilbert_keys(project(words(part))) for part in slices(batch.column(1))]
        keys = np.concatenate(keys) if keys else np.zeros(0, np.int64)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys)], ["doc_id", "text", "curve"])


def curve_order(docs: DataFrame) -> DataFrame:
    """(doc_id, text, curve) of ``docs``, range-partitioned and sorted along the curve."""
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _keyed, "doc_id long, text string, curve long"
    )
    return keyed.repartitionByRange("curve", "doc_id").sortWithinPartitions("curve", "doc_id")


class _Sequences:
    """Cuts documents into the sequences of one partition."""

    def __init__(self, partition: int, capacity: int) -> None:
        self.next_id, self.capacity = partition << 32, capacity
        self.open: list[tuple[int, int, int, np.ndarray]] = []
        self.filled = 0
        self.rows: list[tuple] = []

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        start = 0
        while start < len(ids):
            taken = min(self.capacity - self.filled, len(ids) - start)
            self.open.append((doc_id, start, len(ids), ids[start : start + taken]))
            self.filled += taken
            start += taken
            if self.filled == self.capacity:
                self._close()

    def _close(self) -> None:
        offset = 0
        for doc_id, start, total, ids in self.open:
            self.rows.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes()), total, self.next_id, offset))
            offset += len(ids)
        self.next_id += 1
        self.open, self.filled = [], 0

    def finish(self) -> None:
        """Cut what is left at powers of two, largest first."""
        left, size = self.open, self.filled
        self.open, self.filled = [], 0
        for power in range(size.bit_length() - 1, -1, -1):
            room = size & (1 << power)
            while room:
                doc_id, start, total, ids = left.pop(0)
                self.open.append((doc_id, start, total, ids[:room]))
                if len(ids) > room:
                    left.insert(0, (doc_id, start + room, total, ids[room:]))
                room -= min(room, len(ids))
                if not room:
                    self._close()

    def batch(self) -> pa.RecordBatch:
        names = [field.split()[0] for field in PIECES.split(", ")]
        columns = list(zip(*self.rows, strict=True)) or [[]] * len(names)
        self.rows = []
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)


def pack(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Pack every row of ``docs`` (doc_id, text) into sequences of at most ``capacity`` ids.

    ``tokenizer`` is a tokenizer's definition (JSON).  Returns one row per piece of a
    document: where it starts in the document and in which sequence, at which offset,
    it lies.
    """
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(definition.value)
        sequences = _Sequences(TaskContext.get().partitionId(), capacity)
        for batch in batches:
            doc_ids = batch.column(0).to_pylist()
            for part in slices(batch.column(1), TOKENIZED_BYTES):
                ids, size = word_ids(part, coder)
                ends = np.cumsum(size)
                for row, start, end in zip(part.rows.tolist(), (ends - size).tolist(), ends.tolist(), strict=True):
                    sequences.add(doc_ids[row], np.append(ids[start:end], np.uint32(end_id)))
                yield sequences.batch()
        sequences.finish()
        yield sequences.batch()

    return curve_order(docs).select("doc_id", "text").mapInArrow(run, PIECES)


def packed_documents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Pieces of all documents under ``root``, packed along the curve."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return pack(docs, tokenizer_text(WORD_TOKENIZER, tokenizers))
