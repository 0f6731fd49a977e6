"""Token ids in compressed, checksummed blocks.

Documents are tokenized in ascending order of id and written as sections of a Parquet
table.  A section holds whole documents; its ids are cut into blocks, each coded on
its own by a range coder with an adaptive mixture of three predictions:

* order 0: how often each id occurs in the section;
* order 1: the id that last followed the previous id in this block;
* order 2: the id that last followed the previous two ids in this block.

The weight of a prediction grows while it holds and shrinks when it fails.  Every
block starts without memory and carries a checksum, so that each can be read, and
damage be found, alone.  All blocks of a section are coded side by side in arrays.

NULL and empty texts are documents with only their end id.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cancellens.llm.pieces import BYTE_TOKENIZER, SLICE_BYTES, byte_level_ids, encoder, tokenizer_text
from cancellens.llm.storage import stored
from cancellens.llm.textbuf import slices

END_ID = 2
BLOCK_IDS = 4096
SECTION_IDS = 1 << 22

SECTION = (
    "partition int, section int, doc_ids binary, doc_sizes binary, symbols binary, counts binary, "
    "block_words binary, block_crc32 binary, payload binary"
)

_ONE = np.uint64(1)
_HALF = np.uint64(32)
_LOW = np.uint64(0xFFFFFFFF)
#: Order-0 counts add up to 2**18, or more for a section of very many distinct ids; a
#: mixture has 64 shares of that size.
_COUNT_BITS = 18
_SHARES = 64
_SHARE_BITS = 6
#: Shares of a prediction by how often it held lately.
_TRUST = np.array([0, 3, 8, 14, 19, 23, 26, 29], np.int64)
_TRUST_BITS = 3
#: How often a prediction held lately after it failed, and after it held once more.
_NEXT_TRUST = np.array([1, 1, 1, 1, 2, 2, 3, 3, 1, 2, 3, 4, 5, 6, 7, 7], np.int64)
_CONTEXT_BITS = 10


class _Mixture:
    """Predictions of all blocks of a section, one lane per block; those of both orders are rows of one array."""

    def __init__(self, lanes: int, counts: np.ndarray) -> None:
        self.counts = counts.astype(np.int64)
        self.bits = int(self.counts.sum()).bit_length() - 1
        self.total_bits = np.uint64(self.bits + _SHARE_BITS)
        self.below = np.cumsum(self.counts) - self.counts
        self.base = np.arange(2 * lanes).reshape(2, lanes) << _CONTEXT_BITS
        #: By context: the predicted symbol, and in the lowest bits how often it held lately.
        self.state = np.zeros(2 * lanes << _CONTEXT_BITS, np.int32)
        self.last = self.before = np.zeros(lanes, np.int64)

    def predict(self) -> None:
        self.slot = np.empty_like(self.base)
        np.multiply(self.last, 40503, out=self.slot[0])
        np.add(self.slot[0], self.before * 30011, out=self.slot[1])
        self.slot >>= 5
        self.slot &= (1 << _CONTEXT_BITS) - 1
        self.slot += self.base
        state = self.state.take(self.slot).astype(np.int64)
        self.guessed, self.held = state >> _TRUST_BITS, state & (len(_TRUST) - 1)
        share = _TRUST.take(self.held)
        self.rest = _SHARES - share[0] - share[1]
        self.weight = share << self.bits

    def interval(self, symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each lane's symbol begins in the mixture, and its width."""
        earlier, own = self.weight * (self.guessed < symbol), self.weight * (self.guessed == symbol)
        begin = self.rest * self.below.take(symbol) + earlier[0] + earlier[1]
        return begin, self.rest * self.counts.take(symbol) + own[0] + own[1]

    def symbol_at(self, target: np.ndarray, slots: np.ndarray) -> np.ndarray:
        """The symbol whose interval holds each lane's target."""
        other, added = self.guessed[::-1], self.weight[::-1]
        begin = self.rest * self.below.take(self.guessed) + added * (other < self.guessed)
        end = begin + self.rest * self.counts.take(self.guessed) + self.weight + added * (other == self.guessed)
        past = target >= end
        inside = (target >= begin) > past
        earlier = self.weight * past
        plain = slots.take((target - earlier[0] - earlier[1]) // self.rest, mode="clip")
        return np.where(inside[0], self.guessed[0], np.where(inside[1], self.guessed[1], plain))

    def learn(self, symbol: np.ndarray) -> None:
        right = self.guessed == symbol
        guess = np.where(self.held <= 1, symbol, self.guessed)  # hardly trusted ones are replaced
        self.state[self.slot] = guess << _TRUST_BITS | _NEXT_TRUST.take(self.held + len(_TRUST) * right)
        self.last, self.before = symbol, self.last


def _scaled(counts: np.ndarray) -> np.ndarray:
    """Counts of at least one that add up to a power of two."""
    whole = 1 << max(_COUNT_BITS, len(counts).bit_length() + 1)
    room = whole - len(counts)
    scaled = 1 + counts * room // counts.sum()
    scaled[np.argmax(scaled)] += whole - scaled.sum()
    return scaled


def compress(ids: np.ndarray, block: int = BLOCK_IDS) -> dict[str, np.ndarray]:
    """Code ids in blocks of ``block``; returns the arrays that :func:`expand` takes."""
    symbols, coded, counts = np.unique(ids, return_inverse=True, return_counts=True)
    counts = _scaled(counts)
    lanes = -(-len(ids) // block)
    steps = min(block, len(ids))
    grid = np.zeros(lanes * steps, np.int64)
    grid[: len(ids)] = coded
    grid = np.ascontiguousarray(grid.reshape(lanes, steps).T)
    mixture = _Mixture(lanes, counts)
    low, width = np.zeros(lanes, np.uint64), np.full(lanes, 2**64 - 1, np.uint64)
    words = np.zeros((steps * int(mixture.total_bits) // 32 + 4, lanes), np.uint64)
    filled = np.zeros(lanes, np.int64)
    for symbol in grid:
        mixture.predict()
        begin, size = mixture.interval(symbol)
        unit = width >> mixture.total_bits
        moved = low + unit * begin.view(np.uint64)
        carried = np.flatnonzero(moved < low)
        if len(carried):
            words[filled[carried] - 1, carried] += _ONE
        low, width = moved, unit * size.view(np.uint64)
        full = np.flatnonzero(width <= _LOW)
        words[filled[full], full] = low[full] >> _HALF
        filled[full] += 1
        low[full] <<= _HALF
        width[full] <<= _HALF
        mixture.learn(symbol)
    for part in (low >> _HALF, low & _LOW):
        words[filled, np.arange(lanes)] += part
        filled += 1
    for row in range(len(words) - 1, 0, -1):  # carries run towards the first word
        words[row - 1] += words[row] >> _HALF
    words &= _LOW
    used = np.arange(len(words))[:, None] < filled
    crc = [zlib.crc32(ids[at : at + block].astype("<u4").tobytes()) for at in range(0, len(ids), block)]
    return {
        "symbols": symbols.astype("<u4"), "counts": counts.astype("<u4"), "block_words": filled.astype("<u4"),
        "block_crc32": np.array(crc, "<u4"), "payload": words.T[used.T].astype("<u4"),
    }


def expand(parts: dict[str, np.ndarray], count: int, block: int = BLOCK_IDS) -> np.ndarray:
    """The ids coded by :func:`compress`; raises ValueError when a block is damaged."""
    symbols, counts = parts["symbols"], parts["counts"].astype(np.int64)
    lanes = len(parts["block_words"])
    steps = min(block, count)
    slots = np.repeat(np.arange(len(symbols)), counts)
    mixture = _Mixture(lanes, counts)
    payload = np.append(parts["payload"].astype(np.uint64), np.zeros(4, np.uint64))
    at = np.cumsum(parts["block_words"], dtype=np.int64) - parts["block_words"]
    code, width = payload[at] << _HALF | payload[at + 1], np.full(lanes, 2**64 - 1, np.uint64)
    at = at + 2
    grid = np.zeros((steps, lanes), np.int64)
    top = np.uint64((1 << int(mixture.total_bits)) - 1)
    for row in range(steps):
        mixture.predict()
        unit = width >> mixture.total_bits
        target = np.minimum(code // unit, top).astype(np.int64)
        symbol = mixture.symbol_at(target, slots)
        begin, size = mixture.interval(symbol)
        code = code - unit * begin.view(np.uint64)
        width = unit * size.view(np.uint64)
        full = np.flatnonzero(width <= _LOW)
        code[full] = code[full] << _HALF | payload[np.minimum(at[full], len(payload) - 1)]
        width[full] <<= _HALF
        at[full] += 1
        grid[row] = symbol
        mixture.learn(symbol)
    ids = symbols[grid.T.ravel()[:count]]
    for place, crc in enumerate(parts["block_crc32"].tolist()):
        if zlib.crc32(ids[place * block : (place + 1) * block].astype("<u4").tobytes()) != crc:
            raise ValueError(f"block {place} is damaged")
    return ids


def write_sections(docs: DataFrame, tokenizer: str, end_id: int = END_ID) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text) in order of id and write them as coded sections."""
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(definition.value)
        partition, section = TaskContext.get().partitionId(), 0
        names, sizes, ids, held = [], [], [], 0

        def closed() -> pa.RecordBatch:
            parts = {
                "doc_ids": np.concatenate(names).astype("<i8"), "doc_sizes": np.concatenate(sizes).astype("<i8"),
            } | compress(np.concatenate(ids))
            return pa.RecordBatch.from_pydict(
                {"partition": pa.array([partition], pa.int32()), "section": pa.array([section], pa.int32())}
                | {name: pa.array([value.tobytes()], pa.binary()) for name, value in parts.items()}
            )

        for batch in batches:
            doc_ids = batch.column(0).to_numpy(zero_copy_only=False)
            for part in slices(batch.column(1), SLICE_BYTES):
                found, size = byte_level_ids(part, coder)
                found = np.insert(found, np.cumsum(size), end_id)
                names.append(doc_ids[part.rows])
                sizes.append(size + 1)
                ids.append(found)
                held += len(found)
                if held >= SECTION_IDS:
                    yield closed()
                    section, names, sizes, ids, held = section + 1, [], [], [], 0
        if held:
            yield closed()

    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id")
    return stored(ordered.sortWithinPartitions("doc_id").mapInArrow(run, SECTION), "token-ids")


def read_sections(sections: DataFrame) -> DataFrame:
    """Documents of written sections: partition, section, place, doc_id, before, ids_crc32 and n_tokens.

    ``before`` counts the ids of the section's earlier documents.
    """
    kinds = {"doc_ids": "<i8", "doc_sizes": "<i8"}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                parts = {n: np.frombuffer(v, kinds.get(n, "<u4")) for n, v in row.items() if isinstance(v, bytes)}
                size = parts["doc_sizes"]
                ids = expand(parts, int(size.sum())).astype("<u4")
                ends = np.cumsum(size)
                crc = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip((ends - size).tolist(), ends.tolist(), strict=True)]
                yield pa.RecordBatch.from_pydict({
                    "partition": np.full(len(size), row["partition"], np.int32),
                    "section": np.full(len(size), row["section"], np.int32),
                    "doc_id": parts["doc_ids"], "before": ends - size, "n_tokens": size, "ids_crc32": np.array(crc, np.int64),
                })

    return sections.mapInArrow(
        run, "partition int, section int, doc_id long, before long, n_tokens long, ids_crc32 long"
    )


def located(documents: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of read documents; ``start`` counts all ids before."""
    sections = documents.groupBy("partition", "section").agg(F.sum("n_tokens").alias("ids"))
    earlier = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    within = F.sum("ids").over(earlier(Window.partitionBy("partition").orderBy("section")))
    # One row per partition, so a single task can add them up.
    partitions = sections.groupBy("partition").agg(F.sum("ids").alias("ids")).select(
        "partition", F.coalesce(F.sum("ids").over(earlier(Window.orderBy("partition"))), F.lit(0)).alias("first")
    )
    starts = sections.select("partition", "section", F.coalesce(within, F.lit(0)).alias("within")).join(partitions, "partition")
    return documents.join(starts, ["partition", "section"]).select(
        "doc_id", (F.col("first") + F.col("within") + F.col("before")).alias("start"), "n_tokens", "ids_crc32"
    )


def written_documents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Write the ids of all documents under ``root``, and locate each document in what was read back."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    sections = write_sections(docs, tokenizer_text(BYTE_TOKENIZER, tokenizers))
    return located(stored(read_sections(sections), "token-id-documents"))
