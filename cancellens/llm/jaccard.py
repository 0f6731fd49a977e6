"""Documents linked by the Jaccard similarity of their word n-grams.

A grouped prefix join.  Shingles have one order for all documents: rare ones first.
Two sets that are similar enough share a shingle among the first few of each, their
prefixes.  Documents with identical prefixes, sizes and sketches form one group;
groups that share a prefix shingle are paired, pairs that cannot be similar enough
are dropped by size, by place of the shingle and by sketch, and the members of the
rest are compared set by set.  The result is exact.

The sketch of a set has one parity bit per hash range; two sets differ in at least as
many shingles as their sketches do in bits.  A short sketch goes along with the prefixes.
A long one, of at least a bit a shingle, decides which pairs are worth sending whole sets for.

A text with fewer words than a shingle has is one shingle; one without words, or a
NULL text, has none and is linked with nothing.  Rows with equal ids count as one
document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cancellens.llm.components import connected_components
from cancellens.llm.storage import stored
from cancellens.llm.textbuf import mix, shingles, slices, words

#: Frequencies are counted in so many cells, a power of two, whatever the number of shingles.
_CELL_BITS = 22
#: Cells counted by one row of the summed counts.
_RUN_CELLS = 1 << 14
_SKETCH_BITS = 256


def _cells(value: np.ndarray) -> np.ndarray:
    return (value >> np.uint64(64 - _CELL_BITS)).astype(np.int64)


def frequency_ranks(docs: DataFrame, size: int) -> np.ndarray:
    """A rank for each cell of shingle hashes, higher where more documents have shingles of the cell.

    The table has one size for all corpora, so rare shingles share cells; a shingle that
    stands out from what shares its cell still comes late.  Ranks affect only speed.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << _CELL_BITS, np.uint32)
        for batch in batches:
            found = [_cells(shingles(words(part), size)[0]) for part in slices(batch.column(0))]
            total += np.bincount(np.concatenate([np.zeros(0, np.int64), *found]), minlength=len(total)).astype(np.uint32)
        runs = total.reshape(-1, _RUN_CELLS)
        used = np.flatnonzero(runs.any(axis=1))
        counts = [np.minimum(runs[i], 2**16 - 1).astype("<u2").tobytes() for i in used]
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(counts, pa.binary())], ["run", "counts"])

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_RUN_CELLS, np.int64)
        for batch in batches:
            place = batch.column("run")[:1]
            for counts in batch.column("counts"):
                total += np.frombuffer(counts.as_buffer(), "<u2")
        ranks = np.minimum(8 * np.log2(total + 1), 255).astype(np.uint8)
        yield pa.RecordBatch.from_arrays([place, pa.array([ranks.tobytes()], pa.binary())], ["run", "ranks"])

    counted = docs.select("text").mapInArrow(run, "run int, counts binary")
    ranks = np.zeros(((1 << _CELL_BITS) // _RUN_CELLS, _RUN_CELLS), np.uint8)
    for row in counted.groupBy("run").applyInArrow(summed, "run int, ranks binary").collect():
        ranks[row.run] = np.frombuffer(row.ranks, np.uint8)
    return ranks.ravel()


def needed_overlap(size: Column, other: Column, percent: int) -> Column:
    """The least number of common shingles that links sets of these sizes."""
    return F.ceil((size + other) * percent / (100 + percent))


def _parities(value: np.ndarray, doc: np.ndarray, count: np.ndarray) -> pa.Array:
    """A long sketch per document: a power of two of bits, at least 64 and one for each shingle."""
    bits = np.left_shift(64, np.ceil(np.log2(np.maximum(count, 64) / 64)).astype(np.int64))
    edges = np.r_[0, np.cumsum(bits)]
    place = edges[doc] + (value & (bits[doc] - 1).astype(np.uint64)).astype(np.int64)
    odd = np.packbits((np.bincount(place, minlength=edges[-1]) & 1).astype(np.uint8))
    return pa.Array.from_buffers(pa.binary(), len(count), [None, pa.py_buffer((edges // 8).astype(np.int32)), pa.py_buffer(odd)])


def describe(docs: DataFrame, size: int, percent: int, ranks: np.ndarray) -> DataFrame:
    """Per document: n_shingles, a digest of its set, its prefix, its sketches and the key of its group."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(1)):
                value, doc = shingles(words(part), size)
                count = np.bincount(doc, minlength=len(part.rows))
                bound = np.r_[0, np.cumsum(count)]

                def total(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
                    sums = np.zeros(len(values) + 1, np.uint64)
                    np.cumsum(values, out=sums[1:])
                    return mix(sums[edges[1:]] - sums[edges[:-1]])

                ordered = value[np.lexsort((value, shared.value[_cells(value)], doc))]
                length = np.where(count > 0, count - -(-percent * count // 100) + 1, 0)
                place = np.arange(len(value)) - bound[doc]
                prefix = ordered[place < length[doc]]
                edges = np.r_[0, np.cumsum(length)]
                bits = np.bincount(doc * _SKETCH_BITS + (value >> np.uint64(56)).astype(np.int64), minlength=len(count) * _SKETCH_BITS)
                sketch = np.packbits((bits & 1).astype(np.uint8)).view(np.int64)
                own = np.arange(len(count) + 1) * (_SKETCH_BITS // 64)
                group = mix(total(mix(prefix), edges) + total(mix(sketch.view(np.uint64) + np.tile(np.arange(4, dtype=np.uint64), len(count))), own) * np.uint64(3) + count.astype(np.uint64))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column(0).take(pa.array(part.rows)), "n_shingles": pa.array(count, pa.int64()),
                    "digest": total(mix(value + np.uint64(1)), bound).view(np.int64), "group": group.view(np.int64),
                    "prefix": pa.ListArray.from_arrays(edges.astype(np.int32), prefix.view(np.int64)),
                    "sketch": pa.ListArray.from_arrays(own.astype(np.int32), sketch), "parity": _parities(value, doc, count),
                })

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, n_shingles long, digest long, group long, prefix array<long>, sketch array<long>, parity binary"
    )


def shared_prefixes(described: DataFrame) -> DataFrame:
    """Prefix shingles that several groups have: shingle, group, size, place, previous (shingle of the set) and sketch."""
    groups = described.where("n_shingles > 0").groupBy("group").agg(
        F.first("n_shingles").alias("size"), F.first("prefix").alias("prefix"), F.first("sketch").alias("sketch")
    )
    neighbors = F.transform("prefix", lambda x, i: F.struct(x.alias("shingle"), F.get("prefix", i - 1).alias("previous")))
    tokens = groups.select("group", "size", F.posexplode(neighbors).alias("place", "own")).select("group", "size", "place", "own.*")
    repeated = tokens.groupBy("shingle").count().where("count > 1").select("shingle")
    return tokens.join(repeated, "shingle").join(groups.select("group", "sketch"), "group")


def _possible(a: str, b: str, percent: int) -> Column:
    """Whether two rows of :func:`shared_prefixes` may belong to linked sets."""
    one, other = ({name: F.col(f"{side}.{name}") for name in ("size", "place", "sketch")} for side in (a, b))
    overlap = needed_overlap(one["size"], other["size"], percent)
    apart = sum(
        (F.bit_count(F.get(one["sketch"], F.lit(i)).bitwiseXOR(F.get(other["sketch"], F.lit(i)))) for i in range(_SKETCH_BITS // 64)),
        F.lit(0),
    )
    left = F.least(one["size"] - one["place"], other["size"] - other["place"])
    return (
        (100 * F.least(one["size"], other["size"]) >= percent * F.greatest(one["size"], other["size"]))
        & (F.least(one["place"], other["place"]) + left >= overlap)
        & (apart <= one["size"] + other["size"] - 2 * overlap)
    )


def _first_shared(a: str, b: str, percent: int) -> Column:
    """Whether the shingle of two rows may be the first that their sets share, if they are linked.

    All that linked sets share then lies at or after its place in both.
    """
    left = F.least(*(F.col(f"{side}.size") - F.col(f"{side}.place") for side in (a, b)))
    shared_before = F.coalesce(F.col(f"{a}.previous") == F.col(f"{b}.previous"), F.lit(False))
    return (left >= needed_overlap(F.col(f"{a}.size"), F.col(f"{b}.size"), percent)) & ~shared_before


def _leader_pairs(kept: DataFrame, percent: int) -> DataFrame:
    """(a, b): each group with the one that has their shared shingle first, one row per shingle at most."""
    leaders = kept.groupBy("shingle").agg(F.min(F.struct("place", "group", "size", "sketch")).alias("b"))
    both = kept.select("shingle", F.struct("place", "group", "size", "sketch").alias("a")).join(leaders, "shingle")
    return both.where((F.col("a.group") != F.col("b.group")) & _possible("a", "b", percent)).select(
        F.col("a.group").alias("a"), F.col("b.group").alias("b")
    ).distinct()


def _remaining_pairs(kept: DataFrame, spread: DataFrame, percent: int) -> DataFrame:
    """(a, b) groups that are not all in one component yet; ``spread`` is (group, low, high).

    A pair is only taken where its first shared shingle may be.  Copies with too many
    changes begin with shingles of their own, so they are not paired with all other copies.
    """
    placed = kept.join(spread, "group")
    open_shingles = placed.groupBy("shingle").agg(F.min("low").alias("low"), F.max("high").alias("high")).where("low != high")
    rows = stored(placed.join(open_shingles.select("shingle"), "shingle"), "open-prefixes")
    a, b = (rows.select("shingle", F.struct(*(c for c in rows.columns if c != "shingle")).alias(side)) for side in "ab")
    together = F.least("a.low", "b.low") == F.greatest("a.high", "b.high")
    return a.join(b, "shingle").where(
        (F.col("a.group") < F.col("b.group")) & ~together & _first_shared("a", "b", percent) & _possible("a", "b", percent)
    ).select(F.col("a.group").alias("a"), F.col("b.group").alias("b")).distinct()


def _plausible(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Pairs whose long sketches do not rule a link out."""
    for batch in batches:
        sizes = batch.column("size_a").to_numpy() + batch.column("size_b").to_numpy()
        allowed = sizes - 2 * -(-sizes * percent // (100 + percent))
        keep = []
        for one, other, most in zip(batch.column("parity_a"), batch.column("parity_b"), allowed, strict=True):
            one, other = sorted((np.frombuffer(p.as_buffer(), np.uint64) for p in (one, other)), key=len)
            while len(other) > len(one):  # the longer sketch folds into one of half its length
                other = other[: len(other) // 2] ^ other[len(other) // 2 :]
            keep.append(int(np.bitwise_count(one ^ other).sum()) <= most)
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _similar(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for one, other in zip(batch.column("set_a"), batch.column("set_b"), strict=True):
            one, other = np.frombuffer(one.as_buffer(), np.uint64), np.frombuffer(other.as_buffer(), np.uint64)
            common = len(np.intersect1d(one, other, assume_unique=True))
            keep.append(100 * common >= percent * (len(one) + len(other) - common))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _sets(docs: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """(node, set): the sorted shingle hashes of the ``wanted`` (doc_id) documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(1)):
                value, doc = shingles(words(part), size)
                bound = np.searchsorted(doc, np.arange(len(part.rows) + 1))
                own = [value[x:y].tobytes() for x, y in zip(bound, bound[1:], strict=False)]
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(part.rows)), pa.array(own, pa.binary())], ["node", "set"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(wanted, "doc_id", "left_semi")
    return texts.mapInArrow(run, "node long, set binary")


def _verified(docs: DataFrame, members: DataFrame, pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """The (a, b) documents of ``pairs`` that are linked, by comparing their whole sets."""
    side = lambda name: members.select(
        F.col("node").alias(name), F.col("size").alias(f"size_{name}"), F.col("parity").alias(f"parity_{name}")
    )
    sketched = pairs.join(side("a"), "a").join(side("b"), "b")
    pairs = stored(sketched.mapInArrow(lambda batches: _plausible(batches, percent), "a long, b long"), "candidate-pairs")
    known = stored(_sets(docs, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), size), "shingle-sets")
    compared = pairs.join(known.select(F.col("node").alias("a"), F.col("set").alias("set_a")), "a").join(
        known.select(F.col("node").alias("b"), F.col("set").alias("set_b")), "b"
    )
    return stored(compared.mapInArrow(lambda batches: _similar(batches, percent), "a long, b long"), "links")


def linked(docs: DataFrame, described: DataFrame, size: int, percent: int) -> DataFrame:
    """(a, b) links between representatives of different sets, enough to connect every component.

    The representative of equal sets is their smallest document.  Groups are first
    compared with one leader per shared shingle.  Only those that this leaves in
    different components are then paired, so a large group of near copies takes a
    few comparisons for each copy.
    """
    members = stored(
        described.where("n_shingles > 0").groupBy("group", "digest").agg(
            F.min("doc_id").alias("node"), F.first("n_shingles").alias("size"), F.first("parity").alias("parity")
        ), "group-members"
    )
    a, b = (members.select(F.col("group").alias(side), F.col("node").alias(node)) for side, node in (("a", "x"), ("b", "y")))
    expanded = lambda groups: groups.join(a, "a").join(b, "b").select("x", "y")
    named = lambda nodes: nodes.select(F.col("x").alias("a"), F.col("y").alias("b"))
    kept = stored(shared_prefixes(described), "prefix-shingles")
    within = a.join(b, F.col("a") == F.col("b")).where("x < y").select("x", "y")
    first = _verified(docs, members, named(expanded(_leader_pairs(kept, percent)).unionByName(within)), size, percent)
    spread = members.join(connected_components(first), "node", "left").groupBy("group").agg(
        F.min(F.coalesce("component", "node")).alias("low"), F.max(F.coalesce("component", "node")).alias("high")
    )
    return first.unionByName(_verified(docs, members, named(expanded(_remaining_pairs(kept, spread, percent))), size, percent))


def similar_documents(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every row of ``docs`` (doc_id, text).

    Two documents are linked when the Jaccard similarity of their sets of ``size``-word
    shingles is at least ``percent`` / 100.  ``component_id`` is the smallest document
    that links lead to, itself included.
    """
    described = stored(describe(docs, size, percent, frequency_ranks(docs, size)), "shingle-prefixes")
    found = connected_components(linked(docs, described, size, percent))
    equal = described.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("node"))
    named = equal.join(found, "node", "left").select("digest", F.coalesce("component", "node").alias("component_id"))
    return described.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("digest")).alias("digest")).join(
        named, "digest", "left"
    ).select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def document_links(spark: SparkSession, root: str) -> DataFrame:
    """Components of all documents under ``root`` by three-word shingles and a similarity of 0.9."""
    return similar_documents(spark.read.parquet(f"{root}/documents.parquet"), size=3, percent=90)
