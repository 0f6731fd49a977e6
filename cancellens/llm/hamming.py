"""Exact top-k search among binary codes by multi-index hashing.

A vector's code has one bit per dimension: whether the value is above the
dimension's mean.  Codes are indexed by each of their segments.  A query looks up all
segment values within a growing radius of its own, and ends when its k-th neighbour is
nearer than any code that it has not met can be.  The codes are dealt into stripes that
fit into a task; every query searches each stripe, and the best of all stripes are kept.

Equal codes are one index entry that keeps the k smallest ids: neighbours are ordered
by distance, then id, so no other id of that code can be among k.  NULL vectors, and
vectors of another length than most, are neither indexed nor searched.  A query finds
itself.  With fewer than k rows, all are returned.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, reduce
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cancellens.llm.storage import stored
from cancellens.llm.stripes import answers, facing, stripe_count

NEIGHBOURS = 10
SEGMENT_BITS = 16
#: Codes that a task holds, and queries that it answers at a time.
STRIPE_ROWS = 200_000
QUERIES_TOGETHER = 1000


def binary_codes(vectors: DataFrame, segment_bits: int = SEGMENT_BITS) -> DataFrame:
    """(vec_id, code) of ``vectors`` (vec_id, embedding); a code is an array of segments."""
    known = vectors.where(F.col("embedding").isNotNull())
    size = known.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if size is None or not size["size"]:
        return known.select("vec_id", F.array().cast("array<int>").alias("code")).limit(0)
    width = size["size"]
    known = known.where(F.size("embedding") == width)
    means = known.agg(*(F.avg(F.get("embedding", F.lit(i))).alias(f"m{i}") for i in range(width))).first()

    def segment(start: int) -> Column:
        bits = [
            F.when(F.get("embedding", F.lit(i)) > F.lit(means[i]), 1 << (i - start)).otherwise(0)
            for i in range(start, min(start + segment_bits, width))
        ]
        return reduce(lambda a, b: a + b, bits)

    return known.select("vec_id", F.array(*(segment(i) for i in range(0, width, segment_bits))).alias("code"))


@cache
def _flips(bits: int, radius: int) -> np.ndarray:
    """All values of ``bits`` bits with exactly ``radius`` ones."""
    return np.array([sum(1 << bit for bit in ones) for ones in combinations(range(bits), radius)], np.int64)


class _Index:
    """Codes of one stripe, looked up by the value of each of their segments."""

    def __init__(self, batches: list[pa.RecordBatch], segment_bits: int):
        self.segment_bits = segment_bits
        table = pa.Table.from_batches(batches).combine_chunks()
        ids = table["ids"].combine_chunks()
        self.ids, self.last = ids.flatten().to_numpy(), np.cumsum(pc.list_value_length(ids).to_numpy())
        self.codes = table["code"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
        self.order = np.argsort(self.codes, axis=0, kind="stable")
        values = np.take_along_axis(self.codes, self.order, axis=0)
        # Where each segment value begins among the sorted ones.
        self.begin = np.stack([np.searchsorted(column, np.arange(2**segment_bits + 1)) for column in values.T])

    def holding(self, segment: int, values: np.ndarray) -> np.ndarray:
        """Codes that have one of ``values`` in ``segment``."""
        first, end = self.begin[segment, values], self.begin[segment, values + 1]
        count = end - first
        place = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
        return self.order[place, segment]

    def nearest(self, code: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """(distances, ids) of the first ``k`` ids by distance, then id.

        Segments are widened one at a time.  Once radius r is done in all segments up to a,
        every code within m * r + a bits has been met, m being the number of segments.
        """
        segments = len(code)
        met, near, ids = np.zeros(len(self.codes), bool), np.zeros(0, np.int64), np.zeros(0, np.int64)
        for radius, segment in product(range(self.segment_bits + 1), range(segments)):
            values = _flips(self.segment_bits, radius)
            # With more values to look up than codes left, all codes are compared at once.
            whole = len(values) >= len(self.codes)
            found = np.arange(len(self.codes)) if whole else self.holding(segment, code[segment] ^ values)
            found = found[~met[found]]
            if len(found):
                met[found] = True
                apart = np.bitwise_count(self.codes[found] ^ code).sum(axis=1, dtype=np.int64)
                count = np.diff(self.last, prepend=0)[found]
                place = np.repeat(self.last[found] - np.cumsum(count), count) + np.arange(count.sum())
                near, ids = np.append(near, np.repeat(apart, count)), np.append(ids, self.ids[place])
                best = np.lexsort((ids, near))[:k]
                near, ids = near[best], ids[best]
            if whole or (len(near) == k and near[-1] <= segments * radius + segment):
                break
        return near, ids


def nearest_codes(
    codes: DataFrame, queries: DataFrame, k: int = NEIGHBOURS, segment_bits: int = SEGMENT_BITS, stripe_rows: int = STRIPE_ROWS
) -> DataFrame:
    """The ``k`` nearest codes of each query: query_id, rank, vec_id, distance.

    ``codes`` is (vec_id, code) and ``queries`` (query_id, code), with codes of
    :func:`binary_codes`.
    """
    equal = Window.partitionBy("code").orderBy("vec_id")
    entries = stored(
        codes.withColumn("place", F.row_number().over(equal)).where(F.col("place") <= k)
        .groupBy("code").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")), "binary-codes",
    )
    stripes = stripe_count(entries, entries.count(), stripe_rows)

    def answer(index: _Index, asked: pa.RecordBatch) -> pa.RecordBatch:
        sought = asked["code"].flatten().to_numpy().reshape(len(asked), -1)
        found = [index.nearest(code, k) for code in sought]
        return pa.record_batch(
            [np.repeat(asked["query_id"].to_numpy(), [len(ids) for _, ids in found]), *(np.concatenate(part) for part in zip(*found, strict=True))],
            names=["query_id", "distance", "vec_id"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return answers(batches, lambda own: _Index(own, segment_bits), answer, QUERIES_TOGETHER)

    rows = entries.withColumn("stripe", F.pmod(F.xxhash64("code"), F.lit(stripes)).cast("int"))
    found = facing(rows, queries.select("query_id", "code"), stripes).mapInArrow(run, "query_id long, distance long, vec_id long")
    ranked = F.row_number().over(Window.partitionBy("query_id").orderBy("distance", "vec_id"))
    return found.withColumn("rank", ranked).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "distance")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest of all embeddings under ``root`` to every hundredth one."""
    codes = stored(binary_codes(spark.read.parquet(f"{root}/embeddings.parquet")), "embedding-codes")
    queries = codes.where(F.col("vec_id") % 100 == 0).withColumnRenamed("vec_id", "query_id")
    return nearest_codes(codes, queries)
