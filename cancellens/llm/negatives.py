"""Hard negatives: for each anchor and positive, the rows of other labels that score nearly as high.

Scores are integer inner products, so results do not depend on rounding.  Every row stores its
angles to a few reference directions.  Angles obey the triangle inequality: two vectors lie at
least as far apart as their angles to a reference differ, and at most as far as these add up.
That gives an interval for their cosine and, times both norms and widened by more than any
rounding error, bounds of their score.  Rows are kept in blocks of similar direction, and a
block is scored only for anchors whose sought scores overlap its bounds.

The rows are dealt into stripes that fit into a task; anchors are sent to every stripe and pass
through it batch by batch.  The first pass finds each anchor's positives, whose scores set the
windows in which the second looks for negatives.

Rows with a NULL id, label or vector, or with a NULL or non-finite component, take no part.
Components that a shorter vector lacks count as 0.  Equal scores are ordered by id, a row never
matches its own id, and repeated rows each count.  Scores have to fit into 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cancellens.llm.storage import stored
from cancellens.llm.stripes import answers, facing, stripe_count

#: Reference directions, and the rows they are chosen from.
REFERENCES = 16
REFERENCE_SAMPLE = 256
#: Rows that a task holds, rows that are scored or left out together, anchors scored at a time.
STRIPE_ROWS = 100_000
BLOCK_ROWS = 256
ANCHORS_TOGETHER = 1024

ANY_SCORE = (-(2**63), 2**63 - 1)
# More than the rounding error of an angle in radians, and of a product of norms and cosine.
ANGLE_ERROR = 1e-6
RELATIVE_ERROR = 1e-9

ROW_SCHEMA = "vec_id long, label long, vector array<long>, norm double, angles array<double>, cell int"


def integer_vectors(rows: DataFrame, scale: int = 256) -> DataFrame:
    """(vec_id, label, vector) of the rows (vec_id, label, embedding) that take part; x becomes floor(scale * x)."""
    wide = F.transform("embedding", lambda x: x.cast("double"))
    infinite = F.lit(float("inf"))
    sound = F.forall(wide, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < infinite))
    known = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(sound, F.lit(False)))
    return known.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
        F.transform(wide, lambda x: F.floor(x * scale).cast("long")).alias("vector"),
    )


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """List column as a matrix of integers, shorter rows filled with 0."""
    lengths = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def reference_directions(vectors: DataFrame, count: int = REFERENCES, sample: int = REFERENCE_SAMPLE) -> np.ndarray:
    """Unit vectors that lie far apart, chosen from a fixed sample of at most ``sample`` rows."""
    rows = [r["vector"] for r in vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).select("vector").collect()]
    width = vectors.agg(F.max(F.size("vector"))).first()[0] or 0
    known = _matrix(pa.array(rows, pa.list_(pa.int64())), width).astype(float)
    norms = np.linalg.norm(known, axis=1)
    known = known[norms > 0] / norms[norms > 0, None]
    chosen = known[:1]
    while 0 < len(chosen) < min(count, len(known)):
        nearest = (known @ chosen.T).max(axis=1)
        chosen = np.vstack([chosen, known[nearest.argmin()]])
    return chosen


def _with_angles(batches: Iterator[pa.RecordBatch], references: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = _matrix(batch["vector"], references.shape[1]).astype(float)
        norms = np.linalg.norm(vectors, axis=1)
        cosines = vectors @ references.T / np.where(norms > 0, norms, 1)[:, None]
        angles = np.arccos(np.clip(cosines, -1, 1))
        cells = angles.argmin(axis=1) if len(references) else np.zeros(len(angles))
        yield pa.record_batch(
            [batch["vec_id"], batch["label"], batch["vector"], pa.array(norms), _lists(angles), pa.array(cells.astype(np.int32))],
            names=["vec_id", "label", "vector", "norm", "angles", "cell"],
        )


def _lists(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(matrix.ravel()))


class _Part:
    """Rows or anchors of one stripe as arrays."""

    def __init__(self, batches: list[pa.RecordBatch], width: int):
        table = pa.Table.from_batches(batches).combine_chunks()
        self.ids, self.labels, self.norms = (table[name].to_numpy() for name in ("vec_id", "label", "norm"))
        self.vectors = _matrix(table["vector"].combine_chunks(), width)
        self.angles = table["angles"].combine_chunks().flatten().to_numpy().reshape(len(self.ids), -1)
        self.lows, self.highs = (
            table[name].combine_chunks().flatten().to_numpy().reshape(len(self.ids), -1) if table[name].null_count == 0 else None
            for name in ("lows", "highs")
        )


class _Stripe(_Part):
    """Rows of one stripe, in blocks with their bounds."""

    def __init__(self, batches: list[pa.RecordBatch], width: int):
        super().__init__(batches, width)
        self.starts = np.arange(0, len(self.ids), BLOCK_ROWS)
        self.exact = self.vectors.astype(float)
        self.nearest, self.farthest = (fold.reduceat(self.angles, self.starts) for fold in (np.minimum, np.maximum))
        self.shortest, self.longest = (fold.reduceat(self.norms, self.starts) for fold in (np.minimum, np.maximum))

    def bounds(self, anchors: _Part) -> tuple[np.ndarray, np.ndarray]:
        """Lowest and highest score that each anchor can have with each block."""
        apart = np.zeros((len(anchors.ids), len(self.starts)))
        within = np.full_like(apart, np.pi)
        for r in range(anchors.angles.shape[1]):
            own = anchors.angles[:, r, None]
            near, far = self.nearest[:, r], self.farthest[:, r]
            np.maximum(apart, np.maximum(own - far, near - own), out=apart)
            np.minimum(within, np.minimum(own + far, 2 * np.pi - own - near), out=within)
        most = np.cos(np.clip(apart - ANGLE_ERROR, 0, np.pi))
        least = np.cos(np.clip(within + ANGLE_ERROR, 0, np.pi))
        longest, shortest = anchors.norms[:, None] * self.longest, anchors.norms[:, None] * self.shortest
        margin = 1 + RELATIVE_ERROR * longest
        return np.minimum(longest * least, shortest * least) - margin, np.maximum(longest * most, shortest * most) + margin

    def scores(self, anchors: _Part, chosen: np.ndarray, block: slice) -> np.ndarray:
        # Floating point is exact for whole numbers below 2**53, and no partial sum exceeds the norms' product.
        if anchors.norms[chosen].max() * self.norms[block].max() < 2**52:
            return (anchors.vectors[chosen].astype(float) @ self.exact[block].T).astype(np.int64)
        return anchors.vectors[chosen] @ self.vectors[block].T


def _best(windows: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the first ``k`` rows of each window by score, then id."""
    order = np.lexsort((ids, ~scores, windows))  # ~x falls as x grows, and cannot overflow
    new = np.ones(len(order), bool)
    new[1:] = windows[order][1:] != windows[order][:-1]
    first = np.flatnonzero(new)
    place = np.arange(len(order)) - np.repeat(first, np.diff(np.append(first, len(order))))
    return order[place < k]


def _matches(stripe: _Stripe, anchors: _Part, same_label: bool, k: int) -> pa.RecordBatch:
    """The best rows of a stripe in each window of each anchor."""
    count = anchors.lows.shape[1]
    least = anchors.lows.copy()  # rises once k rows of a window are known
    lowest, highest = stripe.bounds(anchors)
    windows, scores, ids = (np.zeros(0, np.int64) for _ in range(3))
    for number, start in enumerate(stripe.starts):
        wanted = (highest[:, number, None] >= least) & (lowest[:, number, None] <= anchors.highs) & (least <= anchors.highs)
        chosen = np.flatnonzero(wanted.any(axis=1))
        if not len(chosen):
            continue
        block = slice(start, start + BLOCK_ROWS)
        score = stripe.scores(anchors, chosen, block)
        fits = (anchors.labels[chosen, None] == stripe.labels[block]) == same_label
        fits &= anchors.ids[chosen, None] != stripe.ids[block]
        for window in range(count):
            inside = fits & (score >= least[chosen, window, None]) & (score <= anchors.highs[chosen, window, None])
            anchor, row = np.nonzero(inside)
            windows = np.append(windows, chosen[anchor] * count + window)
            scores, ids = np.append(scores, score[anchor, row]), np.append(ids, stripe.ids[block][row])
        kept = _best(windows, scores, ids, k)
        windows, scores, ids = windows[kept], scores[kept], ids[kept]
        full = np.flatnonzero(np.bincount(windows, minlength=least.size) == k)
        last = np.searchsorted(windows, full, side="right") - 1
        least.flat[full] = scores[last]
    return pa.record_batch(
        [pa.array(anchors.ids[windows // count]), pa.array((windows % count).astype(np.int32)), pa.array(ids), pa.array(scores)],
        names=["anchor_id", "window", "vec_id", "score"],
    )


def _best_in_windows(rows: DataFrame, anchors: DataFrame, stripes: int, width: int, same_label: bool, k: int) -> DataFrame:
    """(anchor_id, window, vec_id, score, rank): the first ``k`` rows in each score window of each anchor.

    ``rows`` have their ``stripe``; ``anchors`` have the windows' ends as arrays ``lows`` and ``highs``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matches = lambda stripe, part: _matches(stripe, _Part([part], width), same_label, k)
        return answers(batches, lambda own: _Stripe(own, width), matches, ANCHORS_TOGETHER)

    found = facing(rows, anchors, stripes, "cell", F.get("angles", F.col("cell"))).mapInArrow(
        run, "anchor_id long, window int, vec_id long, score long"
    )
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame, is_anchor, positives: int = 5, negatives: int = 5, least_percent: int = 80, stripe_rows: int = STRIPE_ROWS
) -> DataFrame:
    """Hard negatives of every anchor and positive among ``vectors`` (vec_id, label, vector).

    ``is_anchor`` is a condition on ``vec_id``.  An anchor's positives are its first ``positives``
    other rows of the same label by score; each gets the first ``negatives`` rows of other labels
    that score at least ``least_percent`` percent of the positive's score and no more than it.
    Returns anchor_id, positive_id, rank, negative_id, positive_score, negative_score.
    """
    vectors = stored(vectors.select("vec_id", "label", "vector"), "mined-vectors")
    references = reference_directions(vectors)
    width = references.shape[1]
    stripes = stripe_count(vectors, vectors.count(), stripe_rows)
    rows = stored(
        vectors.mapInArrow(partial(_with_angles, references=references), ROW_SCHEMA)
        .repartitionByRange(stripes, "cell", F.get("angles", F.col("cell")), "vec_id")
        .withColumn("stripe", F.spark_partition_id() % stripes), "mined-rows",
    )
    anchors = rows.where(is_anchor).drop("stripe")
    anyone = anchors.withColumns({"lows": F.array(F.lit(ANY_SCORE[0])), "highs": F.array(F.lit(ANY_SCORE[1]))})
    found = stored(_best_in_windows(rows, anyone, stripes, width, True, positives).drop("window"), "positives")

    ordered = F.sort_array(F.collect_list(F.struct("rank", "score")))
    scores = found.groupBy("anchor_id").agg(F.transform(ordered, lambda p: p["score"]).alias("scores"))
    # Every anchor gets the same number of windows; one that ends below its start finds nothing.
    place = F.sequence(F.lit(0), F.lit(positives - 1))
    low = F.transform(place, lambda i: F.coalesce(-F.floor(-F.get("scores", i) * least_percent / F.lit(100).cast("decimal(3,0)")).cast("long"), F.lit(0)))
    high = F.transform(place, lambda i: F.coalesce(F.get("scores", i), F.lit(-1)))
    windows = anchors.join(scores, F.col("vec_id") == F.col("anchor_id")).withColumns({"lows": low, "highs": high})
    near = _best_in_windows(rows, windows.drop("anchor_id", "scores"), stripes, width, False, negatives)
    chosen = found.select("anchor_id", (F.col("rank") - 1).alias("window"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return near.join(chosen, ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
