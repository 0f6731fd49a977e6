"""Quality classifier: regularised quadratic discriminant over text statistics.

Each text is reduced to a few transformed statistics.  Per class, the mean and a
shrunken covariance are fitted from sums that Spark adds up over all labelled
training rows; a score is the logistic of the difference of the two classes' log
densities, each from a Mahalanobis distance through the class's Cholesky factor,
which is computed once and kept.

NULL and empty texts have zero statistics and get a score like any other text.
Rows with a NULL label, or without one, do not train.  With no training rows of
one class, every score is the share of label 1 among the training rows (0.5
without any).  Repeated rows are scored, and train, as often as they occur.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cancellens.llm.storage import stored
from cancellens.llm.textbuf import Slice, slices, words

STATISTICS = (
    "log_words", "word_length", "capitals", "digits", "stops", "shouts",
    "bars", "symbols", "breaks", "repeats", "distinct",
)
ACCEPT = 0.7
SHRINKAGE = 0.05

_CLASSES = {
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "stops": b".,;:?'\"",
    "shouts": b"!",
    "bars": b"|",
    "symbols": b"#$%&*+<=>@\\^_`{}~/[]()",
    "breaks": b"\n",
}
_MEMBER = {name: np.isin(np.arange(256), list(chars)) for name, chars in _CLASSES.items()}


def statistics(part: Slice) -> np.ndarray:
    """One row of transformed statistics per document of a slice.

    Shares are mapped by the arcsine of their square root, which evens out their
    variance; counts by the logarithm.
    """
    found = words(part)
    size = np.diff(part.starts)
    count = found.per_doc
    bound = np.r_[0, np.cumsum(count)]

    def per_word(flags: np.ndarray) -> np.ndarray:
        total = np.r_[0, np.cumsum(flags)]
        return (total[bound[1:]] - total[bound[:-1]]) / np.maximum(count, 1)

    def share(name: str) -> np.ndarray:
        at = np.flatnonzero(_MEMBER[name][part.data])
        inside = np.diff(np.searchsorted(at, part.starts))
        return inside / np.maximum(size if name in ("capitals", "digits") else count, 1)

    same = np.zeros(len(found.hash), bool)
    same[1:] = (found.hash[1:] == found.hash[:-1]) & (found.doc[1:] == found.doc[:-1])
    order = np.lexsort((found.hash, found.doc))
    fresh = np.ones(len(order), bool)
    fresh[1:] = found.hash[order][1:] != found.hash[order][:-1]
    shares = {name: share(name) for name in _CLASSES} | {"repeats": per_word(same), "distinct": per_word(fresh)}
    columns = {name: np.arcsin(np.sqrt(np.clip(value, 0, 1))) for name, value in shares.items()}
    columns["log_words"] = np.log1p(count)
    columns["word_length"] = np.log1p((size - count) / np.maximum(count, 1))
    return np.column_stack([columns[name] for name in STATISTICS]).astype(float)


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch.column(1)):
            values = statistics(part)
            offsets = np.arange(len(values) + 1, dtype=np.int32) * len(STATISTICS)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(part.rows)), pa.ListArray.from_arrays(offsets, values.ravel())],
                ["doc_id", "stats"],
            )


def describe(docs: DataFrame) -> DataFrame:
    """(doc_id, stats) of every row of ``docs`` (doc_id, text)."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _described, "doc_id long, stats array<double>"
    )


@dataclass(frozen=True)
class Discriminant:
    """Class means, inverse Cholesky factors and constant terms."""

    means: tuple[np.ndarray, ...]
    whiten: tuple[np.ndarray, ...]
    constant: tuple[float, ...]
    share: float

    def score(self, values: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        if not self.means:
            return np.full(len(values), self.share)
        density = [
            constant - 0.5 * np.square((values - mean) @ whiten.T).sum(1)
            for mean, whiten, constant in zip(self.means, self.whiten, self.constant, strict=True)
        ]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -700, 700)))


def fit(labelled: DataFrame, shrinkage: float = SHRINKAGE) -> Discriminant:
    """Fit on (stats, label) rows; only one row of sums per class and cell reaches the driver."""
    width = len(STATISTICS)
    products = F.flatten(F.transform("stats", lambda a: F.transform("stats", lambda b: a * b)))
    cells = F.concat(F.array(F.lit(1.0)), F.col("stats"), products)
    sums = (
        labelled.where(F.col("label").isin(0, 1))
        .select("label", F.posexplode(cells).alias("cell", "value"))
        .groupBy("label", "cell").agg(F.sum("value").alias("total"))
        .collect()
    )
    table = np.zeros((2, 1 + width + width * width))
    for row in sums:
        table[row.label, row.cell] = row.total
    count = table[:, 0]
    share = float(count[1] / count.sum()) if count.sum() else 0.5
    if count.min() == 0:
        return Discriminant((), (), (), share)
    means = table[:, 1 : 1 + width] / count[:, None]
    spread = [
        table[k, 1 + width :].reshape(width, width) / count[k] - np.outer(means[k], means[k]) for k in (0, 1)
    ]
    pooled = np.diag(sum(count[k] * np.diag(spread[k]) for k in (0, 1)) / count.sum() + 1e-6)
    whiten, constant = [], []
    for k in (0, 1):
        factor = np.linalg.cholesky((1 - shrinkage) * spread[k] + shrinkage * pooled)
        whiten.append(np.linalg.inv(factor))
        constant.append(float(np.log(count[k] / count.sum()) - np.log(np.diag(factor)).sum()))
    return Discriminant(tuple(means), tuple(whiten), tuple(constant), share)


def scored(described: DataFrame, model: Discriminant) -> DataFrame:
    """(doc_id, score) of described rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, len(STATISTICS))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.score(values))], ["doc_id", "score"])

    return described.select("doc_id", "stats").mapInArrow(run, "doc_id long, score double")


def held_out(doc_id: str) -> Column:
    """Whether a document is kept out of training: one in four, by its id."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def train(described: DataFrame, labels: DataFrame) -> Discriminant:
    """Fit on the labelled rows of ``described`` that are not held out; ``labels`` is (doc_id, label)."""
    known = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("label").cast("int").alias("label"))
    return fit(described.where(~held_out("doc_id")).join(known.where(~held_out("doc_id")), "doc_id"))


def classify(docs: DataFrame, labels: DataFrame, accept: float = ACCEPT) -> DataFrame:
    """(doc_id, held_out, score, predicted) of every document."""
    described = stored(describe(docs), "text-statistics")
    return scored(described, train(described, labels)).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score",
        (F.col("score") >= accept).cast("int").alias("predicted"),
    )


def keep_accepted(docs: DataFrame, labels: DataFrame, accept: float = ACCEPT) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose score is at least ``accept``."""
    model = train(stored(describe(docs), "text-statistics"), labels)
    place = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = [model.score(statistics(part)) >= accept for part in slices(batch.column(place))]
            yield batch.filter(pa.array(np.concatenate([np.zeros(0, bool), *good])))

    return docs.mapInArrow(run, docs.schema)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document under ``root``, learned from its labels."""
    labels = spark.read.parquet(f"{root}/labels.parquet")
    return classify(
        spark.read.parquet(f"{root}/documents.parquet"), labels.select("doc_id", F.col("quality").alias("label"))
    )
