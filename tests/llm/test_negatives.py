"""Hard negatives against a plain search over all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cancellens.llm import negatives

SCHEMA = "vec_id long, label int, embedding array<float>"


def _expected(rows, every: int) -> set[tuple]:
    sound = [(i, label, [math.floor(256 * float(np.float32(x))) for x in v]) for i, label, v in rows
             if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for anchor, label, own in (r for r in sound if r[0] % every == 0):
        scored = sorted((-sum(a * b for a, b in zip(own, v, strict=False)), i, other) for i, other, v in sound if i != anchor)
        for score, positive, _ in [s for s in scored if s[2] == label][:5]:
            near = [s for s in scored if s[2] != label and 80 * -score <= 100 * -s[0] <= 100 * -score][:5]
            out |= {(anchor, positive, rank, n[1], -score, -n[0]) for rank, n in enumerate(near, 1)}
    return out


def _clusters(seed: int, rows: int, spread: float) -> list[tuple]:
    rng = np.random.default_rng(seed)
    centers = rng.normal(size=(6, 12))
    vectors = centers[rng.integers(0, 6, rows)] + rng.normal(size=(rows, 12)) * spread
    labels = np.where(rng.random(rows) < 0.4, 0, rng.integers(0, 4, rows))
    vectors[5:9] = vectors[4]  # repeated vectors
    return [(i, int(label), v.tolist()) for i, (label, v) in enumerate(zip(labels, vectors.round(3), strict=True))]


@pytest.mark.parametrize(("spread", "scale"), [(0.05, 1), (1.0, 1), (0.3, 1e5)])
def test_equals_search_over_all_pairs(spark, spread, scale):
    rows = [(i, label, [x * scale for x in v]) for i, label, v in _clusters(3, 700, spread)]
    df = spark.createDataFrame(rows, SCHEMA)
    found = negatives.hard_negatives(negatives.integer_vectors(df), F.col("vec_id") % 10 == 0, stripe_rows=300)
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got)) and set(got) == _expected(rows, 10)


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, 1, [1.0, 0.5]), (1, 1, [1.0, 0.25]), (2, 2, [1.0]), (3, 2, []), (4, None, [1.0, 0.5]), (5, 2, None), (6, 2, [1.0, None]),
            (7, 2, [nan, 1.0]), (8, 2, [inf, 1.0]), (None, 2, [1.0, 0.5]), (9, 2, [1.0, 0.0]), (10, 3, [0.0, 0.0]), (20, 1, [-1.0, 0.0])]
    df = spark.createDataFrame([(*r, 5) for r in rows], SCHEMA + ", score int")
    got = {tuple(r) for r in negatives.hard_negatives(negatives.integer_vectors(df), F.col("vec_id") % 10 == 0).collect()}
    assert got == _expected(rows, 10) and got
    none = negatives.integer_vectors(spark.createDataFrame([], SCHEMA))
    assert negatives.hard_negatives(none, F.col("vec_id") % 10 == 0).count() == 0


def test_clustered_rows_are_mostly_left_out(spark):
    """Bounds hold for every pair, and rule out most blocks when directions differ."""
    rows = _clusters(5, 3000, 0.02)
    vectors = negatives.integer_vectors(spark.createDataFrame(rows, SCHEMA)).cache()
    references = negatives.reference_directions(vectors)
    batches = vectors.coalesce(1).toArrow().to_batches()
    table = negatives.pa.Table.from_batches(negatives._with_angles(batches, references))
    ends = negatives.pa.array([[0]] * len(table), negatives.pa.list_(negatives.pa.int64()))
    table = table.append_column("lows", ends).append_column("highs", ends).sort_by([("cell", "ascending")])
    stripe = negatives._Stripe(table.to_batches(), references.shape[1])
    lowest, highest = stripe.bounds(stripe)
    scores = stripe.vectors @ stripe.vectors.T
    least, most = (fold.reduceat(scores, stripe.starts, axis=1) for fold in (np.minimum, np.maximum))
    assert (lowest <= least).all() and (most <= highest).all()
    best = np.sort(scores, axis=1)[:, -6, None]
    assert (highest < best).mean() > 0.5
