"""Mixing sources: targets by hand, routing against a full search, and whole mixes."""

from __future__ import annotations

import itertools
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from cancellens.llm import mixing


def test_targets_stop_at_twice_the_source():
    assert mixing.capped_targets([100, 100, 100], [1, 1, 1], 450) == [150, 150, 150]
    # 5:2:1 of 450 exceeds 200 for the first; the rest is shared 2:1, and exceeds nothing.
    assert mixing.capped_targets([100, 100, 100], [5, 2, 1], 450) == pytest.approx([200, 500 / 3, 250 / 3])
    assert mixing.capped_targets([0, 10], [5, 1], 15) == [0, 15]
    assert mixing.capped_targets([], [], 0) == []


def _least_repeats(sizes, belongs, quotas, most_uses) -> tuple[int, int]:
    """Most words routed, and with them the least words used again, by trying every mix."""
    best = (0, 0)
    ranges = [range(size * most_uses + 1) if b else range(1) for size, row in zip(sizes, belongs, strict=True) for b in row]
    for given in itertools.product(*ranges):
        flow = np.reshape(given, belongs.shape)
        used = flow.sum(axis=1)
        if (used <= np.array(sizes) * most_uses).all() and (flow.sum(axis=0) <= quotas).all():
            best = max(best, (int(used.sum()), -int(np.maximum(used - sizes, 0).sum())))
    return best


def test_routing_repeats_as_little_as_possible():
    rng = random.Random(4)
    for _ in range(25):
        belongs = np.array([[1, 0], [0, 1], [1, 1]], bool)
        sizes, quotas = [rng.randrange(4) for _ in range(3)], [rng.randrange(7) for _ in range(2)]
        flow = mixing.route_words(sizes, belongs, quotas)
        used = flow.sum(axis=1)
        assert not flow[~belongs].any() and (flow >= 0).all() and (flow.sum(axis=0) <= quotas).all()
        assert (int(used.sum()), -int(np.maximum(used - sizes, 0).sum())) == _least_repeats(sizes, belongs, quotas, 2)


def test_overlapping_sources_reach_their_targets(spark):
    rng = random.Random(9)
    # Made up: a third of all documents belong to one source, some to two, and sizes differ widely.
    kinds = [["big"], ["big"], ["a"], ["b"], ["a", "b"], ["b", "a", "a"], [None]]
    rows = [(i, int(rng.paretovariate(1) * 20) % 5000, rng.choice(kinds)) for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, size long, sources array<string>")
    mixed = mixing.mix(docs, lambda names: [3 if name == "a" else 1 for name in names], share=1.2)
    found = {r.doc_id: r for r in mixed.collect()}
    assert found.keys() == {r[0] for r in rows}
    taken, quota, size = defaultdict(int), {}, sum(r[1] for r in rows)
    for r in found.values():
        assert r.taken in (0, r.size, 2 * r.size)
        taken[tuple(r.sources)] += r.taken
        quota.update(zip(r.sources, (g.target for g in r.goals), strict=True))
    assert sorted(quota, key=str) == [None, "a", "b", "big"] and sum(quota.values()) == pytest.approx(1.2 * size)
    assert taken[("big",)] == pytest.approx(quota["big"], abs=5) and taken[(None,)] == pytest.approx(quota[None], abs=5)
    assert taken[("a",)] + taken[("b",)] + taken[("a", "b")] == pytest.approx(quota["a"] + quota["b"], abs=15)
    again = mixing.mix(docs.repartition(7), lambda names: [3 if name == "a" else 1 for name in names], share=1.2)
    assert {r.doc_id: r.taken for r in again.collect()} == {i: r.taken for i, r in found.items()}


def test_odd_documents(spark, tmp_path):
    texts = [None, "", " \t", "one", "two\x00words here", "a b  ", "long " * 200_000]
    rows = [(i, text, source, 1) for i, text in enumerate(texts) for source in ("s", None)]
    spark.createDataFrame(rows, "doc_id long, text string, source string, size int").write.parquet(f"{tmp_path}/documents.parquet")
    got = mixing.mixed_documents(spark, str(tmp_path))
    assert sorted(r.size for r in got.collect()) == sorted(2 * [0, 0, 0, 1, 2, 2, 200_000])
    assert got.agg(F.max(F.col("taken") - 2 * F.col("size"))).first()[0] <= 0
    none = spark.createDataFrame([], "doc_id long, size long, sources array<string>")
    assert mixing.mix(none, lambda names: [], share=1.5).count() == 0
