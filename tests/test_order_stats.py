"""Distributed ranking, exact percentiles, exact-size samples and estimates."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F

from cancellens.operators.order_stats import dense_rank_within, exact_percentiles, rank_within_groups, sample_exact
from cancellens.plans import estimates, metrics


def _data(spark, n=5000, seed=1):
    rng = random.Random(seed)
    # One group holds most rows; NULL is a group of its own; values repeat.
    rows = [(("hot" if rng.random() < 0.7 else rng.choice(["a", "b", None])), rng.randint(0, 300), i) for i in range(n)]
    return rows, spark.createDataFrame(rows, "g string, v int, id bigint")


def test_ranks_are_a_permutation_per_group(spark):
    rows, df = _data(spark)
    ranked = rank_within_groups(df, ["g"], [F.col("v").asc(), F.col("id").asc()], num_partitions=7).collect()
    by_group = {}
    for r in ranked:
        by_group.setdefault(r["g"], []).append((r["_rank"], r["v"], r["id"], r["_group_rows"]))
    for g, items in by_group.items():
        want = sorted((v, i) for gg, v, i in rows if gg == g)
        items.sort()
        assert [x[0] for x in items] == list(range(1, len(want) + 1))
        assert [(x[1], x[2]) for x in items] == want
        assert {x[3] for x in items} == {len(want)}


def test_exact_percentiles_match_numpy(spark):
    rows, df = _data(spark)
    got = {r["g"]: (r["p50"], r["p90"]) for r in exact_percentiles(df, ["g"], "v", {"p50": 0.5, "p90": 0.9}).collect()}
    for g in {r[0] for r in rows}:
        vals = np.array([v for gg, v, _ in rows if gg == g], dtype=float)
        assert math.isclose(got[g][0], float(np.percentile(vals, 50)), abs_tol=1e-9)
        assert math.isclose(got[g][1], float(np.percentile(vals, 90)), abs_tol=1e-9)


def test_dense_rank(spark):
    df = spark.createDataFrame([("x", 5), ("x", 5), ("x", 3), ("x", 9), (None, 1), (None, 2)], "g string, v int")
    got = sorted((r["g"] or "", r["v"], r["r"]) for r in dense_rank_within(df, ["g"], "v", name="r").collect())
    assert got == [("", 1, 2), ("", 2, 1), ("x", 3, 3), ("x", 5, 2), ("x", 5, 2), ("x", 9, 1)]


def test_sample_exact_sizes_and_membership(spark):
    rows, df = _data(spark)
    drawn = sample_exact(df, ["g"], "id", 0.01, seed=7).collect()
    sizes = {}
    for r in rows:
        sizes[r[0]] = sizes.get(r[0], 0) + 1
    counts = {}
    for r in drawn:
        counts[r["g"]] = counts.get(r["g"], 0) + 1
        assert r["_group_rows"] == sizes[r["g"]]
    assert counts == {g: math.ceil(n / 100) for g, n in sizes.items()}
    other = {r["id"] for r in sample_exact(df, ["g"], "id", 0.01, seed=8).collect()}
    assert other != {r["id"] for r in drawn}


def test_sampled_order_review_counts(spark, sf001):
    got = estimates.sampled_order_review(spark, sf001)
    sizes = {r["channel_product"]: r["stratum_orders"] for r in got.collect()}
    counts = {r["channel_product"]: r["count"] for r in got.groupBy("channel_product").count().collect()}
    assert counts == {k: math.ceil(n / 100) for k, n in sizes.items()}


def test_approx_distinct_parts_within_tolerance(spark, sf001):
    from cancellens.plans.attribution import _reported
    from cancellens.sources.tables import read_table

    approx = {r["customer_id"]: r["approx_parts"] for r in estimates.approx_distinct_parts_by_seller(spark, sf001).collect()}
    items = read_table(spark, sf001, "order_items").where(F.col("id").isNotNull() & F.col("product_id_stripped").isNotNull())
    exact = {r["customer_id"]: r["n"] for r in items.join(_reported(spark, sf001).select("order_number", "customer_id"), "order_number")
             .groupBy("customer_id").agg(F.count_distinct("product_id_stripped").alias("n")).collect()}
    assert set(approx) == set(exact)
    within = [abs(approx[k] - e) <= (1 if e < 20 else 0.05 * e) for k, e in exact.items()]
    assert sum(within) >= 0.95 * len(within)
    assert all(abs(approx[k] - e) <= max(2, 0.15 * e) for k, e in exact.items())


def test_approx_quantiles_within_rank_error(spark, sf001):
    exact = metrics._hours_by_product(spark, sf001).collect()
    groups = {}
    for r in exact:
        groups.setdefault(r["channel_product"], []).append(r["hours"])
    for r in metrics.approx_time_to_cancel_quantiles(spark, sf001).collect():
        values = sorted(groups[r["channel_product"]])
        n = len(values)
        assert r["orders"] == n
        for q, got in ((0.5, r["approx_p50_hours"]), (0.9, r["approx_p90_hours"])):
            target = math.ceil(q * n)
            slack = max(1, math.ceil(0.01 * n))
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and any(abs(k - target) <= slack for k in ranks)
