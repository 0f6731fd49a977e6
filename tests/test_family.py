"""Purchase-order families against a brute-force walk of made-up links."""

from __future__ import annotations

import random

from cancellens.plans import family


def brute_force(links: dict[int, int | None], start: int) -> tuple[int, int, bool]:
    path, seen = [start], {start: 0}
    cur = start
    while True:
        parent = links.get(cur) if cur in links else None
        if cur not in links or parent is None or parent == cur:
            return cur, len(path) - 1, cur in links
        if parent in seen:
            cycle = path[seen[parent]:]
            low = min(cycle)
            return low, path.index(low), True
        seen[parent] = len(path)
        path.append(parent)
        cur = parent


def _run(spark, links: dict[int, int | None]):
    link_df = spark.createDataFrame([(k, v) for k, v in links.items()], "order_number bigint, parent bigint")
    starts = spark.createDataFrame([(k,) for k in links], "order_number bigint")
    return {r["order_number"]: (r["root_order_number"], r["depth"], r["root_in_feed"])
            for r in family.family_roots(starts, link_df).collect()}


def test_chains_self_links_missing_parents_and_cycles(spark):
    links = {
        1: None, 2: 1, 3: 2,            # chain to a root
        4: 4, 5: 4,                     # self-link ends the walk
        6: 999,                         # parent never seen in the feed
        7: 8, 8: 7,                     # two-cycle
        10: 11, 11: 12, 12: 13, 13: 11,  # tail into a three-cycle
        20: 12,
    }
    got = _run(spark, links)
    assert got == {k: brute_force(links, k) for k in links}
    assert got[3] == (1, 2, True) and got[6] == (999, 1, False) and got[10] == (11, 1, True)


def test_random_functional_graphs(spark):
    rng = random.Random(3)
    links = {}
    for k in range(1, 200):
        r = rng.random()
        links[k] = None if r < 0.2 else (k if r < 0.3 else rng.randint(1, 260))
    got = _run(spark, links)
    assert got == {k: brute_force(links, k) for k in links}
