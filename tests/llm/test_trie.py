"""The conversation trie against plain recomputation, dealt into shards of every size."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from cancellens.llm import trie

SCHEMA = "conv_id long, turn int, role string, text string"


def _expected(rows, alone=()) -> set[tuple]:
    """All nodes, recomputed one conversation at a time."""
    turns = defaultdict(list, {c: [] for c in alone})
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            turns[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    members = defaultdict(list)
    for conv_id, own in turns.items():
        said = tuple(t[2:] for t in sorted(own))
        for depth in range(len(said) + 1):
            members[said[:depth]].append((conv_id, depth == len(said)))
    children, leaves, saved, nodes = defaultdict(int), defaultdict(int), defaultdict(int), set()
    for node in sorted(members, key=len, reverse=True):
        ids = [c for c, _ in members[node]]
        leaves[node] += not children[node]
        saved[node] += (len(ids) - 1) * len(node[-1][1].encode()) if node else 0
        above = None
        if node:
            above = min(c for c, _ in members[node[:-1]])
            children[node[:-1]] += 1
            leaves[node[:-1]] += leaves[node]
            saved[node[:-1]] += saved[node]
        ends = ",".join(str(c) for c in sorted(c for c, last in members[node] if last))
        nodes.add((min(ids), len(node), above, len(ids), children[node], leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return nodes


def _found(df) -> set[tuple]:
    rows = [tuple(r) for r in df.select(*trie.NODE_COLUMNS).collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def _talks(seed: int) -> list[tuple]:
    # Made-up chats of few different turns, some longer than a matrix, a third of them copies.
    rng, rows = random.Random(seed), []
    common = [rng.choice("ab") for _ in range(40)]
    for conv_id in range(150):
        said = common[: rng.choice([0, 1, 3, 16, 17, 33, 40])] + [rng.choice("abc") for _ in range(rng.choice([0, 1, 2, 20]))]
        if conv_id % 3 == 0:
            said = common[:35]
        rows += [(conv_id, turn, "user" if turn % 2 else "assistant", text * 2) for turn, text in enumerate(said)]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("shard_turns", [40, 700, 10**6])
def test_trie_equals_recomputation(spark, shard_turns):
    rows = _talks(shard_turns)
    talks = spark.createDataFrame(rows, SCHEMA)
    everyone = spark.range(155).withColumnRenamed("id", "conv_id")
    assert _found(trie.conversation_trie(talks, everyone, shard_turns)) == _expected(rows, range(155))


def test_odd_turns(spark):
    rows = [(1, None, None, "ü"), (1, 1, "user", None), (1, 1, "user", None), (2, None, "", "ü"), (2, 5, "user", ""), (None, 0, "user", "x"),
            (3, 0, "us", "er"), (4, 0, "user", ""), (5, 0, "user", "long " * 100_000)]
    clashing = spark.createDataFrame([(*r, 7, "x") for r in rows], SCHEMA + ", node int, size string")
    assert _found(trie.conversation_trie(clashing)) == _expected(rows)
    assert trie.conversation_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_long_conversation(spark):
    turns = spark.range(20_000).selectExpr("id % 2 AS conv_id", "int(id) AS turn", "'user' AS role", "string(int(id / 2) % 7) AS text")
    nodes = trie.conversation_trie(turns)
    assert nodes.count() == 10_001
    top = nodes.where("depth = 0").first()
    assert (top.n_convs, top.n_children, top.n_leaves, top.saved_tokens) == (2, 1, 1, 10_000)
