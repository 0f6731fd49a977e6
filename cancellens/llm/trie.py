"""Prefix trie of conversations: which opening turns are shared, and what sharing them saves.

A node is a distinct sequence of first turns; the root is the empty one.  Every turn becomes a
128-bit id of its role and text.  Conversations are dealt into shards by ranges of their id
sequences, so a shard holds neighbouring branches of the trie.  A shard writes its sequences
as a padded matrix, sorts it, and marks where a column first differs from the row above: these
marks, accumulated from left to right, are the node starts of each depth, and all figures of a
depth are sums between them.

Only nodes on the paths of a shard's first and last sequence can go on in other shards.  Their
figures are added up by node and rolled up once more; there are at most two such paths a shard.

Turns are put in the order of their number, NULL first; equal numbers follow their ids.  NULL
roles and texts count as empty, NULL conversation ids take no part, and repeated rows are
turns of their own.  Without conversations there is no node, not even the root.  A conversation's ids
(24 bytes a turn) have to fit into a task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cancellens.llm.storage import stored

#: Turns that one shard sorts at a time, and columns of its matrix.
SHARD_TURNS = 200_000
MATRIX_COLUMNS = 16

NODE_COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
NO_ENDS = hashlib.sha256(b"").hexdigest()

# A node, or one shard's part of a node that other shards may hold too (``node`` is then its key).
# ``parent`` is the key of such a parent; ``ends`` lists the conversations that end here.
PART_SCHEMA = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
    "ends_sha256 string, node binary, parent binary, size long, ends string, shard int"
)
_ARROW = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary(), "int": pa.int32()}
_PART_ARROW = pa.schema([(name, _ARROW[kind]) for name, kind in (field.split() for field in PART_SCHEMA.split(", "))])


def sequences(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, turns) with each turn's id and UTF-8 length, for ``turns`` (conv_id, turn, role, text).

    ``conversations`` (conv_id) may name further ones that have no turn.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct("turn", F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), role, text).alias("b"), F.octet_length(text).alias("size"))
    rows = turns.where(F.col("conv_id").isNotNull()).select("conv_id", turn.alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.where(F.col("conv_id").isNotNull()).select("conv_id"), allowMissingColumns=True)
    ordered = F.sort_array(F.collect_list("turn"))  # leaves out the missing turn of a further conversation
    return rows.groupBy("conv_id").agg(F.transform(ordered, lambda t: F.struct(t["a"], t["b"], t["size"])).alias("turns"))


class _Level:
    """The nodes of one depth in a shard, in sorted order."""

    def __init__(self, depth: int, starts, convs, parent, size, ended):
        self.depth, self.parent, self.size = depth, parent, size
        self.count = np.diff(np.append(starts, len(convs)))
        self.conv = np.minimum.reduceat(convs, starts)
        self.ended = np.add.reduceat(ended.astype(np.int64), starts)
        self._ending, self._before = convs[ended], np.cumsum(self.ended) - self.ended

    def ends(self, node: int) -> str:
        """Ids of the conversations that end in ``node``, ascending: equal sequences sort by id."""
        first = self._before[node]
        return ",".join(map(str, self._ending[first : first + self.ended[node]].tolist()))


def _turn_codes(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Numbers from 1 for distinct (a, b), in their order."""
    order = np.lexsort((b, a))
    codes = np.empty(len(a), np.int64)
    new = np.ones(len(a), bool)
    new[1:] = (a[order][1:] != a[order][:-1]) | (b[order][1:] != b[order][:-1])
    codes[order] = np.cumsum(new)
    return codes


def shard_levels(convs: np.ndarray, lengths: np.ndarray, codes: np.ndarray, sizes: np.ndarray) -> tuple[list[_Level], int, int]:
    """All nodes of the given sequences by depth, and the rows of the first and last sequence."""
    first_turn = np.cumsum(lengths) - lengths
    rows = np.argsort(convs, kind="stable")
    levels = [_Level(0, np.zeros(1, np.int64), convs[rows], np.zeros(1, np.int64), np.zeros(1, np.int64), lengths[rows] == 0)]
    node = np.zeros(len(rows), np.int64)  # of each row at the depth before
    outer = [rows[0], rows[-1]]
    for start in range(0, int(lengths.max(initial=0)), MATRIX_COLUMNS):
        # The outer sequences' nodes so far; of those that go on from there, some may lie further out.
        outer_nodes = [node[rows == row][0] if lengths[row] >= start else -1 for row in outer]
        going_on = lengths[rows] > start
        rows, node = rows[going_on], node[going_on]
        width = min(MATRIX_COLUMNS, int(lengths[rows].max()) - start)
        places = start + np.arange(width)
        inside = places < lengths[rows][:, None]
        matrix = np.zeros(inside.shape, np.int64)  # padded with 0, which sorts first
        matrix[inside] = codes[(first_turn[rows][:, None] + places)[inside]]
        order = np.lexsort((convs[rows], *matrix.T[::-1], node))
        rows, node, matrix = rows[order], node[order], matrix[order]
        for side, same in ((0, node == outer_nodes[0]), (-1, node == outer_nodes[-1])):
            if same.any():
                outer[side] = rows[same][side]
        differs = np.ones(matrix.shape, bool)
        differs[1:] = matrix[1:] != matrix[:-1]
        differs[1:, 0] |= node[1:] != node[:-1]
        differs = np.logical_or.accumulate(differs, axis=1)
        for column in range(width):
            there = np.flatnonzero(matrix[:, column])
            if not len(there):
                break
            new, depth = differs[there, column], start + column + 1
            starts = np.flatnonzero(new)
            heads = there[starts]
            levels.append(
                _Level(depth, starts, convs[rows[there]], node[heads], sizes[first_turn[rows[heads]] + depth - 1], lengths[rows[there]] == depth)
            )
            node[there] = np.cumsum(new) - 1
    return levels, *outer


def _path_keys(a: np.ndarray, b: np.ndarray) -> list[bytes]:
    """A key for each node on the path of one sequence, the root's first."""
    keys = [hashlib.blake2b(b"root", digest_size=16).digest()]
    for turn in np.stack([a, b], axis=1).astype("<i8"):
        keys.append(hashlib.blake2b(keys[-1] + turn.tobytes(), digest_size=16).digest())
    return keys


def _roll_up(count, size, parent_of, own_children, leaves, saved, levels: list[np.ndarray], shared: np.ndarray) -> None:
    """Add every node's figures to its parent's, deepest first; ``shared`` nodes are left to a later sum."""
    for nodes in reversed(levels):
        whole = nodes[~shared[nodes]]
        leaves[whole] += own_children[whole] == 0
        saved[whole] += (count[whole] - 1) * size[whole]
        below = whole[parent_of[whole] >= 0]
        for figures, added in ((own_children, 1), (leaves, leaves[below]), (saved, saved[below])):
            np.add.at(figures, parent_of[below], added)


def _shard_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of one shard; those on its first and last path as parts."""
    table = pa.Table.from_batches(list(batches), _SEQUENCE_ARROW)
    if not table.num_rows:
        return
    convs = table["conv_id"].to_numpy()
    turns = table["turns"].combine_chunks()
    lengths = pc.list_value_length(turns).to_numpy().astype(np.int64)
    a, b, sizes = (turns.flatten().field(i).to_numpy().astype(np.int64) for i in range(3))
    levels, first, last = shard_levels(convs, lengths, _turn_codes(a, b), sizes)

    base = np.cumsum([0, *(len(level.conv) for level in levels)])
    numbers = [np.arange(base[i], base[i + 1]) for i in range(len(levels))]
    parent = np.concatenate([np.full(1, -1), *(level.parent + base[i] for i, level in enumerate(levels[1:]))]).astype(np.int64)
    conv, count, size = (np.concatenate([getattr(level, name) for level in levels]) for name in ("conv", "count", "size"))
    keys: dict[int, bytes] = {}
    offset = np.cumsum(lengths) - lengths
    for row, side in ((first, 0), (last, -1)):
        turn = slice(offset[row], offset[row] + lengths[row])
        keys.update((int(numbers[depth][side]), key) for depth, key in enumerate(_path_keys(a[turn], b[turn])))
    shared = np.zeros(len(conv), bool)
    shared[list(keys)] = True
    children, leaves, saved = (np.zeros(len(conv), np.int64) for _ in range(3))
    _roll_up(count, size, parent, children, leaves, saved, numbers, shared)

    digests, lists = [NO_ENDS] * len(conv), [None] * len(conv)
    for level, number in zip(levels, numbers, strict=True):
        for node in np.flatnonzero(level.ended):
            ended = level.ends(node)
            if shared[number[node]]:
                lists[number[node]] = ended
            else:
                digests[number[node]] = hashlib.sha256(ended.encode()).hexdigest()
    depth = np.repeat([level.depth for level in levels], np.diff(base))
    columns = [
        conv, depth, pa.array(conv[parent], mask=parent < 0), count, children, leaves, saved, digests,
        [keys.get(i) for i in range(len(conv))], [keys.get(p) for p in parent.tolist()], size, lists,
        np.full(len(conv), TaskContext.get().partitionId(), np.int32),
    ]
    arrays = [pa.array(column, field.type) if not isinstance(column, pa.Array) else column for column, field in zip(columns, _PART_ARROW, strict=True)]
    yield from pa.Table.from_arrays(arrays, schema=_PART_ARROW).to_batches(max_chunksize=10_000)


_SEQUENCE_ARROW = pa.schema(
    [("conv_id", pa.int64()), ("turns", pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64()), ("size", pa.int32())])))]
)


def _roll_up_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Final figures of the nodes that shards share: at most two paths of each shard."""
    batches = list(batches)
    if not batches:
        return
    table = pa.Table.from_batches(batches).sort_by("depth")
    keys = table["node"].to_pylist()
    place = {key: i for i, key in enumerate(keys)}
    parent = np.array([place.get(key, -1) for key in table["parent"].to_pylist()], np.int64)
    depth, conv, count, size = (table[name].to_numpy() for name in ("depth", "conv_id", "n_convs", "size"))
    children, leaves, saved = (table[name].to_numpy().copy() for name in ("n_children", "n_leaves", "saved_tokens"))
    levels = np.split(np.arange(len(depth)), np.flatnonzero(np.diff(depth)) + 1)
    _roll_up(count, size, parent, children, leaves, saved, levels, np.zeros(len(depth), bool))
    yield pa.record_batch(
        [pa.array(keys, pa.binary()), pa.array(conv), pa.array(depth), pa.array(conv[parent], mask=parent < 0), pa.array(count),
         pa.array(children), pa.array(leaves), pa.array(saved)],
        names=["node", *NODE_COLUMNS[:-1]],
    )


def _ends_digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest per node over its lists of ids, which arrive in order; no list is kept."""
    node, digest = None, None

    def finished() -> pa.RecordBatch:
        return pa.record_batch([pa.array([node], pa.binary()), pa.array([digest.hexdigest()])], names=["node", "ends_sha256"])

    for batch in batches:
        for key, ended in zip(batch["node"].to_pylist(), batch["ends"], strict=True):
            if key != node:
                if node is not None:
                    yield finished()
                node, digest = key, hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(ended.as_py().encode())
    if node is not None:
        yield finished()


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row per node of the prefix trie of ``turns`` (conv_id, turn, role, text).

    A node is named by its smallest member ``conv_id`` and its ``depth``; members are the
    conversations that begin with it.  ``n_leaves`` counts the childless nodes of its subtree
    and ``saved_tokens`` the UTF-8 bytes that storing each shared turn there once would save.
    ``ends_sha256`` is the digest of the ascending ids of members that end here.
    """
    known = stored(sequences(turns, conversations), "conversation-turns")
    spark = known.sparkSession
    total = known.agg(F.sum(F.size("turns") + 1)).first()[0] or 0
    shards = max(-(-total // shard_turns), min(spark.sparkContext.defaultParallelism, -(-total // 1000)), 1)
    parts = stored(known.repartitionByRange(shards, "turns", "conv_id").mapInArrow(_shard_parts, PART_SCHEMA), "trie-parts")

    sums = [F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    shared = (
        parts.where(F.col("node").isNotNull())
        .groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("parent").alias("parent"), F.max("size").alias("size"), *sums)
        .repartition(1)
        .mapInArrow(_roll_up_shared, "node binary, " + ", ".join(f"{name} long" for name in NODE_COLUMNS[:-1]))
    )
    shared = stored(shared, "trie-shared-nodes")
    digests = (
        parts.where(F.col("ends").isNotNull()).select("node", "shard", "ends")
        .repartition("node").sortWithinPartitions("node", "shard")
        .mapInArrow(_ends_digest, "node binary, ends_sha256 string")
    )
    whole = parts.where(F.col("node").isNull())
    named = shared.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_name"))
    return (
        whole.where(F.col("parent").isNull()).select(*NODE_COLUMNS)
        .unionByName(whole.join(named, "parent").withColumn("parent_conv_id", F.col("parent_name")).select(*NODE_COLUMNS))
        .unionByName(
            shared.join(digests, "node", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(NO_ENDS))).select(*NODE_COLUMNS)
        )
    )
