"""Mix documents of overlapping sources so that each source gives its target number of words.

A document may belong to several sources.  Documents with the same membership are alike for
the mix, so only one total per membership reaches the driver, where a small flow problem is
solved: words flow from memberships to the sources that they belong to, up to each source's
quota.  Repeating costs more with every repeat, so a membership is used again only when its
sources cannot be filled from words used less often.

Each membership's share is then turned into documents: whole passes over all of its documents,
and one pass over a seeded selection.  A hash deals the documents into parts of a few thousand;
the selection takes whole parts until the share runs out inside one, and of that part the
documents that fill what is left most closely.

NULL texts are empty and have size 0; such documents are never taken.  NULL is a source of its
own, sorted last.  Repeated rows count each.  Reruns with the same seed agree.
"""

from __future__ import annotations

from collections import deque

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cancellens.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
MOST_USES = 2
#: Documents in each part that a membership is dealt into by hash, to find where its selection ends.
PART_DOCUMENTS = 2000
#: Random orders in which the last part's documents are tried.
ORDERS = 16


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 when it is NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def capped_targets(sizes: list[int], weights: list[float], total: float, most_uses: int = MOST_USES) -> list[float]:
    """Share ``total`` by weight; what exceeds ``most_uses`` times a source's size is shared again."""
    targets, open_sources = [0.0] * len(sizes), set(range(len(sizes)))
    while open_sources:
        weight = sum(weights[s] for s in sorted(open_sources))
        full = {s for s in open_sources if total * weights[s] > most_uses * sizes[s] * weight}
        for s in full or open_sources:
            targets[s] = float(most_uses * sizes[s]) if full else total * weights[s] / weight
        total -= sum(targets[s] for s in sorted(full))
        open_sources = open_sources - full if full else set()
    return targets


def _way(spare: np.ndarray, flow: np.ndarray, belongs: np.ndarray, wanting: np.ndarray) -> list[tuple[int, int]] | None:
    """Shortest way from spare words to a wanting source, as (membership, source) pairs.

    After the first pair, each membership gives up words to the source before and serves the next.
    """
    came_from: dict[int, tuple[int, int] | None] = {int(m): None for m in np.flatnonzero(spare)}
    line, seen = deque(came_from), set()
    while line:
        member = line.popleft()
        for source in np.flatnonzero(belongs[member]):
            if source in seen:
                continue
            seen.add(source)
            if wanting[source]:
                way = [(member, int(source))]
                while came_from[way[0][0]] is not None:
                    way.insert(0, came_from[way[0][0]])
                return way
            for other in np.flatnonzero(flow[:, source]):
                if int(other) not in came_from:
                    came_from[int(other)] = (member, int(source))
                    line.append(int(other))
    return None


def route_words(sizes: list[int], belongs: np.ndarray, quotas: list[int], most_uses: int = MOST_USES) -> np.ndarray:
    """Words that each membership gives to each source, at the least cost of repeats.

    Every further use of the same words costs more than the one before.  Uses are therefore
    added one round at a time: later ways never take words back from a membership, only move
    them to another source, so no round can replace a dearer use by a cheaper one.
    """
    flow = np.zeros(belongs.shape, np.int64)
    wanting = np.array(quotas, np.int64)
    for _ in range(most_uses):
        spare = np.array(sizes, np.int64)
        while (way := _way(spare, flow, belongs, wanting)) is not None:
            moved = [flow[after[0], before[1]] for before, after in zip(way, way[1:], strict=False)]
            words = min(spare[way[0][0]], wanting[way[-1][1]], *moved)
            spare[way[0][0]] -= words
            wanting[way[-1][1]] -= words
            for member, source in way:
                flow[member, source] += words
            for before, after in zip(way, way[1:], strict=False):
                flow[after[0], before[1]] -= words
    return flow


def _fill(docs: pd.DataFrame) -> pd.DataFrame:
    """Documents whose sizes add up to nearly ``room``: those that still fit, in the best of a few random orders."""
    docs = docs[docs["size"] > 0].sort_values(["draw", "row"])
    room, best, best_off = int(docs["room"].max()) if len(docs) else 0, [], None
    sizes = docs["size"].tolist()
    for order in range(ORDERS):
        places = np.random.default_rng(order).permutation(len(sizes)).tolist()
        left, chosen = room, []
        for place in places:
            if sizes[place] <= left:
                left -= sizes[place]
                chosen.append(place)
        # One document too many may come nearer than none.
        over = min(set(places) - set(chosen), key=lambda place: (sizes[place], place), default=None)
        if over is not None and sizes[over] - left < left:
            left = sizes[over] - left
            chosen.append(over)
        if best_off is None or left < best_off:
            best, best_off = chosen, left
    return docs.iloc[best][["row"]]


def _selected(docs: DataFrame) -> DataFrame:
    """The ``row`` of documents of each membership whose sizes add up to nearly its ``rest``.

    ``docs`` has ``member``, ``rest``, ``parts``, ``size``, ``draw`` and ``row``, which is unique.
    """
    docs = docs.withColumn("part", F.pmod("draw", "parts"))
    before = Window.partitionBy("member").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = docs.groupBy("member", "part").agg(F.sum("size").alias("words"), F.max("rest").alias("rest"))
    parts = parts.withColumn("before", F.coalesce(F.sum("words").over(before), F.lit(0)))
    # Parts before the one in which the rest runs out are taken whole.
    last = parts.where((F.col("before") <= F.col("rest")) & (F.col("before") + F.col("words") > F.col("rest")))
    placed = docs.join(last.select("member", F.col("part").alias("last"), (F.col("rest") - F.col("before")).alias("room")), "member")
    ending = placed.where(F.col("part") == F.col("last")).select("member", "row", "size", "draw", "room")
    return placed.where(F.col("part") < F.col("last")).select("row").unionByName(ending.groupBy("member").applyInPandas(_fill, "row long"))


def mix(docs: DataFrame, weights, share: float, most_uses: int = MOST_USES, seed: int = 0) -> DataFrame:
    """Words that the mix takes of each document of ``docs`` (doc_id, size, sources).

    ``sources`` is an array of names.  ``weights`` is a function from the sorted list of all
    sources to their weights; together they get ``share`` times all words.  Returns doc_id,
    size, sources and ``taken``, and per source, in the array ``goals``, its ``source_size`` and
    ``target``.  The number of distinct memberships has to fit into the driver.
    """
    spark = docs.sparkSession
    draw = F.xxhash64(F.lit(seed), "doc_id")
    sources = F.array_sort(F.array_distinct("sources"))
    docs = stored(docs.select("doc_id", "size", sources.alias("sources"), draw.alias("draw"), F.monotonically_increasing_id().alias("row")), "sized-documents")
    totals = docs.groupBy("sources").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("docs")).collect()
    totals.sort(key=lambda r: [(s is None, s or "") for s in r["sources"]])
    names = sorted({s for r in totals for s in r["sources"]}, key=lambda s: (s is None, s or ""))
    belongs = np.array([[s in r["sources"] for s in names] for r in totals], bool).reshape(len(totals), len(names))
    sizes = [r["size"] for r in totals]
    source_sizes = [sum(size for size, member in zip(sizes, column, strict=True) if member) for column in belongs.T]
    targets = capped_targets(source_sizes, list(weights(names)), share * sum(sizes), most_uses)
    given = route_words(sizes, belongs, [round(t) for t in targets], most_uses).sum(axis=1)

    shares = [
        (r["sources"], number, -(-r["docs"] // PART_DOCUMENTS), int(words) // max(size, 1), int(words) % max(size, 1),
         [(source_sizes[i], targets[i]) for i, name in enumerate(names) if name in r["sources"]])
        for number, (r, size, words) in enumerate(zip(totals, sizes, given, strict=True))
    ]
    schema = "members array<string>, member int, parts long, uses long, rest long, goals array<struct<source_size: long, target: double>>"
    shares = spark.createDataFrame(shares, schema)
    docs = docs.join(shares, F.col("sources") == F.col("members")).drop("members")
    again = _selected(docs.select("member", "parts", "rest", "size", "draw", "row")).withColumn("again", F.lit(1))
    uses = F.col("uses") + F.coalesce("again", F.lit(0))
    return docs.join(again, "row", "left").select("doc_id", "size", "sources", "goals", (F.col("size") * uses).alias("taken"))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Mix all documents under ``root`` to one and a half times their words.

    Sources weigh 5, 2 and 1 in turn, and none is used more than twice.
    """
    docs = spark.read.parquet(f"{root}/documents.parquet")
    sized = docs.select("doc_id", word_count(F.col("text")).alias("size"), F.array("source").alias("sources"))
    mixed = mix(sized, lambda names: [(5, 2, 1)[i % 3] for i in range(len(names))], share=1.5)
    return mixed.select("doc_id", "size", F.col("goals")[0]["source_size"].alias("source_size"), F.col("goals")[0]["target"].alias("target"), "taken")
