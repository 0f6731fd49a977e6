"""Purchase-order families: follow parent links to each order's root.

The links form a functional graph (every order has at most one parent: the
smallest parent number among its snapshots).  Walking it is an iterative join:
each step joins the still-walking orders with the link table, so the work per
step shrinks as walks finish, and the number of steps is the longest chain,
not the number of orders.  Cycles are found with Brent's method, which keeps
O(1) state per walk: a walk remembers one "mark" node and the step at which
it was set, doubling the interval each time; reaching the mark again proves a
cycle.  For a walk caught in a cycle the root is the cycle's smallest order
number, and the depth is the number of steps from the order to that number.

Each step's state is checkpointed to the shared folder, which cuts the
growing lineage of the loop and survives executor loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cancellens.plans.attribution import _reported
from cancellens.session import shared_dir
from cancellens.sources.tables import read_table


def parent_links(feed: DataFrame) -> DataFrame:
    """(order_number, parent, in_feed): one row per order number in the feed."""
    return feed.where(F.col("order_number").isNotNull()).groupBy("order_number").agg(
        F.min("parent_order_number").alias("parent")
    )


def _step(state: DataFrame, links: DataFrame, at: str) -> DataFrame:
    """Add ``next`` (the parent of column ``at``; NULL when the walk ends there)."""
    nxt = links.select(F.col("order_number").alias("_at"), F.col("parent").alias("_parent"))
    joined = state.join(nxt, F.col(at) == F.col("_at"), "left")
    ends = F.col("_at").isNull() | F.col("_parent").isNull() | (F.col("_parent") == F.col(at))
    return joined.withColumn("next", F.when(~ends, F.col("_parent"))).drop("_at", "_parent")


def _materialize(df: DataFrame) -> DataFrame:
    return df.checkpoint(eager=True)


def family_roots(starts: DataFrame, links: DataFrame) -> DataFrame:
    """Root, depth and whether the root is in the feed, for each start order."""
    spark = starts.sparkSession
    shared_dir(spark)
    links = _materialize(links)  # every step joins them
    known = links.select(F.col("order_number").alias("_known")).withColumn("_in", F.lit(True))

    # Phase 1: walk until a terminal node or a detected cycle.
    state = starts.select(
        F.col("order_number").alias("start"),
        F.col("order_number").alias("cur"),
        F.lit(0).alias("depth"),
        F.col("order_number").alias("mark"),
        F.lit(1).alias("power"),
        F.lit(0).alias("lam"),
    )
    done_chain = None
    in_cycle = None
    while True:
        state = _materialize(_step(state, links, "cur"))
        ended = state.where(F.col("next").isNull()).select("start", F.col("cur").alias("root"), "depth")
        done_chain = ended if done_chain is None else done_chain.unionByName(ended)
        moving = state.where(F.col("next").isNotNull()).select(
            "start", F.col("next").alias("cur"), (F.col("depth") + 1).alias("depth"), "mark", "power", (F.col("lam") + 1).alias("lam")
        )
        hit = F.col("cur") == F.col("mark")
        caught = moving.where(hit).select("start", F.col("cur").alias("on_cycle"))
        in_cycle = caught if in_cycle is None else in_cycle.unionByName(caught)
        reset = F.col("power") == F.col("lam")
        state = moving.where(~hit).select(
            "start",
            "cur",
            "depth",
            F.when(reset, F.col("cur")).otherwise(F.col("mark")).alias("mark"),
            F.when(reset, F.col("power") * 2).otherwise(F.col("power")).alias("power"),
            F.when(reset, F.lit(0)).otherwise(F.col("lam")).alias("lam"),
        )
        state = _materialize(state)
        if state.isEmpty():
            break

    # Phase 2: for walks on a cycle, go once around it to find its smallest number.
    around = _materialize(in_cycle.select("start", "on_cycle", F.col("on_cycle").alias("cur"), F.col("on_cycle").alias("low")))
    cycle_low = None
    while not around.isEmpty():
        stepped = _step(around, links, "cur").select(
            "start", "on_cycle", F.col("next").alias("cur"), F.least("low", "next").alias("low")
        )
        closed = stepped.where(F.col("cur") == F.col("on_cycle")).select("start", "low")
        cycle_low = closed if cycle_low is None else cycle_low.unionByName(closed)
        around = _materialize(stepped.where(F.col("cur") != F.col("on_cycle")))

    # Phase 3: walk again from the start to the smallest cycle number, counting steps.
    done_cycle = None
    if cycle_low is not None:
        walk = _materialize(cycle_low.select("start", "low", F.col("start").alias("cur"), F.lit(0).alias("depth")))
        while not walk.isEmpty():
            arrived = walk.where(F.col("cur") == F.col("low")).select("start", F.col("low").alias("root"), "depth")
            done_cycle = arrived if done_cycle is None else done_cycle.unionByName(arrived)
            walk = _step(walk.where(F.col("cur") != F.col("low")), links, "cur").select(
                "start", "low", F.col("next").alias("cur"), (F.col("depth") + 1).alias("depth")
            )
            walk = _materialize(walk)
    roots = done_chain if done_cycle is None else done_chain.unionByName(done_cycle)
    return roots.join(known, F.col("root") == F.col("_known"), "left").select(
        F.col("start").alias("order_number"),
        F.col("root").alias("root_order_number"),
        F.col("depth").cast("int").alias("depth"),
        F.coalesce(F.col("_in"), F.lit(False)).alias("root_in_feed"),
    )


def purchase_order_family_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Root order and chain depth of each reported canceled order."""
    links = parent_links(read_table(spark, root, "order_feed"))
    starts = _reported(spark, root).select("order_number")
    return family_roots(starts, links)
