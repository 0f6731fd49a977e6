"""The superstore tier seed, and the canceled orders that its channels referred."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cancellens.plans.orders import canceled_orders_cte, cancellations
from cancellens.plans.report import reported_orders
from cancellens.sources.seeds import load_seed
from cancellens.sources.tables import read_table


def seed_referrals(seed: DataFrame, orders: DataFrame, leads: DataFrame) -> DataFrame:
    """Canceled orders and their total that each row of ``seed`` (hash, category) referred.

    ``orders`` holds the reported canceled orders once each.  ``conflicting`` marks a hash that
    the seed puts into several categories; each of its rows shows the same orders.  Channels
    that referred nothing stay, with 0 orders and a NULL total.
    """
    seed = seed.distinct()
    categories = seed.groupBy("hash").agg((F.count(F.lit(1)) > 1).alias("conflicting"))
    referred = leads.join(categories.select(F.col("hash").alias("source_hash")), "source_hash", "left_semi")
    totals = (
        referred.select("source_hash", "order_number").distinct()
        .join(orders.select("order_number", "total_amount"), "order_number")
        .groupBy(F.col("source_hash").alias("hash"))
        .agg(F.count(F.lit(1)).alias("canceled_orders"), F.sum("total_amount").alias("canceled_total"))
    )
    return (
        seed.join(categories, "hash")
        .join(totals, "hash", "left")
        .select("hash", "category", "conflicting", F.coalesce("canceled_orders", F.lit(0)).alias("canceled_orders"), "canceled_total")
    )


def tier_seed_referrals(spark: SparkSession, root: str, seed_file: str, target: str) -> DataFrame:
    """Load the tier seed from ``seed_file`` into ``target``; return what its channels referred."""
    orders = reported_orders(cancellations(spark, root), read_table(spark, root, "sellers"), read_table(spark, root, "order_items"))
    return seed_referrals(load_seed(spark, seed_file, target), orders, read_table(spark, root, "leads"))


# ---- reference SQL (DuckDB) ---------------------------------------------------
# The tiers of the channels table stand for the seed.

TIER_SEED_REFERRALS_SQL = "WITH " + canceled_orders_cte() + """,
reported AS (
    SELECT order_number, total_amount FROM canceled_orders c
    WHERE c.order_number IN (SELECT order_number FROM order_items WHERE id IS NOT NULL)
      AND c.customer_id IN (SELECT id FROM sellers WHERE is_test_account = 0)
),
seed AS (SELECT DISTINCT hash, tier AS category FROM channels WHERE tier IS NOT NULL),
referred AS (SELECT DISTINCT source_hash AS hash, order_number FROM leads)
SELECT s.hash, s.category, (SELECT count(*) FROM seed o WHERE o.hash = s.hash) > 1 AS conflicting,
       count(o.order_number) AS canceled_orders, sum(o.total_amount) AS canceled_total
FROM seed s LEFT JOIN referred r ON r.hash = s.hash LEFT JOIN reported o ON o.order_number = r.order_number
GROUP BY s.hash, s.category"""
