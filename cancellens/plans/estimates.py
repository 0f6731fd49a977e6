"""Estimates and samples of canceled orders, with bounded memory per group."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cancellens.operators.order_stats import sample_exact
from cancellens.plans.attribution import _reported
from cancellens.plans.metrics import own_channel_products
from cancellens.sources.tables import read_table


def approx_distinct_parts_by_seller(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct part numbers among each seller's canceled items.

    HyperLogLog++ (``approx_count_distinct``) keeps a fixed-size sketch per
    seller (about 16k registers at 1% relative error) and merges the partial
    sketches of every task, so a seller with a third of all items costs the
    same memory as any other.
    """
    reported = _reported(spark, root).select("order_number", "customer_id")
    items = read_table(spark, root, "order_items").where(
        F.col("id").isNotNull() & F.col("product_id_stripped").isNotNull()
    ).select("order_number", "product_id_stripped")
    rows = items.join(reported, "order_number")
    return rows.groupBy("customer_id").agg(
        F.approx_count_distinct("product_id_stripped", rsd).cast("bigint").alias("approx_parts")
    )


def sampled_order_review(spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """A uniform random sample of ceil(fraction * n) canceled orders per own
    channel product (NULL is a stratum of its own)."""
    reported = _reported(spark, root)
    strata = own_channel_products(reported, read_table(spark, root, "channels"))
    drawn = sample_exact(strata, ["channel_product"], "order_number", fraction, seed)
    return drawn.select("channel_product", "order_number", F.col("_group_rows").alias("stratum_orders"))
