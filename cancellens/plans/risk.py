"""Cancellation risk at placement time.

Trains a gradient-boosted tree classifier on orders placed before a split
date and scores the orders placed on or after it.  The label is whether the
order is in the canceled-orders table.  Features use only what is known when
the order is placed:

* the order's first snapshot by ordinal: order type, currency, the source
  the order was placed through, the eight money amounts, whether it has a
  parent order;
* its own channel's product;
* its items: count, units, list value, distinct brands;
* its payment rows: method and discount shares;
* the seller's smoothed cancellation rate *among training orders only*
  (target encoding fitted on the training side, so no label leaks into
  scoring).

Later snapshots, statuses, reasons and comments are never used.  Everything is
a Spark aggregate or a ``pyspark.ml`` stage, so training is distributed.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cancellens.functions.columns import snapshot_ordinal
from cancellens.operators.dedup import first_per_key, nulls_last
from cancellens.plans.orders import cancellations
from cancellens.schemas import FEED_MONEY
from cancellens.session import shared_dir
from cancellens.sources.tables import read_table

SPLIT = datetime(2026, 5, 1)
CATEGORICAL = ["type", "order_currency", "order_initial_source", "channel_product", "payment_method"]


def order_features(spark: SparkSession, root: str) -> DataFrame:
    """One row per order with a placement time: label and placement-time features."""
    feed = read_table(spark, root, "order_feed").where(F.col("order_number").isNotNull())
    placed = feed.groupBy("order_number").agg(F.min("placed_ts").alias("placed")).where(F.col("placed").isNotNull())
    first = first_per_key(
        feed.withColumn("ordinal", snapshot_ordinal()),
        ["order_number"],
        [F.col("ordinal"), nulls_last("updated_ts")],
        ["customer_id", "type", "order_currency", "order_initial_source", "product_hash", "parent_order_number", *FEED_MONEY],
    )
    channels = read_table(spark, root, "channels").select(F.col("hash").alias("c_hash"), F.col("product").alias("channel_product"))
    product = (
        first.select("order_number", "product_hash")
        .join(channels, F.col("product_hash") == F.col("c_hash"))
        .groupBy(F.col("order_number").alias("p_on"))
        .agg(F.min("channel_product").alias("channel_product"))
    )
    items = (
        read_table(spark, root, "order_items")
        .where(F.col("order_number").isNotNull())
        .groupBy(F.col("order_number").alias("i_on"))
        .agg(
            F.count(F.lit(1)).alias("item_rows"),
            F.sum(F.coalesce(F.col("quantity"), F.lit(0))).alias("units"),
            F.sum(F.coalesce(F.col("price"), F.lit(0)) * F.coalesce(F.col("quantity"), F.lit(0))).cast("double").alias("item_value"),
            F.approx_count_distinct("brand").alias("brands"),
        )
    )
    payments = (
        read_table(spark, root, "order_payments")
        .groupBy(F.col("order_number").alias("pay_on"))
        .agg(
            F.min("payment_method").alias("payment_method"),
            F.count(F.lit(1)).alias("payment_rows"),
            F.sum(F.coalesce(F.col("manufacturer_shipping_discount_amount"), F.lit(0))).cast("double").alias("mfr_ship_disc"),
            F.sum(F.coalesce(F.col("retailer_shipping_discount_amount"), F.lit(0))).cast("double").alias("ret_ship_disc"),
        )
    )
    canceled = (
        cancellations(spark, root)
        .where(F.col("order_number").isNotNull())
        .select(F.col("order_number").alias("k_on"))
        .withColumn("label", F.lit(1.0))
    )
    rows = (
        placed.join(first, "order_number")
        .join(product, F.col("order_number") == F.col("p_on"), "left")
        .join(items, F.col("order_number") == F.col("i_on"), "left")
        .join(payments, F.col("order_number") == F.col("pay_on"), "left")
        .join(canceled, F.col("order_number") == F.col("k_on"), "left")
    )
    numeric = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in FEED_MONEY]
    return rows.select(
        "order_number",
        "placed",
        "customer_id",
        F.coalesce(F.col("label"), F.lit(0.0)).alias("label"),
        *[F.coalesce(F.col(c), F.lit("none")).alias(c) for c in CATEGORICAL],
        F.col("parent_order_number").isNotNull().cast("double").alias("has_parent"),
        F.hour("placed").cast("double").alias("placed_hour"),
        F.dayofweek("placed").cast("double").alias("placed_weekday"),
        *numeric,
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in
          ["item_rows", "units", "item_value", "brands", "payment_rows", "mfr_ship_disc", "ret_ship_disc"]],
    )


def seller_rates(train: DataFrame, prior_weight: float = 20.0) -> tuple[DataFrame, DataFrame]:
    """Smoothed cancellation rate per seller, from training orders only."""
    base = train.agg(F.avg("label").alias("_base"))
    per_seller = train.groupBy("customer_id").agg(F.sum("label").alias("_pos"), F.count(F.lit(1)).alias("_n"))
    one = F.lit(1)
    joined = per_seller.withColumn("_one", one).join(F.broadcast(base.withColumn("_one", one)), "_one")
    return joined.select(
        F.col("customer_id").alias("r_customer_id"),
        ((F.col("_pos") + F.lit(prior_weight) * F.col("_base")) / (F.col("_n") + F.lit(prior_weight))).alias("seller_rate"),
        F.col("_n").cast("double").alias("seller_orders"),
    ), base


def _with_seller_rate(df: DataFrame, rates: DataFrame, base: DataFrame) -> DataFrame:
    one = F.lit(1)
    joined = df.join(rates, F.col("customer_id") == F.col("r_customer_id"), "left").withColumn("_one", one)
    joined = joined.join(F.broadcast(base.withColumn("_one", one)), "_one")
    return joined.withColumn("seller_rate", F.coalesce(F.col("seller_rate"), F.col("_base"))).withColumn(
        "seller_orders", F.coalesce(F.col("seller_orders"), F.lit(0.0))
    ).drop("_one", "_base", "r_customer_id")


#: Training orders that need no spreading: they lie in few partitions anyway.
FEW_ORDERS = 100_000


def spread_over_cores(rows: DataFrame) -> DataFrame:
    """``rows`` in two partitions per core, however many rows there are.

    Every level of every tree is a pass over all rows, and each task of a pass reports to
    the driver.
    """
    return rows.repartition(2 * rows.sparkSession.sparkContext.defaultParallelism, "order_number")


def cancellation_risk_model(spark: SparkSession, root: str, split: datetime = SPLIT, seed: int = 11) -> DataFrame:
    """Risk of cancellation in [0, 1] for each order placed on or after ``split``."""
    shared_dir(spark)
    features = order_features(spark, root).checkpoint(eager=True)  # read by every stage of the training
    cut = F.lit(split.isoformat(sep=" ")).cast("timestamp_ntz")
    train = features.where(F.col("placed") < cut)
    score = features.where(F.col("placed") >= cut)
    rates, base = seller_rates(train)
    many = train.count() > FEW_ORDERS
    train = _with_seller_rate(train, rates, base)
    if many:
        train = spread_over_cores(train)
    score = _with_seller_rate(score, rates, base)
    indexer = StringIndexer(inputCols=CATEGORICAL, outputCols=[f"{c}_idx" for c in CATEGORICAL], handleInvalid="keep")
    # Used as numbers, most frequent value first, so that a feature may have any number of values.
    ranks = SQLTransformer(
        statement="SELECT *, " + ", ".join(f"{c}_idx + 0.0D AS {c}_rank" for c in CATEGORICAL) + " FROM __THIS__"
    )
    inputs = [f"{c}_rank" for c in CATEGORICAL] + [
        "has_parent", "placed_hour", "placed_weekday", *FEED_MONEY, "item_rows", "units", "item_value", "brands",
        "payment_rows", "mfr_ship_disc", "ret_ship_disc", "seller_rate", "seller_orders",
    ]
    model = Pipeline(
        stages=[
            indexer,
            ranks,
            VectorAssembler(inputCols=inputs, outputCol="features"),
            GBTClassifier(labelCol="label", featuresCol="features", maxIter=40, maxDepth=4, maxBins=64, seed=seed),
        ]
    ).fit(train)
    scored = model.transform(score)
    return scored.select("order_number", vector_to_array("probability")[1].alias("risk"))
