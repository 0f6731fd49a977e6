"""Aggregate views of canceled orders: value, mix, timing, geography, parts.

All start from the reported canceled orders (canceled orders of real sellers
that have items), one row per order with its canceled-orders columns.  Order
money is taken once per order even when an order has many items or several
lookup rows; every aggregate is a grouped Spark aggregation with map-side
combining, so hot groups (a seller with a third of the orders, a popular
product) are pre-aggregated before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cancellens.functions.columns import (
    ACCEPTED_CHANNEL_TYPES,
    ACCEPTED_PAYMENT_METHODS,
    hours_between,
    month_start,
    normalize_code,
    reason_key,
)
from cancellens.operators.dedup import first_per_key
from cancellens.operators.order_stats import exact_percentiles, null_safe_join
from cancellens.plans.attribution import (
    FRANCHISE_ROWS_CTE,
    GEOGRAPHY_CTE,
    _reported,
    channel_attribution_rows,
    franchise_rows,
    geography_rows,
    order_type_pairs,
)
from cancellens.plans.orders import canceled_orders_cte, cancellations
from cancellens.plans.report import ATTRIBUTED_CTE, REPORTED_CTE, read_inputs
from cancellens.sources.tables import read_table


def with_total(df: DataFrame, total: DataFrame) -> DataFrame:
    """Attach the single row of a global aggregate to every row of ``df``.

    ``total`` has exactly one row, a proven size bound, so it is broadcast.
    """
    one = F.lit(1)
    return df.withColumn("_one", one).join(F.broadcast(total.withColumn("_one", one)), "_one").drop("_one")


def own_channel_products(reported: DataFrame, channels: DataFrame) -> DataFrame:
    """Distinct (order_number, channel_product) of each order's own channel rows.

    An order with no channel row, or a row with a NULL product, is under NULL.
    """
    products = channels.select(F.col("hash").alias("ch_hash"), F.col("product").alias("channel_product"))
    return (
        reported.select("order_number", "product_hash")
        .join(products, F.col("product_hash") == F.col("ch_hash"), "left")
        .select("order_number", "channel_product")
        .distinct()
    )


def _items_of_reported(spark: SparkSession, root: str, reported: DataFrame | None = None) -> DataFrame:
    """Distinct order_items rows with an id, of reported orders."""
    reported = reported if reported is not None else _reported(spark, root)
    items = read_table(spark, root, "order_items").where(F.col("id").isNotNull())
    return items.join(reported.select("order_number"), "order_number", "left_semi").distinct()


def _money_sum(c: str) -> F.Column:
    return F.sum(F.col(c))


# ---- by channel and day ---------------------------------------------------------


def cancellations_by_channel_day(spark: SparkSession, root: str) -> DataFrame:
    """Canceled orders and their total per cancel date and own channel product, each order's money once per product."""
    reported = _reported(spark, root)
    pairs = own_channel_products(reported, read_table(spark, root, "channels"))
    rows = pairs.join(reported.select("order_number", "updated_ts", "total_amount"), "order_number")
    return rows.groupBy(F.to_date("updated_ts").alias("cancel_date"), "channel_product").agg(
        F.count(F.lit(1)).alias("canceled_orders"), _money_sum("total_amount").alias("canceled_total")
    )


def cancellation_rate_by_seller(spark: SparkSession, root: str) -> DataFrame:
    """Orders with an eligible first cancellation over all orders seen, per seller."""
    feed = read_table(spark, root, "order_feed")
    seen = (
        feed.where(F.col("customer_id").isNotNull() & F.col("order_number").isNotNull())
        .select("customer_id", "order_number")
        .distinct()
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("orders_seen"))
    )
    canceled = (
        cancellations(spark, root)
        .where(F.col("customer_id").isNotNull() & F.col("order_number").isNotNull())
        .groupBy(F.col("customer_id").alias("c_customer_id"))
        .agg(F.count_distinct("order_number").alias("orders_canceled"))
    )
    rows = seen.join(canceled, F.col("customer_id") == F.col("c_customer_id"), "left")
    got = F.coalesce(F.col("orders_canceled"), F.lit(0)).cast("bigint")
    return rows.select(
        "customer_id", "orders_seen", got.alias("orders_canceled"),
        (got.cast("double") / F.col("orders_seen").cast("double")).alias("cancel_rate"),
    )


def cancellation_rate_by_channel_product(spark: SparkSession, root: str) -> DataFrame:
    """Orders with an eligible first cancellation over all orders seen, per own channel product.

    An order counts under each distinct product of the channels its snapshots
    name (NULL when a snapshot names no known channel or the product is NULL);
    canceled orders count under the product of their canceled snapshot's channel.
    """
    channels = read_table(spark, root, "channels").select(F.col("hash").alias("ch_hash"), F.col("product").alias("channel_product"))

    def per_product(rows: DataFrame, name: str) -> DataFrame:
        return (
            rows.where(F.col("order_number").isNotNull())
            .select("order_number", "product_hash")
            .distinct()
            .join(channels, F.col("product_hash") == F.col("ch_hash"), "left")
            .select("order_number", "channel_product")
            .distinct()
            .groupBy("channel_product")
            .agg(F.count(F.lit(1)).alias(name))
        )

    seen = per_product(read_table(spark, root, "order_feed"), "orders_seen")
    canceled = per_product(cancellations(spark, root), "orders_canceled")
    rows = null_safe_join(seen, canceled, ["channel_product"], "left")
    got = F.coalesce(F.col("orders_canceled"), F.lit(0)).cast("bigint")
    return rows.select(
        "channel_product", "orders_seen", got.alias("orders_canceled"),
        (got.cast("double") / F.col("orders_seen").cast("double")).alias("cancel_rate"),
    )


def _seller_month(reported: DataFrame) -> DataFrame:
    return reported.groupBy("customer_id", month_start("updated_ts").alias("month")).agg(
        F.count(F.lit(1)).alias("canceled_orders"),
        _money_sum("subtotal_amount").alias("canceled_subtotal"),
        _money_sum("total_amount").alias("canceled_total"),
        F.sum(
            F.coalesce(F.col("shipping_discount_amount"), F.lit(0)) + F.coalesce(F.col("admin_discount_amount"), F.lit(0))
        ).alias("discounts"),
    )


def canceled_value_by_seller_month(spark: SparkSession, root: str) -> DataFrame:
    """Per seller and month: canceled orders and their money, once per order."""
    return _seller_month(_reported(spark, root))


def cancel_reason_mix(spark: SparkSession, root: str) -> DataFrame:
    """Share of canceled orders per cancellation reason, spelling variants merged."""
    reported = _reported(spark, root).select("order_number", "cancel_reason", reason_key("cancel_reason").alias("reason_key"))
    per_key = reported.groupBy("reason_key").agg(
        F.count(F.lit(1)).alias("orders"), F.count_distinct("cancel_reason").alias("variants")
    )
    total = reported.agg(F.count(F.lit(1)).alias("_all"))
    return with_total(per_key, total).select(
        "reason_key", "orders", (F.col("orders") / F.col("_all")).cast("double").alias("share"), "variants"
    )


def _hours_by_product(spark: SparkSession, root: str) -> DataFrame:
    reported = _reported(spark, root)
    pairs = own_channel_products(reported, read_table(spark, root, "channels"))
    return pairs.join(reported.select("order_number", "placed_ts", "updated_ts"), "order_number").select(
        "order_number", "channel_product", hours_between("placed_ts", "updated_ts").alias("hours")
    )


def time_to_cancel_by_channel(spark: SparkSession, root: str) -> DataFrame:
    """Exact distribution of hours to first cancellation per own channel product.

    Percentiles are exact and computed by distributed ranking, so a product
    holding most orders is not sorted by one task.
    """
    hours = _hours_by_product(spark, root)
    stats = hours.groupBy("channel_product").agg(
        F.count(F.lit(1)).alias("orders"), F.avg("hours").alias("mean_hours"), F.max("hours").alias("max_hours")
    )
    pct = exact_percentiles(hours, ["channel_product"], "hours", {"p50_hours": 0.5, "p90_hours": 0.9})
    return null_safe_join(stats, pct, ["channel_product"], "left").select(
        "channel_product", "orders", "mean_hours", "p50_hours", "p90_hours", "max_hours"
    )


def approx_time_to_cancel_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Median and 90th percentile of hours to cancel within a 0.01% rank error.

    ``percentile_approx`` keeps a bounded sketch per group and merges partial
    sketches across tasks.
    """
    hours = _hours_by_product(spark, root)
    q = F.percentile_approx("hours", [0.5, 0.9], 10000)
    return hours.groupBy("channel_product").agg(F.count(F.lit(1)).alias("orders"), q.alias("_q")).select(
        "channel_product", "orders", F.col("_q")[0].alias("approx_p50_hours"), F.col("_q")[1].alias("approx_p90_hours")
    )


# ---- parts and items ------------------------------------------------------------------


def top_canceled_parts_by_brand(spark: SparkSession, root: str, top: int = 5) -> DataFrame:
    """The most canceled part numbers of each brand by canceled quantity."""
    items = _items_of_reported(spark, root).where(
        F.col("product_id_stripped").isNotNull() & F.col("brand").isNotNull()
    )
    parts = items.groupBy("brand", F.col("product_id_stripped").alias("part_number")).agg(
        F.sum(F.coalesce(F.col("quantity"), F.lit(0))).cast("bigint").alias("canceled_quantity"),
        F.count_distinct("id").alias("canceled_items"),
    )
    from pyspark.sql import Window

    w = Window.partitionBy("brand").orderBy(F.col("canceled_quantity").desc(), F.col("part_number").asc())
    return (
        parts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select("brand", "rank", "part_number", "canceled_quantity", "canceled_items")
    )


def _value(price: str = "price", quantity: str = "quantity") -> F.Column:
    return F.when(F.col(price).isNotNull() & F.col(quantity).isNotNull(), F.col(price) * F.col(quantity))


def canceled_item_value_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Canceled items, units and list value per part category and subcategory (repeated item rows once)."""
    items = _items_of_reported(spark, root)
    return items.groupBy("category_name", "sub_category_name").agg(
        F.count_distinct("id").alias("items"),
        F.sum(F.coalesce(F.col("quantity"), F.lit(0))).cast("bigint").alias("quantity"),
        F.sum(_value()).alias("item_value"),
    )


def cancellations_by_vehicle(spark: SparkSession, root: str) -> DataFrame:
    """Canceled items, orders and units per vehicle make, model and year the buyer selected."""
    items = _items_of_reported(spark, root)
    return items.groupBy("car_make", "car_model", "car_year").agg(
        F.count_distinct("id").alias("items"),
        F.count_distinct("order_number").alias("orders"),
        F.sum(F.coalesce(F.col("quantity"), F.lit(0))).cast("bigint").alias("quantity"),
    )


# ---- franchise --------------------------------------------------------------------------


def _franchise(spark: SparkSession, root: str) -> DataFrame:
    return franchise_rows(
        _reported(spark, root),
        read_table(spark, root, "order_items"),
        read_table(spark, root, "dealers"),
        read_table(spark, root, "brands"),
    )


def _values_of_canceled_items(spark: SparkSession, root: str) -> DataFrame:
    """Price and quantity of each distinct row of an item that some reported order has.

    An id that comes back under another order keeps both rows.
    """
    items = read_table(spark, root, "order_items").where(F.col("id").isNotNull())
    canceled = items.join(_reported(spark, root).select("order_number"), "order_number", "left_semi").select("id")
    return items.join(canceled, "id", "left_semi").distinct().select(F.col("id").alias("v_id"), "price", "quantity")


def franchiser_canceled_value(spark: SparkSession, root: str) -> DataFrame:
    """Canceled items and value per franchiser whose brand the item carries.

    Value counts each distinct item row once, however many dealer rows matched.
    """
    rows = _franchise(spark, root).where(F.col("franchiser_id").isNotNull())
    keys = ["franchiser_id", "franchiser_label"]
    counts = rows.groupBy(*keys).agg(
        F.count_distinct("order_number").alias("orders"), F.count_distinct("item_id").alias("items")
    )
    item_rows = _values_of_canceled_items(spark, root)
    value = (
        rows.select(*keys, "item_id")
        .distinct()
        .join(item_rows, F.col("item_id") == F.col("v_id"))
        .groupBy(*keys)
        .agg(F.sum(_value()).alias("canceled_value"))
    )
    return null_safe_join(counts, value, keys, "left").select(*keys, "orders", "items", "canceled_value")


def canceled_value_by_franchiser_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly canceled items and value per franchiser whose brand the item carries.

    The month is that of the order's cancellation; value counts each distinct
    item row once per franchiser and month, however many dealer rows matched.
    """
    reported = _reported(spark, root).select(F.col("order_number").alias("m_on"), month_start("updated_ts").alias("month"))
    rows = (
        _franchise(spark, root)
        .where(F.col("franchiser_id").isNotNull())
        .join(reported, F.col("order_number") == F.col("m_on"))
        .select("franchiser_id", "franchiser_label", "month", "order_number", "item_id")
    )
    keys = ["franchiser_id", "franchiser_label", "month"]
    counts = rows.groupBy(*keys).agg(
        F.count_distinct("order_number").alias("orders"), F.count_distinct("item_id").alias("items")
    )
    item_rows = _values_of_canceled_items(spark, root)
    value = (
        rows.select(*keys, "item_id").distinct()
        .join(item_rows, F.col("item_id") == F.col("v_id"))
        .groupBy(*keys)
        .agg(F.sum(_value()).alias("canceled_value"))
    )
    return null_safe_join(counts, value, keys, "left").select(*keys, "orders", "items", "canceled_value")


def dealer_code_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Reported canceled orders by what their seller's dealer rows offer.

    ``no_dealer``: the seller has no dealer row; ``dealer_without_code``: rows
    but none with a dealer code; ``dealer_with_code``: at least one code, which
    is what lets an order fall to Tier 3 when its lead is not a seeded Tier 1.
    """
    reported = _reported(spark, root).select("order_number", "customer_id")
    dealers = (
        read_table(spark, root, "dealers")
        .groupBy(F.col("cid").alias("d_cid"))
        .agg(F.max(F.col("dealer_code").isNotNull().cast("int")).alias("_coded"))
    )
    status = (
        F.when(F.col("d_cid").isNull(), "no_dealer")
        .when(F.col("_coded") == 1, "dealer_with_code")
        .otherwise("dealer_without_code")
    )
    rows = reported.join(dealers, F.col("customer_id") == F.col("d_cid"), "left").select("order_number", status.alias("dealer_status"))
    per_status = rows.groupBy("dealer_status").agg(F.count(F.lit(1)).alias("orders"))
    total = rows.agg(F.count(F.lit(1)).alias("_all"))
    return with_total(per_status, total).select(
        "dealer_status", "orders", (F.col("orders") / F.col("_all")).cast("double").alias("share")
    )


def franchisee_cancellations(spark: SparkSession, root: str) -> DataFrame:
    """Canceled orders, items and franchisers per franchised dealer whose manufacturer owns the item's brand."""
    rows = _franchise(spark, root).where(F.col("franchisee_id").isNotNull())
    return rows.groupBy("franchisee_id", "franchisee_label", "franchisee_dealer_code", "franchisee_dealer_name").agg(
        F.count_distinct("order_number").alias("orders"),
        F.count_distinct("item_id").alias("items"),
        F.count_distinct("franchiser_id").alias("franchisers"),
    )


def franchise_region_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Canceled franchised items rolled up market -> area -> region -> total."""
    rows = _franchise(spark, root).where(F.col("franchiser_id").isNotNull())
    counts = (F.count_distinct("order_number").alias("orders"), F.count_distinct("item_id").alias("items"))
    regions = ["region_primary", "region_secondary", "region_tertiary"]
    rolled = rows.rollup(*regions).agg(F.grouping_id().alias("_gid"), *counts)
    level = F.when(F.col("_gid") == 0, 3).when(F.col("_gid") == 1, 2).when(F.col("_gid") == 3, 1).otherwise(0).cast("int")
    rolled = rolled.select(level.alias("level"), *regions, "orders", "items")
    # A rollup of no rows has no total; a row of zeros stands in for it.
    zero = spark.createDataFrame([(0, None, None, None, 0, 0)], rolled.schema)
    return rolled.unionByName(zero).groupBy("level", *regions).agg(F.max("orders").alias("orders"), F.max("items").alias("items"))


# ---- discounts, vehicles, places, payment ---------------------------------------------------


def discount_funding_split(spark: SparkSession, root: str) -> DataFrame:
    """Monthly manufacturer vs retailer funding of shipping and item discounts."""
    reported = _reported(spark, root).select("order_number", month_start("updated_ts").alias("month"))
    zero = F.lit(0)
    ship = (
        read_table(spark, root, "order_payments")
        .join(reported.select("order_number"), "order_number", "left_semi")
        .distinct()
        .groupBy(F.col("order_number").alias("s_on"))
        .agg(
            F.sum(F.coalesce(F.col("manufacturer_shipping_discount_amount"), zero)).alias("s_m"),
            F.sum(F.coalesce(F.col("retailer_shipping_discount_amount"), zero)).alias("s_r"),
        )
    )
    item = (
        _items_of_reported(spark, root, reported)
        .groupBy(F.col("order_number").alias("i_on"))
        .agg(
            F.sum(F.coalesce(F.col("manufacturer_item_discount_amount"), zero)).alias("i_m"),
            F.sum(F.coalesce(F.col("retailer_item_discount_amount"), zero)).alias("i_r"),
        )
    )
    rows = reported.join(ship, F.col("order_number") == F.col("s_on"), "left").join(
        item, F.col("order_number") == F.col("i_on"), "left"
    )
    return rows.groupBy("month").agg(
        F.sum(F.coalesce(F.col("s_m"), zero)).cast("decimal(38,2)").alias("manufacturer_shipping_discount"),
        F.sum(F.coalesce(F.col("s_r"), zero)).cast("decimal(38,2)").alias("retailer_shipping_discount"),
        F.sum(F.coalesce(F.col("i_m"), zero)).cast("decimal(38,2)").alias("manufacturer_item_discount"),
        F.sum(F.coalesce(F.col("i_r"), zero)).cast("decimal(38,2)").alias("retailer_item_discount"),
    )


def cancellations_by_shipping_region(spark: SparkSession, root: str) -> DataFrame:
    """Canceled orders and their total per shipping country and state (NULL when the address is unknown)."""
    reported = _reported(spark, root).select("order_number", "shipping_address_id", "total_amount")
    addr = read_table(spark, root, "shipping_addresses").select(
        F.col("id").alias("a_id"), F.col("country_code").alias("shipping_country"), F.col("state_code").alias("shipping_state")
    )
    rows = reported.join(addr, F.col("shipping_address_id") == F.col("a_id"), "left")
    return (
        rows.select("shipping_country", "shipping_state", "order_number", "total_amount")
        .distinct()
        .groupBy("shipping_country", "shipping_state")
        .agg(F.count(F.lit(1)).alias("orders"), _money_sum("total_amount").alias("canceled_total"))
    )


def cross_border_cancellations(spark: SparkSession, root: str) -> DataFrame:
    """Canceled orders whose seller country differs from the shipping country."""
    t = read_inputs(spark, root, ["shipping_addresses", "channels", "accounts", "order_payments"])
    geo = geography_rows(_reported(spark, root), t).select(
        "order_number",
        normalize_code("seller_country").alias("seller_country"),
        normalize_code("shipping_country").alias("shipping_country"),
    )
    pairs = geo.where(
        F.col("seller_country").isNotNull()
        & F.col("shipping_country").isNotNull()
        & (F.col("seller_country") != F.col("shipping_country"))
    )
    return pairs.groupBy("seller_country", "shipping_country").agg(F.count_distinct("order_number").alias("orders"))


def cancellations_by_payment_method(spark: SparkSession, root: str) -> DataFrame:
    """Canceled orders and their total per payment method, with whether the method is an accepted one."""
    reported = _reported(spark, root).select("order_number", "total_amount")
    methods = read_table(spark, root, "order_payments").select(
        F.col("order_number").alias("p_on"), "payment_method"
    ).distinct()
    rows = (
        reported.join(methods, F.col("order_number") == F.col("p_on"), "left")
        .select("order_number", "total_amount", "payment_method")
        .distinct()
    )
    pm = F.col("payment_method")
    return rows.groupBy("payment_method").agg(
        F.count(F.lit(1)).alias("orders"), _money_sum("total_amount").alias("canceled_total")
    ).withColumn("accepted", F.when(pm.isNotNull(), pm.isin(*ACCEPTED_PAYMENT_METHODS)))


def order_type_monthly_mix(spark: SparkSession, root: str) -> DataFrame:
    """Wholesale and Retail canceled orders per month, with their share of the month's orders."""
    reported = _reported(spark, root)
    pairs = order_type_pairs(reported, read_table(spark, root, "leads"), read_table(spark, root, "channels"))
    rows = pairs.join(reported.select("order_number", month_start("updated_ts").alias("month")), "order_number")
    per_type = rows.groupBy("month", "order_type").agg(F.count_distinct("order_number").alias("orders"))
    per_month = rows.groupBy(F.col("month").alias("m_month")).agg(F.count_distinct("order_number").alias("_month_orders"))
    return per_type.join(per_month, F.col("month") == F.col("m_month")).select(
        "month", "order_type", "orders", (F.col("orders") / F.col("_month_orders")).cast("double").alias("share")
    )


# ---- channels --------------------------------------------------------------------------------


def _with_own_product(spark: SparkSession, root: str, product: str) -> DataFrame:
    reported = _reported(spark, root)
    owned = read_table(spark, root, "channels").where(F.col("product") == product).select(F.col("hash").alias("o_hash"))
    return reported.join(owned, F.col("product_hash") == F.col("o_hash"), "left_semi")


def supplier_store_referrals(spark: SparkSession, root: str) -> DataFrame:
    """Canceled supplier-store orders per referring channel and its product."""
    orders = _with_own_product(spark, root, "SupplierStore").select("order_number")
    leads = read_table(spark, root, "leads").select(F.col("order_number").alias("l_on"), "source_hash")
    channels = read_table(spark, root, "channels").select(F.col("hash").alias("c_hash"), F.col("product").alias("source_product"))
    rows = orders.join(leads, F.col("order_number") == F.col("l_on"), "left").join(
        channels, F.col("source_hash") == F.col("c_hash"), "left"
    )
    return rows.groupBy("source_hash", "source_product").agg(F.count_distinct("order_number").alias("orders"))


def redirected_counter_orders(spark: SparkSession, root: str) -> DataFrame:
    """Canceled parts-counter orders whose lead came from another channel."""
    orders = _with_own_product(spark, root, "VirtualPartsCounter").select("order_number")
    leads = read_table(spark, root, "leads").where(
        F.col("source_hash").isNotNull()
        & F.col("fulfillment_hash").isNotNull()
        & (F.col("source_hash") != F.col("fulfillment_hash"))
    )
    triples = orders.join(leads, "order_number").select("order_number", "source_hash", "fulfillment_hash").distinct()
    channels = read_table(spark, root, "channels").select(F.col("hash").alias("c_hash"), F.col("product").alias("source_product"))
    return triples.join(channels, F.col("source_hash") == F.col("c_hash"), "left").select(
        "order_number", "source_hash", "fulfillment_hash", "source_product"
    )


# ---- sellers -------------------------------------------------------------------------------


def seller_scorecard_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Monthly count, value, main reason and mean hours to cancel per seller."""
    reported = _reported(spark, root).select(
        "order_number",
        "customer_id",
        "seller_name",
        "total_amount",
        month_start("updated_ts").alias("month"),
        reason_key("cancel_reason").alias("reason_key"),
        hours_between("placed_ts", "updated_ts").alias("hours"),
    )
    card = reported.groupBy("customer_id", "seller_name", "month").agg(
        F.count(F.lit(1)).alias("canceled_orders"),
        _money_sum("total_amount").alias("canceled_total"),
        F.avg("hours").alias("mean_hours_to_cancel"),
    )
    reasons = (
        reported.where(F.col("reason_key").isNotNull())
        .groupBy("customer_id", "month", "reason_key")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    top = first_per_key(reasons, ["customer_id", "month"], [-F.col("_n"), F.col("reason_key")], ["reason_key"]).select(
        F.col("customer_id").alias("t_customer_id"), F.col("month").alias("t_month"), F.col("reason_key").alias("top_reason")
    )
    return card.join(
        top, (F.col("customer_id") == F.col("t_customer_id")) & (F.col("month") == F.col("t_month")), "left"
    ).select("customer_id", "seller_name", "month", "canceled_orders", "canceled_total", "top_reason", "mean_hours_to_cancel")


def canceled_orders_by_currency(spark: SparkSession, root: str) -> DataFrame:
    """Canceled orders and totals per currency code, compared without case or surrounding spaces."""
    reported = _reported(spark, root)
    return reported.groupBy(normalize_code("order_currency").alias("currency")).agg(
        F.count(F.lit(1)).alias("orders"),
        _money_sum("subtotal_amount").alias("canceled_subtotal"),
        _money_sum("total_amount").alias("canceled_total"),
    )


def fast_cancellations_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Per month of placement: canceled orders, and how many were canceled within an hour."""
    reported = _reported(spark, root)
    within = F.timestamp_diff("MICROSECOND", F.col("placed_ts"), F.col("updated_ts")) <= F.lit(3_600_000_000)
    return (
        reported.groupBy(month_start("placed_ts").alias("month"))
        .agg(F.count(F.lit(1)).alias("orders"), F.count_if(within).alias("within_hour"))
        .withColumn("within_hour_share", (F.col("within_hour") / F.col("orders")).cast("double"))
    )


def buyer_comment_terms(spark: SparkSession, root: str) -> DataFrame:
    """Words used in buyer comments on canceled orders, across languages.

    A term is a maximal run of Unicode letters, marks and digits, lower-cased.
    Counting is two-level (per order and term, then per term), so frequent
    words are combined map-side.
    """
    reported = _reported(spark, root).select("order_number", "buyer_comments").where(F.col("buyer_comments").isNotNull())
    terms = reported.select(
        "order_number",
        F.explode(F.regexp_extract_all(F.col("buyer_comments"), F.lit(r"[\p{L}\p{M}\p{Nd}]+"), 0)).alias("raw"),
    ).select("order_number", F.lower("raw").alias("term"))
    per_order = terms.groupBy("term", "order_number").agg(F.count(F.lit(1)).alias("_n"))
    return per_order.groupBy("term").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("_n").cast("bigint").alias("occurrences")
    )


# ---- attributed channel types -------------------------------------------------------------------


def _attribution_pairs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    reported = _reported(spark, root)
    t = read_inputs(spark, root, ["leads", "channels", "accounts"])
    pairs = channel_attribution_rows(reported, t).select("order_number", "channel_type").distinct()
    return reported, pairs


def top_sellers_by_channel_type(spark: SparkSession, root: str, top: int = 10) -> DataFrame:
    """The sellers with most canceled orders within each attributed channel type."""
    from pyspark.sql import Window

    reported, pairs = _attribution_pairs(spark, root)
    rows = pairs.join(reported.select("order_number", "customer_id"), "order_number")
    counts = rows.groupBy("channel_type", "customer_id").agg(F.count_distinct("order_number").alias("canceled_orders"))
    w = Window.partitionBy("channel_type").orderBy(F.col("canceled_orders").desc(), F.col("customer_id").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select("channel_type", "rank", "customer_id", "canceled_orders")
    )


PIVOT_COLUMNS = [
    ("Amazon", "amazon"),
    ("eBay", "ebay"),
    ("PluginStore", "plugin_store"),
    ("VirtualPartsCounter", "virtual_parts_counter"),
    ("Walmart", "walmart"),
    ("Webstore", "webstore"),
    ("Wholesale", "wholesale"),
]


def cancellations_pivot_channel_month(spark: SparkSession, root: str) -> DataFrame:
    """One row per month, one canceled-order count per accepted channel type."""
    reported, pairs = _attribution_pairs(spark, root)
    rows = pairs.join(reported.select("order_number", month_start("updated_ts").alias("month")), "order_number")
    ct = F.col("channel_type")
    other = ct.isNull() | ~ct.isin(*ACCEPTED_CHANNEL_TYPES)
    return rows.groupBy("month").agg(
        # An order has each type once at most, but may have several other types.
        *[F.count_if(ct == value).alias(name) for value, name in PIVOT_COLUMNS],
        F.count_distinct(F.when(other, F.col("order_number"))).alias("other"),
    )


# ---- reference SQL (DuckDB) ---------------------------------------------------
# reason_key and code normalisation: white space (any Unicode space) trimmed
# and squeezed, letters folded; empty is NULL.

_REASON_KEY = r"NULLIF(lower(regexp_replace(regexp_replace(cancel_reason, '[\s\p{Z}]+', ' ', 'g'), '^ | $', '', 'g')), '')"


def _code(c: str) -> str:
    return rf"NULLIF(upper(regexp_replace({c}, '^[\s\p{{Z}}]+|[\s\p{{Z}}]+$', '', 'g')), '')"


_PRODUCTS_CTE = """,
products AS (
    SELECT DISTINCT o.order_number, c.product AS channel_product
    FROM reported o LEFT JOIN channels c ON c.hash = o.product_hash
)"""

CANCELLATIONS_BY_CHANNEL_DAY_SQL = "WITH " + REPORTED_CTE + _PRODUCTS_CTE + """
SELECT CAST(o.updated_ts AS DATE) AS cancel_date, p.channel_product, count(*) AS canceled_orders,
       sum(o.total_amount) AS canceled_total
FROM products p JOIN reported o USING (order_number)
GROUP BY ALL"""

CANCELLATION_RATE_BY_SELLER_SQL = "WITH " + canceled_orders_cte() + """,
seen AS (
    SELECT customer_id, count(DISTINCT order_number) AS orders_seen FROM order_feed
    WHERE customer_id IS NOT NULL AND order_number IS NOT NULL GROUP BY customer_id
),
got AS (SELECT customer_id, count(DISTINCT order_number) AS n FROM canceled_orders GROUP BY customer_id)
SELECT s.customer_id, s.orders_seen, COALESCE(g.n, 0) AS orders_canceled,
       COALESCE(g.n, 0) / s.orders_seen AS cancel_rate
FROM seen s LEFT JOIN got g USING (customer_id)"""

SELLER_MONTH_SQL = """
SELECT customer_id, CAST(date_trunc('month', updated_ts) AS DATE) AS month, count(*) AS canceled_orders,
       sum(subtotal_amount) AS canceled_subtotal, sum(total_amount) AS canceled_total,
       sum(COALESCE(shipping_discount_amount, 0) + COALESCE(admin_discount_amount, 0)) AS discounts
FROM reported GROUP BY ALL"""

CANCELED_VALUE_BY_SELLER_MONTH_SQL = "WITH " + REPORTED_CTE + SELLER_MONTH_SQL

CANCEL_REASON_MIX_SQL = "WITH " + REPORTED_CTE + f""",
keyed AS (SELECT cancel_reason, {_REASON_KEY} AS reason_key FROM reported)
SELECT reason_key, count(*) AS orders, count(*) / (SELECT count(*) FROM keyed) AS share,
       count(DISTINCT cancel_reason) AS variants
FROM keyed GROUP BY reason_key"""

_HOURS_CTE = _PRODUCTS_CTE + """,
hours AS (
    SELECT p.order_number, p.channel_product,
           (epoch_us(o.updated_ts) - epoch_us(o.placed_ts)) / 3600000000.0 AS hours
    FROM products p JOIN reported o USING (order_number)
)"""

TIME_TO_CANCEL_BY_CHANNEL_SQL = "WITH " + REPORTED_CTE + _HOURS_CTE + """
SELECT channel_product, count(*) AS orders, avg(hours) AS mean_hours,
       quantile_cont(hours, 0.5) AS p50_hours, quantile_cont(hours, 0.9) AS p90_hours, max(hours) AS max_hours
FROM hours GROUP BY channel_product"""

_ITEMS_CTE = """,
items AS (
    SELECT DISTINCT i.* FROM order_items i
    WHERE i.id IS NOT NULL AND i.order_number IN (SELECT order_number FROM reported)
)"""

TOP_CANCELED_PARTS_BY_BRAND_SQL = "WITH " + REPORTED_CTE + _ITEMS_CTE + """,
parts AS (
    SELECT brand, product_id_stripped AS part_number, sum(COALESCE(quantity, 0)) AS canceled_quantity,
           count(DISTINCT id) AS canceled_items
    FROM items WHERE product_id_stripped IS NOT NULL AND brand IS NOT NULL GROUP BY ALL
)
SELECT brand, rank, part_number, canceled_quantity, canceled_items FROM (
    SELECT *, row_number() OVER (PARTITION BY brand ORDER BY canceled_quantity DESC, part_number ASC) AS rank FROM parts
) WHERE rank <= 5"""

CANCELED_ITEM_VALUE_BY_CATEGORY_SQL = "WITH " + REPORTED_CTE + _ITEMS_CTE + """
SELECT category_name, sub_category_name, count(DISTINCT id) AS items, sum(COALESCE(quantity, 0)) AS quantity,
       sum(CASE WHEN price IS NOT NULL AND quantity IS NOT NULL THEN price * quantity END) AS item_value
FROM items GROUP BY ALL"""

CANCELLATIONS_BY_VEHICLE_SQL = "WITH " + REPORTED_CTE + _ITEMS_CTE + """
SELECT car_make, car_model, car_year, count(DISTINCT id) AS items, count(DISTINCT order_number) AS orders,
       sum(COALESCE(quantity, 0)) AS quantity
FROM items GROUP BY ALL"""

FRANCHISER_CANCELED_VALUE_SQL = "WITH " + FRANCHISE_ROWS_CTE + """,
f AS (SELECT * FROM franchise WHERE franchiser_id IS NOT NULL),
item_rows AS (SELECT DISTINCT * FROM order_items WHERE id IS NOT NULL),
counts AS (
    SELECT franchiser_id, franchiser_label, count(DISTINCT order_number) AS orders, count(DISTINCT item_id) AS items
    FROM f GROUP BY ALL
),
value AS (
    SELECT k.franchiser_id, k.franchiser_label,
           sum(CASE WHEN r.price IS NOT NULL AND r.quantity IS NOT NULL THEN r.price * r.quantity END) AS canceled_value
    FROM (SELECT DISTINCT franchiser_id, franchiser_label, item_id FROM f) k
    JOIN item_rows r ON r.id = k.item_id
    GROUP BY ALL
)
SELECT c.franchiser_id, c.franchiser_label, c.orders, c.items, v.canceled_value
FROM counts c LEFT JOIN value v
  ON v.franchiser_id IS NOT DISTINCT FROM c.franchiser_id AND v.franchiser_label IS NOT DISTINCT FROM c.franchiser_label"""

FRANCHISEE_CANCELLATIONS_SQL = "WITH " + FRANCHISE_ROWS_CTE + """
SELECT franchisee_id, franchisee_label, franchisee_dealer_code, franchisee_dealer_name,
       count(DISTINCT order_number) AS orders, count(DISTINCT item_id) AS items, count(DISTINCT franchiser_id) AS franchisers
FROM franchise WHERE franchisee_id IS NOT NULL GROUP BY ALL"""

FRANCHISE_REGION_ROLLUP_SQL = "WITH " + FRANCHISE_ROWS_CTE + """
SELECT CASE grouping(region_primary, region_secondary, region_tertiary) WHEN 0 THEN 3 WHEN 1 THEN 2 WHEN 3 THEN 1 ELSE 0 END AS level,
       region_primary, region_secondary, region_tertiary,
       count(DISTINCT order_number) AS orders, count(DISTINCT item_id) AS items
FROM franchise WHERE franchiser_id IS NOT NULL
GROUP BY ROLLUP (region_primary, region_secondary, region_tertiary)"""

DISCOUNT_FUNDING_SPLIT_SQL = "WITH " + REPORTED_CTE + """,
ship AS (
    SELECT order_number, sum(COALESCE(manufacturer_shipping_discount_amount, 0)) AS m,
           sum(COALESCE(retailer_shipping_discount_amount, 0)) AS r
    FROM (SELECT DISTINCT * FROM order_payments) GROUP BY order_number
),
item AS (
    SELECT order_number, sum(COALESCE(manufacturer_item_discount_amount, 0)) AS m,
           sum(COALESCE(retailer_item_discount_amount, 0)) AS r
    FROM (SELECT DISTINCT * FROM order_items WHERE id IS NOT NULL) GROUP BY order_number
)
SELECT CAST(date_trunc('month', o.updated_ts) AS DATE) AS month,
       sum(COALESCE(s.m, 0)) AS manufacturer_shipping_discount, sum(COALESCE(s.r, 0)) AS retailer_shipping_discount,
       sum(COALESCE(i.m, 0)) AS manufacturer_item_discount, sum(COALESCE(i.r, 0)) AS retailer_item_discount
FROM reported o LEFT JOIN ship s USING (order_number) LEFT JOIN item i USING (order_number)
GROUP BY ALL"""

CANCELLATIONS_BY_SHIPPING_REGION_SQL = "WITH " + REPORTED_CTE + """
SELECT shipping_country, shipping_state, count(*) AS orders, sum(total_amount) AS canceled_total FROM (
    SELECT DISTINCT a.country_code AS shipping_country, a.state_code AS shipping_state, o.order_number, o.total_amount
    FROM reported o LEFT JOIN shipping_addresses a ON a.id = o.shipping_address_id
) GROUP BY ALL"""

CROSS_BORDER_CANCELLATIONS_SQL = "WITH " + GEOGRAPHY_CTE + f""",
g AS (SELECT order_number, {_code('seller_country')} AS seller_country, {_code('shipping_country')} AS shipping_country FROM geography)
SELECT seller_country, shipping_country, count(DISTINCT order_number) AS orders
FROM g WHERE seller_country IS NOT NULL AND shipping_country IS NOT NULL AND seller_country <> shipping_country
GROUP BY ALL"""

CANCELLATIONS_BY_PAYMENT_METHOD_SQL = "WITH " + REPORTED_CTE + """
SELECT payment_method, count(*) AS orders, sum(total_amount) AS canceled_total,
       CASE WHEN payment_method IS NULL THEN NULL ELSE payment_method IN ('Card', 'Offline Payments', 'Wallet') END AS accepted
FROM (
    SELECT DISTINCT o.order_number, o.total_amount, p.payment_method
    FROM reported o LEFT JOIN (SELECT DISTINCT order_number, payment_method FROM order_payments) p USING (order_number)
) GROUP BY payment_method"""

ORDER_TYPE_MONTHLY_MIX_SQL = "WITH " + ATTRIBUTED_CTE + """,
pairs AS (SELECT DISTINCT order_number, order_type, CAST(date_trunc('month', updated_ts) AS DATE) AS month FROM classified),
per_month AS (SELECT month, count(DISTINCT order_number) AS n FROM pairs GROUP BY month)
SELECT p.month, p.order_type, count(DISTINCT p.order_number) AS orders, count(DISTINCT p.order_number) / any_value(m.n) AS share
FROM pairs p JOIN per_month m USING (month) GROUP BY p.month, p.order_type"""

SUPPLIER_STORE_REFERRALS_SQL = "WITH " + REPORTED_CTE + """,
orders AS (SELECT order_number FROM reported o WHERE EXISTS (SELECT 1 FROM channels c WHERE c.hash = o.product_hash AND c.product = 'SupplierStore'))
SELECT l.source_hash, c.product AS source_product, count(DISTINCT o.order_number) AS orders
FROM orders o LEFT JOIN leads l ON l.order_number = o.order_number LEFT JOIN channels c ON c.hash = l.source_hash
GROUP BY ALL"""

REDIRECTED_COUNTER_ORDERS_SQL = "WITH " + REPORTED_CTE + """,
orders AS (SELECT order_number FROM reported o WHERE EXISTS (SELECT 1 FROM channels c WHERE c.hash = o.product_hash AND c.product = 'VirtualPartsCounter')),
triples AS (
    SELECT DISTINCT o.order_number, l.source_hash, l.fulfillment_hash FROM orders o JOIN leads l USING (order_number)
    WHERE l.source_hash IS NOT NULL AND l.fulfillment_hash IS NOT NULL AND l.source_hash <> l.fulfillment_hash
)
SELECT t.order_number, t.source_hash, t.fulfillment_hash, c.product AS source_product
FROM triples t LEFT JOIN channels c ON c.hash = t.source_hash"""

SELLER_SCORECARD_MONTHLY_SQL = "WITH " + REPORTED_CTE + f""",
r AS (
    SELECT order_number, customer_id, seller_name, total_amount, CAST(date_trunc('month', updated_ts) AS DATE) AS month,
           {_REASON_KEY} AS reason_key, (epoch_us(updated_ts) - epoch_us(placed_ts)) / 3600000000.0 AS hours
    FROM reported
),
reasons AS (
    SELECT customer_id, month, reason_key, row_number() OVER (PARTITION BY customer_id, month ORDER BY count(*) DESC, reason_key ASC) AS k
    FROM r WHERE reason_key IS NOT NULL GROUP BY customer_id, month, reason_key
)
SELECT r.customer_id, r.seller_name, r.month, count(*) AS canceled_orders, sum(r.total_amount) AS canceled_total,
       any_value(t.reason_key) AS top_reason, avg(r.hours) AS mean_hours_to_cancel
FROM r LEFT JOIN reasons t ON t.customer_id = r.customer_id AND t.month = r.month AND t.k = 1
GROUP BY r.customer_id, r.seller_name, r.month"""

CANCELED_ORDERS_BY_CURRENCY_SQL = "WITH " + REPORTED_CTE + f"""
SELECT {_code('order_currency')} AS currency, count(*) AS orders, sum(subtotal_amount) AS canceled_subtotal,
       sum(total_amount) AS canceled_total
FROM reported GROUP BY 1"""

FAST_CANCELLATIONS_BY_MONTH_SQL = "WITH " + REPORTED_CTE + """
SELECT CAST(date_trunc('month', placed_ts) AS DATE) AS month, count(*) AS orders,
       count(*) FILTER (WHERE epoch_us(updated_ts) - epoch_us(placed_ts) <= 3600000000) AS within_hour,
       count(*) FILTER (WHERE epoch_us(updated_ts) - epoch_us(placed_ts) <= 3600000000) / count(*) AS within_hour_share
FROM reported GROUP BY 1"""

BUYER_COMMENT_TERMS_SQL = "WITH " + REPORTED_CTE + r""",
terms AS (
    SELECT order_number, lower(unnest(regexp_extract_all(buyer_comments, '[\p{L}\p{M}\p{Nd}]+'))) AS term
    FROM reported WHERE buyer_comments IS NOT NULL
)
SELECT term, count(DISTINCT order_number) AS orders, count(*) AS occurrences FROM terms GROUP BY term"""

_ATTRIBUTION_PAIRS_CTE = """,
pairs AS (SELECT DISTINCT order_number, channel_type FROM classified)"""

TOP_SELLERS_BY_CHANNEL_TYPE_SQL = "WITH " + ATTRIBUTED_CTE + _ATTRIBUTION_PAIRS_CTE + """,
counts AS (
    SELECT p.channel_type, o.customer_id, count(DISTINCT p.order_number) AS canceled_orders
    FROM pairs p JOIN reported o USING (order_number) GROUP BY ALL
)
SELECT channel_type, rank, customer_id, canceled_orders FROM (
    SELECT *, row_number() OVER (PARTITION BY channel_type ORDER BY canceled_orders DESC, customer_id ASC) AS rank FROM counts
) WHERE rank <= 10"""

CANCELLATIONS_PIVOT_CHANNEL_MONTH_SQL = "WITH " + ATTRIBUTED_CTE + _ATTRIBUTION_PAIRS_CTE + """
SELECT CAST(date_trunc('month', o.updated_ts) AS DATE) AS month,
    count(DISTINCT p.order_number) FILTER (WHERE p.channel_type = 'Amazon') AS amazon,
    count(DISTINCT p.order_number) FILTER (WHERE p.channel_type = 'eBay') AS ebay,
    count(DISTINCT p.order_number) FILTER (WHERE p.channel_type = 'PluginStore') AS plugin_store,
    count(DISTINCT p.order_number) FILTER (WHERE p.channel_type = 'VirtualPartsCounter') AS virtual_parts_counter,
    count(DISTINCT p.order_number) FILTER (WHERE p.channel_type = 'Walmart') AS walmart,
    count(DISTINCT p.order_number) FILTER (WHERE p.channel_type = 'Webstore') AS webstore,
    count(DISTINCT p.order_number) FILTER (WHERE p.channel_type = 'Wholesale') AS wholesale,
    count(DISTINCT p.order_number) FILTER (WHERE p.channel_type IS NULL OR p.channel_type NOT IN
        ('Amazon', 'eBay', 'PluginStore', 'VirtualPartsCounter', 'Walmart', 'Webstore', 'Wholesale')) AS other
FROM pairs p JOIN reported o USING (order_number) GROUP BY 1"""

CANCELLATION_RATE_BY_CHANNEL_PRODUCT_SQL = "WITH " + canceled_orders_cte() + """,
seen AS (
    SELECT p.channel_product, count(*) AS orders_seen FROM (
        SELECT DISTINCT f.order_number, c.product AS channel_product
        FROM (SELECT DISTINCT order_number, product_hash FROM order_feed WHERE order_number IS NOT NULL) f
        LEFT JOIN channels c ON c.hash = f.product_hash
    ) p GROUP BY p.channel_product
),
got AS (
    SELECT p.channel_product, count(*) AS n FROM (
        SELECT DISTINCT o.order_number, c.product AS channel_product
        FROM canceled_orders o LEFT JOIN channels c ON c.hash = o.product_hash WHERE o.order_number IS NOT NULL
    ) p GROUP BY p.channel_product
)
SELECT s.channel_product, s.orders_seen, COALESCE(g.n, 0) AS orders_canceled, COALESCE(g.n, 0) / s.orders_seen AS cancel_rate
FROM seen s LEFT JOIN got g ON g.channel_product IS NOT DISTINCT FROM s.channel_product"""

CANCELED_VALUE_BY_FRANCHISER_MONTH_SQL = "WITH " + FRANCHISE_ROWS_CTE + """,
f AS (
    SELECT x.franchiser_id, x.franchiser_label, CAST(date_trunc('month', o.updated_ts) AS DATE) AS month,
           x.order_number, x.item_id
    FROM franchise x JOIN reported o USING (order_number) WHERE x.franchiser_id IS NOT NULL
),
item_rows AS (SELECT DISTINCT * FROM order_items WHERE id IS NOT NULL),
counts AS (
    SELECT franchiser_id, franchiser_label, month, count(DISTINCT order_number) AS orders, count(DISTINCT item_id) AS items
    FROM f GROUP BY ALL
),
value AS (
    SELECT k.franchiser_id, k.franchiser_label, k.month,
           sum(CASE WHEN r.price IS NOT NULL AND r.quantity IS NOT NULL THEN r.price * r.quantity END) AS canceled_value
    FROM (SELECT DISTINCT franchiser_id, franchiser_label, month, item_id FROM f) k
    JOIN item_rows r ON r.id = k.item_id GROUP BY ALL
)
SELECT c.franchiser_id, c.franchiser_label, c.month, c.orders, c.items, v.canceled_value
FROM counts c LEFT JOIN value v
  ON v.franchiser_id IS NOT DISTINCT FROM c.franchiser_id AND v.franchiser_label IS NOT DISTINCT FROM c.franchiser_label
 AND v.month = c.month"""

DEALER_CODE_COVERAGE_SQL = "WITH " + REPORTED_CTE + """,
d AS (SELECT cid, max(CASE WHEN dealer_code IS NOT NULL THEN 1 ELSE 0 END) AS coded FROM dealers GROUP BY cid),
rows AS (
    SELECT o.order_number,
           CASE WHEN d.cid IS NULL THEN 'no_dealer' WHEN d.coded = 1 THEN 'dealer_with_code' ELSE 'dealer_without_code' END
               AS dealer_status
    FROM reported o LEFT JOIN d ON d.cid = o.customer_id
)
SELECT dealer_status, count(*) AS orders, count(*) / (SELECT count(*) FROM rows) AS share FROM rows GROUP BY dealer_status"""
