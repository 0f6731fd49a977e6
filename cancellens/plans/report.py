"""The item-level canceled-orders report, and the attribution rules behind it.

Rows: every item (with an id) of every canceled order sold by a real seller
(a sellers row with ``is_test_account = 0``), enriched with lookups and
classified by channel, tier and franchise.  Lookups are joined as they are:
a lookup key held by several rows multiplies the rows, and the final
``distinct`` removes only rows equal in all 66 columns.

The channel tables play several roles, each joined once and kept apart by a
column prefix:

* ``own_``      the order's own channel (``channels.hash = product_hash``);
* ``src_``      the channel the lead came from (``channels.hash = source_hash``);
* ``own_acct_`` the CRM account of the own channel's owner;
* ``src_acct_`` the CRM account of the source channel's owner.

Order-level lookups are joined before the items so that the wide order rows
are multiplied by items only once, at the end; each join is an equi-join on
which Spark picks a broadcast (for a side whose measured size is under the
broadcast threshold) or a sort-merge join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cancellens.functions.columns import counter_label, money_or_zero
from cancellens.plans.orders import canceled_orders, canceled_orders_cte
from cancellens.sources.tables import read_table


def prefixed(df: DataFrame, prefix: str, columns: list[str]) -> DataFrame:
    return df.select(*[F.col(c).alias(f"{prefix}{c}") for c in columns])


# ---- who reaches the report -------------------------------------------------


def real_sellers(sellers: DataFrame) -> DataFrame:
    """Sellers that are not test accounts (NULL flags do not qualify)."""
    return sellers.where(F.col("is_test_account") == 0).select(
        F.col("id").alias("seller_id"), F.col("name").alias("seller_name")
    )


def items_with_id(order_items: DataFrame) -> DataFrame:
    return order_items.where(F.col("id").isNotNull())


def reported_orders(orders: DataFrame, sellers: DataFrame, order_items: DataFrame | None) -> DataFrame:
    """Canceled orders that reach the report, with their seller's name.

    An order qualifies when its number is known, its seller is a real seller
    and it has at least one item with an id.  Seller ids are unique, so the
    seller join does not multiply orders.  With ``order_items`` None the item
    condition is left to a later inner join with the items.
    """
    rows = (
        orders.where(F.col("order_number").isNotNull())
        .join(real_sellers(sellers), F.col("customer_id") == F.col("seller_id"), "inner")
        .drop("seller_id")
    )
    if order_items is None:
        return rows
    return rows.join(items_with_id(order_items).select("order_number"), "order_number", "left_semi")


# ---- lookups ------------------------------------------------------------------

CHANNEL_COLUMNS = ["hash", "customer_id", "product", "name", "domain", "install_url", "tier"]
ACCOUNT_COLUMNS = ["cid", "account_name", "parentid", "parent_name", "country_code", "state"]
DEALER_COLUMNS = [
    "oem_account_id",
    "oem_cid",
    "oem_account",
    "account_id",
    "account_name",
    "dealer_code",
    "dealer_name",
    "region",
    "area",
    "market",
]


def attach_lead(rows: DataFrame, leads: DataFrame) -> DataFrame:
    lead = prefixed(leads, "lead_", ["order_number", "source_hash", "fulfillment_hash"])
    return rows.join(lead, F.col("order_number") == F.col("lead_order_number"), "left").drop("lead_order_number")


def attach_own_channel(rows: DataFrame, channels: DataFrame) -> DataFrame:
    own = prefixed(channels, "own_", CHANNEL_COLUMNS)
    return rows.join(own, F.col("product_hash") == F.col("own_hash"), "left")


def attach_source_channel(rows: DataFrame, channels: DataFrame) -> DataFrame:
    src = prefixed(channels, "src_", CHANNEL_COLUMNS)
    return rows.join(src, F.col("lead_source_hash") == F.col("src_hash"), "left")


def attach_own_account(rows: DataFrame, accounts: DataFrame) -> DataFrame:
    acct = prefixed(accounts, "own_acct_", ACCOUNT_COLUMNS)
    return rows.join(acct, F.col("own_customer_id") == F.col("own_acct_cid"), "left")


def attach_source_account(rows: DataFrame, accounts: DataFrame) -> DataFrame:
    acct = prefixed(accounts, "src_acct_", ["cid", "account_name"])
    return rows.join(acct, F.col("src_customer_id") == F.col("src_acct_cid"), "left").drop("src_acct_cid")


def attach_address(rows: DataFrame, addresses: DataFrame) -> DataFrame:
    addr = prefixed(addresses, "ship_", ["id", "country_code", "state_code"])
    return rows.join(addr, F.col("shipping_address_id") == F.col("ship_id"), "left").drop("ship_id")


def attach_payment(rows: DataFrame, payments: DataFrame) -> DataFrame:
    pay = prefixed(
        payments,
        "pay_",
        ["order_number", "payment_method", "manufacturer_shipping_discount_amount", "retailer_shipping_discount_amount"],
    )
    return rows.join(pay, F.col("order_number") == F.col("pay_order_number"), "left").drop("pay_order_number")


def attach_dealers(rows: DataFrame, dealers: DataFrame) -> DataFrame:
    dealer = prefixed(dealers, "dealer_", ["cid", *DEALER_COLUMNS])
    return rows.join(dealer, F.col("customer_id") == F.col("dealer_cid"), "left").drop("dealer_cid")


ITEM_COLUMNS = [
    "id",
    "core_charge",
    "price",
    "tax_amount",
    "quantity",
    "product_id_stripped",
    "product_type",
    "brand",
    "category_name",
    "sub_category_name",
    "component_name",
    "car_year",
    "car_make",
    "car_model",
    "manufacturer_item_discount_amount",
    "retailer_item_discount_amount",
]


def attach_items(rows: DataFrame, order_items: DataFrame) -> DataFrame:
    items = items_with_id(order_items).select(
        F.col("order_number").alias("item_order_number"), *[F.col(c).alias(f"item_{c}") for c in ITEM_COLUMNS]
    )
    return rows.join(items, F.col("order_number") == F.col("item_order_number"), "inner").drop("item_order_number")


def attach_part_cost(rows: DataFrame, part_costs: DataFrame) -> DataFrame:
    """Dealer cost of the item's part in the own channel account's country."""
    cost = prefixed(part_costs, "cost_", ["part_number_stripped", "brand", "country", "cost"])
    cond = (
        (F.col("item_product_id_stripped") == F.col("cost_part_number_stripped"))
        & (F.col("item_brand") == F.col("cost_brand"))
        & (F.col("own_acct_country_code") == F.col("cost_country"))
    )
    return rows.join(cost, cond, "left").drop("cost_part_number_stripped", "cost_brand", "cost_country")


def flag_brand_match(rows: DataFrame, brands: DataFrame) -> DataFrame:
    """Add ``brand_ok``: the dealer's manufacturer owns the item's brand.

    One left join to the distinct (account, brand) pairs, so repeated brand
    rows neither add nor drop report rows.
    """
    pairs = (
        brands.select(F.col("account_id").alias("bb_account_id"), F.col("brand").alias("bb_brand"))
        .distinct()
        .withColumn("bb_marker", F.lit(True))
    )
    cond = (F.col("dealer_oem_account_id") == F.col("bb_account_id")) & (F.col("item_brand") == F.col("bb_brand"))
    return (
        rows.join(pairs, cond, "left")
        .withColumn("brand_ok", F.col("bb_marker").isNotNull())
        .drop("bb_account_id", "bb_brand", "bb_marker")
    )


# ---- classification rules -----------------------------------------------------


def order_type() -> Column:
    """Wholesale for wholesale channels, supplier stores fed by a wholesale
    channel, and purchase orders with a parent; otherwise Retail."""
    own, src = F.col("own_product"), F.col("src_product")
    return (
        F.when(own == "Wholesale", "Wholesale")
        .when((own == "SupplierStore") & (src == "Wholesale"), "Wholesale")
        .when((F.col("type") == "PURCHASE_ORDER") & F.col("parent_order_number").isNotNull(), "Wholesale")
        .otherwise("Retail")
    )


def redirected() -> Column:
    """The sale belongs to the source channel: a supplier-store order, or a
    parts-counter order whose lead came from another channel.  Unknown is no."""
    own = F.col("own_product")
    cond = (own == "SupplierStore") | (
        (own == "VirtualPartsCounter") & (F.col("lead_source_hash") != F.col("lead_fulfillment_hash"))
    )
    return F.coalesce(cond, F.lit(False))


def channel_owner_id() -> Column:
    return F.when(F.col("redirected"), F.col("src_customer_id")).otherwise(F.col("own_customer_id"))


def channel_owner_label() -> Column:
    return F.when(F.col("redirected"), F.col("src_acct_account_name")).otherwise(F.col("own_acct_account_name"))


def channel_type() -> Column:
    return F.when(F.col("redirected"), F.col("src_product")).otherwise(F.col("own_product"))


def channel_id() -> Column:
    return F.when(F.col("redirected"), F.col("src_hash")).otherwise(F.col("own_hash"))


def channel_label_rule() -> Column:
    """The label the channel's kind calls for, before any fallback."""
    own = F.col("own_product")
    return (
        F.when(F.col("redirected"), F.col("src_domain"))
        .when(own == "VirtualPartsCounter", counter_label(F.col("own_acct_cid"), F.col("own_acct_account_name")))
        .when(own == "Wholesale", F.col("own_domain"))
        .when(own.isin("eBay", "Amazon", "Walmart") & F.col("own_name").isNotNull(), F.col("own_name"))
        .when(own == "Webstore", F.col("own_domain"))
        .when(own == "PluginStore", F.col("own_install_url"))
    )


def channel_label() -> Column:
    """Rule label, else the source channel's hash, else the own channel's hash."""
    return F.coalesce(channel_label_rule(), F.col("src_hash"), F.col("own_hash"))


def channel_tier() -> Column:
    """Tier 1 for leads from a seeded Tier 1 superstore, Tier 3 for sellers
    with a dealer code, else Other."""
    return (
        F.when(F.col("src_tier") == "Tier 1", "Tier 1")
        .when(F.col("dealer_dealer_code").isNotNull(), "Tier 3")
        .otherwise("Other")
    )


def when_brand_ok(c: str) -> Column:
    return F.when(F.col("brand_ok"), F.col(c))


# ---- the report -------------------------------------------------------------------


def report_columns() -> list[Column]:
    """The 66 report columns, in report order."""
    return [
        F.col("order_type").alias("sales_order_type"),
        F.col("item_id").alias("sales_order_item_identifier"),
        F.col("parent_order_number").alias("sales_order_parent_order_identifier"),
        F.col("item_core_charge").alias("sales_order_item_core_charge_amount"),
        F.col("item_price").alias("sales_order_item_amount"),
        money_or_zero("cost_cost").alias("sales_order_item_est_dealer_net"),
        F.col("item_tax_amount").alias("sales_order_item_sales_tax"),
        money_or_zero("pay_manufacturer_shipping_discount_amount").alias("sales_order_manufacturer_shipping_discount_amount"),
        money_or_zero("pay_retailer_shipping_discount_amount").alias("sales_order_retailer_shipping_discount_amount"),
        money_or_zero("item_manufacturer_item_discount_amount").alias("sales_order_item_manufacturer_item_discount_amount"),
        money_or_zero("item_retailer_item_discount_amount").alias("sales_order_item_retailer_item_discount_amount"),
        F.col("order_number").alias("sales_order_identifier"),
        F.col("channel_order_number").alias("sales_order_channel_order_identifier"),
        F.col("customer_id").alias("sales_order_seller_identifier"),
        F.col("seller_name").alias("sales_order_seller_label"),
        F.col("item_product_id_stripped").alias("sales_order_item_part_number"),
        F.col("item_product_type").alias("saler_order_item_rp_product_type"),
        F.col("item_category_name").alias("sales_order_item_part_category"),
        F.col("item_sub_category_name").alias("sales_order_item_part_subcategory"),
        F.col("item_component_name").alias("sales_order_item_part_type"),
        F.col("item_car_year").alias("sales_order_item_vehicle_year_selected"),
        F.col("item_car_make").alias("sales_order_item_vehicle_make_selected"),
        F.col("item_car_model").alias("sales_order_item_vehicle_model_selected"),
        F.col("item_brand").alias("sales_order_item_brand_label"),
        F.col("own_acct_parentid").alias("sales_order_parent_account_identifier"),
        F.col("own_acct_parent_name").alias("sales_order_parent_account_label"),
        F.col("channel_owner_id").alias("sales_order_sales_channel_owner_identifier"),
        F.col("channel_owner_label").alias("sales_order_sales_channel_owner_label"),
        when_brand_ok("dealer_oem_cid").alias("sales_order_item_brand_owner_identifier"),
        when_brand_ok("dealer_oem_account").alias("sales_order_item_brand_owner_label"),
        when_brand_ok("dealer_oem_account_id").alias("sales_order_item_franchiser_account_identifier"),
        when_brand_ok("dealer_oem_account").alias("sales_order_item_franchiser_account_label"),
        when_brand_ok("dealer_account_id").alias("sales_order_item_franchisee_id"),
        when_brand_ok("dealer_account_name").alias("sales_order_item_franchisee_label"),
        when_brand_ok("dealer_dealer_code").alias("sales_order_item_franchisee_code"),
        when_brand_ok("dealer_dealer_name").alias("sales_order_item_franchisee_name"),
        when_brand_ok("dealer_region").alias("sales_order_item_franchiser_geographic_level_1"),
        when_brand_ok("dealer_area").alias("sales_order_item_franchiser_geographic_level_2"),
        when_brand_ok("dealer_market").alias("sales_order_item_franchiser_geographic_level_3"),
        F.col("channel_tier").alias("sales_order_channel_tier"),
        F.col("channel_type").alias("sales_order_sales_channel_type"),
        F.col("channel_id").alias("sales_order_sales_channel_identifier"),
        F.col("channel_label").alias("sales_order_sales_channel_label"),
        F.col("placed_ts").alias("sales_order_placed_time_stamp"),
        F.col("updated_ts").alias("sales_order_updated_time_stamp"),
        F.col("order_status").alias("sales_order_status"),
        F.col("cancel_reason").alias("sales_order_cancel_reason"),
        F.col("order_substatus").alias("sales_order_cancel_subreason"),
        F.col("buyer_comments").alias("sales_order_cancel_note"),
        F.col("order_currency").alias("sales_order_currency"),
        F.col("shipping_amount").alias("sales_order_shipping_amount"),
        F.col("subtotal_amount").alias("sales_order_subtotal_amount"),
        F.col("total_amount").alias("sales_order_total_amount"),
        F.col("shipping_tax_amount").alias("sales_order_shipping_tax_amount"),
        F.col("shipping_discount_amount").alias("sales_order_shipping_discount_amount"),
        F.col("admin_discount_amount").alias("sales_order_admin_discount_amount"),
        F.col("handling_amount").alias("sales_order_handling_amount"),
        F.col("handling_tax_amount").alias("sales_order_handling_tax_amount"),
        F.col("retail_delivery_fee").alias("sales_order_retail_delivery_fee"),
        F.col("shipping_insurance_amount").alias("sales_order_shipping_insurance"),
        F.col("ship_country_code").alias("sales_order_shipping_country"),
        F.col("ship_state_code").alias("sales_order_shipping_state_province"),
        F.col("own_acct_country_code").alias("sales_order_seller_country"),
        F.col("own_acct_state").alias("sales_order_seller_state_province"),
        F.col("pay_payment_method").alias("sales_order_initial_successful_payment_method"),
        F.col("item_quantity").alias("sales_order_item_quantity"),
    ]


REPORT_INPUTS = [
    "order_feed",
    "order_extended",
    "order_items",
    "sellers",
    "leads",
    "channels",
    "accounts",
    "dealers",
    "brands",
    "part_costs",
    "order_payments",
    "shipping_addresses",
]


def attach_tier_seed(rows: DataFrame, tier_seed: DataFrame) -> DataFrame:
    """Take the source tier from a seed of (hash, category) joined on the lead's
    source hash, instead of the source channel's own tier column.

    The seed is a small static list; the join is size-decided like the others.
    """
    seed = prefixed(tier_seed, "seed_", ["hash", "category"])
    return (
        rows.drop("src_tier")
        .join(seed, F.col("lead_source_hash") == F.col("seed_hash"), "left")
        .withColumnRenamed("seed_category", "src_tier")
        .drop("seed_hash")
    )


def attributed_orders(orders: DataFrame, t: dict[str, DataFrame]) -> DataFrame:
    """Canceled orders of real sellers with every order-level lookup and classification.

    ``t`` may hold a ``tier_seed`` (hash, category); without it the source
    channel's ``tier`` column is the seed.
    """
    # Orders without items drop out at the item join, so the order_items
    # table is read once, by that join.
    rows = reported_orders(orders, t["sellers"], None)
    rows = attach_lead(rows, t["leads"])
    rows = attach_own_channel(rows, t["channels"])
    rows = attach_source_channel(rows, t["channels"])
    if t.get("tier_seed") is not None:
        rows = attach_tier_seed(rows, t["tier_seed"])
    rows = attach_own_account(rows, t["accounts"])
    rows = attach_source_account(rows, t["accounts"])
    rows = attach_address(rows, t["shipping_addresses"])
    rows = attach_payment(rows, t["order_payments"])
    rows = attach_dealers(rows, t["dealers"])
    return (
        rows.withColumn("redirected", redirected())
        .withColumn("order_type", order_type())
        .withColumn("channel_owner_id", channel_owner_id())
        .withColumn("channel_owner_label", channel_owner_label())
        .withColumn("channel_type", channel_type())
        .withColumn("channel_id", channel_id())
        .withColumn("channel_label", channel_label())
        .withColumn("channel_tier", channel_tier())
    )


#: Orders whose wide item rows one task can sort and compare at once in little memory.
ORDERS_TOGETHER = 5_000


def in_small_parts(rows: DataFrame, orders: int) -> DataFrame:
    """``rows`` by order number, in parts that hold few of the ``orders`` however many there are."""
    spark, parts = rows.sparkSession, -(-orders // ORDERS_TOGETHER)
    if parts <= spark.sparkContext.defaultParallelism:
        return rows
    # With fewer parts than other shuffles have, joins shuffle the rows again; with as many, Spark merges the parts.
    return rows.repartition(max(parts, int(spark.conf.get("spark.sql.shuffle.partitions")) + 1), "order_number")


def build_report(orders: DataFrame, t: dict[str, DataFrame], order_count: int = 0) -> DataFrame:
    """The 66-column item report from the canceled-orders table and lookups.

    Where the number of orders is known, ``order_count`` keeps the tasks that join the
    items and drop repeated rows small.
    """
    rows = in_small_parts(attributed_orders(orders, t), order_count)
    rows = attach_items(rows, t["order_items"])
    rows = attach_part_cost(rows, t["part_costs"])
    rows = flag_brand_match(rows, t["brands"])
    return rows.select(*report_columns()).distinct()


def read_inputs(spark: SparkSession, root: str, names: list[str] | None = None) -> dict[str, DataFrame]:
    return {n: read_table(spark, root, n) for n in (names or REPORT_INPUTS)}


def canceled_items_report(spark: SparkSession, root: str) -> DataFrame:
    """The item-level canceled-orders report over the tables under ``root``."""
    t = read_inputs(spark, root)
    return build_report(canceled_orders(spark, root), t)


# ---- reference SQL (DuckDB) ---------------------------------------------------


REPORTED_CTE = canceled_orders_cte() + """,
reported AS (
    SELECT co.*, s.name AS seller_name
    FROM canceled_orders co
    JOIN sellers s ON s.id = co.customer_id AND s.is_test_account = 0
    WHERE co.order_number IS NOT NULL
      AND EXISTS (SELECT 1 FROM order_items i WHERE i.order_number = co.order_number AND i.id IS NOT NULL)
)"""

# Order-level attribution over the combined lookup rows of each reported order.
ATTRIBUTED_CTE = REPORTED_CTE + """,
attributed AS (
    SELECT o.*,
        lg.source_hash AS lead_source_hash, lg.fulfillment_hash AS lead_fulfillment_hash,
        own.hash AS own_hash, own.customer_id AS own_customer_id, own.product AS own_product, own.name AS own_name,
        own.domain AS own_domain, own.install_url AS own_install_url,
        src.hash AS src_hash, src.customer_id AS src_customer_id, src.product AS src_product,
        src.domain AS src_domain, src.tier AS src_tier,
        oa.cid AS own_acct_cid, oa.account_name AS own_acct_account_name, oa.parentid AS own_acct_parentid,
        oa.parent_name AS own_acct_parent_name, oa.country_code AS own_acct_country_code, oa.state AS own_acct_state,
        sa.account_name AS src_acct_account_name,
        COALESCE(own.product = 'SupplierStore'
                 OR (own.product = 'VirtualPartsCounter' AND lg.source_hash <> lg.fulfillment_hash), FALSE) AS redirected
    FROM reported o
    LEFT JOIN leads lg ON lg.order_number = o.order_number
    LEFT JOIN channels own ON own.hash = o.product_hash
    LEFT JOIN channels src ON src.hash = lg.source_hash
    LEFT JOIN accounts oa ON oa.cid = own.customer_id
    LEFT JOIN accounts sa ON sa.cid = src.customer_id
),
classified AS (
    SELECT *,
        CASE WHEN own_product = 'Wholesale' THEN 'Wholesale'
             WHEN own_product = 'SupplierStore' AND src_product = 'Wholesale' THEN 'Wholesale'
             WHEN type = 'PURCHASE_ORDER' AND parent_order_number IS NOT NULL THEN 'Wholesale'
             ELSE 'Retail' END AS order_type,
        CASE WHEN redirected THEN src_customer_id ELSE own_customer_id END AS channel_owner_id,
        CASE WHEN redirected THEN src_acct_account_name ELSE own_acct_account_name END AS channel_owner_label,
        CASE WHEN redirected THEN src_product ELSE own_product END AS channel_type,
        CASE WHEN redirected THEN src_hash ELSE own_hash END AS channel_id,
        CASE WHEN redirected THEN src_domain
             WHEN own_product = 'VirtualPartsCounter' THEN 'VPC ' || CAST(own_acct_cid AS VARCHAR) || ' ' || own_acct_account_name
             WHEN own_product = 'Wholesale' THEN own_domain
             WHEN own_product IN ('eBay', 'Amazon', 'Walmart') AND own_name IS NOT NULL THEN own_name
             WHEN own_product = 'Webstore' THEN own_domain
             WHEN own_product = 'PluginStore' THEN own_install_url END AS label_rule
    FROM attributed
)"""

CANCELED_ITEMS_REPORT_SQL = "WITH " + ATTRIBUTED_CTE + """,
brand_pairs AS (SELECT DISTINCT account_id, brand FROM brands)
SELECT DISTINCT
    c.order_type AS sales_order_type,
    i.id AS sales_order_item_identifier,
    c.parent_order_number AS sales_order_parent_order_identifier,
    i.core_charge AS sales_order_item_core_charge_amount,
    i.price AS sales_order_item_amount,
    COALESCE(pc.cost, CAST(0 AS DECIMAL(19,2))) AS sales_order_item_est_dealer_net,
    i.tax_amount AS sales_order_item_sales_tax,
    COALESCE(p.manufacturer_shipping_discount_amount, CAST(0 AS DECIMAL(19,2))) AS sales_order_manufacturer_shipping_discount_amount,
    COALESCE(p.retailer_shipping_discount_amount, CAST(0 AS DECIMAL(19,2))) AS sales_order_retailer_shipping_discount_amount,
    COALESCE(i.manufacturer_item_discount_amount, CAST(0 AS DECIMAL(19,2))) AS sales_order_item_manufacturer_item_discount_amount,
    COALESCE(i.retailer_item_discount_amount, CAST(0 AS DECIMAL(19,2))) AS sales_order_item_retailer_item_discount_amount,
    c.order_number AS sales_order_identifier,
    c.channel_order_number AS sales_order_channel_order_identifier,
    c.customer_id AS sales_order_seller_identifier,
    c.seller_name AS sales_order_seller_label,
    i.product_id_stripped AS sales_order_item_part_number,
    i.product_type AS saler_order_item_rp_product_type,
    i.category_name AS sales_order_item_part_category,
    i.sub_category_name AS sales_order_item_part_subcategory,
    i.component_name AS sales_order_item_part_type,
    i.car_year AS sales_order_item_vehicle_year_selected,
    i.car_make AS sales_order_item_vehicle_make_selected,
    i.car_model AS sales_order_item_vehicle_model_selected,
    i.brand AS sales_order_item_brand_label,
    c.own_acct_parentid AS sales_order_parent_account_identifier,
    c.own_acct_parent_name AS sales_order_parent_account_label,
    c.channel_owner_id AS sales_order_sales_channel_owner_identifier,
    c.channel_owner_label AS sales_order_sales_channel_owner_label,
    CASE WHEN bp.account_id IS NOT NULL THEN d.oem_cid END AS sales_order_item_brand_owner_identifier,
    CASE WHEN bp.account_id IS NOT NULL THEN d.oem_account END AS sales_order_item_brand_owner_label,
    CASE WHEN bp.account_id IS NOT NULL THEN d.oem_account_id END AS sales_order_item_franchiser_account_identifier,
    CASE WHEN bp.account_id IS NOT NULL THEN d.oem_account END AS sales_order_item_franchiser_account_label,
    CASE WHEN bp.account_id IS NOT NULL THEN d.account_id END AS sales_order_item_franchisee_id,
    CASE WHEN bp.account_id IS NOT NULL THEN d.account_name END AS sales_order_item_franchisee_label,
    CASE WHEN bp.account_id IS NOT NULL THEN d.dealer_code END AS sales_order_item_franchisee_code,
    CASE WHEN bp.account_id IS NOT NULL THEN d.dealer_name END AS sales_order_item_franchisee_name,
    CASE WHEN bp.account_id IS NOT NULL THEN d.region END AS sales_order_item_franchiser_geographic_level_1,
    CASE WHEN bp.account_id IS NOT NULL THEN d.area END AS sales_order_item_franchiser_geographic_level_2,
    CASE WHEN bp.account_id IS NOT NULL THEN d.market END AS sales_order_item_franchiser_geographic_level_3,
    CASE WHEN c.src_tier = 'Tier 1' THEN 'Tier 1' WHEN d.dealer_code IS NOT NULL THEN 'Tier 3' ELSE 'Other' END
        AS sales_order_channel_tier,
    c.channel_type AS sales_order_sales_channel_type,
    c.channel_id AS sales_order_sales_channel_identifier,
    COALESCE(c.label_rule, c.src_hash, c.own_hash) AS sales_order_sales_channel_label,
    c.placed_ts AS sales_order_placed_time_stamp,
    c.updated_ts AS sales_order_updated_time_stamp,
    c.order_status AS sales_order_status,
    c.cancel_reason AS sales_order_cancel_reason,
    c.order_substatus AS sales_order_cancel_subreason,
    c.buyer_comments AS sales_order_cancel_note,
    c.order_currency AS sales_order_currency,
    c.shipping_amount AS sales_order_shipping_amount,
    c.subtotal_amount AS sales_order_subtotal_amount,
    c.total_amount AS sales_order_total_amount,
    c.shipping_tax_amount AS sales_order_shipping_tax_amount,
    c.shipping_discount_amount AS sales_order_shipping_discount_amount,
    c.admin_discount_amount AS sales_order_admin_discount_amount,
    c.handling_amount AS sales_order_handling_amount,
    c.handling_tax_amount AS sales_order_handling_tax_amount,
    c.retail_delivery_fee AS sales_order_retail_delivery_fee,
    c.shipping_insurance_amount AS sales_order_shipping_insurance,
    sh.country_code AS sales_order_shipping_country,
    sh.state_code AS sales_order_shipping_state_province,
    c.own_acct_country_code AS sales_order_seller_country,
    c.own_acct_state AS sales_order_seller_state_province,
    p.payment_method AS sales_order_initial_successful_payment_method,
    i.quantity AS sales_order_item_quantity
FROM classified c
LEFT JOIN shipping_addresses sh ON sh.id = c.shipping_address_id
LEFT JOIN order_payments p ON p.order_number = c.order_number
LEFT JOIN dealers d ON d.cid = c.customer_id
JOIN order_items i ON i.order_number = c.order_number AND i.id IS NOT NULL
LEFT JOIN part_costs pc ON pc.part_number_stripped = i.product_id_stripped AND pc.brand = i.brand
                       AND pc.country = c.own_acct_country_code
LEFT JOIN brand_pairs bp ON bp.account_id = d.oem_account_id AND bp.brand = i.brand"""
