"""Attribution of reported canceled orders, one rule family at a time.

Each query joins only the lookups its rule needs and returns distinct rows,
so repeated lookup rows show up as extra rows exactly as they would in the
report.  The rules themselves live in ``cancellens.plans.report``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cancellens.functions.columns import money_or_zero
from cancellens.plans.orders import canceled_orders, cancellations
from cancellens.plans.report import (
    ATTRIBUTED_CTE,
    CANCELED_ITEMS_REPORT_SQL,
    REPORTED_CTE,
    attach_address,
    attach_dealers,
    attach_items,
    attach_lead,
    attach_own_account,
    attach_own_channel,
    attach_part_cost,
    attach_payment,
    attach_source_account,
    attach_source_channel,
    build_report,
    channel_id,
    channel_label,
    channel_label_rule,
    channel_owner_id,
    channel_owner_label,
    channel_tier,
    channel_type,
    flag_brand_match,
    order_type,
    read_inputs,
    redirected,
    reported_orders,
)
from cancellens.sources.tables import read_table


def _reported(spark: SparkSession, root: str) -> DataFrame:
    return reported_orders(
        cancellations(spark, root), read_table(spark, root, "sellers"), read_table(spark, root, "order_items")
    )


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


# ---- order type ----------------------------------------------------------------


def order_type_pairs(reported: DataFrame, leads: DataFrame, channels: DataFrame) -> DataFrame:
    rows = attach_source_channel(attach_own_channel(attach_lead(reported, leads), channels), channels)
    return rows.select("order_number", order_type().alias("order_type")).distinct()


def order_type_classification(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (order, Wholesale/Retail) pairs of the reported canceled orders."""
    return order_type_pairs(_reported(spark, root), _t(spark, root, "leads"), _t(spark, root, "channels"))


# ---- sales channel ---------------------------------------------------------------


def channel_rows(reported: DataFrame, leads: DataFrame, channels: DataFrame, accounts: DataFrame) -> DataFrame:
    """Reported orders with lead, own and source channel and both accounts."""
    rows = attach_lead(reported, leads)
    rows = attach_own_channel(rows, channels)
    rows = attach_source_channel(rows, channels)
    rows = attach_own_account(rows, accounts)
    rows = attach_source_account(rows, accounts)
    return rows.withColumn("redirected", redirected())


ATTRIBUTION_COLUMNS = ["order_number", "channel_id", "channel_type", "channel_owner_id", "channel_owner_label", "channel_label"]


def channel_attribution_rows(reported: DataFrame, t: dict[str, DataFrame]) -> DataFrame:
    rows = channel_rows(reported, t["leads"], t["channels"], t["accounts"])
    return rows.select(
        "order_number",
        channel_id().alias("channel_id"),
        channel_type().alias("channel_type"),
        channel_owner_id().alias("channel_owner_id"),
        channel_owner_label().alias("channel_owner_label"),
        channel_label().alias("channel_label"),
    ).distinct()


def channel_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Sales channel id, type, owner and label of each reported canceled order."""
    t = read_inputs(spark, root, ["leads", "channels", "accounts"])
    return channel_attribution_rows(_reported(spark, root), t)


def channel_label_fallbacks(spark: SparkSession, root: str) -> DataFrame:
    """Per channel type: how often the label came from its rule or fell back to a hash."""
    t = read_inputs(spark, root, ["leads", "channels", "accounts"])
    rows = channel_rows(_reported(spark, root), t["leads"], t["channels"], t["accounts"])
    rule = channel_label_rule()
    source = (
        F.when(rule.isNotNull(), "rule")
        .when(F.col("src_hash").isNotNull(), "source_hash")
        .when(F.col("own_hash").isNotNull(), "own_hash")
        .otherwise("none")
    )
    labelled = rows.select(
        *[c.alias(n) for c, n in zip(
            [F.col("order_number"), channel_id(), channel_type(), channel_owner_id(), channel_owner_label(), channel_label()],
            ATTRIBUTION_COLUMNS,
        )],
        source.alias("label_source"),
    ).distinct()
    return labelled.groupBy("channel_type").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("label_source") == "rule").alias("from_rule"),
        F.count_if(F.col("label_source") == "source_hash").alias("from_source_hash"),
        F.count_if(F.col("label_source") == "own_hash").alias("from_own_hash"),
        F.count_if(F.col("label_source") == "none").alias("no_label"),
    )


# ---- tier -----------------------------------------------------------------------------


def channel_tier_assignment(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (order, tier) pairs: seeded Tier 1 source, Tier 3 dealer, or Other."""
    rows = attach_lead(_reported(spark, root), _t(spark, root, "leads"))
    rows = attach_source_channel(rows, _t(spark, root, "channels"))
    rows = attach_dealers(rows, _t(spark, root, "dealers"))
    return rows.select("order_number", channel_tier().alias("channel_tier")).distinct()


# ---- franchise ---------------------------------------------------------------------------

FRANCHISE_COLUMNS = [
    ("dealer_oem_account_id", "franchiser_id"),
    ("dealer_oem_account", "franchiser_label"),
    ("dealer_oem_cid", "brand_owner_id"),
    ("dealer_account_id", "franchisee_id"),
    ("dealer_account_name", "franchisee_label"),
    ("dealer_dealer_code", "franchisee_dealer_code"),
    ("dealer_dealer_name", "franchisee_dealer_name"),
    ("dealer_region", "region_primary"),
    ("dealer_area", "region_secondary"),
    ("dealer_market", "region_tertiary"),
]


def franchise_rows(reported: DataFrame, order_items: DataFrame, dealers: DataFrame, brands: DataFrame) -> DataFrame:
    rows = attach_dealers(reported.select("order_number", "customer_id"), dealers)
    rows = attach_items(rows, order_items)
    rows = flag_brand_match(rows, brands)
    return rows.select(
        "order_number",
        F.col("item_id"),
        *[F.when(F.col("brand_ok"), F.col(src)).alias(dst) for src, dst in FRANCHISE_COLUMNS],
    ).distinct()


def franchise_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Franchiser, franchisee and geography of each canceled item, when the
    dealer's manufacturer owns the item's brand."""
    return franchise_rows(
        _reported(spark, root), _t(spark, root, "order_items"), _t(spark, root, "dealers"), _t(spark, root, "brands")
    )


# ---- money -------------------------------------------------------------------------------


def item_cost_and_discounts(spark: SparkSession, root: str) -> DataFrame:
    """Estimated dealer net and discount shares of each canceled item (0.00 when unknown)."""
    t = read_inputs(spark, root, ["order_items", "channels", "accounts", "part_costs", "order_payments"])
    rows = _reported(spark, root).select("order_number", "product_hash")
    rows = attach_own_channel(rows, t["channels"])
    rows = attach_own_account(rows, t["accounts"])
    rows = attach_payment(rows, t["order_payments"])
    rows = attach_items(rows, t["order_items"])
    rows = attach_part_cost(rows, t["part_costs"])
    return rows.select(
        "order_number",
        "item_id",
        money_or_zero("cost_cost").alias("est_dealer_net"),
        money_or_zero("pay_manufacturer_shipping_discount_amount").alias("manufacturer_shipping_discount_amount"),
        money_or_zero("pay_retailer_shipping_discount_amount").alias("retailer_shipping_discount_amount"),
        money_or_zero("item_manufacturer_item_discount_amount").alias("manufacturer_item_discount_amount"),
        money_or_zero("item_retailer_item_discount_amount").alias("retailer_item_discount_amount"),
    ).distinct()


# ---- geography and payment -----------------------------------------------------------------


def geography_rows(reported: DataFrame, t: dict[str, DataFrame]) -> DataFrame:
    rows = attach_address(reported, t["shipping_addresses"])
    rows = attach_own_channel(rows, t["channels"])
    rows = attach_own_account(rows, t["accounts"])
    rows = attach_payment(rows, t["order_payments"])
    return rows.select(
        "order_number",
        F.col("ship_country_code").alias("shipping_country"),
        F.col("ship_state_code").alias("shipping_state"),
        F.col("own_acct_country_code").alias("seller_country"),
        F.col("own_acct_state").alias("seller_state"),
        F.col("own_acct_parentid").alias("parent_company_id"),
        F.col("own_acct_parent_name").alias("parent_company_label"),
        F.col("pay_payment_method").alias("payment_method"),
    ).distinct()


def order_geography_and_payment(spark: SparkSession, root: str) -> DataFrame:
    """Shipping and seller location, parent company and payment method per order."""
    t = read_inputs(spark, root, ["shipping_addresses", "channels", "accounts", "order_payments"])
    return geography_rows(_reported(spark, root), t)


# ---- diagnostics of the report ----------------------------------------------------------------


def report_exclusions(spark: SparkSession, root: str) -> DataFrame:
    """Canceled orders that never reach the report, with the first reason."""
    orders = cancellations(spark, root).where(F.col("order_number").isNotNull())
    sellers = _t(spark, root, "sellers").select(F.col("id").alias("s_id"), F.col("is_test_account").alias("s_flag"))
    with_items = (
        _t(spark, root, "order_items")
        .where(F.col("id").isNotNull())
        .select(F.col("order_number").alias("i_order_number"))
        .distinct()
        .withColumn("has_items", F.lit(True))
    )
    rows = orders.select("order_number", "customer_id").join(
        sellers, F.col("customer_id") == F.col("s_id"), "left"
    ).join(with_items, F.col("order_number") == F.col("i_order_number"), "left")
    reason = (
        F.when(F.col("s_id").isNull(), "unknown_seller")
        .when(F.col("s_flag").isNotNull() & (F.col("s_flag") != 0), "test_seller")
        .when(F.col("s_flag").isNull(), "unflagged_seller")
        .when(F.col("has_items").isNull(), "no_items")
    )
    return rows.select("order_number", "customer_id", reason.alias("reason")).where(F.col("reason").isNotNull())


LOOKUP_KEYS = {
    "sellers": ["id"],
    "leads": ["order_number"],
    "channels": ["hash"],
    "accounts": ["cid"],
    "part_costs": ["part_number_stripped", "brand", "country"],
    "order_payments": ["order_number"],
    "shipping_addresses": ["id"],
}


def lookup_key_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Lookup keys held by more than one row, with total and distinct row counts.

    Two aggregation levels: whole rows are counted first (map-side combined),
    then per key, so a hot key never gathers its rows in one place.
    """
    out = None
    for name, keys in LOOKUP_KEYS.items():
        df = _t(spark, root, name)
        complete = None
        for k in keys:
            complete = F.col(k).isNotNull() if complete is None else complete & F.col(k).isNotNull()
        per_row = df.where(complete).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        per_key = (
            per_row.groupBy(*keys)
            .agg(F.sum("_n").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"))
            .where(F.col("row_count") > 1)
            .select(
                F.lit(name).alias("lookup"),
                F.concat_ws("|", *[F.col(k).cast("string") for k in keys]).alias("key_value"),
                F.col("row_count").cast("bigint").alias("row_count"),
                F.col("distinct_rows").cast("bigint").alias("distinct_rows"),
            )
        )
        out = per_key if out is None else out.unionByName(per_key)
    return out


def report_join_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per lookup: reported orders, and those that find no row in it.

    Orders are counted per lookup and key before the one join with the keys that the
    lookups hold, so a key takes part once, however many orders or lookup rows have it.
    """
    leads, channels = _t(spark, root, "leads"), _t(spark, root, "channels")
    known_source = leads.join(channels, F.col("source_hash") == F.col("hash"), "left_semi")
    with_account = channels.join(_t(spark, root, "accounts"), F.col("customer_id") == F.col("cid"), "left_semi")
    # Lookup: the order's key, and the rows and column that hold it.
    lookups = {
        "lead": ("order_number", leads, "order_number"),
        "own_channel": ("product_hash", channels, "hash"),
        "source_channel": ("order_number", known_source, "order_number"),
        "own_account": ("product_hash", with_account, "hash"),
        "dealer": ("customer_id", _t(spark, root, "dealers"), "cid"),
        "payment": ("order_number", _t(spark, root, "order_payments"), "order_number"),
        "shipping_address": ("shipping_address_id", _t(spark, root, "shipping_addresses"), "id"),
    }

    def keyed(name: str, column: str) -> list[Column]:
        return [F.lit(name).alias("lookup"), F.col(column).cast("string").alias("key")]

    sought = (
        _reported(spark, root)
        .select(F.inline(F.array(*[F.struct(*keyed(name, column)) for name, (column, _, _) in lookups.items()])))
        .groupBy("lookup", "key")
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    held = reduce(DataFrame.unionAll, [rows.select(*keyed(name, column)) for name, (_, rows, column) in lookups.items()])
    found = sought.join(held.distinct().withColumn("held", F.lit(True)), ["lookup", "key"], "left")

    def orders(which: Column) -> Column:
        return F.coalesce(F.sum(F.when(which, F.col("orders"))), F.lit(0))

    counts = found.agg(
        orders(F.col("lookup") == "lead").alias("orders"),
        *[orders((F.col("lookup") == name) & F.col("held").isNull()).alias(f"u_{name}") for name in lookups],
    )
    rows = F.explode(
        F.array(*[F.struct(F.lit(name).alias("lookup"), F.col(f"u_{name}").alias("unmatched")) for name in lookups])
    )
    return counts.select(F.col("orders"), rows.alias("r")).select("r.lookup", "orders", "r.unmatched")


def report_row_multiplicity(spark: SparkSession, root: str) -> DataFrame:
    """Report rows per canceled item; ``multiplied`` flags items with more than one."""
    report = build_report(canceled_orders(spark, root), read_inputs(spark, root))
    return (
        report.groupBy(
            F.col("sales_order_identifier").alias("order_number"),
            F.col("sales_order_item_identifier").alias("item_id"),
        )
        .agg(F.count(F.lit(1)).alias("report_rows"))
        .withColumn("multiplied", F.col("report_rows") > 1)
    )


# ---- reference SQL (DuckDB) ---------------------------------------------------


ORDER_TYPE_CLASSIFICATION_SQL = "WITH " + ATTRIBUTED_CTE + """
SELECT DISTINCT order_number, order_type FROM classified"""

CHANNEL_ATTRIBUTION_SQL = "WITH " + ATTRIBUTED_CTE + """
SELECT DISTINCT order_number, channel_id, channel_type, channel_owner_id, channel_owner_label,
       COALESCE(label_rule, src_hash, own_hash) AS channel_label
FROM classified"""

CHANNEL_LABEL_FALLBACKS_SQL = "WITH " + ATTRIBUTED_CTE + """,
rows AS (
    SELECT DISTINCT order_number, channel_id, channel_type, channel_owner_id, channel_owner_label,
           COALESCE(label_rule, src_hash, own_hash) AS channel_label,
           CASE WHEN label_rule IS NOT NULL THEN 'rule' WHEN src_hash IS NOT NULL THEN 'source_hash'
                WHEN own_hash IS NOT NULL THEN 'own_hash' ELSE 'none' END AS label_source
    FROM classified
)
SELECT channel_type, count(*) AS rows,
       count(*) FILTER (WHERE label_source = 'rule') AS from_rule,
       count(*) FILTER (WHERE label_source = 'source_hash') AS from_source_hash,
       count(*) FILTER (WHERE label_source = 'own_hash') AS from_own_hash,
       count(*) FILTER (WHERE label_source = 'none') AS no_label
FROM rows GROUP BY channel_type"""

CHANNEL_TIER_ASSIGNMENT_SQL = "WITH " + REPORTED_CTE + """
SELECT DISTINCT o.order_number,
       CASE WHEN src.tier = 'Tier 1' THEN 'Tier 1' WHEN d.dealer_code IS NOT NULL THEN 'Tier 3' ELSE 'Other' END AS channel_tier
FROM reported o
LEFT JOIN leads lg ON lg.order_number = o.order_number
LEFT JOIN channels src ON src.hash = lg.source_hash
LEFT JOIN dealers d ON d.cid = o.customer_id"""

FRANCHISE_ROWS_CTE = REPORTED_CTE + """,
brand_pairs AS (SELECT DISTINCT account_id, brand FROM brands),
franchise AS (
    SELECT DISTINCT o.order_number, i.id AS item_id,
        CASE WHEN bp.account_id IS NOT NULL THEN d.oem_account_id END AS franchiser_id,
        CASE WHEN bp.account_id IS NOT NULL THEN d.oem_account END AS franchiser_label,
        CASE WHEN bp.account_id IS NOT NULL THEN d.oem_cid END AS brand_owner_id,
        CASE WHEN bp.account_id IS NOT NULL THEN d.account_id END AS franchisee_id,
        CASE WHEN bp.account_id IS NOT NULL THEN d.account_name END AS franchisee_label,
        CASE WHEN bp.account_id IS NOT NULL THEN d.dealer_code END AS franchisee_dealer_code,
        CASE WHEN bp.account_id IS NOT NULL THEN d.dealer_name END AS franchisee_dealer_name,
        CASE WHEN bp.account_id IS NOT NULL THEN d.region END AS region_primary,
        CASE WHEN bp.account_id IS NOT NULL THEN d.area END AS region_secondary,
        CASE WHEN bp.account_id IS NOT NULL THEN d.market END AS region_tertiary
    FROM reported o
    JOIN order_items i ON i.order_number = o.order_number AND i.id IS NOT NULL
    LEFT JOIN dealers d ON d.cid = o.customer_id
    LEFT JOIN brand_pairs bp ON bp.account_id = d.oem_account_id AND bp.brand = i.brand
)"""

FRANCHISE_ATTRIBUTION_SQL = "WITH " + FRANCHISE_ROWS_CTE + "\nSELECT * FROM franchise"

ITEM_COST_AND_DISCOUNTS_SQL = "WITH " + REPORTED_CTE + """
SELECT DISTINCT o.order_number, i.id AS item_id,
    COALESCE(pc.cost, CAST(0 AS DECIMAL(19,2))) AS est_dealer_net,
    COALESCE(p.manufacturer_shipping_discount_amount, CAST(0 AS DECIMAL(19,2))) AS manufacturer_shipping_discount_amount,
    COALESCE(p.retailer_shipping_discount_amount, CAST(0 AS DECIMAL(19,2))) AS retailer_shipping_discount_amount,
    COALESCE(i.manufacturer_item_discount_amount, CAST(0 AS DECIMAL(19,2))) AS manufacturer_item_discount_amount,
    COALESCE(i.retailer_item_discount_amount, CAST(0 AS DECIMAL(19,2))) AS retailer_item_discount_amount
FROM reported o
JOIN order_items i ON i.order_number = o.order_number AND i.id IS NOT NULL
LEFT JOIN channels own ON own.hash = o.product_hash
LEFT JOIN accounts oa ON oa.cid = own.customer_id
LEFT JOIN part_costs pc ON pc.part_number_stripped = i.product_id_stripped AND pc.brand = i.brand AND pc.country = oa.country_code
LEFT JOIN order_payments p ON p.order_number = o.order_number"""

GEOGRAPHY_CTE = REPORTED_CTE + """,
geography AS (
    SELECT DISTINCT o.order_number, sh.country_code AS shipping_country, sh.state_code AS shipping_state,
        oa.country_code AS seller_country, oa.state AS seller_state, oa.parentid AS parent_company_id,
        oa.parent_name AS parent_company_label, p.payment_method
    FROM reported o
    LEFT JOIN shipping_addresses sh ON sh.id = o.shipping_address_id
    LEFT JOIN channels own ON own.hash = o.product_hash
    LEFT JOIN accounts oa ON oa.cid = own.customer_id
    LEFT JOIN order_payments p ON p.order_number = o.order_number
)"""

ORDER_GEOGRAPHY_AND_PAYMENT_SQL = "WITH " + GEOGRAPHY_CTE + "\nSELECT * FROM geography"

REPORT_EXCLUSIONS_SQL = "WITH " + REPORTED_CTE + """
SELECT co.order_number, co.customer_id,
    CASE WHEN s.id IS NULL THEN 'unknown_seller'
         WHEN s.is_test_account IS NOT NULL AND s.is_test_account <> 0 THEN 'test_seller'
         WHEN s.is_test_account IS NULL THEN 'unflagged_seller'
         ELSE 'no_items' END AS reason
FROM canceled_orders co
LEFT JOIN sellers s ON s.id = co.customer_id
WHERE co.order_number IS NOT NULL
  AND co.order_number NOT IN (SELECT order_number FROM reported)"""


def _duplicate_keys_sql(table: str, keys: list[str]) -> str:
    complete = " AND ".join(f"{k} IS NOT NULL" for k in keys)
    key_text = " || '|' || ".join(f"CAST({k} AS VARCHAR)" for k in keys)
    key_cols = ", ".join(keys)
    return f"""
SELECT '{table}' AS lookup, {key_text} AS key_value, count(*) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM {table} t2 WHERE {" AND ".join(f"t2.{k} = t.{k}" for k in keys)})) AS distinct_rows
FROM {table} t WHERE {complete} GROUP BY {key_cols} HAVING count(*) > 1"""


LOOKUP_KEY_DUPLICATES_SQL = "\nUNION ALL".join(_duplicate_keys_sql(t, k) for t, k in LOOKUP_KEYS.items())

REPORT_JOIN_COVERAGE_SQL = "WITH " + REPORTED_CTE + """,
flags AS (
    SELECT o.order_number,
        EXISTS (SELECT 1 FROM leads l WHERE l.order_number = o.order_number) AS lead,
        EXISTS (SELECT 1 FROM channels c WHERE c.hash = o.product_hash) AS own_channel,
        EXISTS (SELECT 1 FROM leads l JOIN channels c ON c.hash = l.source_hash WHERE l.order_number = o.order_number) AS source_channel,
        EXISTS (SELECT 1 FROM channels c JOIN accounts a ON a.cid = c.customer_id WHERE c.hash = o.product_hash) AS own_account,
        EXISTS (SELECT 1 FROM dealers d WHERE d.cid = o.customer_id) AS dealer,
        EXISTS (SELECT 1 FROM order_payments p WHERE p.order_number = o.order_number) AS payment,
        EXISTS (SELECT 1 FROM shipping_addresses a WHERE a.id = o.shipping_address_id) AS shipping_address
    FROM reported o
)
SELECT lookup, count(*) AS orders, count(*) FILTER (WHERE NOT matched) AS unmatched
FROM (
    SELECT 'lead' AS lookup, lead AS matched FROM flags
    UNION ALL SELECT 'own_channel', own_channel FROM flags
    UNION ALL SELECT 'source_channel', source_channel FROM flags
    UNION ALL SELECT 'own_account', own_account FROM flags
    UNION ALL SELECT 'dealer', dealer FROM flags
    UNION ALL SELECT 'payment', payment FROM flags
    UNION ALL SELECT 'shipping_address', shipping_address FROM flags
) GROUP BY lookup"""

REPORT_ROW_MULTIPLICITY_SQL = f"""
WITH report AS ({CANCELED_ITEMS_REPORT_SQL})
SELECT sales_order_identifier AS order_number, sales_order_item_identifier AS item_id, count(*) AS report_rows,
       count(*) > 1 AS multiplied
FROM report GROUP BY 1, 2"""
