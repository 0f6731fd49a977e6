"""The declared tests of the canceled-orders table, the report and the fact.

Counts: 31 tests on the canceled-orders table, 59 on the report and 58 on the
published fact (the fact has no NULL warning on the channel owner id).  The
freshness limits of the sources the jobs read are here too.
"""

from __future__ import annotations

from cancellens.functions.columns import ACCEPTED_CHANNEL_TYPES, ACCEPTED_PAYMENT_METHODS
from cancellens.operators.checks import (
    Rule,
    accepted_values,
    non_negative,
    not_empty,
    not_null,
    positive,
    unique,
)
from cancellens.operators.freshness import FreshnessRule
from cancellens.schemas import CANCELED_ORDER_MONEY, FACT_COLUMNS

ORDER_STATUSES = ["Canceled"]
ORDER_TYPES = ["Wholesale", "Retail"]
CHANNEL_TIERS = ["Tier 1", "Tier 3", "Other"]


def canceled_orders_rules() -> list[Rule]:
    required = ["order_number", "customer_id", "placed_ts", "updated_ts", "order_status", "product_hash", "type", "order_currency"]
    return [
        not_empty(),
        unique("order_number"),
        *[not_null(c) for c in required + CANCELED_ORDER_MONEY],
        accepted_values("order_status", ORDER_STATUSES),
        *[non_negative(c) for c in CANCELED_ORDER_MONEY],
    ]


# Fact column -> (report column) for the tested columns, kept in fact names.
_FACT_NOT_NULL = [
    "updated_ts",
    "order_status",
    "placed_at",
    "order_id",
    "order_type",
    "currency",
    "subtotal_amount",
    "shipping_amount",
    "shipping_discount_amount",
    "admin_discount_amount",
    "manufacturer_shipping_discount_amount",
    "retailer_shipping_discount_amount",
    "shipping_tax_amount",
    "shipping_insurance",
    "handling_amount",
    "total_amount",
    "retail_delivery_fee",
    "handling_tax_amount",
    "franchiser_channel_tier",
    "seller_id",
    "seller_label",
    "item_id",
    "item_core_charge_amount",
    "item_price",
    "item_quantity",
    "manufacturer_item_discount_amount",
    "retailer_item_discount_amount",
    "item_sales_tax_amount",
    "item_est_dealer_net",
]
_FACT_NOT_NULL_WARN = ["channel_id", "channel_label", "channel_type", "item_part_number"]
_FACT_NON_NEGATIVE = [
    "subtotal_amount",
    "shipping_amount",
    "shipping_discount_amount",
    "admin_discount_amount",
    "manufacturer_shipping_discount_amount",
    "retailer_shipping_discount_amount",
    "shipping_tax_amount",
    "shipping_insurance",
    "handling_amount",
    "total_amount",
    "retail_delivery_fee",
    "handling_tax_amount",
    "item_core_charge_amount",
    "item_price",
    "manufacturer_item_discount_amount",
    "retailer_item_discount_amount",
    "item_sales_tax_amount",
    "item_est_dealer_net",
]


def fact_rules() -> list[Rule]:
    return [
        not_empty(),
        *[not_null(c) for c in _FACT_NOT_NULL],
        *[not_null(c, "warn") for c in _FACT_NOT_NULL_WARN],
        accepted_values("order_status", ORDER_STATUSES),
        accepted_values("order_type", ORDER_TYPES),
        accepted_values("franchiser_channel_tier", CHANNEL_TIERS),
        accepted_values("channel_type", ACCEPTED_CHANNEL_TYPES, "warn"),
        accepted_values("payment_method_type", ACCEPTED_PAYMENT_METHODS),
        *[non_negative(c) for c in _FACT_NON_NEGATIVE],
        positive("item_quantity"),
    ]


_TO_REPORT = {fact: report for report, fact in FACT_COLUMNS}


def report_rules() -> list[Rule]:
    """The fact's tests on the report's own column names, plus the owner-id warning."""
    rules = [
        Rule(_TO_REPORT.get(r.column, r.column), r.check, r.severity, r.values) for r in fact_rules()
    ]
    rules.append(not_null("sales_order_sales_channel_owner_identifier", "warn"))
    return rules


# Freshness limits in hours (warn, error) of the loaded sources the jobs read.
FRESHNESS_RULES = [
    FreshnessRule("accounts", 2, 4),
    FreshnessRule("dealers", 2, 4),
    FreshnessRule("brands", 24, 48),
]
