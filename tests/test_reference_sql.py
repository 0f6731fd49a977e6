"""Each job against its reference SQL, on a regular sample and on the odd one.

The odd sample holds NULL keys, repeated rows and repeated lookup keys, so it
exercises the NULL and fan-out rules of every job.
"""

from __future__ import annotations

import pytest

from cancellens.plans import attribution, deliveries, fact, gate, history, metrics, orders, outcomes, report, sellers
from cancellens.streaming import hourly, upsert
from tests.compare import assert_same, duck

CASES = {
    "canceled_orders_full_refresh": (orders.canceled_orders_full_refresh, orders.CANCELED_ORDERS_SQL),
    "canceled_orders_incremental": (orders.canceled_orders_incremental, orders.CANCELED_ORDERS_INCREMENTAL_SQL),
    "canceled_orders_stream_upsert": (upsert.canceled_orders_stream_upsert, upsert.CANCELED_ORDERS_STREAM_UPSERT_SQL),
    "canceled_items_report": (report.canceled_items_report, report.CANCELED_ITEMS_REPORT_SQL),
    "canceled_orders_fact": (fact.canceled_orders_fact, fact.CANCELED_ORDERS_FACT_SQL),
    "canceled_orders_checks": (fact.canceled_orders_checks, fact.CANCELED_ORDERS_CHECKS_SQL),
    "canceled_items_report_checks": (fact.canceled_items_report_checks, fact.CANCELED_ITEMS_REPORT_CHECKS_SQL),
    "canceled_orders_fact_checks": (fact.canceled_orders_fact_checks, fact.CANCELED_ORDERS_FACT_CHECKS_SQL),
    "source_freshness": (fact.source_freshness, fact.SOURCE_FRESHNESS_SQL),
    "source_not_empty": (fact.source_not_empty, fact.SOURCE_NOT_EMPTY_SQL),
    "order_type_classification": (attribution.order_type_classification, attribution.ORDER_TYPE_CLASSIFICATION_SQL),
    "channel_attribution": (attribution.channel_attribution, attribution.CHANNEL_ATTRIBUTION_SQL),
    "channel_tier_assignment": (attribution.channel_tier_assignment, attribution.CHANNEL_TIER_ASSIGNMENT_SQL),
    "franchise_attribution": (attribution.franchise_attribution, attribution.FRANCHISE_ATTRIBUTION_SQL),
    "item_cost_and_discounts": (attribution.item_cost_and_discounts, attribution.ITEM_COST_AND_DISCOUNTS_SQL),
    "order_geography_and_payment": (attribution.order_geography_and_payment, attribution.ORDER_GEOGRAPHY_AND_PAYMENT_SQL),
    "report_exclusions": (attribution.report_exclusions, attribution.REPORT_EXCLUSIONS_SQL),
    "lookup_key_duplicates": (attribution.lookup_key_duplicates, attribution.LOOKUP_KEY_DUPLICATES_SQL),
    "report_join_coverage": (attribution.report_join_coverage, attribution.REPORT_JOIN_COVERAGE_SQL),
    "channel_label_fallbacks": (attribution.channel_label_fallbacks, attribution.CHANNEL_LABEL_FALLBACKS_SQL),
    "cancellations_by_channel_day": (metrics.cancellations_by_channel_day, metrics.CANCELLATIONS_BY_CHANNEL_DAY_SQL),
    "cancellation_rate_by_seller": (metrics.cancellation_rate_by_seller, metrics.CANCELLATION_RATE_BY_SELLER_SQL),
    "cancellation_rate_by_channel_product": (metrics.cancellation_rate_by_channel_product, metrics.CANCELLATION_RATE_BY_CHANNEL_PRODUCT_SQL),
    "canceled_value_by_seller_month": (metrics.canceled_value_by_seller_month, metrics.CANCELED_VALUE_BY_SELLER_MONTH_SQL),
    "cancel_reason_mix": (metrics.cancel_reason_mix, metrics.CANCEL_REASON_MIX_SQL),
    "time_to_cancel_by_channel": (metrics.time_to_cancel_by_channel, metrics.TIME_TO_CANCEL_BY_CHANNEL_SQL),
    "top_canceled_parts_by_brand": (metrics.top_canceled_parts_by_brand, metrics.TOP_CANCELED_PARTS_BY_BRAND_SQL),
    "canceled_item_value_by_category": (metrics.canceled_item_value_by_category, metrics.CANCELED_ITEM_VALUE_BY_CATEGORY_SQL),
    "cancellations_by_vehicle": (metrics.cancellations_by_vehicle, metrics.CANCELLATIONS_BY_VEHICLE_SQL),
    "franchiser_canceled_value": (metrics.franchiser_canceled_value, metrics.FRANCHISER_CANCELED_VALUE_SQL),
    "franchisee_cancellations": (metrics.franchisee_cancellations, metrics.FRANCHISEE_CANCELLATIONS_SQL),
    "canceled_value_by_franchiser_month": (metrics.canceled_value_by_franchiser_month, metrics.CANCELED_VALUE_BY_FRANCHISER_MONTH_SQL),
    "dealer_code_coverage": (metrics.dealer_code_coverage, metrics.DEALER_CODE_COVERAGE_SQL),
    "franchise_region_rollup": (metrics.franchise_region_rollup, metrics.FRANCHISE_REGION_ROLLUP_SQL),
    "discount_funding_split": (metrics.discount_funding_split, metrics.DISCOUNT_FUNDING_SPLIT_SQL),
    "cancellations_by_shipping_region": (metrics.cancellations_by_shipping_region, metrics.CANCELLATIONS_BY_SHIPPING_REGION_SQL),
    "cross_border_cancellations": (metrics.cross_border_cancellations, metrics.CROSS_BORDER_CANCELLATIONS_SQL),
    "cancellations_by_payment_method": (metrics.cancellations_by_payment_method, metrics.CANCELLATIONS_BY_PAYMENT_METHOD_SQL),
    "order_type_monthly_mix": (metrics.order_type_monthly_mix, metrics.ORDER_TYPE_MONTHLY_MIX_SQL),
    "supplier_store_referrals": (metrics.supplier_store_referrals, metrics.SUPPLIER_STORE_REFERRALS_SQL),
    "redirected_counter_orders": (metrics.redirected_counter_orders, metrics.REDIRECTED_COUNTER_ORDERS_SQL),
    "seller_scorecard_monthly": (metrics.seller_scorecard_monthly, metrics.SELLER_SCORECARD_MONTHLY_SQL),
    "canceled_orders_by_currency": (metrics.canceled_orders_by_currency, metrics.CANCELED_ORDERS_BY_CURRENCY_SQL),
    "fast_cancellations_by_month": (metrics.fast_cancellations_by_month, metrics.FAST_CANCELLATIONS_BY_MONTH_SQL),
    "buyer_comment_terms": (metrics.buyer_comment_terms, metrics.BUYER_COMMENT_TERMS_SQL),
    "top_sellers_by_channel_type": (metrics.top_sellers_by_channel_type, metrics.TOP_SELLERS_BY_CHANNEL_TYPE_SQL),
    "cancellations_pivot_channel_month": (metrics.cancellations_pivot_channel_month, metrics.CANCELLATIONS_PIVOT_CHANNEL_MONTH_SQL),
    "seller_rolling_cancellations": (sellers.seller_rolling_cancellations, sellers.SELLER_ROLLING_CANCELLATIONS_SQL),
    "seller_cumulative_canceled_value": (sellers.seller_cumulative_canceled_value, sellers.SELLER_CUMULATIVE_CANCELED_VALUE_SQL),
    "seller_rank_by_country": (sellers.seller_rank_by_country, sellers.SELLER_RANK_BY_COUNTRY_SQL),
    "seller_cancellation_spikes": (sellers.seller_cancellation_spikes, sellers.SELLER_CANCELLATION_SPIKES_SQL),
    "order_current_state": (history.order_current_state, history.ORDER_CURRENT_STATE_SQL),
    "order_status_history": (history.order_status_history, history.ORDER_STATUS_HISTORY_SQL),
    "status_transition_counts": (history.status_transition_counts, history.STATUS_TRANSITION_COUNTS_SQL),
    "reinstated_orders": (history.reinstated_orders, history.REINSTATED_ORDERS_SQL),
    "post_cancel_revisions": (history.post_cancel_revisions, history.POST_CANCEL_REVISIONS_SQL),
    "late_snapshots": (history.late_snapshots, history.LATE_SNAPSHOTS_SQL),
    "erp_excluded_orders": (history.erp_excluded_orders, history.ERP_EXCLUDED_ORDERS_SQL),
    "orders_missing_fees": (history.orders_missing_fees, history.ORDERS_MISSING_FEES_SQL),
    "incremental_vs_full_drift": (history.incremental_vs_full_drift, history.INCREMENTAL_VS_FULL_DRIFT_SQL),
    "feed_snapshot_validation": (history.feed_snapshot_validation, history.FEED_SNAPSHOT_VALIDATION_SQL),
    "cancellations_per_hour_stream": (hourly.cancellations_per_hour_stream, hourly.CANCELLATIONS_PER_HOUR_STREAM_SQL),
    "canceled_orders_resume_after_stop": (orders.canceled_orders_resume_after_stop, orders.CANCELED_ORDERS_INCREMENTAL_SQL),
    "report_row_multiplicity": (attribution.report_row_multiplicity, attribution.REPORT_ROW_MULTIPLICITY_SQL),
    "fact_row_quarantine": (fact.fact_row_quarantine, fact.FACT_ROW_QUARANTINE_SQL),
    "order_feed_compaction": (deliveries.order_feed_compaction, deliveries.ORDER_FEED_COMPACTION_SQL),
    "refresh_gate": (gate.refresh_gate, gate.REFRESH_GATE_SQL),
    "order_history_at_placement": (outcomes.order_history_at_placement, outcomes.ORDER_HISTORY_AT_PLACEMENT_SQL),
    "reorders_after_cancellation": (outcomes.reorders_after_cancellation, outcomes.REORDERS_AFTER_CANCELLATION_SQL),
    "part_substitutions": (outcomes.part_substitutions, outcomes.PART_SUBSTITUTIONS_SQL),
    "buyer_return_by_first_order": (outcomes.buyer_return_by_first_order, outcomes.BUYER_RETURN_BY_FIRST_ORDER_SQL),
    "cancellation_survival_by_channel": (outcomes.cancellation_survival_by_channel, outcomes.CANCELLATION_SURVIVAL_BY_CHANNEL_SQL),
    "cancellation_rate_change_drivers": (outcomes.cancellation_rate_change_drivers, outcomes.CANCELLATION_RATE_CHANGE_DRIVERS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, name, folder):
    root = request.getfixturevalue(folder)
    job, sql = CASES[name]
    assert_same(job(spark, root), duck(root), sql)
