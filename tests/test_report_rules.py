"""Attribution rules of the item report, on made-up orders."""

from __future__ import annotations

import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from cancellens.plans import attribution, fact, report
from tests.compare import rows_of_spark
from tests.tables import money, snapshot, write_tables

SELLER = {"id": 1, "name": "Seller One", "is_test_account": 0}


def _item(order_number, item_id, brand="ACME", part="P1", **extra):
    row = {"id": item_id, "order_number": order_number, "brand": brand, "product_id_stripped": part,
           "price": money(5), "quantity": 2, "core_charge": money(0), "tax_amount": money(0)}
    row.update(extra)
    return row


def _channel(h, product, customer_id=10, **extra):
    row = {"hash": h, "customer_id": customer_id, "product": product}
    row.update(extra)
    return row


def _report(spark, tables):
    root = write_tables(spark, tables)
    return root, report.canceled_items_report(spark, root).collect()


def test_only_real_sellers_with_items_are_reported(spark):
    root = write_tables(spark, {
        "order_feed": [snapshot(1, customer_id=1), snapshot(2, customer_id=2), snapshot(3, customer_id=3),
                       snapshot(4, customer_id=1), snapshot(5, customer_id=4)],
        "sellers": [SELLER, {"id": 2, "name": "Test", "is_test_account": 1}, {"id": 3, "name": "Unflagged"}],
        "order_items": [_item(1, 11), _item(2, 21), _item(3, 31), _item(4, None), _item(5, 51)],
    })
    rows = report.canceled_items_report(spark, root).collect()
    assert {r["sales_order_identifier"] for r in rows} == {1}
    reasons = {r["order_number"]: r["reason"] for r in attribution.report_exclusions(spark, root).collect()}
    assert reasons == {2: "test_seller", 3: "unflagged_seller", 4: "no_items", 5: "unknown_seller"}


def test_supplier_store_order_is_redirected_to_the_source_channel(spark):
    _, rows = _report(spark, {
        "order_feed": [snapshot(1, product_hash="h-supplier")],
        "sellers": [SELLER],
        "order_items": [_item(1, 11)],
        "leads": [{"order_number": 1, "source_hash": "h-super", "fulfillment_hash": "h-supplier"}],
        "channels": [_channel("h-supplier", "SupplierStore", 10, domain="supplier.example"),
                     _channel("h-super", "Wholesale", 20, domain="super.example", tier="Tier 1")],
        "accounts": [{"cid": 10, "account_name": "Own Acct", "country_code": "US"},
                     {"cid": 20, "account_name": "Super Acct"}],
    })
    (row,) = rows
    assert row["sales_order_type"] == "Wholesale"
    assert row["sales_order_sales_channel_identifier"] == "h-super"
    assert row["sales_order_sales_channel_type"] == "Wholesale"
    assert row["sales_order_sales_channel_owner_identifier"] == 20
    assert row["sales_order_sales_channel_owner_label"] == "Super Acct"
    assert row["sales_order_sales_channel_label"] == "super.example"
    assert row["sales_order_channel_tier"] == "Tier 1"
    assert row["sales_order_seller_country"] == "US"


def test_counter_label_and_unredirected_counter(spark):
    _, rows = _report(spark, {
        "order_feed": [snapshot(1, product_hash="h-vpc"), snapshot(2, product_hash="h-vpc")],
        "sellers": [SELLER],
        "order_items": [_item(1, 11), _item(2, 21)],
        "leads": [{"order_number": 1, "source_hash": "h-vpc", "fulfillment_hash": "h-vpc"},
                  {"order_number": 2, "source_hash": "h-x", "fulfillment_hash": None}],
        "channels": [_channel("h-vpc", "VirtualPartsCounter", 10)],
        "accounts": [{"cid": 10, "account_name": "Counter Co"}],
    })
    by_order = {r["sales_order_identifier"]: r for r in rows}
    # Same source and fulfilment, and a NULL fulfilment, are not redirects.
    assert by_order[1]["sales_order_sales_channel_label"] == "VPC 10 Counter Co"
    assert by_order[2]["sales_order_sales_channel_label"] == "VPC 10 Counter Co"
    assert by_order[2]["sales_order_sales_channel_identifier"] == "h-vpc"


def test_label_falls_back_to_source_hash_then_own_hash(spark):
    _, rows = _report(spark, {
        "order_feed": [snapshot(1, product_hash="h-ebay"), snapshot(2, product_hash="h-ebay2")],
        "sellers": [SELLER],
        "order_items": [_item(1, 11), _item(2, 21)],
        "leads": [{"order_number": 1, "source_hash": "h-src", "fulfillment_hash": "h-ebay"}],
        "channels": [_channel("h-ebay", "eBay", 10, name=None), _channel("h-ebay2", "eBay", 10, name=None),
                     _channel("h-src", "Webstore", 30)],
    })
    by_order = {r["sales_order_identifier"]: r for r in rows}
    assert by_order[1]["sales_order_sales_channel_label"] == "h-src"
    assert by_order[2]["sales_order_sales_channel_label"] == "h-ebay2"


def test_purchase_order_with_parent_is_wholesale(spark):
    _, rows = _report(spark, {
        "order_feed": [snapshot(1, type="PURCHASE_ORDER", parent_order_number=1),
                       snapshot(2, type="PURCHASE_ORDER"), snapshot(3, type="ORDER", parent_order_number=9)],
        "sellers": [SELLER],
        "order_items": [_item(1, 11), _item(2, 21), _item(3, 31)],
    })
    types = {r["sales_order_identifier"]: r["sales_order_type"] for r in rows}
    assert types == {1: "Wholesale", 2: "Retail", 3: "Retail"}


def test_dealer_fan_out_and_brand_ownership(spark):
    dealers = [
        {"cid": 1, "oem_account_id": "oem-a", "oem_cid": 500, "oem_account": "Maker A", "account_id": "d1",
         "account_name": "Dealer 1", "dealer_code": "C1", "region": "West"},
        {"cid": 1, "oem_account_id": "oem-b", "oem_cid": 600, "oem_account": "Maker B", "account_id": "d2",
         "account_name": "Dealer 2", "dealer_code": "C2"},
        {"cid": 1, "oem_account_id": "oem-c", "oem_cid": 700, "oem_account": "Maker C", "account_id": "d3",
         "account_name": "Dealer 3", "dealer_code": "C3"},
    ]
    brands = [{"account_id": "oem-a", "brand": "ACME"}, {"account_id": "oem-a", "brand": "ACME"},
              {"account_id": "oem-b", "brand": "acme"}]
    root, rows = _report(spark, {
        "order_feed": [snapshot(1)], "sellers": [SELLER], "order_items": [_item(1, 11, brand="ACME")],
        "dealers": dealers, "brands": brands,
    })
    # The matching dealer stands beside one merged row for the two that do not match.
    assert len(rows) == 2
    owners = sorted((r["sales_order_item_franchiser_account_identifier"] or "-") for r in rows)
    assert owners == ["-", "oem-a"]
    matched = [r for r in rows if r["sales_order_item_franchiser_account_identifier"]][0]
    assert matched["sales_order_item_brand_owner_identifier"] == 500
    assert matched["sales_order_item_franchiser_geographic_level_1"] == "West"
    assert {r["sales_order_channel_tier"] for r in rows} == {"Tier 3"}
    f = fact.canceled_orders_fact(spark, root)
    assert len(f.columns) == 64 and f.count() == 2
    assert "sales_order_item_brand_owner_identifier" not in f.columns


def test_money_defaults_and_part_cost_uses_channel_account_country(spark):
    _, rows = _report(spark, {
        "order_feed": [snapshot(1, product_hash="h-own")],
        "sellers": [SELLER],
        "order_items": [_item(1, 11, part="P9", brand="ACME", manufacturer_item_discount_amount=None)],
        "channels": [_channel("h-own", "Webstore", 10)],
        "accounts": [{"cid": 10, "country_code": "CA"}],
        "part_costs": [{"part_number_stripped": "P9", "brand": "ACME", "country": "US", "cost": money(1)},
                       {"part_number_stripped": "P9", "brand": "ACME", "country": "CA", "cost": money(2)}],
    })
    (row,) = rows
    assert row["sales_order_item_est_dealer_net"] == money(2)
    assert row["sales_order_item_manufacturer_item_discount_amount"] == money(0)
    assert row["sales_order_manufacturer_shipping_discount_amount"] == money(0)


def test_tier_seed_file_overrides_channel_tier(spark, tmp_path):
    from cancellens.plans.orders import canceled_orders
    from cancellens.sources.tables import read_seed

    root = write_tables(spark, {
        "order_feed": [snapshot(1), snapshot(2)],
        "sellers": [SELLER],
        "order_items": [_item(1, 11), _item(2, 21)],
        "leads": [{"order_number": 1, "source_hash": "h-a", "fulfillment_hash": "h-a"},
                  {"order_number": 2, "source_hash": "h-b", "fulfillment_hash": "h-b"}],
        "channels": [_channel("h-a", "Webstore", 10, tier="Tier 1")],
    })
    # A made-up seed: h-a is no longer seeded, h-b is (and is not even a channel).
    seed_path = tmp_path / "tier_seed.csv"
    seed_path.write_text("hash,category\nh-b,Tier 1\nh-a,Tier 2\n")
    t = report.read_inputs(spark, root)
    t["tier_seed"] = read_seed(spark, str(seed_path))
    tiers = {r["sales_order_identifier"]: r["sales_order_channel_tier"]
             for r in report.build_report(canceled_orders(spark, root), t).collect()}
    assert tiers == {1: "Other", 2: "Tier 1"}


def test_supplier_store_without_lead_and_counter_redirected_to_wholesale(spark):
    _, rows = _report(spark, {
        "order_feed": [snapshot(1, product_hash="h-supplier"), snapshot(2, product_hash="h-vpc")],
        "sellers": [SELLER],
        "order_items": [_item(1, 11), _item(2, 21)],
        "leads": [{"order_number": 2, "source_hash": "h-whole", "fulfillment_hash": "h-vpc"}],
        "channels": [_channel("h-supplier", "SupplierStore", 10, domain="supplier.example"),
                     _channel("h-vpc", "VirtualPartsCounter", 10),
                     _channel("h-whole", "Wholesale", 20, domain="whole.example")],
    })
    by_order = {r["sales_order_identifier"]: r for r in rows}
    # No lead: redirected to nothing, so id, type and owner are NULL, yet the label falls back to the own hash.
    assert by_order[1]["sales_order_sales_channel_identifier"] is None
    assert by_order[1]["sales_order_sales_channel_type"] is None
    assert by_order[1]["sales_order_sales_channel_owner_identifier"] is None
    assert by_order[1]["sales_order_sales_channel_label"] == "h-supplier"
    # A counter order redirected to a wholesale channel takes its attribution but stays Retail.
    assert by_order[2]["sales_order_sales_channel_type"] == "Wholesale"
    assert by_order[2]["sales_order_sales_channel_label"] == "whole.example"
    assert by_order[2]["sales_order_type"] == "Retail"


def test_fact_keeps_rows_that_differed_only_in_brand_owner(spark):
    dealer = {"cid": 1, "oem_account_id": "oem-a", "oem_account": "Maker A", "account_id": "d1", "account_name": "D"}
    root = write_tables(spark, {
        "order_feed": [snapshot(1)], "sellers": [SELLER], "order_items": [_item(1, 11)],
        "dealers": [{**dealer, "oem_cid": 500}, {**dealer, "oem_cid": 501, "account_id": "d1"}],
        "brands": [{"account_id": "oem-a", "brand": "ACME"}],
    })
    assert report.canceled_items_report(spark, root).count() == 2
    rows = fact.canceled_orders_fact(spark, root).collect()
    assert len(rows) == 2 and rows[0] == rows[1]


def test_repeating_every_lookup_row_leaves_the_report_unchanged(spark, odd):
    copy = tempfile.mkdtemp(prefix="doubled-")
    for name in report.REPORT_INPUTS:
        table = pq.read_table(f"{odd}/{name}.parquet")
        if name not in ("order_feed", "order_extended", "order_items"):
            table = pa.concat_tables([table, table])
        pq.write_table(table, f"{copy}/{name}.parquet")
    assert rows_of_spark(report.canceled_items_report(spark, copy)) == rows_of_spark(report.canceled_items_report(spark, odd))


def test_region_rollup_has_a_total_without_franchised_items(spark, monkeypatch):
    from cancellens.plans import metrics

    schema = "franchiser_id string, region_primary string, region_secondary string, region_tertiary string, order_number long, item_id long"
    monkeypatch.setattr(metrics, "_franchise", lambda spark, root: spark.createDataFrame([(None, None, None, None, 1, 1)], schema))
    assert [tuple(r) for r in metrics.franchise_region_rollup(spark, "").collect()] == [(0, None, None, None, 0, 0)]
