"""Publishing the fact, and the daily chain with its gates."""

from __future__ import annotations

import tempfile
from datetime import date, datetime, timezone

from pyspark.sql import functions as F

from cancellens.plans import fact, pipeline
from tests.tables import money, snapshot, write_tables


def _clean_tables():
    # A made-up order whose every tested column is filled and non-negative.
    order = snapshot(
        1, product_hash="h1", total_amount=money(10), shipping_amount=money(1), shipping_tax_amount=money(0),
        shipping_discount_amount=money(0), admin_discount_amount=money(0), handling_amount=money(0),
        handling_tax_amount=money(0), subtotal_amount=money(9),
    )
    loaded = datetime(2026, 8, 10, 2, 0, tzinfo=timezone.utc)
    return {
        "order_feed": [order],
        "order_extended": [{"order_number": 1, "retail_delivery_fee": money(1), "shipping_insurance_amount": money(0),
                            "placed_ts": order["placed_ts"], "updated_ts": order["updated_ts"],
                            "order_initial_source": "Web", "order_final_source": "Web",
                            "partition_0": "2026", "partition_1": "03", "partition_2": "01"}],
        "order_items": [{"id": 11, "order_number": 1, "price": money(5), "quantity": 2, "core_charge": money(0),
                         "tax_amount": money(0), "product_id_stripped": "P1", "brand": "ACME"}],
        "sellers": [{"id": 1, "name": "Seller", "is_test_account": 0}],
        "leads": [{"order_number": 1, "source_hash": "h1", "fulfillment_hash": "h1"}],
        "channels": [{"hash": "h1", "customer_id": 1, "product": "Webstore", "domain": "shop.example"}],
        "accounts": [{"cid": 1, "account_name": "Acct", "loaded_at": loaded}],
        "dealers": [{"cid": 1, "account_id": "d1", "loaded_at": loaded}],
        "brands": [{"account_id": "x", "brand": "ACME", "loaded_at": loaded}],
        "part_costs": [{"part_number_stripped": "P1", "brand": "ACME", "country": "US", "cost": money(1)}],
        "order_payments": [{"order_number": 1, "payment_method": "Card"}],
        "shipping_addresses": [{"id": 5, "country_code": "US", "state_code": "CA"}],
    }


def test_failed_checks_keep_the_previous_version(spark):
    serving = tempfile.mkdtemp(prefix="serving-")
    good = write_tables(spark, _clean_tables())
    results = fact.publish_fact(spark, fact.canceled_orders_fact(spark, good), serving)
    assert results.select("published").first()["published"]
    assert results.where(F.col("status") == "error").count() == 0
    served = fact.fact_store(spark, serving, fact.canceled_orders_fact(spark, good).schema)
    assert served.read().count() == 1

    bad_tables = _clean_tables()
    bad_tables["order_items"][0]["quantity"] = 0
    bad = write_tables(spark, bad_tables)
    results = fact.publish_fact(spark, fact.canceled_orders_fact(spark, bad), serving)
    assert not results.select("published").first()["published"]
    assert served.read().first()["item_quantity"] == 2
    assert spark.table(fact.FACT_VIEW).first()["item_quantity"] == 2


def test_daily_refresh_runs_every_stage_and_is_safe_to_rerun(spark):
    root = write_tables(spark, _clean_tables())
    warehouse = tempfile.mkdtemp(prefix="warehouse-")
    as_of = datetime(2026, 8, 10, 3, 0, tzinfo=timezone.utc)
    first = {r["stage"]: r for r in pipeline.run_daily_refresh(spark, root, warehouse, date(2026, 8, 10), as_of).collect()}
    assert [first[s]["status"] for s in pipeline.STAGES] == ["pass"] * len(pipeline.STAGES)
    again = {r["stage"]: r for r in pipeline.run_daily_refresh(spark, root, warehouse, date(2026, 8, 10), as_of).collect()}
    assert again["load_canceled_orders"]["detail"] == "already loaded"
    assert again["load_canceled_orders"]["rows"] == first["load_canceled_orders"]["rows"]


def test_bad_snapshots_are_set_aside_before_the_load(spark):
    tables = _clean_tables()
    # Made-up faulty deliveries: a negative amount and a missing order number.
    tables["order_feed"] += [snapshot(2, total_amount=money(-5)), snapshot(None)]
    root = write_tables(spark, tables)
    as_of = datetime(2026, 8, 10, 3, 0, tzinfo=timezone.utc)
    for validate, aside, loaded in ((True, 2, 1), (False, 0, 3)):
        summary = {r["stage"]: r for r in pipeline.run_daily_refresh(
            spark, root, tempfile.mkdtemp(), date(2026, 8, 10), as_of, validate).collect()}
        assert summary["validate_feed"]["rows"] == aside
        assert summary["load_canceled_orders"]["rows"] == loaded


def test_stale_sources_block_the_rebuild(spark):
    root = write_tables(spark, _clean_tables())
    late = datetime(2026, 8, 12, 0, 0, tzinfo=timezone.utc)
    summary = {r["stage"]: r["status"] for r in
               pipeline.run_daily_refresh(spark, root, tempfile.mkdtemp(), date(2026, 8, 12), late).collect()}
    assert summary["sources_fresh"] == "error"
    assert summary["build_report"] == "blocked" and summary["publish_fact"] == "blocked"


def test_empty_input_stops_everything(spark):
    tables = _clean_tables()
    tables["leads"] = []
    summary = {r["stage"]: r["status"] for r in pipeline.run_daily_refresh(
        spark, write_tables(spark, tables), tempfile.mkdtemp(), date(2026, 8, 10),
        datetime(2026, 8, 10, 3, 0, tzinfo=timezone.utc)).collect()}
    assert summary["sources_not_empty"] == "error" and summary["load_canceled_orders"] == "blocked"
