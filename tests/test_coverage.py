"""How many reported orders find their lookups."""

from __future__ import annotations

from cancellens.plans import attribution
from tests.tables import snapshot, write_tables


def test_coverage_joins_orders_with_all_lookups_at_once(spark):
    root = write_tables(spark, {
        "order_feed": [snapshot(n, shipping_address_id=n) for n in (1, 2, 3)] + [snapshot(4, product_hash=None)],
        "order_items": [{"id": n, "order_number": n} for n in (1, 2, 3, 4)],
        "sellers": [{"id": 1, "name": "seller", "is_test_account": 0}],
        "leads": [{"order_number": 1, "source_hash": "h-own"}, {"order_number": 1}, {"order_number": 2, "source_hash": "h-gone"}],
        "channels": [{"hash": "h-own", "customer_id": 1}, {"hash": "h-own", "customer_id": 2}],
        "accounts": [{"cid": 2}],
        "dealers": [{"cid": 1}, {"cid": 1}],
        "shipping_addresses": [{"id": 3}],
    })
    found = attribution.report_join_coverage(spark, root)
    assert {r["lookup"]: (r.orders, r.unmatched) for r in found.collect()} == {
        "lead": (4, 2), "own_channel": (4, 1), "source_channel": (4, 3), "own_account": (4, 1),
        "dealer": (4, 0), "payment": (4, 4), "shipping_address": (4, 3),
    }
    # Sellers, items, the two joins among lookups, and the one with all lookups; a join per lookup adds sorts to one task.
    joins = found._jdf.queryExecution().optimizedPlan().toString().count("Join ")
    assert joins <= 6, joins
