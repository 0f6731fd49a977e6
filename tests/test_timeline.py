"""Looking back and ahead on busy time lines, against brute force; and the jobs built on it by hand."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from cancellens.operators.timeline import next_event, totals_before
from cancellens.plans import outcomes
from tests.tables import snapshot, ts, write_tables

START = datetime(2026, 3, 1)


def _events(seed: int) -> list[tuple]:
    # Made-up events; one group holds half of them, many share an instant or lie before 1970.
    rng = random.Random(seed)
    groups = ["busy"] * 5 + ["a", "b", "c", "d", "e"]
    return [
        (rng.choice(groups), START + timedelta(minutes=rng.choice([rng.randrange(90), rng.randrange(9000), -30_000_000])), n, rng.randrange(5))
        for n in range(400)
    ]


@pytest.mark.parametrize("seed", [1, 2])
def test_totals_before_and_next_event_equal_brute_force(spark, seed):
    events = _events(seed)
    df = spark.createDataFrame(
        events, "team string, at timestamp_ntz, n long, v long"
    )
    got = {r.n: r.v for r in totals_before(df.select("team", "at", "n"), df, ["team"], "at", ["v"]).collect()}
    assert got == {n: sum(w for h, b, _, w in events if h == g and b < a) for g, a, n, _ in events}

    found = next_event(df.select("team", "at", "n"), df.select("team", "at", "n", "v"), ["team"], "at", "n", ["v"])
    got = {r.n: r["next"] and tuple(r["next"]) for r in found.collect()}
    assert got == {
        n: min(((b, m, w) for h, b, m, w in events if h == g and (b, m) > (a, n)), default=None) for g, a, n, _ in events
    }


def _order(number, placed, canceled=None, seller=1, address=5, **extra):
    """A made-up order: its placement, and its cancellation when it has one."""
    rows = [snapshot(number, status="Placed", placed=placed, updated=placed, customer_id=seller, shipping_address_id=address, **extra)]
    if canceled:
        rows.append(snapshot(number, placed=placed, updated=canceled, customer_id=seller, shipping_address_id=address, **extra))
    return rows


def _feed(spark, orders, **tables):
    items = [{"id": n, "order_number": n, "product_id_stripped": f"P{n}", "rp_category": 7} for n in range(1, 20)]
    sellers = [{"id": i, "name": "S", "is_test_account": 0} for i in (1, 2)]
    return write_tables(spark, {"order_feed": sum(orders, []), "order_items": items, "sellers": sellers, **tables})


def test_history_counts_only_what_was_known(spark):
    root = _feed(spark, [
        _order(1, "2026-03-01 08:00", canceled="2026-03-01 10:00"),
        _order(2, "2026-03-01 09:00", seller=2),
        _order(3, "2026-03-01 11:00"),
        _order(4, "2026-03-01 11:00", address=None),
        _order(5, "2026-03-01 12:00", seller=None, address=None),
    ])
    got = {r.order_number: tuple(r)[2:] for r in outcomes.order_history_at_placement(spark, root).collect()}
    assert got == {
        1: (0, 0, 0, 0),
        2: (0, 0, 1, 0),  # not canceled yet
        3: (1, 1, 2, 1),  # order 4 was placed at the same instant
        4: (1, 1, None, None),
        5: (None, None, None, None),
    }


def test_next_order_to_the_address(spark):
    root = _feed(spark, [
        _order(1, "2026-03-01 08:00", canceled="2026-03-01 10:00"),
        _order(2, "2026-03-01 10:00"),  # at the moment of the cancellation, not after it
        _order(3, "2026-03-03 10:00", canceled="2026-03-03 11:00", seller=2),
        _order(4, "2026-03-03 10:00"),
        _order(6, "2026-03-05 00:00", canceled="2026-03-04 00:00"),  # canceled before it was placed
        _order(7, "2026-03-01 00:00", canceled="2026-03-02 00:00", address=None),
    ])
    got = {r.order_number: tuple(r)[2:] for r in outcomes.reorders_after_cancellation(spark, root).collect()}
    assert got == {
        1: (3, 48.0, False, True),
        3: (6, 37.0, False, True),
        6: (None, None, None, None),
        7: (None, None, None, None),
    }
    parts = {tuple(r) for r in outcomes.part_substitutions(spark, root).collect()}
    assert parts == {("P1", "P3", 1, 0), ("P3", "P6", 1, 0)}


def test_buyers_return_within_sixty_days(spark):
    root = _feed(spark, [
        _order(1, "2026-01-10 08:00", canceled="2026-01-10 09:00", address=1), _order(2, "2026-03-11 08:00", address=1),
        _order(3, "2026-01-10 08:00", address=2), _order(4, "2026-03-11 08:01", address=2),
        _order(5, "2026-01-11 08:00", address=3), _order(6, "2026-01-11 08:00", address=3),  # at one instant: no return
        _order(7, "2026-06-01 08:00", address=4),  # too late to be counted
    ])
    got = {tuple(r) for r in outcomes.buyer_return_by_first_order(spark, root).collect()}
    month = ts("2026-01-01").date()
    assert got == {(month, True, 1, 1, 1.0), (month, False, 2, 0, 0.0)}


def test_survival_allows_for_open_orders(spark):
    shop = {"channels": [{"hash": "h-own", "product": "Webstore"}]}
    root = _feed(spark, [
        _order(1, "2026-03-01 00:00", canceled="2026-03-02 12:00"),
        # Open orders, last seen after 0, 2 and 5 days.
        _order(2, "2026-03-01 00:00"),
        _order(3, "2026-03-01 00:00") + [snapshot(3, status="Shipped", placed="2026-03-01 00:00", updated="2026-03-03 00:00")],
        _order(4, "2026-03-01 00:00") + [snapshot(4, status="Shipped", placed="2026-03-01 00:00", updated="2026-03-06 00:00")],
        _order(5, "2026-03-01 00:00", canceled="2026-03-04 00:00"),
    ], **shop)
    got = sorted(tuple(r) for r in outcomes.cancellation_survival_by_channel(spark, root).collect())
    assert got == [("Webstore", 1, 4, 1, 0.75), ("Webstore", 3, 2, 1, 0.375)]


def test_rate_change_effects_add_up(spark):
    shops = {"channels": [{"hash": h, "product": h.upper()} for h in ("a", "b", "c")]}
    march, may = "2026-03-05 00:00", "2026-05-05 00:00"
    root = _feed(spark, [
        # March: A cancels 1 of 2, B 0 of 2.  No orders in April.  May: A cancels 1 of 1, C 0 of 1.
        _order(1, march, canceled="2026-03-06 00:00", product_hash="a"), _order(2, march, product_hash="a"),
        _order(3, march, product_hash="b"), _order(4, march, product_hash="b"),
        _order(5, may, canceled="2026-05-06 00:00", product_hash="a"), _order(6, may, product_hash="c"),
    ], **shops)
    rows = {r.channel_product: r for r in outcomes.cancellation_rate_change_drivers(spark, root).collect()}
    assert {p: (r.orders, r.canceled) for p, r in rows.items()} == {"A": (1, 1), "B": (0, 0), "C": (1, 0)}
    assert {str(r.month) for r in rows.values()} == {"2026-05-01"}
    assert rows["A"].rate_effect == pytest.approx(0.25) and rows["A"].mix_effect == pytest.approx(0)
    # B left and C came, both below the average rate of the two months.
    assert rows["B"].mix_effect == pytest.approx(0.1875) and rows["C"].mix_effect == pytest.approx(-0.1875)
    assert sum(r.rate_effect + r.mix_effect for r in rows.values()) == pytest.approx(1 / 2 - 1 / 4)
