"""The canceled-orders load: which snapshot is chosen, and insert-only loading."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cancellens.plans import orders
from cancellens.sources.store import RunStopped
from tests.tables import fee_row, money, snapshot, ts, write_tables


def _rows(df):
    return {r["order_number"]: r for r in df.collect()}


def test_erp_filter_is_three_valued(spark):
    root = write_tables(spark, {"order_feed": [
        snapshot(1, initial="ERP", final="Web"),
        snapshot(2, initial=None, final="Web"),
        snapshot(3, initial="ERP", final="ERP"),
        snapshot(4, initial=None, final="ERP"),
        snapshot(5, initial=None, final=None),
    ]})
    assert set(_rows(orders.canceled_orders(spark, root))) == {1, 2}


def test_status_must_be_exactly_canceled(spark):
    root = write_tables(spark, {"order_feed": [
        snapshot(1, status="Canceled"), snapshot(2, status="canceled"), snapshot(3, status="Cancelled"),
        snapshot(4, status="Canceled "), snapshot(5, status=None),
    ]})
    assert set(_rows(orders.canceled_orders(spark, root))) == {1}


def test_unpadded_folder_keeps_its_digits(spark):
    # 2026 + 6 + 11 reads as 2026611, which sorts before 20260302.
    root = write_tables(spark, {"order_feed": [
        snapshot(1, folder=("2026", "03", "02"), updated="2026-03-02 10:00:00", cancel_reason="padded"),
        snapshot(1, folder=("2026", "6", "11"), updated="2026-06-11 10:00:00", cancel_reason="unpadded"),
    ]})
    assert _rows(orders.canceled_orders(spark, root))[1]["cancel_reason"] == "unpadded"


def test_first_canceled_snapshot_wins_even_if_reinstated(spark):
    root = write_tables(spark, {"order_feed": [
        snapshot(1, folder=("2026", "03", "01"), status="Placed", updated="2026-03-01 08:00:00"),
        snapshot(1, folder=("2026", "03", "02"), updated="2026-03-02 10:00:00", cancel_reason="first"),
        snapshot(1, folder=("2026", "03", "03"), status="Processing", updated="2026-03-03 10:00:00"),
        snapshot(1, folder=("2026", "03", "04"), updated="2026-03-04 10:00:00", cancel_reason="second"),
        snapshot(1, folder=("2026", "03", "02"), updated="2026-03-02 11:00:00", cancel_reason="same folder, later"),
    ]})
    row = _rows(orders.canceled_orders(spark, root))[1]
    assert row["cancel_reason"] == "first" and row["updated_ts"] == ts("2026-03-02 10:00:00")


def test_null_times_disqualify_a_snapshot(spark):
    root = write_tables(spark, {"order_feed": [snapshot(1, placed=None), snapshot(2, updated=None), snapshot(3)]})
    assert set(_rows(orders.canceled_orders(spark, root))) == {3}


def test_fees_come_from_first_eligible_extended_row_any_status(spark):
    root = write_tables(spark, {
        "order_feed": [snapshot(1), snapshot(2), snapshot(3)],
        "order_extended": [
            fee_row(1, 5, folder=("2026", "03", "02")),
            fee_row(1, 4, folder=("2026", "03", "01"), updated=None),
            fee_row(1, 3, folder=("2026", "03", "01"), updated="2026-03-01 12:00:00"),
            fee_row(2, 9, initial="ERP", final="ERP"),
            fee_row(2, 8, placed=None),
        ],
    })
    got = _rows(orders.canceled_orders(spark, root))
    assert got[1]["retail_delivery_fee"] == money(3)
    assert got[2]["retail_delivery_fee"] is None and got[3]["retail_delivery_fee"] is None


def test_null_order_numbers_form_one_row_without_fees(spark):
    root = write_tables(spark, {
        "order_feed": [snapshot(None, cancel_reason="a", folder=("2026", "03", "02")), snapshot(None, cancel_reason="b")],
        "order_extended": [fee_row(None, 7)],
    })
    rows = orders.canceled_orders(spark, root).collect()
    assert len(rows) == 1 and rows[0]["cancel_reason"] == "b" and rows[0]["retail_delivery_fee"] is None


def test_repeated_rows_change_nothing(spark):
    base = [snapshot(1), snapshot(2, folder=("2026", "03", "05"))]
    once = write_tables(spark, {"order_feed": base, "order_extended": [fee_row(1, 2)]})
    twice = write_tables(spark, {"order_feed": base * 3, "order_extended": [fee_row(1, 2)] * 2})
    a = sorted(map(tuple, orders.canceled_orders(spark, once).collect()))
    b = sorted(map(tuple, orders.canceled_orders(spark, twice).collect()))
    assert a == b


# ---- insert-only loading ---------------------------------------------------------


def _load_case(spark, tmp_path):
    early = [snapshot(1, folder=("2026", "03", "05"), cancel_reason="late snapshot loses"), snapshot(None)]
    later = [snapshot(1, folder=("2026", "03", "01"), cancel_reason="earlier but late"), snapshot(2, folder=("2026", "04", "02"))]
    first = write_tables(spark, {"order_feed": early, "order_extended": []}, str(tmp_path / "day1"))
    second = write_tables(spark, {"order_feed": early + later, "order_extended": [fee_row(1, 6)]}, str(tmp_path / "day2"))
    return first, second


def test_incremental_load_never_updates_loaded_orders(spark, tmp_path):
    first, second = _load_case(spark, tmp_path)
    target = str(tmp_path / "table")
    f1, e1 = orders.read_feeds(spark, first)
    f2, e2 = orders.read_feeds(spark, second)
    assert orders.incremental_load(spark, f1, e1, target, run_token="day1")
    assert orders.incremental_load(spark, f2, e2, target, run_token="day2")
    table = orders.canceled_orders_table(spark, target).read()
    rows = table.where(F.col("order_number").isNotNull()).collect()
    by_key = {r["order_number"]: r for r in rows}
    assert by_key[1]["cancel_reason"] == "late snapshot loses"
    assert by_key[1]["retail_delivery_fee"] is None
    assert set(by_key) == {1, 2}
    assert table.where(F.col("order_number").isNull()).count() == 2
    # The same run again is skipped; a new run adds only another NULL-number row.
    assert not orders.incremental_load(spark, f2, e2, target, run_token="day2")
    orders.incremental_load(spark, f2, e2, target, run_token="day3")
    assert orders.canceled_orders_table(spark, target).read().count() == 5
    # A full refresh rebuilds from scratch.
    orders.incremental_load(spark, f2, e2, target, run_token="refresh", full=True)
    rebuilt = orders.canceled_orders_table(spark, target).read()
    assert rebuilt.count() == 3
    assert rebuilt.where(F.col("order_number") == 1).first()["cancel_reason"] == "earlier but late"


@pytest.mark.parametrize("stop_at", ["before_write", "after_write", "after_commit"])
def test_stopped_run_restarts_to_the_same_table(spark, tmp_path, stop_at):
    first, second = _load_case(spark, tmp_path)
    f1, e1 = orders.read_feeds(spark, first)
    f2, e2 = orders.read_feeds(spark, second)
    clean, stopped = str(tmp_path / "clean"), str(tmp_path / "stopped")
    for target in (clean, stopped):
        orders.incremental_load(spark, f1, e1, target, run_token="day1")
    orders.incremental_load(spark, f2, e2, clean, run_token="day2")
    table = orders.canceled_orders_table(spark, stopped)
    before = sorted(map(tuple, table.read().collect()), key=str)
    with pytest.raises(RunStopped):
        orders.incremental_load(spark, f2, e2, stopped, run_token="day2", stop_at=stop_at)
    if stop_at != "after_commit":
        # A reader during the stopped attempt sees the earlier contents.
        assert sorted(map(tuple, table.read().collect()), key=str) == before
    orders.incremental_load(spark, f2, e2, stopped, run_token="day2")
    want = sorted(map(tuple, orders.canceled_orders_table(spark, clean).read().collect()), key=str)
    assert sorted(map(tuple, table.read().collect()), key=str) == want


def test_many_daily_loads_are_compacted_without_changing_the_table(spark, tmp_path):
    first, second = _load_case(spark, tmp_path)
    f1, e1 = orders.read_feeds(spark, first)
    f2, e2 = orders.read_feeds(spark, second)
    plain, compacted = str(tmp_path / "plain"), str(tmp_path / "compacted")
    for target, every in ((plain, None), (compacted, 2)):
        orders.incremental_load(spark, f1, e1, target, run_token="d1", compact_after=every)
        for day in ("d2", "d3", "d4"):
            orders.incremental_load(spark, f2, e2, target, run_token=day, compact_after=every)
    table = orders.canceled_orders_table(spark, compacted)
    assert len(table.live_commits()) <= 2
    want = sorted(map(tuple, orders.canceled_orders_table(spark, plain).read().collect()), key=str)
    assert sorted(map(tuple, table.read().collect()), key=str) == want
    assert not orders.incremental_load(spark, f2, e2, compacted, run_token="d3", compact_after=2)
