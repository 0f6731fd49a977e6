"""Validation of raw snapshots before loading, on made-up rows."""

from __future__ import annotations

from cancellens.plans import history
from cancellens.sources.store import CommittedTable
from cancellens.sources.tables import read_table
from tests.tables import money, snapshot, write_tables


def test_rules_quarantine_and_pass_through(spark):
    good = snapshot(1, folder=("2026", "03", "01"))
    rows = [
        good, good,                                        # one extra copy
        snapshot(None),                                    # null order number
        snapshot(2, folder=("2026", "3", "01")),           # unpadded month
        snapshot(3, folder=("2026", "02", "30")),          # no such day
        snapshot(4, status="Cancelled"),                   # unknown status
        snapshot(5, shipping_amount=money(-1)),            # negative money
        snapshot(6, placed=None, updated=None, status=None),
    ]
    root = write_tables(spark, {"order_feed": rows})
    summary, quarantine, passed = history.validate_feed(read_table(spark, root, "order_feed"))
    got = {r["rule"]: (r["failing_rows"], r["table_rows"]) for r in summary.collect()}
    assert got == {
        "null_order_number": (1, 8), "null_placed_ts": (1, 8), "null_updated_ts": (1, 8), "bad_folder": (2, 8),
        "unknown_status": (2, 8), "negative_amount": (1, 8), "repeated_row": (1, 8),
    }
    tagged = {r["order_number"]: sorted(r["failed_rules"]) for r in quarantine.collect()}
    assert tagged[6] == ["null_placed_ts", "null_updated_ts", "unknown_status"]
    assert tagged[2] == ["bad_folder"] and tagged[3] == ["bad_folder"]
    assert 1 not in tagged
    assert sorted(r["order_number"] for r in passed.collect()) == [1, 1]
    assert passed.columns == read_table(spark, root, "order_feed").columns


def test_empty_feed_reports_every_rule(spark):
    root = write_tables(spark, {})
    summary, _, _ = history.validate_feed(read_table(spark, root, "order_feed"))
    assert {r["rule"]: (r["failing_rows"], r["table_rows"]) for r in summary.collect()} == {
        name: (0, 0) for name in [*history.ROW_RULES, "repeated_row"]
    }


def test_passed_rows_are_stored_for_the_load(spark, tmp_path):
    good = snapshot(1, folder=("2026", "03", "01"))
    root = write_tables(spark, {"order_feed": [good, good, snapshot(2, folder=("2026", "3", "01"))]})
    feed = read_table(spark, root, "order_feed")
    history.store_validated(spark, feed, str(tmp_path))
    passed = CommittedTable(spark, f"{tmp_path}/passed", feed.schema).read()
    assert passed.collect() == feed.where("order_number = 1").collect()
    assert CommittedTable(spark, f"{tmp_path}/quarantine", None).exists()
