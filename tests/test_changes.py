"""Changes between versions of the fact, and deliveries taken back, on rows made up for the tests."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from cancellens.plans import changes, orders, withdrawal
from cancellens.schemas import INPUT_SCHEMAS
from cancellens.sources.store import CommittedTable
from cancellens.sources.tables import read_table
from tests.tables import fee_row, snapshot, ts, write_tables

ROWS = "order_id long, item_id long, price int, label string"


def test_changed_items_and_columns(spark):
    before = spark.createDataFrame([
        (1, 1, 5, "a"), (1, 1, 5, "a"), (2, 1, 5, "a"), (2, 1, 6, "b"), (3, 1, 5, None), (4, 1, 5, "a"), (4, 1, 6, "b"), (5, 1, 5, "a"),
    ], ROWS)
    after = spark.createDataFrame([
        (1, 1, 5, "a"),  # one repeat less
        (2, 1, 5, "b"), (2, 1, 6, "a"),  # same values, paired otherwise
        (3, 1, 5, ""), (4, 1, 5, "a"), (6, 1, 5, "a"),
    ], ROWS)
    found, rows = changes.store_changes(spark, before, after, tempfile.mkdtemp(prefix="cancellens-case-"))
    assert {r.order_id: (r.change, r.changed_columns) for r in found.collect()} == {
        2: ("changed", []), 3: ("changed", ["label"]), 4: ("changed", ["label", "price"]), 5: ("removed", []), 6: ("added", []),
    }
    updated = changes.apply_changes(before, found, rows)
    assert sorted(map(str, updated.collect())) == sorted(map(str, after.distinct().collect()))


def test_withdrawn_deliveries_leave_no_trace(spark):
    late = ("2026", "03", "05")
    root = write_tables(spark, {
        "order_feed": [
            snapshot(1), snapshot(1, folder=late, updated="2026-03-05 09:00"),
            snapshot(2), snapshot(None), snapshot(None, folder=late, updated="2026-03-05 09:00"),
            snapshot(3, folder=late), snapshot(4), snapshot(4, status="Placed"), snapshot(5, folder=late),
        ],
        "order_extended": [fee_row(4, 1), fee_row(4, 2, folder=late), fee_row(5, 3)],
    })
    base = tempfile.mkdtemp(prefix="cancellens-case-")
    tables = []
    for name in ("order_feed", "order_extended"):
        tables.append(CommittedTable(spark, f"{base}/{name}", INPUT_SCHEMAS[name]))
        tables[-1].write(read_table(spark, root, name), kind="replace")
    orders.full_refresh(spark, *(t.read() for t in tables), f"{base}/orders")
    stored = orders.canceled_orders_table(spark, f"{base}/orders")
    first = F.col("partition_2") == "01"

    effects = {r.order_number: tuple(r)[1:] for r in withdrawal.withdraw(*tables, stored, first).collect()}
    gone = ts("2026-03-01 10:00:00")
    assert effects == {1: ("replaced", gone, ts("2026-03-05 09:00:00")), 2: ("removed", gone, None), 4: ("removed", gone, None),
                       5: ("replaced", gone, gone)}
    want = orders.build_canceled_orders(*(t.read() for t in tables))
    assert tables[0].read().where(first).count() == 0 and tables[1].read().count() == 1
    assert stored.read().exceptAll(want).count() == 0 and want.exceptAll(stored.read()).count() == 0
    assert withdrawal.withdraw(*tables, stored, first).count() == 0
