"""The report's tasks stay small as the orders grow."""

from __future__ import annotations

from cancellens.plans import report


def test_many_orders_meet_their_items_in_many_small_parts(spark):
    rows = spark.range(100).withColumnRenamed("id", "order_number").coalesce(2)
    assert report.in_small_parts(rows, 100).rdd.getNumPartitions() == 2
    assert report.in_small_parts(rows, 50 * report.ORDERS_TOGETHER).rdd.getNumPartitions() == 50
