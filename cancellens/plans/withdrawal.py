"""Withdraw faulty deliveries from the stored feeds and repair the canceled orders they touched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cancellens.operators.order_stats import null_safe_join
from cancellens.plans.orders import KEY, build_canceled_orders
from cancellens.session import shared_dir
from cancellens.sources.store import CommittedTable


def _without(rows: DataFrame, faulty: Column) -> DataFrame:
    return rows.where(~F.coalesce(faulty, F.lit(False)))


def withdraw(feed: CommittedTable, extended: CommittedTable, orders: CommittedTable, faulty: Column) -> DataFrame:
    """Remove the rows that are ``faulty`` from both feeds, and their effect from ``orders``.

    Only orders with withdrawn rows are picked anew, from their remaining rows; all others keep
    the row they have.  The repaired orders are stored before the feeds, so that a run stopped
    in between can simply be repeated.  Returns each order whose row changed: ``effect``
    (``replaced`` or ``removed``) and its cancellation time before and after.
    """
    shared_dir(feed.spark)
    rows = [table.read() for table in (feed, extended)]
    touched = rows[0].where(faulty).select(KEY).union(rows[1].where(faulty).select(KEY)).distinct().withColumn("_touched", F.lit(True))
    touched = touched.checkpoint(eager=True)
    before = null_safe_join(orders.read(), touched, [KEY], "left")
    remaining = [null_safe_join(_without(part, faulty), touched, [KEY]).drop("_touched") for part in rows]
    after = build_canceled_orders(*remaining).checkpoint(eager=True)
    columns = orders.schema.names
    former = before.where("_touched").select(*columns)
    orders.write(before.where(F.col("_touched").isNull()).select(*columns).unionByName(after), kind="replace")
    for table, part in zip((feed, extended), rows, strict=True):
        table.write(_without(part, faulty), kind="replace")

    def whole(df: DataFrame, name: str) -> DataFrame:
        return df.where(F.col(KEY).isNotNull()).select(KEY, F.struct(*columns).alias(name))

    pairs = whole(former, "old").join(whole(after, "new"), KEY, "left").where(~F.col("old").eqNullSafe(F.col("new")))
    return pairs.select(
        KEY,
        F.when(F.col("new").isNull(), "removed").otherwise("replaced").alias("effect"),
        F.col("old.updated_ts").alias("canceled_before"),
        F.col("new.updated_ts").alias("canceled_after"),
    )
