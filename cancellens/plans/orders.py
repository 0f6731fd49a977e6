"""The canceled-orders table: each order's first eligible cancellation.

For every order the table holds the first snapshot of the order feed that
shows it canceled (status exactly ``Canceled``, both times known, placed or
finished through a channel other than the ERP), and the delivery fee and
shipping insurance of the order's first eligible extended snapshot, whatever
its status.  "First" means lowest snapshot ordinal (the delivery folder read as
a number), then earliest update time.

The table is loaded insert-only: a later run adds orders it has not seen and
never changes a loaded row, so a late, earlier snapshot does not replace a
loaded one (``full_refresh`` rebuilds from scratch).  Loads commit atomically
and carry a run token, so a stopped run can simply be started again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cancellens.functions.columns import eligible_source, snapshot_ordinal
from cancellens.operators.dedup import first_per_key, nulls_last
from cancellens.schemas import (
    CANCELED_ORDER_COLUMNS,
    CANCELED_ORDERS_SCHEMA,
    FEE_COLUMNS,
    OFTEN_READ,
    ORDER_COLUMNS,
    TIE_COLUMNS,
)
from cancellens.session import run_folder
from cancellens.sources.store import CommittedTable
from cancellens.sources.tables import read_table

KEY = "order_number"


def is_cancellation() -> Column:
    """Whether a feed row can be its order's cancellation."""
    return (
        F.col("placed_ts").isNotNull()
        & F.col("updated_ts").isNotNull()
        & (F.col("order_status") == F.lit("Canceled"))
        & eligible_source()
    )


def canceled_snapshots(order_feed: DataFrame) -> DataFrame:
    """Feed rows that can be an order's cancellation, with their ordinal."""
    return order_feed.where(is_cancellation()).withColumn("ordinal", snapshot_ordinal())


def fee_snapshots(order_extended: DataFrame) -> DataFrame:
    """Extended rows that can supply an order's fees, any status."""
    return order_extended.where(F.col("placed_ts").isNotNull() & eligible_source()).withColumn(
        "ordinal", snapshot_ordinal()
    )


def first_cancellations(snapshots: DataFrame, few_columns: bool = False) -> DataFrame:
    """The first canceled snapshot of each order (NULL numbers form one group).

    ``few_columns`` suits jobs that use few of its columns: the others are then not read.
    """
    return first_per_key(
        snapshots,
        [KEY],
        [F.col("ordinal"), nulls_last("updated_ts")],
        ["ordinal", *TIE_COLUMNS],
        [1 + OFTEN_READ, len(TIE_COLUMNS)] if few_columns else [],
    )


def first_fees(snapshots: DataFrame) -> DataFrame:
    """The fees of each order's first eligible extended snapshot."""
    return first_per_key(
        snapshots,
        [KEY],
        [F.col("ordinal"), nulls_last("updated_ts")],
        FEE_COLUMNS,
    )


def build_canceled_orders(order_feed: DataFrame, order_extended: DataFrame) -> DataFrame:
    """The canceled-orders table over the given snapshot rows (not written)."""
    orders = first_cancellations(canceled_snapshots(order_feed))
    return with_fees(orders, order_extended).select(*CANCELED_ORDER_COLUMNS)


def with_fees(orders: DataFrame, order_extended: DataFrame) -> DataFrame:
    """Add the fee columns to ``orders``.

    Both sides are grouped by order_number, so the join reuses that partitioning; a NULL
    order number finds no fees.
    """
    return orders.join(first_fees(fee_snapshots(order_extended)), KEY, "left")


def read_feeds(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, "order_feed"), read_table(spark, root, "order_extended")


def canceled_orders(spark: SparkSession, root: str) -> DataFrame:
    """Canceled-orders table over all snapshots under ``root`` (not written)."""
    feed, extended = read_feeds(spark, root)
    return build_canceled_orders(feed, extended)


def cancellations(spark: SparkSession, root: str) -> DataFrame:
    """The canceled orders under ``root`` without their fees, with the snapshot's ordinal.

    For jobs that use some of the columns: only those are read, and not the fees' table.
    """
    return first_cancellations(canceled_snapshots(read_table(spark, root, "order_feed")), few_columns=True)


# ---- writing the table -----------------------------------------------------


def canceled_orders_table(spark: SparkSession, path: str) -> CommittedTable:
    return CommittedTable(spark, path, CANCELED_ORDERS_SCHEMA)


def full_refresh(spark: SparkSession, feed: DataFrame, extended: DataFrame, target: str) -> DataFrame:
    """Replace the table at ``target`` with a rebuild over all snapshots."""
    table = canceled_orders_table(spark, target)
    table.write(build_canceled_orders(feed, extended), kind="replace")
    return table.read()


def new_cancellations(feed: DataFrame, extended: DataFrame, loaded: DataFrame) -> DataFrame:
    """Canceled orders whose number is not in ``loaded``.

    First rows are picked before loaded numbers are taken out, so each task
    sends one row per order, and one for all NULL numbers.  A NULL number
    matches nothing, so it is always new.  Fees are picked for the new orders only.
    """
    keys = loaded.select(KEY).where(F.col(KEY).isNotNull())
    snapshots = canceled_snapshots(feed)
    new = first_cancellations(snapshots).join(keys, KEY, "left_anti")
    new_keys = snapshots.select(KEY).distinct().join(keys, KEY, "left_anti")
    return with_fees(new, extended.join(new_keys, KEY, "left_semi")).select(*CANCELED_ORDER_COLUMNS)


def incremental_load(
    spark: SparkSession,
    feed: DataFrame,
    extended: DataFrame,
    target: str,
    run_token: str | None = None,
    full: bool = False,
    stop_at: str | None = None,
    compact_after: int | None = 30,
) -> bool:
    """Insert-only load of newly canceled orders into ``target``.

    Creates the table when it does not exist (or when ``full``), otherwise
    appends only order numbers absent from it.  The appended rows are
    committed at once; a run whose ``run_token`` was already committed is
    skipped.  When the table has more than ``compact_after`` live commits it
    is rewritten as one, so reading it does not slow down with every daily
    append.  Returns whether anything was committed.
    """
    table = canceled_orders_table(spark, target)
    if full or not table.exists():
        return table.write(build_canceled_orders(feed, extended), kind="replace", token=run_token, stop_at=stop_at)
    if run_token is not None and table.has_token(run_token):
        return False
    rows = new_cancellations(feed, extended, table.read())
    written = table.write(rows, kind="append", token=run_token, stop_at=stop_at)
    if written and compact_after is not None and len(table.live_commits()) > compact_after:
        table.compact(token=None if run_token is None else f"compact-{run_token}")
    return written


def before_cutoff(df: DataFrame, cutoff: int) -> DataFrame:
    """Snapshots whose ordinal is below ``cutoff`` (an earlier delivery)."""
    return df.where(snapshot_ordinal() < F.lit(cutoff))


# ---- query entry points (spark, root) -> DataFrame -------------------------

INCREMENTAL_CUTOFF = 20260401


def canceled_orders_full_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the canceled-orders table in a fresh folder and return it."""
    feed, extended = read_feeds(spark, root)
    return full_refresh(spark, feed, extended, run_folder(spark, "canceled-orders"))


def _seeded_target(spark: SparkSession, root: str, cutoff: int) -> tuple[str, DataFrame, DataFrame]:
    feed, extended = read_feeds(spark, root)
    target = run_folder(spark, "canceled-orders")
    incremental_load(spark, before_cutoff(feed, cutoff), before_cutoff(extended, cutoff), target, run_token=f"load-before-{cutoff}")
    return target, feed, extended


def canceled_orders_incremental(spark: SparkSession, root: str, cutoff: int = INCREMENTAL_CUTOFF) -> DataFrame:
    """Load the deliveries before ``cutoff``, then the rest insert-only; return the table."""
    target, feed, extended = _seeded_target(spark, root, cutoff)
    incremental_load(spark, feed, extended, target, run_token="load-all")
    return canceled_orders_table(spark, target).read()


def canceled_orders_resume_after_stop(spark: SparkSession, root: str, cutoff: int = INCREMENTAL_CUTOFF) -> DataFrame:
    """The incremental load, stopped at each point of its write and restarted.

    The first attempt stops after writing its files but before committing
    them, the second after committing; the third runs to the end.  The table
    must equal that of one uninterrupted run.
    """
    from cancellens.sources.store import RunStopped

    target, feed, extended = _seeded_target(spark, root, cutoff)
    for stop_at in ("before_write", "after_write", "after_commit", None):
        try:
            incremental_load(spark, feed, extended, target, run_token="load-all", stop_at=stop_at)
        except RunStopped:
            continue
    return canceled_orders_table(spark, target).read()


# ---- reference SQL (DuckDB) ---------------------------------------------------
# The same tables stated in plain SQL over the input tables registered as
# views under their names.  Ties on (ordinal, update time) are broken on the
# remaining columns, NULL first, as the Spark job does.


def canceled_orders_cte(name: str = "canceled_orders", feed: str = "order_feed", extended: str = "order_extended") -> str:
    """SQL common-table expressions that define ``name`` as the canceled-orders table."""
    feed_ties = ", ".join(f"{c} ASC NULLS FIRST" for c in TIE_COLUMNS)
    columns = ", ".join(f"f.{c}" for c in ORDER_COLUMNS)
    return f"""
{name}_feed AS (
    SELECT *, row_number() OVER (
        PARTITION BY order_number
        ORDER BY CAST(partition_0 || partition_1 || partition_2 AS BIGINT), updated_ts ASC NULLS LAST, {feed_ties}
    ) AS rn
    FROM {feed}
    WHERE placed_ts IS NOT NULL AND updated_ts IS NOT NULL AND order_status = 'Canceled'
      AND (order_initial_source <> 'ERP' OR order_final_source <> 'ERP')
),
{name}_fees AS (
    SELECT order_number, retail_delivery_fee, shipping_insurance_amount, row_number() OVER (
        PARTITION BY order_number
        ORDER BY CAST(partition_0 || partition_1 || partition_2 AS BIGINT), updated_ts ASC NULLS LAST,
                 retail_delivery_fee ASC NULLS FIRST, shipping_insurance_amount ASC NULLS FIRST
    ) AS rn
    FROM {extended}
    WHERE placed_ts IS NOT NULL AND (order_initial_source <> 'ERP' OR order_final_source <> 'ERP')
),
{name} AS (
    SELECT {columns}, e.retail_delivery_fee, e.shipping_insurance_amount
    FROM {name}_feed f
    LEFT JOIN {name}_fees e ON e.order_number = f.order_number AND e.rn = 1
    WHERE f.rn = 1
)"""


CANCELED_ORDERS_SQL = "WITH " + canceled_orders_cte() + "\nSELECT * FROM canceled_orders"

INCREMENTAL_CTE = (
    f"""
early_feed AS (SELECT * FROM order_feed WHERE CAST(partition_0 || partition_1 || partition_2 AS BIGINT) < {INCREMENTAL_CUTOFF}),
early_extended AS (SELECT * FROM order_extended WHERE CAST(partition_0 || partition_1 || partition_2 AS BIGINT) < {INCREMENTAL_CUTOFF}),"""
    + canceled_orders_cte("earlier", "early_feed", "early_extended")
    + ","
    + canceled_orders_cte()
    + """,
incremental AS (
    SELECT * FROM earlier
    UNION ALL
    SELECT * FROM canceled_orders c
    WHERE c.order_number IS NULL
       OR NOT EXISTS (SELECT 1 FROM earlier e WHERE e.order_number = c.order_number)
)"""
)

CANCELED_ORDERS_INCREMENTAL_SQL = "WITH " + INCREMENTAL_CTE + "\nSELECT * FROM incremental"
