"""Keep the canceled-orders table current from the snapshot feeds as streams.

A streaming aggregation keyed by order number keeps, in the state store, the
best canceled snapshot and the best fee row seen so far (the same ordering as
the batch load: lowest ordinal, then earliest update).  A late, earlier
snapshot simply wins the ``min``.  Every micro-batch emits the orders whose
best rows changed (update mode); ``foreachBatch`` appends them to a committed
table under the batch id, so a batch replayed after a restart is skipped.
The current table is the newest row per order across committed batches
(merge on read): a batch writes only the orders it touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from cancellens.plans.orders import CANCELED_ORDERS_SQL, canceled_snapshots, fee_snapshots
from cancellens.schemas import CANCELED_ORDER_COLUMNS, CANCELED_ORDERS_SCHEMA, FEE_COLUMNS, ORDER_COLUMNS, TIE_COLUMNS
from cancellens.session import run_folder
from cancellens.sources.store import CommittedTable
from cancellens.sources.tables import table_path
from cancellens.streaming.sources import commit_batch, table_stream, use_rocksdb_state

LOG_SCHEMA = StructType([*CANCELED_ORDERS_SCHEMA.fields, StructField("has_order", LongType()), StructField("batch_id", LongType())])


def _ranked(columns: list[str]) -> F.Column:
    """The sort keys of the batch load (ordinal, then update time with NULL
    last) followed by ``columns``: the ``min`` of these structs is the row
    the batch load keeps."""
    keys = [F.col("ordinal"), F.col("updated_ts").isNull(), F.col("updated_ts")]
    return F.struct(*[c.alias(f"k{i}") for i, c in enumerate(keys)], *[F.col(c) for c in columns])


def best_rows(feed: DataFrame, extended: DataFrame) -> DataFrame:
    """Streaming (or batch) best canceled snapshot and fee row per order."""
    cand = canceled_snapshots(feed).select("order_number", _ranked(TIE_COLUMNS).alias("cand"))
    # A NULL order number matches no fee row, as in the batch join.
    fee = (
        fee_snapshots(extended)
        .where(F.col("order_number").isNotNull())
        .select("order_number", _ranked(FEE_COLUMNS).alias("fee"))
    )
    both = cand.withColumn("fee", F.lit(None).cast(fee.schema["fee"].dataType)).unionByName(
        fee.withColumn("cand", F.lit(None).cast(cand.schema["cand"].dataType))
    )
    return both.groupBy("order_number").agg(F.min("cand").alias("cand"), F.min("fee").alias("fee"))


def flatten(best: DataFrame) -> DataFrame:
    return best.select(
        "order_number",
        *[F.col(f"cand.{c}").alias(c) for c in ORDER_COLUMNS[1:]],
        *[F.col(f"fee.{c}").alias(c) for c in FEE_COLUMNS],
        F.col("cand").isNotNull().cast("bigint").alias("has_order"),
    )


COMPACT_EVERY = 50


def newest_rows(log: CommittedTable) -> DataFrame:
    """Newest committed log row per order, including orders with fees only."""
    newest = F.max(F.struct(F.col("batch_id"), *[F.col(c) for c in CANCELED_ORDER_COLUMNS[1:]], F.col("has_order")))
    return log.read().groupBy("order_number").agg(newest.alias("_r")).select(
        "order_number", *[F.col(f"_r.{c}").alias(c) for c in [*CANCELED_ORDER_COLUMNS[1:], "has_order", "batch_id"]]
    )


def current_table(log: CommittedTable) -> DataFrame:
    """Newest committed row per order (NULL order numbers are one order)."""
    return newest_rows(log).where(F.col("has_order") == 1).select(*CANCELED_ORDER_COLUMNS)


def start_upsert(
    spark: SparkSession,
    feed_path: str,
    extended_path: str,
    table_path_: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start the streaming upsert; returns (StreamingQuery, CommittedTable log)."""
    use_rocksdb_state(spark)
    log = CommittedTable(spark, table_path_, LOG_SCHEMA)
    feed = table_stream(spark, feed_path, "order_feed", max_files_per_trigger)
    extended = table_stream(spark, extended_path, "order_extended", max_files_per_trigger)
    changes = flatten(best_rows(feed, extended))

    def merge(batch: DataFrame, batch_id: int) -> None:
        stream = commit_batch(log, batch, batch_id)
        # Fold the per-batch files into one row per order now and then, so
        # reading the table does not grow with the number of batches.
        if batch_id % COMPACT_EVERY == COMPACT_EVERY - 1:
            log.compact(newest_rows(log), token=f"{stream}compact-{batch_id}")

    writer = changes.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(merge)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(), log


def canceled_orders_stream_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Read both feeds under ``root`` as streams to the end; return the current table."""
    base = run_folder(spark, "canceled-orders-stream")
    query, log = start_upsert(
        spark, table_path(root, "order_feed"), table_path(root, "order_extended"), f"{base}/table", f"{base}/checkpoint"
    )
    query.awaitTermination()
    return current_table(log)


# ---- reference SQL (DuckDB) ---------------------------------------------------
# Once both feeds have been read whole, the table equals the batch rebuild.


CANCELED_ORDERS_STREAM_UPSERT_SQL = CANCELED_ORDERS_SQL
