"""Hourly count of first cancellations, kept current from streamed snapshots.

Each order's first eligible canceled snapshot can move earlier when a late
snapshot arrives.  A streaming aggregate keeps the least (ordinal, update time)
per order; each micro-batch appends the orders it touched to a committed table
under the batch id.  The least entry of an order gives its hour, so an order that
moves counts once, and a repeated entry changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType, TimestampNTZType

from cancellens.plans.orders import canceled_orders_cte, canceled_snapshots
from cancellens.session import run_folder
from cancellens.sources.store import CommittedTable
from cancellens.sources.tables import table_path
from cancellens.streaming.sources import commit_batch, table_stream, use_rocksdb_state

LOG_SCHEMA = StructType([
    StructField("order_number", LongType()), StructField("ordinal", LongType()),
    StructField("updated_ts", TimestampNTZType()), StructField("batch_id", LongType()),
])
HOUR_MICROS = 3_600_000_000
COMPACT_EVERY = 50


def first_times(snapshots: DataFrame) -> DataFrame:
    """(order_number, ordinal, updated_ts): the least of each order, from a stream or a table."""
    least = F.min(F.struct("ordinal", "updated_ts")).alias("least")
    return snapshots.groupBy("order_number").agg(least).select("order_number", "least.*")


def hourly_counts(log: CommittedTable) -> DataFrame:
    """Current count of orders per hour; hours with orders only."""
    # Microseconds from a wall-clock epoch do not depend on the session time zone.
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    into_hour = F.pmod(F.timestamp_diff("MICROSECOND", epoch, F.col("updated_ts")), F.lit(HOUR_MICROS))
    hour = F.timestamp_add("MICROSECOND", -into_hour, F.col("updated_ts"))
    return first_times(log.read()).groupBy(hour.alias("hour_start")).agg(F.count("*").alias("canceled_orders"))


def start_hourly(
    spark: SparkSession,
    feed_path: str,
    log_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start the hourly stream; returns (StreamingQuery, CommittedTable of first cancellations)."""
    use_rocksdb_state(spark)
    log = CommittedTable(spark, log_path, LOG_SCHEMA)
    feed = table_stream(spark, feed_path, "order_feed", max_files_per_trigger)
    changes = first_times(canceled_snapshots(feed).where(F.col("order_number").isNotNull()))

    def commit(batch: DataFrame, batch_id: int) -> None:
        # A new stream reads the feed from its start, so its first batch replaces all counts.
        stream = commit_batch(log, batch, batch_id, kind="append" if batch_id else "replace")
        # Fold the batches into one row per order now and then.
        if batch_id % COMPACT_EVERY == COMPACT_EVERY - 1:
            folded = first_times(log.read()).withColumn("batch_id", F.lit(log.next_commit()).cast("long"))
            log.compact(folded, token=f"{stream}compact-{batch_id}")

    writer = changes.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(commit)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(), log


def cancellations_per_hour_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the feed under ``root`` to the end; return the hourly counts."""
    base = run_folder(spark, "cancellations-per-hour")
    query, log = start_hourly(spark, table_path(root, "order_feed"), f"{base}/first-cancellations", f"{base}/checkpoint")
    query.awaitTermination()
    return hourly_counts(log)


# ---- reference SQL (DuckDB) ---------------------------------------------------
# Once the whole feed has been read, the counts are those of the batch table.


CANCELLATIONS_PER_HOUR_STREAM_SQL = "WITH " + canceled_orders_cte() + """
SELECT date_trunc('hour', updated_ts) AS hour_start, count(DISTINCT order_number) AS canceled_orders
FROM canceled_orders WHERE order_number IS NOT NULL GROUP BY 1"""
