"""Snapshot files as they arrive: load each once, and rewrite the feed without repeats.

``load_new_files`` appends the rows of files that the stored feed does not hold yet.  Every
stored row carries its file's name, so the table itself is the record of what was loaded:
rows and record appear in one commit, and a run that stopped before it is simply repeated.

``compact_feed`` stores every distinct row once, side by side by delivery and order, so that
later jobs read less and filters on delivery or order skip most of the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType, TimestampType

from cancellens.schemas import FOLDER_PARTS, INPUT_SCHEMAS
from cancellens.session import run_folder
from cancellens.sources.store import CommittedTable
from cancellens.sources.tables import read_table, with_load_time

LOADED_FEED_SCHEMA = StructType(
    [
        *INPUT_SCHEMAS["order_feed"].fields,
        StructField("file_loaded_at", TimestampType()),
        StructField("source_file", StringType()),
        StructField("load_run", IntegerType()),
    ]
)


def loaded_feed(spark: SparkSession, path: str) -> CommittedTable:
    """The stored feed: its own columns, each row's file time and name, and the loading run."""
    return CommittedTable(spark, path, LOADED_FEED_SCHEMA)


def load_new_files(spark: SparkSession, incoming: str, target: str) -> int:
    """Append the rows of all files under ``incoming`` that ``target`` does not hold; return their number.

    Rows are appended unchanged, repeats included.  Files are told apart by their full name;
    a file that was loaded is not read again, even when it was written anew.
    """
    table = loaded_feed(spark, target)
    loaded = table.read().groupBy("source_file").agg(F.max("load_run").alias("load_run"))
    # Lists the files; their content is not read.
    listed = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
        .load(incoming).select("path", F.col("_metadata.file_path").alias("source_file"))
    )
    # Only file names reach the driver, which plans the scan from them in any case.
    new = [r["path"] for r in listed.join(loaded, "source_file", "left_anti").select("path").collect()]
    if not new:
        return 0
    run = (loaded.agg(F.max("load_run")).first()[0] or 0) + 1
    rows = with_load_time(spark.read.schema(INPUT_SCHEMAS["order_feed"]).parquet(*new))
    table.write(rows.withColumns({"source_file": F.col("_metadata.file_path"), "load_run": F.lit(run)}))
    return len(new)


def loaded_deliveries(loaded: DataFrame) -> DataFrame:
    """Rows and newest file time of every delivery in the stored feed, with the run that loaded it."""
    return loaded.groupBy(*FOLDER_PARTS, "load_run").agg(
        F.count(F.lit(1)).alias("loaded_rows"), F.max("file_loaded_at").alias("newest_file_time")
    )


def compact_feed(feed: DataFrame, target: str) -> DataFrame:
    """Store the distinct rows of ``feed`` at ``target`` and return them.

    NULL equals NULL and text is compared exactly; no value is changed.  The old feed, or an
    earlier compact table at ``target``, stays readable until the new one is complete.
    """
    table = CommittedTable(feed.sparkSession, target, feed.schema)
    # Repeats are dropped within each task first, so a row that fills a third of the feed
    # costs no task more than others.
    order = [*FOLDER_PARTS, "order_number", "updated_ts"]
    table.write(feed.distinct().repartitionByRange(*order).sortWithinPartitions(*order), kind="replace")
    return table.read()


def order_feed_compaction(spark: SparkSession, root: str) -> DataFrame:
    """Rewrite the feed under ``root`` without exact repeats; return its rows per delivery before and after."""
    feed = read_table(spark, root, "order_feed")
    compact = compact_feed(feed, run_folder(spark, "compact-feed"))
    count = F.count(F.lit(1))
    before = feed.groupBy(*FOLDER_PARTS).agg(count.alias("rows_before"))
    after = compact.groupBy(*FOLDER_PARTS).agg(count.alias("rows_after"))
    return before.join(after, FOLDER_PARTS)


# ---- reference SQL (DuckDB) ---------------------------------------------------

ORDER_FEED_COMPACTION_SQL = """
SELECT a.partition_0, a.partition_1, a.partition_2, rows_before, rows_after
FROM (SELECT partition_0, partition_1, partition_2, count(*) AS rows_before FROM order_feed GROUP BY ALL) a
JOIN (SELECT partition_0, partition_1, partition_2, count(*) AS rows_after
      FROM (SELECT DISTINCT * FROM order_feed) GROUP BY ALL) b
USING (partition_0, partition_1, partition_2)"""
