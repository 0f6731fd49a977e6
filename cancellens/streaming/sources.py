"""The two snapshot feeds read as file streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cancellens.schemas import INPUT_SCHEMAS
from cancellens.sources.store import CommittedTable

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def table_stream(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of one table; new files are picked up as they land.

    ``path`` is the table's folder.  When it is a single file, its folder is
    streamed with a file-name filter, so only that table's files are read.
    """
    reader = spark.readStream.schema(INPUT_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return reader.option("pathGlobFilter", hpath.getName()).parquet(hpath.getParent().toString())
    return reader.parquet(path)


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep large per-order state in RocksDB unless the session chose a store."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB)


def commit_batch(log: CommittedTable, batch: DataFrame, batch_id: int, kind: str = "append") -> str:
    """Commit a micro-batch once, numbered by its commit; return the stream's own token prefix.

    A stopped stream repeats its last batch.  When the table already has it, the batch
    still runs, without output, since Spark must commit the state it updates.  Tokens
    name the query of the checkpoint, so a stream with a new checkpoint is not taken
    for an old one.
    """
    stream = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
    numbered = batch.withColumn("batch_id", F.lit(log.next_commit()).cast("bigint"))
    if not log.write(numbered, kind=kind, token=f"{stream}-batch-{batch_id}"):
        batch.write.format("noop").mode("overwrite").save()
    return f"{stream}-"
