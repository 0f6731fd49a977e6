"""Intermediate tables of the corpus operators in the cluster's shared folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from cancellens.session import run_folder

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

#: Readers hold all rows of a small file at once, so rows of megabytes are few to a file.
_WIDE_ROWS = 8


@contextmanager
def _set(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def small_scans(spark: SparkSession) -> AbstractContextManager[None]:
    """Lets each task read little of a table, as it must where rows are ``wide``."""
    return _set(spark, "spark.sql.files.maxPartitionBytes", "16m")


def stored(frame: DataFrame, purpose: str, wide: bool = False) -> DataFrame:
    """Write ``frame`` once under the shared folder and read it back.

    Later steps then survive lost executors without repeating the work before.  The
    shuffle files of that work are not needed any more and are given up at once.
    ``wide`` tables have rows of megabytes.
    """
    return _written(frame, run_folder(frame.sparkSession, purpose), wide)


@contextmanager
def stored_meanwhile(frame: DataFrame, purpose: str, wide: bool = False) -> Iterator[DataFrame]:
    """Like :func:`stored`, for a table that is only needed inside the ``with`` block and removed after it."""
    path = run_folder(frame.sparkSession, purpose)
    try:
        yield _written(frame, path, wide)
    finally:
        context = frame.sparkSession.sparkContext
        folder = context._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)


def _written(frame: DataFrame, path: str, wide: bool) -> DataFrame:
    writer = frame.write.option("maxRecordsPerFile", _WIDE_ROWS).option("compression", "zstd") if wide else frame.write
    with _set(frame.sparkSession, _CLEANUP, "true"):
        writer.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
