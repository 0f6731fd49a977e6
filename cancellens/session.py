"""Spark session settings for the jobs, and the shared working folder.

The settings favour large inputs: adaptive query execution re-plans joins and
shuffle partition counts from runtime sizes, splits skewed join partitions,
and broadcasts a join side only when its measured size is under
``spark.sql.autoBroadcastJoinThreshold`` (sort-merge join otherwise).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

JOB_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "cancellens",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the job settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in JOB_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_job_conf(spark)
    return spark


def apply_job_conf(spark: SparkSession) -> None:
    """Apply the runtime SQL settings the jobs rely on to an existing session."""
    for key, value in JOB_CONF.items():
        if key.startswith("spark.sql."):
            spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for job state, checkpoints and written tables.

    It is ``spark.checkpoint.dir`` when the session names one.  Only a local
    session without that setting gets a fresh temporary folder of its own, which
    is then recorded in the session; a cluster session must name the folder.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if current:
        _ensure_checkpoint_dir(spark, current)
        return current.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a folder shared by all executors"
        )
    folder = tempfile.mkdtemp(prefix="cancellens-")
    spark.conf.set("spark.checkpoint.dir", folder)
    _ensure_checkpoint_dir(spark, folder)
    return folder


def _ensure_checkpoint_dir(spark: SparkSession, folder: str) -> None:
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{folder.rstrip('/')}/rdd-checkpoints")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new, uniquely named folder under the shared folder for one run."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
