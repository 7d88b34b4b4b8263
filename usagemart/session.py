"""Session settings and the shared working folder.

Times in the source are zone-less wall clock, so every job runs with the
session zone pinned to UTC; bucket arithmetic on ``timestamp_ntz`` is then
free of daylight-saving gaps.

Lineage is cut with reliable ``checkpoint()`` into the folder the cluster
names in ``spark.checkpoint.dir``. Only a local session may fall back to a
fresh temporary folder (tests, notebooks); on a cluster the setting is required.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Rows take three to four times their shuffled size in memory, so tasks of this size sort without spilling.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    # A join whose smaller side has parts of up to this size needs no sort of the larger one.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "16m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.parquet.filterPushdown": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings every job relies on (UTC wall clock, adaptive execution)."""
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)
    shared_dir(spark)
    return spark


def build_session(master: str | None = None, app_name: str = "usagemart",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the library's settings; pass master only for local runs."""
    b = (SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
         .config("spark.ui.showConsoleProgress", "false"))
    if master:
        b = b.master(master)
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in RECOMMENDED_CONF.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    return configure(spark)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir``; a local session without the setting
    gets a fresh temporary folder, a cluster session without it is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.removeprefix("file:")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="usagemart-ckpt-")
        spark.conf.set("spark.checkpoint.dir", configured)
    sc.setCheckpointDir(configured)
    return configured


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unique folder name under the shared folder, for one run's written tables."""
    base = spark.conf.get("spark.checkpoint.dir", None) or shared_dir(spark)
    return f"{base.rstrip('/')}/usagemart-{label}-{uuid.uuid4().hex[:12]}"
