"""Session helpers: a tuned local session and the shared storage folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

LOCAL_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Wide staging projections make constraint inference exponential in the
    # number of aliased columns; the inferred filters are not needed here.
    "spark.sql.constraintPropagation.enabled": "false",
}


# Settings for a large cluster reading tens of terabytes.  Adaptive execution
# sizes shuffle partitions from the data and splits skewed join partitions;
# the shuffle partition count is an upper bound it coalesces from.
CLUSTER_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.shuffle.partitions": "20000",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.parquet.compression.codec": "zstd",
}


def local_session(cores: int = 8, shuffle_partitions: int | None = None,
                  app_name: str = "starmart") -> SparkSession:
    """Start (or reuse) a local session configured like a small cluster."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    for key, value in LOCAL_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions",
                             str(shuffle_partitions or cores))
    builder = builder.config("spark.driver.memory", "8g")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by every executor, taken from ``spark.checkpoint.dir``.

    On a cluster the setting must name shared storage (HDFS, S3, ...); the
    jobs write intermediate tables and checkpoints below it.  Only a local
    session without the setting gets a fresh folder of its own.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    context = _context(spark)
    if configured:
        if context is not None and not context.getCheckpointDir():
            context.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = context.getCheckpointDir() if context is not None else None
    if current:
        return current.rstrip("/")
    if context is None or not context.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at storage that all "
            "executors share before running jobs that write tables")
    folder = tempfile.mkdtemp(prefix="starmart-")
    spark.conf.set("spark.checkpoint.dir", folder)
    context.setCheckpointDir(folder)
    return folder


def _context(spark: SparkSession):
    """The session's SparkContext, or None for a remote (Connect) session."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/{job}-{uuid.uuid4().hex[:12]}"


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` stored below ``root``."""
    return os.path.join(root, name) if "://" not in root else f"{root.rstrip('/')}/{name}"
