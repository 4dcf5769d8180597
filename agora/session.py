"""Session settings and shared working folders.

Jobs that must write (published snapshots, de-duplicated tables, streaming
checkpoints, lineage cuts of iterative algorithms) write below the folder the
session names in ``spark.checkpoint.dir``. On a cluster that folder is shared
storage set by the operator, and a session without it is refused. Only a
local-mode session without the setting, as on a single machine or in tests,
gets a local folder registered as its checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Streaming state in RocksDB: kept off the JVM heap, within a fixed memory for
# all state of an executor, and with commits that write only the changes.
STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}

# Settings every job relies on: UTC session time (event times are UTC),
# adaptive execution for partition coalescing and skewed joins, and the
# settings of streaming state.
BASE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    **STATE_CONF,
    "spark.ui.enabled": "false",
}


def cluster_conf(total_cores: int, partition_bytes: str = "256m") -> dict[str, str]:
    """Settings for a large cluster, sized from its total executor cores.

    Scans split files into ``partition_bytes`` pieces and shuffles aim at the
    same size per partition: the initial shuffle partition count is three
    per core, high enough for the largest stage, and adaptive execution
    coalesces the small stages and splits skewed join partitions at run
    time. Broadcasts stay at Spark's measured-size threshold.
    """
    partitions = max(200, 3 * int(total_cores))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": partition_bytes,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": partition_bytes,
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16m",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": partition_bytes,
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    }


def build_session(app_name: str = "agora", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create or fetch a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**BASE_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str | None:
    """The checkpoint folder the session names, or None."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    return spark.conf.get("spark.checkpoint.dir", None) or None


def work_root(spark: SparkSession) -> str:
    """Root for job outputs: the session's checkpoint folder.

    When the session names none and runs in local mode, a fresh local folder
    is created and set as the checkpoint folder. On a cluster a local folder
    would not be shared by the executors, so a missing setting is an error.
    """
    root = checkpoint_root(spark)
    if root is None:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by all executors; "
                "jobs write their outputs and checkpoints below it"
            )
        root = tempfile.mkdtemp(prefix="agora-work-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below :func:`work_root` for one run of a job."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def ensure_utc(spark: SparkSession) -> None:
    """Event times are UTC; day and window boundaries must be computed in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
