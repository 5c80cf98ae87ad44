"""Session helpers: a configured local session and shared work folders.

Intermediate tables, export folders and streaming checkpoints live under
the folder the cluster names in ``spark.checkpoint.dir``, which every
executor can reach.  Only a local session without that setting gets a
fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Streaming state kept in RocksDB on executor disk rather than in JVM memory,
# so deduplication state can grow with the number of claims.
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def local_session(
    cores: int = 8,
    shuffle_partitions: int = 8,
    app: str = "claimscope",
    driver_memory: str = "16g",
) -> SparkSession:
    """A local session configured the way the jobs expect (UTC, adaptive execution).

    In local mode the driver JVM runs every task, so its heap is the
    executors' memory: ``driver_memory`` sizes it (it takes effect when this
    call starts the JVM).
    """
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.driver.memory", driver_memory)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE_STORE)
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir``.  When it is unset, a local session gets a
    new temporary folder (and it becomes the session's checkpoint folder);
    a cluster session must name one, since a machine-local folder is not
    visible to executors.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    root = tempfile.mkdtemp(prefix="claimscope-")
    sc.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path for job output, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/claimscope-work/{name}-{uuid.uuid4().hex[:12]}"
