"""Session settings and the shared scratch location.

Jobs never pick a machine-local folder on a cluster: scratch output (stream
checkpoints, lineage cuts, job outputs written for read-back) goes under the
shared folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(
    master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "tideline"
) -> SparkSession:
    """A session configured the way every job here expects it: UTC, ANSI, AQE."""
    spark = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
        .getOrCreate()
    )
    return spark


def use_utc(spark: SparkSession) -> None:
    """Post times are UTC instants; day and hour buckets must be UTC too."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from the session. Only a local-mode session without one gets a fresh
    private folder, which is what tests and single-machine runs need; a cluster
    session without the setting is refused, since a folder local to the driver
    is invisible to executors and lost with the machine.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if root and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; set it to a shared folder for this cluster"
        )
    root = tempfile.mkdtemp(prefix="tideline-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the checkpoint root for one run's output.

    The folder is not created: writers that refuse an existing target can use it.
    """
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
