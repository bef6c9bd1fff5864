"""Session defaults and the shared checkpoint folder."""

from __future__ import annotations

import atexit
import shutil
import tempfile

from pyspark.sql import DataFrame, SparkSession

DEFAULTS = {
    # Times are epoch instants; day and hour arithmetic is done in UTC.
    "spark.sql.session.timeZone": "UTC",
    # Runtime re-planning: coalesce small shuffles, split skewed join partitions,
    # turn sort-merge joins into broadcast joins when a side proves small.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Size shuffle partitions by bytes, not by count: adaptive execution starts
    # from many partitions and coalesces them to about this size.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming state (customers per id, all-time counts) grows with the number
    # of keys: keep it in RocksDB on local disk, checkpointed with the query,
    # rather than on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def get_session(app_name: str = "playmetrics", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Build (or reuse) a session with the defaults above; ``conf`` wins."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULTS, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``.

    Streaming checkpoints and lineage cuts live under it, so a lost executor or
    a restarted driver finds them again.  Where a session on a single machine names none,
    a new folder serves until Python exits; a cluster's session must name one.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.partition("[")[0] == "local":  # one machine: any folder is shared
        root = tempfile.mkdtemp(prefix="playmetrics-")
        atexit.register(shutil.rmtree, root, ignore_errors=True)
        spark.sparkContext.setCheckpointDir(root)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for checkpoints")
    return root.rstrip("/")


def saved(df: DataFrame) -> DataFrame:
    """The rows of ``df``, computed once and kept in the checkpoint folder, for plans that
    read them again.  Unlike a cache they survive lost executors, and Spark can remove them
    when nothing refers to them (``spark.cleaner.referenceTracking.cleanCheckpoints``)."""
    if not df.sparkSession.sparkContext.getCheckpointDir():
        df.sparkSession.sparkContext.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint()
