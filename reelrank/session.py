"""Session helpers: building a local session and locating the shared work folder."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

# Settings every job relies on: UTC timestamps and adaptive execution, which
# re-plans joins at run time (broadcasting only sides measured to be small and
# splitting skewed partitions) and coalesces small shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming state (events seen, per-key aggregates) lives in RocksDB on
    # local disk with checkpointed changes, not on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None, app_name: str = "reelrank") -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    On a cluster, pass ``checkpoint_dir`` pointing at shared storage, or set
    ``spark.checkpoint.dir`` in the cluster configuration.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    if checkpoint_dir and spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write their tables, model files and stream checkpoints below it, so
    that every executor sees them and a restarted job finds its earlier work.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return os.path.dirname(current.rstrip("/"))
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder every executor can reach")


# Version of the layout of everything jobs keep below the shared folder
# (tables, models, grid cells, stream checkpoints).  Changing the layout means
# changing this number, so state written in an older layout is never resumed.
STATE_LAYOUT = 3


def job_dir(spark: SparkSession, job: str, *key_parts: object) -> str:
    """A stable folder for one job and one input, below the shared folder.

    The same job over the same input finds the same folder again, which is
    what lets interrupted jobs resume instead of starting over.
    """
    parts = [f"layout={STATE_LAYOUT}", *(str(p) for p in key_parts)]
    digest = hashlib.sha1("|".join(parts).encode("utf-8")).hexdigest()[:16]
    return f"{shared_dir(spark)}/reelrank/{job}/{digest}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable by pointing it at the shared folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/rdd-checkpoints")
