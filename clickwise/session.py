"""Spark session settings and the shared checkpoint folder.

Jobs never pick their own scratch space: lineage is cut and stream state is kept under the
folder the cluster names in ``spark.checkpoint.dir``, which must be storage every executor can
reach (HDFS, S3, a shared mount).
"""

from __future__ import annotations

import gc
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC days and minutes, adaptive re-planning (partition coalescing,
# skew-join splitting, runtime broadcast of small shuffled sides), ANSI arithmetic, and removal of
# checkpoint files once nothing refers to them.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
}


# Additional settings for large clusters: shuffle partitions sized by adaptive execution toward
# ~256 MB each, input splits of 256 MB, and RocksDB for streaming state so that large state
# lives off the JVM heap. The shuffle partition count is a starting point that adaptive
# execution coalesces; size it to the largest shuffle divided by the advisory size.
CLUSTER_CONF = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(
    master: str | None = None,
    app_name: str = "clickwise",
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or return a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if checkpoint_dir:
        conf["spark.checkpoint.dir"] = checkpoint_dir
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir and spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def shared_checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from the session; fails when none is set."""
    directory = spark.sparkContext.getCheckpointDir()
    if directory is None:
        directory = spark.conf.get("spark.checkpoint.dir", None)
        if directory:
            spark.sparkContext.setCheckpointDir(directory)
            directory = spark.sparkContext.getCheckpointDir()
    if not directory:
        raise RuntimeError(
            "no shared checkpoint folder: set spark.checkpoint.dir to storage all executors reach"
        )
    return directory


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder name under the shared checkpoint folder for one run's outputs."""
    base = shared_checkpoint_dir(spark).rstrip("/")
    return f"{base}/{purpose}-{uuid.uuid4().hex}"


def has_checkpoint_dir(spark: SparkSession) -> bool:
    try:
        shared_checkpoint_dir(spark)
    except RuntimeError:
        return False
    return True


def release_shuffles(spark: SparkSession) -> None:
    """Have Spark delete the shuffle files that no DataFrame can read any more.

    It does so whenever the garbage collector finds them unused, which on a large heap can take half
    an hour. A job of several large steps would keep the files of all of them on disk until then.
    """
    gc.collect()
    spark.sparkContext._jvm.java.lang.System.gc()


def discard(*kept: DataFrame) -> None:
    """Delete what ``materialize`` has stored of these DataFrames; nothing can read them afterwards."""
    for df in kept:
        df.unpersist()
        file = df._jdf.queryExecution().logical().rdd().getCheckpointFile() if has_checkpoint_dir(df.sparkSession) else None
        if file is not None and file.isDefined():
            path = df.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path(file.get())
            path.getFileSystem(df.sparkSession.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Compute df once and cut its lineage for reuse by several later steps.

    With a shared checkpoint folder the rows are checkpointed there, so a lost executor costs
    no recomputation; without one they are persisted in memory and on executor disk, and a lost
    block is recomputed from lineage.
    """
    if has_checkpoint_dir(df.sparkSession):
        return df.checkpoint(eager=True)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    kept.count()
    return kept
