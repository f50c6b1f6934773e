"""Session settings the audit relies on, and the shared folder it writes scratch data to."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every audit session should carry. Timestamps are UTC throughout; AQE re-plans
# joins and shuffle sizes from runtime statistics and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
}

# Additional settings for a large cluster: many initial shuffle partitions that AQE
# coalesces to ~256 MB each, 256 MB input splits, and skewed join partitions split
# once they are 4x the median and over 512 MB.
LARGE_CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "20000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def apply_recommended_conf(spark: SparkSession, large_cluster: bool = False) -> None:
    """Set the runtime SQL settings the audit depends on (and the large-cluster ones)."""
    conf = dict(RECOMMENDED_CONF, **(LARGE_CLUSTER_CONF if large_cluster else {}))
    for key, value in conf.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Lineage cuts, versioned state and result tables of runs without an explicit
    destination live below it, so they survive the loss of any executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write below ``spark.checkpoint.dir``."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/tillaudit/{purpose}/{uuid.uuid4().hex}"


def stored_as_parquet(df: DataFrame, purpose: str) -> DataFrame:
    """Write a frame below the checkpoint root and read it back: readers get column pruning
    and real sizes, and a lost executor costs a re-read of files."""
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Write a frame that later steps read several times to the shared checkpoint folder
    and cut its lineage there; a lost executor then costs a re-read, not a recompute."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
