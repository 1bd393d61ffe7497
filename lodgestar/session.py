"""Session settings the jobs are written for, and the shared folder for lineage cuts."""

from __future__ import annotations

import itertools
import os
import time
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: ANSI casts so bad text raises, AQE for runtime
# re-planning (partition coalescing, broadcast conversion of sides measured small,
# splitting of skewed join partitions), and UTC so date parts never shift.
RECOMMENDED_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128MB",
    "spark.sql.files.maxPartitionBytes": "128MB",
    # Let a file smaller than (cores x 4 MB) still split across cores (Parquet splits by row group);
    # large files are cut at maxPartitionBytes either way.
    "spark.sql.files.openCostInBytes": "512KB",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    # Streaming state (seen rows, latest snapshot per listing-night) can outgrow memory; RocksDB
    # keeps it on local disk with changelog checkpoints to the query's checkpoint folder.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "lodgestar",
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with :data:`RECOMMENDED_CONF` applied.

    On a cluster leave ``master`` unset so the launcher decides; ``extra_conf``
    overrides any setting (for example ``spark.sql.shuffle.partitions`` sized
    so each shuffle partition holds roughly 128 MB).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for lineage cuts.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Raises when neither is set: jobs must not fall back to a machine-local folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A run-unique folder name below the shared checkpoint folder (not created here)."""
    return os.path.join(checkpoint_dir(spark), f"{name}-{os.getpid()}-{int(time.time() * 1000)}-{next(_RUNS)}")


_RUNS = itertools.count()


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete the shuffle files of each query when it ends, not when the driver collects garbage.

    For jobs of many steps that store what they still need. A query started outside keeps its files.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


class ScratchTables:
    """Tables between the steps of one job, in a folder of their own below the shared scratch folder."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.folder = spark, scratch_path(spark, name)

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table and read it back."""
        df.write.parquet(f"{self.folder}/{name}")
        return self.spark.read.parquet(f"{self.folder}/{name}")

    def remove(self, *names: str) -> None:
        """Delete tables that no later step reads."""
        for name in names:
            path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
