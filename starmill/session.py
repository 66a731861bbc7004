"""SparkSession setup and configuration for the warehouse jobs."""

from __future__ import annotations

import os
import tempfile
from collections.abc import Mapping

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# These settings affect only performance and network exposure, never results.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer shuffled hash join to sort-merge join when all build-side partitions fit this limit.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Streaming state holds one row per customer, so keep it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # A refresh runs a few hundred distinct stages; size the codegen cache to hold them all.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression slows plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "starmill",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, spark-submit supplies it."""
    builder = SparkSession.builder.appName(app_name).config(map=SETTINGS)
    if master:
        builder = builder.master(master)
    if master and master.startswith("local"):
        builder = builder.config("spark.sql.shuffle.partitions", os.cpu_count() or 8)
    return builder.config(map=dict(settings or {})).getOrCreate()


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder, used for intermediate tables."""
    sc = spark.sparkContext
    if not (spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()):
        _set_up_local_session(spark)
    return spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()


def _set_up_local_session(spark: SparkSession) -> None:
    """Set a temporary checkpoint folder in local mode. Clusters must configure one explicitly."""
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="starmill-"))
