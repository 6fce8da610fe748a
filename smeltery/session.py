"""Spark session builders for the CLI. The library itself uses the session provided by the caller."""

from __future__ import annotations

import sys
from collections.abc import Mapping

from pyspark.sql import SparkSession

APP_NAME = "smeltery"
LOCAL_TASK_ATTEMPTS = 2

# Batch jobs favor throughput over short GC pauses. Without its native library, Hadoop spawns a
# process for every file that it creates, which is much cheaper with vfork.
_JVM_OPTIONS = "-XX:+UseParallelGC -XX:InitialRAMPercentage=10 -XX:MetaspaceSize=256m -XX:ReservedCodeCacheSize=512m"
if sys.platform == "linux":
    _JVM_OPTIONS += (
        " -XX:+UseTransparentHugePages -Djdk.lang.Process.launchMechanism=VFORK"
    )

# Tuned for local mode, where listing a directory on the driver is cheaper than launching a job and
# inputs are too small to be split at Spark's default sizes.
LOCAL_OPTIONS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.extraJavaOptions": _JVM_OPTIONS,
    "spark.buffer.pageSize": "4m",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
}


def cluster_session() -> SparkSession:
    """Return the session configured by ``spark-submit``."""
    return SparkSession.builder.appName(APP_NAME).getOrCreate()


def local_session(
    cores: int, options: Mapping[str, str] | None = None, memory: str = "4g"
) -> SparkSession:
    """Return a local session with one shuffle partition per core. Failed tasks are retried, as on a cluster."""
    resource_options = {
        "spark.sql.shuffle.partitions": str(cores),
        "spark.driver.memory": memory,
    }
    builder = SparkSession.builder.appName(APP_NAME).master(
        f"local[{cores},{LOCAL_TASK_ATTEMPTS}]"
    )
    return builder.config(
        map={**LOCAL_OPTIONS, **resource_options, **(options or {})}
    ).getOrCreate()
