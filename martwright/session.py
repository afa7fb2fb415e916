"""SparkSession helpers and the configuration the jobs are tuned for."""

import os
from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if it introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Rows with the same key compress unusually well, so skewed partitions look smaller than they are.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Loads run the same plans for every batch, so keep their generated code cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site per expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Local runs process only megabytes, which would use a single core under Spark's defaults.
LOCAL_SETTINGS = {
    "spark.sql.shuffle.partitions": str(os.cpu_count()),
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
    "spark.sql.ui.explainMode": "simple",
    "spark.buffer.pageSize": "4m",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("martwright").config(
        map=RECOMMENDED_SETTINGS
    )
    if master:
        builder = builder.master(master).config(
            map=LOCAL_SETTINGS if _is_local_master(master) else {}
        )
    return builder.config(map=dict(settings or {})).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return _is_local_master(spark.sparkContext.master)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def clone_session(spark: SparkSession, overrides: Mapping[str, object]) -> SparkSession:
    """Return a new session with the configuration of ``spark`` plus ``overrides``, leaving ``spark`` unchanged."""
    new_session = spark.newSession()
    initial_conf = new_session.conf.getAll
    for name, value in {**spark.conf.getAll, **overrides}.items():
        if initial_conf.get(name) != str(value):
            new_session.conf.set(name, str(value))
    return new_session


def _is_local_master(master: str) -> bool:
    return master == "local" or master.startswith("local[")
