"""SparkSession setup for the CLI and tests. The library itself works with any session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one set by ``spark-submit``."""
    builder = (
        SparkSession.builder.appName("clicktide")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.compress", "true")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
        # Every micro-batch reuses the same few hundred generated classes, so keep them cached.
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config(map=dict(options or {}))
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if spark.sparkContext.master.startswith("local"):
        _apply_local_defaults(spark)
    return spark


def _apply_local_defaults(spark: SparkSession) -> None:
    local_defaults = {
        "spark.sql.shuffle.partitions": spark.sparkContext.defaultParallelism,
        # Listing local files on the driver is faster than scheduling a listing job.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": 10_000,
    }
    conf = spark.sparkContext.getConf()
    for key, value in local_defaults.items():
        if not conf.contains(key):
            spark.conf.set(key, value)
