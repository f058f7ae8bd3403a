"""SparkSession creation and configuration tuned for this workload."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

_OPEN_COST = "spark.sql.files.openCostInBytes"

# These settings only affect performance and timestamp display, not query results.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    _OPEN_COST: str(64 * 1024),
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Micro-batches repeat the same few hundred plans; these two settings let them hit the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Spark renders the plan for its listeners on every AQE update, even when the UI is disabled.
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Leave ``master`` unset to use the value from ``spark-submit``."""
    builder = SparkSession.builder.appName("playtrail")
    if master is not None:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def fallback_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def tuned_for_small_files(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that balances small-file workloads across cores.

    By default, Spark launches one listing task per path and one read task per 32 files, but lets a
    single task write any number of files.
    """
    parallelism = spark.sparkContext.defaultParallelism
    settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(parallelism),
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
        _OPEN_COST: DEFAULT_SETTINGS[_OPEN_COST],
    }
    return fallback_settings(spark, settings)
