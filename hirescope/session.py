"""Spark session setup."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    # Optimize skewed joins even when that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Even 1 MB of compressed text is expensive to process, so only coalesce smaller partitions.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Limit Arrow batches by size: text length varies too much for a row limit to bound memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
    # JSON with duplicate keys is still valid; the last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # The streams accept arbitrarily late data, so their state must be able to exceed the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, configs: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Omit `master` to let spark-submit set it."""
    builder = (
        SparkSession.builder.appName("hirescope")
        .config("spark.ui.enabled", "false")
        .config("spark.checkpoint.compress", "true")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config(map=dict(configs or {}))
    )
    if master:
        builder = builder.master(master)
    return apply_defaults(builder.getOrCreate())


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply the library's default configs without overriding any that are already set."""

    def set_default(key: str, value: str | int) -> None:
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, str(value))

    for key, value in SESSION_DEFAULTS.items():
        set_default(key, value)
    if is_local(spark):
        set_default(
            "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism
        )
    # By default Spark lists each directory in its own task, which is slow for many small batches.
    listing_tasks = get_shuffle_partitions(spark)
    set_default(
        "spark.sql.sources.parallelPartitionDiscovery.parallelism", listing_tasks
    )
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in the driver process."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results once all finish."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
