"""Spark session configuration and helpers for running independent jobs concurrently."""

import sys
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Outcome = TypeVar("Outcome")

# These settings do not affect results; every job also runs on an externally created session.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Tables are small in local mode: use small partitions to occupy all cores. Keep plan output brief.
LOCAL_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.ui.explainMode": "simple",
}

# Without its native library Hadoop starts a process per file written; vfork makes that cheaper.
LOCAL_JVM_OPTIONS = "-XX:+UseParallelGC"
if sys.platform == "linux":
    LOCAL_JVM_OPTIONS += " -Djdk.lang.Process.launchMechanism=vfork"


def get_session(local_cores: int | None = None, **overrides: str) -> SparkSession:
    """Return a session for the current cluster, or a local session if ``local_cores`` is set."""
    builder = SparkSession.builder.appName("goalpost").config(map=SETTINGS)
    if local_cores:
        builder = builder.master(f"local[{local_cores}]").config(map=LOCAL_SETTINGS)
        builder = builder.config("spark.sql.shuffle.partitions", local_cores)
        builder = builder.config("spark.driver.extraJavaOptions", LOCAL_JVM_OPTIONS)
    return builder.config(map=overrides).getOrCreate()


def spread_width(spark: SparkSession) -> int:
    """Return the number of buckets to split a skewed key into: a few per shuffle task."""
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return 4 * max(partitions, spark.sparkContext.defaultParallelism)


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Outcome], items: Iterable[Item]
) -> dict[Item, Outcome]:
    """Run ``job`` on all items concurrently so that query planning and task execution overlap.

    Waits for every job to finish, then raises the first failure in ``items`` order, if any.
    """
    items = list(items)
    with ThreadPoolExecutor(max(len(items), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return {item: future.result() for item, future in zip(items, futures)}


def run_concurrently(spark: SparkSession, *jobs: Callable[[], object]) -> list:
    """Run distinct jobs with ``map_concurrently`` and return their results in order."""
    return list(map_concurrently(spark, lambda job: job(), jobs).values())


def register_module_by_value(module_name: str) -> None:
    """Register a module to be pickled by value so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
