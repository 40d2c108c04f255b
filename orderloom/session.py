"""Spark session creation, configuration and concurrent job execution."""

import math
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# These settings do not affect results: the library works in any session.
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.io.compression.codec": "zstd",
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Parquet bytes per task: about 500,000 events, which need 30 times this much memory to sort.
TASK_BYTES = 2**23


def build_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one set by ``spark-submit``."""
    builder = SparkSession.builder.appName("orderloom")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(extra_conf or {})}).getOrCreate()


def clone_session_with_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> SparkSession:
    """Clone a session, applying ``defaults`` to settings that are not explicitly configured."""
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    for key, value in defaults.items():
        session.conf.set(key, spark.conf.get(key, value))
    return session


def estimate_task_count(n_bytes: int) -> int:
    """Estimate the number of tasks needed to sort ``n_bytes`` of Parquet events in memory."""
    return math.ceil(n_bytes / TASK_BYTES)


def size_session_for_input(spark: SparkSession, n_bytes: int) -> SparkSession:
    """Return a session with at least ``estimate_task_count(n_bytes)`` scan and shuffle partitions.

    Spark partitions scans by compressed size and shuffles by a fixed count, and both can leave a
    task with millions of events. The original session is never modified: it is returned as is if
    it has enough partitions, and cloned otherwise.
    """
    partition_defaults = {
        "spark.sql.files.minPartitionNum": str(spark.sparkContext.defaultParallelism),
        "spark.sql.shuffle.partitions": spark.conf.get("spark.sql.shuffle.partitions"),
    }
    num_tasks = estimate_task_count(n_bytes)
    keys_to_raise = [
        key
        for key, value in partition_defaults.items()
        if int(spark.conf.get(key, value)) < num_tasks
    ]
    session = clone_session_with_defaults(spark, {}) if keys_to_raise else spark
    for key in keys_to_raise:
        session.conf.set(key, num_tasks)
    return session


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override settings. A streaming query retains the settings it started with."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], T]) -> list[T]:
    """Run independent jobs concurrently to make use of idle executors.

    Waits for all jobs, then returns their results in order or raises the first error.
    """
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
