"""File sources for Structured Streaming."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from orderloom.session import clone_session_with_defaults
from orderloom.storage.files import ROW_GROUP_OPTIONS

# Limits the input reprocessed after a failure, since each micro-batch is committed separately.
MAX_BYTES_PER_BATCH = 2**40

# For each path containing one of these characters, Spark rereads all files in the micro-batch.
GLOB_CHARACTERS = r"\\\{\}\[\]\*\?"


def can_stream(path: str) -> bool:
    """Return whether ``path`` is free of glob characters and can therefore be streamed."""
    return not re.search(f"[{GLOB_CHARACTERS}]", path)


def file_stream(spark: SparkSession, *paths: str) -> DataStreamReader:
    """Return a stream reader for ``paths`` without Spark's default one-week file age limit.

    Uses a cloned session so that streaming settings do not affect the caller's session.
    """
    for path in paths:
        if not can_stream(path):
            raise ValueError(
                f"rename {path}: Spark cannot stream paths with glob characters"
            )
    parallelism = str(spark.sparkContext.defaultParallelism)
    defaults = {
        # By default, Spark lists each small file in its own task and reads a few dozen per task.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism,
        "spark.sql.files.openCostInBytes": "256k",
        # The streaming file sink reads Parquet settings from the session, not from its options.
        **ROW_GROUP_OPTIONS,
    }
    session = clone_session_with_defaults(spark, defaults)
    # Each run writes to a single sink partition. Skipping the partition sort preserves row order.
    session.conf.set("spark.sql.maxConcurrentOutputFileWriters", "2")
    return session.readStream.options(
        maxFileAge="36500d", maxBytesPerTrigger=MAX_BYTES_PER_BATCH
    )


def stream_parquet(spark: SparkSession, *paths: str) -> DataFrame:
    """Read Parquet files or folders that share a parent directory as one stream, in place."""
    path_parts = [path.rstrip("/").rpartition("/") for path in paths]
    (parent,) = {folder + slash for folder, slash, _ in path_parts}
    pattern = parent + "{" + ",".join(name for _, _, name in path_parts) + "}"
    return (
        file_stream(spark, *paths)
        .schema(spark.read.parquet(paths[0]).schema)
        .parquet(pattern)
    )
