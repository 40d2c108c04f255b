"""Readers for a data directory's Parquet tables, each a file or folder named ``NAME.parquet``."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from orderloom.sources.streams import stream_parquet

EVENTS = "order_events"
NEW_EVENTS = "new_order_events"
BACKFILL = "order_backfill"
LANDING_FILES = "landing_files"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` in ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> DataFrame:
    """Read and union one or more tables with the same columns."""
    dfs = [spark.read.parquet(table_path(data_dir, name)) for name in names]
    return reduce(DataFrame.unionByName, dfs)


def stream_tables(spark: SparkSession, data_dir: str, *names: str) -> DataFrame:
    """Read the named tables as a single stream.

    A query restarted with additional table names processes their files as new input.
    """
    return stream_parquet(spark, *(table_path(data_dir, name) for name in names))
