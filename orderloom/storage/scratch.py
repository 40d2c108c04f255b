"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from orderloom.storage.files import COMPRESSION, temporary_folder

_temporary_folder: ContextVar[str | None] = ContextVar("temporary", default=None)


def new_scratch_path(spark: SparkSession, prefix: str, lasting: bool = False) -> str:
    """Return a unique folder path on shared storage that survives executor loss.

    Within ``temporary_scratch``, the folder is deleted on exit unless ``lasting`` is true.
    """
    temp_root = None if lasting else _temporary_folder.get()
    return f"{temp_root or _get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch folders this thread creates within the block on exit, even on failure.

    Results that depend on them must be written within the block, to a path allocated before it.
    """
    with temporary_folder(spark, _get_scratch_root(spark)) as folder:
        token = _temporary_folder.set(folder)
        try:
            yield
        finally:
            _temporary_folder.reset(token)


def materialize(
    df: DataFrame, prefix: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` to shared scratch space as Parquet and read it back.

    This truncates the lineage, so consumers share one computation and executor loss does not
    trigger recomputation. Unlike caching, it also gives the planner accurate size statistics.
    """
    folder = new_scratch_path(df.sparkSession, prefix)
    df.write.parquet(
        folder, partitionBy=list(partition_by) or None, compression=COMPRESSION
    )
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _get_scratch_root(spark: SparkSession) -> str:
    return f"{_get_shared_folder(spark).rstrip('/')}/orderloom"


def _get_shared_folder(spark: SparkSession) -> str:
    configured_folder = spark.conf.get("spark.checkpoint.dir", None)
    if configured_folder:
        return configured_folder
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="orderloom-"))
    return sc.getCheckpointDir()
