"""Test that a file written by one task can be split across multiple read tasks."""

from pyspark.sql import functions as F

from orderloom.session import TASK_BYTES
from orderloom.sources.streams import stream_parquet
from orderloom.storage.table import Table
from orderloom.streaming.stream_table import StreamTable
from tests.support import values


def test_large_file_is_split_across_read_tasks(spark, setting, tmp_path):
    setting("spark.sql.files.maxPartitionBytes", str(TASK_BYTES // 2))
    row_count = 3 * TASK_BYTES // 32
    keys_df = spark.range(row_count, numPartitions=1).selectExpr(
        "sha2(string(id), 256) AS key"
    )
    table = Table(spark, f"{tmp_path}/table").replace(keys_df)
    stream_df = stream_parquet(spark, *table.paths()).coalesce(1)
    for df in (
        table.read(),
        StreamTable(spark, f"{tmp_path}/log").append(stream_df).read(),
    ):
        partition_sizes = values(df.groupBy(F.spark_partition_id()).count(), "count")
        assert (
            len(df.inputFiles()) == 1
            and sum(partition_sizes) == row_count
            and max(partition_sizes) < row_count / 2
        )
