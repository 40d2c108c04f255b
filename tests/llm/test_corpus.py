"""Tests that intermediate tables are materialized only when needed and cleaned up after the job."""

from pathlib import Path
from urllib.parse import urlsplit

from orderloom.llm.corpus import ensure_parquet_dir, stored, run_and_materialize
from tests.support import values


def test_keeps_job_result_and_deletes_intermediate_files(spark):
    intermediate_files = []

    def job():
        intermediate_df = stored(spark.range(5), "step")
        intermediate_files.extend(
            Path(urlsplit(file).path) for file in intermediate_df.inputFiles()
        )
        return intermediate_df.filter("id > 2")

    assert values(run_and_materialize(spark, job, "result"), "id") == [3, 4]
    assert intermediate_files and not any(file.exists() for file in intermediate_files)


def test_reuses_directory_for_plain_scan_and_materializes_other_plans(spark, tmp_path):
    source_dir = f"{tmp_path}/two words"
    spark.range(4, numPartitions=2).write.parquet(source_dir)
    scan_df = spark.read.parquet(source_dir)
    assert ensure_parquet_dir(scan_df) == source_dir
    single_file_df = spark.read.parquet(str(min(Path(source_dir).glob("*.parquet"))))
    for df in (
        scan_df.filter("id > 0"),
        scan_df.union(scan_df),
        single_file_df,
        spark.range(0),
    ):
        assert values(spark.read.parquet(ensure_parquet_dir(df))) == values(df)
