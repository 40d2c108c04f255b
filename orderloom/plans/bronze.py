"""Queries that ingest CSV files from the landing zone into the bronze table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.plans.warehouse import Warehouse
from orderloom.sources.datasets import LANDING_FILES, read_tables
from orderloom.sources.landing import land_files, create_landing_folder
from orderloom.storage.scratch import new_scratch_path
from orderloom.streaming.bronze import BronzeTable


def bronze_orders_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each landed CSV file exactly once, rescuing data that does not match the schema."""
    return (
        Warehouse.scratch(spark)
        .bronze.ingest(create_landing_folder(spark, data_dir))
        .read()
    )


def bronze_ingest_resume(
    spark: SparkSession, data_dir: str, stop_at: str = "2026-02-15"
) -> DataFrame:
    """Report which run loaded each file when ingestion stops at ``stop_at`` and restarts twice."""
    bronze = Warehouse.scratch(spark).bronze
    landing_dir = new_scratch_path(spark, "landing")
    for files_df in _split_files_at(spark, data_dir, stop_at):
        land_files(files_df, landing_dir)
        bronze.ingest(landing_dir)
    ingested_df = bronze.ingest(landing_dir).read_with_runs()
    return ingested_df.groupBy("file_name", "run_no").agg(
        F.count("*").alias("row_count"),
        F.count("_rescued_data").alias("rescued_row_count"),
    )


def bronze_schema_evolution(
    spark: SparkSession, data_dir: str, stop_at: str = "2026-02-15"
) -> DataFrame:
    """Ingest across a restart, evolving the inferred schema as later files add columns."""
    table = BronzeTable(spark, new_scratch_path(spark, "evolving"), declared={})
    landing_dir = new_scratch_path(spark, "landing")
    for files_df in _split_files_at(spark, data_dir, stop_at):
        land_files(files_df, landing_dir)
        table.ingest(landing_dir, add_columns=True)
    return table.read()


def _split_files_at(spark: SparkSession, data_dir: str, moment: str) -> list[DataFrame]:
    files_df = read_tables(spark, data_dir, LANDING_FILES)
    is_before_cutoff = F.col("landed_at") < F.lit(moment).cast("timestamp_ntz")
    return [files_df.filter(is_before_cutoff), files_df.filter(~is_before_cutoff)]
